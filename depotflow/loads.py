"""Loads: each dataset written to its table in its load style.

* facts of one business day replace their day slice (``date``,
  ``storeday``, ``order_date``); pre-sale orders are upserted on their key;
* masters are rewritten whole, with their warn-only rule counts collected by
  the same job that writes them (``DataFrame.observe``);
* the strict supervisor master writes failing rows to a quarantine table;
* the change batch of a window is merged into the change log.

The daily and nightly jobs run their loads one after another and return a
small report (one row per table); a failing load stops the job and the
tables loaded before it keep their new state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.context import RunContext
from depotflow.operators.quality import expect
from depotflow.plans import (
    assignments, audit, channels, discounts, facts, field, masters, open_items, payroll, prices, promotions, retailers, routes, scopes, targets, terms,
)
from depotflow.sources.sinks import TableStore
from depotflow.sources.tables import Sources


@dataclass(frozen=True)
class LoadResult:
    table: str
    style: str
    rows: int


REPORT_SCHEMA = "table string, style string, rows bigint"
RULE_REPORT_SCHEMA = "dataset string, rule string, rows_checked bigint, violations bigint"


def load_van_loads(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    df = facts.van_loads(src, ctx.day)
    store.replace_slice(df, "van_loads", "date", ctx.day)
    return LoadResult("van_loads", "slice date", store.read("van_loads").where(f"date = DATE'{ctx.day}'").count())


def backfill_van_loads(src: Sources, store: TableStore) -> LoadResult:
    store.replace_slices(facts.van_loads_all_days(src), "van_loads", "date")
    return LoadResult("van_loads", "every date", store.read("van_loads").count())


def load_credit_balances(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    store.replace_slice(facts.credit_balances(src, ctx.day), "credit_balances", "storeday", ctx.day)
    n = store.read("credit_balances").where(f"storeday = DATE'{ctx.day}'").count()
    return LoadResult("credit_balances", "slice storeday", n)


def load_presale_orders(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    orders = facts.presale_orders(src, ctx.day, ctx.today)
    store.upsert(orders, "presale_orders", list(facts.PRESALE_ORDER_KEY), partition_by="date")
    return LoadResult("presale_orders", "upsert", store.read("presale_orders").count())


def load_cost_centre_orders(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    store.replace_slice(facts.cost_centre_orders(src, ctx.day), "cost_centre_orders", "order_date", ctx.day)
    n = store.read("cost_centre_orders").where(f"order_date = DATE'{ctx.day}'").count()
    return LoadResult("cost_centre_orders", "slice order_date", n)


def load_van_loads_pending(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    store.overwrite(routes.van_loads_pending(src, ctx.day), "van_loads_pending")
    return LoadResult("van_loads_pending", "overwrite", store.read("van_loads_pending").count())


def _load_slice(name: str, column: str, build) -> Callable[[Sources, TableStore, RunContext], LoadResult]:
    """The load of a fact that replaces its day."""

    def load(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
        store.replace_slice(build(src, ctx.day), name, column, ctx.day)
        return LoadResult(name, f"slice {column}", store.slice_count(name, column, ctx.day))

    return load


def _load_trips(name: str, key: tuple[str, ...], build) -> Callable[[Sources, TableStore, RunContext], LoadResult]:
    """The load of a fact that is upserted for the last 30 days' trips."""

    def load(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
        store.upsert(build(src, ctx.day), name, list(key), partition_by="created_on")
        return LoadResult(name, "upsert", store.read(name).count())

    return load


def load_trip_settlements_recent(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    """The last 30 days of the stored trip settlements, so it runs after their load.
    The day filter reaches the partitions, and older ones are not read."""
    recent = store.read("trip_settlements").where(F.col("created_on") >= ctx.day - dt.timedelta(days=field.SETTLED_DAYS))
    store.overwrite(recent, "trip_settlements_recent")
    return LoadResult("trip_settlements_recent", "overwrite", store.read("trip_settlements_recent").count())


def load_unclosed_route_days(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    store.overwrite(field.unclosed_route_days(src, ctx.day), "unclosed_route_days")
    return LoadResult("unclosed_route_days", "overwrite", store.read("unclosed_route_days").count())


def load_payroll_sales(src: Sources, store: TableStore, ctx: RunContext) -> LoadResult:
    """Replaces the business day and the day before, as sales are corrected for a day."""
    before = ctx.day - dt.timedelta(days=1)
    store.replace_range(payroll.payroll_sales(src, ctx.day), "payroll_sales", "date", before, ctx.day)
    rows = sum(store.slice_count("payroll_sales", "date", day) for day in (before, ctx.day))
    return LoadResult("payroll_sales", "slices date", rows)


DAILY_FACTS = {
    "van_loads": load_van_loads,
    "credit_balances": load_credit_balances,
    "presale_orders": load_presale_orders,
    "cost_centre_orders": load_cost_centre_orders,
    "van_load_status": _load_slice("van_load_status", "date", routes.van_load_status),
    "van_loads_pending": load_van_loads_pending,
    "visits": _load_slice("visits", "visit_date", field.visits),
    "trip_settlements": _load_trips("trip_settlements", field.TRIP_KEY, field.trip_settlements),
    "trip_settlements_recent": load_trip_settlements_recent,
    "settlement_payments": _load_trips("settlement_payments", field.PAYMENT_KEY, field.settlement_payments),
    "unclosed_route_days": load_unclosed_route_days,
    "payroll_sales": load_payroll_sales,
    "van_unloads": _load_slice("van_unloads", "date", field.van_unloads),
    "goods_receipts": _load_slice("goods_receipts", "receipt_date", field.goods_receipts),
    "proposals_submitted": _load_slice("proposals_submitted", "delivery_date", targets.proposals_submitted),
    "proposals_approved": _load_slice("proposals_approved", "delivery_date", targets.proposals_approved),
    "daily_targets": _load_slice("daily_targets", "target_date", targets.daily_targets),
}


def daily_fact_load(src: Sources, store: TableStore, ctx: RunContext) -> list[LoadResult]:
    """Load every daily fact for ``ctx.day``, one after another."""
    return [load(src, store, ctx) for load in DAILY_FACTS.values()]


# -- masters ---------------------------------------------------------------------


def write_master(df: DataFrame, rules, store: TableStore, name: str) -> tuple[LoadResult, list[tuple]]:
    """Rewrite a master and count its rule violations in the same job."""
    observed, obs = expect(df, rules, name)
    store.overwrite(observed, name)
    metrics = obs.get
    checked = int(metrics.get("rows_checked", 0))
    report = [(name, r.name, checked, int(metrics.get(r.name, 0))) for r in rules]
    return LoadResult(name, "overwrite", checked), report


def write_strict_supervisors(src: Sources, store: TableStore) -> LoadResult:
    """Kept rows to ``supervisors_strict``, failing rows (with the rules they
    broke) to ``supervisors_quarantine``."""
    kept, quarantined = masters.supervisors_strict(src)
    store.overwrite(kept, "supervisors_strict")
    store.overwrite(quarantined, "supervisors_quarantine")
    return LoadResult("supervisors_strict", "overwrite", store.read("supervisors_strict").count())


# Each master with its warn-only rules, in the order of the nightly run.
MASTERS = {
    "supervisors": (masters.supervisors, masters.SUPERVISOR_RULES),
    "plants": (masters.plants, masters.PLANT_RULES),
    "plant_centres": (masters.plant_centres, ()),
    "product_key_codes": (masters.product_key_codes, masters.PRODUCT_KEY_RULES),
    "product_hierarchy": (masters.product_hierarchy, ()),
    "products": (masters.products, ()),
    "product_salability": (masters.product_salability, ()),
    "product_sequence": (routes.product_sequence, routes.SEQUENCE_RULES),
    "routes": (routes.routes, routes.ROUTE_RULES),
    "route_lead_times": (routes.route_lead_times, routes.LEAD_TIME_RULES),
    "sellers": (masters.sellers, masters.SELLER_RULES),
    "user_access": (masters.user_access, ()),
    "channel_hierarchy": (channels.channel_hierarchy, ()),
    "retailers": (retailers.retailers, ()),
    "bill_discount_scope": (scopes.bill_discount_scope, ()),
    "segment_sku_tags": (scopes.segment_sku_tags, ()),
    "supervisor_routes": (assignments.supervisor_routes, ()),
    "retailer_route_comparison": (assignments.retailer_route_comparison, ()),
    "distributor_users": (assignments.distributor_users, ()),
    "visit_plans": (assignments.visit_plans, ()),
    "price_lists": (prices.price_lists, prices.PRICE_RULES),
    "price_scope": (prices.price_scope, prices.PRICE_SCOPE_RULES),
    "product_taxes": (prices.product_taxes, prices.TAX_RULES),
    "retailer_terms": (terms.retailer_terms, terms.TERMS_RULES),
}
# Masters of offers that haven't ended on the run date.
CURRENT_OFFERS = {
    "promotions": (promotions.promotions, promotions.PROMOTION_RULES),
    "promo_channels": (promotions.promo_channels, promotions.PROMOTION_RULES),
    "promo_locations": (promotions.promo_locations, promotions.PROMOTION_RULES),
    "promo_retailers": (promotions.promo_retailers, promotions.PROMOTION_RULES),
    "discounts": (discounts.discounts, discounts.DISCOUNT_RULES),
    "discount_retailers": (discounts.discount_retailers, discounts.DISCOUNT_RULES),
    "discount_channel_locations": (discounts.discount_channel_locations, discounts.DISCOUNT_RULES),
}


def master_data_refresh(src: Sources, store: TableStore, today: dt.date | None = None) -> tuple[list[LoadResult], list[tuple]]:
    """Rebuild every master as of ``today`` (by default the present day in the business
    time zone); returns the load report and the rule report."""
    today = today or RunContext.yesterday().today
    results: list[LoadResult] = []
    rules: list[tuple] = []
    built = {name: (build(src), checks) for name, (build, checks) in MASTERS.items()}
    built |= {name: (build(src, today), checks) for name, (build, checks) in CURRENT_OFFERS.items()}
    for name, (dataset, checks) in built.items():
        res, rep = write_master(dataset, checks, store, name)
        results.append(res)
        rules.extend(rep)
    results.append(write_strict_supervisors(src, store))
    return results, rules


# -- open items and their histories ----------------------------------------------

OPEN_ITEMS = {
    "open_employee_vouchers": open_items.employee_vouchers,
    "open_expenses": open_items.expenses,
    "tray_vouchers": open_items.tray_vouchers,
}
# Each open-item table with the history that keeps its dated copies, in archive order.
HISTORIES = {
    "open_employee_vouchers": "employee_voucher_history",
    "open_expenses": "expense_history",
    "tray_vouchers": "tray_voucher_history",
}
ARCHIVE_SCHEMA = "history string, storeday date, status string, rows bigint, error string"


class ArchiveStopped(RuntimeError):
    """An archive step failed; ``report`` says what was stored before it."""

    def __init__(self, report: list[tuple]):
        super().__init__(next(row[4] for row in report if row[2] == "failed"))
        self.report = report


def load_open_items(src: Sources, store: TableStore, as_of: dt.date) -> list[LoadResult]:
    """Rewrite the open-item tables as they stand on ``as_of``."""
    results = []
    for name, build in OPEN_ITEMS.items():
        store.overwrite(build(src, as_of), name)
        results.append(LoadResult(name, "overwrite", store.read(name).count()))
    return results


def archive_open_items(store: TableStore, storeday: dt.date) -> list[tuple]:
    """Keep the present rows of each open-item table under ``storeday`` in its history.

    Running a day again replaces its copy; other days stay.  The histories are
    written one after another.  The first failure stops the archive: those before
    it are stored, those after it untouched, and ``ArchiveStopped`` carries the
    report.  Returns a row per history, as in ``ARCHIVE_SCHEMA``.
    """
    done: list[tuple] = []
    for name, history in HISTORIES.items():
        try:
            store.snapshot(store.read(name), history, storeday)
            done.append((history, storeday, "stored", store.slice_count(history, "storeday", storeday), None))
        except Exception as error:
            left = list(HISTORIES.values())[len(done) + 1 :]
            later = [(other, storeday, "not run", None, None) for other in left]
            raise ArchiveStopped([*done, (history, storeday, "failed", None, str(error)), *later]) from error
    return done


# -- change audit ----------------------------------------------------------------


def load_change_log(src: Sources, store: TableStore, ctx: RunContext, run_ts: dt.datetime) -> LoadResult:
    """Merge the window's change batch into the change log."""
    audit.merge_change_log(store, audit.change_batch(src, ctx.window, run_ts))
    return LoadResult("catalogue_change_log", "merge", store.read("catalogue_change_log").count())


def report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.style, r.rows) for r in results], REPORT_SCHEMA)
