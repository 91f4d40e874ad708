"""Ready-to-run queries over a folder of raw tables.

Each function takes a SparkSession and the folder that holds one Parquet
dataset per raw table, and returns the dataset as a DataFrame.  Dates are
those of a nightly run on the morning after the newest van load in the
folder: the business day is the latest load date, "today" the day after.
Scheduled jobs pass their own ``RunContext`` to the plans instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.context import RunContext
from depotflow.plans import audit, facts, field, maintenance, masters, reach
from depotflow.plans import routes as route_plans
from depotflow.sources.tables import Sources


def snapshot_context(src: Sources) -> RunContext:
    """Run dates for a folder snapshot: the day of its newest van load, or yesterday
    where there is none."""
    day = src.table("van_load_header").agg(F.max(F.to_date("Date"))).first()[0]
    return RunContext.for_day(day) if day else RunContext.yesterday()


def van_loads(spark: SparkSession, root: str) -> DataFrame:
    """Van-load fact of the business day."""
    src = Sources(spark, root)
    return facts.van_loads(src, snapshot_context(src).day)


def van_loads_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Van-load fact for every load day at once."""
    return facts.van_loads_all_days(Sources(spark, root))


def supervisors(spark: SparkSession, root: str) -> DataFrame:
    """Supervisor master (warn-only rules)."""
    return masters.supervisors(Sources(spark, root))


def supervisors_strict(spark: SparkSession, root: str) -> DataFrame:
    """Supervisor master with its rules enforced (the kept rows)."""
    return masters.supervisors_strict(Sources(spark, root))[0]


def plants(spark: SparkSession, root: str) -> DataFrame:
    """Plant master."""
    return masters.plants(Sources(spark, root))


def product_key_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product key-code catalogue."""
    return masters.product_key_codes(Sources(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Warn-only rule report of the code-list and people masters."""
    return masters.quality_report(Sources(spark, root))


def product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """SKUs with their five ancestors."""
    return masters.product_hierarchy(Sources(spark, root))


def audit_retailers(spark: SparkSession, root: str) -> DataFrame:
    """Change records of shops edited in the run window."""
    src = Sources(spark, root)
    return audit.retailer_changes(src, snapshot_context(src).window)


def audit_plants(spark: SparkSession, root: str) -> DataFrame:
    """Change records of plant codes edited in the run window."""
    src = Sources(spark, root)
    return audit.plant_changes(src, snapshot_context(src).window)


def catalogue_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """One window's change batch from every feed, ready to merge into the log."""
    import datetime as dt

    src = Sources(spark, root)
    ctx = snapshot_context(src)
    run_ts = dt.datetime.combine(ctx.today, dt.time(7, 0))
    return audit.change_batch(src, ctx.window, run_ts)


def credit_balances(spark: SparkSession, root: str) -> DataFrame:
    """Credit-invoice snapshot of the business day."""
    src = Sources(spark, root)
    return facts.credit_balances(src, snapshot_context(src).day)


def presale_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pre-sale order lines placed since the business day or due since today."""
    src = Sources(spark, root)
    ctx = snapshot_context(src)
    return facts.presale_orders(src, ctx.day, ctx.today)


def cost_centre_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the business day on cost-centre routes."""
    src = Sources(spark, root)
    return facts.cost_centre_orders(src, snapshot_context(src).day)


def route_retailer_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Orders and estimated distinct shops per route and month."""
    return reach.route_retailer_reach(Sources(spark, root))


def compact_table(spark: SparkSession, root: str) -> DataFrame:
    """The van-load lines rewritten into files near 128 MiB."""
    return maintenance.compacted_copy(spark, Sources(spark, root).path("van_load_detail"))


def invoice_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current credit invoices after applying every invoice version as a
    change stream (one run over what has arrived)."""
    from depotflow.operators.lineage import work_folder
    from depotflow.sources.sinks import TableStore
    from depotflow.streaming.invoices import current_invoices, invoice_state, start_invoice_apply

    work = work_folder(spark, "invoice-apply")
    store = TableStore(spark, f"{work}/tables")
    changes = Sources(spark, root).pattern("retailer_due_payment")
    start_invoice_apply(spark, changes, store, f"{work}/checkpoint").awaitTermination()
    return current_invoices(invoice_state(store))


def van_loads_stream(spark: SparkSession, root: str) -> DataFrame:
    """The van-load fact maintained from the header and line tables read as
    file streams (one run over what has arrived)."""
    from depotflow.operators.lineage import work_folder
    from depotflow.sources.sinks import TableStore
    from depotflow.streaming.van_loads import maintained_fact, start_van_load_stream

    src = Sources(spark, root)
    work = work_folder(spark, "van-load-stream")
    store = TableStore(spark, f"{work}/tables")
    start_van_load_stream(
        spark, src, src.pattern("van_load_header"), src.pattern("van_load_detail"), store, f"{work}/checkpoint"
    ).awaitTermination()
    return maintained_fact(store)


def daily_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily fact load into a new folder and report rows per table."""
    from depotflow import loads
    from depotflow.operators.lineage import work_folder
    from depotflow.sources.sinks import TableStore

    src = Sources(spark, root)
    store = TableStore(spark, work_folder(spark, "daily-facts"))
    return loads.report(spark, loads.daily_fact_load(src, store, snapshot_context(src)))


def master_data_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the masters into a new folder; returns the warn-only rule
    counts collected while writing them."""
    from depotflow import loads
    from depotflow.operators.lineage import work_folder
    from depotflow.sources.sinks import TableStore

    src = Sources(spark, root)
    store = TableStore(spark, work_folder(spark, "masters"))
    _, rules = loads.master_data_refresh(src, store)
    return spark.createDataFrame(rules, loads.RULE_REPORT_SCHEMA)


def routes(spark: SparkSession, root: str) -> DataFrame:
    """Route master."""
    return route_plans.routes(Sources(spark, root))


def route_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Lead time per depot and route type."""
    return route_plans.route_lead_times(Sources(spark, root))


def product_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Display sequence of the active SKUs."""
    return route_plans.product_sequence(Sources(spark, root))


def van_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Van-load lines submitted on the business day at depots 02%."""
    src = Sources(spark, root)
    return route_plans.van_load_status(src, snapshot_context(src).day)


def van_loads_pending(spark: SparkSession, root: str) -> DataFrame:
    """Pending van-load lines at depots 02% and 012% up to the business day."""
    src = Sources(spark, root)
    return route_plans.van_loads_pending(src, snapshot_context(src).day)


def audit_routes(spark: SparkSession, root: str) -> DataFrame:
    """Change records of route-master routes edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.route_changes(src, snapshot_context(src).window)


def audit_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Change records of lead-time-scope routes edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.lead_time_changes(src, snapshot_context(src).window)


def audit_product_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Change records of SKU display sequences edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.product_sequence_changes(src, snapshot_context(src).window)


def sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller master."""
    return masters.sellers(Sources(spark, root))


def channel_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Active sub-chain codes of the National tenant captured from the code
    list read as a stream (one run over what has arrived)."""
    from depotflow.operators.lineage import work_folder
    from depotflow.streaming.channels import captured_changes, code_change_stream, start_code_change_capture

    work = work_folder(spark, "code-changes")
    stream = code_change_stream(spark, Sources(spark, root).pattern("list_value"), "SUB_CHAIN_TYPE", "National")
    start_code_change_capture(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return captured_changes(spark, f"{work}/out")


def user_access(spark: SparkSession, root: str) -> DataFrame:
    """Users with their role and deactivation date."""
    return masters.user_access(Sources(spark, root))


def audit_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Change records of seller-master users edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.seller_changes(src, snapshot_context(src).window)


def channel_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """National-to-format channel paths of the code list (and channel master)."""
    from depotflow.plans.channels import channel_hierarchy as paths

    return paths(Sources(spark, root))


def stream_channel_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Channel paths built by the node stream from the code-list files that
    have arrived in the folder (one run over what is there)."""
    from depotflow.operators.lineage import work_folder
    from depotflow.sources.sinks import TableStore
    from depotflow.streaming.channel_paths import current_channel_paths, start_channel_path_stream

    work = work_folder(spark, "channel-paths")
    store = TableStore(spark, f"{work}/tables")
    nodes = Sources(spark, root).pattern("list_value", "channel_master")
    start_channel_path_stream(spark, nodes, store, f"{work}/checkpoint").awaitTermination()
    return current_channel_paths(store)


def products(spark: SparkSession, root: str) -> DataFrame:
    """Product master with ancestors, unit, tray code, price and pack sizes."""
    return masters.products(Sources(spark, root))


def product_salability(spark: SparkSession, root: str) -> DataFrame:
    """Active SKUs with their salability label."""
    return masters.product_salability(Sources(spark, root))


def retailers(spark: SparkSession, root: str) -> DataFrame:
    """Retailer master with channel path, tax regime, addresses and contacts."""
    from depotflow.plans.retailers import retailers as master

    return master(Sources(spark, root))


def audit_salability(spark: SparkSession, root: str) -> DataFrame:
    """Change records of salability attribute rows of active SKUs edited in
    the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.salability_changes(src, snapshot_context(src).window)


def plant_centres(spark: SparkSession, root: str) -> DataFrame:
    """Centres served by each active plant, with the plant's company."""
    return masters.plant_centres(Sources(spark, root))


def visits(spark: SparkSession, root: str) -> DataFrame:
    """Shop visits of the business day."""
    src = Sources(spark, root)
    return field.visits(src, snapshot_context(src).day)


def trip_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the last 30 days with their settlements."""
    src = Sources(spark, root)
    return field.trip_settlements(src, snapshot_context(src).day)


def settlement_payments(spark: SparkSession, root: str) -> DataFrame:
    """Settled amounts of the last 30 days by payment method."""
    src = Sources(spark, root)
    return field.settlement_payments(src, snapshot_context(src).day)


def van_unloads(spark: SparkSession, root: str) -> DataFrame:
    """Quantities unloaded on the business day by reason."""
    src = Sources(spark, root)
    return field.van_unloads(src, snapshot_context(src).day)


def goods_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Goods received on the business day in trays and pieces."""
    src = Sources(spark, root)
    return field.goods_receipts(src, snapshot_context(src).day)


def audit_plant_centres(spark: SparkSession, root: str) -> DataFrame:
    """Change records of depots linked to active plants edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.plant_centre_changes(src, snapshot_context(src).window)


def audit_channels(spark: SparkSession, root: str) -> DataFrame:
    """Change records of national accounts edited in the run window."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.channel_changes(src, snapshot_context(src).window)


def audit_products(spark: SparkSession, root: str) -> DataFrame:
    """Change records of products edited in the run window with a logged activity."""
    from depotflow.plans import audit_scopes

    src = Sources(spark, root)
    return audit_scopes.product_changes(src, snapshot_context(src).window)


def credit_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Open credit of each shop by invoice age at the last six month ends."""
    from depotflow.plans import credit

    return credit.credit_ageing(Sources(spark, root))


def product_tree_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of every product and every node above it."""
    from depotflow.plans import product_sales

    return product_sales.product_tree_sales(Sources(spark, root))


def retailer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Shop records grouped by the shop they describe."""
    from depotflow.plans import identities

    return identities.retailer_identities(Sources(spark, root))
