import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotflow import loads, queries
from depotflow.plans import audit, channels, facts, field, masters, retailers, routes
from depotflow.sources import Sources, TableStore
from tests.helpers import bag


def test_upsert_is_null_safe_idempotent_and_never_deletes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "k string, d date, v int"
    first = spark.createDataFrame([("a", dt.date(2025, 1, 1), 1), (None, dt.date(2025, 1, 1), 2)], schema)
    store.upsert(first, "t", ["k", "d"], partition_by="d")
    second = spark.createDataFrame([(None, dt.date(2025, 1, 1), 20), ("b", dt.date(2025, 1, 2), 3)], schema)
    store.upsert(second, "t", ["k", "d"], partition_by="d")
    once = bag(store.read("t").select("k", "d", "v").collect())
    store.upsert(second, "t", ["k", "d"], partition_by="d")
    assert bag(store.read("t").select("k", "d", "v").collect()) == once
    assert once == bag([("a", dt.date(2025, 1, 1), 1), (None, dt.date(2025, 1, 1), 20), ("b", dt.date(2025, 1, 2), 3)])


def test_presale_upsert_twice_equals_once(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    ctx = queries.snapshot_context(src)
    store = TableStore(spark, str(tmp_path))
    loads.load_presale_orders(src, store, ctx)
    once = bag(store.read("presale_orders").collect())
    loads.load_presale_orders(src, store, ctx)
    assert bag(store.read("presale_orders").collect()) == once
    assert len(once) == queries.presale_orders(spark, sf001).count()


def test_change_log_keeps_first_ingestion_time(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    ctx = queries.snapshot_context(src)
    store = TableStore(spark, str(tmp_path))
    t1, t2 = dt.datetime(2025, 7, 1, 7), dt.datetime(2025, 7, 1, 9)
    loads.load_change_log(src, store, ctx, t1)
    n = store.read("catalogue_change_log").count()
    loads.load_change_log(src, store, ctx, t2)
    log = store.read("catalogue_change_log")
    assert log.count() == n > 0
    assert {r[0] for r in log.select("ingestion_timestamp").distinct().collect()} == {t1}
    keys = log.groupBy(*audit.CHANGE_KEY).count().where("count > 1").count()
    assert keys == 0


def test_quarantine_plus_kept_is_the_master(spark, data_root, tmp_path):
    src = Sources(spark, f"{data_root}/odd")
    store = TableStore(spark, str(tmp_path))
    loads.write_strict_supervisors(src, store)
    kept = store.read("supervisors_strict").collect()
    quarantined = store.read("supervisors_quarantine")
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0
    both = kept + quarantined.drop("broken_rules").collect()
    assert bag(both) == bag(masters.supervisors(src).collect())


def test_observed_rule_counts_match_the_report(spark, data_root, tmp_path):
    src = Sources(spark, f"{data_root}/odd")
    store = TableStore(spark, str(tmp_path))
    _, observed = loads.master_data_refresh(src, store)
    report = {(r.dataset, r.rule): (r.rows_checked, r.violations) for r in masters.quality_report(src).collect()}
    found = {(d, r): (c, v) for d, r, c, v in observed}
    assert report.items() <= found.items()
    assert all(store.exists(name) for name in loads.MASTERS)


def test_failed_writes_leave_the_old_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    schema = "k string, d date, v int"
    old = spark.createDataFrame([("a", day, 1), ("b", other, 2)], schema)
    store.replace_slices(old, "t", "d")
    want = bag(store.read("t").collect())
    stray = spark.createDataFrame([("a", day, 5), ("c", other, 6)], schema)
    with pytest.raises(Exception, match="2025-01-02, not 2025-01-01"):
        store.replace_slice(stray, "t", "d", day)
    assert bag(store.read("t").collect()) == want
    broken = stray.withColumn("v", F.when(F.col("k") == "c", F.raise_error(F.lit("lost")).cast("int")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        store.upsert(broken, "t", ["k", "d"], partition_by="d")
    with pytest.raises(Exception, match="lost"):
        store.replace_slices(broken, "t", "d")
    assert bag(store.read("t").collect()) == want


def test_every_fact_and_master_of_the_library_has_its_load():
    def datasets(*modules):
        return {name for module in modules for name, f in vars(module).items()
                if getattr(f, "__module__", "") == module.__name__ and hasattr(queries, name)}

    line_facts = {"van_load_status", "van_loads_pending"}
    from_missing_tables = {"bill_discount_scope", "segment_sku_tags", "supervisor_routes", "retailer_route_comparison", "distributor_users", "visit_plans",
                           "price_lists", "price_scope", "product_taxes", "retailer_terms"}
    assert datasets(masters, routes, channels, retailers) - line_facts - {"quality_report", "supervisors_strict"} == set(loads.MASTERS) - from_missing_tables
    assert datasets(facts, field) | line_facts == set(loads.DAILY_FACTS) - {
        "trip_settlements_recent", "unclosed_route_days", "payroll_sales", "proposals_submitted", "proposals_approved", "daily_targets"}


def test_daily_load_reports_every_fact(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    store = TableStore(spark, str(tmp_path))
    results = {r.table: r.rows for r in loads.daily_fact_load(src, store, queries.snapshot_context(src))}
    assert set(results) == set(loads.DAILY_FACTS)
    assert results["van_loads"] == queries.van_loads(spark, sf001).count() > 0
    assert results["visits"] == 0 and store.read("visits").columns[-1] == "visit_date"
