"""Physical-plan properties: everything stays in the JVM (no Python UDF
evaluation), nothing pairs all rows (no Cartesian or nested-loop join), and
day filters reach the Parquet scan."""

import pytest

from depotflow import queries

BATCH_QUERIES = [
    queries.van_loads, queries.van_loads_backfill, queries.supervisors, queries.supervisors_strict,
    queries.plants, queries.product_key_codes, queries.quality_report, queries.product_hierarchy,
    queries.audit_retailers, queries.audit_plants, queries.catalogue_change_audit, queries.credit_balances,
    queries.presale_orders, queries.cost_centre_orders, queries.route_retailer_reach_approx,
    queries.routes, queries.route_lead_times, queries.product_sequence, queries.van_load_status,
    queries.van_loads_pending, queries.audit_routes, queries.audit_lead_times, queries.audit_product_sequence,
    queries.sellers, queries.user_access, queries.audit_sellers,
    queries.channel_hierarchy, queries.products, queries.product_salability, queries.retailers,
    queries.audit_salability, queries.plant_centres,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_or_cartesian_operators(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(queries.van_loads(spark, sf001))
    header_scan = [line for line in plan.splitlines() if "van_load_header" in line and "PushedFilters" in line]
    assert header_scan and "GreaterThanOrEqual(Date" in header_scan[0] and "EqualTo(Status,A)" in header_scan[0]


def test_only_used_columns_are_read(spark, sf001):
    plan = plan_text(queries.van_loads(spark, sf001))
    detail_scan = [line for line in plan.splitlines() if "van_load_detail" in line and "ReadSchema" in line]
    assert detail_scan and "Unit_Price" not in detail_scan[0]


def test_retailers_meet_dimensions_without_a_join_shuffle(spark, sf001):
    """Channel paths and tax regimes are small (here empty) when they have been
    computed, so adaptive execution doesn't merge-join the shops with them."""
    df = queries.retailers(spark, sf001)
    df.collect()
    ran, _, planned = plan_text(df).partition("== Initial Plan ==")
    assert "SortMergeJoin" in planned and "SortMergeJoin" not in ran, ran
