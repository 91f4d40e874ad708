"""Route reach: how many distinct shops order on each route each month.

The distinct count is a HyperLogLog++ estimate (``approx_count_distinct``):
each task keeps a fixed-size sketch per group and sketches merge in the
shuffle, so a route holding a large share of all orders costs no more
memory than a quiet one and nothing is collected per shop.  The order count
is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.filters import active
from depotflow.sources.tables import Sources

# Relative standard deviation of the distinct-shop estimate.
REACH_RSD = 0.02


def route_retailer_reach(src: Sources, rsd: float = REACH_RSD) -> DataFrame:
    """Per tenant, route code and calendar month: exact orders and the
    estimated number of distinct ordering shops."""
    orders = src.table("sales_order_header").where(active() & F.col("Retailer_Id").isNotNull())
    routes = src.table("route").select("Route_Id", "Instance", "Route_Code")
    return (
        orders.select("Route_Id", "Instance", "Retailer_Id", "Date")
        .join(routes, ["Route_Id", "Instance"], "left")
        .groupBy(
            F.col("Instance").alias("instance"),
            F.col("Route_Code").alias("route_code"),
            F.trunc("Date", "month").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("Retailer_Id", rsd).cast("bigint").alias("retailers_approx"),
        )
    )
