"""Sales rolled up the product tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.filters import active
from depotflow.operators.lineage import cut_lineage
from depotflow.sources.tables import Sources


def product_ancestry(src: Sources) -> DataFrame:
    """Each product with itself and every product above it (``node_id``), of any level.
    A walk ends at a missing parent or at a product it has met before."""
    nodes = src.table("product").select("Product_Id", "Instance", "Product_Parent_Id").distinct()
    parents = nodes.select(F.col("Product_Id").alias("node_id"), "Instance", F.col("Product_Parent_Id").alias("next_id"))
    step = nodes.select("Product_Id", "Instance", F.col("Product_Id").alias("node_id"), F.col("Product_Parent_Id").alias("next_id"), F.array("Product_Id").alias("met"))
    found = step.select("Product_Id", "Instance", "node_id")
    while True:
        ahead = step.where(~F.array_contains("met", F.col("next_id"))).drop("node_id").withColumnRenamed("next_id", "node_id")
        step = cut_lineage(ahead.join(parents, ["node_id", "Instance"]).withColumn("met", F.array_append("met", F.col("node_id"))))
        if step.isEmpty():
            return found
        found = found.unionByName(step.select("Product_Id", "Instance", "node_id"))


def product_tree_sales(src: Sources) -> DataFrame:
    """Monthly value, lines and orders of every product and every node above it.

    Lines of active orders count once for their product and once for each node above.
    Lines of unknown products gather under a NULL product, so the products at
    the top and that row add up to the month.  Lines are summed per order and
    node first: different orders are then a plain count, and no product,
    however frequent, is summed in one task.
    """
    orders = src.table("sales_order_header").where(active()).select("Sales_Order_Header_Id", "Instance", F.trunc("Date", "month").alias("month"))
    lines = src.table("sales_order_detail").where(active()).select("Sales_Order_Header_Id", "Instance", "Product_Id", "Line_Value")
    above = product_ancestry(src)
    products = src.table("product").select(
        F.col("Product_Id").alias("node_id"), "Instance", F.col("Product_Code").alias("product_code"), F.col("Product_Level_Id").alias("product_level_id")
    )
    per_order = (
        lines.join(orders, ["Sales_Order_Header_Id", "Instance"])
        .join(above, ["Product_Id", "Instance"], "left")
        .groupBy("Sales_Order_Header_Id", "Instance", "month", "node_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("Line_Value", F.lit(0))).alias("value"))
    )
    monthly = per_order.groupBy("Instance", "month", "node_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("value").cast("decimal(28,4)").alias("value")
    )
    return monthly.join(products.distinct(), ["node_id", "Instance"], "left").select(
        F.col("Instance").alias("instance"), "month", F.col("node_id").alias("product_id"), "product_code", "product_level_id", "orders", "lines", "value"
    )
