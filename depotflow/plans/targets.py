"""Stock proposals for the vans and daily targets of the routes.

The day's headers are filtered first and meet their lines in one inner join, which
adaptive execution splits for a huge document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import on_day
from depotflow.operators.joins import lines_of, with_lines
from depotflow.plans.prices import LEVEL, PRICE
from depotflow.sources.tables import Sources

PROPOSAL = (
    "Van_Stock_Proposal_Header_Id bigint, Sales_Center_Id bigint, User_Id bigint, Date timestamp_ntz, Delivery_Date timestamp_ntz, "
    "Submitted_Date timestamp_ntz, Reference_No string, Status string, Instance string"
)
PROPOSAL_LINE = "Van_Stock_Proposal_Header_Id bigint, Product_Id bigint, Modified_Qty int, Uom_Conversion_Qty int, Instance string"
TARGET = "Target_Header_Id bigint, Route_Id bigint, Target_Type_Id bigint, Instance string, Active boolean, Created_Date timestamp_ntz"
TARGET_LINE = (
    "Target_Detail_Id bigint, Target_Header_Id bigint, Target decimal(18,4), Effective_From timestamp_ntz, Instance string, Active boolean, "
    "Created_By bigint, Modified_By bigint, Modified_Date timestamp_ntz"
)

# The price group whose prices value the proposals.
BASE_PRICE_GROUP = 1


def proposals(src: Sources, day: dt.date, status: str, codes: Codes = CODES) -> DataFrame:
    """Stock proposals of one status due on ``day``, for sellers with a route.

    Pieces are the quantity times its unit's size, and the value is that times the
    base price, to cents.  All base prices of a product count, past ones too, so a
    line has a row for each; a line without a price has no value.  A seller with
    several routes gives a row for each.
    """
    key = ["Van_Stock_Proposal_Header_Id", "Instance"]
    due = src.optional("van_stock_proposal_header", PROPOSAL).where(on_day("Delivery_Date", day) & (F.col("Status") == status))
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    sellers = src.table("app_user").select("User_Id", "Instance", "User_Code").distinct()
    worked = src.table("user_route_mapping").select(F.col("Seller_Id").alias("User_Id"), "Sales_Center_Id", "Route_Id", "Instance")
    routes = src.table("route").select("Route_Id", "Sales_Center_Id", "Instance", "Route_Code", "Cost_Center")
    routes = worked.distinct().join(routes, ["Route_Id", "Sales_Center_Id", "Instance"]).drop("Route_Id")
    heads = (
        due.join(centres, ["Sales_Center_Id", "Instance"])
        .join(routes, ["User_Id", "Sales_Center_Id", "Instance"])
        .join(sellers, ["User_Id", "Instance"], "left")
    )
    levels = src.optional("product_level", LEVEL).select("Product_Level_Id", "Instance", "Level_Code")
    products = src.table("product").select("Product_Id", "Product_Level_Id", "Instance", "Product_Code")
    prices = src.optional("price_master", PRICE).where(
        (F.col("Group_Id") == BASE_PRICE_GROUP) & (F.col("Product_Uom_Id") == codes.uom_piece)
    ).select("Product_Id", "Instance", "Price")
    lines = with_lines(heads, lines_of(src.optional("van_stock_proposal_detail", PROPOSAL_LINE), due, key), key)
    lines = (
        lines.join(products, ["Product_Id", "Instance"], "left")
        .join(levels, ["Product_Level_Id", "Instance"], "left")
        .join(prices, ["Product_Id", "Instance"], "left")
    )
    pieces = F.col("Modified_Qty").cast("bigint") * F.col("Uom_Conversion_Qty")
    return lines.select(
        F.to_date("Date").alias("date"),
        F.col("Sales_Center_Code").alias("centre_code"),
        F.col("User_Code").alias("seller_code"),
        F.col("Route_Code").alias("route_code"),
        F.col("Product_Code").alias("product_code"),
        F.col("Submitted_Date").alias("submitted_date"),
        F.col("Reference_No").alias("reference_no"),
        pieces.alias("pieces"),
        F.when(F.col("Level_Code") == "SKU", "PIECE").otherwise(F.col("Level_Code")).alias("unit"),
        F.round("Price", 2).alias("base_price"),
        F.round(pieces * F.col("Price"), 2).alias("value"),
        F.col("Cost_Center").alias("cost_centre"),
        F.col("Instance").alias("instance"),
        F.to_date("Delivery_Date").alias("delivery_date"),
    )


def proposals_submitted(src: Sources, day: dt.date) -> DataFrame:
    return proposals(src, day, "S")


def proposals_approved(src: Sources, day: dt.date) -> DataFrame:
    return proposals(src, day, "A")


def daily_targets(src: Sources, day: dt.date) -> DataFrame:
    """Targets that start on ``day``, by route, with the indicator's code.  A target of
    an unknown route or indicator keeps its row."""
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    routes = src.table("route").select("Route_Id", "Sales_Center_Id", "Instance", "Route_Code").join(centres, ["Sales_Center_Id", "Instance"], "left")
    # The indicator's code must be as active as the target itself.
    indicators = src.table("list_value").where(F.col("Lov_Type") == "TARGET_PARAMETERS").select(
        F.col("Lov_Id").alias("Target_Type_Id"), "Instance", "Active", F.col("Lov_Code").alias("indicator")
    ).distinct()
    heads = (
        src.optional("target_header", TARGET).join(indicators, ["Target_Type_Id", "Instance", "Active"], "left")
        .join(routes, ["Route_Id", "Instance"], "left")
        .select("Target_Header_Id", "Instance", "Sales_Center_Code", "Route_Code", "indicator", F.to_date("Created_Date").alias("created_date"))
    )
    due = src.optional("target_detail", TARGET_LINE).where(on_day("Effective_From", day))
    return due.join(heads, ["Target_Header_Id", "Instance"], "left").select(
        F.col("Target_Detail_Id").alias("target_id"),
        F.col("Sales_Center_Code").alias("centre_code"),
        F.col("Route_Code").alias("route_code"),
        "indicator",
        F.col("Target").alias("target"),
        F.col("Active").alias("active"),
        F.col("Created_By").alias("created_by"),
        "created_date",
        F.col("Modified_By").alias("modified_by"),
        F.col("Modified_Date").alias("modified_date"),
        F.col("Instance").alias("instance"),
        F.to_date("Effective_From").alias("target_date"),
    )
