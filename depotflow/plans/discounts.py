"""Discounts: their products and values, and the shops, channels and districts
they are mapped to.

A discount has many dated lines and may be mapped to most shops.  Lines are reduced
to their distinct validity, and mappings to distinct shops or places, before the two
meet, so that the result isn't built from every pair first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.filters import active, unexpired
from depotflow.operators.joins import decode, with_lines
from depotflow.operators.quality import Rule
from depotflow.plans.prices import LEVEL, PLACE, STAMPS, format_channels
from depotflow.sources.tables import Sources

DISCOUNT = f"Record_Id bigint, Discount_Code string, Description string, Discount_Type_Id bigint, Instance string, Active boolean, {STAMPS}"
LINE = (
    "Discount_Header_Id bigint, Product_Id bigint, Min_Discount_Value decimal(18,4), Effective_From timestamp_ntz, Effective_To timestamp_ntz, "
    "Instance string, Active boolean"
)
MAPPING = "Discount_Header_Id bigint, Retailer_Id bigint, District_Id bigint, Channel_Id bigint, Instance string, Active boolean"
KEY = ("Discount_Header_Id", "Instance")

DISCOUNT_RULES = (Rule("valid_discount_code", "discount_code IS NOT NULL"),)


def active_discounts(src: Sources) -> DataFrame:
    """Active discounts with the code of their type and their stamps."""
    heads = src.optional("discount_header", DISCOUNT).where(active()).withColumnRenamed("Record_Id", "Discount_Header_Id")
    return decode(heads, src.table("list_value"), "Discount_Type_Id", "DISCOUNT_TYPE", {"Lov_Code": "discount_type"})


def _current_lines(src: Sources, as_of: dt.date) -> DataFrame:
    return src.optional("discount_details", LINE).where(active() & unexpired("Effective_To", as_of)).drop("Active")


def _mapped(src: Sources, *columns: str) -> DataFrame:
    return src.optional("discount_apply_mapping", MAPPING).where(active()).select(*KEY, *columns).distinct()


def discounts(src: Sources, as_of: dt.date) -> DataFrame:
    """Active discounts by unexpired line: product, product level and the smallest
    discount.  Distinct."""
    levels = src.optional("product_level", LEVEL).where(active()).select(
        "Product_Level_Id", "Instance", F.col("Level_Code").alias("level_code"), F.col("Level_Name").alias("level_name")
    )
    products = src.table("product").where(active()).select("Product_Id", "Product_Level_Id", "Instance", F.col("Product_Code").alias("product_code"))
    lines = _current_lines(src, as_of).join(products, ["Product_Id", "Instance"], "left").join(levels, ["Product_Level_Id", "Instance"], "left")
    return active_discounts(src).join(lines, list(KEY)).select(
        F.col("Discount_Code").alias("discount_code"),
        F.col("Description").alias("description"),
        "level_code",
        "level_name",
        "product_code",
        F.col("Effective_From").alias("effective_from"),
        F.col("Effective_To").alias("effective_to"),
        F.col("Min_Discount_Value").alias("discount"),
        "discount_type",
        F.col("Instance").alias("instance"),
    ).distinct()


def on_shops(src: Sources, dated: DataFrame) -> DataFrame:
    """The given discounts with the codes and names of their active shops.  A discount
    mapped to nothing, or to a closed shop, has a row without a shop."""
    shops = src.table("retailer").where(active()).select("Retailer_Id", "Instance", "Retailer_Code", "Retailer_Name").distinct()
    mapped = _mapped(src, "Retailer_Id").join(shops, ["Retailer_Id", "Instance"], "left")
    return with_lines(dated, mapped.select(*KEY, "Retailer_Code", "Retailer_Name"), KEY)


def discount_retailers(src: Sources, as_of: dt.date) -> DataFrame:
    """Active shops mapped to active, unexpired discounts, distinct."""
    periods = _current_lines(src, as_of).select(*KEY, "Effective_From", "Effective_To").distinct()
    return on_shops(src, active_discounts(src).join(periods, list(KEY))).select(
        F.col("Discount_Code").alias("discount_code"),
        F.col("Description").alias("description"),
        F.col("Effective_From").alias("effective_from"),
        F.col("Effective_To").alias("effective_to"),
        F.col("Retailer_Code").alias("retailer_code"),
        F.col("Retailer_Name").alias("retailer_name"),
        "discount_type",
        F.col("Instance").alias("instance"),
    ).distinct()


def discount_channel_locations(src: Sources, as_of: dt.date) -> DataFrame:
    """Districts of active, unexpired discounts, each with every format channel of the
    discount (NULL where it has none).  Distinct."""
    periods = _current_lines(src, as_of).select(*KEY, "Effective_To").distinct()
    places = src.optional("location", PLACE).where(active()).select(F.col("Location_Id").alias("District_Id"), "Instance", "Location_Code", "Location_Name")
    districts = _mapped(src, "District_Id").join(places.distinct(), ["District_Id", "Instance"]).drop("District_Id")
    # An ended mapping still counts here if its channel has ended too.
    mapped = src.optional("discount_apply_mapping", MAPPING).select(*KEY, F.col("Channel_Id").alias("Lov_Id"), "Active").distinct()
    channels = mapped.join(format_channels(src), ["Lov_Id", "Instance", "Active"]).drop("Lov_Id", "Active").distinct()
    rows = active_discounts(src).join(periods, list(KEY)).join(districts, list(KEY))
    return with_lines(rows, channels, KEY).select(
        F.col("Discount_Code").alias("discount_code"),
        F.col("Description").alias("description"),
        "format_channel_code",
        "format_channel_name",
        "discount_type",
        F.col("Location_Code").alias("location_code"),
        F.col("Location_Name").alias("location_name"),
        F.col("Effective_To").alias("effective_to"),
        F.col("Instance").alias("instance"),
    ).distinct()
