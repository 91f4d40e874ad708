"""Price lists, where they apply, and product taxes.

Prices grow with groups x products and keep every past price; the current ones are
filtered in the scan.  Groups, channels and locations are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active, open_ended
from depotflow.operators.quality import Rule
from depotflow.sources.tables import Sources

STAMPS = "Created_Date timestamp_ntz, Created_By bigint, Modified_Date timestamp_ntz, Modified_By bigint"
PRICE = (
    "Product_Id bigint, Group_Id bigint, Product_Uom_Id bigint, Price decimal(18,4), Effective_From timestamp_ntz, Effective_To timestamp_ntz, "
    f"Update_date timestamp_ntz, Instance string, Active boolean, {STAMPS}"
)
PRICE_GROUP = "Group_Id bigint, Group_Type_Id bigint, Group_Code string, Group_Name string, Instance string, Active boolean"
PRICE_MAPPING = (
    "Price_Apply_Mapping_Id bigint, Price_Group_Id bigint, Apply_Location_Id bigint, Apply_Channel_Id bigint, "
    "Instance string, Active boolean, Created_Date timestamp_ntz, Modified_Date timestamp_ntz"
)
CHANNEL = "Lov_Id bigint, Lov_Type string, Lov_Code string, Lov_name string, Instance string, Active boolean"
PLACE = "Location_Id bigint, Location_Code string, Location_Name string, Instance string, Active boolean"
LEVEL = "Product_Level_Id bigint, Level_Code string, Level_Name string, Instance string, Active boolean"
TAX_GROUP = "Tax_Group_Header_Id bigint, Tax_Group_Header_Name string, Instance string"
TAX_LINE = "Tax_Group_Header_Id bigint, Tax_Apply_Header_Id bigint, Product_Id bigint, Instance string, Active boolean"
TAX_VALIDITY = (
    "Tax_Apply_Header_Id bigint, Tax_Apply_Location_Id bigint, Effective_From timestamp_ntz, Effective_To timestamp_ntz, "
    f"Instance string, {STAMPS}"
)

# Groups of this type hold prices; the one with this code is the fallback of all others.
PRICE_GROUP_TYPE = 820
DEFAULT_GROUP = "Default"

PRICE_RULES = (Rule("valid_price_group", "price_group IS NOT NULL"),)
PRICE_SCOPE_RULES = (Rule("valid_mapping_id", "mapping_id IS NOT NULL"),)
TAX_RULES = (Rule("valid_tax_group", "tax_group IS NOT NULL"),)


def format_channels(src: Sources) -> DataFrame:
    """Format channels, active or not, distinct."""
    return src.optional("channel_master", CHANNEL).where(F.col("Lov_Type") == "FORMAT_CHANNEL_TYPE").select(
        "Lov_Id", "Instance", "Active", F.col("Lov_Code").alias("format_channel_code"), F.col("Lov_name").alias("format_channel_name")
    ).distinct()


def current_prices(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Price rows in force: active, without an end, per piece, for an active product
    in an active price group other than the fallback.  Keeps the rows' stamps."""
    groups = src.optional("group", PRICE_GROUP).where(
        active() & (F.col("Group_Type_Id") == PRICE_GROUP_TYPE) & (F.col("Group_Code") != DEFAULT_GROUP)
    )
    prices = src.optional("price_master", PRICE).where(
        active() & open_ended("Effective_To") & F.col("Price").isNotNull() & (F.col("Product_Uom_Id") == codes.uom_piece)
    )
    products = src.table("product").where(active()).select("Product_Id", "Instance", "Product_Code", "Full_Description")
    return prices.join(groups.select("Group_Id", "Instance", "Group_Code"), ["Group_Id", "Instance"]).join(products, ["Product_Id", "Instance"])


def price_lists(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Piece prices in force by price group and product, sorted."""
    return current_prices(src, codes).select(
        F.col("Group_Code").alias("price_group"),
        F.col("Product_Code").alias("product_code"),
        F.col("Full_Description").alias("product_name"),
        F.col("Effective_From").alias("effective_from"),
        F.col("Price").alias("piece_price"),
        F.col("Update_date").alias("updated"),
        F.col("Instance").alias("instance"),
    ).orderBy("price_group", "product_code")


def applied_price_groups(src: Sources, columns: str = PRICE_GROUP) -> DataFrame:
    """Active mappings of price groups to active format channels, with the given
    columns (Spark DDL) of the group, which may itself be inactive."""
    groups = src.optional("group", columns).where(F.col("Group_Type_Id") == PRICE_GROUP_TYPE)
    mapped = src.optional("price_apply_mapping", PRICE_MAPPING).where(active()).select(
        F.col("Price_Apply_Mapping_Id").alias("mapping_id"), F.col("Price_Group_Id").alias("Group_Id"), F.col("Apply_Channel_Id").alias("Lov_Id"),
        F.col("Apply_Location_Id").alias("Location_Id"), "Instance", F.col("Created_Date").alias("mapped_on"), F.col("Modified_Date").alias("mapping_modified"),
    )
    channels = format_channels(src).where(active()).drop("Active")
    return mapped.join(groups, ["Group_Id", "Instance"]).join(channels, ["Lov_Id", "Instance"])


def price_scope(src: Sources) -> DataFrame:
    """Format channel and location that each price group applies to; ``ALL`` stands
    where a mapping names no location, or an unknown one.  Sorted by mapping."""
    places = src.optional("location", PLACE.replace("Location_Name string, ", "")).select("Location_Id", "Instance", "Location_Code")
    return applied_price_groups(src).join(places, ["Location_Id", "Instance"], "left").select(
        "mapping_id",
        F.col("Group_Code").alias("price_group"),
        F.col("Group_Name").alias("price_group_name"),
        F.coalesce("Location_Code", F.lit("ALL")).alias("location_code"),
        "format_channel_code",
        "format_channel_name",
        F.col("Instance").alias("instance"),
        F.col("mapped_on").alias("created_date"),
        F.col("mapping_modified").alias("modified_date"),
    ).orderBy("mapping_id")


def taxed_products(src: Sources) -> DataFrame:
    """Active applications of tax groups to products, with the validity's stamps."""
    levels = src.optional("product_level", LEVEL).select("Product_Level_Id", "Instance", F.col("Level_Name").alias("product_level"))
    products = src.table("product").select("Product_Id", "Product_Level_Id", "Instance", "Product_Code")
    applied = src.optional("tax_apply_detail", TAX_LINE).where(active())
    return (
        applied.join(src.optional("tax_group_header", TAX_GROUP), ["Tax_Group_Header_Id", "Instance"])
        .join(products, ["Product_Id", "Instance"])
        .join(levels, ["Product_Level_Id", "Instance"])
        .join(src.optional("tax_apply_header", TAX_VALIDITY), ["Tax_Apply_Header_Id", "Instance"], "left")
    )


def product_taxes(src: Sources) -> DataFrame:
    """Tax groups of products by location, with validity dates, distinct."""
    places = src.optional("location", PLACE).select(F.col("Location_Id").alias("Tax_Apply_Location_Id"), "Instance", "Location_Name")
    return taxed_products(src).join(places, ["Tax_Apply_Location_Id", "Instance"], "left").select(
        F.col("Tax_Group_Header_Name").alias("tax_group"),
        F.col("Product_Code").alias("product_code"),
        "product_level",
        F.col("Location_Name").alias("location_name"),
        F.col("Effective_From").alias("effective_from"),
        F.col("Effective_To").alias("effective_to"),
        F.col("Instance").alias("instance"),
    ).distinct()
