"""Where discounts and product groups apply: channels, locations and segments.

A group's members of each kind combine freely, so a few large groups can make most of
the rows.  Their products are dealt to all tasks before locations and segments
multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active
from depotflow.operators.joins import decode, gathered, shuffle_tasks, with_lines
from depotflow.sources.tables import Sources

DISCOUNT = "Record_Id bigint, Level_Id bigint, Discount_Code string, Instance string, Active boolean"
DISCOUNT_LINE = "Discount_Header_Id bigint, Product_Id bigint, Effective_From timestamp_ntz, Instance string, Active boolean"
DISCOUNT_MAPPING = (
    "Discount_Header_Id bigint, District_Id bigint, Channel_Id bigint, Retailer_Id bigint, Instance string, Active boolean, "
    "Modified_Date timestamp_ntz"
)
CHANNEL = "Lov_Id bigint, Lov_Parent_Id bigint, Lov_Code string, Instance string, Active boolean"
LOCATION = "Location_Id bigint, Location_Parent_Id bigint, Location_Code string, Instance string, Active boolean"
GROUP = "Group_Id bigint, Group_Header_Id bigint, Group_Type_Id bigint, Group_Code string, Group_Name string, Instance string, Active boolean"
GROUP_HEADER = "Group_Header_Id bigint, Group_Header_Type_Id bigint, Instance string"
GROUP_PRODUCT = (
    "Group_Id bigint, Product_Id bigint, Product_Level_Id bigint, Effective_From timestamp_ntz, Effective_To timestamp_ntz, Instance string"
)
GROUP_CHANNEL = "Group_Id bigint, Channel_Type_Id bigint, Channel_Id bigint, Instance string"

# Discounts that started in these years are closed, whatever their flags say.
CLOSED_YEARS = tuple(range(2016, 2022))
# Group headers of product tagging, and the channel types that hold a group's
# locations and its retailer segments.
TAGGING_HEADERS = (3, 4)
LOCATION_TYPES = (6647, 6575)
SEGMENT_TYPES = (6646, 6574)


def bill_discount_scope(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Channels and districts that each discount on whole bills reaches, distinct.

    A discount counts if it has an active detail on an active SKU.  It is mapped,
    by active shops, to a channel and a location, and reaches the active ones right
    below these.  Shops are many and places few, so mappings are reduced to
    distinct places before they are expanded.
    """
    channels = src.optional("channel_master", CHANNEL).where(active()).select(
        F.col("Lov_Parent_Id").alias("Channel_Id"), "Instance", F.col("Lov_Code").alias("format_channel_code")
    )
    locations = src.optional("location", LOCATION).where(active()).select(
        F.col("Location_Parent_Id").alias("District_Id"), "Instance", F.col("Location_Code").alias("location_code")
    )
    return (
        bill_discount_places(src, DISCOUNT_MAPPING, codes)
        .join(channels.distinct(), ["Channel_Id", "Instance"])
        .join(locations.distinct(), ["District_Id", "Instance"])
        .select("discount_code", "format_channel_code", "location_code", F.col("Instance").alias("instance"), F.col("Modified_Date").alias("modified_date"))
        .distinct()
    )


def bill_discount_places(src: Sources, mapping: str, codes: Codes = CODES) -> DataFrame:
    """Distinct channels and districts that discounts on whole bills are mapped to, with
    the other columns of the ``mapping`` table named in its schema (Spark DDL)."""
    bills = src.table("list_value").where(active() & (F.col("Lov_Code") == "BILL"))
    bills = bills.select(F.col("Lov_Parent_Id").alias("Level_Id"), "Instance")
    skus = src.table("product").where(active() & (F.col("Product_Level_Id") == codes.level_sku)).select("Product_Id", "Instance")
    details = src.optional("discount_details", DISCOUNT_LINE).where(active() & ~F.year("Effective_From").isin(*CLOSED_YEARS))
    details = details.join(skus, ["Product_Id", "Instance"], "left_semi").select(F.col("Discount_Header_Id").alias("Record_Id"), "Instance")
    discounts = (
        src.optional("discount_header", DISCOUNT).where(active())
        .join(bills, ["Level_Id", "Instance"], "left_semi")
        .join(details, ["Record_Id", "Instance"], "left_semi")
        .select(F.col("Record_Id").alias("Discount_Header_Id"), "Instance", F.col("Discount_Code").alias("discount_code"))
        .distinct()
    )
    shops = src.table("retailer").where(active()).select("Retailer_Id", "Instance")
    places = (
        src.optional("discount_apply_mapping", mapping).where(active())
        .join(shops, ["Retailer_Id", "Instance"], "left_semi")
        .drop("Retailer_Id")
        .distinct()
    )
    return places.join(discounts, ["Discount_Header_Id", "Instance"])


def segment_sku_tags(src: Sources) -> DataFrame:
    """Product tagging groups: each product with each tagged location and retailer
    segment of its group, sorted.  A group without products, locations or segments
    keeps its rows, with NULLs there."""
    codes = src.table("list_value")
    key = ["Group_Id", "Instance"]
    groups = src.optional("group", GROUP).where(
        active() & (F.col("Group_Type_Id") == 0) & F.col("Group_Header_Id").isin(*TAGGING_HEADERS)
    )
    groups = groups.join(src.optional("group_header", GROUP_HEADER), ["Group_Header_Id", "Instance"], "left")
    groups = decode(groups, codes, "Group_Header_Type_Id", "PRODUCT_TAGGING", {"Lov_Code": "tagging_type"})
    groups = groups.select(*key, F.col("Group_Code").alias("group_code"), F.col("Group_Name").alias("group_name"), "tagging_type")
    described = src.table("product").select(
        "Product_Id", "Product_Level_Id", "Instance", F.col("Product_Code").alias("product_code"), F.col("Full_Description").alias("product_name")
    )
    products = src.optional("product_group_mapping", GROUP_PRODUCT).join(described, ["Product_Id", "Product_Level_Id", "Instance"], "left")
    products = products.select(
        *key, "product_code", "product_name", F.col("Effective_From").alias("effective_from"), F.col("Effective_To").alias("effective_to")
    )
    mapped = src.optional("group_channel_mapping", GROUP_CHANNEL)
    named = src.optional("location", LOCATION).select(F.col("Location_Id").alias("Channel_Id"), "Instance", F.col("Location_Code").alias("location"))
    locations = mapped.where(F.col("Channel_Type_Id").isin(*LOCATION_TYPES)).join(named, ["Channel_Id", "Instance"], "left")
    segments = decode(
        mapped.where(F.col("Channel_Type_Id").isin(*SEGMENT_TYPES)), codes, "Channel_Id", "RETAILER_SEGMENT_TYPE", {"Lov_Code": "segment"}
    )
    rows = with_lines(groups, products, key)
    rows = rows.join(gathered(locations.select(*key, "location"), key, "locations"), key, "left")
    rows = rows.join(gathered(segments.select(*key, "segment"), key, "segments"), key, "left")
    # Products are in order across tasks before they are multiplied, and each task sorts its own rows.
    rows = rows.repartitionByRange(shuffle_tasks(src.spark), "group_code", "product_code")
    rows = rows.select("*", F.inline_outer("locations")).select("*", F.inline_outer("segments"))
    return rows.select(
        "group_code",
        "group_name",
        "product_code",
        "product_name",
        "effective_from",
        "effective_to",
        "location",
        "segment",
        "tagging_type",
        F.col("Instance").alias("instance"),
    ).sortWithinPartitions("group_code", "product_code", "location")
