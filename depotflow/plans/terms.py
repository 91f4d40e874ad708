"""Terms that depots grant their shops.

Shops, their addresses and their terms grow together and meet in shuffles on
(retailer, tenant); depots, codes, channels and price groups are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active
from depotflow.operators.joins import decode
from depotflow.operators.quality import Rule
from depotflow.plans.channels import channel_nodes, format_channel_paths
from depotflow.plans.open_items import LEGAL_ENTITY
from depotflow.plans.prices import PRICE_GROUP, PRICE_MAPPING
from depotflow.plans.retailers import ADDRESS_FIELDS, with_address, with_location
from depotflow.sources.tables import Sources

TERMS = (
    "Retailer_Id bigint, Sales_Center_Id bigint, Credit_Period int, Retailer_Type_Id bigint, Invoicing_Provider_Id bigint, "
    "Segment_Type_Id bigint, Instance string, Active boolean"
)
TERMS_RULES = (Rule("valid_retailer_code", "retailer_code IS NOT NULL"), Rule("valid_centre_code", "centre_code IS NOT NULL"))


def shops_with_terms(src: Sources) -> DataFrame:
    """Active terms of active shops at active depots."""
    centres = src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code", "Legal_Enitity_Id")
    shops = src.table("retailer").where(active()).drop("Active")
    terms = src.optional("retailer_distributor_mapping", TERMS).where(active()).drop("Active")
    return terms.join(centres, ["Sales_Center_Id", "Instance"]).join(shops, ["Retailer_Id", "Instance"])


def retailer_terms(src: Sources, codes: Codes = CODES, *, price_key: str = "Zip_Code") -> DataFrame:
    """Credit period, type, invoicing provider, segment, channel, invoice address, price
    group and organisation of each shop at each of its depots, distinct and sorted.

    ``price_key`` is the shop column that holds the id of its price mapping.
    """
    lists = src.table("list_value")
    rows = shops_with_terms(src)
    for column, kind, name in (
        ("Retailer_Type_Id", "RETAILER_TYPE", "retailer_type"),
        ("Invoicing_Provider_Id", "ONSITE_VENDOR", "invoicing_provider"),
        ("Segment_Type_Id", "RETAILER_SEGMENT_TYPE", "segment"),
    ):
        rows = decode(rows, lists, column, kind, {"Lov_Code": name}, active_only=False)
    paths = format_channel_paths(channel_nodes(src)).select(
        "Format_Channel_Id", "Instance", "National_Account_Code", "National_Account_Name", "Format_Channel_Code", "Format_Channel_Name"
    )
    groups = src.optional("group", PRICE_GROUP).select(F.col("Group_Id").alias("Price_Group_Id"), "Instance", "Group_Code", "Group_Name")
    priced = src.optional("price_apply_mapping", PRICE_MAPPING).select(F.col("Price_Apply_Mapping_Id").alias(price_key), "Price_Group_Id", "Instance")
    priced = priced.join(groups, ["Price_Group_Id", "Instance"]).drop("Price_Group_Id")
    owners = src.optional("legal_entity", LEGAL_ENTITY).withColumnRenamed("Legal_Entity_Id", "Legal_Enitity_Id")
    rows = (
        rows.join(paths, ["Format_Channel_Id", "Instance"], "left")
        .join(priced, [price_key, "Instance"], "left")
        .join(owners, ["Legal_Enitity_Id", "Instance"], "left")
    )
    rows = with_address(with_location(rows, src), src, "inv", codes.address_invoice, codes)
    return rows.select(
        F.col("Sales_Center_Code").alias("centre_code"),
        F.col("Retailer_Code").alias("retailer_code"),
        F.col("Retailer_Name").alias("retailer_name"),
        F.coalesce("Credit_Period", F.lit(0)).alias("credit_period"),
        "retailer_type",
        "invoicing_provider",
        "segment",
        F.col("National_Account_Code").alias("national_account_code"),
        F.col("National_Account_Name").alias("national_account_name"),
        F.col("Format_Channel_Code").alias("format_channel_code"),
        F.col("Format_Channel_Name").alias("format_channel_name"),
        "retailer_location_code",
        *[f"inv_{name}" for _, name in ADDRESS_FIELDS],
        F.col("Tax_Number").alias("taxpayer_id"),
        F.col("Group_Code").alias("price_group"),
        F.col("Group_Name").alias("price_group_name"),
        F.col("Legal_Entity_Code").alias("organisation"),
        F.col("Created_Date").alias("created_date"),
        F.col("Modified_Date").alias("modified_date"),
        F.col("Instance").alias("instance"),
    ).distinct().orderBy("centre_code", "retailer_code")
