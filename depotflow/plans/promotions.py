"""Promotions: what they give, and the channels, locations and shops they reach.

A promotion's mapping rows hold the id of a channel, a location or a shop in one
column; which it is shows only where the id is found.  Mappings to shops are by far
the most.  Channels and locations are few, so the mapping meets them first and only
what is left of it meets the promotions.

Linked rows must have the same ``Active`` flag: an ended promotion keeps the
mappings that ended with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active, unexpired
from depotflow.operators.joins import with_lines
from depotflow.operators.quality import Rule
from depotflow.plans.prices import LEVEL, PLACE, STAMPS, format_channels
from depotflow.sources.tables import Sources

PROMOTION = (
    "Scheme_Id bigint, Scheme_Code string, Scheme_Name string, Scheme_Type string, Effective_From timestamp_ntz, Effective_To timestamp_ntz, "
    f"Instance string, Active boolean, {STAMPS}"
)
APPLIED = "Scheme_Id bigint, Apply_Master_Id bigint, Is_Retailer_Included boolean, Instance string, Active boolean"
PROMOTED_PRODUCT = "Scheme_Id bigint, Product_Id bigint, Instance string, Active boolean"
SLAB = "Scheme_Slab_Id bigint, Scheme_Id bigint, Instance string, Active boolean"
SLAB_QUANTITY = "Scheme_Slab_Id bigint, From_Qty decimal(18,4), Instance string, Active boolean"
KEY = ("Scheme_Id", "Instance", "Active")

PROMOTION_RULES = (Rule("valid_promotion_code", "promotion_code IS NOT NULL"),)


def all_promotions(src: Sources) -> DataFrame:
    return src.optional("scheme", PROMOTION)


def current_promotions(src: Sources, as_of: dt.date) -> DataFrame:
    """Promotions that end on ``as_of`` or later, active or not."""
    return all_promotions(src).where(unexpired("Effective_To", as_of))


def promotions(src: Sources, as_of: dt.date, codes: Codes = CODES) -> DataFrame:
    """Unexpired promotions by active product and slab: the quantity to buy and the
    quantity that is free.  A promotion without products or slabs keeps a row, with
    NULLs there.  Distinct."""
    sku = active() & (F.col("Product_Level_Id") == codes.level_sku)
    levels = src.optional("product_level", LEVEL).where(sku).select(
        "Product_Level_Id", "Instance", F.col("Level_Code").alias("level_code"), F.col("Level_Name").alias("level_name")
    )
    skus = src.table("product").where(sku).select("Product_Id", "Product_Level_Id", "Instance", F.col("Product_Code").alias("product_code"))
    skus = skus.join(levels, ["Product_Level_Id", "Instance"]).withColumn("Active", F.lit(True))
    products = src.optional("scheme_product", PROMOTED_PRODUCT).join(skus, ["Product_Id", "Instance", "Active"], "left")

    slab = ["Scheme_Slab_Id", "Instance", "Active"]
    bought = src.optional("scheme_slab_target", SLAB_QUANTITY).select(*slab, F.col("From_Qty").alias("buy_quantity"))
    free = src.optional("scheme_free_product", SLAB_QUANTITY).select(*slab, F.col("From_Qty").alias("free_quantity"))
    slabs = src.optional("scheme_slab", SLAB).where(active()).join(bought, slab, "left").join(free, slab, "left")

    rows = with_lines(current_promotions(src, as_of), products.select(*KEY, "product_code", "level_code", "level_name").distinct(), KEY)
    rows = with_lines(rows, slabs.select(*KEY, "Scheme_Slab_Id", "buy_quantity", "free_quantity").distinct(), KEY)
    return rows.select(
        F.col("Scheme_Id").alias("promotion_id"),
        F.col("Scheme_Code").alias("promotion_code"),
        F.col("Scheme_Name").alias("promotion_name"),
        F.col("Scheme_Type").alias("promotion_type"),
        F.col("Effective_From").alias("effective_from"),
        F.col("Effective_To").alias("effective_to"),
        "level_code",
        "level_name",
        "product_code",
        "buy_quantity",
        "free_quantity",
        F.col("Active").alias("active"),
        F.col("Instance").alias("instance"),
        F.col("Modified_Date").alias("modified_date"),
    ).distinct()


def _reaching(src: Sources, promoted: DataFrame, targets: DataFrame, target_id: str) -> DataFrame:
    """Promotions joined to the targets (one row each) that they are mapped to."""
    mapped = src.optional("scheme_apply_mapping", APPLIED).select(*KEY, F.col("Apply_Master_Id").alias(target_id)).distinct()
    return promoted.join(mapped.join(targets, [target_id, "Instance", "Active"]), list(KEY))


def on_channels(src: Sources, promoted: DataFrame) -> DataFrame:
    """The given promotions with the format channels they are mapped to."""
    return _reaching(src, promoted, format_channels(src), "Lov_Id")


def promo_channels(src: Sources, as_of: dt.date) -> DataFrame:
    """Format channels that unexpired promotions apply to, distinct."""
    return on_channels(src, current_promotions(src, as_of)).select(
        F.col("Scheme_Code").alias("promotion_code"),
        F.col("Scheme_Name").alias("promotion_name"),
        "format_channel_code",
        "format_channel_name",
        F.col("Instance").alias("instance"),
        F.to_date("Effective_To").alias("effective_to"),
    ).distinct()


def promo_locations(src: Sources, as_of: dt.date) -> DataFrame:
    """Locations that unexpired promotions apply to, distinct.  Only promotions whose
    code also has a format channel count; tenants share their promotion codes, so
    the channel may be the other tenant's."""
    current = current_promotions(src, as_of)
    places = src.optional("location", PLACE).distinct()
    with_channel = on_channels(src, current).select("Scheme_Code")
    return _reaching(src, current, places, "Location_Id").join(with_channel, "Scheme_Code", "left_semi").select(
        F.col("Scheme_Code").alias("promotion_code"),
        F.col("Scheme_Name").alias("promotion_name"),
        F.col("Location_Code").alias("location_code"),
        F.col("Location_Name").alias("location_name"),
        F.col("Instance").alias("instance"),
        F.to_date("Effective_To").alias("effective_to"),
    ).distinct()


def on_shops(src: Sources, as_of: dt.date) -> DataFrame:
    """Active, unexpired promotions with their mapped shops.  A mapping whose id is no
    shop keeps its row, without a shop."""
    mapped = src.optional("scheme_apply_mapping", APPLIED).where(active()).drop("Active").distinct()
    shops = src.table("retailer").select(F.col("Retailer_Id").alias("Apply_Master_Id"), "Instance", "Retailer_Code").distinct()
    current = current_promotions(src, as_of).where(active())
    return mapped.join(current, ["Scheme_Id", "Instance"]).join(shops, ["Apply_Master_Id", "Instance"], "left")


def promo_retailers(src: Sources, as_of: dt.date) -> DataFrame:
    """Shops that active, unexpired promotions include (``True``) or leave out
    (``False``, also where the flag is missing), distinct."""
    return on_shops(src, as_of).select(
        F.col("Scheme_Code").alias("promotion_code"),
        F.col("Retailer_Code").alias("retailer_code"),
        F.when(F.col("Is_Retailer_Included"), "True").otherwise("False").alias("included"),
        F.col("Effective_From").alias("effective_from"),
        F.col("Effective_To").alias("effective_to"),
        F.col("Instance").alias("instance"),
    ).distinct()
