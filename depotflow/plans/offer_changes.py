"""Change feeds of prices, taxes, discounts, promotions, product tags and shop terms.

Each reports the rows of its master's scope with the stamps of the row named below.
Where ended offers are out of a master, they are judged on the window's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active
from depotflow.plans import discounts, prices, promotions, scopes, terms
from depotflow.plans.audit import change_records
from depotflow.plans.prices import STAMPS
from depotflow.sources.tables import Sources

Window = tuple[dt.date, dt.date]
ADDRESS = f"Customer_Id bigint, Address_Type_Id bigint, Customer_Type_Id bigint, Instance string, Active boolean, {STAMPS}"


def _records(src: Sources, scoped: DataFrame, module: str, window: Window, code: str, description: str) -> DataFrame:
    return change_records(scoped, src.table("app_user"), module, window, code=code, description=description)


def price_changes(src: Sources, window: Window) -> DataFrame:
    """Piece prices in force (price group / product code; price stamps)."""
    return _records(src, prices.current_prices(src), "M13_PriceMaster", window, "Group_Code", "Product_Code")


def price_scope_changes(src: Sources, window: Window) -> DataFrame:
    """Price groups that apply to a format channel (group code / name; group stamps)."""
    groups = prices.applied_price_groups(src, f"{prices.PRICE_GROUP}, {STAMPS}")
    return _records(src, groups, "M14_PriceMapping", window, "Group_Code", "Group_Name")


def tax_changes(src: Sources, window: Window) -> DataFrame:
    """Taxed products (product code / tax group; stamps of the validity)."""
    return _records(src, prices.taxed_products(src), "M15_TaxGroup", window, "Product_Code", "Tax_Group_Header_Name")


def discount_changes(src: Sources, window: Window) -> DataFrame:
    """Active discounts, ended ones too (discount code / description; own stamps)."""
    return _records(src, discounts.active_discounts(src), "C21_DiscountMaster", window, "Discount_Code", "Description")


def discount_retailer_changes(src: Sources, window: Window) -> DataFrame:
    """Active discounts with their shops (discount code / shop code; discount stamps).
    Mappings of a discount without active lines don't count."""
    lined = src.optional("discount_details", discounts.LINE).where(active()).select(*discounts.KEY)
    heads = discounts.active_discounts(src)
    shops = discounts.on_shops(src, heads.join(lined, list(discounts.KEY), "left_semi"))
    scoped = shops.unionByName(heads.join(lined, list(discounts.KEY), "left_anti"), allowMissingColumns=True)
    return _records(src, scoped, "C22_DiscountMappingRetailer", window, "Discount_Code", "Retailer_Code")


def discount_channel_changes(src: Sources, window: Window, codes: Codes = CODES) -> DataFrame:
    """Bill discounts with the channels below the mapped one (discount code / channel
    code; mapping stamps).  The mapped district must have an active location below it."""
    mapping = f"Discount_Header_Id bigint, District_Id bigint, Channel_Id bigint, Retailer_Id bigint, Instance string, Active boolean, {STAMPS}"
    channels = src.optional("channel_master", scopes.CHANNEL).where(active()).select(F.col("Lov_Parent_Id").alias("Channel_Id"), "Instance", "Lov_Code")
    places = src.optional("location", scopes.LOCATION).where(active()).select(F.col("Location_Parent_Id").alias("District_Id"), "Instance")
    scoped = scopes.bill_discount_places(src, mapping, codes).join(places, ["District_Id", "Instance"], "left_semi").join(channels.distinct(), ["Channel_Id", "Instance"])
    return _records(src, scoped, "C23_DiscountMappingFormat_Channel", window, "discount_code", "Lov_Code")


def promotion_changes(src: Sources, window: Window) -> DataFrame:
    """All promotions, ended and inactive ones too (code / name; own stamps)."""
    return _records(src, promotions.all_promotions(src), "C24_SchemeManagementMaster", window, "Scheme_Code", "Scheme_Name")


def promotion_retailer_changes(src: Sources, window: Window) -> DataFrame:
    """Active, unexpired promotions with their shops (code / shop code; promotion stamps)."""
    scoped = promotions.on_shops(src, window[1]).withColumn("Active", F.lit(True))
    return _records(src, scoped, "C25_SchemeManagementMappingRetailer", window, "Scheme_Code", "Retailer_Code")


def promotion_channel_changes(src: Sources, window: Window) -> DataFrame:
    """Promotions, ended ones too, with their format channels (code / channel code;
    promotion stamps)."""
    scoped = promotions.on_channels(src, promotions.all_promotions(src))
    return _records(src, scoped, "C26_SchemeManagementMappingFormatChannel", window, "Scheme_Code", "format_channel_code")


def retailer_terms_changes(src: Sources, window: Window, codes: Codes = CODES) -> DataFrame:
    """Shops with terms whose invoice address changed (shop code / name; address stamps)."""
    shops = terms.shops_with_terms(src).select(F.col("Retailer_Id").alias("Customer_Id"), "Instance", "Retailer_Code", "Retailer_Name").distinct()
    invoiced = src.optional("address_detail", ADDRESS).where(
        active() & (F.col("Address_Type_Id") == codes.address_invoice) & (F.col("Customer_Type_Id") == codes.customer_retailer)
    )
    return _records(src, invoiced.join(shops, ["Customer_Id", "Instance"]), "M11_RetailerAttribute", window, "Retailer_Code", "Retailer_Name")


def tagging_changes(src: Sources, window: Window) -> DataFrame:
    """Active product tagging groups (group code / name; own stamps)."""
    groups = src.optional("group", f"{scopes.GROUP}, {STAMPS}").where(
        active() & (F.col("Group_Type_Id") == 0) & F.col("Group_Header_Id").isin(*scopes.TAGGING_HEADERS)
    )
    return _records(src, groups, "SegmentSKUTaggingDump", window, "Group_Code", "Group_Name")


OFFER_FEEDS = (
    retailer_terms_changes,
    price_changes,
    price_scope_changes,
    tax_changes,
    discount_changes,
    discount_retailer_changes,
    discount_channel_changes,
    promotion_changes,
    promotion_retailer_changes,
    promotion_channel_changes,
    tagging_changes,
)
