"""Daily fact datasets built from the van-load, order and credit tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.aggregates import bucket_pick, bucket_sum, dedupe, latest_per_key
from depotflow.operators.filters import active, on_day
from depotflow.operators.joins import lines_of, with_lines
from depotflow.sources.tables import Sources

VAN_LOAD_COLUMNS = (
    "sc_code", "route_code", "reference_no", "date", "transaction",
    "product_code", "short_description", "tray", "bag", "piece", "load_value",
)


def line_totals(lines: DataFrame) -> DataFrame:
    """Load lines summed per (document, tenant, product, unit) before any join.

    Every line of such a group meets the same product and unit rows, so the
    fact's sums are unchanged (a group's sum is NULL only when all its
    quantities are).  The partial aggregate folds repeated lines map-side,
    and a document can then hold at most products x units rows however
    many lines it has, so no document concentrates in one join task.
    """
    return lines.groupBy("Van_Load_Header_Id", "Instance", "Product_Id", "Load_Uom_Id").agg(
        F.sum("Load_Qty").alias("Load_Qty"), F.sum("Load_Value").alias("Load_Value")
    )


def van_load_lines(src: Sources, headers: DataFrame, codes: Codes = CODES, lines: DataFrame | None = None) -> DataFrame:
    """Accepted van-load headers joined to everything the load facts show.

    ``headers`` is the already-filtered van_load_header slice.  Each header
    row (a repeated copy counts again) is joined within its tenant to its
    centre, route (route and centre), the app users with that id at that
    centre, its lines (summed per SKU and unit first, see ``line_totals``),
    the line's SKU and the unit's code row.  Every join is
    a left join: a missing match gives NULLs, several matches repeat the
    line.  The code lists and masters are broadcast by the planner (they are
    small at every scale); the header slice and the lines meet on
    (header id, tenant) - a shuffle join at scale, so for a few headers give
    their own ``lines`` (see ``lines_of``).
    """
    centres = (
        src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    )
    routes = (
        src.table("route").select("Route_Id", "Sales_Center_Id", "Instance", "Route_Code")
    )
    users = src.table("app_user").select("User_Id", "Sales_Center_Id", "Instance")
    skus = (
        src.table("product")
        .where(F.col("Product_Level_Id") == codes.level_sku)
        .select("Product_Id", "Instance", "Product_Code", "Short_Description")
    )
    units = (
        src.table("list_value")
        .where(F.col("Lov_Type") == "PRODUCT_UOM")
        .select(F.col("Lov_Id").alias("Load_Uom_Id"), "Lov_Code", "Lov_name", "Instance")
        .distinct()
    )
    lines = line_totals(lines if lines is not None else src.table("van_load_detail"))
    h = headers.select(
        "Van_Load_Header_Id", "Sales_Center_Id", "Route_Id", "User_Id",
        "Reference_No", "Date", "Submitted_Date", "Instance",
    )
    return (
        h.join(centres, ["Sales_Center_Id", "Instance"], "left")
        .join(routes, ["Route_Id", "Sales_Center_Id", "Instance"], "left")
        .join(users, ["User_Id", "Sales_Center_Id", "Instance"], "left")
        .join(lines, ["Van_Load_Header_Id", "Instance"], "left")
        .join(skus, ["Product_Id", "Instance"], "left")
        .join(units, ["Load_Uom_Id", "Instance"], "left")
    )


# Grain of the van-load fact: one load document (as its raw header stamps) and SKU.
VAN_LOAD_GRAIN = (
    "Sales_Center_Code", "Route_Code", "Reference_No", "Date",
    "Submitted_Date", "Product_Code", "Short_Description",
)


def van_load_sums(joined: DataFrame, codes: Codes = CODES, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Tray, bag and piece quantities and value per fact grain (plus
    ``extra_keys``), in source column names."""
    tray, bag, piece = codes.van_load_units
    return joined.groupBy(*extra_keys, *VAN_LOAD_GRAIN).agg(
        bucket_sum("Lov_name", tray, "Load_Qty").alias("tray"),
        bucket_sum("Lov_name", bag, "Load_Qty").alias("bag"),
        bucket_sum("Lov_name", piece, "Load_Qty").alias("piece"),
        F.sum("Load_Value").alias("load_value"),
    )


def roll_up_sums(partial: DataFrame) -> DataFrame:
    """Add up partial sums (for example per header) to the fact grain.  A
    partial sum is NULL only when all its terms were, so the total is NULL
    exactly when every term is."""
    return partial.groupBy(*VAN_LOAD_GRAIN).agg(
        *[F.sum(c).alias(c) for c in ("tray", "bag", "piece", "load_value")]
    )


def van_load_shape(summed: DataFrame) -> DataFrame:
    """Output names and types of the van-load fact."""
    return summed.select(
        F.col("Sales_Center_Code").alias("sc_code"),
        F.col("Route_Code").alias("route_code"),
        F.col("Reference_No").alias("reference_no"),
        F.to_date("Date").alias("date"),
        F.col("Submitted_Date").alias("transaction"),
        F.col("Product_Code").alias("product_code"),
        F.col("Short_Description").alias("short_description"),
        F.col("tray").cast("bigint").alias("tray"),
        F.col("bag").cast("bigint").alias("bag"),
        F.col("piece").cast("bigint").alias("piece"),
        F.col("load_value").cast("decimal(28,4)").alias("load_value"),
    )


def van_load_totals(joined: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Tray, bag and piece quantities and value per load document and SKU.

    Grouping keeps the raw header timestamp and submit time, so two
    documents that share a reference number on one day stay apart.
    """
    return van_load_shape(van_load_sums(joined, codes))


def accepted_status(codes: Codes = CODES):
    """Status exactly ``A`` (no trimming, no case folding)."""
    return F.col("Status") == codes.load_accepted


def accepted_headers(src: Sources, day: dt.date | None, codes: Codes = CODES) -> DataFrame:
    """Van-load headers with status exactly ``A`` (on ``day`` if given)."""
    h = src.table("van_load_header").where(accepted_status(codes))
    if day is not None:
        h = h.where(on_day("Date", day))
    return h


def van_loads(src: Sources, day: dt.date, codes: Codes = CODES) -> DataFrame:
    """Trays, bags and pieces of each SKU on each van load accepted on ``day``."""
    heads = accepted_headers(src, day, codes)
    lines = lines_of(src.table("van_load_detail"), heads, ["Van_Load_Header_Id", "Instance"])
    return van_load_totals(van_load_lines(src, heads, codes, lines), codes)


def van_loads_all_days(src: Sources, codes: Codes = CODES) -> DataFrame:
    """The van-load fact for every day at once (a backfill)."""
    return van_load_totals(van_load_lines(src, accepted_headers(src, None, codes), codes), codes)


# -- credit invoices -----------------------------------------------------------


def newest_invoice_versions(src: Sources) -> DataFrame:
    """Newest version of every credit invoice per tenant and number.

    Versions with a NULL stamp lose to any stamped one.  The pick happens
    before the active test, so an inactive newest version hides the invoice.
    """
    return latest_per_key(src.table("retailer_due_payment"), ["Instance", "Invoice_Header_No"], "Update_date")


def credit_balances(src: Sources, storeday: dt.date) -> DataFrame:
    """Snapshot of open credit: the newest version of each active invoice on
    an active route of an active depot that has an active seller mapped,
    with paid amounts, commissions and balance, stamped ``storeday``."""
    inv = newest_invoice_versions(src).where(active())
    centres = (
        src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    )
    routes = (
        src.table("route").where(active()).select(
            "Route_Id", "Sales_Center_Id", "Instance", "Route_Code", F.col("Active").alias("route_active")
        )
    )
    sellers = src.table("app_user").where(active()).select(F.col("User_Id").alias("Seller_Id"), "Instance")
    staffed = (
        src.table("user_route_mapping")
        .join(sellers, ["Seller_Id", "Instance"], "left_semi")
        .select("Route_Id", "Sales_Center_Id", "Instance")
        .distinct()
    )
    shops = (
        src.table("retailer").select("Retailer_Id", "Instance", "Retailer_Code", "Retailer_Name").distinct()
    )
    rows = (
        inv.join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .join(routes, ["Route_Id", "Sales_Center_Id", "Instance"], "inner")
        .join(staffed, ["Route_Id", "Sales_Center_Id", "Instance"], "left_semi")
        .join(shops, ["Retailer_Id", "Instance"], "left")
    )
    return rows.select(
        F.col("Instance").alias("instance"),
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.col("Route_Code").alias("route_code"),
        "route_active",
        F.col("Retailer_Code").alias("retailer_code"),
        F.col("Retailer_Name").alias("retailer_name"),
        F.concat(F.lit("#"), F.col("Invoice_Header_No")).alias("invoice_no"),
        F.to_date("Invoice_Date").alias("invoice_date"),
        F.col("Invoice_Amount").alias("invoice_amount"),
        F.col("Paid_Amount").alias("receipt_amount"),
        F.col("Pesito_Credit_Amount").alias("pending_commissions"),
        F.col("Visit_Count").alias("visit_number"),
        F.col("Pesito_Commission_Amount").alias("paid_commission_only"),
        (F.col("Paid_Amount") + F.col("Pesito_Commission_Amount")).alias("paid_with_commission"),
        (F.col("Balance_Amount") - F.col("Pesito_Credit_Amount")).alias("credit_balance"),
        F.col("Paid_Amount").alias("accumulated_paid_amount"),
        F.lit(storeday).alias("storeday"),
    )


# -- pre-sale orders -------------------------------------------------------------

PRESALE_ORDER_KEY = ("instance", "order_number", "product_code", "date")


def presale_orders(src: Sources, day: dt.date, today: dt.date, codes: Codes = CODES) -> DataFrame:
    """Order lines of pre-sale sellers placed on or after ``day`` or due on
    or after ``today`` (with a delivery date), one row per
    (tenant, order number, product, order date)."""
    from depotflow.plans.masters import product_hierarchy

    hdr = src.table("sales_order_header").where(
        F.col("Delivery_Date").isNotNull()
        & ((F.col("Date") >= _midnight(day)) | (F.col("Delivery_Date") >= _midnight(today)))
    )
    presellers = (
        src.table("app_user")
        .where(active() & (F.col("User_Type_Id") == codes.seller_presale))
        .select("User_Id", "Instance")
    )
    centres = (
        src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    )
    routes = src.table("route").where(active()).select("Route_Id", "Instance", "Route_Code")
    shops = (
        src.table("retailer").where(active()).select("Retailer_Id", "Instance", "Retailer_Code")
    )
    lines = src.table("sales_order_detail").select(
        "Sales_Order_Header_Id", "Instance", "Product_Id", "Uom_Id", "Qty", "Replacement_Quantity",
        "Unit_Price", "Line_Value",
    )
    skus = (
        src.table("product")
        .where(active() & (F.col("Product_Level_Id") == codes.level_sku))
        .select("Product_Id", "Instance", "Product_Code")
    )
    companies = (
        product_hierarchy(src, codes)
        .where(F.col("active"))
        .select(F.col("product_id").alias("Product_Id"), F.col("instance").alias("Instance"), "company_code")
    )
    units = (
        src.table("list_value")
        .where((F.col("Lov_Type") == "PRODUCT_UOM") & active())
        .select(F.col("Lov_Id").alias("Uom_Id"), "Instance", F.col("Lov_Code").alias("uom"))
    )
    lines = lines_of(lines, hdr, ["Sales_Order_Header_Id", "Instance"])
    rows = (
        with_lines(
            hdr.join(presellers, ["User_Id", "Instance"], "inner")
            .join(centres, ["Sales_Center_Id", "Instance"], "left")
            .join(routes, ["Route_Id", "Instance"], "left")
            .join(shops, ["Retailer_Id", "Instance"], "left"),
            lines,
            ["Sales_Order_Header_Id", "Instance"],
        )
        .join(skus, ["Product_Id", "Instance"], "left")
        .join(companies, ["Product_Id", "Instance"], "left")
        .join(units, ["Uom_Id", "Instance"], "left")
    )
    out = rows.select(
        F.col("Instance").alias("instance"),
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.col("Route_Code").alias("route_code"),
        F.col("Retailer_Code").alias("retailer_code"),
        F.col("Order_Number").alias("order_number"),
        F.col("Product_Code").alias("product_code"),
        "uom",
        F.col("Qty").cast("int").alias("qty"),
        F.col("Replacement_Quantity").cast("int").alias("rqty"),
        F.to_date("Date").alias("date"),
        F.to_date("Delivery_Date").alias("delivery_date"),
        "company_code",
        F.col("Unit_Price").cast("float").alias("unit_price"),
        F.col("Line_Value").cast("float").alias("line_value"),
    )
    return dedupe(out, list(PRESALE_ORDER_KEY))


# -- cost-centre orders ----------------------------------------------------------


def cost_centre_orders(src: Sources, day: dt.date, codes: Codes = CODES) -> DataFrame:
    """Active orders of ``day`` on active routes of the cost centre, one row
    per order line and matching product and unit row, with the quantity in
    a tray, bag or piece column."""
    tray, bag, piece = codes.order_units
    hdr = src.table("sales_order_header").where(active() & on_day("Date", day))
    centres = (
        src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    )
    routes = (
        src.table("route")
        .where(active() & (F.col("Cost_Center") == codes.cost_centre))
        .select("Route_Id", "Sales_Center_Id", "Instance", "Route_Code")
    )
    lines = src.table("sales_order_detail").select(
        "Sales_Order_Header_Id", "Instance", "Product_Id", "Uom_Id", "Qty", "Line_Value",
        F.col("Active").alias("line_active"),
    )
    products = (
        src.table("product").select(
            "Product_Id", "Instance", F.col("Active").alias("line_active"), "Product_Code",
            "Short_Description", "Bar_Code",
        )
    )
    units = (
        src.table("list_value").select(
            F.col("Lov_Id").alias("Uom_Id"), "Instance", F.col("Active").alias("line_active"), "Lov_name"
        )
    )
    orders = (
        hdr.join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .join(routes, ["Route_Id", "Sales_Center_Id", "Instance"], "inner")
    )
    lines = lines_of(lines, hdr, ["Sales_Order_Header_Id", "Instance"])
    rows = (
        with_lines(orders, lines, ["Sales_Order_Header_Id", "Instance"])
        .join(products, ["Product_Id", "Instance", "line_active"], "left")
        .join(units, ["Uom_Id", "Instance", "line_active"], "left")
        .join(shop_labels(src, orders), ["Retailer_Id", "Instance"], "left")
    )
    return rows.select(
        F.col("Sales_Center_Code").alias("sc_code"),
        F.col("Route_Code").alias("route_code"),
        F.to_date("Date").alias("order_date"),
        F.to_date("Delivery_Date").alias("delivery_date"),
        F.col("Order_Number").alias("order_number"),
        "retailer_code",
        "retailer_name",
        F.col("Product_Code").alias("product_code"),
        F.concat(F.col("Short_Description"), F.lit(" "), F.col("Bar_Code")).alias("product_label"),
        F.col("Line_Value").alias("amount"),
        bucket_pick("Lov_name", tray, "Qty").alias("tray"),
        bucket_pick("Lov_name", bag, "Qty").alias("bag"),
        bucket_pick("Lov_name", piece, "Qty").alias("piece"),
    )


def shop_labels(src: Sources, orders: DataFrame) -> DataFrame:
    """Greatest code and greatest name (each on its own) of the active shop
    rows of each (shop id, tenant) that have an active channel code row,
    for the shops of ``orders`` only."""
    wanted = orders.select("Retailer_Id", "Instance").distinct()
    channels = (
        src.table("list_value").where(active()).select(F.col("Lov_Id").alias("Format_Channel_Id"), "Instance").distinct()
    )
    return (
        src.table("retailer")
        .where(active())
        .join(wanted, ["Retailer_Id", "Instance"], "left_semi")
        .join(channels, ["Format_Channel_Id", "Instance"], "left_semi")
        .groupBy("Retailer_Id", "Instance")
        .agg(F.max("Retailer_Code").alias("retailer_code"), F.max("Retailer_Name").alias("retailer_name"))
    )


def _midnight(d: dt.date):
    return F.lit(dt.datetime(d.year, d.month, d.day))
