"""Facts of the day in the field: shop visits, trip settlements and their
payments, van unloads, and goods received at the depots.

Their documents come from raw tables that a folder may lack; the fact then has
no rows.  Lines meet their documents after the day filter, so a run moves one
day (or the last 30) of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.scalars import pack_split
from depotflow.operators.filters import active, on_day, trailing_days
from depotflow.operators.joins import lines_of
from depotflow.sources.tables import Sources

VISIT = (
    "Trip_Id bigint, Sales_Center_Id bigint, Route_Id bigint, Retailer_Id bigint, Visit_Date timestamp_ntz, "
    "Entry_Time timestamp_ntz, Exit_Time timestamp_ntz, Latitude double, Longitude double, Instance string"
)
TRIP = (
    "Trip_Id bigint, Trip_Record_Id bigint, Sales_Center_Id bigint, Route_Id bigint, Status string, "
    "Mobile_Date timestamp_ntz, Created_Date timestamp_ntz, Instance string, Active boolean"
)
TRIP_END = "Sales_Center_Id bigint, Route_Id bigint, Trip_End timestamp_ntz, Instance string"
STOCK_SETTLEMENT = (
    "Trip_Record_Id bigint, Route_Stock_Settlement_Header_Id bigint, Total_Variance_Amount decimal(18,4), "
    "Instance string, Active boolean"
)
CASH_SETTLEMENT = (
    "Route_Stock_Settlement_Header_Id bigint, Route_Cash_Settlement_Header_Id bigint, Date timestamp_ntz, "
    "Amount decimal(18,4), Instance string, Active boolean"
)
# The received amount's column is misspelt in the raw table.
PAYMENT = (
    "Route_Cash_Settlement_Header_Id bigint, Payment_Type_Id bigint, amount decimal(18,4), "
    "acutal_amount decimal(18,4), variance_amount decimal(18,4), Instance string, Active boolean"
)
UNLOAD = "Trip_Id bigint, Van_Unload_Header_Id bigint, Instance string"
UNLOAD_LINE = "Van_UnLoad_Header_Id bigint, Product_Id bigint, reason_id bigint, unload_qty bigint, Instance string"
RECEIPT = "ASN_Header_Id bigint, Sales_Center_Id bigint, ASN_Date timestamp_ntz, ASN_No string, Instance string"
RECEIPT_LINE = (
    "ASN_Header_Id bigint, Product_Id bigint, Actual_Qty int, Received_Qty int, Damaged_Qty int, Excess_Qty int, "
    "Missed_Qty int, Instance string"
)

# Payment methods that settlements are reported by, as the code list names them.
PAYMENT_METHODS = (
    "Efectivo",
    "Cheques",
    "Transferencias Electrónicas",
    "Crédito AR",
    "Crédito Pesito",
    "Compra de Producto",
)
# Unload reasons, by the quantity they count to.
UNLOAD_REASONS = {"fresh_qty": 0, "cold_qty": 1035, "damaged_qty": 1003, "non_salable_qty": 1002}
SETTLED_DAYS = 30
# Status text of a route day that was synchronised but never closed.
UNCLOSED = "Sincronización sin cierre de día"

TRIP_KEY = ("trip_id", "sales_center_code", "created_on")
PAYMENT_KEY = ("sales_center_code", "route_code", "created_date", "payment_method", "created_on")


def _centres(src: Sources, *more: str) -> DataFrame:
    return src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code", "Sales_Center_Name", *more)


def _routes(src: Sources, *more: str) -> DataFrame:
    return src.table("route").select("Route_Id", "Instance", "Route_Code", "Route_Name", *more)


def _sellers(src: Sources) -> DataFrame:
    """Codes of the sellers mapped to each route (the user's code where the
    employee table is missing)."""
    mapped = src.table("user_route_mapping").select("Route_Id", "Instance", "Seller_Id").distinct()
    if src.has("employee_master"):
        people = src.table("employee_master").select(F.col("Own_Route_Id").alias("Seller_Id"), "Instance", F.col("Employee_Code").alias("seller"))
    else:
        people = src.table("app_user").select(F.col("User_Id").alias("Seller_Id"), "Instance", F.col("User_Code").alias("seller"))
    return mapped.join(people.distinct(), ["Seller_Id", "Instance"], "left").drop("Seller_Id")


def visits(src: Sources, day: dt.date) -> DataFrame:
    """Shop visits of ``day`` on routes with a mapped seller, distinct; a visit
    repeats for each seller of its route."""
    shops = src.table("retailer").select("Retailer_Id", "Instance", "Retailer_Code").distinct()
    return (
        src.optional("retailer_visit_header", VISIT).where(on_day("Visit_Date", day))
        .join(_centres(src), ["Sales_Center_Id", "Instance"])
        .join(_routes(src), ["Route_Id", "Instance"])
        .join(_sellers(src), ["Route_Id", "Instance"])
        .join(shops, ["Retailer_Id", "Instance"])
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("Route_Code").alias("route_code"),
            "seller",
            F.col("Retailer_Code").alias("retailer_code"),
            F.col("Trip_Id").alias("trip_id"),
            F.to_date("Visit_Date").alias("visit_date"),
            F.col("Entry_Time").alias("time_in"),
            F.col("Exit_Time").alias("time_out"),
            F.col("Latitude").alias("latitude"),
            F.col("Longitude").alias("longitude"),
            F.col("Instance").alias("instance"),
        )
        .distinct()
    )


def unclosed_route_days(src: Sources, day: dt.date) -> DataFrame:
    """Active routes and days of the last 30 on which a shop was visited, but no trip
    of the route ended on the day the visit did; distinct.  A visit without an end
    counts as unclosed."""
    place = ["Sales_Center_Id", "Route_Id", "Instance"]
    days = src.optional("retailer_visit_header", VISIT).where(trailing_days("Visit_Date", day, SETTLED_DAYS)).select(
        *place, F.to_date("Visit_Date").alias("visit_date"), F.to_date("Exit_Time").alias("ended")
    )
    ends = src.optional("trip", TRIP_END).where(trailing_days("Trip_End", day, SETTLED_DAYS)).select(*place, F.to_date("Trip_End").alias("ended"))
    running = src.table("route").where(active()).select(*place, "Route_Code", "Route_Name")
    return (
        days.distinct().join(ends, [*place, "ended"], "left_anti")
        .join(_centres(src), ["Sales_Center_Id", "Instance"])
        .join(running, place)
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("Sales_Center_Name").alias("sales_center_name"),
            F.col("Route_Code").alias("route_code"),
            F.col("Route_Name").alias("route_name"),
            "visit_date",
            F.lit(UNCLOSED).alias("status"),
            F.col("Instance").alias("instance"),
        )
        .distinct()
    )


def _settled_trips(src: Sources, day: dt.date) -> DataFrame:
    """Trips created in the last 30 days with their settlements; all joined rows
    share the trip's tenant and active flag."""
    same = ["Instance", "Active"]
    return (
        src.optional("trip", TRIP).where(trailing_days("Created_Date", day, SETTLED_DAYS))
        .join(src.optional("route_stock_settlement_header", STOCK_SETTLEMENT), ["Trip_Record_Id", *same], "left")
        .join(src.optional("route_cash_settlement_header", CASH_SETTLEMENT), ["Route_Stock_Settlement_Header_Id", *same], "left")
        .join(_centres(src, "Active"), ["Sales_Center_Id", *same], "left")
        .join(_routes(src, "Active"), ["Route_Id", *same], "left")
        .withColumnsRenamed({"Date": "settled_date", "Amount": "received_total"})
    )


def trip_settlements(src: Sources, day: dt.date) -> DataFrame:
    """Trips of the last 30 days with stock variance and cash received, one row
    per trip, depot and creation day (``TRIP_KEY``); of several settlements the
    newest counts."""
    rows = _settled_trips(src, day).select(
        F.col("Trip_Id").alias("trip_id"),
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.col("Sales_Center_Name").alias("sales_center_name"),
        F.col("Route_Code").alias("route_code"),
        F.col("Route_Name").alias("route_name"),
        F.col("Status").alias("status"),
        F.col("Created_Date").alias("created_date"),
        "settled_date",
        F.col("Total_Variance_Amount").alias("stock_variance"),
        F.col("received_total").alias("cash_received"),
        F.to_date("Created_Date").alias("created_on"),
    )
    return _newest(rows, TRIP_KEY)


def settlement_payments(src: Sources, day: dt.date) -> DataFrame:
    """Expected, received and variance amounts of the last 30 days' trips by
    payment method, one row per ``PAYMENT_KEY``."""
    methods = (
        src.table("list_value").where(F.col("Lov_name").isin(*PAYMENT_METHODS))
        .select(F.col("Lov_Id").alias("Payment_Type_Id"), F.col("Lov_name").alias("payment_method")).distinct()
    )
    rows = (
        _settled_trips(src, day)
        .join(src.optional("route_cash_settlement_detail", PAYMENT), ["Route_Cash_Settlement_Header_Id", "Instance", "Active"])
        .join(methods, "Payment_Type_Id")
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("Sales_Center_Name").alias("sales_center_name"),
            F.col("Route_Code").alias("route_code"),
            F.col("Route_Name").alias("route_name"),
            F.col("Created_Date").alias("created_date"),
            F.col("Status").alias("status"),
            "settled_date",
            "received_total",
            "payment_method",
            F.col("amount").alias("expected"),
            F.col("acutal_amount").alias("received"),
            F.col("variance_amount").alias("variance"),
            F.to_date("Created_Date").alias("created_on"),
        )
    )
    return _newest(rows, PAYMENT_KEY)


def _newest(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the one settled last, then the greatest of the others."""
    rest = ["settled_date", *[c for c in rows.columns if c not in (*key, "settled_date")]]
    best = rows.groupBy(*key).agg(F.max(F.struct(*rest)).alias("best"))
    return best.select([F.col(c) if c in key else F.col(f"best.{c}").alias(c) for c in rows.columns])


def van_unloads(src: Sources, day: dt.date) -> DataFrame:
    """Quantities unloaded on ``day`` by reason, per depot, trip time, route and
    product; a trip without unloads keeps one row of zeros."""
    products = src.table("product").select("Product_Id", "Instance", "Product_Code", "Full_Description")
    lines = src.optional("van_unload_detail", UNLOAD_LINE).withColumnRenamed("Van_UnLoad_Header_Id", "Van_Unload_Header_Id")
    quantities = [
        F.sum(F.when(F.col("reason_id") == reason, F.col("unload_qty")).otherwise(0)).alias(name)
        for name, reason in UNLOAD_REASONS.items()
    ]
    trips = src.optional("trip", TRIP).where(on_day("Mobile_Date", day))
    unloads = lines_of(src.optional("van_unload_header", UNLOAD), trips, ["Trip_Id", "Instance"])
    lines = lines_of(lines, unloads, ["Van_Unload_Header_Id", "Instance"])
    return (
        trips.join(unloads, ["Trip_Id", "Instance"], "left")
        .join(lines, ["Van_Unload_Header_Id", "Instance"], "left")
        .join(_centres(src), ["Sales_Center_Id", "Instance"], "left")
        .join(_routes(src), ["Route_Id", "Instance"], "left")
        .join(products, ["Product_Id", "Instance"], "left")
        .groupBy(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("Mobile_Date").alias("trip_time"),
            F.col("Route_Code").alias("route_code"),
            F.col("Product_Code").alias("product_code"),
            F.col("Full_Description").alias("product_name"),
        )
        .agg(*quantities)
        .withColumn("date", F.to_date("trip_time"))
    )


def goods_receipts(src: Sources, day: dt.date) -> DataFrame:
    """Receipt lines of ``day`` for products with a tray pack, each quantity as
    trays and loose pieces."""
    from depotflow.plans.masters import products

    packs = products(src).where("pack1_size > 0").select(
        F.col("product_id").alias("Product_Id"), F.col("instance").alias("Instance"), "product_code", "product_full_desc", "pack1_size"
    )
    quantities = []
    for name, column in (("expected", "Actual"), ("received", "Received"), ("damaged", "Damaged"), ("extra", "Excess"), ("missing", "Missed")):
        trays, pieces = pack_split(f"{column}_Qty", "pack1_size")
        quantities += [trays.alias(f"{name}_trays"), pieces.alias(f"{name}_pieces")]
    receipts = src.optional("asn_header", RECEIPT).where(on_day("ASN_Date", day))
    lines = lines_of(src.optional("asn_detail", RECEIPT_LINE), receipts, ["ASN_Header_Id", "Instance"])
    return (
        receipts.join(lines, ["ASN_Header_Id", "Instance"])
        .join(_centres(src), ["Sales_Center_Id", "Instance"], "left")
        .join(packs, ["Product_Id", "Instance"])
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.to_date("ASN_Date").alias("receipt_date"),
            F.col("ASN_No").alias("receipt_number"),
            "product_code",
            F.col("product_full_desc").alias("product_name"),
            *quantities,
        )
    )
