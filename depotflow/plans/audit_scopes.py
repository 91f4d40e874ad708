"""Change feeds of the route, lead-time, product-sequence and seller masters.

Each feed reuses the scope of its master: a row is reported only while it
is part of the master dataset, with the stamps of the row named below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.filters import active
from depotflow.operators.joins import same_minute_join
from depotflow.plans.audit import PRODUCT_MODULE, change_records
from depotflow.plans.routes import route_types, staffed_routes
from depotflow.sources.tables import Sources


def route_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Routes of the route master (depot code / route code; route stamps)."""
    scoped = staffed_routes(src).select(
        "Sales_Center_Code", "Route_Code", "Active", "Created_By", "Created_Date",
        "Modified_By", "Modified_Date", "Instance",
    )
    return change_records(scoped, src.table("app_user"), "M07_RouteMaster", window,
                          code="Sales_Center_Code", description="Route_Code")


def lead_time_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Routes in the lead-time scope (depot code / route type; route stamps): active
    routes of an active type.  Without the group table every type counts, and is
    shown by its id."""
    centres = src.table("sales_center").where(active() & F.col("Sales_Center_Code").isNotNull()).select(
        "Sales_Center_Id", "Instance", "Sales_Center_Code"
    )
    scoped = (
        src.table("route").where(active() & F.col("Group_Id").isNotNull())
        .join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .withColumn("route_type", F.col("Group_Id").cast("string"))
    )
    if src.has("group"):
        types = route_types(src).where(active()).select("Group_Id", "Instance", "route_type")
        scoped = scoped.drop("route_type").join(types, ["Group_Id", "Instance"])
    return change_records(scoped, src.table("app_user"), "M28_RouteTypeLeadTime", window,
                          code="Sales_Center_Code", description="route_type")


def product_sequence_changes(src: Sources, window: tuple[dt.date, dt.date], codes: Codes = CODES) -> DataFrame:
    """Active SKUs (product code / display sequence as text; product stamps)."""
    scoped = src.table("product").where(active() & (F.col("Product_Level_Id") == codes.level_sku))
    return change_records(scoped, src.table("app_user"), "C20_ProductSequence", window,
                          code="Product_Code", description="Sequence")


def salability_changes(src: Sources, window: tuple[dt.date, dt.date], codes: Codes = CODES) -> DataFrame:
    """Attribute rows of active SKUs (product code / salability label; the
    attribute row's stamps).  A SKU without an attribute row has no stamp to
    fall in the window, so without the attribute table the feed is empty."""
    from depotflow.plans.masters import salability_label

    skus = src.table("product").where(active() & (F.col("Product_Level_Id") == codes.level_sku)).select(
        "Product_Id", "Instance", "Active", "Product_Code"
    )
    if not src.has("product_attributes"):
        scoped = skus.where(F.lit(False)).select(
            "Product_Code", "Active", "Instance",
            F.lit(None).cast("string").alias("Label"),
            *[F.lit(None).cast(t).alias(c) for c, t in (
                ("Created_By", "bigint"), ("Created_Date", "timestamp_ntz"),
                ("Modified_By", "bigint"), ("Modified_Date", "timestamp_ntz"))],
        )
    else:
        attrs = src.table("product_attributes").select(
            F.col("Product_Id").alias("__attr_product"), F.col("Instance").alias("__attr_tenant"),
            F.col("Active").cast("boolean").alias("__attr_active"), "Attributes_Id",
            F.col("Created_By").try_cast("bigint").alias("Created_By"),
            F.col("Created_Date").cast("timestamp_ntz").alias("Created_Date"),
            F.col("Modified_By").try_cast("bigint").alias("Modified_By"),
            F.col("Modified_Date").cast("timestamp_ntz").alias("Modified_Date"),
        )
        cond = (
            (skus["Product_Id"] == attrs["__attr_product"]) & (skus["Instance"] == attrs["__attr_tenant"])
            & (skus["Active"] == attrs["__attr_active"])
        )
        scoped = skus.join(attrs, cond, "inner").select(
            "Product_Code", F.col("__attr_active").alias("Active"), "Instance",
            salability_label(F.col("Attributes_Id")).alias("Label"),
            "Created_By", "Created_Date", "Modified_By", "Modified_Date",
        )
    return change_records(scoped, src.table("app_user"), "ProductSetSalableFlag", window,
                          code="Product_Code", description="Label")


def plant_centre_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Depots linked to an active plant (depot code / depot name; the depot's
    stamps).  Link, plant and depot share tenant and flag.  No links, no rows."""
    links = src.optional("business_partner_lov_mapping", "Lov_Id bigint, Sales_Center_Id bigint, Instance string, Active boolean")
    plants = src.table("list_value").where((F.col("Lov_Type") == "PLANT") & active()).select("Lov_Id", "Instance", "Active")
    served = links.join(plants, ["Lov_Id", "Instance", "Active"], "left_semi")
    scoped = src.table("sales_center").join(served, ["Sales_Center_Id", "Instance", "Active"], "left_semi")
    return change_records(scoped, src.table("app_user"), "M30_PlantMapping", window,
                          code="Sales_Center_Code", description="Sales_Center_Name")


def channel_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Active national accounts of the channel tree (code / name; own stamps)."""
    from depotflow.sources.tables import RAW_SCHEMAS

    accounts = src.optional("channel_master", RAW_SCHEMAS["list_value"].replace("`", ""))
    accounts = accounts.where((F.col("Lov_Type") == "NATIONAL_CHANNEL_TYPE") & active())
    return change_records(accounts, src.table("app_user"), "CustomerHierarchy", window, code="Lov_Code", description="Lov_name")


def product_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Products whose editor logged an activity in the minute of the edit (product
    code / description; product stamps and the log entry's fields).  An entry
    must name its module; without the activity log there are no rows."""
    logged = src.optional(
        "log_user_activity",
        "User_Id bigint, Date timestamp_ntz, Log_User_Activity_Id bigint, Log_User_Activity_IP string, "
        "Activity_Code string, Module_Name string, Instance string",
    ).where("Module_Name IS NOT NULL")
    edits = change_records(src.table("product"), src.table("app_user"), PRODUCT_MODULE, window,
                           code="Product_Code", description="Full_Description")
    taken = ["log_user_activity_id", "log_user_activity_ip", "activity_code", "module_name"]
    logged = logged.select("User_Id", F.col("Instance").alias("log_instance"), "Date", *[F.col(c).alias(c) for c in taken])
    both = same_minute_join(
        edits.drop(*taken), logged, [("modified_by", "User_Id"), ("instance", "log_instance")], "modified_date", "Date", "inner"
    )
    return both.select(*edits.columns)


def more_feeds(src: Sources, window: tuple[dt.date, dt.date]) -> list[DataFrame]:
    return [
        route_changes(src, window),
        lead_time_changes(src, window),
        product_sequence_changes(src, window),
        seller_changes(src, window),
        salability_changes(src, window),
        plant_centre_changes(src, window),
        channel_changes(src, window),
    ]


def seller_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Users in the seller-master scope (depot code / employee code; the
    user's own stamps).  User rows carry no creator or editor id, so those
    fields stay NULL."""
    centres = src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    scoped = (
        src.table("app_user").where(active())
        .join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .withColumn("Created_By", F.lit(None).cast("bigint"))
        .withColumn("Modified_By", F.lit(None).cast("bigint"))
    )
    return change_records(scoped, src.table("app_user"), "M08_SellerMaster", window,
                          code="Sales_Center_Code", description="User_Code")
