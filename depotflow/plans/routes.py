"""Route-side masters: routes, lead times per route type, product display
sequence; and the status facts of van loads.

Route types are groups and supervisors hold the parent position of a seller's
position.  The tables of groups, lead times and positions are optional: without
them a route type has its group id only, the lead time is the depot's own, and
supervisors are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.functions.scalars import full_name
from depotflow.operators.joins import lines_of, supervisor_of, with_lines
from depotflow.operators.filters import active, between_days
from depotflow.operators.quality import Rule
from depotflow.sources.tables import Sources

ROUTE_RULES = (Rule("valid_route_id", "route_id IS NOT NULL"),)
LEAD_TIME_RULES = (Rule("valid_sc_code", "sc_code IS NOT NULL"),)
SEQUENCE_RULES = (Rule("valid_product_code", "product_code IS NOT NULL"),)


def staffed_routes(src: Sources) -> DataFrame:
    """Active routes of active depots (with a code) that have a mapped
    active seller; one row per route and seller mapping."""
    routes = src.table("route").where(active())
    centres = src.table("sales_center").where(active() & F.col("Sales_Center_Code").isNotNull()).select(
        "Sales_Center_Id", "Instance", "Sales_Center_Code", "Sales_Center_Name"
    )
    mapping = src.table("user_route_mapping").select("Route_Id", "Sales_Center_Id", "Instance", "Seller_Id")
    sellers = src.table("app_user").where(active()).select(
        F.col("User_Id").alias("Seller_Id"), "Instance", F.col("User_Type_Id").alias("Seller_Type_Id")
    )
    return (
        routes.join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .join(mapping, ["Route_Id", "Sales_Center_Id", "Instance"], "inner")
        .join(sellers, ["Seller_Id", "Instance"], "inner")
    )


def parent_positions(src: Sources) -> DataFrame:
    """Name of the position above each user's own (``route_supervisor``)."""
    if not (src.has("position") and src.has("position_user_mapping")):
        return src.table("app_user").where(F.lit(False)).select(
            F.col("User_Id").alias("Seller_Id"), "Instance", F.lit(None).cast("string").alias("route_supervisor")
        )
    positions = src.table("position")
    above = positions.select(F.col("Position_Id").alias("Parent_Id"), "Instance", F.col("Position_Name").alias("route_supervisor"))
    return (
        src.table("position_user_mapping").select(F.col("User_Id").alias("Seller_Id"), "Position_Id", "Instance")
        .join(positions.select("Position_Id", "Instance", "Parent_Id"), ["Position_Id", "Instance"])
        .join(above, ["Parent_Id", "Instance"])
        .select("Seller_Id", "Instance", "route_supervisor").distinct()
    )


def route_types(src: Sources) -> DataFrame:
    """Route-type groups with name, flag and stamp; no rows without their table."""
    if src.has("group"):
        groups = src.table("group")
    else:
        groups = src.table("route").where(F.lit(False)).select(
            "Group_Id", "Instance", F.lit(None).cast("string").alias("Group_Name"), "Active", "Modified_Date"
        )
    return groups.select(
        "Group_Id", "Instance", F.col("Group_Name").alias("route_type"), "Active",
        F.col("Modified_Date").cast("timestamp_ntz").alias("group_modified"),
    ).distinct()


def routes(src: Sources) -> DataFrame:
    """Route master: active routes with an active depot and seller, the
    seller's selling type, the name of the seller's parent position, the route
    type and the route's attributes.  Distinct."""
    types = (
        src.table("list_value").where(F.col("Lov_Type") == "SELLER_TYPE")
        .select(F.col("Lov_Id").alias("Seller_Type_Id"), "Instance", F.col("Lov_Code").alias("route_selling_type"))
        .distinct()
    )
    return (
        staffed_routes(src)
        .join(types, ["Seller_Type_Id", "Instance"], "left")
        .join(parent_positions(src), ["Seller_Id", "Instance"], "left")
        .join(route_types(src).select("Group_Id", "Instance", "route_type"), ["Group_Id", "Instance"], "left")
        .select(
            F.col("Route_Id").alias("route_id"),
            F.col("Sales_Center_Code").alias("sc_code"),
            F.col("Sales_Center_Name").alias("sc_name"),
            F.col("Route_Code").alias("route_code"),
            F.col("Route_Name").alias("route_name"),
            F.col("Cost_Center").alias("cost_center"),
            "route_selling_type",
            F.col("Group_Id").alias("route_type_id"),
            F.col("Has_Legal_Entity").alias("multiorg"),
            F.col("Distance").alias("distance"),
            F.col("Time_Hrs").alias("time_in_hrs"),
            F.col("Instance").alias("instance"),
            F.col("Active").alias("active"),
            F.col("Created_Date").alias("created_date"),
            F.col("Modified_Date").alias("modified_date"),
            "route_supervisor",
            "route_type",
        )
        .distinct()
    )


def route_lead_times(src: Sources) -> DataFrame:
    """Lead time per depot and route type of active routes, with the latest change
    of the type's group, which must be active.

    Without the group table types have no name and the stamp is the latest
    change of their routes; without the lead-time table the depot's own lead
    time holds for all its types.
    """
    centres = src.table("sales_center").where(active() & F.col("Sales_Center_Code").isNotNull()).select(
        "Sales_Center_Id", "Instance", "Sales_Center_Code", F.col("Lead_Time").alias("lead_time")
    )
    rows = (
        src.table("route").where(active() & F.col("Group_Id").isNotNull())
        .select("Sales_Center_Id", "Group_Id", "Instance", F.col("Modified_Date").alias("changed"))
        .join(centres, ["Sales_Center_Id", "Instance"], "inner")
    )
    if src.has("group"):
        rows = rows.join(route_types(src).where(active()).drop("Active"), ["Group_Id", "Instance"], "inner")
        rows = rows.withColumn("changed", F.col("group_modified"))
    else:
        rows = rows.withColumn("route_type", F.lit(None).cast("string"))
    if src.has("route_type_lead_time"):
        times = src.table("route_type_lead_time").select(
            F.col("Route_Type_Group_Id").alias("Group_Id"), "Sales_Center_Id", "Instance", F.col("Lead_Time").alias("lead_time")
        )
        rows = rows.drop("lead_time").join(times, ["Group_Id", "Sales_Center_Id", "Instance"], "left")
    return rows.groupBy(
        F.col("Sales_Center_Code").alias("sc_code"),
        F.col("Group_Id").alias("route_type_id"),
        "lead_time",
        F.col("Instance").alias("instance"),
        "route_type",
    ).agg(F.max("changed").alias("modified_date"))


def product_sequence(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Display sequence of the active SKUs."""
    return (
        src.table("product")
        .where(active() & (F.col("Product_Level_Id") == codes.level_sku))
        .select(
            F.col("Product_Code").alias("product_code"),
            F.col("Sequence").alias("product_sequence"),
            F.col("Instance").alias("instance"),
            F.col("Active").alias("active"),
            F.col("Modified_Date").alias("modified_date"),
        )
    )


# -- van-load status facts -------------------------------------------------------

STATUS_LABELS = {"A": "Cargo Aceptado", "I": "Cargo pendiente"}


def _status_label(col: str) -> F.Column:
    out = F.col(col)
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when(out == code, F.lit(label)) if expr is None else expr.when(out == code, F.lit(label)))
    return expr.otherwise(out)


def seller_supervisors(src: Sources) -> DataFrame:
    """The supervisor of each user, one row per user, depot and tenant: who
    holds the parent position and belongs to the same depot (of several, the one
    with the smallest code).  No rows without the position tables."""
    users = src.table("app_user")
    keys = ["User_Id", "Sales_Center_Id", "Instance"]
    if not (src.has("position") and src.has("position_user_mapping")):
        nobody = F.lit(None).cast("string")
        return users.where(F.lit(False)).select(*keys, nobody.alias("supervisor_code"), nobody.alias("supervisor"))
    depots = users.where(active()).select(F.col("User_Code").alias("supervisor_code"), "Sales_Center_Id", "Instance").distinct()
    found = supervisor_of(
        users.select(*keys).distinct(), "User_Id", src.table("position_user_mapping"), src.table("position"),
        users.where(active()), name_as="supervisor",
    )
    return (
        found.join(depots, ["supervisor_code", "Sales_Center_Id", "Instance"], "left_semi")
        .groupBy(*keys).agg(F.min(F.struct("supervisor_code", "supervisor")).alias("first"))
        .select(*keys, "first.supervisor_code", "first.supervisor")
    )


def van_load_status_lines(src: Sources, headers: DataFrame, codes: Codes = CODES, lines: DataFrame | None = None) -> DataFrame:
    """Load lines of ``headers`` (from ``lines``, if given) with status label, seller,
    the seller's supervisor and the unit name.  A header without lines keeps one row, and no
    line is repeated however many supervisors a depot has."""
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    routes_ = src.table("route").select("Route_Id", "Sales_Center_Id", "Instance", "Route_Code")
    users = src.table("app_user")
    sellers = users.select(
        "User_Id", "Sales_Center_Id", "Instance",
        F.col("User_Code").alias("seller_code"), full_name("First_Name", "Last_Name").alias("seller"),
    ).distinct()
    lines = (lines if lines is not None else src.table("van_load_detail")).select(
        "Van_Load_Header_Id", "Instance", "Product_Id", "Load_Uom_Id", "Load_Qty", "Unit_Price", "Load_Value"
    )
    skus = src.table("product").where(active() & (F.col("Product_Level_Id") == codes.level_sku)).select(
        "Product_Id", "Instance", "Product_Code", "Short_Description"
    )
    units = (
        src.table("list_value").where(F.col("Lov_Type") == "PRODUCT_UOM")
        .select(F.col("Lov_Id").alias("Load_Uom_Id"), "Instance", "Lov_Code", "Lov_name").distinct()
    )
    loads = (
        headers.join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .join(routes_, ["Route_Id", "Sales_Center_Id", "Instance"], "left")
        .join(sellers, ["User_Id", "Sales_Center_Id", "Instance"], "left")
        .join(seller_supervisors(src), ["User_Id", "Sales_Center_Id", "Instance"], "left")
    )
    rows = (
        with_lines(loads, lines, ["Van_Load_Header_Id", "Instance"])
        .join(skus, ["Product_Id", "Instance"], "left")
        .join(units, ["Load_Uom_Id", "Instance"], "left")
    )
    return rows.select(
        F.col("Sales_Center_Code").alias("sc_code"),
        F.col("Route_Code").alias("route_code"),
        F.col("Reference_No").alias("reference_no"),
        F.to_date("Submitted_Date").alias("date"),
        _status_label("Status").alias("status"),
        F.col("Allocated_Status").alias("allocated_status"),
        "seller_code", "seller", "supervisor_code", "supervisor",
        F.col("Product_Code").alias("product_code"),
        F.col("Short_Description").alias("short_description"),
        F.col("Lov_name").alias("presentation"),
        F.col("Load_Qty").alias("load_qty"),
        F.col("Unit_Price").alias("unit_price"),
        F.col("Load_Value").alias("load_value"),
    )


def _centre_prefix(src: Sources, prefixes: tuple[str, ...]) -> DataFrame:
    cond = None
    for p in prefixes:
        c = F.col("Sales_Center_Code").startswith(p)
        cond = c if cond is None else cond | c
    return src.table("sales_center").where(cond).select("Sales_Center_Id", "Instance")


def van_load_status(src: Sources, day: dt.date, codes: Codes = CODES) -> DataFrame:
    """Load lines submitted on ``day`` at depots whose code starts with 02."""
    from depotflow.operators.filters import on_day

    heads = src.table("van_load_header").where(on_day("Submitted_Date", day))
    heads = heads.join(_centre_prefix(src, ("02",)), ["Sales_Center_Id", "Instance"], "left_semi")
    lines = lines_of(src.table("van_load_detail"), heads, ["Van_Load_Header_Id", "Instance"])
    return van_load_status_lines(src, heads, codes, lines)


PENDING_SINCE = dt.date(2024, 1, 1)


def van_loads_pending(src: Sources, day: dt.date, codes: Codes = CODES, since: dt.date = PENDING_SINCE) -> DataFrame:
    """Pending load lines (status ``I``) at depots 02% or 012%, submitted
    from ``since`` to ``day``."""
    heads = src.table("van_load_header").where(
        (F.col("Status") == codes.load_pending) & between_days("Submitted_Date", since, day)
    )
    heads = heads.join(_centre_prefix(src, ("02", "012")), ["Sales_Center_Id", "Instance"], "left_semi")
    return van_load_status_lines(src, heads, codes)
