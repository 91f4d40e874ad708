"""Who serves and who leads whom: shops by route, routes by supervisor, visit plans
by seller, and the people at the distributors.

Positions form a tree and users hold positions; a seller works the routes mapped to
them.  The position tables, like those of shop assignments and contact persons, may
be missing; the dataset then has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.functions.scalars import VISIT_DAY_TOKENS, VISIT_WEEK_TOKENS, token_flags
from depotflow.operators.filters import active
from depotflow.operators.joins import shuffle_tasks
from depotflow.sources.tables import Sources

SHOP_ROUTE = "Route_Id bigint, Retailer_Id bigint, Sales_Center_Id bigint, Instance string, Active boolean"
POSITION = "Position_Id bigint, Parent_Id bigint, Position_Name string, Instance string, Active boolean"
HOLDER = "Position_Id bigint, User_Id bigint, Instance string, Active boolean, Created_Date timestamp_ntz, Update_Date timestamp_ntz"
EMPLOYEE = (
    "Own_Route_Id bigint, Employee_Code string, First_Name string, Last_Name string, Mother_Name string, Instance string, Active boolean"
)
GROUP = "Group_Id bigint, Instance string"
VISIT_PLAN = (
    "Retailer_User_Mapping_Id bigint, User_Position_Id bigint, Retailer_Id bigint, Sales_Center_Id bigint, Visit_Plan string, "
    "Sequence int, Instance string, Active boolean, Modified_Date timestamp_ntz"
)
CONTACT = (
    "Contact_Person_Id bigint, Sales_Center_Id bigint, Role_Id bigint, First_Name string, Middle_Name string, Last_Name string, "
    "Gender string, Date_of_Birth timestamp_ntz, Instance string, Active boolean"
)
ROLE = "Role_Id bigint, Role_Code string, Instance string"

# Legal entities whose delivery routes are compared, with the suffix of their columns.
DELIVERY_ENTITIES = {1: "bm", 2: "bl"}


def shop_routes(src: Sources) -> DataFrame:
    """Active assignments of shops to routes, one row per seller type that works the
    route.  Depot, route and shop are NULL where the assignment leads nowhere."""
    users = src.table("app_user").where(active()).select(F.col("User_Id").alias("Seller_Id"), "Instance", "User_Type_Id").distinct()
    sellers = src.table("user_route_mapping").where(active()).join(users, ["Seller_Id", "Instance"])
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code", "Legal_Enitity_Id")
    routes = src.table("route").where(active()).select("Route_Id", "Instance", "Route_Code", "Route_Name")
    shops = src.table("retailer").select("Retailer_Id", "Instance", "Retailer_Code").distinct()
    return (
        src.optional("route_retailer_mapping", SHOP_ROUTE).where(active())
        .join(sellers.select("Route_Id", "Instance", "User_Type_Id"), ["Route_Id", "Instance"])
        .join(centres, ["Sales_Center_Id", "Instance"], "left")
        .join(routes, ["Route_Id", "Instance"], "left")
        .join(shops, ["Retailer_Id", "Instance"], "left")
        .select(
            F.col("Retailer_Code").alias("retailer_code"),
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("Route_Code").alias("route_code"),
            F.col("Route_Name").alias("route_name"),
            F.col("User_Type_Id").alias("user_type_id"),
            F.col("Legal_Enitity_Id").alias("legal_entity_id"),
        )
    )


def retailer_route_comparison(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Each pre-sale assignment of a shop beside the shop's delivery routes of two
    legal entities, matched by shop code, whichever tenant they are in.

    A shop on many routes gives all their combinations, so a few such shops can make
    most of the rows.  The assignments of a shop are gathered once, and its pre-sale
    ones are dealt to all tasks before they are combined with the others.
    """
    served, shop = shop_routes(src), F.col("retailer_code")
    about = [c for c in served.columns if c != "retailer_code"]
    delivery = (F.col("user_type_id") == codes.seller_delivery) & shop.isNotNull()
    sides = [
        F.collect_list(
            F.when(delivery & (F.col("legal_entity_id") == entity), F.struct(*[F.col(c).alias(f"{c}_{suffix}") for c in about]))
        ).alias(suffix)
        for entity, suffix in DELIVERY_ENTITIES.items()
    ]
    presale = F.collect_list(F.when(F.col("user_type_id") == codes.seller_presale, F.struct(*about))).alias("presale")
    # Assignments without a shop code match nothing and needn't meet.
    apart = F.when(shop.isNull(), F.xxhash64(*about)).alias("apart")
    rows = served.groupBy("retailer_code", apart).agg(presale, *sides)
    rows = rows.select("retailer_code", F.inline("presale"), *DELIVERY_ENTITIES.values())
    rows = rows.repartition(shuffle_tasks(src.spark), "retailer_code", *about)
    for suffix in DELIVERY_ENTITIES.values():
        rows = rows.select("*", F.inline_outer(suffix)).drop(suffix)
    return rows


def supervisor_routes(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Routes below each active supervisor, distinct: from their position down to the
    positions under it, the sellers who hold these, and the sellers' routes that
    belong to a group.  A route needs the active employee who owns it; a name with
    a missing part is NULL."""
    users = src.table("app_user")
    name = lambda *parts: F.concat(*[c for part in parts for c in (F.lit(" "), F.col(part))][1:])
    leaders = users.where(active() & (F.col("User_Position_Level_Id") == codes.position_supervisor)).select(
        "User_Id", "Instance", "Sales_Center_Id",
        F.col("User_Code").alias("supervisor_code"), name("First_Name", "Middle_Name", "Last_Name").alias("supervisor_name"),
    )
    holders = src.optional("position_user_mapping", HOLDER)
    below = src.optional("position", POSITION).select("Position_Id", F.col("Parent_Id").alias("above"), "Instance", "Position_Name")
    held = holders.select("User_Id", F.col("Position_Id").alias("above"), "Instance", "Created_Date", "Update_Date")
    mapped = src.table("user_route_mapping").select("Seller_Id", "Route_Id", F.col("Sales_Center_Id").alias("route_centre"), "Instance")
    routes = src.table("route").select(
        "Route_Id", F.col("Sales_Center_Id").alias("route_centre"), "Instance", "Group_Id", "Route_Code", "Route_Name", "Cost_Center"
    )
    owners = src.optional("employee_master", EMPLOYEE).where(active()).select(
        F.col("Own_Route_Id").alias("Seller_Id"), "Instance",
        F.col("Employee_Code").alias("seller_code"), name("First_Name", "Last_Name", "Mother_Name").alias("seller_name"),
    )
    types = users.where(F.col("User_Position_Level_Id") == codes.position_seller)
    types = types.select(F.col("User_Id").alias("Seller_Id"), "Instance", "User_Type_Id").distinct()
    return (
        leaders.distinct().join(held, ["User_Id", "Instance"])
        .join(below, ["above", "Instance"])
        .join(holders.select("Position_Id", F.col("User_Id").alias("Seller_Id"), "Instance"), ["Position_Id", "Instance"])
        .join(mapped, ["Seller_Id", "Instance"])
        .join(routes, ["Route_Id", "route_centre", "Instance"])
        .join(src.optional("group", GROUP), ["Group_Id", "Instance"], "left_semi")
        .join(owners, ["Seller_Id", "Instance"])
        .join(types, ["Seller_Id", "Instance"], "left")
        .join(src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code"), ["Sales_Center_Id", "Instance"])
        .select(
            F.col("Sales_Center_Code").alias("sc_code"),
            "supervisor_code",
            "supervisor_name",
            F.col("Position_Name").alias("position_name"),
            "seller_code",
            "seller_name",
            F.col("Route_Name").alias("route_name"),
            F.col("Route_Code").alias("route_code"),
            F.col("Cost_Center").alias("cost_center"),
            F.col("User_Type_Id").alias("user_type_id"),
            F.col("Instance").alias("instance"),
            F.col("Created_Date").alias("created_date"),
            F.col("Update_Date").alias("updated_date"),
        )
        .distinct()
    )


def visit_plans(src: Sources) -> DataFrame:
    """Planned visits per shop, seller and route, by mapping id, with a 0/1 flag for each
    weekday and week.  Every row on the way must be active; a NULL or unknown plan has
    no flag set."""
    here = lambda name, *columns: src.table(name).where(active()).select(*columns, "Instance").distinct()
    return (
        src.optional("retailer_user_mapping", VISIT_PLAN).where(active()).withColumnRenamed("User_Position_Id", "Position_Id")
        .join(src.optional("position", POSITION).where(active()).select("Position_Id", "Instance"), ["Position_Id", "Instance"], "left_semi")
        .join(src.optional("position_user_mapping", HOLDER).where(active()).select("Position_Id", "User_Id", "Instance"), ["Position_Id", "Instance"])
        .join(here("app_user", "User_Id"), ["User_Id", "Instance"])
        .join(here("user_route_mapping", F.col("Seller_Id").alias("User_Id"), "Route_Id", F.col("Sales_Center_Id").alias("route_centre")), ["User_Id", "Instance"])
        .join(here("route", "Route_Id", F.col("Sales_Center_Id").alias("route_centre"), "Route_Code"), ["Route_Id", "route_centre", "Instance"])
        .join(here("sales_center", "Sales_Center_Id", "Sales_Center_Code"), ["Sales_Center_Id", "Instance"])
        .join(here("retailer", "Retailer_Id", "Retailer_Code", "Retailer_Name"), ["Retailer_Id", "Instance"])
        .select(
            F.col("Retailer_User_Mapping_Id").alias("mapping_id"),
            F.col("Sales_Center_Code").alias("sc_code"),
            F.col("Route_Code").alias("route_code"),
            F.col("Retailer_Code").alias("retailer_code"),
            F.col("Retailer_Name").alias("retailer_name"),
            *token_flags("Visit_Plan", [(token, name.lower()) for token, name in VISIT_DAY_TOKENS + VISIT_WEEK_TOKENS]),
            F.col("Sequence").alias("sequence"),
            F.col("Instance").alias("instance"),
            F.col("Modified_Date").alias("modified_date"),
        )
        .orderBy("mapping_id")
    )


def distributor_users(src: Sources) -> DataFrame:
    """Active contact persons who are application users with an active job position,
    with depot and role; distinct.  Users carry the position's id as free text: text
    that isn't exactly an id matches none."""
    users = src.table("app_user").where(F.col("User_Code").isNotNull()).select(
        "Contact_Person_Id", "Instance", "User_Code", F.col("Flex_2").alias("position"), F.col("Active").alias("user_active")
    )
    positions = src.table("list_value").where((F.col("Lov_Type") == "META4_POSITION") & active()).select(
        F.col("Lov_Id").cast("string").alias("position"), "Instance", F.col("Active").alias("user_active"), F.col("Lov_Code").alias("job_position")
    )
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    return (
        src.optional("contact_person_detail", CONTACT).where(active())
        .join(users, ["Contact_Person_Id", "Instance"])
        .join(positions.distinct(), ["position", "Instance", "user_active"])
        .join(centres, ["Sales_Center_Id", "Instance"], "left")
        .join(src.optional("role_master", ROLE), ["Role_Id", "Instance"], "left")
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("User_Code").alias("user_code"),
            F.col("First_Name").alias("first_name"),
            F.col("Middle_Name").alias("middle_name"),
            F.col("Last_Name").alias("last_name"),
            F.col("Role_Code").alias("role"),
            F.col("Gender").alias("gender"),
            F.col("Date_of_Birth").alias("date_of_birth"),
            "job_position",
            F.col("Instance").alias("instance"),
        )
        .distinct()
    )
