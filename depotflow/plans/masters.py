"""Master datasets: people, plants, code catalogues and the product tree.

Masters are rebuilt whole every night.  Each has warn-only rules (a list of
``Rule``) that are counted, never enforced, unless the strict variant is
asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.functions.scalars import full_name, twelve_hour_text
from depotflow.operators.filters import active
from depotflow.operators.joins import decode, flatten_up
from depotflow.operators.quality import Rule
from depotflow.sources.tables import Sources

SUPERVISOR_RULES = (
    Rule("valid_user_code", "user_code IS NOT NULL"),
    Rule("valid_supervisor_name", "supervisor IS NOT NULL"),
)
SUPERVISOR_STRICT_RULES = (*SUPERVISOR_RULES, Rule("valid_active", "active = true"))
PLANT_RULES = (Rule("valid_plant_code", "plant_code IS NOT NULL"),)
PRODUCT_KEY_RULES = (Rule("valid_internal_id", "internal_id IS NOT NULL"),)


def supervisors(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Active supervisors (position level 7) with their depot code and full name.

    One row per user row (copies stay copies); the depot is looked up by id
    and tenant whether or not it is active.
    """
    users = src.table("app_user").where(
        (F.col("User_Position_Level_Id") == codes.position_supervisor) & active()
    )
    centres = src.table("sales_center").select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    return users.join(centres, ["Sales_Center_Id", "Instance"], "left").select(
        F.col("Sales_Center_Code").alias("sc_code"),
        F.col("User_Code").alias("user_code"),
        full_name("First_Name", "Last_Name").alias("supervisor"),
        F.col("Active").alias("active"),
        F.col("Created_Date").alias("created_date"),
        F.col("Modified_Date").alias("modified_date"),
        F.col("Instance").alias("instance"),
    )


def plants(src: Sources) -> DataFrame:
    """Distinct active plant codes with name, tenant and creation stamp as
    12-hour text."""
    return (
        src.table("list_value")
        .where((F.col("Lov_Type") == "PLANT") & active())
        .select(
            F.col("Lov_Code").alias("plant_code"),
            F.col("Lov_name").alias("plant_name"),
            F.col("Instance").alias("instance"),
            F.col("Active").alias("active"),
            twelve_hour_text("Created_Date").alias("modified_text"),
        )
        .distinct()
    )


def plant_centres(src: Sources, companies: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Centres served by each active plant, distinct, with the company read
    from the plant name: the first keyword of ``companies`` (keyword, company
    code, company name) found in it decides, and none gives NULLs.  The plant-to-centre links come from the
    business-partner code mapping; a link must share tenant and active flag
    with both the plant code and the centre.  Without the mapping table
    there are no links."""
    plant_rows = src.table("list_value").where((F.col("Lov_Type") == "PLANT") & active()).select(
        F.col("Lov_Id").alias("__plant_id"), F.col("Instance").alias("__plant_tenant"),
        F.col("Active").alias("__plant_active"),
        F.col("Lov_Code").alias("plant_code"), F.col("Lov_name").alias("plant_name"),
    ).distinct()
    centres = src.table("sales_center").select(
        "Sales_Center_Id", "Instance", "Active", "Sales_Center_Code", "Sales_Center_Name",
    )
    if src.has("business_partner_lov_mapping"):
        links = src.table("business_partner_lov_mapping").select(
            "Lov_Id", "Sales_Center_Id", "Instance", F.col("Active").cast("boolean").alias("Active"),
        )
    else:
        links = centres.where(F.lit(False)).select(
            F.lit(None).cast("bigint").alias("Lov_Id"), "Sales_Center_Id", "Instance", "Active",
        )
    out = links.join(
        plant_rows,
        (links["Lov_Id"] == plant_rows["__plant_id"]) & (links["Instance"] == plant_rows["__plant_tenant"])
        & (links["Active"] == plant_rows["__plant_active"]),
        "inner",
    ).join(centres, ["Sales_Center_Id", "Instance", "Active"], "inner")
    name = F.col("plant_name")
    company_code = F.lit(None).cast("string")
    company_name = F.lit(None).cast("string")
    for keyword, code, label in reversed(companies):
        hit = name.contains(keyword)
        company_code = F.when(hit, F.lit(code)).otherwise(company_code)
        company_name = F.when(hit, F.lit(label)).otherwise(company_name)
    return out.select(
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.col("Sales_Center_Name").alias("sales_center_name"),
        "plant_code", "plant_name",
        company_code.alias("company_code"),
        company_name.alias("company_name"),
        F.col("Instance").alias("instance"),
    ).distinct()


def product_key_codes(src: Sources) -> DataFrame:
    """Active product key codes (tax catalogue keys), one row per code row."""
    return (
        src.table("list_value")
        .where((F.col("Lov_Type") == "CLAVE_PROD_TYPE") & active())
        .select(
            F.col("Lov_Id").alias("internal_id"),
            F.col("Lov_Type").alias("type"),
            F.col("Lov_Code").alias("code"),
            F.col("Lov_name").alias("name"),
            F.col("Instance").alias("instance"),
            F.col("Active").alias("active"),
            F.col("Created_Date").alias("created_date"),
            F.col("Modified_Date").alias("modified_date"),
        )
    )


def _walk_skus(src: Sources, codes: Codes, sku_cols: tuple[str, ...]) -> DataFrame:
    """SKU rows (``sku_cols`` kept) with the codes and names of their five
    active ancestors, blank from the first broken link up."""
    products = src.table("product")
    skus = products.where(F.col("Product_Level_Id") == codes.level_sku).select(*sku_cols)
    nodes = products.select("Product_Id", "Product_Parent_Id", "Product_Level_Id", "Product_Code", "Full_Description", "Instance", "Active")
    return flatten_up(
        skus,
        nodes,
        [
            ("line", codes.level_line),
            ("segment", codes.level_segment),
            ("category", codes.level_category),
            ("brand", codes.level_brand),
            ("company", codes.level_company),
        ],
        id_col="Product_Id",
        parent_col="Product_Parent_Id",
        level_col="Product_Level_Id",
        carry={"Product_Code": "code", "Full_Description": "name"},
        start_parent="Product_Parent_Id",
    )


ANCESTOR_COLUMNS = (
    "line_code", "line_name", "segment_code", "segment_name", "category_code", "category_name",
    "brand_code", "brand_name", "company_code", "company_name",
)


def product_hierarchy(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Every SKU row (active or not) with its line, segment, category, brand
    and company, walking parent pointers through active ancestors of the
    expected level; a broken link blanks that level and all above it."""
    walked = _walk_skus(src, codes, (
        "Product_Id", "Instance", "Product_Code", "Full_Description", "Short_Description",
        "Active", "Product_Parent_Id",
    ))
    return walked.select(
        F.col("Product_Id").alias("product_id"),
        F.col("Instance").alias("instance"),
        F.col("Product_Code").alias("product_code"),
        F.col("Full_Description").alias("product_full_desc"),
        F.col("Short_Description").alias("product_short_desc"),
        *ANCESTOR_COLUMNS,
        F.col("Active").alias("active"),
    )


# Segment whose products are empty containers: they have no tray pack.
CONTAINER_SEGMENT = "Envase"


def _piece_prices(src: Sources, codes: Codes) -> DataFrame | None:
    """Open-ended active piece prices of the base price group, when the
    price table is present."""
    if not src.has("price_master"):
        return None
    return src.table("price_master").where(
        (F.col("Group_Id") == 1)
        & (F.col("Product_Uom_Id") == codes.uom_piece)
        & F.col("Effective_To").isNull()
        & F.coalesce(F.col("Active").cast("boolean"), F.lit(False))
    ).select(
        F.col("Product_Id").alias("__price_product"),
        F.col("Instance").alias("__price_tenant"),
        F.col("Price").alias("piece_price"),
    )


def _pack_sizes(src: Sources, codes: Codes) -> tuple[DataFrame, DataFrame] | None:
    """Per unit group, the smallest conversion and the tray conversion rows,
    when the unit-conversion table is present."""
    if not src.has("product_uom_group_mapping"):
        return None
    rows = src.table("product_uom_group_mapping").where(F.coalesce(F.col("Active").cast("boolean"), F.lit(False)))
    smallest = (
        rows.where(F.col("Conversion_Uom_Type_Id") != 0)
        .groupBy(F.col("Uom_Group_Id").alias("__pack_group"), F.col("Instance").alias("__pack_tenant"))
        .agg(F.min("Conversion_Qty").alias("__pack2"))
    )
    tray = rows.where(F.col("Product_Uom_Type_Id") == codes.uom_tray).select(
        F.col("Uom_Group_Id").alias("__tray_group"),
        F.col("Instance").alias("__tray_pack_tenant"),
        F.col("Conversion_Qty").alias("__tray_qty"),
    )
    return smallest, tray


def products(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Product master: every SKU row with its five active ancestors, unit of
    measure, tray product code, weight, bar code, sequence, salable and
    returnable flags, piece price and pack sizes.

    The tray pack (``pack1_size``) is the group's tray conversion, 0 when
    there is none or the product is a container; ``pack2_size`` is the
    group's smallest conversion, 0 when it equals the tray pack.  Price and
    pack sizes come from the price and unit-conversion tables; without them
    the price is NULL and the pack sizes fall back as just described.
    Dimensions are one row per (id, tenant) and small, so every join is a
    broadcast under the planner's threshold.
    """
    walked = _walk_skus(src, codes, (
        "Product_Id", "Instance", "Product_Code", "Full_Description", "Short_Description", "Active",
        "Product_Parent_Id", "Unit_Measure_Id", "Mapped_Tray_Id", "Uom_Group_Id", "Product_Weight",
        "Bar_Code", "Sequence", "Is_Salable", "Is_Returnable",
    ))
    out = decode(walked, src.table("list_value"), "Unit_Measure_Id", "PRODUCT_UOM", {"Lov_Code": "unit_measure"},
                 active_only=False)
    trays = src.table("product").select(
        F.col("Product_Id").alias("__tray_id"), F.col("Instance").alias("__tray_tenant"),
        F.col("Product_Code").alias("tray_code"),
    )
    out = out.join(trays, (out["Mapped_Tray_Id"] == trays["__tray_id"]) & (out["Instance"] == trays["__tray_tenant"]), "left")
    prices = _piece_prices(src, codes)
    if prices is None:
        out = out.withColumn("piece_price", F.lit(None).cast("decimal(18,4)"))
    else:
        out = out.join(prices, (out["Product_Id"] == prices["__price_product"]) & (out["Instance"] == prices["__price_tenant"]), "left")
    packs = _pack_sizes(src, codes)
    if packs is None:
        out = out.withColumn("__pack2", F.lit(None).cast("int")).withColumn("__tray_qty", F.lit(None).cast("int"))
    else:
        smallest, tray = packs
        out = out.join(smallest, (out["Uom_Group_Id"] == smallest["__pack_group"]) & (out["Instance"] == smallest["__pack_tenant"]), "left")
        out = out.join(tray, (out["Uom_Group_Id"] == tray["__tray_group"]) & (out["Instance"] == tray["__tray_pack_tenant"]), "left")
    pack1 = (
        F.when(F.col("segment_name") == CONTAINER_SEGMENT, F.lit(0))
        .when(F.col("__tray_qty").isNull(), F.lit(0))
        .otherwise(F.col("__tray_qty"))
    )
    pack2 = F.when((F.col("__tray_qty") == F.col("__pack2")) & (F.col("__tray_qty") != 0), F.lit(0)).otherwise(F.col("__pack2"))
    return out.select(
        F.col("Product_Id").alias("product_id"),
        F.col("Product_Code").alias("product_code"),
        F.col("Full_Description").alias("product_full_desc"),
        F.col("Short_Description").alias("product_short_desc"),
        *ANCESTOR_COLUMNS,
        F.lit("PIECE").alias("base_uom"),
        F.lit("PIECE").alias("primary_sales_uom"),
        F.col("Product_Weight").alias("weight"),
        pack1.alias("pack1_size"),
        pack2.alias("pack2_size"),
        "piece_price",
        F.col("Bar_Code").alias("product_barcode"),
        F.col("Sequence").alias("sequence"),
        F.col("Is_Salable").alias("is_salable"),
        F.col("Is_Returnable").alias("is_returnable"),
        "tray_code",
        "unit_measure",
        F.col("Instance").alias("instance"),
        F.col("Active").alias("active"),
    )


def salability_label(attribute_id: Column) -> Column:
    """No attribute row: salable; attribute 1: not salable; any other: not returnable."""
    return (
        F.when(attribute_id.isNull(), F.lit("Salable"))
        .when(attribute_id == 1, F.lit("No Salable"))
        .otherwise(F.lit("No Returnable"))
    )


def product_salability(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Active SKUs labelled from their attribute row: none means salable,
    attribute 1 not salable, any other not returnable.  The attribute row
    must share the product's tenant and active flag.  Without the attribute
    table every active SKU is salable."""
    skus = src.table("product").where(
        (F.col("Product_Level_Id") == codes.level_sku) & F.coalesce(F.col("Active"), F.lit(False))
    ).select("Product_Id", "Instance", "Active", "Product_Code", "Full_Description")
    if src.has("product_attributes"):
        attrs = src.table("product_attributes").select(
            F.col("Product_Id").alias("__attr_product"),
            F.col("Instance").alias("__attr_tenant"),
            F.col("Active").cast("boolean").alias("__attr_active"),
            F.col("Attributes_Id").alias("__attr_id"),
            F.col("Modified_Date").cast("timestamp_ntz").alias("modified_date"),
        )
        cond = (
            (skus["Product_Id"] == attrs["__attr_product"])
            & (skus["Instance"] == attrs["__attr_tenant"])
            & (skus["Active"] == attrs["__attr_active"])
        )
        out = skus.join(attrs, cond, "left")
    else:
        out = skus.withColumn("__attr_id", F.lit(None).cast("bigint")).withColumn(
            "modified_date", F.lit(None).cast("timestamp_ntz")
        )
    label = salability_label(F.col("__attr_id"))
    return out.select(
        F.col("Product_Code").alias("product_code"),
        F.col("Full_Description").alias("full_description"),
        label.alias("set_product_salable"),
        "modified_date",
        F.col("Active").alias("active"),
        F.col("Instance").alias("instance"),
    )


def supervisors_strict(src: Sources, codes: Codes = CODES) -> tuple[DataFrame, DataFrame]:
    """Supervisor master with its rules enforced: (kept, quarantined).

    Quarantined rows carry the names of the rules they broke; kept plus
    quarantined rows are exactly the warn-only master.
    """
    from depotflow.operators.quality import split

    return split(supervisors(src, codes), SUPERVISOR_STRICT_RULES)


def quality_report(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Rows checked and violations of each warn-only rule of the masters
    built from the code list, users and depots."""
    from functools import reduce

    from depotflow.operators.quality import violation_report

    parts = [
        violation_report(plants(src), "plants", PLANT_RULES),
        violation_report(product_key_codes(src), "product_key_codes", PRODUCT_KEY_RULES),
        violation_report(supervisors(src, codes), "supervisors", SUPERVISOR_RULES),
    ]
    return reduce(DataFrame.unionByName, parts)


SELLER_RULES = (Rule("valid_sales_center_code", "sales_center_code IS NOT NULL"),)


def _staff(src: Sources) -> DataFrame:
    """Active sellers: employees where their table is present, else users."""
    if not src.has("employee_master"):
        return src.table("app_user").where(active()).select(
            "Sales_Center_Id", "Instance", "User_Id", "User_Code", "First_Name", "Last_Name",
            F.col("User_Type_Id").alias("Type_Id"), F.trim("Flex_2").alias("job_position"),
        )
    jobs = (
        src.table("list_value").where((F.col("Lov_Type") == "META4_POSITION") & active())
        .select(F.col("Lov_Id").alias("Job_Type_Id"), "Instance", F.col("Lov_Code").alias("job_position")).distinct()
    )
    return src.table("employee_master").where(active()).join(jobs, ["Job_Type_Id", "Instance"], "left").select(
        "Sales_Center_Id", "Instance", F.col("Own_Route_Id").alias("User_Id"), F.col("Employee_Code").alias("User_Code"),
        "First_Name", "Last_Name", F.col("Employee_Type_Id").alias("Type_Id"), "job_position",
    )


def sellers(src: Sources) -> DataFrame:
    """Seller master: active employees of active depots with their seller type,
    the tenant's sales-representative transaction code, job position and own
    routes.

    Not de-duplicated: a seller mapped to two routes gives two rows.  Without
    the employee table the application users stand in, with the position code
    they carry.
    """
    centres = src.table("sales_center").where(active()).select("Sales_Center_Id", "Instance", "Sales_Center_Code")
    codes = src.table("list_value").where(active())
    types = (
        codes.where(F.col("Lov_Type") == "SELLER_TYPE")
        .select(F.col("Lov_Id").alias("Type_Id"), "Instance", F.col("Lov_Code").alias("seller_type")).distinct()
    )
    transaction = (
        codes.where((F.col("Lov_Type") == "TRANSACTION_TYPE") & (F.col("Lov_Code") == "SR"))
        .select("Instance", F.col("Lov_Code").alias("user_type")).distinct()
    )
    own = (
        src.table("user_route_mapping").where(active())
        .select(F.col("Seller_Id").alias("User_Id"), "Instance", "Route_Id")
        .join(src.table("route").where(active()).select("Route_Id", "Instance", "Route_Code"), ["Route_Id", "Instance"], "inner")
        .drop("Route_Id")
    )
    return (
        _staff(src).join(centres, ["Sales_Center_Id", "Instance"], "inner")
        .join(types, ["Type_Id", "Instance"], "left")
        .join(transaction, "Instance", "left")
        .join(own, ["User_Id", "Instance"], "left")
        .select(
            F.col("Sales_Center_Code").alias("sales_center_code"),
            F.col("User_Code").alias("employee_code"),
            F.col("First_Name").alias("first_name"),
            F.col("Last_Name").alias("last_name"),
            "seller_type",
            "user_type",
            "job_position",
            F.col("Route_Code").alias("route_code"),
            F.col("Instance").alias("instance"),
        )
    )


def user_access(src: Sources) -> DataFrame:
    """Application users with their role code, active or not; the last
    modification stands for the deactivation date.  Distinct.  Without the role
    table the role is shown by its id."""
    users = src.table("app_user").where(F.col("Role_Id").isNotNull())
    if src.has("role_master"):
        roles = src.table("role_master").select("Role_Id", "Instance", F.col("Role_Code").alias("role"))
        users = users.join(roles, ["Role_Id", "Instance"], "inner")
    else:
        users = users.withColumn("role", F.col("Role_Id").cast("string"))
    return users.select(
        F.col("First_Name").alias("user_name"),
        F.col("User_Code").alias("user_code"),
        "role",
        F.col("Created_Date").alias("created_date"),
        F.col("Modified_Date").alias("deactivated_date"),
        F.col("Instance").alias("instance"),
        F.col("Active").alias("active"),
    ).distinct()
