"""Retailer master.

One row per distinct retailer record: the shop with its channel path (via
its format channel), tax regime, zip location, delivery and invoice
addresses and contact persons.  The retailer table grows with the business
and is the only large input; the channel tree, code list and locations are
small and left to the planner to broadcast, while addresses and contacts (one or a few rows per shop) meet the retailers in a shuffle on
(retailer, tenant).  Addresses, contacts and locations come from optional
raw tables; without them those columns are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.context import CODES, Codes
from depotflow.operators.joins import decode
from depotflow.plans.channels import PATH_COLUMNS, channel_nodes, format_channel_paths
from depotflow.sources.tables import Sources

# Address table columns and the suffix each gets in the master, in output order.
ADDRESS_FIELDS = (
    ("Address_1", "street_name"), ("Numero_Exterior", "ext_number"), ("Numero_Interior", "int_number"),
    ("Address_2", "neighborhood"), ("City", "city"), ("Address_3", "district"), ("State", "state"),
    ("País", "country"), ("Pin_Code", "zip_code"), ("Telephone", "phone_no"), ("Email", "email_id"),
    ("Entre_Calle_1", "bt_street1"), ("Entre_Calle_2", "bt_street2"), ("Landmark", "reference"),
)
# Coordinates are kept for the delivery address only.
DELIVERY_POSITION = (("Geo_Latitude", "lat_position"), ("Geo_Longitude", "long_position"))

TAX_REGIME_TYPE = "TAX_SYSTEM_TYPE"


def with_address(ret: DataFrame, src: Sources, prefix: str, address_type: int, codes: Codes,
                  extra: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    fields = [(c, f"{prefix}_{s}") for c, s in ADDRESS_FIELDS] + [(c, s) for c, s in extra]
    if not src.has("address_detail"):
        return ret.select("*", *[F.lit(None).cast("double" if (c, n) in extra else "string").alias(n) for c, n in fields])
    rows = src.table("address_detail").where(
        F.coalesce(F.col("Active").cast("boolean"), F.lit(False))
        & (F.col("Address_Type_Id") == address_type)
        & (F.col("Customer_Type_Id") == codes.customer_retailer)
    ).select(
        F.col("Customer_Id").alias(f"__{prefix}_customer"),
        F.col("Instance").alias(f"__{prefix}_tenant"),
        *[F.col(f"`{c}`").alias(n) for c, n in fields],
    )
    cond = (ret["Retailer_Id"] == rows[f"__{prefix}_customer"]) & (ret["Instance"] == rows[f"__{prefix}_tenant"])
    return ret.join(rows, cond, "left").drop(f"__{prefix}_customer", f"__{prefix}_tenant")


def _with_contacts(ret: DataFrame, src: Sources) -> DataFrame:
    if not src.has("contact_person_detail"):
        return ret.select("*", F.lit(None).cast("string").alias("contact_person1"),
                          F.lit(None).cast("string").alias("contact_person2"))
    people = src.table("contact_person_detail").where(F.coalesce(F.col("Active").cast("boolean"), F.lit(False)))
    primary = people.where(F.col("Is_Primary_Contact").cast("int") == 1).select(
        F.col("Contact_Person_Id").alias("__p_id"), F.col("Instance").alias("__p_tenant"),
        F.col("First_Name").alias("contact_person1"),
    ).distinct()
    secondary = people.where(
        (F.col("Is_Primary_Contact").cast("int") == 0) & (F.col("Sales_Center_Id") == 0)
    ).select(
        F.col("Customer_Id").alias("__s_customer"), F.col("Instance").alias("__s_tenant"),
        F.col("First_Name").alias("contact_person2"),
    ).distinct()
    out = ret.join(primary, (ret["Contact_Person_Id"] == primary["__p_id"]) & (ret["Instance"] == primary["__p_tenant"]), "left")
    out = out.join(secondary, (out["Retailer_Id"] == secondary["__s_customer"]) & (out["Instance"] == secondary["__s_tenant"]), "left")
    return out.drop("__p_id", "__p_tenant", "__s_customer", "__s_tenant")


def with_location(ret: DataFrame, src: Sources) -> DataFrame:
    if not src.has("location"):
        return ret.withColumn("retailer_location_code", F.lit(None).cast("string"))
    loc = src.table("location").select(
        F.col("Location_Id").alias("__loc_id"), F.col("Instance").alias("__loc_tenant"),
        F.col("Location_Code").alias("retailer_location_code"),
    )
    cond = (ret["Zip_Code"] == loc["__loc_id"]) & (ret["Instance"] == loc["__loc_tenant"])
    return ret.join(loc, cond, "left").drop("__loc_id", "__loc_tenant")


def retailers(src: Sources, codes: Codes = CODES) -> DataFrame:
    """Retailer master, distinct (copies of a retailer record collapse)."""
    ret = src.table("retailer").select(
        "Retailer_Id", "Retailer_Code", "Retailer_Name", "Format_Channel_Id", "Contact_Person_Id",
        "Zip_Code", "Regimen_Fiscal", "Tax_Number", "Instance", "Active", "Created_Date", "Modified_Date",
    )
    paths = (
        format_channel_paths(channel_nodes(src))
        .withColumnRenamed("Format_Channel_Id", "__fc_id")
        .withColumnRenamed("Instance", "__fc_tenant")
    )
    out = ret.join(paths, (ret["Format_Channel_Id"] == paths["__fc_id"]) & (ret["Instance"] == paths["__fc_tenant"]), "left")
    out = decode(out, src.table("list_value"), "Regimen_Fiscal", TAX_REGIME_TYPE,
                 {"Lov_Code": "__regime_code", "Lov_name": "__regime_name"})
    out = with_location(out, src)
    out = with_address(out, src, "del", codes.address_delivery, codes, DELIVERY_POSITION)
    out = with_address(out, src, "inv", codes.address_invoice, codes)
    out = _with_contacts(out, src)
    path_cols = [c for c in PATH_COLUMNS if c != "Instance"]
    return out.select(
        F.col("Retailer_Code").alias("retailer_code"),
        F.col("Retailer_Name").alias("retailer_name"),
        *[F.col(c).alias(c.lower()) for c in path_cols],
        "retailer_location_code",
        *[f"del_{s}" for _, s in ADDRESS_FIELDS], *[s for _, s in DELIVERY_POSITION],
        *[f"inv_{s}" for _, s in ADDRESS_FIELDS],
        "contact_person1", "contact_person2",
        F.col("Tax_Number").alias("taxpayer_id"),
        F.col("__regime_code").alias("regimen_fiscal_code"),
        F.col("__regime_name").alias("regimen_fiscal"),
        F.col("Active").alias("is_active"),
        F.col("Instance").alias("instance"),
        F.col("Created_Date").alias("created_date"),
        F.col("Modified_Date").alias("modified_date"),
    ).distinct()
