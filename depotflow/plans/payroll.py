"""Sales that sellers are paid for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.filters import between_days
from depotflow.operators.joins import decode
from depotflow.sources.tables import Sources

PAYROLL = (
    "Parent_Id bigint, Seller_JobPosition_Id bigint, Sales_Center_Code string, SalesDate timestamp_ntz, "
    "Seller_Route_Code string, Seller_Code string, Seller_Name string, BackupSeller_Code string, BackupSeller_Name string, "
    "SalesAmount decimal(18,4), Instance string"
)
# Codes of the organisations, by id.
ORGANISATIONS = {1: "OBM", 2: "OBL", 3: "RIC"}


def payroll_sales(src: Sources, day: dt.date) -> DataFrame:
    """Sales of ``day`` and the day before by seller.  They are ``NORMAL`` if the seller
    was on the route, else ``SUPLENCIA`` (a substitute, also where none is named)."""
    sales = src.optional("employee_payroll", PAYROLL).where(between_days("SalesDate", day - dt.timedelta(days=1), day))
    sales = decode(sales, src.table("list_value"), "Seller_JobPosition_Id", "META4_POSITION", {"Lov_name": "job_position"})
    organisation = F.lit(None).cast("string")
    for number, code in ORGANISATIONS.items():
        organisation = F.when(F.col("Parent_Id") == number, code).otherwise(organisation)
    return sales.select(
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.to_date("SalesDate").alias("date"),
        F.col("Seller_Route_Code").alias("route_code"),
        F.col("Seller_Code").alias("seller_code"),
        F.col("Seller_Name").alias("seller_name"),
        F.col("BackupSeller_Code").alias("backup_seller_code"),
        F.col("BackupSeller_Name").alias("backup_seller_name"),
        F.when(F.col("Seller_Code") == F.col("BackupSeller_Code"), "NORMAL").otherwise("SUPLENCIA").alias("status"),
        "job_position",
        F.col("SalesAmount").alias("sales_amount"),
        organisation.alias("organisation"),
    )
