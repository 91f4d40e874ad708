"""Open items of the depots: employee vouchers, expenses and tray vouchers of the
last six months, as they stand today.

Their documents come from raw tables that a folder may lack; the dataset then has
no rows.  The nightly job keeps a dated copy of each (``loads.archive_open_items``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.scalars import full_name
from depotflow.operators.filters import active, trailing_months
from depotflow.operators.joins import decode, with_actor
from depotflow.sources.tables import Sources

VOUCHER = (
    "Sales_Center_Id bigint, Employee_Id bigint, Purpose_Lov_Id bigint, Voucher_Concept_Id bigint, Date timestamp_ntz, "
    "Voucher_Number string, Amount decimal(18,4), Amount_Paid decimal(18,4), Status string, Modified_Date timestamp_ntz, "
    "Instance string, Created_By bigint, Active boolean"
)
EXPENSE = (
    "Expense_Header_Id bigint, Sales_Center_Id bigint, User_Id bigint, Date timestamp_ntz, Reference_No string, "
    "Expense_Amount decimal(18,4), Is_Active boolean, Instance string, Created_By bigint"
)
EXPENSE_LINE = (
    "Expense_Header_Id bigint, Expense_Type_Id bigint, Reason_Id bigint, Expense_Amount decimal(18,4), Status string, "
    "Expense_Description string, Instance string"
)
TRAY_VOUCHER = (
    "Tray_Voucher_Header_Id bigint, Sales_Center_Id bigint, User_Id bigint, Date timestamp_ntz, Number string, "
    "Total_Value decimal(18,4), Status string, Instance string, Active boolean"
)
TRAY_VOUCHER_LINE = "Tray_Voucher_Header_Id bigint, Created_By bigint, Instance string"
EMPLOYEE = "Employee_Id bigint, Employee_Code string, First_Name string, Last_Name string, Instance string"
LEGAL_ENTITY = "Legal_Entity_Id bigint, Legal_Entity_Code string, Instance string"

OPEN = "I"
MONTHS = 6


def _centres(src: Sources) -> DataFrame:
    """Depots with the code of the organisation they belong to."""
    entities = src.optional("legal_entity", LEGAL_ENTITY).select(
        F.col("Legal_Entity_Id").alias("Legal_Enitity_Id"), "Instance", F.col("Legal_Entity_Code").alias("organisation")
    )
    return src.table("sales_center").join(entities, ["Legal_Enitity_Id", "Instance"], "left").select(
        "Sales_Center_Id",
        "Instance",
        "organisation",
        F.col("Sales_Center_Code").alias("sales_center_code"),
        F.col("Sales_Center_Name").alias("sales_center_name"),
    )


def employee_vouchers(src: Sources, as_of: dt.date) -> DataFrame:
    """Open vouchers by date, with their purpose and concept.  The holder is the
    employee with the voucher's id, else the application user with that id."""
    codes, users = src.table("list_value"), src.table("app_user")
    employees = src.optional("employee_master", EMPLOYEE).select(
        "Employee_Id", "Instance", "Employee_Code", full_name("First_Name", "Last_Name").alias("staff_name")
    )
    rows = (
        src.optional("employee_voucher", VOUCHER).where((F.col("Status") == OPEN) & active() & trailing_months("Date", as_of, MONTHS))
        .join(_centres(src), ["Sales_Center_Id", "Instance"])
        .join(employees.distinct(), ["Employee_Id", "Instance"], "left")
    )
    rows = with_actor(rows, users, "Employee_Id", "holder_code", "holder_name")
    rows = with_actor(rows, users, "Created_By", "created_by_code", "created_by_name")
    purpose = {"Lov_Type": "voucher_type", "Lov_Code": "purpose_code", "Lov_name": "purpose"}
    rows = decode(rows, codes, "Purpose_Lov_Id", "VOUCHER_TYPE", purpose, active_only=False)
    concept = {"Lov_Code": "concept_code", "Lov_name": "concept"}
    rows = decode(rows, codes, "Voucher_Concept_Id", "EMPLOYEE_VOUCHER_CONCEPT", concept, active_only=False)
    return rows.select(
        "organisation",
        "sales_center_code",
        "sales_center_name",
        F.coalesce("Employee_Code", "holder_code").alias("user_code"),
        F.when(F.col("Employee_Code").isNotNull(), F.col("staff_name")).otherwise(F.col("holder_name")).alias("employee_name"),
        F.col("Date").alias("voucher_date"),
        F.col("Voucher_Number").alias("voucher_number"),
        "voucher_type",
        "purpose_code",
        "purpose",
        F.col("Amount").alias("amount"),
        F.col("Amount_Paid").alias("paid_amount"),
        F.col("Modified_Date").alias("paid_date"),
        "created_by_code",
        F.col("Status").alias("status"),
        "concept_code",
        "concept",
    ).orderBy("voucher_date")


def expenses(src: Sources, as_of: dt.date) -> DataFrame:
    """Open lines of active expense reports by date; each carries the report's
    total as ``expense_amount`` and its own amount as ``paid_amount``."""
    codes, users = src.table("list_value"), src.table("app_user")
    reports = src.optional("expense_header", EXPENSE).where(active("Is_Active") & trailing_months("Date", as_of, MONTHS))
    lines = src.optional("expense_detail", EXPENSE_LINE).where(F.col("Status") == OPEN).withColumnRenamed("Expense_Amount", "paid_amount")
    rows = reports.join(_centres(src), ["Sales_Center_Id", "Instance"]).join(lines, ["Expense_Header_Id", "Instance"])
    rows = with_actor(rows, users, "User_Id", "user_code", "user_name")
    rows = with_actor(rows, users, "Created_By", "created_by_code", "created_by_name")
    rows = decode(rows, codes, "Expense_Type_Id", "EXPENSE_TYPE", {"Lov_Code": "expense_type"}, active_only=False)
    rows = decode(rows, codes, "Reason_Id", "EXPENSE_SUB_TYPE", {"Lov_name": "expense_sub_type"}, active_only=False)
    return rows.select(
        "organisation",
        "sales_center_code",
        "sales_center_name",
        "user_code",
        F.col("Date").alias("expense_date"),
        F.col("Reference_No").alias("expense_number"),
        "expense_type",
        "expense_sub_type",
        F.col("Expense_Amount").alias("expense_amount"),
        "paid_amount",
        F.col("Date").alias("paid_date"),
        "created_by_code",
        F.col("Status").alias("status"),
        F.col("Expense_Description").alias("description"),
    ).orderBy("expense_date")


def tray_vouchers(src: Sources, as_of: dt.date) -> DataFrame:
    """Active tray vouchers by date: a row per line, each with the voucher's total."""
    users = src.table("app_user")
    vouchers = src.optional("tray_voucher_header", TRAY_VOUCHER).where(active() & trailing_months("Date", as_of, MONTHS))
    lines = src.optional("tray_voucher_detail", TRAY_VOUCHER_LINE)
    rows = vouchers.join(_centres(src), ["Sales_Center_Id", "Instance"]).join(lines, ["Tray_Voucher_Header_Id", "Instance"])
    rows = with_actor(rows, users, "User_Id", "user_code", "user_name")
    rows = with_actor(rows, users, "Created_By", "created_by_code", "created_by_name")
    return rows.select(
        "organisation",
        "sales_center_code",
        "sales_center_name",
        "user_code",
        F.col("Date").alias("voucher_date"),
        F.col("Number").alias("voucher_number"),
        F.col("Total_Value").alias("amount"),
        "created_by_code",
        F.col("Status").alias("status"),
    ).orderBy("voucher_date")
