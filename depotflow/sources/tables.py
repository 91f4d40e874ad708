"""Input side: named raw tables.

``Sources`` hands out the raw operational tables by name, either from a
folder holding one Parquet dataset per table (``<root>/<name>.parquet``) or
from a catalog schema.  Reads are lazy; Catalyst prunes columns and pushes
filters into the Parquet scan, so plans should filter and project right after
``table()``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw tables of the route-sales system that the plans read.
RAW_TABLES = (
    "list_value",
    "sales_center",
    "route",
    "app_user",
    "user_route_mapping",
    "product",
    "retailer",
    "van_load_header",
    "van_load_detail",
    "sales_order_header",
    "sales_order_detail",
    "retailer_due_payment",
)


# Declared schemas of the raw tables (Spark DDL).  Reading with a declared
# schema skips footer inference and fixes the types every plan relies on.
RAW_SCHEMAS = {
    "list_value": (
        "`Lov_Id` bigint, `Lov_Parent_Id` bigint, `Lov_Code` string, `Lov_Type` string, "
        "`Lov_name` string, `Instance` string, `Active` boolean, "
        "`Created_Date` timestamp_ntz, `Modified_Date` timestamp_ntz, `Created_By` bigint, "
        "`Modified_By` bigint"
    ),
    "sales_center": (
        "`Sales_Center_Id` bigint, `Sales_Center_Code` string, `Sales_Center_Name` string, "
        "`Legal_Enitity_Id` bigint, `Sales_Center_District_Id` bigint, "
        "`Region_Code` string, `Transaction_Type` string, `Lead_Time` int, "
        "`Instance` string, `Active` boolean, `Created_Date` timestamp_ntz, "
        "`Modified_Date` timestamp_ntz, `Created_By` bigint, `Modified_By` bigint"
    ),
    "route": (
        "`Route_Id` bigint, `Sales_Center_Id` bigint, `Group_Id` bigint, "
        "`Route_Code` string, `Route_Name` string, `Cost_Center` string, "
        "`Has_Legal_Entity` boolean, `Distance` double, `Time_Hrs` int, `Instance` string, "
        "`Active` boolean, `Created_Date` timestamp_ntz, `Modified_Date` timestamp_ntz, "
        "`Created_By` bigint, `Modified_By` bigint"
    ),
    "app_user": (
        "`User_Id` bigint, `User_Code` string, `First_Name` string, `Middle_Name` string, "
        "`Last_Name` string, `User_Type_Id` bigint, `User_Position_Level_Id` bigint, "
        "`Sales_Center_Id` bigint, `Role_Id` bigint, `Flex_2` string, `Contact_Person_Id` bigint, `Instance` string, "
        "`Active` boolean, `Created_Date` timestamp_ntz, `Modified_Date` timestamp_ntz"
    ),
    "user_route_mapping": (
        "`Seller_Id` bigint, `Sales_Center_Id` bigint, `Route_Id` bigint, "
        "`Instance` string, `Active` boolean"
    ),
    "product": (
        "`Product_Id` bigint, `Product_Parent_Id` bigint, `Product_Level_Id` bigint, "
        "`Product_Code` string, `Full_Description` string, `Short_Description` string, "
        "`Unit_Measure_Id` bigint, `Mapped_Tray_Id` bigint, `Uom_Group_Id` bigint, "
        "`Product_Weight` double, `Bar_Code` string, `Sequence` int, `Is_Salable` boolean, "
        "`Is_Returnable` boolean, `Instance` string, `Active` boolean, "
        "`Created_Date` timestamp_ntz, `Modified_Date` timestamp_ntz, `Created_By` bigint, "
        "`Modified_By` bigint"
    ),
    "retailer": (
        "`Retailer_Id` bigint, `Retailer_Code` string, `Retailer_Name` string, "
        "`Format_Channel_Id` bigint, `Contact_Person_Id` bigint, `Address_Id` bigint, "
        "`Zip_Code` bigint, `Regimen_Fiscal` bigint, `Tax_Number` string, "
        "`Instance` string, `Active` boolean, `Created_Date` timestamp_ntz, "
        "`Modified_Date` timestamp_ntz, `Created_By` bigint, `Modified_By` bigint"
    ),
    "van_load_header": (
        "`Van_Load_Header_Id` bigint, `Sales_Center_Id` bigint, `Route_Id` bigint, "
        "`User_Id` bigint, `Reference_No` string, `Date` timestamp_ntz, "
        "`Submitted_Date` timestamp_ntz, `Status` string, "
        "`Rejection_Server_Date` timestamp_ntz, `Allocated_Status` string, "
        "`Instance` string"
    ),
    "van_load_detail": (
        "`Van_Load_Header_Id` bigint, `Product_Id` bigint, `Load_Uom_Id` bigint, "
        "`Load_Qty` int, `Load_Value` decimal(18,4), `Unit_Price` decimal(18,4), "
        "`Instance` string"
    ),
    "sales_order_header": (
        "`Sales_Order_Header_Id` bigint, `Sales_Center_Id` bigint, `User_Id` bigint, "
        "`Route_Id` bigint, `Retailer_Id` bigint, `Order_Number` string, "
        "`Date` timestamp_ntz, `Delivery_Date` timestamp_ntz, `Instance` string, "
        "`Active` boolean"
    ),
    "sales_order_detail": (
        "`Sales_Order_Header_Id` bigint, `Product_Id` bigint, `Uom_Id` bigint, `Qty` int, "
        "`Replacement_Quantity` int, `Unit_Price` decimal(18,4), "
        "`Line_Value` decimal(18,4), `Instance` string, `Active` boolean"
    ),
    "retailer_due_payment": (
        "`Invoice_Header_No` string, `Sales_Center_Id` bigint, `Route_Id` bigint, "
        "`Retailer_Id` bigint, `Invoice_Date` timestamp_ntz, "
        "`Invoice_Amount` decimal(18,4), `Paid_Amount` decimal(18,4), "
        "`Pesito_Credit_Amount` decimal(18,4), `Visit_Count` int, "
        "`Pesito_Commission_Amount` decimal(18,4), `Balance_Amount` decimal(18,4), "
        "`Update_date` timestamp_ntz, `Instance` string, `Active` boolean"
    ),
}


class Sources:
    """Named raw tables from a Parquet folder or a catalog schema.

    ``tables`` gives some as DataFrames: they add to those of the folder or schema,
    or take their place."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, schema: str | None = None, tables: Mapping[str, DataFrame] | None = None
    ):
        if (root is None) == (schema is None):
            raise ValueError("give exactly one of root (a folder) or schema (a catalog schema)")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.schema = schema
        self._frames = {name: normalise_flags(df) for name, df in (tables or {}).items()}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def pattern(self, *names: str) -> str:
        """Matches the given raw tables of the folder.  A stream reads it whether a
        table is one file or a folder of files; a path must be a folder for it."""
        return f"{self.root}/{{{','.join(names)}}}.parquet"

    def has(self, name: str) -> bool:
        """Whether the optional raw table ``name`` is present."""
        if name in self._frames:
            return True
        if self.root is None:
            return self.spark.catalog.tableExists(f"{self.schema}.{name}")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def optional(self, name: str, columns: str) -> DataFrame:
        """The given columns (Spark DDL) of a raw table that may be missing; a
        missing table has no rows."""
        if not self.has(name):
            return self.spark.createDataFrame([], columns)
        wanted = T.StructType.fromDDL(columns)
        return self.table(name).select([F.col(f.name).cast(f.dataType) for f in wanted.fields])

    def table(self, name: str) -> DataFrame:
        """The raw table ``name``; repeated calls share one DataFrame."""
        if name not in self._frames:
            if self.root is None:
                df = normalise_flags(self.spark.table(f"{self.schema}.{name}"))
            elif name in RAW_SCHEMAS:
                df = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
            else:
                df = normalise_flags(self.spark.read.parquet(self.path(name)))
            self._frames[name] = df
        return self._frames[name]


def normalise_flags(df: DataFrame) -> DataFrame:
    """Soft-delete flags are booleans everywhere.

    Some feeds store ``Active`` as 0/1 or text; ANSI mode refuses to compare a
    boolean with 1, so every ``Active`` column is made boolean once, on read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if "Active" in fields and not isinstance(fields["Active"], T.BooleanType):
        df = df.withColumn("Active", F.col("Active").try_cast("boolean"))
    return df
