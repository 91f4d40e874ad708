"""Catalogue change audit.

Each feed reports the *current* row of a master when its modification stamp
falls in the run window, as a change record: code, description, active
flag, creator and editor (code and full name), both stamps, four
activity-log fields, a module label and the tenant.  The feeds are unioned,
stamped with the ingestion time and merged into the change log on
``(code, modified_date, module, instance)``, keeping the first ingestion
time of a record that is seen again.  Product edits are appended instead: an edit
has a record for each activity logged with it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.aggregates import dedupe
from depotflow.operators.filters import active, between_midnights
from depotflow.operators.joins import with_actor
from depotflow.sources.sinks import TableStore
from depotflow.sources.tables import Sources

CHANGE_COLUMNS = (
    "code", "description", "active", "creator_code", "creator_name", "created_date",
    "modified_by", "editor_code", "editor_name", "modified_date",
    "log_user_activity_id", "log_user_activity_ip", "activity_code", "module_name",
    "module", "instance",
)
CHANGE_KEY = ("code", "modified_date", "module", "instance")
PRODUCT_MODULE = "01_Product"


def change_records(
    scoped: DataFrame,
    users: DataFrame,
    module: str,
    window: tuple[dt.date, dt.date],
    *,
    code: str,
    description: str,
) -> DataFrame:
    """Shape the in-window rows of a master's scope as change records.

    ``scoped`` holds the master rows in scope with their own ``Active``,
    ``Created_By``, ``Created_Date``, ``Modified_By``, ``Modified_Date`` and
    ``Instance``; ``code`` and ``description`` name its columns to report.
    """
    begin, end = window
    rows = scoped.where(between_midnights("Modified_Date", begin, end))
    rows = with_actor(rows, users, "Created_By", "creator_code", "creator_name")
    rows = with_actor(rows, users, "Modified_By", "editor_code", "editor_name")
    return rows.select(
        F.col(code).cast("string").alias("code"),
        F.col(description).cast("string").alias("description"),
        F.col("Active").cast("boolean").alias("active"),
        "creator_code",
        "creator_name",
        F.col("Created_Date").alias("created_date"),
        F.col("Modified_By").try_cast("bigint").alias("modified_by"),
        "editor_code",
        "editor_name",
        F.col("Modified_Date").alias("modified_date"),
        F.lit(None).cast("bigint").alias("log_user_activity_id"),
        F.lit(None).cast("string").alias("log_user_activity_ip"),
        F.lit(None).cast("string").alias("activity_code"),
        F.lit(None).cast("string").alias("module_name"),
        F.lit(module).alias("module"),
        F.col("Instance").alias("instance"),
    ).distinct()


def retailer_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Active shops edited in the window (retailer master)."""
    shops = src.table("retailer").where(active())
    return change_records(shops, src.table("app_user"), "M10_RetailerMaster", window,
                          code="Retailer_Code", description="Retailer_Name")


def plant_changes(src: Sources, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Active plant codes edited in the window (plant master)."""
    rows = src.table("list_value").where((F.col("Lov_Type") == "PLANT") & active())
    return change_records(rows, src.table("app_user"), "M29_PlantMaster", window,
                          code="Lov_Code", description="Lov_name")


def feeds(src: Sources, window: tuple[dt.date, dt.date]) -> list[DataFrame]:
    """Every change feed that is merged into the log."""
    from depotflow.plans import audit_scopes, offer_changes

    return [
        retailer_changes(src, window),
        plant_changes(src, window),
        *audit_scopes.more_feeds(src, window),
        *[feed(src, window) for feed in offer_changes.OFFER_FEEDS],
    ]


def change_batch(src: Sources, window: tuple[dt.date, dt.date], run_ts: dt.datetime) -> DataFrame:
    """All feeds of one window, stamped with the ingestion time.  Merged feeds give
    one record per change key: the one with the smallest description and editor
    (a fixed order, so reruns keep the same one)."""
    from depotflow.plans.audit_scopes import product_changes

    union = reduce(DataFrame.unionByName, feeds(src, window))
    one = dedupe(union, list(CHANGE_KEY)).unionByName(product_changes(src, window))
    return one.withColumn("ingestion_timestamp", F.lit(run_ts).cast("timestamp_ntz"))


def merge_change_log(store: TableStore, batch: DataFrame, name: str = "catalogue_change_log") -> None:
    """Merge a change batch into the log on the change key (NULL-safe).

    Matched records are updated but keep the ingestion time they were first
    seen with; new records are inserted; nothing is deleted.  Product edits are
    appended, but for those that the log already holds from an overlapping
    window.  The log is partitioned by the day of the change, so a run reads and
    writes its window's days.
    """
    dated = batch.withColumn("modified_day", F.to_date("modified_date"))
    appended = F.col("module") == PRODUCT_MODULE
    store.upsert(dated.where(~appended), name, [*CHANGE_KEY, "modified_day"], "modified_day", keep_first=("ingestion_timestamp",))
    store.append_new(dated.where(appended), name, [*CHANGE_COLUMNS, "modified_day"], partition_by="modified_day")
