"""The van-load fact maintained from arriving header and line files.

Headers and lines arrive as new files in any order and any split; a line
may come before its header.  A stream-stream join would need a lateness
bound, which this data has not, so the job keeps what has arrived and
recomputes only the load documents a micro-batch touches:

1. the batch's header and line rows are written to the arrival tables,
   one folder per batch id (a replayed batch overwrites its own folder, so
   no row is counted twice and none is lost), divided by ranges of document
   ids;
2. the (header id, tenant) keys in the batch are the touched documents;
   their per-document sums are recomputed from everything that has arrived
   for them (ids rise with time, so a batch reads the few ranges it is in), with
   the same joins and sums as the batch fact, and take the place of
   their older sums in the days they were loaded on;
3. the fact rows of those days are rebuilt from the sums and replaced (dynamic
   partition overwrite by date).

A batch of lines without accepted headers touches no day and changes nothing yet.

Progress lives in the stream checkpoint; each step is idempotent, so a stop
and restart at any point gives the same final table as one run.  When all
input is processed the fact equals the batch backfill over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from depotflow.context import CODES, Codes
from depotflow.operators.lineage import cut_lineage
from depotflow.plans.facts import (
    VAN_LOAD_COLUMNS, accepted_status, roll_up_sums, van_load_lines, van_load_shape, van_load_sums,
)
from depotflow.sources.sinks import TableStore
from depotflow.sources.tables import Sources

DOC_KEY = ("Van_Load_Header_Id", "Instance")

HEADER_SCHEMA = T.StructType([
    T.StructField("Van_Load_Header_Id", T.LongType()),
    T.StructField("Sales_Center_Id", T.LongType()),
    T.StructField("Route_Id", T.LongType()),
    T.StructField("User_Id", T.LongType()),
    T.StructField("Reference_No", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Submitted_Date", T.TimestampNTZType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Rejection_Server_Date", T.TimestampNTZType()),
    T.StructField("Allocated_Status", T.StringType()),
    T.StructField("Instance", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("Van_Load_Header_Id", T.LongType()),
    T.StructField("Product_Id", T.LongType()),
    T.StructField("Load_Uom_Id", T.LongType()),
    T.StructField("Load_Qty", T.IntegerType()),
    T.StructField("Load_Value", T.DecimalType(18, 4)),
    T.StructField("Unit_Price", T.DecimalType(18, 4)),
    T.StructField("Instance", T.StringType()),
])

# Documents in one folder of an arrival table.
ID_RANGE = 20_000

ARRIVED_HEADERS = "arrived_van_load_header"
ARRIVED_LINES = "arrived_van_load_detail"
DOC_SUMS = "van_load_document_sums"
FACT = "van_loads"
FACT_SCHEMA = (
    "sc_code string, route_code string, reference_no string, date date, transaction timestamp_ntz, product_code string, "
    "short_description string, tray bigint, bag bigint, piece bigint, load_value decimal(28,4)"
)


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None,
                 max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def apply_arrivals(src: Sources, store: TableStore, batch: DataFrame, batch_id: int,
                   codes: Codes = CODES) -> None:
    """Fold one micro-batch of arrived rows into the fact (steps 1-3).

    Every write goes to folders owned by this batch id (arrivals) or to the
    day slices it touched (document sums, fact), so a replayed batch
    rewrites exactly what it wrote before.
    """
    for kind, table, schema in (("header", ARRIVED_HEADERS, HEADER_SCHEMA), ("line", ARRIVED_LINES, LINE_SCHEMA)):
        (
            batch.where(F.col("__kind") == kind).select(*schema.names)
            .withColumn("ids", F.floor(F.col("Van_Load_Header_Id") / ID_RANGE))
            .hint("rebalance", "ids")
            .write.mode("overwrite").partitionBy("ids").parquet(f"{store.path(table)}/batch={batch_id}")
        )
    heads, lines = arrived(store, ARRIVED_HEADERS, HEADER_SCHEMA), arrived(store, ARRIVED_LINES, LINE_SCHEMA)
    new = F.col("batch") == batch_id
    ids = [r.ids for r in heads.where(new).select("ids").union(lines.where(new).select("ids")).distinct().collect()]
    in_reach = F.col("ids").isin([i for i in ids if i is not None])
    all_heads, all_lines = heads.where(in_reach), lines.where(in_reach)
    touched = all_heads.where(new).select(*DOC_KEY).union(all_lines.where(new).select(*DOC_KEY)).distinct()
    all_heads, all_lines = all_heads.drop("batch", "ids"), all_lines.drop("batch", "ids")
    doc_heads = all_heads.join(touched, list(DOC_KEY), "left_semi").where(accepted_status(codes))
    doc_lines = all_lines.join(touched, list(DOC_KEY), "left_semi")
    fresh = van_load_sums(van_load_lines(src, doc_heads, codes, lines=doc_lines), codes, extra_keys=DOC_KEY)

    fresh = cut_lineage(fresh.withColumn("day", F.to_date("Date")))
    # Calendar days are few (one per day of history): the touched ones come
    # back to the driver as a short list.
    days = [r.day for r in fresh.select("day").distinct().collect()]
    if not days:
        return
    sums = fresh
    if store.exists(DOC_SUMS):
        # A document's day never changes, as its header rows are copies.
        others = store.read(DOC_SUMS).where(F.col("day").isin(days)).join(fresh.select(*DOC_KEY), list(DOC_KEY), "left_anti")
        sums = cut_lineage(others.unionByName(fresh))
    store.replace_slices(sums, DOC_SUMS, "day")
    store.replace_slices(van_load_shape(roll_up_sums(sums.drop("day"))), FACT, "date")


def arrived(store: TableStore, table: str, schema: T.StructType) -> DataFrame:
    """All arrived rows, with the batch and the id range they are stored under."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("ids", T.LongType())])
    return store.spark.read.schema(stored).parquet(store.path(table))


def start_van_load_stream(
    spark: SparkSession,
    src: Sources,
    header_dir: str,
    line_dir: str,
    store: TableStore,
    checkpoint: str,
    *,
    header_glob: str | None = None,
    line_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    codes: Codes = CODES,
) -> StreamingQuery:
    """Start maintaining the fact in ``store`` from the two file streams.

    ``src`` supplies the static dimensions (depots, routes, users, products,
    code list).  ``checkpoint`` must be on storage shared by the cluster.
    """
    heads = _file_stream(spark, header_dir, HEADER_SCHEMA, header_glob, max_files_per_trigger)
    lines = _file_stream(spark, line_dir, LINE_SCHEMA, line_glob, max_files_per_trigger)
    arrivals = heads.withColumn("__kind", F.lit("header")).unionByName(
        lines.withColumn("__kind", F.lit("line")), allowMissingColumns=True
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_arrivals(src, store, batch, batch_id, codes)

    writer = arrivals.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintained_fact(store: TableStore) -> DataFrame:
    """The maintained fact as a table read, in output column order; no rows before
    the first accepted load has arrived."""
    if not store.exists(FACT):
        return store.spark.createDataFrame([], FACT_SCHEMA)
    return store.read(FACT).select(*VAN_LOAD_COLUMNS)
