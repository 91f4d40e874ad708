"""Credit-invoice versions applied as a change stream.

Every row of ``retailer_due_payment`` is a change of one invoice, keyed by
(tenant, invoice number) and sequenced by ``Update_date`` (NULL below any
stamp).  The current-state view holds, per key, the change with the
greatest sequence when it is active; an inactive winner deletes the key.

The winner is an aggregate, ``max(struct(sequence, ...))``.  Because max is
commutative and idempotent, the result does not depend on arrival order or
batch split, and the winner of the winners of each batch is the winner of all
changes.  An older change arriving after a delete cannot win, so the deleted key
stays deleted.

So the stream keeps no state of its own.  Each micro-batch writes the winners of
its rows into its own ``batch=<id>`` folder of the update table (a replayed batch
overwrites its folder, so a restart neither loses nor doubles a change).  A
batch's write costs the batch, not the table.  Readers take the winner per key;
``compact_updates`` folds the folders into one while the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from depotflow.sources.sinks import TableStore

INVOICE_KEY = ("Instance", "Invoice_Header_No")
SEQUENCE = "Update_date"

INVOICE_SCHEMA = T.StructType([
    T.StructField("Invoice_Header_No", T.StringType()),
    T.StructField("Sales_Center_Id", T.LongType()),
    T.StructField("Route_Id", T.LongType()),
    T.StructField("Retailer_Id", T.LongType()),
    T.StructField("Invoice_Date", T.TimestampNTZType()),
    T.StructField("Invoice_Amount", T.DecimalType(18, 4)),
    T.StructField("Paid_Amount", T.DecimalType(18, 4)),
    T.StructField("Pesito_Credit_Amount", T.DecimalType(18, 4)),
    T.StructField("Visit_Count", T.IntegerType()),
    T.StructField("Pesito_Commission_Amount", T.DecimalType(18, 4)),
    T.StructField("Balance_Amount", T.DecimalType(18, 4)),
    T.StructField("Update_date", T.TimestampNTZType()),
    T.StructField("Instance", T.StringType()),
    T.StructField("Active", T.BooleanType()),
])


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per key, the change with the greatest sequence (batch or stream).

    Ties on the sequence go to the greater remaining columns in order, the
    same order ``operators.aggregates.latest_per_key`` uses.
    """
    cols = changes.columns
    order = [SEQUENCE] + [c for c in cols if c not in INVOICE_KEY and c != SEQUENCE]
    return (
        changes.groupBy(*INVOICE_KEY)
        .agg(F.max(F.struct(*order)).alias("w"))
        .select(*INVOICE_KEY, *[F.col(f"w.{c}").alias(c) for c in order])
        .select(*cols)
    )


def invoice_state(store: TableStore, updates_table: str = "invoice_updates") -> DataFrame:
    """The winner of every key seen so far, tombstones included."""
    return winning_changes(store.read(updates_table).drop("batch"))


def current_invoices(state: DataFrame) -> DataFrame:
    """The current-state view: winners that are active, lower-case columns."""
    return state.where(F.coalesce(F.col("Active"), F.lit(False))).select(
        *[F.col(c).alias(c.lower()) for c in state.columns]
    )


def compact_updates(store: TableStore, updates_table: str = "invoice_updates") -> None:
    """Fold all batch folders into the newest one (run while the stream is
    stopped); the view is unchanged."""
    updates = store.read(updates_table)
    last = updates.agg(F.max("batch")).first()[0]
    if last is None:
        return
    store.fold(invoice_state(store, updates_table), updates_table, "batch", last)


def start_invoice_apply(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    updates_table: str = "invoice_updates",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start applying the invoice change files under ``source_dir``.

    ``checkpoint`` keeps source progress; it must be on storage shared by
    the cluster.  With ``available_now`` the query
    processes what has arrived and stops.
    """
    reader = spark.readStream.schema(INVOICE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        winning_changes(batch).write.mode("overwrite").parquet(f"{store.path(updates_table)}/batch={batch_id}")

    writer = reader.parquet(source_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
