"""Channel paths kept current from arriving code-list files.

Rows of the four channel levels (national account, account channel,
sub-chain, format channel) land as code-list files from the code list and
the channel master.  Each row is a version of one node (tenant, level type,
code id) stamped with an event time: epoch milliseconds when the feed
carries them, else the row's modification (or creation) stamp.

Versions may arrive in any order, however late: node stamps span years, so
the newest stamp seen says nothing about what is still to come.  Each
micro-batch writes its versions into its own folder (``batch=<id>``); a replayed
batch overwrites its own folder, so restarts neither lose nor double versions.
The current tree is the newest version of every node, inactive versions
included, so a deactivated code drops out of the paths and a version delivered
twice changes nothing; the paths are rebuilt from it by the batch walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.operators.aggregates import dedupe
from depotflow.plans.channels import CHANNEL_LEVELS, NODE_COLUMNS, channel_paths
from depotflow.sources.sinks import TableStore
from depotflow.sources.tables import RAW_SCHEMAS

NODE_KEY = ["Instance", "Lov_Type", "Lov_Id"]


def channel_node_stream(
    spark: SparkSession,
    folder: str,
    *,
    tenant: str | None = None,
    file_glob: str | None = None,
    epoch_ms_col: str | None = None,
    schema: str = RAW_SCHEMAS["list_value"],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming versions of channel nodes, each with its event time."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder).where(F.col("Lov_Type").isin([t for _, t in CHANNEL_LEVELS]))
    if tenant is not None:
        rows = rows.where(F.col("Instance") == tenant)
    if epoch_ms_col:
        event = F.timestamp_millis(F.col(epoch_ms_col).cast("bigint"))
    else:
        event = F.coalesce(F.col("Modified_Date"), F.col("Created_Date")).cast("timestamp")
    return rows.select(*NODE_COLUMNS, event.alias("event_time"))


def start_channel_path_stream(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    *,
    nodes_table: str = "channel_nodes",
    available_now: bool = True,
    **stream_options,
) -> StreamingQuery:
    """Start folding channel-node versions under ``source_dir`` into
    ``nodes_table``.  ``checkpoint`` keeps source progress; it must be on
    storage shared by the cluster."""
    versions = channel_node_stream(spark, source_dir, **stream_options)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store.path(nodes_table)}/batch={batch_id}")

    writer = versions.writeStream.outputMode("append").foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_nodes(store: TableStore, nodes_table: str = "channel_nodes") -> DataFrame:
    """Newest version of every node seen; a later batch wins a tie."""
    versions = store.read(nodes_table)
    return dedupe(versions, NODE_KEY, [F.col("event_time").desc(), F.col("batch").desc()]).drop("batch")


def current_channel_paths(store: TableStore, nodes_table: str = "channel_nodes") -> DataFrame:
    """National-to-format paths of the current tree."""
    return channel_paths(current_nodes(store, nodes_table))


def compact_nodes(store: TableStore, nodes_table: str = "channel_nodes") -> None:
    """Fold all batch folders into the newest one (run while the stream is
    stopped); the current tree is unchanged."""
    versions = store.read(nodes_table)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return
    store.fold(current_nodes(store, nodes_table), nodes_table, "batch", last)
