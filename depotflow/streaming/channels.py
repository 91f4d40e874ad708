"""Code-list changes of one type and tenant as a stream.

New code-list files are read as they land; only active rows of the chosen
type and tenant pass.  Event time comes from an epoch-milliseconds column
when the feed carries one, else from the row's modification (or creation)
stamp, and a one-hour watermark bounds how late a change may arrive for
stateful consumers downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.sources.tables import RAW_SCHEMAS

LATENESS = "1 hour"


def code_change_stream(
    spark: SparkSession,
    folder: str,
    lov_type: str,
    tenant: str,
    *,
    file_glob: str | None = None,
    epoch_ms_col: str | None = None,
    schema: str = RAW_SCHEMAS["list_value"],
) -> DataFrame:
    """Streaming DataFrame of the active codes of ``lov_type`` in ``tenant``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = reader.parquet(folder).where(
        (F.col("Lov_Type") == lov_type) & (F.col("Instance") == tenant) & F.coalesce(F.col("Active"), F.lit(False))
    )
    if epoch_ms_col:
        event = F.timestamp_millis(F.col(epoch_ms_col).cast("bigint"))
    else:
        # the watermark needs a zone-aware timestamp; readers convert back
        event = F.coalesce(F.col("Modified_Date"), F.col("Created_Date")).cast("timestamp")
    return (
        rows.select("Lov_Id", "Lov_Parent_Id", "Lov_Code", "Lov_name", "Lov_Type", "Instance", event.alias("event_time"))
        .withWatermark("event_time", LATENESS)
    )


def captured_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """The captured changes with the event time as a wall-clock timestamp
    (the exact inverse of the cast made for the watermark)."""
    df = spark.read.parquet(out_path)
    return df.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))


def start_code_change_capture(stream: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append the stream to Parquet files at ``out_path`` (exactly once per
    file through the file sink's own log)."""
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()
