"""Reading text tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def unbounded(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the corpus: it is never broadcast, also
    not while it happens to be small, so a job moves data alike at every size."""
    return df.hint("merge")
