"""Cutting lineage with reliable checkpoints.

A plan that reads a table and then overwrites it must not depend on the old
files any more when the write starts.  ``cut_lineage`` materialises a
DataFrame with ``checkpoint()`` into the shared folder the cluster names in
``spark.checkpoint.dir``; the files survive the loss of an executor, unlike
executor-local caches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; refuse to guess one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return a DataFrame
    that reads it back, independent of ``df``'s inputs."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder name under the shared checkpoint folder, for the tables
    and stream checkpoints of one run."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared checkpoint folder and
    read it back, so that later steps neither repeat its work nor depend on
    the executors that did it."""
    spark = df.sparkSession
    path = f"{work_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
