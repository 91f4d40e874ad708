"""Table maintenance jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.lineage import ensure_checkpoint_dir
from depotflow.sources.sinks import compact_folder

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compacted_copy(spark: SparkSession, src_path: str, work_root: str | None = None,
                   target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet table at ``src_path`` into files near
    ``target_bytes`` in a new folder under ``work_root`` (by default the
    cluster's checkpoint folder) and return the copy.  Rows, column names
    and types are unchanged."""
    root = (work_root or ensure_checkpoint_dir(spark)).rstrip("/")
    dst = f"{root}/compact-{uuid.uuid4().hex}"
    compact_folder(spark, src_path, dst, target_bytes)
    return spark.read.parquet(dst)
