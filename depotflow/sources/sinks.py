"""Output side: load styles on Parquet tables.

Output tables are Parquet folders under one root.  The load styles the
daily jobs need are:

* ``overwrite``        - truncate and reload the whole table;
* ``replace_slice``    - replace the rows of one value of a partition column
                         (one business day, one store day), creating the
                         table on first run; an empty result empties the day;
* ``replace_range``    - the same for all values from one to another;
* ``replace_slices``   - replace every partition value present in a result
                         (backfills);
* ``upsert``           - update matching keys (NULL-safe), insert the rest,
                         never delete; rewrites only the slices it touches;
* ``append``           - add rows by column name;
* ``compact``          - rewrite a table's files toward a target size.

Slices are Hive-style partitions, so a day filter on the table prunes to one
folder.  Slices are replaced by dynamic partition overwrite: Spark writes the
new rows aside and puts them in place when all tasks are done, so a write that
fails midway leaves the old rows.  Plain Parquet has no transactions: a reader
that lists the folder at that moment can see the day missing.  ``compact``
writes a new folder, to which the caller then switches readers.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from depotflow.operators.lineage import cut_lineage


class TableStore:
    """Output tables kept as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The table's rows.  A partitioned table whose every slice is empty
        has no data file to take a schema from; its schema then comes from
        the ``_schema`` note written when the table was created (names
        starting with ``_`` are invisible to Parquet readers)."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            note = self._schema_note(name)
            if note is None:
                raise
            return self.spark.createDataFrame([], note)

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except AnalysisException:
            return False

    def _schema_note(self, name: str) -> T.StructType | None:
        try:
            text = self.spark.read.text(f"{self.path(name)}/_schema").first()
        except AnalysisException:
            return None
        return T.StructType.fromJson(json.loads(text[0])) if text else None

    def _note_schema(self, name: str, schema: T.StructType) -> None:
        self.spark.createDataFrame([(schema.json(),)], "s string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{self.path(name)}/_schema")

    # -- whole-table loads -------------------------------------------------

    def overwrite(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Truncate and reload.  A source computed from this same table must
        be cut from it first (``cut_lineage``), as ``upsert`` does."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Append rows, matching columns by name."""
        if self.exists(name):
            cols = self.read(name).columns
            df = df.select(*cols)
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))

    def append_new(self, df: DataFrame, name: str, keys: list[str], partition_by: str | None = None) -> None:
        """Append only rows whose ``keys`` (NULL-safe) are not in the table
        yet, so overlapping windows do not repeat rows.  Of a partitioned table only
        the partitions that ``df`` has rows for are read."""
        if self.exists(name):
            target = self.read(name)
            if partition_by:
                df = cut_lineage(df)
                touched = [r[0] for r in df.select(partition_by).distinct().collect() if r[0] is not None]
                target = target.where(F.col(partition_by).isin(touched) | F.col(partition_by).isNull())
            cond = [df[k].eqNullSafe(target[k]) for k in keys]
            df = cut_lineage(df.join(target.select(*keys), cond, "left_anti"))
        self.append(df, name)

    # -- slice loads -------------------------------------------------------

    def replace_slice(self, df: DataFrame, name: str, column: str, value) -> None:
        """Replace the ``column = value`` slice with ``df``; see ``replace_range``."""
        self.replace_range(df, name, column, value, value)

    def replace_range(self, df: DataFrame, name: str, column: str, first, last) -> None:
        """Replace the slices from ``first`` to ``last``, both included, with ``df``.

        A row of ``df`` outside them is an error, and then nothing is replaced.
        Slices that ``df`` has no rows for end up empty.  The table is created on
        first run; running the same range twice equals running it once; other slices
        are untouched.  New rows are in place before any slice is emptied.
        """
        if first is None or last is None:
            raise ValueError("a slice value cannot be NULL")
        found = F.coalesce(F.col(column).cast("string"), F.lit("NULL"))
        span = f"{first}" if first == last else f"{first} to {last}"
        message = F.concat(F.lit(f"{name}: a row belongs to {column} = "), found, F.lit(f", not {span}"))
        within = F.col(column).between(F.lit(first), F.lit(last))
        rows = cut_lineage(df.where(F.when(within, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))))
        filled = {r[0] for r in rows.select(column).distinct().collect()}
        stale = set()
        if self.exists(name):
            stale = {r[0] for r in self.read(name).where(within).select(column).distinct().collect()} - filled
        if filled:
            self.replace_slices(rows, name, column, single=len(filled) == 1)
        for value in stale if filled else stale | {first}:
            self._empty_slice(rows.schema, name, column, value)

    def _empty_slice(self, schema: T.StructType, name: str, column: str, value) -> None:
        """Remove the rows of one slice; creates the table if it is missing."""
        fields = [f for f in schema.fields if f.name != column]
        if not self.exists(name):
            self._note_schema(name, T.StructType([*fields, schema[column]]))
            return
        table = f"slice_{uuid.uuid4().hex}"
        part_type = schema[column].dataType.simpleString()
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        try:
            self.spark.sql(
                f"CREATE TABLE {table} ({ddl}, `{column}` {part_type}) USING parquet "
                f"PARTITIONED BY (`{column}`) LOCATION '{self.path(name)}'"
            )
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {_sql_literal(value, part_type)}) "
                f"SELECT {nothing} WHERE false"
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def replace_slices(self, df: DataFrame, name: str, column: str, single: bool = False) -> None:
        """Replace every ``column`` value present in ``df`` (dynamic partition
        overwrite); values absent from ``df`` keep their rows.  Rows are
        rebalanced on ``column`` first so each slice is written by few tasks
        (adaptive execution still splits a slice that is too large).  The rows of a
        ``single`` slice don't move: the tasks that hold them write them."""
        existed = self.exists(name)
        rows = df if single else df.hint("rebalance", column)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(name))
        )
        if not existed:
            self._note_schema(name, df.select(*[c for c in df.columns if c != column], column).schema)

    def snapshot(self, df: DataFrame, name: str, storeday) -> None:
        """Store the current rows of ``df`` under ``storeday``, replacing that
        day's snapshot and keeping the others."""
        stamped = df.withColumn("storeday", F.lit(storeday).cast("date"))
        self.replace_slice(stamped, name, "storeday", storeday)

    def slice_count(self, name: str, column: str, value) -> int:
        """Rows stored under one slice value."""
        return self.read(name).where(F.col(column) == F.lit(value)).count()

    # -- keyed loads -------------------------------------------------------

    def upsert(self, df: DataFrame, name: str, keys: list[str], partition_by: str, keep_first: tuple[str, ...] = ()) -> None:
        """Merge ``df`` into the table on ``keys`` with NULL-safe equality.

        Matched rows are replaced whole, but for the columns ``keep_first``,
        which keep the values they were first stored with; unmatched source rows
        are inserted, no target row is deleted.  ``df`` must hold one row per key
        (see ``operators.aggregates.dedupe``).  The table is partitioned by the
        key column ``partition_by``, and only the partitions that ``df`` has rows
        for are read and rewritten.
        """
        if partition_by not in keys:
            raise ValueError(f"{partition_by} must be one of the keys {keys}")
        source = cut_lineage(df)
        if not self.exists(name):
            self.replace_slices(source, name, partition_by)
            return
        touched = [r[0] for r in source.select(partition_by).distinct().collect()]
        slices = F.col(partition_by).isin([v for v in touched if v is not None])
        if None in touched:
            slices = F.coalesce(slices, F.lit(True))
        target = self.read(name).where(slices)
        same = [source[k].eqNullSafe(target[k]) for k in keys]
        kept = target.join(source.select(*keys), same, "left_anti")
        if keep_first:
            first = target.select(*keys, *[F.col(c).alias(f"__first_{c}") for c in keep_first])
            matched = source.join(first, [source[k].eqNullSafe(first[k]) for k in keys], "left")
            source = matched.select(
                *[F.coalesce(first[f"__first_{c}"], source[c]).alias(c) if c in keep_first else source[c] for c in source.columns]
            )
        self.replace_slices(cut_lineage(kept.unionByName(source.select(*target.columns))), name, partition_by)

    def fold(self, df: DataFrame, name: str, column: str, into) -> None:
        """Replace all slices of the table by ``df``, stored as the newest slice
        ``into``.  The new slice is complete before the older ones are emptied, so
        a reader that takes the newest version of a row is right throughout."""
        rows = cut_lineage(df.withColumn(column, F.lit(into)))
        older = [r[0] for r in self.read(name).select(column).distinct().collect() if r[0] != into]
        self.replace_slices(rows, name, column)
        for value in older:
            self._empty_slice(rows.schema, name, column, value)

    # -- maintenance -------------------------------------------------------

    def compact(self, name: str, target_bytes: int = 128 * 1024 * 1024) -> str:
        """Rewrite table ``name`` into files of ``target_bytes`` in a new folder.
        Returns its path, to which the caller switches readers."""
        src_path = self.path(name)
        new_path = f"{src_path}__compact_{uuid.uuid4().hex}"
        compact_folder(self.spark, src_path, new_path, target_bytes)
        return new_path


def compact_folder(spark: SparkSession, src_path: str, dst_path: str, target_bytes: int = 128 * 1024 * 1024) -> None:
    """Copy the Parquet table at ``src_path`` to the new folder ``dst_path``.

    Partition folders stay.  In each, all files are near ``target_bytes`` but for
    one with the rest.
    """
    for partition, size in sorted(partition_bytes(spark, src_path).items()):
        rows = spark.read.parquet(f"{src_path}{partition}")
        compact_frame(rows, size, target_bytes).write.parquet(f"{dst_path}{partition}")


def partition_bytes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of the Parquet files in each partition folder (``/column=value...``;
    empty for a table without partitions).

    The binary-file source lists files with their lengths and reads no
    content when only the length is selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    partition = F.regexp_extract("path", r"((?:/[^/=]+=[^/]*)*)/[^/]+$", 1).alias("partition")
    return {r[0]: int(r[1]) for r in files.groupBy(partition).agg(F.sum("length")).collect()}


def compact_frame(df: DataFrame, input_bytes: int, target_bytes: int) -> DataFrame:
    """Deal the rows of a file scan, in their order, to tasks that write one file
    each: all get the rows that make up ``target_bytes``, the last one the rest.

    A row's place follows from the number of rows that each scan task reads.
    """
    if input_bytes <= target_bytes:
        return df.coalesce(1)
    counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
    starts, total = [], 0
    for task in range(max(counts) + 1):
        starts.append(total)
        total += counts.get(task, 0)
    per_file = math.ceil(total * target_bytes / input_bytes)
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    before = F.element_at(F.array(*map(F.lit, starts)), F.spark_partition_id() + 1)
    numbered = df.withColumn("__file", F.floor((before + in_task) / per_file).cast("int"))
    return numbered.repartitionById(math.ceil(total / per_file), "__file").drop("__file")


def _sql_literal(value, type_name: str) -> str:
    if type_name == "date":
        return f"DATE'{value}'"
    if type_name.startswith("timestamp"):
        kw = "TIMESTAMP_NTZ" if type_name == "timestamp_ntz" else "TIMESTAMP"
        return f"{kw}'{value}'"
    if type_name == "string":
        s = str(value).replace("'", "\\'")
        return f"'{s}'"
    return str(value)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape ``df`` to a declared table schema: columns by name, in the
    schema's order, cast to its types; a missing column is an error."""
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"columns missing for the table schema: {missing}")
    return df.to(schema)
