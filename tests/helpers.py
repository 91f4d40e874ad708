"""Shared test helpers: SQL checks in DuckDB and tiny hand-built tables."""

from __future__ import annotations

import collections
import decimal
import glob
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

PLANS = Path(__file__).resolve().parents[1] / "depotflow" / "plans"


def sql_text(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df: DataFrame, sql: str, root: str) -> int:
    """The Spark result equals the SQL result as a bag of rows; returns the count."""
    got = bag(df.collect())
    want = bag(duck(root).execute(sql).fetchall())
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    assert got == want, f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    return sum(want.values())


def write_tables(spark: SparkSession, folder: str, like_root: str, tables: dict[str, list[dict]]) -> str:
    """Write hand-built rows (dicts; missing columns are NULL) as
    ``<folder>/<name>.parquet`` with the schema of the same table under
    ``like_root``.  Tables not given are written empty so every plan finds
    all its inputs."""
    from depotflow.sources.tables import RAW_TABLES

    for name in RAW_TABLES:
        schema = spark.read.parquet(f"{like_root}/{name}.parquet").schema
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
