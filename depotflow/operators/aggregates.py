"""Grouped totals, unit pivots, deduplication and newest-version picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_sum(label_col: str, label: str, value_col: str) -> Column:
    """``sum(CASE WHEN label_col = label THEN value ELSE 0 END)``.

    The label test is exact (case counts).  A row of another label adds 0; a
    row of this label with a NULL value adds NULL, so the sum is NULL only
    when every term is NULL.
    """
    return F.sum(F.when(F.col(label_col) == label, F.col(value_col)).otherwise(F.lit(0)))


def bucket_pick(label_col: str, label: str, value_col: str) -> Column:
    """The value when the label matches, else 0 (no summing)."""
    return F.when(F.col(label_col) == label, F.col(value_col)).otherwise(F.lit(0))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL keys compare equal).

    With ``order_by`` the first row in that order is kept; otherwise the
    remaining columns, in order, break ties so reruns keep the same row.
    ``row_number() = 1`` lets Spark cut each partition to one row per key
    before the shuffle.
    """
    order = list(order_by) if order_by else [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Newest version per key; a NULL version loses to any stamped one.

    Ties on the version are broken by the other columns so the pick is
    deterministic.
    """
    others = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys and c != version_col]
    return dedupe(df, keys, [F.col(version_col).desc_nulls_last(), *others])
