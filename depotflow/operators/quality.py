"""Data-quality rules.

A rule is a named boolean expression that a valid row satisfies.  A row
violates it when the expression is false *or NULL*.

* ``expect`` (warn): keeps every row and counts violations with
  ``DataFrame.observe`` - the counts are collected by the same job that
  writes the table, no second pass.
* ``split`` (enforce): rows that break any rule go to a quarantine frame
  with the names of the rules they broke; kept plus quarantined equals the
  input.
* ``violation_report``: one aggregate pass giving rows checked and
  violations per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str  # Spark SQL boolean expression over the dataset's columns

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


def expect(df: DataFrame, rules: Sequence[Rule], name: str = "quality") -> tuple[DataFrame, Observation]:
    """Attach warn-only rules; read ``observation.get`` after an action."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows_checked")]
    metrics += [F.count_if(~r.holds()).alias(r.name) for r in rules]
    return df.observe(obs, *metrics), obs


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined); quarantined rows carry ``broken_rules``."""
    broken = F.filter(
        F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    tagged = df.withColumn("broken_rules", broken)
    kept = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    quarantined = tagged.where(F.size("broken_rules") > 0)
    return kept, quarantined


def violation_report(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: dataset, rule, rows_checked, violations."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~r.holds()).alias(f"v{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{r.name}', v{i}" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(rules)}, {pairs}) AS (rule, violations)",
        "rows_checked",
    ).select(
        "dataset",
        "rule",
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
        F.col("violations").cast("bigint").alias("violations"),
    )
