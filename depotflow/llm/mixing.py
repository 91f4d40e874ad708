"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed pseudo-random order; a
source whose target exceeds its size is queued again, epoch after epoch.  A
document's *virtual finish time* is the number of its source's tokens served
up to and including it, divided by the source's target.  Serving the smallest
finish time first keeps all sources at the same fraction of their targets, so
cutting the global order where the budget is used up leaves the wanted mix.

The finish times need running sums per source.  A source may hold most of the
corpus, so its queue is cut into slices by leading bits of the shuffle key:
slices are summed first, and the running sum inside a slice starts from the sum
of the slices before it.  No task holds more than one slice of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of each source's queue.
SLICES = 1024


def targets(sizes: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Share a token budget among sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``.
    The budget is ``share`` times all sizes.  No target exceeds ``most_epochs``
    times its source's size; what a capped source leaves goes to the others by
    weight until none is above its cap.  Adds ``target`` (double).

    Sources fill up in order of cap per weight, so the common rate of the
    uncapped ones follows from running sums over that order: it is the rate at
    the first source that does not reach its cap.  Sources without tokens or
    without weight get 0.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    useful = (F.col("source_size") > 0) & (F.col("weight") > 0)
    order = Window.orderBy(F.col("_fill").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    # The rate tokens/weight if exactly the sources before this one are capped.
    rate = (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(onward)
    return (
        sizes.withColumns(
            {
                "_budget": budget,
                "_cap": F.when(useful, cap).otherwise(0.0),
                "_w": F.when(useful, F.col("weight").cast("double")).otherwise(0.0),
                "_fill": F.when(useful, cap / F.col("weight")),
            }
        )
        .withColumn("_rate", F.when(F.col("_fill").isNotNull(), rate))
        .withColumn("_level", F.max(F.when(F.col("_rate") <= F.col("_fill"), F.col("_rate"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap"))))
        .drop("_budget", "_cap", "_w", "_fill", "_rate", "_level")
    )


def finish_times(docs: DataFrame, goals: DataFrame, seed: int = 0) -> DataFrame:
    """Place each document in its source's queue.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (tokens); ``goals`` has
    ``source``, ``source_size`` and ``target``.  Adds the source's size and
    target and ``served``: the source's tokens up to and including the document
    in the first epoch.  ``served / target`` is its virtual finish time.  NULL
    sources form one source.  Repeated rows queue one after the other.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = docs.withColumn("_key", key).withColumn("_slice", F.pmod("_key", F.lit(SLICES)))
    slices = placed.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    starts = null_safe(starts, goals, ["source"], "inner")
    inside = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = placed.withColumn("_served", running)
    return (
        null_safe(queued, starts, ["source", "_slice"], "inner")
        .withColumn("served", F.col("_before") + F.col("_served"))
        .drop("_key", "_slice", "_served", "_before")
    )


def null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on columns of equal names where NULL equals NULL."""
    names = {c: f"_right_{c}" for c in on}
    right = right.withColumnsRenamed(names)
    same: Column = F.lit(True)
    for c, r in names.items():
        same = same & F.col(c).eqNullSafe(F.col(r))
    return left.join(right, same, how).drop(*names.values())


def mix(docs: DataFrame, weights: DataFrame, share: float, most_epochs: int, seed: int = 0) -> DataFrame:
    """Take tokens from ``docs`` so that sources meet their targets.

    ``docs``: ``doc_id``, ``source``, ``size``; ``weights``: ``source``,
    ``weight`` (a source without a weight is not taken from).  Returns ``docs``
    with ``source_size``, ``target``, ``finish`` (the virtual finish time in the
    first epoch, NULL without a target) and ``taken``: the document's tokens in
    the mix over all epochs.  Rows come range-sorted by finish time, the order in
    which to serve them.

    At virtual time 1 every source has served its target, so that is where the
    budget ends: documents finishing by then are taken whole, and the one that
    crosses it is cut there.  Equal input gives equal output.  An empty table
    gives no rows; NULL sizes count as 0.
    """
    docs = docs.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = null_safe(sizes, weights.select("source", "weight"), ["source"], "left")
    goals = targets(sizes.withColumn("weight", F.coalesce("weight", F.lit(0))), share, most_epochs)
    queued = finish_times(docs, goals.drop("weight"), seed)
    words = F.round("target").cast("long")
    taken: Column = F.lit(0).cast("long")
    for epoch in range(most_epochs):
        left = words - F.lit(epoch) * F.col("source_size") - (F.col("served") - F.col("size"))
        taken = taken + F.greatest(F.lit(0), F.least("size", left))
    finish = F.when(F.col("target") > 0, F.col("served") / F.col("target"))
    return (
        queued.withColumns({"taken": taken, "finish": finish})
        .drop("served")
        .orderBy(F.col("finish").asc_nulls_last(), "doc_id")
    )
