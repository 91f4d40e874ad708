"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Every permutation of the shingle
space gives two signature values, the smallest and the largest hash: each is
equal for two sets with a probability that is their Jaccard similarity.  So a
signature needs half the hash evaluations of plain MinHash, and estimates from
it vary less.  Bands of four values (two permutations) bring similar documents
into common buckets; their shingle sets then decide.

Documents with equal sets are one *class* from the start.  Classes in a small
bucket are compared with each other.  In a crowded bucket all are compared with
its most central class (the one with most company over all its buckets), and
the crowd is banded again by eight values, which separates groups that share
more.  The number of comparisons thus grows with the number of documents, not
with the square of a group.

These comparisons join most of a crowd.  Where some of a crowded bucket stays
apart, an exact join finds the links that are left: similar sets must share one
of their first shingles, rarest first, early enough in both.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators.components import components
from depotflow.llm.tables import unbounded
from depotflow.operators.lineage import stored
from depotflow.llm.words import WordHashes, in_parts, mixed

# Chance that two documents just at the threshold share no band.
MISSED = 1e-5
# Classes that a bucket may have for all of them to be compared.
CROWD = 12
# Shingles are counted by their last bits, in a table of this many numbers.
COUNTS = 2**18

_BLOCK = 4096


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of a shorter text,
    the whole text's.  A-Z count as lower case."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    codes = hashes.of(tokens)
    width = min(words, len(codes))
    count = len(codes) - width + 1
    joined = np.full(count, width, np.uint64)
    for i in range(width):
        joined = mixed(joined + codes[i : i + count])
    return np.unique(joined)


def band_keys(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key for each pair of permutations, from both minima and maxima."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        hashed = factors[:, None] * shingles[None, i : i + _BLOCK] + offsets[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    key = np.arange(len(factors) // 2, dtype=np.uint64)
    for values in (low[::2], high[::2], low[1::2], high[1::2]):
        key = mixed(key + values)
    return key.view(np.int64)


def bands_for(percent: int) -> int:
    """Bands of four values that find pairs of this similarity but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent, 99) ** 4 / 100**4))


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``."""
    rng = np.random.default_rng(7)
    factors, offsets = rng.integers(0, 2**64 - 1, (2, 2 * bands_for(percent)), np.uint64, endpoint=True)
    factors = factors | np.uint64(1)

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            sets = [shingle_set(text, words, hashes) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": [band_keys(s, factors, offsets) if len(s) else None for s in sets],
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, set_key binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInPandas(sketch, schema)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the full set as hashes."""

    def full(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            sets = [shingle_set(text, words, hashes).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(full, f"doc_id {kind}, shingles array<bigint>")


def _company(buckets: DataFrame) -> DataFrame:
    """Rows of buckets (``key``, ``doc_id``) with company, and its size ``n``."""
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return buckets.join(sizes, "key")


def _with_centre(members: DataFrame) -> DataFrame:
    """Pairs of each member of a bucket with the bucket's most central one."""
    popular = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    ranked = members.join(popular, "doc_id")
    best = F.max(F.struct(F.col("weight"), (-F.col("doc_id")).alias("minus"))).alias("best")
    centres = ranked.groupBy("key").agg(best).select("key", (-F.col("best.minus")).alias("centre"))
    return members.join(centres, "key").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))


def _each_other(members: DataFrame) -> DataFrame:
    """Pairs within buckets of at most ``CROWD`` members."""
    small = members.where(F.col("n") <= CROWD)
    other = small.select("key", F.col("doc_id").alias("b"))
    return small.join(other, "key").where(F.col("doc_id") < F.col("b")).select(F.col("doc_id").alias("a"), "b")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a`` < ``b``) worth comparing among classes (``doc_id``, ``bands``), and
    the members (``key``, ``doc_id``) of crowded buckets, of which some pairs are left out."""
    members = stored(_company(classes.select("doc_id", F.explode("bands").alias("key"))), "buckets")
    crowded = members.where(F.col("n") > CROWD)
    following = F.concat(F.slice("bands", 2, F.size("bands")), F.slice("bands", 1, 1))
    paired = F.zip_with("bands", following, lambda key, other: F.xxhash64(key, other))
    finer = classes.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi")
    finer = stored(_company(finer.select("doc_id", F.explode(paired).alias("key"))), "finer-buckets")
    pairs = _each_other(members).union(_with_centre(crowded))
    pairs = pairs.union(_each_other(finer)).union(_with_centre(finer.where(F.col("n") > CROWD)))
    return pairs.select(*_ordered("a", "b")).where("a < b").distinct(), crowded.select("key", "doc_id")


def apart(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id`` and ``root`` of the members of buckets that more than one component shares."""
    rooted = crowded.join(unbounded(roots), F.col("doc_id") == F.col("node"), "left")
    rooted = rooted.select("key", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rooted.join(unbounded(split), "key", "left_semi").select("doc_id", "root").distinct()


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a set (``doc_id``, ``root``, ``shingles``) must meet each
    similar one: ``shingle``, ``doc_id``, ``root``, the set's ``size``, and how many of its
    shingles are ``left`` from this one on, rarest first."""
    slot = F.col("shingle").bitwiseAND(F.lit(COUNTS - 1))
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).count().toArrow()
    counts = np.zeros(COUNTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["count"].to_numpy()

    def first(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            parts = []
            for doc_id, root, shingles in batch.itertuples(index=False):
                times = counts[shingles & (COUNTS - 1)]
                size = len(shingles)
                order = np.lexsort((shingles, times))[: size + -percent * size // 100 + 1]
                left = size - np.arange(len(order))
                met = times[order] > 1
                parts.append(pd.DataFrame({"shingle": shingles[order][met], "doc_id": doc_id, "root": root, "size": size, "left": left[met]}))
            yield pd.concat(parts)

    kind = sets.schema["doc_id"].dataType.simpleString()
    schema = f"shingle bigint, doc_id {kind}, root {kind}, size bigint, left bigint"
    return sets.select("doc_id", "root", "shingles").mapInPandas(first, schema)


def missing_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of different components that hold all similar ones among
    ``sets`` (``doc_id``, ``root``, ``shingles``)."""
    firsts = stored(first_shingles(sets, percent), "first-shingles")
    # Of two components that meet at a shingle, one is not the largest there.
    largest = firsts.groupBy("shingle", "root").count().groupBy("shingle")
    largest = largest.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    met = unbounded(largest.where("roots > 1").select("shingle", "main"))
    strays = firsts.join(met, "shingle").where("root != main")
    strays = strays.select("shingle", *[F.col(c).alias(f"_{c}") for c in ("doc_id", "root", "size", "left")])
    shared = F.least("left", "_left")
    enough = (100 + percent) * shared >= percent * (F.col("size") + F.col("_size"))
    pairs = firsts.join(unbounded(strays), "shingle").where((F.col("root") != F.col("_root")) & enough)
    return pairs.select(*_ordered("doc_id", "_doc_id")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar: shared * 100 >= percent * united."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    united = F.size("_a") + F.size("_b") - F.col("_shared")
    both = pairs.join(unbounded(one), "a").join(unbounded(other), "b").withColumn("_shared", shared)
    return both.where(100 * F.col("_shared") >= percent * united).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns for
    each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the row's own).  Texts
    without words (NULL, empty, white space) are linked with nothing.  Rows
    that repeat an id are kept or dropped together.
    """
    sketched = stored(sketches(docs, words, percent), "sketches")
    full = sketched.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = full.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", "set_key"], "left_semi")
    pairs, crowded = candidates(firsts.select("doc_id", "bands").dropDuplicates(["doc_id"]))
    pairs = stored(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.join(unbounded(needed), "doc_id", "left_semi"), words), "sets")
    sets = sets.dropDuplicates(["doc_id"])
    roots = components(confirmed(pairs, sets, percent))
    rest = stored(sets.join(unbounded(apart(crowded, roots)), "doc_id"), "apart")
    links = confirmed(missing_pairs(rest, percent), rest, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
    classes = classes.join(roots, F.col("first") == F.col("node"), "left")
    classes = classes.select("set_key", F.coalesce("root", "first").alias("component_id"))
    return (
        sketched.drop("bands")
        .join(classes, "set_key", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
