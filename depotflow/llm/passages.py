"""Removing passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Its *minimiser* is the smallest hash of
the ``SEED`` words long runs in it.  Neighbouring windows mostly share their
minimiser; such a stretch travels as one packed string to the minimiser's
bucket, where equal windows must meet.  Buckets are sorted by document, so the
first document with a window keeps it, and all later ones lose it.

What keeps this in bounds:

- Documents with exactly equal words are settled by a digest of the whole.
- Minimisers found in a single document can't hide a repeated window, so only
  stretches with shared ones travel.
- Equal stretches within a batch are settled there; one of them travels.
- A minimiser in more than ``COMMON`` documents would make a huge bucket.  Its
  windows travel one by one as digests, to a bucket of their own each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import unbounded
from depotflow.operators.lineage import stored
from depotflow.llm.words import WordHashes, in_parts, mixed

WINDOW = 50
SEED = 8
COMMON = 500
_DIGEST = 16


def minimisers(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """The minimiser of each window; none if there are fewer than ``WINDOW`` words."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    runs = hashes.of(words)
    width = 1
    while width < SEED:
        runs = mixed(runs[:-width] * np.uint64(3) + runs[width:])
        width *= 2
    seeds = WINDOW - SEED + 1
    width = 1
    while 2 * width <= seeds:
        runs = np.minimum(runs[:-width], runs[width:])
        width *= 2
    if width < seeds:
        runs = np.minimum(runs[: width - seeds], runs[seeds - width :])
    return runs.view(np.int64)


def outlines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``words_sha256`` (words joined by one space) and the
    distinct ``minimisers``."""

    def outline(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            words = [(text or "").encode().split() for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(w) for w in words],
                    "words_sha256": [hashlib.sha256(b" ".join(w)).hexdigest() for w in words],
                    "minimisers": [np.unique(minimisers(w, hashes)) for w in words],
                }
            )

    return docs.mapInPandas(outline, "doc_id bigint, n_words bigint, words_sha256 string, minimisers array<bigint>")


def shared_minimisers(originals: DataFrame) -> DataFrame:
    """``doc_id`` with its minimisers that other documents have too (``shared``),
    and those among them that very many have (``common``)."""
    each = originals.select("doc_id", F.explode("minimisers").alias("minimiser"))
    known = each.groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")
    )
    known = known.where("low < high").select("minimiser", F.when(F.col("n") > COMMON, F.col("minimiser")).alias("common"))
    return each.join(known, "minimiser").groupBy("doc_id").agg(
        F.collect_list("minimiser").alias("shared"), F.collect_list("common").alias("common")
    )


def stretches(mins: np.ndarray, words: list[bytes], shared: np.ndarray, common: np.ndarray) -> Iterator[tuple]:
    """(bucket, first window, number of windows, packed) of what may repeat."""
    if not len(mins):
        return
    starts = np.flatnonzero(np.r_[True, mins[1:] != mins[:-1]])
    ends = np.r_[starts[1:], len(mins)]
    travel = np.isin(mins[starts], shared)
    alone = np.isin(mins[starts], common)
    for start, end, single in zip(starts[travel].tolist(), ends[travel].tolist(), alone[travel]):
        if not single:
            yield int(mins[start]), start, end - start, b" ".join(words[start : end + WINDOW - 1])
            continue
        for i in range(start, end):
            digest = xxhash.xxh3_128_digest(b" ".join(words[i : i + WINDOW]))
            yield int.from_bytes(digest[:8], "big", signed=True), i, 1, digest


def travelling(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs`` (``doc_id``, ``text``, ``shared``, ``common``).  Those without
    ``packed`` are repeats already."""

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows, seen = [], {}
            for doc_id, text, shared, common in batch.sort_values("doc_id").itertuples(index=False):
                words = text.encode().split()
                settled: list[list[int]] = []
                sent: dict[bytes, list[int]] = {}
                for bucket, start, n, packed in stretches(minimisers(words, hashes), words, shared, common):
                    if packed in sent:  # a repetition within the document shares its fate
                        sent[packed].append(start)
                    elif seen.setdefault(packed, doc_id) == doc_id:
                        sent[packed] = [start]
                        rows.append((bucket, doc_id, sent[packed], n, packed))
                    elif settled and settled[-1][1] == start:
                        settled[-1][1] += n
                    else:
                        settled.append([start, start + n])
                # These need no bucket; their documents spread them evenly.
                rows += [(hash((doc_id,)), doc_id, [start], end - start, None) for start, end in settled]
            yield pd.DataFrame(rows, columns=["bucket", "doc_id", "starts", "n", "packed"])

    columns = docs.select("doc_id", "text", "shared", "common")
    return columns.mapInPandas(pack, "bucket bigint, doc_id bigint, starts array<bigint>, n bigint, packed binary")


def windows(packed: bytes, n: int) -> Iterator[bytes]:
    """Digests of the windows in a packed string."""
    if len(packed) == _DIGEST:
        yield packed
        return
    ends = np.r_[-1, np.flatnonzero(np.frombuffer(packed, np.uint8) == 32), len(packed)].tolist()
    view = memoryview(packed)
    for i in range(n):
        yield xxhash.xxh3_128_digest(view[ends[i] + 1 : ends[i + WINDOW]])


def repeated(stretches: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``stop``: words covered by windows of earlier documents."""

    def settle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, owner = None, {}
        for batch in batches:
            found = []
            for key, doc_id, starts, n, packed in batch.itertuples(index=False):
                if packed is None:
                    found.append((doc_id, starts[0], starts[0] + n + WINDOW - 1))
                    continue
                if key != bucket:
                    bucket, owner = key, {}
                covered: list[list[int]] = []
                for i, window in enumerate(windows(packed, n)):
                    if owner.setdefault(window, doc_id) == doc_id:
                        continue
                    if covered and covered[-1][1] == i + WINDOW - 1:
                        covered[-1][1] += 1
                    else:
                        covered.append([i, i + WINDOW])
                found += [(doc_id, start + first, start + stop) for start in starts for first, stop in covered]
            yield pd.DataFrame(found, columns=["doc_id", "start", "stop"])

    dealt = stretches.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return dealt.mapInPandas(settle, "doc_id bigint, start bigint, stop bigint")


def without(docs: DataFrame) -> DataFrame:
    """Cut the word ranges ``cuts`` out of texts: ``doc_id``, ``n_removed``, ``kept``
    (the other words, joined by one space)."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for doc_id, text, cuts in batch.itertuples(index=False):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for part in cuts:
                    keep[part["start"] : part["stop"]] = False
                left = [words[i] for i in np.flatnonzero(keep)]
                rows.append((doc_id, len(words) - len(left), b" ".join(left).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_removed", "kept"])

    return docs.select("doc_id", "text", "cuts").mapInPandas(cut, "doc_id bigint, n_removed bigint, kept string")


def remove_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every word in a window that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Windows are
    judged on the input.  Returns two tables.  The first has a row per document:
    ``doc_id``, ``n_words``, ``words_sha256`` and ``copy``, whether an earlier
    document has exactly these words and at least ``WINDOW`` of them, so that all
    go.  The second has ``doc_id``, ``n_removed`` and ``kept`` for the others that
    lose words.  Texts without words and documents without an id lose nothing;
    a repeated row fares like the row it repeats.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    outline = stored(outlines(texts), "outlines")
    long = outline.where((F.col("n_words") >= WINDOW) & F.col("doc_id").isNotNull())
    first = long.groupBy("words_sha256").agg(F.min("doc_id").alias("first"))
    outline = outline.join(first, "words_sha256", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))
    originals = outline.where(F.col("doc_id") == F.col("first")).dropDuplicates(["doc_id"])
    parts = repeated(travelling(texts.join(unbounded(shared_minimisers(originals)), "doc_id")))
    cuts = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    return outline.drop("minimisers", "first"), without(texts.join(unbounded(cuts), "doc_id"))
