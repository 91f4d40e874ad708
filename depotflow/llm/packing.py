"""Packing documents into fixed-length token sequences by harmonic classes.

Pieces longer than a (k+1)th of a sequence and at most a kth of it form class k:
k of them fill one sequence, whichever they are.  So a worker packs its pieces
by counting, without searching for room and without hearing from other workers.

A class wastes what its pieces lack of the full kth.  As documents may be cut, a
document gives whole sequences first, and its rest is cut to exact class sizes
until what is left fills its class nearly, or is small.  Each worker's unfilled
sequences, at most one a class, are taken apart and packed first-fit.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotflow.operators.lineage import stored
from depotflow.llm.words import in_parts

# Ends every document.
END = 0
# The vocabulary's only special token, which texts may hold too.
SPECIAL = {"<|endoftext|>": 50256}
# Part of its class's share that a piece may leave empty without being cut.
SLACK = 0.02
# A piece of at most this part of a sequence is not cut again.
SMALL = 1 / 32
# Pieces that one worker packs together.
WORKER_PIECES = 50_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of the byte-level vocabulary in ``folder``.

    ``byte_bpe_50k.tiktoken`` holds the vocabulary of ``byte_bpe_50k.json`` as
    ranks, which give the same ids several times faster.  Its reader can't take
    very long runs of white space; texts with such runs go to the other.
    """

    _long_space = re.compile(r"\s{2000}")

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._ranks = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._file = os.path.join(folder, "byte_bpe_50k.json")

    def __call__(self, text: str) -> np.ndarray:
        if self._long_space.search(text):
            whole = Tokenizer.from_file(self._file)
            return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self._ranks.encode(text, allowed_special="all"), "<u4")


def cuts(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document of ``length`` tokens."""
    shares = sorted({capacity // k for k in range(1, int(1 / SMALL) + 1)})
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest > capacity * SMALL and rest < (1 - SLACK) * (capacity // (capacity // rest)):
        share = shares[bisect_right(shares, rest) - 1]
        pieces.append(share)
        rest -= share
    return pieces + [rest] * (rest > 0)


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) of each piece and its offset there."""
    bins = np.full(len(lengths), -1, np.int64)
    fits = capacity // lengths
    used = 0
    for k in np.unique(fits):
        members = np.flatnonzero(fits == k)
        full = len(members) // k
        bins[members[: full * k]] = used + np.arange(full * k) // k
        used += full
    left = np.flatnonzero(bins < 0)
    room: list[int] = []
    for i in left[np.argsort(-lengths[left], kind="stable")]:
        place = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        if place == len(room):
            room.append(capacity)
        room[place] -= lengths[i]
        bins[i] = used + place
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.r_[True, np.diff(bins[order]) > 0] if len(order) else np.empty(0, bool)
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return bins, offsets


def pieces(docs: DataFrame, capacity: int, tokenizer: str, keep_ids: bool) -> DataFrame:
    """Every document's tokens, ended by ``END``, cut into pieces."""
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer)
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    held = ids[start : start + length].tobytes()
                    rows.append((doc_id, start, length, zlib.crc32(held), len(ids), held)[: 5 + keep_ids])
                    start += length
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pd.DataFrame(rows, columns=names[: 5 + keep_ids]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema + ", ids binary" * keep_ids)


def pack(docs: DataFrame, capacity: int, tokenizer: str, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (NULL: empty); ``tokenizer`` is the folder
    of the vocabulary, at the same path on all machines.  Returns a row per
    piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and,
    unless ``keep_ids`` is off, ``ids`` (little-endian 32-bit).  An empty text is
    its end token alone.  Repeated rows are packed each for itself.
    """
    cut = pieces(docs, capacity, tokenizer, keep_ids).withColumn("piece", F.monotonically_increasing_id())
    cut = stored(cut, "pieces")
    workers = cut.count() // WORKER_PIECES + 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        bins, offsets = fill(group["length"].to_numpy(), capacity)
        sequence = bins * workers + group["worker"].to_numpy()
        return pd.DataFrame({"piece": group["piece"], "sequence_id": sequence, "offset": offsets})

    worker = F.pmod(F.xxhash64("piece"), F.lit(workers)).alias("worker")
    placed = cut.select("piece", "length", worker).groupBy("worker")
    placed = placed.applyInPandas(place, "piece bigint, sequence_id bigint, offset bigint")
    return cut.join(placed, "piece").drop("piece")
