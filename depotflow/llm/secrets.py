"""Secrets in texts, with false positives removed by a random forest.

Any long run of key-like characters is a candidate, and so is whatever is assigned
to a name like ``password`` or ``api_key``.  Most are not secrets but
checksums, paths, compound names or placeholders.  A random forest trained on
labelled findings tells them apart by the candidate's length, its changes between
kinds of characters, how much of it dictionary words cover, whether it belongs to a
path, and the words beside it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Labelled texts the forest and the dictionary are fitted on, at most.
LABELLED = 50_000
# Characters kept on both sides of a labelled candidate.
NEARBY = 100

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
# A name and its equals sign at the start of such a run.
_NAMED = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*=+(?=[^=])")
ASSIGNED = re.compile(
    r"(?:token|secret|key|passw|passphrase|pwd|auth|credential)[\w-]{0,40}[\"']?[ \t]{0,8}[=:][ \t]{0,8}(?:(?:bearer|basic)[ \t]{1,8})?"
    r"(?:\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s\"']\S*))",
    re.I,
)
_LETTERS = re.compile(r"[A-Za-z]{3,}")
_SECRET_CUE = re.compile(r"(?:token|secret|key|passw|pwd|auth|credential|bearer)[^\n]{0,12}$", re.I)
_OTHER_CUE = re.compile(r"(?:commit|sha|md5|checksum|hash|digest|revision|etag|version|uuid|example)[^\n]{0,12}$", re.I)

FEATURES = ("length", "transitions", "variety", "covered", "in_path", "assigned", "quoted", "secret_cue", "other_cue")


def is_candidate(value: str) -> bool:
    """Key-like: letters and digits both."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; overlapping ones are one."""
    found = set()
    for m in CANDIDATE.finditer(text):
        if is_candidate(m[0]):
            name = _NAMED.match(m[0])
            found.add((m.start() + (name.end() if name else 0), m.end()))
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            end = start + len(m["bare"].rstrip(",;\"'"))
        if start < end:
            found.add((start, end))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def surroundings(text: str) -> str:
    """The candidates of a text with what stands around them; the rest is left out."""
    parts, done = [], 0
    for start, end in candidate_spans(text):
        parts.append(text[max(done, start - NEARBY) : end + NEARBY])
        done = end + NEARBY
    return "".join(parts)


@F.pandas_udf(StringType())
def candidate_surroundings(texts: pd.Series) -> pd.Series:
    return texts.map(surroundings)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(text: str, start: int, end: int, dictionary: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one candidate."""
    value = text[start:end]
    kinds = [_kind(c) for c in value]
    covered = 0
    for letters in _LETTERS.findall(value):
        parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", letters)
        covered += sum(len(p) for p in parts if p.lower() in dictionary)
    before = text[max(0, start - 32) : start]
    return (
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        len(set(value)) / len(value),
        covered / len(value),
        float(value.count("/") > 0 or before.endswith((":", "\\")) or bool(re.search(r"\.[a-z]{2,4}$", value))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before.endswith(('"', "'"))),
        float(bool(_SECRET_CUE.search(before))),
        float(bool(_OTHER_CUE.search(before))),
    )


def candidates(docs: DataFrame, dictionary: frozenset[str], carry: str = "") -> DataFrame:
    """A row per candidate: ``doc_id``, ``start``, ``end`` (code points), ``value_sha256``
    and the features; ``carry`` names a double column to keep.  NULL and empty texts
    have none.  The secret itself is not passed on."""
    schema = "doc_id bigint, start bigint, end bigint, value_sha256 string, " + ", ".join(f"{f} double" for f in FEATURES)
    names = ["doc_id", "start", "end", "value_sha256", *FEATURES, *([carry] if carry else [])]

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, *kept in batch.itertuples(index=False):
                for start, end in candidate_spans(text or ""):
                    digest = hashlib.sha256(text[start:end].encode()).hexdigest()
                    rows.append((doc_id, start, end, digest, *features(text, start, end, dictionary), *kept))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    columns = docs.select(F.col("doc_id").cast("long"), "text", *([carry] if carry else []))
    return columns.mapInPandas(find, schema + (f", {carry} double" if carry else ""))


def learn_dictionary(texts: Iterable[str]) -> frozenset[str]:
    """Words that stand on their own at least twice."""
    times = Counter(w.lower() for text in texts for w in re.findall(r"(?<![^\s])[A-Za-z]{3,12}(?![^\s.,])", text))
    return frozenset(word for word, n in times.items() if n > 1)


def assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def train(labelled: DataFrame, seed: int = 0) -> tuple[RandomForestClassificationModel | None, frozenset[str]]:
    """Fit to labelled findings: ``doc_id``, ``text`` (the finding with what surrounds
    it) and ``is_secret`` (1 or 0).  Beyond ``LABELLED`` rows a fixed
    pseudo-random selection is used.  Unless both labels occur there is nothing to
    tell apart, and no forest."""
    chosen = labelled.where("text IS NOT NULL AND is_secret IS NOT NULL")
    chosen = chosen.select("doc_id", candidate_surroundings("text").alias("text"), F.col("is_secret").cast("double"))
    rows = chosen.orderBy(F.xxhash64("doc_id", "text", F.lit(seed)), "is_secret").limit(LABELLED).toPandas()
    dictionary = learn_dictionary(rows["text"])
    if rows["is_secret"].nunique() < 2:
        return None, dictionary
    table = labelled.sparkSession.createDataFrame(rows, "doc_id bigint, text string, is_secret double")
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=40, maxDepth=6, seed=seed)
    return forest.fit(assembled(candidates(table, dictionary, "is_secret"))), dictionary


def scan(docs: DataFrame, model: RandomForestClassificationModel | None, dictionary: frozenset[str]) -> DataFrame:
    """Candidates of all whole texts with the forest's ``probability`` and verdict
    ``is_secret``; other columns of ``docs`` are ignored.  Without a forest no
    candidate is ruled out, and the probability is NULL."""
    found = candidates(docs, dictionary)
    if model is None:
        judged, probability = found, F.lit(None).cast("double")
    else:
        judged, probability = model.transform(assembled(found)), vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "end", "value_sha256", probability.alias("probability")).withColumn(
        "is_secret", F.coalesce(F.col("probability") >= 0.5, F.lit(True))
    )
