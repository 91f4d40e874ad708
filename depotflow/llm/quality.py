"""Quality rules whose cutoffs are certified on labelled documents.

Each rule scores a text, higher being worse, and rejects it above a cutoff.  The
cutoff is the lowest one for which labelled good documents prove that it rejects
few good ones.  The proof is an exact binomial test in each stratum (language):
had the rule more than the allowed false rejections, so few rejected among the
labelled good documents would be too unlikely.  All rules, strata and candidate
cutoffs are tested at once, so the error level is divided among them, and the
allowance is divided among the rules of a stratum.  A stratum with too few
labels to prove anything gets no cutoff, and none of its documents are rejected.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_SYMBOL = re.compile(r"[#*$%&|<>]")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Candidate cutoffs of every rule, in parts of the number of words.  Each one
# costs certainty, as all are tested at once.
CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.75, 1.0, 1.5, 2.0]


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0  # words before ``end`` are counted
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; all 0 for a text without words or symbols."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    symbols = len(_SYMBOL.findall(text))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeats."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def scores(m: Column) -> dict[str, Column]:
    """The rules."""
    words = F.greatest(m["n_words"], F.lit(1))
    return {"symbols": m["n_symbols"] / words, "repeats": m["n_repeat_words"] / words}


def unlikely(rejected: int, good: int, rate: float) -> float:
    """P(at most ``rejected`` of ``good``) if each is rejected with ``rate``."""
    if rejected >= rate * good:
        return 1.0  # no evidence; the exact value is about a half or more
    log = math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
    term = math.exp(log + rejected * math.log(rate) + (good - rejected) * math.log1p(-rate))
    total, k = term, rejected
    while k > 0 and term > 1e-18 * total:
        term *= k * (1 - rate) / ((good - k + 1) * rate)
        total += term
        k -= 1
    return total


def certify(counts: dict[tuple, dict[int, int]], rate: float, error: float) -> dict[tuple, float]:
    """The lowest proven cutoff of each (stratum, rule) that has one.

    ``counts`` tells how many good documents have a score above exactly so many
    of ``CUTOFFS``.
    """
    tests = len(counts) * len(CUTOFFS)
    rules = len({rule for _, rule in counts})
    proven = {}
    for key, above in counts.items():
        good = sum(above.values())
        for i, cutoff in enumerate(CUTOFFS):
            rejected = sum(n for level, n in above.items() if level > i)
            if unlikely(rejected, good, rate / rules) <= error / tests:
                proven[key] = cutoff
                break
    return proven


def fit(measured: DataFrame, labels: DataFrame, rate: float, error: float) -> dict[tuple, float]:
    """Cutoffs from labelled documents that pass the base rule.

    ``measured``: ``doc_id``, ``stratum``, ``measures``; ``labels``: ``doc_id``,
    ``quality`` (1: good; NULL: no label).  All labels count.  What is collected
    is a few counts for each stratum.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    held = measured.where(~base_failed(F.col("measures"))).join(good, "doc_id", "left_semi")
    steps = F.array(*map(F.lit, CUTOFFS))

    def level(score: Column) -> Column:
        return F.size(F.filter(steps, lambda cutoff: score > cutoff))

    each = [F.struct(F.lit(rule).alias("rule"), level(s).alias("level")) for rule, s in scores(F.col("measures")).items()]
    rows = held.select("stratum", F.explode(F.array(*each)).alias("r")).groupBy("stratum", "r.rule", "r.level").count()
    counts: dict[tuple, dict[int, int]] = {}
    for stratum, rule, above, n in rows.collect():
        counts.setdefault((stratum, rule), {})[above] = n
    return certify(counts, rate, error)


def passes(measured: Column, stratum: Column, cutoffs: dict[tuple, float]) -> Column:
    """Whether a text passes the base rule and its stratum's cutoffs."""
    verdict = ~base_failed(measured)
    for rule, score in scores(measured).items():
        limits = {s: c for (s, r), c in cutoffs.items() if r == rule}
        for value in sorted(set(limits.values())):
            where = [s for s, c in limits.items() if c == value]
            inside = stratum.isin([s for s in where if s is not None]) if any(s is not None for s in where) else F.lit(False)
            inside = F.coalesce(inside, F.lit(False)) | (stratum.isNull() if None in where else F.lit(False))
            verdict = verdict & ~(inside & (score > value))
    return verdict


def judge(measured: DataFrame, labels: DataFrame, rate: float = 0.01, error: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    With probability ``1 - error`` the rules reject at most ``rate`` of the good
    documents in every stratum.  Texts without words (NULL, empty) fail the base
    rule.  Without labels only the base rule decides.
    """
    cutoffs = fit(measured, labels, rate, error)
    m = F.col("measures")
    return measured.withColumns({"base_failed": base_failed(m), "kept": passes(m, F.col("stratum"), cutoffs)})


def keep_good(docs: DataFrame, labels: DataFrame, rate: float = 0.01, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``lang`` and any others) that pass."""
    seen = docs.select("doc_id", F.col("lang").alias("stratum"), measures("text").alias("measures"))
    cutoffs = fit(seen, labels, rate, error)
    verdicts = docs.withColumn("_measures", measures("text"))
    return verdicts.where(passes(F.col("_measures"), F.col("lang"), cutoffs)).drop("_measures")
