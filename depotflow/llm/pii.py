"""Personal data by weak supervision.

Fixed patterns with their checks (``BASE_KINDS``) always count as personal data.
Beyond them lie candidates that no pattern settles: numbers that may be a phone
number without prefix, and capitalised pairs that may be a person's name, if the
first is a known given name or the word before announces one.  Five
labelers vote on every span, fixed ones included: two on its written form, one
from word lists, two from what stands around it.  Nobody labels spans by hand;
expectation-maximisation finds from agreement alone how reliable each labeler
is, and so how probably each pattern of votes means personal data.  A logistic
classifier trained on these probabilities, over votes and form, decides.

Votes and form take few values, so the corpus is summed up in a table of
pattern counts that fits on one machine however many documents there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "name")

# Written so that no text makes them slow; the local part of an address is read
# backward from the @.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w+.(-])\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,5}(?![\w-])")
_NAME = regex.compile(r"\b(\p{Lu}\p{Ll}++) \p{Lu}\p{Ll}++\b")

# Common given names of the corpus's languages.
GIVEN_NAMES = frozenset(
    "Alice Anna Antonio Carlos Carmen Charles Claire David Elena Emma Francisco Hans Helga Isabel Jack James Javier "
    "Jean John Jorge Jose Juan Julia Karl Klaus Laura Louis Lucia Manuel Maria Marie Martin Mary Michael Miguel Monika "
    "Nicolas Patricia Paul Pedro Peter Pierre Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula William".split()
)
# Words that announce personal data, and words that announce another number.
PERSONAL_CUES = re.compile(
    r"\b(?:phone|tel|telefon|telefono|mobile|call|fax|contact|name|mr|mrs|ms|dr|herr|frau|monsieur|madame|visa|card)\b", re.I
)
_ANNOUNCED = re.compile(PERSONAL_CUES.pattern + r"\W{0,3}$", re.I)
OTHER_CUES = re.compile(r"\b(?:order|invoice|isbn|issn|version|page|item|token|serial|id|no|article|chapter)\b", re.I)


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns whose checks hold, by start, then kind."""
    found = []
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def other_candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Possible personal data outside the given spans, which are sorted by start."""
    found = [("number", *m.span()) for m in _NUMBER.finditer(text) if 7 <= len(_digits(m[0])) <= 19]
    found += [("name", *m.span()) for m in _NAME.finditer(text, overlapped=True) if m[1] in GIVEN_NAMES or _ANNOUNCED.search(before(text, m.start()))]
    free, done, i = [], 0, 0
    for kind, start, end in sorted(found, key=lambda s: s[1]):
        while i < len(taken) and taken[i][1] < end:
            done = max(done, taken[i][2])
            i += 1
        if done <= start:
            free.append((kind, start, end))
            done = end
    return free


def before(text: str, start: int) -> str:
    return text[max(0, start - 40) : start]


def votes(text: str, kind: str, start: int, end: int, near: bool) -> str:
    """One sign per labeler: + personal, - not, 0 no opinion."""
    span = text[start:end]
    digits = _digits(span)
    ahead = before(text, start)
    checked = "+" if kind in BASE_KINDS else "-" if len(digits) >= 12 else "0"
    grouped = "+" if re.search(r"[)\x20.-]\x20?[0-9]{3,4}$", span) else "-" if len(digits) == len(span) else "0"
    if kind == "name":  # capitals within a sentence
        grouped = "+" if ahead.rstrip()[-1:] not in ("", ".", "!", "?") else "0"
    listed = "0"
    if kind in ("name", "email"):
        words = {w.capitalize() for w in re.findall(r"[^\W\d_]+", span.split("@")[0])}
        listed = "+" if words & GIVEN_NAMES else "-" if words & {"Info", "Admin", "Support", "Noreply", "Sales"} else "0"
    cued = "+" if PERSONAL_CUES.search(ahead) else "-" if OTHER_CUES.search(ahead) else "0"
    return checked + grouped + listed + cued + ("+" if near else "0")


def spans(text: str | None) -> list[tuple[str, int, int, str]]:
    """All candidates: kind, start, end (code points, end exclusive), pattern.

    The pattern is the kind, the votes and the size class of the span, which is
    all that the classifier sees.  NULL and empty texts have none."""
    if not text:
        return []
    base = base_spans(text)
    found = sorted(base + other_candidates(text, base), key=lambda s: (s[1], KINDS.index(s[0])))
    rows = []
    for i, (kind, start, end) in enumerate(found):
        around = found[max(0, i - 1) : i] + found[i + 1 : i + 2]
        near = any(k in BASE_KINDS and max(s - end, start - e) < 80 for k, s, e in around)
        rows.append((kind, start, end, f"{kind} {votes(text, kind, start, end, near)} {min(len(_digits(text[start:end])), 19) // 4}"))
    return rows


@dataclass
class SpanModel:
    """Which patterns count as personal data beyond the fixed kinds."""

    accepted: set[str] = field(default_factory=set)
    reliability: np.ndarray | None = None

    def accepts(self, kind: str, pattern: str) -> bool:
        return kind in BASE_KINDS or pattern in self.accepted


def label_by_agreement(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is personal, and each labeler's chances of each
    vote given the truth (truth x labeler x vote), by expectation-maximisation.

    ``votes`` holds 0 (no opinion), 1 (personal), 2 (not)."""
    personal = np.clip(0.5 + 0.2 * ((votes == 1).sum(1) - (votes == 2).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        shares = np.stack([1 - personal, personal]) * weight
        chances = np.stack([(shares @ (votes == v)) for v in range(3)], axis=2) + 0.5
        chances /= chances.sum(2, keepdims=True)
        log = np.log(shares.sum(1) + 1)[:, None] + sum(np.log(chances[:, j, votes[:, j]]) for j in range(votes.shape[1]))
        personal = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return personal, chances


def train(counts: dict[str, int], certainty: float = 0.9) -> SpanModel:
    """Fit the model to pattern counts.  Without candidates it accepts nothing more."""
    if not counts:
        return SpanModel()
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    kinds, signs, sizes = zip(*(p.split() for p in patterns))
    table = np.array([["0+-".index(c) for c in s] for s in signs])
    truth, chances = label_by_agreement(table, weight)
    columns = [np.ones(len(patterns))]
    columns += [table[:, j] == v for j in range(table.shape[1]) for v in (1, 2)]
    columns += [np.array(kinds) == k for k in KINDS[1:]] + [np.array(sizes) == s for s in sorted(set(sizes))[1:]]
    x = np.stack(columns, axis=1).astype(float)
    beta = np.zeros(x.shape[1])
    share = weight / weight.sum()
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (share * (truth - p)) - 1e-4 * beta
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(beta))
        beta += np.linalg.solve(bend, slope)
    sure = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))) >= certainty
    return SpanModel({p for p, s in zip(patterns, sure) if s}, chances)


_SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("pattern", StringType()),
    ]
)


@F.pandas_udf(ArrayType(_SPAN))
def candidate_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(_SPAN.names, s)) for s in spans(text)])


def fit(found: DataFrame) -> SpanModel:
    """Train on the candidates of all documents (column ``spans``)."""
    patterns = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count()
    return train({pattern: n for pattern, n in patterns.collect()})


def accepted(found: Column, model: SpanModel) -> Column:
    """The candidates that the model counts as personal data."""
    more = F.array(*map(F.lit, sorted(model.accepted))) if model.accepted else F.array().cast("array<string>")
    return F.filter(found, lambda s: s["kind"].isin(*BASE_KINDS) | F.array_contains(more, s["pattern"]))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; other
    columns stay.  Of overlapping spans the first decides the name."""

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end, pattern in spans(text):
            if model.accepts(kind, pattern) and end > done:
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = end
        return "".join(parts) + text[done:] if parts else text

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(masked, na_action="ignore")

    return docs.withColumn("text", mask("text"))
