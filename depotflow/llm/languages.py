"""Languages of texts by a convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window, each
keeps its strongest response, and a softmax over these gives the window's
chances of each language.  A text is cut into overlapping windows that cover all of
it, and its chances are their mean.

The network is small and is trained in numpy on excerpts of labelled texts.  A filter's
response is a sum of one weight per byte and place, so nothing is multiplied: tables
of weights for pairs of bytes are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled excerpts that the network is fitted on, at most, and their length.
LABELLED = 8_000
EXCERPT = 500
# Languages that are told apart, at most; of more, the most frequent.
LANGUAGES = 1_000

# Widths of the filters, ascending, and filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
# Filters start at so many places of a window.  The next window starts there, so each
# sequence of bytes is seen once.
STEP = WINDOW - max(WIDTHS) + 1
# Windows that are read together, and how many of them are looked up at once, which
# is best if their responses fit a processor's cache.
TOGETHER, AT_ONCE = 256, 16
UNKNOWN = "und"


def windows(data: bytes) -> np.ndarray:
    """The windows that cover ``data``, the last one filled up with zeros."""
    n = max(1, -(-len(data) // STEP))
    padded = np.frombuffer(data.ljust((n - 1) * STEP + WINDOW, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


@dataclass
class Network:
    """``taps`` holds, by width, a weight for each place, byte and filter."""

    languages: list[str]
    taps: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


class Reader:
    """Applies a network, with one table of its weights by pairs of bytes.

    A row of the table holds the weights of the filters' first two places, then those
    of the next two for the filters wide enough, and so on."""

    def __init__(self, network: Network):
        self.network = network
        self.filters = network.weights.shape[0]
        columns = []
        for place in range(0, max(WIDTHS), 2):
            for taps in network.taps:
                if len(taps) > place:
                    after = taps[place + 1] if len(taps) > place + 1 else np.zeros_like(taps[0])
                    columns.append((taps[place][:, None] + after).reshape(65536, -1))
        self.table = np.concatenate(columns, axis=1)

    def strongest(self, held: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each window."""
        pairs = held.astype(np.int64) << 8
        pairs[:, :-1] |= held[:, 1:]
        found = np.take(self.table, pairs, axis=0, mode="clip")
        response, used = found[:, :STEP, : self.filters], self.filters
        for place in range(2, max(WIDTHS), 2):
            wide = sum(FILTERS for width in WIDTHS if width > place)
            response[:, :, -wide:] += found[:, place : place + STEP, used : used + wide]
            used += wide
        return response.max(1)

    def chances(self, held: np.ndarray) -> np.ndarray:
        """Chances of each language for each window."""
        strongest = [self.strongest(held[i : i + AT_ONCE]) for i in range(0, len(held), AT_ONCE)]
        return softmax(np.maximum(np.concatenate(strongest), 0) @ self.network.weights + self.network.bias)

    def read(self, texts: Iterable[str | None]) -> np.ndarray:
        """Mean chances over the windows of each text."""
        texts = list(texts)
        total = np.zeros((len(texts), len(self.network.languages)))
        held: list[np.ndarray] = []
        owners: list[int] = []

        def settle() -> None:
            np.add.at(total, owners, self.chances(np.concatenate(held)))
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            cut = windows((text or "").lower().encode())
            for start in range(0, len(cut), TOGETHER):
                held.append(cut[start : start + TOGETHER])
                owners += [i] * len(held[-1])
                if len(owners) >= TOGETHER:
                    settle()
        if held:
            settle()
        return total / total.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], passes: int = 6, seed: int = 0) -> Network:
    """Fit a network by stochastic gradient steps with adapted sizes."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    parts = [windows(text.lower().encode()) for text in texts]
    held = np.concatenate(parts)
    truth = np.repeat([languages.index(label) for label in labels], [len(p) for p in parts])
    share = np.bincount(truth, minlength=len(languages)) / len(truth)
    taps = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = Network(
        languages,
        taps,
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.taps, net.weights, net.bias]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(held))
        for chosen in np.array_split(order, -(-len(order) // 64)):
            step += 1
            slopes = gradients(net, held[chosen], truth[chosen], share)
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def gradients(net: Network, held: np.ndarray, truth: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
    """Slopes of the loss, all languages weighing the same, for taps, weights and bias."""
    strongest, places = [], []
    for taps in net.taps:
        response = sum(np.take(tap, held[:, i : i + STEP], axis=0) for i, tap in enumerate(taps))
        places.append(response.argmax(1))
        strongest.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
    active = np.maximum(np.concatenate(strongest, axis=1), 0)
    error = softmax(active @ net.weights + net.bias)
    error[np.arange(len(truth)), truth] -= 1
    error *= (1 / (share[truth] * len(share) * len(truth)))[:, None].astype(np.float32)
    back = (error @ net.weights.T) * (active > 0)
    slopes = []
    filters = np.arange(FILTERS)
    for k, (taps, place) in enumerate(zip(net.taps, places)):
        slope = np.zeros_like(taps)
        for i in range(len(taps)):
            np.add.at(slope[i], (np.take_along_axis(held, place + i, 1), filters), back[:, k * FILTERS : (k + 1) * FILTERS])
        slopes.append(slope)
    return [*slopes, active.T @ error, error.sum(0)]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame, most: int = LABELLED) -> Network | None:
    """Train on ``text`` and ``lang`` of labelled texts; rows without either are left out.

    All labelled texts are counted, and about equally many excerpts of each language
    are chosen by the texts' hashes, ``most`` in all.  Repeated texts count once.  Without
    any there is no network.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    counts = counts.orderBy(F.desc("texts"), "lang").limit(LANGUAGES)
    counts = F.broadcast(counts.withColumn("wanted", most / F.count("*").over(Window.partitionBy(F.lit(0)))))
    order = F.xxhash64("text")
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    hashed = usable.select("lang", order.alias("order"), F.substring(F.col("text"), start, F.lit(EXCERPT)).alias("text"))
    chosen = hashed.join(counts, "lang").where(F.pmod("order", F.lit(2**31)) / 2**31 < F.col("wanted") / F.col("texts"))
    rows = chosen.select("order", "lang", "text").distinct().orderBy("order", "lang").limit(most).toPandas()
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def detect(text: Column, network: Network | None) -> Column:
    """A struct of the most probable language (``lang``) and its chance (``score``).

    NULL, and texts without a letter, are ``und`` with a score of 0, as is every text
    without a network."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def most_probable(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(network)
        for texts in batches:
            chances = reader.read(texts)
            names = np.array(network.languages, object)[chances.argmax(1)]
            yield pd.DataFrame({"lang": names, "score": chances.max(1)})

    return F.when(has_letter(text), most_probable(text)).otherwise(unknown)
