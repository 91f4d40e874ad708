"""Hashes of words and of runs of words, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words remembered by one Python worker: some 40 MB.
REMEMBERED = 200_000


def in_parts(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in smaller ones, so that what is made from long texts
    leaves the worker before the next texts are read."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))
