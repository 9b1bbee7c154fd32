"""Words of a text and their hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \\t\\n\\x0B\\f\\r"
#: More words cost more memory and no less time, as the table then outgrows the processor's cache.
_REMEMBERED = 100_000


#: Called when a worker begins to hash words: they free what earlier stages left in its memory.
forget_earlier: list[Callable[[], None]] = []


class WordHashes(dict):
    """64-bit hash per word, remembered for frequent words; forgets all when full."""

    def __init__(self):
        super().__init__()
        for forget in forget_earlier:
            forget()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spaced(text: Column) -> Column:
    """The words of a text joined by one blank each; empty without words or text."""
    return F.coalesce(F.trim(F.regexp_replace(text, f"[{SPACES}]+", " ")), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    s = spaced(text)
    return F.when(s == "", F.lit(0)).otherwise(F.length(s) - F.length(F.replace(s, F.lit(" "))) + 1).cast("long")


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is made of one frame stays small."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


def map_batches(df: DataFrame, rows: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield rows(batch)

    return df.mapInPandas(run, schema)
