"""Documents dealt into small groups that several passes visit, so that their texts are shuffled once."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TextGroups(NamedTuple):
    """``rows`` (group, doc_id, known, text) and the number of parts the input was read in."""

    rows: DataFrame
    parts: int


def text_groups(documents: DataFrame, groups_per_part: int = 8) -> TextGroups:
    """Deal documents out by a hash of id and text; the number of groups grows with the input.

    A null text becomes empty. Null ids become 0 with ``known`` false.
    """
    parts = max(documents.select(F.spark_partition_id().alias("p")).distinct().count(), 1)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups_per_part * parts)).cast("int")
    return TextGroups(documents.select(
        group.alias("group"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("known"), text.alias("text")), parts)


def in_order(group: pd.DataFrame) -> pd.DataFrame:
    """A group's documents in a fixed order, so that each pass numbers them alike."""
    return group.sort_values(["known", "doc_id", "text"], ignore_index=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread what distinguishes hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RunHashes:
    """64-bit hashes of runs of symbols, each from two running sums modulo 2**64."""

    def __init__(self, symbols: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        n = len(symbols)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1))
                                                                      * _powers(base, n), dtype=np.uint64)])
        self.back = _powers(pow(base, -1, 1 << 64), n + 2)
        self.forth = _powers(base, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each run, the same wherever the run stands."""
        return (self.sums[end] - self.sums[start]) * self.back[start]


def word_hashes(words: list[bytes]) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for at in range(0, len(words), 1 << 18):
        part = words[at : at + (1 << 18)]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths)
        out[at : at + len(part)] = mixed(RunHashes(np.frombuffer(b"".join(part), np.uint8)).of(ends - lengths, ends))
    return out
