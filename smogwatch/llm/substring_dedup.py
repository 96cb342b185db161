"""Removing passages of 50 or more words that an earlier document already has.

Every document's text is cut into blocks of 25 words, which are indexed. All
documents probe that index with each run of 25 words. A repeated passage of 50
words holds a whole block, so each repeat is hit, wherever it starts. Hits are
then extended: the 50-word windows around them are compared with those around
the matching blocks, and touching repeated windows make up the maximal repeat.

Windows count as equal if two hashes of theirs agree, 128 bits in all. Among 10**12
windows, the chance of any wrong match is below one in 10**14.

Hashes travel packed, a few bytes each, to buckets that grow in number with the
input. A passage that very many documents share adds a few entries per document
to some bucket, and no pairs.
"""


import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.textgroups import RunHashes, in_order, mixed, text_groups

WINDOW = 50
BLOCK = WINDOW // 2
#: Odd multipliers of the two hashes of a run.
BASES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
PACKED = "bucket int, group int, hashes binary, is_block binary, rows binary, ids binary, counts binary, places binary"
PLACES = "group int, rows binary, places binary"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of like weight side by side, which compresses small numbers well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype)[:, 0]


class _Words:
    """The words of a group's documents, one after the other, and where each document's begin and end."""

    def __init__(self, group: pd.DataFrame):
        self.docs = in_order(group)
        split = [t.split() for t in self.docs.text]
        self.words = [w for words in split for w in words]
        counts = np.array([len(words) for words in split], np.int64)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    def runs(self, length: int, hashes: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``length`` words of one document with an id, and one or two hashes of each."""
        at = np.arange(len(self.words)) if among is None else among
        row = self.row[at]
        at = at[(at + length <= self.ends[row]) & self.docs.known.to_numpy(bool)[row]]
        words = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, self.words)), np.uint64).reshape(-1, 2)
        return at, np.stack([mixed(RunHashes(words[:, k], BASES[k]).of(at, at + length)) for k in range(hashes)], axis=1)

    def packed(self, group: int, at: np.ndarray, hashes: np.ndarray, is_block: np.ndarray, buckets: int,
               kept: type) -> pd.DataFrame:
        """Hashes by bucket, with their documents' ids and places there."""
        bucket = (hashes[:, 0] >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bounds, ids = np.searchsorted(bucket[order], np.arange(buckets + 1)), self.docs.doc_id.to_numpy(np.int64)
        out = []
        for b in np.nonzero(np.diff(bounds))[0]:
            own = order[bounds[b] : bounds[b + 1]]
            row = self.row[at[own]]
            first = np.nonzero(np.diff(row, prepend=-1))[0]
            out.append((b, group, hashes[own].astype(kept).tobytes(), np.packbits(is_block[own]).tobytes(),
                        _planes(row[first]), _planes(ids[row[first]]),
                        _planes(np.diff(first, append=len(row)).astype(np.int32)),
                        _planes((at[own] - self.starts[row]).astype(np.int32))))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PACKED.split(", ")])

    def at(self, places: pd.DataFrame) -> np.ndarray:
        """Word numbers of places that came back."""
        found = [self.starts[_values(r, np.int32)] + _values(p, np.int32)
                 for r, p in zip(places.rows, places.places, strict=True)]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def covered(self, starts: np.ndarray, before: int, after: int) -> np.ndarray:
        """Whether each word lies in [start - before, start + after) of any start."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, np.maximum(starts - before, self.starts[self.row[starts]]), 1)
        np.add.at(edges, np.minimum(starts + after, len(self.words)), -1)
        return np.cumsum(edges[:-1]) > 0


def _unpacked(bucket: pd.DataFrame, kept: type) -> tuple[np.ndarray, ...]:
    """Hashes, document ids, groups, rows, places and block marks of a bucket's entries."""
    parts = []
    for r in bucket.itertuples(index=False):
        counts, places = _values(r.counts, np.int32), _values(r.places, np.int32)
        hashes = np.frombuffer(r.hashes, kept).reshape(len(places), -1)
        parts.append((hashes, np.repeat(_values(r.ids, np.int64), counts), np.full(len(hashes), r.group, np.int32),
                      np.repeat(_values(r.rows, np.int32), counts), places,
                      np.unpackbits(np.frombuffer(r.is_block, np.uint8), count=len(hashes)).astype(bool)))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _places(group: np.ndarray, row: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    own = np.split(order, first[1:]) if len(groups) else []
    return pd.DataFrame({"group": groups.astype(np.int32), "rows": [_planes(row[o]) for o in own],
                         "places": [_planes(place[o]) for o in own]})


def hit_blocks(bucket: pd.DataFrame) -> pd.DataFrame:
    """Runs that equal a block of an earlier document, and blocks that equal a run of a later one."""
    hashes, ids, group, row, place, is_block = _unpacked(bucket, np.uint32)
    hashes = hashes[:, 0]
    keys, block = np.unique(hashes[is_block], return_inverse=True)
    if not len(keys):
        return _places(group[:0], row[:0], place[:0])
    least, most = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(least, block, ids[is_block])
    key = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = np.nonzero(keys[key] == hashes)[0]
    np.maximum.at(most, key[known], ids[known])
    hit = known[(least[key[known]] < ids[known]) | is_block[known] & (most[key[known]] > ids[known])]
    return _places(group[hit], row[hit], place[hit])


def repeated_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    """Windows that an earlier document has too."""
    hashes, ids, group, row, place, _ = _unpacked(bucket, np.uint64)
    order = np.lexsort(hashes.T)
    first = np.flatnonzero(np.append(True, (hashes[order[1:]] != hashes[order[:-1]]).any(axis=1)))
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(first, append=len(order)))
    again = order[ids[order] > least]
    return _places(group[again], row[again], place[again])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` of the kept words, joined by one space.

    A word goes if a window of 50 words around it also starts in a document with
    a smaller id, judged on the input texts. Documents that share an id don't
    remove each other's words; those without id stay whole and remove nothing.
    A null text has no words. Repeated rows each keep their row; other columns
    are ignored.
    """
    texts, parts = text_groups(documents)
    buckets = 2 * parts

    def probe(group: pd.DataFrame) -> pd.DataFrame:
        own = _Words(group)
        at, hashes = own.runs(BLOCK, 1)
        is_block = (at - own.starts[own.row[at]]) % BLOCK == 0
        return own.packed(group.group.iloc[0], at, hashes, is_block, buckets, np.uint32)

    def extend(group: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(hits):
            return pd.DataFrame([], columns=[c.split()[0] for c in PACKED.split(", ")])
        own = _Words(group)
        at, hashes = own.runs(WINDOW, 2, np.nonzero(own.covered(own.at(hits), WINDOW - BLOCK, 1))[0])
        return own.packed(group.group.iloc[0], at, hashes, np.zeros(len(at), bool), buckets, np.uint64)

    def remove(group: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        own = _Words(group)
        gone = own.covered(own.at(repeats), 0, WINDOW)
        kept = [b" ".join([w for w, g in zip(own.words[a:b], gone[a:b].tolist(), strict=True) if not g]).decode()
                for a, b in zip(own.starts, own.ends, strict=True)]
        n = own.ends - own.starts
        removed = np.bincount(own.row[gone], minlength=len(n))
        return pd.DataFrame({"doc_id": own.docs.doc_id, "known": own.docs.known, "n_words": n, "n_removed": removed,
                             "text": kept})

    grouped = texts.groupBy("group")
    hits = grouped.applyInPandas(probe, PACKED).groupBy("bucket").applyInPandas(hit_blocks, PLACES)
    windows = grouped.cogroup(hits.groupBy("group")).applyInPandas(extend, PACKED)
    repeats = windows.groupBy("bucket").applyInPandas(repeated_windows, PLACES)
    out = grouped.cogroup(repeats.groupBy("group")).applyInPandas(
        remove, "doc_id long, known boolean, n_words long, n_removed long, text string")
    return out.select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "text")
