"""Near-duplicate documents by SimHash fingerprints, matched in vantage-point trees.

Two fingerprints within three bits differ by at most one bit in one of their
halves. Each half has a vantage-point tree: a node splits fingerprints by their
Hamming distance to its vantage point, and the triangle inequality tells which
of them lie so near the border that a partner may be on the other side. Those
also visit that side, so every pair meets in some leaf and is compared there
over all 64 bits.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import fresh, stored
from smogwatch.llm.components import connected

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LEAF = 4096
#: Fingerprints that shape the trees; the trees' size is bounded by this number.
SAMPLE = 1 << 16
HALVES = (np.uint64(0), np.uint64(32))
LOW = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles: each bit is the majority of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest, n = xxhash.xxh64_intdigest, len(words) - width + 1
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


class VantageTree:
    """A balanced vantage-point tree over 32-bit codes, as arrays in heap order."""

    def __init__(self, codes: np.ndarray, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.points, self.radii = np.zeros(2**depth, np.uint64), np.zeros(2**depth, np.int64)
        parts = {1: codes}
        for node in range(1, 2**depth):
            own = parts.pop(node)
            if len(own):
                tries = rng.choice(own, 8)
                far = np.bitwise_count(tries[:, None] ^ own[None, :2000]).astype(np.int64)
                best = int(far.std(1).argmax())
                self.points[node], self.radii[node] = tries[best], int(np.median(far[best]))
            inside = np.bitwise_count(own ^ self.points[node]) <= self.radii[node]
            parts[2 * node], parts[2 * node + 1] = own[inside], own[~inside]

    def route(self, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (index of a code, leaf, whether it lives there or visits).

        Each code lives in one leaf. Codes within ``reach`` of each other share a
        leaf in which at least one of them lives.
        """
        rows, node, lives = np.arange(len(codes)), np.ones(len(codes), np.int64), np.ones(len(codes), bool)
        for _ in range(self.depth):
            d, radius = np.bitwise_count(codes[rows] ^ self.points[node]).astype(np.int64), self.radii[node]
            inside = d <= radius
            crosses = np.where(inside, d + reach > radius, ~lives & (d - reach <= radius))
            node = np.concatenate([2 * node + ~inside, (2 * node + inside)[crosses]])
            rows, lives = np.concatenate([rows, rows[crosses]]), np.concatenate([lives, np.zeros(crosses.sum(), bool)])
        return rows, node, lives


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``parent`` gives each member's group, its least member."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def links_among(codes: np.ndarray, lives: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare a leaf's codes and return, for each linked code, its group's first one: a spanning set of links."""
    codes = np.concatenate([codes[lives], codes[~lives]])
    parent, block = np.arange(len(codes)), max(1, (1 << 20) // len(codes))
    for at in range(0, int(lives.sum()), block):
        own = codes[at : min(at + block, int(lives.sum()))]
        a, b = np.nonzero(np.bitwise_count(own[:, None] ^ codes[None, at:]) <= max_bits)
        join_groups(parent, a[b > a] + at, b[b > a] + at)
    linked = np.nonzero(parent != np.arange(len(codes)))[0]
    return codes[linked], codes[parent[linked]]


def links_in_leaf(codes: np.ndarray, lives: np.ndarray, max_bits: int, half: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """``links_among`` a leaf of the tree over ``half``; a crowded leaf first grows a tree of its own.

    The shared trees have a fixed greatest depth, so this keeps the comparisons
    from growing with the square of the number of fingerprints.
    """
    depth = int(np.ceil(np.log2(len(codes) / (4 * LEAF))))
    if depth <= 0:
        return links_among(codes, lives, max_bits)
    own = codes >> half & LOW
    rows, leaf, settled = VantageTree(own, depth, seed=len(codes)).route(own, max_bits // 2)
    order = np.argsort(leaf, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1)
    links = [links_among(codes[rows[part]], settled[part], max_bits) for part in parts]
    return tuple(np.concatenate(side) for side in zip(*links, strict=True))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints (``code``) exactly as all pairs within ``max_bits`` do."""
    n = codes.count()
    depth = int(np.clip(np.ceil(np.log2(max(n, 1) / LEAF)), 0, 14))
    sample = codes.orderBy(F.xxhash64("code"), "code").limit(SAMPLE).collect() if depth else []
    shape = np.array([r.code for r in sample], np.int64).view(np.uint64)
    trees = [VantageTree(shape >> half & LOW, depth, i) for i, half in enumerate(HALVES)]
    shared = codes.sparkSession.sparkContext.broadcast(trees)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.code.to_numpy(np.int64)
            for i, (tree, half) in enumerate(zip(shared.value, HALVES, strict=True)):
                rows, leaf, lives = tree.route(own.view(np.uint64) >> half & LOW, max_bits // 2)
                yield pd.DataFrame({"tree": i, "leaf": leaf, "lives": lives, "code": own[rows]})

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        codes, half = leaf.code.to_numpy(np.int64).view(np.uint64), HALVES[leaf.tree.iloc[0]]
        a, b = links_in_leaf(codes, leaf.lives.to_numpy(bool), max_bits, half)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = codes.select("code").mapInPandas(route, "tree int, leaf long, lives boolean, code long")
    return routed.groupBy("tree", "leaf").applyInPandas(compare, "a long, b long")


def fingerprinted(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every document and its text's fingerprint, ``code``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return stored(documents.select(*columns, fingerprints(F.col("text").cast("binary")).alias("code")), "fingerprints")


def group_names(prints: DataFrame, name: Column, max_bits: int) -> DataFrame:
    """Each fingerprint (``code``) of ``prints`` and the least ``name`` that links reach from it."""
    firsts = stored(prints.groupBy("code").agg(F.min(name).alias("first")), "codes")
    roots = connected(near_links(firsts, max_bits))
    grouped = firsts.join(roots.withColumnRenamed("node", "code"), "code")
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    members = grouped.join(least, "root").select("code", "least")
    return firsts.join(members, "code", "left").select("code", F.coalesce("least", "first").alias("name"))


def near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least id that links reach.

    Texts without words have fingerprint zero and are linked like any other.
    Repeated rows and ids each keep their row; a null id keeps its row too but
    never names a component unless all members' ids are null. Other columns are
    ignored.
    """
    prints = fingerprinted(documents, "doc_id")
    names = group_names(prints, F.col("doc_id"), max_bits)
    return prints.join(names, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("name").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: one with the group's least id.

    Rows with a null id stay. Different texts under one id are told apart by a
    hash, so each stands for its own group.
    """
    tag, keep = fresh("tag"), (fresh("id"), fresh("text"))
    tagged = documents.withColumn(tag, F.xxhash64("text"))
    prints = fingerprinted(tagged, "doc_id", F.col(tag).alias("tag"))
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "tag"))
    named = group_names(prints, row, max_bits).where("name IS NOT NULL").select(
        F.col("name.doc_id").alias(keep[0]), F.col("name.tag").alias(keep[1])).distinct()
    known = tagged.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", tag])
    kept = known.join(named, (known["doc_id"] == named[keep[0]]) & (known[tag] == named[keep[1]]), "left_semi")
    return kept.drop(tag).unionByName(documents.where("doc_id IS NULL"))
