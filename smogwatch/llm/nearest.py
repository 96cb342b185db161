"""Nearest neighbours of vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into 64-bit codes whose bits keep
neighbours together. Codes are split into bytes and each byte is indexed: two
codes within ``r`` bits agree to within ``r // 8`` bits in some byte, so looking
up all byte values that near finds every code within ``r`` bits. Those are then
ranked by their exact distance.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.common import stored
from smogwatch.session import run_dir

SAMPLE = 20_000
#: Queries that travel to every task at a time; more queries take more passes.
QUERY_BLOCK = 8192
ALL_BITS = 64
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None])


class BinaryCoder:
    """Iterative quantisation: centre, principal axes, and the rotation that best fits vectors to sign codes."""

    def __init__(self, sample: np.ndarray, rounds: int = 30, seed: int = 7):
        rng, dim = np.random.default_rng(seed), sample.shape[1]
        self.centre = sample.mean(0)
        axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(dim, dim))[1][:, ::-1][:, :ALL_BITS]
        near = (sample - self.centre) @ axes
        turn = np.linalg.qr(rng.normal(size=(near.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(near.T @ np.sign(near @ turn))
            turn = left @ right
        self.projection = axes @ turn

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of eight bytes per vector."""
        bits = (vectors - self.centre) @ self.projection > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, ALL_BITS - bits.shape[1]))), axis=1)

    def radius(self, sample: np.ndarray, k: int, share: float) -> int:
        """Bits within which ``share`` of the sample's own neighbours lie; in more data they lie nearer."""
        queries = sample[:400]
        far = (queries**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * queries @ sample.T
        far[np.arange(len(queries)), np.arange(len(queries))] = np.inf
        near = np.argsort(far, axis=1)[:, : min(k, len(sample) - 1)]
        codes = self.codes(sample).view(np.uint64)[:, 0]
        bits = np.bitwise_count(codes[: len(queries), None] ^ codes[near])
        return int(np.quantile(bits, share)) if bits.size else ALL_BITS


class CodeIndex:
    """The codes of some vectors, with the rows of each value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.whole = codes.view(np.uint64)[:, 0]
        self.rows = [np.argsort(b, kind="stable") for b in codes.T]
        self.starts = [np.searchsorted(b[r], np.arange(257)) for b, r in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits; none is missed."""
        found = np.zeros(len(self.whole), bool)
        for value, rows, starts in zip(code, self.rows, self.starts, strict=True):
            for near in np.nonzero(BYTE_DISTANCE[value] <= radius // 8)[0]:
                found[rows[starts[near] : starts[near + 1]]] = True
        rows = np.nonzero(found)[0]
        return rows[np.bitwise_count(self.whole[rows] ^ code.view(np.uint64)[0]) <= radius]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be searched.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without id and vectors not of the most frequent length.
    """
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return known.where(F.size("embedding") == (length.n if length else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.98) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and Euclidean ``score``.

    ``queries`` are rows of ``vectors``' kind; rows with a query's own id aren't
    its neighbours. Ties go to the smaller id. Repeated rows of ``vectors`` are
    neighbours of their own; of repeated query ids one is searched. Queries
    whose radius, set to hold ``share`` of all neighbours, holds fewer than ``k``
    vectors are searched again over all codes.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not rows or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.embedding for r in rows])
    coder = BinaryCoder(sample)
    best = _search(vectors, queries, coder, coder.radius(sample, k, share), k, run_dir(spark, "neighbours"))
    filled = best.groupBy("query_id").count().where(F.col("count") >= k)
    short = stored(queries.join(filled, queries.vec_id == filled.query_id, "left_anti"), "short-queries")
    if not short.isEmpty():
        again = _search(vectors, short, coder, ALL_BITS, k, run_dir(spark, "neighbours"))
        best = best.join(filled, "query_id", "left_semi").select("query_id", "vec_id", "score").unionByName(again)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: DataFrame, coder: BinaryCoder, radius: int, k: int, path: str) -> DataFrame:
    """Each task's ``k`` nearest vectors per query, for one block of queries after the other."""
    blocks = queries.count() // QUERY_BLOCK + 1
    for i in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).orderBy("vec_id").collect()
        ids, points = np.array([r.vec_id for r in rows], np.int64), np.array([r.embedding for r in rows])
        shared = vectors.sparkSession.sparkContext.broadcast((coder, ids, points))
        vectors.mapInPandas(_searcher(shared, radius, k), "query_id long, vec_id long, score double").write.mode(
            "append").parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _searcher(shared, radius: int, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, ids, points = shared.value
        none = (np.zeros(0), np.zeros(0, np.int64))
        best, codes = [none] * len(ids), coder.codes(points) if len(ids) else []
        for batch in batches:
            if not len(batch) or not len(ids):
                continue
            vectors, own = np.stack(batch.embedding.to_numpy()), batch.vec_id.to_numpy(np.int64)
            index = CodeIndex(coder.codes(vectors))
            for q, code in enumerate(codes):
                near = index.within(code, radius)
                near = near[own[near] != ids[q]]
                far = np.sqrt(((vectors[near] - points[q]) ** 2).sum(1))
                far, who = np.concatenate([best[q][0], far]), np.concatenate([best[q][1], own[near]])
                first = np.lexsort((who, far))[:k]
                best[q] = far[first], who[first]
        for at in range(0, len(ids), 1024):
            part = best[at : at + 1024]
            yield pd.DataFrame({
                "query_id": np.repeat(ids[at : at + 1024], [len(b[0]) for b in part]),
                "vec_id": np.concatenate([b[1] for b in part]), "score": np.concatenate([b[0] for b in part])})

    return search
