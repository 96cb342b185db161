"""Quality scores by similarity-weighted voting of labelled neighbours.

A text becomes its byte-trigram profile, weighted by rarity and projected to a
latent-semantic space. The labelled vectors are few and travel to every task,
which multiplies each document with all of them, block by block, and lets the
nearest vote, each with its cosine as weight.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import labelled_sample

BUCKETS = 2048
BLOCK = 512
#: Bytes of a text that are counted at a time, which bounds a task's memory.
SLICE = 1 << 20


def trigram_profile(text: bytes | None) -> np.ndarray:
    """Log counts of a text's hashed byte trigrams, of the whole text."""
    counts = np.zeros(BUCKETS)
    data = np.frombuffer(text or b"", np.uint8)
    for at in range(0, max(len(data) - 2, 0), SLICE):
        b = data[at : at + SLICE + 2].astype(np.uint32)
        mixed = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 16
        counts += np.bincount(mixed % BUCKETS, minlength=BUCKETS)
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


class NeighbourModel:
    """Labelled latent-semantic vectors, and how to bring a text among them."""

    def __init__(self, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int):
        self.projection, self.vectors, self.labels, self.neighbours = projection, vectors, labels, neighbours

    @classmethod
    def fit(cls, rows: list[tuple[bytes, int]], dim: int = 48, neighbours: int = 25, seed: int = 7):
        """Latent-semantic analysis of the labelled texts by a randomised singular value decomposition."""
        if not rows:
            return cls(np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
        profiles = np.array([trigram_profile(t) for t, _ in rows], np.float32)
        rarity = np.log((1 + len(rows)) / (1 + (profiles > 0).sum(0))).astype(np.float32) + 1
        weighted = _unit(profiles * rarity)
        basis = np.random.default_rng(seed).normal(size=(BUCKETS, dim + 16)).astype(np.float32)
        for _ in range(5):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        turn = np.linalg.svd(weighted @ basis, full_matrices=False)[2][:dim]
        projection = (rarity[:, None] * (basis @ turn.T)).astype(np.float32)
        return cls(projection, _unit(profiles @ projection), np.array([y for _, y in rows], np.float32), neighbours)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled texts; 0.5 where none is similar."""
        out = np.full(len(texts), 0.5)
        k = min(self.neighbours, len(self.labels))
        for at in range(0, len(texts) if k else 0, BLOCK):
            own = _unit(np.array([trigram_profile(t) for t in texts[at : at + BLOCK]], np.float32) @ self.projection)
            cosines = own @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.clip(np.take_along_axis(cosines, near, 1), 0, None).astype(np.float64)
            total = weights.sum(1)
            votes = (weights * self.labels[near]).sum(1)
            out[at : at + BLOCK] = np.divide(votes, total, out=np.full(len(total), 0.5), where=total > 0)
        return np.clip(out, 0, 1)


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_bytes: int = 65_536) -> NeighbourModel:
    """Keep at most ``per_class`` good and as many bad labelled texts of up to ``max_bytes`` as voters."""
    return NeighbourModel.fit(labelled_sample(documents, labels, "quality", {0: per_class, 1: per_class}, max_bytes))


def score_quality(documents: DataFrame, model: NeighbourModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null, empty and one- or two-byte texts resemble nothing and score 0.5.
    Input columns named ``score`` or ``predicted`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.score(batch.tolist()), dtype="float64")

    scored = documents.withColumn("score", score(F.col("text").cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
