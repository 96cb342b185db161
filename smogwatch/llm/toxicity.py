"""Toxicity scores from subword embeddings.

Every word is the mean of the vectors of its character n-grams, a passage is
the mean of its words, and a linear softmax tells toxic passages from clean
ones. N-gram vectors and softmax are trained together, so a misspelt or
inflected insult that no training text holds still scores by the n-grams it
shares with known ones. A document scores as its most toxic passage.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import LETTERS_AND_DIGITS, labelled_sample

BUCKETS = 1 << 16
#: Passages are short phrases, so that a lone insult isn't averaged away.
PASSAGE_WORDS = 5
#: Words whose scores a task remembers; beyond it, the memory starts afresh.
REMEMBERED_WORDS = 400_000


def grams(word: bytes) -> list[int]:
    """Buckets of a word and of its parts of 3 to 5 characters, with marks at both ends."""
    if word.isascii():
        w = b"<" + word + b">"
        parts = [w[i : i + n] for n in (3, 4, 5) for i in range(len(w) - n + 1)]
    else:
        text = f"<{word.decode('utf-8', 'replace').lower()}>"
        w, parts = text.encode(), [text[i : i + n].encode() for n in (3, 4, 5) for i in range(len(text) - n + 1)]
    return [crc32(w) % BUCKETS, *(crc32(p) % BUCKETS for p in parts)]


def passage_starts(n_words: int) -> np.ndarray:
    """Where the passages of a text begin: equal parts of at least ``PASSAGE_WORDS`` words, or one part."""
    parts = max(n_words // PASSAGE_WORDS, 1)
    return np.arange(parts) * n_words // parts


def _spread(rows: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Sums of rows by target index, one column at a time."""
    return np.stack([np.bincount(to, c, size) for c in rows.T], axis=1)


class _Batch:
    """Some labelled texts, cut into passages, as index arrays from documents down to n-grams."""

    def __init__(self, rows: list[tuple[bytes, int]], known: dict[bytes, bytes]):
        ids: dict[bytes, int] = {}
        word_of, self.lengths, doc_starts = [], [], []
        for text, _ in rows:
            doc_starts.append(len(self.lengths))
            words = text.translate(LETTERS_AND_DIGITS).split() or [b""]
            word_of += [ids.setdefault(w, len(ids)) for w in words]
            self.lengths += np.diff(passage_starts(len(words)), append=len(words)).tolist()
        by_word = [known[w] if w in known else known.setdefault(w, np.array(grams(w), np.int32).tobytes()) for w in ids]
        self.y, self.word_of = np.array([y for _, y in rows]), np.array(word_of, np.int32)
        self.lengths = np.array(self.lengths, np.int32)
        self.starts, self.doc_starts = np.cumsum(self.lengths) - self.lengths, np.array(doc_starts)
        self.passage_of = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        self.doc_of = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff([*doc_starts, len(self.lengths)]))
        self.n_grams = np.array([len(g) // 4 for g in by_word], np.int32)
        self.gram_of = np.frombuffer(b"".join(by_word), np.int32)
        self.gram_starts = np.cumsum(self.n_grams) - self.n_grams
        self.owner = np.repeat(np.arange(len(ids), dtype=np.int32), self.n_grams)

    def gradients(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray, every_passage: bool) -> tuple:
        """Of the cross-entropy of every passage, or of each document's most toxic one."""
        words = np.add.reduceat(vectors[self.gram_of], self.gram_starts) / self.n_grams[:, None]
        means = np.add.reduceat(words[self.word_of], self.starts) / self.lengths[:, None]
        logits = means @ weights + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        off = p / p.sum(1, keepdims=True) - np.eye(2)[self.y[self.doc_of]]
        if not every_passage:
            side = logits[:, 1] - logits[:, 0]
            off *= (side == np.maximum.reduceat(side, self.doc_starts)[self.doc_of])[:, None]
        classes = np.bincount(self.y, minlength=2) + 1
        off *= (len(self.y) / (2 * classes[self.y[self.doc_of]]) / (len(off) if every_passage else len(self.y)))[:, None]
        to_words = _spread(((off @ weights.T) / self.lengths[:, None])[self.passage_of], self.word_of, len(words))
        to_grams = _spread((to_words / self.n_grams[:, None])[self.owner], self.gram_of, BUCKETS)
        return to_grams, means.T @ off, off.sum(0)


class SubwordModel:
    """Score of each n-gram bucket, and the bias, of a trained model."""

    def __init__(self, bucket_scores: np.ndarray, bias: float):
        self.bucket_scores, self.bias = bucket_scores.astype(np.float32), float(bias)

    @classmethod
    def fit(cls, rows: list[tuple[bytes, int]], dim: int = 4, epochs: int = 12, rate: float = 0.05, decay: float = 0.1, seed: int = 7):
        """Train n-gram vectors and softmax jointly, in small batches; few texts get more epochs, for at least 100 steps.

        The first quarter of the epochs teaches every passage its document's
        label; the rest only each document's most toxic passage, as that is
        what a document is scored by. With one label alone, every text scores
        that label's smoothed share.
        """
        if len({y for _, y in rows}) < 2:
            share = (sum(y for _, y in rows) + 1) / (len(rows) + 2)
            return cls(np.zeros(BUCKETS), np.log(share / (1 - share)))
        rng, known = np.random.default_rng(seed), {}
        order = rng.permutation(len(rows))
        batches = [_Batch([rows[i] for i in order[at : at + 256]], known) for at in range(0, len(rows), 256)]
        params = [np.zeros((BUCKETS, dim)), rng.normal(size=(dim, 2)), np.zeros(2)]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step, epochs = 0, max(epochs, 100 // len(batches))
        for epoch in range(epochs):
            for batch in batches:
                step += 1
                for i, g in enumerate(batch.gradients(*params, every_passage=epoch < epochs // 4)):  # Adam
                    first[i] += 0.1 * (g - first[i])
                    second[i] += 0.01 * (g * g - second[i])
                    scale = np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9
                    params[i] = params[i] * (1 - rate * decay * (i == 0)) - rate * first[i] / (1 - 0.9**step) / scale
        vectors, weights, bias = params
        return cls(vectors @ (weights[:, 1] - weights[:, 0]), bias[1] - bias[0])

    @cached_property
    def score(self) -> Callable[[bytes | None], float]:
        """A function from a text's bytes to its score; it remembers the words it has met."""
        bucket_scores, bias = self.bucket_scores.tolist(), self.bias

        class Words(dict):
            def __missing__(self, word: bytes) -> float:
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                buckets = grams(word)
                self[word] = s = sum([bucket_scores[g] for g in buckets]) / len(buckets)
                return s

        known = Words()

        def score(text: bytes | None) -> float:
            words = (text or b"").translate(LETTERS_AND_DIGITS).split()
            top = 0.0 if not words else -np.inf
            if words:
                values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                starts = passage_starts(len(words))
                top = (np.add.reduceat(values, starts) / np.diff(starts, append=len(words))).max()
            return float(1 / (1 + np.exp(-np.clip(top + bias, -50, 50))))

        return score


def fit_toxicity(documents: DataFrame, labels: DataFrame, clean: int = 4000, toxic: int = 1500,
                 max_bytes: int = 65_536) -> SubwordModel:
    """Train on at most so many ``clean`` and ``toxic`` labelled texts of up to ``max_bytes`` each, 16 MB a label."""
    return SubwordModel.fit(labelled_sample(documents, labels, "toxic", {0: clean, 1: toxic}, max_bytes))


def score_toxicity(documents: DataFrame, model: SubwordModel, threshold: float = 0.7) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts score by the model's bias alone. Input columns named
    ``score`` or ``predicted`` are replaced. Repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    scored = documents.withColumn("score", score(F.col("text").cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
