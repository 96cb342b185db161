"""Byte-pair encoding of texts, and the way back, by an index of where each pair of symbols occurs.

All new words of a slice of texts are encoded at once. Their symbols lie in one
row, and an index maps every pair that the vocabulary can merge to all its
positions. Merges are applied in ascending rank, each to all its positions in one
step, which puts the pairs that arise into the lists of later ranks.
"""

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of text that are encoded together, and encoded pieces that a task remembers.
SLICE_CHARS = 4_000_000
REMEMBERED = 500_000
#: Characters that Python splits at though they aren't white space by Unicode's definition.
SEPARATORS = regex.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"\s+")
#: What byte-level vocabularies write for each byte.
BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in BYTES} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in BYTES)}


class PairMerger:
    """Merges of a vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], end: str):
        self.inner, self.last = np.zeros((2, 256), np.int32)
        for c, b in BYTE_OF.items():
            self.inner[b], self.last[b] = vocabulary[c], vocabulary[c + end]
        left, right = (np.array([vocabulary[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.result = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        made = dict(zip(self.result.tolist(), range(len(merges)), strict=True))
        if len(made) < len(merges) or any(
                max(made.get(a, -1), made.get(b, -1)) >= r for r, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True))):
            raise ValueError("merges can't be applied in ascending order: one needs the result of a later one")
        self.base = max(vocabulary.values()) + 1
        self.twins = left == right
        order = np.argsort(left * self.base + right)
        self.keys, self.ranks = (left * self.base + right)[order], order.astype(np.int32)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 for pairs that don't merge."""
        if not len(self.keys):
            return np.full(len(a), -1, np.int32)
        key = a.astype(np.int64) * self.base + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1).astype(np.int32)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, four bytes each."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths
        # A mark that merges with nothing stands before each word and after the last.
        text = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        symbol, own = self.inner[text], np.ones(len(text), bool)
        symbol[starts + lengths - 1] = self.last[text[starts + lengths - 1]]
        own[starts - 1] = own[-1] = False
        symbol[~own] = -1
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        rank = np.append(self._rank(symbol[:-1], symbol[1:]), np.int32(-1))
        rank[:-1][~(own[:-1] & own[1:])] = -1

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            at = at[rank[at] >= 0]
            at = at[np.argsort(rank[at], kind="stable")]
            bounds = np.flatnonzero(np.diff(rank[at], prepend=-1))
            for r, places in zip(rank[at[bounds]].tolist(), np.split(at, bounds[1:]), strict=True) if len(at) else ():
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(places)

        add(np.arange(len(symbol)))
        while active:
            r = heapq.heappop(active)
            at = np.concatenate(index.pop(r))
            at = at[rank[at] == r]
            if self.twins[r] and len(at):  # in a run such as "aaa", every other pair merges, from the left
                at = np.unique(at)
                run = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            gone = after[at]
            symbol[at], own[gone], rank[gone] = self.result[r], False, -1
            after[at] = after[gone]
            before[after[at]] = at
            near = np.concatenate([at, before[at]])
            rank[near] = np.where(symbol[near] < 0, -1, self._rank(symbol[near], symbol[after[near]]))
            add(near)
        ends = np.cumsum(own)[starts + lengths - 1] * 4
        packed = symbol[own].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Encoder:
    """Encodes whole texts; ``spec`` is the text of a ``tokenizers`` JSON file whose words end at white space."""

    def __init__(self, spec: str):
        parsed, whole = json.loads(spec), Tokenizer.from_str(spec)
        self.library = lambda text: [
            bytes(map(BYTE_OF.get, w)) for w, _ in whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(text))]
        self.find = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall
        known = [f"{c}a1{c}It's" for c in map(chr, range(0x3000)) if c.isprintable() and not c.isspace()]
        if list(map(self.library, known)) != self.plain(known):
            raise ValueError("the vocabulary isn't for words in lower case without white space")
        model = parsed["model"]
        self.merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in parsed["added_tokens"]}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(names) or '(?!)'})")
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def plain(self, pieces: list[str]) -> list[list[bytes]]:
        """The words of pieces whose characters Python knows, as the library finds them, but many times faster."""
        lines = unicodedata.normalize("NFC", "\n".join([*pieces, ""])).replace("\u03a3", "\u03c3").lower()  # sigma has one form here
        found = [w.encode() for w in self.find(lines)]
        ends = [i for i, w in enumerate(found) if w == b"\n"]
        return [found[a + 1 : b] for a, b in zip([-1, *ends], ends, strict=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces of text without white space and remember them."""
        named = {p: self.marks.split(p) for p in pieces if any(name in p for name in self.special)}
        rest = (pieces - named.keys()).union(*named.values()) - self.special.keys()
        easy = [p for p in rest if p.isprintable()]
        words = dict(zip(easy, self.plain(easy), strict=True)) | {p: self.library(p) for p in rest if not p.isprintable()}
        new = sorted({w for own in words.values() for w in own} - self.words.keys())
        self.words |= zip(new, self.merger.encode(new), strict=True)
        self.pieces |= {p: b"".join([self.words[w] for w in own]) for p, own in words.items()} | self.special
        self.pieces |= {p: b"".join([self.pieces[part] for part in parts]) for p, parts in named.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, four bytes each, least significant first."""
        if len(self.pieces) > REMEMBERED:
            self.words, self.pieces = {}, {}
        split = [SPACE.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        self._learn({p for own in split for p in own} - self.pieces.keys())
        return [b"".join([self.pieces[p] for p in own]) for own in split]


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``SLICE_CHARS`` characters; a longer text is a run of its own."""
    own, size = [], 0
    for t in texts:
        if own and size + len(t) > SLICE_CHARS:
            yield own
            own, size = [], 0
        own.append(t)
        size += len(t)
    if own:
        yield own


def _shared(df: DataFrame, vocabulary_file: str):
    with open(vocabulary_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every text: ids of four bytes, least significant first.

    ``vocabulary_file`` is a BPE vocabulary of the ``tokenizers`` library that drops
    white space; Spark's driver reads it. Ids are those of that library, which also
    takes the names of special tokens in a text for these tokens. Every row is
    kept, repeated ones and those with a null id too. A null or empty text has no
    tokens. Other columns are ignored.
    """
    spec = _shared(documents, vocabulary_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value)
        for batch in batches:
            at = 0
            for texts in _slices(t.as_py() or "" for t in batch.column("text")):
                ids = pa.array(encoder.encode(texts), pa.binary())
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), ids], ["doc_id", "tokens"])
                at += len(texts)

    texts = documents.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, tokens binary")


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the vocabulary's entries for its ``tokens``, special ones too, joined by spaces.

    This is how the ``tokenizers`` library decodes with a vocabulary that names no
    decoder. Null ``tokens`` give a null, no tokens an empty text. The input has
    no other columns than ``doc_id`` and ``tokens``.
    """
    spec = _shared(encoded, vocabulary_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = json.loads(spec.value)
        names = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [None if t is None else " ".join([names[i] for i in np.frombuffer(t, "<u4").tolist()])
                         for t in part.column("tokens").to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "decoded"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {kind}, tokens binary, decoded string")
