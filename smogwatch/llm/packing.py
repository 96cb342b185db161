"""Packing token sequences: concatenate every document's tokens and cut at fixed lengths.

The texts are tokenised once and stored. Each stored part knows its own token
total; running sums of these few totals give every part, and so every document,
its place in one long stream. Cutting that stream needs no shuffle: a document
alone can tell which sequences its tokens fall into.
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from smogwatch.llm.common import stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(spec: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary of a ``tokenizers`` JSON file's text."""
    parsed = json.loads(spec)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, the document's ``tokens`` (ids, then the end-of-document id) and its place in its task's stream.

    ``vocabulary_file`` is read by Spark's driver. Ids take two bytes if the
    vocabulary allows, else four, least significant first. A null text is empty.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        spec = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, place = load_vocabulary(shared.value), 0

        def ids(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern search gives up on very long runs of white space
                return np.array(Tokenizer.from_str(shared.value).encode(text, add_special_tokens=False).ids)

        kind = "<u2" if encoding.max_token_value < 1 << 16 else "<u4"
        size, end = np.dtype(kind).itemsize, np.array([END_OF_DOCUMENT], kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                tokens = [ids(t or "").astype(kind).tobytes() + end
                          for t in part.column("text").to_pylist()]
                n = np.array([len(t) // size for t in tokens], np.int64)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("part"), pa.array(place + np.cumsum(n) - n), pa.array(n),
                     pa.array([size] * len(n), pa.int32()), pa.array(tokens, pa.binary())],
                    ["doc_id", "part", "place", "n_tokens", "id_bytes", "tokens"],
                )
                place += int(n.sum())

    texts = documents.select("doc_id", F.spark_partition_id().alias("part"), F.col("text").cast("string"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(
        run, f"doc_id {kind}, part int, place long, n_tokens long, id_bytes int, tokens binary")


def cut(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` tokens that fill sequences without gaps; one row per document and sequence."""
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    ends = np.cumsum([r.n for r in totals], dtype=np.int64).tolist()
    offsets = tokens.sparkSession.createDataFrame(
        [(r.part, end - r.n) for r, end in zip(totals, ends, strict=True)], "part int, base long")
    kind = tokens.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                begin, n = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("begin", "n_tokens"))
                first, last = begin // length, (begin + n - 1) // length
                counts = last - first + 1
                owner = np.repeat(np.arange(len(n)), counts)
                sequence = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = np.maximum(sequence * length, begin[owner]) - begin[owner]
                stop = np.minimum((sequence + 1) * length - begin[owner], n[owner])
                widths = rows.column("id_bytes").to_pylist()
                ids = [np.frombuffer(t, f"<u{w}").astype("<u4") for t, w in
                       zip(rows.column("tokens").to_pylist(), widths, strict=True)]
                pieces = [ids[o][a:b].tobytes() for o, a, b in zip(owner, start, stop, strict=True)]
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(stop - start),
                     pa.array(n[owner]), pa.array(sequence), pa.array(begin[owner] + start - sequence * length),
                     pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    schema = T.StructType([T.StructField("doc_id", kind)] + [
        T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("ids", T.BinaryType())])
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("begin"), "n_tokens", "id_bytes", "tokens")
    return placed.mapInArrow(run, schema)


def pack(documents: DataFrame, vocabulary_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; only the last sequence may be shorter.

    One row per piece: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and
    ``ids`` (unsigned 32-bit token ids, least significant byte first).
    Every row of the input is packed, repeated ones and those with a null id or
    text too; a null or empty text is its end-of-document id alone. Other
    columns are ignored, and an empty table gives no pieces.
    """
    return cut(stored(tokenize(documents, vocabulary_file), "tokens"), length)
