"""What the jobs over a folder of tables return, column by column, against plain Python."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogwatch.llm import queries

PASSAGE = [f"w{i}" for i in range(55)]
TEXTS = {1: "Own start " + " ".join(PASSAGE), 2: " ".join(PASSAGE) + " other  end", 3: "ask me nothing now", 4: None, 5: ""}
ITEMS = {"b": "Ask me nothing", "a": "nothing now", "c": "unseen words", "d": " ".join(PASSAGE[:10])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(1, [0.5, -0.25]), (2, [0.51, 1.0]), (3, [0.5, -0.25]), (4, [float("nan"), 1.0]), (5, None), (6, [3.0, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_hits(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_hits(spark, folder).collect()}
    assert got == {1: (57, 10, 1, sha256("d"), True), 2: (57, 10, 1, sha256("d"), True), 3: (4, 4, 2, sha256("a,b"), True),
                   4: (0, 0, 0, sha256(""), False), 5: (0, 0, 0, sha256(""), False)}


def test_unrepeated_passages(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in queries.unrepeated_passages(spark, folder).collect()}
    assert got == {1: (57, 0, sha256(TEXTS[1])), 2: (57, 55, sha256("other end")), 3: (4, 0, sha256(TEXTS[3])),
                   4: (0, 0, sha256("")), 5: (0, 0, sha256(""))}


def test_whitened_vectors(spark, folder):
    rows = queries.whitened_vectors(spark, folder).collect()
    x = {1: (32, -16), 2: (32, 64), 3: (32, -16), 6: (192, 128)}
    sums = [256, 176]
    assert {(r.vec_id, r.component, r.n, r.deviation) for r in rows} == {
        (i, k, 3, sum((3 * v - s) ** 2 for v, s in zip(own, sums, strict=True))) for i, own in x.items() for k in (1, 2)}
    assert len(rows) == 8 and max(r.identity_error for r in rows) < 1e-9
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)


def test_token_digests(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words = Tokenizer.from_file(queries.vocabulary_file("word_bpe_49k.json"))
    want = {}
    for i, text in TEXTS.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(words.decode(ids, skip_special_tokens=False)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.encoded_texts(spark, folder).collect()} == want
    pieces = {r.doc_id: r for r in queries.packed_pieces(spark, folder).collect()}
    for i, text in TEXTS.items():
        ids = Tokenizer.from_file(queries.vocabulary_file()).encode(text or "", add_special_tokens=False).ids + [0]
        assert (pieces[i].start, pieces[i].length, pieces[i].doc_tokens) == (0, len(ids), len(ids))
        assert pieces[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
