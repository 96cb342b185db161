"""The corpus pipeline from a folder of small tables to packed sequences."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, source string"


def test_stages_keep_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    passage = " ".join(f"leak{i}" for i in range(12))
    clean = {i: " ".join(f"d{i}w{j}" for j in range(80)) for i in range(1, 9)}
    rows = [*clean.items(), (20, clean[1]), (21, clean[2] + " end"), (22, f"so {passage} it is"), (23, None), (None, "no id")]
    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, t, None if t is None else len(t), "web") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(1, 9)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert {r.doc_id for r in docs.collect()} >= {*clean, None}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed >= {*clean, None} and 22 not in packed
