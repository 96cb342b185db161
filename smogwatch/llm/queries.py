"""Jobs over a folder of landed tables: each reads its tables whole and returns its operator's result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import (
    bpe, decontaminate, divergence, line_dedup, nearest, packing, quality, simhash, substring_dedup, toxicity, warc, whitening,
)
from smogwatch.llm.common import in_training_fold, read_table


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it was held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scored.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum of every piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from all pages say about each page."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and a digest of what it keeps."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that earlier lines of any document have, up to one word."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of the tokens and of the text they decode to."""
    vocabulary = vocabulary_file("word_bpe_49k.json")
    found = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return found.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened components, one per row, with its exact distance from the mean.

    Vectors are first rounded down to a grid of 64 steps, so that sums over them
    are exact. ``deviation`` is null if it is too large for a long.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform("v", lambda c: F.floor(c * 64) + 1_000_000)
    found = whitening.whiten(vectors.where(F.col("v").isNotNull() & finite).select("vec_id", grid.alias("x")))
    sums = F.array(*map(F.lit, found.sums)).cast("array<long>")
    far = F.aggregate(F.zip_with("x", sums, lambda x, s: (x * found.n - s).cast("decimal(19,0)")),
                      F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select("vec_id", far.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from those of its language's other sources and of the whole language."""
    return divergence.divergence(read_table(spark, folder, "documents"))
