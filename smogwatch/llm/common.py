"""Small helpers that several training-data operators share."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.session import run_dir

#: Byte table that lower-cases A-Z, keeps digits and every non-ASCII byte, and blanks the rest.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again.

    Later steps then start from files that survive a lost executor, instead of
    repeating what came before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_training_fold(doc_id: Column) -> Column:
    """Whether a row may teach a classifier; the other third is held out for judging it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: dict[int, int], max_bytes: int,
                    total_bytes: int = 16 << 20) -> list:
    """Training rows (text, label), at most ``most[y]`` of label ``y``, the same ones on every run.

    Rows are taken in the order of a hash of their id, up to ``total_bytes`` for
    each label. Texts longer than ``max_bytes`` teach nothing.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & in_training_fold(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).alias("y"))
    )
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    rows = []
    for y, n in most.items():
        chosen = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
        size = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # over n rows at most
        rows += found.withColumn("size", size).where(F.col("size") <= total_bytes).orderBy("doc_id").collect()
    return [(r.text.encode(), r.y) for r in rows]


def fresh(name: str) -> str:
    """A column name that no input column has."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"
