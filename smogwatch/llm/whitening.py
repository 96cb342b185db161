"""Whitening of vectors with Spark's distributed block matrices.

Every row gets a number, and the centred vectors become the rows of a block
matrix. Its transpose times itself is the scatter, a matrix as large as a vector
squared, whose eigenvectors are found in Spark's driver. The block matrix times
the whitening matrix then projects all rows.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import stored

ROWS_PER_BLOCK = 4096
#: Eigenvalues below this share of the largest are rounding noise.
NOISE = 1e-12


class Whitened(NamedTuple):
    """``rows``, and what they were fitted to.

    ``n`` distinct vectors with the ``sums`` of each dimension. ``explained`` is
    each component's share of the variance, and ``identity_error`` the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with ``row``, a number from 0 without gaps."""
    place = F.monotonically_increasing_id()
    kept = stored(rows.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")), "vectors")
    totals = kept.groupBy("part").count().orderBy("part").collect()
    before = np.cumsum([0, *(t["count"] for t in totals)], dtype=np.int64).tolist()
    starts = rows.sparkSession.createDataFrame(
        [(t.part, n) for t, n in zip(totals, before, strict=False)], "part long, start long")
    return kept.join(F.broadcast(starts), "part").select(  # one short row per task that wrote
        *rows.columns, (F.col("start") + F.col("place")).alias("row"))


def _matrix(rows: DataFrame, centre: list[float]) -> BlockMatrix:
    """Block matrix of the centred vectors, each in the row that its number names."""
    means = F.array(*map(F.lit, centre))
    centred = rows.select("row", array_to_vector(F.zip_with("x", means, lambda x, m: x - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(ROWS_PER_BLOCK, len(centre))


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix's transpose times itself, summed over ``splits`` tasks.

    Only MLlib's JVM method takes the number of splits; without it, one task
    would get all blocks.
    """
    whole = matrix._java_matrix_wrapper
    product = whole._java_model.transpose().multiply(whole._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16) -> Whitened:
    """Project vectors on their first principal components, each scaled to variance 1.

    ``vectors`` has an id column ``vec_id`` and ``x``, an array of whole numbers.
    The fit uses each distinct vector once; ``rows`` returns every row, repeated
    ones and null ids too, with ``whitened``, one value per component. Rows whose
    vector is null, holds a null or has not the most frequent length are left
    out. Components without variance can't be scaled and are left out too, so an
    empty table or one distinct vector gives rows without values. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    known = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull()))
    length = known.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    every = numbered(known.where(F.size("x") == (length.n if length else 0)))
    fit = stored(every.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    totals = fit.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("s")).orderBy("at").collect()
    n, sums = fit.count(), [t.s for t in totals]
    if n < 2 or not sums:
        return Whitened(every.select("vec_id", "x", F.array().cast("array<double>").alias("whitened")), n, sums, [], 0.0)

    centre = [s / n for s in sums]
    matrix, splits = _matrix(fit, centre), int(spark.conf.get("spark.sql.shuffle.partitions"))
    variance, axes = np.linalg.eigh(_scatter(matrix, splits) / n)
    chosen = [k for k in np.argsort(-variance)[:components] if variance[k] > NOISE * variance.max()]
    scaled = axes[:, chosen] / np.sqrt(variance[chosen])
    whitening = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*scaled.shape, scaled.T.ravel().tolist()))], 1), len(sums), len(chosen))
    error = np.abs(_scatter(matrix.multiply(whitening), splits) / n - np.eye(len(chosen))).max()
    projected = _matrix(every, centre).multiply(whitening).toIndexedRowMatrix()
    values = MLUtils.convertVectorColumnsToML(callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model), "vector")
    rows = every.join(values.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "row")
    return Whitened(rows.select("vec_id", "x", "whitened"), n, sums, (variance[chosen] / variance.sum()).tolist(), float(error))
