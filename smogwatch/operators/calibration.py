"""Turn classifier scores into probabilities that match how often they proved right."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.model import NaiveBayesModel


def with_margin(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``margin``, by how much the alert score exceeds the other."""
    alert, ok = model.scores()
    return rows.withColumn("margin", alert - ok)


def calibrated(model: NaiveBayesModel, held_out: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_alert``, the share of alerts among held-out examples that score alike.

    The share is a curve that never falls as the margin rises, fitted with the
    least squared error, linear between held-out margins and constant beyond
    them. Held-out examples of equal margin are counted together first. Without
    any the probability is null.
    """
    shares = with_margin(model, held_out).groupBy("margin").agg(
        F.avg((F.col("label") == 0).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    scored = with_margin(model, rows)
    if shares.isEmpty():
        return scored.withColumn("p_alert", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="n", predictionCol="p_alert").fit(shares)
    return curve.transform(scored)
