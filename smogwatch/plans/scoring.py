"""Batch scoring of live records with the alert model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.operators.calibration import calibrated
from smogwatch.plans import model as PM
from smogwatch.sources import tables
from smogwatch.streaming.alerts import live_scorable, score, startup_model


def scored_live(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    model = startup_model(spark, root, model_dir)
    scored = score(model, live_scorable(tables.messages(spark, root)))
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def score_live_batch(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Every live record's alert probability, prediction and verdict."""
    s = scored_live(spark, root, model_dir)
    return s.select(
        "topic", "kafka_partition", "kafka_offset", "insee", "date", "prob_alert", "prediction", "verdict",
    )


def alerts_per_day(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Scored live records, alerts and distinct stations per record day."""
    s = scored_live(spark, root, model_dir)
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum((F.col("prediction") == 0).cast("long")).alias("n_alert"),
        F.countDistinct("insee").alias("n_stations"),
    )


def calibrated_alerts(spark: SparkSession, root: str) -> DataFrame:
    """How likely each live record's day really is an alert, going by the classifier's held-out examples."""
    session.shared_dir(spark)
    split = PM.split_examples(spark, root).checkpoint()
    model = PM.fitted(split)
    live = calibrated(model, split.where("split = 'test'"), live_scorable(tables.messages(spark, root)))
    return live.select(
        "topic", "kafka_partition", "kafka_offset", "insee", "date",
        model.prediction().cast("int").alias("prediction"), "p_alert")
