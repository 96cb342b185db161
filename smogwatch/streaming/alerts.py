"""Live alert service: score live records with a model fitted once at start-up, file them by verdict.

The model is fitted (or loaded) before the stream starts; it is a handful
of numbers compiled into a column expression, so scoring a micro-batch is a
narrow projection with no join and no Python per row. Payloads are appended
as text lines under ``verdict=ok`` or ``verdict=alert`` through the file sink,
so each record is filed once, under its own verdict, even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec
from smogwatch.operators import model as M
from smogwatch.operators import records as REC
from smogwatch.plans import model as PM
from smogwatch.schemas import FEATURES, LIVE_TOPIC
from smogwatch.sources import tables
from smogwatch.sources.topics import read_partitioned_text, stream_topics
from smogwatch.streaming.runner import finish, with_trigger

AlertModel = M.NaiveBayesModel | M.PipelineClassifier
SCORED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "insee", "date", *FEATURES, "prediction"]


def startup_model(spark: SparkSession, root: str, model_dir: str | None = None) -> AlertModel:
    """The model that the training job saved to ``model_dir``, or one fitted as that job does if none is named."""
    if model_dir:
        return M.load_model(spark, model_dir)
    split = M.split_examples(M.examples(PM.archive_rows(spark, root)))
    return PM.fitted(split)


def live_scorable(messages: DataFrame) -> DataFrame:
    """Decodable live records with all six features present, not NaN and non-negative."""
    return M.valid_rows(REC.live_records(messages, LIVE_TOPIC))


def score(model: AlertModel, live: DataFrame) -> DataFrame:
    return model.score(live).withColumn("verdict", F.when(F.col("prediction") == 1, "ok").otherwise("alert"))


def _live_stream(spark: SparkSession, root: str) -> DataFrame:
    source = tables.table_source(root)
    return stream_topics(spark, source, LIVE_TOPIC)


def start_scoring(spark: SparkSession, model: AlertModel, messages: DataFrame, out: str,
                  checkpoint: str, drain: bool = True):
    scored = score(model, live_scorable(messages)).select(*SCORED_COLUMNS)
    writer = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, drain).start(), drain)


def start_alerts(spark: SparkSession, model: AlertModel, messages: DataFrame, out: str,
                 checkpoint: str, drain: bool = True):
    filed = score(model, live_scorable(messages)).select("verdict", "value")
    writer = (filed.writeStream.format("text").partitionBy("verdict").option("path", out)
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, drain).start(), drain)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_partitioned_text(spark, out, "verdict")


def stream_score(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    model = startup_model(spark, root, model_dir)
    out = session.run_dir(spark, "live-scores")
    live = _live_stream(spark, root)
    start_scoring(spark, model, live, out, f"{out}-checkpoint")
    return spark.read.schema(score(model, live_scorable(live)).select(*SCORED_COLUMNS).schema).parquet(out)


def stream_alerts(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    model = startup_model(spark, root, model_dir)
    out = session.run_dir(spark, "live-alerts")
    start_alerts(spark, model, _live_stream(spark, root), out, f"{out}-checkpoint")
    return read_alerts(spark, out)


def stream_score_alerts(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Load or train a model at start-up, file live payloads by verdict, and report them with their station and day."""
    model = startup_model(spark, root, model_dir)
    out = session.run_dir(spark, "alert-service")
    checkpoint = f"{out}-checkpoint"
    start_alerts(spark, model, _live_stream(spark, root), out, checkpoint)
    filed = read_alerts(spark, out)
    parsed = codec.parsed_messages(filed, "verdict", "value")
    return parsed.select(
        "verdict", F.col("j.insee").alias("insee"), codec.P.iso_date(F.col("j.date")).alias("date"), "value"
    )
