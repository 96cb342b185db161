"""Jobs that choose an alert model, forecast tomorrow's alerts, and run the whole chain from raw tables to verdicts."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec
from smogwatch.operators import model as M
from smogwatch.operators import records as REC
from smogwatch.plans import model as PM
from smogwatch.plans import publish as PUB
from smogwatch.plans.messages import new_archive
from smogwatch.schemas import FEATURES, HISTORY_TOPIC, LIVE_TOPIC
from smogwatch.sources import archive as A
from smogwatch.sources.topics import TopicSink, publish, read_published
from smogwatch.streaming.alerts import score


def compare_models(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Held-out quality of four alert classifiers, the best of which is saved to ``model_dir``, a new folder.

    ``majority`` always predicts the more frequent training label and is only a
    yardstick. Of the others the most accurate one is chosen; the first name
    wins a tie.
    """
    session.shared_dir(spark)
    split = M.split_examples(PM.examples(spark, root)).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    vectors = assembler.transform(split)
    train, scored = vectors.where("split = 'train'"), vectors.where("split = 'test'")
    bayes = M.fit_naive_bayes(train)
    learned = {
        name: kind(featuresCol="vector", labelCol="label", predictionCol=name, rawPredictionCol=f"{name}_raw",
                   probabilityCol=f"{name}_probability").fit(train)
        for name, kind in (("decision_tree", DecisionTreeClassifier), ("logistic_regression", LogisticRegression))
    }
    for model in learned.values():
        scored = model.transform(scored)
    most = max(zip(bayes.counts, [-c for c in bayes.classes], strict=True))[1]
    scored = scored.withColumns({"naive_bayes": bayes.prediction(), "majority": F.lit(float(-most))})
    quality = M.compare_predictions(scored, ["majority", "naive_bayes", *learned]).collect()
    best = min((r for r in quality if r.model != "majority"), key=lambda r: (-(r.accuracy or 0), r.model)).model
    path = model_dir or session.run_dir(spark, f"alert-model-{best}")
    if best == "naive_bayes":
        bayes.save(spark, path)
    else:
        chosen = learned[best].copy().setPredictionCol("prediction").setProbabilityCol("probability")
        M.PipelineClassifier(PipelineModel([assembler, chosen])).save(spark, path)
    return spark.createDataFrame([(*r, r.model == best) for r in quality], M.COMPARISON_SCHEMA)


def forecast_next_day(spark: SparkSession, root: str, since: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Forecast each station's alert for the next day, for days from ``since`` on, by a model of the days before."""
    session.shared_dir(spark)
    following = Window.partitionBy("insee").orderBy("date")
    tomorrow = F.date_add("date", 1)
    actual = F.when(F.lead("date").over(following) == tomorrow, F.lead("qualificatif").over(following))
    days = M.valid_rows(PUB.enrich_inner(spark, root).select(
        "insee", tomorrow.alias("date"), F.col("qualificatif").alias("today"), actual.alias("actual"), *FEATURES,
    )).checkpoint()
    known = days.where((F.col("date") < F.lit(since)) & F.col("actual").isNotNull())
    model = M.fit_naive_bayes(known.withColumn("label", F.col("actual")))
    return model.transform(days.where(F.col("date") >= F.lit(since))).select(
        "insee", "date", "today", F.col("prediction").cast("int").alias("prediction"), "actual")


def raw_to_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Publish all records, archive and learn from the measured ones, and file a verdict for each of the others."""
    sink = TopicSink("files", session.run_dir(spark, "topics"))
    publish(REC.messages_of(PUB.route_records(spark, root)), sink)
    history, live = (
        codec.decode_records(read_published(spark, sink, topic), keep=["topic"]) for topic in (HISTORY_TOPIC, LIVE_TOPIC))
    table = new_archive(spark)
    A.append_archive(REC.conform_archive(REC.project_archive(history)), table)
    model = PM.fitted(M.split_examples(M.examples(A.scan_archive(spark, table))))
    scored = score(model, M.valid_rows(live)).select(
        "insee", "date", *FEATURES, F.col("prediction").cast("int").alias("prediction"), "verdict")
    out = session.run_dir(spark, "verdicts")
    scored.write.partitionBy("verdict").parquet(out)
    return spark.read.schema(scored.schema).parquet(out)
