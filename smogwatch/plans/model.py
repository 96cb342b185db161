"""Jobs over the archive table: cleaning, examples, the seeded split, Naive Bayes and its evaluation.

The examples are read once per job; the fit is a single grouped
aggregation, and every later step applies the fitted parameters as column
expressions, so the archive is scanned at most twice whatever its size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.operators import model as M
from smogwatch.schemas import ARCHIVE_COLUMNS, FEATURES, archive_schema
from smogwatch.sources import archive as A
from smogwatch.sources import tables


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed archive table with its declared column types, in table order."""
    schema = archive_schema(0)
    raw = tables.archive(spark, root)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive_rows(spark, root)


def filter_complete(spark: SparkSession, root: str) -> DataFrame:
    return M.complete_rows(archive_rows(spark, root))


def filter_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return M.valid_rows(archive_rows(spark, root))


def examples(spark: SparkSession, root: str) -> DataFrame:
    return M.examples(archive_rows(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return M.assemble_features(examples(spark, root))


def split_examples(spark: SparkSession, root: str) -> DataFrame:
    return M.split_examples(examples(spark, root))


def split_examples_random(spark: SparkSession, root: str) -> DataFrame:
    return M.split_examples_random(examples(spark, root))


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.split_counts(split_examples(spark, root))


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def fitted(split: DataFrame) -> M.NaiveBayesModel:
    return M.fit_naive_bayes(_train(split))


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    split = split_examples(spark, root)
    return fitted(split).to_frame(spark)


def predict_batch(spark: SparkSession, root: str) -> DataFrame:
    split = split_examples(spark, root)
    model = fitted(split)
    return M.predict_batch(model, _test(split)).select(
        "insee", "date_indice", "label", *FEATURES, "prediction"
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    split = split_examples(spark, root)
    return M.confusion_matrix(fitted(split).transform(_test(split)))


def precision_recall(spark: SparkSession, root: str) -> DataFrame:
    split = split_examples(spark, root)
    return M.precision_recall(fitted(split).transform(_test(split)))


def naive_bayes_posteriors(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every held-out example, computed from score differences."""
    split = split_examples(spark, root)
    model = fitted(split)
    scored = _test(split).select("insee", "date_indice", "label", *FEATURES)
    p0 = model.probability(0)
    s0, s1 = model.scores()
    return scored.select(
        "insee", "date_indice", F.col("label").cast("int").alias("label"),
        p0.alias("p0"), (F.lit(1.0) - p0).alias("p1"), (s1 > s0).cast("int").alias("prediction"),
    )


def evaluate(split: DataFrame, model: M.NaiveBayesModel) -> DataFrame:
    return M.evaluation_summary(split, model)


def train_evaluate_examples(spark: SparkSession, ex: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Split, fit, save the model for the scoring job, and report held-out quality in one row.

    The split examples are checkpointed into the shared folder so that the fit
    and the evaluation read one fixed copy, and a lost executor recomputes
    from that copy rather than from the archive scan.
    """
    split = M.split_examples(ex).checkpoint()
    model = fitted(split)
    model.save(spark, model_dir or session.run_dir(spark, "alert-model"))
    return evaluate(split, model)


def train_evaluate(spark: SparkSession, root: str, table: str | None = None,
                   model_dir: str | None = None) -> DataFrame:
    """Train on the archive (a catalog table when named, else the landed one) and evaluate.

    The model is saved to ``model_dir``, a new folder, which scoring jobs take
    as their ``model_dir``.
    """
    session.shared_dir(spark)
    rows = A.scan_archive(spark, table) if table else archive_rows(spark, root)
    return train_evaluate_examples(spark, M.examples(rows), model_dir)


def preview(spark: SparkSession, root: str) -> DataFrame:
    return M.preview(examples(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and valid rows per stored label and index type, with their share of the table."""
    rows = archive_rows(spark, root)
    valid = F.lit(True)
    for f in FEATURES:
        valid = valid & F.col(f).isNotNull() & (F.col(f) >= 0)
    grouped = rows.groupBy("qualificatif", "type_valeur").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valid.cast("long")).alias("n_valid")
    )
    total = F.sum("n").over(Window.partitionBy())
    return grouped.select(
        "qualificatif", "type_valeur", "n", F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        (F.col("n") / total).alias("share"),
    )


def archive_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stored label: rows, and each feature's mean and null count."""
    rows = archive_rows(spark, root)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in FEATURES]
    aggs += [F.sum(F.col(f).isNull().cast("long")).alias(f"nulls_{f}") for f in FEATURES]
    return rows.groupBy("qualificatif").agg(*aggs)


def archive_dedupe(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Collapse repeated archive rows into one with its copy count, written as a new table."""
    rows = archive_rows(spark, root)
    deduped = rows.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    name = table or session.table_name("archive_dedupe")
    location = session.run_dir(spark, name)
    deduped.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name).select(*ARCHIVE_COLUMNS, "copies")


def monthly_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Feature means and alert share of the examples per month of the index day."""
    ex = examples(spark, root)
    return ex.groupBy(F.trunc("date_indice", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"mean_{f}") for f in FEATURES],
        F.avg((F.col("label") == 0).cast("double")).alias("alert_share"),
    )


def feature_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each model feature moves with the alert label, and its mean per class."""
    return M.feature_label_correlation(examples(spark, root))


def monthly_test_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and alert recall of the classifier per month of the index day, to watch for drift.

    The model is fitted once on the training examples; the test examples are
    scored with its parameters as column expressions and counted per month in
    one aggregation.
    """
    split = split_examples(spark, root)
    scored = fitted(split).transform(_test(split))
    hit = (F.col("label") == F.col("prediction")).cast("long")
    alert = F.col("label") == 0
    per_month = scored.groupBy(F.trunc("date_indice", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(hit).alias("n_correct"),
        F.sum(alert.cast("long")).alias("n_alert"),
        F.sum((alert & (F.col("prediction") == 0)).cast("long")).alias("n_alert_found"),
    )
    return per_month.select(
        "month", "n_test", "n_correct", "n_alert", "n_alert_found",
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
        F.when(F.col("n_alert") > 0, F.col("n_alert_found") / F.col("n_alert")).alias("alert_recall"),
    )


def backtest_retraining(spark: SparkSession, root: str) -> DataFrame:
    """How a classifier retrained every month would have done: each month judged by a model of all earlier ones."""
    return M.backtest(examples(spark, root))
