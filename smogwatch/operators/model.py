"""Alert classifier: examples from archive rows, a seeded split, multinomial Naive Bayes.

The fit is one grouped aggregation (per-class counts and feature sums, combined
map-side), so it costs a single pass over the examples whatever their number.
The fitted model is K classes by D features of numbers; scoring compiles it
into a plain column expression, so no join and no Python runs per row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.schemas import FEATURES, LABEL

SPLIT_SEED = 13
TRAIN_SHARE = 85  # percent


def valid_rows(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Rows whose features are all non-null, not NaN and >= 0."""
    cond = F.lit(True)
    for f in features:
        x = F.col(f).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (x >= 0)
    return rows.where(cond)


def complete_rows(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Rows in which every feature is non-null."""
    return rows.dropna(subset=list(features))


def examples(archive: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Labelled examples: valid rows with label 0 or 1, features as doubles."""
    ok = valid_rows(archive, features).where(F.col(label).cast("string").isin("0", "1"))
    return ok.select(
        "insee", "date_indice", F.col(label).cast("double").alias("label"),
        *[F.col(f).cast("double").alias(f) for f in features],
    )


def assemble_features(ex: DataFrame, features=FEATURES) -> DataFrame:
    """Examples with the feature array in model order."""
    return ex.withColumn("features", F.array(*[F.col(f) for f in features]))


def split_key(seed: int = SPLIT_SEED) -> Column:
    """0-99 bucket from the first 8 hex digits of md5(seed|insee|ISO day); nulls as empty text."""
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.coalesce(F.col("insee"), F.lit("")),
        F.coalesce(F.date_format("date_indice", "yyyy-MM-dd"), F.lit("")),
    )
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h % 100


def split_examples(ex: DataFrame, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Train or test per row, from its own key only: the split never depends on partitioning."""
    return ex.withColumn("split", F.when(split_key(seed) < train_share, "train").otherwise("test"))


def split_examples_random(ex: DataFrame, seed: int = SPLIT_SEED, weights=(0.85, 0.15)) -> DataFrame:
    """Seeded ``randomSplit`` as the original job used; rows can move if partitioning changes."""
    train, test = ex.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per split, zero-filled for both train and test."""
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    both = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(counts, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


@dataclass
class NaiveBayesModel:
    """Multinomial Naive Bayes parameters: log priors and log feature probabilities per class."""

    classes: list[int]
    counts: list[int]
    priors: list[float]
    thetas: list[list[float]]
    features: list[str]

    def scores(self) -> list[Column]:
        out = []
        for prior, theta in zip(self.priors, self.thetas):
            s = F.lit(prior)
            for f, t in zip(self.features, theta):
                s = s + F.col(f) * F.lit(t)
            out.append(s)
        return out

    def prediction(self) -> Column:
        """Class with the highest score; a tie goes to the lower class."""
        scores = self.scores()
        best = F.lit(float(self.classes[0]))
        best_s = scores[0]
        for c, s in zip(self.classes[1:], scores[1:]):
            best = F.when(s > best_s, F.lit(float(c))).otherwise(best)
            best_s = F.greatest(best_s, s)
        return best

    def probability(self, k: int = 0) -> Column:
        """Posterior of class index k, computed from score differences so it never overflows."""
        scores = self.scores()
        denom = F.lit(0.0)
        for s in scores:
            denom = denom + F.exp(s - scores[k])
        return F.lit(1.0) / denom

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", self.prediction())

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction`` and ``prob_alert``, the probability of class 0."""
        return self.transform(rows).withColumn("prob_alert", self.probability(0))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c, n, p, *t) for c, n, p, t in zip(self.classes, self.counts, self.priors, self.thetas)
        ]
        cols = ["class int", "n bigint", "prior double"] + [f"theta_{f} double" for f in self.features]
        return spark.createDataFrame(rows, ", ".join(cols))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as one JSON line, readable by the scoring job, to a new folder."""
        body = json.dumps(self.__dict__)
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> NaiveBayesModel:
        body = spark.read.text(path).first()["value"]
        return NaiveBayesModel(**json.loads(body))


@dataclass
class PipelineClassifier:
    """A fitted Spark ML pipeline from the feature columns to ``prediction``, scored and saved like Naive Bayes."""

    stages: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.score(rows).drop("prob_alert")

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction`` and ``prob_alert``, the probability of class 0."""
        alert = F.get(vector_to_array("probability"), F.lit(0)).alias("prob_alert")
        return self.stages.transform(rows).select(*rows.columns, "prediction", alert)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a line that names the kind of model to a new folder, and the pipeline to a folder in it."""
        spark.createDataFrame([(json.dumps({"pipeline": "stages"}),)], "value string").coalesce(1).write.text(path)
        self.stages.save(f"{path}/stages")


def load_model(spark: SparkSession, path: str) -> NaiveBayesModel | PipelineClassifier:
    """The model that a training job saved to ``path``, whatever its kind."""
    body = json.loads(spark.read.text(path).first()["value"])
    if "pipeline" in body:
        return PipelineClassifier(PipelineModel.load(f"{path}/{body['pipeline']}"))
    return NaiveBayesModel(**body)


def class_sums(train: DataFrame, features=FEATURES) -> DataFrame:
    """Per-class row count and feature sums: the sufficient statistics of the model."""
    return train.groupBy(F.col("label").cast("int").alias("class")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s_{f}") for f in features]
    )


def naive_bayes_parameters(train: DataFrame, smoothing: float = 1.0, features=FEATURES) -> DataFrame:
    """Log priors and log feature probabilities per class, as a small DataFrame."""
    sums = class_sums(train, features)
    every = Window.partitionBy()
    k = F.count(F.lit(1)).over(every)
    total = F.sum("n").over(every)
    row_total = sum((F.col(f"s_{f}") for f in features), F.lit(0.0))
    d = len(features)
    return sums.select(
        F.col("class").cast("int").alias("class"), F.col("n").cast("long").alias("n"),
        (F.log(F.col("n") + smoothing) - F.log(total + k * smoothing)).alias("prior"),
        *[
            (F.log(F.col(f"s_{f}") + smoothing) - F.log(row_total + d * smoothing)).alias(f"theta_{f}")
            for f in features
        ],
    )


def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0, features=FEATURES) -> NaiveBayesModel:
    """Fit multinomial Naive Bayes with additive smoothing; a single-class training set is an error."""
    params = naive_bayes_parameters(train, smoothing, features).orderBy("class").collect()
    if len(params) < 2:
        raise ValueError(
            f"training set has {len(params)} class(es); Naive Bayes needs at least two to tell them apart"
        )
    return NaiveBayesModel(
        classes=[r["class"] for r in params],
        counts=[r["n"] for r in params],
        priors=[r["prior"] for r in params],
        thetas=[[r[f"theta_{f}"] for f in features] for r in params],
        features=list(features),
    )


def backtest(ex: DataFrame, smoothing: float = 1.0, features=FEATURES) -> DataFrame:
    """Each month's examples, classified by Naive Bayes fitted to all examples before that month.

    One aggregation gives every month's counts and feature sums per class. Their
    running totals are the models of all months, a row each, so the examples are
    read twice however many months there are. A month before which a class is
    missing has no model, and null results.
    """
    month = F.trunc("date_indice", "month").alias("month")
    dated = ex.where(F.col("date_indice").isNotNull()).select(month, F.col("label").cast("int").alias("label"), *features)
    sums = {"n": F.count(F.lit(1)), **{f"s_{f}": F.sum(f) for f in features}}
    both = {f"{s}{c}": F.coalesce(F.sum(F.when(F.col("label") == c, F.col(s))), F.lit(0.0)) for c in (0, 1) for s in sums}
    monthly = dated.groupBy("month", "label").agg(*(v.alias(s) for s, v in sums.items())).groupBy("month").agg(
        *(v.alias(s) for s, v in both.items()))
    before = Window.partitionBy().orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    models = monthly.select("month", *(F.coalesce(F.sum(s).over(before), F.lit(0.0)).alias(s) for s in both))

    def score(c: int) -> Column:
        total = sum((F.col(f"s_{f}{c}") for f in features), F.lit(0.0)) + len(features) * smoothing
        return F.log(F.col(f"n{c}") + smoothing) + sum(
            (F.col(f) * (F.log(F.col(f"s_{f}{c}") + smoothing) - F.log(total)) for f in features), F.lit(0.0))

    guess = F.when((F.col("n0") > 0) & (F.col("n1") > 0), (score(1) > score(0)).cast("int"))
    scored = dated.join(models, "month").select("month", "label", guess.alias("guess"), (F.col("n0") + F.col("n1")).alias("n_train"))
    cells = {f"c{a}{p}": F.when(F.count("guess") > 0, F.count_if((F.col("label") == a) & (F.col("guess") == p)))
             for a in (0, 1) for p in (0, 1)}
    counts = scored.groupBy("month").agg(
        F.max("n_train").cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"), *(v.alias(c) for c, v in cells.items()))
    return counts.withColumns({
        "accuracy": (F.col("c00") + F.col("c11")) / F.col("n_test"),
        "alert_recall": F.when(F.col("c00") + F.col("c01") > 0, F.col("c00") / (F.col("c00") + F.col("c01")))})


def predict_batch(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows)


def confusion_matrix(scored: DataFrame, classes=(0, 1)) -> DataFrame:
    """Test rows by actual and predicted class, zero-filled over every pair."""
    spark = scored.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes], "label int, prediction int")
    counts = scored.groupBy(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def precision_recall(scored: DataFrame) -> DataFrame:
    """Micro-averaged precision and recall, which both equal accuracy, with the test count."""
    hit = (F.col("label") == F.col("prediction")).cast("long")
    agg = scored.agg(F.count(F.lit(1)).alias("n_test"), F.sum(hit).alias("hits"))
    share = F.when(F.col("n_test") > 0, F.col("hits") / F.col("n_test"))
    return agg.select("n_test", share.alias("precision"), share.alias("recall"), share.alias("accuracy"))


def evaluation_summary(split: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Train and test counts, the 2x2 confusion counts and micro-averaged scores in one row."""
    scored = model.transform(split)
    is_test = F.col("split") == "test"

    def cell(a: int, p: int) -> Column:
        return F.sum((is_test & (F.col("label") == a) & (F.col("prediction") == p)).cast("long"))

    agg = scored.agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum(is_test.cast("long")).alias("n_test"),
        cell(0, 0).alias("c00"), cell(0, 1).alias("c01"), cell(1, 0).alias("c10"), cell(1, 1).alias("c11"),
    )
    acc = F.when(F.col("n_test") > 0, (F.col("c00") + F.col("c11")) / F.col("n_test"))
    return agg.select(
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_train", "n_test", "c00", "c01", "c10", "c11"]],
        acc.alias("accuracy"), acc.alias("precision"), acc.alias("recall"),
    )


def preview(ex: DataFrame, n: int = 10, features=FEATURES) -> DataFrame:
    """The first n examples in a defined order: day and station (nulls first), label, features."""
    order = [F.col("date_indice").asc_nulls_first(), F.col("insee").asc_nulls_first(), F.col("label").asc()]
    order += [F.col(f).asc() for f in features]
    return ex.select("insee", "date_indice", "label", *features).orderBy(*order).limit(n)


def feature_label_correlation(ex: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature: Pearson correlation with the label and the feature's mean in each class.

    One aggregation over the examples computes every feature's statistics
    side by side (combined map-side); only its single result row is turned
    into one row per feature. The correlation is null when a side has no
    spread.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [
            F.corr(f, "label").alias(f"{f}__corr"),
            F.avg(F.when(F.col("label") == 0, F.col(f))).alias(f"{f}__alert"),
            F.avg(F.when(F.col("label") == 1, F.col(f))).alias(f"{f}__ok"),
        ]
    row = ex.agg(*aggs)
    per_feature = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.when(~F.isnan(F.col(f"{f}__corr")), F.col(f"{f}__corr")).alias("corr"),
            F.col(f"{f}__alert").alias("mean_alert"),
            F.col(f"{f}__ok").alias("mean_ok"),
        )
        for f in features
    ])).alias("s")
    return row.select("n", per_feature).select("s.feature", "n", "s.corr", "s.mean_alert", "s.mean_ok")


COMPARISON_SCHEMA = (
    "model string, n_test bigint, c00 bigint, c01 bigint, c10 bigint, c11 bigint, accuracy double, alert_recall double, "
    "chosen boolean"
)


def compare_predictions(scored: DataFrame, models: list[str]) -> DataFrame:
    """Confusion counts (actual, then predicted), accuracy and alert recall of the models whose columns hold predictions."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), *(
        F.count_if((F.col("label") == a) & (F.col(m) == p)).alias(f"{m}_{a}{p}") for m in models for a, p in cells))
    each = F.explode(F.array(*(
        F.struct(F.lit(m).alias("model"), *(F.col(f"{m}_{a}{p}").alias(f"c{a}{p}") for a, p in cells)) for m in models)))
    return counts.select("n_test", each.alias("m")).select("m.model", "n_test", "m.c00", "m.c01", "m.c10", "m.c11").withColumns({
        "accuracy": F.when(F.col("n_test") > 0, (F.col("c00") + F.col("c11")) / F.col("n_test")),
        "alert_recall": F.when(F.col("c00") + F.col("c01") > 0, F.col("c00") / (F.col("c00") + F.col("c01")))})
