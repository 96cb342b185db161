"""Watch stations and communes while their data arrives: silent stations and pollution alarms.

Both jobs keep one short row per station or commune and day, in a state store on
disk. Such a row doesn't depend on the order of arrival, so data may come months
late, or again. What changes in a micro-batch is written to a folder of that
batch, which a repeated batch replaces. ``read_outages`` and ``read_alarms`` tell
the present state from these folders at any time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import parsing as P
from smogwatch.operators import index as I
from smogwatch.operators import readings as R
from smogwatch.schemas import MEASURES, RESPONSE_SCHEMA
from smogwatch.sources import tables
from smogwatch.streaming.runner import start_changes

SILENCE = "interval 24 hours"
REPORT_DAYS = "insee string, day date, first timestamp_ntz, last timestamp_ntz"


def report_days(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """First and last report of each known station and day. A report has a real time and at least one measure."""
    reports = R.with_time(readings).where(F.coalesce(*(P.measure_double(m) for m in MEASURES)).isNotNull())
    known = reports.join(sites.select(F.col("insee").alias("numer_sta")), "numer_sta", "left_semi")
    return known.groupBy(F.col("numer_sta").alias("insee"), "day").agg(
        F.min("obs_time").alias("first"), F.max("obs_time").alias("last"))


def read_outages(spark: SparkSession, out: str) -> DataFrame:
    """Every stretch of more than a day without a report, per station, by what has arrived so far.

    Within a day no two reports are that far apart, so the first and last report
    of each day tell all. ``back_at`` is null while a station is silent, measured
    by the latest report of any station.
    """
    days = spark.read.schema(REPORT_DAYS).parquet(out).groupBy("insee", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    latest = days.agg(F.max("last")).first()[0]
    back = F.lead("first").over(Window.partitionBy("insee").orderBy("day"))
    until = F.coalesce("back_at", F.lit(latest).cast("timestamp_ntz"))
    return days.select("insee", F.col("last").alias("silent_from"), back.alias("back_at")).where(
        until > F.col("silent_from") + F.expr(SILENCE))


def stream_station_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each station fell silent for more than a day, and when it was back."""
    out = session.run_dir(spark, "station-outages")
    source = tables.table_source(root, "synop_readings").path
    readings = spark.readStream.schema(tables.readings(spark, root).schema).parquet(source)
    start_changes(report_days(readings, tables.sites(spark, root)), out, f"{out}-checkpoint")
    return read_outages(spark, out)


def read_alarms(answers: DataFrame, prefix: str = "M") -> DataFrame:
    """Pollution alarms per commune from its chosen answers: when each was raised and cleared.

    Two alert days running raise an alarm and two good days running clear it. Days
    without a label are passed over. ``cleared_on`` is null while an alarm is on.
    """
    commune = Window.partitionBy("commune").orderBy("date")
    labels = answers.select("commune", "date", P.alert_label("idx_qualificatif", prefix).alias("label")).where("label is not null")
    pairs = labels.withColumn("before", F.lag("label").over(commune)).where("label = before")
    turns = pairs.withColumn("state", F.lag("label", 1, 1).over(commune)).where("label <> state")
    return turns.withColumn("cleared_on", F.lead("date").over(commune)).where("label = 0").select(
        "commune", F.col("date").alias("raised_on"), "cleared_on")


def read_chosen(spark: SparkSession, out: str) -> DataFrame:
    """The answer chosen last per commune and day."""
    fields = ["fetched_at", *(f"idx_{f}" for f in I.INDEX_FIELDS)]
    schema = "commune string, date date, fetched_at timestamp_ntz, " + ", ".join(f"{f} string" for f in fields[1:])
    best = spark.read.schema(schema).parquet(out).groupBy("commune", "date").agg(F.max(F.struct(*fields)).alias("best"))
    return best.select("commune", "date", "best.*")


def stream_alarm_state(spark: SparkSession, root: str) -> DataFrame:
    """Each commune's pollution alarms, kept up to date as index answers arrive."""
    out = session.run_dir(spark, "alarms")
    answers = spark.readStream.schema(RESPONSE_SCHEMA).parquet(tables.table_source(root, "index_responses").path)
    start_changes(I.chosen_answers(answers), out, f"{out}-checkpoint")
    return read_alarms(read_chosen(spark, out))
