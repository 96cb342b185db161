"""Jobs over landed air-quality index answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators import index as I
from smogwatch.sources import tables


def scan_index(spark: SparkSession, root: str) -> DataFrame:
    """Landed answers read with their declared nested schema."""
    from smogwatch.schemas import RESPONSE_SCHEMA

    return spark.read.schema(RESPONSE_SCHEMA).parquet(tables.table_path(root, "index_responses"))


def filter_responses(spark: SparkSession, root: str, require_index: bool = True) -> DataFrame:
    return I.filter_responses(scan_index(spark, root), require_index)


def flatten_index(spark: SparkSession, root: str) -> DataFrame:
    return I.flatten_index(scan_index(spark, root))


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    return I.latest_responses(scan_index(spark, root))


def derive_label(spark: SparkSession, root: str) -> DataFrame:
    return I.derive_label(scan_index(spark, root))


def previous_day(spark: SparkSession, root: str) -> DataFrame:
    """The day before each requested date, taken as a run date."""
    runs = scan_index(spark, root).select(F.col("date").alias("as_of")).distinct()
    return runs.select("as_of", F.date_sub("as_of", 1).alias("previous"))


def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.response_status_summary(scan_index(spark, root))


def alert_days_by_commune(spark: SparkSession, root: str) -> DataFrame:
    return I.alert_days_by_commune(scan_index(spark, root))


def approx_index_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return I.approx_index_percentiles(scan_index(spark, root))



def land_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every answer as a flat typed table partitioned by requested month, and read it back."""
    from smogwatch import session

    out = out or session.run_dir(spark, "landed-responses")
    I.land_responses_frame(scan_index(spark, root)).write.mode("append").partitionBy("month").parquet(out)
    return spark.read.parquet(out).select(
        "commune", "date", "status", "fetched_at", "has_index", "valeur", "couleur_html", "word",
        "type_valeur", "date_indice", "month",
    )


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive alert days per commune, one row per episode."""
    return I.pollution_episodes(scan_index(spark, root))
