"""Jobs that load landed files as typed tables."""

from pyspark.sql import DataFrame, SparkSession

from smogwatch.functions import parsing as P
from smogwatch.schemas import MEASURES
from smogwatch.sources import tables


def load_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings of the monthly files under ``path``; bad times and measures become null, and no row is lost."""
    return tables.read_reading_files(spark, path).select(
        "numer_sta", P.obs_time("date").alias("obs_time"), *(P.measure_double(m).alias(m) for m in MEASURES), "source_file")


def load_index_files(spark: SparkSession, path: str) -> DataFrame:
    """Index answers of the JSON files under ``path``, in their declared structure."""
    return tables.read_response_files(spark, path)
