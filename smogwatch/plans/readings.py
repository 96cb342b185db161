"""Jobs over station readings: scans, parsing, the daily means and their calendar."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smogwatch import session
from smogwatch.operators import readings as R
from smogwatch.schemas import MEASURES
from smogwatch.sources import tables

# The span of the landed data: first and last day that jobs cover.
SPAN_START = dt.date(2017, 12, 1)
SPAN_END = dt.date(2020, 2, 29)


def scan_readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_readings(spark, root)


def parse_day(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_day(tables.readings(spark, root))


def parse_measures(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_measures(tables.readings(spark, root))


def first_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.first_readings(tables.readings(spark, root))


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_means(tables.readings(spark, root))


def round_means(spark: SparkSession, root: str) -> DataFrame:
    return R.round_means(tables.readings(spark, root), "t")


def filter_station_day(spark: SparkSession, root: str, start=dt.date(2019, 1, 1),
                       end=dt.date(2019, 12, 31)) -> DataFrame:
    stations = R.site_stations(tables.sites(spark, root))
    return R.filter_station_day(tables.readings(spark, root), stations, start, end)


def scan_month_range(spark: SparkSession, root: str, first_month: str = "2017-12",
                     last_month: str = "2020-02") -> DataFrame:
    return R.scan_month_range(tables.readings(spark, root), first_month, last_month)


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return R.calendar_days(tables.readings(spark, root))


def fill_calendar(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    daily = R.daily_means(tables.readings(spark, root))
    stations = R.site_stations(tables.sites(spark, root))
    return R.fill_calendar(daily, stations, start, end)


def format_period(spark: SparkSession, root: str) -> DataFrame:
    return R.format_period(tables.readings(spark, root))


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return tables.sites(spark, root)


def land_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land readings as a typed table partitioned by observed month; bad-time rows go to a quarantine.

    Both outputs are written in one pass over the input: every row is tagged
    with its landing target and written partitioned by target and month, and
    the typed table is read back with partition pruning on the target. Rows of
    a month are brought together first, in parts of even size, so that a task
    sorts little for its files and writes few of them.
    """
    out = out or session.run_dir(spark, "landed-readings")
    rows = R.landing_rows(tables.readings(spark, root)).hint("rebalance", "target", "month")
    rows.write.mode("append").partitionBy("target", "month").parquet(out)
    return R.landed_readings(spark.read.parquet(out))


def landed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined rows of a landing written to ``out``."""
    return R.quarantined_readings(spark.read.parquet(out))


def quarantine_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every reading; clean rows and quarantined rows are written apart, keyed by status.

    Rows are dealt out by status and file first, in parts of even size, so that
    a task sorts little for its files.
    """
    out = out or session.run_dir(spark, "reading-status")
    status = R.reading_status(tables.readings(spark, root), _sites(spark, root))
    status.hint("rebalance", "status", "source_file").write.mode("append").partitionBy("status").parquet(out)
    back = spark.read.parquet(out)
    return back.select("numer_sta", "date", "source_file", "status")


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return R.readings_quality_report(tables.readings(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_readings(tables.readings(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.late_readings(tables.readings(spark, root))


def monthly_station_means(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_station_means(R.daily_means(tables.readings(spark, root)))


def station_month_coverage(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return R.station_month_coverage(tables.readings(spark, root), _sites(spark, root), start, end)


def approx_stations_per_day(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_stations_per_day(tables.readings(spark, root))


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_measure_quantiles(tables.readings(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each station-day's mean temperature is for that station and calendar month."""
    return R.temperature_anomalies(R.daily_means(tables.readings(spark, root)))
