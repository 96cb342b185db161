"""Operators over raw station readings: parsing, the first-readings cap, daily means.

Readings arrive as text. Station ids are compared exactly as stored, a
reading's day comes from its own yyyyMMddHHmmss time, and every measure
treats ``mq`` and non-numeric text as missing.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions import parsing as P
from smogwatch.schemas import MEASURES, READING_COLUMNS

DEFAULT_CAP = 8


def parse_day(readings: DataFrame) -> DataFrame:
    """Observation time and day of every reading; null when its time text is invalid."""
    return readings.select(
        "numer_sta", "date", P.obs_time("date").alias("obs_time"), P.obs_day("date").alias("day")
    )


def parse_measures(readings: DataFrame) -> DataFrame:
    """Observation time and the 13 measures as doubles; mq and bad text become null."""
    return readings.select(
        "numer_sta", P.obs_time("date").alias("obs_time"), *[P.measure_double(m).alias(m) for m in MEASURES]
    )


def with_time(readings: DataFrame) -> DataFrame:
    """Readings with valid time only, with obs_time and day added."""
    return (
        readings.withColumn("obs_time", P.obs_time("date"))
        .where(F.col("obs_time").isNotNull())
        .withColumn("day", F.to_date("obs_time"))
    )


def first_reading_rows(readings: DataFrame, n: int | None = DEFAULT_CAP) -> DataFrame:
    """Valid-time readings ranked within their station-day, capped at n (None: no cap).

    Order is time, then the 13 measure texts in column order, so the cap is
    deterministic; repeated rows take a place each. Station-days are dealt out
    before anything is sorted: a task that reads compressed files would
    otherwise first sort all that it has read, for a group limit that drops little.
    """
    timed = with_time(readings).repartition("numer_sta", "day")
    w = Window.partitionBy("numer_sta", "day").orderBy("obs_time", *MEASURES)
    ranked = timed.withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") <= n) if n is not None else ranked


def first_readings(readings: DataFrame, n: int | None = DEFAULT_CAP) -> DataFrame:
    """At most the first n readings of each station-day, with their position and parsed measures."""
    return first_reading_rows(readings, n).select(
        "numer_sta", "day", F.col("rn").cast("int").alias("rn"), "obs_time",
        *[P.measure_double(m).alias(m) for m in MEASURES],
    )


def daily_means(readings: DataFrame, n: int | None = DEFAULT_CAP) -> DataFrame:
    """One row per station-day: each measure's exact mean over the first n readings.

    Each measure averages its own non-null values as an exact decimal and is
    rounded half away from zero to 2 places; it is null when all are missing.
    Directions average arithmetically.
    """
    kept = first_reading_rows(readings, n).select(
        F.col("numer_sta").alias("insee"), F.col("day").alias("date"),
        *[P.measure_decimal(m).alias(m) for m in MEASURES],
    )
    return kept.groupBy("insee", "date").agg(
        *[P.exact_mean(m, 2).cast("double").alias(m) for m in MEASURES]
    )


def round_means(readings: DataFrame, measure: str = "t") -> DataFrame:
    """Exact count, sum and rounded mean of one measure per station-day, over all valid readings."""
    timed = with_time(readings).withColumn("x", P.measure_decimal(measure))
    return (
        timed.where(F.col("x").isNotNull())
        .groupBy(F.col("numer_sta").alias("insee"), F.col("day").alias("date"))
        .agg(
            F.count("x").alias("n"), F.sum("x").try_cast("decimal(18,2)").alias(f"{measure}_sum"),
            P.exact_mean("x").cast("double").alias(f"{measure}_mean"),
        )
    )


def site_stations(sites: DataFrame) -> DataFrame:
    """Stations that have a commune, the only ones an index can be attached to."""
    return sites.where(F.col("commune").isNotNull()).select("insee", "commune")


def between_days(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings whose time text lies in [start, end], by plain text comparison, which reaches the scan."""
    after = end + dt.timedelta(days=1)
    return readings.where((F.col("date") >= f"{start:%Y%m%d}") & (F.col("date") < f"{after:%Y%m%d}"))


def filter_station_day(readings: DataFrame, stations: DataFrame, start, end) -> DataFrame:
    """Readings of the given stations (an ``insee`` column) whose parsed day lies in [start, end]."""
    kept = between_days(readings, start, end).where(P.obs_day("date").isNotNull())
    return kept.join(
        stations.select(F.col("insee").alias("numer_sta")).distinct(), "numer_sta", "left_semi"
    ).select(*READING_COLUMNS)


def _days(start, end) -> F.Column:
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))


def calendar_days(readings: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last valid reading day, once each."""
    bounds = with_time(readings).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = bounds.select(
        F.explode(
            F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("interval 1 day")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("day")
    )
    return days.select(
        "day", P.month_key("day").alias("month_key"), F.dayofmonth("day").cast("int").alias("day_of_month")
    )


def station_days(stations: DataFrame, start, end) -> DataFrame:
    """One row per station and calendar day in [start, end], generated per station row."""
    return stations.select("insee", "commune", F.explode(_days(start, end)).alias("date"))


def fill_calendar(daily: DataFrame, stations: DataFrame, start, end) -> DataFrame:
    """Every station on every day of [start, end], with its daily means or nulls."""
    grid = station_days(stations, start, end)
    return grid.join(daily, ["insee", "date"], "left").select("insee", "date", "commune", *MEASURES)


def format_period(readings: DataFrame) -> DataFrame:
    """Month key, ISO day key and landed file name of every distinct valid reading day."""
    days = parse_day(readings).where(F.col("day").isNotNull()).select("day").distinct()
    return days.select(
        "day", P.month_key("day").alias("month_key"), P.day_key("day").alias("day_key"),
        P.reading_file_name("day").alias("file_name"),
    )


def month_bounds(first_month: str, last_month: str) -> tuple[dt.date, dt.date]:
    """Half-open month range [first, last) given as YYYY-MM texts, as first days."""
    y1, m1 = (int(x) for x in first_month.split("-"))
    y2, m2 = (int(x) for x in last_month.split("-"))
    return dt.date(y1, m1, 1), dt.date(y2, m2, 1)


def scan_month_range(readings: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Rows of the monthly files whose month lies in [first_month, last_month).

    The file month comes from ``source_file``, never from the reading's own time.
    A range comparison on the file name is added so Parquet scans can skip row
    groups; the exact test is on the parsed month.
    """
    lo, hi = month_bounds(first_month, last_month)
    return in_files_of(readings, lo, hi).select(*READING_COLUMNS, P.file_month("source_file").alias("file_month"))


def in_files_of(readings: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows of the monthly files of [lo, hi), both the first day of a month."""
    name, month = F.col("source_file"), P.file_month("source_file")
    return readings.where((name >= f"synop.{lo:%Y%m}") & (name < f"synop.{hi:%Y%m}") & (month >= lo) & (month < hi))


def file_months(readings: DataFrame) -> DataFrame:
    """Distinct months that have a landed file."""
    return readings.select(P.file_month("source_file").alias("month")).where("month is not null").distinct()


def in_month_file(readings: DataFrame) -> DataFrame:
    """Readings whose time falls in the month of the file they landed in."""
    return readings.where(
        F.trunc(P.obs_day("date"), "month") == P.file_month("source_file")
    )


LANDED, QUARANTINED = "landed", "quarantine"


def landing_rows(readings: DataFrame) -> DataFrame:
    """Every reading tagged with its landing target, so both targets are written in one pass.

    A valid-time row carries its parsed time, day, observed month and the 13
    measures as doubles; a row with an unusable time keeps every other input
    column unchanged (as ``raw_<column>``, in input order) and the reason. The
    columns a target does not use are null, which Parquet stores almost for
    free.
    """
    t = P.obs_time("date")
    ok = t.isNotNull()
    kept = [c for c in readings.columns if c not in ("numer_sta", "date", "source_file")]
    return readings.select(
        "numer_sta", "date", t.alias("obs_time"), F.to_date(t).alias("day"),
        *[F.when(ok, P.measure_double(m)).alias(m) for m in MEASURES],
        *[F.when(~ok, F.col(c)).alias(f"raw_{c}") for c in kept],
        "source_file",
        F.when(ok, F.lit(LANDED)).otherwise(F.lit(QUARANTINED)).alias("target"),
        F.when(~ok, F.lit("bad_time")).alias("reason"),
        P.month_start(F.to_date(t)).alias("month"),
    )


def landed_readings(tagged: DataFrame) -> DataFrame:
    """The typed table of a landing: valid-time rows with their month."""
    return tagged.where(F.col("target") == LANDED).select(
        "numer_sta", "obs_time", "day", *MEASURES, "source_file", "month"
    )


def quarantined_readings(tagged: DataFrame) -> DataFrame:
    """The quarantine of a landing: rows with an unusable time, as they arrived, with the reason."""
    raw = [c for c in tagged.columns if c.startswith("raw_")]
    return tagged.where(F.col("target") == QUARANTINED).select(
        "numer_sta", "date", *[F.col(c).alias(c[len("raw_"):]) for c in raw], "source_file", "reason"
    )


def reading_status(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every reading, as it came, with its first failing check: bad_time, unknown_station, bad_value, no_measures, else ok.

    Station membership is a left join to the site list, which is a small
    dimension keyed by station; Catalyst broadcasts it when it fits the
    broadcast threshold and shuffles it otherwise.
    """
    known = sites.select(F.col("insee").alias("numer_sta"), F.lit(True).alias("known")).distinct()
    states = [P.measure_state(m) for m in MEASURES]
    any_bad = F.greatest(*[(s == "bad").cast("int") for s in states]) == 1
    all_mq = F.least(*[(s == "mq").cast("int") for s in states]) == 1
    joined = readings.join(known, "numer_sta", "left")
    status = (
        F.when(P.obs_time("date").isNull(), "bad_time")
        .when(F.col("known").isNull(), "unknown_station")
        .when(any_bad, "bad_value")
        .when(all_mq, "no_measures")
        .otherwise("ok")
    )
    return joined.select(*readings.columns, status.alias("status"))


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per station and measure: rows, mq texts, malformed texts, values and the missing share.

    Counts are taken per station in one aggregation over the 13 measures side
    by side (map-side combined), and only the small per-station result is
    unpivoted to one row per measure.
    """
    timed = readings.where(P.obs_time("date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        state = P.measure_state(m)
        aggs.append(F.sum((state == "mq").cast("long")).alias(f"{m}__mq"))
        aggs.append(F.sum((state == "bad").cast("long")).alias(f"{m}__bad"))
    per_station = timed.groupBy("numer_sta").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__mq").alias("n_mq"), F.col(f"{m}__bad").alias("n_bad"))
        for m in MEASURES
    ])).alias("s")
    out = per_station.select("numer_sta", "n_rows", stacked)
    return out.select(
        "numer_sta", "s.measure", "n_rows", "s.n_mq", "s.n_bad",
        (F.col("n_rows") - F.col("s.n_mq") - F.col("s.n_bad")).alias("n_value"),
        ((F.col("s.n_mq") + F.col("s.n_bad")) / F.col("n_rows")).alias("missing_share"),
    )


def by_time(readings: DataFrame) -> DataFrame:
    """Readings dealt out by station and time, which brings copies of a row together.

    Grouping whole rows right after a scan makes each task hold nearly all rows
    of its files, unpacked to many times their size there. Grouped after this,
    a task holds one small part.
    """
    return readings.repartition("numer_sta", "date")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading row, all columns as stored, with its number of copies."""
    cols = [*READING_COLUMNS[:-1], *[c for c in readings.columns if c not in READING_COLUMNS], "source_file"]
    return by_time(readings).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_readings(readings: DataFrame) -> DataFrame:
    """Valid-time readings whose observed month differs from the month of the file they landed in."""
    timed = with_time(readings)
    fm = P.file_month("source_file")
    om = P.month_start("day")
    lag = F.months_between(fm, om).cast("int")
    return timed.select(
        "numer_sta", "date", "day", fm.alias("file_month"), om.alias("obs_month"), lag.alias("lag_months")
    ).where(F.col("file_month") != F.col("obs_month"))


def monthly_station_means(daily: DataFrame) -> DataFrame:
    """Each station's daily means summarised by month: day count, mean of means, rainy days."""
    return daily.groupBy("insee", P.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        *[F.avg(m).alias(f"{m}_mean") for m in ["t", "td", "u", "ff", "pmer"]],
        F.sum((F.col("rr6") > 0).cast("long")).alias("rr6_days"),
    ).select(
        "insee", "month", "n_days", "t_mean", "td_mean", "u_mean", "ff_mean", "pmer_mean",
        F.coalesce("rr6_days", F.lit(0)).cast("long").alias("rr6_days"),
    )


def station_month_coverage(readings: DataFrame, sites: DataFrame, start, end) -> DataFrame:
    """Days with readings and full days (8 or more readings) per site station and month of [start, end].

    Readings are counted per station-day first (one map-side combined
    aggregation), so the dense station contributes one row per day before the
    join to the station-month grid.
    """
    per_day = (
        with_time(readings)
        .groupBy("numer_sta", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("numer_sta").alias("insee"), P.month_start("day").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days_with_readings"),
            F.sum((F.col("n") >= DEFAULT_CAP).cast("long")).alias("full_days"),
        )
    )
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    months = F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("interval 1 month"))
    grid = sites.select("insee", F.explode(months).alias("month"))
    dim = F.dayofmonth(F.last_day("month")).cast("int")
    joined = grid.join(per_day, ["insee", "month"], "left")
    return joined.select(
        "insee", "month", dim.alias("days_in_month"),
        F.coalesce("days_with_readings", F.lit(0)).cast("long").alias("days_with_readings"),
        F.coalesce("full_days", F.lit(0)).cast("long").alias("full_days"),
        (F.coalesce("days_with_readings", F.lit(0)) / dim).alias("coverage"),
    )


def approx_stations_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per day (relative error about ``rsd``)."""
    return (
        with_time(readings)
        .groupBy("day")
        .agg(F.approx_count_distinct("numer_sta", rsd).cast("double").alias("approx_stations"))
    )


def approx_measure_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per station over all its readings.

    ``percentile_approx`` keeps a mergeable sketch per group, combined map-side,
    so a station holding a large share of all rows never gathers its values in
    one task.
    """
    t = with_time(readings).select("numer_sta", P.measure_double("t").alias("t")).where("t is not null")
    return t.groupBy("numer_sta").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("t", [0.5, 0.9], accuracy).alias("q")
    ).select("numer_sta", "n", F.col("q")[0].alias("t_p50"), F.col("q")[1].alias("t_p90"))


def temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Each station-day's mean temperature against the station's climate for that calendar month.

    The climate is the mean and sample standard deviation of the station's
    daily mean temperatures in the same calendar month over all years, and
    ``z`` is the day's distance from it in standard deviations (null
    without spread). The window is keyed by station and calendar month, so
    it holds at most 31 days per year of span for one station, however many
    readings that station sent.
    """
    d = daily.where(F.col("t").isNotNull()).select("insee", "date", "t", F.month("date").alias("month_of_year"))
    w = Window.partitionBy("insee", "month_of_year")
    mean, std = F.avg("t").over(w), F.stddev_samp("t").over(w)
    scored = d.select(
        "insee", "date", "month_of_year", "t",
        F.count(F.lit(1)).over(w).alias("n_days"), mean.alias("clim_mean"), std.alias("clim_std"),
    )
    z = F.when(F.col("clim_std") > 0, (F.col("t") - F.col("clim_mean")) / F.col("clim_std"))
    return scored.select(
        "insee", "date", F.col("month_of_year").cast("int").alias("month_of_year"), "t", "n_days",
        "clim_mean", "clim_std", z.alias("z"),
    )
