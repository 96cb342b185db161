"""Jobs that join daily weather to the commune index and publish labelled records.

One lazy plan covers every site station and day at once: readings are capped
and averaged per station-day (one shuffle), index answers are reduced to the
chosen answer per commune-day (one shuffle, combined map-side), and the two
meet through the site list.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec
from smogwatch.functions import parsing as P
from smogwatch.operators import index as I
from smogwatch.operators import readings as R
from smogwatch.operators import records as REC
from smogwatch.plans.index import scan_index
from smogwatch.plans.readings import SPAN_END, SPAN_START
from smogwatch.schemas import HISTORY_TOPIC, MEASURES, RECORD_FIELDS
from smogwatch.sources import tables
from smogwatch.sources.topics import TopicSink, publish, read_published


def _inputs(spark: SparkSession, root: str, start: dt.date, end: dt.date):
    """Readings and index answers of the days in [start, end], and the stations that have a commune."""
    answers = scan_index(spark, root).where(F.col("date").between(start, end))
    return R.between_days(tables.readings(spark, root), start, end), R.site_stations(tables.sites(spark, root)), answers


def enrich_inner(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    rd, stations, resp = _inputs(spark, root, start, end)
    return REC.enrich(R.daily_means(rd), stations, resp)


def enrich_optional(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    rd, stations, resp = _inputs(spark, root, start, end)
    return REC.enrich(R.daily_means(rd), stations, resp, keep_no_index=True)


def station_day_air_quality(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Mean weather of each site station and day, and whether the commune's air was poor."""
    rd, stations, resp = _inputs(spark, root, start, end)
    indexed = stations.join(I.flatten_index(resp).select("commune", "date", "valeur", "word"), "commune")
    return indexed.join(R.daily_means(rd), ["insee", "date"], "left").select(
        "insee", "date", "commune", *MEASURES, "valeur", "word",
        F.when(F.col("word").isNotNull(), F.col("word").startswith("M")).alias("poor"),
    )


def route_records(spark: SparkSession, root: str) -> DataFrame:
    return REC.route_records(enrich_inner(spark, root))


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    return REC.encode_json(enrich_inner(spark, root))


def read_back(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Published messages with their record fields decoded from the payload."""
    msgs = read_published(spark, sink)
    return codec.decode_records(msgs, keep=["topic", "value"]).select("topic", *RECORD_FIELDS, "value")


def topic_sink(spark: SparkSession, root: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish routed records to their own topics, then read the messages back."""
    sink = sink or TopicSink("files", session.run_dir(spark, "topics"))
    publish(REC.messages_of(REC.route_records(enrich_inner(spark, root))), sink)
    return read_back(spark, sink).select("topic", "insee", "date", "value")


def _file_months_inputs(spark: SparkSession, root: str, start: dt.date, end: dt.date):
    """Inputs of the days in [start, end] whose month has a landed file, each day read from that file only."""
    after = (end.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    files = R.in_files_of(tables.readings(spark, root), start.replace(day=1), after)
    _, stations, resp = _inputs(spark, root, start, end)
    months = R.file_months(files)
    landed = resp.join(months, P.month_start(resp["date"]) == months["month"], "left_semi")
    return R.in_month_file(R.between_days(files, start, end)), stations, landed


def published(spark: SparkSession, records: DataFrame, topic: str | None, sink: TopicSink | None) -> DataFrame:
    sink = sink or TopicSink("files", session.run_dir(spark, "topics"))
    publish(REC.messages_of(records, topic), sink)
    return read_back(spark, sink)


def backfill_range(spark: SparkSession, root: str, first_month: str = "2017-12", last_month: str = "2020-02",
                   max_day: int = 27, sink: TopicSink | None = None) -> DataFrame:
    """Publish days 1..max_day of every month in [first, last) that has a file, to history."""
    lo, hi = R.month_bounds(first_month, last_month)
    rd, stations, resp = _file_months_inputs(spark, root, lo, hi - dt.timedelta(days=1))
    records = REC.enrich(R.daily_means(rd), stations, resp.where(F.dayofmonth("date") <= max_day))
    return published(spark, records, HISTORY_TOPIC, sink)


def backfill_to_date(spark: SparkSession, root: str, year_start: int = 2019, as_of=dt.date(2020, 3, 1),
                     sink: TopicSink | None = None) -> DataFrame:
    """Publish 1 January of year_start through the day before as_of to history, weather-only days kept."""
    rd, stations, resp = _file_months_inputs(spark, root, dt.date(year_start, 1, 1), as_of - dt.timedelta(days=1))
    records = REC.enrich(R.daily_means(rd), stations, resp, keep_no_index=True)
    return published(spark, records, HISTORY_TOPIC, sink)


def daily_increment(spark: SparkSession, root: str, as_of=dt.date(2019, 6, 16),
                    sink: TopicSink | None = None) -> DataFrame:
    """Publish the day before as_of for every site station, routed to history or live."""
    day = as_of - dt.timedelta(days=1)
    rd, stations, resp = _file_months_inputs(spark, root, day, day)
    records = REC.route_records(REC.enrich(R.daily_means(rd), stations, resp))
    return published(spark, records, None, sink)


def missing_index_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days with weather that cannot be published, with the first reason that applies."""
    rd = tables.readings(spark, root)
    sites = tables.sites(spark, root).select("insee", "commune", F.lit(True).alias("is_site"))
    resp = scan_index(spark, root)
    days = R.parse_day(rd).where(F.col("day").isNotNull()).select(
        F.col("numer_sta").alias("insee"), F.col("day").alias("date")
    ).distinct()
    per_day = resp.groupBy("commune", "date").agg(
        F.max(I.usable().cast("int")).alias("ok"),
        F.max((F.col("status") == 200).cast("int")).alias("any_200"),
    )
    joined = days.join(sites, "insee", "left").join(per_day, ["commune", "date"], "left")
    reason = (
        F.when(F.col("is_site").isNull(), "no_site")
        .when(F.col("commune").isNull(), "no_commune")
        .when(F.col("ok").isNull(), "no_answer")
        .when(F.col("any_200") == 0, "failed")
        .when(F.col("ok") == 0, "no_index")
    )
    return joined.select("insee", "date", "commune", reason.alias("reason")).where(F.col("reason").isNotNull())


def _tables(spark: SparkSession, root: str):
    return tables.readings(spark, root), R.site_stations(tables.sites(spark, root)), scan_index(spark, root)


def episode_eve_weather(spark: SparkSession, root: str) -> DataFrame:
    """Which weather precedes pollution episodes: eve-of-episode means against other days, per commune."""
    rd, stations, resp = _tables(spark, root)
    return REC.episode_eve_weather(R.daily_means(rd), stations, I.pollution_episodes(resp))


def station_commune_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per commune and month, how many of its site stations had weather on its index days."""
    rd, stations, resp = _tables(spark, root)
    days = R.parse_day(rd).where(F.col("day").isNotNull()).select(
        F.col("numer_sta").alias("insee"), F.col("day").alias("date")
    ).distinct()
    return REC.station_commune_coverage(days, stations, I.flatten_index(resp))


def pollution_rose(spark: SparkSession, root: str) -> DataFrame:
    """From which wind directions polluted air reaches each commune."""
    return I.pollution_rose(*_tables(spark, root))
