"""Operators that build, route, encode and decode enriched daily records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions import codec
from smogwatch.operators import index as I
from smogwatch.schemas import (
    ARCHIVE_COLUMNS,
    ARCHIVE_STRINGS,
    FORECAST_TYPE,
    HISTORY_TOPIC,
    LIVE_TOPIC,
    MEASURED_TYPE,
    MEASURES,
    RECORD_FIELDS,
)

INDEX_COLUMNS = ["valeur", "couleur_html", "qualificatif", "type_valeur", "date_indice"]


def enrich(daily: DataFrame, stations: DataFrame, responses: DataFrame, keep_no_index: bool = False,
           prefix: str = "M") -> DataFrame:
    """Attach each station-day's chosen index and label to its daily weather.

    ``stations`` lists stations and their communes, ``responses`` the index
    answers of the wanted days. A station-day is kept if its commune has a
    chosen answer that day; with
    ``keep_no_index`` also those whose successful answers all lacked an index,
    with null index columns. Days with no readings keep null weather.
    """
    idx = I.labelled_index(responses, prefix).select("commune", "date", *INDEX_COLUMNS)
    if keep_no_index:
        empty = I.no_index_days(responses).select(
            "commune", "date", *[F.lit(None).cast(idx.schema[c].dataType).alias(c) for c in INDEX_COLUMNS]
        )
        idx = idx.unionByName(empty)
    indexed = stations.join(idx, "commune")
    return indexed.join(daily, ["insee", "date"], "left").select(*RECORD_FIELDS)


def route_records(records: DataFrame, history: str = HISTORY_TOPIC, live: str = LIVE_TOPIC) -> DataFrame:
    """Add the topic: history for a measured index (exactly ``réelle``), live otherwise."""
    return records.withColumn(
        "topic",
        F.when(F.col("type_valeur") == F.lit(MEASURED_TYPE), F.lit(history)).otherwise(F.lit(live)),
    )


def encode_json(records: DataFrame) -> DataFrame:
    """The record as a JSON message value, keyed by station and day."""
    return records.select("insee", "date", codec.encode_record().alias("value"))


def messages_of(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records with their topic and JSON value, ready to publish."""
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return records.select(topic_col.alias("topic"), *RECORD_FIELDS, codec.encode_record().alias("value"))


def decode_json(messages: DataFrame) -> DataFrame:
    """Typed records of every payload that is a JSON object, with its broker position."""
    return codec.decode_records(messages)


def project_archive(records: DataFrame) -> DataFrame:
    """The archive's 18 columns; a missing index day falls back to the record day."""
    cols = []
    for c in ARCHIVE_COLUMNS:
        if c == "date_indice":
            cols.append(F.coalesce("date_indice", "date").alias("date_indice"))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


def conform_archive(rows: DataFrame, scale: int = 0) -> DataFrame:
    """Cast projected rows to the archive types: decimals rounded half away from zero, text label."""
    dec = f"decimal({10 + scale},{scale})"
    cols = []
    for c in ARCHIVE_COLUMNS:
        if c == "date_indice":
            cols.append(F.col(c).cast("date").alias(c))
        elif c in ARCHIVE_STRINGS:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.round(F.col(c).cast("double"), scale).try_cast(dec).alias(c))
    return rows.select(*cols)


def history_rows(messages: DataFrame, scale: int = 0, topic: str = HISTORY_TOPIC) -> DataFrame:
    """Archive rows of every decodable message of the history topic."""
    hist = messages.where(F.col("topic") == topic)
    return conform_archive(project_archive(decode_json(hist)), scale)


def message_dedupe(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each payload per topic, with its number of copies."""
    first = F.min(F.struct("msg_ts", "kafka_partition", "kafka_offset")).alias("first")
    return (
        messages.groupBy("topic", "value")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("topic", "first.kafka_partition", "first.kafka_offset", "first.msg_ts", "value", "copies")
    )


def late_messages(messages: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Messages that reached the broker more than ``min_lag_days`` after their record day."""
    dec = codec.decode_records(messages, keep=["topic", "kafka_partition", "kafka_offset", "msg_ts"])
    lag = F.datediff(F.to_date("msg_ts"), F.col("date")).cast("int")
    return (
        dec.where(F.col("date").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "insee", "date", "msg_ts", lag.alias("lag_days"))
        .where(F.col("lag_days") > min_lag_days)
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decode status: the first failing check, else ok."""
    parsed = codec.parsed_messages(messages, "topic", "kafka_partition", "kafka_offset", "msg_ts", "value")
    insee_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), "$.insee", "variant"))
    valeur = codec.P.number(F.col("j.valeur"))
    label = codec.whole_number(F.col("j.qualificatif"))
    status = (
        F.when(~codec.is_object("j"), "bad_json")
        .when(F.col("j.insee").isNull() | (F.coalesce(insee_type, F.lit("")) != "STRING"), "no_station")
        .when(codec.P.iso_date(F.col("j.date")).isNull(), "no_date")
        .when(valeur.isNull(), "no_index")
        .when(~F.coalesce(label.isin(0, 1), F.lit(False)), "no_label")
        .otherwise("ok")
    )
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset", "msg_ts", "value", status.alias("status"),
        F.coalesce(F.char_length("value"), F.lit(0)).cast("int").alias("payload_chars"),
    )


def hourly_topic_counts(messages: DataFrame) -> DataFrame:
    """Messages, decodable messages and payload bytes per topic and broker hour."""
    parts = [part("msg_ts") for part in (F.year, F.month, F.day, F.hour)]
    hour = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0).cast("decimal(8,6)"))
    parsed = codec.parsed_messages(messages.select("topic", hour.alias("hour_start"), "value"), "topic", "hour_start", "value")
    return parsed.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(codec.is_object("j").cast("long")).alias("n_valid"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")).alias("n_bytes"),
    )


def live_records(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Decodable messages of the live topic, with their payload kept for filing."""
    live = messages.where(F.col("topic") == topic)
    return codec.decode_records(live, keep=["topic", "kafka_partition", "kafka_offset", "value"])


EVE_MEASURES = ["t", "td", "u", "ff", "pmer", "rr6"]


def episode_eve_weather(daily: DataFrame, stations: DataFrame, episodes: DataFrame,
                        measures=EVE_MEASURES) -> DataFrame:
    """Per commune: its stations' mean weather on the eve of pollution episodes against all other days.

    The eve of an episode is the day before its first alert day. Station-day
    weather takes its commune from the site list and is marked when it falls
    on an eve; one aggregation per commune then averages both groups side by
    side, combined map-side, so a commune with many stations never gathers
    its days in one task.
    """
    eves = episodes.select("commune", F.date_sub("start_date", 1).alias("date"), F.lit(True).alias("is_eve"))
    weather = daily.join(stations.select("insee", "commune"), "insee").join(eves, ["commune", "date"], "left")
    eve = F.coalesce(F.col("is_eve"), F.lit(False))
    aggs = [F.sum(eve.cast("long")).alias("n_eve_days"), F.sum((~eve).cast("long")).alias("n_other_days")]
    for m in measures:
        aggs += [F.avg(F.when(eve, F.col(m))).alias(f"eve_{m}"), F.avg(F.when(~eve, F.col(m))).alias(f"other_{m}")]
    return weather.groupBy("commune").agg(*aggs)


def station_commune_coverage(reading_days: DataFrame, stations: DataFrame, idx: DataFrame) -> DataFrame:
    """Per commune and month: how many of its site stations had weather on each index day.

    ``reading_days`` holds the distinct (insee, date) pairs that have at least
    one valid reading. Every site station is placed on every index day of its
    commune; counting per commune-day first (combined
    map-side) and then per month tells which communes' alerts rest on a
    single station.
    """
    index_days = idx.where(F.col("date").isNotNull()).select("commune", "date").distinct()
    n_stations = stations.groupBy("commune").agg(F.count(F.lit(1)).alias("n_stations"))
    placed = (
        stations.select("insee", "commune").join(index_days, "commune")
        .join(reading_days.select("insee", "date", F.lit(1).alias("seen")), ["insee", "date"], "left")
    )
    per_day = placed.groupBy("commune", "date").agg(F.count("seen").alias("with_weather"))
    per_month = per_day.join(n_stations, "commune").groupBy(
        "commune", F.trunc("date", "month").alias("month"), "n_stations"
    ).agg(
        F.count(F.lit(1)).alias("index_days"),
        F.sum("with_weather").alias("station_days_with_weather"),
        F.sum((F.col("with_weather") == 0).cast("long")).alias("days_no_weather"),
        F.sum((F.col("with_weather") == 1).cast("long")).alias("days_one_station"),
        F.sum((F.col("with_weather") == F.col("n_stations")).cast("long")).alias("days_all_stations"),
    )
    return per_month.select(
        "commune", "month", "n_stations", "index_days", "station_days_with_weather",
        "days_no_weather", "days_one_station", "days_all_stations",
    )


def missing_from(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Archive-shaped rows whose station and index day no row of ``archive`` has."""
    return rows.join(archive.select("insee", "date_indice"), ["insee", "date_indice"], "left_anti").select(*rows.columns)


def measured_only(index: DataFrame) -> DataFrame:
    return index.where(F.col("type_valeur") == MEASURED_TYPE)


def settle_forecasts(archive: DataFrame, measured: DataFrame) -> DataFrame:
    """``archive`` with the index of forecast rows replaced by the measured one, where there is one.

    ``measured`` has one row per station (``insee``) and ``date``. Weather and
    all other rows stay as they are, so settling twice changes nothing more.
    """
    replaced = ["valeur", "couleur_html", "qualificatif", "type_valeur"]
    new = measured.select(
        F.col("insee").alias("station"), F.col("date").alias("day"), F.struct(
            F.round("valeur").try_cast(archive.schema["valeur"].dataType).alias("valeur"), "couleur_html",
            F.col("qualificatif").cast("string").alias("qualificatif"), "type_valeur").alias("new"))
    forecast = F.col("type_valeur") == FORECAST_TYPE
    joined = archive.join(new, forecast & (F.col("insee") == F.col("station")) & (F.col("date_indice") == F.col("day")), "left")
    return joined.select(*(
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in archive.columns))


def verdict_quality(scored: DataFrame, measured: DataFrame) -> DataFrame:
    """Live verdicts against the measured index of the same station and day, per month of the record's day.

    A record is verified if ``measured`` has a quality word for it. Records
    without a day share a row with null ``month``.
    """
    truth = measured.where(F.col("word").isNotNull()).select("insee", "date", F.col("qualificatif").alias("truth"))
    alert, poor, fine = F.col("verdict") == "alert", F.col("truth") == 0, F.col("truth") == 1

    def share(of: str) -> F.Column:
        return F.when(F.col("hits") + F.col(of) > 0, F.col("hits") / (F.col("hits") + F.col(of)))

    counts = scored.join(truth, ["insee", "date"], "left").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count("truth").alias("n_verified"), F.count_if(alert & poor).alias("hits"),
        F.count_if(~alert & poor).alias("misses"), F.count_if(alert & fine).alias("false_alarms"),
        F.count_if(~alert & fine).alias("quiet"))
    return counts.withColumns({"precision": share("false_alarms"), "recall": share("misses")})
