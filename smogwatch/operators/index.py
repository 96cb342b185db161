"""Operators over landed air-quality index answers.

Each request for a commune and day may have several landed answers: failed
attempts, retries and exact copies. The chosen answer of a commune-day is its
latest successful answer that carries an index.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions import parsing as P
from smogwatch.operators.readings import by_time

INDEX_FIELDS = ["date", "valeur", "couleur_html", "qualificatif", "type_valeur"]


def usable(col_prefix: str = "") -> F.Column:
    return (F.col(f"{col_prefix}status") == 200) & F.col(f"{col_prefix}indices").isNotNull()


def filter_responses(responses: DataFrame, require_index: bool = True) -> DataFrame:
    """Answers with status 200 and, when required, a non-null index."""
    cond = F.col("status") == 200
    if require_index:
        cond = cond & F.col("indices").isNotNull()
    return responses.where(cond)


def chosen_answers(responses: DataFrame) -> DataFrame:
    """The chosen usable answer per commune and requested day, its index fields still text.

    The latest ``fetched_at`` wins; exact copies collapse; among differing answers
    fetched at the same instant the greatest index, compared field by field as
    text with null lowest, wins. This is a plain max over a struct, so Spark
    combines it map-side before the shuffle.
    """
    best = F.max(
        F.struct(F.col("fetched_at"), *[F.col(f"indices.{f}").alias(f) for f in INDEX_FIELDS])
    ).alias("best")
    return (
        filter_responses(responses, True)
        .groupBy("commune", "date")
        .agg(best)
        .select("commune", "date", "best.fetched_at", *[F.col(f"best.{f}").alias(f"idx_{f}") for f in INDEX_FIELDS])
    )


def flatten_index(responses: DataFrame) -> DataFrame:
    """Typed index fields of each commune-day's chosen answer."""
    c = chosen_answers(responses)
    return c.select(
        "commune", "date",
        P.number("idx_valeur").alias("valeur"),
        F.col("idx_couleur_html").alias("couleur_html"),
        F.col("idx_qualificatif").alias("word"),
        F.col("idx_type_valeur").alias("type_valeur"),
        P.iso_date("idx_date").alias("date_indice"),
    )


def labelled_index(responses: DataFrame, prefix: str = "M") -> DataFrame:
    """Chosen index per commune-day with its 0/1 label."""
    return flatten_index(responses).withColumn("qualificatif", P.alert_label("word", prefix))


def derive_label(responses: DataFrame, prefix: str = "M") -> DataFrame:
    """Label of every answer carrying an index: 0 when its word starts with the prefix."""
    return responses.where(F.col("indices").isNotNull()).select(
        "commune", "date", "fetched_at",
        F.col("indices.qualificatif").alias("word"),
        P.alert_label(F.col("indices.qualificatif"), prefix).alias("qualificatif"),
    )


def no_index_days(responses: DataFrame) -> DataFrame:
    """Commune-days with a status-200 answer but none carrying an index."""
    return (
        responses.where(F.col("status") == 200)
        .groupBy("commune", "date")
        .agg(F.max(F.col("indices").isNotNull().cast("int")).alias("any_index"))
        .where(F.col("any_index") == 0)
        .select("commune", "date")
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Attempts, last status, fetch span, usability and lag of every commune-day."""
    ok = usable()
    return responses.groupBy("commune", "date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(F.col("fetched_at"), (-F.col("status")).alias("neg"))).alias("last"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max(ok.cast("int")).alias("any_ok"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok"),
    ).select(
        "commune", "date", "attempts",
        (-F.col("last.neg")).cast("int").alias("last_status"),
        "first_fetched", "last_fetched",
        (F.col("any_ok") == 1).alias("usable"),
        F.datediff(F.to_date("first_ok"), F.col("date")).cast("int").alias("lag_days"),
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Request outcomes per commune and month of the requested day."""
    per_day = responses.groupBy("commune", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(usable().cast("int")).alias("usable"),
        F.max((F.col("status") == 200).cast("int")).alias("any_200"),
        F.countDistinct("fetched_at").alias("fetches"),
    )
    return (
        per_day.groupBy("commune", P.month_start("date").alias("month"))
        .agg(
            F.sum("rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("usable").alias("usable_days"),
            F.sum(((F.col("any_200") == 1) & (F.col("usable") == 0)).cast("long")).alias("no_index_days"),
            F.sum((F.col("any_200") == 0).cast("long")).alias("failed_days"),
            F.sum((F.col("fetches") > 1).cast("long")).alias("retried_days"),
        )
        .select(
            "commune", "month", F.col("n_rows").cast("long"), "n_days",
            F.col("usable_days").cast("long"), "no_index_days", "failed_days", "retried_days",
        )
    )


def alert_days_by_commune(responses: DataFrame, prefix: str = "M") -> DataFrame:
    """Index days, alert days, measured days, peak value and first alert per commune-month."""
    idx = labelled_index(responses, prefix)
    return idx.groupBy("commune", P.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("index_days"),
        F.sum((F.col("qualificatif") == 0).cast("long")).alias("alert_days"),
        F.sum((F.col("type_valeur") == F.lit("réelle")).cast("long")).alias("measured_days"),
        F.max("valeur").alias("max_valeur"),
        F.min(F.when(F.col("qualificatif") == 0, F.col("date"))).alias("first_alert"),
    ).select(
        "commune", "month", "index_days",
        F.coalesce("alert_days", F.lit(0)).cast("long").alias("alert_days"),
        F.coalesce("measured_days", F.lit(0)).cast("long").alias("measured_days"),
        "max_valeur", "first_alert",
    )


def approx_index_percentiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the chosen index value per commune."""
    idx = flatten_index(responses).where(F.col("valeur").isNotNull())
    return idx.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valeur", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("commune", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def land_responses_frame(responses: DataFrame) -> DataFrame:
    """Every answer as a flat typed row with its requested month."""
    return responses.select(
        "commune", "date", "status", "fetched_at",
        F.col("indices").isNotNull().alias("has_index"),
        P.number(F.col("indices.valeur")).alias("valeur"),
        F.col("indices.couleur_html").alias("couleur_html"),
        F.col("indices.qualificatif").alias("word"),
        F.col("indices.type_valeur").alias("type_valeur"),
        P.iso_date(F.col("indices.date")).alias("date_indice"),
        P.month_start("date").alias("month"),
    )


def pollution_episodes(responses: DataFrame, prefix: str = "M") -> DataFrame:
    """Runs of consecutive alert days per commune: first and last day, length and peak index value.

    Gaps and islands: among a commune's alert days in date order, the day
    minus its rank is the same for every day of one run. The window holds
    one chosen answer per alert day of a single commune, so its size is
    bounded by the span of days, whatever the number of answers landed.
    """
    alerts = labelled_index(responses, prefix).where(F.col("qualificatif") == 0)
    rank = F.row_number().over(Window.partitionBy("commune").orderBy("date"))
    keyed = alerts.select("commune", "date", "valeur", F.date_sub("date", rank).alias("run"))
    return keyed.groupBy("commune", "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("valeur").alias("max_valeur"),
    ).select("commune", "start_date", "end_date", "n_days", "max_valeur")


def newest_known(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """``messages`` with ``known``, the newest usable answer of their ``commune`` that had landed by ``msg_ts``.

    That is the answer for the latest day up to the message's ``date``, and of
    those the last one fetched. ``known`` is null where there is none.

    Answers are gathered per commune and month, a list as long as a month has
    attempts. A message looks into its own month and, if nothing there was known
    yet, into the latest earlier month that had an answer. So every join is on
    equal keys, and no message meets all answers of its commune.
    """
    month = P.month_start("date")
    answer = F.struct(F.col("date").alias("day"), "fetched_at", *[F.col(f"indices.{f}").alias(f"idx_{f}") for f in INDEX_FIELDS])
    by_month = filter_responses(responses, True).groupBy("commune", month.alias("month")).agg(
        F.collect_set(answer).alias("answers"), F.min("fetched_at").alias("first_fetched"))
    months = by_month.groupBy("commune").agg(F.collect_list(F.struct("month", "first_fetched")).alias("months"))

    def best() -> Column:
        return F.array_max(F.filter("answers", lambda a: (a["day"] <= F.col("date")) & (a["fetched_at"] <= F.col("msg_ts"))))

    answers, columns = by_month.drop("first_fetched"), messages.columns
    own = messages.withColumn("month", month).join(answers, ["commune", "month"], "left").select(*columns, best().alias("in_month"))
    earlier = F.array_max(F.transform(
        F.filter("months", lambda m: (m["month"] < month) & (m["first_fetched"] <= F.col("msg_ts"))), lambda m: m["month"]))
    rest = own.join(months, "commune", "left").select(
        *columns, "in_month", F.when(F.col("in_month").isNull(), earlier).alias("month"))
    return rest.join(answers, ["commune", "month"], "left").select(*columns, F.coalesce("in_month", best()).alias("known"))


def wind_sector(direction: Column, speed: Column) -> Column:
    """The 45-degree sector around N, NE, ... that a wind comes from, ``calm`` without wind, null if unknown."""
    names = F.array(*map(F.lit, ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]))
    sector = F.get(names, (F.floor((direction + 22.5) / 45) % 8).cast("int"))
    return F.when(speed == 0, "calm").when((speed > 0) & direction.between(0, 360), sector)


def pollution_rose(readings: DataFrame, stations: DataFrame, responses: DataFrame, prefix: str = "M") -> DataFrame:
    """Per commune and wind sector: readings, mean index value and share of alert days among them.

    Readings that are repeated exactly count once. They are counted per station,
    day and sector before they meet the index, so a station with very many
    readings brings at most nine rows a day to the joins.
    """
    wind = by_time(readings).distinct().select(
        F.col("numer_sta").alias("insee"), P.obs_day("date").alias("date"),
        wind_sector(P.measure_double("dd"), P.measure_double("ff")).alias("sector"),
    ).where(F.col("date").isNotNull() & F.col("sector").isNotNull())
    counted = wind.groupBy("insee", "date", "sector").agg(F.count(F.lit(1)).alias("n"))
    met = counted.join(stations.select("insee", "commune"), "insee").join(labelled_index(responses, prefix), ["commune", "date"])

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("n")) / F.sum(F.when(value.isNotNull(), F.col("n")))

    return met.groupBy("commune", "sector").agg(
        F.sum("n").alias("n_readings"), mean(F.col("valeur")).alias("mean_valeur"),
        mean(1.0 - F.col("qualificatif")).alias("alert_share"))
