"""Close gaps in the records: weather from the nearest station that measured it, index values by estimate."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.index import flatten_index
from smogwatch.schemas import FEATURES

EARTH_RADIUS_KM = 6371.0
WEATHER = ["rr6", "td", "dd", "ff", "vv"]  # the weather among the model's features
FIRST_ASKED = 8  # neighbours that a station-day with gaps asks before it asks all others
HELD_OUT_FROM = 85  # commune-days whose percentage bucket is at least this are kept from the fit


def neighbours(sites: DataFrame, km: float) -> DataFrame:
    """Pairs of stations (``insee``, ``giver``) at most ``km`` apart, with the giver's ``place`` by distance.

    Equal distances take the smaller station id first. Stations without a real
    position have no neighbours. Positions are cut into cubes a little wider than
    ``km``, so two near stations lie in the same cube or in adjacent ones, and the
    join is on equal cubes, at the poles and the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = sites.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "insee", lat.alias("lat"), lon.alias("lon"),
        *(F.floor(v * (EARTH_RADIUS_KM / km / 1.01)).alias(axis) for axis, v in point.items()))
    givers = placed.select(F.col("insee").alias("giver"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *point)
    for axis in point:
        givers = givers.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = (F.pow(F.sin((F.col("lat") - F.col("lat2")) / 2), 2)
            + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon") - F.col("lon2")) / 2), 2))
    apart = placed.join(givers, list(point)).where("insee <> giver").select(
        "insee", "giver", (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half))).alias("km")).where(F.col("km") <= km)
    place = F.row_number().over(Window.partitionBy("insee").orderBy("km", "giver"))
    return apart.select("insee", "giver", place.alias("place"))


def fill_from_near(days: DataFrame, daily: DataFrame, sites: DataFrame, km: float = 100, measures=WEATHER) -> DataFrame:
    """``days`` (``insee``, ``date``) with each measure and ``<measure>_from``, the station that it comes from.

    A station's own value stays. Otherwise the nearest station that measured
    something on that day gives it, each measure for itself. ``daily`` has one row
    per station and day.

    Only days with gaps ask their neighbours, and the few nearest ones come first.
    What these can't fill goes on to all others, so the cost follows the gaps and
    not the number of stations within reach.
    """
    def value(giver: str, place: Column, measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.struct(
            place.alias("place"), F.col(giver).alias("giver"), F.col(measure).alias("value")))

    own = daily.select("insee", "date", *(value("insee", F.lit(0), m).alias(m) for m in measures))
    filled = days.select("insee", "date").join(own, ["insee", "date"], "left")
    offers = daily.select(F.col("insee").alias("giver"), "date", *(F.col(m).alias(f"{m}_near") for m in measures))
    pairs = neighbours(sites, km).withColumnRenamed("insee", "taker")
    open_day = F.greatest(*(F.col(m).isNull() for m in measures))
    for asked in (F.col("place") <= FIRST_ASKED, F.col("place") > FIRST_ASKED):
        met = filled.join(pairs.where(asked), (F.col("insee") == F.col("taker")) & open_day, "left").join(
            offers, ["giver", "date"], "left")
        filled = met.groupBy("insee", "date").agg(*(
            F.coalesce(F.first(m), F.min(value("giver", F.col("place"), f"{m}_near"))).alias(m) for m in measures))
    return filled.select(
        "insee", "date", *(F.col(f"{m}.value").alias(m) for m in measures),
        *(F.col(f"{m}.giver").alias(f"{m}_from") for m in measures))


INDEX_HINTS = ["commune_mean", "day_before", "day_after", "summer", "spring"]


def index_hints(responses: DataFrame, seed: int = 13) -> DataFrame:
    """Every requested commune-day with its ``actual`` index value and what is known about it from other days.

    Hints are the mean of the commune's other days, the nearest known values
    before and after the day, and the season. They come from ``known`` values
    only: held-out days, chosen by a hash of commune and day, tell nothing.
    Daily weather is left out, as it adds nothing to the season. A commune's
    window holds one row per day, however many answers landed.
    """
    key = F.concat(F.lit(f"{seed}|"), "commune", F.lit("|"), F.date_format("date", "yyyy-MM-dd"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100
    days = responses.select("commune", "date").distinct().join(
        flatten_index(responses).select("commune", "date", F.col("valeur").alias("actual")), ["commune", "date"], "left"
    ).withColumn("held_out", F.col("actual").isNotNull() & (bucket >= HELD_OUT_FROM))
    known = days.withColumn("known", F.when(~F.col("held_out") & (F.abs("actual") < math.inf), F.col("actual")))
    commune = Window.partitionBy("commune")
    earlier = commune.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    later = commune.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    others = F.count("known").over(commune) - F.col("known").isNotNull().cast("int")
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    return known.select(
        "commune", "date", "held_out", "actual", "known",
        F.when(others > 0, (F.sum("known").over(commune) - F.coalesce("known", F.lit(0.0))) / others).alias("commune_mean"),
        F.last("known", ignorenulls=True).over(earlier).alias("day_before"),
        F.first("known", ignorenulls=True).over(later).alias("day_after"),
        (-F.cos(angle)).alias("summer"), F.sin(angle).alias("spring"))


def estimate_index(hints: DataFrame) -> DataFrame:
    """``hints`` with an ``estimate`` of at least 0 for every row, by linear regression on the known values.

    A missing hint counts as the mean known value. Without any known value every
    estimate is 0.
    """
    mean = hints.agg(F.avg("known")).first()[0]
    if mean is None:
        return hints.withColumn("estimate", F.lit(0.0))
    vectors = VectorAssembler(inputCols=INDEX_HINTS, outputCol="hints").transform(hints.fillna(mean, INDEX_HINTS))
    regression = LinearRegression(featuresCol="hints", labelCol="known", predictionCol="estimate", regParam=0.01)
    fitted = regression.fit(vectors.where("known is not null"))
    return fitted.transform(vectors).drop("hints").withColumn("estimate", F.greatest("estimate", F.lit(0.0)))


def records_despite_gaps(filled: DataFrame, stations: DataFrame, estimated: DataFrame) -> DataFrame:
    """The model's features for every station and requested day, and whether weather or index were filled in."""
    days = estimated.select(
        "commune", "date", F.coalesce("actual", "estimate").alias("valeur"), F.col("actual").isNull().alias("index_estimated"))
    elsewhere = F.greatest(*(F.coalesce(F.col(f"{m}_from") != F.col("insee"), F.lit(False)) for m in WEATHER))
    return filled.join(stations.select("insee", "commune"), "insee").join(days, ["commune", "date"]).select(
        "insee", "date", *FEATURES, elsewhere.alias("weather_filled"), "index_estimated")
