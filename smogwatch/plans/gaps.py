"""Jobs that close gaps in weather and index, so that more days get a verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.operators import gaps as G
from smogwatch.operators import readings as R
from smogwatch.plans import model as PM
from smogwatch.plans.index import scan_index
from smogwatch.plans.readings import SPAN_END, SPAN_START
from smogwatch.sources import tables


def fill_from_near_stations(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, km: float = 100) -> DataFrame:
    """Each site station's daily weather, completed by the nearest station within ``km`` that measured it.

    The daily means are stored first, as the fill reads them several times.
    """
    session.shared_dir(spark)
    sites = tables.sites(spark, root)
    readings = R.between_days(tables.readings(spark, root), start, end)
    known = readings.join(sites.select(F.col("insee").alias("numer_sta")), "numer_sta", "left_semi")
    daily = R.daily_means(known).select("insee", "date", *G.WEATHER).checkpoint()
    return G.fill_from_near(R.station_days(R.site_stations(sites), start, end), daily, sites, km)


def estimated_index(spark: SparkSession, root: str) -> DataFrame:
    session.shared_dir(spark)
    return G.estimate_index(G.index_hints(scan_index(spark, root)).checkpoint())


def estimate_missing_index(spark: SparkSession, root: str) -> DataFrame:
    """Estimated index values of the commune-days without one, and of held-out days to judge the estimates by."""
    return estimated_index(spark, root).where(F.col("actual").isNull() | F.col("held_out")).select(
        "commune", "date", "held_out", "actual", "estimate")


def alerts_despite_gaps(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """A verdict for every site station and requested day, with weather and index filled in where they are missing.

    Records are filed in folders by verdict. Those that still lack a feature, or
    have a negative one, have no verdict and lie apart.
    """
    filled = fill_from_near_stations(spark, root, start, end)
    records = G.records_despite_gaps(filled, R.site_stations(tables.sites(spark, root)), estimated_index(spark, root))
    model = PM.fitted(PM.split_examples(spark, root))
    usable = F.least(*(F.coalesce((F.col(f) >= 0) & ~F.isnan(f), F.lit(False)) for f in model.features))
    verdict = F.when(usable, F.when(model.prediction() == 1, "ok").otherwise("alert"))
    judged = records.select(
        "insee", "date", *G.WEATHER, "valeur", "weather_filled", "index_estimated", verdict.alias("verdict"))
    out = session.run_dir(spark, "verdicts-despite-gaps")
    judged.write.partitionBy("verdict").parquet(out)
    return spark.read.schema(judged.schema).parquet(out)
