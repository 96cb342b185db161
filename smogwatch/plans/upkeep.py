"""Jobs that keep the archive and the alert service honest: fill gaps, settle forecasts, check verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.operators import index as I
from smogwatch.operators import readings as R
from smogwatch.operators import records as REC
from smogwatch.plans import model as PM
from smogwatch.plans import publish as PUB
from smogwatch.plans.index import scan_index
from smogwatch.plans.messages import new_archive
from smogwatch.plans.scoring import score_live_batch
from smogwatch.schemas import HISTORY_TOPIC
from smogwatch.sources import archive as A
from smogwatch.sources import tables


def repair_archive_gaps(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the measured station-days that an archive table lacks, and return the appended rows.

    Without ``table``, a new one is made from the landed archive. The missing
    rows are checkpointed before they are appended, so the result doesn't
    change with the table that it was derived from.
    """
    session.shared_dir(spark)
    if table is None:
        table = new_archive(spark)
        A.append_archive(PM.archive_rows(spark, root), table)
    measured = PUB.route_records(spark, root).where(F.col("topic") == HISTORY_TOPIC)
    missing = REC.missing_from(
        REC.conform_archive(REC.project_archive(measured)), A.scan_archive(spark, table)).checkpoint()
    A.append_archive(missing, table)
    return missing


def _measured_index(spark: SparkSession, root: str) -> DataFrame:
    """The measured index of every station's commune and day."""
    stations = R.site_stations(tables.sites(spark, root)).distinct()
    return stations.join(REC.measured_only(I.labelled_index(scan_index(spark, root))), "commune").drop("commune")


def settle_forecasts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace forecast index values in an archive table by the measured ones, and return the whole archive.

    Without ``table``, a new one is made from the landed archive.
    """
    if table is None:
        table = new_archive(spark)
        A.append_archive(PM.archive_rows(spark, root), table)
    A.replace_archive(REC.settle_forecasts(A.scan_archive(spark, table), _measured_index(spark, root)), table)
    return A.scan_archive(spark, table)


def verify_live_alerts(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Hits, misses and false alarms of the live verdicts per month, judged by the measured index."""
    return REC.verdict_quality(score_live_batch(spark, root, model_dir), _measured_index(spark, root))
