"""Where jobs keep the files they write: a shared folder named by the session."""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise a local
    session gets a folder under its SQL warehouse, which is registered as the
    checkpoint folder; a cluster session must name one that all its machines share.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_smogwatch"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_name(name: str) -> str:
    """A catalog table name unique to this run."""
    return f"{name}_{uuid.uuid4().hex[:10]}"
