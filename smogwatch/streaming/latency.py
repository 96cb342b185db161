"""How long the alert service takes: from a live record's broker time to the moment its verdict was filed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec
from smogwatch.operators import model as M
from smogwatch.schemas import FILING_SCHEMA, LIVE_TOPIC
from smogwatch.sources import tables
from smogwatch.sources.topics import stream_topics
from smogwatch.streaming.runner import start_changes

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def _seconds(interval: Column) -> Column:
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(p), interval).cast("double") * n for p, n in parts.items()), F.lit(0.0))


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITION).agg(F.min("msg_ts").alias("msg_ts"), F.min("filed_at").alias("filed_at"))


def start_latency(records: DataFrame, filings: DataFrame, out: str, checkpoint: str, drain: bool = True):
    """Merge both streams by message position and write every change of a position's times to ``out``.

    A filing may come any time after its record, or before it, so positions
    stay in the query's state on disk: one short row each.
    """
    none = F.lit(None).cast("timestamp_ntz")
    times = records.select(*POSITION, "msg_ts", none.alias("filed_at")).unionByName(
        filings.select(*POSITION, none.alias("msg_ts"), "filed_at"))

    return start_changes(_earliest(times), out, checkpoint, drain)


def read_latency(spark: SparkSession, out: str) -> DataFrame:
    """Latest known times of every live record; those not filed yet have a null delay."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, msg_ts timestamp_ntz, filed_at timestamp_ntz"
    times = _earliest(spark.read.schema(schema).parquet(out)).where(F.col("msg_ts").isNotNull())
    return times.withColumn("delay_s", _seconds(F.col("filed_at") - F.col("msg_ts")))


def stream_alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay between broker time and first filing of every live record that can be scored."""
    out = session.run_dir(spark, "alert-latency")
    live = stream_topics(spark, tables.table_source(root), LIVE_TOPIC)
    records = M.valid_rows(codec.decode_records(live, keep=[*POSITION, "msg_ts"]))
    filings = spark.readStream.schema(FILING_SCHEMA).parquet(tables.table_source(root, "verdict_filings").path)
    filings = filings.withColumn("kafka_partition", F.col("kafka_partition").cast("int"))
    start_latency(records, filings, out, f"{out}-checkpoint")
    return read_latency(spark, out)
