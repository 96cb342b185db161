"""Archive the history topic continuously into the archive table.

Each micro-batch is decoded with the declared record schema (malformed
payloads are skipped), projected to the archive's 18 columns and cast to its
types. The rows go to the archive's streamed part, a Parquet catalog table
whose location is written by Spark's file sink: a batch's files become visible
only when the batch commits in the sink's log, so a query stopped mid-batch and
restarted from its checkpoint appends every message exactly once. Scans of the
archive return this part together with what batch jobs appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.operators import records as REC
from smogwatch.schemas import ARCHIVE_COLUMNS, HISTORY_TOPIC, MESSAGE_SCHEMA
from smogwatch.sources import archive as A
from smogwatch.sources import tables
from smogwatch.sources.topics import TopicSource, stream_topics
from smogwatch.streaming.runner import finish, with_trigger


OFFSETS_PER_FILE = 1_000_000


def archive_stream(messages: DataFrame, scale: int = 0) -> DataFrame:
    """Archive rows of a message stream's history records."""
    return REC.history_rows(messages, scale).select(*ARCHIVE_COLUMNS)


def start_archive(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                  drain: bool = True, max_batches: int | None = None):
    """Create the archive if absent and run the archive stream into it."""
    for part in (table, A.streamed_part(table)):
        A.create_archive(spark, part, session.run_dir(spark, part))
    rows = archive_stream(stream_topics(spark, source, HISTORY_TOPIC))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    query = with_trigger(writer, drain).toTable(A.streamed_part(table))
    return finish(query, drain, max_batches)


def land_topic_log(messages: DataFrame, out: str) -> str:
    """Land a broker log as monthly segment files per topic, each ordered by partition and offset.

    A segment is split by broker partition and runs of offsets, so that no task
    sorts and writes a whole month of a busy topic.
    """
    seg = F.date_format("msg_ts", "yyyy-MM").alias("segment")
    run = F.floor(F.col("kafka_offset") / OFFSETS_PER_FILE)
    (messages.select(*MESSAGE_SCHEMA.fieldNames(), seg)
     .repartition("topic", "segment", "kafka_partition", run)
     .sortWithinPartitions("kafka_partition", "kafka_offset")
     .write.mode("append").partitionBy("topic", "segment").parquet(out))
    return out


def segment_source(path: str, files_per_batch: int = 1) -> TopicSource:
    return TopicSource("log", path, max_files_per_trigger=files_per_batch)


def stream_archive(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Drain the history topic of a data folder into a new archive table and read the table back."""
    table = table or session.table_name("archive")
    source = tables.table_source(root)
    start_archive(spark, source, table, session.run_dir(spark, f"{table}-checkpoint"))
    return A.scan_archive(spark, table)


def stream_resume(spark: SparkSession, root: str, first_batches: int = 2,
                  files_per_batch: int = 8) -> DataFrame:
    """Run the archive stream for a few micro-batches, stop it, restart it from its checkpoint, drain.

    The log is landed as monthly segments, read a few segment files per
    micro-batch, so the stream has several batches to stop between; the
    restart reuses the same checkpoint and table.
    """
    log = land_topic_log(tables.messages(spark, root), session.run_dir(spark, "topic-log"))
    source = segment_source(log, files_per_batch)
    table = session.table_name("archive")
    checkpoint = session.run_dir(spark, f"{table}-checkpoint")
    start_archive(spark, source, table, checkpoint, drain=True, max_batches=first_batches)
    start_archive(spark, source, table, checkpoint, drain=True)
    return A.scan_archive(spark, table)
