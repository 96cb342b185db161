"""Continuous topic monitor: messages, decodable messages and bytes per topic and broker hour.

The hourly counts are a streaming aggregation whose state lives in the
query's checkpoint. No watermark is set, because no message may be dropped
as late even when partitions are read unevenly; the state holds one small
row per topic and hour, so it grows with the time span, not the volume. Each
micro-batch rewrites the complete, current table of counts, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch import session
from smogwatch.operators import records as REC
from smogwatch.schemas import HISTORY_TOPIC, LIVE_TOPIC
from smogwatch.sources import tables
from smogwatch.sources.topics import TopicSource, stream_topics
from smogwatch.streaming.runner import finish, with_trigger


def start_hourly_counts(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                        topics: str = f"{HISTORY_TOPIC},{LIVE_TOPIC}", drain: bool = True):
    counts = REC.hourly_topic_counts(stream_topics(spark, source, topics))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    query = with_trigger(writer.foreachBatch(publish), drain).start()
    return finish(query, drain)


def stream_topic_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    out = session.run_dir(spark, "hourly-counts")
    source = tables.table_source(root)
    start_hourly_counts(spark, source, out, f"{out}-checkpoint")
    return spark.read.parquet(out).select("topic", "hour_start", "n_messages", "n_valid", "n_bytes")
