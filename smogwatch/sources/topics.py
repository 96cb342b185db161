"""Record topics: a broker (Kafka) or a landed broker log, and their sinks.

A topic source yields the broker log columns topic, kafka_partition,
kafka_offset, msg_ts and value. Offline, the same columns are read from a
folder of landed log files, so batch and streaming jobs see one shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.schemas import MESSAGE_SCHEMA


def topic_list(topics: str | list[str]) -> list[str]:
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


@dataclass
class TopicSource:
    """Where messages come from: ``kafka`` (options passed through) or a landed ``log`` (a folder or a path pattern)."""

    kind: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        utc_wall_time(F.col("timestamp")).alias("msg_ts"), F.col("value").cast("string").alias("value"),
    )


def stream_topics(spark: SparkSession, source: TopicSource, topics) -> DataFrame:
    """A stream of the listed topics' messages from the earliest offset."""
    names = topic_list(topics)
    if source.kind == "kafka":
        raw = (spark.readStream.format("kafka").options(**source.options).option("subscribe", ",".join(names))
               .option("startingOffsets", "earliest").load())
        return _from_kafka(raw)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    log = reader.parquet(source.path)
    return log.where(F.col("topic").isin(names)).select(*MESSAGE_SCHEMA.fieldNames())


@dataclass
class TopicSink:
    """Where messages go: ``kafka`` (options passed through) or a ``files`` folder, one subfolder per topic."""

    kind: str
    path: str | None = None
    options: dict = field(default_factory=dict)


def publish(messages: DataFrame, sink: TopicSink) -> None:
    """Write each row's value once, as a keyless message, to the topic its ``topic`` column names."""
    out = messages.select("topic", "value")
    if sink.kind == "kafka":
        out.write.format("kafka").options(**sink.options).save()
    else:
        out.write.mode("append").partitionBy("topic").text(sink.path)


def read_partitioned_text(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Text lines with the value of the ``column=...`` folder each lies in; no rows if no line was written."""
    lines = spark.read.text(path)
    if column not in lines.columns:
        lines = lines.where(F.lit(False)).withColumn(column, F.lit(""))
    return lines.select(column, "value")


def read_published(spark: SparkSession, sink: TopicSink, topics=None) -> DataFrame:
    """Messages written by :func:`publish` to a files sink: topic and value."""
    df = read_partitioned_text(spark, sink.path, "topic")
    if topics is not None:
        df = df.where(F.col("topic").isin(topic_list(topics)))
    return df


def write_text(lines: DataFrame, path: str) -> None:
    """Write one UTF-8 text line per row of the single ``value`` column, unchanged."""
    lines.select("value").write.mode("append").text(path)
