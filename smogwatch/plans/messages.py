"""Jobs over the record topics: decoding, the archive built from history, dedupe and quarantine.

Topic jobs read the landed broker log (topic, partition, offset, broker time,
payload). Each payload is parsed once with a declared schema; a payload
that is not a JSON object is skipped or classified, never an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec
from smogwatch.functions import parsing as P
from smogwatch.operators import index as I
from smogwatch.operators import records as REC
from smogwatch.plans import model as PM
from smogwatch.plans import publish as PUB
from smogwatch.schemas import ARCHIVE_COLUMNS, HISTORY_TOPIC, LIVE_TOPIC, MESSAGE_SCHEMA
from smogwatch.sources import archive as A
from smogwatch.sources import tables
from smogwatch.sources.topics import TopicSink, TopicSource, read_published, stream_topics, write_text


def log_source(root: str) -> TopicSource:
    """The landed broker log of a data folder, as a topic source."""
    return tables.table_source(root)


def topic_source(spark: SparkSession, root: str, topics: str = f"{HISTORY_TOPIC},{LIVE_TOPIC}",
                 out: str | None = None) -> DataFrame:
    """Subscribe to the listed topics from the earliest offset and land every message once.

    The stream drains what is available, writes through the exactly-once file
    sink, and the landed messages are read back.
    """
    out = out or session.run_dir(spark, "topic-source")
    stream = stream_topics(spark, log_source(root), topics)
    q = (stream.writeStream.format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/data")


def decode_json(spark: SparkSession, root: str) -> DataFrame:
    return REC.decode_json(tables.messages(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    msgs = tables.messages(spark, root)
    return msgs.where(F.col("topic") == HISTORY_TOPIC)


def project_archive(spark: SparkSession, root: str) -> DataFrame:
    return REC.project_archive(REC.decode_json(_history(spark, root)))


def conform_archive(spark: SparkSession, root: str) -> DataFrame:
    return REC.history_rows(tables.messages(spark, root))


def new_archive(spark: SparkSession, name: str | None = None) -> str:
    """Create a fresh, empty archive table under the shared folder and return its name."""
    name = name or session.table_name("archive")
    A.create_archive(spark, name, session.run_dir(spark, name))
    return name


def append_archive(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed archive into a table, append the history topic's rows by name, read it back."""
    table = new_archive(spark)
    A.append_archive(PM.archive_rows(spark, root), table)
    A.append_archive(REC.history_rows(tables.messages(spark, root)), table)
    return A.scan_archive(spark, table)


def batch_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the archive from the whole history topic in one batch, overwriting the table."""
    table = new_archive(spark)
    A.overwrite_archive(REC.history_rows(tables.messages(spark, root)), table)
    return A.scan_archive(spark, table)


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    return REC.late_messages(tables.messages(spark, root))


def message_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return REC.message_dedupe(tables.messages(spark, root))


def decode_messages_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every message; whole messages are written partitioned by status, and their status is read back.

    The partitions other than ``status=ok`` form the quarantine, from which
    messages can be repaired and replayed.
    """
    out = out or session.run_dir(spark, "message-status")
    REC.classify_messages(tables.messages(spark, root)).write.mode("append").partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("topic", "kafka_partition", "kafka_offset", "status", "payload_chars")


def text_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every non-empty live payload as one text line, and read the lines back."""
    out = out or session.run_dir(spark, "live-text")
    live = tables.messages(spark, root).where(
        (F.col("topic") == LIVE_TOPIC) & (F.coalesce(F.length("value"), F.lit(0)) > 0)
    )
    write_text(live, out)
    return spark.read.text(out).select("value")


def history_to_archive(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Backfill records to the history topic, then archive that topic into a new table."""
    sink = TopicSink("files", session.run_dir(spark, "history-topic"))
    PUB.backfill_to_date(spark, root, sink=sink)
    published = read_published(spark, sink, HISTORY_TOPIC)
    rows = REC.conform_archive(REC.project_archive(codec.decode_records(published, keep=["topic"])))
    name = table or session.table_name("archive")
    A.create_archive(spark, name, session.run_dir(spark, name))
    A.append_archive(rows, name)
    return A.scan_archive(spark, name).select(*ARCHIVE_COLUMNS)


def retrain_from_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Train and evaluate on the archive that the history chain builds."""
    name = session.table_name("archive")
    history_to_archive(spark, root, name)
    return PM.train_evaluate(spark, root, table=name)


def index_known_at_message(spark: SparkSession, root: str) -> DataFrame:
    """The newest index answer that was known when each message was sent, to test forecasts without hindsight."""
    columns = ["topic", "kafka_partition", "kafka_offset", "insee", "date", "msg_ts"]
    sent = codec.decode_records(tables.messages(spark, root), keep=["topic", "kafka_partition", "kafka_offset", "msg_ts"])
    placed = sent.where(F.col("date").isNotNull()).select(*columns).join(
        tables.sites(spark, root).select("insee", "commune"), "insee", "left")
    known = {name: F.col(f"known.{name}") for name in ("day", "fetched_at", "idx_valeur", "idx_qualificatif", "idx_type_valeur")}
    return I.newest_known(placed, tables.responses(spark, root)).select(
        *columns, known["day"].alias("known_date"), known["fetched_at"], P.number(known["idx_valeur"]).alias("valeur"),
        known["idx_qualificatif"].alias("word"), known["idx_type_valeur"].alias("type_valeur"))
