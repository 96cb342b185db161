"""Read the landed Parquet tables of a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.schemas import READING_COLUMNS, RESPONSE_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw station readings, every column text."""
    return read_table(spark, root, "synop_readings")


def scan_readings(spark: SparkSession, root: str) -> DataFrame:
    """The station, time, 13 measure texts and landed file name, selected by name."""
    return readings(spark, root).select(*READING_COLUMNS)


def read_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Readings from landed monthly files: ``;``-separated text with a header line, gzipped or not.

    Every file has its own column order, which its header names. Values stay
    text; a field with nothing in it is null, and one of two quotes is an empty text. ``source_file`` is the name of the file.
    A large month may come in several files of one name, in folders ``part=0``, ``part=1`` and so on.
    A file without a header that names all columns is an error.
    """
    names = READING_COLUMNS[:-1]
    lines = spark.read.option("pathGlobFilter", "*.csv*").text(path).select(
        "value", F.split("value", ";").alias("fields"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("source_file"))
    wanted = F.array(*(F.lit(c) for c in names))
    is_header = F.col("value").contains(names[0]) & (F.size(F.array_except(wanted, F.col("fields"))) == 0)
    places = F.array(*(F.array_position("header", F.lit(c)).cast("int") - 1 for c in names))  # found once per file, not per row
    headers = lines.where(is_header).groupBy("file").agg(F.first("fields").alias("header")).select("file", places.alias("places"))
    missing = F.raise_error(F.concat(F.lit("no header line in "), F.col("file"))).cast("array<int>")
    rows = lines.where(~is_header & (F.col("value") != "")).join(F.broadcast(headers), "file", "left").withColumn(
        "places", F.coalesce("places", missing))  # one short row per file, so the broadcast is small

    def field(at: int) -> Column:
        text = F.get("fields", F.get("places", F.lit(at)))
        return F.when(text == '""', "").when(text != "", text).alias(names[at])

    return rows.select(*map(field, range(len(names))), "source_file")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Index answers from landed JSON lines, read with their declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).json(path)


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_sites")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_responses")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pollution_archive")


def table_source(root: str, name: str = "topic_messages"):
    """A landed table of a data folder as a topic source, be the table one file or a folder of part files.

    A stream takes a folder or a pattern but no single file, so the path is a
    pattern that only the table itself matches.
    """
    from smogwatch.sources.topics import TopicSource

    return TopicSource("log", f"{table_path(root, name)[:-1]}[t]")
