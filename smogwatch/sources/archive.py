"""The archive table of daily records: create, append by name, scan."""

from pyspark.sql import DataFrame, SparkSession

from smogwatch.schemas import ARCHIVE_COLUMNS, archive_schema
from smogwatch.session import run_dir


def archive_ddl(scale: int = 0) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in archive_schema(scale).fields)


def streamed_part(table: str) -> str:
    """The table that holds an archive's streamed rows.

    Spark's streaming file sink lists its own files in a log, and readers of its
    folder see no others, so batch appends need a folder apart.
    """
    return f"{table}_streamed"


def create_archive(spark: SparkSession, table: str, location: str | None = None, scale: int = 0) -> None:
    """Create the 18-column Parquet archive table if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({archive_ddl(scale)}) USING parquet{where}")


def append_archive(rows: DataFrame, table: str) -> None:
    """Append rows to the archive, matching columns by name; no deduplication."""
    rows.select(*ARCHIVE_COLUMNS).write.mode("append").saveAsTable(table)


def overwrite_archive(rows: DataFrame, table: str) -> None:
    """Replace what batch jobs wrote to the archive with the given rows; streamed rows stay."""
    rows.select(*ARCHIVE_COLUMNS).write.mode("overwrite").saveAsTable(table)


def replace_archive(rows: DataFrame, table: str) -> None:
    """Make ``rows``, which may come from the archive itself, its whole content, streamed rows included.

    They are written to a new folder before the table moves there, so a failure
    leaves the archive as it was. The old files stay, for whoever still reads
    them. A stream into the archive has to be stopped first; restarted, it goes on
    with new messages.
    """
    spark = rows.sparkSession
    for part, content in ((table, rows), (streamed_part(table), rows.limit(0))):
        if spark.catalog.tableExists(part):
            path = run_dir(spark, part)
            content.select(*ARCHIVE_COLUMNS).write.parquet(path)
            spark.sql(f"ALTER TABLE {part} SET LOCATION '{path}'")
            spark.catalog.refreshTable(part)


def scan_archive(spark: SparkSession, table: str) -> DataFrame:
    """The whole archive: the rows that batch jobs appended and those that a stream added."""
    rows = spark.table(table).select(*ARCHIVE_COLUMNS)
    if spark.catalog.tableExists(streamed_part(table)):
        spark.catalog.refreshTable(streamed_part(table))
        rows = rows.unionAll(spark.table(streamed_part(table)).select(*ARCHIVE_COLUMNS))
    return rows
