"""Starting and draining streaming queries.

A job either runs continuously on a processing-time trigger (the 5-second
micro-batch of the record topics) or drains what is available and stops,
which is how a scheduled catch-up run and the tests use it. Every query has
its own checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

MICRO_BATCH = "5 seconds"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, not in executor memory.

    A query takes its settings when it starts, so the session gets its own back.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def with_trigger(writer: DataStreamWriter, drain: bool = True, interval: str = MICRO_BATCH) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)


def finish(query: StreamingQuery, drain: bool = True, max_batches: int | None = None) -> StreamingQuery:
    """Wait for a draining query to end, or stop it once ``max_batches`` batches have committed.

    There is no time limit: the caller reads back what the query wrote, which is
    whole only once it has ended. A failed query raises its error here.
    """
    if max_batches is None:
        if drain:
            query.awaitTermination()
        return query
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) + 1 >= max_batches:
            break
        time.sleep(0.2)
    error = query.exception()
    query.stop()
    if error is not None:
        raise error
    return query


def start_changes(rows: DataFrame, out: str, checkpoint: str, drain: bool = True):
    """Run a streaming aggregation and write the groups that change in each micro-batch to ``out``.

    The state lies on disk. A batch that runs again after a failure replaces what it wrote.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    with state_on_disk(rows.sparkSession):
        query = with_trigger(writer, drain).start()
    return finish(query, drain)
