"""Structured Streaming jobs: staging archives as they land, merging staged invoices, and
keeping receipt counts current.

Every job keeps its progress in a checkpoint folder under the shared work folder, so a restart
neither skips nor repeats input files. Sinks are written per micro-batch with the batch id in
the output path (or a commit marker), so a micro-batch replayed after a failure overwrites its
own partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


# Most bytes of files in a micro-batch. Each has fixed costs, so small files should share one.
BATCH_BYTES = 4 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, so it need not fit into executor memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (an incremental batch run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark, pattern: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A streaming read of the files matching ``pattern``; each file is read once.

    A micro-batch takes ``max_files_per_trigger`` files, or as many as ``BATCH_BYTES`` allows.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).format(fmt).option(*limit).load(pattern)
