"""Stage tar archives as they land: expand, parse and append documents exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.sources import archives as tar
from fiscalflow.sources import xml
from fiscalflow.streaming import run_available


def _stage_batch(out_dir: str):
    def write(blobs: DataFrame, batch_id: int) -> None:
        # Parsed once per micro-batch; both sinks read the persisted result.
        parsed = xml.parse(tar.expand_archives(blobs)).drop("xml").persist()
        try:
            # Each micro-batch owns one output folder per sink; a replay overwrites it.
            part = f"batch_id={batch_id}"
            xml.staged_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/staged/{part}")
            xml.rejects(parsed, "archive", "member").write.mode("overwrite").parquet(
                f"{out_dir}/rejects/{part}"
            )
        finally:
            parsed.unpersist()

    return write


def stage_archive_stream(blobs: DataFrame, out_dir: str) -> None:
    """Run the staging stream over every archive available now.

    ``blobs`` is a streaming binary-file listing (``path``, ``content`` ...). The checkpoint
    records which archives were processed, so a restarted job continues with the next ones.
    """
    run_available(
        blobs.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/stage")
        .foreachBatch(_stage_batch(out_dir))
    )


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staged rows appended by the stream so far (nested ``_NSU`` and ``NF3eProc``)."""
    return spark.read.parquet(f"{out_dir}/staged").drop("batch_id")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").drop("batch_id")
