"""Running receipt counts per receipt day, late receipts included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import RECEIPT_TIME
from fiscalflow.streaming import run_available, state_on_disk


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def update_receipt_counts(stream: DataFrame, out_dir: str) -> DataFrame:
    """Bring the per-day counts up to date with every receipt that has arrived.

    Two stateful streaming aggregations, both without a watermark so that no receipt is ever
    dropped for being late: rows per day, and distinct keys per day (a streaming de-duplication
    of ``(day, key)`` pairs, whose state is spread over tasks by the pair's hash, then a count).
    Each query's complete result (one row per day) replaces its output table after every
    micro-batch; the state lives in RocksDB and the checkpoints, so a restart keeps the counts.
    """
    days = stream.select(F.to_date(F.col(RECEIPT_TIME)).alias("receipt_day"), "COD_NSU")
    rows = days.groupBy("receipt_day").agg(F.count(F.lit(1)).alias("receipts"))
    keys = (
        days.where(F.col("COD_NSU").isNotNull())
        .dropDuplicates(["receipt_day", "COD_NSU"])
        .groupBy("receipt_day")
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    for name, agg in (("receipts", rows), ("keys", keys)):
        with state_on_disk(stream.sparkSession):
            run_available(
                agg.writeStream.outputMode("complete")
                .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
                .foreachBatch(_overwrite_to(f"{out_dir}/{name}"))
            )
    return read_receipt_counts(stream.sparkSession, out_dir)


def read_receipt_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: one row per receipt day (null times form one null day)."""
    rows = spark.read.parquet(f"{out_dir}/receipts")
    keys = spark.read.parquet(f"{out_dir}/keys").withColumnRenamed("receipt_day", "_day")
    joined = rows.join(keys, rows["receipt_day"].eqNullSafe(keys["_day"]), "left")
    return joined.select(
        "receipt_day", "receipts", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys")
    )
