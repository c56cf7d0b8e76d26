"""Continuously merge newly staged invoices into the target by key.

Each micro-batch of staged files is typed and joined to the (static) receipt index, reduced to
one winning row per key, and merged into the target:

* a key seen for the first time replaces all of its original target rows;
* a key already merged by an earlier micro-batch keeps its current row unless the new row wins
  the merge order (later receipt, then greater amounts).

The result after all files have streamed equals a single merge of all of them, whatever the
split into micro-batches.

The target is stored partitioned by a hash bucket of the key. A micro-batch reads only the
buckets its keys fall in (partition pruning), stages their merged content in the work folder,
and overwrites just those buckets. Merging is idempotent (merging the same micro-batch twice
gives the same rows), so a micro-batch replayed after a failure, even one that stopped halfway
through its overwrite, leaves the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.fieldmap import KEY_COLUMN, TARGET_COLUMNS, target_schema
from fiscalflow.plans.batch import typed_batch
from fiscalflow.plans.merge import pick_per_key
from fiscalflow.session import written
from fiscalflow.streaming import run_available

FROM_STREAM = "_merged"
BUCKET = "_bucket"
BUCKETS = 64


def bucket_of(key: F.Column, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _schema() -> T.StructType:
    return target_schema().add(FROM_STREAM, T.BooleanType()).add(BUCKET, T.IntegerType())


def read_target(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_schema()).parquet(f"{out_dir}/target")


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one micro-batch's typed rows into the current rows (with the stream marker)."""
    winners = pick_per_key(batch.select(*TARGET_COLUMNS))
    keys = winners.select(F.col(KEY_COLUMN).alias("_k"))
    untouched = current.join(keys, current[KEY_COLUMN] == keys["_k"], "left_anti")
    previous = current.where(F.col(FROM_STREAM)).join(
        keys, current[KEY_COLUMN] == keys["_k"], "left_semi"
    )
    contenders = previous.select(*TARGET_COLUMNS).unionByName(winners.select(*TARGET_COLUMNS))
    merged = pick_per_key(contenders).withColumn(FROM_STREAM, F.lit(True))
    return untouched.select(*TARGET_COLUMNS, FROM_STREAM).unionByName(
        merged.select(*TARGET_COLUMNS, FROM_STREAM)
    )


def _replace_buckets(spark: SparkSession, stage: str, out_dir: str) -> None:
    """Overwrite the target's buckets that the staged copy holds."""
    spark.read.schema(_schema()).parquet(stage).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BUCKET).parquet(f"{out_dir}/target")


def _merge_into(out_dir: str, receipts: DataFrame, as_of, buckets: int):
    def write(staged_rows: DataFrame, batch_id: int) -> None:
        spark = staged_rows.sparkSession
        stage = f"{out_dir}/_staging/batch_id={batch_id}"
        if written(spark, stage):
            # A run stopped while it replaced buckets; the target may lack some, the stage has all.
            _replace_buckets(spark, stage, out_dir)
            return
        # Untypable rows of this micro-batch go to its own quarantine folder; a replay
        # overwrites it.
        batch = typed_batch(
            staged_rows, receipts, as_of, f"{out_dir}/quarantine/batch_id={batch_id}", "overwrite"
        ).persist()
        try:
            touched = [
                r[0] for r in batch.select(bucket_of(F.col(KEY_COLUMN), buckets)).distinct().collect()
            ]
            if not touched:
                return
            current = read_target(spark, out_dir).where(F.col(BUCKET).isin(touched))
            merged = merge_batch(current.drop(BUCKET), batch).withColumn(
                BUCKET, bucket_of(F.col(KEY_COLUMN), buckets)
            )
            merged.write.mode("overwrite").partitionBy(BUCKET).parquet(stage)
            _replace_buckets(spark, stage, out_dir)
        finally:
            batch.unpersist()

    return write


def start_target(target: DataFrame, out_dir: str, buckets: int = BUCKETS) -> None:
    """Write the starting target once, bucketed; its rows are not yet merged by the stream."""
    rows = target.select(*TARGET_COLUMNS).withColumn(FROM_STREAM, F.lit(False))
    rows.withColumn(BUCKET, bucket_of(F.col(KEY_COLUMN), buckets)).write.mode("ignore").partitionBy(
        BUCKET
    ).parquet(f"{out_dir}/target")


def merge_staged_stream(staged_stream: DataFrame, receipts: DataFrame, out_dir: str,
                        as_of, buckets: int = BUCKETS) -> DataFrame:
    """Run the merge stream over every staged file available now; return the merged target."""
    run_available(
        staged_stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/merge")
        .foreachBatch(_merge_into(out_dir, receipts, as_of, buckets))
    )
    return read_target(staged_stream.sparkSession, out_dir).select(*TARGET_COLUMNS)
