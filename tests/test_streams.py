"""Streaming jobs: split inputs, restarts, and equality with the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from fiscalflow.fieldmap import staged_schema
from fiscalflow.plans import merge, params, streams
from fiscalflow.streaming import file_stream
from fiscalflow.streaming import receipts as receipt_stream
from fiscalflow.streaming import staged_upsert
from fiscalflow.plans.batch import receipts
from fiscalflow.session import read_table
from tests.compare import assert_same, rows_of_spark


def _split(spark, src: str, name: str, parts: int) -> str:
    """Copy a table into a folder of ``parts`` files so a stream sees several arrivals."""
    folder = tempfile.mkdtemp(prefix="fiscalflow-split-")
    spark.read.parquet(src).repartition(parts).write.parquet(os.path.join(folder, name))
    return os.path.join(folder, name)


def test_receipt_counts_match_batch(spark, sf001):
    assert_same(streams.stream_receipt_counts_by_day(spark, sf001), sf001,
                streams.STREAM_RECEIPT_COUNTS_BY_DAY_SQL)


def test_receipt_counts_survive_restart(spark, sf001):
    src = _split(spark, os.path.join(sf001, "receipt_index.parquet"), "receipts", 6)
    out = tempfile.mkdtemp(prefix="fiscalflow-counts-")
    schema = spark.read.parquet(src).schema
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    # First run sees half of the files, the restarted run sees all of them.
    staging = tempfile.mkdtemp(prefix="fiscalflow-arrivals-")
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    receipt_stream.update_receipt_counts(file_stream(spark, staging, schema, 1), out)
    for f in files[3:]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    got = receipt_stream.update_receipt_counts(file_stream(spark, staging, schema, 2), out)
    assert_same(got, sf001, streams.STREAM_RECEIPT_COUNTS_BY_DAY_SQL)


def test_staged_upsert_stream_equals_upsert(spark, sf001):
    assert_same(streams.stream_staged_upsert(spark, sf001), sf001, merge.UPSERT_TAX_TOTALS_SQL)


def test_staged_upsert_stream_split_and_restarted(spark, sf001):
    src = _split(spark, os.path.join(sf001, "staged_invoices.parquet"), "staged", 5)
    out = tempfile.mkdtemp(prefix="fiscalflow-merge-")
    staging = tempfile.mkdtemp(prefix="fiscalflow-arrivals-")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    staged_upsert.start_target(spark.read.parquet(os.path.join(sf001, "tax_totals.parquet")), out)
    index = receipts(spark, sf001)
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    staged_upsert.merge_staged_stream(file_stream(spark, staging, staged_schema(), 1), index, out,
                                      "2026-08-01 00:00:00")
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    got = staged_upsert.merge_staged_stream(file_stream(spark, staging, staged_schema(), 2), index,
                                            out, "2026-08-01 00:00:00")
    assert_same(got, sf001, merge.UPSERT_TAX_TOTALS_SQL)
    assert rows_of_spark(got) == rows_of_spark(merge.upsert_tax_totals(spark, sf001))


def test_staged_merge_is_idempotent(spark, sf001):
    from fiscalflow.plans.batch import staged, typed_batch
    from fiscalflow.plans.merge import pick_per_key

    target = spark.read.parquet(os.path.join(sf001, "tax_totals.parquet"))
    current = target.withColumn(staged_upsert.FROM_STREAM, F.lit(False))
    batch = typed_batch(staged(spark, sf001), receipts(spark, sf001))
    once = staged_upsert.merge_batch(current, batch)
    twice = staged_upsert.merge_batch(once, batch)
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert pick_per_key(batch).count() == once.where(staged_upsert.FROM_STREAM).count()


def test_upsert_finishes_an_interrupted_replacement(spark, sf0001, tmp_path):
    staged_rows = read_table(spark, sf0001, "staged_invoices")
    staged_upsert.start_target(read_table(spark, sf0001, "tax_totals"), str(tmp_path), 8)
    write = staged_upsert._merge_into(str(tmp_path), receipts(spark, sf0001), params.AS_OF, 8)
    write(staged_rows, 0)
    whole = sorted(map(str, staged_upsert.read_target(spark, str(tmp_path)).collect()))
    # As if the job had stopped after removing a bucket and before writing it.
    shutil.rmtree(tmp_path / "target" / f"{staged_upsert.BUCKET}=3")
    spark.catalog.refreshByPath(str(tmp_path))
    write(staged_rows, 0)
    assert sorted(map(str, staged_upsert.read_target(spark, str(tmp_path)).collect())) == whole


def test_small_files_share_a_micro_batch(spark, sf0001, tmp_path):
    for name in ("receipt_index", "staged_invoices", "tax_totals"):
        rows = read_table(spark, sf0001, name)
        rows.repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path)
    counts = streams.stream_receipt_counts_by_day(spark, root, f"{root}/counts")
    assert_same(counts, sf0001, streams.STREAM_RECEIPT_COUNTS_BY_DAY_SQL)
    assert_same(streams.stream_staged_upsert(spark, root, out_dir=f"{root}/merge"), sf0001, streams.STREAM_STAGED_UPSERT_SQL)
    for progress in ("counts/_checkpoints/receipts", "counts/_checkpoints/keys", "merge/_checkpoints/merge"):
        assert [n for n in os.listdir(tmp_path / progress / "commits") if n.isdigit()] == ["0"]
