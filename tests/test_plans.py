"""Physical plans: pruning, pushed filters, partition filters, a single parse, and invariants."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fiscalflow.plans import batch, loads, replacement
from fiscalflow.sinks.months import PARTITION, MonthTable


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_flatten_reads_only_the_total_leaves(spark, sf001):
    plan = _plan(batch.flatten_tax_totals(spark, sf001))
    read = plan[plan.index("ReadSchema"):]
    assert "vBC" in read and "vBCIBSCBS" in read
    assert "dhEmi" not in read and "CNPJ" not in read


def test_issuer_report_reads_issuer_and_totals_only(spark, sf001):
    from fiscalflow.plans import reports

    plan = _plan(reports.tax_totals_by_issuer(spark, sf001))
    read = plan[plan.index("ReadSchema"):]
    assert "CNPJ" in read and "dhEmi" not in read


def test_key_range_scope_pushes_its_bounds(spark, sf001):
    plan = _plan(replacement.key_range_scope(spark, sf001))
    assert "GreaterThan(ID_NF3E,100000000000100)" in plan
    assert "LessThanOrEqual(ID_NF3E,100000000000600)" in plan


def test_time_window_scope_pushes_its_bounds(spark, sf001):
    plan = _plan(replacement.time_window_scope(spark, sf001))
    assert "GreaterThanOrEqual(DAT_RECEBIMENTO_ES" in plan


def test_receipt_join_reads_two_index_columns(spark, sf001):
    plan = _plan(batch.typed_tax_totals(spark, sf001))
    assert "STS_NF3E_SITUACAO" not in plan
    assert "IsNotNull(COD_NSU)" in plan


def test_month_filter_prunes_partitions(spark, sf001, tmp_path):
    table = MonthTable(spark, str(tmp_path / "target"))
    table.create(spark.read.parquet(os.path.join(sf001, "tax_totals.parquet")))
    df = table.read().where(F.col(PARTITION) == "2026-03")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(receipt_month" in plan


def test_run_report_counts_add_up(spark, sf001):
    target_rows = spark.read.parquet(os.path.join(sf001, "tax_totals.parquet")).count()
    for r in loads.load_run_report(spark, sf001).collect():
        if r["route"] == "failed":
            continue
        assert r["final_rows"] == target_rows - r["deleted"] + r["inserted"]
        if r["route"] == "none":
            assert r["deleted"] == 0 and r["inserted"] == 0


def test_rows_with_single_keys_are_not_shuffled(spark, sf001):
    from fiscalflow.plans import reports

    for report in (reports.duplicate_staged_keys, reports.target_duplicate_keys):
        plan = _plan(report(spark, sf001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
