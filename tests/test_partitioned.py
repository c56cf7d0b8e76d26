"""Loads into a month-partitioned Parquet target."""

from __future__ import annotations

import os

from fiscalflow.plans import loads, partitioned
from fiscalflow.sinks import months
from fiscalflow.sinks.months import MonthTable
from tests.compare import assert_same


def _files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith(months.PARTITION + "="):
            out[d] = sorted(os.listdir(os.path.join(path, d)))
    return out


def test_partitioned_load_matches_sql(spark, sf001, tmp_path):
    got = partitioned.write_target_partitioned(spark, sf001, out_dir=str(tmp_path / "run"))
    assert_same(got, sf001, partitioned.WRITE_TARGET_PARTITIONED_SQL)


def test_untouched_partitions_keep_their_files(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from fiscalflow.operators.bounds import batch_stats
    from tests.compare import rows_of_spark

    path = str(tmp_path / "target")
    target = spark.read.parquet(os.path.join(sf001, "tax_totals.parquet"))
    home = loads.Home(MonthTable(spark, path), str(tmp_path / "ledger"))
    home.table.create(target)
    before = _files(path)
    full = loads.LoadInputs.from_tables(spark, sf001)
    lo, hi = 100000000000100, 100000000000600
    batch = full.batch.where((F.col("ID_NF3E") > lo) & (F.col("ID_NF3E") <= hi))
    inputs = loads.LoadInputs(spark, full.target, batch, batch_stats(batch), full.removal_keys,
                              {2: loads.Run(1, str(lo), str(hi))}, full.ledger)
    decision = loads.decide(2, inputs.runs[2], inputs.stats)
    loads.load_into(home, decision, inputs, loads.run_row(1, 2, None, "loaded", loads.as_time("2026-08-01 00:00:00")))
    assert decision.route == loads.KEY_RANGE
    after = _files(path)
    in_scope = target.where((F.col("ID_NF3E") > lo) & (F.col("ID_NF3E") <= hi))
    affected = {
        r[0] for r in months.with_month(batch.unionByName(in_scope.select(*batch.columns)))
        .select(months.PARTITION).distinct().collect()
    }
    affected_dirs = {
        f"{months.PARTITION}={'__HIVE_DEFAULT_PARTITION__' if m is None else m}" for m in affected
    }
    for d in set(before) | set(after):
        if d not in affected_dirs:
            assert before.get(d) == after.get(d), d
    assert set(before) - affected_dirs
    want = target.where(~((F.col("ID_NF3E") > lo) & (F.col("ID_NF3E") <= hi))).unionByName(
        batch.select(*target.columns))
    got = MonthTable(spark, path).read().drop(months.PARTITION)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_loads_shuffle_their_batch_once_and_no_rows_that_stay(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    from tests.compare import rows_of_spark

    home = loads.Home(MonthTable(spark, str(tmp_path / "target")), str(tmp_path / "ledger"))
    inputs = loads.LoadInputs.from_tables(spark, sf0001, runs={})
    home.table.create(inputs.target)
    shuffled, ordered = [], MonthTable._ordered
    monkeypatch.setattr(MonthTable, "_ordered", staticmethod(lambda rows: shuffled.append(rows.count()) or ordered(rows)))
    want = inputs.target
    for run_id, (lo, hi) in enumerate([(100000000000100, 100000000000600), (100000000000300, 100000000000900)]):
        decision = loads.Decision(2, True, loads.KEY_RANGE, key_lo=lo, key_hi=hi)
        deleted, _ = loads.load_into(home, decision, inputs, loads.job_row(run_id, 2, loads.as_time("2026-08-01 00:00:00")))
        assert deleted
        want = want.where(~F.col("ID_NF3E").between(lo + 1, hi)).unionByName(inputs.batch)
    assert rows_of_spark(home.table.rows()) == rows_of_spark(want)
    assert shuffled == [inputs.stats.rows]


def test_emptied_partition_is_removed(spark, tmp_path):
    path = str(tmp_path / "target")
    rows = spark.createDataFrame(
        [(1, "2024-01-05 00:00:00"), (2, "2024-02-05 00:00:00")], "ID_NF3E long, t string"
    )
    from pyspark.sql import functions as F
    from fiscalflow.fieldmap import AMOUNT_COLUMNS, TARGET_COLUMNS
    target = rows.select(
        "ID_NF3E", *[F.lit(None).cast("decimal(16,2)").alias(c) for c in AMOUNT_COLUMNS],
        F.lit("2024-03-01 00:00:00").cast("timestamp_ntz").alias("DAT_ULT_ALTERACAO"),
        F.col("t").cast("timestamp_ntz").alias("DAT_RECEBIMENTO_ES"),
    ).select(*TARGET_COLUMNS)
    MonthTable(spark, path).create(target)
    months.empty_months(spark, path, ["2024-01"])
    left = MonthTable(spark, path).read().collect()
    assert [r["ID_NF3E"] for r in left] == [2]
