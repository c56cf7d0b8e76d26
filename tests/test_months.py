"""Changes of the lasting target: one writer, stops at any moment, and what they read and write."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, TARGET_COLUMNS
from fiscalflow.sinks.months import MonthTable, TableLocked, count_by_month


class Stopped(Exception):
    """Ends a change as a lost driver would."""


def rows(spark, first: int, last: int, months: int = 4):
    """Made-up target rows with these keys, dealt over some months and the null month."""
    month = F.col("id") % (months + 1)
    return spark.range(first, last).select(
        F.col("id").alias("ID_NF3E"),
        *[F.lit(None).cast("decimal(16,2)").alias(c) for c in AMOUNT_COLUMNS],
        F.lit("2026-08-01").cast("timestamp_ntz").alias("DAT_ULT_ALTERACAO"),
        F.when(month > 0, F.make_timestamp_ntz(F.lit(2026), month.cast("int"), F.lit(5), F.lit(0), F.lit(0), F.lit(0)))
        .alias("DAT_RECEBIMENTO_ES"),
    ).select(*TARGET_COLUMNS)


def keys(df) -> Counter:
    return Counter(r[0] for r in df.select("ID_NF3E").collect())


def data_files(table: MonthTable) -> dict[str, list[str]]:
    return {d: sorted(os.listdir(os.path.join(table.path, d))) for d in os.listdir(table.path) if "=" in d}


@pytest.fixture
def table(spark, tmp_path):
    made = MonthTable(spark, str(tmp_path / "target"))
    made.create(rows(spark, 0, 100))
    return made


def test_only_one_writer_holds_the_table(spark, table):
    with table.writer("first"), pytest.raises(TableLocked, match="first"), table.writer("second"):
        pass
    with table.writer("second") as writer:
        writer.replace(["2026-01"], rows(spark, 0, 0))
    assert all(key % 5 != 1 for key in keys(table.rows()))


def test_a_dead_writer_can_be_released(spark, table):
    # A killed process leaves its lock and never ends the change.
    dead = table.writer("killed")
    writer = dead.__enter__()
    writer.plan(["2026-02"], rows(spark, 0, 0))
    assert not table.release(older_than=600)
    with pytest.raises(TableLocked, match="killed"), table.writer("next"):
        pass
    assert table.release(older_than=0)
    with table.writer("next"):
        pass
    assert all(key % 5 != 2 for key in keys(table.rows()))
    # The released writer may be slow rather than dead; it cannot go on.
    with pytest.raises(TableLocked):
        writer.plan(["2026-03"], rows(spark, 0, 0))


@pytest.mark.parametrize("done", [0, 1, 3])
def test_a_stopped_overwrite_is_finished(spark, table, done):
    months, finished = [None, "2026-01", "2026-03"], []
    new = table.rows().where("ID_NF3E >= 50 AND ID_NF3E % 5 IN (1, 3)").unionByName(rows(spark, 200, 220).where("ID_NF3E % 5 = 1"))
    want = keys(table.rows().where("ID_NF3E % 5 IN (2, 4)")) + keys(new)
    before = data_files(table)
    with pytest.raises(Stopped), table.writer("stopped") as writer:
        change = writer.plan(months, new, {"run": 7})
        writer.apply(change, only=change.months[:done])
        raise Stopped
    for _ in range(2):
        with table.writer("next", finished.append):
            pass
        assert keys(table.rows()) == want
    assert [change.note for change in finished] == [{"run": 7}]
    after = data_files(table)
    assert all(before[f"receipt_month=2026-0{m}"] == after[f"receipt_month=2026-0{m}"] for m in (2, 4))


@pytest.mark.parametrize("added", [[], ["2026-02"]])
def test_a_stopped_addition_is_finished_without_doubling(spark, table, added):
    new = rows(spark, 50, 60).where("ID_NF3E % 5 IN (1, 2)")
    want = keys(table.rows()) + keys(new)
    with pytest.raises(Stopped), table.writer("stopped") as writer:
        change = writer.plan(count_by_month(new), new, adds=True)
        if added:
            writer.apply(change, only=added)
        raise Stopped
    with table.writer("next"):
        pass
    assert keys(table.rows()) == want


def test_additions_keep_all_files(spark, table):
    before = data_files(table)
    with table.writer("load") as writer:
        writer.apply(writer.plan(["2026-02"], rows(spark, 0, 100).where("ID_NF3E % 5 = 2"), adds=True))
    after = data_files(table)
    assert set(before["receipt_month=2026-02"]) < set(after.pop("receipt_month=2026-02"))
    assert all(before[month] == files for month, files in after.items())


def test_a_narrow_key_range_reads_few_row_groups(spark, tmp_path):
    spark.conf.set("parquet.block.size", 16384)
    try:
        table = MonthTable(spark, str(tmp_path / "target"))
        table.create(rows(spark, 0, 60_000, months=1).orderBy(F.rand(3)))
        with table.writer("load") as writer:
            writer.replace(["2026-01"], table.rows().where("DAT_RECEBIMENTO_ES IS NOT NULL").orderBy(F.rand(4)))
    finally:
        spark.conf.unset("parquet.block.size")
    spans = []
    for path in table.files_of(["2026-01"]):
        footer = pq.read_metadata(path.removeprefix("file:").replace("//", "/"))
        place = footer.schema.names.index("ID_NF3E")
        spans += [footer.row_group(n).column(place).statistics for n in range(footer.num_row_groups)]
    met = [s for s in spans if s.min <= 30_100 and s.max >= 30_000]
    assert len(spans) >= 8 and len(met) <= 2
