"""Whole loads compared with the same loads stated in SQL."""

from __future__ import annotations

import pytest

from fiscalflow.plans import loads
from tests.compare import assert_same

CASES = [
    (loads.load_key_range, loads.LOAD_KEY_RANGE_SQL),
    (loads.load_time_window, loads.LOAD_TIME_WINDOW_SQL),
    (loads.load_key_list, loads.LOAD_KEY_LIST_SQL),
    (loads.load_unknown_mode_append, loads.LOAD_UNKNOWN_MODE_APPEND_SQL),
    (loads.load_run_report, loads.LOAD_RUN_REPORT_SQL),
    (loads.scheduled_loads_in_sequence, loads.SCHEDULED_LOADS_IN_SEQUENCE_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_strict_load_refuses_and_records(spark, sf001, tmp_path):
    import os

    from fiscalflow.plans import checks
    from tests.compare import rows_of_spark

    report = {r["check"]: r for r in checks.load_validation_report(spark, sf001, 1).collect()}
    assert report["duplicate_receipt_keys"]["refuse"]
    got = loads.load_mode(spark, sf001, 1, strict=True)
    original = spark.read.parquet(os.path.join(sf001, "tax_totals.parquet"))
    assert rows_of_spark(got) == rows_of_spark(original)


def _linked_tables(root, folder, without=()):
    """A folder with links to the tables under ``root``."""
    import os

    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in without:
            os.symlink(os.path.join(root, name), folder / name)
    return str(folder)


def test_outcomes_last_and_count_for_the_next_run(spark, sf0001, tmp_path):
    ledger = str(tmp_path / "outcomes")
    loads.load_mode(spark, sf0001, 4, ledger_path=ledger)
    first = spark.read.parquet(ledger).collect()
    assert [(r.tip_execucao, r.sts_rotina) for r in first] == [(4, 1)]
    assert loads.next_run_id(loads.run_history(spark, sf0001, ledger)) == first[0].run_id + 1


def test_a_missing_table_is_recorded_as_a_failure(spark, sf0001, tmp_path):
    tables, ledger = tmp_path / "tables", str(tmp_path / "outcomes")
    tables.mkdir()
    root = _linked_tables(sf0001, tables, without=("receipt_index",))
    with pytest.raises(Exception, match="receipt_index"):
        loads.load_mode(spark, root, 4, ledger_path=ledger)
    assert [(r.tip_execucao, r.sts_rotina) for r in spark.read.parquet(ledger).collect()] == [(4, 2)]


def test_a_closed_gate_reads_no_batch(spark, sf0001, tmp_path):
    root = _linked_tables(sf0001, tmp_path, without=("staged_invoices", "receipt_index"))
    target = loads.load_mode(spark, root, 2)
    assert target.count() == spark.read.parquet(f"{root}/tax_totals.parquet").count()


def test_load_decision_routes():
    from fiscalflow.operators.bounds import BatchStats
    import datetime as dt

    stats = BatchStats(3, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))
    empty = BatchStats(0, 0, None, None)
    all_null = BatchStats(2, 2, None, None)
    run = loads.Run
    assert loads.decide(1, None, stats).route == loads.NONE
    assert loads.decide(1, run(1, "10", "20"), empty).route == loads.NONE
    assert loads.decide(2, run(1, "007", "20"), stats).key_lo == 7
    assert loads.decide(2, run(1, "10", "2024-01-01"), stats).route == loads.FAILED
    assert loads.decide(3, run(1, "2024-01-01", "x"), stats).route == loads.TIME_WINDOW
    assert loads.decide(3, run(1, " 42", "4200"), stats).route == loads.TIME_WINDOW
    assert loads.decide(3, run(1, "１２３", "999"), all_null).route == loads.APPEND
    assert loads.decide(4, run(1, None, None), stats).route == loads.KEY_LIST
    assert loads.decide(0, run(1, "1", "2"), stats).route == loads.APPEND
    assert loads.decide(5, run(1, "1", "2"), stats).route == loads.APPEND
    assert loads.decide(1, run(1, "9" * 30, "9" * 31), stats).key_lo == 2**63 - 1


def test_a_refusal_is_recorded(spark, sf0001, tmp_path):
    from fiscalflow.plans import checks

    home = loads.Home.of(spark, str(tmp_path / "home"))
    report = checks.load_validation_report(spark, sf0001, 1, home=home).where("refuse").collect()
    assert report
    row = spark.read.parquet(home.ledger_path).first()
    assert (row.tip_execucao, row.sts_rotina) == (1, 2)
    assert all(f"{check.check}={check.violations}" in row.dsc_erro for check in report)


def test_untypable_staged_rows_are_set_aside(spark, sf0001, tmp_path):
    from fiscalflow.operators.conform import quarantine
    from fiscalflow.operators.flatten import flatten
    from fiscalflow.plans import batch
    from tests.compare import rows_of_spark

    batch.typed_tax_totals(spark, sf0001, quarantine_path=str(tmp_path / "aside"))
    aside = rows_of_spark(spark.read.parquet(str(tmp_path / "aside")))
    assert aside and aside == rows_of_spark(quarantine(flatten(batch.staged(spark, sf0001))))
