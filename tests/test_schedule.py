"""Planned, repeated and strict loads, compared with SQL and a plain replay in Python."""

from __future__ import annotations

import pytest

from fiscalflow.plans import checks, loads, schedule
from tests.compare import assert_same, duck

PLANNED = """WITH run_ledger AS (SELECT * FROM main.run_ledger UNION ALL BY NAME SELECT * FROM planned_runs)
SELECT tip_execucao, cod_chave_inicial, cod_chave_final FROM ({}) WHERE cod_rotina = 7"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_planned_run_replaces_its_key_range(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(schedule.load_planned_key_range(spark, root), root, schedule.LOAD_PLANNED_KEY_RANGE_SQL)


def test_strict_loads_refuse_what_the_checks_refuse(spark, sf0001, tmp_path):
    found = {r["mode"]: r for r in schedule.strict_loads(spark, sf0001, out_dir=str(tmp_path / "strict")).collect()}
    before = duck(sf0001).execute("SELECT count(*) FROM tax_totals").fetchone()[0]
    for plain in loads.load_run_report(spark, sf0001).collect():
        strict = found[plain["mode"]]
        assert (strict["outcome"] == "closed") == (not plain["gate_open"])
        if strict["outcome"] == "loaded":
            assert strict["final_rows"] == plain["final_rows"]
        else:
            assert strict["final_rows"] == before
        if plain["gate_open"]:
            report = checks.load_validation_report(spark, sf0001, plain["mode"]).where("refuse").collect()
            assert (strict["failed_checks"] or "") == ", ".join(sorted(r["check"] for r in report))
    texts = spark.read.parquet(str(tmp_path / "strict" / "run_ledger")).where("dsc_erro LIKE 'load refused: %'")
    assert texts.count() == sum(r["outcome"] == "refused" for r in found.values())
