"""Approximate monitors checked against exact counts within their stated error."""

from __future__ import annotations

import os

import duckdb
import pytest

from fiscalflow.plans import batch, sketches


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _con(root):
    con = duckdb.connect()
    for t in ("staged_invoices", "receipt_index", "tax_totals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def test_approx_distinct_keys_within_five_percent(spark, root):
    exact = dict(_con(root).execute(
        "SELECT CAST(DAT_RECEBIMENTO_ES AS DATE), count(DISTINCT COD_NSU) FROM receipt_index "
        "WHERE DAT_RECEBIMENTO_ES IS NOT NULL AND COD_NSU IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_keys_by_receipt_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, root):
    values = {}
    for m, v in _con(root).execute(
        "SELECT strftime(DAT_RECEBIMENTO_ES, '%Y-%m'), VLR_TOT_NFE FROM tax_totals "
        "WHERE DAT_RECEBIMENTO_ES IS NOT NULL AND VLR_TOT_NFE IS NOT NULL").fetchall():
        values.setdefault(m, []).append(v)
    rows = sketches.approx_nfe_quantiles_by_month(spark, root).collect()
    assert {r["receipt_month"] for r in rows} == set(values)
    for r in rows:
        vs = values[r["receipt_month"]]
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert got in vs
            below = sum(1 for v in vs if v < got)
            at_or_below = sum(1 for v in vs if v <= got)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_approx_heavy_issuers_bounds(spark, root):
    con = _con(root)
    total = con.execute("SELECT count(*) FROM staged_invoices").fetchone()[0]
    exact = dict(con.execute(
        "SELECT NF3eProc.NF3e.infNF3e.emit.CNPJ, count(*) FROM staged_invoices "
        "WHERE NF3eProc.NF3e.infNF3e.emit.CNPJ IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_heavy_issuers(spark, root).collect()}
    for cnpj, n in exact.items():
        if n >= 0.05 * total:
            assert cnpj in got
        if n < 0.04 * total:
            assert cnpj not in got
    for cnpj, est in got.items():
        assert abs(est - exact[cnpj]) <= 0.005 * total


def test_heavy_hitters_on_many_small_partitions(spark):
    # Made-up issuer ids: one value holds a third of the rows, spread over many tasks.
    rows = [("hot",)] * 3000 + [(f"c{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "cnpj string").repartition(16)
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, 0.05, 0.005).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.005 * 9000


def test_staged_schema_check(spark, sf001):
    rows = batch.staged_schema_check(spark, sf001).collect()
    assert len(rows) == 25
    assert all(r["present"] for r in rows)
    assert rows[0]["leaf_type"] == "bigint"
    assert {r["leaf_type"] for r in rows[1:]} == {"string"}
    assert rows[1]["path"] == "NF3eProc.NF3e.infNF3e.total.ICMSTot.vBC"
