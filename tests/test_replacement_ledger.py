"""Scopes, replacements and ledger jobs compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest


def test_failure_rows_as_of_lookup(spark):
    import datetime as dt

    from fiscalflow.operators import ledger as ops

    # Made-up ledger and error rows: same routine and mode, several days, ties on time.
    ledger = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1, 10), 7, 1, 1, 3, "a1", "b1", None),
        (2, dt.datetime(2025, 1, 3, 9), 7, 1, 1, 4, "a2", "b2", None),
        (3, dt.datetime(2025, 1, 3, 9), 7, 1, 1, 5, "a3", "b3", None),
        (4, dt.datetime(2025, 1, 3, 18), 7, 1, 1, 1, "a4", "b4", None),
        (5, dt.datetime(2025, 1, 9, 0), 7, 2, 1, 3, "x", "y", None),
    ], "run_id long, run_ts timestamp_ntz, cod_rotina long, tip_execucao int, sts_rotina int, "
       "cod_estagio int, cod_chave_inicial string, cod_chave_final string, dsc_erro string")
    errors = spark.createDataFrame([
        (10, dt.datetime(2024, 12, 31), 7, 1, "job.log", "before any run"),
        (11, dt.datetime(2025, 1, 2, 12), 7, 1, "job.log", "no run that day"),
        (12, dt.datetime(2025, 1, 3, 9), 7, 1, "job.log", "tie with two runs"),
        (13, dt.datetime(2025, 1, 3, 12), 7, 1, "job.log", "between runs"),
        (14, dt.datetime(2025, 2, 1), 7, 1, "job.log", "weeks later"),
        (15, dt.datetime(2025, 2, 1), 7, 3, "job.log", None),
    ], "run_id long, failed_at timestamp_ntz, cod_rotina long, tip_execucao int, log_name string, "
       "message string")
    got = {r["run_id"]: (r["cod_estagio"], r["cod_chave_inicial"], r["dsc_erro"])
           for r in ops.failure_rows(ledger, errors).collect()}
    assert got == {
        10: (0, None, "job.log - before any run"),
        11: (3, "a1", "job.log - no run that day"),
        12: (5, "a3", "job.log - tie with two runs"),
        13: (5, "a3", "job.log - between runs"),
        14: (1, "a4", "job.log - weeks later"),
        15: (0, None, None),
    }
