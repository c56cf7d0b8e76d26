"""Scalar functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalflow.fieldmap import TARGET_COLUMNS
from fiscalflow.functions import amount_is_valid, error_text, is_key_bound, timestamp_text, to_money
from fiscalflow.functions.dates import emitted_utc
from fiscalflow.operators.conform import with_typing
from fiscalflow.sources import jdbc


def test_money_rules(spark):
    cases = [
        (None, True, None), ("", True, None), ("   ", True, None), (" 7.10", True, Decimal("7.10")),
        ("1.005", True, Decimal("1.01")), ("-1.005", True, Decimal("-1.01")),
        ("-0.005", True, Decimal("-0.01")), ("12.345", True, Decimal("12.35")),
        ("99999999999999.99", True, Decimal("99999999999999.99")),
        ("100000000000000.00", False, None), ("99999999999999.995", False, None),
        ("1,50", False, None), ("abc", False, None), ("1e3", False, None), ("NaN", False, None),
        ("+1.00", False, None), ("\t7.10\n", True, Decimal("7.10")), ("\t \n", True, None),
        ("١٢", False, None), ("1 5", False, None), ("--1", False, None), ("1.2.3", False, None),
        ("               ", True, None), ("123456789012345", False, None), (".5", False, None), ("1.", False, None), ("007", True, Decimal("7.00")),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "ID_NF3E long, raw string")
    got = df.select("raw", amount_is_valid(F.col("raw")).alias("ok"), to_money(F.col("raw")).alias("m")).collect()
    for (raw, ok, money), row in zip(cases, got):
        assert row["raw"] == raw
        assert row["ok"] is ok, raw
        assert row["m"] == money, raw
    typed = with_typing(df, columns=("raw",)).orderBy("ID_NF3E").collect()
    for (raw, ok, money), row in zip(cases, typed):
        assert row["_typable"] is ok, raw
        assert row["_money_raw"] == (money if ok else row["_money_raw"]), raw


def test_key_bound_rule(spark):
    cases = [("007", True), ("20240101", True), ("-1", False), ("1.5", False), ("2025-08-01", False),
             ("", False), (" 42", False), ("１２３", False), (None, False)]
    df = spark.createDataFrame(cases, "b string, want boolean")
    for r in df.select(is_key_bound(F.col("b")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_error_text_swaps_quotes_only(spark):
    # Made-up error messages for the test.
    df = spark.createDataFrame([("job.log", "Value '1,50' \"x\"\n  é "), ("job.log", None)], "n string, m string")
    got = [r[0] for r in df.select(error_text(F.col("n"), F.col("m"))).collect()]
    assert got == ["job.log - Value ´1,50´ ¨x¨\n  é ", None]


def test_timestamp_text_roundtrip(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05.120",), ("2025-01-02 03:04:05",),
                                ("2025-01-02 03:04:05.000001",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("ts"))
    rows = df.select("ts", timestamp_text(F.col("ts")).alias("x")).collect()
    assert [r["x"] for r in rows] == ["2025-01-02 03:04:05.12", "2025-01-02 03:04:05",
                                      "2025-01-02 03:04:05.000001"]
    back = df.select((timestamp_text(F.col("ts")).cast("timestamp_ntz") == F.col("ts")).alias("same"))
    assert all(r[0] for r in back.collect())


def test_emission_time_to_utc(spark):
    df = spark.createDataFrame([("2025-08-29T00:01:49-03:00",), ("2025-08-29T00:01:49+05:30",),
                                ("2025-13-01T00:00:00-03:00",), ("2025-08-29",), (None,)], "d string")
    got = [r[0] for r in df.select(emitted_utc(F.col("d"))).collect()]
    assert got == [dt.datetime(2025, 8, 29, 3, 1, 49), dt.datetime(2025, 8, 28, 18, 31, 49), None, None, None]


def test_jdbc_append_options_and_types(spark):
    opts = jdbc.append_options("jdbc:x://h/db", "NF3E.TOTALS", 500, 4, user="u", password="p",
                               connect_timeout=10, login_timeout=20, socket_timeout=30)
    assert opts["batchsize"] == "500" and opts["numPartitions"] == "4"
    assert opts["connectTimeout"] == "10" and opts["socketTimeout"] == "30"
    types = opts["createTableColumnTypes"]
    parsed = StructType.fromDDL(types)
    assert parsed.names == list(TARGET_COLUMNS) and not parsed["ID_NF3E"].nullable
    assert types.count("NUMERIC(16,2)") == 24


def test_stamp_without_time_is_one_value_per_run(spark, sf001):
    from fiscalflow.operators.flatten import stamp
    from fiscalflow.plans.batch import flatten_tax_totals

    stamped = stamp(flatten_tax_totals(spark, sf001))
    first = stamped.select("DAT_ULT_ALTERACAO").distinct().collect()
    again = stamped.select("DAT_ULT_ALTERACAO").distinct().collect()
    assert len(first) == 1 and first == again


def test_sink_typing_rejects_null_keys(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from fiscalflow.fieldmap import AMOUNT_COLUMNS

    rows = spark.createDataFrame([(1,), (None,)], "ID_NF3E long").select(
        "ID_NF3E", *[F.lit("1.005").alias(c) for c in AMOUNT_COLUMNS],
        F.lit("2024-01-01 00:00:00").alias("DAT_ULT_ALTERACAO"),
        F.lit(None).cast("string").alias("DAT_RECEBIMENTO_ES"),
    )
    typed = jdbc.conform_for_sink(rows.where("ID_NF3E IS NOT NULL")).collect()
    assert typed[0]["VLR_TOT_NFE"] == Decimal("1.01")
    with pytest.raises(PySparkException):
        jdbc.conform_for_sink(rows).collect()
