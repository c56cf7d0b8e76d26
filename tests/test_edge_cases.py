"""Replacement edge cases on small targets and batches built here.

Rows are written ``key@day`` (receipt time on that day of January 2024); old target rows carry
load time 2024-02-01 and batch rows 2024-03-01, so the result shows which copy survived.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, TARGET_COLUMNS
from fiscalflow.operators import replace
from fiscalflow.operators.bounds import batch_stats

OLD, NEW = "2024-02-01 00:00:00", "2024-03-01 00:00:00"
TARGET = [(10, 1), (11, 2), (12, 3), (13, 4), (14, None), (15, 5)]


def frame(spark, rows, stamp):
    df = spark.createDataFrame(rows, "ID_NF3E long, day int")
    return df.select(
        "ID_NF3E",
        *[F.lit(None).cast("decimal(16,2)").alias(c) for c in AMOUNT_COLUMNS],
        F.lit(stamp).cast("timestamp_ntz").alias("DAT_ULT_ALTERACAO"),
        F.when(F.col("day").isNotNull(), F.make_timestamp_ntz(
            F.lit(2024), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0)))
        .alias("DAT_RECEBIMENTO_ES"),
    ).select(*TARGET_COLUMNS)


def result(df):
    out = Counter()
    for r in df.collect():
        out[f"{r['ID_NF3E']}{'o' if str(r['DAT_ULT_ALTERACAO']).startswith('2024-02') else 'n'}"] += 1
    return out


def expect(text):
    return Counter(text.split())


def run(spark, scope, batch_rows, keys=None, lo=None, hi=None, target=None):
    target = frame(spark, TARGET, OLD) if target is None else target
    batch = frame(spark, batch_rows, NEW)
    stats = batch_stats(batch)
    if scope == "keys":
        return replace.replace_key_range(target, batch, lo, hi, stats.has_rows)
    if scope == "window":
        return replace.replace_time_window(target, batch, stats.lo_text, stats.hi_text, stats.has_rows)
    if scope == "list":
        listed = spark.createDataFrame([(k,) for k in keys], "ID_NF3E long")
        return replace.replace_key_list(target, batch, listed, stats.has_rows)
    return replace.append(target, batch)


# case, scope, batch, parameters, result, whether a rerun leaves the same result
CASES = [
    ("E1", "keys", [(11, 2), (13, 4)], dict(lo=10, hi=13), "10o 11n 13n 14o 15o", True),
    ("E2", "window", [(11, 2), (13, 4)], {}, "10o 11n 13n 14o 15o", True),
    ("E3", "list", [(11, 2)], dict(keys=[11, 12, None]), "10o 11n 13o 14o 15o", True),
    ("E4", "list", [], dict(keys=[11, 12, None]), "10o 11o 12o 13o 14o 15o", True),
    ("E5", "window", [(14, None)], {}, "10o 11o 12o 13o 14o 14n 15o", False),
    ("E6", "keys", [(11, 2), (15, 5)], dict(lo=10, hi=13), "10o 11n 14o 15o 15n", False),
    ("E7", "append", [(11, 2)], {}, "10o 11o 11n 12o 13o 14o 15o", False),
    ("E8", "keys", [(11, 2), (11, 3)], dict(lo=10, hi=13), "10o 11n 11n 14o 15o", True),
    ("E9", "window", [(11, 5)], {}, "10o 11o 11n 12o 13o 14o", True),
    ("E10", "keys", [(11, 2)], dict(lo=13, hi=10), "10o 11o 11n 12o 13o 14o 15o", False),
    ("E11", "window", [(11, 2), (14, None)], {}, "10o 11n 12o 13o 14o 14n 15o", False),
]


@pytest.mark.parametrize("case,scope,batch_rows,kw,want,stable", CASES, ids=[c[0] for c in CASES])
def test_replacement_edge_case(spark, case, scope, batch_rows, kw, want, stable):
    once = run(spark, scope, batch_rows, **kw)
    assert result(once) == expect(want)
    twice = run(spark, scope, batch_rows, target=once, **kw)
    assert (result(twice) == result(once)) is stable
