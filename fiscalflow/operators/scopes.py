"""Predicates and splits that pick the target rows a load replaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME


def key_range(key: Column, lo: int, hi: int) -> Column:
    """Keys in ``(lo, hi]``: lower bound excluded, upper included; ``lo >= hi`` selects nothing."""
    return (key > F.lit(lo)) & (key <= F.lit(hi))


def time_window(ts: Column, lo, hi) -> Column:
    """Times in ``[lo, hi]``, both ends included; null times are never selected.

    Bounds may be text (read back as ``timestamp_ntz``, fraction included) or datetimes.
    """
    lo_c = F.lit(str(lo)).cast("timestamp_ntz")
    hi_c = F.lit(str(hi)).cast("timestamp_ntz")
    return (ts >= lo_c) & (ts <= hi_c)


def outside(pred: Column) -> Column:
    """Complement of a scope predicate that keeps rows whose predicate is null.

    A SQL ``DELETE ... WHERE pred`` keeps such rows, while ``where(~pred)`` would drop them.
    """
    return ~F.coalesce(pred, F.lit(False))


def key_range_scope(target: DataFrame, lo: int, hi: int) -> DataFrame:
    return target.where(key_range(F.col(KEY_COLUMN), lo, hi))


def time_window_scope(target: DataFrame, lo, hi) -> DataFrame:
    return target.where(time_window(F.col(RECEIPT_TIME), lo, hi))


def _listed(keys: DataFrame) -> DataFrame:
    col = keys.columns[0]
    return keys.select(F.col(col).alias("_listed_key")).where(F.col("_listed_key").isNotNull())


def key_list_scope(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Target rows whose key is listed, once per target row however often it is listed."""
    listed = _listed(keys)
    return target.join(listed, target[KEY_COLUMN] == listed["_listed_key"], "left_semi")


def key_list_kept(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Target rows whose key is not listed; a null in the list removes nothing (unlike NOT IN)."""
    listed = _listed(keys)
    return target.join(listed, target[KEY_COLUMN] == listed["_listed_key"], "left_anti")
