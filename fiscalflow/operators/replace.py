"""Replace a scope of the target with a batch: ``(target - scope) UNION ALL batch``.

This is not an upsert. Rows in scope without a replacement disappear; batch rows outside the
scope are appended beside old rows. An empty batch leaves the target unchanged, whatever the
scope. Every function returns the new content lazily; writing it is the sink's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME, TARGET_COLUMNS
from fiscalflow.operators.scopes import key_list_kept, key_range, outside, time_window


def _target_order(df: DataFrame) -> DataFrame:
    return df.select(*TARGET_COLUMNS)


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row, then every batch row; nothing deleted."""
    return _target_order(target).unionByName(_target_order(batch))


def replace_key_range(target: DataFrame, batch: DataFrame, lo: int, hi: int,
                      batch_has_rows: bool = True) -> DataFrame:
    """Remove target keys in ``(lo, hi]`` and append the batch."""
    if not batch_has_rows:
        return _target_order(target)
    kept = target.where(outside(key_range(F.col(KEY_COLUMN), lo, hi)))
    return append(kept, batch)


def replace_time_window(target: DataFrame, batch: DataFrame, lo, hi,
                        batch_has_rows: bool = True) -> DataFrame:
    """Remove target rows with receipt time in ``[lo, hi]`` and append the batch.

    ``lo``/``hi`` are the batch's own least and greatest receipt times, passed as literals so
    the filter reaches the Parquet scan. When both are null (every batch time is null) nothing
    is deleted and the batch is appended. Target rows with a null time always stay.
    """
    if not batch_has_rows:
        return _target_order(target)
    if lo is None or hi is None:
        return append(target, batch)
    kept = target.where(outside(time_window(F.col(RECEIPT_TIME), lo, hi)))
    return append(kept, batch)


def replace_key_list(target: DataFrame, batch: DataFrame, keys: DataFrame,
                     batch_has_rows: bool = True) -> DataFrame:
    """Remove target rows whose key is in the removal list and append the batch."""
    if not batch_has_rows:
        return _target_order(target)
    return append(key_list_kept(target, keys), batch)
