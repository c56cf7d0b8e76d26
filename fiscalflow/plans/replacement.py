"""Scopes of the target and their replacement by a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME
from fiscalflow.operators import replace, scopes
from fiscalflow.operators.bounds import batch_stats
from fiscalflow.plans import params, sqlparts
from fiscalflow.plans.batch import received_totals
from fiscalflow.session import materialize, read_table


def target(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tax_totals")


def removal_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "removal_keys").select("ID_NF3E")


def key_range_scope(spark: SparkSession, root: str, lo: int = params.KEY_LO,
                    hi: int = params.KEY_HI) -> DataFrame:
    """Target rows a key-range load replaces: ``lo < ID_NF3E <= hi``."""
    return scopes.key_range_scope(target(spark, root), lo, hi)


KEY_RANGE_SCOPE_SQL = (
    f"SELECT * FROM tax_totals WHERE ID_NF3E > {params.KEY_LO} AND ID_NF3E <= {params.KEY_HI}"
)


def time_window_scope(spark: SparkSession, root: str, lo: str = params.TIME_LO,
                      hi: str = params.TIME_HI) -> DataFrame:
    """Target rows with receipt time in the closed window ``[lo, hi]``."""
    return scopes.time_window_scope(target(spark, root), lo, hi)


TIME_WINDOW_SCOPE_SQL = (
    f"SELECT * FROM tax_totals WHERE DAT_RECEBIMENTO_ES BETWEEN TIMESTAMP '{params.TIME_LO}' "
    f"AND TIMESTAMP '{params.TIME_HI}'"
)


def key_list_scope(spark: SparkSession, root: str) -> DataFrame:
    """Target rows whose key is in the removal list."""
    return scopes.key_list_scope(target(spark, root), removal_keys(spark, root))


KEY_LIST_SCOPE_SQL = (
    "SELECT * FROM tax_totals t WHERE EXISTS "
    "(SELECT 1 FROM removal_keys k WHERE k.ID_NF3E = t.ID_NF3E)"
)


def key_list_kept(spark: SparkSession, root: str) -> DataFrame:
    """Target rows a list-mode load keeps."""
    return scopes.key_list_kept(target(spark, root), removal_keys(spark, root))


KEY_LIST_KEPT_SQL = (
    "SELECT * FROM tax_totals t WHERE NOT EXISTS "
    "(SELECT 1 FROM removal_keys k WHERE k.ID_NF3E = t.ID_NF3E)"
)


def deleted_count(spark: SparkSession, root: str, lo: int = params.KEY_LO, hi: int = params.KEY_HI,
                  as_of=params.AS_OF) -> DataFrame:
    """Rows each scope kind would delete, counted in one pass over the target.

    The removal list is reduced to distinct keys and left-joined, so each target row is seen
    once and flagged for all three scopes; the time window comes from the batch's bounds.
    """
    stats = batch_stats(received_totals(spark, root, as_of))
    t = target(spark, root)
    listed = (
        removal_keys(spark, root)
        .where(F.col("ID_NF3E").isNotNull())
        .distinct()
        .select(F.col("ID_NF3E").alias("_listed"), F.lit(True).alias("_in_list"))
    )
    flagged = t.select(KEY_COLUMN, RECEIPT_TIME).join(
        listed, F.col(KEY_COLUMN) == F.col("_listed"), "left"
    )
    if stats.lo is None:
        in_window = F.lit(False)
    else:
        in_window = scopes.time_window(F.col(RECEIPT_TIME), stats.lo_text, stats.hi_text)
    counts = flagged.agg(
        F.count_if(scopes.key_range(F.col(KEY_COLUMN), lo, hi)).alias("key_range"),
        F.count_if(F.coalesce(in_window, F.lit(False))).alias("time_window"),
        F.count_if(F.col("_in_list").isNotNull()).alias("key_list"),
    )
    return counts.select(
        F.expr("stack(3, 'key_range', key_range, 'time_window', time_window, "
               "'key_list', key_list) AS (scope, deleted)")
    )


DELETED_COUNT_SQL = f"""
WITH b AS (SELECT min(DAT_RECEBIMENTO_ES) lo, max(DAT_RECEBIMENTO_ES) hi
           FROM {sqlparts.batch(params.AS_OF)})
SELECT 'key_range' AS scope, count(*) AS deleted FROM tax_totals
  WHERE ID_NF3E > {params.KEY_LO} AND ID_NF3E <= {params.KEY_HI}
UNION ALL
SELECT 'time_window', count(*) FROM tax_totals, b
  WHERE DAT_RECEBIMENTO_ES BETWEEN b.lo AND b.hi
UNION ALL
SELECT 'key_list', count(*) FROM tax_totals t
  WHERE EXISTS (SELECT 1 FROM removal_keys k WHERE k.ID_NF3E = t.ID_NF3E)
"""


def replace_key_range(spark: SparkSession, root: str, lo: int = params.KEY_LO,
                      hi: int = params.KEY_HI, as_of=params.AS_OF) -> DataFrame:
    """Target without keys in ``(lo, hi]``, plus the batch; unchanged when the batch is empty."""
    batch = materialize(received_totals(spark, root, as_of), "batch")
    stats = batch_stats(batch)
    return replace.replace_key_range(target(spark, root), batch, lo, hi, stats.has_rows)


def _batch_nonempty_guard() -> str:
    return f"(SELECT count(*) > 0 FROM {sqlparts.batch(params.AS_OF)})"


REPLACE_KEY_RANGE_SQL = f"""
SELECT * FROM tax_totals
WHERE NOT {_batch_nonempty_guard()}
   OR NOT (ID_NF3E > {params.KEY_LO} AND ID_NF3E <= {params.KEY_HI})
UNION ALL
SELECT * FROM {sqlparts.batch(params.AS_OF)}
"""


def replace_time_window(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Target without rows inside the batch's receipt-time window, plus the batch."""
    batch = materialize(received_totals(spark, root, as_of), "batch")
    stats = batch_stats(batch)
    return replace.replace_time_window(
        target(spark, root), batch, stats.lo_text, stats.hi_text, stats.has_rows
    )


REPLACE_TIME_WINDOW_SQL = f"""
WITH b AS (SELECT min(DAT_RECEBIMENTO_ES) lo, max(DAT_RECEBIMENTO_ES) hi, count(*) n
           FROM {sqlparts.batch(params.AS_OF)})
SELECT t.* FROM tax_totals t, b
WHERE b.n = 0 OR b.lo IS NULL OR t.DAT_RECEBIMENTO_ES IS NULL
   OR NOT (t.DAT_RECEBIMENTO_ES BETWEEN b.lo AND b.hi)
UNION ALL
SELECT * FROM {sqlparts.batch(params.AS_OF)}
"""


def replace_key_list(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Target without listed keys, plus the batch; an empty batch deletes nothing."""
    batch = materialize(received_totals(spark, root, as_of), "batch")
    stats = batch_stats(batch)
    return replace.replace_key_list(
        target(spark, root), batch, removal_keys(spark, root), stats.has_rows
    )


REPLACE_KEY_LIST_SQL = f"""
SELECT * FROM tax_totals t
WHERE NOT {_batch_nonempty_guard()}
   OR NOT EXISTS (SELECT 1 FROM removal_keys k WHERE k.ID_NF3E = t.ID_NF3E)
UNION ALL
SELECT * FROM {sqlparts.batch(params.AS_OF)}
"""
