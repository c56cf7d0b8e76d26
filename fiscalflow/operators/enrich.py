"""Attach receipt metadata to invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME

INDEX_KEY = "COD_NSU"


def enrich(invoices: DataFrame, index: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Inner equi-join of invoices to the receipt index, adding ``DAT_RECEBIMENTO_ES``.

    One output row per matching pair: invoices without a receipt drop, null keys never match and
    repeated keys on either side multiply. The index key and status are not carried. Only the
    two index columns the join needs are read, and Spark infers ``IsNotNull`` on both keys so
    null keys are filtered at the scan. The strategy is left to the planner and AQE: a broadcast
    hash join when the index side measures small, else a sort-merge join whose skewed
    partitions AQE splits.
    """
    receipts = index.select(F.col(INDEX_KEY), F.col(RECEIPT_TIME))
    joined = invoices.join(receipts, invoices[key] == receipts[INDEX_KEY], "inner")
    return joined.drop(receipts[INDEX_KEY])
