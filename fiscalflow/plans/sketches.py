"""Low-cost monitoring: approximate distinct counts, quantiles and heavy issuers.

All three are single scans with Spark's own sketches, whose state has a fixed size per group:
theta sketches for distinct keys, Greenwald-Khanna summaries for quantiles and a frequent-items
sketch for heavy issuers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import RECEIPT_TIME
from fiscalflow.functions.text import month_text
from fiscalflow.plans.batch import receipts, staged
from fiscalflow.session import read_table

# Log2 of the entries a distinct-count sketch keeps per day; days with fewer keys are exact.
DISTINCT_LOG_ENTRIES = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

def approx_distinct_keys_by_receipt_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct invoice keys received per day (rows with a time and a key).

    One theta sketch per day, with a fixed-size partial state per task, for days of any size.
    """
    r = receipts(spark, root).where(F.col(RECEIPT_TIME).isNotNull() & F.col("COD_NSU").isNotNull())
    return r.groupBy(F.to_date(F.col(RECEIPT_TIME)).alias("receipt_day")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("COD_NSU", DISTINCT_LOG_ENTRIES)).alias("approx_keys")
    )


def approx_nfe_quantiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of invoice totals per receipt month."""
    t = read_table(spark, root, "tax_totals").where(
        F.col(RECEIPT_TIME).isNotNull() & F.col("VLR_TOT_NFE").isNotNull()
    )
    q = F.percentile_approx("VLR_TOT_NFE", [0.5, 0.95], QUANTILE_ACCURACY)
    out = t.groupBy(month_text(F.col(RECEIPT_TIME)).alias("receipt_month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "receipt_month", "n",
        F.col("_q")[0].cast("decimal(16,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(16,2)").alias("p95"),
    )


def heavy_hitters(values: DataFrame, share: float, error: float) -> DataFrame:
    """Values of ``cnpj`` with at least ``share`` of all rows; counts are within ``error`` of the rows.

    One frequent-items sketch. It reports as many values as can have that share, and keeps more
    counters for a smaller error.
    """
    floor = share - error
    most, counters = math.ceil(1 / floor), max(10_000, math.ceil(8 / error))
    top = F.expr(f"approx_top_k(cnpj, {most}, {counters}) FILTER (WHERE cnpj IS NOT NULL)")
    found = values.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= F.lit(floor) * F.col("n")).select(
        F.col("item").alias("cnpj"), F.col("count").alias("approx_rows")
    )


def approx_heavy_issuers(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Issuers sending at least ``share`` of all staged invoices, with approximate counts."""
    values = staged(spark, root).select(F.col("NF3eProc.NF3e.infNF3e.emit.CNPJ").alias("cnpj"))
    # A tenth of the share at most, so that small shares stay apart from the error.
    return heavy_hitters(values, share, min(0.005, share / 10))
