"""Reports and audits over the target, the staged invoices and the receipt index.

Every grouped result is a hash aggregate with map-side partial aggregation, so a dominant
issuer, month or key is pre-aggregated in each task before the shuffle. Distinct counts are
two-level aggregates (group by the group and the counted value first), and "latest row per
key" picks use the maximum of an ordered struct rather than a sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from fiscalflow.fieldmap import (
    AMOUNT_COLUMNS,
    AMOUNTS,
    KEY_COLUMN,
    LOAD_TIME,
    RECEIPT_TIME,
    TARGET_COLUMNS,
)
from fiscalflow.functions.dates import emitted_utc
from fiscalflow.functions.text import month_text
from fiscalflow.operators.conform import conform, keep_where, with_typing
from fiscalflow.operators.enrich import enrich
from fiscalflow.operators.flatten import flatten
from fiscalflow.plans import params, sqlparts
from fiscalflow.plans.batch import AMOUNT_PARSE_FAILURES_SQL, receipts, staged
from fiscalflow.session import fresh_dir, materialize, read_table

SUM_TYPE = "decimal(26,2)"


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


# --- receipts --------------------------------------------------------------------------------


def receipt_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and distinct keys per receipt month and situation code."""
    r = receipts(spark, root).select(
        month_text(F.col(RECEIPT_TIME)).alias("receipt_month"),
        F.col("STS_NF3E_SITUACAO").alias("status"),
        "COD_NSU",
    )
    per_key = r.groupBy("receipt_month", "status", "COD_NSU").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("receipt_month", "status").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.count("COD_NSU").alias("keys"),
    )


RECEIPT_STATUS_BY_MONTH_SQL = """
SELECT strftime(DAT_RECEBIMENTO_ES, '%Y-%m') AS receipt_month, STS_NF3E_SITUACAO AS status,
       count(*) AS receipts, count(DISTINCT COD_NSU) AS keys
FROM receipt_index GROUP BY 1, 2
"""


def duplicate_receipt_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys received more than once, with distinct times and exact copies."""
    r = receipts(spark, root).where(F.col("COD_NSU").isNotNull())
    pairs = r.groupBy("COD_NSU", RECEIPT_TIME, "STS_NF3E_SITUACAO").agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy("COD_NSU").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.count_distinct(RECEIPT_TIME).alias("distinct_times"),
        F.count(F.lit(1)).alias("_pairs"),
    )
    return per_key.where(F.col("receipts") > 1).select(
        "COD_NSU", "receipts", "distinct_times",
        (F.col("receipts") - F.col("_pairs")).alias("exact_copies"),
    )


DUPLICATE_RECEIPT_KEYS_SQL = """
SELECT COD_NSU, count(*) AS receipts, count(DISTINCT DAT_RECEBIMENTO_ES) AS distinct_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT DAT_RECEBIMENTO_ES, STS_NF3E_SITUACAO
                   FROM receipt_index r2 WHERE r2.COD_NSU = r.COD_NSU)) AS exact_copies
FROM receipt_index r WHERE COD_NSU IS NOT NULL GROUP BY COD_NSU HAVING count(*) > 1
"""


# --- target ----------------------------------------------------------------------------------


def tax_totals_by_receipt_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tax report from the target: rows, keys and five tax sums per receipt month."""
    t = read_table(spark, root, "tax_totals").withColumn(
        "receipt_month", month_text(F.col(RECEIPT_TIME))
    )
    sums = ["VLR_TOT_NFE", "VLR_TOT_ICMS", "VLR_TOT_PIS", "VLR_TOT_COFINS", "VLR_IBS_TOTAL"]
    per_key = t.groupBy("receipt_month", KEY_COLUMN).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in sums]
    )
    out = per_key.groupBy("receipt_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        *[_money_sum(c).alias(a) for c, a in zip(
            sums, ["total_nfe", "total_icms", "total_pis", "total_cofins", "total_ibs"])],
    )
    return out


TAX_TOTALS_BY_RECEIPT_MONTH_SQL = """
SELECT strftime(DAT_RECEBIMENTO_ES, '%Y-%m') AS receipt_month, count(*) AS rows,
       count(DISTINCT ID_NF3E) AS keys,
       CAST(coalesce(sum(VLR_TOT_NFE), 0) AS DECIMAL(26,2)) AS total_nfe,
       CAST(coalesce(sum(VLR_TOT_ICMS), 0) AS DECIMAL(26,2)) AS total_icms,
       CAST(coalesce(sum(VLR_TOT_PIS), 0) AS DECIMAL(26,2)) AS total_pis,
       CAST(coalesce(sum(VLR_TOT_COFINS), 0) AS DECIMAL(26,2)) AS total_cofins,
       CAST(coalesce(sum(VLR_IBS_TOTAL), 0) AS DECIMAL(26,2)) AS total_ibs
FROM tax_totals GROUP BY 1
"""


def target_loads_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and receipt-time span written per load day."""
    t = read_table(spark, root, "tax_totals").withColumn("load_day", F.to_date(F.col(LOAD_TIME)))
    per_key = t.groupBy("load_day", KEY_COLUMN).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(RECEIPT_TIME).alias("lo"),
        F.max(RECEIPT_TIME).alias("hi"),
    )
    return per_key.groupBy("load_day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min("lo").alias("first_receipt"),
        F.max("hi").alias("last_receipt"),
    )


TARGET_LOADS_BY_DAY_SQL = """
SELECT CAST(DAT_ULT_ALTERACAO AS DATE) AS load_day, count(*) AS rows,
       count(DISTINCT ID_NF3E) AS keys, min(DAT_RECEBIMENTO_ES) AS first_receipt,
       max(DAT_RECEBIMENTO_ES) AS last_receipt
FROM tax_totals GROUP BY 1
"""


def with_repeated_keys(rows: DataFrame) -> DataFrame:
    """The rows whose key, which may be null, occurs more than once.

    The repeated keys are found by a scan of the key column alone and written. So Spark knows their
    size before it joins: it sends few keys to all tasks, and the other rows' amounts are never shuffled.
    """
    counted = rows.groupBy(F.col(KEY_COLUMN).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(counted.where(F.col("_rows") > 1).select("_key"), "repeated_keys")
    return rows.join(repeated, F.col(KEY_COLUMN).eqNullSafe(F.col("_key")), "left_semi")


def target_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys the target holds more than once; whether all their rows are identical."""
    t = with_repeated_keys(read_table(spark, root, "tax_totals"))
    versions = t.groupBy(*TARGET_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(KEY_COLUMN).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max(LOAD_TIME).alias("latest_load"),
    )
    return per_key.select(
        KEY_COLUMN, "rows", (F.col("_versions") == 1).alias("identical"), "latest_load"
    )


_ALL_TARGET = ", ".join(TARGET_COLUMNS)

TARGET_DUPLICATE_KEYS_SQL = f"""
SELECT ID_NF3E, sum(n) AS rows, count(*) = 1 AS identical, max(latest) AS latest_load
FROM (SELECT {_ALL_TARGET}, count(*) AS n, max(DAT_ULT_ALTERACAO) AS latest
      FROM tax_totals GROUP BY ALL)
GROUP BY ID_NF3E HAVING sum(n) > 1
"""


def latest_per_key(target: DataFrame) -> DataFrame:
    """One row per key: the last loaded, then latest received, then greatest amounts.

    The pick is the maximum of an ordered struct per key (nulls lowest), a partial aggregate
    that never gathers a key's rows into one task.
    """
    order = [LOAD_TIME, RECEIPT_TIME, *AMOUNT_COLUMNS]
    picked = target.groupBy(KEY_COLUMN).agg(F.max(F.struct(*order)).alias("_p"))
    return picked.select(KEY_COLUMN, *[F.col(f"_p.{c}").alias(c) for c in TARGET_COLUMNS[1:]])


def dedupe_target_latest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The target with one row per key, as :func:`latest_per_key` picks them.

    The cleaned table is written to ``out_path`` (default: a fresh work folder) and read back.
    """
    out = latest_per_key(read_table(spark, root, "tax_totals"))
    out_path = out_path or fresh_dir(spark, "deduped_target")
    out.write.parquet(out_path)
    return spark.read.parquet(out_path)


_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in [LOAD_TIME, RECEIPT_TIME, *AMOUNT_COLUMNS])

DEDUPE_TARGET_LATEST_SQL = f"""
SELECT {_ALL_TARGET} FROM (
  SELECT *, row_number() OVER (PARTITION BY ID_NF3E ORDER BY {_ORDER_DESC}) AS rn
  FROM tax_totals) WHERE rn = 1
"""


# --- staged ----------------------------------------------------------------------------------


CNPJ_PATH = "NF3eProc.NF3e.infNF3e.emit.CNPJ"
DH_EMI_PATH = "NF3eProc.NF3e.infNF3e.ide.dhEmi"


def _issuer_totals(spark: SparkSession, root: str) -> DataFrame:
    typed = keep_where(with_typing(flatten(staged(spark, root), cnpj=CNPJ_PATH)), "_typable")
    return typed.groupBy("cnpj").agg(
        _money_sum_of(F.col("_money_VLR_TOT_NFE")).alias("total_nfe"),
        _money_sum_of(F.col("_money_VLR_TOT_ICMS")).alias("total_icms"),
        F.count(F.lit(1)).alias("invoices"),
    ).select("cnpj", "invoices", "total_nfe", "total_icms")


def _money_sum_of(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


def tax_totals_by_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and sums of vNF and vICMS per issuer over typable staged invoices.

    One issuer may send a large share of all invoices; the partial aggregate folds its rows
    in every task before the shuffle, so the hot group costs one row per task.
    """
    return _issuer_totals(spark, root)


_TYPABLE_STAGED = (
    "(SELECT * FROM (SELECT _NSU AS ID_NF3E, "
    + ", ".join(f"{a.full_path} AS {a.column}" for a in AMOUNTS)
    + f", {CNPJ_PATH} AS cnpj, {DH_EMI_PATH} AS dhEmi FROM staged_invoices) f "
    + f"WHERE {sqlparts.ALL_VALID})"
)

TAX_TOTALS_BY_ISSUER_SQL = f"""
SELECT cnpj, count(*) AS invoices,
       CAST(coalesce(sum({sqlparts.money('VLR_TOT_NFE')}), 0) AS DECIMAL(26,2)) AS total_nfe,
       CAST(coalesce(sum({sqlparts.money('VLR_TOT_ICMS')}), 0) AS DECIMAL(26,2)) AS total_icms
FROM {_TYPABLE_STAGED} GROUP BY cnpj
"""


def top_issuers_by_total(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` issuers with the largest invoice total (ties: smaller CNPJ first).

    The issuer totals are one row per issuer; ``orderBy().limit()`` becomes a top-k that keeps
    only ``n`` rows per task before the final merge.
    """
    totals = _issuer_totals(spark, root).where(F.col("cnpj").isNotNull())
    top = totals.orderBy(F.col("total_nfe").desc(), F.col("cnpj").asc()).limit(n)
    ranked = top.select(
        "cnpj", "invoices", "total_nfe",
        F.row_number().over(Window.orderBy(F.col("total_nfe").desc(), F.col("cnpj").asc()))
        .cast("int").alias("rank"),
    )
    return ranked.select("rank", "cnpj", "invoices", "total_nfe")


TOP_ISSUERS_BY_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_nfe DESC, cnpj) AS INTEGER) AS rank,
       cnpj, invoices, total_nfe
FROM ({TAX_TOTALS_BY_ISSUER_SQL}) WHERE cnpj IS NOT NULL
ORDER BY total_nfe DESC, cnpj LIMIT 10
"""


def ibs_adoption_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of staged invoices per emission month that carry the IBS/CBS totals group."""
    s = staged(spark, root)
    dh = F.col("NF3eProc.NF3e.infNF3e.ide.dhEmi")
    month = F.when(F.length(dh) >= 7, F.substring(dh, 1, 7))
    out = s.groupBy(month.alias("emission_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("NF3eProc.NF3e.infNF3e.total.IBSCBSTot").isNotNull()).alias("with_ibs"),
    )
    return out.withColumn("share", F.col("with_ibs") / F.col("invoices"))


IBS_ADOPTION_BY_MONTH_SQL = """
SELECT CASE WHEN length(NF3eProc.NF3e.infNF3e.ide.dhEmi) >= 7
            THEN substr(NF3eProc.NF3e.infNF3e.ide.dhEmi, 1, 7) END AS emission_month,
       count(*) AS invoices,
       count(*) FILTER (WHERE NF3eProc.NF3e.infNF3e.total.IBSCBSTot IS NOT NULL) AS with_ibs,
       count(*) FILTER (WHERE NF3eProc.NF3e.infNF3e.total.IBSCBSTot IS NOT NULL) / count(*) AS share
FROM staged_invoices GROUP BY 1
"""


def duplicate_staged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys staged more than once: row count and number of distinct amount tuples."""
    flat = with_repeated_keys(flatten(staged(spark, root)).where(F.col(KEY_COLUMN).isNotNull()))
    versions = flat.groupBy(KEY_COLUMN, *AMOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(KEY_COLUMN).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )


DUPLICATE_STAGED_KEYS_SQL = f"""
SELECT ID_NF3E, sum(n) AS rows, count(*) AS versions
FROM (SELECT ID_NF3E, {sqlparts.AMOUNT_LIST}, count(*) AS n FROM {sqlparts.FLAT}
      WHERE ID_NF3E IS NOT NULL GROUP BY ALL)
GROUP BY ID_NF3E HAVING sum(n) > 1
"""


def unmatched_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Staged keys that have no receipt, with their staged row counts.

    Staged rows are counted per key first, so the anti-join sees one row per key.
    """
    per_key = (
        staged(spark, root)
        .select(F.col("_NSU").alias(KEY_COLUMN))
        .where(F.col(KEY_COLUMN).isNotNull())
        .groupBy(KEY_COLUMN)
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    keys = receipts(spark, root).select(F.col("COD_NSU"))
    return per_key.join(keys, per_key[KEY_COLUMN] == keys["COD_NSU"], "left_anti")


UNMATCHED_INVOICES_SQL = """
SELECT _NSU AS ID_NF3E, count(*) AS staged_rows FROM staged_invoices s
WHERE _NSU IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipt_index r WHERE r.COD_NSU = s._NSU)
GROUP BY 1
"""


def late_receipts(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Batch rows received more than thirty days after emission (emission converted to UTC)."""
    flat = flatten(staged(spark, root), _dh=DH_EMI_PATH)
    pairs = enrich(conform(flat), receipts(spark, root))
    emitted = pairs.select(
        KEY_COLUMN, emitted_utc(F.col("_dh")).alias("emitted"), F.col(RECEIPT_TIME).alias("received")
    ).where(F.col("emitted").isNotNull())
    late = emitted.where(F.col("received") > F.col("emitted") + F.expr("INTERVAL 30 DAYS"))
    return late.select(
        KEY_COLUMN, "emitted", "received",
        F.expr("CAST(timestampdiff(DAY, emitted, received) AS INT)").alias("lag_days"),
    )


_EMITTED_SQL = """CASE WHEN regexp_full_match(dhEmi,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
  THEN TRY_STRPTIME(substr(dhEmi, 1, 19), '%Y-%m-%dT%H:%M:%S')
       - (CASE WHEN substr(dhEmi, 20, 1) = '-' THEN -1 ELSE 1 END)
         * (CAST(substr(dhEmi, 21, 2) AS INTEGER) * INTERVAL 1 HOUR
            + CAST(substr(dhEmi, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE) END"""

LATE_RECEIPTS_SQL = f"""
SELECT ID_NF3E, emitted, received,
       CAST(floor(epoch(received - emitted) / 86400) AS INTEGER) AS lag_days
FROM (SELECT t.ID_NF3E, {_EMITTED_SQL} AS emitted, r.DAT_RECEBIMENTO_ES AS received
      FROM {_TYPABLE_STAGED} t JOIN receipt_index r ON t.ID_NF3E = r.COD_NSU)
WHERE emitted IS NOT NULL AND received > emitted + INTERVAL 30 DAYS
"""


def amount_failures_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per amount column: invalid staged cells and distinct invalid texts.

    Built on the same cell test as the row quarantine; cells are unpivoted inside the scan's
    stage and only failing ones are aggregated (two-level, so a column with many failures is
    pre-aggregated per task).
    """
    from fiscalflow.operators.conform import amount_failures

    cells = amount_failures(flatten(staged(spark, root)))
    per_text = cells.groupBy("column", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("invalid_cells"),
        F.count(F.lit(1)).alias("distinct_texts"),
    )


AMOUNT_FAILURES_BY_COLUMN_SQL = f"""
SELECT "column", count(*) AS invalid_cells, count(DISTINCT raw) AS distinct_texts
FROM ({AMOUNT_PARSE_FAILURES_SQL}) GROUP BY 1
"""


def receipt_lag_by_emission_month(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Per emission month of the received batch: how long receipts trail emission (UTC).

    Lags are exact microsecond counts: least, greatest and total (the mean is total divided by
    receipts), plus how many receipts come more than thirty days after emission.
    """
    flat = flatten(staged(spark, root), _dh=DH_EMI_PATH)
    pairs = enrich(conform(flat), receipts(spark, root))
    lag = pairs.select(
        F.substring(F.col("_dh"), 1, 7).alias("emission_month"),
        emitted_utc(F.col("_dh")).alias("emitted"),
        F.col(RECEIPT_TIME).alias("received"),
    ).where(F.col("emitted").isNotNull() & F.col("received").isNotNull())
    lag = lag.withColumn("_us", F.expr("timestampdiff(MICROSECOND, emitted, received)"))
    return lag.groupBy("emission_month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min("_us").alias("min_lag_us"),
        F.max("_us").alias("max_lag_us"),
        F.sum(F.col("_us").cast("decimal(38,0)")).alias("total_lag_us"),
        F.count_if(F.col("received") > F.col("emitted") + F.expr("INTERVAL 30 DAYS")).alias("late"),
    )


RECEIPT_LAG_BY_EMISSION_MONTH_SQL = f"""
SELECT substr(dhEmi, 1, 7) AS emission_month, count(*) AS receipts,
       min(us) AS min_lag_us, max(us) AS max_lag_us, CAST(sum(us) AS DECIMAL(38,0)) AS total_lag_us,
       count(*) FILTER (WHERE received > emitted + INTERVAL 30 DAYS) AS late
FROM (SELECT dhEmi, emitted, received, epoch_us(received) - epoch_us(emitted) AS us
      FROM (SELECT t.dhEmi, {_EMITTED_SQL} AS emitted, r.DAT_RECEBIMENTO_ES AS received
            FROM {_TYPABLE_STAGED} t JOIN receipt_index r ON t.ID_NF3E = r.COD_NSU)
      WHERE emitted IS NOT NULL AND received IS NOT NULL)
GROUP BY 1
"""
