"""How far the migration has come: where invoices are, what differs, and what keeps failing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, KEY_COLUMN, MONEY
from fiscalflow.functions.text import error_text
from fiscalflow.operators.conform import OK, with_typing
from fiscalflow.operators.flatten import flatten
from fiscalflow.plans import merge, params, sqlparts
from fiscalflow.plans.batch import receipts, staged, received_totals
from fiscalflow.plans.documents import parsed_members
from fiscalflow.plans.ledger import ledger_table
from fiscalflow.plans.reports import CNPJ_PATH, DEDUPE_TARGET_LATEST_SQL, SUM_TYPE, latest_per_key
from fiscalflow.session import read_table

CUF_PATH = "NF3eProc.NF3e.infNF3e.ide.cUF"


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)


# --- where every invoice is ------------------------------------------------------------------


def trace_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice key: its rows at each stage of the migration, and what it waits for.

    All stages are unioned as (key, stage) pairs and counted in one aggregate, so a key with
    very many rows is folded in each task before the shuffle. A key waits for the first step
    that is missing: ``correction`` means that every staged version has an amount that is no
    money, ``document`` that only a receipt is known.
    """
    typed = with_typing(flatten(staged(spark, root)))
    stages = {
        "source_docs": read_table(spark, root, "source_xml").select(F.col("nsu").alias("k")),
        "archived_docs": parsed_members(spark, root).where("reason IS NULL").select(F.col("NSU").alias("k")),
        "staged_docs": typed.select(F.col(KEY_COLUMN).alias("k"), F.col(OK).alias("ok")),
        "receipts": receipts(spark, root).select(F.col("COD_NSU").alias("k")),
        "target_rows": read_table(spark, root, "tax_totals").select(F.col(KEY_COLUMN).alias("k")),
    }
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (df.withColumn("stage", F.lit(name)) for name, df in stages.items()),
    )
    counted = rows.where("k IS NOT NULL").groupBy(F.col("k").cast("bigint").alias(KEY_COLUMN)).agg(
        *(F.count_if(F.col("stage") == name).alias(name) for name in stages),
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("typable"),
    )
    waits_for = (
        F.when(F.col("target_rows") > 0, "nothing")
        .when(F.col("typable") & (F.col("receipts") > 0), "load")
        .when(F.col("typable"), "receipt")
        .when(F.col("staged_docs") > 0, "correction")
        .when(F.col("archived_docs") > 0, "staging")
        .when(F.col("source_docs") > 0, "extraction")
        .otherwise("document")
    )
    return counted.select(KEY_COLUMN, *stages, waits_for.alias("waits_for"))


# --- documents against target ----------------------------------------------------------------


def migration_control_totals(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Per amount column: its sum over documents and target, and how many invoices differ.

    Documents and target count once per key. Sums and differences cover the keys on both sides;
    document keys that the target lacks are counted apart.
    """
    documents = merge.pick_per_key(received_totals(spark, root, as_of)).alias("d")
    target = latest_per_key(read_table(spark, root, "tax_totals")).alias("t")
    pairs = documents.join(target, F.col(f"d.{KEY_COLUMN}") == F.col(f"t.{KEY_COLUMN}"), "left")
    found = F.col(f"t.{KEY_COLUMN}").isNotNull()

    def cells(documented, loaded, matched: Column) -> Column:
        return F.inline(F.array(*(
            F.struct(F.lit(c).alias("column"), documented(c).alias("d"), loaded(c).alias("t"), matched.alias("found"))
            for c in AMOUNT_COLUMNS
        )))

    # One empty cell per column keeps columns in the result when there is nothing to compare.
    none = lambda c: F.lit(None).cast(MONEY)
    rows = pairs.select(cells(lambda c: F.col(f"d.{c}"), lambda c: F.col(f"t.{c}"), found)).union(
        spark.range(1).select(cells(none, none, F.lit(None).cast("boolean")))
    )
    return rows.groupBy("column").agg(
        _total(F.when(F.col("found"), F.col("d"))).alias("documents_total"),
        _total(F.when(F.col("found"), F.col("t"))).alias("target_total"),
        F.count_if(F.col("found") & ~F.col("d").eqNullSafe(F.col("t"))).alias("differing_keys"),
        F.count_if(~F.col("found")).alias("missing_keys"),
        _total(F.when(~F.col("found"), F.col("d"))).alias("missing_total"),
    )


MIGRATION_CONTROL_TOTALS_SQL = f"""
WITH b AS {sqlparts.batch(params.AS_OF)},
d AS (SELECT * FROM b QUALIFY row_number() OVER (
  PARTITION BY ID_NF3E ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in merge.WIN_ORDER)}) = 1),
t AS ({DEDUPE_TARGET_LATEST_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
  CAST(coalesce(sum(d.{c}) FILTER (t.ID_NF3E IS NOT NULL), 0) AS DECIMAL(26,2)) AS documents_total,
  CAST(coalesce(sum(t.{c}), 0) AS DECIMAL(26,2)) AS target_total,
  count(*) FILTER (t.ID_NF3E IS NOT NULL AND d.{c} IS DISTINCT FROM t.{c}) AS differing_keys,
  count(*) FILTER (t.ID_NF3E IS NULL) AS missing_keys,
  CAST(coalesce(sum(d.{c}) FILTER (t.ID_NF3E IS NULL), 0) AS DECIMAL(26,2)) AS missing_total
FROM d LEFT JOIN t ON d.ID_NF3E = t.ID_NF3E"""
    for c in AMOUNT_COLUMNS
)


# --- taxes by state --------------------------------------------------------------------------

STATE_SUMS = {
    "total_nfe": "VLR_TOT_NFE",
    "total_icms": "VLR_TOT_ICMS",
    "total_icms_st": "VLR_TOT_ICMS_ST",
    "total_fcp": "VLR_TOT_FCP",
    "total_ibs_uf": "VLR_IBS_UF_TOTAL",
}


def state_tax_report(spark: SparkSession, root: str) -> DataFrame:
    """Taxes of the loaded invoices by issuer, by state and in total (column ``level``).

    State and issuer come from the staged documents; where versions of an invoice disagree, the
    greatest pair counts, and invoices without a document form a group of their own. States and
    the total add up the issuers' rows, not the invoices again.
    """
    invoices = latest_per_key(read_table(spark, root, "tax_totals"))
    origin = (
        staged(spark, root)
        .groupBy(F.col("_NSU").alias(KEY_COLUMN))
        .agg(F.max(F.struct(F.col(CUF_PATH).alias("cuf"), F.col(CNPJ_PATH).alias("cnpj"))).alias("origin"))
    )
    issuers = invoices.join(origin, KEY_COLUMN, "left").groupBy("origin.cuf", "origin.cnpj").agg(
        F.count("*").alias("invoices"), *(_total(column).alias(name) for name, column in STATE_SUMS.items())
    )
    sums = [F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"), *(_total(name).alias(name) for name in STATE_SUMS)]
    nothing = F.lit(None).cast("string")
    levels = {
        "issuer": issuers,
        "state": issuers.groupBy("cuf").agg(*sums).withColumn("cnpj", nothing),
        "total": issuers.agg(*sums).withColumns({"cuf": nothing, "cnpj": nothing}),
    }
    return reduce(
        DataFrame.union,
        (df.select(F.lit(level).alias("level"), "cuf", "cnpj", "invoices", *STATE_SUMS) for level, df in levels.items()),
    )


STATE_TAX_REPORT_SQL = f"""
WITH o AS (SELECT _NSU AS k, {CUF_PATH} AS cuf, {CNPJ_PATH} AS cnpj FROM staged_invoices
  QUALIFY row_number() OVER (PARTITION BY _NSU ORDER BY cuf DESC NULLS LAST, cnpj DESC NULLS LAST) = 1),
i AS (SELECT t.*, o.cuf, o.cnpj FROM ({DEDUPE_TARGET_LATEST_SQL}) t LEFT JOIN o ON t.ID_NF3E = o.k)
SELECT CASE grouping(cuf, cnpj) WHEN 0 THEN 'issuer' WHEN 1 THEN 'state' ELSE 'total' END AS level, cuf, cnpj,
  count(*) AS invoices,
  {", ".join(f"CAST(coalesce(sum({c}), 0) AS DECIMAL(26,2)) AS {name}" for name, c in STATE_SUMS.items())}
FROM i GROUP BY ROLLUP (cuf, cnpj)
"""


# --- failures --------------------------------------------------------------------------------


def failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Failures by cause, those recorded in the ledger and those not yet recorded.

    A cause is the first line of the error text with numbers replaced by ``#`` and white space
    evened out, so that the same error about another key or row count is the same cause.
    """
    recorded = ledger_table(spark, root).where("sts_rotina = 2").select(
        "cod_rotina", F.col("run_ts").alias("at"), F.col("dsc_erro").alias("text"), F.lit(True).alias("recorded")
    )
    fresh = read_table(spark, root, "run_errors").select(
        "cod_rotina", "failed_at", error_text(F.col("log_name"), F.col("message")), F.lit(False)
    )
    line = F.regexp_replace(F.substring_index("text", "\n", 1), "[0-9]+", "#")
    cause = F.btrim(F.regexp_replace(line, r"[ \t\r]+", " "), F.lit(" "))
    return recorded.union(fresh).groupBy(cause.alias("cause")).agg(
        F.count("*").alias("failures"),
        F.count_if("recorded").alias("recorded"),
        F.count_distinct("cod_rotina").alias("routines"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )


FAILURE_CAUSES_SQL = r"""
WITH f AS (
  SELECT cod_rotina, run_ts AS seen, dsc_erro AS text, true AS recorded FROM run_ledger WHERE sts_rotina = 2
  UNION ALL
  SELECT cod_rotina, failed_at, log_name || ' - ' || replace(replace(message, '''', '´'), '"', '¨'), false
  FROM run_errors)
SELECT trim(regexp_replace(regexp_replace(split_part(text, chr(10), 1), '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS cause,
  count(*) AS failures, count(*) FILTER (recorded) AS recorded, count(DISTINCT cod_rotina) AS routines,
  min(seen) AS first_seen, max(seen) AS last_seen
FROM f GROUP BY 1
"""
