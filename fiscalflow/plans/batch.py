"""The load batch: staged invoices flattened, typed, stamped and joined to their receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import (
    AMOUNT_COLUMNS,
    AMOUNTS,
    KEY_COLUMN,
    LOAD_TIME,
    RECEIPT_TIME,
    TARGET_COLUMNS,
    TOTAL_PREFIX,
)
from fiscalflow.functions.text import timestamp_text
from fiscalflow.operators.bounds import bounds_frame
from fiscalflow.operators.conform import amount_failures, conform, conform_and_quarantine
from fiscalflow.operators.enrich import enrich
from fiscalflow.operators.flatten import flatten, stamp
from fiscalflow.plans import params, sqlparts
from fiscalflow.session import fresh_dir, read_table, table_path
from fiscalflow.sources.staged import read_index, read_staged, scan_staged_leaves


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_staged(spark, table_path(root, "staged_invoices"))


def receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_index(spark, table_path(root, "receipt_index"))


def typed_batch(staged_rows: DataFrame, index: DataFrame, as_of=params.AS_OF,
                quarantine_path: str | None = None, quarantine_mode: str = "append") -> DataFrame:
    """Typed, stamped batch in target column order from any staged rows and receipt index.

    With ``quarantine_path`` the staged rows that cannot be typed (null key or an invalid
    amount) are appended there as flattened text; the typing then runs once and is shared by
    the quarantine and the batch.
    """
    return typed_rows(flatten(staged_rows), index, as_of, quarantine_path, quarantine_mode)


def typed_rows(flat: DataFrame, index: DataFrame, as_of=params.AS_OF, quarantine_path: str | None = None,
               quarantine_mode: str = "append") -> DataFrame:
    """:func:`typed_batch` from rows that are flattened already."""
    if quarantine_path is None:
        typed = conform(flat)
    else:
        typed = conform_and_quarantine(flat, quarantine_path, quarantine_mode)
    joined = enrich(typed, index)
    return stamp(joined, as_of).select(*TARGET_COLUMNS)


# --- queries -------------------------------------------------------------------------------


def scan_staged_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The staged key and the 24 amount leaves read with a declared schema."""
    return scan_staged_leaves(staged(spark, root))


SCAN_STAGED_INVOICES_SQL = "SELECT _NSU AS NSU, " + ", ".join(
    f"{TOTAL_PREFIX}.{a.path} AS {a.leaf}" for a in AMOUNTS
) + " FROM staged_invoices"


def scan_receipt_index(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every receipt-index dataset matching ``pattern`` (default: ``receipt_index*``)."""
    return read_index(spark, pattern or f"{root.rstrip('/')}/receipt_index*.parquet")


SCAN_RECEIPT_INDEX_SQL = "SELECT COD_NSU, DAT_RECEBIMENTO_ES, STS_NF3E_SITUACAO FROM receipt_index"


def flatten_tax_totals(spark: SparkSession, root: str) -> DataFrame:
    """Key and 24 amounts per staged row as target-named text columns."""
    return flatten(staged(spark, root))


FLATTEN_TAX_TOTALS_SQL = f"SELECT * FROM {sqlparts.FLAT}"


def conform_tax_totals(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Flattened totals with target types; rows that cannot be typed are written aside.

    The quarantine goes to ``quarantine_path``, or to a fresh folder of the shared work folder.
    """
    flat = flatten(staged(spark, root))
    return conform_and_quarantine(flat, quarantine_path or fresh_dir(spark, "quarantine"))


CONFORM_TAX_TOTALS_SQL = f"SELECT * FROM {sqlparts.TYPED}"


def amount_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every staged amount cell whose text cannot become money, with the raw text."""
    return amount_failures(flatten(staged(spark, root)))


AMOUNT_PARSE_FAILURES_SQL = "SELECT ID_NF3E, col AS \"column\", raw FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT ID_NF3E, '{c}' AS col, {c} AS raw FROM {sqlparts.FLAT} WHERE NOT {sqlparts.valid(c)}"
    for c in AMOUNT_COLUMNS
) + ")"


def enrich_with_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Flattened text totals joined to their receipt times."""
    return enrich(flatten(staged(spark, root)), receipts(spark, root))


ENRICH_WITH_RECEIPTS_SQL = (
    f"SELECT f.*, r.DAT_RECEBIMENTO_ES FROM {sqlparts.FLAT} f "
    "JOIN receipt_index r ON f.ID_NF3E = r.COD_NSU"
)


def received_totals(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Typed totals and receipt time of every received, typable staged invoice, as a lazy plan."""
    return typed_batch(staged(spark, root), receipts(spark, root), as_of)


def typed_tax_totals(spark: SparkSession, root: str, as_of=params.AS_OF, quarantine_path: str | None = None) -> DataFrame:
    """Flagship batch: :func:`received_totals`, with the staged rows that cannot be typed set aside.

    They go to ``quarantine_path``, or to a fresh folder of the shared work folder.
    """
    return typed_batch(staged(spark, root), receipts(spark, root), as_of, quarantine_path or fresh_dir(spark, "quarantine"))


TYPED_TAX_TOTALS_SQL = f"SELECT * FROM {sqlparts.batch(params.AS_OF)}"


def stamp_load_time(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Key and load stamp per flattened row; one stamp for the whole run."""
    return stamp(flatten(staged(spark, root)), as_of).select(KEY_COLUMN, LOAD_TIME)


STAMP_LOAD_TIME_SQL = (
    f"SELECT _NSU AS ID_NF3E, TIMESTAMP '{params.AS_OF}' AS DAT_ULT_ALTERACAO FROM staged_invoices"
)


def batch_bounds(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Least and greatest receipt time of the batch, its rows and null times, in one pass."""
    return bounds_frame(received_totals(spark, root, as_of))


BATCH_BOUNDS_SQL = (
    "SELECT min(DAT_RECEBIMENTO_ES) AS lo, max(DAT_RECEBIMENTO_ES) AS hi, count(*) AS rows, "
    "count(*) FILTER (WHERE DAT_RECEBIMENTO_ES IS NULL) AS null_times "
    f"FROM {sqlparts.batch(params.AS_OF)}"
)


def batch_has_rows(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """One row: whether the joined batch has at least one row.

    ``limit(1)`` lets Spark stop scanning as soon as one joined row exists.
    """
    batch = received_totals(spark, root, as_of)
    probe = batch.select(F.lit(1).alias("one")).limit(1)
    return probe.agg((F.count(F.lit(1)) > 0).alias("has_rows"))


BATCH_HAS_ROWS_SQL = f"SELECT count(*) > 0 AS has_rows FROM {sqlparts.batch(params.AS_OF)}"


def timestamp_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Receipt times rendered as bound text and read back, fraction kept."""
    target = read_table(spark, root, "tax_totals").where(F.col(RECEIPT_TIME).isNotNull())
    text = timestamp_text(F.col(RECEIPT_TIME))
    return target.select(
        F.col(KEY_COLUMN),
        F.col(RECEIPT_TIME).alias("ts"),
        text.alias("text"),
        text.cast("timestamp_ntz").alias("back"),
    )


TIMESTAMP_TEXT_ROUNDTRIP_SQL = """
SELECT ID_NF3E, DAT_RECEBIMENTO_ES AS ts,
  strftime(DAT_RECEBIMENTO_ES, '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN microsecond(DAT_RECEBIMENTO_ES) % 1000000 = 0 THEN ''
       ELSE '.' || rtrim(lpad(CAST(microsecond(DAT_RECEBIMENTO_ES) % 1000000 AS VARCHAR), 6, '0'), '0')
  END AS text,
  DAT_RECEBIMENTO_ES AS back
FROM tax_totals WHERE DAT_RECEBIMENTO_ES IS NOT NULL
"""


def _field_type(schema, path: str):
    """Type of a dotted path in a schema, or None when a segment is missing."""
    from pyspark.sql import types as T

    current = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def staged_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the staged data carries every path of the field map, and each leaf's type.

    Checked from the Parquet footers before a load, so a missing path is reported up front
    instead of failing the projection mid-run.
    """
    from fiscalflow.fieldmap import KEY_SOURCE

    # Files staged before a group existed lack it; the merged schema holds what any file has.
    schema = spark.read.option("mergeSchema", True).parquet(table_path(root, "staged_invoices")).schema
    entries = [(KEY_COLUMN, KEY_SOURCE)] + [(a.column, a.full_path) for a in AMOUNTS]
    rows = []
    for column, path in entries:
        dtype = _field_type(schema, path)
        rows.append((column, path, dtype is not None, dtype.simpleString() if dtype else None))
    return spark.createDataFrame(rows, "column string, path string, present boolean, leaf_type string")
