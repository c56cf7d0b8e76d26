"""Streaming jobs over the named tables, run until every available file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_SOURCE, staged_schema
from fiscalflow.plans import params
from fiscalflow.plans.batch import receipts
from fiscalflow.plans.merge import UPSERT_TAX_TOTALS_SQL
from fiscalflow.session import fresh_dir, read_table
from fiscalflow.sources.xml import leaf_columns
from fiscalflow.streaming import file_stream
from fiscalflow.streaming import archives as archive_stream
from fiscalflow.streaming import receipts as receipt_stream
from fiscalflow.streaming import staged_upsert


def _pattern(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}*.parquet"


def stream_receipt_counts_by_day(spark: SparkSession, root: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts and distinct keys per receipt day, kept current as receipt files arrive."""
    schema = read_table(spark, root, "receipt_index").schema
    stream = file_stream(spark, _pattern(root, "receipt_index"), schema, max_files_per_trigger)
    return receipt_stream.update_receipt_counts(stream, out_dir or fresh_dir(spark, "receipt_counts"))


STREAM_RECEIPT_COUNTS_BY_DAY_SQL = """
SELECT CAST(DAT_RECEBIMENTO_ES AS DATE) AS receipt_day, count(*) AS receipts,
       count(DISTINCT COD_NSU) AS keys
FROM receipt_index GROUP BY 1
"""


def stream_archives_to_staged(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage archives as they arrive; return the staged documents as flat rows."""
    out_dir = out_dir or fresh_dir(spark, "archive_stream")
    schema = read_table(spark, root, "archive_blobs").schema
    stream = file_stream(spark, _pattern(root, "archive_blobs"), schema, max_files_per_trigger)
    archive_stream.stage_archive_stream(stream, out_dir)
    staged = archive_stream.read_staged(spark, out_dir)
    return staged.select(F.col(KEY_SOURCE).alias("NSU"), *leaf_columns(doc=None))


def stream_staged_upsert(spark: SparkSession, root: str, as_of=params.AS_OF,
                         out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge staged invoice files into the target by key as they arrive; return the target."""
    out_dir = out_dir or fresh_dir(spark, "staged_merge")
    staged_upsert.start_target(read_table(spark, root, "tax_totals"), out_dir)
    stream = file_stream(spark, _pattern(root, "staged_invoices"), staged_schema(),
                         max_files_per_trigger)
    return staged_upsert.merge_staged_stream(stream, receipts(spark, root), out_dir, as_of)


STREAM_STAGED_UPSERT_SQL = UPSERT_TAX_TOTALS_SQL
