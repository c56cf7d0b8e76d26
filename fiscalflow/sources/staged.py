"""Scans of staged invoices and receipt indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNTS, KEY_SOURCE, staged_schema


def read_staged(spark: SparkSession, path: str, with_header: bool = True) -> DataFrame:
    """Scan staged nested invoices with the declared schema.

    Only declared fields are read (nested column pruning narrows the scan further to the leaves a
    query selects); a declared field missing from a file reads as null.
    """
    return spark.read.schema(staged_schema(with_header)).parquet(path)


def scan_staged_leaves(staged: DataFrame) -> DataFrame:
    """The key (as ``NSU``) and the 24 amount leaves under ``total``, text unchanged."""
    return staged.select(
        F.col(KEY_SOURCE).alias("NSU"),
        *[F.col(a.full_path).alias(a.leaf) for a in AMOUNTS],
    )


def read_index(spark: SparkSession, pattern: str) -> DataFrame:
    """Every receipt-index dataset matching a path pattern, as one table with repeats kept."""
    return spark.read.parquet(pattern).select("COD_NSU", "DAT_RECEBIMENTO_ES", "STS_NF3E_SITUACAO")
