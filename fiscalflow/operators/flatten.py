"""Flatten nested staged invoices into target-named columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNTS, KEY_COLUMN, KEY_SOURCE, LOAD_TIME


def flatten(staged: DataFrame, **extra: str) -> DataFrame:
    """One row per staged row: ``ID_NF3E`` and the 24 amounts as text, unchanged.

    ``extra`` adds more columns by name from dotted source paths (e.g. the issuer id). A leaf
    below a null group is null. This is a single projection, so Catalyst prunes the scan to
    the key and the selected leaves.
    """
    return staged.select(
        F.col(KEY_SOURCE).alias(KEY_COLUMN),
        *[F.col(a.full_path).alias(a.column) for a in AMOUNTS],
        *[F.col(path).alias(name) for name, path in extra.items()],
    )


def as_of_literal(as_of: str | dt.datetime | None = None):
    """A ``timestamp_ntz`` literal for a load time; ``None`` means the run's start time."""
    if as_of is None:
        as_of = run_start_time()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(as_of).cast("timestamp_ntz")


def stamp(df: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Add ``DAT_ULT_ALTERACAO``: one load time for every row of the run.

    Without an explicit value, the time is taken once on the driver when the job is built and
    placed in the plan as a literal, so every action and every row carries the same stamp.
    """
    return df.withColumn(LOAD_TIME, as_of_literal(as_of))


def run_start_time() -> dt.datetime:
    """Wall-clock time (UTC, no zone) when a run starts."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
