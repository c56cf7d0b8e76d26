"""One-pass statistics of a load batch: row count, null receipt times and time bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.fieldmap import RECEIPT_TIME


def bounds_frame(batch: DataFrame, ts: str = RECEIPT_TIME) -> DataFrame:
    """One row: ``lo``/``hi`` = least/greatest non-null time, ``rows``, ``null_times``.

    A global aggregate: each task combines its partition, then one tiny final merge.
    """
    return batch.agg(
        F.min(ts).alias("lo"),
        F.max(ts).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ts).isNull()).alias("null_times"),
    )


@dataclass(frozen=True)
class BatchStats:
    """Driver-side copy of :func:`bounds_frame`; a single row, so its size is fixed."""

    rows: int
    null_times: int
    lo: object
    hi: object

    @property
    def has_rows(self) -> bool:
        return self.rows > 0

    @property
    def lo_text(self) -> str | None:
        return None if self.lo is None else self.lo.isoformat(sep=" ")

    @property
    def hi_text(self) -> str | None:
        return None if self.hi is None else self.hi.isoformat(sep=" ")


def batch_stats(batch: DataFrame, ts: str = RECEIPT_TIME) -> BatchStats:
    """Compute count, null count and bounds of the batch with one action."""
    row = bounds_frame(batch, ts).collect()[0]
    return BatchStats(int(row["rows"]), int(row["null_times"]), row["lo"], row["hi"])


def observed_stats(batch: DataFrame, ts: str = RECEIPT_TIME):
    """``(observed batch, Observation)``: the statistics are gathered while the batch is written.

    Attach the returned frame to the write that materializes the batch; after that action
    :func:`stats_of` reads count, null times and bounds without another pass.
    """
    from pyspark.sql import Observation

    obs = Observation("batch_stats")
    observed = batch.observe(
        obs,
        F.min(ts).alias("lo"),
        F.max(ts).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ts).isNull()).alias("null_times"),
    )
    return observed, obs


def stats_of(obs) -> BatchStats:
    got = obs.get
    return BatchStats(int(got["rows"]), int(got["null_times"]), got["lo"], got["hi"])
