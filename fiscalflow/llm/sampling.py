"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows: those with the smallest hash of column ``key``.

    The hash that bounds them is found on the key alone, so the other columns are read for
    sampled rows only. Rows with equal keys hash alike; the limit cuts them.
    """
    place = F.xxhash64(key)
    last = rows.select(place.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.where(place <= F.lit(last)).limit(size)


def shares(counts: dict[str, int], size: int) -> dict[str, int]:
    """Deal ``size`` rows evenly over groups; what small groups lack goes to the larger ones.

    Each group gets one row at least, also where there are more groups than ``size``.
    """
    found = {}
    for n, (group, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        found[group] = min(count, max(1, size // (len(counts) - n)))
        size -= found[group]
    return found


def sample_of_each(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """At most ``size`` rows, dealt over all values of ``group`` by ``shares``.

    A group's rows are those with the smallest hash of column ``key``. Counts give a bound that few
    more than the wanted hashes stay under, so only those rows are ordered. No ``group`` may be null.
    """
    place = F.xxhash64(key)
    found = rows.groupBy(group).agg(F.count("*").alias("n"), F.min(place).alias("least")).collect()
    wanted = shares({row[group]: row.n for row in found}, size)
    bounds = []
    for row in found:
        part = (2 * wanted[row[group]] + 50) / row.n
        last = 2**63 - 1 if part >= 1 else max(row.least, int(part * 2**64) - 2**63)
        bounds.append((row[group], wanted[row[group]], last))
    limits = rows.sparkSession.createDataFrame(bounds, "name string, wanted long, last long")
    near = rows.join(F.broadcast(limits), (F.col(group) == F.col("name")) & (place <= F.col("last")))
    # The constant bound lets Spark drop rows before it brings a group together.
    rank = F.row_number().over(Window.partitionBy(group).orderBy(place))
    ranked = near.withColumn("rank", rank).where((F.col("rank") <= max(size, 1)) & (F.col("rank") <= F.col("wanted")))
    return ranked.select(*rows.columns)


def remainder(key: str, of: int) -> Column:
    """crc32 of the key as text, modulo ``of``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % of
