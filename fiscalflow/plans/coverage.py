"""Which key ranges the loads have covered, and what the target lacks there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN
from fiscalflow.functions.text import is_key_bound
from fiscalflow.operators import ledger as ledger_ops
from fiscalflow.plans import params
from fiscalflow.session import read_table

# Keys are looked up in order within blocks of so many, and block by block beyond them.
BLOCK_BITS = 20


def covering_loads(ledger: DataFrame) -> DataFrame:
    """``lo``, ``hi`` and ``run_ts`` of the succeeded loads that replaced a key range ``(lo, hi]``."""
    initial, final = F.col("cod_chave_inicial"), F.col("cod_chave_final")
    own = (F.col("cod_rotina") == params.ROUTINE) & (F.col("sts_rotina") == ledger_ops.SUCCEEDED)
    keyed = F.col("tip_execucao").isin(*params.KEY_RANGE_MODES) & is_key_bound(initial) & is_key_bound(final)
    bounds = ledger.where(own & keyed).select(
        initial.try_cast("bigint").alias("lo"), final.try_cast("bigint").alias("hi"), "run_ts"
    )
    return bounds.where("lo < hi")


def ranges_between(loads: DataFrame) -> DataFrame:
    """The ranges ``(key_from, key_to]`` that the loads' bounds cut the keys into, open at both ends.

    The ledger's bounds, at most two per run, are put in order by one task.
    """
    bounds = loads.select(F.explode(F.array("lo", "hi")).alias("key_to")).distinct()
    last = bounds.agg(F.lit(None).cast("bigint").alias("key_to"))
    order = Window.orderBy(F.col("key_to").asc_nulls_last())
    return bounds.unionByName(last).select(F.lag("key_to").over(order).alias("key_from"), "key_to")


def blocks_within(spans: DataFrame) -> DataFrame:
    """Cut each range ``(lo, hi]`` into blocks of 1, 2, 4, ... keys that lie side by side, at most two of each size.

    Returns ``size``, ``block`` and the other columns. Key k lies in block ``(k - 1) >> size`` of each size.
    """
    # Key k has place k - 1, so a range covers the places from lo on and before hi. The blocks that lie
    # in it whole are those from ``first`` on and before ``end``.
    others = [name for name in spans.columns if name not in ("lo", "hi")]
    sized = spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("size")).select(
        "size", *others, F.expr("shiftright(hi, size)").alias("end"),
        F.expr("shiftright(lo, size) + if((lo & (shiftleft(1L, size) - 1)) = 0, 0, 1)").alias("first"),
    )
    odd = lambda name: F.col(name).bitwiseAND(1) == 1
    ends = F.array(F.when(odd("first"), F.col("first")), F.when(odd("end"), F.col("end") - 1))
    return sized.where("first < end").select("size", *others, F.explode(F.array_compact(ends)).alias("block"))


def blocks_around(points: DataFrame, key: str) -> DataFrame:
    """Each row once per block size, with the ``size`` and ``block`` that its ``key`` lies in."""
    sized = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("size"))
    return sized.withColumn("block", F.expr(f"shiftright({key} - 1, size)"))


def loads_over(ranges: DataFrame, loads: DataFrame) -> DataFrame:
    """Per covered range, by ``key_to``: the number of loads over it and the last one's time.

    The last key of a range lies in one block of each size, and at most one of them is a block of a given
    load. So ranges meet loads by equal blocks, however many loads overlap.
    """
    blocks = blocks_within(loads.select("lo", "hi", "run_ts"))
    per_block = blocks.groupBy("size", "block").agg(F.count("*").alias("loads"), F.max("run_ts").alias("last_load"))
    points = ranges.where("key_to IS NOT NULL").select("key_to")
    return (
        blocks_around(points, "key_to")
        .join(per_block, ["size", "block"])
        .groupBy("key_to")
        .agg(F.sum("loads").alias("loads"), F.max("last_load").alias("last_load"))
    )


def keys_by_range(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count distinct ``key`` and ``missing`` ones per range, by ``key_to``.

    A key's range ends at the next bound. It is found by going through keys and bounds from the greatest
    down, first within blocks of 2^20 keys and then, for keys with no bound after them in their block, over
    one row per block. Keys are numbered in sequence, so there are few blocks.
    """
    block = F.expr(f"shiftright(key, {BLOCK_BITS})").alias("block")
    bounds = ranges.where("key_to IS NOT NULL").select(F.col("key_to").alias("key"), F.col("key_to").alias("bound"), block)
    none = F.lit(None).cast("bigint")
    one = keys.select("key", none.alias("bound"), block, F.lit(1).alias("n"), F.col("missing").cast("int").alias("missing"))
    rows = one.unionByName(bounds.withColumns({"n": F.lit(0), "missing": F.lit(0)}))
    # The last bound met so far is carried on. Looking ahead instead would read the rest of the block for each row.
    met = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = met(Window.partitionBy("block").orderBy(F.desc("key"), F.col("bound").desc_nulls_last()))
    found = rows.withColumn("key_to", F.last("bound", ignorenulls=True).over(inside))
    sums = [F.sum("n").alias("n"), F.sum("missing").alias("missing")]
    per_block = found.groupBy("block", "key_to").agg(*sums, F.min("bound").alias("bound"))
    # Keys after a block's last bound belong to the first bound of a later block.
    later = met(Window.orderBy(F.desc("block"), F.col("key_to").desc_nulls_first()))
    end = F.coalesce("key_to", F.last("key_to", ignorenulls=True).over(later))
    return per_block.withColumn("key_to", end).groupBy("key_to").agg(*sums)


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per range between the bounds of succeeded key-range loads: how many loads covered it and when last.

    ``received_keys`` are the distinct invoice keys with a receipt in the range, ``missing_keys`` those of
    them that the target lacks. The first range is open below, the last one above.
    """
    loads = covering_loads(read_table(spark, root, "run_ledger"))
    ranges = ranges_between(loads)
    received = read_table(spark, root, "receipt_index").select(F.col("COD_NSU").alias("key")).where("key IS NOT NULL").distinct()
    held = read_table(spark, root, "tax_totals").select(F.col(KEY_COLUMN).alias("key")).distinct().withColumn("held", F.lit(True))
    keys = received.join(held, "key", "left").select("key", F.col("held").isNull().alias("missing"))
    counts = keys_by_range(keys, ranges).withColumnRenamed("key_to", "counted_to")
    over = loads_over(ranges, loads).withColumnRenamed("key_to", "covered_to")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    found = ranges.join(over, F.col("key_to") == F.col("covered_to"), "left")
    return found.join(counts, F.col("key_to").eqNullSafe(F.col("counted_to")), "left").select(
        "key_from", "key_to", number("loads").alias("loads"), "last_load", number("n").alias("received_keys"),
        number("missing").alias("missing_keys"),
    )


LOAD_COVERAGE_SQL = """
WITH l AS (
  SELECT TRY_CAST(cod_chave_inicial AS BIGINT) AS lo, TRY_CAST(cod_chave_final AS BIGINT) AS hi, run_ts FROM run_ledger
  WHERE cod_rotina = 7 AND tip_execucao IN (1, 2, 3) AND sts_rotina = 1
    AND regexp_full_match(cod_chave_inicial, '[0-9]+') AND regexp_full_match(cod_chave_final, '[0-9]+')),
c AS (SELECT * FROM l WHERE lo < hi),
b AS (SELECT lo AS k FROM c UNION SELECT hi FROM c),
r AS (SELECT lag(k) OVER (ORDER BY k NULLS LAST) AS key_from, k AS key_to FROM (SELECT k FROM b UNION ALL SELECT NULL)),
i AS (SELECT DISTINCT COD_NSU AS k, COD_NSU NOT IN (SELECT ID_NF3E FROM tax_totals) AS missing
      FROM receipt_index WHERE COD_NSU IS NOT NULL)
SELECT key_from, key_to,
  (SELECT count(*) FROM c WHERE lo <= key_from AND hi >= key_to) AS loads,
  (SELECT max(run_ts) FROM c WHERE lo <= key_from AND hi >= key_to) AS last_load,
  (SELECT count(*) FROM i WHERE (key_from IS NULL OR k > key_from) AND (key_to IS NULL OR k <= key_to)) AS received_keys,
  (SELECT count(*) FROM i WHERE missing AND (key_from IS NULL OR k > key_from) AND (key_to IS NULL OR k <= key_to)) AS missing_keys
FROM r
"""
