"""Rebuild the target by replaying the ledger's routine-7 runs in order, in one pass over the rows.

Each replayed run loads its own slice of the staged batch (the rows its bounds describe) and
replaces its own scope, exactly as the load would on that day:

* modes 1-3 with key bounds: slice and scope are the key range ``(initial, final]``;
* modes 1-3 with time bounds: the slice is the batch received within the bounds (a date-only
  final bound covers its whole day); the scope is the receipt-time window the slice spans;
* mode 4: the slice is the batch rows whose keys are in the removal list, as is the scope;
* other modes: the whole batch is appended, nothing is deleted.

Only runs that pass the gate's status and stage conditions (status 1 or 3, stage >= 3) are
replayed, and a run whose slice is empty changes nothing.

A run that deletes a batch row loads it again, so only the last such run counts: the row ends up in the
target once from that run, and once more from every appending run after it. A row of the old target stays
if no run deletes it. So each row only needs to know how many appending runs came before the last run that
deletes it. Runs meet rows by ranges: the runs' bounds cut keys and times into ranges, each range learns of
the last run over it, and each row looks up the one range it lies in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME, TARGET_COLUMNS
from fiscalflow.functions.text import is_key_bound
from fiscalflow.operators import ledger as ledger_ops
from fiscalflow.plans import loads, params
from fiscalflow.plans.coverage import blocks_around, blocks_within, loads_over
from fiscalflow.session import materialize

# Rows look for their range among those in a chunk of so many keys, or microseconds. Both are powers of two.
CHUNK = 2**12
TIME_CHUNK = 2**32


def time_bounds(initial: Column, final: Column) -> Column:
    """``[lo, hi)`` as texts from text bounds; a date-only final bound includes its whole day."""

    # Functions in here are sent to the workers whole, which then need no copy of this package.
    def parse(text: str | None) -> dt.datetime | None:
        if text is None:
            return None
        try:
            return dt.datetime.fromisoformat(text.strip()) if text.strip() else None
        except ValueError:
            return None

    def bounds(initial: str | None, final: str | None) -> tuple[str | None, str | None]:
        lo, hi = parse(initial), parse(final)
        if lo is None or hi is None:
            return None, None
        is_date = len(final.strip()) == 10
        hi = hi + dt.timedelta(days=1) if is_date else hi + dt.timedelta(microseconds=1)
        return lo.isoformat(sep=" "), hi.isoformat(sep=" ")

    return F.udf(bounds, "lo string, hi string")(initial, final)


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    seconds = F.unix_date(time.cast("date")) * F.lit(86400).cast("bigint") + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def replay_runs(ledger: DataFrame, routine: int = params.ROUTINE) -> DataFrame:
    """Replayable runs of the routine: mode, bounds, whether they append, and the appending runs ``before`` them."""
    mode = F.col("tip_execucao")
    runs = ledger.where(
        (F.col("cod_rotina") == routine)
        & F.col("sts_rotina").isin(ledger_ops.SUCCEEDED, ledger_ops.RESTART)
        & (F.col("cod_estagio") >= 3)
    ).select(
        "run_id", "run_ts", F.to_date("run_ts").alias("day"), mode.alias("mode"),
        F.col("cod_chave_inicial").alias("initial"), F.col("cod_chave_final").alias("final"),
        (~mode.isin(*params.KEY_RANGE_MODES, params.LIST_MODE)).cast("int").alias("appends"),
    )
    # Runs are counted within each day, and days by one row each.
    so_far = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = runs.groupBy("day").agg(F.sum("appends").alias("n"))
    days = days.select("day", (F.sum("n").over(so_far(Window.orderBy("day"))) - F.col("n")).alias("earlier"))
    today = F.sum("appends").over(so_far(Window.partitionBy("day").orderBy("run_ts", "run_id")))
    counted = runs.withColumn("today", today).join(days, "day")
    return counted.select("mode", "initial", "final", "appends", (F.col("earlier") + F.col("today")).alias("before"))


def key_spans(runs: DataFrame) -> DataFrame:
    """``lo``, ``hi`` and ``before`` of the runs that replace a key range ``(lo, hi]``."""
    # Digits too long for a key stand for the greatest one.
    value = lambda bound: F.coalesce(F.col(bound).try_cast("bigint"), F.lit(2**63 - 1))
    keyed = runs.where(F.col("mode").isin(*params.KEY_RANGE_MODES) & is_key_bound(F.col("initial")) & is_key_bound(F.col("final")))
    return _last_per_span(keyed.select(value("initial").alias("lo"), value("final").alias("hi"), "before"))


def time_spans(runs: DataFrame) -> DataFrame:
    """The same for the runs with time bounds, in microseconds."""
    keyed = is_key_bound(F.col("initial")) & is_key_bound(F.col("final"))
    timed = runs.where(F.col("mode").isin(*params.KEY_RANGE_MODES) & ~keyed)
    bounds = timed.select(time_bounds(F.col("initial"), F.col("final")).alias("bounds"), "before")
    before = lambda name: micros(F.col(f"bounds.{name}").cast("timestamp_ntz")) - 1
    return _last_per_span(bounds.select(before("lo").alias("lo"), before("hi").alias("hi"), "before"))


def _last_per_span(spans: DataFrame) -> DataFrame:
    return materialize(spans.where("lo < hi").groupBy("lo", "hi").agg(F.max("before").alias("before")), "replay_spans")


def ranges_around(spans: DataFrame, values: DataFrame, chunk: int) -> DataFrame:
    """The ranges ``(start, end]`` that the spans' bounds cut the chunks of ``values`` (one column, ``at``) into.

    A chunk's first range has no start. Its last one ends with the chunk.
    """
    bounds = spans.select(F.explode(F.array("lo", "hi")).alias("end"))
    chunk_ends = values.where("at IS NOT NULL").select(F.col("at").bitwiseOR(F.lit(chunk - 1)).alias("end"))
    ends = bounds.distinct().union(chunk_ends.distinct()).distinct().withColumn("chunk", _chunk("end", chunk))
    return ends.withColumn("start", F.lag("end").over(Window.partitionBy("chunk").orderBy("end")))


def _chunk(name: str, chunk: int) -> Column:
    return F.shiftright(name, chunk.bit_length() - 1)


def look_up(rows: DataFrame, at: Column, ranges: DataFrame, chunk: int, value: str) -> DataFrame:
    """The rows with the ``value`` of the range that ``at`` lies in, null where there is none."""
    found = ranges.select(F.col("chunk").alias("_chunk"), F.col("start").alias("_start"), F.col("end").alias("_end"),
                          F.col(value).alias("_value"))
    placed = rows.withColumn("_at", at).withColumn("_in", _chunk("_at", chunk))
    inside = (F.col("_at") <= F.col("_end")) & (F.col("_start").isNull() | (F.col("_at") > F.col("_start")))
    return placed.join(found, (F.col("_in") == F.col("_chunk")) & inside, "left").select(
        *rows.columns, F.col("_value").alias(value)
    )


def filled_spans(spans: DataFrame, batch: DataFrame, chunk: int) -> DataFrame:
    """The spans that hold any of the batch's values ``at``, with the ``least`` and the ``greatest`` of them."""
    ranges = materialize(ranges_around(spans, batch, chunk), "replay_ranges")
    placed = look_up(batch.where("at IS NOT NULL"), F.col("at"), ranges, chunk, "end")
    held = placed.groupBy("end").agg(F.min("at").alias("least"), F.max("at").alias("greatest"))
    pieces = blocks_within(spans.select("lo", "hi", F.struct("lo", "hi", "before").alias("span")))
    met = pieces.join(blocks_around(held, "end"), ["size", "block"])
    found = met.groupBy("span").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    return found.select("span.*", "least", "greatest")


def last_over(scopes: DataFrame, values: DataFrame, chunk: int) -> DataFrame:
    """The ranges that scopes ``(lo, hi]`` cover, with the greatest ``before`` of these."""
    ranges = ranges_around(scopes, values, chunk)
    over = loads_over(ranges.select(F.col("end").alias("key_to")), scopes.withColumnRenamed("before", "run_ts"))
    covered = ranges.join(over, F.col("end") == F.col("key_to"))
    return materialize(covered.select("chunk", "start", "end", F.col("last_load").alias("before")), "replay_ranges")


def replay(target: DataFrame, batch: DataFrame, removal_keys: DataFrame, ledger: DataFrame,
           chunk: int = CHUNK) -> DataFrame:
    """Replay every replayable routine-7 run of ``ledger`` over ``target``."""
    runs = materialize(replay_runs(ledger), "replay_runs")
    appends, last_list = runs.agg(
        F.coalesce(F.sum("appends"), F.lit(0)), F.max(F.when(F.col("mode") == params.LIST_MODE, F.col("before")))
    ).first()
    listed = removal_keys.where(F.col(KEY_COLUMN).isNotNull()).select(F.col(KEY_COLUMN).alias("_listed")).distinct()
    if last_list is not None and batch.join(listed, F.col(KEY_COLUMN) == F.col("_listed"), "left_semi").isEmpty():
        last_list = None

    key, time = F.col(KEY_COLUMN), micros(F.col(RECEIPT_TIME))
    values = lambda at: (batch.select(at.alias("at")), batch.select(at.alias("at")).union(target.select(at.alias("at"))))
    keys, all_keys = values(key)
    by_key = last_over(materialize(filled_spans(key_spans(runs), keys, chunk).select("lo", "hi", "before"), "replay_scopes"),
                       all_keys, chunk)
    times, all_times = values(time)
    windows = filled_spans(time_spans(runs), times, TIME_CHUNK)
    windows = windows.select((F.col("least") - 1).alias("lo"), F.col("greatest").alias("hi"), "before")
    by_time = last_over(materialize(windows, "replay_scopes"), all_times, TIME_CHUNK)

    def deleted(rows: DataFrame) -> DataFrame:
        """The rows with ``_before``: the appending runs before the last run that deletes them, null if none does."""
        rows = look_up(rows.select(*TARGET_COLUMNS), key, by_key, chunk, "before").withColumnRenamed("before", "_by_key")
        rows = look_up(rows, time, by_time, TIME_CHUNK, "before").withColumnRenamed("before", "_by_time")
        by_list = F.lit(None).cast("bigint")
        if last_list is not None:
            rows = rows.join(listed, key == F.col("_listed"), "left")
            by_list = F.when(F.col("_listed").isNotNull(), F.lit(last_list))
        return rows.select(*TARGET_COLUMNS, F.greatest("_by_key", "_by_time", by_list).alias("_before"))

    kept = deleted(target).where("_before IS NULL").select(*TARGET_COLUMNS)
    copies = F.coalesce(F.lit(appends) - F.col("_before") + 1, F.lit(appends)).cast("int")
    loaded = deleted(batch).withColumn("_copies", copies).where("_copies > 0")
    return kept.unionByName(loaded.select(*TARGET_COLUMNS, F.explode(F.expr("sequence(1, _copies)")).alias("_copy")).drop("_copy"))


def replay_ledger_loads(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """The target rebuilt by replaying every recorded routine-7 run in ledger order."""
    inputs = loads.LoadInputs.from_tables(spark, root, as_of)
    return replay(inputs.target, inputs.batch, inputs.removal_keys, inputs.ledger)
