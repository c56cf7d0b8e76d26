"""Key-based merges of a batch into the target, and month-by-month backfills."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, KEY_COLUMN, RECEIPT_TIME, TARGET_COLUMNS
from fiscalflow.functions.text import month_text
from fiscalflow.operators import ledger as ledger_ops
from fiscalflow.operators import scopes
from fiscalflow.plans import loads, params, sqlparts
from fiscalflow.plans.batch import received_totals
from fiscalflow.session import materialize, read_table, written
from fiscalflow.sinks.months import count_by_month, in_months

# Order that decides which batch row of a key wins a merge: later receipt, then greater
# amounts in column order; nulls rank lowest.
WIN_ORDER = (RECEIPT_TIME, *AMOUNT_COLUMNS)


def pick_per_key(batch: DataFrame) -> DataFrame:
    """One batch row per key, the winner of :data:`WIN_ORDER`.

    The maximum of an ordered struct is a partial aggregate: each task keeps one candidate per
    key before the shuffle, so a key repeated many times never piles up in one task.
    """
    rest = [c for c in TARGET_COLUMNS if c not in WIN_ORDER and c != KEY_COLUMN]
    picked = batch.groupBy(KEY_COLUMN).agg(
        F.max(F.struct(*WIN_ORDER, *rest)).alias("_w")
    )
    return picked.select(KEY_COLUMN, *[F.col(f"_w.{c}").alias(c) for c in TARGET_COLUMNS[1:]])


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row whose key is not in the batch, plus one winning row per batch key."""
    winners = pick_per_key(batch)
    keys = winners.select(F.col(KEY_COLUMN).alias("_k"))
    kept = target.join(keys, target[KEY_COLUMN] == keys["_k"], "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(winners.select(*TARGET_COLUMNS))


def upsert_tax_totals(spark: SparkSession, root: str, as_of=params.AS_OF,
                      home: loads.Home | None = None) -> DataFrame:
    """Merge the batch into the lasting target by key, and record how many keys were new or updated.

    Rerunning with the same batch gives the same table, and batch keys are unique in it.
    """
    home = home or loads.Home.of(spark)
    history = loads.run_history(spark, root, home.ledger_path)
    # The keys to replace are those of the winning rows, so the merge is a load by key list.
    winners = materialize(pick_per_key(received_totals(spark, root, as_of)), "winners")
    keys = winners.select(KEY_COLUMN)
    target = home.rows(read_table(spark, root, "tax_totals"))
    inputs = loads.LoadInputs.build(spark, target, winners, keys, history, None, runs={})
    updated = keys.join(target.select(KEY_COLUMN), KEY_COLUMN, "left_semi").count()
    run = loads.job_row(loads.next_run_id(history), params.INCREMENTAL, loads.as_time(as_of), updated=updated)
    loads.load_into(home, loads.Decision(params.INCREMENTAL, True, loads.KEY_LIST), inputs, run)
    return home.table.rows()


_WIN_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in WIN_ORDER)

UPSERT_TAX_TOTALS_SQL = f"""
WITH b AS {sqlparts.batch(params.AS_OF)}
SELECT * FROM tax_totals t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ID_NF3E = t.ID_NF3E)
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ID_NF3E ORDER BY {_WIN_DESC}) AS rn FROM b)
WHERE rn = 1
"""


def month_windows(batch: DataFrame) -> list[tuple[str, str, str, int]]:
    """``(month, lo, hi, rows)`` per receipt month of the batch, in ascending month order.

    One row per calendar month reaches the driver, a size bounded by the batch's time span.
    """
    per_month = (
        batch.where(F.col(RECEIPT_TIME).isNotNull())
        .groupBy(month_text(F.col(RECEIPT_TIME)).alias("month"))
        .agg(F.min(RECEIPT_TIME).alias("lo"), F.max(RECEIPT_TIME).alias("hi"),
             F.count(F.lit(1)).alias("rows"))
        .orderBy("month")
    )
    return [
        (r["month"], r["lo"].isoformat(sep=" "), r["hi"].isoformat(sep=" "), int(r["rows"]))
        for r in per_month.collect()
    ]


def in_windows(windows: list[tuple[str, str, str, int]]) -> Column:
    """Whether a row's receipt time lies in any of the windows, of which there must be one."""
    return reduce(or_, [scopes.time_window(F.col(RECEIPT_TIME), lo, hi) for _, lo, hi, _ in windows])


def backfill(target: DataFrame, batch: DataFrame,
             windows: list[tuple[str, str, str, int]]) -> DataFrame:
    """Apply one time-window replacement per month, in order, as a single pass.

    Each month's window lies inside its month, so no month's appended rows fall in a later
    month's window; applying the months one after another therefore equals removing the union
    of the windows once and appending every batch row. The windows are literal ranges, which
    the Parquet scan uses to skip row groups.
    """
    kept = target.where(scopes.outside(in_windows(windows))) if windows else target
    return kept.select(*TARGET_COLUMNS).unionByName(batch.select(*TARGET_COLUMNS))


# Months that a backfill replaces at once; each of them has its own ledger row.
MONTHS_AT_ONCE = 12


def backfill_runs(spark: SparkSession, home: loads.Home, at) -> tuple[int, dict[tuple, tuple]]:
    """How often this backfill was started, and the months that it recorded, by their window.

    Its ledger rows are those of historical mode with its load time. Each start is marked for restart,
    so one that stops leaves the mode in that state.
    """
    if not written(spark, home.ledger_path):
        return 0, {}
    own = (F.col("tip_execucao") == params.HISTORICAL) & (F.col("run_ts") == F.lit(at))
    starts, recorded = 0, {}
    for row in spark.read.parquet(home.ledger_path).where(own).orderBy("run_id").collect():
        if row["sts_rotina"] == ledger_ops.RESTART:
            starts += 1
        else:
            recorded[row["cod_chave_inicial"], row["cod_chave_final"]] = (starts, row["deleted"], row["inserted"])
    return starts, recorded


def backfill_months(home: loads.Home, batch: DataFrame, history: DataFrame, as_of=params.AS_OF,
                    limit: int | None = None) -> DataFrame:
    """Replace each receipt month's window in the lasting target with the batch's rows of that month.

    Months run in ascending order, then the rows without receipt time are added. Each is recorded in the
    ledger, and a backfill with the same load time that is started again goes on with the first month that
    is not. With ``limit`` it ends after so many months. Returns, per month so far, the ``attempt`` that
    loaded it and its rows ``deleted`` and ``inserted``.
    """
    spark, at = batch.sparkSession, loads.as_time(as_of)
    finished = lambda change: loads.record_finished(home, change)
    # Months that were being overwritten when the last attempt stopped are finished first.
    with home.table.writer("backfill", finished):
        pass
    starts, recorded = backfill_runs(spark, home, at)
    run_id = loads.next_run_id(history)
    if written(spark, home.ledger_path):
        run_id = max(run_id, loads.next_run_id(spark.read.parquet(home.ledger_path)))
    start = list(loads.job_row(run_id, params.HISTORICAL, at))
    start[4], start[5] = ledger_ops.RESTART, 3
    loads.append_runs(spark, home.ledger_path, [tuple(start)])

    windows = month_windows(batch)
    todo = [window for window in windows if window[1:3] not in recorded][:limit]
    for first in range(0, len(todo), MONTHS_AT_ONCE):
        part = todo[first : first + MONTHS_AT_ONCE]
        months = [month for month, *_ in part]
        with home.table.writer("backfill", finished) as writer:
            current = home.table.read().where(in_months(months))
            lost = count_by_month(current.where(in_windows(part)))
            runs = [
                loads.job_row(run_id + 1 + first + n, params.HISTORICAL, at, lo, hi, None, lost.get(month, 0), rows)
                for n, (month, lo, hi, rows) in enumerate(part)
            ]
            loaded = batch.where(month_text(F.col(RECEIPT_TIME)).isin(months))
            writer.replace(months, backfill(current, loaded, part), loads.noted(runs))
            loads.append_runs(spark, home.ledger_path, runs)
    untimed = batch.where(F.col(RECEIPT_TIME).isNull())
    count = 0 if limit is not None or (None, None) in recorded else untimed.count()
    if count:
        run = loads.job_row(run_id + 1 + len(todo), params.HISTORICAL, at, inserted=count)
        with home.table.writer("backfill", finished) as writer:
            writer.apply(writer.plan([None], untimed, loads.noted([run]), adds=True))
            loads.append_runs(spark, home.ledger_path, [run])
    _, recorded = backfill_runs(spark, home, at)
    month_of = {(lo, hi): month for month, lo, hi, _ in windows} | {(None, None): None}
    report = [(month_of[window], *found) for window, found in recorded.items() if window in month_of]
    return spark.createDataFrame(report, "receipt_month string, attempt int, deleted bigint, inserted bigint")


def backfill_by_month(spark: SparkSession, root: str, as_of=params.AS_OF, home: loads.Home | None = None) -> DataFrame:
    """Historical reload month by month: one window replacement and one ledger row per receipt month."""
    home = home or loads.Home.of(spark)
    batch = materialize(received_totals(spark, root, as_of), "batch")
    if not home.table.exists():
        home.table.create(read_table(spark, root, "tax_totals"))
    backfill_months(home, batch, loads.run_history(spark, root), as_of)
    return home.table.rows()


BACKFILL_BY_MONTH_SQL = f"""
WITH b AS {sqlparts.batch(params.AS_OF)},
w AS (SELECT strftime(DAT_RECEBIMENTO_ES, '%Y-%m') AS m, min(DAT_RECEBIMENTO_ES) AS lo,
             max(DAT_RECEBIMENTO_ES) AS hi
      FROM b WHERE DAT_RECEBIMENTO_ES IS NOT NULL GROUP BY 1)
SELECT * FROM tax_totals t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE t.DAT_RECEBIMENTO_ES BETWEEN w.lo AND w.hi)
UNION ALL SELECT * FROM b
"""
