"""Pre-load checks and post-load audits: the conditions under which a careful load refuses.

The job as deployed loads whatever the scope rules say, including cases that damage the target
on reruns. These checks find those cases before writing, and audit what a load changed after.
Multiset comparisons are done by tagging each side, grouping by key and row, and comparing
the per-side counts: a shuffle on the key, never a join that pairs rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import AMOUNT_COLUMNS, KEY_COLUMN, LOAD_TIME, RECEIPT_TIME, TARGET_COLUMNS
from fiscalflow.operators import scopes
from fiscalflow.operators.conform import quarantine
from fiscalflow.operators.flatten import flatten
from fiscalflow.plans import loads, params, reports, sqlparts
from fiscalflow.plans.batch import staged
from fiscalflow.plans.ledger import ELIGIBLE_RUNS_SQL
from fiscalflow.session import read_table


def _inputs(spark: SparkSession, root: str, as_of) -> loads.LoadInputs:
    return loads.LoadInputs.from_tables(spark, root, as_of)


# --- batch rows a load would mishandle -------------------------------------------------------


def null_time_rows(inputs: loads.LoadInputs) -> DataFrame:
    return inputs.batch.where(F.col(RECEIPT_TIME).isNull())


def null_receipt_time_batch_rows(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Batch rows without receipt time, which a time-window load appends and never deletes."""
    return null_time_rows(_inputs(spark, root, as_of))


NULL_RECEIPT_TIME_BATCH_ROWS_SQL = (
    f"SELECT * FROM {sqlparts.batch(params.AS_OF)} WHERE DAT_RECEBIMENTO_ES IS NULL"
)


def out_of_scope_rows(inputs: loads.LoadInputs, mode: int) -> DataFrame:
    """Batch rows outside the key range of the mode's run; empty unless both bounds are keys."""
    run = inputs.runs.get(mode)
    if run is None or not (loads.is_key_text(run.initial) and loads.is_key_text(run.final)):
        return inputs.batch.limit(0)
    lo, hi = loads.bound_value(run.initial), loads.bound_value(run.final)
    return inputs.batch.where(scopes.outside(scopes.key_range(F.col(KEY_COLUMN), lo, hi)))


def out_of_scope_batch_rows(spark: SparkSession, root: str, mode: int = 2,
                            as_of=params.AS_OF) -> DataFrame:
    """Batch rows outside the run's key range, which every rerun would append again."""
    return out_of_scope_rows(_inputs(spark, root, as_of), mode)


def out_of_scope_sql(mode: int, as_of: str = params.AS_OF) -> str:
    return f"""
WITH run AS (SELECT * FROM ({ELIGIBLE_RUNS_SQL}) e
             WHERE e.cod_rotina = {params.ROUTINE} AND e.tip_execucao = {mode}
               AND regexp_full_match(e.cod_chave_inicial, '[0-9]+')
               AND regexp_full_match(e.cod_chave_final, '[0-9]+'))
SELECT b.* FROM {sqlparts.batch(as_of)} b, run
WHERE NOT (b.ID_NF3E > CAST(run.cod_chave_inicial AS HUGEINT)
           AND b.ID_NF3E <= CAST(run.cod_chave_final AS HUGEINT))
"""


OUT_OF_SCOPE_BATCH_ROWS_SQL = out_of_scope_sql(2)


def moved_conflicts(inputs: loads.LoadInputs) -> DataFrame:
    """Batch keys with target rows outside the batch's time window (or with null time).

    The batch keys are reduced to distinct keys before the semi-join; the window is a literal
    filter on the target scan.
    """
    stats = inputs.stats
    if stats.lo is None:
        return inputs.spark.createDataFrame([], f"{KEY_COLUMN} bigint, kept_rows bigint")
    keys = inputs.batch.select(F.col(KEY_COLUMN).alias("_k")).distinct()
    kept = inputs.target.where(
        scopes.outside(scopes.time_window(F.col(RECEIPT_TIME), stats.lo_text, stats.hi_text))
    )
    hits = kept.join(keys, kept[KEY_COLUMN] == keys["_k"], "left_semi")
    return hits.groupBy(KEY_COLUMN).agg(F.count(F.lit(1)).alias("kept_rows"))


def moved_receipt_conflicts(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Batch keys whose old target row survives a time-window load as a duplicate."""
    return moved_conflicts(_inputs(spark, root, as_of))


MOVED_RECEIPT_CONFLICTS_SQL = f"""
WITH b AS {sqlparts.batch(params.AS_OF)},
w AS (SELECT min(DAT_RECEBIMENTO_ES) AS lo, max(DAT_RECEBIMENTO_ES) AS hi FROM b)
SELECT t.ID_NF3E, count(*) AS kept_rows FROM tax_totals t, w
WHERE w.lo IS NOT NULL
  AND (t.DAT_RECEBIMENTO_ES IS NULL OR NOT (t.DAT_RECEBIMENTO_ES BETWEEN w.lo AND w.hi))
  AND t.ID_NF3E IN (SELECT ID_NF3E FROM b)
GROUP BY t.ID_NF3E
"""


def common_violations(spark: SparkSession, root: str) -> tuple[int, int, int]:
    """Quarantined rows, unmatched invoices and repeated receipt keys: the same for every mode."""
    return (
        quarantine(flatten(staged(spark, root))).count(),
        reports.unmatched_invoices(spark, root).count(),
        reports.duplicate_receipt_keys(spark, root).count(),
    )


def validation_rows(spark: SparkSession, root: str, inputs: loads.LoadInputs, mode: int,
                    common: tuple[int, int, int] | None = None) -> list[tuple[str, int, bool]]:
    """``(check, violations, refuse)`` for every pre-load check of ``mode``.

    A caller that checks several modes passes the ``common`` counts once found.
    """
    decision = loads.decide(mode, inputs.runs.get(mode), inputs.stats)
    quarantined, unmatched, dup_receipts = common or common_violations(spark, root)
    unknown = 0 if mode in (*params.KEY_RANGE_MODES, params.LIST_MODE) else 1
    out_of_scope = out_of_scope_rows(inputs, mode).count() if decision.route == loads.KEY_RANGE else 0
    moved = moved_conflicts(inputs).count() if decision.route == loads.TIME_WINDOW else 0
    null_times = null_time_rows(inputs).count() if decision.route == loads.TIME_WINDOW else 0
    rows = [
        ("quarantined_staged_rows", quarantined, False),
        ("unmatched_invoices", unmatched, False),
        ("duplicate_receipt_keys", dup_receipts, dup_receipts > 0),
        ("unknown_mode", unknown, unknown > 0),
        ("out_of_scope_batch_rows", out_of_scope, out_of_scope > 0),
        ("moved_receipt_conflicts", moved, moved > 0),
        ("null_receipt_time_batch_rows", null_times, null_times > 0),
    ]
    return rows


def refusals(spark: SparkSession, root: str, inputs: loads.LoadInputs, mode: int,
             common: tuple[int, int, int] | None = None) -> dict[str, int]:
    """The refusing checks that fail for ``mode``, with their violation counts."""
    return {c: n for c, n, refuse in validation_rows(spark, root, inputs, mode, common) if refuse}


def load_validation_report(spark: SparkSession, root: str, mode: int = 1, as_of=params.AS_OF,
                           home: loads.Home | None = None) -> DataFrame:
    """Counts of every condition under which a careful load of ``mode`` refuses to write.

    Quarantined rows and unmatched invoices are reported but do not refuse the load. A refusal is
    recorded in the ledger of ``home`` as the mode's failed run.
    """
    home = home or loads.Home.of(spark)
    history = loads.run_history(spark, root, home.ledger_path)
    archives = read_table(spark, root, "archive_blobs").select("path")
    latest = loads.gates(history, archives)
    runs = {m: loads.Run.of(row) for m, row in latest.items() if row["gate_open"]}
    inputs = loads.LoadInputs.from_tables(spark, root, as_of, ledger=history, runs=runs)
    rows = validation_rows(spark, root, inputs, mode)
    refused = {check: count for check, count, refuse in rows if refuse}
    if refused:
        error = loads.failure_text(loads.refusal_text(refused))
        run = loads.run_row(loads.next_run_id(history), mode, latest.get(mode), "failed", loads.as_time(as_of), error)
        loads.append_runs(spark, home.ledger_path, [run])
    return spark.createDataFrame(rows, "check string, violations bigint, refuse boolean")


def validation_sql(mode: int, as_of: str = params.AS_OF) -> str:
    route = f"(SELECT route FROM {loads._route_sql(mode, as_of)})"
    unknown = 0 if mode in (*params.KEY_RANGE_MODES, params.LIST_MODE) else 1
    return f"""
WITH c AS (
  SELECT 'quarantined_staged_rows' AS "check",
         (SELECT count(*) FROM {sqlparts.FLAT} f WHERE NOT ({sqlparts.ALL_VALID})) AS violations,
         false AS refusing
  UNION ALL SELECT 'unmatched_invoices', (SELECT count(*) FROM ({reports.UNMATCHED_INVOICES_SQL})), false
  UNION ALL SELECT 'duplicate_receipt_keys',
         (SELECT count(*) FROM ({reports.DUPLICATE_RECEIPT_KEYS_SQL})), true
  UNION ALL SELECT 'unknown_mode', {unknown}, true
  UNION ALL SELECT 'out_of_scope_batch_rows',
         CASE WHEN {route} = 'key_range' THEN (SELECT count(*) FROM ({out_of_scope_sql(mode, as_of)}))
              ELSE 0 END, true
  UNION ALL SELECT 'moved_receipt_conflicts',
         CASE WHEN {route} = 'time_window' THEN (SELECT count(*) FROM ({MOVED_RECEIPT_CONFLICTS_SQL}))
              ELSE 0 END, true
  UNION ALL SELECT 'null_receipt_time_batch_rows',
         CASE WHEN {route} = 'time_window'
              THEN (SELECT count(*) FROM ({NULL_RECEIPT_TIME_BATCH_ROWS_SQL})) ELSE 0 END, true)
SELECT "check", violations, refusing AND violations > 0 AS refuse FROM c
"""


LOAD_VALIDATION_REPORT_SQL = validation_sql(1)


# --- audits after a load ---------------------------------------------------------------------


def multiset_changes(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key whose multiset of ``columns`` rows differs: before and after row counts."""
    tagged = before.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    per_row = tagged.groupBy(*columns).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_nb").cast("bigint").alias("before_rows"),
        F.sum("_na").cast("bigint").alias("after_rows"),
        F.max((F.col("_nb") != F.col("_na")).cast("int")).alias("_diff"),
    )
    return per_key.where(F.col("_diff") == 1).drop("_diff")


def load_change_log(spark: SparkSession, root: str, mode: int = 2, as_of=params.AS_OF) -> DataFrame:
    """Keys a key-range load added, removed or changed, with their row counts."""
    before = read_table(spark, root, "tax_totals")
    after = loads.load_key_range(spark, root, mode, as_of)
    cols = [c for c in TARGET_COLUMNS if c != LOAD_TIME]
    changes = multiset_changes(before, after, KEY_COLUMN, cols)
    change = (
        F.when(F.col("before_rows") == 0, F.lit("added"))
        .when(F.col("after_rows") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return changes.select(KEY_COLUMN, change.alias("change"), "before_rows", "after_rows")


def change_log_sql(mode: int = 2, as_of: str = params.AS_OF) -> str:
    cols = ", ".join(c for c in TARGET_COLUMNS if c != LOAD_TIME)
    return f"""
WITH a AS (SELECT {cols}, 0 AS nb, 1 AS na FROM {loads.load_sql(mode, as_of)}
           UNION ALL SELECT {cols}, 1, 0 FROM tax_totals),
r AS (SELECT {cols}, sum(nb) AS nb, sum(na) AS na FROM a GROUP BY ALL),
k AS (SELECT ID_NF3E, sum(nb) AS before_rows, sum(na) AS after_rows, bool_or(nb <> na) AS d
      FROM r GROUP BY ID_NF3E)
SELECT ID_NF3E, CASE WHEN before_rows = 0 THEN 'added' WHEN after_rows = 0 THEN 'removed'
                     ELSE 'changed' END AS change, before_rows, after_rows
FROM k WHERE d
"""


LOAD_CHANGE_LOG_SQL = change_log_sql()


def reconcile(staged_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Classify keys of S (typed batch) and T (target) as missing, extra, equal or different."""
    s = staged_rows.select(KEY_COLUMN, *AMOUNT_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(KEY_COLUMN, *AMOUNT_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per_tuple = s.unionByName(t).groupBy(KEY_COLUMN, *AMOUNT_COLUMNS).agg(
        F.sum("_s").alias("ns"), F.sum("_t").alias("nt")
    )
    per_key = per_tuple.groupBy(KEY_COLUMN).agg(
        F.sum("ns").cast("bigint").alias("s_rows"),
        F.sum("nt").cast("bigint").alias("t_rows"),
        F.min(((F.col("ns") > 0) == (F.col("nt") > 0)).cast("int")).alias("_same"),
    )
    status = (
        F.when(F.col("t_rows") == 0, F.lit("missing"))
        .when(F.col("s_rows") == 0, F.lit("extra"))
        .when(F.col("_same") == 1, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return per_key.select(KEY_COLUMN, status.alias("status"), "s_rows", "t_rows")


def reconcile_target_with_staged(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """Per key of the typed batch or the target: missing, extra, equal or different."""
    from fiscalflow.plans.batch import received_totals

    return reconcile(received_totals(spark, root, as_of), read_table(spark, root, "tax_totals"))


RECONCILE_TARGET_WITH_STAGED_SQL = f"""
WITH a AS (SELECT ID_NF3E, {sqlparts.AMOUNT_LIST}, 1 AS ns, 0 AS nt FROM {sqlparts.batch(params.AS_OF)}
           UNION ALL SELECT ID_NF3E, {sqlparts.AMOUNT_LIST}, 0, 1 FROM tax_totals),
r AS (SELECT ID_NF3E, {sqlparts.AMOUNT_LIST}, sum(ns) AS ns, sum(nt) AS nt FROM a GROUP BY ALL),
k AS (SELECT ID_NF3E, sum(ns) AS s_rows, sum(nt) AS t_rows, bool_and((ns > 0) = (nt > 0)) AS same
      FROM r GROUP BY ID_NF3E)
SELECT ID_NF3E, CASE WHEN t_rows = 0 THEN 'missing' WHEN s_rows = 0 THEN 'extra'
                     WHEN same THEN 'equal' ELSE 'different' END AS status, s_rows, t_rows
FROM k
"""
