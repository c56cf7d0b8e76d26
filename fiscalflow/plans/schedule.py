"""Loads as they run day by day: planned runs, several days in a row, and strict loads.

Each run is recorded in a lasting ledger as the mode's latest run. It keeps the bounds and the
stage of the run before it, so the next day's load covers the same range again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.plans import checks, loads, params
from fiscalflow.session import fresh_dir, read_table


def load_planned_key_range(spark: SparkSession, root: str, mode: int = 2, as_of=params.AS_OF) -> DataFrame:
    """Load for the mode's latest run, planned runs included: replace the run's key range."""
    return loads.load_mode(spark, root, mode, as_of, planned=True)


LOAD_PLANNED_KEY_RANGE_SQL = f"""
WITH run_ledger AS (SELECT * FROM main.run_ledger UNION ALL BY NAME SELECT * FROM planned_runs)
SELECT * FROM {loads.load_sql(2)}
"""


def start_ledger(history: DataFrame, ledger_path: str) -> None:
    """Write a new ledger that begins with ``history``, whose counts are not known."""
    unknown = F.lit(None).cast("bigint")
    history.select("*", *[unknown.alias(name) for name in ("updated", "deleted", "inserted")]).write.parquet(ledger_path)


def loads_by_day(spark: SparkSession, root: str, days: int = 2, modes: tuple[int, ...] = (1, 2, 3, 4),
                 as_of: str = params.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Run the schedule on several days, each on the target and ledger that the last one left.

    Returns one row per day and mode: whether the load ran, and its counts. The target and the
    ledger stay under ``out_dir``. A failed load leaves the target as it was, and later modes
    still run. The batch is computed once, when the first gate opens.
    """
    home = loads.Home.of(spark, out_dir)
    ledger_path = home.ledger_path
    start_ledger(loads.run_history(spark, root, planned=True), ledger_path)
    archives = read_table(spark, root, "archive_blobs").select("path")
    rows, inputs, report = read_table(spark, root, "tax_totals").count(), None, []
    for day in range(1, days + 1):
        ledger = spark.read.parquet(ledger_path)
        latest, run_id = loads.gates(ledger, archives), loads.next_run_id(ledger)
        at = dt.datetime.fromisoformat(as_of) + dt.timedelta(days=day - 1)
        for step, mode in enumerate(modes):
            last, outcome, deleted, inserted, error = latest.get(mode), "closed", 0, 0, None
            row = lambda outcome, error=None: loads.run_row(run_id + step, mode, last, outcome, at, error)
            if last is not None and last["gate_open"]:
                try:
                    inputs = inputs or loads.LoadInputs.from_tables(spark, root, as_of, ledger=ledger, runs={})
                    decision = loads.decide(mode, loads.Run.of(last), inputs.stats)
                    outcome, error = "empty", decision.error
                    if decision.route == loads.FAILED:
                        outcome = "failed"
                    elif decision.appends:
                        deleted, inserted = loads.load_into(home, decision, inputs, row("loaded"))
                        outcome, rows = "loaded", rows - deleted + inserted
                except Exception as problem:
                    outcome, error = "failed", f"{type(problem).__name__}: {problem}"
            if outcome != "loaded":
                loads.append_runs(spark, ledger_path, [row(outcome, error)])
            report.append((day, mode, outcome, deleted, inserted, rows))
    return spark.createDataFrame(
        report, "day int, mode int, outcome string, deleted bigint, inserted bigint, final_rows bigint"
    )


def strict_loads(spark: SparkSession, root: str, as_of: str = params.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Run every mode's load alone on the original target, refusing batches that leave duplicates.

    Returns each mode's outcome, the checks that refused it and the target's rows afterwards.
    Loaded targets and the ledger, which names the refusing checks, are written under ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "strict_loads")
    ledger_path = f"{out_dir}/run_ledger"
    ledger = loads.run_history(spark, root)
    start_ledger(ledger, ledger_path)
    latest = loads.gates(ledger, read_table(spark, root, "archive_blobs").select("path"))
    runs = {mode: loads.Run.of(row) for mode, row in latest.items() if row["gate_open"]}
    inputs = loads.LoadInputs.from_tables(spark, root, as_of, ledger=ledger, runs=runs)
    decisions = [loads.decide(mode, runs.get(mode), inputs.stats) for mode in params.ALL_MODES]
    before, deleted = loads.count_scopes(inputs.target, decisions, inputs.removal_keys)
    common = checks.common_violations(spark, root) if runs and inputs.stats.has_rows else None
    run_id, at, report = loads.next_run_id(ledger), dt.datetime.fromisoformat(as_of), []
    for step, (decision, gone) in enumerate(zip(decisions, deleted, strict=True)):
        mode, refused, rows, error = decision.mode, None, before, decision.error
        if not decision.gate_open:
            outcome = "closed"
        elif not inputs.stats.has_rows:
            outcome = "empty"
        elif found := checks.refusals(spark, root, inputs, mode, common):
            outcome, refused = "refused", ", ".join(sorted(found))
            error = f"load refused: {refused}"
        elif decision.route == loads.FAILED:
            outcome = "failed"
        else:
            load = loads.outcome_of(decision, inputs, inputs.target, before, gone)
            load.target.write.parquet(f"{out_dir}/target-{mode}")
            outcome, rows = "loaded", load.final_rows
        row = loads.run_row(run_id + step, mode, latest.get(mode), outcome, at, error, gone if outcome == "loaded" else 0,
                            inputs.stats.rows if outcome == "loaded" else 0)
        loads.append_runs(spark, ledger_path, [row])
        report.append((mode, outcome, refused, rows))
    return spark.createDataFrame(report, "mode int, outcome string, failed_checks string, final_rows bigint")
