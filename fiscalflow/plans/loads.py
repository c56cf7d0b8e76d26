"""The tax-totals load: gate, batch, scope choice, replacement, write and ledger record.

A load for one execution mode runs only when the latest routine-7 run of that mode allows it
(:mod:`fiscalflow.operators.ledger`). Its batch is the typed, receipt-joined staged invoices,
computed once and written to the shared work folder so every later step reads the same rows.
The scope it replaces depends on the mode and the run's bounds:

* modes 1-3 with key bounds: the key range ``(initial, final]``;
* modes 1-3 with other bounds: the receipt-time window the batch spans (an all-null batch only
  appends);
* mode 4: the keys of the removal list;
* any other mode: nothing, the batch is appended.

The target becomes ``(target - scope) UNION ALL batch``. It is a lasting table partitioned by receipt
month, of which a load rewrites only the months that lose or gain rows
(:mod:`fiscalflow.sinks.months`). Every run, whatever its outcome, adds one row with its counts to a
lasting ledger, and the next run's gate is judged by it. A load that stops while it changes the target
is finished by the next one, or by :func:`finish_stopped_load`.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME, TARGET_COLUMNS
from fiscalflow.functions.text import QUOTE_FROM, QUOTE_TO
from fiscalflow.operators import ledger as ledger_ops
from fiscalflow.operators import scopes
from fiscalflow.operators.bounds import BatchStats, observed_stats, stats_of
from fiscalflow.plans import params
from fiscalflow.plans.batch import typed_batch
from fiscalflow.session import fresh_dir, materialize, read_table, table_path, written
from fiscalflow.sinks.months import PARTITION, Change, MonthTable, Writer, count_by_month, in_months
from fiscalflow.sources.staged import read_index, read_staged

_DIGITS = re.compile(r"[0-9]+")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

NONE, FAILED, KEY_RANGE, TIME_WINDOW, KEY_LIST, APPEND = (
    "none", "failed", "key_range", "time_window", "key_list", "append",
)


def is_key_text(bound: str | None) -> bool:
    """Python twin of :func:`fiscalflow.functions.text.is_key_bound` for one run's bound."""
    return bound is not None and _DIGITS.fullmatch(bound) is not None


def bound_value(bound: str) -> int:
    """Integer value of a digit bound, clamped to the key type's range (order is preserved)."""
    return max(_LONG_MIN, min(_LONG_MAX, int(bound)))


@dataclass(frozen=True)
class Run:
    """The latest ledger run that opened the gate for a mode (a single bounded row)."""

    run_id: int
    initial: str | None
    final: str | None

    @classmethod
    def of(cls, row) -> Run:
        return cls(int(row["run_id"]), row["cod_chave_inicial"], row["cod_chave_final"])


@dataclass(frozen=True)
class Decision:
    """What a load for one mode does, decided from the gate, the run and the batch statistics."""

    mode: int
    gate_open: bool
    route: str
    run: Run | None = None
    key_lo: int | None = None
    key_hi: int | None = None
    time_lo: str | None = None
    time_hi: str | None = None
    error: str | None = None

    @property
    def appends(self) -> bool:
        return self.route in (KEY_RANGE, TIME_WINDOW, KEY_LIST, APPEND)


def decide(mode: int, run: Run | None, stats: BatchStats) -> Decision:
    """Pick the route of a load; pure Python over the gate row and the batch statistics."""
    if run is None:
        return Decision(mode, False, NONE)
    if not stats.has_rows:
        return Decision(mode, True, NONE, run)
    if mode in params.KEY_RANGE_MODES:
        if is_key_text(run.initial):
            if not is_key_text(run.final):
                return Decision(
                    mode, True, FAILED, run,
                    error=f"final bound {run.final!r} of run {run.run_id} is not a key",
                )
            return Decision(
                mode, True, KEY_RANGE, run,
                key_lo=bound_value(run.initial), key_hi=bound_value(run.final),
            )
        if stats.lo is None:
            return Decision(mode, True, APPEND, run)
        return Decision(mode, True, TIME_WINDOW, run, time_lo=stats.lo_text, time_hi=stats.hi_text)
    if mode == params.LIST_MODE:
        return Decision(mode, True, KEY_LIST, run)
    return Decision(mode, True, APPEND, run)


def scope_predicate(decision: Decision) -> Column | None:
    """Row predicate of the deleted scope for range and window routes."""
    if decision.route == KEY_RANGE:
        return scopes.key_range(F.col(KEY_COLUMN), decision.key_lo, decision.key_hi)
    if decision.route == TIME_WINDOW:
        return scopes.time_window(F.col(RECEIPT_TIME), decision.time_lo, decision.time_hi)
    return None


@dataclass
class LoadInputs:
    """Everything a load reads, with the batch computed once and shared by every mode."""

    spark: SparkSession
    target: DataFrame
    batch: DataFrame
    stats: BatchStats
    removal_keys: DataFrame
    runs: dict[int, Run] = field(default_factory=dict)
    ledger: DataFrame | None = None
    #: Where the batch lies by month and key, once a load has put it there for itself and later ones.
    staged_batch: str | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, as_of=params.AS_OF,
                    routine: int = params.ROUTINE, quarantine_path: str | None = None,
                    ledger: DataFrame | None = None, runs: dict[int, Run] | None = None) -> LoadInputs:
        """Inputs of a load over the named tables; untypable staged rows go to the quarantine.

        A caller that has judged the gates passes the ``ledger`` it used and the open ``runs``.
        """
        staged = read_staged(spark, table_path(root, "staged_invoices"))
        index = read_index(spark, table_path(root, "receipt_index"))
        quarantine_path = quarantine_path or fresh_dir(spark, "quarantine")
        return cls.build(
            spark,
            target=read_table(spark, root, "tax_totals"),
            batch=typed_batch(staged, index, as_of, quarantine_path),
            removal_keys=read_table(spark, root, "removal_keys").select(KEY_COLUMN),
            ledger=run_history(spark, root) if ledger is None else ledger,
            archives=read_table(spark, root, "archive_blobs").select("path"),
            routine=routine,
            runs=runs,
        )

    @classmethod
    def build(cls, spark, target, batch, removal_keys, ledger, archives,
              routine: int = params.ROUTINE, runs: dict[int, Run] | None = None) -> LoadInputs:
        observed, obs = observed_stats(batch.select(*TARGET_COLUMNS))
        batch = materialize(observed, "batch")
        stats = stats_of(obs)
        return cls(spark, target.select(*TARGET_COLUMNS), batch, stats, removal_keys,
                   gate_runs(ledger, archives, routine) if runs is None else runs, ledger)


def run_history(spark: SparkSession, root: str, ledger_path: str | None = None,
                planned: bool = False) -> DataFrame:
    """The ledger's runs, and those that loads have since appended to ``ledger_path``.

    With ``planned`` the runs of ``planned_runs``, which say what to load next, count as well.
    """
    history = read_table(spark, root, "run_ledger").select(*ledger_ops.LEDGER_COLUMNS)
    if planned:
        history = history.unionByName(read_table(spark, root, "planned_runs").select(*ledger_ops.LEDGER_COLUMNS))
    if ledger_path and written(spark, ledger_path):
        history = history.unionByName(spark.read.parquet(ledger_path).select(*ledger_ops.LEDGER_COLUMNS))
    return history


def gate_runs(ledger: DataFrame, archives: DataFrame, routine: int = params.ROUTINE) -> dict[int, Run]:
    """Mode -> run for every mode whose gate is open for the routine.

    At most one row per mode reaches the driver, so the collected size is bounded by the number
    of modes, not by the ledger.
    """
    latest = ledger_ops.latest_runs(ledger.where(F.col("cod_rotina") == routine))
    eligible = ledger_ops.eligible_runs(latest, archives)
    return {int(r["tip_execucao"]): Run.of(r) for r in eligible.collect()}


@dataclass(frozen=True)
class Outcome:
    """Result of one load: the decision, its counts and the new target content."""

    decision: Decision
    batch_rows: int
    deleted: int
    inserted: int
    final_rows: int
    target: DataFrame

    def report_row(self) -> tuple:
        d = self.decision
        if d.route == FAILED:
            return (d.mode, d.gate_open, d.route, 0, 0, 0, 0)
        return (d.mode, d.gate_open, d.route, self.batch_rows, self.deleted, self.inserted,
                self.final_rows)


def new_content(decision: Decision, target: DataFrame, batch: DataFrame,
                removal_keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(new target, deleted rows)`` of a decision, both lazy."""
    if not decision.appends:
        return target, None
    if decision.route == KEY_LIST:
        kept = scopes.key_list_kept(target, removal_keys)
        deleted = scopes.key_list_scope(target, removal_keys)
    else:
        pred = scope_predicate(decision)
        if pred is None:
            kept, deleted = target, None
        else:
            kept = target.where(scopes.outside(pred))
            deleted = target.where(pred)
    return kept.select(*TARGET_COLUMNS).unionByName(batch.select(*TARGET_COLUMNS)), deleted


def count_scopes(target: DataFrame, decisions: list[Decision],
                 removal_keys: DataFrame) -> tuple[int, list[int]]:
    """``(target rows, rows in scope per decision)`` with one aggregate over the target.

    The removal list is joined (as distinct keys, flagging each target row once) only when a
    decision needs it.
    """
    needs_list = any(d.route == KEY_LIST for d in decisions)
    rows = target.select(KEY_COLUMN, RECEIPT_TIME)
    if needs_list:
        listed = (
            removal_keys.where(F.col(KEY_COLUMN).isNotNull())
            .select(F.col(KEY_COLUMN).alias("_listed"))
            .distinct()
            .withColumn("_hit", F.lit(True))
        )
        rows = rows.join(listed, F.col(KEY_COLUMN) == F.col("_listed"), "left")
    counts = [F.count(F.lit(1))]
    for d in decisions:
        if d.route == KEY_LIST:
            counts.append(F.count_if(F.col("_hit").isNotNull()))
        else:
            pred = scope_predicate(d) if d.appends else None
            counts.append(F.count_if(F.coalesce(pred, F.lit(False))) if pred is not None else F.lit(0))
    row = rows.agg(*counts).collect()[0]
    return int(row[0]), [int(v) for v in row[1:]]


def outcome_of(decision: Decision, inputs: LoadInputs, target: DataFrame, before: int,
               deleted: int) -> Outcome:
    """Counts and new content of a decided load."""
    if not decision.appends:
        rows = inputs.stats.rows if decision.gate_open else 0
        return Outcome(decision, rows, 0, 0, before, target)
    content, _ = new_content(decision, target, inputs.batch, inputs.removal_keys)
    inserted = inputs.stats.rows
    return Outcome(decision, inserted, deleted, inserted, before - deleted + inserted, content)


def run_load(inputs: LoadInputs, mode: int, target: DataFrame | None = None) -> Outcome:
    """Decide and compute one mode's load against ``target`` (default: the inputs' target)."""
    target = inputs.target if target is None else target
    decision = decide(mode, inputs.runs.get(mode), inputs.stats)
    before, (deleted,) = count_scopes(target, [decision], inputs.removal_keys)
    return outcome_of(decision, inputs, target, before, deleted)


def report_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame(
        [o.report_row() for o in outcomes],
        "mode int, gate_open boolean, route string, batch_rows bigint, deleted bigint, "
        "inserted bigint, final_rows bigint",
    )


# --- the lasting target and ledger ----------------------------------------------------------------

RUN_SCHEMA = (
    "run_id bigint, run_ts timestamp_ntz, cod_rotina bigint, tip_execucao int, sts_rotina int, cod_estagio int, "
    "cod_chave_inicial string, cod_chave_final string, dsc_erro string, updated bigint, deleted bigint, inserted bigint"
)
LOG_NAME = "carga_totais.log"


@dataclass(frozen=True)
class Home:
    """Where a target lasts from load to load: its table, and the ledger of its runs."""

    table: MonthTable
    ledger_path: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None = None) -> Home:
        """The tables in ``folder``, or new ones in a fresh folder of the shared work folder."""
        folder = (folder or fresh_dir(spark, "warehouse")).rstrip("/")
        return cls(MonthTable(spark, f"{folder}/target"), f"{folder}/run_ledger")

    def rows(self, first: DataFrame) -> DataFrame:
        """The target's rows; ``first`` as long as no load has written the table."""
        return self.table.rows() if self.table.exists() else first.select(*TARGET_COLUMNS)


def next_run_id(ledger: DataFrame) -> int:
    """A run id above every id in the ledger (one global aggregate)."""
    return (ledger.agg(F.max("run_id")).first()[0] or 0) + 1


def gates(ledger: DataFrame, archives: DataFrame) -> dict[int, Row]:
    """Each mode's latest run of the load, with ``gate_open``; one row per mode."""
    latest = ledger_ops.latest_runs(ledger.where(F.col("cod_rotina") == params.ROUTINE))
    return {r["tip_execucao"]: r for r in ledger_ops.gate_decisions(latest, archives).collect()}


def failure_text(error: object) -> str:
    """The ledger's text for an error, with quotes swapped for look-alikes."""
    return f"{LOG_NAME} - {str(error).translate(str.maketrans(QUOTE_FROM, QUOTE_TO))}"


def append_runs(spark: SparkSession, ledger_path: str, rows: list[tuple]) -> None:
    """Append rows in the order of ``RUN_SCHEMA`` to a ledger."""
    spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)


def run_row(run_id: int, mode: int, last: Row | None, outcome: str, at: dt.datetime, error: str | None = None,
            deleted: int = 0, inserted: int = 0) -> tuple:
    """The ledger row of a run that ended, which becomes its mode's latest run.

    It keeps the bounds and the stage of the run before it, so that the next load covers the same
    range. A closed gate keeps the status it was judged by. A mode that never ran gets stage 0,
    which keeps its gate closed.
    """
    status = {"loaded": ledger_ops.SUCCEEDED, "empty": ledger_ops.SUCCEEDED}.get(outcome, ledger_ops.FAILED)
    if last is None:
        return (run_id, at, params.ROUTINE, mode, status, 0, None, None, error, None, deleted, inserted)
    kept = last["sts_rotina"] if outcome == "closed" else status
    return (run_id, max(at, last["run_ts"]), params.ROUTINE, mode, kept, last["cod_estagio"],
            last["cod_chave_inicial"], last["cod_chave_final"], error, None, deleted, inserted)


def job_row(run_id: int, mode: int, at: dt.datetime, initial: str | None = None, final: str | None = None,
            updated: int | None = None, deleted: int = 0, inserted: int = 0) -> tuple:
    """The ledger row of a succeeded run that no earlier run planned."""
    return (run_id, at, params.ROUTINE, mode, ledger_ops.SUCCEEDED, 5, initial, final, None, updated, deleted, inserted)


def as_time(as_of: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def record_finished(home: Home, change: Change) -> None:
    """Record the load whose change was finished after it had stopped, unless it did so itself."""
    runs = [(run_id, dt.datetime.fromisoformat(at), *rest) for run_id, at, *rest in change.note.get("runs", [])]
    if not runs:
        return
    spark = home.table.spark
    if written(spark, home.ledger_path):
        if not spark.read.parquet(home.ledger_path).where(F.col("run_id") == runs[0][0]).isEmpty():
            return
    append_runs(spark, home.ledger_path, runs)


def noted(runs: list[tuple]) -> dict:
    """Ledger rows as a change notes them, for whoever has to finish it."""
    return {"runs": [[run_id, at.isoformat(sep=" "), *rest] for run_id, at, *rest in runs]}


def rows_in_scope(decision: Decision, target: DataFrame, removal_keys: DataFrame) -> DataFrame | None:
    """The rows of a month-partitioned target that a decision deletes; None if it deletes none."""
    if decision.route == KEY_LIST:
        return scopes.key_list_scope(target, removal_keys)
    pred = scope_predicate(decision)
    if pred is None:
        return None
    if decision.route == TIME_WINDOW:
        # The window's months leave out all other partitions.
        pred &= F.col(PARTITION).between(decision.time_lo[:7], decision.time_hi[:7])
    return target.where(pred)


def load_into(home: Home, decision: Decision, inputs: LoadInputs, run: tuple) -> tuple[int, int]:
    """Apply a decision to the lasting target and record ``run`` with the rows deleted and inserted.

    The first load writes the table from the inputs' target. Later ones rewrite the months that lose
    rows or receive some, and a load that deletes nothing only adds files.
    """
    inserted = inputs.stats.rows
    ended = lambda deleted: (*run[:-2], deleted, inserted)
    if not home.table.exists():
        _, (deleted,) = count_scopes(inputs.target, [decision], inputs.removal_keys)
        home.table.create(new_content(decision, inputs.target, inputs.batch, inputs.removal_keys)[0])
        append_runs(home.table.spark, home.ledger_path, [ended(deleted)])
        return deleted, inserted
    with home.table.writer(f"run {run[0]}", lambda change: record_finished(home, change)) as writer:
        deleted = replace_scope(writer, decision, inputs, ended)
        append_runs(home.table.spark, home.ledger_path, [ended(deleted)])
    return deleted, inserted


def plan_scope(writer: Writer, decision: Decision, inputs: LoadInputs, ended) -> tuple[Change, int]:
    """Write the affected months' new rows aside and note the change; also the number of deleted rows."""
    current = writer.table.read()
    scope = rows_in_scope(decision, current, inputs.removal_keys)
    lost = {} if scope is None else count_by_month(scope)
    months, deleted = {*lost, *count_by_month(inputs.batch)}, sum(lost.values())
    note = noted([ended(deleted)])
    inputs.staged_batch = inputs.staged_batch or writer.aside(inputs.batch)
    if not lost:
        return writer.plan_staged(months, inputs.staged_batch, note, adds=True), deleted
    affected = current.where(in_months(months))
    if decision.route == KEY_LIST:
        # A long removal list is joined by a shuffle, which leaves the rows out of order.
        kept = writer.aside(scopes.key_list_kept(affected, inputs.removal_keys))
    else:
        kept = writer.aside(affected.where(scopes.outside(scope_predicate(decision))), in_order=True)
    return writer.plan_staged(months, kept, note, shared=inputs.staged_batch), deleted


def replace_scope(writer: Writer, decision: Decision, inputs: LoadInputs, ended) -> int:
    """Replace a decision's scope with the batch; the number of deleted rows."""
    change, deleted = plan_scope(writer, decision, inputs, ended)
    writer.apply(change)
    return deleted


def finish_stopped_load(spark: SparkSession, home: Home, stale_after: float = 3600) -> DataFrame:
    """Finish the load that stopped while it changed the target; return the target with its months.

    The writer that stopped may hold the table still: its lock counts as dead after ``stale_after``
    seconds. A younger one raises ``TableLocked``. Without a stopped load nothing changes.
    """
    home.table.release(stale_after)
    with home.table.writer("recovery", lambda change: record_finished(home, change)):
        pass
    return home.table.read()


def load_mode(spark: SparkSession, root: str, mode: int, as_of=params.AS_OF, strict: bool = False,
              ledger_path: str | None = None, planned: bool = False, home: Home | None = None) -> DataFrame:
    """Run the load for one mode against the tables under ``root``; return the target's rows.

    ``home`` is the lasting target and ledger. While it has no target yet, ``tax_totals`` is the one to
    load into. The ledger's rows count for the gate like those of ``run_ledger``, and this run's outcome
    is added to them, also when the gate is closed or an error ends the run. ``ledger_path`` names
    another ledger than the home's own.

    The gate comes first: where it is closed, no batch is read. With ``planned`` the gate and the bounds
    may come from a planned run. With ``strict`` the pre-load checks run before anything is written; if a
    refusing check fails, the target is left unchanged and the ledger names the refused checks.
    """
    home = home or Home.of(spark)
    home = replace(home, ledger_path=ledger_path or home.ledger_path)
    history = run_history(spark, root, home.ledger_path, planned)
    last = gates(history, read_table(spark, root, "archive_blobs").select("path")).get(mode)
    row = lambda outcome, error=None: run_row(next_run_id(history), mode, last, outcome, as_time(as_of), error)
    outcome, error = "closed", None
    if last is not None and last["gate_open"]:
        try:
            inputs = LoadInputs.from_tables(spark, root, as_of, ledger=history, runs={mode: Run.of(last)})
            decision = decide(mode, inputs.runs[mode], inputs.stats)
            refused = _refusal(spark, root, inputs, mode) if strict else None
            if refused or decision.route == FAILED:
                outcome, error = "failed", failure_text(refused or decision.error)
            elif decision.appends:
                load_into(home, decision, inputs, row("loaded"))
                return home.table.rows()
            else:
                outcome = "empty"
        except Exception as problem:
            text = failure_text(f"{type(problem).__name__}: {problem}")
            append_runs(spark, home.ledger_path, [row("failed", text)])
            raise
    append_runs(spark, home.ledger_path, [row(outcome, error)])
    return home.rows(read_table(spark, root, "tax_totals"))


def _refusal(spark: SparkSession, root: str, inputs: LoadInputs, mode: int) -> str | None:
    """Why the pre-load checks refuse a load; None if they let it pass."""
    from fiscalflow.plans.checks import refusals

    refused = refusals(spark, root, inputs, mode)
    return refusal_text(refused) if refused else None


def refusal_text(refused: dict[str, int]) -> str:
    return "load refused: " + ", ".join(f"{check}={count}" for check, count in refused.items())


def load_key_range(spark: SparkSession, root: str, mode: int = 2, as_of=params.AS_OF) -> DataFrame:
    """Load for an incremental, interval or historical run (modes 1-3).

    A run with key bounds replaces its key range; a run with other bounds falls to the
    time-window route, exactly as the job decides it.
    """
    return load_mode(spark, root, mode, as_of)


def load_time_window(spark: SparkSession, root: str, mode: int = 1, as_of=params.AS_OF) -> DataFrame:
    """Load for a mode-1-3 run whose bounds are not keys: replace the batch's time window."""
    return load_mode(spark, root, mode, as_of)


def load_key_list(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """List-mode load: replace the target rows whose keys are in the removal list."""
    return load_mode(spark, root, params.LIST_MODE, as_of)


def load_unknown_mode_append(spark: SparkSession, root: str, mode: int = 0,
                             as_of=params.AS_OF) -> DataFrame:
    """Load for a mode the job does not know (0 or 5): append the batch, delete nothing."""
    return load_mode(spark, root, mode, as_of)


def load_run_report(spark: SparkSession, root: str, as_of=params.AS_OF) -> DataFrame:
    """For each mode 0-5, run alone against the original target: gate, route and counts.

    The batch and its statistics are computed once and shared by all six modes.
    """
    inputs = LoadInputs.from_tables(spark, root, as_of)
    decisions = [decide(m, inputs.runs.get(m), inputs.stats) for m in params.ALL_MODES]
    before, deleted = count_scopes(inputs.target, decisions, inputs.removal_keys)
    outcomes = [outcome_of(d, inputs, inputs.target, before, n) for d, n in zip(decisions, deleted)]
    return report_frame(spark, outcomes)


def scheduled_loads_in_sequence(spark: SparkSession, root: str, as_of=params.AS_OF,
                                modes: tuple[int, ...] = (1, 2, 3, 4), home: Home | None = None) -> DataFrame:
    """The daily schedule: modes 1 to 4 one after another, each on the previous result.

    The gates are judged on the ledger as it was before. Every mode gets a ledger row; a closed gate
    leaves the target as it is, and a failed run stops the sequence.
    """
    home = home or Home.of(spark)
    history = run_history(spark, root, home.ledger_path)
    latest = gates(history, read_table(spark, root, "archive_blobs").select("path"))
    runs = {mode: Run.of(row) for mode, row in latest.items() if row["gate_open"]}
    first = read_table(spark, root, "tax_totals")
    inputs, run_id = None, next_run_id(history)
    for step, mode in enumerate(modes):
        row = lambda outcome, error=None: run_row(run_id + step, mode, latest.get(mode), outcome, as_time(as_of), error)
        if mode not in runs:
            append_runs(spark, home.ledger_path, [row("closed")])
            continue
        try:
            inputs = inputs or LoadInputs.from_tables(spark, root, as_of, ledger=history, runs=runs)
            decision = decide(mode, runs[mode], inputs.stats)
            if decision.appends:
                load_into(home, decision, inputs, row("loaded"))
                continue
        except Exception as problem:
            text = failure_text(f"{type(problem).__name__}: {problem}")
            append_runs(spark, home.ledger_path, [row("failed", text)])
            raise
        if decision.route == FAILED:
            append_runs(spark, home.ledger_path, [row("failed", failure_text(decision.error))])
            break
        append_runs(spark, home.ledger_path, [row("empty")])
    return home.rows(first)


# --- the same loads in SQL -------------------------------------------------------------------------


def _route_sql(mode: int, as_of: str) -> str:
    """One row: gate, route, key bounds and batch bounds of a mode's load, in SQL."""
    from fiscalflow.plans import ledger as ledger_plans
    from fiscalflow.plans import sqlparts

    if mode in params.KEY_RANGE_MODES:
        route = (
            "CASE WHEN regexp_full_match(run.cod_chave_inicial, '[0-9]+') THEN "
            "CASE WHEN regexp_full_match(run.cod_chave_final, '[0-9]+') THEN 'key_range' "
            "ELSE 'failed' END "
            "WHEN st.lo IS NULL THEN 'append' ELSE 'time_window' END"
        )
    elif mode == params.LIST_MODE:
        route = "'key_list'"
    else:
        route = "'append'"
    return f"""(
WITH st AS (SELECT count(*) AS n, min(DAT_RECEBIMENTO_ES) AS lo, max(DAT_RECEBIMENTO_ES) AS hi
            FROM {sqlparts.batch(as_of)}),
run AS (SELECT * FROM ({ledger_plans.ELIGIBLE_RUNS_SQL}) e
        WHERE e.cod_rotina = {params.ROUTINE} AND e.tip_execucao = {mode})
SELECT EXISTS (SELECT 1 FROM run) AS gate,
       CASE WHEN NOT EXISTS (SELECT 1 FROM run) OR st.n = 0 THEN 'none'
            ELSE (SELECT {route} FROM run, st) END AS route,
       (SELECT TRY_CAST(cod_chave_inicial AS HUGEINT) FROM run) AS klo,
       (SELECT TRY_CAST(cod_chave_final AS HUGEINT) FROM run) AS khi,
       st.lo, st.hi, st.n
FROM st)"""


def load_sql(mode: int, as_of: str = params.AS_OF, target: str = "tax_totals",
             blocked_by: tuple[int, ...] = ()) -> str:
    """One mode's load stated in SQL (gate, route and replacement) over the named tables.

    ``blocked_by`` lists earlier modes of a sequence whose failure stops this one.
    """
    from fiscalflow.plans import sqlparts

    blocked = " OR ".join(
        f"(SELECT route FROM {_route_sql(m, as_of)}) = 'failed'" for m in blocked_by
    ) or "false"
    return f"""(
WITH r0 AS {_route_sql(mode, as_of)},
r AS (SELECT CASE WHEN {blocked} THEN 'none' ELSE route END AS route, klo, khi, lo, hi FROM r0)
SELECT t.* FROM {target} t, r
WHERE NOT coalesce(
  (r.route = 'key_range' AND t.ID_NF3E > r.klo AND t.ID_NF3E <= r.khi)
  OR (r.route = 'time_window' AND t.DAT_RECEBIMENTO_ES BETWEEN r.lo AND r.hi)
  OR (r.route = 'key_list' AND EXISTS (SELECT 1 FROM removal_keys k WHERE k.ID_NF3E = t.ID_NF3E)),
  false)
UNION ALL
SELECT b.* FROM {sqlparts.batch(as_of)} b, r
WHERE r.route IN ('key_range', 'time_window', 'key_list', 'append'))"""


def run_report_sql(as_of: str = params.AS_OF) -> str:
    parts = []
    for m in params.ALL_MODES:
        parts.append(f"""
SELECT {m} AS mode, r.gate AS gate_open, r.route,
       CASE WHEN r.gate AND r.route <> 'failed' THEN r.n ELSE 0 END AS batch_rows,
       CASE WHEN r.route = 'failed' THEN 0
            ELSE (SELECT count(*) FROM tax_totals) + (CASE WHEN r.route IN ('key_range',
              'time_window', 'key_list', 'append') THEN r.n ELSE 0 END)
              - (SELECT count(*) FROM {load_sql(m, as_of)}) END AS deleted,
       CASE WHEN r.route IN ('key_range', 'time_window', 'key_list', 'append') THEN r.n
            ELSE 0 END AS inserted,
       CASE WHEN r.route = 'failed' THEN 0
            ELSE (SELECT count(*) FROM {load_sql(m, as_of)}) END AS final_rows
FROM {_route_sql(m, as_of)} r""")
    return "\nUNION ALL\n".join(parts)


def sequence_sql(modes: tuple[int, ...] = (1, 2, 3, 4), as_of: str = params.AS_OF) -> str:
    current = "tax_totals"
    for i, m in enumerate(modes):
        current = load_sql(m, as_of, current, modes[:i])
    return f"SELECT * FROM {current}"


LOAD_KEY_RANGE_SQL = f"SELECT * FROM {load_sql(2)}"
LOAD_TIME_WINDOW_SQL = f"SELECT * FROM {load_sql(1)}"
LOAD_KEY_LIST_SQL = f"SELECT * FROM {load_sql(params.LIST_MODE)}"
LOAD_UNKNOWN_MODE_APPEND_SQL = f"SELECT * FROM {load_sql(0)}"
LOAD_RUN_REPORT_SQL = run_report_sql()
SCHEDULED_LOADS_IN_SEQUENCE_SQL = sequence_sql()


# --- restart ---------------------------------------------------------------------------------


def restart_load(spark: SparkSession, root: str, target: DataFrame, ledger: DataFrame, mode: int,
                 as_of=params.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Finish a load that stopped between its delete and its append.

    The restart mark is the mode's latest ledger row with status 3 (restart). The same batch is
    recomputed from the staged tables and the same scope is replaced again in the stopped
    target, so the result is what one uninterrupted load leaves (batch rows outside the scope
    that were already appended stay beside the new copies). A succeeded ledger row is appended.
    """
    staged = read_staged(spark, table_path(root, "staged_invoices"))
    index = read_index(spark, table_path(root, "receipt_index"))
    inputs = LoadInputs.build(
        spark,
        target=target,
        batch=typed_batch(staged, index, as_of),
        removal_keys=read_table(spark, root, "removal_keys").select(KEY_COLUMN),
        ledger=ledger.select(*ledger_ops.LEDGER_COLUMNS),
        archives=read_table(spark, root, "archive_blobs").select("path"),
    )
    mark = ledger_ops.latest_runs(
        ledger.where((F.col("cod_rotina") == params.ROUTINE) & (F.col("tip_execucao") == mode))
    ).collect()
    if not mark or mark[0]["sts_rotina"] != ledger_ops.RESTART:
        raise ValueError(f"no restart mark for mode {mode} in the ledger")
    decision = decide(mode, inputs.runs.get(mode), inputs.stats)
    row = run_row(next_run_id(inputs.ledger), mode, mark[0], "loaded", as_time(as_of))
    home = Home.of(spark, out_dir)
    if decision.appends:
        load_into(home, decision, inputs, row)
    return home.rows(target)
