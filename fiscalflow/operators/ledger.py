"""The run ledger: latest runs, the load gate and failure records, for all routines at once.

"Latest row per group" is computed as the maximum of a struct ordered by (run_ts, run_id), so it
is a plain hash aggregate with map-side partial aggregation: a routine with a huge history never
has to be gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fiscalflow.functions.text import error_text

LEDGER_COLUMNS = (
    "run_id",
    "run_ts",
    "cod_rotina",
    "tip_execucao",
    "sts_rotina",
    "cod_estagio",
    "cod_chave_inicial",
    "cod_chave_final",
    "dsc_erro",
)
GROUP = ("cod_rotina", "tip_execucao")
SUCCEEDED, FAILED, RESTART = 1, 2, 3


def _latest_struct() -> Column:
    rest = [c for c in LEDGER_COLUMNS if c not in ("run_ts", "run_id")]
    return F.max(F.struct(F.col("run_ts"), F.col("run_id"), *[F.col(c) for c in rest]))


def latest_runs(ledger: DataFrame) -> DataFrame:
    """The row with the greatest ``run_ts`` (then ``run_id``) per routine and mode."""
    agg = ledger.groupBy(*GROUP).agg(_latest_struct().alias("_last"))
    return agg.select(*[F.col(f"_last.{c}").alias(c) for c in LEDGER_COLUMNS])


def archive_mode(path: Column) -> Column:
    """The path segment after a ``TAR_Files`` segment (text), or null."""
    seg = F.regexp_extract(path, r"(^|/)TAR_Files/([^/]+)(/|$)", 2)
    return F.when(seg != "", seg)


def modes_with_files(archives: DataFrame) -> DataFrame:
    """Distinct mode segments that hold at least one archive; one row per mode folder."""
    return (
        archives.select(archive_mode(F.col("path")).alias("_mode"))
        .where(F.col("_mode").isNotNull())
        .distinct()
    )


def gate_decisions(latest: DataFrame, archives: DataFrame) -> DataFrame:
    """Per latest run: whether files exist for its mode, status and stage allow a load."""
    modes = modes_with_files(archives).select(F.col("_mode"), F.lit(True).alias("_files"))
    flagged = latest.join(
        modes, latest["tip_execucao"].cast("string") == modes["_mode"], "left"
    )
    files = F.coalesce(F.col("_files"), F.lit(False))
    status = F.coalesce(F.col("sts_rotina").isin(SUCCEEDED, RESTART), F.lit(False))
    stage = F.coalesce(F.col("cod_estagio") >= 3, F.lit(False))
    return flagged.select(
        *[F.col(c) for c in LEDGER_COLUMNS],
        files.alias("files_present"),
        status.alias("status_ok"),
        stage.alias("stage_ok"),
        (files & status & stage).alias("gate_open"),
    )


def eligible_runs(latest: DataFrame, archives: DataFrame) -> DataFrame:
    """Latest runs whose gate is open: files present, status 1 or 3, stage at least 3."""
    return gate_decisions(latest, archives).where("gate_open").select(*LEDGER_COLUMNS)


def run_status_summary(ledger: DataFrame) -> DataFrame:
    """Per routine and mode: run counts by outcome, last success and last status."""
    agg = ledger.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("sts_rotina") == SUCCEEDED).alias("succeeded"),
        F.count_if(F.col("sts_rotina") == FAILED).alias("failed"),
        F.count_if(F.col("sts_rotina") == RESTART).alias("restart"),
        F.max(F.when(F.col("sts_rotina") == SUCCEEDED, F.col("run_ts"))).alias("last_success"),
        F.max(F.struct("run_ts", "run_id", "sts_rotina")).alias("_last"),
    )
    return agg.select(
        *GROUP, "runs", "succeeded", "failed", "restart", "last_success",
        F.col("_last.sts_rotina").alias("last_status"),
    )


def failure_rows(ledger: DataFrame, errors: DataFrame) -> DataFrame:
    """Ledger rows for caught failures: status 2, stage and bounds of the run they interrupted.

    Stage and bounds come from the latest ledger row of the same routine and mode recorded at
    or before the failure (an as-of lookup by run time, then run id). It is found in two levels
    so that no routine's whole history is ordered in one task:

    1. the last ledger state of every (routine, mode, day) is a partial aggregate; a running
       maximum over day rows (at most one per calendar day and group) gives the state carried
       into each day from earlier days;
    2. inside one (routine, mode, day), ledger rows and failures are ordered by time and the
       last ledger state seen so far is carried forward to each failure.

    The later of the two states is the answer. No pairs of rows are formed.
    """
    state = F.struct(
        F.col("_t"), F.col("_order"), F.col("cod_estagio"), F.col("cod_chave_inicial"),
        F.col("cod_chave_final"),
    )
    led = ledger.select(
        *GROUP, F.col("run_ts").alias("_t"), F.col("run_id").alias("_order"),
        "cod_estagio", "cod_chave_inicial", "cod_chave_final",
    ).withColumn("_day", F.datediff(F.to_date("_t"), F.lit("1970-01-01").cast("date")))
    state_type = led.select(state.alias("s")).schema["s"].dataType
    err = errors.select(
        "run_id", *GROUP, F.col("failed_at").alias("_t"),
        error_text(F.col("log_name"), F.col("message")).alias("dsc_erro"),
    ).withColumn("_day", F.datediff(F.to_date("_t"), F.lit("1970-01-01").cast("date")))

    days = led.groupBy(*GROUP, "_day").agg(F.max(state).alias("_last")).unionByName(
        err.select(*GROUP, "_day").distinct().withColumn("_last", F.lit(None).cast(state_type))
    )
    earlier = Window.partitionBy(*GROUP).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        days.withColumn("_carry", F.max("_last").over(earlier))
        .groupBy(*GROUP, "_day")
        .agg(F.max("_carry").alias("_carry"))
    )

    tagged = led.select(
        *GROUP, "_day", "_t", F.lit(0).alias("_kind"), "_order", state.alias("_state"),
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("string").alias("dsc_erro"),
    ).unionByName(
        err.select(
            *GROUP, "_day", "_t", F.lit(1).alias("_kind"), F.col("run_id").alias("_order"),
            F.lit(None).cast(state_type).alias("_state"), "run_id", "dsc_erro",
        )
    )
    same_day = (
        Window.partitionBy(*GROUP, "_day")
        .orderBy("_t", "_kind", "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        tagged.withColumn("_today", F.last("_state", ignorenulls=True).over(same_day))
        .where(F.col("_kind") == 1)
        .join(carried, [*GROUP, "_day"], "left")
        .withColumn("_prev", F.greatest("_today", "_carry"))
    )
    return found.select(
        F.col("run_id"),
        F.col("_t").alias("run_ts"),
        F.col("cod_rotina"),
        F.col("tip_execucao"),
        F.lit(FAILED).alias("sts_rotina"),
        F.coalesce(F.col("_prev.cod_estagio"), F.lit(0)).alias("cod_estagio"),
        F.col("_prev.cod_chave_inicial").alias("cod_chave_inicial"),
        F.col("_prev.cod_chave_final").alias("cod_chave_final"),
        F.col("dsc_erro"),
    )
