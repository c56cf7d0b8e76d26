"""A lasting target table partitioned by receipt month, of which a change rewrites only some months.

The table is a plain Parquet folder, ``receipt_month=YYYY-MM``, that any reader can scan. Rows are in
order of their key within a month, so that statistics let a scan for a key range skip most row groups.

Changes are safe to stop at any moment. A change first writes the new rows aside, then notes what it is
about to do in a log, and only then touches the table. If it stops in between, the noted change can be
finished from the rows written aside, however many months it had reached. The log lies in the folder
``_changes`` of the table, which Spark's readers skip. It holds, for change N:

``N.lock``      created by the writer that makes the change; nobody else may change the table
``N.plan``      written once the new rows are complete: the months, and where the new rows are
``N.done``      the change is complete
``N.released``  the writer failed, or was found dead

A writer takes the next number if the last one is done or released, and first finishes the change that
a plan without an end describes. Files are only ever added to the log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, RECEIPT_TIME, TARGET_COLUMNS, target_schema
from fiscalflow.functions.text import month_text
from fiscalflow.session import fresh_dir, written
from fiscalflow.sinks import files

PARTITION = "receipt_month"
LOG = "_changes"


class TableLocked(RuntimeError):
    """Another writer is changing the table, or died while it did."""


def with_month(rows: DataFrame) -> DataFrame:
    """The target's columns and the receipt month, null where there is no receipt time."""
    return rows.select(*TARGET_COLUMNS, month_text(F.col(RECEIPT_TIME)).alias(PARTITION))


def in_months(months: Iterable[str | None]) -> Column:
    """Whether a row lies in one of these months, as a filter on partitions."""
    months = set(months)
    named = F.col(PARTITION).isin(sorted(months - {None}))
    return named | F.col(PARTITION).isNull() if None in months else named


def count_by_month(rows: DataFrame) -> dict[str | None, int]:
    """Rows per receipt month; one number per calendar month reaches the driver."""
    months = rows.groupBy(month_text(F.col(RECEIPT_TIME)).alias("month")).count()
    return {row["month"]: row["count"] for row in months.collect()}


@dataclass(frozen=True)
class Change:
    """What a change does to the table: ``months`` to replace with, or add, the rows in ``staged``."""

    months: list[str | None]
    staged: str
    #: Added rows leave the months' files alone. These are the files there were before.
    adds: bool = False
    files: list[str] = field(default_factory=list)
    #: What the caller wants to know again if it has to finish the change.
    note: dict = field(default_factory=dict)
    #: A second folder of new rows, which several changes may have in common.
    shared: str | None = None


class MonthTable:
    """The target table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = f"{self.path}/{LOG}"

    def exists(self) -> bool:
        return written(self.spark, self.path)

    def read(self) -> DataFrame:
        """All rows, with their month."""
        return self.spark.read.schema(target_schema().add(PARTITION, "string")).parquet(self.path)

    def rows(self) -> DataFrame:
        return self.read().select(*TARGET_COLUMNS)

    def create(self, rows: DataFrame) -> None:
        """Write the first rows of a new table; the folder must not exist."""
        self._ordered(with_month(rows)).write.partitionBy(PARTITION).parquet(self.path)

    @staticmethod
    def _ordered(rows: DataFrame) -> DataFrame:
        # Ranges of month and key share out large months over many tasks, and each file spans few keys.
        return rows.repartitionByRange(PARTITION, KEY_COLUMN).sortWithinPartitions(PARTITION, KEY_COLUMN)

    # --- one writer at a time --------------------------------------------------------------------

    def _numbers(self, kind: str) -> list[int]:
        return [int(n.split(".")[0]) for n in files.file_names(self.spark, self.log) if n.endswith(f".{kind}")]

    def _mark(self, number: int, kind: str, text: str = "") -> bool:
        return files.create_file(self.spark, f"{self.log}/{number:08d}.{kind}", text)

    @contextmanager
    def writer(self, owner: str, finished: Callable[[Change], None] = lambda change: None) -> Iterator[Writer]:
        """Hold the table for one change; what a stopped writer left undone is finished first.

        ``finished`` is then called with that change, before it counts as done. Raises ``TableLocked``
        while another writer holds the table. ``release`` frees it from a dead one.
        """
        last = max(self._numbers("lock"), default=0)
        free = not last or last in self._numbers("done") or last in self._numbers("released")
        number = last + 1
        if not free or not self._mark(number, "lock", owner):
            holder = files.read_file(self.spark, f"{self.log}/{last if not free else number:08d}.lock")
            raise TableLocked(f"{self.path} is being changed by {holder!r}")
        writer = Writer(self, number)
        try:
            writer.finish_pending(owner, finished)
            yield writer
        except BaseException:
            self._mark(writer.number, "released")
            raise
        self._mark(writer.number, "done")

    def release(self, older_than: float) -> bool:
        """Free the table from a writer that died, if its lock is older than so many seconds.

        The change it was making, if it had begun, is finished by the next writer.
        """
        last = max(self._numbers("lock"), default=0)
        if not last or last in self._numbers("done") or last in self._numbers("released"):
            return False
        if files.file_age(self.spark, f"{self.log}/{last:08d}.lock") < older_than:
            return False
        return self._mark(last, "released")

    def pending(self) -> Change | None:
        """The change that a stopped writer began and nobody finished."""
        last = max(self._numbers("plan"), default=0)
        if not last or max(self._numbers("done"), default=0) >= last:
            return None
        try:
            return Change(**json.loads(files.read_file(self.spark, f"{self.log}/{last:08d}.plan")))
        except ValueError:
            # The writer stopped while it wrote the plan, so it had not touched the table.
            return None

    def files_of(self, months: Iterable[str | None]) -> list[str]:
        """The data files of these months."""
        folders = [f"/{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}/" for month in months]
        return sorted(path for path in self.read().inputFiles() if any(folder in path for folder in folders))


class Writer:
    """The only one that may change a table, from ``MonthTable.writer``; it makes at most one change."""

    def __init__(self, table: MonthTable, number: int):
        self.table, self.number = table, number
        self.spark = table.spark

    def finish_pending(self, owner: str, finished: Callable[[Change], None]) -> None:
        change = self.table.pending()
        if change is None:
            return
        if change.adds:
            # Some of the added files may be there already, so start again from the files before them.
            before = self.spark.read.schema(target_schema()).parquet(*change.files) if change.files else None
            rows = self._staged(change).select(*TARGET_COLUMNS)
            rows = rows if before is None else before.unionByName(rows)
            change = Change(change.months, self.aside(rows), note=change.note)
            self._note(change)
        self.apply(change)
        finished(change)
        self.table._mark(self.number, "done")
        self.number += 1
        if not self.table._mark(self.number, "lock", owner):
            raise TableLocked(f"{self.table.path} was taken by another writer")

    def aside(self, rows: DataFrame, in_order: bool = False) -> str:
        """Write rows to a new folder by month and key; return its path.

        ``in_order`` says that they are filtered from what the table's ``read`` gives. Its files span few
        keys each, so such rows are not shuffled again.
        """
        path = fresh_dir(self.spark, "months")
        if in_order:
            ordered = rows.select(*TARGET_COLUMNS, PARTITION).sortWithinPartitions(PARTITION, KEY_COLUMN)
        else:
            ordered = self.table._ordered(with_month(rows))
        ordered.write.partitionBy(PARTITION).parquet(path)
        return path

    def _staged(self, change: Change) -> DataFrame:
        schema = target_schema().add(PARTITION, "string")
        staged = self.spark.read.schema(schema).parquet(change.staged)
        return staged.unionByName(self.spark.read.schema(schema).parquet(change.shared)) if change.shared else staged

    def plan(self, months: Iterable[str | None], rows: DataFrame, note: dict | None = None, adds: bool = False) -> Change:
        """Write ``rows`` aside and note the change; from here on it will be finished."""
        return self.plan_staged(months, self.aside(rows), note, adds)

    def plan_staged(self, months: Iterable[str | None], staged: str, note: dict | None = None, adds: bool = False,
                    shared: str | None = None) -> Change:
        """Note a change whose rows ``aside`` has written; from here on it will be finished."""
        months = sorted(months, key=lambda month: (month is None, month))
        change = Change(months, staged, adds, self.table.files_of(months) if adds else [], note or {}, shared)
        self._note(change)
        return change

    def _note(self, change: Change) -> None:
        if self.number in self.table._numbers("released"):
            raise TableLocked(f"{self.table.path} was released to another writer")
        self.table._mark(self.number, "plan", json.dumps(asdict(change)))

    def apply(self, change: Change, only: list[str | None] | None = None) -> None:
        """Make the noted rows all that the table holds in the change's months, or add them.

        All other months keep their files, and months whose rows are added keep theirs beside new ones.
        With ``only`` it stops after these of the months.
        """
        months = change.months if only is None else only
        staged = self._staged(change).where(in_months(months))
        ordered = staged.sortWithinPartitions(PARTITION, KEY_COLUMN).write.partitionBy(PARTITION)
        if change.adds:
            ordered.mode("append").parquet(self.table.path)
            return
        filled = {row[0] for row in staged.select(PARTITION).distinct().collect()}
        if filled:
            ordered.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.table.path)
        empty_months(self.spark, self.table.path, [month for month in months if month not in filled])

    def replace(self, months: Iterable[str | None], rows: DataFrame, note: dict | None = None) -> None:
        """Make ``rows`` all that the table holds in ``months``."""
        self.apply(self.plan(months, rows, note))


def empty_months(spark: SparkSession, path: str, months: list[str | None]) -> None:
    """Overwrite each month with no rows (Spark removes its old files)."""
    if not months:
        return
    name = f"fiscalflow_target_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in target_schema().fields)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in target_schema().fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}, {PARTITION} string) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for month in months:
            spec = "NULL" if month is None else f"'{month}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = {spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
