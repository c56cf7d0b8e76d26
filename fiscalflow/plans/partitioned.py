"""A load into a month-partitioned target that is there already.

The load rewrites only affected months: those that hold a row to delete or receive a row of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.plans import loads, params
from fiscalflow.session import read_table


def write_target_partitioned(spark: SparkSession, root: str, mode: int = 1, as_of=params.AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Key-range load (routed as the run's bounds require) into a month-partitioned target.

    The target folder is first written from ``tax_totals``; the load then rewrites only the
    affected months. Returns the rows read back from the folder, with their month.
    """
    home = loads.Home.of(spark, out_dir)
    home.table.create(read_table(spark, root, "tax_totals"))
    loads.load_mode(spark, root, mode, as_of, home=home)
    return home.table.read()


WRITE_TARGET_PARTITIONED_SQL = (
    f"SELECT *, strftime(DAT_RECEBIMENTO_ES, '%Y-%m') AS receipt_month FROM {loads.load_sql(1)}"
)
