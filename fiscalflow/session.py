"""Session-level helpers: table locations, the shared work folder and lineage cuts.

Jobs write staged copies, quarantines and new target versions under the folder the cluster names
in ``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a lost executor never
takes materialized data with it. The helpers only read the setting; callers that run without one
(tests, local runs) set it before building jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the files jobs write; it is the session's checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``). A session running in
    local mode without one gets a fresh scratch folder, set as its checkpoint folder.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write staged data need a shared folder"
        )
    scratch = tempfile.mkdtemp(prefix="fiscalflow-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir() or scratch


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder path of the work folder (not created until written)."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has been completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet to a fresh folder of the shared work folder and read back,
    so later actions and lost executors never recompute the upstream plan.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_arrow_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs run here send rows to Python in batches of about ``size`` bytes.

    For rows of large values: a Python worker holds two batches at a time, besides what it makes of them.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of CPU-heavy work over the partitions that the session asks for.

    ``spark.fiscalflow.spreadPartitions`` is for inputs whose few large row groups would keep most
    cores idle. Without the setting the scan's own partitions stay, and no shuffle is added.
    """
    partitions = df.sparkSession.conf.get("spark.fiscalflow.spreadPartitions", None)
    return df.repartition(int(partitions)) if partitions else df
