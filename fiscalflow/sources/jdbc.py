"""Database connectors: slice extraction from the source database and batched warehouse appends.

Both are plain Spark JDBC reads and writes. Reads are split into parallel range queries on the
key; writes append in batches over at most ``max_connections`` concurrent connections. The
warehouse table is created with the field map's declared types when it does not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.fieldmap import KEY_COLUMN, TARGET_COLUMNS, target_schema, target_sql_types


def create_table_column_types() -> str:
    """The ``createTableColumnTypes`` option: every target column with its declared type."""
    return ", ".join(f"{name} {sql}" for name, sql in target_sql_types())


def conform_for_sink(df: DataFrame) -> DataFrame:
    """Target columns in order with their declared types; a null key fails the write task.

    Casting before the write keeps amounts exact: the database receives ``decimal(16,2)``
    values, never text or doubles it would truncate.
    """
    types = {f.name: f.dataType for f in target_schema().fields}
    key = F.col(KEY_COLUMN)
    checked = F.when(key.isNull(), F.raise_error(F.lit("null invoice key in batch"))).otherwise(key)
    return df.select(
        *[(checked if c == KEY_COLUMN else F.col(c)).cast(types[c]).alias(c) for c in TARGET_COLUMNS]
    )


def append_options(url: str, table: str, batch_size: int, max_connections: int,
                   user: str | None = None, password: str | None = None,
                   connect_timeout: int | None = None, login_timeout: int | None = None,
                   socket_timeout: int | None = None, **extra: str) -> dict[str, str]:
    """Writer options for a batched, connection-capped append (timeouts go to the driver)."""
    opts = {
        "url": url,
        "dbtable": table,
        "batchsize": str(batch_size),
        "numPartitions": str(max_connections),
        "createTableColumnTypes": create_table_column_types(),
    }
    for name, value in (("user", user), ("password", password), ("connectTimeout", connect_timeout),
                        ("loginTimeout", login_timeout), ("socketTimeout", socket_timeout)):
        if value is not None:
            opts[name] = str(value)
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                max_connections: int = 8, **options) -> None:
    """Append the typed batch to a database table in batches of ``batch_size`` rows.

    Spark coalesces the batch to at most ``max_connections`` partitions, one connection each.
    """
    writer = conform_for_sink(df).write.format("jdbc").mode("append")
    writer.options(**append_options(url, table, batch_size, max_connections, **options)).save()


def extract_jdbc(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int,
                 partitions: int, where: str | None = None, **options: str) -> DataFrame:
    """Rows of a database table with ``lo < key <= hi``, read as parallel range queries.

    The partition bounds only split the read; the key filter is applied explicitly (and
    pushed into each range query) so rows outside the slice never arrive.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(partitions))
        .options(**options)
    )
    df = reader.load().where((F.col(key) > F.lit(lo)) & (F.col(key) <= F.lit(hi)))
    return df.where(where) if where else df
