"""Catalog tables: namespaces, replacement without a gap, publishing and appending."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
KEPT_SNAPSHOTS = 3


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is absent; an existing one is used as it is."""
    if spark.catalog.databaseExists(name):
        return
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(name)}{clause}")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with this schema, to append to, if it is absent."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(name)


# ---- tables that are replaced as a whole ------------------------------------------
#
# Such a table is a view over its latest snapshot, a table of its own that never
# changes. New rows become visible when the view is switched, in one step.


def _snapshots(spark: SparkSession, name: str) -> list[str]:
    """The complete snapshots of a table, oldest first."""
    namespace, _, table = name.rpartition(".")
    place = f" IN {_quote(namespace)}" if namespace else ""
    found = (row.tableName for row in spark.sql(f"SHOW TABLES{place}").collect())
    own = sorted(one for one in found if re.fullmatch(re.escape(table.lower()) + r"__[0-9]{20}", one.lower()))
    return [f"{namespace}.{one}" if namespace else one for one in own]


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "VIEW"


def _show(spark: SparkSession, name: str, snapshot: str) -> None:
    """Let `name` show the rows of a snapshot from now on."""
    if spark.catalog.tableExists(name) and not _is_view(spark, name):
        # A table from before it was kept in snapshots becomes the oldest of them.
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(f'{name}__{0:020d}')}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM {_quote(snapshot)}")


def _take_snapshot(df: DataFrame, name: str) -> str:
    snapshot = f"{name}__{time.time_ns():020d}"
    df.write.format("parquet").saveAsTable(snapshot)
    return snapshot


def _replace(df: DataFrame, name: str, snapshot: str | None = None) -> None:
    spark = df.sparkSession
    _show(spark, name, snapshot or _take_snapshot(df, name))
    for old in _snapshots(spark, name)[:-KEPT_SNAPSHOTS]:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(old)}")


def ensure_refreshed_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty table, to be replaced by `refresh_table`, if it is absent."""
    if spark.catalog.tableExists(name):
        return
    earlier = _snapshots(spark, name)
    _show(spark, name, earlier[-1] if earlier else _take_snapshot(spark.createDataFrame([], schema), name))


def refresh_table(df: DataFrame, name: str, on_empty: str = "keep", rows: int | None = None) -> int:
    """Replace every row of table `name` with `df`; readers see the old rows until all new ones are written.

    A write that fails or stops leaves the old rows. The table is there at
    any time, and queries that began before a refresh finish on the rows they
    began with, through KEPT_SNAPSHOTS - 1 further refreshes. With
    `on_empty='keep'` an empty input keeps the old rows; with `'clear'` it
    empties the table. Columns are aligned to the existing table by name.
    Returns the number of rows now loaded. `rows`, when the caller already
    knows it, spares counting the input.
    """
    if on_empty not in ("keep", "clear"):
        raise ValueError("on_empty must be 'keep' or 'clear'")
    spark = df.sparkSession
    ensure_refreshed_table(spark, name, df.schema)
    df = df.select(*spark.table(name).columns)
    if rows == 0 and on_empty == "keep":
        return spark.table(name).count()
    snapshot = _take_snapshot(df, name)
    if rows is None:
        # Counting the written snapshot reads Parquet footers only.
        rows = spark.table(snapshot).count()
        if rows == 0 and on_empty == "keep":
            spark.sql(f"DROP TABLE IF EXISTS {_quote(snapshot)}")
            return spark.table(name).count()
    _replace(df, name, snapshot)
    return rows


def publish_table(df: DataFrame, name: str) -> None:
    """Replace table `name`, schema included, with a typed DataFrame; a write that fails leaves the old table."""
    _replace(df, name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to table `name`, creating it if absent; columns align by name."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        existing = [f.name for f in spark.table(name).schema.fields]
        df.select(*existing).write.format("parquet").mode("append").saveAsTable(name)
    else:
        df.write.format("parquet").saveAsTable(name)


def put_batch(df: DataFrame, name: str, batch: str) -> None:
    """Make `df` the batch `batch` of table `name`, which is partitioned by batch and created if absent.

    Put again, as after a stop, the rows replace those of the same batch; all
    other rows stay as they are, whoever wrote them. Columns align by name,
    and those that `df` lacks become null.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.withColumn(BATCH_COLUMN, F.lit(batch)).write.format("parquet").partitionBy(BATCH_COLUMN).saveAsTable(name)
        return
    table = spark.table(name)
    if BATCH_COLUMN not in table.columns:
        raise ValueError(f"{name} is not partitioned by {BATCH_COLUMN}")
    columns = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]
    rows = df.select(*[column for f, column in zip(table.schema, columns) if f.name != BATCH_COLUMN])
    label = batch.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({BATCH_COLUMN} = '{label}') SELECT * FROM {{rows}}", rows=rows)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into ranges of a numeric column when given.

    Without a partition column the read is a single task, which suits only
    small tables; give `id` and its bounds for the users table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Write to a database table over JDBC in batches from parallel writers.

    Overwrite truncates the table instead of dropping it, so its declared
    types and constraints stay. A JDBC overwrite is not atomic for readers.
    """
    out = df.coalesce(writers) if writers else df
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
