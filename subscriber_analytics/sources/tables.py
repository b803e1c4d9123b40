"""Read the project's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` in a folder holding one `<name>.parquet` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema; no inference pass.

    Known tables are read with their declared schema so that a file with a
    drifted layout fails loudly instead of changing types downstream.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user rows from landed CSV files, all user fields as text."""
    return read_table(spark, tables_dir, "raw_users")
