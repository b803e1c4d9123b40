"""Streaming sources: landed user files and posted request bodies.

Both are folders that new Parquet files land in. Files are read with a
fixed schema (no inference on a stream) and oldest first, so with one file
per trigger every micro-batch is one delivery, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.schemas import RAW_USERS, USER_REQUESTS

# Files are never skipped for their age: a late delivery must still be read.
MAX_FILE_AGE = "36500d"


def _file_stream(spark: SparkSession, schema, folder: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def landed_user_files(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw user rows of files landing in `folder`, one file per micro-batch by default."""
    return _file_stream(spark, RAW_USERS, folder, files_per_trigger)


def posted_requests(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Add-user request bodies landing in `folder` in arrival order."""
    return _file_stream(spark, USER_REQUESTS, folder, files_per_trigger)
