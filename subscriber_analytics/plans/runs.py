"""Where a job run writes its tables and files when the caller names no place."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from subscriber_analytics.session import checkpoint_dir
from subscriber_analytics.sinks.catalog import ensure_namespace

WAREHOUSE_NAMESPACE = "warehouse"
ANALYTICS_NAMESPACE = "analytics"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this run, inside the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def namespace(spark: SparkSession, name: str) -> str:
    """Use namespace `name`, creating it in a fresh run folder if it is absent."""
    if not spark.catalog.databaseExists(name):
        ensure_namespace(spark, name, run_folder(spark, f"{name}.db"))
    return name
