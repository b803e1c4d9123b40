"""The history of the declared checks, kept up to date as files land."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions import utc_date
from subscriber_analytics.operators.check_history import ANALYTICS_MODEL, PLAN, STAGED_MODEL, check_history, value_counts
from subscriber_analytics.operators.cleaning import CLEAN_COLUMNS, accepted_users, classify_users
from subscriber_analytics.session import reliable_checkpoint
from subscriber_analytics.sinks.catalog import ensure_namespace, put_batch

COUNTS_TABLE = "user_value_counts"
COUNTED_FILES_TABLE = "counted_user_files"


def _counted_columns(checks: DataFrame) -> list[str]:
    """The columns of the loaded users that the checks need counts of."""
    needed = {PLAN}
    for check in checks.select("check_id", "model", "column_name", "check_name").collect():
        known = {STAGED_MODEL: ("id", *CLEAN_COLUMNS), ANALYTICS_MODEL: (PLAN, "user_count", "avg_spend")}.get(check.model, ())
        if check.column_name not in known or check.check_name not in ("not_null", "unique", "accepted_values"):
            raise ValueError(f"check {check.check_id} cannot be followed: {check.check_name} on {check.model}.{check.column_name}")
        if check.column_name == "id" and check.check_name == "accepted_values":
            raise ValueError(f"check {check.check_id}: ids are given by the load, so they have no accepted values")
        if check.model == STAGED_MODEL and check.column_name != "id":
            needed.add(check.column_name)
    return sorted(needed)


def follow_checks(raw: DataFrame, checks: DataFrame, database: str) -> DataFrame:
    """Count the values of files not counted before; return the failures of every check after each day.

    Only new files are read. Their counts are one batch, named after the
    number of files before it, so a run that stopped before it noted its
    files is replaced by the next one. Counts are kept per set of columns:
    when checks name a new column, all files are counted again.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, database)
    columns = _counted_columns(checks)
    label = f"{zlib.crc32(','.join(columns).encode()):08x}"
    counts, ledger = (f"{database}.{table}_{label}" for table in (COUNTS_TABLE, COUNTED_FILES_TABLE))
    counted = 0
    if spark.catalog.tableExists(ledger):
        counted = spark.table(ledger).count()
        raw = raw.join(spark.table(ledger).select("src_file"), "src_file", "left_anti")
    files = reliable_checkpoint(raw.groupBy("src_file").agg(utc_date(F.min("landed_at")).alias("landed_date")))
    if not counted or not files.isEmpty():
        batch = f"{counted:012d}"
        users = accepted_users(classify_users(raw, keep=("landed_at",))).withColumn("landed_date", utc_date("landed_at"))
        put_batch(value_counts(users, columns), counts, batch)
        put_batch(files, ledger, batch)
    return check_history(spark.table(counts), checks, spark.table(ledger))
