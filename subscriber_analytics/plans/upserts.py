"""Incremental merge of landed user files into a table keyed by email.

Each run reads only files not yet recorded in a ledger table, quarantines
their rejected rows, merges their accepted rows into the users table (the
latest row per normalised email wins) in one step, then records
the files. Every step is idempotent, so a run stopped part-way can simply
be run again: merging rows twice changes nothing, and files already in the
quarantine are not quarantined twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.functions import normalize_email
from subscriber_analytics.operators.cleaning import CLEAN_COLUMNS, accepted_users, classify_users, raw_line
from subscriber_analytics.operators.history import keep_last, merge_latest, user_changes
from subscriber_analytics.operators.ordering import SOURCE_ORDER
from subscriber_analytics.schemas import CLEAN_USER_COLUMNS
from subscriber_analytics.session import reliable_checkpoint
from subscriber_analytics.sinks.catalog import (
    BATCH_COLUMN,
    append_table,
    ensure_namespace,
    ensure_refreshed_table,
    ensure_table,
    put_batch,
    refresh_table,
)

MERGED_TABLE = "users_by_email"
LEDGER_TABLE = "merged_user_files"
QUARANTINE_TABLE = "users_by_email_rejects"
CHANGES_TABLE = "user_changes"
CHANGES_LEDGER_TABLE = "user_changes_files"

# The email key first, then the other typed columns and where the row came from.
MERGED_SCHEMA = T.StructType(
    [CLEAN_USER_COLUMNS["email"]]
    + [f for f in CLEAN_USER_COLUMNS.fields if f.name != "email"]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
MERGED_COLUMNS = tuple(f.name for f in MERGED_SCHEMA.fields)
COMPARED_COLUMNS = tuple(f.name for f in CLEAN_USER_COLUMNS.fields if f.name != "email")

LEDGER_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_line", T.StringType()),
    ]
)


def latest_by_email(accepted: DataFrame) -> DataFrame:
    """The last accepted row per non-empty email in delivery order."""
    rows = accepted.where(F.col("email") != F.lit("")).select(*MERGED_COLUMNS)
    return keep_last(rows, ["email"], SOURCE_ORDER)


def upsert_users_by_email(
    raw: DataFrame,
    database: str,
    table: str = MERGED_TABLE,
    ledger: str = LEDGER_TABLE,
    quarantine: str = QUARANTINE_TABLE,
    database_location: str | None = None,
) -> DataFrame:
    """Merge the raw rows of files not merged before; return the merged table."""
    spark = raw.sparkSession
    ensure_namespace(spark, database, database_location)
    target, ledger_name, quarantine_name = (f"{database}.{n}" for n in (table, ledger, quarantine))
    ensure_refreshed_table(spark, target, MERGED_SCHEMA)
    ensure_table(spark, ledger_name, LEDGER_SCHEMA)
    ensure_table(spark, quarantine_name, QUARANTINE_SCHEMA)

    new_raw = raw.join(spark.table(ledger_name).select("src_file"), "src_file", "left_anti")
    # Read and parsed once: rejects, merge and ledger all start from these rows.
    classified = classify_users(new_raw, keep=SOURCE_ORDER)
    rejected_text = F.when(F.col("reason").isNotNull(), raw_line()).alias("raw_line")
    new_rows = reliable_checkpoint(classified.select(*SOURCE_ORDER, *CLEAN_COLUMNS, "reason", rejected_text))
    new_files = new_rows.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    if new_rows.isEmpty():
        return spark.table(target)

    quarantined_files = spark.table(quarantine_name).select("src_file").distinct()
    rejects = new_rows.where(F.col("reason").isNotNull()).join(quarantined_files, "src_file", "left_anti")
    append_table(rejects.select(*[f.name for f in QUARANTINE_SCHEMA.fields]), quarantine_name)

    incoming = latest_by_email(accepted_users(new_rows))
    merged = merge_latest(spark.table(target), incoming)
    refresh_table(merged, target, on_empty="clear")
    append_table(new_files, ledger_name)
    return spark.table(target)


def publish_user_changes(
    raw: DataFrame, database: str, table: str = CHANGES_TABLE, ledger: str = CHANGES_LEDGER_TABLE
) -> DataFrame:
    """Add what each file not published before changed for a user to the change feed; return the whole feed.

    A user's values before the new files are those of their last change in
    the feed, so earlier files are not read again. Files are expected to be
    published in the order they land. The changes of a run are one batch,
    named after the number of files published before it. A run that stopped
    before its files were noted is thus replaced by the next one, and the
    changes of each file are in the feed once.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, database)
    feed, ledger_name = f"{database}.{table}", f"{database}.{ledger}"
    published = 0
    if spark.catalog.tableExists(ledger_name):
        files = spark.table(ledger_name)
        published = files.count()
        raw = raw.join(files.select("src_file"), "src_file", "left_anti")
    batch = f"{published:012d}"
    files = reliable_checkpoint(raw.select("src_file", "landed_at").groupBy("src_file").agg(F.min("landed_at").alias("landed_at")))
    if published and files.isEmpty():
        return spark.table(feed).drop(BATCH_COLUMN)

    columns = ("email", *SOURCE_ORDER, *COMPARED_COLUMNS)
    accepted = accepted_users(classify_users(raw, keep=SOURCE_ORDER)).where(F.col("email") != F.lit(""))
    # Files with the same name were published together, so the last row per email and file is all that counts.
    rows = reliable_checkpoint(keep_last(accepted.select(*columns), ["email", "src_file"]))
    if published:
        earlier = spark.table(feed).where(F.col(BATCH_COLUMN) != batch).join(rows.select("email").distinct(), "email", "left_semi")
        before = keep_last(earlier.withColumn("line_no", F.lit(0).cast("long")).select(*columns), ["email"])
        changes = user_changes(rows.unionByName(before), COMPARED_COLUMNS).join(files.select("src_file"), "src_file", "left_semi")
    else:
        changes = user_changes(rows, COMPARED_COLUMNS)
    put_batch(changes, feed, batch)
    put_batch(files, ledger_name, batch)
    return spark.table(feed).drop(BATCH_COLUMN)


def withdraw_deliveries(
    raw: DataFrame, files: DataFrame, database: str, table: str = MERGED_TABLE, ledger: str = LEDGER_TABLE
) -> DataFrame:
    """Take the files named in `files.src_file` back out of the merged users table; return what became of their users.

    A user whose merged row comes from one of the files gets the last
    accepted row of the remaining files (`restored`) or leaves the table
    (`removed`). All others keep their rows. `raw` holds the rows of all
    merged files; only those of affected users are parsed. The files stay in
    the ledger, or enter it, so later merges pass over them.
    """
    spark = raw.sparkSession
    target = f"{database}.{table}"
    withdrawn = reliable_checkpoint(files.select("src_file").distinct())
    merged = spark.table(target)
    affected = merged.join(withdrawn, "src_file", "left_semi").select(
        "email", F.col("src_file").alias("withdrawn_file"), F.col("line_no").alias("withdrawn_line")
    )
    staying = raw.join(withdrawn, "src_file", "left_anti")
    concerned = staying.join(affected.select("email"), normalize_email(staying["email"]) == affected["email"], "left_semi")
    restored = latest_by_email(accepted_users(classify_users(concerned, keep=SOURCE_ORDER)))
    outcome = reliable_checkpoint(
        affected.join(restored, "email", "left").withColumn(
            "effect", F.when(F.col("src_file").isNull(), "removed").otherwise("restored")
        )
    )
    back = outcome.where(F.col("effect") == "restored").select(*MERGED_COLUMNS)
    refresh_table(merged.join(withdrawn, "src_file", "left_anti").select(*MERGED_COLUMNS).unionByName(back), target, on_empty="clear")
    landed = raw.join(withdrawn, "src_file", "left_semi").groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    append_table(landed.join(spark.table(f"{database}.{ledger}"), "src_file", "left_anti"), f"{database}.{ledger}")
    return outcome.select(
        "email", "withdrawn_file", "withdrawn_line", "effect", "src_file", "line_no", "subscription_type", "is_active", "monthly_spend"
    )
