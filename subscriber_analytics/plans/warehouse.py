"""The warehouse branch: load raw user rows into the users table users_csv.

The load extracts raw rows, normalises every field, sets rejects aside in
a quarantine table, numbers accepted rows in source order and replaces the
table in one step. It never dedupes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.operators.cleaning import (
    CLEAN_COLUMNS,
    accepted_users,
    classify_users,
    rejected_users,
    repaired_fields,
)
from subscriber_analytics.operators.ordering import SOURCE_ORDER, assign_consecutive_ids
from subscriber_analytics.schemas import USER_FIELDS, USERS_TABLE, USERS_TABLE_COLUMNS
from subscriber_analytics.session import reliable_checkpoint
from subscriber_analytics.sinks.catalog import append_table, ensure_namespace, ensure_refreshed_table, refresh_table

USERS_TABLE_NAME = "users_csv"
QUARANTINE_TABLE_NAME = "users_csv_rejects"
AUDIT_TABLE_NAME = "users_load_audit"


def users_rows(raw: DataFrame) -> DataFrame:
    """Accepted rows as they are loaded, without ids: the ten typed columns.

    Aggregates over the users table that do not need ids read this, which
    spares them the numbering pass.
    """
    return accepted_users(classify_users(raw, keep=())).select(*CLEAN_COLUMNS)


def users_table(raw: DataFrame, start: int = 1, columns: Sequence[str] = USERS_TABLE_COLUMNS) -> DataFrame:
    """The content of users_csv after a load: ids from `start` in source order.

    Naming fewer `columns` (with `id`) spares the others the numbering pass.
    """
    accepted = accepted_users(classify_users(raw, keep=SOURCE_ORDER))
    needed = accepted.select(*SOURCE_ORDER, *[c for c in columns if c != "id"])
    return assign_consecutive_ids(needed, SOURCE_ORDER, "id", start).select(*columns)


def first_users(raw: DataFrame, n: int) -> DataFrame:
    """The first `n` rows of users_csv after a load, without numbering the rest."""
    first = accepted_users(classify_users(raw, keep=SOURCE_ORDER)).orderBy(*SOURCE_ORDER).limit(n)
    position = F.row_number().over(Window.orderBy(*SOURCE_ORDER)).cast("long")
    return first.withColumn("id", position).select(*USERS_TABLE_COLUMNS)


def assign_user_ids(raw: DataFrame) -> DataFrame:
    """Which id each accepted row gets: id, src_file, line_no."""
    accepted = accepted_users(classify_users(raw, keep=SOURCE_ORDER)).select(*SOURCE_ORDER)
    return assign_consecutive_ids(accepted, SOURCE_ORDER, "id").select("id", "src_file", "line_no")


@dataclass
class LoadAudit:
    extracted: int
    accepted: int
    rejected: int
    loaded: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.extracted, self.accepted, self.rejected, self.loaded)],
            "extracted bigint, accepted bigint, rejected bigint, loaded bigint",
        )

    def record(self, spark: SparkSession, database: str, source: str) -> None:
        """Append these counts, with the load's source and time, to the audit table."""
        row = self.to_frame(spark).select(
            F.lit(source).alias("source"), F.current_timestamp().alias("loaded_at"), "*"
        )
        append_table(row, f"{database}.{AUDIT_TABLE_NAME}")


def ingest_users(
    raw: DataFrame,
    database: str,
    table: str = USERS_TABLE_NAME,
    quarantine: str = QUARANTINE_TABLE_NAME,
    on_empty: str = "keep",
    database_location: str | None = None,
) -> LoadAudit:
    """Fully reload `database.table` from raw rows and return the stage counts.

    Rejected rows go to `database.quarantine` with their reason and raw
    text. The counts of extracted and accepted rows are observed while the
    quarantine is written, so they cost no extra pass. With
    `on_empty='keep'` a load that accepts nothing leaves the old rows;
    with `'clear'` it empties the table.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, database, database_location)
    target = f"{database}.{table}"
    ensure_refreshed_table(spark, target, USERS_TABLE)

    classified = classify_users(raw, keep=SOURCE_ORDER)
    observed = Observation("users_load")
    counted = classified.observe(
        observed,
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    rejects = rejected_users(counted).select("src_file", "line_no", "landed_at", "reason", "raw_line")
    quarantine_name = f"{database}.{quarantine}"
    rejects.write.format("parquet").mode("overwrite").saveAsTable(quarantine_name)
    metrics = observed.get
    extracted, accepted = int(metrics["extracted"]), int(metrics["accepted"])

    loaded_rows = users_table(raw) if accepted > 0 else spark.createDataFrame([], USERS_TABLE)
    loaded = refresh_table(loaded_rows, target, on_empty=on_empty, rows=accepted)
    audit = LoadAudit(extracted, accepted, extracted - accepted, loaded)
    audit.record(spark, database, "raw_users")
    return audit


def load_audit_counts(raw: DataFrame) -> DataFrame:
    """Stage counts of a load without writing anything: one row.

    `loaded` equals `accepted` whenever something is accepted; when nothing
    is, the load keeps the previous rows, which this dry run cannot see, so
    it reports 0.
    """
    classified = classify_users(raw, keep=())
    return classified.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    ).select(
        "extracted",
        "accepted",
        (F.col("extracted") - F.col("accepted")).alias("rejected"),
        F.col("accepted").alias("loaded"),
    )


# The warehouse model over the staged users: rows and mean spend per plan.
USERS_ANALYTICS_SQL = """
SELECT subscription_type,
       count(*) AS user_count,
       CAST(sum(monthly_spend) AS DOUBLE) / count(monthly_spend) AS avg_spend
FROM {source}
GROUP BY subscription_type
"""


def register_model(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Make a query a named view that later queries can read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


class QualityChecksFailed(RuntimeError):
    """Raised after a warehouse build when a declared check fails; the data stays loaded."""

    def __init__(self, failed: list):
        super().__init__(f"{len(failed)} data check(s) failed: " + ", ".join(str(c) for c in failed))
        self.failed = failed


def build_warehouse(
    raw: DataFrame,
    checks: DataFrame,
    database: str,
    fail_on_error: bool = True,
    database_location: str | None = None,
) -> DataFrame:
    """Load users_csv, define the staging and analytics views, run every declared check.

    A load that accepts nothing empties the table. The check report is
    returned; with `fail_on_error` a failed check raises
    QualityChecksFailed after the load, leaving the data and views in place.
    """
    from subscriber_analytics.operators.quality import quality_report

    spark = raw.sparkSession
    ingest_users(raw, database, on_empty="clear", database_location=database_location)
    staged = register_model(spark, f"{database}.stg_users_csv", f"SELECT * FROM {database}.{USERS_TABLE_NAME}")
    analytics = register_model(
        spark, f"{database}.users_analytics", USERS_ANALYTICS_SQL.format(source=f"{database}.stg_users_csv")
    )
    report = quality_report({"stg_users_csv": staged, "users_analytics": analytics}, checks)
    rows = report.collect()
    result = spark.createDataFrame(rows, report.schema)
    failed = [r.check_id for r in rows if not r.passed]
    if failed and fail_on_error:
        raise QualityChecksFailed(failed)
    return result


# Order of records in CSV export files: file, then the line a record starts on.
EXPORT_ORDER = ("file_name", "line_no")


def _classified_exports(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scanned export records with their typed columns and reject reason: the scan status, else the cleaning rule."""
    from subscriber_analytics.sources.csv_text import OK, only_well_formed

    classified = classify_users(only_well_formed(records), keep=(*EXPORT_ORDER, "status", "record", *keep))
    reason = F.when(F.col("status") != F.lit(OK), F.col("status")).otherwise(F.col("reason"))
    return classified.select(*EXPORT_ORDER, "record", *keep, *CLEAN_COLUMNS, reason.alias("reason"))


def _export_users(classified: DataFrame) -> DataFrame:
    accepted = classified.where(F.col("reason").isNull()).select(*EXPORT_ORDER, *CLEAN_COLUMNS)
    return assign_consecutive_ids(accepted, EXPORT_ORDER, "id").select(*USERS_TABLE_COLUMNS)


def csv_export_users(lines: DataFrame) -> DataFrame:
    """users_csv as loaded from CSV export lines: ids in (file_name, line_no) order."""
    from subscriber_analytics.sources.csv_text import scan_csv_records

    return _export_users(_classified_exports(scan_csv_records(lines)))


def load_csv_records(
    records: DataFrame,
    database: str,
    table: str = USERS_TABLE_NAME,
    quarantine: str = "users_csv_export_rejects",
    database_location: str | None = None,
) -> LoadAudit:
    """Reload `database.table` from records scanned by `scan_csv_records`; rejects go to a quarantine table.

    Records of a file whose header lacks a user column are rejected as
    `missing_column`, records with the wrong field count as
    `malformed_row`. The quarantine keeps each rejected record as it stands
    in its file. Ids follow (file_name, line_no). Nothing accepted keeps the
    old rows. Records are parsed once.
    """
    spark = records.sparkSession
    ensure_namespace(spark, database, database_location)
    target = f"{database}.{table}"
    ensure_refreshed_table(spark, target, USERS_TABLE)
    observed = Observation("csv_export_load")
    counted = _classified_exports(records).observe(
        observed,
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    classified = reliable_checkpoint(counted)
    rejects = classified.where(F.col("reason").isNotNull()).select(*EXPORT_ORDER, "reason", F.col("record").alias("raw_line"))
    rejects.write.format("parquet").mode("overwrite").saveAsTable(f"{database}.{quarantine}")
    extracted, accepted = int(observed.get["extracted"]), int(observed.get["accepted"])
    loaded = refresh_table(_export_users(classified), target, on_empty="keep", rows=accepted)
    audit = LoadAudit(extracted, accepted, extracted - accepted, loaded)
    audit.record(spark, database, "csv_exports")
    return audit


def ingest_csv_exports(lines: DataFrame, database: str, **options) -> LoadAudit:
    """Reload the users table from CSV export lines; see `load_csv_records`."""
    from subscriber_analytics.sources.csv_text import scan_csv_records

    return load_csv_records(scan_csv_records(lines), database, **options)


def repair_csv_rejects(records: DataFrame, database: str, table: str = USERS_TABLE_NAME) -> DataFrame:
    """Repair what `load_csv_records` rejected of `records` and add it to the loaded table; return all rejects.

    Rejects are judged again with `repaired_fields`, and without a byte-order
    mark before their header. `open_reason` is the reason that remains. Those
    without one get ids after the loaded rows, which are as many as there are
    accepted records. A rerun gives the same ids and replaces what it added.
    """
    from subscriber_analytics.sources.csv_text import OK

    spark = records.sparkSession
    target = f"{database}.{table}"
    written = [F.col(f).alias("written_" + f) for f in USER_FIELDS]
    seen = _classified_exports(records.select("*", *written), keep=("unmarked_status", *["written_" + f for f in USER_FIELDS]))
    accepted = seen.where(F.col("reason").isNull()).count()

    fields = {f: F.col("written_" + f) for f in USER_FIELDS} | repaired_fields("written_")
    rejects = seen.where(F.col("reason").isNotNull()).select(
        *EXPORT_ORDER, F.col("record").alias("raw_record"), F.col("reason").alias("first_reason"), "unmarked_status",
        *[column.alias(f) for f, column in fields.items()],
    )
    judged = classify_users(rejects, keep=(*EXPORT_ORDER, "raw_record", "first_reason", "unmarked_status"))
    open_reason = F.when(F.col("unmarked_status") != F.lit(OK), F.col("unmarked_status")).otherwise(F.col("reason"))
    judged = reliable_checkpoint(
        judged.select(*EXPORT_ORDER, "raw_record", "first_reason", *CLEAN_COLUMNS, open_reason.alias("open_reason"))
    )
    repaired = judged.where(F.col("open_reason").isNull())
    numbered = reliable_checkpoint(assign_consecutive_ids(repaired, EXPORT_ORDER, "id", start=accepted + 1))
    loaded = spark.table(target).where(F.col("id") <= accepted)
    refresh_table(loaded.unionByName(numbered.select(*USERS_TABLE_COLUMNS)), target)

    still_open = judged.where(F.col("open_reason").isNotNull()).withColumns({c: F.lit(None) for c in repaired_fields()})
    return still_open.unionByName(numbered, allowMissingColumns=True).select(
        *EXPORT_ORDER, "raw_record", F.col("first_reason").alias("reason"), "open_reason", "id", *repaired_fields()
    )


def quarantine_rejects(raw: DataFrame, database: str, table: str = QUARANTINE_TABLE_NAME) -> DataFrame:
    """Write the rejected raw rows, with reason and raw text, to a quarantine table; return it."""
    spark = raw.sparkSession
    ensure_namespace(spark, database)
    classified = classify_users(raw, keep=SOURCE_ORDER)
    rejects = rejected_users(classified).select("src_file", "line_no", "landed_at", "reason", "raw_line")
    name = f"{database}.{table}"
    rejects.write.format("parquet").mode("overwrite").saveAsTable(name)
    return spark.table(name)


def append_posted_users(
    requests: DataFrame, database: str, table: str = "app_users", quarantine: str = "user_requests_refused"
) -> DataFrame:
    """Append the users of accepted requests to `database.table`; refused requests go to quarantine.

    Ids continue from the table's largest id in arrival order. The appended
    rows are returned; they are computed once and read back from the
    table's new files, so the returned ids are exactly the stored ones.
    """
    from subscriber_analytics.operators import api_users

    spark = requests.sparkSession
    target = f"{database}.{table}"
    parsed = api_users.parse_requests(requests)
    refused = parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")
    append_table(refused, f"{database}.{quarantine}")
    appended = reliable_checkpoint(api_users.appended_users(requests, api_users.next_user_id(spark.table(target))))
    append_table(appended.drop("request_id"), target)
    return appended
