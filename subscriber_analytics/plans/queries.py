"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(`raw_users.parquet`, `app_users.parquet`, ...) and returns a DataFrame.
Jobs that publish or load tables write into the session catalog; jobs that
only analyse the loaded users table derive its content from the raw rows,
so they give the same answer whatever ran before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.operators import (
    cleaning,
    clusters,
    deliveries,
    export,
    history,
    quality,
    sketches,
    subscribers,
)
from subscriber_analytics.plans import erasure, monitoring, upserts, warehouse
from subscriber_analytics.plans.runs import ANALYTICS_NAMESPACE, WAREHOUSE_NAMESPACE, namespace, run_folder
from subscriber_analytics.session import reliable_checkpoint
from subscriber_analytics.sources.tables import raw_users, read_table

def run_namespace(spark: SparkSession, prefix: str) -> str:
    """A new namespace for one run of a loading job.

    Each call loads into its own namespace, so runs side by side never
    share a staging table; a scheduled job passes its fixed namespace to
    the functions in `plans.warehouse` instead.
    """
    import uuid

    return namespace(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")


# Filter choices used when a dashboard job is run without parameters.
DEFAULT_DASHBOARD_PLAN = "Premium"
DEFAULT_SEGMENT_COUNTRY = "Estmark"


# ---- cleaning and loading -------------------------------------------------


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user rows that convert in every field, normalised and typed."""
    return cleaning.clean_users(raw_users(spark, tables_dir))


def rejected_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the raw user rows that fail to convert; return them with reason and raw text."""
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    quarantined = warehouse.quarantine_rejects(raw_users(spark, tables_dir), db)
    return quarantined.select("src_file", "line_no", "reason", "raw_line")


def assign_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids of accepted rows in source order."""
    return warehouse.assign_user_ids(raw_users(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted, accepted, rejected and loaded row counts of the users load."""
    return warehouse.load_audit_counts(raw_users(spark, tables_dir))


def ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload users_csv from the raw rows and return the loaded table."""
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    warehouse.ingest_users(raw_users(spark, tables_dir), db)
    return spark.table(f"{db}.{warehouse.USERS_TABLE_NAME}")


def users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content of users_csv after a load, ids included."""
    return warehouse.users_table(raw_users(spark, tables_dir))


def _users_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the load without ids, for aggregates that do not need them."""
    return warehouse.users_rows(raw_users(spark, tables_dir))


def count_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the loaded users table."""
    from pyspark.sql import functions as F

    return _users_rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


# ---- reports ----------------------------------------------------------------


# ---- dashboard --------------------------------------------------------------


# ---- data checks and profiles ----------------------------------------------


def _accepted_list(checks: DataFrame, column: str) -> list[str]:
    """The accepted values declared for `column` in the check declarations."""
    from pyspark.sql import functions as F

    row = (
        checks.where((F.col("check_name") == "accepted_values") & (F.col("column_name") == column))
        .orderBy("check_id")
        .select("accepted_values")
        .first()
    )
    if row is None:
        raise KeyError(f"no accepted_values check declared for {column!r}")
    return list(row.accepted_values or [])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of web API users without an email."""
    return quality.check_not_null(read_table(spark, tables_dir, "app_users"), "email").select("id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails held by more than one loaded user row."""
    return quality.check_unique(_users_rows(spark, tables_dir), "email")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan labels of loaded rows outside the declared list."""
    allowed = _accepted_list(read_table(spark, tables_dir, "quality_checks"), "subscription_type")
    return quality.check_accepted_values(_users_rows(spark, tables_dir), "subscription_type", allowed)


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of every declared check after each day of deliveries, to find the day that brought them."""
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    return monitoring.follow_checks(raw_users(spark, tables_dir), read_table(spark, tables_dir, "quality_checks"), db)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load users_csv, define its views and report the declared checks.

    The check report is returned rather than raised, so failed checks can
    be read; the load and views stay in place either way.
    """
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    return warehouse.build_warehouse(
        raw_users(spark, tables_dir), read_table(spark, tables_dir, "quality_checks"), db, fail_on_error=False
    )


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, row count and column count of the loaded users table."""
    from subscriber_analytics.schemas import USERS_TABLE

    return quality.profile_table(_users_rows(spark, tables_dir), USERS_TABLE)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 loaded users with the smallest ids."""
    return quality.preview_rows(warehouse.first_users(raw_users(spark, tables_dir), 20), 20, ("id",))


def export_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the loaded users table as CSV files and return its lines."""
    path = run_folder(spark, "users-export")
    return export.export_table_csv(users_table(spark, tables_dir), path)


# ---- web API users -----------------------------------------------------------


def append_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the users posted to the web API to a copy of its users table; return the new rows.

    Each run works on its own copy of the users table, so running it again
    appends to a fresh copy rather than twice to the same one.
    """
    db = run_namespace(spark, "api")
    read_table(spark, tables_dir, "app_users").write.format("parquet").saveAsTable(f"{db}.app_users")
    return warehouse.append_posted_users(read_table(spark, tables_dir, "user_requests"), db)


# ---- deliveries -----------------------------------------------------------------


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their typed columns and reject reason."""
    return cleaning.classify_users(raw_users(spark, tables_dir), keep=("src_file", "line_no", "landed_at"))


def file_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows read, rows rejected and the most common reason."""
    return deliveries.file_reject_rates(_classified(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason across all deliveries."""
    return deliveries.reject_reason_summary(_classified(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than a day after their business date."""
    return deliveries.late_file_report(raw_users(spark, tables_dir), 1)


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails arriving in spellings that differ only in case or surrounding space."""
    return deliveries.email_case_collisions(raw_users(spark, tables_dir))


def daily_signups_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per day and plan, with distinct emails."""
    return deliveries.daily_signups_by_plan(_users_rows(spark, tables_dir))


def spend_percentiles_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of spend per plan."""
    return deliveries.spend_percentiles_by_plan(_users_rows(spark, tables_dir))


# ---- CSV export files ------------------------------------------------------------


def _csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of CSV export files."""
    return read_table(spark, tables_dir, "csv_lines")


def ingest_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload users_csv from the export files and return the loaded table."""
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    warehouse.ingest_csv_exports(_csv_lines(spark, tables_dir), db)
    return spark.table(f"{db}.{warehouse.USERS_TABLE_NAME}")


def erase_expired_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the users table, then erase everyone last seen before 2025 from all tables; return the log."""
    import datetime

    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    raw = raw_users(spark, tables_dir)
    warehouse.ingest_users(raw, db)
    others = (read_table(spark, tables_dir, name) for name in ("csv_lines", "app_users", "user_requests"))
    return erasure.erase_expired_users(raw, *others, db, datetime.date(2025, 1, 1), subscribers.PLACEHOLDER_EMAIL)


# ---- history, sketches and clusters ---------------------------------------------


def _accepted_with_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows with their delivery order columns."""
    from subscriber_analytics.operators.ordering import SOURCE_ORDER

    return cleaning.accepted_users(cleaning.classify_users(raw_users(spark, tables_dir), keep=SOURCE_ORDER))


def plan_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated plan versions per email across deliveries."""
    from pyspark.sql import functions as F

    rows = _accepted_with_order(spark, tables_dir).where(F.col("email") != F.lit(""))
    return history.plan_change_history(rows, "email", "subscription_type")


def incremental_upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed file not merged yet into the users-by-email table.

    The merged table accumulates across runs, so each input folder keeps its
    own namespace: rerunning on the same folder merges nothing new.
    """
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    db = namespace(spark, f"{WAREHOUSE_NAMESPACE}_{digest}")
    return upserts.upsert_users_by_email(raw_users(spark, tables_dir), db)


def approx_distinct_emails_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails per country in one cheap pass."""
    return sketches.approx_distinct_emails_by_country(_users_rows(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of spend per plan."""
    return sketches.approx_spend_quantiles(_users_rows(spark, tables_dir))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent cities of the loaded table."""
    return sketches.approx_top_cities(_users_rows(spark, tables_dir), 20)


def duplicate_account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of loaded rows linked by shared email or by name, city and sign-up date."""
    return clusters.duplicate_account_clusters(_accepted_with_order(spark, tables_dir))


def merged_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accounts that probably belong to one person as a single profile."""
    return clusters.merged_user_profiles(_accepted_with_order(spark, tables_dir), subscribers.PLACEHOLDER_EMAIL)


# ---- publishing ------------------------------------------------------------------


# ---- learned segments and activity scores ------------------------------------------


def plan_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between plans across successive deliveries: from_plan, to_plan, moves, users."""
    from pyspark.sql import functions as F

    rows = _accepted_with_order(spark, tables_dir).where(F.col("email") != F.lit(""))
    return history.plan_migrations(history.plan_change_history(rows, "email", "subscription_type"))


def reject_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and reject rate per reason and business day of the deliveries."""
    return deliveries.reject_rate_trend(_classified(spark, tables_dir))


def spend_outliers_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, accepted rows whose spend is negative or over 100 times their plan's median."""
    return deliveries.spend_outliers_by_file(_accepted_with_order(spark, tables_dir), 100)


def active_flag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and plan, rows flagged inactive despite a recent login or active after a year idle."""
    return deliveries.active_flag_consistency(_accepted_with_order(spark, tables_dir), 30, 365)


def reactivation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan, emails seen inactive and the share that later arrive active."""
    from pyspark.sql import functions as F

    rows = _accepted_with_order(spark, tables_dir).where(F.col("email") != F.lit(""))
    return history.reactivation_rate(rows, "email", "subscription_type")


def country_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries arriving in several spellings, with rows per spelling."""
    return deliveries.country_label_variants(raw_users(spark, tables_dir))


# ---- subscribers over time --------------------------------------------------------


def _merged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted row per email, as the incremental merge leaves it."""
    return upserts.latest_by_email(_accepted_with_order(spark, tables_dir))


def user_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish which users each landed file added or changed, and in which columns."""
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    return upserts.publish_user_changes(raw_users(spark, tables_dir), db)


def withdraw_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the files of March 2025 back out of the merged users table; return what became of their users."""
    from pyspark.sql import functions as F

    from subscriber_analytics.functions import business_date

    raw = raw_users(spark, tables_dir)
    db = run_namespace(spark, WAREHOUSE_NAMESPACE)
    upserts.upsert_users_by_email(raw, db)
    faulty = raw.where(F.trunc(business_date("src_file"), "month") == F.lit("2025-03-01").cast("date"))
    return upserts.withdraw_deliveries(raw, faulty, db)


def monthly_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's recurring revenue, split into new, returned, expanded, contracted and lost."""
    from pyspark.sql import functions as F

    rows = _accepted_with_order(spark, tables_dir).where(F.col("email") != F.lit(""))
    return subscribers.monthly_revenue_movements(rows)


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying users and revenue per month and plan: as reported at the month's close, and with late files."""
    from pyspark.sql import functions as F

    return subscribers.restated_monthly_revenue(_accepted_with_order(spark, tables_dir).where(F.col("email") != F.lit("")))


def plan_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each plan's subscribers still there after each 30-day period."""
    return subscribers.plan_survival_curve(_merged_users(spark, tables_dir))


def anonymised_user_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows without identifiers, each sharing its age band, country and plan with at least nine others."""
    return subscribers.anonymised_release(_merged_users(spark, tables_dir), 10)


def delivery_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of the hours from business date to landing, per month."""
    return deliveries.delivery_lag_percentiles(raw_users(spark, tables_dir))


def email_domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded users per email domain and plan, the placeholder address counted apart."""
    return subscribers.email_domain_mix(_users_rows(spark, tables_dir))
