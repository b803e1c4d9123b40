"""Delivery monitoring: per-file reject rates, reject reasons, late files,
email spelling collisions, sign-ups per day and spend percentiles.

All are grouped aggregates; Spark combines each group map-side before the
shuffle, so a single huge file or country costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions import business_date, normalize_email, utc_date
from subscriber_analytics.operators.cleaning import REJECT_REASONS
from subscriber_analytics.operators.ordering import running_totals


def _reason_rank():
    rank = F.lit(len(REJECT_REASONS))
    for i, r in reversed(list(enumerate(REJECT_REASONS))):
        rank = F.when(F.col("reason") == F.lit(r), F.lit(i)).otherwise(rank)
    return rank


def file_reject_rates(classified: DataFrame) -> DataFrame:
    """Per landed file: rows read, rows rejected, the rate and the most common reason.

    Ties between reasons go to the earlier one in the test order.
    """
    per_reason = classified.groupBy("src_file", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at")
    )
    is_reject = F.col("reason").isNotNull()
    # max_by skips rows whose ordering is null, i.e. the accepted rows.
    top_order = F.when(is_reject, F.struct(F.col("n"), -F.col("_rank")))
    per_file = (
        per_reason.withColumn("_rank", _reason_rank())
        .groupBy("src_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("n").alias("rows"),
            F.sum(F.when(is_reject, F.col("n")).otherwise(F.lit(0))).alias("rejected"),
            F.max_by(F.col("reason"), top_order).alias("top_reason"),
        )
    )
    return per_file.select(
        "src_file",
        "landed_at",
        F.col("rows").cast("long").alias("rows"),
        F.col("rejected").cast("long").alias("rejected"),
        (F.col("rejected") / F.col("rows")).cast("double").alias("reject_rate"),
        "top_reason",
    )


def reject_reason_summary(classified: DataFrame) -> DataFrame:
    """Rejected rows per reason: rows, distinct files, and share of all raw rows."""
    per_reason = classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("src_file").alias("files")
    )
    # One row per reason plus one for accepted rows: a tiny table.
    total = F.sum("rows").over(Window.partitionBy())
    return (
        per_reason.withColumn("share", F.col("rows") / total)
        .where(F.col("reason").isNotNull())
        .select("reason", "rows", "files", F.col("share").cast("double"))
    )


def late_file_report(raw: DataFrame, min_days_late: int = 1) -> DataFrame:
    """Files that landed more than `min_days_late` days after their business date."""
    files = raw.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    dated = files.select(
        "src_file",
        business_date("src_file").alias("business_date"),
        "landed_at",
        F.datediff(utc_date("landed_at"), business_date("src_file")).alias("days_late"),
        "rows",
    )
    return dated.where(F.col("days_late") > min_days_late)


def email_case_collisions(raw: DataFrame) -> DataFrame:
    """Emails arriving in several spellings that differ only in case or surrounding space."""
    keyed = raw.where(F.col("email").isNotNull()).select("email", normalize_email("email").alias("email_key"))
    return (
        keyed.where(F.col("email_key") != F.lit(""))
        .groupBy("email_key")
        .agg(F.count_distinct("email").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def daily_signups_by_plan(users: DataFrame) -> DataFrame:
    """Sign-ups per day and plan: rows and distinct non-empty emails."""
    email = F.when(F.col("email") != F.lit(""), F.col("email"))
    return users.groupBy("signup_date", "subscription_type").agg(
        F.count(F.lit(1)).alias("users"), F.count_distinct(email).alias("distinct_emails")
    )


def _ceil_rank(n, num: int, den: int):
    """ceil(num/den * n) in exact integer arithmetic."""
    return F.floor((F.lit(num) * n + F.lit(den - 1)) / F.lit(den)).cast("long")


def nearest_rank_percentiles(
    df: DataFrame, key: str, value: str, percents: Sequence[tuple[str, int]] = (("p50", 50), ("p90", 90))
) -> DataFrame:
    """Exact nearest-rank percentiles of `value` per `key`, with count, min and max.

    The value at position ceil(p * n) in ascending order. Rows are first
    counted per distinct (key, value); a running total of those counts in
    (key, value) order, computed across range partitions, ranks every
    value, so no key's values have to meet in one task.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counted, (key, value), "_c", "_cum")
    per_key = ranked.groupBy(F.col(key).alias("_key")).agg(
        F.sum("_c").alias("_n"), F.min(F.col("_cum") - F.col("_c")).alias("_base")
    )
    within = ranked.join(per_key, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, value, (F.col("_cum") - F.col("_base")).alias("_rank"), "_n"
    )
    aggs = [F.max("_n").cast("long").alias("n"), F.min(value).alias("min_" + value)]
    for name, pct in percents:
        target = _ceil_rank(F.col("_n"), pct, 100)
        aggs.append(F.min(F.when(F.col("_rank") >= target, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max_" + value))
    return within.groupBy(key).agg(*aggs)


def spend_percentiles_by_plan(users: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (nearest rank) of spend per plan, with n, min and max."""
    per_plan = nearest_rank_percentiles(users, "subscription_type", "monthly_spend")
    return per_plan.select(
        "subscription_type",
        "n",
        F.col("min_monthly_spend").alias("min_spend"),
        "p50",
        "p90",
        F.col("max_monthly_spend").alias("max_spend"),
    )


def delivery_lag_percentiles(raw: DataFrame) -> DataFrame:
    """Per month of business dates: files, and median and 90th percentile (nearest rank) of their hours to landing.

    Hours count from the start of the business date in UTC. Files without a
    date in their path are left out.
    """
    files = raw.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    dated = files.withColumn("_date", business_date("src_file")).where("_date is not null")
    micros = F.unix_micros("landed_at") - F.unix_date("_date") * F.lit(86_400_000_000)
    lags = dated.select(F.date_format("_date", "yyyy-MM").alias("month"), (micros / F.lit(3_600_000_000)).alias("hours"))
    return nearest_rank_percentiles(lags, "month", "hours").select(
        "month", F.col("n").alias("files"), F.col("p50").alias("median_hours"), F.col("p90").alias("p90_hours")
    )


def reject_rate_trend(classified: DataFrame) -> DataFrame:
    """Per business day of the landed files: rows, and rejected rows and rate per reason.

    One row per business date and reason that occurs that day; a day with no
    rejects still gets one row with a null reason, so drifting sources show
    up as rising rates against a steady row count.
    """
    dated = classified.withColumn("business_date", business_date("src_file"))
    per_reason = dated.groupBy("business_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_reason.groupBy("business_date").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("_reasons")
    )
    joined = per_reason.join(per_day, "business_date")
    keep = F.col("reason").isNotNull() | (F.col("_reasons") == 0)
    return joined.where(keep).select(
        "business_date",
        F.col("rows").cast("long").alias("rows"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(F.lit(0)).cast("long").alias("rejected"),
        (F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(F.lit(0)) / F.col("rows")).cast("double").alias("reject_rate"),
    )


def spend_outliers_by_file(accepted: DataFrame, factor: int = 100) -> DataFrame:
    """Per landed file: accepted rows, and rows whose spend looks like a unit or decimal error.

    A spend is an outlier when it is negative, or more than `factor` times
    the exact median spend of its plan over all accepted rows (plans with a
    zero median only flag negatives). Medians come from the running-total
    percentiles, so a dominant plan is ranked across tasks.
    """
    medians = nearest_rank_percentiles(accepted, "subscription_type", "monthly_spend", (("median", 50),)).select(
        F.col("subscription_type").alias("_plan"), F.col("median").alias("_median")
    )
    flagged = accepted.join(medians, F.col("subscription_type").eqNullSafe(F.col("_plan")), "left").select(
        "src_file",
        "monthly_spend",
        (
            (F.col("monthly_spend") < F.lit(0))
            | ((F.col("_median") > F.lit(0)) & (F.col("monthly_spend") > F.col("_median") * F.lit(factor)))
        ).alias("_outlier"),
    )
    return flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_outlier").alias("outliers"),
        F.sum(F.when(F.col("_outlier"), F.col("monthly_spend"))).alias("outlier_spend"),
        F.max("monthly_spend").alias("max_spend"),
    )


def active_flag_consistency(accepted: DataFrame, recent_days: int = 30, stale_days: int = 365) -> DataFrame:
    """Per landed file and plan: rows whose active flag disagrees with their last login.

    `inactive_recent` counts rows marked inactive that logged in at most
    `recent_days` before or after the file's business date; `active_stale` counts rows
    marked active whose last login is more than `stale_days` before it.
    """
    idle = F.datediff(business_date("src_file"), F.col("last_login"))
    return accepted.groupBy("src_file", "subscription_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_active") & (F.abs(idle) <= F.lit(recent_days))).alias("inactive_recent"),
        F.count_if(F.col("is_active") & (idle > F.lit(stale_days))).alias("active_stale"),
    )


def country_label_variants(raw: DataFrame) -> DataFrame:
    """Countries typed in several spellings (case or surrounding space), one row per spelling.

    The key is the trimmed, lower-cased country; keys with a single spelling
    are left out. `rows` counts raw rows of that spelling and `variants` the
    spellings of its key, so each spelling can be mapped to one label.
    """
    from subscriber_analytics.functions import strip_text

    keyed = raw.where(F.col("country").isNotNull()).select(
        F.col("country").alias("spelling"), F.lower(strip_text("country")).alias("country_key")
    ).where(F.col("country_key") != F.lit(""))
    per_spelling = keyed.groupBy("country_key", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_spelling.groupBy(F.col("country_key").alias("_key")).agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_spelling.join(per_key, F.col("country_key") == F.col("_key"))
        .where(F.col("variants") >= 2)
        .select("country_key", "spelling", "rows", "variants")
    )
