"""Normalise raw user rows and set aside the rows that do not convert.

One `select` classifies every row: it computes the typed columns and the
first reason a row fails, in a fixed order. Accepted and rejected rows are
two filters of that one projection, so `accepted + rejected == extracted`
holds by construction and no row is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions import (
    capitalize_label,
    normalize_email,
    normalize_name,
    parse_date_strict,
    parse_flag,
    parse_int,
    parse_money,
    strip_text,
)
from subscriber_analytics.schemas import CLEAN_USER_COLUMNS, USER_FIELDS

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("malformed_row", "age", "monthly_spend", "signup_date", "last_login")

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_USER_COLUMNS.fields)


def normalized_columns(prefix: str = "") -> list[Column]:
    """The ten typed user columns computed from the raw text fields."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        normalize_name(c("name")).alias("name"),
        normalize_email(c("email")).alias("email"),
        parse_int(c("age")).alias("age"),
        strip_text(c("country")).alias("country"),
        strip_text(c("city")).alias("city"),
        parse_date_strict(c("signup_date")).alias("signup_date"),
        parse_date_strict(c("last_login")).alias("last_login"),
        parse_flag(c("is_active")).alias("is_active"),
        capitalize_label(c("subscription_type")).alias("subscription_type"),
        parse_money(c("monthly_spend")).alias("monthly_spend"),
    ]


def classify_users(raw: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no", "landed_at")) -> DataFrame:
    """Typed columns plus `reason`, null for an accepted row.

    A null in any of the ten raw fields (a short row) is `malformed_row`;
    otherwise the first column that fails to convert, in the order age,
    monthly_spend, signup_date, last_login, names the reason. The raw
    fields are kept with a `raw_` prefix for quarantine output.
    """
    kept = [F.col(k) for k in keep if k in raw.columns]
    raw_cols = [F.col(f).alias("raw_" + f) for f in USER_FIELDS]
    typed = raw.select(*kept, *raw_cols, *normalized_columns())
    any_missing = F.lit(False)
    for f in USER_FIELDS:
        any_missing = any_missing | F.col("raw_" + f).isNull()
    reason = (
        F.when(any_missing, F.lit("malformed_row"))
        .when(F.col("age").isNull(), F.lit("age"))
        .when(F.col("monthly_spend").isNull(), F.lit("monthly_spend"))
        .when(F.col("signup_date").isNull(), F.lit("signup_date"))
        .when(F.col("last_login").isNull(), F.lit("last_login"))
    )
    return typed.withColumn("reason", reason)


def _repaired_date(text: Column) -> Column:
    """The date of a text that goes on with a time, and day/month/year in the order of the others."""
    day = F.regexp_replace(strip_text(text), r"(?Us)[\sT].*$", "")
    return F.regexp_replace(day, r"^([0-9]+)/([0-9]+)/([0-9]+)$", "$3-$2-$1")


def repaired_fields(prefix: str = "") -> dict[str, Column]:
    """The fields whose usual typing mistakes have one clear meaning, as they should have been written.

    Space around them goes; an age loses a fraction of zeros; a comma before
    the last two digits of a spend is its decimal point; dates end where a
    time begins and may be written day/month/year.
    """
    return {
        "age": F.regexp_replace(strip_text(F.col(prefix + "age")), r"\.0+$", ""),
        "monthly_spend": F.regexp_replace(strip_text(F.col(prefix + "monthly_spend")), r"([0-9]),([0-9]{2})$", "$1.$2"),
        "signup_date": _repaired_date(F.col(prefix + "signup_date")),
        "last_login": _repaired_date(F.col(prefix + "last_login")),
    }


def accepted_users(classified: DataFrame) -> DataFrame:
    """Rows that converted in every field, with the typed columns."""
    keep = [c for c in ("src_file", "line_no", "landed_at") if c in classified.columns]
    return classified.where(F.col("reason").isNull()).select(*keep, *CLEAN_COLUMNS)


def raw_line(prefix: str = "raw_") -> Column:
    """The ten raw fields joined by commas, a missing field written as empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(prefix + f), F.lit("")) for f in USER_FIELDS])


def rejected_users(classified: DataFrame) -> DataFrame:
    """Quarantine rows: where they came from, why they failed and their raw text."""
    keep = [c for c in ("src_file", "file_name", "line_no", "landed_at") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(
        *keep, "reason", raw_line().alias("raw_line")
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Accepted rows of a raw users frame: src_file, line_no and the typed columns."""
    return accepted_users(classify_users(raw, keep=("src_file", "line_no"))).select(
        "src_file", "line_no", *CLEAN_COLUMNS
    )


def reject_counts(classified: DataFrame) -> DataFrame:
    """One row: extracted, accepted and rejected counts, from one pass."""
    return classified.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
