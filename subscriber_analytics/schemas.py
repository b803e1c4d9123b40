"""Schemas of the input tables and of the loaded users table."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten user fields of a users CSV file, in their usual header order.
USER_FIELDS = (
    "name",
    "email",
    "age",
    "country",
    "city",
    "signup_date",
    "last_login",
    "is_active",
    "subscription_type",
    "monthly_spend",
)

# Raw rows of landed users files: one row per data line, all user fields as text.
RAW_USERS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in USER_FIELDS]
)

# Typed user columns after normalisation.
CLEAN_USER_COLUMNS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("last_login", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("monthly_spend", T.DecimalType(18, 2)),
    ]
)

# The warehouse users table users_csv: a generated id, then the typed columns.
USERS_TABLE = T.StructType([T.StructField("id", T.LongType(), nullable=False)] + list(CLEAN_USER_COLUMNS.fields))
USERS_TABLE_COLUMNS = tuple(f.name for f in USERS_TABLE.fields)

# Raw CSV text of export files, one physical line per row.
CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Users behind the web API.
APP_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Bodies posted to the add-user endpoint.
USER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Dashboard filter choices.
FILTER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Declared data checks on the warehouse models.
QUALITY_CHECKS = T.StructType(
    [
        T.StructField("check_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("accepted_values", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "raw_users": RAW_USERS,
    "csv_lines": CSV_LINES,
    "app_users": APP_USERS,
    "user_requests": USER_REQUESTS,
    "filter_requests": FILTER_REQUESTS,
    "quality_checks": QUALITY_CHECKS,
}
