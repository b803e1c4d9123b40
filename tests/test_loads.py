"""CSV export loads, profiles, previews and report storage."""

from __future__ import annotations

import os

import pytest

from subscriber_analytics.operators import quality
from subscriber_analytics.plans import warehouse
from subscriber_analytics.schemas import USER_FIELDS, USERS_TABLE
from subscriber_analytics.sources.tables import raw_users, read_table


def test_csv_export_job_keeps_rows_when_nothing_accepted(spark, sf001):
    db = f"exports_{os.getpid()}"
    lines = read_table(spark, sf001, "csv_lines")
    audit = warehouse.ingest_csv_exports(lines, db)
    assert audit.loaded == audit.accepted > 0
    # Made-up export with a header and one bad record only.
    bad = spark.createDataFrame(
        [("x.csv", 1, ",".join(USER_FIELDS)), ("x.csv", 2, "A,a@x.test,old,FR,Lyon,2024-01-05,2024-01-05,1,free,1")],
        "file_name string, line_no bigint, line string",
    )
    again = warehouse.ingest_csv_exports(bad, db)
    assert again.accepted == 0 and again.rejected == 1
    assert spark.table(f"{db}.users_csv").count() == audit.accepted


def test_profile_and_preview(spark, sf001):
    users = warehouse.users_table(raw_users(spark, sf001))
    profile = quality.profile_table(users, USERS_TABLE).orderBy("position").collect()
    n = users.count()
    assert [(p.column_name, p.data_type) for p in profile] == [
        ("id", "bigint"), ("name", "string"), ("email", "string"), ("age", "int"), ("country", "string"),
        ("city", "string"), ("signup_date", "date"), ("last_login", "date"), ("is_active", "boolean"),
        ("subscription_type", "string"), ("monthly_spend", "decimal(18,2)"),
    ]
    assert all(p.row_count == n and p.column_count == 11 for p in profile)
    assert profile[0].nullable is False
    preview = quality.preview_rows(users, 20).collect()
    assert [r.id for r in preview] == list(range(1, 21))
