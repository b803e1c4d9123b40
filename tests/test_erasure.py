"""People who expired leave every table; all other records stay as they are."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import functions as F

from subscriber_analytics.operators.erasure import hashed_people, without_people
from subscriber_analytics.plans import warehouse
from subscriber_analytics.plans.erasure import erase_expired_users
from subscriber_analytics.schemas import USER_FIELDS

PLACEHOLDER = "test@example.com"


def _fields(email, login):
    return ("Ann", email, "30", "FR", "Lyon", "2020-01-05", login, "1", "free", "1.50")


def test_expired_people_leave_all_tables(spark):
    # All people and requests here are made up for the test.
    users = [
        (" Old@x.test", "2024-05-01"), ("old@x.test", "never"), ("kept@x.test", "2024-05-01"), ("undated@x.test", "soon"),
        (PLACEHOLDER, "2020-01-01"), ("", "2020-01-01"), (None, "2020-01-01"), ("day@x.test", "2024-12-31"), ("new@x.test", "2025-01-01"),
    ]
    schema = "src_file string, line_no long, " + ", ".join(f"{name} string" for name in USER_FIELDS)
    raw = spark.createDataFrame([("a.csv", at + 2, *_fields(*user)) for at, user in enumerate(users)], schema)
    raw = raw.withColumn("landed_at", F.lit("2025-02-01").cast("timestamp"))
    plain = ",".join
    lines = spark.createDataFrame(
        [
            ("u.csv", 1, plain(USER_FIELDS)),
            ("u.csv", 2, '"Ann'), ("u.csv", 3, 'Lee",' + plain(_fields("OLD@x.test", "2023-01-01")[1:])),
            ("u.csv", 4, plain(_fields("other@x.test", "2025-03-01"))),
            ("u.csv", 5, "Ann,late@x.test"),
            ("u.csv", 6, plain(_fields("csv@x.test", "2022-02-02"))),
        ],
        "file_name string, line_no long, line string",
    )
    at = dt.datetime(2024, 3, 1)
    app = spark.createDataFrame(
        [(1, "Ann", "old@X.test", None, at), (2, "Bo", None, None, at), (3, "Cy", PLACEHOLDER, None, at), (4, "Di", "late@x.test", None, at)],
        "id long, name string, email string, age int, created_at timestamp_ntz",
    )
    bodies = [
        json.dumps({"email": "kept@x.test"}), '{"name": 5, "email": "no", "email": "Posted@x.test"}',
        '{"email": 7}', '["old@x.test"]', '{"email": "old@x.test"', None,
    ]
    days = ["2025-06-01", "2024-06-01", "2024-06-01", "2024-06-01", "2024-06-01", "2024-06-01"]
    requests = spark.createDataFrame(list(zip(range(6), days, bodies)), "request_id long, received_at string, body string")
    requests = requests.withColumn("received_at", F.col("received_at").cast("timestamp"))

    database = f"erasure_{uuid.uuid4().hex[:8]}"
    warehouse.ingest_users(raw, database)
    log = erase_expired_users(raw, lines, app, requests, database, dt.date(2025, 1, 1), PLACEHOLDER)
    found = {row.email_sha256: tuple(row)[1:] for row in log.collect()}
    expected = {
        "old@x.test": (dt.date(2024, 5, 1), 2, 1, 1, 0),
        "day@x.test": (dt.date(2024, 12, 31), 1, 0, 0, 0),
        "csv@x.test": (dt.date(2022, 2, 2), 0, 1, 0, 0),
        "late@x.test": (dt.date(2024, 3, 1), 0, 1, 1, 0),
        "posted@x.test": (dt.date(2024, 6, 1), 0, 0, 0, 1),
    }
    assert found == {hashlib.sha256(email.encode()).hexdigest(): row for email, row in expected.items()}

    def left(name):
        return sorted(map(str, spark.table(f"{database}.{name}").collect()))

    assert left("raw_users") == sorted(map(str, raw.where("line_no in (4, 5, 6, 7, 8, 10)").collect()))
    assert left("csv_lines") == sorted(map(str, lines.where("line_no in (1, 4)").collect()))
    assert left("app_users") == sorted(map(str, app.where("id in (2, 3)").collect()))
    assert left("user_requests") == sorted(map(str, requests.where("request_id <> 1").collect()))
    assert {row.email for row in spark.table(f"{database}.users_csv").collect()} == {"kept@x.test", PLACEHOLDER, "", "new@x.test"}


def test_only_rows_that_may_be_of_the_erased_are_moved(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 5 = 0, null, concat('p', id % 4000)) as email")
    people = spark.range(0, 4000, 7).selectExpr("concat('p', id) as person")
    hashed = hashed_people(people)
    left = without_people(rows, people, F.col("email"), hashed)
    assert left.columns == rows.columns
    assert {r.id for r in left.collect()} == {n for n in range(20_000) if n % 5 == 0 or n % 4000 % 7}
    # Were everyone erased, only the rows that are compared would go: those of `people` and few others.
    everyone = spark.range(4000).selectExpr("concat('p', id) as person")
    compared = rows.count() - without_people(rows, everyone, F.col("email"), hashed).count()
    wanted = rows.count() - left.count()
    assert wanted <= compared < wanted + 16_000 / 16
