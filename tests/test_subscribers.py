"""Subscriber reports on small made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subscriber_analytics.operators import history, subscribers
from subscriber_analytics.plans import queries, warehouse
from subscriber_analytics.sources.tables import raw_users

DELIVERED = "landed_at timestamp, src_file string, line_no long"


def _at(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def test_revenue_movements_by_hand(spark):
    rows = [
        ("a@x.test", True, Decimal(10), _at(1), "f1", 2),
        ("a@x.test", True, Decimal(99), _at(3), "f3", 2),
        ("a@x.test", True, Decimal(15), _at(3), "f3", 3),  # the later line of the month counts
        ("b@x.test", True, Decimal(20), _at(1), "f1", 3),
        ("b@x.test", False, Decimal(20), _at(3), "f3", 4),
        ("b@x.test", True, Decimal(5), _at(4), "f4", 2),
        ("c@x.test", True, Decimal(-7), _at(1), "f1", 4),  # a negative spend pays nothing
        ("a@x.test", True, Decimal(12), _at(4), "f4", 3),
    ]
    df = spark.createDataFrame(rows, f"email string, is_active boolean, monthly_spend decimal(18,2), {DELIVERED}")
    got = {r[0]: [int(x) for x in r[1:]] for r in subscribers.monthly_revenue_movements(df).collect()}
    assert got == {
        "2025-01": [0, 30, 0, 0, 0, 0, 30],
        "2025-02": [30, 0, 0, 0, 0, 0, 30],
        "2025-03": [30, 0, 0, 5, 0, -20, 15],
        "2025-04": [15, 0, 5, 0, -3, 0, 17],
    }
    assert subscribers.monthly_revenue_movements(df.limit(0)).count() == 0


def test_survival_by_hand(spark):
    first = dt.date(2025, 1, 1)
    stays = [(29, False), (30, True), (31, False), (65, False), (-1, False)]
    rows = [("Basic", first, first + dt.timedelta(days=n), active) for n, active in stays]
    df = spark.createDataFrame(rows, "subscription_type string, signup_date date, last_login date, is_active boolean")
    got = sorted(tuple(r)[1:] for r in subscribers.plan_survival_curve(df).collect())
    assert [r[:3] for r in got] == [(0, 4, 1), (1, 3, 1), (2, 1, 1)]
    assert [round(r[3], 9) for r in got] == [0.75, 0.5, 0.0]


def test_release_hides_rare_countries_and_withholds_rare_rows(spark):
    rows = [(34, "A", "Free")] * 3 + [(31, "B", "Free"), (39, "C", "Free")] + [(-1, "A", "Free")]
    df = spark.createDataFrame([(*r, True, 1) for r in rows], "age int, country string, subscription_type string, is_active boolean, monthly_spend int")
    got = [(r.age_band, r.country) for r in subscribers.anonymised_release(df, 2).collect()]
    assert sorted(got, key=str) == [(30, "A")] * 3 + [(30, None)] * 2


def test_domains_by_hand(spark):
    emails = ["a@b@x.test", "none", "", "test@example.com", "test@example.com", "me@example.com"]
    df = spark.createDataFrame([(e, "Free") for e in emails], "email string, subscription_type string")
    got = {r.domain: (r.users, r.placeholder_users) for r in subscribers.email_domain_mix(df).collect()}
    assert got == {"x.test": (1, 0), None: (2, 0), "example.com": (1, 2)}


def test_changes_per_file_by_hand(spark):
    rows = [
        ("a@x.test", "Rome", 1, _at(1), "f1", 2),
        ("a@x.test", "Oslo", 1, _at(1), "f1", 3),
        ("a@x.test", "Oslo", 1, _at(2), "f2", 2),  # nothing new
        ("a@x.test", None, 2, _at(3), "f3", 2),
        ("b@x.test", None, 2, _at(3), "f3", 3),
    ]
    df = spark.createDataFrame(rows, f"email string, city string, age int, {DELIVERED}")
    got = history.user_changes(df, ["city", "age"]).orderBy("email", "src_file").collect()
    assert [(r.email, r.src_file, r.change, r.changed_columns, r.city) for r in got] == [
        ("a@x.test", "f1", "insert", [], "Oslo"),
        ("a@x.test", "f3", "update", ["city", "age"], None),
        ("b@x.test", "f3", "insert", [], None),
    ]


def test_preview_equals_the_start_of_the_loaded_table(spark, sf001):
    expected = warehouse.users_table(raw_users(spark, sf001)).orderBy("id").limit(20).collect()
    assert queries.preview_rows(spark, sf001).collect() == expected
