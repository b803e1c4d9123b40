"""Normalisation and rejects: Spark expressions against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from subscriber_analytics.functions import (
    capitalize_label,
    parse_date_lenient,
    parse_date_strict,
    parse_flag,
    parse_int,
    parse_money,
    strip_text,
)
from subscriber_analytics.operators import cleaning
from subscriber_analytics.schemas import RAW_USERS
from subscriber_analytics.sources.tables import raw_users

from .rowwise import classify, py_capitalize, py_date, py_flag, py_int, py_money

ODD_TEXT = [
    " 42 ", "+30", "-1", "4.0", "", "unknown", "2147483647", "2147483648", "-2147483648", "007", "1_000",
    "٣", "2.675", "0.125", "0.375", "1e2", "12.5d", "0x1p3", "nan", "inf", "1,50", ".5", "5.", "-0.001",
    "1e16", "9999999999999999.99", "1e400", "\t3　", "\xa07\x1c", "2024-1-5", "2025-02-30", "0000-01-01",
    "2024-01-05 10:00:00", " 2024-01-05", "05/01/2025", "2024-001-05", "True", " YES", "y", "Yes ", "ß",
    "premium plus", " basic", "ǆx",
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_parsers_match_python(spark):
    df = _one_column(spark, ODD_TEXT + [None])
    rows = df.select(
        "s",
        parse_int("s").alias("i"),
        parse_money("s").alias("m"),
        parse_date_strict("s").alias("d"),
        parse_flag("s").alias("f"),
        capitalize_label("s").alias("c"),
        strip_text("s").alias("t"),
    ).collect()
    for r in rows:
        if r.s is None:
            assert r.i is None and r.m is None and r.d is None and r.f is False and r.c is None
            continue
        assert r.i == py_int(r.s), r.s
        assert r.m == py_money(r.s), r.s
        assert r.d == py_date(r.s), r.s
        assert r.f == py_flag(r.s), r.s
        assert r.t == r.s.strip(), r.s
        assert r.c == py_capitalize(r.s), r.s


def test_money_rounds_binary_value_half_even(spark):
    df = _one_column(spark, ["2.675", "0.125", "0.375", "1.005", "-0.001", "1e2"])
    got = [r.m for r in df.select(parse_money("s").alias("m")).collect()]
    want = [decimal.Decimal(x) for x in ("2.67", "0.12", "0.38", "1.00", "0.00", "100.00")]
    assert got == want


def test_lenient_date_accepts_time_part(spark):
    df = _one_column(spark, ["2025-01-06", " 2025-1-6 ", "2025-01-06T10:00", "2025-01-06 x", "06/01/2025", "2025-02-30"])
    got = [r.d for r in df.select(parse_date_lenient("s").alias("d")).collect()]
    d = dt.date(2025, 1, 6)
    assert got == [d, d, d, d, None, None]


# Made-up raw user rows for the test, with padding, bad numbers and dates
# and a short row.
EDGE_ROWS = [
    (" Ana ", " A@Example.com ", "30", " FR ", " Lyon ", "2024-01-05", "2024-03-01", " YES ", "premium", "2.675"),
    ('Bo "B", Jr', "a@example.com", " 70 ", "NA", "Windhoek", "2024-1-5", "2024-03-02", "y", "premium plus", "0.125"),
    ("Cy", "", "18", "", "Oslo", "2024-01-05", "2024-03-03", "", " basic", "1e2"),
    ("Di", "d@example.com", "4.0", "FR", "Lyon", "2024-01-05", "2024-03-01", "true", "free", "1"),
    ("Ed", "e@example.com", "40", "FR", "Lyon", "2024-02-30", "2024-03-01", "1", "free", "1"),
    ("Fa", "f@example.com", "40", "FR", "Lyon", "2024-01-05", "2024-03-01 10:00:00", "1", "free", "1"),
    ("Gil", "g@example.com", "40", "FR", "Lyon", "2024-01-05", "2024-03-01", "1", "free", "1.5d"),
    ("Hal", "h@example.com", "40", None, None, None, None, None, None, None),
]


def _edge_frame(spark):
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rows = [("landing/users/2025-01-01/users_a.csv", i + 2, ts, *r) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, RAW_USERS)


def test_edge_rows(spark):
    classified = cleaning.classify_users(_edge_frame(spark)).orderBy("line_no").collect()
    reasons = [r.reason for r in classified]
    assert reasons == [None, None, None, "age", "signup_date", "last_login", "monthly_spend", "malformed_row"]
    ana, bo, cy = classified[:3]
    assert (ana.name, ana.email, ana.is_active, ana.subscription_type, ana.monthly_spend) == (
        "ANA", "a@example.com", True, "Premium", decimal.Decimal("2.67"))
    assert (bo.name, bo.email, bo.age, bo.country, bo.signup_date, bo.is_active, bo.subscription_type) == (
        'BO "B", JR', "a@example.com", 70, "NA", dt.date(2024, 1, 5), False, "Premium plus")
    assert bo.monthly_spend == decimal.Decimal("0.12")
    assert (cy.email, cy.country, cy.is_active, cy.subscription_type, cy.monthly_spend) == (
        "", "", False, " basic", decimal.Decimal("100.00"))


def test_rejected_raw_line_keeps_text(spark):
    rejected = cleaning.rejected_users(cleaning.classify_users(_edge_frame(spark))).orderBy("line_no").collect()
    assert [r.reason for r in rejected] == ["age", "signup_date", "last_login", "monthly_spend", "malformed_row"]
    assert rejected[-1].raw_line == "Hal,h@example.com,40,,,,,,,"


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.1"])
def test_classification_matches_python_rules(spark, data_root, folder):
    raw = raw_users(spark, os.path.join(data_root, folder))
    spark_rows = cleaning.classify_users(raw, keep=("src_file", "line_no")).collect()
    raw_rows = {(r.src_file, r.line_no): r.asDict() for r in raw.collect()}
    assert len(spark_rows) == raw.count()
    for r in spark_rows:
        reason, typed = classify(raw_rows[(r.src_file, r.line_no)])
        assert r.reason == reason, (r.src_file, r.line_no, raw_rows[(r.src_file, r.line_no)])
        if typed is not None:
            for k, v in typed.items():
                assert getattr(r, k) == v, (k, getattr(r, k), v)


def test_accepted_plus_rejected_is_extracted(spark, sf001):
    raw = raw_users(spark, sf001)
    counts = cleaning.reject_counts(cleaning.classify_users(raw)).first()
    assert counts.accepted + counts.rejected == counts.extracted == raw.count()
    assert cleaning.clean_users(raw).count() == counts.accepted


def test_repartitioning_changes_nothing(spark, sf001):
    raw = raw_users(spark, sf001)
    a = cleaning.clean_users(raw)
    b = cleaning.clean_users(raw.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_udf_in_plan(spark, sf001):
    plan = cleaning.clean_users(raw_users(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flag_spellings(spark):
    df = _one_column(spark, ["true", "True", "TRUE", "1", "yes", " YES", "Yes ", "y", "false", "0", "no", "N", "inactive", "", None])
    got = [r.f for r in df.select(parse_flag("s").alias("f")).collect()]
    assert got == [True] * 7 + [False] * 8

