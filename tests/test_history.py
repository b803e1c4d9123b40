"""Plan versions and the incremental email merge against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from subscriber_analytics.operators import deliveries, history
from subscriber_analytics.operators.cleaning import accepted_users, classify_users
from subscriber_analytics.operators.ordering import SOURCE_ORDER
from subscriber_analytics.plans import upserts
from subscriber_analytics.sources.tables import raw_users


def _python_versions(rows):
    by_key: dict = {}
    for email, plan, ts, f, n in rows:
        by_key.setdefault(email, []).append((ts, f, n, plan))
    out = set()
    for email, items in by_key.items():
        items.sort(key=lambda x: x[:3])
        starts = [items[0]] + [b for a, b in zip(items, items[1:]) if a[3] != b[3]]
        for v, s in enumerate(starts, 1):
            nxt = starts[v][0] if v < len(starts) else None
            out.add((email, v, s[3], s[0], nxt, nxt is None))
    return out


def test_plan_versions_match_python(spark):
    # Made-up deliveries with one email holding a large share of the rows.
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(2500):
        email = "hot@x.test" if rnd.random() < 0.4 else f"u{rnd.randint(0, 80)}@x.test"
        rows.append((email, rnd.choice(["Free", "Basic", "Premium", None]), base + dt.timedelta(days=rnd.randint(0, 40)),
                     f"f{rnd.randint(0, 3)}", rnd.randint(2, 5000)))
    rows += [rows[0]] * 50  # repeated identical rows never start a version
    df = spark.createDataFrame(rows, "email string, subscription_type string, landed_at timestamp_ntz, src_file string, line_no bigint")
    got = {tuple(r) for r in history.plan_change_history(df).collect()}
    assert got == _python_versions(rows)


def test_merge_is_idempotent(spark, sf001):
    classified = classify_users(raw_users(spark, sf001), keep=SOURCE_ORDER)
    latest = upserts.latest_by_email(accepted_users(classified))
    twice = history.merge_latest(latest, latest)
    assert latest.exceptAll(twice).count() == 0 and twice.exceptAll(latest).count() == 0


def test_upsert_in_batches_equals_one_pass(spark, sf001):
    raw = raw_users(spark, sf001)
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())
    first = raw.where(F.col("src_file").isin(files[: len(files) // 2]))
    db = f"upsert_{os.getpid()}"
    upserts.upsert_users_by_email(first, db)
    upserts.upsert_users_by_email(raw, db)
    again = upserts.upsert_users_by_email(raw, db)  # a rerun merges nothing new
    expected = upserts.latest_by_email(accepted_users(classify_users(raw, keep=SOURCE_ORDER)))
    assert again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0
    ledger = spark.table(f"{db}.{upserts.LEDGER_TABLE}")
    assert ledger.count() == len(files)


def test_reactivation_needs_a_later_delivery(spark):
    # Made-up rows: back in a later file, active only further down the same file, and never inactive.
    day = [dt.datetime(2025, 1, d) for d in (1, 2)]
    rows = [
        ("back@x.test", "Basic", False, day[0], "f1", 2),
        ("back@x.test", "Free", True, day[1], "f2", 2),
        ("same@x.test", "Basic", False, day[0], "f1", 3),
        ("same@x.test", "Basic", True, day[0], "f1", 4),
        ("on@x.test", "Free", True, day[0], "f1", 5),
    ]
    df = spark.createDataFrame(
        rows, "email string, subscription_type string, is_active boolean, landed_at timestamp, src_file string, line_no long"
    )
    assert [tuple(r) for r in history.reactivation_rate(df).collect()] == [("Basic", 2, 1, 0.5)]


def test_recent_logins_lie_around_the_business_date(spark):
    # Made-up rows of one file: 30 days before, 30 and 31 days after its date, and over a year idle.
    file = "landing/users/2025-03-01/users_1.csv"
    logins = [(False, "2025-01-30"), (False, "2025-03-31"), (False, "2025-04-01"), (True, "2024-02-01"), (True, "2025-02-28")]
    df = spark.createDataFrame([(file, "Free", a, d) for a, d in logins], "src_file string, subscription_type string, is_active boolean, d string")
    got = deliveries.active_flag_consistency(df.withColumn("last_login", F.col("d").cast("date"))).collect()
    assert [tuple(r) for r in got] == [(file, "Free", 5, 2, 1)]


def _values(rows):
    return {r.email: tuple(r[c] for c in upserts.COMPARED_COLUMNS) for r in rows}


def test_change_feed_in_parts_equals_one_pass(spark, sf001):
    raw = raw_users(spark, sf001)
    files = [r.src_file for r in raw.groupBy("src_file").agg(F.min("landed_at").alias("t")).orderBy("t", "src_file").collect()]
    first = raw.where(F.col("src_file").isin(files[: len(files) // 2]))
    whole = upserts.publish_user_changes(raw, f"feed_whole_{os.getpid()}").collect()
    db = f"feed_{os.getpid()}"
    upserts.publish_user_changes(first, db)
    upserts.publish_user_changes(raw, db)
    # As a stop leaves it that comes before the last files were noted: the run is repeated.
    ledger = f"{db}.{upserts.CHANGES_LEDGER_TABLE}"
    last = spark.table(ledger).agg(F.max("batch")).first()[0]
    spark.sql(f"ALTER TABLE {ledger} DROP PARTITION (batch = '{last}')")
    upserts.publish_user_changes(raw, db)
    parts = upserts.publish_user_changes(raw, db).collect()
    assert sorted(map(repr, parts)) == sorted(map(repr, whole))
    latest = {r.email: r for r in sorted(parts, key=lambda r: (r.landed_at, r.src_file))}
    merged = upserts.latest_by_email(accepted_users(classify_users(raw, keep=SOURCE_ORDER)))
    assert _values(latest.values()) == _values(merged.collect())


def test_withdrawn_files_leave_no_trace(spark, sf001):
    raw = raw_users(spark, sf001)
    db = f"withdraw_{os.getpid()}"
    before = {r.email: r for r in upserts.upsert_users_by_email(raw, db).collect()}
    faulty = F.crc32("src_file") % 3 == 0
    outcome = {r.email: r for r in upserts.withdraw_deliveries(raw, raw.where(faulty), db).collect()}
    staying = raw.where(~faulty)
    expected = {r.email: r for r in upserts.latest_by_email(accepted_users(classify_users(staying, keep=SOURCE_ORDER))).collect()}
    assert {r.email: r for r in spark.table(f"{db}.{upserts.MERGED_TABLE}").collect()} == expected
    changed = {email for email, row in before.items() if expected.get(email) != row}
    assert set(outcome) == changed and {r.effect for r in outcome.values()} == {"restored", "removed"}
    for email, row in outcome.items():
        assert (row.withdrawn_file, row.withdrawn_line) == (before[email].src_file, before[email].line_no)
        assert (row.src_file, row.line_no) == ((expected[email].src_file, expected[email].line_no) if email in expected else (None, None))
    # Later merges pass over the withdrawn files.
    assert {r.email: r for r in upserts.upsert_users_by_email(raw, db).collect()} == expected
