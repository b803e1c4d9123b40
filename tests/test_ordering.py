"""Consecutive ids and first/last row per key against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from subscriber_analytics.operators.history import keep_last
from subscriber_analytics.operators.ordering import assign_consecutive_ids, keep_first


def _rows(n=3000, seed=5):
    """Made-up delivered rows with a hot email and repeated copies."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        f = rnd.choice(["a", "b", "c"])
        rows.append((base + dt.timedelta(days=rnd.randint(0, 3)), f"landing/users/{f}.csv", rnd.randint(2, 400),
                     rnd.choice(["hot@x.test"] * 5 + [f"u{rnd.randint(0, 50)}@x.test"])))
    # A large group of identical copies, as when a file is picked up many times.
    rows += [rows[0]] * 700
    return rows


SCHEMA = "landed_at timestamp_ntz, src_file string, line_no bigint, email string"


def test_ids_are_consecutive_in_source_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = assign_consecutive_ids(df, ("landed_at", "src_file", "line_no"), "id", start=1, num_partitions=6).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.id)
    keys = [(r.landed_at, r.src_file, r.line_no) for r in ordered]
    assert keys == sorted(keys)


def test_ids_start_where_asked(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA)
    got = sorted(r.id for r in assign_consecutive_ids(df, ("line_no",), "id", start=1001).collect())
    assert got == list(range(1001, 1001 + 750))


def test_keep_first_and_last(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    order = ("landed_at", "src_file", "line_no")
    first = {r.email: (r.landed_at, r.src_file, r.line_no) for r in keep_first(df, ["email"], order).collect()}
    last = {r.email: (r.landed_at, r.src_file, r.line_no) for r in keep_last(df, ["email"], order).collect()}
    by_email: dict = {}
    for ts, f, n, e in rows:
        by_email.setdefault(e, []).append((ts, f, n))
    assert first == {e: min(v) for e, v in by_email.items()}
    assert last == {e: max(v) for e, v in by_email.items()}


def test_keep_first_plan_has_no_window(spark):
    df = spark.createDataFrame(_rows(100), SCHEMA)
    plan = keep_first(df, ["email"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_running_totals_match_python(spark):
    import random

    from subscriber_analytics.operators.ordering import running_totals

    rnd = random.Random(9)
    # One key holds most rows, as a dominant plan would.
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}", rnd.randint(0, 300), rnd.randint(1, 5))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "key string, value int, w long").repartition(3)
    got = running_totals(df, ("key", "value"), "w", "cum", num_partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    totals, cum = {}, 0
    for k, v, w in ordered:
        cum += w
        totals.setdefault((k, v), []).append(cum)
    # Ties on (key, value) may take their sums in any order; the last one is fixed.
    last = {kv: max(c) for kv, c in totals.items()}
    seen: dict = {}
    for r in got:
        seen.setdefault((r.key, r.value), []).append(r.cum)
    assert {kv: max(c) for kv, c in seen.items()} == last
    assert len(got) == len(rows)


def test_copies_get_one_number(spark):
    df = spark.range(300).selectExpr("id div 3 as line_no", "cast(id div 3 as string) as text").repartition(5)
    got = sorted((r.id, r.line_no, r.text) for r in assign_consecutive_ids(df, ("line_no",), "id", distinct=True, num_partitions=4).collect())
    assert got == [(n + 1, n, str(n)) for n in range(100)]
