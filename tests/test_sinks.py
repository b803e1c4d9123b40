"""Loads, refreshes, publishing and exports against the catalog and files."""

from __future__ import annotations

import csv
import glob
import io
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.export import csv_lines, export_table_csv
from subscriber_analytics.plans import warehouse
from subscriber_analytics.sinks.catalog import KEPT_SNAPSHOTS, ensure_refreshed_table, publish_table, refresh_table
from subscriber_analytics.sources.tables import raw_users

from .duck import connect, rows


def _db(name: str) -> str:
    return f"{name}_{os.getpid()}"


def test_ingest_then_empty_load_keeps_rows(spark, sf001):
    db = _db("ingest")
    raw = raw_users(spark, sf001)
    audit = warehouse.ingest_users(raw, db)
    assert audit.extracted == raw.count() and audit.accepted + audit.rejected == audit.extracted
    table = spark.table(f"{db}.users_csv")
    assert table.count() == audit.loaded == audit.accepted
    assert sorted(r.id for r in table.collect()) == list(range(1, audit.accepted + 1))
    rejects = spark.table(f"{db}.users_csv_rejects")
    assert rejects.count() == audit.rejected
    logged = spark.table(f"{db}.users_load_audit").collect()
    assert [(r.extracted, r.accepted, r.rejected, r.loaded) for r in logged] == [
        (audit.extracted, audit.accepted, audit.rejected, audit.loaded)
    ]

    nothing = raw.where(F.lit(False))
    kept = warehouse.ingest_users(nothing, db, on_empty="keep")
    assert kept.accepted == 0 and spark.table(f"{db}.users_csv").count() == audit.accepted
    warehouse.ingest_users(nothing, db, on_empty="clear")
    assert spark.table(f"{db}.users_csv").count() == 0


def test_rerun_gives_same_table(spark, sf001):
    db = _db("rerun")
    raw = raw_users(spark, sf001)
    warehouse.ingest_users(raw, db)
    first = spark.table(f"{db}.users_csv").collect()
    warehouse.ingest_users(raw, db)
    assert sorted(first) == sorted(spark.table(f"{db}.users_csv").collect())


def test_failed_refresh_keeps_old_rows(spark):
    db = _db("refresh")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db}")
    good = spark.createDataFrame([(1, "a")], "id bigint, v string")
    refresh_table(good, f"{db}.t")
    bad = spark.createDataFrame([(2, "x")], "id bigint, v string").select(
        "id", F.raise_error(F.lit("write fails")).cast("string").alias("v")
    )
    with pytest.raises(Exception):
        refresh_table(bad, f"{db}.t", rows=1)
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "a")]


def test_export_round_trip(spark, sf001, scratch_dir):
    users = warehouse.users_table(raw_users(spark, sf001))
    path = os.path.join(scratch_dir, "export")
    lines = [r.line for r in export_table_csv(users, path).collect()]
    assert lines[0] == "id,name,email,age,country,city,signup_date,last_login,is_active,subscription_type,monthly_spend"
    assert len(lines) == users.count() + 1
    parsed = list(csv.reader(io.StringIO("\n".join(lines[1:]) + "\n")))
    by_id = {int(p[0]): p for p in parsed}
    for u in users.collect():
        p = by_id[u.id]
        assert p[1] == u.name and p[2] == u.email and p[8] == ("True" if u.is_active else "False")
        assert p[10] == f"{u.monthly_spend:.2f}" and p[6] == u.signup_date.isoformat()
    written = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.txt"))):
        with open(part, encoding="utf-8", newline="") as fh:
            written += list(csv.reader(fh))[1:]
    assert sorted(map(tuple, written)) == sorted(map(tuple, parsed))


def test_quoting_in_export_lines(spark):
    # Made-up rows with a comma, a quote and a line break in text fields.
    df = spark.createDataFrame([(1, 'a,b', 'q"x', "l\nm", None)], "id bigint, a string, b string, c string, d string")
    assert [r.line for r in csv_lines(df).collect()] == ["id,a,b,c,d", '1,"a,b","q""x","l\nm",']


def test_readers_never_miss_a_refreshed_table(spark):
    db = _db("readers")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db}")
    size = 1000
    refresh_table(spark.range(size), f"{db}.t")
    counts, errors, done = [], [], threading.Event()

    def read():
        while not done.is_set():
            try:
                counts.append(spark.table(f"{db}.t").count())
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for version in range(2, 8):
        refresh_table(spark.range(version * size), f"{db}.t")
    done.set()
    reader.join()
    assert not errors
    assert len(set(counts)) > 1 and set(counts) <= {version * size for version in range(1, 8)} and counts == sorted(counts)
    assert len([t for t in spark.catalog.listTables(db) if t.name != "t"]) == KEPT_SNAPSHOTS


def test_stops_during_a_refresh_lose_nothing(spark):
    db = _db("stopped")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db}")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    empty = rows.limit(0)
    # A table that was not kept in snapshots before is taken over with its rows.
    rows.write.saveAsTable(f"{db}.t")
    assert refresh_table(empty, f"{db}.t", on_empty="keep") == 2
    refresh_table(rows.limit(1), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 1
    # As a stop leaves it that comes after the new rows are written and before they are shown.
    rows.write.saveAsTable(f"{db}.t__{time.time_ns():020d}")
    assert spark.table(f"{db}.t").count() == 1
    # As a stop leaves it that comes while a table is taken over.
    rows.write.saveAsTable(f"{db}.u")
    spark.sql(f"ALTER TABLE {db}.u RENAME TO {db}.u__{0:020d}")
    assert refresh_table(empty, f"{db}.u", on_empty="keep") == 2
    ensure_refreshed_table(spark, f"{db}.u", empty.schema)
    assert spark.table(f"{db}.u").count() == 2


def test_failed_publish_keeps_the_old_table(spark):
    db = _db("publish")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {db}")
    publish_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), f"{db}.t")
    bad = spark.range(3).select(F.raise_error(F.lit("write fails")).cast("string").alias("other"))
    with pytest.raises(Exception):
        publish_table(bad, f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "a")]
    publish_table(spark.range(3).withColumnRenamed("id", "other"), f"{db}.t")
    assert spark.table(f"{db}.t").columns == ["other"]


def test_export_leaves_line_breaks_in_fields_alone(spark, scratch_dir):
    values = ["one\ntwo", "one\r\ntwo", 'say "hi", now', "plain", ""]
    path = os.path.join(scratch_dir, "export")
    export_table_csv(spark.createDataFrame(list(enumerate(values)), "id int, v string").coalesce(1), path)
    (part,) = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, part), encoding="utf-8", newline="") as fh:
        content = fh.read()
    quoted = ['"one\ntwo"', '"one\r\ntwo"', '"say ""hi"", now"', "plain", ""]
    assert content == "".join(f"{line}\r\n" for line in ["id,v", *[f"{n},{v}" for n, v in enumerate(quoted)]])
