"""Streaming jobs reach the batch results, also across a stop and restart."""

from __future__ import annotations

import glob
import math
import os
import shutil
import time

from pyspark.sql import functions as F

from subscriber_analytics.operators import cleaning
from subscriber_analytics.plans.warehouse import users_rows
from subscriber_analytics.sources.tables import raw_users
from subscriber_analytics.streaming import jobs, sources


def _stage(spark, raw, root):
    """One Parquet file per landed users file, in arrival order, not yet released."""
    files = [r.src_file for r in raw.groupBy("src_file").agg(F.min("landed_at").alias("t")).orderBy("t", "src_file").collect()]
    staged = []
    for i, f in enumerate(files):
        out = os.path.join(root, "staging", str(i))
        raw.where(F.col("src_file") == f).coalesce(1).write.parquet(out)
        staged.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return staged


def _release(staged, landing, first, stop):
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 10_000
    for i in range(first, stop):
        target = os.path.join(landing, f"{i:05d}.parquet")
        shutil.copyfile(staged[i], target)
        os.utime(target, (base + i, base + i))


def _run_in_two_parts(spark, raw, root, start):
    staged = _stage(spark, raw, root)
    landing = os.path.join(root, "landing")
    half = max(1, len(staged) // 2)
    _release(staged, landing, 0, half)
    start(sources.landed_user_files(spark, landing))
    _release(staged, landing, half, len(staged))
    start(sources.landed_user_files(spark, landing))


def test_ingest_stream_equals_batch(spark, sf001, scratch_dir):
    raw = raw_users(spark, sf001)
    users, rejects = os.path.join(scratch_dir, "users"), os.path.join(scratch_dir, "rejects")
    _run_in_two_parts(spark, raw, scratch_dir,
                      lambda s: jobs.start_users_ingest(s, users, rejects, os.path.join(scratch_dir, "ckpt")))
    got = spark.read.parquet(users)
    want = cleaning.clean_users(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(rejects).count() + got.count() == raw.count()


def test_signup_windows_stream(spark, sf001, scratch_dir):
    raw = raw_users(spark, sf001)
    outcomes = os.path.join(scratch_dir, "outcomes")
    _run_in_two_parts(spark, raw, scratch_dir,
                      lambda s: jobs.start_signup_windows(s, outcomes, os.path.join(scratch_dir, "ckpt"), 7))
    got = {(r.business_date, r.rows, r.late_rows) for r in jobs.signup_windows(spark, outcomes).collect()}
    files = raw.groupBy("src_file").agg(F.min("landed_at").alias("t"), F.count(F.lit(1)).alias("n")).orderBy("t", "src_file").collect()
    import datetime as dt
    import re
    horizon, want = None, {}
    for f in files:
        day = dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})/", f.src_file).group(1))
        late = horizon is not None and day < horizon - dt.timedelta(days=7)
        on, off = want.get(day, (0, 0))
        want[day] = (on + (0 if late else f.n), off + (f.n if late else 0))
        horizon = day if horizon is None else max(horizon, day)
    assert got == {(d, a, b) for d, (a, b) in want.items()}


def test_signup_windows_count_late_files(spark, scratch_dir):
    import datetime as dt

    from subscriber_analytics.schemas import RAW_USERS

    # Made-up deliveries: business dates in arrival order, rows per file.
    files = [("2025-03-01", 3), ("2025-03-10", 2), ("2025-03-02", 4), ("2025-03-03", 1), ("2025-03-20", 2),
             ("2025-03-12", 5), ("2025-03-13", 1)]
    base = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    staged = []
    for i, (day, n) in enumerate(files):
        rows = [(f"landing/users/{day}/users_{i}.csv", j + 2, base + dt.timedelta(hours=i)) + ("x",) * 10 for j in range(n)]
        out = os.path.join(scratch_dir, "staging", str(i))
        spark.createDataFrame(rows, RAW_USERS).coalesce(1).write.parquet(out)
        staged.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    landing, outcomes = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "outcomes")
    for first, stop in ((0, 3), (3, len(files))):
        _release(staged, landing, first, stop)
        jobs.start_signup_windows(sources.landed_user_files(spark, landing), outcomes, os.path.join(scratch_dir, "ckpt"), 7)
    got = {(str(r.business_date), r.rows, r.late_rows) for r in jobs.signup_windows(spark, outcomes).collect()}
    # 03-02 is 8 days behind 03-10: late. 03-03 is 7 days behind: on time.
    # 03-12 is 8 days behind 03-20: late; 03-13 is 7 days behind: on time.
    assert got == {("2025-03-01", 3, 0), ("2025-03-10", 2, 0), ("2025-03-02", 0, 4), ("2025-03-03", 1, 0),
                   ("2025-03-20", 2, 0), ("2025-03-12", 0, 5), ("2025-03-13", 1, 0)}
