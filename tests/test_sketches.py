"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from subscriber_analytics.operators import sketches
from subscriber_analytics.plans.warehouse import users_rows
from subscriber_analytics.sources.tables import raw_users


def test_distinct_emails_within_bounds(spark, sf01):
    users = users_rows(raw_users(spark, sf01))
    est = {r.country: r.est_emails for r in sketches.approx_distinct_emails_by_country(users).collect()}
    exact = {
        r.country: r.n
        for r in users.groupBy("country").agg(F.count_distinct(F.when(F.col("email") != "", F.col("email"))).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    within5 = 0
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.15 * n
        within5 += abs(est[k] - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_quantile_ranks_within_bounds(spark, sf01):
    users = users_rows(raw_users(spark, sf01))
    est = {r.subscription_type: r for r in sketches.approx_spend_quantiles(users).collect()}
    values: dict = {}
    for r in users.select("subscription_type", "monthly_spend").collect():
        values.setdefault(r.subscription_type, []).append(float(r.monthly_spend))
    for plan, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[plan].n == n
        for p, v in ((0.5, est[plan].p50), (0.9, est[plan].p90)):
            assert v in vs
            rank = sum(1 for x in vs if x <= v)
            slack = max(1, math.ceil(0.01 * n))
            assert abs(rank - round(p * n)) <= slack or vs[min(n, max(1, round(p * n))) - 1] == v


def test_top_cities(spark, sf01):
    users = users_rows(raw_users(spark, sf01))
    top = sketches.approx_top_cities(users, 20).collect()
    exact = {r.city: r["count"] for r in users.where("city <> ''").groupBy("city").count().collect()}
    total = sum(exact.values())
    assert len(top) == 20
    for r in top:
        assert exact[r.city] - 0.001 * total <= r.est_users <= exact[r.city]
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r.city for r in top}
    assert all(c in listed for c, k in exact.items() if k > twentieth + 0.002 * total)


def test_frequent_values_bound_with_tiny_capacity(spark):
    # Made-up skewed values: a few frequent ones among many rare ones.
    rows = [("hot",)] * 3000 + [("warm",)] * 1200 + [(f"rare{i}",) for i in range(4000)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    got = {r.value: r["count"] for r in sketches.frequent_values(df, "v", 5, error=0.01).collect()}
    n = len(rows)
    assert 3000 - 0.01 * n <= got["hot"] <= 3000 and 1200 - 0.01 * n <= got["warm"] <= 1200
