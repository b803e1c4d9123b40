"""Duplicate-account clusters against a union-find over the same links."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.cleaning import accepted_users, classify_users
from subscriber_analytics.operators.clusters import _links, duplicate_account_clusters, merged_user_profiles
from subscriber_analytics.operators.ordering import SOURCE_ORDER
from subscriber_analytics.sources.tables import raw_users


def _python_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        node = (r.src_file, r.line_no)
        parent.setdefault(node, node)
        keys = []
        if r.email != "":
            keys.append(("e", r.email))
        if r.name != "":
            keys.append(("p", r.name, r.city, r.signup_date))
        for k in keys:
            if k in owner:
                union(node, owner[k])
            else:
                owner[k] = node
    roots = {n: find(n) for n in parent}
    sizes: dict = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {n: (root, sizes[root]) for n, root in roots.items()}


@pytest.fixture()
def no_broadcasts(spark):
    """Joins are planned as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    rows = accepted_users(classify_users(raw_users(spark, os.path.join(data_root, folder)), keep=SOURCE_ORDER))
    got = {(r.src_file, r.line_no): ((r.cluster_file, r.cluster_line), r.cluster_size)
           for r in duplicate_account_clusters(rows).collect()}
    assert got == _python_clusters(rows.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_hold_the_latest_known_values(spark, data_root, folder):
    placeholder = "test@example.com"
    rows = accepted_users(classify_users(raw_users(spark, os.path.join(data_root, folder)), keep=SOURCE_ORDER))
    linked = rows.withColumn("email", F.when(F.col("email") == placeholder, "").otherwise(F.col("email"))).collect()
    people = {}
    own = {(r.src_file, r.line_no): r for r in linked}
    for node, (root, _) in _python_clusters(linked).items():
        people.setdefault(root, []).append(own[node])
    got = merged_user_profiles(rows, placeholder).collect()
    assert len(got) == len(people)
    for profile in got:
        nodes = sorted(people[profile.cluster_file, profile.cluster_line], key=lambda r: (r.landed_at, r.src_file, r.line_no))
        assert profile.records == len(nodes)
        assert profile.emails == sorted({r.email for r in nodes} - {""})
        assert (profile.signup_date, profile.last_login) == (min(r.signup_date for r in nodes), max(r.last_login for r in nodes))
        for name in ("age", "is_active", "monthly_spend"):
            assert profile[name] == nodes[-1][name]
        for name in ("name", "country", "city", "subscription_type"):
            assert profile[name] == next((r[name] for r in reversed(nodes) if r[name] != ""), "")


def test_links_lead_to_the_smallest_node_of_each_key_and_move_edges_once(spark, no_broadcasts):
    # One key holds half of the edges, all others hold two.
    edges = spark.range(4000).selectExpr("id as node", "if(id % 2 = 0, 'shared', cast(id div 4 as string)) as key")
    edges = edges.unionByName(edges.where("key <> 'shared'").selectExpr("node + 4000 as node", "key"))
    links = _links(edges)
    # Once to sort the edges of rare keys, and once for the minimum of each frequent one.
    assert _plan(links).count("Exchange hashpartitioning(key") == 2
    first = {}
    for edge in edges.orderBy("node").collect():
        first.setdefault(edge.key, edge.node)
    assert sorted(map(tuple, links.collect())) == sorted((edge.node, first[edge.key]) for edge in edges.collect())


def test_profiles_are_merged_without_moving_rows_by_file_name(spark, sf001, no_broadcasts):
    rows = accepted_users(classify_users(raw_users(spark, sf001), keep=SOURCE_ORDER))
    assert "hashpartitioning(src_file" not in _plan(merged_user_profiles(rows, "test@example.com"))
