"""Vector search, vector groups and address rules against brute force on made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import embedding_dedup, topk_search, url_filters
from subscriber_analytics.llm.runs import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    rows = [centres[n % 40] + draw.normal(scale=0.05 * (n % 7), size=24) for n in range(600)] + [centres[0]] * 30
    rows = [(n, [float(np.float32(x)) for x in row], n % 2, "clash") for n, row in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows += [(1000 + n, row, 1, None) for n, row in enumerate(odd)] + [(2000, rows[0][1], None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _whole(row):
    return row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding)


def test_top_k_matches_all_scores(vectors):
    rows = sorted((r for r in vectors.collect() if _whole(r)), key=lambda r: r.vec_id)
    ids = np.array([r.vec_id for r in rows])
    weights = np.array([np.floor(64 * np.array((r.embedding + [0.0] * 24)[:24])) for r in rows]).astype(int)
    expected = set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = weights @ weights[at]
        best = [n for n in np.lexsort((ids, -scores)) if n != at][:20]
        expected |= {(int(ids[at]), rank + 1, int(ids[n]), int(scores[n])) for rank, n in enumerate(best)}
    got = topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, shard_rows=200, query_rows=7)
    assert {tuple(r) for r in got.collect()} == expected
    assert topk_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_vector_groups_match_all_pairs(vectors, bucket_rows):
    rows = sorted(vectors.collect(), key=lambda r: r.vec_id)
    used = [r for r in rows if _whole(r) and r.label is not None and any(r.embedding)]
    matrix = np.array([r.embedding for r in used])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    labels = np.array([r.label for r in used])
    near = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = smallest_reachable(len(used), *np.nonzero(near))
    expected = {r.vec_id: (0, r.vec_id) for r in rows}
    expected |= {r.vec_id: (int(near[n].sum()), used[first[n]].vec_id) for n, r in enumerate(used)}
    got = embedding_dedup.linked_vectors(vectors, bucket_rows=bucket_rows).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert len(got) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert all(n <= expected[vec_id][0] for vec_id, n in links.items())
    assert sum(links.values()) >= 0.98 * near.sum()
    assert sum(r.component_id == expected[r.vec_id][1] for r in got) >= 0.98 * len(rows)


def test_vectors_of_different_lengths_meet(spark):
    short = [float(n) for n in range(1, 9)]
    rows = spark.createDataFrame([(1, short, "a"), (2, short + [0.0] * 92, "a")], "vec_id long, embedding array<double>, label string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        links = {r.vec_id: r.n_links for r in embedding_dedup.linked_vectors(rows).collect()}
    finally:
        spark.conf.set(setting, before)
    assert links == {1: 1, 2: 1}


def test_rules_and_aliases(spark):
    rules = [url_filters.Rule(*one) for one in (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))]
    # Made-up pages.
    pages = [
        (1, "http://a.net/x", None, "net/", "block"),
        (2, "http://b.com/1", '<link rel="canonical" href="http://a.net/x">', None, "block"),
        (3, "https://c.com/2#f", "<META http-equiv=refresh content='0;url=http://b.com/1'>", None, "block"),
        (4, "http://EXAMPLE.net/en/1?x", "", "example.net/en/", "allow"),
        (5, "http://d.com/", "<link rel=canonical href=https://e.org/fr/2>", None, "allow"),
        (6, "http://z.net", "", None, "allow"),
        (7, None, None, None, "allow"),
        (8, "no host", "<link", None, "allow"),
        (9, "http://m.com/old", "", None, "block"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, rule string, verdict string")
    redirects = spark.createDataFrame([("http://m.com/old", "https://c.com/2")], "source string, target string")
    got = url_filters.judge_urls(df, rules, redirects=redirects).collect()
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {(p[0], p[3], p[4]) for p in pages}
    assert {r.host for r in got if r.page_id in (4, 7, 8)} == {"example.net", ""}
    assert url_filters.judge_urls(df.limit(0), rules).count() == 0


def test_relative_links_and_reloads(spark):
    rules = (url_filters.Rule("a.net/", url_filters.BLOCK), url_filters.Rule("b.com/shop/de/", url_filters.BLOCK))
    reload = "<meta http-equiv='refresh' content='300'>"
    pages = [
        (1, "http://a.net/news", reload, "block"),
        (2, "http://c.com/news", reload, "allow"),
        (3, None, reload, "allow"),
        (4, "no host", "<link rel=canonical href='http://a.net/news'>", "allow"),
        (5, "http://b.com/shop/old?x=/1", "<link rel=canonical href='de/index.html'>", "block"),
        (6, "http://b.com/en/old", "<link rel=canonical href='../shop/./de/2?a=../b#c'>", "block"),
        (7, "http://d.com/p", "<meta http-equiv=refresh content='0; url=?id=5'>", "block"),
        (8, "http://d.com/p?id=5", "<link rel=canonical href='//a.net/p'>", "block"),
        (9, "http://e.com", "<link rel=canonical href='p'>", "block"),
        (10, "http://e.com/p", "<link rel=canonical href='http://a.net/e'>", "block"),
        (11, "http://f.com/", "<link rel=canonical href='about:blank'><link rel=canonical href='#top'>", "allow"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(df, rules).collect()}
    assert got == {page[0]: page[3] for page in pages}


def test_pages_full_of_unclosed_tags(spark):
    pages = {
        "<link a " * 120_000: "allow",
        "<link " + "rel=canonical " * 70_000: "allow",
        "<meta http-equiv=refresh content=" * 30_000 + "'0;url=http://a.net/'>": "block",
    }
    rows = [(n, f"http://b.com/{n}", html) for n, html in enumerate(pages)]
    begin = time.monotonic()
    judged = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [url_filters.Rule("net/", "block")])
    assert [row.verdict for row in judged.orderBy("page_id").collect()] == list(pages.values())
    assert time.monotonic() - begin < 60
