"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from subscriber_analytics.operators.components import connected_components


def _smallest_reachable(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _cases():
    draw = random.Random(5)
    shuffled = draw.sample(range(1000), 301)
    return {
        "chain": [(i, i + 1) for i in range(300)],
        "shuffled_chain": list(zip(shuffled, shuffled[1:])),
        "hub_and_noise": [(7, i) for i in range(1000, 3000)] + [(draw.randrange(900), draw.randrange(900)) for _ in range(500)],
        "none": [],
        "self": [(3, 3)],
    }


@pytest.mark.parametrize("name", _cases())
def test_components_match_union_find(spark, name):
    links = _cases()[name]
    got = connected_components(spark.createDataFrame(links, "left long, right long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _smallest_reachable(links)


def test_text_nodes_and_null_ends(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), (None, "a"), ("z", None)], "left string, right string")
    assert {r.node: r.component for r in connected_components(links).collect()} == {"a": "a", "b": "a", "c": "a"}
