"""The prefix trie of made-up conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from subscriber_analytics.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def expected(conversations):
    """Every node by collecting the members of each sequence of first turns."""
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = tuple((turn or (None, None))[0:2] for turn in turns or ())
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    for node in members:
        below = [other for other in members if other[: len(node)] == node]
        leaves = [one for one in below if not any(len(other) == len(one) + 1 and other[:-1] == one for other in below)]
        yield (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            sum(len(other) == len(node) + 1 for other in below),
            len(leaves),
            sum((len(members[one]) - 1) * len(one[-1][1].encode().split()) for one in below if one),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )


def made_up_conversations(count):
    draw = random.Random(count)
    lines = [("user", "hello there"), ("user", "hi"), ("assistant", "yes  I can \n do"), ("assistant", None), (None, "é ü x"), None]
    found = [(n, [draw.choice(lines[: draw.randint(2, 6)]) for _ in range(draw.randint(0, 5))]) for n in range(count)]
    found += [(count + n, [("user", "hi"), ("assistant", "the same")]) for n in range(count // 2)]
    return found + [(900, None), (901, []), (902, [("user", "a b")] * 300), (902, [("user", "hi")]), (903, [("us", "erhi")])]


@pytest.mark.parametrize(("count", "partitions"), [(1, 1), (90, 1), (90, 5), (60, 40)])
def test_nodes_match_a_trie_built_turn_by_turn(spark, count, partitions):
    conversations = made_up_conversations(count)
    rows = [(conv_id, turns, "clash") for conv_id, turns in conversations]
    random.Random(1).shuffle(rows)
    adaptive, before = "spark.sql.adaptive.coalescePartitions.enabled", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set(adaptive, "false")
    try:
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows + [(None, [], "")], SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(adaptive)
    order = lambda row: tuple(value if value is not None else -1 for value in row)
    assert sorted(map(tuple, found), key=order) == sorted(expected(conversations), key=order)


def test_turns_come_by_number(spark):
    # Made-up turns.
    rows = [(1, 2, "b", "two"), (1, None, None, "none"), (1, 1, "a", None), (2, 1, "a", "x"), (2, 1, "a", "x"), (2, 1, "a", "w")]
    found = conversation_trie.turns_in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {row.conv_id: [tuple(turn) for turn in row.turns] for row in found.collect()} == {
        1: [("", "none"), ("a", ""), ("b", "two")],
        2: [("a", "w"), ("a", "x"), ("a", "x")],
    }


def test_an_empty_table_gives_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
