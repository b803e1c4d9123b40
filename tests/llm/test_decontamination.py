"""Passages of benchmark items in documents, against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from subscriber_analytics.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(documents, items):
    """Hit words and items of each text by looking up all its windows."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    sizes = {len(window) for window in windows}
    for text in documents:
        words = words_of(text)
        hit, found = set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                window = tuple(words[at : at + size])
                if window in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[window]
        yield len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def made_up():
    """Items over few words, so that they overlap in part, and documents with pieces of them."""
    draw = random.Random(3)
    vocabulary = ["the", "Of", "é", "x1", "rain", "ÜBER", "日本", "a"]
    items = [(n, " ".join(draw.choices(vocabulary, k=draw.choice([8, 9, 10, 11, 12, 25])))) for n in range(40)]
    items += [(40, None), (41, ""), (42, "... !"), (43, items[0][1]), (44, items[1][1].upper()), (45, "rare gem"), (46, "la " * 30), (47, "x" * 999)]
    items += [items[3]]
    documents = [None, "", "?", "Rare, GEM! rare", "la " * 50, "word " * 3000 + "rare gem", "x" * 999]
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 4)):
            words = (draw.choice(items)[1] or "").split(" ")
            first = draw.randrange(len(words))
            parts += words[first : first + draw.randint(5, 20)] + draw.choices(vocabulary, k=draw.randint(0, 9))
        documents.append(draw.choice([" ", ", ", "\n"]).join(parts))
    return documents + documents[7:9], items


def test_hits_match_a_search_for_every_window(spark, made_up):
    documents, items = made_up
    rows = [(n, text, "clash", 1) for n, text in enumerate(documents)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string, n_words int").repartition(3)
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {row.doc_id: (row.n_words, row.hit_words, sorted(row["items"])) for row in found.collect()}
    assert got == dict(enumerate(expected(documents, items)))


def test_repeated_ids_and_items_without_an_id(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "else"), (None, text)], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), (5, text), (5, text)], "item_id long, text string")
    rows = decontamination.find_passages(docs, items).collect()
    assert sorted((row.doc_id or 0, len(row.hit_words), row["items"]) for row in rows) == [(0, 11, [5]), (1, 0, []), (1, 11, [5]), (1, 11, [5])]


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.find_passages(no_documents, items).count() == 0
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(row) for row in decontamination.find_passages(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
