"""The session of the other tests, and small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, spans int, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, white space, one long text, clashing names."""
    draw = random.Random(11)
    words = ["".join(draw.choice(["an", "re", "tion", "é", "st", "ou"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 250))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [texts[0], texts[1], texts[2] + " end", texts[3].upper()]
    texts += [texts[n] + "\n" + passage + " " + texts[n + 1] for n in range(5, 12)]
    texts += [None, None, "", " ", "\n\t", "▁ a▁b", "a" * 700, "wörd " * 9000, "x  y   z", "<|endoftext|> 42 <s>", "日本語 текст", " ".join(draw.choices(words, k=9000))]
    rows = [(n, text, draw.choice(["s0", "s0", "s1", "s2", None]), "clash", 1, None) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
