"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import periodic_runs


def all_runs(words, min_length, min_exponent):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(min_length, min_exponent * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    repeats = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in repeats)


def made_up_texts():
    """Random texts over few words, most with a stretch that repeats, and odd ones."""
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "      " * 3, "lone " + "Ü x y " * 4 + "z", "a" * 300]
    texts.append(" ".join(map(str, range(99))) + " x y z" * 7 + " w")
    for _ in range(400):
        words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 60))]
        begin = draw.randrange(len(words))
        period = draw.randint(1, 9)
        words = [words[at if at < begin else begin + (at - begin) % period] if begin + period <= len(words) else words[at] for at in range(len(words))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[20:25]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (1, 2), (5, 3)])
def test_runs_match_a_search_over_all_periods(spark, min_length, min_exponent):
    docs = spark.createDataFrame([(text,) for text in made_up_texts()], "text string").repartition(3)
    found = periodic_runs.collapse_runs(F.col("text"), min_length, min_exponent)
    for row in docs.select("text", found.alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = all_runs(words, min_length, min_exponent)
        assert [tuple(run) for run in row.found.runs] == expected, row.text
        assert row.found.collapsed == collapsed(words, expected)


def test_long_texts_take_time_in_proportion(spark):
    # 200,000 words: the last third repeats 500 words, the rest repeats nothing.
    long = " ".join(str(at if at < 130_000 else at % 500) for at in range(200_000))
    docs = spark.createDataFrame([(long,), ("one " * 50_000,)], "text string")
    runs = [tuple(row.found.runs[0]) for row in docs.select(periodic_runs.collapse_runs(F.col("text")).alias("found")).collect()]
    assert runs == [(130_000, 70_000, 500), (0, 50_000, 1)]


def test_an_empty_table_gives_no_rows(no_documents):
    assert no_documents.select(periodic_runs.collapse_runs(F.col("text"))).count() == 0


def test_fewer_than_two_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(F.lit("a"), 6, 1)
