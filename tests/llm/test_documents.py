"""Operators on documents against brute force and the tokenizers' libraries."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subscriber_analytics.llm import (
    language_id,
    personal_data,
    sentencepiece_dropout,
    simhash_dedup,
    source_mixing,
    suffix_dedup,
    token_counts,
)
from subscriber_analytics.llm.runs import smallest_reachable


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))
    shingles = [" ".join(words[n : n + 4]) for n in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    rows = sorted((r.doc_id, _fingerprint(r.text)) for r in documents.collect())
    bits = np.array([print_ for _, print_ in rows], np.uint64)
    first = smallest_reachable(len(rows), *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 4))
    expected = {(doc, f"{print_:016x}", rows[first[n]][0]) for n, (doc, print_) in enumerate(rows)}
    assert {tuple(r) for r in simhash_dedup.near_duplicate_groups(documents).collect()} == expected
    kept = simhash_dedup.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for _, _, group in expected})


def test_dense_fingerprints_are_linked_like_all_pairs():
    draw = np.random.default_rng(2)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (300, 2)).astype(np.uint64), axis=1)
    members = np.unique(np.concatenate((flips ^ np.uint64(0xABCDEF), draw.integers(0, 2**63, 40).astype(np.uint64))))
    links = list(simhash_dedup._close_fingerprints(members, 4))
    left, right = (np.searchsorted(members, np.concatenate(side)) for side in zip(*links))
    assert len(left) < len(members)
    expected = smallest_reachable(len(members), *np.nonzero(np.bitwise_count(members[:, None] ^ members) <= 4))
    assert (smallest_reachable(len(members), left, right) == expected).all()


def test_repeated_passages_match_brute_force(documents):
    seen, expected = set(), {}
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        text, covered = (row.text or "").encode(), []
        for at in range(len(text) - 99):
            if text[at : at + 100] not in seen:
                seen.add(text[at : at + 100])
            elif covered and at <= covered[-1][1]:
                covered[-1][1] = at + 100
            else:
                covered.append([at, at + 100])
        edges = [0, *[edge for span in covered for edge in span], len(text)]
        expected[row.doc_id] = (b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), covered)
    got = {r.doc_id: (bytes(r.kept), [[s.start, s.end] for s in r.spans]) for r in suffix_dedup.remove_repeats(documents).collect()}
    assert got == expected
    assert sum(len(spans) for _, spans in expected.values()) > 5


def test_equal_strings_are_found_within_groups():
    text = np.frombuffer(b"abc" * 80, np.uint8).astype(np.uint64)
    eight = sum(text[n : len(text) - 7 + n] << np.uint64(8 * (7 - n)) for n in range(8))
    rows, classes = suffix_dedup._equal_strings(np.array([1, 1, 1, 2]), np.array([0, 3, 4, 6]), eight)
    assert sorted(rows) == [0, 1] and len(set(classes)) == 1
    nothing = np.empty(0, np.int64)
    assert not len(suffix_dedup._equal_strings(nothing, nothing, eight)[0])


def test_rows_that_repeat_an_id_keep_their_text(spark):
    text = "0123456789 abc " * 4 + "".join(map(chr, range(65, 122)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    kept = [(r.doc_id, len(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, len(text)), (1, len(text)), (2, 0), (None, len(text))], key=str)


def test_token_counts_match_the_library(documents, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = sorted(
        (r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in documents.union(documents).collect()
    )
    got = token_counts.token_counts(documents.union(documents), tokenizer_file)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_pieces_match_the_library_and_decode(documents, pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    text = F.col("text")
    rows = documents.select(
        "text",
        sentencepiece_dropout.encode_pieces(text, pieces, dropout=0.0).alias("plain"),
        sentencepiece_dropout.encode_pieces(text, pieces, F.lit(1)).alias("one"),
        sentencepiece_dropout.encode_pieces(text, pieces, F.lit(2)).alias("two"),
    )
    rows = rows.select("*", sentencepiece_dropout.decode_pieces(F.col("one"), pieces).alias("decoded")).collect()
    assert all(r.decoded == r.text for r in rows)
    assert all(r.plain == library.encode(r.text) for r in rows if r.text is not None and "▁" not in r.text)
    assert sum(r.one != r.two for r in rows) > len(rows) // 2


def test_short_and_long_words_merge_alike(pieces):
    model = sentencepiece_dropout.PieceModel(pieces)
    for word in (" retention", "éÉé", "aaaaaaaaaaaaa", " " * 9, "x▁y"):
        parts = list(word.replace(" ", "▁"))
        for gaps in ((), (0,), (2, 0, 1), (1, 1, 1, 1)):
            assert model._merge_short(parts[:], iter(gaps)) == model._merge_long(parts[:], iter(gaps))


def test_each_occurrence_of_a_word_is_segmented_on_its_own(spark, pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    whole = len(library.encode("the")) == 1
    df = spark.range(200).select("id", F.lit(" ".join(["the"] * 50)).alias("text"))
    encoded = df.select(sentencepiece_dropout.encode_pieces(F.col("text"), pieces, F.col("id")).alias("ids")).collect()
    assert whole and len({tuple(r.ids) for r in encoded}) == 200
    # " the" takes three merges, and is left whole only if none of them is skipped or another way leads there.
    kept = sum(r.ids.count(library.piece_to_id("▁the")) for r in encoded) / (200 * 50)
    assert 0.7 < kept < 0.9
    long = spark.createDataFrame([("a" * 5000,)], "text string")
    ids = sentencepiece_dropout.encode_pieces(F.col("text"), pieces)
    assert long.select(sentencepiece_dropout.decode_pieces(ids, pieces)).first()[0] == "a" * 5000


def test_personal_data_matches_plain_expressions(spark, documents):
    # Made-up addresses and numbers.
    invented = [
        "a@b.c_d@e.f a@b.c@d.e", "x..@a.b.c.d.e-", "1.2.3.4.5.6.7.8.9", "001.002.3.255 256.1.1.1 1.1.1.256.1.1.1.1",
        "4111 1111 1111 1111 4111-1111-1111-1111 5", "é+1 (212) 555-0100 ok +49 30 123456 +1+2125550100", "a" * 3000 + "@",
        "1" * 3000, "a@" + "b." * 3000, "+1" + " " * 3000 + "2", "a@b.c " * 300,
    ]

    def luhn(digits):
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(d := re.sub("[ -]", "", found)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(re.sub("[^0-9]", "", found)) <= 15),
    )
    texts = documents.select("text").union(spark.createDataFrame([(one,) for one in invented], "text string"))
    for row in texts.select("text", personal_data.personal_spans(F.col("text")).alias("found")).collect():
        expected = sorted(
            (m.start(), order, m.end())
            for order, (pattern, fits) in enumerate(rules)
            for m in re.finditer(pattern, row.text or "")
            if fits(m[0])
        )
        assert [(s.start, s.order, s.end) for s in row.found if s.kind in personal_data.BASE_KINDS] == expected


def test_checksums_and_context_confirm_further_kinds(spark):
    # Made-up numbers; the account number is the usual example.
    text = "GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32, phone: 212-555-0100. " + "." * 130 + " 212-555-0101"
    df = spark.createDataFrame([(text,), (None,)], "text string")
    spans = personal_data.personal_spans(F.col("text"))
    rows = df.select(spans.alias("found"), personal_data.redacted(F.col("text"), spans).alias("text")).collect()
    assert [s.kind for s in rows[0].found] == ["iban", "local_phone"]
    assert rows[0].text.startswith("<IBAN>, GB83 WEST 1234 5698 7654 32, phone: <LOCAL_PHONE>.")
    assert rows[1].found == [] and rows[1].text is None


def test_account_numbers_end_where_their_country_says(spark):
    # The usual examples of account numbers, none of them real.
    numbers = ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947")
    after = (" Bitte", " 100 EUR", " BIC COBADEFFXXX", " A", "\n7", ".", "")
    texts = [(f"An {number}{rest}", len(number)) for number in numbers for rest in after]
    df = spark.createDataFrame(texts, "text string, length int")
    for row in df.select("text", "length", personal_data.personal_spans(F.col("text")).alias("found")).collect():
        assert [(s.start, s.end) for s in row.found if s.kind == "iban"] == [(3, 3 + row.length)], row.text


def test_telling_words_count_on_both_sides(spark):
    # Made-up numbers.
    texts = {
        "My social security number is 078-05-1120.": ["ssn"],
        "phone: 212-555-0100, 212-555-0101, 212-555-0102": ["local_phone"] * 3,
        "212-555-0100 (phone)": ["local_phone"],
        "078-05-1120 is my SSN": ["ssn"],
        "Order 212-555-0100\nphone": [],
        "Part 078-05-1120": [],
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = df.select("text", personal_data.personal_spans(F.col("text")).alias("found")).collect()
    assert {r.text: [s.kind for s in r.found] for r in rows} == texts


def test_very_many_spans_in_one_text(spark):
    # Made-up addresses and numbers.
    lines = [f"u{n}@example.org, 078-05-{1000 + n % 9000} ssn ü" for n in range(50_000)]
    df = spark.createDataFrame([("\n".join(lines),), ("\n".join(lines[:700]),), (lines[0],)], "text string")
    df = df.withColumn("found", personal_data.personal_spans(F.col("text")))
    begin = time.monotonic()
    for row in df.withColumn("redacted", personal_data.redacted(F.col("text"), F.col("found"))).collect():
        n = row.text.count("\n") + 1
        assert row.redacted == "\n".join(["<EMAIL>, <SSN> ssn ü"] * n)
        found = [row.text[s.start : s.end] for s in row.found]
        assert found == [part for line in lines[:n] for part in line.removesuffix(" ssn ü").split(", ")]
    assert time.monotonic() - begin < 60


def test_mix_reaches_targets(documents):
    weigh = source_mixing.by_rank((5, 2, 1))
    rows = source_mixing.mix_sources(documents, weigh).join(documents.select("doc_id", "source"), "doc_id").collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * source_mixing.BLOCK_WORDS
    again = source_mixing.mix_sources(documents.repartition(5), weigh).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_quotas_match_seat_by_seat_allocation():
    for weights, seats in (([5.0, 2.0, 1.0], 17), ([1.0, 1.0, 1.0, 0.0], 10), ([53.0, 24.0, 23.0], 7), ([0.4] * 9, 4)):
        held = [0] * len(weights)
        for _ in range(seats):
            best = max(range(len(weights)), key=lambda at: (weights[at] / (2 * held[at] + 1), -at))
            held[best] += 1
        assert source_mixing.highest_quotients(weights, seats) == held


def test_targets_stop_at_their_caps():
    assert source_mixing.capped_targets([10, 100], [9.0, 1.0], 3) == [30.0, 80.0]
    assert source_mixing.capped_targets([0, 0], [1.0, 0.0], 3) == [0.0, 0.0]
    sizes = [1 + n * 7919 % 1000 for n in range(100_000)]
    weights = source_mixing.by_rank((5, 2, 1))(sizes)
    targets = source_mixing.capped_targets(sizes, weights, 3)
    assert sum(targets) == pytest.approx(sum(sizes))
    assert all(target <= 3 * size for target, size in zip(targets, sizes))
    levels = [target / weight for target, weight in zip(targets, weights)]
    free = [level for level, target, size in zip(levels, targets, sizes) if target < 3 * size]
    assert min(free) == pytest.approx(max(free)) == pytest.approx(max(levels))


def test_small_and_wordless_sources_reach_their_targets(spark):
    texts = [("large", "word " * 50)] * 40 + [("small", "word " * 5)] * 4 + [("tiny", "one"), ("none", None), ("none", " ")]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, source string, text string")
    rows = source_mixing.mix_sources(docs, lambda sources: [9.0 if s != "large" else 1.0 for s in sources]).join(docs, "doc_id")
    taken = {r.source: (r.target, r.taken) for r in rows.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert taken == {"large": (1958.0, 1958), "small": (60.0, 60), "tiny": (3.0, 3), "none": (0.0, 0)}


def test_languages_are_told_apart(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train_language_model(docs.where(~held))
    found = docs.where(held & F.col("text").isNotNull()).select("lang", language_id.identify_language(F.col("text"), model)["lang"].alias("found"))
    right, n = found.agg(F.count_if(F.col("lang") == F.col("found")), F.count("lang")).first()
    assert right / n > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language_id.identify_language(F.col("text"), model)).collect()} == {("und", 0.0)}


def test_the_same_texts_train_whatever_the_partitions(spark, monkeypatch):
    words = {"a": "river stone cloud", "b": "fluss stein wolke"}
    rows = [(n, f"{words[lang]} {n * 7919}", lang) for n in range(300) for lang in words]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    weights = []
    for partitions, groups in ((1, 1), (7, 3), (16, 1024)):
        monkeypatch.setattr(language_id, "_GROUPS", groups)
        weights.append(language_id.train_language_model(labelled.repartition(partitions), texts_per_language=20).weights)
    assert weights[0].any() and all(np.array_equal(weights[0], other) for other in weights[1:])


def test_wrong_language_labels_are_replaced(spark):
    schema = "doc_id long, text string, lang string"
    texts = {"en": "the cat sat on the mat", "ru": "кошка сидит на окне"}
    labelled = [(n, f"{texts[lang]} {n}", lang) for n, lang in enumerate(["en", "ru"] * 20)]
    model = language_id.train_language_model(spark.createDataFrame(labelled, schema))
    docs = spark.createDataFrame([(1, texts["en"], "ru"), (2, texts["ru"], None), (3, texts["ru"], "ru"), (4, "42", "en")], schema)
    kept = language_id.drop_unidentified(docs, model)
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, "en"), (2, "ru"), (3, "ru")}


def test_empty_tables_give_empty_results(no_documents, tokenizer_file, pieces):
    results = [
        simhash_dedup.near_duplicate_groups(no_documents),
        suffix_dedup.remove_repeats(no_documents),
        token_counts.token_counts(no_documents, tokenizer_file),
        source_mixing.mix_sources(no_documents, source_mixing.by_rank((1,))),
        personal_data.redact_personal_data(no_documents),
    ]
    model = language_id.train_language_model(no_documents.withColumn("lang", F.lit("en")))
    results.append(no_documents.select(language_id.identify_language(F.col("text"), model)))
    assert [df.count() for df in results] == [0] * len(results)
