"""The training-data jobs over a folder of tables, each as job(spark, tables_dir) -> DataFrame.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html). Tokenizer files
are taken from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    personal_data,
    sentencepiece_dropout,
    simhash_dedup,
    source_mixing,
    suffix_dedup,
    token_counts,
    topk_search,
    url_filters,
)
from subscriber_analytics.sources.tables import table_path

URL_RULES = (
    url_filters.Rule("net/", url_filters.BLOCK),
    url_filters.Rule("example.net/en/", url_filters.ALLOW),
    url_filters.Rule("example.com/de/", url_filters.BLOCK),
    url_filters.Rule("org/fr/", url_filters.ALLOW),
)
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> bytes:
    """The SentencePiece model used for encoding."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a fifth of all by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth vector, by exact search."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model trained on those not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        language_id.identify_language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counts = token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the address rules and the page's aliases."""
    return url_filters.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least 0.93."""
    return embedding_dedup.linked_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier, as sizes and a checksum."""
    cut = suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents"), source_mixing.by_rank(SOURCE_WEIGHTS))


def varied_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of each document with seeded merge-dropout, and whether they decode to its text."""
    model = piece_model()
    docs = _table(spark, tables_dir, "documents")
    encoded = docs.select(
        "doc_id", "text", sentencepiece_dropout.encode_pieces(F.col("text"), model, F.xxhash64("doc_id")).alias("piece_ids")
    )
    decoded = sentencepiece_dropout.decode_pieces(F.col("piece_ids"), model)
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), decoded.eqNullSafe(F.col("text")).alias("lossless")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of personal data in each document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda span: span["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[number(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and a checksum of the items' ids."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
