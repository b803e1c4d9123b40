"""Turn raw documents into encoded training data, one stage after the other.

Each stage takes (spark, docs, sf_dir), where docs are the rows its
predecessor kept, and returns a DataFrame that is written as Parquet before
the next stage reads it. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import (
    language_id,
    personal_data,
    queries,
    sentencepiece_dropout,
    simhash_dedup,
    source_mixing,
)
from subscriber_analytics.session import reliable_checkpoint
from subscriber_analytics.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text or no letter) and label the others by their text."""
    model = language_id.train_language_model(docs.where(~queries.held_out(F.col("doc_id"))))
    return language_id.drop_unidentified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over four words differ in at most four bits."""
    return simhash_dedup.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and bring the character counts up to date."""
    redacted = personal_data.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return source_mixing.mixed_documents(docs, source_mixing.by_rank(queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document; each repeat of a document is segmented anew."""
    pieces = sentencepiece_dropout.encode_pieces(F.col("text"), queries.piece_model(), F.monotonically_increasing_id())
    return docs.select("doc_id", "lang", "source", pieces.alias("piece_ids")).withColumn("n_pieces", F.size("piece_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
