"""Language identification by multinomial logistic regression on character n-grams.

A text is described by its pairs and triples of neighbouring characters,
hashed into a fixed number of features and weighted by TF-IDF; the weights of
a text add up to the same total. Document frequencies are counted over every
training text. The classifier is fitted by follow-the-regularised-leader with
elastic-net penalties, which leaves most weights at zero, on a bounded number
of texts per language; a held-back fifth of them sets the temperature that
turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURE_BITS = 15
FEATURES = 2 << FEATURE_BITS
_TOTAL = 100.0
_SLICE = 1 << 20
_GROUPS = 1024


def _ngram_features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of the character pairs and triples of a text, in slices of bounded length."""
    shift = np.uint32(32 - FEATURE_BITS)
    for at in range(0, len(text), _SLICE):
        part = text[at : at + _SLICE + 2].lower()
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = code * np.uint32(0x9E3779B1)
        pairs = mixed[:-1] ^ (code[1:] * np.uint32(0x85EBCA77))
        triples = (pairs[:-1] * np.uint32(0xC2B2AE3D)) ^ (code[2:] * np.uint32(0x27D4EB2F))
        yield pairs[:_SLICE] * np.uint32(0x165667B1) >> shift
        yield (triples[:_SLICE] * np.uint32(0x165667B1) >> shift) + np.uint32(1 << FEATURE_BITS)


def _frequencies(text: str) -> np.ndarray:
    counts = np.zeros(FEATURES, np.int64)
    for features in _ngram_features(text):
        counts += np.bincount(features, minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Weights per feature and language, with the inverse document frequencies folded in at prediction."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        total, score = 0.0, np.zeros(len(self.languages))
        for features in _ngram_features(text):
            total += float(self.idf[features].sum())
            score += self.weights[features].sum(axis=0, dtype=np.float64)
        return _softmax((score * (_TOTAL / total if total else 0.0) + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    epochs: int = 3,
    rate: float = 0.5,
    smoothing: float = 0.1,
    l1: float = 0.05,
    l2: float = 0.01,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression by FTRL-proximal on rows (class, feature numbers, feature values).

    Returns the weights (FEATURES x classes) and the bias of each class,
    which is held in one more feature without an L1 penalty.
    """
    z = np.zeros((FEATURES + 1, classes))
    squares = np.zeros_like(z)

    def weights(at):
        penalty = np.where(np.append(at, FEATURES)[: len(z[at])] == FEATURES, 0.0, l1)[:, None]
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0.0)
        return -shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            label, features, values = rows[row]
            at, x = np.append(features, FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1.0
            gradient = x[:, None] * error
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    final = weights(np.arange(FEATURES + 1))
    return final[:FEATURES], final[FEATURES]


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores, from a quarter to eight, under which the labels are most likely."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.25, 8.0, 61)
    right = np.arange(len(labels))
    loss = [-np.log(_softmax(scores / t)[right, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 500,
) -> LanguageModel:
    """Fit a model on labelled texts; rows without text or label are left out.

    Document frequencies come from all rows. The classifier itself is fitted
    on the driver, on at most `texts_per_language` texts of each language,
    taken by a hash of the id; of these only the features leave the cluster.
    Without any usable row the model knows no language.
    """
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")

    def document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_in, documents = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                present = np.zeros(FEATURES, bool)
                for features in _ngram_features(text.as_py()):
                    present[features] = True
                seen_in += present
                documents += 1
        feature = np.append(np.flatnonzero(seen_in), FEATURES)
        yield pa.RecordBatch.from_pydict({"feature": feature, "seen": np.append(seen_in, documents)[feature]})

    counted = (
        rows.select("text").mapInArrow(document_frequencies, "feature long, seen long").groupBy("feature").agg(F.sum("seen"))
    )
    seen = np.zeros(FEATURES + 1)
    for feature, number in counted.collect():  # at most one row per feature
        seen[feature] = number
    idf = np.log((1.0 + seen[FEATURES]) / (1.0 + seen[:FEATURES])) + 1.0

    # Each partition passes on as many rows as are wanted in the end, so groups of partitions choose among theirs first.
    chosen = rows.select("id", "lang", F.xxhash64("id").alias("draw"), (F.spark_partition_id() % _GROUPS).alias("group"))
    for together in (["lang", "group"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*together).orderBy("draw", "id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= texts_per_language)
    chosen = chosen.select("id", "lang").distinct()

    def sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_frequencies(text.as_py()) for text in batch.column("text")]
            features = [np.flatnonzero(count) for count in counts]
            values = [count[at] for count, at in zip(counts, features)]
            columns = [batch.column("id"), batch.column("lang"), pa.array(features, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "features", "frequencies"])

    # The chosen ids are a fixed number per language, so they can be sent to the texts.
    sample = (
        rows.join(F.broadcast(chosen), ["id", "lang"])
        .select("id", "lang", "text")
        .mapInArrow(sparse, "id string, lang string, features array<long>, frequencies array<long>")
        .toArrow()
        .sort_by([("lang", "ascending"), ("id", "ascending")])
    )
    languages = tuple(sorted(set(sample.column("lang").to_pylist())))
    examples = []
    for lang, features, counts in zip(
        sample.column("lang").to_pylist(), sample.column("features"), sample.column("frequencies")
    ):
        at = features.values.to_numpy()
        weighted = counts.values.to_numpy() * idf[at]
        if len(at):
            examples.append((languages.index(lang), at, _TOTAL * weighted / weighted.sum()))
    held_back, fitted = examples[::5], [row for place, row in enumerate(examples) if place % 5]
    weights, bias = fit_ftrl(fitted or examples, len(languages))
    scores = np.array([values @ weights[at] + bias for _, at, values in held_back]).reshape(len(held_back), len(languages))
    temperature = _temperature(scores, np.array([label for label, _, _ in held_back], int)) if languages else 1.0
    return LanguageModel(
        languages, idf.astype(np.float32), (weights * idf[:, None]).astype(np.float32), bias, temperature
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the most probable language of the whole text, `lang`, and its probability, `score`.

    Texts that are null or hold no letter, and all texts if the model knows no
    language, give `und` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            likely = model.probabilities(text.as_py())
            best = int(likely.argmax())
            langs.append(model.languages[best])
            scores.append(float(likely[best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(F.coalesce(text, F.lit("")))).otherwise(unknown)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose text has a language, all columns kept; the language found replaces the label."""
    found = "_language_of_text"
    return (
        docs.withColumn(found, identify_language(F.col(text_col), model)["lang"])
        .where(F.col(found) != UNDETERMINED)
        .withColumn(lang_col, F.col(found))
        .select(*docs.columns)
    )
