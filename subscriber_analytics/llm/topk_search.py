"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are treated as documents whose terms are the dimensions. They are
laid out by id and cut into blocks of neighbours. A block holds its forward
index (the term weights of each of its documents) and, per term, the largest
and smallest weight. The sum over a query's terms of the larger product is
more than any document of the block can score. A query visits the blocks
from the highest sum down and stops once the sum falls below its k-th best
score, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import Frames

BLOCK = 128
_EXACT_IN_DOUBLES = 2.0**53


def integer_weights(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component, or null if the vector is null or has null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packs(rows_per_pack: int):
    """Rows (id, weights) packed into one row: ids and a matrix of weights, short vectors filled with zeros."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held):
            width = max(len(row) for _, row in held)
            matrix = np.zeros((len(held), width), np.int64)
            for at, (_, row) in enumerate(held):
                matrix[at, : len(row)] = row
            ids = np.array([one for one, _ in held], np.int64)
            # The narrowest signed type that holds both ends.
            narrow = [np.min_scalar_type(end) for end in (matrix.min(initial=-1), -1 - matrix.max(initial=0))]
            matrix = matrix.astype(np.result_type(*narrow))
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "width": [width], "weights": [matrix.tobytes()]})

        held: list = []
        for batch in batches:
            for row in zip(batch.column("id").to_pylist(), batch.column("weights").to_pylist()):
                held.append(row)
                if len(held) == rows_per_pack:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    return pack


def _unpacked(ids: bytes, width: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    size = len(weights) // max(1, len(numbers) * width)
    return numbers, np.frombuffer(weights, f"i{size or 1}").reshape(len(numbers), width)


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def best_in_blocks(queries: tuple, docs: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best documents, ties to the smaller id, itself left out: (query id, ids, scores).

    `queries` and `docs` are (ids, weights); the documents are sorted by id.
    """
    (query_ids, query_weights), (doc_ids, doc_weights) = queries, docs
    width = max(query_weights.shape[1], doc_weights.shape[1], 1)
    query_weights, doc_weights = _widened(query_weights, width), _widened(doc_weights, width)
    largest = float(np.abs(query_weights).max(initial=0)) * float(np.abs(doc_weights).max(initial=0)) * width
    number = np.float64 if largest < _EXACT_IN_DOUBLES else np.int64
    query_weights, doc_weights = query_weights.astype(number), doc_weights.astype(number)
    starts = np.arange(0, len(doc_ids), BLOCK)
    highest, lowest = np.maximum.reduceat(doc_weights, starts), np.minimum.reduceat(doc_weights, starts)
    bounds = np.maximum(query_weights, 0) @ highest.T + np.minimum(query_weights, 0) @ lowest.T
    for query_id, query, bound in zip(query_ids.tolist(), query_weights, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0, number)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            inside = slice(starts[block], starts[block] + BLOCK)
            scores, ids = doc_weights[inside] @ query, doc_ids[inside]
            wanted = ids != query_id
            if len(best) == k:
                wanted &= scores >= best[-1]
            if wanted.any():
                best, best_ids = np.append(best, scores[wanted]), np.append(best_ids, ids[wanted])
                order = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[order], best_ids[order]
        yield query_id, best_ids, best.astype(np.int64)


def top_k(
    rows: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: int = 64,
    shard_rows: int = 1 << 14,
    query_rows: int = 1 << 9,
) -> DataFrame:
    """For each row marked by `is_query` the k other rows with the highest scores.

    Returns `query_id`, `rank` (from 1), the id column and `score`, the inner
    product of the vectors rounded down to multiples of 1/scale, as integers.
    Ties go to the smaller id. Every query is compared with every row, in
    shards of `shard_rows` rows and groups of `query_rows` queries, each
    pruned on its own; a shard passes on k rows per query.

    Rows without an id or with a null, missing or non-finite component take no
    part. Shorter vectors count as filled up with zeros. An id on several
    rows counts once, with the smallest of its vectors. Fewer than k other
    rows give fewer results; an empty table gives none.
    """
    frames = Frames(rows.sparkSession)
    vectors = (
        rows.select(
            F.col(id_col).cast("long").alias("id"),
            integer_weights(F.col(vector_col), scale).alias("weights"),
            is_query.alias("is_query"),
        )
        .where("id is not null and weights is not null")
        .groupBy("id")
        .agg(F.min("weights").alias("weights"), F.max("is_query").alias("is_query"))
    )
    packed = "ids binary, width long, weights binary"
    ordered = frames.keep(vectors.repartitionByRange("id").sortWithinPartitions("id"))
    numbered = F.monotonically_increasing_id().alias("pack")
    shards = frames.keep(ordered.mapInArrow(_packs(shard_rows), packed).select(numbered, "*"))
    asked = frames.keep(ordered.where("is_query").mapInArrow(_packs(query_rows), packed))
    # The numbers of the shards, one per `shard_rows` rows, tell each group of queries where to go.
    places = [row.pack for row in shards.select("pack").collect()]
    sent = asked.select(
        F.explode(F.lit(places).cast("array<long>")).alias("pack"),
        *[F.col(c).alias(f"query_{c}") for c in ("ids", "width", "weights")],
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = _unpacked(row["query_ids"], row["query_width"], row["query_weights"])
                docs = _unpacked(row["ids"], row["width"], row["weights"])
                found = list(best_in_blocks(queries, docs, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([ids for _, ids, _ in found])),
                        pa.array(np.concatenate([scores for _, _, scores in found])),
                    ],
                    ["query_id", "found", "score"],
                )

    scored = sent.join(shards, "pack").mapInArrow(search, "query_id long, found long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias(id_col), "score")
    )
