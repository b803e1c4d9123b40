"""Near-duplicate vectors by cross-polytope hashing.

Each vector is rotated by random signs and fast Hadamard transforms; the axis
it then lies closest to, with its direction, is its hash. A bucket joins two
such hashes, and every vector enters the buckets of the nearest and
second-nearest axis of both (multiprobe), in several independent tables.
Vectors that meet in a bucket are compared by their exact cosine.

Equal vectors are compared once, with their number. A bucket returns one row
per vector, with the number of links found and one neighbour that keeps the
linked vectors connected, never its pairs. A pair that meets in several
buckets is counted in the first of them only. Large buckets are cut into
parts, and each pair of parts is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.runs import complete_runs, pairs_in_runs, smallest_reachable
from subscriber_analytics.operators.components import connected_components, join_per_key
from subscriber_analytics.session import Frames


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and free of null and non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    size, step = rows.shape[1], 1
    while step < size:
        parts = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack((parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]), axis=2)
        rows = rows.reshape(len(rows), size)
        step *= 2
    return rows


def bucket_codes(vectors: np.ndarray, longest: int, tables: int, seed: int) -> np.ndarray:
    """The buckets of each vector, four per table, as one row of numbers.

    Only codes made with the same `longest`, the length of the longest vector of all, can be compared.
    """
    size = 1 << max(1, (longest - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (tables, 2, 3, size))
    codes = []
    for table in range(tables):
        nearest = []
        for turn in range(2):
            rotated = padded
            for flip in signs[table, turn]:
                rotated = _hadamard(rotated * flip)
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :2]
            nearest.append(2 * axes + (np.take_along_axis(rotated, axes, axis=1) < 0))
        for first in (0, 1):
            for second in (0, 1):
                codes.append((table * 2 * size + nearest[0][:, first]) * 2 * size + nearest[1][:, second])
    return np.stack(codes, axis=1).astype(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists as a matrix, short ones filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    lengths = np.diff(offsets)
    values = column.values.to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=1))), values.dtype)
    rows = np.repeat(np.arange(len(column)), lengths)
    out[rows, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], lengths)] = values[offsets[0] : offsets[-1]]
    return out


def _linked_in_bucket(threshold: float):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "cell"):
            cell, bucket, part, whole, group, copies = (
                table.column(name).to_numpy() for name in ("cell", "bucket", "part", "whole", "same", "n")
            )
            vectors = _matrix(table.column("vector")).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
            codes = _matrix(table.column("codes"))
            count = np.zeros(len(cell), np.int64)
            lefts, rights = [], []
            for i, j in pairs_in_runs(cell, chunk=1 << 15):
                fits = (bucket[i] == bucket[j]) & (group[i] == group[j]) & (whole[i] | (part[i] != part[j]))
                i, j = i[fits], j[fits]
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= threshold
                i, j = i[near], j[near]
                shared = codes[i][:, :, None] == codes[j][:, None, :]
                first = np.where(shared.any(axis=2), codes[i], np.iinfo(np.int64).max).min(axis=1) == bucket[i]
                np.add.at(count, i[first], copies[j[first]])
                np.add.at(count, j[first], copies[i[first]])
                lefts.append(i)
                rights.append(j)
            if lefts:
                left, right = np.concatenate(lefts), np.concatenate(rights)
                root = smallest_reachable(len(cell), left, right)
                linked = np.unique(np.concatenate((left, right)))
                node = table.column("node").take(pa.array(linked))
                other = table.column("node").take(pa.array(root[linked]))
                yield from pa.table({"node": node, "other": other, "links": count[linked]}).to_batches()

    return search


def linked_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    tables: int = 6,
    bucket_rows: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """One row per row of `rows`: its id, `n_links`, `component_id` and `kept`.

    Two vectors link if their labels are equal and not null and their cosine
    is at least `threshold`; `n_links` counts the other vectors linked
    directly, and `component_id` is the smallest id that can be reached.
    `kept` marks the vector that stands for its component. Pairs are found
    by hashing, so a few true pairs can be missed (more `tables` find more),
    while no pair below the threshold is linked.

    Null and zero vectors and those with null or non-finite components link
    with nothing. Repeated rows are linked copies of each other. An id that
    stands on different vectors connects what each of them links. Rows
    without an id take no part and get n_links 0 and a null component.
    """
    frames = Frames(rows.sparkSession)
    # Two independent 64-bit hashes name a vector and its label.
    name = F.concat(F.hex(F.xxhash64("same", "vector")), F.lit("-"), F.hex(F.xxhash64("vector", "same")))
    named = rows.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("same", F.xxhash64("label"))
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    named = named.select("id", "same", "vector", F.when(takes_part, name).alias("name"))
    distinct = frames.keep(
        named.where("name is not null")
        .groupBy("name")
        .agg(
            F.min("id").alias("node"),
            F.first("same").alias("same"),
            F.first("vector").alias("vector"),
            F.count(F.lit(1)).alias("n"),
        )
    )

    longest = distinct.agg(F.max(F.size("vector"))).first()[0] or 1

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = bucket_codes(_matrix(batch.column("vector")).astype(np.float64), longest, tables, seed)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes))], [*batch.schema.names, "codes"])

    id_type, vector_type = (distinct.schema[c].dataType.simpleString() for c in ("node", "vector"))
    entries = distinct.select("node", "same", "vector", "n").mapInArrow(
        hashed, f"node {id_type}, same long, vector {vector_type}, n long, codes array<long>"
    )
    keyed = entries.withColumn("bucket", F.explode("codes"))
    large = frames.keep(
        keyed.groupBy("same", "bucket")
        .count()
        .where(F.col("count") > bucket_rows)
        .select("same", "bucket", F.ceil(F.col("count") / bucket_rows).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    meetings = (
        keyed.join(large, ["same", "bucket"], "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("whole", F.col("part") == F.col("with"))
        .withColumn("cell", F.xxhash64("same", "bucket", F.least("part", "with"), F.greatest("part", "with")))
        .drop("parts", "with")
    )
    found = frames.keep(
        meetings.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_linked_in_bucket(threshold), f"node {id_type}, other {id_type}, links long")
    )
    reached = connected_components(found.select(F.col("node").alias("left"), F.col("other").alias("right")))
    groups = frames.keep(
        distinct.select("name", "node", "n")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(reached, "node", "left")
        .select(
            "name",
            "n",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    ids = frames.keep(named.select("id", "name"))
    joined = join_per_key(ids.where("name is not null"), groups, "name", ids.count())
    alone = ids.where("name is null").select(
        "id", "name", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return joined.unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
