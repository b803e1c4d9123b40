"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into segments of two bits, and each segment is replaced
by its number of set bits. The Manhattan distance between two such count
vectors never exceeds the number of bits in which the fingerprints differ,
so it is a lower bound that can be searched on a grid:

1. Two fingerprints within `max_bits` differ in at most half of that many
   bits in one of their halves, so the counts of that half lie within the
   same Manhattan distance.
2. Each fingerprint enters the grid cell of its own counts and the cells one
   step away, per half. Counts up to two steps apart then share a cell.
3. Fingerprints that meet in a cell are compared bit by bit.

Only distinct fingerprints are compared, and a cell gives a tree of links
rather than all its pairs, so thousands of copies of one text cost one
fingerprint, and thousands of near copies a number of links in proportion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.runs import complete_runs, pairs_in_runs
from subscriber_analytics.operators.components import connected_components, join_per_key
from subscriber_analytics.session import Frames

MAX_BITS = 5  # one grid step per half finds pairs up to here: 5 // 2 = 2
_EVEN_BITS = np.uint64(0x5555555555555555)
_SMALL_CELL = 16


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of `shingle_words` words of the text, lower-cased in A-Z, repeats included."""
    line = b" ".join(text.lower().split())
    if not line:
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.append(spaces, len(line))
    if len(starts) > shingle_words:
        starts, ends = starts[: -(shingle_words - 1) or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = (digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(hashes, np.uint64, len(starts))


def _majority_bits(hashes: np.ndarray, chunk: int = 1 << 16) -> int:
    """The 64 bits that are set in more than half of the hashes; zero if there are none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), chunk):
        octets = hashes[at : at + chunk].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text as a signed long.

    Words are what lies between white space of ASCII. A text with fewer words
    than a shingle is one shingle; a null text or one without words gives zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary())
        return pa.array(
            [_majority_bits(_shingle_hashes(value.as_py() or b"", shingle_words)) for value in values], pa.int64()
        )

    return simhash(text)


def _grid_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with the cells of its segment counts, and of those one step away, for both halves."""
    for batch in batches:
        signed = batch.column("fp").to_numpy()
        bits = signed.view(np.uint64)
        counts = (bits & _EVEN_BITS) + ((bits >> np.uint64(1)) & _EVEN_BITS)
        for half in (0, 1):
            own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64) | (half << 32)
            cells, members = [own], [signed]
            for shift in range(0, 32, 2):
                count = (own >> shift) & 3
                for step, possible in ((1, count < 2), (-1, count > 0)):
                    cells.append(own[possible] + (step << shift))
                    members.append(signed[possible])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cells)), pa.array(np.concatenate(members))], ["cell", "fp"]
            )


def _close_fingerprints(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what `max_bits` connects, each fingerprint being reached once.

    What has been reached is not searched again, so a dense group costs far
    fewer comparisons than it has pairs.
    """
    rest = members
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                waiting.extend(reached)
                yield np.full(len(reached), one), reached


def _cell_links(max_bits: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "cell"):
            cells = table.column("cell").to_numpy()
            bits = table.column("fp").to_numpy().view(np.uint64)
            edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            sizes = np.diff(edges)
            found = []
            small = np.repeat(sizes <= _SMALL_CELL, sizes)
            small_cells, small_bits = cells[small], bits[small]
            for i, j in pairs_in_runs(small_cells):
                near = np.bitwise_count(small_bits[i] ^ small_bits[j]) <= max_bits
                found.append((small_bits[i[near]], small_bits[j[near]]))
            for k in np.flatnonzero(sizes > _SMALL_CELL):
                found.extend(_close_fingerprints(bits[edges[k] : edges[k + 1]], max_bits))
            if found:
                links = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
                links = np.unique(np.sort(links, axis=1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(links[:, k])) for k in (0, 1)], ["left", "right"]
                )

    return search


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of `docs`: its id, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id among the documents that can be reached
    through fingerprints at most `max_bits` apart, the document included.
    Every such link counts; the search is exact. Null and empty texts share the
    fingerprint zero and are linked like any other. Repeated rows give
    repeated results. A null id gets the id of its group, which is null if
    the whole group has none. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    frames = Frames(docs.sparkSession)
    prints = frames.keep(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = frames.keep(prints.groupBy("fp").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    links = (
        distinct.select("fp")
        .mapInArrow(_grid_cells, "cell long, fp long")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_cell_links(max_bits), "left long, right long")
    )
    reached = connected_components(links).withColumnRenamed("node", "fp")
    groups = frames.keep(
        distinct.join(reached, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("k"))
    labelled = join_per_key(groups.drop("first_id"), smallest, "component", distinct.count(), "k").drop("component")
    return join_per_key(prints, labelled, "fp", prints.count()).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group, the document with the smallest id.

    All columns are kept. Rows that repeat an id are one document and leave
    one row; rows without an id are never taken for copies and stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    nameless = "_row_without_id"
    return (
        docs.join(copies, id_col, "left_anti")
        .select(*docs.columns, F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()).alias(nameless))
        .dropDuplicates([id_col, nameless])
        .drop(nameless)
    )
