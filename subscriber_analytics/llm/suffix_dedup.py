"""Exact removal of passages that occur earlier in the corpus.

A byte is removed if it lies in a string of `LENGTH` bytes that also starts
earlier. Sorting the suffixes of all positions would move many times the
corpus, so the suffix array is sparse:

1. Of every LENGTH-byte window, the 32-byte string with the smallest hash is
   its anchor. Equal windows have equal anchors, wherever they occur, and
   neighbouring windows mostly share one, so there is about one anchor in 35
   bytes. Windows in a row with the same anchor form a stretch.
2. Stretches of equal anchor and equal content are copies: all but the
   earliest are repeats as a whole. Each task settles its own copies first,
   so a passage found everywhere sends one row per task.
3. What is left are stretches that share an anchor but differ, at the ends of
   passages. Their suffixes, from the anchor on, are range-partitioned by
   their leading tokens with sampled splitters; equal leading tokens never
   part, so no comparison crosses a boundary. Each bucket is sorted by
   multikey quicksort, eight bytes at a time, which brings equal windows
   together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.runs import complete_runs
from subscriber_analytics.session import Frames

LENGTH = 100
_ANCHOR = 32
_CHUNK = 1 << 22
_LOW = np.uint64(0xFFFFFFFF)
_SPAN = -1  # the lead of a row that is a span of repeats, not a stretch


def _stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of the texts: text number, start, windows, lead (anchor minus start), anchor hash, content hash.

    Long texts are read in overlapping chunks; a cut through a stretch only
    leaves two shorter ones.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, _CHUNK):
            part = text[at : at + _CHUNK + LENGTH - 1]
            held.append((number, at, part))
            size += len(part)
            if size >= _CHUNK:
                yield _stretches_of(held)
                held, size = [], 0
    if held:
        yield _stretches_of(held)


def _stretches_of(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    joined = b"".join(part for _, _, part in parts)
    ends = np.cumsum([len(part) for _, _, part in parts])
    begins = ends - [len(part) for _, _, part in parts]
    hashes = np.frombuffer(joined, np.uint8).astype(np.uint64) + np.uint64(1)
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < _ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The smallest hash of each window, the leftmost of equal ones, by doubling the width that is covered.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    covered, wanted = 1, LENGTH - _ANCHOR + 1
    while 2 * covered <= wanted:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < wanted:
        least = np.minimum(least[: covered - wanted], least[wanted - covered :])
    anchor = (least & _LOW).astype(np.int64)
    window = np.arange(len(anchor))
    part = np.searchsorted(ends, window, side="right")
    inside = window + LENGTH <= ends[part]
    anchor, window, part = anchor[inside], window[inside], part[inside]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))))
    windows = np.diff(np.append(first, len(window)))
    start, part, anchor = window[first], part[first], anchor[first]
    digest = xxhash.xxh64_intdigest
    content = np.fromiter(
        (digest(joined[a:b]) for a, b in zip(start.tolist(), (start + windows + LENGTH - 1).tolist())), np.uint64, len(start)
    )
    numbers = np.array([number for number, _, _ in parts])
    offsets = np.array([at for _, at, _ in parts])
    return (
        numbers[part], start - begins[part] + offsets[part], windows, anchor - start,
        hashes[anchor].view(np.int64), content.view(np.int64),
    )


def _later_copies(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For rows sorted by class, document and start: whether a row lies later than the first of its class."""
    first = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(doc)), 0))
    return (doc != doc[first]) | (start != start[first])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap within a document."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    _, number = np.unique(doc, return_inverse=True)
    shift = number * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate(([True], start[1:] + shift[1:] > reach[:-1])))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reach - shift)[last]


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns.values()], list(columns))


def _span_rows(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    doc, start, end = _merged(doc, start, end)
    zero = np.zeros(len(doc), np.int64)
    # Spans pass through the exchange of the stretches under a key of their own document.
    return _rows(anchor=doc * 0x9E3779B1, content=zero, doc=doc, start=start, windows=end - start, lead=zero + _SPAN)


def _own_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first stretch of each content in a batch of documents, and the spans that its later copies cover."""
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column("text").cast(pa.binary())]
        found = list(_stretches(texts))
        if not found:
            continue
        number, start, windows, lead, anchor, content = map(np.concatenate, zip(*found))
        doc = batch.column("doc").to_numpy()[number]
        order = np.lexsort((start, doc, content, anchor))
        doc, start, windows, lead, anchor, content = (x[order] for x in (doc, start, windows, lead, anchor, content))
        same = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
        later = _later_copies(same, doc, start)
        first = np.concatenate(([True], ~same))
        yield _rows(**{name: x[first] for name, x in
                       dict(anchor=anchor, content=content, doc=doc, start=start, windows=windows, lead=lead).items()})
        yield _span_rows(doc[later], start[later], (start + windows + LENGTH - 1)[later])


def _all_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of later copies over all tasks, and the stretches that share an anchor with a different one."""
    for table in complete_runs(batches, "anchor"):
        columns = {name: table.column(name).to_numpy() for name in table.column_names}
        span = columns["lead"] == _SPAN
        yield _rows(**{name: columns[name][span] for name in columns})
        anchor, content, doc, start, windows, lead = (
            columns[name][~span] for name in ("anchor", "content", "doc", "start", "windows", "lead")
        )
        if not len(anchor):
            continue
        same = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
        later = _later_copies(same, doc, start)
        yield _span_rows(doc[later], start[later], (start + windows + LENGTH - 1)[later])
        first = np.flatnonzero(np.concatenate(([True], ~same)))
        _, group, contents = np.unique(anchor[first], return_inverse=True, return_counts=True)
        left = first[contents[group] > 1]
        yield _rows(**{name: columns[name][~span][left] for name in columns})


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch, with the leading tokens of the suffix that starts at its anchor."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("token", "next_token", "anchor", "doc", "start", "windows", "lead", "bytes")}
        texts = batch.column("text").cast(pa.binary())
        for text, doc, stretches in zip(texts, batch.column("doc").to_pylist(), batch.column("stretches").to_pylist()):
            whole = text.as_py() or b""
            for one in stretches:
                cut = whole[one["start"] : one["start"] + one["windows"] + LENGTH - 1]
                suffix = cut[one["lead"] : one["lead"] + 16].ljust(16, b"\0")
                for name in ("anchor", "start", "windows", "lead"):
                    rows[name].append(one[name])
                rows["doc"].append(doc)
                rows["bytes"].append(cut)
                rows["token"].append(int.from_bytes(suffix[:8], "big") - 2**63)
                rows["next_token"].append(int.from_bytes(suffix[8:], "big") - 2**63)
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.binary() if name == "bytes" else pa.int64()) for name, values in rows.items()], list(rows)
        )


def _equal_strings(group: np.ndarray, at: np.ndarray, eight_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the LENGTH-byte strings at `at`, within their groups.

    `eight_bytes[i]` holds the bytes i..i+7. Rows are sorted by one eight-byte
    token after the other; those that no longer tie with any other drop out.
    Returns the rows that are equal to another and, sorted, their class.
    """
    rows, classes = np.arange(len(at)), group
    for token in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        if not len(rows):
            break
        value = eight_bytes[at[rows] + token]
        order = np.lexsort((value, classes))
        rows, classes, value = rows[order], classes[order], value[order]
        new = np.concatenate(([True], (classes[1:] != classes[:-1]) | (value[1:] != value[:-1])))
        tied = ~(new & np.append(new[1:], True))
        rows, classes = rows[tied], np.cumsum(new)[tied]
    return rows, classes


def _equal_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that equal an earlier one, among stretches that share an anchor."""
    for table in complete_runs(batches, "anchor"):
        anchor, doc, start, windows, lead = (
            table.column(name).to_numpy() for name in ("anchor", "doc", "start", "windows", "lead")
        )
        joined = b"".join(table.column("bytes").to_pylist())
        begins = np.concatenate(([0], np.cumsum(windows + LENGTH - 1)))[:-1]
        eight = np.frombuffer(joined, np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            eight = (eight[:-width] << np.uint64(8 * width)) | eight[width:]
        docs, starts = [], []
        # Equal windows lie at the same distance before their anchor.
        for distance in range(int((lead - windows + 1).min()), int(lead.max()) + 1):
            place = lead - distance
            there = np.flatnonzero((place >= 0) & (place < windows))
            rows, classes = _equal_strings(anchor[there], (begins + place)[there], eight)
            rows = there[rows]
            where = start[rows] + place[rows]
            order = np.lexsort((where, doc[rows], classes))
            rows, where, classes = rows[order], where[order], classes[order]
            if len(rows):
                later = _later_copies(classes[1:] == classes[:-1], doc[rows], where)
                docs.append(doc[rows][later])
                starts.append(where[later])
        if docs:
            found = np.concatenate(starts)
            yield _span_rows(np.concatenate(docs), found, found + LENGTH)


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.cast(pa.binary()), spans.to_pylist()):
        if found is None or not text.is_valid:
            rows.append(None)
            continue
        whole = text.as_py()
        start, end = (np.array([one[side] for one in found], np.int64) for side in ("start", "end"))
        _, start, end = _merged(np.zeros(len(start), np.int64), start, np.minimum(end, len(whole)))
        edges = [0, *np.stack((start, end), axis=1).ravel().tolist(), len(whole)]
        kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append({"kept": kept, "spans": [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())]})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(span))]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `text` (UTF-8), `kept` (the bytes that stay) and the removed `spans`.

    Removed is each byte in a string of LENGTH bytes that also starts earlier:
    in a document with a smaller id, or earlier in the same one. Strings never
    cross documents and are judged on the input. Spans count bytes, end
    exclusive, and are maximal.

    Ids are integers. Null and short texts stay as they are (null as empty).
    Rows that repeat an id with the same text are cut alike and never count
    as earlier than each other. Rows without an id are returned whole and do
    not count as earlier text.
    """
    frames = Frames(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    stretch = "anchor long, content long, doc long, start long, windows long, lead long"
    found = frames.keep(
        texts.where("doc is not null")
        .mapInArrow(_own_copies, stretch)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc", "start")
        .mapInArrow(_all_copies, stretch)
    )
    is_span = F.col("lead") == _SPAN
    # A document has no more stretches than bytes, so the lists are bounded by its text.
    open_stretches = (
        found.where(~is_span).groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows", "lead")).alias("stretches"))
    )
    repeats = (
        texts.join(open_stretches, "doc")
        .mapInArrow(
            _suffixes, "token long, next_token long, anchor long, doc long, start long, windows long, lead long, bytes binary"
        )
        .repartitionByRange("token", "next_token")
        .sortWithinPartitions("token", "next_token", "anchor")
        .mapInArrow(_equal_windows, stretch)
    )
    spans = (
        found.where(is_span)
        .unionByName(repeats)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows")).alias("end"))).alias("found"))
    )
    without_spans = F.arrow_udf(_without_spans, "struct<kept:binary,spans:array<struct<start:long,end:long>>>")
    cut = without_spans(F.when(F.col("found").isNotNull(), F.col("text")), F.col("found"))
    return (
        texts.join(spans, "doc", "left")
        .withColumn("cut", cut)
        .select(
            F.col("doc").alias(id_col),
            "text",
            F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"),
            F.coalesce("cut.spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        )
    )
