"""Find passages of benchmark items in documents by winnowed fingerprints.

An item is known by its windows of ten consecutive words; a document is hit
wherever such a window occurs. Windows are found through shorter sequences:

1. Every window has three sequences of eight words. The one with the smallest
   hash is the window's fingerprint. Neighbouring windows mostly share theirs,
   yet equal windows always choose the same one, so no shared window is missed.
2. A bitmap of the benchmark's fingerprints, of fixed size, goes to all tasks
   and keeps nearly all fingerprints of clean documents from being shuffled.
3. The rest are joined with the benchmark's, compared word for word and
   extended in both directions. What reaches ten words is a hit.

An item with fewer than ten words is one window and its own fingerprint. It is
looked for at every place of a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import Frames

WINDOW_WORDS = 10
SEQUENCE_WORDS = 8
_BITMAP_BITS = 24
_BLOCK_BYTES = 1 << 18
_ROWS_TOGETHER = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _FACTOR))

# Letters A-Z in lower case; what is neither an ASCII letter or digit nor beyond ASCII separates words.
_WORD_BYTES = bytes(
    byte if chr(byte).isalnum() or byte > 127 else 0 for byte in bytes(range(256)).lower()
)

# `sort` is 0 for a part of a longer item and the number of words for a whole short item.
_PRINT = pa.struct(
    [
        ("hash", pa.int64()),
        ("sort", pa.int32()),
        ("before", pa.list_(pa.string())),
        ("words", pa.string()),
        ("after", pa.list_(pa.string())),
        ("places", pa.list_(pa.int32())),
    ]
)
_PRINT_SQL = "struct<hash: long, sort: int, before: array<string>, words: string, after: array<string>, places: array<int>>"


class _Words:
    """The words of several texts in a row, as places in their joined bytes, with a hash each."""

    def __init__(self, texts: list[str]):
        contents = [text.encode() for text in texts]
        self._data = b"\n".join(contents).translate(_WORD_BYTES)
        data = np.frombuffer(self._data, np.uint8)
        inside = np.concatenate(([False], data != 0, [False]))
        self.begin, self.end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        text_ends = np.cumsum([len(content) + 1 for content in contents])
        self.first = np.concatenate(([0], np.searchsorted(self.begin, text_ends)))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hash = np.empty(len(self.begin), np.uint64)
        edges = np.unique(np.append(np.searchsorted(self.begin, np.arange(0, len(data), _BLOCK_BYTES)), len(self.begin)))
        for a, b in zip(edges[:-1], edges[1:]):
            part = data[self.begin[a] : self.end[b - 1]]
            begin = self.begin[a:b] - self.begin[a]
            offset = np.arange(len(part)) - np.repeat(begin, np.diff(np.append(begin, len(part))))
            self.hash[a:b] = np.add.reduceat(part * _POWERS[offset % len(_POWERS)], begin)

    def sequences(self, size: int, sort: int) -> np.ndarray:
        """A hash of each `size` consecutive words, from every word on that has as many after it."""
        count = max(0, len(self.hash) - size + 1)
        mixed = np.full(count, sort, np.uint64)
        for at in range(size):
            mixed = (mixed ^ self.hash[at : at + count]) * _FACTOR
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def within_text(self, size: int) -> np.ndarray:
        """Whether the `size` words from each place on belong to one text."""
        count = max(0, len(self.text) - size + 1)
        return self.text[:count] == self.text[size - 1 : size - 1 + count]

    def read(self, first: int, last: int) -> list[str]:
        return [self._data[a:b].decode() for a, b in zip(self.begin[first:last], self.end[first:last])]


def _smallest_per_window(hashes: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Places of the first smallest of the hashes in each window that lies in one text, each once."""
    least, place = hashes[: len(within)].copy(), np.arange(len(within))
    for step in range(1, WINDOW_WORDS - SEQUENCE_WORDS + 1):
        other = hashes[step : step + len(within)]
        smaller = other < least
        least[smaller] = other[smaller]
        place[smaller] = np.flatnonzero(smaller) + step
    return np.unique(place[within])


def _prints(words: _Words, places: np.ndarray, hashes: np.ndarray, size: int, sort: int, found: list[dict]) -> None:
    """Add the fingerprints at `places` to those of their texts; one that recurs in a text lists all its places."""
    around = 0 if sort else WINDOW_WORDS - SEQUENCE_WORDS
    for place, value in zip(places.tolist(), hashes[places].view(np.int64).tolist()):
        text = words.text[place]
        first, last = words.first[text], words.first[text + 1]
        key = (
            value,
            sort,
            tuple(words.read(max(first, place - around), place)[::-1]),
            " ".join(words.read(place, place + size)),
            tuple(words.read(place + size, min(last, place + size + around))),
        )
        found[text].setdefault(key, []).append(int(place - first))


def _fingerprints(texts: list[str | None], short_sizes: Iterable[int], keep: Callable | None) -> tuple[np.ndarray, pa.Array]:
    """Number of words and list of fingerprints of each text.

    A document gives what passes `keep`, with all sequences of `short_sizes`
    words; without `keep` the texts are items, and a short one gives itself.
    """
    words = _Words([text or "" for text in texts])
    found: list[dict] = [{} for _ in texts]
    sizes = np.diff(words.first)
    hashes = words.sequences(SEQUENCE_WORDS, 0)
    places = _smallest_per_window(hashes, words.within_text(WINDOW_WORDS))
    _prints(words, places[keep(hashes[places])] if keep else places, hashes, SEQUENCE_WORDS, 0, found)
    for size in short_sizes if keep else range(1, WINDOW_WORDS):
        hashes = words.sequences(size, size)
        places = np.flatnonzero(words.within_text(size)) if keep else words.first[:-1][sizes == size]
        _prints(words, places[keep(hashes[places])] if keep else places, hashes, size, size, found)
    names = [field.name for field in _PRINT]
    listed = [[dict(zip(names, (*key, places))) for key, places in one.items()] for one in found]
    return sizes, pa.array(listed, pa.list_(_PRINT))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Which leading bits of a hash occur among the fingerprints; its size does not depend on their number."""
    slot = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS)
    cells = prints.groupBy(F.shiftright(slot, 3).alias("cell")).agg(F.expr(f"bit_or(shiftleft(1, cast(shiftrightunsigned(hash, {64 - _BITMAP_BITS}) & 7 as int)))").alias("bits"))
    bitmap = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    found = cells.toPandas()
    bitmap[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return bitmap


def _agreeing(left: Column, right: Column) -> Column:
    """How many first words of two lists are the same."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per row of `docs`: its id, `n_words`, `hit_words` and `items`.

    Words are runs of letters and digits, where any character beyond ASCII
    counts as a letter and A-Z as a-z. `hit_words` are the numbers of the
    words, from 0, that lie in an occurrence of ten consecutive words of an
    item, or of a whole item that has fewer. `items` are the ids of all items
    of which a window occurs, each once and in no order; an item without an id
    hits words but is not listed. Null and empty texts have no words and match
    nothing. Repeated rows give repeated results, repeated items none. Empty
    documents give an empty result, an empty benchmark hits nothing.
    """
    frames = Frames(docs.sparkSession)
    item_type = items.schema[item_col].dataType.simpleString()
    id_type = docs.schema[id_col].dataType.simpleString()

    def of_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, prints = _fingerprints(batch.column("text").to_pylist(), (), None)
            yield pa.RecordBatch.from_arrays([batch.column("item"), prints], ["item", "prints"])

    listed = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).mapInArrow(
        of_items, f"item {item_type}, prints array<{_PRINT_SQL}>"
    )
    known = frames.keep(listed.select("item", F.inline("prints")).drop("places").distinct())
    short_sizes = [row.sort for row in known.where("sort > 0").select("sort").distinct().collect()]
    bitmap = _bitmap(known)

    def of_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def keep(hashes: np.ndarray) -> np.ndarray:
            slot = hashes >> np.uint64(64 - _BITMAP_BITS)
            return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

        row = TaskContext.get().partitionId() << 40
        for batch in (whole.slice(at, _ROWS_TOGETHER) for whole in batches for at in range(0, whole.num_rows, _ROWS_TOGETHER)):
            sizes, prints = _fingerprints(batch.column("text").to_pylist(), short_sizes, keep)
            rows = pa.array(np.arange(row, row + len(sizes)))
            row += len(sizes)
            yield pa.RecordBatch.from_arrays([rows, batch.column("id"), pa.array(sizes), prints], ["row", "id", "n_words", "prints"])

    scanned = frames.keep(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            of_documents, f"row long, id {id_type}, n_words long, prints array<{_PRINT_SQL}>"
        )
    )
    suspects = scanned.where(F.size("prints") > 0).select("row", F.inline("prints"))
    theirs = known.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    before, after = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    hits = (
        suspects.join(theirs, ["hash", "sort", "words"])
        .select(
            "row",
            "item",
            "places",
            F.when(F.col("sort") > 0, 0).otherwise(-before).alias("first"),
            F.when(F.col("sort") > 0, F.col("sort")).otherwise(after + SEQUENCE_WORDS).alias("last"),
            "sort",
        )
        .where((F.col("sort") > 0) | (F.col("last") - F.col("first") >= WINDOW_WORDS))
    )
    covered = F.transform("places", lambda place: F.sequence(place + F.col("first"), place + F.col("last") - 1))
    per_row = hits.groupBy("row").agg(
        F.collect_set("item").alias("items"), F.collect_set(F.array_distinct(F.flatten(covered))).alias("covered")
    )
    return scanned.join(per_row, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("covered"))), F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
    )
