"""Work on rows that Spark has grouped by a key, as NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def complete_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the batches of a partition in which equal `key`s are neighbours so that no key is cut in two.

    A table holds the rows of one batch plus what its last key needs from
    the next ones, so memory follows the largest key, not the partition.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        last = int(changes[-1]) if len(changes) else 0
        if held and (last or keys[0] != held_key):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
        held_key = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def pairs_in_runs(keys: np.ndarray, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of positions (i, j), i < j, with equal keys in the sorted `keys`, in bounded chunks."""
    first = np.arange(len(keys))
    step = 1
    while len(first):
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        for at in range(0, len(first), chunk):
            part = first[at : at + chunk]
            yield part, part + step
        step += 1


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions 0..size-1 linked by (left, right), the smallest position each can reach."""
    label = np.arange(size)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label
