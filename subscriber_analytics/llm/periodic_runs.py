"""Find stretches of text that repeat a few words over and over, and collapse them.

A run is a longest stretch of consecutive words with a smallest period: words
that far apart are identical, and no neighbouring word continues it. Every run
starts again and again from its Lyndon root, the smallest rotation of what it
repeats, so the search goes from roots to runs:

1. A suffix tree of the words and one of their reversal (Ukkonen) are walked
   once each. The lowest node passed between two leaves of a walk is their
   common ancestor, so a table of minima over the walk tells in constant time
   how far the words agree after, and before, any two places.
2. The longest Lyndon word at a place ends where the next smaller suffix
   begins. Taken for the usual and the reversed order of words, these are the
   roots of all runs.
3. Each root is extended in both directions as far as the words agree at its
   distance.

Trees are only built where a run can lie: in a run of exponent e, each word
recurs within an e-th of the stretch around it. Texts are cut at words that
do not, until hardly any word goes; most texts leave nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_END = -1


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0, closed by an end mark that is smaller than all."""

    def __init__(self, codes: Sequence[int]):
        self.codes = codes = [*codes, _END]
        size = len(codes)
        self.begin, self.end, self.below = [0], [0], [{}]
        begin, end, below, link = self.begin, self.end, self.below, [0]

        def add(first: int, last: int, children: dict) -> int:
            begin.append(first)
            end.append(last)
            below.append(children)
            link.append(0)
            return len(begin) - 1

        # The longest suffix that occurred before ends `length` codes down the edge of codes[edge] at `node`.
        node = edge = length = waiting = 0
        for at, code in enumerate(codes):
            unlinked = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = at
                child = below[node].get(codes[edge])
                if child is None:
                    below[node][codes[edge]] = add(at, size, {})
                    split = node
                else:
                    span = end[child] - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = begin[child] + length
                    if codes[middle] == code:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = add(begin[child], middle, {codes[middle]: child, code: add(at, size, {})})
                    below[node][codes[edge]] = split
                    begin[child] = middle
                if unlinked:
                    link[unlinked] = split
                unlinked = split if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def walk(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the depth of the lowest node between each and the one before.

        With `reverse` the order of the numbers is turned round; the end mark stays the smallest.
        """
        begin, end, below, size = self.begin, self.end, self.below, len(self.codes)
        # Children are taken from the end of their list.
        order = (lambda code: (code == _END, code)) if reverse else (lambda code: -code)
        suffixes, lowest, passed = [], [], 0
        ahead = [(0, 0, 0)]
        while ahead:
            node, parent_depth, depth = ahead.pop()
            passed = min(passed, parent_depth)
            if children := below[node]:
                for code in sorted(children, key=order):
                    child = children[code]
                    ahead.append((child, depth, depth + end[child] - begin[child]))
            else:
                suffixes.append(size - depth)
                lowest.append(passed)
                passed = size
        return np.array(suffixes), np.array(lowest)


class _Agreement:
    """How many codes agree from two places on: the depth of the leaves' lowest common ancestor."""

    def __init__(self, suffixes: np.ndarray, lowest: np.ndarray):
        self._rank = np.empty(len(suffixes), np.int64)
        self._rank[suffixes] = np.arange(len(suffixes))
        self._minima = [lowest.astype(np.int32)]
        step = 1
        while 2 * step <= len(lowest):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For arrays of places that differ pairwise."""
        a, b = self._rank[left], self._rank[right]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            minima = self._minima[k]
            found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << int(k))])
        return found


def _next_smaller(suffixes: np.ndarray) -> np.ndarray:
    """For each place but the end, where the next smaller suffix begins."""
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    ranks, following, waiting = rank.tolist(), [0] * (len(rank) - 1), []
    for at, own in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > own:
            following[waiting.pop()] = at
        waiting.append(at)
    return np.array(following)


def find_runs(codes: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Start, length and smallest period of all runs in `codes`, by start and period; `min_exponent` is 2 or more."""
    size = len(codes)
    tree = SuffixTree(codes.tolist())
    suffixes, lowest = tree.walk()
    after = _Agreement(suffixes, lowest)
    before = _Agreement(*SuffixTree(codes[::-1].tolist()).walk())
    place = np.tile(np.arange(size), 2)
    period = np.concatenate([_next_smaller(suffixes), _next_smaller(tree.walk(reverse=True)[0])]) - place
    short = period * min_exponent <= size
    place, period = place[short], period[short]
    start = place - before(size - place, size - place - period)
    length = place + period + after(place, place + period) - start
    runs = np.stack([start, length, period], axis=1)
    runs = runs[length >= np.maximum(min_length, min_exponent * period)]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(codes: np.ndarray, min_length: int, min_exponent: int) -> Iterator[tuple[int, int]]:
    """Where runs can lie: stretches in which nearly each word recurs near enough for a run as long as the stretch."""
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    gaps = np.where(codes[order[1:]] == codes[order[:-1]], np.diff(order), size + 1)
    nearest = np.empty(size, np.int64)
    nearest[order] = np.minimum(np.append(gaps, size + 1), np.concatenate(([size + 1], gaps)))
    waiting = [(0, size)]
    while waiting:
        first, last = waiting.pop()
        cuts = first + np.flatnonzero(nearest[first:last] * min_exponent > last - first)
        edges = np.concatenate(([first - 1], cuts, [last]))
        sizes = np.diff(edges) - 1
        long = np.flatnonzero(sizes >= min_length)
        # Cutting goes on while it takes away a tenth, which keeps the search linear.
        if 10 * sizes[long].sum() > 9 * (last - first):
            yield first, last
            continue
        waiting.extend(zip((edges[long] + 1).tolist(), edges[long + 1].tolist()))


def _runs_of_words(words: list[bytes], min_length: int, min_exponent: int) -> np.ndarray:
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= max(min_length, min_exponent):
        numbers: dict[bytes, int] = {}
        codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
        for first, last in sorted(_stretches(codes, min_length, min_exponent)):
            found.append(find_runs(codes[first:last], min_length, min_exponent) + (first, 0, 0))
    return np.concatenate(found)


def collapse_runs(text: Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """The `runs` of a text and the text `collapsed`, in which each run keeps its first period only.

    Words are what lies between white space of ASCII, numbered from 0. A run
    is a longest stretch with smallest period `period` that has `min_length`
    words or more and holds its period `min_exponent` (at least 2) times; runs
    come by start, then period, and may overlap. `collapsed` has single spaces
    between words. A null or empty text has no words: no runs and an empty
    text. Equal texts give equal results. A text is worked on as a whole, in
    memory that grows with its length and little more.
    """
    if min_exponent < 2:
        raise ValueError("min_exponent must be 2 or more")
    fewest = max(min_length, 1)

    @F.arrow_udf(_TYPE)
    def collapse(texts: pa.Array) -> pa.Array:
        runs, ends, collapsed = [np.empty((0, 3), np.int64)], [0], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            found = _runs_of_words(words, fewest, min_exponent)
            if len(found):
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, found[:, 0] + found[:, 2], 1)
                np.add.at(steps, found[:, 0] + found[:, 1], -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                runs.append(found)
            ends.append(ends[-1] + len(found))
            collapsed.append(b" ".join(words))
        start, length, period = np.concatenate(runs).T
        items = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    # Spark repeats a deterministic function for each of its fields that is read.
    return collapse.asNondeterministic()(text)
