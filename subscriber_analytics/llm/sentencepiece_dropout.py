"""SentencePiece encoding with seeded merge-dropout, and its decoding.

A merge-type (BPE) model joins neighbouring pieces, best-scored merge first.
With dropout, a candidate that comes up on the agenda is skipped with a given
probability, which gives other segmentations of the same text. A hash, keyed
by the seed, the variant and the text, of a word's place in the text tells which
candidate is skipped next, so each occurrence of a word is drawn on its own,
and every run and every executor gives the same pieces.

Merges never join what no piece of the model holds together, such as a word
and the space after it, so a text is cut there. What a word becomes depends
only on which of its candidates are skipped, so that is looked up by the word
and these. Every segmentation decodes to the text it was made from.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_NEVER = float("inf")
_SHORT = 48
_KEPT = 64
_TEXTS_TOGETHER = 200
# Runs of letters and of other signs, each with the spaces before it (raised digits are no letters, though
# the class of word signs holds them); then just what lies between spaces.
_WORDS = (r" *[^\W\d_²³¹]+| *\n| *(?:[^\w \n]|[\d_²³¹])+| +", r" *[^ ]+| +")
# While merging, a space is written as its sign, and the sign itself as a space, which no piece holds.
_SWAP_SPACES = str.maketrans({" ": SPACE, SPACE: " "})


class PieceModel:
    """The pieces of a merge-type model with byte fallback that leaves texts as they are."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the model has no pieces for single bytes")
        self.contents = [b""] * model.get_piece_size()
        for piece in range(model.get_piece_size()):
            if model.is_byte(piece) or model.is_control(piece) or model.is_unknown(piece):
                continue
            text = model.id_to_piece(piece)
            self.ids[text] = piece
            self.costs[text] = -model.get_score(piece)
            self.contents[piece] = text.replace(SPACE, " ").encode()
        for byte, piece in enumerate(self.byte_ids):
            self.contents[piece] = bytes([byte])
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            raise ValueError("the model has pieces that go on after a space")
        # The finest of these cuts that leaves every piece whole; merges never cross it.
        pieces = [text.replace(SPACE, " ") for text in self.ids]
        for pattern in _WORDS:
            self.words = re.compile(pattern).findall
            if all(self.words(piece) == [piece] for piece in pieces):
                break

    def encode_word(self, word: str, gaps: Iterator[float] = iter(())) -> tuple[list[int], int]:
        """Piece ids of a word, its spaces included, and the number of merges after the last skipped one.

        `gaps` are the numbers of merges to carry out before each one to skip; after the last gap none is skipped.
        """
        parts = list(word.translate(_SWAP_SPACES) if SPACE in word else word.replace(" ", SPACE))
        merged, rest = (self._merge_short if len(parts) <= _SHORT else self._merge_long)(parts, gaps)
        ids: list[int] = []
        for part in merged:
            known = self.ids.get(part)
            if known is not None:
                ids.append(known)
            else:  # the sign for a space stands for itself here and is written as bytes
                ids.extend(self.byte_ids[byte] for byte in part.translate(_SWAP_SPACES).encode())
        return ids, rest

    def _merge_short(self, parts: list[str], gaps: Iterator[float]) -> tuple[list[str], int]:
        """Merge with an agenda that holds the cost of each neighbouring pair and is searched for its minimum."""
        cost = self.costs.get
        agenda = [cost(one + other, _NEVER) for one, other in zip(parts, parts[1:])]
        gap, done = next(gaps, _NEVER), 0
        while agenda:
            best = min(agenda)
            if best == _NEVER:
                break
            at = agenda.index(best)
            if done == gap:
                agenda[at] = _NEVER
                gap, done = next(gaps, _NEVER), 0
                continue
            done += 1
            joined = parts[at] + parts[at + 1]
            parts[at] = joined
            del parts[at + 1], agenda[at]
            if at < len(agenda):
                agenda[at] = cost(joined + parts[at + 1], _NEVER)
            if at:
                agenda[at - 1] = cost(parts[at - 1] + joined, _NEVER)
        return parts, done

    def _merge_long(self, parts: list, gaps: Iterator[float]) -> tuple[list[str], int]:
        """The same merges with a heap as agenda, for words whose length would make searching slow."""
        costs = self.costs
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = [
            (costs[joined], at, joined) for at in range(len(parts) - 1) if (joined := parts[at] + parts[at + 1]) in costs
        ]
        heapify(agenda)
        gap, done = next(gaps, _NEVER), 0
        while agenda:
            _, at, joined = heappop(agenda)
            right = after[at]
            if parts[at] is None or right == len(parts) or parts[at] + parts[right] != joined:
                continue
            if done == gap:
                gap, done = next(gaps, _NEVER), 0
                continue
            done += 1
            parts[at], parts[right] = joined, None
            after[at] = following = after[right]
            if following < len(parts):
                before[following] = at
                if (longer := joined + parts[following]) in costs:
                    heappush(agenda, (costs[longer], at, longer))
            previous = before[at]
            if previous >= 0 and (longer := parts[previous] + joined) in costs:
                heappush(agenda, (costs[longer], previous, longer))
        return [part for part in parts if part is not None], done


@lru_cache(maxsize=2)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


@lru_cache(maxsize=2)
def _contents(serialized: bytes) -> pa.Array:
    """What each piece stands for in a text."""
    return pa.array(_model(serialized).contents, pa.binary())


def _draws(keys: np.ndarray, places: np.ndarray, turn: int) -> np.ndarray:
    """Numbers from 0 to below 1 by a keyed hash of each place and turn."""
    mixed = keys + (places.astype(np.uint64) << np.uint64(16)) + np.uint64(turn + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) * 2.0**-53


def _gaps(draws: np.ndarray, dropout: float) -> np.ndarray:
    """How many merges are carried out before one is skipped, if each is skipped with probability `dropout`."""
    return np.floor(np.log1p(-draws) / log1p(-dropout)) if dropout < 1 else np.zeros(len(draws))


class _Agenda:
    """Merges the pieces of many words side by side, for words that only hold signs which are pieces themselves."""

    def __init__(self, model: PieceModel):
        pairs = {}
        self._factor = len(model.contents) + 1
        self._signs = np.full(0x110000, -1, np.int32)
        self._costs = np.full(len(model.contents) + 1, np.inf)
        for text, piece in model.ids.items():
            self._costs[piece] = model.costs[text]
            if len(text) == 1:
                self._signs[ord(text)] = piece
            for cut in range(1, len(text)):
                left, right = model.ids.get(text[:cut]), model.ids.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self._factor + right + 1] = piece
        self._signs[ord(" ")], self._signs[ord(SPACE)] = self._signs[ord(SPACE)], -1
        self._pairs = np.array(sorted(pairs))
        self._joined = np.array([pairs[pair] for pair in self._pairs.tolist()])

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make, or -1."""
        pairs = left * self._factor + right + 1
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._joined[at], -1)

    def merge(self, words: list[str], skips: Callable[[np.ndarray, int], np.ndarray]) -> list[bytes | None]:
        """Piece ids of each word as bytes of 32-bit ids; None for a word with a sign that is no piece.

        `skips(numbers, turn)` tells for the words with these numbers whether
        the candidate that comes up in this turn is skipped.
        """
        found: list[bytes | None] = [None] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            points = np.frombuffer("".join([words[at] for at in own.tolist()]).encode("utf-32-le"), np.uint32)
            signs = self._signs[points].reshape(-1, size)
            known = (signs >= 0).all(axis=1)
            own, end = own[known], int(known.sum()) * size
            # Places run through all words; the one after the last stands for no neighbour.
            piece = np.append(signs[known].ravel(), -1).astype(np.int64)
            after, before = np.arange(1, end + 2), np.arange(-1, end)
            after[size - 1 :: size] = before[::size] = after[end] = before[end] = end
            joined = self._join(piece, piece[after])
            costs = self._costs[joined]
            by_word = costs[:end].reshape(-1, size)
            active, turn = np.arange(len(own)), 0
            while len(active):
                at = active * size + by_word[active].argmin(axis=1)
                open_ones = costs[at] < np.inf
                active, at = active[open_ones], at[open_ones]
                skipped = skips(own[active], turn)
                costs[at[skipped]] = np.inf
                at = at[~skipped]
                right = after[at]
                piece[at], piece[right], costs[right] = joined[at], -1, np.inf
                after[at] = after[right]
                before[after[right]] = at
                before[end] = end
                for place in (at, before[at]):
                    joined[place] = self._join(piece[place], piece[after[place]])
                    costs[place] = self._costs[joined[place]]
                turn += 1
            left = piece[:end] >= 0
            ids = piece[:end][left].astype(np.int32).tobytes()
            edges = (4 * np.concatenate(([0], np.cumsum(left.reshape(-1, size).sum(axis=1))))).tolist()
            for number, first, last in zip(own.tolist(), edges, edges[1:]):
                found[number] = ids[first:last]
        return found


class _Encoder:
    """Encodes texts, each occurrence of a word with merges skipped of its own.

    Words are kept with their ids, as bytes of 32-bit ids, and their number of
    merges. Only where one of these is skipped is a word merged anew.
    """

    LIMIT = 200_000

    def __init__(self, model: PieceModel):
        self._model, self._agenda = model, _Agenda(model)
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self._contents: list[bytes] = []
        self._merges: list[int] = []

    def _learn(self, words: set[str]) -> None:
        """Keep words without skipped merges."""
        new = [word for word in words if word not in self._numbers]
        short = [word for word in new if len(word) < _KEPT]
        merged = dict(zip(short, self._agenda.merge(short, lambda numbers, turn: np.zeros(len(numbers), bool))))
        for word in new:
            ids = merged.get(word)
            merges = len(word) - len(ids) // 4 if ids is not None else 0
            if ids is None:
                found, merges = self._model.encode_word(word)
                ids = array("i", found).tobytes()
            self._numbers[word] = len(self._contents)
            self._contents.append(ids)
            self._merges.append(merges)

    def encode(self, texts: list[str], keys: list[int], dropout: float) -> tuple[bytes, np.ndarray]:
        """Piece ids of the texts, end to end, as bytes of 32-bit ids, and the number of ids of each."""
        if len(self._contents) > self.LIMIT:
            self._clear()
        listed = [self._model.words(" " + text) if text else [] for text in texts]
        words = list(chain.from_iterable(listed))
        self._learn(set(words))
        sizes = np.array([len(one) for one in listed])
        ends = np.cumsum(sizes)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        parts = list(map(self._contents.__getitem__, numbers.tolist()))
        if dropout > 0:
            key = np.repeat(np.array(keys, np.uint64), sizes)
            place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
            gaps = _gaps(_draws(key, place, 0), dropout)
            at = np.flatnonzero(gaps < np.array(self._merges)[numbers])
            key, place, gaps = key[at], place[at], gaps[at]

            def skips(own: np.ndarray, turn: int) -> np.ndarray:
                later = (gaps[own] < turn) & (_draws(key[own], place[own], turn) < dropout)
                return later | (gaps[own] == turn)

            short = [words[one] if len(words[one]) < _KEPT else SPACE for one in at.tolist()]
            for own, (one, ids) in enumerate(zip(at.tolist(), self._agenda.merge(short, skips))):
                if ids is None:
                    turns = (int(_gaps(_draws(key[own : own + 1], place[own : own + 1], turn), dropout)[0]) for turn in count())
                    ids = array("i", self._model.encode_word(words[one], turns)[0]).tobytes()
                parts[one] = ids
        lengths = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)))
        return b"".join(parts), lengths[ends] - lengths[ends - sizes]


@lru_cache(maxsize=2)
def _encoder(serialized: bytes) -> _Encoder:
    return _Encoder(_model(serialized))


def encode_pieces(text: Column, model: bytes, variant: Column | None = None, dropout: float = 0.1, seed: int = 0) -> Column:
    """Piece ids of a whole text as an array of integers.

    `model` is the content of a SentencePiece model file. Each merge of each
    word is skipped with probability `dropout`, wherever the word occurs. Copies
    of a text get different segmentations if their `variant` differs (any
    integer, such as a hash of the document's id; zero by default, and for
    null). With `dropout` 0 the ids are those of the library.
    A null text gives null, an empty one no ids.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, variants: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        values, sizes = bytearray(), [np.zeros(1, np.int64)]
        for first in range(0, len(texts), _TEXTS_TOGETHER):
            part = [text or "" for text in texts.slice(first, _TEXTS_TOGETHER).to_pylist()]
            numbers = variants.slice(first, _TEXTS_TOGETHER).to_pylist()
            keys = [xxhash.xxh64_intdigest(f"{seed}:{variant or 0}:{text}") for text, variant in zip(part, numbers)]
            ids, lengths = encoder.encode(part, keys, dropout)
            values += ids
            sizes.append(lengths)
        ends = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32)), mask=texts.is_null())

    # Spark repeats a deterministic function for each function that reads its result, such as decoding.
    once = encode.asNondeterministic()
    return once(text, (F.lit(0) if variant is None else variant).cast("long"))


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that the piece ids were made from; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        contents = _contents(model)
        texts = []
        for first in range(0, len(rows), _TEXTS_TOGETHER):
            part = rows.slice(first, _TEXTS_TOGETHER)
            pieces = contents.take(part.flatten())
            ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"")
            # Encoding puts a space in front.
            texts += [text[1:].decode("utf-8", "replace") if known else None for text, known in zip(joined.to_pylist(), part.is_valid().to_pylist())]
        return pa.array(texts, pa.string())

    return decode(ids)
