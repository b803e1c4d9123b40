"""Token counts of documents, counting each distinct pre-token once.

A byte-pair tokenizer first cuts a text into pre-tokens (words with their
leading space, numbers, punctuation, white space) and never merges across
them, so a text has as many tokens as its pre-tokens have pieces:

1. Each block of documents becomes a table of its distinct pre-tokens, each
   with its postings: the documents it occurs in and how often.
2. The postings are brought together by pre-token. The pieces of a pre-token
   are counted there, once, and multiplied by its frequencies.
3. The products are summed per document.

Pre-tokens that are a single piece of the vocabulary are settled in step 1;
they are the frequent ones, and their number is bounded by the vocabulary.
Token ids are never produced.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level tokenizers cut a text: English contractions, words, numbers and other signs, each
# with one leading space, then white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_CHARACTERS = 1 << 24
_ROW_BITS, _TIMES_BITS = 20, 12
_MOST_TIMES = (1 << _TIMES_BITS) - 1
# A row's key is its input partition, block and place in one long: 2^27 partitions of up to 65,536 blocks.
_BLOCK_BITS = 16
# A pre-token's postings are brought together from this many input partitions, so that a word found
# in every document is spread over several tasks when the input is very large.
_PARTITIONS_TOGETHER = 64


class PreTokenCounter:
    """The pre-tokens of a text, and the number of pieces of a pre-token, for one tokenizer file."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        cutter = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"]:
            raise ValueError("only byte-level tokenizers that leave the text as it is are supported")
        specials = [token["content"] for token in settings["added_tokens"]]
        if any(token[flag] for token in settings["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self._specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self._find = regex.compile(PRE_TOKENS).findall
        self._tokenizer = Tokenizer.from_str(definition)
        whole = [self._tokenizer.decoder.decode([piece]) for piece in self._tokenizer.get_vocab(with_added_tokens=False)]
        whole = [piece for piece in whole if self._find(piece) == [piece] and not self._specials.search(piece)]
        self.single = frozenset(piece for piece, n in zip(whole, self.pieces(whole)) if n == 1)

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special tokens stand between them."""
        parts = self._specials.split(text) if self._specials.search(text) else [text]
        return (self._find(text) if len(parts) == 1 else [one for part in parts for one in self._find(part)]), len(parts) - 1

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(found) for found in self._tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _counter(definition: str) -> PreTokenCounter:
    return PreTokenCounter(definition)


def _postings(block: int, texts: list[str], counter: PreTokenCounter) -> tuple[np.ndarray, pa.RecordBatch | None]:
    """Tokens already settled for each text, and the postings of all other pre-tokens of the block."""
    numbers: dict[str, int] = {}
    settled = np.zeros(len(texts), np.int64)
    keys = []
    for row, text in enumerate(texts):
        found, specials = counter.split(text)
        rest = [one for one in found if one not in counter.single]
        settled[row] = specials + len(found) - len(rest)
        numbered = np.fromiter((numbers.setdefault(one, len(numbers)) for one in rest), np.int64, len(rest))
        keys.append((numbered << _ROW_BITS) | row)
    if not numbers:
        return settled, None
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    # A posting is one 32-bit number, the row and how often; what exceeds its bits takes further postings.
    full = (times - 1) // _MOST_TIMES
    last = np.cumsum(full + 1) - 1
    key, rest = np.repeat(key, full + 1), times - full * _MOST_TIMES
    times = np.full(len(key), _MOST_TIMES)
    times[last] = rest
    offsets = np.searchsorted(key >> _ROW_BITS, np.arange(len(numbers) + 1)) * 4
    packed = ((key & ((1 << _ROW_BITS) - 1)) << _TIMES_BITS | times).astype("<u4")
    postings = pa.Array.from_buffers(
        pa.binary(), len(numbers), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed.tobytes())]
    )
    return settled, pa.RecordBatch.from_arrays(
        [pa.array(list(numbers), pa.string()), pa.array(np.full(len(numbers), block)), postings],
        ["pre_token", "block", "postings"],
    )


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    The counts are those of the tokenizer's library for the file (a byte-level
    tokenizer in JSON), without added begin or end tokens; the strings of
    special tokens inside a text count as one token each. A null text counts
    as empty. Repeated rows are counted one by one. An empty table gives an
    empty result. `tokenizer_file` is read by the caller's process.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = ["id", "n_bytes", "n_tokens", "pre_token", "block", "postings"]

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counter = _counter(definition.value)
        block = TaskContext.get().partitionId() << _BLOCK_BITS
        end = block + (1 << _BLOCK_BITS)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            ends = np.cumsum([len(text) for text in texts]) // BLOCK_CHARACTERS
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(at):
                    continue
                if block == end or len(at) > 1 << _ROW_BITS:
                    raise OverflowError("an input partition or an Arrow batch holds too many rows; use smaller ones")
                ids = batch.column("id").slice(at[0], len(at))
                part = texts[at[0] : at[-1] + 1]
                settled, postings = _postings(block, part, counter)
                n_bytes = pa.array([len(text.encode()) for text in part], pa.int64())
                nothing = pa.nulls(len(at), pa.string()), pa.array((block << _ROW_BITS) | np.arange(len(at))), pa.nulls(len(at), pa.binary())
                yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(settled), *nothing], fields)
                if postings is not None:
                    empty = [pa.nulls(len(postings), kind) for kind in (ids.type, pa.int64(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*empty, *postings.columns], fields)
                block += 1

    def weighted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            plain = batch.filter(pc.is_null(batch.column("pre_token")))
            yield plain.select(["block", "id", "n_bytes", "n_tokens"]).rename_columns(["row", "id", "n_bytes", "n_tokens"])
            listed = batch.filter(pc.is_valid(batch.column("pre_token")))
            if not listed.num_rows:
                continue
            distinct = listed.column("pre_token").dictionary_encode()
            pieces = np.array(counter.pieces(distinct.dictionary.to_pylist()))[distinct.indices.to_numpy()]
            postings = listed.column("postings")
            sizes = pc.binary_length(postings).to_numpy() // 4
            packed = np.frombuffer(b"".join(postings.to_pylist()), "<u4").astype(np.int64)
            rows = (np.repeat(listed.column("block").to_numpy(), sizes) << _ROW_BITS) | packed >> _TIMES_BITS
            row, place = np.unique(rows, return_inverse=True)
            tokens = np.bincount(place, weights=(packed & _MOST_TIMES) * np.repeat(pieces, sizes)).astype(np.int64)
            empty = [pa.nulls(len(row), kind) for kind in (plain.column("id").type, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(row), *empty, pa.array(tokens)], ["row", "id", "n_bytes", "n_tokens"])

    listed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        blocks, f"id {id_type}, n_bytes long, n_tokens long, pre_token string, block long, postings binary"
    )
    together = F.when(F.col("pre_token").isNull(), F.col("block")).otherwise(
        F.xxhash64("pre_token", F.floor(F.col("block") / (_PARTITIONS_TOGETHER << _BLOCK_BITS)))
    )
    return (
        listed.repartition(together)
        .sortWithinPartitions("pre_token")
        .mapInArrow(weighted, f"row long, id {id_type}, n_bytes long, n_tokens long")
        .groupBy("row")
        .agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .drop("row")
    )
