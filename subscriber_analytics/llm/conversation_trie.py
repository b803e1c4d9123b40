"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

Conversations are put in the order of their turns, so that those with the same
first turns are neighbours. How many turns two neighbours share is the depth
of the edge between them.

1. In each partition the edges are taken by descending depth, and each unites
   the components on its two sides (union-find). A union is the node where
   they part; the turns above it that no conversation leaves are a chain of
   nodes with the same members.
2. A subtree within a partition is complete. Only the nodes above the first and
   the last conversation of a partition may go on in the next; to these few the
   forest of a partition is contracted.
3. Contracted nodes with the same turns are added up. What neighbouring
   partitions both counted, the turns shared across their boundary, is taken off.

Turns are compared by 128-bit checksums, so texts are moved only to bring the
turns of a conversation together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import Frames

_KEY = 16  # bytes that stand for the turns up to a depth
_IDS_TOGETHER = 1 << 16
_NODES_TOGETHER = 1 << 15
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turns_in_order(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation with its `turns` (role, text) by number, from a table with one row per turn.

    A turn without a number comes first, turns with equal numbers come by role
    and text, repeated rows stay. A null role or text becomes empty.
    """
    role, text = F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role, text)))
    return rows.groupBy(id_col).agg(F.transform(turns, lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text"))).alias("turns"))


def _described(turns: Column) -> Column:
    """`path`, a key for the turns up to each depth, end to end, and `words` per turn."""

    @F.arrow_udf("struct<path: binary, words: array<int>>")
    def describe(lists: pa.Array) -> pa.Array:
        paths, words = [], []
        for turns in lists.to_pylist():
            path, key, counts = [], b"", []
            for turn in turns or ():
                role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                content = text.encode()
                key = hashlib.blake2b(b"%s%d:%s%s" % (key, len(role), role.encode(), content), digest_size=_KEY).digest()
                path.append(key)
                counts.append(len(content.split()))
            paths.append(b"".join(path))
            words.append(counts)
        return pa.StructArray.from_arrays([pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int32()))], ["path", "words"])

    return describe.asNondeterministic()(turns)


class _Forest:
    """The trie of the conversations of one partition, which come in order."""

    def __init__(self, ids: list, paths: list[bytes], words: np.ndarray):
        self.ids = ids
        self.path = b"".join(paths)
        depths = np.array([len(path) // _KEY for path in paths])
        self.offset = np.concatenate(([0], np.cumsum(depths)))
        # Words of all turns before a place; turns up to depth d of conversation i end at offset[i] + d.
        self.words = np.concatenate(([0], np.cumsum(words, dtype=np.int64))).tolist()
        keys = np.frombuffer(self.path, np.uint64).reshape(-1, 2)
        shared = np.minimum(depths[1:], depths[:-1])
        ends = np.cumsum(shared)
        within = np.arange(shared.sum()) - np.repeat(ends - shared, shared)
        same = (keys[np.repeat(self.offset[:-2], shared) + within] == keys[np.repeat(self.offset[1:-1], shared) + within]).all(axis=1)
        counted = np.concatenate(([0], np.cumsum(same)))
        edges = counted[ends] - counted[ends - shared]

        # One node per conversation at first. Nodes are lists by column, `first` and `last` their members' range.
        n = len(ids)
        self.offset = self.offset.tolist()
        self.depth, self.first, self.last = depths.tolist(), list(range(n)), list(range(n))
        self.least, self.ending = list(ids), [1] * n
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.parent: list[int | None] = [None] * n
        self._same = list(range(n))  # a node united with one of the same depth
        component, node_of = list(range(n)), list(range(n))

        def find(at: int) -> int:
            while component[at] != at:
                component[at] = at = component[component[at]]
            return at

        for right in (np.argsort(-edges, kind="stable") + 1).tolist():
            depth = int(edges[right - 1])
            a, b = find(right - 1), find(right)
            left_node, right_node = node_of[a], node_of[b]
            if self.depth[left_node] != depth:
                left_node = self._above(left_node, depth)
            if self.depth[right_node] == depth:
                self._unite(left_node, right_node)
            else:
                self._adopt(left_node, right_node)
            # The larger side keeps its name.
            if self.last[left_node] - right + 1 > right - self.first[left_node]:
                a, b = b, a
            component[b] = a
            node_of[a] = left_node
        self.root = node_of[find(0)]
        if self.depth[self.root]:
            self.root = self._above(self.root, 0)

    def saved_between(self, node: int, above: int) -> int:
        """What a node's members save on its turns deeper than `above`."""
        start = self.offset[self.first[node]]
        return (self.last[node] - self.first[node]) * (self.words[start + self.depth[node]] - self.words[start + above])

    def _above(self, node: int, depth: int) -> int:
        columns = (self.depth, depth), (self.first, self.first[node]), (self.last, self.first[node] - 1), (self.least, self.least[node])
        for column, value in (*columns, (self.parent, None), (self._same, len(self._same))):
            column.append(value)
        for column in (self.ending, self.children, self.leaves, self.saved):
            column.append(0)
        self._adopt(len(self.depth) - 1, node)
        return len(self.depth) - 1

    def _extend(self, node: int, other: int) -> None:
        self.last[node] = self.last[other]
        self.least[node] = min(self.least[node], self.least[other])

    def _adopt(self, node: int, child: int) -> None:
        self.parent[child] = node
        self.children[node] += 1
        self.leaves[node] += self.leaves[child] or 1
        self.saved[node] += self.saved[child] + self.saved_between(child, self.depth[node])
        self._extend(node, child)

    def _unite(self, node: int, other: int) -> None:
        self._same[other] = node
        for column in (self.ending, self.children, self.leaves, self.saved):
            column[node] += column[other]
        self._extend(node, other)

    def _kept(self, node: int) -> int:
        while self._same[node] != node:
            node = self._same[node]
        return node

    def key(self, member: int, depth: int) -> bytes:
        end = (self.offset[member] + depth) * _KEY
        return self.path[end - _KEY : end] if depth else b""

    def is_open(self, node: int) -> bool:
        """Whether the node's members may go on in a neighbouring partition."""
        return self.first[node] == 0 or self.last[node] == len(self.ids) - 1

    def ends(self, node: int) -> list:
        """Ids of the conversations that end at a node; they are its first members."""
        return self.ids[self.first[node] : self.first[node] + self.ending[node]]

    def nodes(self) -> Iterator[tuple]:
        """One tuple per depth of each node, as in _NODE."""
        for node in range(len(self.depth)):
            if self._same[node] != node:
                continue
            above = None if node == self.root else self._kept(self.parent[node])
            top = -1 if above is None else self.depth[above]
            is_open = self.is_open(node)
            first, least = self.first[node], self.least[node]
            size, leaves = self.last[node] - first + 1, self.leaves[node] or 1
            for depth in range(top + 1, self.depth[node] + 1):
                lowest = depth == self.depth[node]
                parent = above if depth == top + 1 else node
                parent_open = parent is not None and self.is_open(parent)
                yield (
                    self.key(first, depth),
                    is_open,
                    depth,
                    least,
                    self.key(first, depth - 1) if parent_open else None,
                    None if parent is None or parent_open else self.least[parent],
                    size,
                    self.children[node] if lowest else 1,
                    leaves,
                    self.saved[node] + (self.saved_between(node, depth - 1) if depth else 0),
                    None if is_open else _digest(self.ends(node)) if lowest else _NO_ENDS,
                )


def _digest(ids: list) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else _NO_ENDS


def _shared_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each boundary between partitions, what the nodes above both its sides were given twice."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            last, first, words = row["last_path"], row["first_path"], np.concatenate(([0], np.cumsum(row["words"], dtype=np.int64)))
            most = min(len(last), len(first)) // _KEY
            keys = [np.frombuffer(path, np.uint64)[: 2 * most].reshape(-1, 2) for path in (last, first)]
            shared = int((keys[0] == keys[1]).all(axis=1).sum())
            ends_there = shared * _KEY == len(last)
            for depth in range(shared + 1):
                saved = int(words[shared] - words[max(depth - 1, 0)])
                rows.append((first[max(depth - 1, 0) * _KEY : depth * _KEY], -int(depth < shared), -int(ends_there), saved))
        columns = list(zip(*rows)) or [()] * 4
        kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["key", "n_children", "n_leaves", "saved_tokens"]
        )


def _joined_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each key, which come in order and in pieces."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if digest is None or own != key:
                if digest is not None:
                    yield row()
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest is not None:
        yield row()


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node of the trie: each distinct sequence of first turns, from the root without any.

    `conversations` has one row per conversation with its turns, an array of
    (role, text); see `turns_in_order`. A node's members are the conversations
    that begin with its turns, and its subtree includes itself. Columns:

    * the smallest id among the members, `depth` (number of turns) and
      `parent_` with the name of the id column, the same of the parent;
    * `n_convs` members, `n_children`, and `n_leaves`, the nodes without
      children in the subtree;
    * `saved_tokens`, the words that need not be processed again if each node
      of the subtree is processed once for all its members;
    * `ends_sha256`, a checksum of the ids of the members that end here,
      ascending and joined by commas.

    Null turns, roles and texts count as empty; a conversation whose turns are
    null or empty is a member of the root. Repeated conversations are members
    of their own. Conversations without an id take no part. An empty table
    gives an empty result. The keys of a conversation's turns, 16 bytes each,
    are held by one task.
    """
    frames = Frames(conversations.sparkSession)
    id_type = conversations.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{name}: long" for name in _COUNTS)
    node = f"key: binary, open: boolean, depth: int, id: {id_type}, parent: binary, parent_id: {id_type}, {counts}, ends_sha256: string"
    part = "part: int, first_path: binary, words: array<int>, last_path: binary"
    ends = "key: binary, part: int, piece: int, ids: string"
    schema = f"node struct<{node}>, part struct<{part}>, ends struct<{ends}>"

    def forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, paths = table.column("id").to_pylist(), table.column("path").to_pylist()
        words = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column("words").chunks])
        forest = _Forest(ids, paths, words)
        number, id_kind = TaskContext.get().partitionId(), table.schema.field("id").type
        kinds = {
            "node": [pa.binary(), pa.bool_(), pa.int32(), id_kind, pa.binary(), id_kind, *[pa.int64()] * 4, pa.string()],
            "part": [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary()],
            "ends": [pa.binary(), pa.int32(), pa.int32(), pa.string()],
        }
        names = {kind: [field.split(":")[0].strip() for field in text.split(", ")] for kind, text in (("node", node), ("part", part), ("ends", ends))}

        def rows(kind: str, values: list[tuple]) -> pa.RecordBatch:
            structs = {
                one: pa.StructArray.from_arrays([pa.array(column, of) for column, of in zip(zip(*values), kinds[one])], names[one])
                if one == kind
                else pa.nulls(len(values), pa.struct(list(zip(names[one], kinds[one]))))
                for one in kinds
            }
            return pa.RecordBatch.from_arrays(list(structs.values()), list(structs))

        waiting = []
        for one in forest.nodes():
            waiting.append(one)
            if len(waiting) == _NODES_TOGETHER:
                yield rows("node", waiting)
                waiting = []
        if waiting:
            yield rows("node", waiting)
        yield rows("part", [(number, paths[0], words[: len(paths[0]) // _KEY].tolist(), paths[-1])])
        for at in range(len(forest.depth)):
            if forest._same[at] == at and forest.ending[at] and forest.is_open(at):
                key, ending = forest.key(forest.first[at], forest.depth[at]), forest.ends(at)
                for piece in range(0, len(ending), _IDS_TOGETHER):
                    yield rows("ends", [(key, number, piece // _IDS_TOGETHER, ",".join(map(str, ending[piece : piece + _IDS_TOGETHER])))])

    described = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _described(F.col(turns_col)).alias("turns"))
    parts = frames.keep(
        described.select("id", "turns.*")
        .repartitionByRange("path", "id")
        .sortWithinPartitions("path", "id")
        .mapInArrow(forests, schema)
    )
    nodes = parts.where(F.col("node").isNotNull()).select("node.*")
    # One row per partition.
    in_order = Window.orderBy("part")
    boundaries = (
        parts.where(F.col("part").isNotNull())
        .select("part.*")
        .select("first_path", "words", F.lag("last_path").over(in_order).alias("last_path"))
        .where(F.col("last_path").isNotNull())
    )
    twice = boundaries.mapInArrow(_shared_turns, "key binary, n_children long, n_leaves long, saved_tokens long")
    across = parts.where(F.col("ends").isNotNull()).select("ends.*")
    ended = across.repartition("key").sortWithinPartitions("key", "part", "piece").mapInArrow(_joined_digests, "key binary, ends_sha256 string")
    merged = (
        nodes.where("open")
        .drop("ends_sha256")
        .unionByName(twice, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("depth").alias("depth"), F.min("id").alias("id"), F.max("parent").alias("parent"), *[F.sum(name).alias(name) for name in _COUNTS])
        .join(ended, "key", "left")
        .fillna(_NO_ENDS, "ends_sha256")
    )
    merged = frames.keep(merged)
    parents = merged.select(F.col("key").alias("parent"), F.col("id").alias("merged_id"))
    return (
        nodes.where("not open")
        .unionByName(merged, allowMissingColumns=True)
        .join(parents, "parent", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("depth").cast("long").alias("depth"),
            F.coalesce("merged_id", "parent_id").alias(f"parent_{id_col}"),
            *_COUNTS,
            "ends_sha256",
        )
    )
