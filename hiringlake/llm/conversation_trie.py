"""The prefix trie of conversations: which ones begin with the same turns, and what that saves.

Each task inserts its conversations into a z-fast trie. Such a trie stores one node for each place
where conversations part or end, under a digest of the turns down to its handle: of the depths on the
node's edge, the one divisible by the largest power of two. The place where a new conversation leaves
the trie is so found by binary search over depths, not turn by turn. A full trie gives out its edges,
expanded to one row for every depth, and these partial counts are then added up over all tasks. Turns
and beginnings are equal when their 128-bit digests are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiringlake.llm.words import mix
from hiringlake.operators.joins import spread_lookup
from hiringlake.sources.storage import ensure_checkpoint_dir

KEY = 16  # bytes of a digest
NODE_SCHEMA = "key binary, parent binary, depth bigint, words bigint, least bigint, a bigint, b bigint"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of key paths with sums and a minimum kept at the nodes where paths end.

    A path is the digests of a sequence's beginnings, from the empty one on, as bytes joined
    together; the digest at a depth so stands for everything up to there.
    """

    def __init__(self):
        root = bytes(KEY)
        self.paths, self.words = [root], [np.zeros(1, np.int64)]
        self.extent, self.above = [0], [-1]  # depth of each node, and the node over it
        self.sums, self.least = [[0, 0]], [None]
        self.handles: dict[bytes, int] = {}  # digest at a node's handle
        self.names: dict[bytes, int] = {}  # digest at the first depth of a node's edge
        self.size = 1

    def locate(self, path: bytes, length: int, start: int = 0) -> tuple[int, int | None]:
        """The deepest node that the path passes or ends at, and the node on whose edge it then leaves.

        ``start`` is a node that the path is known to pass.
        """
        node, low, high = start, self.extent[start], length
        while low < high:
            middle = fattest(low, high)
            hit = self.handles.get(path[KEY * middle:KEY * middle + KEY])
            if hit is None:
                high = middle - 1
                continue
            depth = self.extent[hit]
            if depth > length or path[KEY * depth:KEY * depth + KEY] != self.paths[hit][KEY * depth:KEY * depth + KEY]:
                return self.above[hit], hit
            node, low = hit, depth
        if low == length:
            return node, None
        return node, self.names.get(path[KEY * low + KEY:KEY * low + 2 * KEY])

    def _hang(self, node: int, above: int) -> None:
        """Put a node below another one and file it under its name and handle."""
        self.above[node] = above
        top, path = self.extent[above], self.paths[node]
        handle = fattest(top, self.extent[node])
        self.names[path[KEY * top + KEY:KEY * top + 2 * KEY]] = node
        self.handles[path[KEY * handle:KEY * handle + KEY]] = node

    def _new(self, path: bytes, words: np.ndarray, depth: int) -> int:
        self.paths.append(path)
        self.words.append(words)
        self.extent.append(depth)
        self.above.append(-1)
        self.sums.append([0, 0])
        self.least.append(None)
        return len(self.paths) - 1

    def _end_of(self, path: bytes, words: np.ndarray, length: int, start: int) -> int:
        """The node at which the path ends, made if there is none."""
        node, leaves = self.locate(path, length, start)
        if leaves is not None:
            low, high = self.extent[node] + 1, min(length, self.extent[leaves])
            other = self.paths[leaves]
            while low < high:
                middle = (low + high + 1) // 2
                if path[KEY * middle:KEY * middle + KEY] == other[KEY * middle:KEY * middle + KEY]:
                    low = middle
                else:
                    high = middle - 1
            if low < self.extent[leaves]:
                fork = self._new(other, self.words[leaves], low)
                handle = fattest(self.extent[node], self.extent[leaves])
                del self.handles[other[KEY * handle:KEY * handle + KEY]]
                self._hang(fork, node)
                self._hang(leaves, fork)
                node = fork
            else:
                node = leaves
        if self.extent[node] < length:
            leaf = self._new(path, words, length)
            self._hang(leaf, node)
            self.size += length
            node = leaf
        return node

    def insert(self, batch: list[tuple[bytes, np.ndarray, int, int, int, int]]) -> None:
        """Add sequences of (path, words by depth, length, id, a, b).

        All are located first. Those that leave at one node then search from there, not from the root.
        """
        places = defaultdict(list)
        for item in batch:
            places[self.locate(item[0], item[2])[0]].append(item)
        for start, items in places.items():
            for path, words, length, name, a, b in items:
                node = self._end_of(path, words, length, start)
                self.sums[node][0] += a
                self.sums[node][1] += b
                self.least[node] = name if self.least[node] is None else min(name, self.least[node])

    def expand(self) -> Iterator[tuple]:
        """A row for every depth of every edge, with the sums and the least id of all that lies below."""
        sums, least = [list(s) for s in self.sums], list(self.least)
        for node in sorted(range(len(sums)), key=self.extent.__getitem__, reverse=True):
            above, (a, b), path = self.above[node], sums[node], self.paths[node]
            if node:
                sums[above][0] += a
                sums[above][1] += b
                least[above] = least[node] if least[above] is None else min(least[node], least[above])
            for depth in range(self.extent[above] + 1 if node else 0, self.extent[node] + 1):
                at = KEY * depth
                yield (path[at:at + KEY], path[at - KEY:at] if depth else None, depth, int(self.words[node][depth]),
                       least[node], a, b)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings of each list of turns; a turn counts by its content and its place."""
    for batch in batches:
        turns = batch.column("turns")
        lengths = np.array(turns.value_lengths().to_pylist(), np.int64)
        flat = turns.flatten()
        starts = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths) + 1
        lanes = []
        for name in ("x", "y"):
            content = np.asarray(flat.field(name), np.int64).view(np.uint64)
            lanes.append(np.concatenate([[np.uint64(0)], np.cumsum(mix(mix(content) + place.astype(np.uint64)), dtype=np.uint64)]))
        both = np.stack(lanes, axis=1)
        words = np.asarray(flat.field("words"), np.int64)
        paths = [(both[a:b + 1] - both[a]).tobytes() for a, b in zip(starts, starts[1:])]
        counts = [np.concatenate([[0], words[a:b]]).astype("<i8").tobytes() for a, b in zip(starts, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(lengths), pa.array(paths, pa.binary()), pa.array(counts, pa.binary())],
            ["id", "length", "path", "words"])


def beginnings(paths: DataFrame, held_turns: int = 500_000) -> DataFrame:
    """Every distinct beginning of the paths' first ``length`` turns, with sums over the paths that have it.

    ``paths`` has ``id``, ``length``, ``path``, ``words``, ``a`` and ``b``. Returns ``key``, ``parent``
    (the key of the beginning one turn shorter), ``depth``, ``words`` (of the last turn), ``least`` (the
    smallest id), ``a`` and ``b``. A task's trie is given out and started afresh whenever it holds
    ``held_turns`` turns, which bounds its memory.
    """
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
            held = []
            for row in trie.expand():
                held.append(row)
                if len(held) == 10_000:
                    yield batch_of(held)
                    held = []
            if held:
                yield batch_of(held)

        def batch_of(held: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary()] * 2 + [pa.int64()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

        trie, used = ZFastTrie(), False
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("path", "words", "length", "id", "a", "b"))
            items = [(path, np.frombuffer(words, "<i8"), *rest) for path, words, *rest in zip(*columns)]
            trie.insert(items)
            used |= bool(items)
            if trie.size > held_turns:
                yield from rows(trie)
                trie, used = ZFastTrie(), False
        if used:
            yield from rows(trie)

    partial = paths.select("id", "length", "path", "words", "a", "b").mapInArrow(count, NODE_SCHEMA)
    return partial.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.min("least").alias("least"), F.sum("a").alias("a"), F.sum("b").alias("b"))


def _id_digests(members: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of its ids in ascending order, joined by commas.

    Ids are joined in blocks before they are shuffled, and one after another passed to the digest, so
    a key's ids are never held together.
    """
    blocks = members.groupBy("key", F.shiftright("id", 8).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if name == key:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if state is not None:
            yield _digests([(key, state.hexdigest())])

    def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                          ["key", "digest"])

    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(
        digest, "key binary, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, nulls first, and equal numbers by content; a null role or text is an empty
    one; repeated rows are turns of their own. ``conversations`` may name further ``conv_id``s, each
    once, which have no turns. Without any conversation there is no row.

    Columns: ``conv_id``, the smallest of the conversations that begin so; ``depth``, the number of
    turns; ``parent_conv_id``, the same for the beginning one turn shorter; ``n_convs``; ``n_children``,
    how many ways lead on; ``n_leaves``, how many beginnings that nothing follows lie here or below;
    ``saved_tokens``, the words that storing shared turns once saves here and below; ``ends_sha256``,
    a digest of the conversations that end here, as ascending ids joined by commas.

    One conversation's digests (24 bytes a turn) are held together; no other group is.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Two digests with different starts make one of 128 bits.
    turn = F.struct("turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("turn"), text, role).alias("y"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    # Structs sort field by field and put nulls first.
    lists = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    if conversations is not None:
        lists = conversations.select("conv_id").join(lists, "conv_id", "left")
    nothing = F.array().cast(lists.schema["turns"].dataType)
    paths = lists.select(F.col("conv_id").cast("bigint").alias("id"), F.coalesce("turns", nothing).alias("turns")).mapInArrow(
        _paths, "id bigint, length bigint, path binary, words binary").checkpoint()

    nodes = beginnings(paths.withColumns({"a": F.lit(1).cast("bigint"), "b": F.lit(0).cast("bigint")})).select(
        "key", "parent", "depth", "least", F.col("a").alias("n_convs"), ((F.col("a") - 1) * F.col("words")).alias("saved")).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"])
    # Nodes with one least conversation form a line down to its end. What lies beside the line is what
    # other lines add at the nodes where they branch off.
    below = Window.partitionBy("least").orderBy(F.desc("depth"))
    childless = (F.col("n_children") == 0).cast("bigint")
    nodes = nodes.withColumns({"line_leaves": F.sum(childless).over(below), "line_saved": F.sum("saved").over(below)}).checkpoint()
    lines = nodes.groupBy(F.col("least").alias("id")).agg(
        F.min("depth").alias("top"), F.max("line_leaves").alias("a"), F.sum("saved").alias("b")).where("top > 0")
    branches = paths.drop("length").join(lines, "id").withColumn("length", F.col("top") - 1)
    beside = beginnings(branches).select("key", F.col("a").alias("more_leaves"), F.col("b").alias("more_saved"))

    ends = _id_digests(paths.select(F.col("path").substr(F.col("length") * KEY + 1, F.lit(KEY)).alias("key"), "id"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("least").alias("parent_conv_id"))
    found = nodes.join(beside, "key", "left").join(ends, "key", "left")
    return spread_lookup(found, parents, "parent", "key").select(
        F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("line_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("line_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
