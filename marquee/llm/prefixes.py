"""The tree of all conversation prefixes, from z-fast tries.

A node is a distinct sequence of turns with which some conversation begins; the root
is the empty one. The tree shows what a set of conversations shares: how many go
through each node, and how much text would be saved by storing or computing shared
turns once.

Each prefix is known by a digest that chains those of its turns. A task keeps its
conversations in a compacted trie, whose nodes stand for whole stretches without
branches. A hash table finds a node by its handle, the prefix whose length is the
number in the node's stretch that the greatest power of two divides. A binary search
over such lengths finds where a conversation leaves the trie, so that this takes a
logarithm of its turns (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).
Batches are inserted with equal conversations taken together. The stretches are then
expanded to one row for each prefix, and equal prefixes of all tasks are added up.

Each node is owned by its smallest member. A conversation owns the end of its path
from some depth on, and adds what it owns to every node above. So sums over subtrees
take one pass, however deep the tree is.

No step brings the members of a node together but the digest of its ends, which takes
them in order by nature: tasks write out stretches of the sorted ids, and one task
passes over these texts without holding them. A conversation's turns are held
together, at 24 bytes a turn.

Defined results: turns are ordered by number, those without one first, and equal
numbers by role and content; a null role or text counts as an empty one; repeated
turns each count; turns without a conversation id are left out; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import named
from marquee.session import work_dir

WIDTH = 16  # bytes of a digest
HELD = 64 << 20  # bytes of paths that a trie holds before it is written out
CHUNK = 8192  # ids in one text
ROOT = bytes(WIDTH)


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Trie:
    """Conversations by their paths: the digests of their prefixes, from the empty one on, in one string."""

    def __init__(self):
        self.handles: dict[bytes, int] = {}
        self.branches: dict[bytes, int] = {}  # by the first prefix below the parent
        self.top, self.end, self.parent = [], [], []  # a node's stretch begins below ``top``
        self.path, self.sizes, self.ends, self.least = [], [], [], []
        self.held = 0
        self.add(-1, 0, -1, ROOT, bytes(8))

    def add(self, top: int, end: int, parent: int, path: bytes, sizes: bytes) -> int:
        node = len(self.top)
        for column, value in zip((self.top, self.end, self.parent, self.path, self.sizes, self.ends, self.least), (top, end, parent, path, sizes, 0, None)):
            column.append(value)
        self.index(node)
        return node

    def prefix(self, node: int, depth: int) -> bytes:
        return self.path[node][WIDTH * depth:WIDTH * (depth + 1)]

    def index(self, node: int) -> None:
        self.handles[self.prefix(node, fattest(self.top[node], self.end[node]))] = node
        self.branches[self.prefix(node, self.top[node] + 1)] = node

    def locate(self, path: bytes) -> tuple[int, int | None]:
        """The deepest node whose stretch lies wholly on the path, and the one below in whose stretch the path leaves or ends."""
        node, low, high = 0, 0, len(path) // WIDTH - 1
        last = high
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[WIDTH * middle:WIDTH * (middle + 1)])
            if found is None:
                high = middle - 1
            elif self.end[found] <= last and self.prefix(found, self.end[found]) == path[WIDTH * self.end[found]:WIDTH * (self.end[found] + 1)]:
                node, low = found, self.end[found]
            else:
                return self.parent[found], found
        return node, self.branches.get(path[WIDTH * (low + 1):WIDTH * (low + 2)]) if low < last else None

    def insert(self, path: bytes, sizes: bytes, times: int, least) -> None:
        """Add ``times`` conversations with this path, the smallest of which is ``least``."""
        last = len(path) // WIDTH - 1
        node, below = self.locate(path)
        if below is not None:
            low, high = self.top[below] + 1, min(self.end[below], last)
            while low < high:  # the deepest prefix that both have
                middle = (low + high + 1) // 2
                if self.prefix(below, middle) == path[WIDTH * middle:WIDTH * (middle + 1)]:
                    low = middle
                else:
                    high = middle - 1
            above = self.add(self.top[below], low, node, self.path[below], self.sizes[below])
            self.top[below], self.parent[below] = low, above
            self.index(below)
            node = above
        if self.end[node] < last:
            node = self.add(self.end[node], last, node, path, sizes)
            self.held += len(path) + len(sizes)
        self.ends[node] += times
        self.least[node] = least if self.least[node] is None else min(self.least[node], least)

    def rows(self, kind: pa.DataType) -> pa.RecordBatch:
        """One row for each prefix: its digest, depth, parent, last turn's size, conversations through it and ending there, and the smallest."""
        through, least = list(self.ends), list(self.least)
        for node in sorted(range(1, len(through)), key=self.end.__getitem__, reverse=True):
            up = self.parent[node]
            through[up] += through[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
        stretch = list(zip(self.top, self.end))
        length = np.array([b - a for a, b in stretch])
        ends = np.zeros(length.sum(), np.int64)
        ends[np.cumsum(length) - 1] = self.ends
        owner = pa.array(least, kind).take(pa.array(np.repeat(np.arange(len(length)), length)))
        return pa.RecordBatch.from_arrays([
            digests(b"".join(p[WIDTH * (a + 1):WIDTH * (b + 1)] for p, (a, b) in zip(self.path, stretch))),
            pa.array(np.concatenate([np.arange(a + 1, b + 1) for a, b in stretch])),
            digests(b"".join(ROOT if b == 0 else p[WIDTH * a:WIDTH * b] for p, (a, b) in zip(self.path, stretch))),
            pa.array(np.frombuffer(b"".join(s[8 * (a + 1):8 * (b + 1)] for s, (a, b) in zip(self.sizes, stretch)), np.int64)),
            pa.array(np.repeat(through, length)), pa.array(ends), owner], ["node", "depth", "parent", "size", "through", "ends", "owner"])


def digests(joined: bytes) -> pa.Array:
    """A binary column of digests that lie one after another."""
    offsets = np.arange(0, len(joined) + 1, WIDTH, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])


def paths(turns: DataFrame, conversations: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """``(id, path, sizes)`` for each conversation. Texts stay where they are read; only digests are shuffled."""
    said, content = F.coalesce(named(role).cast("string"), F.lit("")), F.coalesce(named(text), F.lit(""))
    mark = F.sha2(F.concat(F.length(said).cast("string"), F.lit(":"), said, content), 256)
    rows = turns.select(named(key).alias("id"), named(order).alias("turn"), said.alias("role"),
                        F.unhex(F.substring(mark, 1, 2 * WIDTH)).alias("mark"), F.octet_length(content).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(named(key).alias("id")), allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, path, sizes = None, [], []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (id_type, pa.binary(), pa.binary()))], ["id", "path", "sizes"])

        for batch in batches:
            id_type = batch.column("id").type
            for id_, mark, size in zip(*(batch.column(c).to_pylist() for c in ("id", "mark", "size"))):
                if id_ != current or not path:
                    if path:
                        done.append((current, b"".join(path), np.array(sizes, np.int64).tobytes()))
                    current, path, sizes = id_, [ROOT], [0]
                if mark is not None:
                    path.append(hashlib.sha256(path[-1] + mark).digest()[:WIDTH])
                    sizes.append(size)
            if len(done) >= 1024:
                yield out()
                done = []
        if path:
            done.append((current, b"".join(path), np.array(sizes, np.int64).tobytes()))
            yield out()

    return (rows.where(F.col("id").isNotNull()).repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "mark")
            .select("id", "mark", "size").mapInArrow(chained, f"id {kind}, path binary, sizes binary"))


def prefixes(held: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the paths, with its counts and its owner."""
    kind = held.schema["id"].dataType.simpleString()

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            id_type, equal = batch.column("id").type, {}
            for id_, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                entry = equal.setdefault(path[-WIDTH:], [path, sizes, 0, id_])
                entry[2:] = entry[2] + 1, min(entry[3], id_)
            for entry in equal.values():
                trie.insert(*entry)
            if trie.held > HELD:
                yield trie.rows(id_type)
                trie = Trie()
        if trie.ends[0] or len(trie.ends) > 1:
            yield trie.rows(id_type)

    found = held.mapInArrow(tries, f"node binary, depth long, parent binary, size long, through long, ends long, owner {kind}")
    same = lambda c: F.min(c).alias(c)  # equal in all rows of a prefix
    return found.groupBy("node").agg(same("depth"), same("parent"), same("size"), F.sum("through").alias("through"),
                                     F.sum("ends").alias("ends"), F.min("owner").alias("owner"))


def subtree_sums(nodes: DataFrame, held: DataFrame) -> DataFrame:
    """``(node, saved, leaves, children)``: each owner adds what it owns to all prefixes of its path."""
    owned = nodes.groupBy(F.col("owner").alias("id")).agg(
        F.min("depth").alias("first"), F.sort_array(F.collect_list(F.struct("depth", "through"))).alias("own"),
        F.max_by(F.col("through") == F.col("ends"), "depth").alias("leaf"))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, saved, leaves = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for path, sizes, first, through, leaf in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "first", "through", "leaf"))):
                weight = np.frombuffer(sizes, np.int64).copy()
                weight[:first] = 0
                weight[first:] *= np.array(through) - 1
                every.append(path)
                saved.append(weight[::-1].cumsum()[::-1])
                leaves.append(np.full(len(weight), leaf, np.int64))
            yield pa.RecordBatch.from_arrays([digests(b"".join(every)), pa.array(np.concatenate(saved)), pa.array(np.concatenate(leaves))], ["node", "saved", "leaves"])

    sums = held.join(owned, "id").select("path", "sizes", "first", F.col("own.through").alias("through"), "leaf") \
        .mapInArrow(added, "node binary, saved long, leaves long")
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(1).alias("children"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return sums.unionByName(children, allowMissingColumns=True).groupBy("node").agg(total("saved"), total("leaves"), total("children"))


def end_digests(held: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of the ascending ids of conversations that end at a node, joined by commas."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list = []  # [node, first id, ids]
        for batch in batches:
            done = []
            for node, id_ in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_ or open_[0] != node or len(open_[2]) >= CHUNK:
                    done += [open_] if open_ else []
                    open_ = [node, id_, []]
                open_[2].append(str(id_))
            if done:
                yield out(done, batch)
        if open_:
            yield out([open_], batch)

    def out(done: list, like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], like.column(1).type),
                                           pa.array([",".join(d[2]) for d in done])], ["node", "id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for next_, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if next_ == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = next_, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(("node", "ends_sha256"), d)) for d in done])
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])

    kind = held.schema["id"].dataType.simpleString()
    ends = held.select(F.substring("path", -WIDTH, WIDTH).alias("node"), "id").repartitionByRange("node", "id").sortWithinPartitions("node", "id")
    return (ends.mapInArrow(texts, f"node binary, id {kind}, ids string").repartition("node").sortWithinPartitions("node", "id")
            .select("node", "ids").mapInArrow(hashed, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``conv_id`` is its smallest member and ``parent_conv_id`` that of its parent; the
    other columns are ``depth``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (bytes of text that members repeat, both over the whole subtree),
    and ``ends_sha256``. ``conversations`` may list ids that have no turns.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "prefixes")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held = saved(paths(turns, conversations, key, order, role, text), "paths")
    nodes = saved(prefixes(held), "nodes")
    full = saved(nodes.join(subtree_sums(nodes, held), "node"), "sums")
    # Parents with over a 10,000th of all nodes as children number fewer than 10,000; these are broadcast.
    # All others have few enough children for a shuffle.
    crowded = F.broadcast(full.where(F.col("children") > full.count() // 10_000)
                          .select(F.col("node").alias("parent"), F.col("owner").alias("near")))
    others = full.select(F.col("node").alias("asked"), F.col("owner").alias("far"))
    # Children of crowded parents ask for themselves, which spreads them evenly.
    linked = full.join(crowded, "parent", "left") \
        .withColumn("asked", F.when(F.col("near").isNull(), F.col("parent")).otherwise(F.col("node"))).join(others, "asked", "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return linked.join(end_digests(held), "node", "left").select(
        F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("near", "far")).alias("parent_conv_id"),
        F.col("through").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
