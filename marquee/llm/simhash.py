"""Near-duplicate groups from SimHash fingerprints, by a self-join of binary tries.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of the
text's word shingles have it set. Two texts link when their fingerprints differ
in at most ``budget`` bits, and links join texts into groups.

The join works on distinct fingerprints, so a text that was copied a million
times is one entry. Fingerprints that differ in ``budget`` bits or fewer agree
on at least one of ``budget + 1`` blocks of bits, so each block's value names a
sub-trie in which the pair meets. Inside a sub-trie, pairs of nodes are
traversed together from the top bit down: a pair of unlike children costs one
bit, and a pair whose budget is spent is cut with everything below it. A
sub-trie with more than ``most`` fingerprints is divided once more by the bits
not fixed yet, which bounds its size whatever the data.

Each task reports its links as a forest (every fingerprint with the smallest one
it reaches there), so the links of a dense group don't multiply.

Defined results: a null or empty text, or one without words, has fingerprint 0
and links like any other; a text shorter than a shingle is one shingle; the
group's id is its smallest non-null document id, or null if it has none;
repeated rows all stay and share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named, unpacked
from marquee.operators.graph import connected_components
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import Tables

SEED = 42


def simhash(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of one text in UTF-8, with A to Z in lower case."""
    from xxhash import xxh64_intdigest

    found = (text or b"").lower().split()  # splits at ASCII white space
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):  # a very long text is counted in parts
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint(words: int = 3):
    """A column function from a text's UTF-8 bytes to its fingerprint, as a signed long."""
    def batch(texts: pa.Array) -> pa.Array:
        marks = np.fromiter((simhash(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(marks.view(np.int64))

    return F.arrow_udf(batch, "long")


def trie_forest(starts: np.ndarray, marks: np.ndarray, budget: int, most_pairs: int = 1 << 20) -> np.ndarray:
    """For each fingerprint, the index of the smallest one it reaches inside its group.

    ``marks`` are unsigned and distinct, and ascend inside each group;
    ``starts`` holds the groups' bounds. A node is a stretch of a group whose
    upper bits agree. Node pairs wait on a stack in blocks of ``most_pairs``,
    which bounds the memory.
    """
    label = np.arange(len(marks))
    ones: dict[int, np.ndarray] = {}

    def link(i: np.ndarray, j: np.ndarray) -> None:
        nonlocal label
        while len(i):
            a, b = label[i], label[j]
            low = np.minimum(a, b)
            np.minimum.at(label, np.maximum(a, b), low)
            while (label[label] != label).any():
                label = label[label]
            apart = label[i] != label[j]
            i, j = i[apart], j[apart]

    lo, hi = starts[:-1], starts[1:]
    big = hi - lo > 1
    lo, hi = lo[big], hi[big]
    stack = [(63, lo, hi, lo, hi, np.full(len(lo), budget))]
    while stack:
        bit, al, ah, bl, bh, left = stack.pop()
        if len(al) > most_pairs:
            half = len(al) // 2
            stack += [(bit, *(x[half:] for x in (al, ah, bl, bh, left))), (bit, *(x[:half] for x in (al, ah, bl, bh, left)))]
            continue
        if not len(al):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((marks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        c, same = ones[bit], al == bl
        am, bm = ah - (c[ah] - c[al]), bh - (c[bh] - c[bl])  # where the ones begin
        unlike = ~same
        parts = [np.concatenate(x) for x in zip(
            (al, am, bl, bm, left), (am, ah, bm, bh, left), (al, am, bm, bh, left - 1),
            (am[unlike], ah[unlike], bl[unlike], bm[unlike], left[unlike] - 1))]
        al, ah, bl, bh, left = parts
        keep = (ah > al) & (bh > bl) & (left >= 0) & ~((al == bl) & (ah - al == 1))
        al, ah, bl, bh, left = (x[keep] for x in (al, ah, bl, bh, left))
        single = (ah - al == 1) & (bh - bl == 1)  # two leaves: compare the rest at once
        i, j = al[single], bl[single]
        near = np.bitwise_count(marks[i] ^ marks[j]) <= budget
        link(i[near], j[near])
        rest = ~single
        stack.append((bit - 1, *(x[rest] for x in (al, ah, bl, bh, left))))
    return label


def blocks(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` even shares of the bits it lacks."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    cuts = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:]) if j > i]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(marks: DataFrame, budget: int = 2, most: int = 50_000) -> DataFrame:
    """``(src, dst)`` pairs that connect exactly the distinct fingerprints in column ``mark`` within ``budget`` bits."""
    masks = blocks(0, budget + 1)
    keyed = lambda df, of: df.withColumn("mask", F.explode(of)).withColumn("part", F.col("mark").bitwiseAND(F.col("mask")))
    literal = lambda values: F.array(*[F.lit(_signed(m)) for m in values])
    waiting, ready = keyed(marks.select("mark"), literal(masks)), []
    while True:
        # A sub-trie of 16 free bits or fewer can't hold more than 65,536 fingerprints.
        divisible = [m for m in masks if 64 - m.bit_count() > 16]
        large = waiting.where(F.col("mask").isin([_signed(m) for m in divisible])) \
            .groupBy("mask", "part").count().where(F.col("count") > most).select("mask", "part").checkpoint()
        if large.isEmpty():
            ready.append(waiting)
            break
        ready.append(waiting.join(large, ["mask", "part"], "left_anti"))
        finer = F.lit(None).cast("array<long>")
        for m in divisible:
            finer = F.when(F.col("mask") == _signed(m), literal(blocks(m, budget + 1))).otherwise(finer)
        waiting = keyed(waiting.join(large, ["mask", "part"], "left_semi").withColumn("finer", finer).drop("mask"), F.col("finer")).drop("finer")
        masks = [f for m in divisible for f in blocks(m, budget + 1)]
    tries = ready[0]
    for more in ready[1:]:
        tries = tries.unionByName(more)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 3), np.int64)  # the last group may go on in the next batch

        def out(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            group = np.zeros(len(rows), np.int64)
            group[new] = 1
            group = np.cumsum(group)
            unsigned = rows[:, 2].view(np.uint64)
            order = np.lexsort((unsigned, group))
            unsigned = unsigned[order]
            label = trie_forest(np.concatenate([[0], new, [len(rows)]]), unsigned, budget)
            moved = np.flatnonzero(label != np.arange(len(label)))
            signed = unsigned.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[moved]), pa.array(signed[label[moved]])], ["src", "dst"])

        for batch in batches:
            rows = np.concatenate([kept, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.int64)])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield out(np.ascontiguousarray(rows[:cut]).copy(order="F"))
            kept = rows[cut:]
        if len(kept):
            yield out(kept.copy(order="F"))

    return (tries.select("mask", "part", "mark").repartition("mask", "part").sortWithinPartitions("mask", "part")
            .mapInArrow(joined, "src long, dst long"))


def groups(marked: DataFrame, budget: int = 2, most: int = 50_000) -> DataFrame:
    """For each distinct fingerprint of ``marked`` (``mark``, ``id``, ``content``): ``(mark, root, first)``.

    ``root`` tells groups apart. ``first`` is the group's row of the smallest
    non-null id, as a struct ``(missing, id, mark, content)``.
    """
    row = F.struct(F.col("id").isNull().alias("missing"), "id", "mark", "content")
    marks = marked.groupBy("mark").agg(F.min(row).alias("first")).checkpoint()
    roots = connected_components(links(marks, budget, most)) \
        .select(F.col("node").alias("mark"), F.col("component").alias("root"))
    rooted = marks.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.select("mark", "root").join(least, "root").select("mark", "root", "first")


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, mark, content)`` for every row: its fingerprint, and a hash of its text to tell equal ids apart.

    Saved in the shared folder, so that texts are read and hashed once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(named(key).alias("id"), fingerprint(words)(named(text).cast("binary")).alias("mark"),
                       F.xxhash64(named(text)).alias("content")).checkpoint()


def near_duplicates(docs: DataFrame, words: int = 3, budget: int = 2, key: str = "doc_id", text: str = "text",
                    most: int = 50_000) -> DataFrame:
    """One row for each document: ``key``, ``fingerprint`` in hexadecimal, and ``component_id``.

    ``component_id`` is the smallest document id reachable over links.
    """
    marked = fingerprints(docs, words, key, text)
    return marked.join(groups(marked, budget, most), "mark", "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, budget: int = 2, key: str = "doc_id", text: str = "text",
                         most: int = 50_000) -> DataFrame:
    """The documents with one row of each group: that of the smallest id, and one of its repeats."""
    marked = fingerprints(docs, words, key, text)
    named_id = lambda c: F.coalesce(c.cast("string"), F.lit("none")).alias("k")
    stay = groups(marked, budget, most).where(F.col("mark") == F.col("root")) \
        .select(named_id(F.col("first.id")), F.col("first.content").alias("content"))
    rows = docs.select(F.struct(*[named(c) for c in docs.columns]).alias("row"), named_id(named(key)),
                       F.xxhash64(named(text)).alias("content"))
    return unpacked(rows.join(stay, ["k", "content"], "left_semi").dropDuplicates(["k", "content"]), docs, [])


def document_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over 3-word shingles and its group of texts within 2 bits."""
    return near_duplicates(Tables(spark, folder).documents)
