"""Find benchmark items that leaked into training documents.

Rare word n-grams of the items are seeds. A document that holds a seed is
aligned with the seed's item around that place by the Smith-Waterman algorithm
over words, so edited and paraphrased copies score as well as exact ones: the
score is the alignment's gain divided by the item's length, 1 for an exact copy.
An item is found when its score reaches ``score``, or the gain alone reaches
``words``: so long a passage is a leak however long the rest of its item is.

An n-gram is rare when independent words, as frequent as over all documents,
would form it less than ``chance`` times in a document of average length. A leak
that many documents share does not make its n-grams frequent by this measure.
Every item, and every passage of ``words`` words in it, keeps its rarest n-grams
as seeds even if none is rare.

Words are compared without ASCII case and punctuation. Items are searched in
blocks of ``block`` items, each against all documents. What one block finds is
saved by the digest of the text before the next block is read, so tasks and the
driver hold one block at a time however large the benchmark is.

Defined results: null and empty documents and items match nothing; an item
shorter than the n-gram is searched by one n-gram of its length; equal items are
reported each; empty tables give no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named, unpacked
from marquee.session import work_dir
from marquee.sources.tables import Tables

TABLE = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                        (string.ascii_lowercase + " " * len(string.punctuation)).encode())
MISS = 0.5  # the cost of a replaced, added or dropped word; an equal word gains 1
LEAKS = "array<struct<item_id: string, score: double, first_word: int, last_word: int>>"
ARROW_LEAKS = pa.list_(pa.struct([("item_id", pa.string()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TABLE).split()


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman gains of pairs of word-number arrays, and where in the text the best alignment ends."""
    rows, width = max(map(len, items)), max(map(len, texts))
    a, b = np.full((len(items), rows), -2), np.full((len(items), width), -3)
    for i, (x, y) in enumerate(zip(items, texts)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    slope = MISS * np.arange(width + 1)
    before, best, end = np.zeros((len(items), width + 1)), np.zeros(len(items)), np.zeros(len(items), int)
    for r in range(rows):
        now = np.zeros_like(before)
        now[:, 1:] = np.maximum(before[:, :-1] + np.where(b == a[:, r, None], 1.0, -MISS), before[:, 1:] - MISS)
        # A run of added words costs the same for each: one running maximum covers every length.
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope, 0)
        top = now.argmax(axis=1)
        gain = now[np.arange(len(items)), top]
        end = np.where(gain > best, top - 1, end)
        best, before = np.maximum(best, gain), now
    return best, end


class Seeds:
    """One block of items with its seeds, ready to search texts."""

    def __init__(self, items: list[list[bytes]], numbers: dict[bytes, int], odds: np.ndarray, length: float,
                 n: int, chance: float, least: int, words: float):
        if (len(numbers) + 1) ** n >= 1 << 63:
            raise ValueError(f"{len(numbers)} different words are too many for {n}-grams; use smaller blocks of items")
        self.numbers, self.n = numbers, n
        self.items = [np.array([numbers[w] for w in x], np.int64) for x in items]
        found: list[tuple[int, int, int]] = []
        short: dict[int, list[int]] = {}
        for i, x in enumerate(self.items):
            if 0 < len(x) < n:
                short.setdefault(len(x), []).append(i)
            if len(x) < n:
                continue
            codes, expected = self.codes(x, n), length * np.prod([odds[x[k:len(x) - n + 1 + k]] for k in range(n)], axis=0)
            rare = np.flatnonzero((expected < chance) | (expected <= np.sort(expected)[min(least, len(expected)) - 1]))
            # Two stretches fit into any passage of ``words`` words, so each of these holds a seed.
            stretch = max(1, int(words - n + 1) // 2)
            if len(x) > words:
                rare = np.union1d(rare, [a + int(expected[a:a + stretch].argmin()) for a in range(0, len(expected), stretch)])
            found += [(int(codes[p]), i, int(p)) for p in rare]
        found += [(int(self.codes(self.items[i], k)[0]), i, 0) for k, group in short.items() for i in group]
        found.sort()
        self.lengths = sorted(short) + [n]
        self.code, self.item, self.place = (np.array(c, np.int64) for c in (zip(*found) if found else ([], [], [])))

    def codes(self, x: np.ndarray, n: int) -> np.ndarray:
        """A number for each n-gram; different lengths never share one."""
        base, out = len(self.numbers) + 1, np.zeros(max(0, len(x) - n + 1), np.int64)
        for k in range(n):
            out = out * base + x[k:len(x) - n + 1 + k] + 1
        return out

    def windows(self, x: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, start, end)`` of the stretches of a text to align; ``x`` has -1 for other words."""
        spans: dict[int, list[list[int]]] = {}
        for n in self.lengths:
            if len(x) < n or not len(self.code):
                continue
            known = x >= 0
            at = np.flatnonzero(np.logical_and.reduce([known[k:len(x) - n + 1 + k] for k in range(n)]))
            if not len(at):
                continue
            base, codes = len(self.numbers) + 1, np.zeros(len(at), np.int64)
            for k in range(n):
                codes = codes * base + x[at + k] + 1
            lo, hi = np.searchsorted(self.code, codes), np.searchsorted(self.code, codes, "right")
            for h in np.flatnonzero(hi > lo):
                for s in range(lo[h], hi[h]):
                    i, start = int(self.item[s]), int(at[h] - self.place[s])
                    size = len(self.items[i])
                    first, last = max(0, start - size // 2), min(len(x), start + size + size // 2)
                    mine = spans.setdefault(i, [])
                    if mine and mine[-1][0] <= first <= mine[-1][0] + size // 4:
                        mine[-1][1] = max(mine[-1][1], last)
                    else:
                        mine.append([first, last])
        return [(i, a, b) for i, s in spans.items() for a, b in s]

    def search(self, texts: list[bytes | None], score: float, words: float) -> list[list[dict]]:
        out: list[dict[int, dict]] = [{} for _ in texts]
        waiting: list[tuple[int, int, int, np.ndarray]] = []

        def settle() -> None:
            if not waiting:
                return
            gains, ends = align([self.items[i] for _, i, _, _ in waiting], [x for *_, x in waiting])
            held = [k for k, (_, i, *_) in enumerate(waiting) if gains[k] >= min(words, score * len(self.items[i]))]
            # Backwards from its end, the same alignment ends where it began.
            sizes = align([self.items[waiting[k][1]][::-1] for k in held], [waiting[k][3][ends[k]::-1] for k in held])[1] if held else []
            for k, size in zip(held, sizes):
                d, i, a, _ = waiting[k]
                s, last = float(gains[k]) / len(self.items[i]), a + int(ends[k])
                if s > out[d].get(i, {"score": 0})["score"]:
                    out[d][i] = {"item": i, "score": s, "first_word": last - int(size), "last_word": last}
            waiting.clear()

        for d, text in enumerate(texts):
            found = words_of(text)
            x = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int64, len(found))
            for i, a, b in self.windows(x):
                waiting.append((d, i, a, x[a:b]))
                if len(waiting) >= 256:
                    settle()
        settle()
        return [list(x.values()) for x in out]


def word_odds(texts: DataFrame, numbers: dict[bytes, int]) -> tuple[np.ndarray, float]:
    """How often each numbered word is met among all words of column ``text``, and the mean length of a text."""
    size = len(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 3, np.int64)  # then: other words, all words, texts
        for batch in batches:
            for text in batch.column(0):
                found = words_of(text.as_py())
                seen[:size + 1] += np.bincount(np.fromiter(map(numbers.get, found, repeat(size)), np.int64, len(found)), minlength=size + 1)
                seen[size + 1:] += (len(found), 1)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["word", "n"])

    seen = np.zeros(size + 3)
    for r in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        seen[r.word] = r.n  # one row for each word of a block of items
    return seen[:size] / max(1, seen[size + 1]), seen[size + 1] / max(1, seen[size + 2])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
               score: float = 0.5, words: float = 50, n: int = 3, chance: float = 1e-5, least: int = 8, block: int = 10_000) -> DataFrame:
    """Each document as a struct ``row``, with ``leaks``: every item found, its score and the words it covers.

    Item ids are given as text.
    """
    items = benchmark.where(named(item_text).isNotNull()).select(
        named(item).cast("string").alias("id"), named(item_text).cast("binary").alias("text"))
    parts = max(1, -(-items.count() // block))
    rows = docs.select(F.struct(*[named(c) for c in docs.columns]).alias("row"), named(text).cast("binary").alias("text"))
    leaks, saved, folder = F.array().cast(LEAKS), False, work_dir(docs.sparkSession, "leaks")
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        texts = [words_of(r.text) for r in held]
        numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        if not numbers:
            continue
        seeds = Seeds(texts, numbers, *word_odds(rows.select("text"), numbers), n, chance, least, words)
        leaks = _searcher(seeds, [r.id for r in held], score, words)("text")
        if part < parts - 1:  # the last block is searched when the result is read
            found = rows.select("text", leaks.alias("found")).where(F.size("found") > 0)
            found.select(F.sha2("text", 256).alias("digest"), "found").dropDuplicates(["digest"]).write.mode("append").parquet(folder)
            leaks, saved = F.array().cast(LEAKS), True
    if not saved:
        return rows.select("row", leaks.alias("leaks"))
    earlier = docs.sparkSession.read.parquet(folder).groupBy("digest").agg(F.flatten(F.collect_list("found")).alias("found"))
    return rows.select("row", leaks.alias("leaks"), F.sha2("text", 256).alias("digest")).join(earlier, "digest", "left") \
        .select("row", F.concat("leaks", F.coalesce("found", F.array().cast(LEAKS))).alias("leaks"))


def _searcher(seeds: Seeds, ids: list[str], score: float, words: float):
    def batch(texts: pa.Array) -> pa.Array:
        found = seeds.search([t.as_py() for t in texts], score, words)
        return pa.array([[{**h, "item_id": ids[h["item"]]} for h in f] for f in found], ARROW_LEAKS)
    return F.arrow_udf(batch, LEAKS)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item is found."""
    return unpacked(find_leaks(docs, benchmark, **options).where(F.size("leaks") == 0), docs, [])


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it, with the score and the words it covers."""
    t = Tables(spark, folder)
    found = find_leaks(t.documents.select("doc_id", "text"), t.benchmark)
    return found.select(F.col("row.doc_id").alias("doc_id"), F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.score", "leak.first_word", "leak.last_word")
