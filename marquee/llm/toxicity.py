"""Toxicity scores by votes of the nearest labelled examples.

Terms are whole words in lower case and the first four or five letters of
longer ones, which catch inflected and compounded forms. A text is the vector of
all its terms that any example has. A term's weight is its TF-IDF, with document
frequencies counted over all texts, raised by how clearly the labels show that it
speaks for toxicity; no term is left out for lack of evidence, so rare words
count too. A text's neighbours are the examples of greatest cosine.

The examples lie in an index cut into blocks, and each block keeps the greatest
weight of every common term. The sum of these, weighted by the query, and the
greatest share that rare terms have in the cosines bound the cosine of any
example in the block, so a block is skipped when its bound can't reach the k-th
best cosine found. The result is exact but for rounding to 32 bits (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Examples with
the same vector share an entry with their label counts.

The score is the mean label of the neighbours. A neighbour of cosine c has the
weight c / (1 - c), so an example that equals the text decides. The rate of toxic
examples enters with weight ``PRIOR`` and alone decides texts without terms.
``evidence`` lists the nearest examples.

Defined results: null and empty texts have no terms; unlabelled rows are never
examples; if a document has several labels the greatest counts; without any
labels, every score is 0.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import Portable, named, row_struct, unpacked
from marquee.sources.tables import Tables

LETTERS = re.compile(r"[^\W\d_]+")
SPACED = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))
STEMS = (4, 5)
BLOCK = 512
COMMON = 1024  # terms with dense rows in the index
PART = 1 << 20
QUERIES = 128  # texts searched at a time
TOGETHER = 8  # blocks searched at a time
DIGITS, PLACES = 10 ** 5, 1 << 32
ROUNDING = 2e-5  # more than the rounding error of a cosine
PRIOR = 3.0
RESULT = "score double, evidence array<struct<doc_id: string, similarity: double, toxic: double>>"


def terms(text: str) -> set[str]:
    """Every term of a text; stems end in ``*``."""
    words = set(LETTERS.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def spaced(text: str) -> bytes:
    """The words of ``LETTERS`` in lower case, with white space between them."""
    text = text.lower()
    if not text.isascii():
        for c in set(text):
            if c > "\x7f" and not LETTERS.match(c):
                text = text.replace(c, " ")
    return text.encode().translate(SPACED)


class Vocabulary:
    """Terms by number. With a word, its stems must be given too.

    The table of numbers is large, so it is made only where texts are read.
    """

    def __init__(self, words: list[str]):
        numbers = {t: i for i, t in enumerate(words)}
        self.words, self.size = " ".join(words), len(words)
        self.stems = np.array([[numbers[t[:n] + "*"] if len(t) > n and t[-1] != "*" else -1 for n in STEMS] for t in words], np.int32).reshape(-1, len(STEMS))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "numbers"}

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.words.split(" "))} if self.size else {}

    def held(self, words: list[str]) -> np.ndarray:
        """A row for each word: its number and those of its stems, -1 for those without."""
        get = self.numbers.get
        ids = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
        out = np.full((len(words), 1 + len(STEMS)), -1, np.int32)
        known = np.flatnonzero(ids >= 0)
        out[known, 0], out[known, 1:] = ids[known], self.stems[ids[known]]
        for i in np.flatnonzero(ids < 0).tolist():
            for j, n in enumerate(STEMS, 1):
                if len(words[i]) > n:
                    out[i, j] = get(words[i][:n] + "*", -1)
        return out

    def counts(self, texts: list[str | None]) -> Vectors:
        """How often each text has each of its terms, by rising number."""
        words = pc.ascii_split_whitespace(pa.array([spaced(t or "") for t in texts], pa.large_string()))
        found = words.flatten().dictionary_encode()
        owners = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
        ids = self.held(found.dictionary.to_numpy(zero_copy_only=False).tolist())[found.indices.to_numpy()]
        # A text and a term in one number, so that sorting brings repeats together.
        keys = (owners[:, None] * max(self.size, 1) + ids)[ids >= 0]
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        owners, numbers = np.divmod(keys[first], max(self.size, 1))
        return Vectors(np.searchsorted(owners, np.arange(len(texts) + 1)), numbers.astype(np.int32), np.diff(first, append=len(keys)).astype(np.int32))


@dataclass
class Vectors:
    """Sparse vectors one after another: vector ``i`` has the places from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    numbers: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        count = len(self.starts) - 1
        return np.repeat(np.arange(count, dtype=np.min_scalar_type(max(count, BLOCK))), np.diff(self.starts))

    def parts(self) -> Iterator[tuple[slice, Vectors]]:
        """The vectors in blocks, with the places of each block; steps over them need little memory."""
        for i in range(0, len(self.starts) - 1, BLOCK):
            starts = self.starts[i:i + BLOCK + 1]
            yield slice(i, i + BLOCK), Vectors(starts - starts[0], self.numbers[starts[0]:starts[-1]], self.values[starts[0]:starts[-1]])

    def keep(self, kept: np.ndarray) -> Vectors:
        """Only the chosen vectors. They take the places of the others, so this object is spent."""
        end = 0
        for here, part in self.parts():
            held = np.repeat(kept[here], np.diff(part.starts))
            size = int(held.sum())
            self.numbers[end:end + size], self.values[end:end + size] = part.numbers[held], part.values[held]
            end += size
        return Vectors(np.append(0, np.cumsum(np.diff(self.starts)[kept])), self.numbers[:end], self.values[:end])

    def raw(self, scale: np.ndarray) -> np.ndarray:
        """The weights of counted terms before vectors get length 1."""
        return weigh(self.values) * scale.astype(np.float32, copy=False)[self.numbers]

    def lengths(self, scale: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.starts) - 1, np.float32)
        for here, part in self.parts():
            out[here] = np.sqrt(np.bincount(part.owners(), np.square(part.raw(scale)), len(part.starts) - 1))
        return out


def add_up(numbers: np.ndarray, size: int) -> np.ndarray:
    """How often each number occurs; in parts, to save memory."""
    out = np.zeros(size)
    for i in range(0, len(numbers), PART):
        out += np.bincount(numbers[i:i + PART], minlength=size)
    return out


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False)


def weigh(times: np.ndarray) -> np.ndarray:
    """The weight of a term that occurs so often; 0 if it doesn't."""
    table = np.append(0, 1 + np.log(np.arange(1, times.max(initial=0) + 1))).astype(np.float32)
    return table[times]


class BlockMaxIndex:
    """Unit vectors in blocks of ``BLOCK``, each with the greatest weight of every common term.

    The ``common`` terms that most vectors have are dense rows; each other term
    is a list of the vectors that have it. An index of counts is a third as large as
    one of weights, so that is what is sent to tasks, which call ``weigh``.
    """

    def __init__(self, vectors: Vectors, size: int, common: int = COMMON):
        self.blocks = -(-(len(vectors.starts) - 1) // BLOCK)
        owners, numbers = vectors.owners(), vectors.numbers
        many = add_up(numbers, size).astype(np.int64)
        most = np.argsort(-many, kind="stable")[:common]
        self.row = np.full(size, -1, np.int32)
        self.row[most] = np.arange(len(most))
        self.dense = np.zeros((self.blocks, len(most), BLOCK), vectors.values.dtype)
        many[most] = 0
        self.first = np.append(0, np.cumsum(many))
        self.at, self.weight = np.zeros(self.first[-1], np.min_scalar_type(len(vectors.starts))), np.zeros(self.first[-1], vectors.values.dtype)
        filled = self.first[:-1].copy()
        for start in range(0, len(numbers), PART):
            here = slice(start, start + PART)
            number, owner, value = numbers[here], owners[here], vectors.values[here]
            row = self.row[number]
            at = np.flatnonzero(row >= 0)
            self.dense[owner[at] // BLOCK, row[at], owner[at] % BLOCK] = value[at]
            at = np.flatnonzero(row < 0)
            at = at[np.argsort(number[at], kind="stable")]
            found, first, n = np.unique(number[at], return_index=True, return_counts=True)
            place = np.repeat(filled[found] - first, n) + np.arange(len(at))
            self.at[place], self.weight[place] = owner[at], value[at]
            filled[found] += n
        self.most, self.best = most, self.dense.max(axis=2).T.copy()

    def weigh(self, scale: np.ndarray, lengths: np.ndarray) -> None:
        """Turn counts into the weights of unit vectors, given each term's scale and each vector's length before."""
        self.weight = weigh(self.weight)
        self.weight *= np.repeat(scale, np.diff(self.first))
        self.weight /= lengths[self.at]
        padded = np.append(lengths, np.ones(self.blocks * BLOCK - len(lengths), np.float32)).reshape(self.blocks, 1, BLOCK)
        self.dense = weigh(self.dense)
        self.dense *= scale[self.most][:, None]
        self.dense /= padded
        self.best = self.dense.max(axis=2).T.copy()

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[int, float]]]:
        """For each query, given as term numbers and weights, the ``k`` entries of greatest cosine above 0."""
        rare, asked = np.zeros((len(queries), self.blocks * BLOCK), np.float32), np.zeros((len(queries), len(self.best)), np.float32)
        for q, (numbers, weights) in enumerate(queries):
            row = self.row[numbers]
            dense = row >= 0
            asked[q, row[dense]] = weights[dense]
            few = numbers[~dense]
            begin, end = self.first[few], self.first[few + 1]
            if len(few):
                lists = list(map(slice, begin.tolist(), end.tolist()))
                weight = np.concatenate(list(map(self.weight.__getitem__, lists)))
                weight *= np.repeat(weights[~dense].astype(np.float32, copy=False), end - begin)
                rare[q] = np.bincount(np.concatenate(list(map(self.at.__getitem__, lists))), weight, rare.shape[1])
        rare = rare.reshape(len(queries), self.blocks, BLOCK)
        bounds = rare.max(axis=2) + asked @ self.best
        # A cosine and its entry in one number, which orders equal cosines by entry. Cosines are
        # rounded, since their last digits depend on the texts that are searched together.
        top = np.zeros((len(queries), k), np.int64)
        cosines = lambda packed: packed + PLACES - 1 >> PLACES.bit_length() - 1
        order = np.argsort(-bounds.sum(axis=0), kind="stable")
        for blocks in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
            bound = bounds[:, blocks].max(axis=1)
            live = np.flatnonzero((bound > 0) & (bound >= cosines(top.min(axis=1)) / DIGITS - ROUNDING))
            if len(live):
                cosine = rare[live[:, None], blocks] + (asked[live] @ self.dense[blocks]).transpose(1, 0, 2)
                packed = np.rint(cosine * DIGITS).astype(np.int64) * PLACES - (blocks[:, None] * BLOCK + np.arange(BLOCK))
                top[live] = np.partition(np.concatenate([top[live], packed.reshape(len(live), -1)], axis=1), -k)[:, -k:]
        top = -np.sort(-top)
        found = cosines(top)
        return [[(i, min(1.0, c / DIGITS)) for i, c in zip(w, t) if c > 0] for w, t in zip((found * PLACES - top).tolist(), found.tolist())]


@dataclass
class Model:
    """The index of examples, with each entry's share of toxic labels, number of examples and first id."""

    vocabulary: Vocabulary
    scale: np.ndarray
    index: BlockMaxIndex | None
    lengths: np.ndarray | None  # of the entries' vectors, until the index is weighed
    toxic: list[float]
    weight: list[int]
    ids: list[str]
    prior: float
    neighbours: int

    def score(self, texts: list[str | None]) -> list[dict]:
        out: list[dict] = []
        if self.index and self.lengths is not None:
            self.index.weigh(self.scale, self.lengths)
            self.lengths = None
        for start in range(0, len(texts), QUERIES):
            part = texts[start:start + QUERIES]
            if not self.index:
                out += [self.vote([]) for _ in part]
                continue
            counted = self.vocabulary.counts(part)
            raw, ends = counted.raw(self.scale), counted.starts.tolist()
            queries = [(counted.numbers[a:b], raw[a:b] / max(np.sqrt(np.square(raw[a:b], dtype=float).sum()), 1e-9)) for a, b in zip(ends, ends[1:])]
            out += [self.vote(near) for near in self.index.nearest(queries, self.neighbours)]
        return out

    def vote(self, near: list[tuple[int, float]]) -> dict:
        """The score by entries of falling cosine, until they stand for enough examples."""
        total, toxic, have, evidence = PRIOR, PRIOR * self.prior, 0, []
        for i, c in near:
            if have >= self.neighbours:
                break
            have += self.weight[i]
            vote = self.weight[i] * c / (1 - c + 1e-3)
            total, toxic = total + vote, toxic + vote * self.toxic[i]
            evidence.append({"doc_id": self.ids[i], "similarity": c, "toxic": self.toxic[i]})
        return {"score": toxic / total, "evidence": evidence}


def clarity(examples: Vectors, toxic: np.ndarray, base: float, size: int) -> np.ndarray:
    """How clearly each term speaks for toxicity, given the label of each example.

    This is Chernoff's bound for the chance to see so many toxic texts by luck, as
    a negative logarithm; 0 for terms that are no more toxic than all examples.
    """
    n, bad = add_up(examples.numbers, size), np.zeros(size)
    for here, part in examples.parts():
        marked = np.repeat(toxic[here], np.diff(part.starts))
        np.add.at(bad, part.numbers[marked > 0], marked[marked > 0])
    if not 0 < base < 1:
        return np.zeros(size)
    share = bad / np.maximum(n, 1)
    part = lambda p, q: p * np.log(np.maximum(p, 1e-300) / q)
    return np.where(share > base, n * (part(share, base) + part(1 - share, 1 - base)), 0.0)


def learn(words: Vocabulary, idf: np.ndarray, examples: Vectors, toxic: np.ndarray, ids: list[str], neighbours: int) -> Model:
    """A model from the term counts and labels of examples."""
    grouped: dict[bytes, list[int]] = {}
    for i, (a, b) in enumerate(zip(examples.starts[:-1].tolist(), examples.starts[1:].tolist())):
        if a < b:
            entry = grouped.setdefault(hashlib.sha256(examples.numbers[a:b].tobytes() + examples.values[a:b].tobytes()).digest(), [0, 0, i])
            entry[0], entry[1] = entry[0] + 1, entry[1] + int(toxic[i])
    entries = list(grouped.values())
    share, kept = np.array([bad / n for n, bad, _ in entries]), np.zeros(len(ids), bool)
    kept[[i for *_, i in entries]] = True
    base = float(np.mean(toxic)) if len(ids) else 0.0
    model = Model(words, idf, None, None, share.tolist(), [n for n, *_ in entries], [ids[i] for *_, i in entries], base, neighbours)
    if entries:
        distinct = examples.keep(kept)
        distinct.values = narrowed(distinct.values)
        # Squared, so that one clear term outweighs the hundreds of others in a long text.
        model.scale = (idf * (1 + clarity(distinct, share, float(share.mean()), len(idf)) ** 2)).astype(np.float32)
        model.lengths = distinct.lengths(model.scale)
        model.index = BlockMaxIndex(distinct, len(idf))
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        examples: int = 20_000, neighbours: int = 15) -> Model:
    """Learn from up to ``examples`` labelled rows, chosen by a hash of their id.

    The vocabulary is all terms of these rows, so their number bounds all that
    reaches the driver. Document frequencies are counted over all of ``docs``.
    """
    marked = labels.where(named(label).isNotNull() & named(key).isNotNull()) \
        .groupBy(named(key).alias("id")).agg(F.max(named(label)).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(examples)
    texts = docs.select(named(key).alias("id"), F.coalesce(named(text), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(marked), "id")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        for batch in batches:
            for text_ in batch.column(0):
                found |= terms(text_.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["term"])

    words = Vocabulary(sorted(rows.select("text").mapInArrow(distinct_terms, "term string").distinct().toArrow()["term"].to_pylist()))
    size, shared = words.size, docs.sparkSession.sparkContext.broadcast(Portable(words))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per = np.zeros(size + 1, np.int64)  # the last counts texts
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                per[:-1] += np.bincount(shared.value.counts(batch.column(0).slice(start, BLOCK).to_pylist()).numbers, minlength=size)
            per[-1] += batch.num_rows
        held = np.flatnonzero(per)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(per[held])], ["term", "n"])

    per = np.zeros(size + 1)
    if size:
        found = texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        per[found["term"].to_numpy()] = found["n"].to_numpy()
    idf = np.log((1 + per[-1]) / (1 + per[:-1])) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                found = shared.value.counts(part.column("text").to_pylist())
                each = list(map(slice, found.starts[:-1].tolist(), found.starts[1:].tolist()))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), pa.array([found.numbers[i].tobytes() for i in each], pa.binary()),
                                                  pa.array([narrowed(found.values[i]).tobytes() for i in each], pa.binary())],
                                                 ["id", "toxic", "terms", "times"])

    held = rows.select(F.col("id").cast("string").alias("id"), "toxic", "text") \
        .mapInArrow(counted, "id string, toxic int, terms binary, times binary").toArrow()  # ``examples`` rows
    shared.destroy()
    held = held.sort_by([("id", "ascending"), ("toxic", "ascending")])
    starts = np.append(0, np.cumsum(pc.binary_length(held["terms"]).to_numpy(), dtype=np.int64) // 4)

    def joined(name: str) -> np.ndarray:
        nonlocal held
        many = np.diff(starts)
        widths = pc.binary_length(held[name]).to_numpy() // np.maximum(many, 1)  # a number has as many bytes as its text needs
        out = np.zeros(starts[-1], f"u{widths.max(initial=1)}")
        for a, n, width, x in zip(starts.tolist(), many.tolist(), widths.tolist(), held[name]):
            if n:
                out[a:a + n] = np.frombuffer(x.as_buffer(), f"u{width}")
        held = held.drop_columns(name)  # frees the largest columns one by one
        return out

    times = joined("times")
    found = [Vectors(starts, joined("terms").astype(np.int32, copy=False), times)]
    toxic, ids = held["toxic"].to_pylist(), held["id"].to_pylist()
    del held
    pa.default_memory_pool().release_unused()
    return learn(words, idf, found.pop(), np.array(toxic, np.int32), ids, neighbours)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, and ``evidence``, the nearest labelled examples."""
    # The limit of fit() on examples bounds the size of the model.
    shared = docs.sparkSession.sparkContext.broadcast(Portable(model))

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.struct([
            ("score", pa.float64()), ("evidence", pa.list_(pa.struct([("doc_id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.float64())])))]))

    added = ["score", "evidence"]
    scored = docs.select(row_struct(docs, added).alias("row"), F.arrow_udf(batch, RESULT)(named(text)).alias("s"))
    return unpacked(scored.select("row", "s.score", "s.evidence"), docs, added)


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``."""
    rows = docs.select(F.struct(*[named(c) for c in docs.columns]).alias("row"), named(text).alias("text"))
    return unpacked(score_toxicity(rows, model).where(F.col("score") < limit), docs, [])


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are kept for tests."""
    return F.crc32(named(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels outside the held-out fifth."""
    t = Tables(spark, folder)
    docs = t.documents.select("doc_id", "text")
    model = fit(docs, t.labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
