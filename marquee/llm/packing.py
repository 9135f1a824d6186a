"""Training sequences of neighbouring documents, packed along a space-filling curve.

Each document's tokens are counted in a hashed vector, which fixed random
directions project to a few dimensions. The document's place on a Hilbert curve
through these dimensions is its sort key: documents that are close on the curve
have similar words. Spark sorts documents by ranges of the key, and each task
fills sequences with the documents of its range, one after another. A document is
cut where a sequence is full.

Only the last sequence of a task stays short. It is divided into sequences whose
lengths are powers of two, which need no padding.

Tokens are saved in the shared folder before they are sorted, so each text is read
once. Ranges follow a sample of the keys, so where sequences begin may differ
between two runs of the plan; save the result to use it twice.

Defined results: a null or empty text has only the end token; a text of any length
is packed whole; documents with equal texts are neighbours, and any number of them
is spread over as many tasks as their size needs; an empty table gives an empty
result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named
from marquee.llm.tokens import byte_symbols
from marquee.session import work_dir
from marquee.sources.tables import Tables

HASHED = 1024  # dimensions of a hashed document vector
# How byte-level tokenizers split a text: contractions, letters, digits and other signs with a space before them, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# The last character of a run of white space goes with the word after it, so a text can be cut before it.
LONG_RUN = re.compile(r"(?<![ \t\n\r])[ \t\n\r]{1000,}+(?=[\S\x1c-\x1f])")


class Encoder:
    """The token numbers of texts by a byte-level tokenizer, given as the content of its ``.json`` file.

    The same as its own library gives, in a quarter of the time.
    """

    def __init__(self, file: str):
        spec = json.loads(file)
        split, model = spec["pre_tokenizer"], spec["model"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level tokenizers that leave texts as they are, are supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.kind = "<u2" if self.encoding.max_token_value < 1 << 16 else "<u4"

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            cuts = [0, *(run.end() - 1 for run in LONG_RUN.finditer(text or "")), None]  # such runs exhaust the library's memory
            parts = [self.encoding.encode_to_numpy((text or "")[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]
            yield np.concatenate(parts) if len(parts) > 1 else parts[0]


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits.

    After Skilling, "Programming the Hilbert curve", 2004: undo the rotations of each
    level from the top down, then read the bits of all dimensions in turn as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            turned = axis >> level & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(key)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= axis >> level & 1
            key = key << 1 | parity
    return key


class Projection:
    """Places on the curve for documents given as token numbers."""

    def __init__(self, dimensions: int, bits: int):
        self.bits = bits
        self.directions = np.random.default_rng(0).normal(size=(HASHED, dimensions))

    def places(self, documents: list[np.ndarray]) -> np.ndarray:
        vectors = np.zeros((len(documents), HASHED), np.float32)
        for vector, ids in zip(vectors, documents):
            vector += np.log1p(np.bincount(ids * np.uint32(2654435761) >> np.uint32(22), minlength=HASHED))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        # The projections of unit vectors have a spread near 1; four times that covers all but a few.
        spot = (vectors @ self.directions / 8 + 0.5) * (1 << self.bits)
        return hilbert(np.clip(spot, 0, (1 << self.bits) - 1).astype(np.int64), self.bits)


class Filler:
    """Cuts a stream of documents into sequences and names the pieces."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence = length, first
        self.open: list[tuple] = []  # pieces of the sequence being filled: (document, total, start, ids)
        self.filled = 0

    def close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for key, total, start, ids in pieces:
            out.append((key, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1
        return out

    def add(self, key, ids: np.ndarray) -> list[tuple]:
        """Take one document; return the pieces of all sequences that it fills."""
        out, at = [], 0
        while at < len(ids):
            part = ids[at:at + self.length - self.filled]
            self.open.append((key, len(ids), at, part))
            at, self.filled = at + len(part), self.filled + len(part)
            if self.filled == self.length:
                out += self.close(self.open)
                self.open, self.filled = [], 0
        return out

    def rest(self) -> list[tuple]:
        """The pieces of the unfinished sequence, in sequences whose lengths are powers of two."""
        out, left, waiting = [], self.filled, self.open[::-1]
        while left:
            size = room = 1 << left.bit_length() - 1
            taken = []
            while room:
                key, total, start, ids = waiting.pop()
                taken.append((key, total, start, ids[:room]))
                if len(ids) > room:
                    waiting.append((key, total, start + room, ids[room:]))
                room -= len(taken[-1][3])
            out += self.close(taken)
            left -= size
        self.open, self.filled = [], 0
        return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1, dimensions: int = 4, bits: int = 15,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and the places they fill in sequences of at most ``length`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (its tokens as little-endian unsigned 32-bit numbers), ``doc_tokens`` (of the
    whole document, with its ``end`` token), ``sequence_id`` and ``offset``. ``tokenizer``
    is the path of a byte-level tokenizer's ``.json`` file that the driver can read.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        file = spark.sparkContext.broadcast(f.read())
    width = Encoder(file.value).kind  # as short as the vocabulary allows, since these are saved and sorted
    kind = docs.select(named(key).alias("doc_id")).schema[0].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = Encoder(file.value), Projection(dimensions, bits)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [np.append(found, np.uint32(end)) for found in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(projection.places(ids)), pa.array([i.astype(width).tobytes() for i in ids], pa.binary())],
                    ["doc_id", "place", "ids"])

    saved = work_dir(spark, "packing")
    docs.select(named(key).alias("doc_id"), named(text).alias("text")) \
        .mapInArrow(encoded, f"doc_id {kind}, place long, ids binary").write.parquet(saved)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        filler, key_type = Filler(length, TaskContext.get().partitionId() << 40), None

        def out(pieces: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

        for batch in batches:
            key_type = batch.column("doc_id").type
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                pieces = list(chain.from_iterable(filler.add(k, np.frombuffer(i, width).astype("<u4")) for k, i in zip(*(
                    part.column(c).to_pylist() for c in ("doc_id", "ids")))))
                if pieces:
                    yield out(pieces)
        if filler.filled:
            yield out(filler.rest())

    # Rows with equal places are told apart, so that any number of copies can be divided between tasks.
    order = ["place", "doc_id", "tie"]
    return (spark.read.parquet(saved).withColumn("tie", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
            .mapInArrow(packed, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_documents_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of at most 2,048 tokens, with a checksum of its tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(Tables(spark, folder).documents, path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
