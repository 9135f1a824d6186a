"""Token counts of word-level BPE tokenizers, many words at a time.

The tokenizer is read from its public ``.json`` file. A batch's new words lie in
ragged arrays of symbols. In every round, each word's adjacent pair of lowest
rank merges wherever it occurs in the word, for all words at once; when no pair
has a rank, the symbols left are the word's tokens. Counts of words are kept
between batches, up to ``KEPT`` of them, so frequent words are merged once.

The counts equal those of the tokenizer's own library without added special
tokens; the strings of special tokens inside a text count as one token each.
Characters too new for the library's Unicode tables may be split otherwise.

Defined results: null and empty texts have 0 tokens; a word of any length is
merged whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named, row_struct, unpacked
from marquee.sources.tables import Tables

KEPT = 300_000
CHUNK = 1 << 20  # bytes of text whose words are held apart at a time


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Counts tokens as the tokenizer in a ``.json`` file splits texts."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("only lower-casing tokenizers that split at a pattern are supported")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        suffix = model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in byte_symbols()])
        self.last = np.array([vocabulary[c + suffix] for c in byte_symbols()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.rank, self.merged = pairs[order], order, merged
        self.known: dict[bytes, int] = {}

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        raw = [w.encode() for w in words]
        counts = np.array([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(counts)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), counts)
        none = len(self.rank)
        while len(symbol) > 1:
            pair = (symbol[:-1] << 32) | symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.where((self.pairs[at] == pair) & (word[1:] == word[:-1]), self.rank[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < none
            sizes = np.diff(np.append(starts, len(word)))
            if not going.any():
                break
            hit = (rank == np.repeat(lowest, sizes)) & (rank < none)
            # In a run of overlapping pairs, such as "aaa", every second one merges, from the left.
            place = np.flatnonzero(hit)
            run = np.flatnonzero(np.append(True, (np.diff(place) > 1)))
            hit[place[(np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % 2 == 1]] = False
            symbol[hit] = self.merged[rank[hit]]
            gone = np.append(False, hit[:-1])
            np.subtract.at(counts, word[gone], 1)
            stay = ~gone & np.repeat(going, sizes)  # finished words leave the arrays
            symbol, word = symbol[stay], word[stay]
        return counts

    def words(self, text: str) -> tuple[list[str], int]:
        """The words of a text as the tokenizer normalises and splits it, and its special tokens."""
        special = 0
        for s in self.special:
            if s in text:
                special += text.count(s)
                text = text.replace(s, "\n")
        if not text.isascii():
            # Lower case is taken for each character alone, so a final sigma stays one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower()), special

    def learn(self, pieces: list[bytes]) -> dict[bytes, int]:
        """The number of tokens of pieces of text that white space surrounds."""
        split = [self.words(p.decode()) for p in pieces]
        words = list(set(chain.from_iterable(w for w, _ in split)))
        tokens = dict(zip(words, self.merge(words).tolist())) if words else {}
        return {p: sum(map(tokens.__getitem__, w)) + s for p, (w, s) in zip(pieces, split)}

    def count(self, texts: list[bytes | None]) -> list[int]:
        out: list[int] = []
        held: list[list[bytes]] = []
        size = 0
        for i, text in enumerate(texts):
            held.append((text or b"").split())
            size += len(text or b"")
            if size >= CHUNK or i == len(texts) - 1:
                new = set(chain.from_iterable(held)).difference(self.known)
                if len(self.known) + len(new) > KEPT:
                    self.known, new = {}, set(chain.from_iterable(held))
                self.known.update(self.learn(list(new)))
                out += [sum(map(self.known.__getitem__, pieces)) for pieces in held]
                held, size = [], 0
        return out


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``. ``tokenizer`` is the path of a tokenizer's ``.json`` file that the driver can read."""
    with open(tokenizer, encoding="utf-8") as f:
        file = f.read()
    held: list[WordBpe] = []

    def batch(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(WordBpe(file))
        return pa.array(held[0].count(texts.to_pylist()), pa.int64())

    rows = docs.select(row_struct(docs, ["n_tokens"]).alias("row"), F.arrow_udf(batch, "long")(named(text).cast("binary")).alias("n_tokens"))
    return unpacked(rows, docs, ["n_tokens"])


def token_counts_job(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a context of ``limit`` tokens."""
    docs = Tables(spark, folder).documents.select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
