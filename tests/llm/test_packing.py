"""Packing: exact round trips of tokens, full sequences, and neighbours that resemble each other."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
# Made-up texts with every kind of white space, special strings and characters of several bytes.
TEXTS = [None, "", " ", "\n\n", "plain words here", "two  spaces   and\ttabs\r\n\r\nlines ", " leading", "don't we'll 'quoted' it's",
         "a \n\nb　 c\x1cd\x85e .\x0b\x0c!", "x<|endoftext|>y <|endoftext|> z  <|endoftext|>", "é ü 漢字かな交じり文 😀😀 123,456.78",
         "word" * 9000, " ".join(f"w{i * i % 997}" for i in range(9000))]


@needs_tokenizer
def test_every_token_lies_in_exactly_one_piece(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (4, "plain words here")] + [(100 + i, "copied text " * 40) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = packing.pack_documents(docs, TOKENIZER, length=64, end=1).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        whole[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    library = Tokenizer.from_file(TOKENIZER)
    assert set(whole) == {i for i, _ in rows}
    for key, text in rows:
        if key == 4:
            continue  # repeated
        found = sorted(whole[key], key=lambda p: p.start)
        assert [p.start for p in found] == [sum(q.length for q in found[:i]) for i in range(len(found))]
        ids = np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1], repr(text)[:50]
        assert {p.doc_tokens for p in found} == {len(ids)}
    for inside in sequences.values():
        inside.sort(key=lambda p: p.offset)
        size = sum(p.length for p in inside)
        assert [p.offset for p in inside] == [sum(q.length for q in inside[:i]) for i in range(len(inside))]
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


@needs_tokenizer
def test_tokens_equal_those_of_the_library():
    import json
    import random

    file = open(TOKENIZER, encoding="utf-8").read()
    library, encoder = Tokenizer.from_str(file), packing.Encoder(file)
    draw = random.Random(1)
    texts = ["".join(draw.choices(" \t\n\r ab'sért1²½.,<_漢e\u0301\u3000\xa0\x1f\x85\u2028", k=draw.randrange(30))) for _ in range(20_000)]
    texts += ["a" + " \n" * 3000 + end for end in ("", "b", "\u3000c", "\x1cd", " e")]
    texts += list(json.loads(file)["model"]["vocab"]) + [library.decode([i]) for i in range(50_256)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@needs_tokenizer
@pytest.mark.parametrize("text", [" " * 3_000_000, "ab" * 500_000, "\n" * 1_000_000 + "x", "-" * 1_000_000])
def test_very_long_runs(text):
    encoder = packing.Encoder(open(TOKENIZER, encoding="utf-8").read())
    assert encoder.encoding.decode(next(encoder.encode([text])).tolist()) == text


@pytest.mark.parametrize("dimensions,bits", [(2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_one_step_at_a_time(dimensions, bits):
    cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1).T
    places = packing.hilbert(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@needs_tokenizer
def test_sequences_hold_documents_of_one_kind(spark):
    rng = np.random.default_rng(5)
    kinds = [["river", "water", "stone", "bridge", "fish"], ["music", "piano", "song", "drum", "voice"], ["tax", "bank", "loan", "price", "debt"]]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(kinds[i % 3], 30))) for i in range(600)], "doc_id long, text string")
    together = defaultdict(set)
    for p in packing.pack_documents(docs, TOKENIZER, length=128).collect():
        together[p.sequence_id].add(p.doc_id % 3)
    assert sum(len(k) == 1 for k in together.values()) > 0.9 * len(together)
