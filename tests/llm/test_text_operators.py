"""Quality rules, token counts, personal data and toxicity on small rows, against plain versions."""

import os
import re
import zlib
from collections import Counter

import pytest

from marquee.llm import quality, tokens, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, N_WORDS string, score string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "a b a b a b"), (6, "x y\nx y\n\nx y"), (6, "x y\nx y\n\nx y"),
       (7, "word " * 5000 + "#*$"), (8, "é\x1cü \x85 ß\x0bß"), (9, "a a a a b c d a a a")]


def frame(spark, rows=ODD):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "mine", "own") for i, t in rows], DOCS)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_measures_match_a_plain_count(spark):
    found = quality.measure(frame(spark)).select("doc_id", *quality.MEASURES).collect()
    assert Counter(map(tuple, found)) == Counter((i, *plain_measures(t)) for i, t in ODD)
    assert quality.measure(frame(spark, [])).count() == 0


def test_long_texts_compare_whole_hashes(spark):
    # The first two windows that begin with the long words have hashes that differ in their last 20 bits only.
    text = "79DE07 b c CBFF55 b c" + " x" * 530_000
    assert quality.measure(frame(spark, [(1, text)])).first().n_repeat_words == 530_000


def test_cascade_order_never_changes_what_is_kept(spark):
    rows = frame(spark, ODD + [(20, " ".join(f"w{i}" for i in range(80))), (21, " ".join(f"W{i}!!" for i in range(80)))])
    rules, measured = quality.default_rules(), quality.measure(rows)
    one = quality.cascade(measured, rules, list(rules)).select("doc_id", "kept").collect()
    two = quality.cascade(measured, rules, list(rules)[::-1]).select("doc_id", "kept").collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, two))
    assert {r.doc_id for r in one if r.kept} == {20}
    assert sorted(quality.ordered(measured, rules, runs=1)) == sorted(rules)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = [t for _, t in ODD] + ["aaaa" * 60, "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "I'm we'll DON'T 'S", "ΣΑΣ é İ", "日本語🎉 12 ½", "ab" * 4000]
    found = tokens.count_tokens(frame(spark, list(enumerate(texts))), TOKENIZER).select("doc_id", "n_tokens", "score").collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.score for r in found} == {"own"}
    assert tokens.count_tokens(frame(spark, []), TOKENIZER).count() == 0


def toxic_rows(n=300):
    """Made-up texts of which every fifth holds one of two marked words."""
    rows = []
    for i in range(n):
        words = [f"w{zlib.crc32(f'{i}/{k}'.encode()) % 97:02d}x".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(30)]
        if i % 5 == 0:
            words[i % 30] = ("grumble", "snarling")[i // 5 % 2]
        rows.append((i, " ".join(words)))
    return rows


def test_toxicity_learns_marked_words(spark):
    rows = toxic_rows()
    docs = frame(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows[:200]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows), model).collect()}
    assert all((r.score >= 0.5) == (i % 5 == 0) for i, r in scored.items())
    assert all(e.toxic == 1 for e in scored[250].evidence) and scored[250].evidence
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(rows) * 4 // 5 + len(ODD)
    assert toxicity.score_toxicity(frame(spark, ODD), toxicity.fit(docs, labels.where("false"))).where("score > 0").count() == 0


def test_copy_of_an_example_with_rare_insults_is_toxic(spark):
    rows = toxic_rows()
    # Made-up insults, each in one example only.
    rare = (1000, rows[1][1] + " wretchling mudbrain")
    docs = frame(spark, rows + [rare, (1001, rare[1])])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows[:200] if i != 1] + [(1000, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs.where("doc_id = 1001"), toxicity.fit(docs, labels)).first()
    assert found.evidence[0].doc_id == "1000" and found.evidence[0].similarity > 0.999 and found.score >= 0.5


def test_block_search_is_exact():
    import numpy as np

    rng = np.random.default_rng(3)
    unit = lambda: (lambda t, x: dict(zip(t.tolist(), (x / np.linalg.norm(x)).tolist())))(rng.choice(40, 4, replace=False), rng.random(4) + 0.01)
    vectors = [unit() for _ in range(1700)]
    flat = toxicity.Vectors(np.arange(0, 4 * 1700 + 1, 4), np.array([t for v in vectors for t in v]), np.array([x for v in vectors for x in v.values()], np.float32))
    for common in (0, 15, 40):
        index = toxicity.BlockMaxIndex(flat, 40, common)
        queries = [unit() for _ in range(50)]
        for query, found in zip(queries, index.nearest([(np.array(list(q)), np.array(list(q.values()))) for q in queries], 10)):
            want = sorted((sum(x * v.get(t, 0) for t, x in query.items()) for v in vectors), reverse=True)[:10]
            assert np.allclose([c for _, c in found], [w for w in want if w > 0], atol=1e-5)


def test_terms_are_counted_as_words_and_stems():
    texts = ["Grumbling, GRUMBLE foo_bar a1b2", "İstanbul ΣΑΣ ²x “straße”—Ünited grumbles", "", None]
    words = toxicity.Vocabulary(sorted(set().union(*(toxicity.terms(t or "") for t in texts[:1] + ["ΣΑΣ straße ünited"]))))
    names, found = words.words.split(" "), words.counts(texts)
    got = [dict(zip([names[i] for i in found.numbers[a:b]], found.values[a:b].tolist())) for a, b in zip(found.starts, found.starts[1:])]
    for text, counts in zip(texts, got):
        each = [t for w in toxicity.LETTERS.findall((text or "").lower()) for t in toxicity.terms(w)]
        assert counts == {t: each.count(t) for t in each if t in names}


def test_a_shared_value_is_written_without_a_second_copy():
    import pickle
    import tracemalloc

    import numpy as np
    from marquee.llm.common import Portable

    value = {"numbers": np.arange(1 << 21), "name": "x"}
    with open("/dev/null", "wb") as sink:
        tracemalloc.start()
        pickle.dump(Portable(value), sink, 5)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert peak < value["numbers"].nbytes / 4
    back = pickle.loads(pickle.dumps(Portable(value), 5))
    assert back["name"] == "x" and (back["numbers"] == value["numbers"]).all()
