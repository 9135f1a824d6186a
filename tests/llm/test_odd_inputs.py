"""Every operator and pipeline stage on empty tables, rows of nulls, repeats, a very long text and clashing column names."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from marquee.llm import  sharding, urls, warc

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Helper and result names that operators use themselves, in other cases and types.
CLASHING = ["row", "id", "Mark", "content", "K", "first", "SIZE", "shard", "Slot", "bucket", "rank", "copies", "kept", "Score",
            "leaks", "spans", "n_tokens", "a.b", "tick`ed"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"`{c.replace('`', '``')}` string" for c in CLASHING)
LONG = " ".join(f"w{i * i % 7919}" for i in range(60_000))
ROWS = [(None, None, None, None, None), (None, None, None, None, None), (1, "", "en", "", 0), (2, None, None, "a", None),
        (3, "same text here", "en", "a", 14), (3, "same text here", "en", "a", 14), (4, "same text here", "en", "b", 14),
        (5, LONG, "en", "a", len(LONG)), (6, "\x00 ퟿ é", None, "a", 5)]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([r + tuple(CLASHING) for r in rows], DOCS)


def extras(df):
    """The input's own columns that are still there hold what they held."""
    left = [c for c in CLASHING if c in df.columns]
    for r in df.select(*["`" + c.replace("`", "``") + "`" for c in left]).collect():
        yield all(v == c or c.lower() in {"kept", "score", "spans", "n_tokens", "shard", "slot", "size", "copies", "leaks"}
                  for c, v in zip(left, r))


@pytest.fixture(scope="module")
def helpers(spark):
    labels = spark.createDataFrame([(3, 1), (3, 1), (None, 1), (5, 0), (6, None), (99, 1)], "doc_id long, toxic int")
    items = spark.createDataFrame([("x", None), ("y", ""), (None, "one two three four five six"), ("z", "two")], "item_id string, text string")
    return labels, items


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_documents(spark, helpers, scratch, name, stage):
    labels, items = helpers
    labels.write.parquet(f"{scratch}/labels.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark)
    out = stage(spark, docs, scratch)
    kept = Counter(r.doc_id for r in out.select("doc_id").collect())
    if name == "near-duplicates":
        # Texts without words are copies of each other, and so are the three equal texts.
        assert kept[3] == 1 and kept[4] == 0 and kept[5] == 1 and sum(kept.values()) == 4
    if name in {"sharding", "benchmark decontamination"}:
        assert sum(kept.values()) == len(ROWS)
    if name != "sharding":
        assert out.columns == docs.columns
    assert stage(spark, documents(spark, []), scratch).count() == 0


def test_urls_and_archives_take_nulls_and_repeats(spark, scratch):
    rows = [(None, None, None), (None, None, None), (1, "http://a.org/x", "p" * 200), (1, "http://a.org/x", "p" * 200), (2, "", "")]
    pages = spark.createDataFrame([r + ("mine",) * 3 for r in rows], "page_id long, url string, html string, row string, HOST string, `page` string")
    judged = urls.judge_urls(pages)
    assert judged.count() == len(rows) and {r.row for r in judged.select("row").collect()} == {"mine"}
    warc.write_archives(pages, f"{scratch}/odd")
    assert warc.read_archives(spark, f"{scratch}/odd").count() == len(rows)
    warc.write_archives(pages.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
