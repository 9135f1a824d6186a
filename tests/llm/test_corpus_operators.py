"""Sharding, mixing, near-duplicates, decontamination, URL verdicts, archives and the pipeline on small rows."""

import base64
import gzip
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import decontaminate, mixing, sharding, simhash, urls, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, n=200, extra=()):
    rows = [(i, " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(i % 40)), "en", f"s{i % 3}" if i % 7 else None, i) for i in range(n)]
    return spark.createDataFrame(rows + [(i, t, None, "s0", None) for i, t in extra], DOCS)


def test_shards_are_even_and_slots_without_gaps(spark):
    docs = documents(spark, 500, [(None, None), (None, ""), (3, "same"), (3, "same")] + [(None, f"n{i}") for i in range(200)])
    rows = sharding.shard_rows(docs.withColumn("SLOT", F.lit("old")), 8, rows_per_bucket=50).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert len(rows) == 704 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shard_rows(documents(spark, 0)).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = documents(spark, 2000)
    places = [{r.doc_id: r.shard for r in sharding.shard_rows(docs, n, slack=0.25).select("doc_id", "shard").collect()} for n in (8, 9)]
    moved = sum(places[0][i] != places[1][i] for i in places[0])
    assert moved < 2000 * 0.4  # dealing anew by a hash would move about 8 of 9


def test_mix_reaches_its_targets(spark):
    docs = documents(spark, 600, [(1, None), (2, ""), (None, "a b c"), (None, "a b c")])
    rows = mixing.mix_sources(docs, rows_per_bucket=100).collect()
    assert Counter(rows) == Counter(mixing.mix_sources(docs.repartition(5), rows_per_bucket=100).collect())
    for name in {r.source for r in rows}:
        mine = [r for r in rows if r.source == name]
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 3 * max(r.size for r in mine)
        assert all(0 <= r.copies <= 2 for r in mine)
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns and mixing.draw_mix(docs.where("false")).count() == 0
    assert mixing.targets([100, 100], [5, 1], 240) == [200, 40]


def test_a_small_source_comes_near_its_target_despite_large_documents(spark):
    sizes = {"a": [900, 700, 650, 400, *range(1, 60, 2)], "b": list(range(100, 140)), None: [300, 200, 100, 50, 20, 10, 5, 2, 1, 1]}
    rows = [(i, "x " * n, s) for s, many in sizes.items() for i, n in enumerate(many)]
    taken = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for s, many in sizes.items():
        mine = [r for r in taken if r.source == s]
        assert len(mine) == len(many) and {r.source_size for r in mine} == {sum(many)}
        assert abs(sum(r.copies * r.size for r in mine) / mine[0].target - 1) < 0.05


def plain_groups(marks, budget):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= budget and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("most", [50_000, 10])
def test_trie_join_finds_every_link(spark, most):
    rng = np.random.default_rng(5)
    marks = [int(x) for x in rng.integers(0, 1 << 64, 60, np.uint64)]
    for _ in range(240):  # chains and clusters around them
        marks.append(marks[rng.integers(len(marks))] ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    marks = sorted({*marks, 0, 1, (1 << 64) - 1})
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    df = spark.createDataFrame([(m, i, 0) for i, m in enumerate(signed)], "mark long, id long, content long")
    found = {r.mark: r.first.id for r in simhash.groups(df, 2, most).collect()}
    assert [found[m] for m in signed] == plain_groups(marks, 2)


def test_near_duplicates_keep_one_of_each_group(spark):
    base = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, 0, [(5, base), (4, base.upper().replace("WORD", "word")), (9, base), (9, base), (None, base), (None, None), (7, ""), (None, "x y"), (None, "x y")])
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert {v for k, v in groups.items() if k[1] == "0" * 16} == {7}
    assert {v for k, v in groups.items() if k[0] in (4, 5, 9)} == {4}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "x y"), (4, base), (7, "")]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_edited_benchmark_items_are_found(spark):
    item = "the quick amber fox jumped across nine frozen rivers before dawn while seven sleepy herons watched from reeds"
    edited = item.replace("amber", "red").replace("nine", "ten big").replace("Sleepy ", "")
    filler = " ".join(f"f{i}" for i in range(500))
    docs = documents(spark, 50, [(900, f"{filler} {item.upper()}. {filler}"), (901, f"{filler}, {edited}"), (902, filler), (903, None), (904, "the fox jumped")])
    tests = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, item), (5, "zz yy")], "item_id int, text string")
    found = decontaminate.find_leaks(docs, tests).select("row.doc_id", F.explode("leaks").alias("x")).collect()
    assert {(r.doc_id, r.x.item_id) for r in found} == {(d, i) for d in (900, 901) for i in ("1", "4")}
    assert {round(r.x.score, 3) for r in found if r.doc_id == 900} == {1.0}
    clean = decontaminate.drop_leaked(docs, tests)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontaminate.drop_leaked(docs, tests.where("false")).count() == docs.count()


def test_long_passages_of_longer_items_are_found(spark):
    words = [f"term{i}" for i in range(500)]
    filler = " ".join(f"f{i}" for i in range(300))
    docs = documents(spark, 50, [(900, f"{filler} {' '.join(words[150:350])} {filler}"), (901, f"{filler} {' '.join(words[150:180])} {filler}")])
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, " ".join(words))], "item_id int, text string"))
    found = found.select("row.doc_id", F.explode("leaks").alias("x")).collect()
    assert [(r.doc_id, r.x.score, r.x.first_word, r.x.last_word) for r in found] == [(900, 0.4, 300, 499)]


def test_alignment_equals_a_plain_table():
    rng = np.random.default_rng(2)
    items, texts = ([rng.integers(0, 4, rng.integers(1, 9)) for _ in range(200)] for _ in range(2))
    for a, b, gain in zip(items, texts, decontaminate.align(items, texts)[0]):
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -0.5), table[i, j + 1] - 0.5, table[i + 1, j] - 0.5)
        assert gain == pytest.approx(table.max())


def test_url_verdicts_follow_rules_and_examples(spark):
    rows = [(f"http://shop.test/{kind}/{i}", kind) for i in range(60) for kind in ("ads", "news")]
    rows += [("HTTP://A.Example.ORG/es/x?q=/1", None), (None, None), ("no scheme", None), ("x://", None), ("http://shop.test/a/b/c/d/e/f/g", None)]
    rules = urls.RULES + [("shop.test", f"/ads/{i}", "block") for i in range(1, 5)] + [("shop.test", f"/news/{i}", "allow") for i in range(1, 5)]
    pages = spark.createDataFrame(rows, "url string, Path string")
    out = {r.url: r for r in urls.judge_urls(pages, rules).collect()}
    assert out["HTTP://A.Example.ORG/es/x?q=/1"][1:5] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert out["http://shop.test/ads/0"].rule is None and out["http://shop.test/ads/0"].verdict == "block"
    assert out["http://shop.test/news/0"].verdict == "allow" and out[None][1:3] == ("", "")
    assert len(out) == len(rows) and urls.judge_urls(pages.where("false")).count() == 0


def test_archives_round_trip_with_revisits(spark, scratch):
    page = "<p>" + "é" * 100
    rows = [(3, "u3", page), (1, "u1\r\nX: y", page), (2, "u2", "WARC/1.1\r\n\r\n" + page), (4, None, None), (5, "u5", ""), (6, "u6", "short"), (7, "u7", "short"), (None, "u8", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/a", per_file=3)
    found = {r.page_id: r for r in warc.read_archives(spark, scratch + "/a").collect()}
    assert len(found) == 8 and not any(r.gap for r in found.values())
    assert {i: r.refers_to for i, r in found.items() if r.type == "revisit"} == {"3": "1", None: "1"}
    for i, _, html in rows:
        body, r = (html or "").encode(), found[None if i is None else str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.payload == (body if r.type == "response" else b"")


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_damaged_records(packed):
    """The archive is damaged on purpose."""
    body = lambda i: f"page {i} ".encode() * 40
    parts = [warc.record(f"u{i}", str(i), None, body(i), len(body(i)), hashlib.sha256(body(i)).hexdigest()) for i in range(6)]
    parts = [gzip.compress(p, mtime=0) for p in parts] if packed else parts
    middle = len(parts[2]) - 40  # inside the payload
    broken = parts[2][:middle] + b"???" + parts[2][middle + 3:]
    data = b"".join([parts[0], parts[1], broken, parts[3], b"junk", parts[4], parts[5][:-20]])
    found = list(warc.salvage(data))
    assert [r["page_id"] for r in found if "gap" not in r] == ["0", "1", "3", "4"]
    gaps = [(r["offset"], r["length"]) for r in found if "gap" in r]
    start = len(parts[0]) + len(parts[1])
    assert gaps[0] == (start, len(parts[2])) and gaps[1][1] == 4 and gaps[2][0] + gaps[2][1] == len(data)
    assert list(warc.salvage(b"")) == []


def made_up_record(i, label, size=400):
    """A response of ``size`` bytes, with a digest labelled by ``label(payload)``."""
    body = (f"page {i} " * size).encode()[:size]
    return warc.record(f"u{i}", str(i), None, body, size, "DIGEST").replace(b"sha256:DIGEST", label(body).encode())


def test_digests_are_checked_by_their_own_label():
    labels = [lambda b: "sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode(), lambda b: "md5:" + hashlib.md5(b).hexdigest(),
              lambda b: "SHA-256:" + hashlib.sha256(b).hexdigest().upper(), lambda b: "blake9:abc"]
    parts = [made_up_record(i, label) for i, label in enumerate(labels)]
    assert [r.get("page_id") for r in warc.salvage(b"".join(parts))] == ["0", "1", "2", "3"]
    changed = [p.replace(b"page ", b"pale ", 1) for p in parts]  # damaged on purpose
    assert [r["page_id"] for r in warc.salvage(b"".join(changed)) if "gap" not in r] == ["3"]


def sha256(body):
    return "sha256:" + hashlib.sha256(body).hexdigest()


def test_damage_at_the_start_of_an_archive_hides_nothing():
    """The archives are damaged on purpose."""
    noise = np.random.default_rng(4).integers(0, 256, 100_000, np.uint8).tobytes().replace(warc.MEMBER, b"")
    packed = noise + b"".join(gzip.compress(made_up_record(i, sha256), mtime=0) for i in range(3))
    found = list(warc.salvage(packed))
    assert [r.get("page_id") for r in found] == [None, "0", "1", "2"] and (found[0]["offset"], found[0]["length"]) == (0, len(noise))
    file = gzip.compress(b"a page that is a gzip file", mtime=0)
    first = warc.record("u", "9", None, file, len(file), hashlib.sha256(file).hexdigest())
    found = list(warc.salvage(b"?" + first[1:] + made_up_record(1, sha256) + made_up_record(2, sha256)))
    assert [r.get("page_id") for r in found] == [None, "1", "2"] and found[0]["length"] == len(first)


@pytest.mark.parametrize("level", [0, 6])
def test_archives_in_one_stream_keep_the_records_before_the_damage(level):
    """The archives are cut off and changed on purpose."""
    parts = [made_up_record(i, sha256, 50_000) for i in range(6)]
    stream = gzip.compress(b"".join(parts), level, mtime=0)
    for data in (stream[:-30], stream[:-8] + b"\0" * 8):
        found = list(warc.salvage(data))
        whole = [r["page_id"] for r in found if "gap" not in r]
        assert whole == [str(i) for i in range(len(whole))] and len(whole) >= 5
        assert len(whole) == 6 or found[-1]["offset"] + found[-1]["length"] == len(data) and "gap" in found[-1]
    after = gzip.compress(made_up_record(7, sha256), mtime=0)
    assert [r["page_id"] for r in warc.salvage(stream[:-30] + after) if "gap" not in r][-1] == "7"


def test_pipeline_stages_keep_the_columns(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny)
    assert out.columns == docs.columns + ["shard", "slot"] and out.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), tiny).count() == 0


def test_leaks_are_the_same_however_many_blocks_the_items_fill(spark):
    items = spark.createDataFrame([(i, " ".join(f"q{i}x{k}" for k in range(12))) for i in range(9)], "item_id int, text string")
    texts = [None, "", "plain words alone"] + [" ".join(f"q{i}x{k}" for i in pair for k in range(12)) for pair in [(0, 1), (2, 8), (3, 3), (0, 1)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [{r.row.doc_id: sorted(x.item_id for x in r.leaks) for r in decontaminate.find_leaks(docs, items, block=n).collect()} for n in (100, 2)]
    assert found[0] == found[1] == {0: [], 1: [], 2: [], 3: ["0", "1"], 4: ["2", "8"], 5: ["3"], 6: ["0", "1"]}
