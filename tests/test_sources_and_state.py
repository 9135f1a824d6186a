"""Dump and subset files, recipes, and the append-only state store."""

import os

from pyspark.sql import functions as F

from marquee.plans.recipes import recipe_records
from marquee.sources.dumps import scan_dump, scan_tsv_subset, write_tsv_subset
from marquee.sources.state import StateStore, load_state


def test_dump_reads_with_quoting_off(spark, scratch):
    path = os.path.join(scratch, "title.basics.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("tconst\tprimaryTitle\tstartYear\n")
        f.write('tt1\t"Open Quote\t1994\n')
        f.write("tt2\tNA\t\\N\n")
    rows = scan_dump(spark, path).orderBy("tconst").collect()
    assert [tuple(r) for r in rows] == [("tt1", '"Open Quote', "1994"), ("tt2", "NA", None)]


def test_subset_round_trip_keeps_awkward_values(spark, scratch):
    long_name = "Ö" * 350
    rows = [("nm1", '"lone', "  blanks  "), ("nm2", 'doubled "" quotes', "\\N"),
            ("nm3", "東京物語", long_name), ("nm4", "", "x"), ("nm5", "two\nlines\r\nand\rmore", "\n"),
            ("nm6", 'a "quoted\nbreak"\t', "\r\n end")]
    df = spark.createDataFrame(rows, "nconst string, a string, b string")
    write_tsv_subset(df, os.path.join(scratch, "people"))
    back = {r.nconst: (r.a, r.b) for r in scan_tsv_subset(spark, os.path.join(scratch, "people")).collect()}
    assert back == {"nm1": ('"lone', "  blanks  "), "nm2": ('doubled "" quotes', None),
                    "nm3": ("東京物語", long_name), "nm4": ("", "x"), "nm5": ("two\nlines\r\nand\rmore", "\n"),
                    "nm6": ('a "quoted\nbreak"\t', "\r\n end")}


def test_recipes_split_and_quarantine(spark):
    # Invented recipe lines: padded fields, a blank line, bad id, bad JSON, a '|' inside JSON.
    lines = [(1, '  7  |  Soup  | [{"title": "leek", "quantity": "1 kg"}]'),
             (2, "   "),
             (3, ' x1 | Bad id | []'),
             (4, ' 9 | Cut | [{"title": "salt", "quan'),
             (5, ' 10 | Pipe | [{"title": "a|b"}]'),
             (6, 'no separators'),
             (7, ' 11 | After | [{"title": "salt"}] junk'),
             (8, ' 12 | Two | [{"title": "salt"}], []'),
             (9, ' 13 | Object | {"title": "salt"}'),
             (10, ' 14 | Element | [{"title": "salt"}, 5]')]
    good, bad = recipe_records(spark.createDataFrame(lines, "line_no long, line string"))
    g = {r.line_no: r for r in good.collect()}
    assert set(g) == {1, 5}
    assert (g[1].recipe_id, g[1].recipe_name) == (7, "  Soup  ")
    assert [tuple(i) for i in g[1].ingredients] == [("leek", "1 kg")]
    assert [tuple(i) for i in g[5].ingredients] == [("a|b", None)]
    assert {r.line_no: r.reason for r in bad.collect()} == {
        3: "id", 4: "json", 6: "split", 7: "json", 8: "json", 9: "json", 10: "json"}


def test_state_load_empty_provider(spark, sf001):
    from marquee.sources.tables import Tables
    st = load_state(Tables(spark, sf001).saved_state, "nobody")
    assert st.count() == 0
    assert st.columns == ["provider", "key", "captured", "record"]


def test_state_store_appends_and_logs_batches(spark, scratch):
    base = spark.createDataFrame([("search", "tt1", 1, "{}"), ("search", None, None, "{}")],
                                 "provider string, key string, captured_ms long, record string")
    store = StateStore(spark, base, os.path.join(scratch, "state"))
    rows = spark.createDataFrame([("search", "tt2", 5, "{}")],
                                 "provider string, key string, captured_ms long, record string")
    store.append_batch(rows, "search", "run-1", 0)
    store.append_batch(rows.limit(0), "search", "run-1", 1, empty=True)
    assert store.saved_batches("search", "run-1") == {0, 1}
    assert {r.key for r in store.held_keys("search").collect()} == {"tt1", "tt2"}
    assert store.read("search").where(F.col("key").isNull()).count() == 1


def test_file_readers(spark, scratch):
    import gzip
    import json

    from marquee.functions.payloads import EXPORT_SCHEMA
    from marquee.operators.reshape import project_rename
    from marquee.plans.dumps import coerce_integer_columns
    from marquee.sources.files import (newest_snapshot_path, scan_json_lines, scan_lines,
                                       scan_seed_list)
    for name, ids in [("movie_ids_12_01_2025.json.gz", [1]), ("movie_ids_03_15_2026.json.gz", [2, 3])]:
        with gzip.open(os.path.join(scratch, name), "wt") as f:
            for i in ids:
                f.write(json.dumps({"id": i, "original_title": f"T{i}"}) + "\n")
    newest = newest_snapshot_path(spark, scratch)
    assert newest.endswith("movie_ids_03_15_2026.json.gz")
    assert sorted(r.id for r in scan_json_lines(spark, newest, EXPORT_SCHEMA).collect()) == [2, 3]
    seeds = os.path.join(scratch, "wanted.json")
    with open(seeds, "w") as f:
        json.dump([{"tconst": "tt1"}, {"tconst": "tt2"}], f)
    assert [r.wanted_value for r in scan_seed_list(spark, seeds).collect()] == ["tt1", "tt2"]
    text = os.path.join(scratch, "lines.txt")
    with open(text, "w") as f:
        f.write("a|b\nc|d\n")
    assert [r.line for r in scan_lines(spark, text).orderBy("line_no").collect()] == ["a|b", "c|d"]
    df = spark.createDataFrame([("1", "x", "\\N"), ("2", "y", "7")], "a string, b string, c string")
    assert coerce_integer_columns(df).dtypes == [("a", "bigint"), ("b", "string"), ("c", "bigint")]
    assert project_rename(df, drop=["b"], rename={"a": "id", "zz": "q"}).columns == ["id", "c"]


def test_incremental_compaction_equals_full(spark, sf001):
    """Responses land in two parts at random, so many of the second part are older than the first's."""
    from marquee.plans.state import compact_into, state_version
    from marquee.sources.tables import Tables
    t = Tables(spark, sf001)
    late = F.xxhash64("response_id") % 2 == 0
    full = sorted(tuple(r) for r in state_version(t.saved_state, t.responses).collect())
    step = compact_into(state_version(t.saved_state, t.responses.where(~late)), t.responses.where(late))
    assert sorted(tuple(r) for r in step.collect()) == full
    again = compact_into(state_version(t.saved_state, t.responses), t.responses)
    assert sorted(tuple(r) for r in again.collect()) == full


def test_utc_dates_ignore_the_session_zone(spark):
    from marquee.functions.text import utc_date
    df = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (0L), (86399L), (86400L), (-1L) AS v(s)")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        days = [str(r[0]) for r in df.select(utc_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]


def test_text_after_a_json_object_is_rejected(spark):
    from marquee.functions.payloads import is_json_object
    bodies = ['{"a": 1}', ' {"a": {"b": []}} \n', '{}', '{"a": 1} junk', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '[{"a": 1}]', '1', '', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(is_json_object("body")).collect()] == [True] * 3 + [False] * 7


def test_one_malformed_element_costs_only_itself(spark):
    from marquee.functions.payloads import RATINGS_SCHEMA, SEARCH_SCHEMA, parse
    from marquee.plans.search import hit_rows
    good = '{"Source": "A", "Value": "7/10"}'
    df = spark.createDataFrame([(f'{{"Title": "t", "Ratings": [{good}, "x", 3, null]}}', '{"resultCount": 2, "results": [5, {"trackName": "n", "trackId": 7}]}')], "r string, s string")
    ratings = df.select(F.explode(parse("r", RATINGS_SCHEMA)["Ratings"]).alias("p")).where("p.Source IS NOT NULL").collect()
    assert [tuple(r.p) for r in ratings] == [("A", "7/10")]
    hits = df.select(parse("s", SEARCH_SCHEMA).alias("rec")).select(F.inline(hit_rows(F.col("rec")))).collect()
    assert [(h.hit, h.trackName, h.trackId) for h in hits] == [(0, None, None), (1, "n", 7)]


def test_malformed_parts_of_an_answer_leave_the_rest(spark):
    from marquee.functions.payloads import RATINGS_SCHEMA, parse
    # Made-up answers: a rating that is no object, ratings that are no list, text after the object.
    bodies = ['{"Title": "a", "Ratings": ["bad", {"Source": "s", "Value": "1"}]}', '{"Title": "a", "Ratings": 5}',
              '{"Title": "a", "Year": {"n": 1}, "Ratings": [{"Source": "s"}]}', '{"Title": "a"}]', '{"Title": "a"}]x}', 'null', "[]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse("body", RATINGS_SCHEMA).alias("r"))
    got = [r.r and (r.r.Title, r.r.Year, r.r.Ratings and [tuple(x) for x in r.r.Ratings]) for r in df.collect()]
    assert got == [("a", None, [(None, None), ("s", "1")]), ("a", None, None), ("a", '{"n":1}', [("s", None)]), None, None, None, None]


def test_old_rating_columns_are_replaced_and_unrated_titles_stay(spark):
    from marquee.plans.ratings import replace_rating_columns
    df = spark.createDataFrame([("tt1", "90%", "old", [("Film Ledger", "7"), ("Film Ledger", "8")]), ("tt2", "80%", "old", None)],
                               "imdbID string, Rating_CriticCircle string, Rating_Gone string, r array<struct<Source: string, Value: string>>")
    out = replace_rating_columns(df, "r", ["Critic Circle", "Film Ledger"])
    assert out.columns == ["imdbID", "Rating_CriticCircle", "Rating_FilmLedger"]
    assert sorted(map(tuple, out.collect())) == [("tt1", None, "8"), ("tt2", None, None)]


def test_history_of_export_files_saves_whether_the_due_one_is_there(spark, scratch):
    import datetime as dt
    import glob
    import gzip
    import json

    from marquee.plans.catalog import popularity_history_of_files
    from marquee.session import checkpoint_root
    for name, popularity in [("movie_ids_12_01_2025.json.gz", 2.0), ("movie_ids_03_15_2026.json.gz", 5.0)]:
        with gzip.open(os.path.join(scratch, name), "wt") as f:
            f.write(json.dumps({"id": 7, "original_title": "T", "popularity": popularity}) + "\n")
    before = set(glob.glob(f"{checkpoint_root(spark)}/marquee/popularity-*"))
    for day, present in [(dt.date(2026, 3, 16), True), (dt.date(2026, 3, 15), False)]:
        row = popularity_history_of_files(spark, scratch, day).first()
        assert (row.id, row.exports, row.change, row.listed) == (7, 2, 3.0, True)
        new = set(glob.glob(f"{checkpoint_root(spark)}/marquee/popularity-*")) - before
        before |= new
        assert spark.read.parquet(f"{new.pop()}/expected_export").first().present == present
