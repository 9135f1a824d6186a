"""Bridge, filmography, selection and matching on small hand-made dumps."""

from pyspark.sql import functions as F

from marquee.operators.matching import contains_any
from marquee.plans.catalog import title_catalog_candidates
from marquee.plans.pending import candidates, pending_keys
from marquee.plans.subset import cut_dumps, select_people
from marquee.plans.titles import filmography, most_known_titles, person_title_bridge

# Invented people and titles, including a repeated entry, a missing list and odd titles.
PEOPLE = [("nm1", "Ada Vale", "\\N", "\\N", "actor", "tt1,tt2,tt1"),
          ("nm2", "Bo Reed", "1950", "\\N", "\\N", "tt12,tt9"),
          ("nm3", "Cy Moss", "\\N", "\\N", "\\N", "\\N"),
          ("nm4", "Di Lark", "\\N", "\\N", "\\N", "tt123")]
PEOPLE_SCHEMA = ("nconst string, primaryName string, birthYear string, deathYear string, "
                 "primaryProfession string, knownForTitles string")
TITLES = [("tt1", "movie", "Harbour"), ("tt2", "tvSeries", "NA"), ("tt12", "movie", "Harbour"),
          ("tt123", "movie", '"Open Quote')]


def people(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)


def titles(spark):
    return spark.createDataFrame(TITLES, "tconst string, titleType string, primaryTitle string")


def wanted(spark, rows):
    return spark.createDataFrame(rows, "wanted_kind string, wanted_value string")


def test_bridge_keeps_missing_list_and_collapses_repeats(spark):
    rows = {tuple(r) for r in person_title_bridge(people(spark)).collect()}
    assert rows == {("nm1", "tt1"), ("nm1", "tt2"), ("nm2", "tt12"), ("nm2", "tt9"),
                    ("nm3", None), ("nm4", "tt123")}


def test_filmography_drops_dangling_ids(spark):
    p = people(spark)
    rows = filmography(person_title_bridge(p), p, titles(spark)).collect()
    assert sorted((r.nconst, r.tconst) for r in rows) == [
        ("nm1", "tt1"), ("nm1", "tt2"), ("nm2", "tt12"), ("nm4", "tt123")]
    assert {r.primaryTitle for r in rows} == {"Harbour", "NA", '"Open Quote'}


def test_selection_substring_and_exact(spark):
    w = wanted(spark, [("name", "Ada Vale"), ("name", "Cy Moss"), ("title", "tt12"),
                       ("title", "tt12")])
    loose = {r.nconst for r in select_people(people(spark), w).collect()}
    exact = {r.nconst for r in select_people(people(spark), w, exact=True).collect()}
    assert loose == {"nm1", "nm2", "nm4"}
    assert exact == {"nm1", "nm2"}


def test_selection_without_wanted_titles_keeps_names(spark):
    w = wanted(spark, [("name", "Bo Reed")])
    assert {r.nconst for r in select_people(people(spark), w).collect()} == {"nm2"}


def test_substring_match_both_ways_agree(spark):
    p = people(spark)
    w = spark.createDataFrame([("tt12",), ("tt9",), ("t2,",), ("zz",)], "value string")
    small = {r.nconst for r in contains_any(p, "nconst", "knownForTitles", w, "value").collect()}
    hashed = {r.nconst for r in contains_any(p, "nconst", "knownForTitles", w, "value",
                                             broadcast_limit=0).collect()}
    assert small == hashed == {"nm1", "nm2", "nm4"}


def test_cut_is_one_hop_and_checks_key(spark):
    p = people(spark).where(F.col("nconst") == "nm2")
    cuts = cut_dumps(p, {"title_basics": titles(spark)})
    assert {r.tconst for r in cuts["title_basics"].collect()} == {"tt12"}
    bad = spark.createDataFrame([("x",)], "other string")
    try:
        cut_dumps(p, {"title_basics": bad})
        raise AssertionError("a dump without its key column must fail")
    except ValueError:
        pass


def test_catalogue_candidates_fan_out_once(spark):
    # Invented export lines: two ids share a title, one line is truncated.
    lines = [("movie_ids_03_15_2026.json.gz", 1, '{"id": 10, "original_title": "Harbour"}'),
             ("movie_ids_03_15_2026.json.gz", 2, '{"id": 11, "original_title": "Harbour"}'),
             ("movie_ids_03_15_2026.json.gz", 3, '{"id": 12, "original_title": "Harb'),
             ("movie_ids_12_01_2025.json.gz", 1, '{"id": 13, "original_title": "NA"}')]
    ex = spark.createDataFrame(lines, "export_file string, line_no long, line string")
    rows = {tuple(r) for r in title_catalog_candidates(titles(spark), ex).collect()}
    assert rows == {("Harbour", 10), ("Harbour", 11)}
    keyed = {tuple(r) for r in title_catalog_candidates(titles(spark), ex, keep_key=True).collect()}
    assert keyed == {("tt1", "Harbour", 10), ("tt1", "Harbour", 11),
                     ("tt12", "Harbour", 10), ("tt12", "Harbour", 11)}


def test_pending_ignores_null_state_keys(spark):
    ex = spark.createDataFrame([], "export_file string, line_no long, line string")
    held = spark.createDataFrame([("search", "tt1"), ("search", None)], "provider string, key string")
    got = {r.key for r in pending_keys(candidates(titles(spark), ex), held)
           .where(F.col("provider") == "search").collect()}
    assert got == {"tt12", "tt123"}


def test_most_known_titles_ranks_by_people_then_id(spark):
    rows = most_known_titles(people(spark), titles(spark), k=2).collect()
    assert [(r["rank"], r.tconst) for r in rows] == [(1, "tt1"), (2, "tt12")]
