"""Cutting a study subset out of the bulk dumps.

A subset starts from a list of wanted people (by name) and wanted titles.
People are kept when they carry a wanted name or are known for a wanted
title; the title dumps are then cut to those people's titles, one hop, and
saved as tab-separated files that later runs start from. ``seed_hop_closure``
grows the subset further, hop by hop, and ``credit_graph_components`` splits
all people into groups linked through shared titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import DUMP_NULL, dump_null, is_missing, strict_long
from marquee.operators.graph import connected_components, hop_closure, restart_walk
from marquee.operators.matching import contains_any
from marquee.plans.titles import known_for_entries
from marquee.session import work_dir
from marquee.sources.dumps import scan_dump, scan_tsv_subset, write_tsv_subset
from marquee.sources.files import scan_seed_list
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables

PEOPLE_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                  "knownForTitles"]


def wanted_values(wanted: DataFrame, kind: str) -> DataFrame:
    """Distinct ``wanted_value`` of one ``wanted_kind`` (``name`` or ``title``)."""
    return (wanted.where(F.col("wanted_kind") == kind)
            .select(F.col("wanted_value").alias("value")).where(F.col("value").isNotNull()).distinct())


def select_people(name_basics: DataFrame, wanted: DataFrame, exact: bool = False) -> DataFrame:
    """People with a wanted name or a wanted title, whose known-for list names some title.

    Names match exactly. Titles match as literal substrings of the list, or,
    with ``exact``, only whole comma-separated entries. A missing list fails
    both list tests.
    """
    has_titles = F.coalesce(F.when(~is_missing("knownForTitles"), F.col("knownForTitles"))
                            .contains("tt"), F.lit(False))
    base = name_basics.where(has_titles)
    names = wanted_values(wanted, "name")
    titles = wanted_values(wanted, "title")
    by_name = base.join(names, base["primaryName"] == names["value"], "left_semi").select("nconst")
    if exact:
        entries = known_for_entries(base)
        by_title = entries.join(titles, entries["tconst"] == titles["value"], "left_semi") \
            .select("nconst")
    else:
        by_title = contains_any(base, "nconst", "knownForTitles", titles, "value")
    keys = by_name.unionByName(by_title).distinct()
    return base.join(keys, "nconst", "left_semi")


def people_near_study(name_basics: DataFrame, wanted: DataFrame, restart: float = 0.15) -> DataFrame:
    """People outside the study subset by how closely shared titles tie them to it, to choose whom to add next.

    The score is the share of an endless random walk along known-for titles that
    ends at the person, when the walk keeps returning to the people of the subset.
    """
    study = select_people(name_basics, wanted, exact=True).select("nconst").distinct()
    links = known_for_entries(name_basics).where(F.col("tconst") != "")
    near = restart_walk(links, study, restart).join(study, "nconst", "left_anti")
    names = name_basics.groupBy("nconst").agg(F.min(dump_null("primaryName")).alias("primaryName"))
    return near.join(names, "nconst").select("nconst", "primaryName", "score")


def people_near_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """People outside the study subset, scored by how closely shared titles tie them to it."""
    t = Tables(spark, folder)
    return people_near_study(t.name_basics, t.wanted)


def subset_people_job(spark: SparkSession, folder: str) -> DataFrame:
    """People with a wanted name, or a wanted title inside their known-for list."""
    t = Tables(spark, folder)
    return select_people(t.name_basics, t.wanted).select(*PEOPLE_COLUMNS)


def subset_people_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """People with a wanted name, or a wanted title as a whole known-for entry."""
    t = Tables(spark, folder)
    return select_people(t.name_basics, t.wanted, exact=True).select(*PEOPLE_COLUMNS)


def study_subset(people: DataFrame, title_basics: DataFrame) -> DataFrame:
    """The chosen people joined to their known-for titles, with numbers for years and runtimes."""
    entries = known_for_entries(people).distinct()
    persons = people.select("nconst", dump_null("primaryName").alias("primaryName"),
                            strict_long("birthYear").alias("birthYear"),
                            dump_null("primaryProfession").alias("primaryProfession"))
    titles = title_basics.select(
        "tconst", *[dump_null(c).alias(c) for c in ("titleType", "primaryTitle", "originalTitle")],
        *[strict_long(c).alias(c) for c in ("startYear", "runtimeMinutes")], dump_null("genres").alias("genres"))
    return entries.join(persons, "nconst").join(titles, "tconst").select(
        "nconst", "primaryName", "birthYear", "primaryProfession", "tconst", "titleType", "primaryTitle",
        "originalTitle", "startYear", "runtimeMinutes", "genres")


def build_study_subset(spark: SparkSession, people_dump: str, titles_dump: str, seed_list: str,
                       names: DataFrame) -> DataFrame:
    """Build the study subset from downloaded files: two gzipped dumps and a JSON list of titles.

    ``names`` holds further wanted people as ``(wanted_kind, wanted_value)``. The
    chosen people are saved first, for later runs; the subset is made from them.
    """
    wanted = scan_seed_list(spark, seed_list).unionByName(names.select("wanted_kind", "wanted_value"))
    out = work_dir(spark, "study_subset")
    people = save_table(select_people(scan_dump(spark, people_dump), wanted), f"{out}/people")
    return save_table(study_subset(people, scan_dump(spark, titles_dump)), f"{out}/subset")


# The key column each title dump is cut on.
CUT_KEYS = {"title_basics": "tconst", "title_akas": "titleId", "title_episode": "parentTconst"}


def cut_dumps(people: DataFrame, dumps: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of each title dump whose key is a known-for title of ``people`` (one hop)."""
    titles = known_for_entries(people).select("tconst").distinct()
    out = {}
    for name, df in dumps.items():
        key = CUT_KEYS[name]
        if key not in df.columns:
            raise ValueError(f"dump {name} has no key column {key}")
        out[name] = df.join(titles, df[key] == titles["tconst"], "left_semi")
    return out


def cut_rows(cuts: dict[str, DataFrame]) -> DataFrame:
    """One row per kept dump row: ``(dump, tconst, row_key)``."""
    parts = []
    for name, df in cuts.items():
        key = CUT_KEYS[name]
        row_key = (F.concat(F.col("titleId"), F.lit("|"), F.col("ordering"))
                   if name == "title_akas" else F.col("tconst"))
        parts.append(df.select(F.lit(name).alias("dump"), F.col(key).alias("tconst"),
                               row_key.alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subset_cut_job(spark: SparkSession, folder: str) -> DataFrame:
    """Select people, cut the title dumps, save people and cuts as TSV, return the saved cuts."""
    t = Tables(spark, folder)
    out = work_dir(spark, "subset")
    write_tsv_subset(select_people(t.name_basics, t.wanted).select(*PEOPLE_COLUMNS), f"{out}/name_basics")
    cuts = cut_dumps(scan_tsv_subset(spark, f"{out}/name_basics"), {n: getattr(t, n) for n in CUT_KEYS})
    saved = {}
    for name, df in cuts.items():
        write_tsv_subset(df, f"{out}/{name}")
        saved[name] = scan_tsv_subset(spark, f"{out}/{name}")
    return cut_rows(saved)


def subset_tsv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the selected people as TSV and read them back; ``\\N`` comes back as NULL."""
    t = Tables(spark, folder)
    path = work_dir(spark, "subset_people") + "/name_basics"
    write_tsv_subset(select_people(t.name_basics, t.wanted).select(*PEOPLE_COLUMNS), path)
    return scan_tsv_subset(spark, path).select(*PEOPLE_COLUMNS)


def seed_hop_closure(name_basics: DataFrame, wanted: DataFrame, max_hops: int = 3) -> DataFrame:
    """People reached from the exactly matched wanted people through shared titles."""
    seeds = select_people(name_basics, wanted, exact=True).select("nconst")
    links = known_for_entries(name_basics)
    return hop_closure(links, seeds, max_hops).select("nconst", F.col("hop").cast("int"))


def seed_hop_closure_job(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return seed_hop_closure(t.name_basics, t.wanted, max_hops)


def credit_graph_components(name_basics: DataFrame) -> DataFrame:
    """Each person's component (its smallest ``nconst``) and size, linking people via titles.

    People and titles share one node space: a ``p`` prefix marks people and a
    ``t`` prefix titles, so in binary order every person sorts before every
    title and each component's minimum is its smallest person.
    """
    links = known_for_entries(name_basics)
    edges = links.select(F.concat(F.lit("p"), "nconst").alias("src"),
                         F.concat(F.lit("t"), "tconst").alias("dst"))
    labels = connected_components(edges)
    people = name_basics.select("nconst").distinct()
    person_labels = (labels.where(F.col("node").startswith("p"))
                     .select(F.expr("substring(node, 2)").alias("nconst"),
                             F.expr("substring(component, 2)").alias("component")))
    assigned = people.join(person_labels, "nconst", "left") \
        .select("nconst", F.coalesce("component", "nconst").alias("component"))
    sizes = assigned.groupBy("component").agg(F.count("*").alias("size"))
    return assigned.join(sizes, "component").select("nconst", "component", "size")


def credit_graph_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_graph_components(Tables(spark, folder).name_basics)


SUBSET_PEOPLE_SQL = rf"""
SELECT n.nconst, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession, n.knownForTitles
FROM name_basics n
WHERE n.knownForTitles <> '{DUMP_NULL}' AND contains(n.knownForTitles, 'tt')
  AND (n.primaryName IN (SELECT wanted_value FROM wanted WHERE wanted_kind = 'name')
       OR EXISTS (SELECT 1 FROM wanted w WHERE w.wanted_kind = 'title'
                  AND contains(n.knownForTitles, w.wanted_value)))
"""

SUBSET_PEOPLE_EXACT_SQL = rf"""
SELECT n.nconst, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession, n.knownForTitles
FROM name_basics n
WHERE n.knownForTitles <> '{DUMP_NULL}' AND contains(n.knownForTitles, 'tt')
  AND (n.primaryName IN (SELECT wanted_value FROM wanted WHERE wanted_kind = 'name')
       OR EXISTS (SELECT 1 FROM wanted w WHERE w.wanted_kind = 'title'
                  AND list_contains(string_split(n.knownForTitles, ','), w.wanted_value)))
"""

SUBSET_CUT_SQL = rf"""
WITH people AS ({SUBSET_PEOPLE_SQL}),
titles AS (SELECT DISTINCT e AS tconst FROM people, unnest(string_split(knownForTitles, ',')) AS u(e))
SELECT 'title_basics' AS dump, tconst, tconst AS row_key FROM title_basics WHERE tconst IN (SELECT tconst FROM titles)
UNION ALL
SELECT 'title_akas', titleId, titleId || '|' || ordering FROM title_akas WHERE titleId IN (SELECT tconst FROM titles)
UNION ALL
SELECT 'title_episode', parentTconst, tconst FROM title_episode WHERE parentTconst IN (SELECT tconst FROM titles)
"""

SUBSET_TSV_ROUND_TRIP_SQL = rf"""
SELECT nconst, NULLIF(primaryName, '{DUMP_NULL}') AS primaryName, NULLIF(birthYear, '{DUMP_NULL}') AS birthYear,
       NULLIF(deathYear, '{DUMP_NULL}') AS deathYear, NULLIF(primaryProfession, '{DUMP_NULL}') AS primaryProfession,
       NULLIF(knownForTitles, '{DUMP_NULL}') AS knownForTitles
FROM ({SUBSET_PEOPLE_SQL})
"""
