"""Person-title links and title-level views of the bulk dumps.

The dumps list a person's known-for titles as comma-separated text. The
bridge normalises that into ``(nconst, tconst)`` rows; the filmography joins
the bridge to the person and title dumps. Popular titles appear in a large
share of all lists, so joins on ``tconst`` see a few very hot keys: the
person join runs first (keys spread evenly), aggregations run before joins
wherever the result allows, and adaptive execution splits the skewed side of
the remaining sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import DUMP_NULL, dump_null, is_missing, normalise_name
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables


def known_for_entries(name_basics: DataFrame, keep_missing: bool = False) -> DataFrame:
    """``(nconst, tconst)`` for every distinct comma-separated entry of a person's list, as written.

    Entries are de-duplicated within each row; since ``nconst`` is unique in the
    person dump, that makes the pairs distinct without a shuffle. A missing list
    (``\\N`` or NULL) gives no rows, or one NULL row with ``keep_missing``.
    """
    lst = F.when(~is_missing("knownForTitles"), F.col("knownForTitles"))
    explode = F.explode_outer if keep_missing else F.explode
    return name_basics.select("nconst", explode(F.array_distinct(F.split(lst, ","))).alias("tconst"))


def person_title_bridge(name_basics: DataFrame, unique_people: bool = True) -> DataFrame:
    """One row per distinct ``(nconst, tconst)``; a person without a list keeps one NULL row.

    With ``unique_people`` (the person dump has one row per ``nconst``) no shuffle
    is needed; otherwise repeated person rows are collapsed with a ``distinct``.
    """
    entries = known_for_entries(name_basics, keep_missing=True)
    return entries if unique_people else entries.distinct()


def filmography(bridge: DataFrame, name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Each person's known-for titles with the person's and title's names; dangling ids vanish."""
    people = name_basics.select("nconst", dump_null("primaryName").alias("primaryName"))
    titles = title_basics.select("tconst", dump_null("primaryTitle").alias("primaryTitle"),
                                 dump_null("titleType").alias("titleType"))
    return (bridge.where(F.col("tconst").isNotNull())
            .join(people, "nconst")
            .join(titles, "tconst")
            .select("nconst", "primaryName", "tconst", "primaryTitle", "titleType"))


def person_title_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_title_bridge(Tables(spark, folder).name_basics)


def filmography_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge and the filmography, save both as tables, return the saved filmography."""
    t = Tables(spark, folder)
    out = work_dir(spark, "filmography")
    bridge = save_table(person_title_bridge(t.name_basics), f"{out}/bridge")
    return save_table(filmography(bridge, t.name_basics, t.title_basics), f"{out}/name_and_titles")


def most_known_titles(name_basics: DataFrame, title_basics: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles most people are known for, ranked by people, then ``tconst``.

    People are counted per title before the join, so the join sees one row per
    title however hot it is; the ranking is a top-k, not a full sort.
    """
    counts = (known_for_entries(name_basics)
              .groupBy("tconst").agg(F.count("*").alias("people")))
    titles = title_basics.select("tconst", dump_null("primaryTitle").alias("primaryTitle"))
    top = (counts.join(titles, "tconst")
           .orderBy(F.desc("people"), F.asc("tconst")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("people"), F.asc("tconst")))
    return top.select(rank.cast("int").alias("rank"), "tconst", "primaryTitle", "people")


def most_known_titles_job(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return most_known_titles(t.name_basics, t.title_basics, k)


def orphan_title_refs(name_basics: DataFrame, title_basics: DataFrame, title_akas: DataFrame,
                      title_episode: DataFrame) -> DataFrame:
    """References to titles that have no title row, counted per source and title."""
    known = (known_for_entries(name_basics)
             .groupBy("tconst").agg(F.count("*").alias("n_refs"))
             .select(F.lit("known_for").alias("source"), "tconst", "n_refs"))
    akas = (title_akas.groupBy(F.col("titleId").alias("tconst")).agg(F.count("*").alias("n_refs"))
            .select(F.lit("aka").alias("source"), "tconst", "n_refs"))
    parents = (title_episode.groupBy(F.col("parentTconst").alias("tconst"))
               .agg(F.count("*").alias("n_refs"))
               .select(F.lit("episode_parent").alias("source"), "tconst", "n_refs"))
    refs = known.unionByName(akas).unionByName(parents)
    return refs.join(title_basics.select("tconst"), "tconst", "left_anti") \
        .select("source", "tconst", "n_refs")


def orphan_title_refs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_title_refs(t.name_basics, t.title_basics, t.title_akas, t.title_episode)


def series_episode_counts(title_episode: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Episodes, distinct numbered seasons and unnumbered episodes per series."""
    season = F.when(~is_missing("seasonNumber"), F.col("seasonNumber"))
    counts = title_episode.groupBy("parentTconst").agg(
        F.count("*").alias("episodes"),
        F.countDistinct(season).alias("seasons"),
        F.count_if(is_missing("seasonNumber")).alias("unnumbered"),
    )
    names = title_basics.select(F.col("tconst").alias("parentTconst"),
                                dump_null("primaryTitle").alias("primaryTitle"))
    return counts.join(names, "parentTconst", "left") \
        .select("parentTconst", "primaryTitle", "episodes", "seasons", "unnumbered")


def series_episode_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return series_episode_counts(t.title_episode, t.title_basics)


def title_name_index(title_basics: DataFrame, title_akas: DataFrame) -> DataFrame:
    """Every title by every normalised name form, with the number of raw forms behind it."""
    forms = (title_basics.select("tconst", F.col("primaryTitle").alias("form"))
             .unionByName(title_basics.select("tconst", F.col("originalTitle").alias("form")))
             .unionByName(title_akas.select(F.col("titleId").alias("tconst"),
                                            F.col("title").alias("form"))))
    forms = forms.where(~is_missing("form")).withColumn("name_norm", normalise_name("form"))
    return (forms.where(F.col("name_norm") != "")
            .groupBy("name_norm", "tconst").agg(F.countDistinct("form").alias("n_forms")))


def title_name_index_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return title_name_index(t.title_basics, t.title_akas)


PERSON_TITLE_BRIDGE_SQL = rf"""
SELECT DISTINCT nconst,
       CASE WHEN knownForTitles = '{DUMP_NULL}' OR knownForTitles IS NULL THEN NULL ELSE e END AS tconst
FROM name_basics,
     unnest(CASE WHEN knownForTitles = '{DUMP_NULL}' OR knownForTitles IS NULL THEN [NULL]
                 ELSE string_split(knownForTitles, ',') END) AS u(e)
"""

FILMOGRAPHY_SQL = rf"""
WITH bridge AS (
  SELECT DISTINCT nconst, e AS tconst
  FROM name_basics, unnest(string_split(knownForTitles, ',')) AS u(e)
  WHERE knownForTitles <> '{DUMP_NULL}'
)
SELECT b.nconst, NULLIF(n.primaryName, '{DUMP_NULL}') AS primaryName, b.tconst,
       NULLIF(t.primaryTitle, '{DUMP_NULL}') AS primaryTitle, NULLIF(t.titleType, '{DUMP_NULL}') AS titleType
FROM bridge b JOIN name_basics n ON n.nconst = b.nconst JOIN title_basics t ON t.tconst = b.tconst
"""

MOST_KNOWN_TITLES_SQL = rf"""
WITH pairs AS (
  SELECT DISTINCT nconst, e AS tconst
  FROM name_basics, unnest(string_split(knownForTitles, ',')) AS u(e)
  WHERE knownForTitles <> '{DUMP_NULL}'
), counts AS (
  SELECT p.tconst, NULLIF(t.primaryTitle, '{DUMP_NULL}') AS primaryTitle, count(*) AS people
  FROM pairs p JOIN title_basics t ON t.tconst = p.tconst GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY people DESC, tconst COLLATE "C") AS INTEGER) AS rank,
       tconst, primaryTitle, people
FROM counts ORDER BY people DESC, tconst COLLATE "C" LIMIT 100
"""

ORPHAN_TITLE_REFS_SQL = rf"""
WITH refs AS (
  SELECT 'known_for' AS source, tconst, count(*) AS n_refs FROM (
    SELECT DISTINCT nconst, e AS tconst
    FROM name_basics, unnest(string_split(knownForTitles, ',')) AS u(e)
    WHERE knownForTitles <> '{DUMP_NULL}') GROUP BY tconst
  UNION ALL SELECT 'aka', titleId, count(*) FROM title_akas GROUP BY titleId
  UNION ALL SELECT 'episode_parent', parentTconst, count(*) FROM title_episode GROUP BY parentTconst
)
SELECT source, tconst, n_refs FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)
"""

SERIES_EPISODE_COUNTS_SQL = rf"""
SELECT e.parentTconst, NULLIF(t.primaryTitle, '{DUMP_NULL}') AS primaryTitle, e.episodes, e.seasons, e.unnumbered
FROM (SELECT parentTconst, count(*) AS episodes,
             count(DISTINCT CASE WHEN seasonNumber <> '{DUMP_NULL}' THEN seasonNumber END) AS seasons,
             count(*) FILTER (WHERE seasonNumber = '{DUMP_NULL}' OR seasonNumber IS NULL) AS unnumbered
      FROM title_episode GROUP BY parentTconst) e
LEFT JOIN title_basics t ON t.tconst = e.parentTconst
"""

TITLE_NAME_INDEX_SQL = rf"""
WITH forms AS (
  SELECT tconst, primaryTitle AS form FROM title_basics
  UNION ALL SELECT tconst, originalTitle FROM title_basics
  UNION ALL SELECT titleId, title FROM title_akas
), normed AS (
  SELECT tconst, form,
         lower(regexp_replace(regexp_replace(form, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_norm
  FROM forms WHERE form IS NOT NULL AND form <> '{DUMP_NULL}'
)
SELECT name_norm, tconst, count(DISTINCT form) AS n_forms FROM normed WHERE name_norm <> '' GROUP BY 1, 2
"""
