"""Titles matched to catalogue records, and the facts on which the providers disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import digits_to_long
from marquee.plans.catalog import CATALOG_PAYLOAD_FLAT_SQL, TITLE_CATALOG_CANDIDATES_SQL
from marquee.plans.catalog import catalog_payload_flat, title_catalog_candidates
from marquee.plans.ratings import latest_usable_ratings, ratings_fields
from marquee.sources.tables import Tables


def title_id_crosswalk(title_basics: DataFrame, candidates: DataFrame, records: DataFrame) -> DataFrame:
    """One catalogue id per movie at most, and the method that found it.

    A catalogue record that names the movie decides (``record``). Otherwise a name
    match counts only when nothing else could claim it (``name``): one id for the
    name, one name for the id, one title of that name, and no record that ties the
    id to a title. ``candidates`` holds distinct ``(primaryTitle, id)``.
    """
    named = records.where(F.col("imdb_id").isNotNull())
    by_record = named.groupBy(F.col("imdb_id").alias("tconst")) \
        .agg(F.min("key").alias("record_id"), F.lit(True).alias("recorded"))
    names = candidates.groupBy("primaryTitle").agg(F.count("*").alias("candidates"), F.min("id").alias("id"))
    single_ids = candidates.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") == 1)
    single_titles = title_basics.groupBy("primaryTitle").agg(F.count("*").alias("n")).where(F.col("n") == 1)
    matched = (names.where(F.col("candidates") == 1)
               .join(single_ids, "id", "left_semi")
               .join(single_titles, "primaryTitle", "left_semi")
               .join(named.select(F.col("key").alias("id")), "id", "left_anti")
               .select("primaryTitle", F.col("id").alias("name_id")))
    movies = title_basics.where(F.col("titleType") == "movie").select("tconst", "primaryTitle")
    j = (movies.join(by_record, "tconst", "left").join(names.drop("id"), "primaryTitle", "left")
         .join(matched, "primaryTitle", "left"))
    method = (F.when(F.col("recorded"), "record").when(F.col("name_id").isNotNull(), "name")
              .when(F.col("candidates").isNotNull(), "ambiguous").otherwise("none"))
    return j.select("tconst", F.when(F.col("recorded"), F.col("record_id")).otherwise(F.col("name_id")).alias("catalog_id"),
                    method.alias("method"), F.coalesce("candidates", F.lit(0)).alias("candidates"))


def title_id_crosswalk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie with its catalogue id, by record or by an unambiguous name."""
    t = Tables(spark, folder)
    return title_id_crosswalk(t.title_basics, title_catalog_candidates(t.title_basics, t.catalog_exports),
                              catalog_payload_flat(t.responses))


def provider_fact_conflicts(title_basics: DataFrame, responses: DataFrame) -> DataFrame:
    """Titles whose year or runtime differs between the dump, the ratings answers and the catalogue."""
    minutes = F.regexp_extract("r.Runtime", r"^([0-9]+) min\z", 1)
    ratings = latest_usable_ratings(responses, ratings_fields("Year", "Runtime")).select(
        F.col("key").alias("tconst"), digits_to_long("r.Year").alias("ratings_year"),
        digits_to_long(minutes).alias("ratings_runtime"))
    record = F.min_by(F.struct("release_date", "runtime"), "key")
    catalog = catalog_payload_flat(responses).groupBy(F.col("imdb_id").alias("tconst")).agg(record.alias("c")).select(
        "tconst", digits_to_long(F.substring("c.release_date", 1, 4)).alias("catalog_year"),
        F.col("c.runtime").alias("catalog_runtime"))

    def fact(name: str, dump_column: str) -> Column:
        return F.struct(F.lit(name).alias("field"), digits_to_long(dump_column).alias("dump_value"),
                        F.col(f"ratings_{name}").alias("ratings_value"), F.col(f"catalog_{name}").alias("catalog_value"))

    facts = (title_basics.select("tconst", "startYear", "runtimeMinutes")
             .join(ratings, "tconst", "left").join(catalog, "tconst", "left")
             .select("tconst", F.inline(F.array(fact("year", "startYear"), fact("runtime", "runtimeMinutes")))))
    values = ["dump_value", "ratings_value", "catalog_value"]
    return facts.withColumn("spread", F.greatest(*values) - F.least(*values)).where(F.col("spread") > 0)


def provider_fact_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return provider_fact_conflicts(t.title_basics, t.responses)


TITLE_ID_CROSSWALK_SQL = f"""
WITH r AS (SELECT * FROM ({CATALOG_PAYLOAD_FLAT_SQL}) WHERE imdb_id IS NOT NULL),
c AS ({TITLE_CATALOG_CANDIDATES_SQL}),
m AS (SELECT * FROM title_basics WHERE titleType = 'movie'),
f AS (SELECT m.tconst, m.primaryTitle, (SELECT min(key) FROM r WHERE imdb_id = m.tconst) AS record_id,
             (SELECT count(*) FROM c WHERE c.primaryTitle = m.primaryTitle) AS candidates,
             (SELECT min(id) FROM c WHERE c.primaryTitle = m.primaryTitle) AS id,
             (SELECT count(*) FROM title_basics t WHERE t.primaryTitle = m.primaryTitle) AS titles FROM m),
g AS (SELECT *, candidates = 1 AND titles = 1 AND id NOT IN (SELECT key FROM r WHERE key IS NOT NULL)
             AND (SELECT count(*) FROM c WHERE c.id = f.id) = 1 AS sure FROM f)
SELECT tconst, CASE WHEN record_id IS NOT NULL THEN record_id WHEN sure THEN id END AS catalog_id,
       CASE WHEN record_id IS NOT NULL THEN 'record' WHEN sure THEN 'name' WHEN candidates > 0 THEN 'ambiguous'
            ELSE 'none' END AS method, candidates
FROM g
"""

PROVIDER_FACT_CONFLICTS_SQL = f"""
WITH l AS (SELECT key, arg_max_null(status, (fetched_at, response_id)) AS status,
                  arg_max_null(body, (fetched_at, response_id)) AS body
           FROM responses WHERE provider = 'ratings' GROUP BY key),
u AS (SELECT key, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
r AS (SELECT key AS tconst, b->>'Year' AS y, b->>'Runtime' AS m FROM u
      WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
c AS (SELECT * FROM ({CATALOG_PAYLOAD_FLAT_SQL}) WHERE imdb_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY key) = 1),
j AS (SELECT t.tconst, t.startYear, t.runtimeMinutes, r.y, r.m, c.release_date, c.runtime
      FROM title_basics t LEFT JOIN r USING (tconst) LEFT JOIN c ON c.imdb_id = t.tconst),
f AS (SELECT tconst, 'year' AS field, startYear AS d, y AS r, left(release_date, 4) AS c FROM j
      UNION ALL
      SELECT tconst, 'runtime', runtimeMinutes, CASE WHEN m LIKE '% min' THEN left(m, len(m) - 4) END, CAST(runtime AS VARCHAR)
      FROM j),
v AS (SELECT tconst, field, CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS dump_value,
             CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS BIGINT) END AS ratings_value,
             CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS catalog_value FROM f)
SELECT *, greatest(dump_value, ratings_value, catalog_value) - least(dump_value, ratings_value, catalog_value) AS spread
FROM v WHERE spread > 0
"""
