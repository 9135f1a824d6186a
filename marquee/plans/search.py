"""Store searches: hits per movie and title-match flags.

A search answer is ``{resultCount, results}``. A key's newest usable answer
gives one row per hit, or a single ``not found`` row when the search found
nothing, so that the key counts as done. Both shapes come from one
``inline`` over an array built per row, without a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.payloads import SEARCH_SCHEMA, records
from marquee.functions.text import trim_space
from marquee.operators.latest import newest_answers
from marquee.sources.tables import Tables

NOT_FOUND = "not found"


def hit_rows(rec: Column) -> Column:
    """Array of ``struct(hit, trackName, trackId, artistName, trackPrice, releaseDate)`` rows
    of a parsed answer: its hits, a single not-found row, or none."""
    hits = F.transform(rec["results"], lambda x, i: F.struct(
        i.cast("int").alias("hit"), x["trackName"].alias("trackName"),
        x["trackId"].alias("trackId"), x["artistName"].alias("artistName"),
        x["trackPrice"].alias("trackPrice"), x["releaseDate"].alias("releaseDate")))
    none = F.array(F.struct(
        F.lit(None).cast("int").alias("hit"), F.lit(NOT_FOUND).alias("trackName"),
        F.lit(None).cast("long").alias("trackId"), F.lit(None).cast("string").alias("artistName"),
        F.lit(None).cast("double").alias("trackPrice"), F.lit(None).cast("string").alias("releaseDate")))
    count = rec["resultCount"]
    return F.when(count > 0, hits).when(count == 0, none)


def search_hits(answers: DataFrame) -> DataFrame:
    """Rows of answers ``(key, response_id, url, fetched_at, body)``: one per hit or not-found."""
    return hits_of(answers.select("key", "response_id", "url", "fetched_at", records("body", SEARCH_SCHEMA, "resultCount").alias("r")))


def hits_of(parsed: DataFrame) -> DataFrame:
    """``search_hits`` of usable answers already parsed into ``r``."""
    return parsed.select("key", "response_id", "url", "fetched_at", F.inline(hit_rows(F.col("r"))))


def latest_search_answers(responses: DataFrame) -> DataFrame:
    """Each search key's newest response when it is a usable 200, parsed into ``r``."""
    return newest_answers(responses, "search", records("body", SEARCH_SCHEMA, "resultCount").alias("r"))


def search_hits_flat(responses: DataFrame) -> DataFrame:
    hits = hits_of(latest_search_answers(responses))
    return hits.select(F.col("key").alias("tconst"), "hit", "trackName", "trackId", "artistName",
                       "trackPrice", "releaseDate", F.col("url").alias("search"), "fetched_at")


def search_hits_flat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's newest usable store search as one row per hit or a not-found row."""
    return search_hits_flat(Tables(spark, folder).responses)


def loose(c: str | Column) -> Column:
    """Text trimmed of white space and lower-cased, for loose title comparison."""
    return F.lower(trim_space(c))


def strong_match_flags(hits: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per searched movie: hit count and whether any hit's name matches exactly or loosely."""
    titles = title_basics.select("tconst", "primaryTitle")
    j = hits.join(titles, "tconst")
    return j.groupBy("tconst").agg(
        F.count("hit").alias("n_hits"),
        F.coalesce(F.bool_or(F.col("trackName") == F.col("primaryTitle")), F.lit(False)).alias("strong"),
        F.coalesce(F.bool_or(loose("trackName") == loose("primaryTitle")), F.lit(False)).alias("loose"))


def strong_match_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return strong_match_flags(search_hits_flat(t.responses), t.title_basics)


SEARCH_HITS_FLAT_SQL = """
WITH l AS (
  SELECT key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
         arg_max_null(status, (fetched_at, response_id)) AS status, arg_max_null(url, (fetched_at, response_id)) AS url,
         arg_max_null(body, (fetched_at, response_id)) AS body, max(fetched_at) AS fetched_at
  FROM responses WHERE provider = 'search' GROUP BY key),
u AS (SELECT key, url, fetched_at, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
o AS (SELECT key, url, fetched_at, b, TRY_CAST(b->>'resultCount' AS BIGINT) AS rc FROM u
      WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.resultCount') IN ('UBIGINT', 'BIGINT')),
h AS (SELECT key, url, fetched_at,
             unnest(from_json(b->'results', '[{"trackName":"VARCHAR","trackId":"BIGINT","artistName":"VARCHAR","trackPrice":"DOUBLE","releaseDate":"VARCHAR"}]')) AS x,
             generate_subscripts(from_json(b->'results', '["JSON"]'), 1) - 1 AS hit
      FROM o WHERE rc > 0)
SELECT key AS tconst, CAST(hit AS INTEGER) AS hit, x.trackName, x.trackId, x.artistName, x.trackPrice,
       x.releaseDate, url AS search, fetched_at FROM h
UNION ALL
SELECT key, NULL, 'not found', NULL, NULL, NULL, NULL, url, fetched_at FROM o WHERE rc = 0
"""

STRONG_MATCH_FLAGS_SQL = f"""
WITH h AS ({SEARCH_HITS_FLAT_SQL})
SELECT h.tconst, count(hit) AS n_hits,
       coalesce(bool_or(trackName = t.primaryTitle), false) AS strong,
       coalesce(bool_or(lower(regexp_replace(trackName, '^\\s+|\\s+$', '', 'g'))
                        = lower(regexp_replace(t.primaryTitle, '^\\s+|\\s+$', '', 'g'))), false) AS loose
FROM h JOIN title_basics t ON t.tconst = h.tconst GROUP BY h.tconst
"""
