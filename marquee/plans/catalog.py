"""Catalogue exports and catalogue id matching.

The catalogue publishes dated exports of its ids, one JSON object per line.
Jobs pick the newest export by the date in its file name, match catalogue ids
to titles by exact name, compare consecutive exports, and flatten the landed
detail payloads of matched ids.

Name matching fans out (many titles share a name, many ids share a title), so
both sides are de-duplicated before they meet: the match is a semi-join of
distinct ``(original_title, id)`` pairs against distinct title names.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.payloads import CATALOG_SCHEMA, EXPORT_SCHEMA, records
from marquee.functions.text import DUMP_NULL, export_date, snapshot_name
from marquee.operators.latest import newest_answers
from marquee.session import work_dir
from marquee.sources.files import export_lines_of_files
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables

log = logging.getLogger(__name__)


def export_lines(catalog_exports: DataFrame) -> DataFrame:
    """Lines that parse as JSON objects with an integer id, with their export's date."""
    return (catalog_exports.select("export_file", "line_no", records("line", EXPORT_SCHEMA, "id").alias("r"))
            .select("export_file", "line_no", export_date("export_file").alias("export_day"),
                    "r.id", "r.original_title", "r.adult", "r.popularity", "r.video"))


def newest_export(catalog_exports: DataFrame) -> DataFrame:
    """Lines of the export whose file name carries the latest date; other exports are dropped."""
    # File names are read first, so that only the newest export's lines are scanned and parsed.
    names = catalog_exports.select("export_file", export_date("export_file").alias("day")).distinct()
    newest = names.groupBy("day").agg(F.collect_list("export_file").alias("files")) \
        .where(F.col("day").isNotNull()).orderBy(F.desc("day")).first()
    return export_lines(catalog_exports.where(F.col("export_file").isin(newest.files if newest else [])))


def catalog_snapshot_pick_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest dated catalogue export's lines, read with the export schema."""
    return newest_export(Tables(spark, folder).catalog_exports) \
        .select("export_file", "id", "original_title", "adult", "popularity", "video")


def title_catalog_candidates(title_basics: DataFrame, catalog_exports: DataFrame,
                             keep_key: bool = False) -> DataFrame:
    """Distinct ``(primaryTitle, id)`` where the id's original title equals the title name exactly.

    With ``keep_key`` the matched title's ``tconst`` is kept too, one row per
    ``(tconst, primaryTitle, id)``; that output multiplies titles sharing a name
    by ids sharing it, as name matching does.
    """
    ids = (newest_export(catalog_exports).where(F.col("original_title").isNotNull())
           .select(F.col("original_title").alias("primaryTitle"), "id").distinct())
    titles = title_basics.where(F.col("primaryTitle") != DUMP_NULL)
    if keep_key:
        keyed = titles.select("tconst", F.col("primaryTitle").alias("name")).distinct()
        return ids.join(keyed, ids["primaryTitle"] == keyed["name"]) \
            .select("tconst", "primaryTitle", "id")
    names = titles.select(F.col("primaryTitle").alias("name")).distinct()
    return ids.join(names, ids["primaryTitle"] == names["name"], "left_semi")


def title_catalog_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return title_catalog_candidates(t.title_basics, t.catalog_exports)


def ambiguous_title_matches(title_basics: DataFrame, catalog_exports: DataFrame) -> DataFrame:
    """Names whose title rows times candidate ids is 2 or more."""
    ids = (title_catalog_candidates(title_basics, catalog_exports)
           .groupBy("primaryTitle").agg(F.count("*").alias("n_ids")))
    titles = title_basics.groupBy("primaryTitle").agg(F.count("*").alias("n_titles"))
    return (ids.join(titles, "primaryTitle")
            .select("primaryTitle", "n_titles", "n_ids",
                    (F.col("n_titles") * F.col("n_ids")).alias("pairs"))
            .where(F.col("pairs") >= 2))


def ambiguous_title_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ambiguous_title_matches(t.title_basics, t.catalog_exports)


def catalog_match_conflicts(title_basics: DataFrame, catalog_exports: DataFrame) -> DataFrame:
    """Catalogue ids whose name match reaches titles of more than one type or start year.

    Such matches need a second key (type or year) before they can be trusted. Titles are
    summarised per name first, so the join sees one row per name however common it is.
    """
    per_name = (title_basics.where(F.col("primaryTitle") != DUMP_NULL)
                .groupBy("primaryTitle").agg(
                    F.count("*").alias("n_titles"),
                    F.countDistinct("titleType").alias("n_types"),
                    F.countDistinct(F.when(F.col("startYear") != DUMP_NULL, F.col("startYear")))
                    .alias("n_years")))
    return (title_catalog_candidates(title_basics, catalog_exports).join(per_name, "primaryTitle")
            .where((F.col("n_types") > 1) | (F.col("n_years") > 1))
            .select("id", "primaryTitle", "n_titles", "n_types", "n_years"))


def catalog_match_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog_match_conflicts(t.title_basics, t.catalog_exports)


def catalog_export_diff(catalog_exports: DataFrame) -> DataFrame:
    """Ids added, removed or retitled in each export against the one before it by date."""
    lines = export_lines(catalog_exports)
    titles = lines.groupBy("export_file", "export_day", "id") \
        .agg(F.max("original_title").alias("title"))
    # The export sequence is one row per export file.
    exports = catalog_exports.select("export_file", export_date("export_file").alias("export_day")).distinct() \
        .where(F.col("export_day").isNotNull())
    exports = exports.withColumn("seq", F.row_number().over(Window.orderBy("export_day", "export_file")))
    numbered = titles.join(F.broadcast(exports.select("export_file", "seq")), "export_file")
    newer = numbered.select("seq", "id", F.col("title").alias("new_title"), F.lit(True).alias("_in_new"))
    older = numbered.select((F.col("seq") + 1).alias("seq"), "id", F.col("title").alias("old_title"),
                            F.lit(True).alias("_in_old"))
    pairs = newer.join(older, ["seq", "id"], "full_outer")
    pairs = pairs.join(F.broadcast(exports.where(F.col("seq") > 1).select("seq", "export_file")), "seq")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_title").eqNullSafe(F.col("new_title")), "retitled"))
    return (pairs.select("export_file", "id", change.alias("change"), "old_title", "new_title")
            .where(F.col("change").isNotNull()))


def catalog_export_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_export_diff(Tables(spark, folder).catalog_exports)


def popularity_history(catalog_exports: DataFrame) -> DataFrame:
    """Per catalogue id: the dates that list it, its last title, and how its popularity moved.

    Lines are first reduced to one row per id and export date, so repeated lines
    and several files of one date count once.
    """
    newest = catalog_exports.agg(F.max(export_date("export_file")).alias("day")).first().day
    days = (export_lines(catalog_exports).where(F.col("export_day").isNotNull()).groupBy("id", "export_day")
            .agg(F.max("original_title").alias("title"), F.max("popularity").alias("popularity")))
    ids = days.groupBy("id").agg(
        F.max(F.struct("export_day", "title", "popularity")).alias("last"),
        F.min(F.struct("export_day", "popularity")).alias("first"), F.count("*").alias("exports"))
    return ids.select(
        "id", F.col("last.title").alias("original_title"), F.col("first.export_day").alias("first_export"),
        F.col("last.export_day").alias("last_export"), "exports", F.col("first.popularity").alias("first_popularity"),
        F.col("last.popularity").alias("last_popularity"),
        (F.col("last.popularity") - F.col("first.popularity")).alias("change"),
        (F.col("last.export_day") == F.lit(newest)).alias("listed"))


def expected_export(catalog_exports: DataFrame, day: dt.date) -> DataFrame:
    """The name of the export that a run on ``day`` expects, dated the day before, and whether it is there."""
    name = snapshot_name(F.lit(day))
    return catalog_exports.agg(name.alias("export_file"), F.coalesce(
        F.bool_or(F.col("export_file") == name), F.lit(False)).alias("present"))


def popularity_history_of_files(spark: SparkSession, files: str, day: dt.date | None = None) -> DataFrame:
    """``popularity_history`` of a folder of export files.

    Whether the export due on ``day`` (today) is there is saved as a row beside the
    history, under ``expected_export``, and a missing one is logged as a warning.
    """
    exports, out = export_lines_of_files(spark, files), work_dir(spark, "popularity")
    due = save_table(expected_export(exports, day or dt.datetime.now(dt.timezone.utc).date()), f"{out}/expected_export").first()
    if not due.present:
        log.warning("Catalogue export %s is missing", due.export_file)
    return save_table(popularity_history(exports), f"{out}/history")


CATALOG_COLUMNS = ["key", "response_id", "imdb_id", "title", "original_title", "release_date",
                   "runtime", "budget", "revenue", "vote_average", "vote_count", "popularity",
                   "belongs_to_collection_id", "belongs_to_collection_name", "genres", "captured"]


def flatten_catalog(latest: DataFrame) -> DataFrame:
    """Typed columns of usable catalogue payloads (JSON objects with an id); others dropped."""
    return catalog_columns(latest.select("key", "response_id", "fetched_at", records("body", CATALOG_SCHEMA, "id").alias("r")))


def catalog_columns(parsed: DataFrame) -> DataFrame:
    """``flatten_catalog`` of usable payloads already parsed into ``r``."""
    return (parsed.select(F.col("key").try_cast("long").alias("key"), "response_id",
                    "r.imdb_id", "r.title", "r.original_title", "r.release_date", "r.runtime",
                    "r.budget", "r.revenue", "r.vote_average", "r.vote_count", "r.popularity",
                    F.col("r.belongs_to_collection.id").alias("belongs_to_collection_id"),
                    F.col("r.belongs_to_collection.name").alias("belongs_to_collection_name"),
                    "r.genres", F.col("fetched_at").alias("captured")))


def catalog_payload_flat(responses: DataFrame) -> DataFrame:
    """Every catalogue id's newest response, when it is a 200 with a usable body, flattened."""
    return catalog_columns(newest_answers(responses, "catalog", records("body", CATALOG_SCHEMA, "id").alias("r")))


def catalog_payload_flat_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_payload_flat(Tables(spark, folder).responses)


_EXPORT_LINES_SQL = """
SELECT export_file, line_no, strptime(regexp_extract(export_file, '([0-9]{2}_[0-9]{2}_[0-9]{4})', 1), '%m_%d_%Y') AS export_day,
       TRY_CAST(line::JSON->>'id' AS BIGINT) AS id, line::JSON->>'original_title' AS original_title,
       TRY_CAST(line::JSON->>'adult' AS BOOLEAN) AS adult, TRY_CAST(line::JSON->>'popularity' AS DOUBLE) AS popularity,
       TRY_CAST(line::JSON->>'video' AS BOOLEAN) AS video
FROM catalog_exports
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
"""

CATALOG_SNAPSHOT_PICK_SQL = f"""
WITH l AS ({_EXPORT_LINES_SQL})
SELECT export_file, id, original_title, adult, popularity, video FROM l
WHERE export_day = (SELECT max(export_day) FROM l)
"""

TITLE_CATALOG_CANDIDATES_SQL = f"""
WITH l AS ({_EXPORT_LINES_SQL}), snap AS (SELECT * FROM l WHERE export_day = (SELECT max(export_day) FROM l))
SELECT DISTINCT original_title AS primaryTitle, id FROM snap
WHERE original_title IS NOT NULL
  AND original_title IN (SELECT primaryTitle FROM title_basics WHERE primaryTitle <> '{DUMP_NULL}')
"""

AMBIGUOUS_TITLE_MATCHES_SQL = f"""
WITH c AS ({TITLE_CATALOG_CANDIDATES_SQL}),
ids AS (SELECT primaryTitle, count(*) AS n_ids FROM c GROUP BY 1),
t AS (SELECT primaryTitle, count(*) AS n_titles FROM title_basics GROUP BY 1)
SELECT ids.primaryTitle, n_titles, n_ids, n_titles * n_ids AS pairs
FROM ids JOIN t ON t.primaryTitle = ids.primaryTitle WHERE n_titles * n_ids >= 2
"""

CATALOG_EXPORT_DIFF_SQL = f"""
WITH l AS ({_EXPORT_LINES_SQL}),
t AS (SELECT export_file, export_day, id, max(original_title) AS title FROM l GROUP BY 1, 2, 3),
e AS (SELECT export_file, row_number() OVER (ORDER BY export_day, export_file) AS seq
      FROM (SELECT DISTINCT export_file, export_day FROM l)),
n AS (SELECT t.*, e.seq FROM t JOIN e USING (export_file)),
p AS (
  SELECT coalesce(a.seq, b.seq + 1) AS seq, coalesce(a.id, b.id) AS id, b.title AS old_title, a.title AS new_title,
         a.id IS NOT NULL AS in_new, b.id IS NOT NULL AS in_old
  FROM n a FULL OUTER JOIN n b ON a.seq = b.seq + 1 AND a.id = b.id
)
SELECT e.export_file, p.id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'retitled' END AS change,
       old_title, new_title
FROM p JOIN e ON e.seq = p.seq
WHERE p.seq > 1 AND (NOT in_old OR NOT in_new OR old_title IS DISTINCT FROM new_title)
"""


def _json_long(path: str) -> str:
    return (f"CASE WHEN json_type(b, '$.{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract_string(b, '$.{path}') AS BIGINT) END")


def _json_double(path: str) -> str:
    return (f"CASE WHEN json_type(b, '$.{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(b, '$.{path}') AS DOUBLE) END")


CATALOG_PAYLOAD_FLAT_SQL = f"""
WITH l AS (
  SELECT key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
         arg_max_null(status, (fetched_at, response_id)) AS status, arg_max_null(body, (fetched_at, response_id)) AS body,
         max(fetched_at) AS fetched_at
  FROM responses WHERE provider = 'catalog' GROUP BY key),
u AS (SELECT key, response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
o AS (SELECT * FROM u WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.id'), 'NULL') <> 'NULL')
SELECT TRY_CAST(key AS BIGINT) AS key, response_id, b->>'imdb_id' AS imdb_id, b->>'title' AS title,
       b->>'original_title' AS original_title, b->>'release_date' AS release_date,
       {_json_long('runtime')} AS runtime, {_json_long('budget')} AS budget, {_json_long('revenue')} AS revenue,
       {_json_double('vote_average')} AS vote_average, {_json_long('vote_count')} AS vote_count,
       {_json_double('popularity')} AS popularity,
       {_json_long('belongs_to_collection.id')} AS belongs_to_collection_id,
       json_extract_string(b, '$.belongs_to_collection.name') AS belongs_to_collection_name,
       CASE WHEN json_type(b, '$.genres') = 'ARRAY'
            THEN from_json(b->'genres', '[{{"id":"BIGINT","name":"VARCHAR"}}]') END AS genres,
       fetched_at AS captured
FROM o
"""


CATALOG_MATCH_CONFLICTS_SQL = f"""
WITH c AS ({TITLE_CATALOG_CANDIDATES_SQL}),
n AS (SELECT primaryTitle, count(*) AS n_titles, count(DISTINCT titleType) AS n_types,
             count(DISTINCT CASE WHEN startYear <> '{DUMP_NULL}' THEN startYear END) AS n_years
      FROM title_basics WHERE primaryTitle <> '{DUMP_NULL}' GROUP BY 1)
SELECT c.id, c.primaryTitle, n.n_titles, n.n_types, n.n_years FROM c JOIN n USING (primaryTitle)
WHERE n.n_types > 1 OR n.n_years > 1
"""
