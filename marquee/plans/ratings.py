"""Ratings answers: detail records, rating pairs, the wide ratings table.

A ratings answer is a JSON object of 24 text fields plus a list of
``{Source, Value}`` ratings. Answers are stored unpivoted; the per-source
rating columns are derived on read, either by pivoting the long pairs or, for
one saved row, straight from its array with higher-order functions (no
explode, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.payloads import (DEFAULT_RATING_SOURCES, RATINGS_SCHEMA,
                                        RATINGS_TEXT_FIELDS, records)
from marquee.functions.text import rating_column, usd_to_long, utc_date
from marquee.operators.latest import newest_answers
from marquee.operators.profile import profile_columns
from marquee.operators.timeline import carried, time_bucket
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables


def answer(text: str, schema: T.StructType = RATINGS_SCHEMA) -> F.Column:
    """A usable ratings answer, one with a Title and an imdbID, as a row's ``r``; other texts give no row."""
    return records(text, schema, "Title", "imdbID").alias("r")


def usable_ratings(latest: DataFrame) -> DataFrame:
    """Parsed ratings answers with a non-NULL Title and imdbID: ``key, response_id, fetched_at, r``."""
    return latest.select("key", "response_id", "fetched_at", answer("body"))


def ratings_fields(*names: str) -> T.StructType:
    """Schema of the named fields of a ratings answer, besides its Title and imdbID."""
    return T.StructType([f for f in RATINGS_SCHEMA.fields if f.name in {"Title", "imdbID", *names}])


def latest_usable_ratings(responses: DataFrame, schema: T.StructType = RATINGS_SCHEMA) -> DataFrame:
    """Each ratings key's newest response, when it is a 200 with a usable answer: its fields in ``r``."""
    return newest_answers(responses, "ratings", answer("body", schema)) \
        .select("key", "response_id", "fetched_at", "r")


def ratings_pairs(responses: DataFrame) -> DataFrame:
    """``(imdbID, Source, Value)`` of the newest usable answers; a repeated source keeps the
    greatest Value."""
    return pairs_of(latest_usable_ratings(responses, ratings_fields("Ratings")))


def pairs_of(usable: DataFrame) -> DataFrame:
    """Rating pairs of parsed usable answers (``r`` as from ``usable_ratings``)."""
    pairs = (usable
             .select(F.col("r.imdbID").alias("imdbID"), F.explode("r.Ratings").alias("p"))
             .select("imdbID", "p.Source", "p.Value")
             .where(F.col("Source").isNotNull() & F.col("Value").isNotNull()))
    return pairs.groupBy("imdbID", "Source").agg(F.max("Value").alias("Value"))


def ratings_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_pairs(Tables(spark, folder).responses)


def pivot_ratings(pairs: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """One row per imdbID with a ``Rating_<source>`` text column per listed source."""
    sources = sources or DEFAULT_RATING_SOURCES
    wide = pairs.groupBy("imdbID").pivot("Source", sources).agg(F.max("Value"))
    return wide.select("imdbID", *[F.col(f"`{s}`").alias(rating_column(s)) for s in sources])


def ratings_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title with a text column per rating source."""
    return pivot_ratings(ratings_pairs(Tables(spark, folder).responses))


def drop_columns_like(df: DataFrame, fragment: str) -> DataFrame:
    """Drop every column whose name contains ``fragment``."""
    return df.drop(*[c for c in df.columns if fragment in c])


def replace_rating_columns(titles: DataFrame, ratings: str, sources: list[str] | None = None) -> DataFrame:
    """Swap a table's old ``Rating_`` columns for those of its ``ratings`` array; unrated titles get NULLs."""
    new = [rating_of(F.col(ratings), s).alias(rating_column(s)) for s in sources or DEFAULT_RATING_SOURCES]
    return drop_columns_like(titles, "Rating_").select("*", *new).drop(ratings)


def rating_of(ratings: F.Column, source: str) -> F.Column:
    """The greatest Value of ``source`` in a ratings array, or NULL."""
    return F.array_max(F.transform(F.filter(ratings, lambda x: x["Source"] == source),
                                   lambda x: x["Value"]))


def ratings_wide_read(saved_state: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """The analysis-ready ratings table from saved state, newest capture per imdbID."""
    sources = sources or DEFAULT_RATING_SOURCES
    rows = (saved_state.where(F.col("provider") == "ratings").distinct()
            .select("captured_ms", "record", answer("record")))
    best = rows.groupBy(F.col("r.imdbID").alias("imdbID")).agg(
        F.max(F.struct("captured_ms", "record", "r")).alias("w"))
    return best.select(
        "imdbID", F.col("w.r.Title").alias("Title"), F.col("w.r.Year").alias("Year"),
        usd_to_long("w.r.BoxOffice").alias("BoxOffice"),
        *[rating_of(F.col("w.r.Ratings"), s).alias(rating_column(s)) for s in sources],
        F.timestamp_millis("w.captured_ms").alias("captured"))


def all_answers(saved_state: DataFrame, responses: DataFrame) -> DataFrame:
    """Every usable saved or landed ratings answer: ``imdbID``, ``captured``, the tie-breakers of equal times, and ``r``.

    At equal times a landed answer beats a saved one, then the greatest response
    id or record text decides.
    """
    schema = ratings_fields("Year", "BoxOffice", "Ratings")
    saved = (saved_state.where(F.col("provider") == "ratings")
             .select(F.timestamp_millis("captured_ms").alias("captured"), F.lit(0).alias("rank"),
                     F.lit(None).cast("long").alias("response_id"), F.col("record").alias("text"), answer("record", schema)))
    # The id decides between landed answers, so their text needn't be carried.
    landed = (responses.where((F.col("provider") == "ratings") & (F.col("status") == 200))
              .select(F.col("fetched_at").alias("captured"), F.lit(1).alias("rank"), "response_id",
                      F.lit(None).cast("string").alias("text"), answer("body", schema)))
    return saved.unionByName(landed).withColumn("imdbID", F.col("r.imdbID"))


def refreshed_ratings(saved_state: DataFrame, responses: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """The ratings table over saved and landed answers: each title's newest usable answer, alone."""
    best = all_answers(saved_state, responses).groupBy("imdbID").agg(
        F.max(F.struct("captured", "rank", "response_id", "text", "r")).alias("w"))
    titles = best.select("imdbID", F.col("w.r.Title").alias("Title"), F.col("w.r.Year").alias("Year"),
                         usd_to_long("w.r.BoxOffice").alias("BoxOffice"), F.col("w.r.Ratings").alias("ratings"),
                         F.col("w.captured").alias("captured"))
    table = replace_rating_columns(titles, "ratings", sources)
    return table.select(*[c for c in table.columns if c != "captured"], "captured")


def ratings_table_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ratings table after a refresh as a new table, beside the state it was read from."""
    t = Tables(spark, folder)
    return save_table(refreshed_ratings(t.saved_state, t.responses), work_dir(spark, "ratings_table") + "/ratings")


def ratings_history(saved_state: DataFrame, responses: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Every version of each title's ratings answer, with the span of time it held.

    Answers in a row with the same values are one version. Of answers with equal
    times one counts, as in ``refreshed_ratings``; those without a time are the oldest.
    """
    sources = sources or DEFAULT_RATING_SOURCES
    values = F.struct(F.col("r.Title").alias("Title"), F.col("r.Year").alias("Year"), usd_to_long("r.BoxOffice").alias("BoxOffice"),
                      *[rating_of(F.col("r.Ratings"), s).alias(rating_column(s)) for s in sources])
    rows = (all_answers(saved_state, responses).select("imdbID", "captured", "rank", "response_id", "text", values.alias("v"))
            .groupBy("imdbID", "captured").agg(F.max(F.struct("rank", "response_id", "text", "v"))["v"].alias("v"))
            .withColumn("month", time_bucket("captured", "month")))
    rows = carried(rows, ["imdbID"], "month", ["captured"], F.col("v"), "before")
    new = F.when(~F.col("before").eqNullSafe(F.col("v")), F.struct("captured"))
    spans = carried(rows, ["imdbID"], "month", ["captured"], new, "since", own=True) \
        .groupBy("imdbID", "since").agg(F.min("v").alias("v"), F.count("*").alias("answers"))
    order = Window.partitionBy("imdbID").orderBy("since")
    return spans.select("imdbID", F.row_number().over(order).cast("long").alias("version"), "v.*",
                        F.col("since.captured").alias("valid_from"), F.lead("since.captured").over(order).alias("valid_to"), "answers")


def ratings_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save every version of each title's ratings answer as a new table, beside the state it was read from."""
    t = Tables(spark, folder)
    return save_table(ratings_history(t.saved_state, t.responses), work_dir(spark, "ratings_history") + "/versions")


def ratings_wide_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_wide_read(Tables(spark, folder).saved_state)


def rating_source_drift(responses: DataFrame) -> DataFrame:
    """Per UTC month and rating source: usable answers carrying the source, and their share of
    that month's usable answers, to see sources appear and vanish."""
    answers = (responses.where((F.col("provider") == "ratings") & (F.col("status") == 200))
               .select("response_id", F.trunc(utc_date("fetched_at"), "month").alias("month"),
                       answer("body", ratings_fields("Ratings")))
               .select("month", "response_id", F.array_distinct(
                   F.transform("r.Ratings", lambda x: x["Source"])).alias("sources"))
               .distinct())
    totals = answers.groupBy("month").agg(F.count("*").alias("_total"))
    sources = answers.select("month", F.explode("sources").alias("source")).where(F.col("source").isNotNull())
    counts = sources.groupBy("month", "source").agg(F.count("*").alias("answers"))
    return counts.join(totals, "month").select(
        "month", "source", "answers", (F.col("answers") / F.col("_total")).alias("share"))


def rating_source_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_source_drift(Tables(spark, folder).responses)


def ratings_answers(responses: DataFrame) -> DataFrame:
    """Every landed 200 ratings response whose body is a JSON object, parsed; copies stay."""
    r = responses.where((F.col("provider") == "ratings") & (F.col("status") == 200))
    return r.select("response_id", records("body", RATINGS_SCHEMA).alias("r"))


def column_profile(responses: DataFrame) -> DataFrame:
    """Semantic type of each field of the ratings answers (25 rows)."""
    fields = ratings_answers(responses).select(
        *[F.col(f"r.{f}").alias(f) for f in RATINGS_TEXT_FIELDS], F.col("r.Ratings").alias("Ratings"))
    return profile_columns(fields)


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(Tables(spark, folder).responses)


def money_text_to_long(responses: DataFrame) -> DataFrame:
    """The BoxOffice text of every ratings answer, and the whole dollars it reads as."""
    texts = ratings_answers(responses).select("response_id", F.col("r.BoxOffice").alias("BoxOffice")).distinct()
    return texts.select("response_id", "BoxOffice", usd_to_long("BoxOffice").alias("BoxOffice_usd"))


def money_text_to_long_job(spark: SparkSession, folder: str) -> DataFrame:
    return money_text_to_long(Tables(spark, folder).responses)


_LATEST_RATINGS_SQL = """
SELECT key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
       arg_max_null(status, (fetched_at, response_id)) AS status, arg_max_null(body, (fetched_at, response_id)) AS body
FROM responses WHERE provider = 'ratings' GROUP BY key
"""

RATINGS_PAIRS_SQL = f"""
WITH l AS ({_LATEST_RATINGS_SQL}),
u AS (SELECT CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
o AS (SELECT b FROM u WHERE json_type(b) = 'OBJECT'
        AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL' AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
p AS (SELECT b->>'imdbID' AS imdbID, unnest(from_json(b->'Ratings', '[{{"Source":"VARCHAR","Value":"VARCHAR"}}]')) AS x
      FROM o WHERE json_type(b, '$.Ratings') = 'ARRAY')
SELECT imdbID, x.Source AS Source, max(x.Value) AS Value FROM p
WHERE x.Source IS NOT NULL AND x.Value IS NOT NULL GROUP BY 1, 2
"""

RATINGS_PIVOT_SQL = f"""
WITH p AS ({RATINGS_PAIRS_SQL})
SELECT imdbID,
  max(Value) FILTER (WHERE Source = 'Critic Circle') AS Rating_CriticCircle,
  max(Value) FILTER (WHERE Source = 'Audience Meter') AS Rating_AudienceMeter,
  max(Value) FILTER (WHERE Source = 'Review Index') AS Rating_ReviewIndex,
  max(Value) FILTER (WHERE Source = 'Film Ledger') AS Rating_FilmLedger
FROM p GROUP BY imdbID
"""

_RATINGS_ANSWERS_SQL = """
SELECT response_id, body AS b FROM (SELECT DISTINCT ON (response_id) response_id, body FROM responses
  WHERE provider = 'ratings' AND status = 200)
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

MONEY_TEXT_TO_LONG_SQL = f"""
WITH a AS ({_RATINGS_ANSWERS_SQL}),
m AS (SELECT response_id, b->>'BoxOffice' AS BoxOffice FROM a)
SELECT response_id, BoxOffice,
  CASE WHEN regexp_full_match(regexp_replace(BoxOffice, '[$,\\-]', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(BoxOffice, '[$,\\-]', '', 'g') AS BIGINT) END AS BoxOffice_usd
FROM m
"""

_RATINGS_TABLE_SQL = """
WITH s AS ({candidates}),
v AS (SELECT captured_us, rnk, rid, record, CASE WHEN json_valid(record) THEN record END AS j FROM s),
r AS (SELECT * FROM v WHERE json_type(j) = 'OBJECT'
        AND coalesce(json_type(j, '$.Title'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.imdbID'), 'NULL') <> 'NULL'),
w AS (SELECT j->>'imdbID' AS imdbID, arg_max_null(j, (coalesce(captured_us, -9223372036854775808), rnk, rid, record)) AS j,
             arg_max_null(captured_us, (coalesce(captured_us, -9223372036854775808), rnk, rid, record)) AS captured_us
      FROM r GROUP BY 1),
x AS (SELECT *, CASE WHEN json_type(j, '$.Ratings') = 'ARRAY'
                     THEN from_json(j->'Ratings', '[{{"Source":"VARCHAR","Value":"VARCHAR"}}]') END AS ratings FROM w)
SELECT imdbID, j->>'Title' AS Title, j->>'Year' AS Year,
  CASE WHEN regexp_full_match(regexp_replace(j->>'BoxOffice', '[$,\\-]', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(j->>'BoxOffice', '[$,\\-]', '', 'g') AS BIGINT) END AS BoxOffice,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Critic Circle']) AS Rating_CriticCircle,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Audience Meter']) AS Rating_AudienceMeter,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Review Index']) AS Rating_ReviewIndex,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Film Ledger']) AS Rating_FilmLedger,
  make_timestamp(captured_us) AS captured
FROM x
"""

_SAVED_RATINGS_SQL = """SELECT DISTINCT captured_ms * 1000 AS captured_us, 0 AS rnk, 0 AS rid, record
FROM saved_state WHERE provider = 'ratings'"""

RATINGS_WIDE_READ_SQL = _RATINGS_TABLE_SQL.format(candidates=_SAVED_RATINGS_SQL)

RATINGS_TABLE_REFRESH_SQL = _RATINGS_TABLE_SQL.format(candidates=f"""{_SAVED_RATINGS_SQL} UNION ALL
SELECT epoch_us(fetched_at), 1, response_id, body FROM responses WHERE provider = 'ratings' AND status = 200""")


RATINGS_HISTORY_SQL = f"""
WITH s AS ({_SAVED_RATINGS_SQL} UNION ALL
SELECT epoch_us(fetched_at), 1, response_id, body FROM responses WHERE provider = 'ratings' AND status = 200),
v AS (SELECT captured_us, rnk, rid, record, CASE WHEN json_valid(record) THEN record END AS j FROM s),
r AS (SELECT * FROM v WHERE json_type(j) = 'OBJECT'
        AND coalesce(json_type(j, '$.Title'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.imdbID'), 'NULL') <> 'NULL'),
w AS (SELECT j->>'imdbID' AS imdbID, captured_us, arg_max_null(j, (rnk, rid, record)) AS j FROM r GROUP BY 1, 2),
x AS (SELECT *, CASE WHEN json_type(j, '$.Ratings') = 'ARRAY'
                     THEN from_json(j->'Ratings', '[{{"Source":"VARCHAR","Value":"VARCHAR"}}]') END AS ratings FROM w),
c AS (SELECT imdbID, captured_us, j->>'Title' AS Title, j->>'Year' AS Year,
  CASE WHEN regexp_full_match(regexp_replace(j->>'BoxOffice', '[$,\\-]', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(j->>'BoxOffice', '[$,\\-]', '', 'g') AS BIGINT) END AS BoxOffice,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Critic Circle']) AS Rating_CriticCircle,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Audience Meter']) AS Rating_AudienceMeter,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Review Index']) AS Rating_ReviewIndex,
  list_max([e.Value FOR e IN ratings IF e.Source = 'Film Ledger']) AS Rating_FilmLedger FROM x),
p AS (SELECT *, row(Title, Year, BoxOffice, Rating_CriticCircle, Rating_AudienceMeter, Rating_ReviewIndex, Rating_FilmLedger)::VARCHAR AS all_values FROM c),
l AS (SELECT *, lag(all_values) OVER (PARTITION BY imdbID ORDER BY captured_us NULLS FIRST) IS DISTINCT FROM all_values AS new FROM p),
n AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY imdbID ORDER BY captured_us NULLS FIRST) AS version FROM l),
g AS (SELECT imdbID, version, Title, Year, BoxOffice, Rating_CriticCircle, Rating_AudienceMeter, Rating_ReviewIndex, Rating_FilmLedger,
             CASE WHEN count(*) = count(captured_us) THEN min(captured_us) END AS since, count(*) AS answers FROM n GROUP BY ALL)
SELECT imdbID, version, Title, Year, BoxOffice, Rating_CriticCircle, Rating_AudienceMeter, Rating_ReviewIndex, Rating_FilmLedger,
       make_timestamp(since) AS valid_from, make_timestamp(lead(since) OVER (PARTITION BY imdbID ORDER BY version)) AS valid_to, answers FROM g
"""


def _column_profile_sql() -> str:
    parts = []
    for f in RATINGS_TEXT_FIELDS:
        v = f"(b->>'{f}')"
        parts.append(
            f"SELECT '{f}' AS \"column\", CASE "
            f"WHEN coalesce(bool_or(contains({v}, 'http')), false) THEN 'url' "
            f"WHEN coalesce(bool_or(regexp_full_match({v}, '\\$[0-9,]*')), false) THEN 'usd' "
            f"WHEN coalesce(bool_or(regexp_full_match({v}, '/.*\\.jpg')), false) THEN 'artwork' "
            f"ELSE 'string' END AS type FROM a")
    body = "\nUNION ALL\n".join(parts)
    return f"WITH a AS ({_RATINGS_ANSWERS_SQL})\n{body}\nUNION ALL\nSELECT 'Ratings', 'list'"


COLUMN_PROFILE_SQL = _column_profile_sql()


RATING_SOURCE_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS b
           FROM responses WHERE provider = 'ratings' AND status = 200),
a AS (SELECT response_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month, b FROM d
      WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
t AS (SELECT month, count(*) AS total FROM a GROUP BY 1),
s AS (SELECT DISTINCT month, response_id, unnest(from_json(b->'Ratings', '[{"Source":"VARCHAR"}]')).Source AS source
      FROM a WHERE json_type(b, '$.Ratings') = 'ARRAY'),
c AS (SELECT month, source, count(*) AS answers FROM s WHERE source IS NOT NULL GROUP BY 1, 2)
SELECT c.month, c.source, c.answers, c.answers / t.total AS share FROM c JOIN t USING (month)
"""
