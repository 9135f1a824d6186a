"""Health of the landed responses table.

Responses land once per fetch, sometimes twice (same ``response_id``), and
one key can hold a large share of all rows when a provider keeps failing.
These jobs validate every response, measure repeated fetches and failures,
and watch daily status counts. All of them are grouped aggregations whose
partial (map-side) step absorbs the hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.payloads import is_json_object
from marquee.functions.text import url_path_stem, utc_date
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables

JSON_PROVIDERS = ["ratings", "search", "catalog"]


def blank(body: str | Column) -> Column:
    """True for a NULL body or one that is only white space."""
    b = F.col(body) if isinstance(body, str) else body
    return b.isNull() | b.rlike(r"^\s*\z")


def has_record(provider: Column, body: Column) -> Column:
    """Whether a JSON body carries the provider's record: ratings Title and imdbID, an
    integer search resultCount, a catalogue id."""
    title = F.get_json_object(body, "$.Title")
    imdb = F.get_json_object(body, "$.imdbID")
    count = F.from_json(body, "resultCount long")["resultCount"]
    cat_id = F.get_json_object(body, "$.id")
    return (F.when(provider == "ratings", title.isNotNull() & imdb.isNotNull())
            .when(provider == "search", count.isNotNull())
            .when(provider == "catalog", cat_id.isNotNull())
            .otherwise(F.lit(True)))


def reason() -> Column:
    """Why a response can't be used: status, empty, bad_json, no_record or redirect; ok if it can."""
    p, b = F.col("provider"), F.col("body")
    return (F.when(F.col("status") != 200, "status")
            .when(blank(b), "empty")
            .when(p.isin(JSON_PROVIDERS) & ~is_json_object(b), "bad_json")
            .when(p.isin(JSON_PROVIDERS) & ~has_record(p, b), "no_record")
            .when((p == "boxoffice") & (url_path_stem("url") != F.col("key")), "redirect")
            .otherwise("ok"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """One reason per distinct response."""
    return responses.select("response_id", "provider", "key", reason().alias("reason")).distinct()


def quarantined(responses: DataFrame) -> DataFrame:
    """The distinct unusable responses with their reason. Bodies of usable ones are read but never shuffled."""
    return responses.withColumn("reason", reason()).where(F.col("reason") != "ok").distinct()


def response_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every response and save those that are not ``ok`` to a quarantine table."""
    t = Tables(spark, folder)
    out = work_dir(spark, "response_validation")
    checked = save_table(validate_responses(t.responses), f"{out}/checked")
    save_table(quarantined(t.responses), f"{out}/quarantine")
    return checked


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """Per provider key fetched more than once: landings, distinct responses, distinct bodies."""
    agg = responses.groupBy("provider", "key").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("response_id").alias("n_responses"),
        # Digests stand for the bodies, which so stay out of the shuffle.
        (F.countDistinct(F.sha2("body", 256)) + F.max(F.col("body").isNull().cast("long"))).alias("n_bodies"),
    )
    return agg.where(F.col("n_rows") > 1)


def duplicate_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_responses(Tables(spark, folder).responses)


def persistent_failures(responses: DataFrame) -> DataFrame:
    """Keys with no status-200 response at all, with attempts, last status and time span."""
    agg = responses.groupBy("provider", "key").agg(
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
        F.countDistinct("response_id").alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("_last"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return agg.where(F.col("_ok") == 0).select(
        "provider", "key", "attempts", F.col("_last.status").alias("last_status"),
        "first_at", "last_at")


def persistent_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return persistent_failures(Tables(spark, folder).responses)


def provider_daily_status(responses: DataFrame) -> DataFrame:
    """Distinct responses per provider, UTC day and status."""
    return (responses.groupBy("provider", utc_date("fetched_at").alias("day"), "status")
            .agg(F.countDistinct("response_id").alias("responses")))


def provider_daily_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return provider_daily_status(Tables(spark, folder).responses)


def approx_distinct_keys(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per provider and success flag (HyperLogLog++, relative error ``rsd``)."""
    return (responses.groupBy("provider", (F.col("status") == 200).alias("ok"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys_estimate")))


def approx_distinct_keys_per_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per provider and success flag over the whole landing table."""
    return approx_distinct_keys(Tables(spark, folder).responses)


RESPONSE_VALIDATION_SQL = r"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses),
s AS (
  SELECT *, regexp_extract(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', ''),
                           '[?#].*$', ''), '([^/]+)/*$', 1) AS seg,
         CASE WHEN json_valid(body) THEN body END AS jb
  FROM r
)
SELECT response_id, provider, key,
  CASE WHEN status <> 200 THEN 'status'
       WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
       WHEN provider IN ('ratings', 'search', 'catalog')
            AND NOT coalesce(json_type(jb) = 'OBJECT', false) THEN 'bad_json'
       WHEN provider = 'ratings' AND (coalesce(json_type(jb, '$.Title'), 'NULL') = 'NULL'
            OR coalesce(json_type(jb, '$.imdbID'), 'NULL') = 'NULL') THEN 'no_record'
       WHEN provider = 'search' AND coalesce(json_type(jb, '$.resultCount') NOT IN ('UBIGINT', 'BIGINT'), true)
            THEN 'no_record'
       WHEN provider = 'catalog' AND coalesce(json_type(jb, '$.id'), 'NULL') = 'NULL' THEN 'no_record'
       WHEN provider = 'boxoffice' AND regexp_replace(seg, '(.)\.[^.]*$', '\1') <> key THEN 'redirect'
       ELSE 'ok' END AS reason
FROM s
"""

DUPLICATE_RESPONSES_SQL = """
SELECT provider, key, count(*) AS n_rows, count(DISTINCT response_id) AS n_responses,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_bodies
FROM responses GROUP BY provider, key HAVING count(*) > 1
"""

PERSISTENT_FAILURES_SQL = """
SELECT provider, key, count(DISTINCT response_id) AS attempts,
       arg_max_null(status, (fetched_at, response_id)) AS last_status,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM responses GROUP BY provider, key HAVING max(CASE WHEN status = 200 THEN 1 ELSE 0 END) = 0
"""

PROVIDER_DAILY_STATUS_SQL = """
SELECT provider, CAST(fetched_at AS DATE) AS day, status, count(DISTINCT response_id) AS responses
FROM responses GROUP BY 1, 2, 3
"""
