"""Structured Streaming versions of the landing jobs.

Responses are read as a file stream from a landing folder (any number of
files, in any order, in any number of micro-batches). Each job keeps its
progress in a checkpoint folder, so a restart resumes where it stopped.

Two kinds of sink:

- Append-only outputs (de-duplicated responses, search hits) use the Parquet
  file sink, whose commit log makes every micro-batch land exactly once.
- Hourly counts save a few fields of every response the same way and count on
  read, so rows may land in any order and however late.
- Box-office pages are too large for streaming state: each micro-batch appends
  the parsed rows of its pages, and the newest page's rows are picked on read.
- Ratings, where a newer row replaces a key's older one, run a streaming
  aggregation in update mode:
  the state store holds the current row of every key, and each micro-batch
  appends the keys it changed to a change log, tagged with its batch id. The
  current table is the change log reduced to the newest row per key; that read
  is unaffected by a batch replayed after a failure, since a replay appends
  identical rows. Nothing is rewritten in place.

"Newest" is decided by event fields (``fetched_at``, then ``response_id``),
never by arrival, so late rows cannot replace newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.payloads import SEARCH_SCHEMA, records
from marquee.functions.text import hour_of, usd_to_long
from marquee.operators.timeline import carried, time_bucket
from marquee.plans import boxoffice
from marquee.plans.ratings import answer
from marquee.plans.search import hit_rows
from marquee.session import work_dir


def responses_stream(spark: SparkSession, folder: str, glob: str = "responses.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses in ``folder`` as a stream: files matching ``glob``, or the table folder of that name."""
    path = f"{folder.rstrip('/')}/{glob}"
    sample = spark.read.parquet(path)
    reader = spark.readStream.schema(sample.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if all(f"/{glob}/" in file for file in sample.inputFiles()):  # saved by Spark, maybe partitioned
        return reader.parquet(path)
    return reader.option("pathGlobFilter", glob).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _to_changelog(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


# De-duplicated landing --------------------------------------------------------------------
def dedup_responses(stream: DataFrame) -> DataFrame:
    """One row per ``response_id``; the state keeps every id seen, however far apart repeats land."""
    return stream.dropDuplicates(["response_id"])


def streaming_response_dedup(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    q = (dedup_responses(stream).writeStream.format("parquet")
         .option("path", f"{out}/responses").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{out}/responses")


# Search hits ------------------------------------------------------------------------------
def search_hit_stream(stream: DataFrame) -> DataFrame:
    """Hit rows of every distinct usable search response, once per ``response_id``."""
    s = stream.where((F.col("provider") == "search") & (F.col("status") == 200))
    s = s.select("response_id", "key", "fetched_at", records("body", SEARCH_SCHEMA, "resultCount").alias("rec"))
    s = s.dropDuplicates(["response_id"])
    return s.select("response_id", "key", "fetched_at", F.inline(hit_rows(F.col("rec")))) \
        .select("response_id", "key", "hit", "trackName", "trackId", "fetched_at")


def streaming_search_hits(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    q = (search_hit_stream(stream).writeStream.format("parquet")
         .option("path", f"{out}/hits").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{out}/hits")


# Current ratings per key ------------------------------------------------------------------
def ratings_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: each key's newest usable ratings answer."""
    r = stream.where((F.col("provider") == "ratings") & (F.col("status") == 200))
    r = r.select("key", "response_id", "fetched_at", answer("body"))
    best = F.max(F.struct(
        "fetched_at", "response_id", F.col("r.imdbID").alias("imdbID"),
        F.col("r.Title").alias("Title"), F.col("r.Year").alias("Year"),
        usd_to_long("r.BoxOffice").alias("BoxOffice_usd"),
        F.when(F.col("r.Ratings").isNull(), F.lit(0)).otherwise(F.size("r.Ratings"))
        .cast("int").alias("rating_sources")))
    return r.groupBy("key").agg(best.alias("w"))


def current_ratings(spark: SparkSession, changelog: str) -> DataFrame:
    """The ratings table: newest row per key in the change log."""
    log = spark.read.parquet(changelog)
    best = log.groupBy("key").agg(F.max("w").alias("w"))
    return best.select("key", "w.response_id", "w.imdbID", "w.Title", "w.Year", "w.BoxOffice_usd",
                       "w.rating_sources", "w.fetched_at")


def streaming_ratings_ingest(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    q = (ratings_updates(stream).writeStream.outputMode("update")
         .foreachBatch(_to_changelog(f"{out}/changes"))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return current_ratings(spark, f"{out}/changes")


# Hourly status counts ---------------------------------------------------------------------
def status_rows(stream: DataFrame) -> DataFrame:
    """What the hourly counts need of each response; no state is kept, so no row can be too late."""
    return stream.select("response_id", "provider", F.window("fetched_at", "1 hour")["start"].alias("window_start"), "status")


def current_status_windows(rows: DataFrame) -> DataFrame:
    """Distinct responses per provider, UTC hour and status."""
    return (rows.dropDuplicates(["response_id"]).groupBy("provider", "window_start", "status")
            .agg(F.count("*").alias("responses")))


def streaming_provider_status_windows(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    q = (status_rows(stream).writeStream.format("parquet")
         .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return current_status_windows(spark.read.parquet(f"{out}/rows"))


# Unanswered failures ----------------------------------------------------------------------
def unanswered_failures(responses: DataFrame, wait: str = "24 hours") -> DataFrame:
    """Failed responses whose key has no success within ``wait``, once that time has passed.

    Time is that of the newest response. Each failure is compared with the first
    success after it alone, so a key with very many failures costs no more than others.
    """
    now = responses.agg(F.max("fetched_at").alias("now"))
    rows = responses.select("response_id", "provider", "key", "status", "fetched_at", (F.col("status") == 200).alias("ok")) \
        .dropDuplicates(["response_id"]).withColumn("day", time_bucket("fetched_at", "day"))
    # At equal times a success stands after the failures, as it answers them.
    success = F.when(F.col("ok"), F.struct("fetched_at"))
    due = F.col("fetched_at") + F.expr(f"INTERVAL {wait}")
    failures = carried(rows, ["provider", "key"], "day", ["fetched_at", "ok"], success, "answer", back=False).where(~F.col("ok")) \
        .withColumn("due_at", due).where(F.col("answer").isNull() | (F.col("answer.fetched_at") > F.col("due_at")))
    return failures.join(F.broadcast(now), F.col("due_at") <= F.col("now")) \
        .select("response_id", "provider", "key", "status", F.col("fetched_at").alias("failed_at"), "due_at")


def streaming_unanswered_failures(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Keep what alerts need of each response; they are worked out on reading, so that a late success withdraws one."""
    q = (stream.select("response_id", "provider", "key", "status", "fetched_at").writeStream.format("parquet")
         .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return unanswered_failures(spark.read.parquet(f"{out}/rows"))


# Box-office pages -------------------------------------------------------------------------
def _parse_landed_pages(path: str):
    """Append the rows of each key's newest 200 page of a batch, with the page they come from."""
    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where(F.col("status") == 200)
        pages = boxoffice.latest_page_index(landed)
        rows = boxoffice.page_parse(pages, boxoffice.parsed_rows(boxoffice.latest_pages(landed)),
                                    hour_of("fetched_at"))
        version = pages.select(F.col("key").alias("tconst"), F.struct("fetched_at", "response_id")
                               .alias("page"))
        rows.join(version, "tconst").withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").parquet(path)
    return write


def current_box_office(spark: SparkSession, changelog: str) -> DataFrame:
    """Rows of each movie's newest parsed page in the change log."""
    log = spark.read.parquet(changelog)
    newest = log.groupBy("tconst").agg(F.max("page").alias("page"))
    return (log.join(newest, ["tconst", "page"], "left_semi")
            .select(*boxoffice.PAGE_PARSE_COLUMNS).distinct())


def streaming_box_office_pages(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    # No page is kept in streaming state: the newest one is picked when the rows are read.
    q = (stream.writeStream.foreachBatch(_parse_landed_pages(f"{out}/changes"))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return current_box_office(spark, f"{out}/changes")


# Jobs over a landing folder ---------------------------------------------------------------
def streaming_response_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses with repeated landings dropped as they stream in."""
    return streaming_response_dedup(spark, responses_stream(spark, folder),
                                    work_dir(spark, "stream_dedup"))


def streaming_search_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every successful search appended once as responses land."""
    return streaming_search_hits(spark, responses_stream(spark, folder),
                                 work_dir(spark, "stream_search_hits"))


def streaming_ratings_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current ratings table kept up to date as answers land, late rows included."""
    return streaming_ratings_ingest(spark, responses_stream(spark, folder),
                                    work_dir(spark, "stream_ratings"))


def streaming_provider_status_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly response counts per provider and status, updated as responses land."""
    return streaming_provider_status_windows(spark, responses_stream(spark, folder),
                                             work_dir(spark, "stream_status_windows"))


def streaming_unanswered_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every failed fetch that no success for the same key follows within a day."""
    return streaming_unanswered_failures(spark, responses_stream(spark, folder),
                                         work_dir(spark, "stream_unanswered"))


def streaming_box_office_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed box-office rows kept current as pages land; a newer page replaces a key's rows."""
    return streaming_box_office_pages(spark, responses_stream(spark, folder),
                                      work_dir(spark, "stream_box_office"))



STREAMING_RESPONSE_DEDUP_SQL = """
SELECT DISTINCT ON (response_id) response_id, provider, key, status, url, body, fetched_at FROM responses
"""

STREAMING_SEARCH_HITS_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) response_id, key, fetched_at,
                  CASE WHEN json_valid(body) THEN body END AS b
           FROM responses WHERE provider = 'search' AND status = 200),
o AS (SELECT *, TRY_CAST(b->>'resultCount' AS BIGINT) AS rc FROM d
      WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.resultCount') IN ('UBIGINT', 'BIGINT')),
h AS (SELECT response_id, key, fetched_at,
             unnest(from_json(b->'results', '[{"trackName":"VARCHAR","trackId":"BIGINT"}]')) AS x,
             generate_subscripts(from_json(b->'results', '["JSON"]'), 1) - 1 AS hit
      FROM o WHERE rc > 0)
SELECT response_id, key, CAST(hit AS INTEGER) AS hit, x.trackName AS trackName, x.trackId AS trackId, fetched_at FROM h
UNION ALL
SELECT response_id, key, NULL, 'not found', NULL, fetched_at FROM o WHERE rc = 0
"""

STREAMING_RATINGS_INGEST_SQL = r"""
WITH u AS (SELECT key, response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS b
           FROM responses WHERE provider = 'ratings' AND status = 200),
o AS (SELECT * FROM u WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
w AS (SELECT key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
             arg_max_null(b, (fetched_at, response_id)) AS b, max(fetched_at) AS fetched_at FROM o GROUP BY key)
SELECT key, response_id, b->>'imdbID' AS imdbID, b->>'Title' AS Title, b->>'Year' AS Year,
  CASE WHEN regexp_full_match(regexp_replace(b->>'BoxOffice', '[$,\-]', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(b->>'BoxOffice', '[$,\-]', '', 'g') AS BIGINT) END AS BoxOffice_usd,
  CAST(CASE WHEN json_type(b, '$.Ratings') = 'ARRAY' THEN json_array_length(b, '$.Ratings') ELSE 0 END AS INTEGER)
    AS rating_sources,
  fetched_at
FROM w
"""

STREAMING_PROVIDER_STATUS_WINDOWS_SQL = """
SELECT provider, date_trunc('hour', fetched_at) AS window_start, status, count(DISTINCT response_id) AS responses
FROM responses GROUP BY 1, 2, 3
"""

STREAMING_UNANSWERED_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) response_id, provider, key, status, fetched_at FROM responses)
SELECT response_id, provider, key, status, fetched_at AS failed_at, fetched_at + INTERVAL 24 HOUR AS due_at FROM d f
WHERE status <> 200 AND fetched_at + INTERVAL 24 HOUR <= (SELECT max(fetched_at) FROM d)
  AND NOT EXISTS (SELECT 1 FROM d s WHERE s.provider = f.provider AND s.key = f.key AND s.status = 200
                  AND s.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 24 HOUR)
"""
