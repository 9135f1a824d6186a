"""Streaming jobs over responses landing in shuffled batches, with a restart in between.

The landed table is split at random into two waves (repeated landings may fall
into different waves). Each wave is written as several files; the stream reads
one file per micro-batch, stops after the first wave and restarts from its
checkpoint for the second. The final tables must equal the batch results.
"""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import boxoffice
from marquee.sources.tables import Tables
from marquee.streaming import landing
from tests.oracle import compare


def waves(spark, folder, landing_dir):
    responses = Tables(spark, folder).responses
    r = responses.withColumn("_u", F.rand(7))
    first = r.where(F.col("_u") < 0.5).drop("_u")
    second = r.where(F.col("_u") >= 0.5).drop("_u")
    yield lambda: first.orderBy(F.rand(3)).repartition(4).write.mode("append").parquet(landing_dir)
    yield lambda: second.orderBy(F.rand(5)).repartition(4).write.mode("append").parquet(landing_dir)


def run_in_waves(spark, folder, scratch, job):
    land = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    result = None
    for write in waves(spark, folder, land):
        write()
        stream = landing.responses_stream(spark, land, glob="*.parquet", max_files_per_trigger=1)
        result = job(spark, stream, out)
    return result


CASES = [
    (landing.streaming_response_dedup, landing.STREAMING_RESPONSE_DEDUP_SQL),
    (landing.streaming_search_hits, landing.STREAMING_SEARCH_HITS_SQL),
    (landing.streaming_ratings_ingest, landing.STREAMING_RATINGS_INGEST_SQL),
    (landing.streaming_provider_status_windows, landing.STREAMING_PROVIDER_STATUS_WINDOWS_SQL),
    (landing.streaming_unanswered_failures, landing.STREAMING_UNANSWERED_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_in_waves_matches_batch(spark, tiny, scratch, job, sql):
    assert compare(run_in_waves(spark, tiny, scratch, job), tiny, sql) is None


@pytest.mark.parametrize("partitioned", [False, True])
def test_streams_read_table_folders(spark, tiny, scratch, partitioned):
    writer = Tables(spark, tiny).responses.repartition(3).write
    (writer.partitionBy("provider") if partitioned else writer).parquet(f"{scratch}/responses.parquet")
    got = landing.streaming_response_dedup(spark, landing.responses_stream(spark, scratch), f"{scratch}/out")
    assert compare(got.select(*Tables(spark, tiny).responses.columns), tiny, landing.STREAMING_RESPONSE_DEDUP_SQL) is None


def test_box_office_stream_matches_batch_parse(spark, tiny, scratch):
    got = run_in_waves(spark, tiny, scratch, landing.streaming_box_office_pages)
    r = Tables(spark, tiny).responses
    ok = r.where((F.col("provider") == "boxoffice") & (F.col("status") == 200))
    latest = ok.groupBy("key").agg(F.max(F.struct("fetched_at", "response_id", "url", "body")).alias("p"))
    pages = latest.select("key", "p.*").withColumn("redirected", boxoffice.redirected())
    want = boxoffice.page_parse(pages, boxoffice.parsed_rows(pages),
                                F.date_trunc("hour", F.col("fetched_at")))
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in want.collect())
