"""Provider outages: unbroken runs of failed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.timeline import carried, time_bucket
from marquee.sources.tables import Tables


def provider_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Each provider's longest runs of ``min_failures`` or more failures, whatever their keys.

    Failures with the same last success before them form a run, so a provider's
    responses are never sorted as a whole.
    """
    rows = responses.select("provider", "response_id", "key", "fetched_at", (F.col("status") == 200).alias("ok")).distinct() \
        .withColumn("hour", time_bucket("fetched_at", "hour"))
    success = F.when(F.col("ok"), F.struct("fetched_at", "response_id"))
    for name, back in (("before", True), ("after", False)):
        rows = carried(rows, ["provider"], "hour", ["fetched_at", "response_id"], success, name, back)
    runs = rows.where(~F.col("ok")).groupBy("provider", "before").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first"), F.max("fetched_at").alias("last_failure_at"),
        F.min("after").alias("after"), F.count("*").alias("failures"), F.countDistinct("key").alias("keys"))
    return runs.where(F.col("failures") >= min_failures).select(
        "provider", F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
        "last_failure_at", F.col("after.fetched_at").alias("recovered_at"), "failures", "keys")


def provider_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider's outages of three failures or more, with their length and recovery."""
    return provider_outages(Tables(spark, folder).responses)


PROVIDER_OUTAGES_SQL = """
WITH d AS (SELECT DISTINCT provider, response_id, key, fetched_at, status = 200 AS ok FROM responses),
g AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY provider ORDER BY fetched_at, response_id) AS run FROM d),
s AS (SELECT provider, run - 1 AS run, fetched_at AS recovered_at FROM g WHERE ok),
f AS (SELECT provider, run, arg_min(response_id, (fetched_at, response_id)) AS first_response_id, min(fetched_at) AS started_at,
             max(fetched_at) AS last_failure_at, count(*) AS failures, count(DISTINCT key) AS keys
      FROM g WHERE NOT ok GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT provider, first_response_id, started_at, last_failure_at, recovered_at, failures, keys FROM f LEFT JOIN s USING (provider, run)
"""
