"""Reading and compacting saved enrichment state.

State is append-only, so one provider key can hold several saved rows.
Reads pick each key's current row (newest capture wins); compaction folds
newly landed successful responses into the state and writes the result as a
new version, never over the table it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.payloads import is_json_object
from marquee.functions.text import usd_to_long
from marquee.plans.responses import blank
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.state import load_state
from marquee.sources.tables import Tables


def saved_state_load_job(spark: SparkSession, folder: str, provider: str = "ratings") -> DataFrame:
    """One provider's saved state with capture times restored (empty when it has none)."""
    return load_state(Tables(spark, folder).saved_state, provider)


VERSION_COLUMNS = ["provider", "key", "captured", "origin", "record", "response_id"]


def _newest(rows: DataFrame) -> DataFrame:
    """The current row of every ``(provider, key)``: newest time, then a response, its id, the record."""
    rank = F.when(F.col("origin") == "response", F.lit(1)).otherwise(F.lit(0)).alias("_rank")
    best = rows.groupBy("provider", "key").agg(
        F.max(F.struct("captured", rank, "response_id", "record", "origin")).alias("w"))
    return best.select("provider", "key", "w.captured", "w.origin", "w.record", "w.response_id")


def _answers(responses: DataFrame) -> DataFrame:
    """Successful responses in the layout of a state version."""
    return (responses.where((F.col("status") == 200) & ~blank("body"))
            .select("provider", "key", F.col("fetched_at").alias("captured"), F.lit("response").alias("origin"),
                    F.col("body").alias("record"), "response_id"))


def state_version(saved_state: DataFrame, responses: DataFrame) -> DataFrame:
    """``compact_state`` with the kept response's id, which ``compact_into`` needs to decide ties."""
    old = (saved_state.where(F.col("key").isNotNull()).distinct()
           .select("provider", "key", F.timestamp_millis("captured_ms").alias("captured"),
                   F.lit("state").alias("origin"), "record", F.lit(None).cast("long").alias("response_id")))
    return _newest(old.unionByName(_answers(responses)))


def compact_state(saved_state: DataFrame, responses: DataFrame) -> DataFrame:
    """One current row per ``(provider, key)``: newest time wins; a response beats a saved row
    of the same time; among saved rows the greatest record wins."""
    return state_version(saved_state, responses).drop("response_id")


def compact_into(version: DataFrame, landed: DataFrame) -> DataFrame:
    """Fold newly landed responses into a version from ``state_version`` (or of this function).

    ``landed`` holds what has landed since the version was made, whenever it was
    fetched, so late responses count. Folding a response twice changes nothing.
    A daily compaction so reads one version and one day's landings.
    """
    return _newest(version.select(*VERSION_COLUMNS).unionByName(_answers(landed)))


def state_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compact saved state with landed responses and save it as a new state version."""
    t = Tables(spark, folder)
    return save_table(compact_state(t.saved_state, t.responses),
                      work_dir(spark, "state_version") + "/state")


BOX_OFFICE_STATE_FIELDS = "`Release Group` string, Domestic string, `Domestic Distributor` string"


def box_office_state_read(saved_state: DataFrame) -> DataFrame:
    """Current saved box-office row per title, with its domestic gross as a number."""
    rows = (saved_state.where((F.col("provider") == "boxoffice") & F.col("key").isNotNull())
            .distinct().where(is_json_object("record")))
    best = rows.groupBy("key").agg(F.max(F.struct("captured_ms", "record")).alias("w"))
    rec = F.from_json("w.record", BOX_OFFICE_STATE_FIELDS)
    return best.select(F.col("key").alias("tconst"), rec.alias("r"), "w.captured_ms").select(
        "tconst", F.col("r.`Release Group`").alias("release_group"),
        usd_to_long("r.Domestic").alias("domestic"),
        F.col("r.`Domestic Distributor`").alias("domestic_distributor"),
        F.timestamp_millis("captured_ms").alias("captured"))


def box_office_state_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return box_office_state_read(Tables(spark, folder).saved_state)


SAVED_STATE_LOAD_SQL = """
SELECT DISTINCT provider, key, make_timestamp(captured_ms * 1000) AS captured, record
FROM saved_state WHERE provider = 'ratings'
"""

STATE_COMPACTION_SQL = r"""
WITH old AS (SELECT DISTINCT provider, key, captured_ms, record FROM saved_state WHERE key IS NOT NULL),
u AS (
  SELECT provider, key, make_timestamp(captured_ms * 1000)::TIMESTAMPTZ AS captured, 0 AS rnk, -1 AS rid,
         'state' AS origin, record FROM old
  UNION ALL
  SELECT provider, key, fetched_at, 1, response_id, 'response', body FROM responses
  WHERE status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*'))
SELECT provider, key,
  arg_max_null(captured, (coalesce(captured, '-infinity'::TIMESTAMPTZ), rnk, rid, record)) AS captured,
  arg_max_null(origin, (coalesce(captured, '-infinity'::TIMESTAMPTZ), rnk, rid, record)) AS origin,
  arg_max_null(record, (coalesce(captured, '-infinity'::TIMESTAMPTZ), rnk, rid, record)) AS record
FROM u GROUP BY provider, key
"""

BOX_OFFICE_STATE_READ_SQL = r"""
WITH s AS (SELECT DISTINCT key, captured_ms, record FROM saved_state WHERE provider = 'boxoffice' AND key IS NOT NULL),
v AS (SELECT * FROM s WHERE json_valid(record) AND json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT'),
w AS (SELECT key, arg_max_null(record, (coalesce(captured_ms, -9223372036854775808), record)) AS record,
             arg_max_null(captured_ms, (coalesce(captured_ms, -9223372036854775808), record)) AS captured_ms
      FROM v GROUP BY key)
SELECT key AS tconst, record->>'Release Group' AS release_group,
  CASE WHEN regexp_full_match(regexp_replace(record->>'Domestic', '[$,\-]', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(record->>'Domestic', '[$,\-]', '', 'g') AS BIGINT) END AS domestic,
  record->>'Domestic Distributor' AS domestic_distributor, make_timestamp(captured_ms * 1000) AS captured
FROM w
"""
