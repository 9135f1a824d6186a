"""Budgeted enrichment runs for the four providers.

A run takes the first ``limit`` pending keys of one provider, pairs each with
its newest landed response, turns usable answers into rows and appends them
to the provider's state. Keys without a usable answer stay pending and are
taken again by the next run.

How each provider behaves:

- ratings: the run is abandoned at the first key whose answer is not a 200;
  keys before it are kept; rows are saved at the end of the run.
- catalog: failures are skipped and the run goes on; saved at the end.
- search: a search without hits saves one ``not found`` row so the key is
  done; rows are saved in batches of 100 keys.
- boxoffice: every fetched page saves at least its ``Original Release``
  row; saved in batches of 100 keys, money kept as text.

Batched runs first record their key list under ``<state>/runs/<run_id>``; a
restarted run with the same ``run_id`` reads that list back and appends only
the batches the state does not hold yet, so a stop loses at most one batch
and no batch is saved twice. The run's key list is bounded by its limit, so it
is broadcast to cut the landed responses down before they are aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.payloads import RATINGS_TEXT_FIELDS
from marquee.functions.text import hour_of, usd_to_long
from marquee.operators.latest import latest_per_key
from marquee.plans import boxoffice
from marquee.plans.catalog import CATALOG_COLUMNS, flatten_catalog
from marquee.plans.pending import DEFAULT_LIMITS, Planner, budget_keys, pending_keys, up_to_first_error
from marquee.plans.ratings import usable_ratings
from marquee.plans.search import search_hits
from marquee.session import ensure_checkpoint_dir, work_dir
from marquee.sources.sinks import read_or_empty
from marquee.sources.state import StateStore
from marquee.sources.tables import Tables

BATCH_SIZE = 100
DEFAULT_RUN_TS = boxoffice.DEFAULT_RUN_TS

SEARCH_COLUMNS = ["tconst", "hit", "name", "search", "captured", "trackName", "trackId",
                  "artistName", "strongmatch"]
SEARCH_RECORD = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("hit", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("search", T.StringType()),
    T.StructField("trackName", T.StringType()), T.StructField("trackId", T.LongType()),
    T.StructField("artistName", T.StringType()), T.StructField("strongmatch", T.BooleanType()),
])
BOX_OFFICE_RECORD = T.StructType(
    [T.StructField("tconst", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in
       ["Release Group", "Rollout", "Domestic", "AllDomestic", "AllInternational", "AllWorldwide",
        "Domestic Distributor", "Domestic Opening", "Earliest Release Date", "MPAA",
        "Running Time", "search"]])
# Box-office columns as saved in state (page names) and as read back (column names).
BOX_OFFICE_STATE_NAMES = dict(zip(
    ["release_group", "rollout", "domestic", "all_domestic", "all_international", "all_worldwide",
     "domestic_distributor", "domestic_opening", "earliest_release_date", "mpaa", "running_time",
     "search"],
    [f.name for f in BOX_OFFICE_RECORD.fields[1:]]))

CATALOG_RECORD = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("response_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()), T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.LongType()), T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()), T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()), T.StructField("popularity", T.DoubleType()),
    T.StructField("belongs_to_collection_id", T.LongType()),
    T.StructField("belongs_to_collection_name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))),
])

KEYS_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("seq", T.IntegerType()), T.StructField("batch", T.IntegerType()),
])


# Saved records keep the capture time to the microsecond; ``captured_ms`` rounds it.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_state(rows: DataFrame, provider: str, key: str, captured: str, fields: list[str],
             names: dict[str, str] | None = None) -> DataFrame:
    """Rows in the state layout: ``record`` holds ``fields`` and ``captured`` as JSON."""
    names = names or {}
    cols = [F.col(f"`{f}`").alias(names.get(f, f)) for f in fields]
    rec = F.to_json(F.struct(*cols, F.col(captured).alias("captured")), JSON_OPTIONS)
    extra = ["batch"] if "batch" in rows.columns else []
    return rows.select(F.lit(provider).alias("provider"), F.col(key).cast("string").alias("key"),
                       F.unix_millis(captured).alias("captured_ms"), rec.alias("record"), *extra)


def halt_cut(work: DataFrame) -> DataFrame:
    """Keys before the first key whose newest response is not a 200 (keys without one are
    skipped), keeping those with a 200."""
    halt = F.min(F.when(F.col("status").isNotNull() & (F.col("status") != 200), F.col("seq"))) \
        .over(Window.partitionBy("provider"))
    cut = work.withColumn("_halt", halt)
    return cut.where((F.col("_halt").isNull() | (F.col("seq") < F.col("_halt")))
                     & (F.col("status") == 200)).drop("_halt")


def decode(appended: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse saved records with ``schema`` plus their ``captured`` time: ``r`` and ``captured``."""
    full = T.StructType(schema.fields + [T.StructField("captured", T.TimestampType())])
    r = appended.select("*", F.from_json("record", full, JSON_OPTIONS).alias("r"))
    return r.withColumn("captured", F.coalesce(F.col("r.captured"), F.timestamp_millis("captured_ms")))


class Run:
    """One budgeted run of one provider against a state store."""

    provider = ""

    def __init__(self, spark: SparkSession, folder: str, state: StateStore, run_id: str,
                 limit: int | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 batch_size: int = BATCH_SIZE, answers: DataFrame | None = None,
                 pending: DataFrame | None = None):
        self.spark = spark
        # This provider's pending keys, when the caller keeps them from run to run.
        self.pending = pending
        # Newest response per key of this provider, when the caller computed it once for
        # several runs over the same landed responses.
        self.answers = answers
        self.tables = Tables(spark, folder)
        self.state = state
        self.run_id = run_id
        self.limit = DEFAULT_LIMITS[self.provider] if limit is None else limit
        self.run_ts = run_ts
        self.batch_size = batch_size
        self._keys: DataFrame | None = None
        # True when this run recorded its key list just now: keys are written before any
        # batch, so such a run has no saved batches to look up.
        self._fresh = False

    # Key list -------------------------------------------------------------------------------
    @property
    def keys_path(self) -> str:
        return f"{self.state.folder}/runs/{self.provider}/{self.run_id}/keys"

    def keys(self) -> DataFrame:
        """``(provider, key, seq, batch)``: recorded on first use, read back on a restart."""
        if self._keys is None:
            saved = read_or_empty(self.spark, self.keys_path, KEYS_SCHEMA)
            if saved.limit(1).count() == 0:
                pending = self.pending
                if pending is None:
                    pending = Planner(self.spark, self.tables.folder, self.state).pending([self.provider])
                taken = budget_keys(pending, {self.provider: self.limit})
                taken = taken.withColumn("batch", ((F.col("seq") - 1) / self.batch_size)
                                         .cast("int"))
                # Appending also restarts a run whose list was empty or never committed.
                taken.write.mode("append").parquet(self.keys_path)
                saved = self.spark.read.schema(KEYS_SCHEMA).parquet(self.keys_path)
                self._fresh = True
            self._keys = saved
        return self._keys

    def latest(self, payload=("status", "url", "body")) -> DataFrame:
        """The run's keys with their newest response (NULL status when none landed)."""
        keys = F.broadcast(self.keys().select("provider", "key"))
        if self.answers is not None:
            latest = self.answers.join(keys, ["provider", "key"], "left_semi") \
                .select("provider", "key", "fetched_at", "response_id", *payload)
        else:
            mine = self.tables.responses.join(keys, ["provider", "key"], "left_semi")
            latest = latest_per_key(mine, payload=payload, provider=self.provider)
        return self.keys().join(latest, ["provider", "key"], "left")

    def outcomes(self) -> DataFrame:
        """Each key with ``outcome`` ok, error or missing."""
        outcome = (F.when(F.col("status").isNull(), "missing")
                   .when(F.col("status") == 200, "ok").otherwise("error"))
        return self.latest(payload=("status",)).select("provider", "key", "seq",
                                                       outcome.alias("outcome"))

    def attempted(self) -> DataFrame:
        """The outcomes of the keys that the run tried."""
        return self.outcomes()

    # Provider specifics ---------------------------------------------------------------------
    def rows(self) -> DataFrame:
        """The run's output rows, with ``batch``."""
        raise NotImplementedError

    def state_rows(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def read_back(self, appended: DataFrame) -> DataFrame:
        """Output rows decoded from this provider's appended state rows."""
        raise NotImplementedError

    # Execution ------------------------------------------------------------------------------
    def execute(self, stop_after: int | None = None) -> int:
        """Append the batches not saved yet (at most ``stop_after``); returns rows appended."""
        ensure_checkpoint_dir(self.spark)
        staged = self.state_rows(self.rows()).checkpoint()
        batches = sorted(r.batch for r in self.keys().select("batch").distinct().collect())
        sizes = {r.batch: r["count"] for r in staged.groupBy("batch").count().collect()}
        done = set() if self._fresh else self.state.saved_batches(self.provider, self.run_id)
        written, saved = 0, 0
        for batch in batches:
            if batch in done:
                continue
            if stop_after is not None and saved >= stop_after:
                break
            part = staged.where(F.col("batch") == batch).drop("batch")
            self.state.append_batch(part, self.provider, self.run_id, batch,
                                    empty=sizes.get(batch, 0) == 0)
            written += sizes.get(batch, 0)
            saved += 1
        if len(done) + saved >= len(batches):
            self.state.save_outcomes(self.attempted(), self.provider, self.run_id)
        return written

    def appended(self) -> DataFrame:
        """Rows this run appended to state, decoded."""
        mine = self.state.appended().where((F.col("provider") == self.provider)
                                           & (F.col("run_id") == self.run_id))
        return self.read_back(mine)


class RatingsRun(Run):
    provider = "ratings"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        # A ratings run saves once, at its end.
        self.batch_size = max(self.limit, 1)

    def attempted(self) -> DataFrame:
        """Keys up to the first failure, at which the run stops."""
        return up_to_first_error(self.outcomes())

    def cut(self) -> DataFrame:
        return halt_cut(self.latest(payload=("status", "url", "body")))

    def rows(self) -> DataFrame:
        r = usable_ratings(self.cut())
        return r.select("key", "response_id", *[F.col(f"r.{f}").alias(f) for f in RATINGS_TEXT_FIELDS],
                        F.col("r.Ratings").alias("Ratings"), F.col("fetched_at").alias("captured"),
                        F.lit(0).alias("batch"))

    def state_rows(self, rows: DataFrame) -> DataFrame:
        return to_state(rows, self.provider, "key", "captured",
                        ["response_id", *RATINGS_TEXT_FIELDS, "Ratings"])

    def read_back(self, appended: DataFrame) -> DataFrame:
        schema = T.StructType([T.StructField("response_id", T.LongType())]
                              + [T.StructField(f, T.StringType()) for f in RATINGS_TEXT_FIELDS]
                              + [T.StructField("Ratings", T.ArrayType(T.StructType([
                                  T.StructField("Source", T.StringType()),
                                  T.StructField("Value", T.StringType())])))])
        r = decode(appended, schema)
        return r.select("key", *[F.col(f"r.{f.name}") for f in schema.fields], "captured")


class CatalogRun(Run):
    provider = "catalog"

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.batch_size = max(self.limit, 1)

    def rows(self) -> DataFrame:
        latest = self.latest().where(F.col("status") == 200)
        return flatten_catalog(latest).withColumn("batch", F.lit(0))

    def state_rows(self, rows: DataFrame) -> DataFrame:
        return to_state(rows, self.provider, "key", "captured", CATALOG_COLUMNS[:-1])

    def read_back(self, appended: DataFrame) -> DataFrame:
        r = decode(appended, CATALOG_RECORD)
        return r.select(*[F.col(f"r.{f.name}") for f in CATALOG_RECORD.fields], "captured")


class SearchRun(Run):
    provider = "search"

    def rows(self) -> DataFrame:
        latest = self.latest().where(F.col("status") == 200)
        hits = search_hits(latest).join(self.keys().select("key", "batch"), "key")
        # Cut to the run's keys first: every run of a series would send all names to the driver.
        names = self.tables.title_basics.select(F.col("tconst").alias("key"), F.col("primaryTitle").alias("name")) \
            .join(F.broadcast(self.keys().select("key")), "key", "left_semi")
        j = hits.join(names, "key", "left")
        return j.select(
            F.col("key").alias("tconst"), "hit", "name", F.col("url").alias("search"),
            hour_of(F.lit(self.run_ts)).alias("captured"), "trackName", "trackId", "artistName",
            F.coalesce(F.col("name") == F.col("trackName"), F.lit(False)).alias("strongmatch"),
            "batch")

    def state_rows(self, rows: DataFrame) -> DataFrame:
        return to_state(rows, self.provider, "tconst", "captured",
                        [f.name for f in SEARCH_RECORD.fields])

    def read_back(self, appended: DataFrame) -> DataFrame:
        r = decode(appended, SEARCH_RECORD)
        return r.select(*[F.col(f"r.{c}") if c != "captured" else F.col("captured")
                          for c in SEARCH_COLUMNS])


class BoxOfficeRun(Run):
    provider = "boxoffice"

    def rows(self) -> DataFrame:
        latest = self.latest().where(F.col("status") == 200)
        pages = latest.select("key", "response_id", "url", "body", "fetched_at",
                              boxoffice.redirected().alias("redirected"))
        found = boxoffice.parsed_rows(pages)
        # Pages that can't be read save nothing, so their keys stay pending.
        unread = found.where(F.col("kind") == "error").select("key")
        parsed = boxoffice.page_parse(pages.join(unread, "key", "left_anti"), found,
                                      hour_of(F.lit(self.run_ts)), money_as_text=True)
        return parsed.join(self.keys().select(F.col("key").alias("tconst"), "batch"), "tconst")

    def state_rows(self, rows: DataFrame) -> DataFrame:
        return to_state(rows, self.provider, "tconst", "captured",
                        ["tconst", *BOX_OFFICE_STATE_NAMES], BOX_OFFICE_STATE_NAMES)

    def read_back(self, appended: DataFrame) -> DataFrame:
        r = decode(appended, BOX_OFFICE_RECORD)
        cols = [F.col("r.tconst").alias("tconst")]
        for c, name in BOX_OFFICE_STATE_NAMES.items():
            v = F.col(f"r.`{name}`")
            cols.append((usd_to_long(v) if c in boxoffice.MONEY_COLUMNS else v).alias(c))
        cols.append(F.col("captured"))
        return r.select(*cols).select(*boxoffice.PAGE_PARSE_COLUMNS)


RUNS = {"ratings": RatingsRun, "catalog": CatalogRun, "search": SearchRun, "boxoffice": BoxOfficeRun}


def new_state(spark: SparkSession, folder: str, name: str) -> StateStore:
    """A state store over the landed saved state, appending to a fresh folder."""
    return StateStore(spark, Tables(spark, folder).saved_state, work_dir(spark, name))


def run_once(spark: SparkSession, folder: str, provider: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
             limit: int | None = None, state: StateStore | None = None) -> DataFrame:
    """One run of ``provider``; returns the rows it appended."""
    state = state or new_state(spark, folder, f"{provider}_state")
    run = RUNS[provider](spark, folder, state, f"{provider}-{run_ts:%Y%m%dT%H%M%S}", limit, run_ts)
    run.execute()
    return run.appended()


def ratings_halt_cut_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a ratings run before its first failing answer, with their responses."""
    state = new_state(spark, folder, "ratings_state")
    run = RatingsRun(spark, folder, state, "ratings-halt")
    return run.cut().select("key", "seq", "response_id")


def ratings_enrichment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One budgeted ratings run: pending titles gain their detail records, appended to state."""
    return run_once(spark, folder, "ratings")


def catalog_enrichment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One budgeted catalogue run: matched ids not held yet gain flattened detail records."""
    return run_once(spark, folder, "catalog").select(*CATALOG_COLUMNS)


def store_search_enrichment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One budgeted store-search run: pending movies gain hits or a not-found row."""
    return run_once(spark, folder, "search")


def box_office_enrichment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One budgeted box-office run: pending movies gain parsed release rows, saved in batches."""
    return run_once(spark, folder, "boxoffice")


def search_batches_job(spark: SparkSession, folder: str, size: int = BATCH_SIZE) -> DataFrame:
    """The keys of one search run split into save batches."""
    keys = Planner(spark, folder).budget(provider="search")
    return keys.select("key", "seq", ((F.col("seq") - 1) / size).cast("int").alias("batch"))


def resume_after_stop(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      limit: int = 500, size: int = BATCH_SIZE, stop_after: int = 2) -> DataFrame:
    """A search run stopped after ``stop_after`` batches, then restarted; every appended row."""
    state = new_state(spark, folder, "search_resume")
    run_id = f"search-{run_ts:%Y%m%dT%H%M%S}"
    SearchRun(spark, folder, state, run_id, limit, run_ts, size).execute(stop_after=stop_after)
    restarted = SearchRun(spark, folder, state, run_id, limit, run_ts, size)
    restarted.execute()
    return restarted.appended()


def enrichment_resume_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """A search run stopped after two saved batches and restarted; every row it appended."""
    return resume_after_stop(spark, folder)


def until_complete(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   limit: int = 500) -> DataFrame:
    """Repeat search runs, saving each before the next, until one adds nothing.

    Every run that adds rows marks at least one key done, so the pending list
    shrinks and the loop ends. Returns every appended row with its 1-based ``run``.
    """
    state = new_state(spark, folder, "search_until_complete")
    # The landed responses do not change between runs: pick each key's newest answer once.
    ensure_checkpoint_dir(spark)
    answers = latest_per_key(Tables(spark, folder).responses, ("status", "url", "body"), provider="search").checkpoint()
    # Only what these runs append leaves the pending list, so it is planned once.
    pending = Planner(spark, folder, state).pending(["search"]).checkpoint()
    n = 1
    while SearchRun(spark, folder, state, f"run-{n:05d}", limit, run_ts, answers=answers,
                    pending=pending_keys(pending, state.appended())).execute() > 0:
        n += 1
    appended = state.appended().where(F.col("provider") == "search")
    r = decode(appended, SEARCH_RECORD)
    number = F.regexp_extract("run_id", r"^run-([0-9]+)$", 1).cast("int")
    return r.select(*[F.col(f"r.{c}") if c != "captured" else F.col("captured")
                      for c in SEARCH_COLUMNS], number.alias("run"))


def enrichment_until_complete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search runs repeated until one adds nothing, with the run that added each row."""
    return until_complete(spark, folder)


def _budget_sql():
    from marquee.plans.pending import RUN_BUDGET_KEYS_SQL
    return RUN_BUDGET_KEYS_SQL


RATINGS_HALT_CUT_SQL = f"""
WITH b AS ({_budget_sql()}),
k AS (SELECT key, seq FROM b WHERE provider = 'ratings'),
l AS (SELECT key, arg_max_null(response_id, (fetched_at, response_id)) AS rid,
             arg_max_null(status, (fetched_at, response_id)) AS status
      FROM responses WHERE provider = 'ratings' GROUP BY key),
w AS (SELECT k.key, k.seq, l.rid, l.status FROM k LEFT JOIN l ON l.key = k.key),
h AS (SELECT min(seq) AS halt FROM w WHERE status IS NOT NULL AND status <> 200)
SELECT key, CAST(seq AS INTEGER) AS seq, rid AS response_id FROM w, h
WHERE (halt IS NULL OR seq < halt) AND status = 200
"""

SEARCH_BATCHES_SQL = f"""
SELECT key, seq, CAST((seq - 1) // 100 AS INTEGER) AS batch FROM ({_budget_sql()}) WHERE provider = 'search'
"""


def _search_run_sql():
    from marquee.plans.search import SEARCH_HITS_FLAT_SQL
    return f"""
WITH b AS ({_budget_sql()}), h AS ({SEARCH_HITS_FLAT_SQL})
SELECT h.tconst, h.hit, t.primaryTitle AS name, h.search, TIMESTAMP '2027-01-01 00:00:00' AS captured,
       h.trackName, h.trackId, h.artistName, coalesce(t.primaryTitle = h.trackName, false) AS strongmatch
FROM h JOIN b ON b.provider = 'search' AND b.key = h.tconst
LEFT JOIN title_basics t ON t.tconst = h.tconst
"""


STORE_SEARCH_ENRICHMENT_RUN_SQL = _search_run_sql()


def _ratings_run_sql():
    fields = ",\n       ".join(f"b->>'{f}' AS {f}" for f in RATINGS_TEXT_FIELDS)
    return f"""
WITH c AS ({RATINGS_HALT_CUT_SQL}),
r AS (SELECT c.key, c.response_id, CASE WHEN json_valid(x.body) THEN x.body END AS b, x.fetched_at
      FROM c JOIN (SELECT DISTINCT ON (response_id) response_id, body, fetched_at FROM responses) x
      ON x.response_id = c.response_id),
o AS (SELECT * FROM r WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL')
SELECT key, response_id,
       {fields},
       CASE WHEN json_type(b, '$.Ratings') = 'ARRAY'
            THEN from_json(b->'Ratings', '[{{"Source":"VARCHAR","Value":"VARCHAR"}}]') END AS Ratings,
       fetched_at AS captured
FROM o
"""


RATINGS_ENRICHMENT_RUN_SQL = _ratings_run_sql()


def _catalog_run_sql():
    from marquee.plans.catalog import CATALOG_PAYLOAD_FLAT_SQL
    return f"""
WITH b AS ({_budget_sql()}), f AS ({CATALOG_PAYLOAD_FLAT_SQL})
SELECT f.* FROM f JOIN b ON b.provider = 'catalog' AND b.key = CAST(f.key AS VARCHAR)
"""


CATALOG_ENRICHMENT_RUN_SQL = _catalog_run_sql()
