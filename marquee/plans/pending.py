"""What each provider still has to fetch, and what one budgeted run takes.

Candidates per provider: every title for ratings, every movie for store
search and box office, every matched catalogue id for the catalogue. Pending
keys are candidates minus the keys the provider's state holds (an anti-join,
so a NULL key in state hides nothing). A run takes the first ``limit``
pending keys in key order, a top-k rather than a full sort, and pairs each with
its newest landed response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import form_encode
from marquee.operators.latest import latest_per_key
from marquee.plans.catalog import title_catalog_candidates
from marquee.sources.state import StateStore
from marquee.sources.tables import Tables

PROVIDERS = ["ratings", "catalog", "search", "boxoffice"]

# Keys taken per provider in one run unless the caller names other limits.
DEFAULT_LIMITS = {"ratings": 500, "catalog": 100, "search": 500, "boxoffice": 500}

# Request URL of each provider, without credentials; {key} is the provider key
# and {term} the form-encoded title searched for.
REQUEST_URLS = {
    "ratings": "https://ratings.example/?i={key}&plot=full",
    "catalog": "https://catalog.example/3/movie/{key}",
    "boxoffice": "https://boxoffice.example/title/{key}/?ref_=bo_se_r_1",
    "search": "https://store.example/search?term={term}&explicit=Y&media=movie&country=us",
}


def candidates(title_basics: DataFrame, catalog_exports: DataFrame,
               providers: list[str] | None = None) -> DataFrame:
    """``(provider, key)`` of every key a provider could be asked about (all providers by default)."""
    providers = providers or PROVIDERS
    movies = title_basics.where(F.col("titleType") == "movie").select(F.col("tconst").alias("key"))
    parts = {
        "ratings": lambda: title_basics.select(F.col("tconst").alias("key")),
        "search": lambda: movies,
        "boxoffice": lambda: movies,
        "catalog": lambda: title_catalog_candidates(title_basics, catalog_exports)
        .select(F.col("id").cast("string").alias("key")),
    }
    out = None
    for p in providers:
        part = parts[p]().select(F.lit(p).alias("provider"), "key")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("key").isNotNull())


def pending_keys(cands: DataFrame, held: DataFrame) -> DataFrame:
    """Candidates the state does not hold yet, one row per ``(provider, key)``."""
    held = held.where(F.col("key").isNotNull()).select("provider", "key")
    return cands.distinct().join(held, ["provider", "key"], "left_anti")


def budget_keys(pending: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """The first ``limit`` pending keys per provider in key order, with their 1-based ``seq``.

    tconst keys order by text; catalogue ids by number.
    """
    limits = DEFAULT_LIMITS if limits is None else limits
    parts = []
    for provider, n in limits.items():
        order = F.col("key").try_cast("long") if provider == "catalog" else F.col("key")
        taken = pending.where(F.col("provider") == provider).withColumn("_order", order) \
            .orderBy("_order").limit(max(int(n), 0))
        seq = F.row_number().over(Window.orderBy("_order")).cast("int")
        parts.append(taken.select("provider", "key", seq.alias("seq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_outcome(work: DataFrame, responses: DataFrame) -> DataFrame:
    """Each work row with its newest response and ``outcome`` ok, error or missing."""
    latest = latest_per_key(responses, payload=("status",))
    joined = work.join(latest, ["provider", "key"], "left")
    outcome = (F.when(F.col("status").isNull(), "missing")
               .when(F.col("status") == 200, "ok").otherwise("error"))
    return joined.withColumn("outcome", outcome)


class Planner:
    """Pending keys and run budgets of one landing folder and one state."""

    def __init__(self, spark: SparkSession, folder: str, state: StateStore | None = None):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.state = state

    def held(self) -> DataFrame:
        if self.state is not None:
            return self.state.read().select("provider", "key")
        return self.tables.saved_state.select("provider", "key")

    def pending(self, providers: list[str] | None = None) -> DataFrame:
        t = self.tables
        held = self.held()
        if providers:
            held = held.where(F.col("provider").isin(providers))
        return pending_keys(candidates(t.title_basics, t.catalog_exports, providers), held)

    def budget(self, limits: dict[str, int] | None = None, provider: str | None = None) -> DataFrame:
        limits = {**DEFAULT_LIMITS, **(limits or {})}
        if provider is not None:
            return budget_keys(self.pending([provider]), {provider: limits[provider]})
        return budget_keys(self.pending(), limits)


def pending_keys_by_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys each provider still has to fetch: candidates minus saved state."""
    return Planner(spark, folder).pending()


def run_budget_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first pending keys per provider that one budgeted run takes, in key order."""
    return Planner(spark, folder).budget()


def latest_response_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending key with its newest landed response and whether it succeeded."""
    planner = Planner(spark, folder)
    return with_outcome(planner.pending(), planner.tables.responses) \
        .select("provider", "key", "outcome", "response_id", "status", "fetched_at")


def pending_fill_forecast(outcomes: DataFrame, spark: SparkSession) -> DataFrame:
    """Per provider: pending keys, and how many already have a 200, a failure or no landed
    response, so the next runs can be sized before anything is fetched."""
    counts = outcomes.groupBy("provider").agg(
        F.count("*").alias("pending"),
        F.count_if(F.col("outcome") == "ok").alias("landed_ok"),
        F.count_if(F.col("outcome") == "error").alias("landed_error"),
        F.count_if(F.col("outcome") == "missing").alias("not_landed"))
    providers = spark.createDataFrame([(p,) for p in PROVIDERS], "provider string")
    return providers.join(counts, "provider", "left").select(
        "provider", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["pending", "landed_ok", "landed_error", "not_landed"]])


def pending_fill_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    planner = Planner(spark, folder)
    return pending_fill_forecast(with_outcome(planner.pending(), planner.tables.responses), spark)


def request_urls(keys: DataFrame, title_basics: DataFrame) -> DataFrame:
    """The request URL of every ``(provider, key)``; searches send the title's name."""
    names = title_basics.select(F.col("tconst").alias("key"), "primaryTitle")
    with_names = keys.join(names, "key", "left")

    def fill(provider: str) -> F.Column:
        before, _, after = REQUEST_URLS[provider].partition("{key}")
        if provider == "search":
            before, _, after = REQUEST_URLS[provider].partition("{term}")
            return F.concat(F.lit(before), form_encode("primaryTitle"), F.lit(after))
        return F.concat(F.lit(before), F.col("key"), F.lit(after))

    url = F.lit(None).cast("string")
    for provider in PROVIDERS:
        url = F.when(F.col("provider") == provider, fill(provider)).otherwise(url)
    return with_names.select("provider", "key", url.alias("url"))


def request_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    planner = Planner(spark, folder)
    return request_urls(planner.budget(), planner.tables.title_basics)


def up_to_first_error(outcomes: DataFrame) -> DataFrame:
    """The keys a run tries: a ratings run stops at its first error, other runs go on."""
    first_error = F.min(F.when(F.col("outcome") == "error", F.col("seq"))).over(
        Window.partitionBy("provider"))
    return outcomes.withColumn("_halt", first_error).where(
        (F.col("provider") != "ratings") | F.col("_halt").isNull() | (F.col("seq") <= F.col("_halt"))).drop("_halt")


def run_report(outcomes: DataFrame, spark: SparkSession) -> DataFrame:
    """Attempts and outcomes per provider; the ratings run stops at its first error."""
    counts = up_to_first_error(outcomes).groupBy("provider").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("outcome") == "missing").alias("missing"),
    )
    providers = spark.createDataFrame([(p,) for p in PROVIDERS], "provider string")
    return providers.join(counts, "provider", "left").select(
        "provider", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["attempts", "ok", "errors", "missing"]])


def run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    planner = Planner(spark, folder)
    return run_report(with_outcome(planner.budget(), planner.tables.responses), spark)


_CANDIDATES_SQL = """
SELECT 'ratings' AS provider, tconst AS key FROM title_basics
UNION SELECT 'search', tconst FROM title_basics WHERE titleType = 'movie'
UNION SELECT 'boxoffice', tconst FROM title_basics WHERE titleType = 'movie'
UNION SELECT 'catalog', CAST(id AS VARCHAR) FROM ({candidates})
"""

PENDING_KEYS_SQL_TEMPLATE = """
WITH c AS ({candidates_sql})
SELECT provider, key FROM c
WHERE key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM saved_state s WHERE s.provider = c.provider AND s.key = c.key)
"""

RUN_BUDGET_KEYS_SQL_TEMPLATE = """
WITH p AS ({pending}),
o AS (SELECT provider, key, row_number() OVER (PARTITION BY provider ORDER BY
        CASE WHEN provider = 'catalog' THEN CAST(key AS BIGINT) END, key COLLATE "C") AS seq FROM p)
SELECT provider, key, CAST(seq AS INTEGER) AS seq FROM o
WHERE seq <= CASE provider WHEN 'ratings' THEN 500 WHEN 'catalog' THEN 100 ELSE 500 END
"""

LATEST_RESPONSE_SQL_TEMPLATE = """
WITH p AS ({pending}),
l AS (SELECT provider, key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
             arg_max_null(status, (fetched_at, response_id)) AS status, max(fetched_at) AS fetched_at
      FROM responses GROUP BY provider, key)
SELECT p.provider, p.key,
       CASE WHEN l.status IS NULL THEN 'missing' WHEN l.status = 200 THEN 'ok' ELSE 'error' END AS outcome,
       l.response_id, l.status, l.fetched_at
FROM p LEFT JOIN l ON l.provider = p.provider AND l.key = p.key
"""


def _sql_bundle():
    from marquee.plans.catalog import TITLE_CATALOG_CANDIDATES_SQL
    cands = _CANDIDATES_SQL.format(candidates=TITLE_CATALOG_CANDIDATES_SQL)
    pending = PENDING_KEYS_SQL_TEMPLATE.format(candidates_sql=cands)
    budget = RUN_BUDGET_KEYS_SQL_TEMPLATE.format(pending=pending)
    latest = LATEST_RESPONSE_SQL_TEMPLATE.format(pending=pending)
    return pending, budget, latest


PENDING_KEYS_SQL, RUN_BUDGET_KEYS_SQL, LATEST_RESPONSE_PER_KEY_SQL = _sql_bundle()

REQUEST_URLS_SQL = f"""
WITH b AS ({RUN_BUDGET_KEYS_SQL})
SELECT b.provider, b.key,
  CASE b.provider
    WHEN 'ratings' THEN 'https://ratings.example/?i=' || b.key || '&plot=full'
    WHEN 'catalog' THEN 'https://catalog.example/3/movie/' || b.key
    WHEN 'boxoffice' THEN 'https://boxoffice.example/title/' || b.key || '/?ref_=bo_se_r_1'
    ELSE 'https://store.example/search?term=' ||
         replace(replace(url_encode(t.primaryTitle), '%20', '+'), '~', '%7E') ||
         '&explicit=Y&media=movie&country=us' END AS url
FROM b LEFT JOIN title_basics t ON t.tconst = b.key
"""

RUN_REPORT_SQL = f"""
WITH b AS ({RUN_BUDGET_KEYS_SQL}),
l AS (SELECT provider, key, arg_max_null(status, (fetched_at, response_id)) AS status FROM responses GROUP BY 1, 2),
o AS (SELECT b.provider, b.seq,
             CASE WHEN l.status IS NULL THEN 'missing' WHEN l.status = 200 THEN 'ok' ELSE 'error' END AS outcome
      FROM b LEFT JOIN l ON l.provider = b.provider AND l.key = b.key),
h AS (SELECT *, min(CASE WHEN outcome = 'error' THEN seq END) OVER (PARTITION BY provider) AS halt FROM o),
a AS (SELECT * FROM h WHERE provider <> 'ratings' OR halt IS NULL OR seq <= halt),
p AS (SELECT unnest(['ratings', 'catalog', 'search', 'boxoffice']) AS provider)
SELECT p.provider, count(a.seq) AS attempts, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'error') AS errors, count(*) FILTER (WHERE outcome = 'missing') AS missing
FROM p LEFT JOIN a ON a.provider = p.provider GROUP BY p.provider
"""

PENDING_FILL_FORECAST_SQL = f"""
WITH o AS ({LATEST_RESPONSE_PER_KEY_SQL}),
p AS (SELECT unnest(['ratings', 'catalog', 'search', 'boxoffice']) AS provider)
SELECT p.provider, count(o.key) AS pending, count(*) FILTER (WHERE outcome = 'ok') AS landed_ok,
       count(*) FILTER (WHERE outcome = 'error') AS landed_error,
       count(*) FILTER (WHERE outcome = 'missing') AS not_landed
FROM p LEFT JOIN o ON o.provider = p.provider GROUP BY p.provider
"""
