"""Analysis-ready title views across providers.

``title_enrichment_wide`` joins every movie to what each provider returned
for it; every provider side is first reduced to one row per title, so the
joins never multiply rows. ``enrichment_coverage`` counts, per title type,
the titles each provider already covers. ``payload_union_evolving`` stacks the
flattened payloads of all JSON providers by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.payloads import RATINGS_TEXT_FIELDS
from marquee.functions.text import decimal_text, dump_null, usd_to_long
from marquee.operators.latest import latest_per_key
from marquee.operators.profile import heavy_hitters
from marquee.plans.boxoffice import box_office_page_parse, original_releases
from marquee.plans.catalog import catalog_payload_flat, title_catalog_candidates
from marquee.plans.ratings import latest_usable_ratings, pairs_of, ratings_fields
from marquee.plans.search import latest_search_answers, search_hits_flat, strong_match_flags
from marquee.sources.tables import Tables

COVERED_PROVIDERS = ["ratings", "search", "boxoffice"]


def title_enrichment_wide(t: Tables) -> DataFrame:
    """One row per movie with its rating, box office, store match and catalogue match counts."""
    movies = t.title_basics.where(F.col("titleType") == "movie") \
        .select("tconst", dump_null("primaryTitle").alias("primaryTitle"))
    usable = latest_usable_ratings(t.responses, ratings_fields("imdbRating", "BoxOffice", "Ratings"))
    ratings = usable.select(
        F.col("key").alias("tconst"), decimal_text("r.imdbRating").alias("imdb_rating"),
        usd_to_long("r.BoxOffice").alias("box_office_usd"))
    sources = pairs_of(usable).groupBy(F.col("imdbID").alias("tconst")) \
        .agg(F.count("*").alias("rating_sources"))
    flags = strong_match_flags(search_hits_flat(t.responses), t.title_basics) \
        .select("tconst", F.col("strong").alias("strong_match"))
    gross = original_releases(box_office_page_parse(t.responses)).select("tconst", "all_worldwide")
    ids = title_catalog_candidates(t.title_basics, t.catalog_exports) \
        .groupBy("primaryTitle").agg(F.countDistinct("id").alias("catalog_ids"))
    wide = (movies.join(ratings, "tconst", "left").join(sources, "tconst", "left")
            .join(flags, "tconst", "left").join(gross, "tconst", "left")
            .join(ids, "primaryTitle", "left"))
    return wide.select("tconst", "primaryTitle", "imdb_rating", "box_office_usd",
                       F.coalesce("rating_sources", F.lit(0)).alias("rating_sources"),
                       "strong_match", "all_worldwide",
                       F.coalesce("catalog_ids", F.lit(0)).alias("catalog_ids"))


def title_enrichment_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_enrichment_wide(Tables(spark, folder))


def enrichment_coverage(title_basics: DataFrame, saved_state: DataFrame,
                        responses: DataFrame) -> DataFrame:
    """Per title type: titles, and titles each provider covers (saved, or newest answer a 200)."""
    held = saved_state.where(F.col("provider").isin(COVERED_PROVIDERS) & F.col("key").isNotNull()) \
        .select("provider", "key")
    ok = latest_per_key(responses.where(F.col("provider").isin(COVERED_PROVIDERS)),
                        payload=("status",)).where(F.col("status") == 200).select("provider", "key")
    covered = held.unionByName(ok).groupBy(F.col("key").alias("tconst")).agg(
        *[F.max((F.col("provider") == p).cast("int")).alias(p) for p in COVERED_PROVIDERS])
    j = title_basics.select("tconst", "titleType").join(covered, "tconst", "left")
    return j.groupBy("titleType").agg(
        F.count("*").alias("titles"),
        *[F.count_if(F.col(p) == 1).alias(p) for p in COVERED_PROVIDERS])


def enrichment_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrichment_coverage(t.title_basics, t.saved_state, t.responses)


def known_title_heavy_hitters(name_basics: DataFrame, support: float = 0.01) -> DataFrame:
    """Titles that at least ``support`` of all known-for entries point to, with estimated people.

    Entries are distinct per person (``nconst`` is unique in the dump), so one
    pass over the dump with per-row de-duplication feeds the summaries.
    """
    lists = name_basics.select("nconst", F.array_distinct(F.split(
        F.when(F.col("knownForTitles") != "\\N", F.col("knownForTitles")), ",")).alias("e"))
    entries = lists.select(F.explode("e").alias("tconst"))
    hh = heavy_hitters(entries, "tconst", support=support)
    return hh.select(F.col("item").alias("tconst"), F.col("estimate").cast("double")
                     .alias("people_estimate"))


def approx_known_title_heavy_hitters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that a large share of known-for entries point to, estimated in one pass."""
    return known_title_heavy_hitters(Tables(spark, folder).name_basics)


def _string_if_conflict(dfs: list[DataFrame]) -> list[DataFrame]:
    """Columns whose type differs between tables (names compared as Spark does, ignoring
    case) become text: JSON for nested values, a cast for plain ones."""
    types: dict[str, set] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name.lower(), set()).add(f.dataType.simpleString())
    clash = {n for n, ts in types.items() if len(ts) > 1}

    def text(df: DataFrame, c: str) -> F.Column:
        ref = F.col(f"`{c}`")
        if c.lower() not in clash:
            return ref
        if isinstance(df.schema[c].dataType, T.AtomicType):
            return ref.cast("string").alias(c)
        return F.to_json(ref).alias(c)

    return [df.select(*[text(df, c) for c in df.columns]) for df in dfs]


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column a table lacks is NULL, clashing types become text."""
    aligned = _string_if_conflict(list(dfs))
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def flattened_payloads(responses: DataFrame) -> list[DataFrame]:
    """Newest usable payload per key of each JSON provider, flattened, with provider and key."""
    ratings = latest_usable_ratings(responses).select(
        F.lit("ratings").alias("provider"), "key", "response_id",
        *[F.col(f"r.{f}").alias(f) for f in RATINGS_TEXT_FIELDS], F.col("r.Ratings").alias("Ratings"))
    search = latest_search_answers(responses).where(F.col("r.resultCount").isNotNull()) \
        .select(F.lit("search").alias("provider"), "key", "response_id",
                F.col("r.resultCount").alias("resultCount"), F.col("r.results").alias("results"))
    catalog = catalog_payload_flat(responses).select(
        F.lit("catalog").alias("provider"), F.col("key").cast("string").alias("key"),
        *[c for c in catalog_payload_flat(responses).columns if c not in ("key", "captured")])
    return [ratings, search, catalog]


def payload_union_evolving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened payloads of every JSON provider stacked by column name."""
    return union_evolving(*flattened_payloads(Tables(spark, folder).responses))


ENRICHMENT_COVERAGE_SQL = """
WITH held AS (SELECT provider, key FROM saved_state
              WHERE provider IN ('ratings', 'search', 'boxoffice') AND key IS NOT NULL),
ok AS (SELECT provider, key FROM responses WHERE provider IN ('ratings', 'search', 'boxoffice')
       GROUP BY provider, key HAVING arg_max_null(status, (fetched_at, response_id)) = 200),
c AS (SELECT key, max(CASE WHEN provider = 'ratings' THEN 1 ELSE 0 END) AS r,
             max(CASE WHEN provider = 'search' THEN 1 ELSE 0 END) AS s,
             max(CASE WHEN provider = 'boxoffice' THEN 1 ELSE 0 END) AS b
      FROM (SELECT * FROM held UNION ALL SELECT * FROM ok) GROUP BY key)
SELECT t.titleType, count(*) AS titles, count(*) FILTER (WHERE c.r = 1) AS ratings,
       count(*) FILTER (WHERE c.s = 1) AS search, count(*) FILTER (WHERE c.b = 1) AS boxoffice
FROM title_basics t LEFT JOIN c ON c.key = t.tconst GROUP BY t.titleType
"""
