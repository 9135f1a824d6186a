"""Physical plans keep the properties the jobs rely on at scale."""

import re

from marquee.operators.latest import latest_per_key
from marquee.plans import boxoffice, catalog, pending, ratings, responses, search, titles
from marquee.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_nested_loops(spark, sf001):
    t = Tables(spark, sf001)
    plans = [
        titles.filmography(titles.person_title_bridge(t.name_basics), t.name_basics, t.title_basics),
        titles.most_known_titles(t.name_basics, t.title_basics),
        titles.orphan_title_refs(t.name_basics, t.title_basics, t.title_akas, t.title_episode),
        catalog.title_catalog_candidates(t.title_basics, t.catalog_exports),
        catalog.catalog_export_diff(t.catalog_exports),
        pending.Planner(spark, sf001).budget(),
        responses.duplicate_responses(t.responses),
    ]
    for df in plans:
        p = plan_of(df)
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_scans_read_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    p = plan_of(titles.filmography(titles.person_title_bridge(t.name_basics), t.name_basics,
                                   t.title_basics))
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", p)
    assert schemas and all("birthYear" not in s and "runtimeMinutes" not in s for s in schemas)


def test_budget_is_a_top_k_with_pushed_filters(spark, sf001):
    p = plan_of(pending.Planner(spark, sf001).budget(provider="search"))
    assert "TakeOrderedAndProject" in p
    assert re.search(r"DataFilters: \[[^\]]*titleType[^\]]*= movie", p)


def test_newest_response_combines_map_side(spark, sf001):
    p = plan_of(latest_per_key(Tables(spark, sf001).responses))
    assert "Partial" in p or "partial_max" in p


def test_bodies_are_neither_sorted_nor_aggregated(spark, sf001):
    r = Tables(spark, sf001).responses
    plans = [ratings.ratings_pairs(r), search.search_hits_flat(r), catalog.catalog_payload_flat(r),
             responses.validate_responses(r), responses.duplicate_responses(r), ratings.column_profile(r),
             ratings.money_text_to_long(r), ratings.rating_source_drift(r)]
    for df in plans:
        moved = [line for line in plan_of(df).splitlines() if re.search(r"Exchange|Sort |SortAggregate|keys=", line)]
        assert moved and not any(re.search(r"\bbody#\d+(?!.*sha2)", line) for line in moved)
    pages = plan_of(boxoffice.latest_pages(r))
    assert "ShuffledHashJoin" in pages
    assert not any("body#" in line for line in pages.splitlines() if "Sort" in line)


def test_provider_partitioned_landing_prunes_and_agrees(spark, sf001, scratch):
    import os
    import shutil

    from tests.oracle import compare
    for f in os.listdir(sf001):
        if f.endswith(".parquet") and f != "responses.parquet":
            shutil.copy(os.path.join(sf001, f), scratch)
    spark.read.parquet(f"{sf001}/responses.parquet").write.partitionBy("provider") \
        .parquet(f"{scratch}/responses.parquet")
    df = ratings.ratings_pairs_job(spark, scratch)
    assert "PartitionFilters: [isnotnull(provider" in plan_of(df)
    assert compare(df, sf001, ratings.RATINGS_PAIRS_SQL) is None
