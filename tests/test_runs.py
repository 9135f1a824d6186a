"""Enrichment runs: halts, budgets, re-runs, resume after a stop, repeat until done."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.plans.pending import Planner
from marquee.plans.runs import (RatingsRun, SearchRun, halt_cut, new_state, resume_after_stop,
                                run_once, until_complete)
from marquee.plans.titles import filmography_job

RUN_TS = dt.datetime(2026, 12, 31, 18, 45, tzinfo=dt.timezone.utc)


def test_halt_cut_stops_at_first_failure(spark):
    work = spark.createDataFrame(
        [("ratings", "a", 1, 200), ("ratings", "b", 2, None), ("ratings", "c", 3, 200),
         ("ratings", "d", 4, 500), ("ratings", "e", 5, 200)],
        "provider string, key string, seq int, status int")
    assert [r.key for r in halt_cut(work).orderBy("seq").collect()] == ["a", "c"]


def test_resume_after_stop_equals_uninterrupted_run(spark, sf001):
    resumed = resume_after_stop(spark, sf001, RUN_TS, stop_after=2)
    whole = run_once(spark, sf001, "search", RUN_TS)
    a = sorted(tuple(r) for r in resumed.collect())
    b = sorted(tuple(r) for r in whole.collect())
    assert a == b and len(a) > 0
    assert len(set((r[0], r[1]) for r in a)) == len(a)


def test_search_rows_and_captured_hour(spark, sf001):
    rows = run_once(spark, sf001, "search", RUN_TS).collect()
    assert {r.captured for r in rows} == {dt.datetime(2026, 12, 31, 18, 0)}
    nf = [r for r in rows if r.trackName == "not found"]
    assert nf and all(r.hit is None and r.trackId is None and not r.strongmatch for r in nf)
    assert all(r.strongmatch == (r.name == r.trackName) for r in rows if r.name and r.trackName)


def test_rerun_takes_next_keys_and_zero_limit_takes_none(spark, sf001):
    state = new_state(spark, sf001, "ratings_rerun")
    first = RatingsRun(spark, sf001, state, "r1")
    first.execute()
    k1 = {r.key for r in first.keys().collect()}
    saved = {r.key for r in first.appended().collect()}
    second = RatingsRun(spark, sf001, state, "r2")
    second.execute()
    k2 = {r.key for r in second.keys().collect()}
    assert saved and not (saved & k2)
    assert (k1 - saved) <= k2 or not (k1 - saved)
    empty = RatingsRun(spark, sf001, state, "r3", limit=0)
    assert empty.execute() == 0 and empty.appended().count() == 0


def test_budget_seq_and_limits(spark, sf001):
    b = Planner(spark, sf001).budget({"search": 7, "ratings": 0, "catalog": 3, "boxoffice": 1})
    got = {}
    for r in b.collect():
        got.setdefault(r.provider, []).append((r.seq, r.key))
    assert len(got["search"]) == 7 and "ratings" not in got and len(got["catalog"]) == 3
    keys = [k for _, k in sorted(got["search"])]
    assert keys == sorted(keys)
    ids = [int(k) for _, k in sorted(got["catalog"])]
    assert ids == sorted(ids)


def test_until_complete_never_repeats_a_title(spark, sf001):
    rows = until_complete(spark, sf001, RUN_TS).collect()
    runs_of = {}
    for r in rows:
        runs_of.setdefault(r.tconst, set()).add(r.run)
    assert rows and all(len(v) == 1 for v in runs_of.values())
    assert min(r.run for r in rows) == 1


def test_search_run_batches_are_saved_once(spark, sf001):
    state = new_state(spark, sf001, "search_batches")
    run = SearchRun(spark, sf001, state, "s1", run_ts=RUN_TS)
    first = run.execute(stop_after=1)
    again = SearchRun(spark, sf001, state, "s1", run_ts=RUN_TS)
    rest = again.execute()
    assert state.saved_batches("search", "s1") == set(range(5))
    assert again.execute() == 0
    assert first + rest == again.appended().count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in filmography_job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in filmography_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_latest_response_prefers_time_then_id(spark):
    from marquee.operators.latest import latest_per_key
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "ratings", "k", 500, "u", "a", t0), (2, "ratings", "k", 200, "u", "b", t0),
            (2, "ratings", "k", 200, "u", "b", t0),
            (3, "ratings", "k", 404, "u", "c", t0 - dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "response_id long, provider string, key string, status int, "
                                     "url string, body string, fetched_at timestamp")
    r = latest_per_key(df).where(F.col("key") == "k").first()
    assert (r.response_id, r.status) == (2, 200)


def test_box_office_run_equals_page_parse_of_its_keys(spark, sf001):
    from marquee.plans.boxoffice import box_office_page_parse
    from marquee.sources.tables import Tables
    got = sorted(tuple(r) for r in run_once(spark, sf001, "boxoffice", RUN_TS).collect())
    keys = Planner(spark, sf001).budget(provider="boxoffice").select(F.col("key").alias("tconst"))
    want = box_office_page_parse(Tables(spark, sf001).responses, RUN_TS).join(keys, "tconst", "left_semi")
    assert got == sorted(tuple(r) for r in want.collect()) and got


def test_until_complete_matches_simulated_runs(spark, sf001):
    from marquee.plans.search import SEARCH_HITS_FLAT_SQL
    from tests.oracle import duckdb_rows
    _, movies = duckdb_rows(sf001, "SELECT DISTINCT tconst FROM title_basics WHERE titleType = 'movie'")
    _, held = duckdb_rows(sf001, "SELECT DISTINCT key FROM saved_state "
                                 "WHERE provider = 'search' AND key IS NOT NULL")
    _, hits = duckdb_rows(sf001, f"SELECT tconst, count(*) FROM ({SEARCH_HITS_FLAT_SQL}) GROUP BY 1")
    rows_of = dict(hits)
    done = {k for (k,) in held}
    pending = sorted({m for (m,) in movies} - done)
    want, run = {}, 1
    while True:
        taken = pending[:500]
        added = [k for k in taken if k in rows_of]
        if not added:
            break
        for k in added:
            want[k] = (run, rows_of[k])
        pending = [k for k in pending if k not in set(added)]
        run += 1
    got = {}
    for r in until_complete(spark, sf001, RUN_TS).collect():
        n = got.get(r.tconst, (r.run, 0))[1]
        got[r.tconst] = (r.run, n + 1)
    assert got == want


def test_runs_save_their_outcome_counts_once(spark, sf001):
    from marquee.plans.pending import run_report_job
    want = {r.provider: (r.ok, r.errors, r.missing) for r in run_report_job(spark, sf001).collect()}
    for provider, run in (("ratings", RatingsRun), ("search", SearchRun)):
        state = new_state(spark, sf001, f"{provider}_counts")
        for _ in range(2):
            run(spark, sf001, state, "one").execute()
        kept = state.outcomes().collect()
        n = {r.outcome: r["keys"] for r in kept}
        assert len(kept) == len(n) and tuple(n.get(o, 0) for o in ("ok", "error", "missing")) == want[provider]


def test_search_run_cuts_title_names_to_its_keys(spark, sf001):
    run = SearchRun(spark, sf001, new_state(spark, sf001, "names"), "names", limit=5)
    plan = run.rows()._jdf.queryExecution().optimizedPlan().toString().split("\n")
    # The dump's names may only reach a join that could broadcast them once the run's keys have cut them down.
    scan = next(i for i, line in enumerate(plan) if "primaryTitle" in line and "Relation" in line)
    joins = [line for line in plan[:scan] if "Join" in line and line.index("Join") < plan[scan].index("Relation")]
    assert "LeftSemi" in joins[-1]
