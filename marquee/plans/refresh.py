"""One refresh: the filmography, the four provider runs and their report.

The runs share one state store and follow one another; each appends to the
state without rewriting it. The report counts what each run attempted and how it ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.pending import PROVIDERS, run_report
from marquee.plans.runs import DEFAULT_RUN_TS, RUNS, new_state
from marquee.plans.titles import filmography, person_title_bridge
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables


def refresh_all(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                limits: dict[str, int] | None = None) -> DataFrame:
    """Build and save the filmography, run every provider once, return the run report."""
    t = Tables(spark, folder)
    out = work_dir(spark, "refresh")
    bridge = save_table(person_title_bridge(t.name_basics), f"{out}/bridge")
    save_table(filmography(bridge, t.name_basics, t.title_basics), f"{out}/name_and_titles")
    state = new_state(spark, folder, "refresh_state")
    outcomes = None
    for provider in PROVIDERS:
        limit = (limits or {}).get(provider)
        run = RUNS[provider](spark, folder, state, f"refresh-{run_ts:%Y%m%dT%H%M%S}", limit, run_ts)
        run.execute()
        o = run.outcomes()
        outcomes = o if outcomes is None else outcomes.unionByName(o)
    return save_table(run_report(outcomes, spark), f"{out}/run_report")


def refresh_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_all(spark, folder)
