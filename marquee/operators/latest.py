"""The newest landed response per provider key.

Responses land once per fetch and are sometimes landed twice (same
``response_id``). A key's current response is the one with the greatest
``fetched_at``, ties broken by the greatest ``response_id``; exact repeats
therefore count once without a separate de-duplication step.

The pick is one ``max`` over a struct whose first fields are the ordering
fields. ``max`` is algebraic, so Spark combines it map-side: a key holding a
tenth of all rows (a provider hammered with retries) contributes one row per
input partition to the shuffle instead of all of its rows.

Only narrow columns belong in that struct, because Spark sorts its rows. Bodies
are attached afterwards (``newest_answers``) by a hash join with the picked ids,
which neither sorts bodies nor moves those of failed responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(responses: DataFrame, payload: Sequence[str] = ("status", "url"),
                   provider: str | None = None,
                   keys: Sequence[str] = ("provider", "key")) -> DataFrame:
    """One row per ``keys`` with the newest response's ``fetched_at``, ``response_id`` and ``payload``."""
    df = responses if provider is None else responses.where(F.col("provider") == provider)
    best = F.max(F.struct("fetched_at", "response_id", *payload)).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, "_latest.*")


def newest_answers(responses: DataFrame, provider: str, *values: str | Column) -> DataFrame:
    """Each key's newest response when it is a 200, with ``values`` worked out from its row.

    ``values`` are computed before the shuffle: a job that passes the parsed
    fields it needs moves those instead of whole bodies. Landed copies of one
    response give equal rows and count once.
    """
    landed = responses.where(F.col("provider") == provider)
    newest = latest_per_key(landed).where(F.col("status") == 200)
    rows = landed.where(F.col("status") == 200).select("response_id", *values)
    return rows.join(newest.hint("shuffle_hash"), "response_id").distinct()
