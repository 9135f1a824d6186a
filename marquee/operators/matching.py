"""Matching rows against a list of wanted values.

``contains_any`` keeps rows whose text contains any wanted value as a literal
substring. A short list is broadcast and checked row by row (a broadcast
nested-loop semi-join, rows x values). Beyond ``broadcast_limit`` values that
cost grows with the list, so the match turns into hash joins instead: for each
distinct value length ``L`` every length-``L`` window of the text is produced
and equi-joined with the values of that length. Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT = 10_000


def contains_any(df: DataFrame, key: str, text: str, values: DataFrame, value: str,
                 broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``key`` of every row of ``df`` whose ``text`` contains some ``value`` (duplicates possible)."""
    wanted = values.select(F.col(value).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    n = wanted.count()
    if n == 0:
        return df.select(key).limit(0)
    if n <= broadcast_limit:
        cond = F.col(text).contains(F.col("_value"))
        return df.join(F.broadcast(wanted), cond, "left_semi").select(key)
    lengths = [r[0] for r in wanted.select(F.length("_value").alias("n")).distinct().collect()]
    parts = []
    for n_chars in lengths:
        t = F.col(text)
        starts = F.when(F.length(t) >= n_chars, F.sequence(F.lit(1), F.length(t) - n_chars + 1))
        grams = df.select(key, F.explode(F.transform(starts, lambda i: F.substring(t, i, n_chars)))
                          .alias("_gram"))
        of_len = wanted.where(F.length("_value") == n_chars)
        parts.append(grams.join(of_len, grams["_gram"] == of_len["_value"], "left_semi").select(key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
