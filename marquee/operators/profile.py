"""Profiling columns by content.

``profile_columns`` gives every column one semantic type in a single global
aggregate (one boolean flag per column and rule, combined map-side) followed
by a ``stack`` into ``(column, type)`` rows; nothing is collected.

Rules, first match wins, and one matching value classifies the whole column:

1. a column that is neither text nor a list reports its Spark type name;
2. ``list`` for array columns;
3. ``url`` if any value contains ``http``;
4. ``usd`` if any whole value matches ``^\\$[0-9,]*$`` (a lone ``$`` does, ``$1.50`` does not);
5. ``artwork`` if any whole value matches ``^/.*\\.jpg$``;
6. ``string`` for any other text column, including one that is all NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USD_TEXT = r"^\$[0-9,]*\z"
ARTWORK_PATH = r"^/.*\.jpg\z"


def _flag(cond: F.Column) -> F.Column:
    return F.coalesce(F.bool_or(cond), F.lit(False))


def profile_columns(df: DataFrame) -> DataFrame:
    """``(column, type)`` for every column of ``df``, by the rules above."""
    aggs, types = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            types.append((f.name, F.lit("list")))
        elif isinstance(f.dataType, T.StringType):
            aggs += [_flag(c.contains("http")).alias(f"u{i}"),
                     _flag(c.rlike(USD_TEXT)).alias(f"d{i}"),
                     _flag(c.rlike(ARTWORK_PATH)).alias(f"a{i}")]
            kind = (F.when(F.col(f"u{i}"), "url").when(F.col(f"d{i}"), "usd")
                    .when(F.col(f"a{i}"), "artwork").otherwise("string"))
            types.append((f.name, kind))
        else:
            types.append((f.name, F.lit(f.dataType.simpleString())))
    flags = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_one"))
    pairs = [F.struct(F.lit(name).alias("column"), kind.alias("type")) for name, kind in types]
    return flags.select(F.inline(F.array(*pairs)))


def heavy_hitters(items: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.0025) -> DataFrame:
    """Items whose share of all non-NULL values is at least ``support``, with estimated counts.

    Every item with count >= ``support * N`` is returned and none with count
    < ``(support - 2 * error) * N``; estimates are at most ``error * N`` off.
    One pass: each partition sends a sketch of fixed size, whatever its rows hold.
    Returns ``(item, estimate, n)``.
    """
    k = math.ceil(1 / (support - error))
    # The sketch errs by 3.5 / m of the rows; m, its table, is a third larger than what it tracks.
    tracked = max(k, math.ceil(0.75 * 3.5 / error))
    value = F.col(column).cast("string").alias("v")
    top = items.select(value).where(F.col("v").isNotNull()).agg(
        F.expr(f"approx_top_k(v, {k}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (top.select("n", F.inline("top").alias("item", "estimate"))
            .where(F.col("estimate") >= (support - error) * F.col("n")).select("item", "estimate", "n"))
