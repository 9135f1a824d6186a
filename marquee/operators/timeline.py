"""Values carried along time within groups of any size.

A window over a whole group sorts it in one task, which a key with a large share of
all rows doesn't allow. Here a group is cut into buckets of time. Windows run inside
the buckets, and a table with one row for each bucket carries values across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(time: str, unit: str) -> Column:
    """The hour, day or month of a time; rows without a time share the first bucket."""
    return F.coalesce(F.date_trunc(unit, F.col(time)), F.to_timestamp(F.lit("0001-01-01")))


def carried(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], value: Column, name: str,
            back: bool = True, own: bool = False) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` among the group's rows before this one.

    ``order`` ranks the rows, NULL first, and ``bucket`` must rise with it; neither it
    nor ``group`` may be NULL. With ``back=False`` the earliest value after the row is
    taken; with ``own`` the row itself counts too.
    """
    ranked = [F.col(c).asc_nulls_first() if back else F.col(c).desc_nulls_last() for c in order]
    inside = Window.partitionBy(*group, bucket).orderBy(*ranked).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    across = Window.partitionBy(*group).orderBy(F.asc(bucket) if back else F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_value", value)
    pick = F.max_by if back else F.min_by
    edges = df.groupBy(*group, bucket).agg(pick("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_edge")) \
        .select(*group, bucket, F.last("_edge", ignorenulls=True).over(across).alias("_before"))
    return (df.withColumn(name, F.last("_value", ignorenulls=True).over(inside)).join(edges, [*group, bucket])
            .withColumn(name, F.coalesce(name, "_before")).drop("_value", "_before"))
