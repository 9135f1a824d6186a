"""Column and ranking helpers shared by the training-data operators."""

from __future__ import annotations

import pickle
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class Portable:
    """Wraps a value for a broadcast, so that workers can read it without this package; there it is the value itself."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        arrays: list[pickle.PickleBuffer] = []  # written one by one, so large values aren't copied whole
        data = cloudpickle.dumps(self.value, protocol=5, buffer_callback=arrays.append)
        return partial(pickle.loads, buffers=arrays), (data,)


def named(column: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def others(df: DataFrame, added: list[str]) -> list[Column]:
    """The input columns that stay when ``added`` columns are put beside them."""
    taken = {a.lower() for a in added}
    return [named(c) for c in df.columns if c.lower() not in taken]


def row_struct(df: DataFrame, added: list[str]) -> Column:
    """The columns of ``others`` packed into one struct, so that helper columns can't clash."""
    return F.struct(*(others(df, added) or [F.lit(None).cast("int").alias("none")]))


def unpacked(df: DataFrame, source: DataFrame, added: list[str], row: str = "row") -> DataFrame:
    """Undo ``row_struct``: the kept input columns, then the added ones."""
    names = [c for c in source.columns if c.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col(row).getField(c).alias(c) for c in names], *added)


def rank_within(df: DataFrame, group: str, bucket: str, order: list[Column], rank: str = "rank",
                counted: DataFrame | None = None) -> DataFrame:
    """Number the rows of each group from 0, ordered by ``bucket`` and then by ``order``.

    A group may hold any share of all rows. Only the rows of one bucket of one
    group are sorted together; the counts of the buckets before it, a table with
    one row for each group and bucket, supply where its numbers start.
    ``group`` and ``bucket`` must not be null, and both must depend on the row's
    values alone. ``counted`` may give the same groups and buckets from a cheaper table.
    """
    before = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    starts = ((df if counted is None else counted).groupBy(F.col(group).alias("g"), F.col(bucket).alias("b")).agg(F.count("*").alias("n"))
              .select("g", "b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    here = Window.partitionBy(group, bucket).orderBy(*order)
    numbered = df.withColumn(rank, F.row_number().over(here) - 1)
    return (numbered.join(starts, (F.col(group) == F.col("g")) & (F.col(bucket) == F.col("b")))
            .withColumn(rank, F.col(rank) + F.col("start")).drop("g", "b", "start"))
