"""Named landing tables in one folder.

A landing folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers are lazy; nothing is scanned until a job runs, so Catalyst prunes the
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landing table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the landing tables of one folder: ``Tables(spark, f).responses``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
