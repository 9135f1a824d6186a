"""Bulk dump readers and tab-separated subset files.

The published dumps are gzipped tab-separated text with a header line, where
``\\N`` marks a missing value. They are read with quoting off: a title such as
``"Open Quote`` would otherwise swallow the fields after it. A gzip file is a
single task, so what several jobs need of a large dump is saved as Parquet once
and read from there.

Subsets cut from the dumps are saved as tab-separated text with a header, a
missing value written as an empty field, quotes doubled, and blanks and line
breaks kept. A file that may hold line breaks can't be split between tasks, so
subsets are saved in files of bounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import DUMP_NULL

# Options shared by the subset writer and reader, so that files round-trip.
_SUBSET_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "maxRecordsPerFile": "500000",
}


def scan_dump(spark: SparkSession, path: str, schema: T.StructType | None = None,
              null_marker: bool = True) -> DataFrame:
    """Read a dump as text columns. Parquet paths are read directly; others as TSV, quoting off.

    With ``null_marker`` the ``\\N`` marker reads as NULL; without it the text is kept.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    reader = (spark.read.option("sep", "\t").option("header", "true").option("quote", "")
              .option("escape", "").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if null_marker:
        reader = reader.option("nullValue", DUMP_NULL)
    else:
        reader = reader.option("nullValue", None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def missing_to_null(df: DataFrame) -> DataFrame:
    """Turn the ``\\N`` marker into NULL in every text column."""
    return df.select([
        F.when(F.col(f.name) != DUMP_NULL, F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_tsv_subset(df: DataFrame, path: str) -> None:
    """Save a subset as tab-separated text with a header; ``\\N`` is written as an empty field."""
    (missing_to_null(df).write.mode("errorifexists").options(**_SUBSET_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""').csv(path))


# A quoted empty field reads as this marker, so it can be told apart from an empty
# (missing) field and turned back into an empty string.
_QUOTED_EMPTY = "\u0001"


def scan_tsv_subset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a saved subset back: all columns text, an empty field NULL, ``""`` an empty string."""
    reader = spark.read.options(**_SUBSET_OPTIONS).option("emptyValue", _QUOTED_EMPTY)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select([
        F.when(F.col(f"`{f.name}`") == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])
