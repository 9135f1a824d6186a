"""Readers for the other published files: JSON-lines exports, seed lists, delimited text.

The landing tables hold these files' contents already split into rows; these
readers turn the files themselves into the same shapes, so the jobs run
unchanged on freshly downloaded files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import export_date


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A (gzipped) JSON-lines file read with a declared schema; malformed lines give NULL fields."""
    return spark.read.schema(schema).json(path)


def scan_seed_list(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of ``{"tconst": ...}`` objects as wanted-title rows."""
    seeds = spark.read.option("multiLine", "true").schema("tconst string").json(path)
    return seeds.select(F.lit("title").alias("wanted_kind"), F.col("tconst").alias("wanted_value"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as ``(line_no, line)``; ``line_no`` follows file order.

    The numbers are unique and increase through each file but are not
    contiguous, which is all a line key needs.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        F.col("value").alias("line"))


def export_lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue export files as ``(export_file, line_no, line)``, the landing table's shape."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("export_file"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return lines


def newest_snapshot_path(spark: SparkSession, folder: str,
                         pattern: str = "movie_ids_*.json.gz") -> str | None:
    """Path of the export in ``folder`` whose file name carries the latest date.

    Only the file listing is read (``binaryFile`` with the content column
    pruned); the chosen path is one value brought to the driver.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
               .select("path"))
    best = listing.select(F.max_by("path", export_date(F.regexp_extract("path", r"([^/]+)$", 1)))
                          .alias("p")).first()
    return best.p if best else None
