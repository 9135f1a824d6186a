"""Writers for job outputs.

Outputs go to fresh folders. A job never overwrites the folder it reads: on
Spark that would truncate the input before the plan has read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when none was written yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def to_json_records(df: DataFrame, cols: list[str] | None = None, name: str = "json") -> DataFrame:
    """One JSON object per row, nested arrays kept nested and NULL fields kept as ``null``."""
    cols = cols or df.columns
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(name))
