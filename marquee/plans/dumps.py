"""Typing and profiling the bulk dumps.

Dumps arrive as text. ``typed_title_dump`` declares the title dump's types;
``integer_column_coercion`` decides per column whether every present value
is integral text; ``dump_column_stats`` measures how dirty each column is.
Each dump is profiled in one pass: its columns are stacked into
``(column, value)`` rows and aggregated per column, with the per-column
distinct count computed by Spark's two-level distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import DUMP_NULL, INTEGRAL_TEXT, dump_null, is_missing, strict_long
from marquee.sources.dumps import scan_dump
from marquee.sources.tables import Tables, table_path

DUMPS = ["title_basics", "title_akas", "title_episode", "name_basics"]

TITLE_TEXT_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "genres"]
TITLE_NUMBER_COLUMNS = ["isAdult", "startYear", "endYear", "runtimeMinutes"]


def typed_title_dump(title_basics: DataFrame) -> DataFrame:
    """The title dump with ``\\N`` as NULL and the flag, year and runtime columns as integers."""
    cols = {c: dump_null(c) for c in TITLE_TEXT_COLUMNS}
    cols.update({c: strict_long(dump_null(c)) for c in TITLE_NUMBER_COLUMNS})
    order = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
             "endYear", "runtimeMinutes", "genres"]
    return title_basics.select(*[cols[c].alias(c) for c in order])


def dump_typed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The title dump with markers as NULL and its flag, year and runtime columns as integers."""
    return typed_title_dump(scan_dump(spark, table_path(folder, "title_basics")))


def stacked(df: DataFrame, dump: str) -> DataFrame:
    """``(dump, column, value)`` for every cell of ``df``; values as text."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in df.columns])
    return df.select(F.lit(dump).alias("dump"), F.inline(cells))


def integer_column_coercion(dumps: dict[str, DataFrame]) -> DataFrame:
    """Per dump column: present values, and whether all of them are integral text within 64 bits."""
    parts = []
    for name, df in dumps.items():
        flags = []
        for c in df.columns:
            v = F.when(~is_missing(f"`{c}`"), F.col(f"`{c}`").cast("string"))
            ok = v.rlike(INTEGRAL_TEXT) & v.try_cast("long").isNotNull()
            flags += [F.count(v).alias(f"n_{c}"),
                      F.coalesce(F.bool_and(F.when(v.isNotNull(), ok)), F.lit(True)).alias(f"ok_{c}")]
        agg = df.agg(*flags)
        rows = F.array(*[F.struct(F.lit(c).alias("column"),
                                  ((F.col(f"n_{c}") > 0) & F.col(f"ok_{c}")).alias("converts"),
                                  F.col(f"n_{c}").alias("n_present")) for c in df.columns])
        parts.append(agg.select(F.lit(name).alias("dump"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integer_column_coercion_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return integer_column_coercion({d: getattr(t, d) for d in DUMPS})


def coerce_integer_columns(df: DataFrame, dump: str = "dump") -> DataFrame:
    """Cast to 64-bit integers exactly the columns whose every present value is integral text.

    The decision is one aggregate over all columns; only the list of column
    names that convert comes back to the driver.
    """
    flags = integer_column_coercion({dump: df}).where(F.col("converts")).select("column").collect()
    ints = {r["column"] for r in flags}
    return df.select(*[strict_long(dump_null(f"`{c}`")).alias(c) if c in ints else F.col(f"`{c}`")
                       for c in df.columns])


def dump_column_stats(dumps: dict[str, DataFrame]) -> DataFrame:
    """Per dump column: rows, ``\\N`` markers, distinct other values, longest other value."""
    cells = None
    for name, df in dumps.items():
        s = stacked(df, name)
        cells = s if cells is None else cells.unionByName(s)
    other = F.when(F.col("value") != DUMP_NULL, F.col("value"))
    return cells.groupBy("dump", "column").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value") == DUMP_NULL).alias("n_missing"),
        F.countDistinct(other).alias("n_distinct"),
        F.max(F.char_length(other)).cast("int").alias("max_chars"))


def dump_column_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dump_column_stats({d: getattr(t, d) for d in DUMPS})


def _int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS {c}")


DUMP_TYPED_LOAD_SQL = f"""
SELECT NULLIF(tconst, '{DUMP_NULL}') AS tconst, NULLIF(titleType, '{DUMP_NULL}') AS titleType,
       NULLIF(primaryTitle, '{DUMP_NULL}') AS primaryTitle, NULLIF(originalTitle, '{DUMP_NULL}') AS originalTitle,
       {_int_sql('isAdult')}, {_int_sql('startYear')}, {_int_sql('endYear')}, {_int_sql('runtimeMinutes')},
       NULLIF(genres, '{DUMP_NULL}') AS genres
FROM title_basics
"""

_DUMP_COLUMNS = {
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                     "endYear", "runtimeMinutes", "genres"],
    "title_akas": ["titleId", "ordering", "title", "region", "language", "types", "attributes",
                   "isOriginalTitle"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
}


def _coercion_sql() -> str:
    parts = []
    for dump, cols in _DUMP_COLUMNS.items():
        for c in cols:
            v = f"CASE WHEN \"{c}\" <> '{DUMP_NULL}' THEN \"{c}\" END"
            parts.append(
                f"SELECT '{dump}' AS dump, '{c}' AS \"column\", "
                f"count({v}) > 0 AND coalesce(bool_and(CASE WHEN {v} IS NOT NULL THEN "
                f"regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL END), "
                f"true) AS converts, "
                f"count({v}) AS n_present FROM {dump}")
    return "\nUNION ALL\n".join(parts)


def _stats_sql() -> str:
    parts = []
    for dump, cols in _DUMP_COLUMNS.items():
        for c in cols:
            v = f"CASE WHEN \"{c}\" <> '{DUMP_NULL}' THEN \"{c}\" END"
            parts.append(
                f"SELECT '{dump}' AS dump, '{c}' AS \"column\", count(*) AS n_rows, "
                f"count(*) FILTER (WHERE \"{c}\" = '{DUMP_NULL}') AS n_missing, "
                f"count(DISTINCT {v}) AS n_distinct, CAST(max(length({v})) AS INTEGER) AS max_chars "
                f"FROM {dump}")
    return "\nUNION ALL\n".join(parts)


INTEGER_COLUMN_COERCION_SQL = _coercion_sql()
DUMP_COLUMN_STATS_SQL = _stats_sql()
