"""Delimited recipe text with embedded JSON, to nested records.

Each line is ``recipe_id|recipe_name|ingredients`` with blanks around the
fields and a JSON array of ``{title, quantity}`` in the last one. A line
splits at its first two ``|`` only, so a ``|`` inside the JSON is kept. Good
lines become records whose ingredient list is a real nested array; lines
that don't split, carry a non-integer id or hold unparsable JSON go to a
quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.payloads import parse_array
from marquee.functions.text import strict_long, trim_space
from marquee.session import work_dir
from marquee.sources.sinks import save_table, to_json_records
from marquee.sources.tables import Tables

INGREDIENT = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("quantity", T.StringType()),
])


def split_recipes(recipe_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed fields and a ``reason`` (NULL for good lines)."""
    lines = recipe_lines.where(~F.col("line").rlike(r"^\s*\z"))
    parts = F.split("line", r"\|", 3)
    parsed = lines.select(
        "line_no", "line", F.size(parts).alias("_n"),
        trim_space(F.get(parts, 0)).alias("_id"), F.get(parts, 1).alias("recipe_name"),
        trim_space(F.get(parts, 2)).alias("_json"))
    parsed = parsed.select("*", strict_long("_id").alias("recipe_id"), parse_array("_json", INGREDIENT).alias("ingredients"))
    bad_json = (F.col("ingredients").isNull()
                | F.exists("ingredients", lambda x: x.isNull()))
    reason = (F.when(F.col("_n") < 3, "split").when(F.col("recipe_id").isNull(), "id")
              .when(bad_json, "json"))
    return parsed.select("line_no", "line", "recipe_id", "recipe_name", "ingredients",
                         reason.alias("reason"))


def recipe_records(recipe_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: good lines as nested records, and bad lines with a reason."""
    s = split_recipes(recipe_lines)
    good = s.where(F.col("reason").isNull()).select("line_no", "recipe_id", "recipe_name", "ingredients")
    bad = s.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return good, bad


def recipe_nested_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the recipe lines, save quarantine and JSON records, return the saved records."""
    out = work_dir(spark, "recipes")
    good, bad = recipe_records(Tables(spark, folder).recipe_lines)
    saved = save_table(good, f"{out}/records")
    save_table(bad, f"{out}/quarantine")
    to_json_records(saved, ["recipe_id", "recipe_name", "ingredients"]).write.text(f"{out}/json")
    return saved


RECIPE_NESTED_RECORDS_SQL = r"""
WITH l AS (SELECT line_no, line FROM recipe_lines WHERE NOT regexp_full_match(line, '\s*')),
p AS (SELECT line_no, regexp_matches(line, '^[^|]*\|[^|]*\|') AS ok,
             trim(regexp_extract(line, '^([^|]*)\|([^|]*)\|(.*)$', 1)) AS id_t,
             regexp_extract(line, '^([^|]*)\|([^|]*)\|(.*)$', 2) AS recipe_name,
             trim(regexp_extract(line, '^([^|]*)\|([^|]*)\|(.*)$', 3)) AS ing
      FROM l),
v AS (SELECT *, CASE WHEN json_valid(ing) AND json_type(ing) = 'ARRAY' THEN ing END AS j FROM p
      WHERE ok AND regexp_full_match(id_t, '[+-]?[0-9]+') AND TRY_CAST(id_t AS BIGINT) IS NOT NULL)
SELECT line_no, CAST(id_t AS BIGINT) AS recipe_id, recipe_name,
       from_json(j, '[{"title":"VARCHAR","quantity":"VARCHAR"}]') AS ingredients
FROM v WHERE j IS NOT NULL
  AND coalesce(list_bool_and(list_transform(from_json(j, '["JSON"]'), lambda x: json_type(x) = 'OBJECT')), true)
"""
