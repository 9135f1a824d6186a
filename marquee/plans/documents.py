"""One nested record for each title, with everything that is held on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_missing
from marquee.plans.boxoffice import box_office_page_parse
from marquee.plans.credits import title_roles
from marquee.plans.dumps import typed_title_dump
from marquee.plans.ratings import ratings_pairs
from marquee.plans.search import search_hits_flat
from marquee.session import work_dir
from marquee.sources.sinks import save_table, to_json_records
from marquee.sources.tables import Tables


def listed(rows: DataFrame, key: str, name: str, order: list[str], fields: list[str]) -> DataFrame:
    """``(tconst, name)``: each title's rows as a list of structs, in ``order`` with NULLs last."""
    # Ascending structs put NULL first, so each field is preceded by whether it is missing.
    rank = F.struct(*[c for o in order for c in (F.col(o).isNull().alias(f"no_{o}"), F.col(o).alias(f"by_{o}"))])
    lists = rows.groupBy(F.col(key).alias("tconst")).agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), F.struct(*fields).alias("row")))).alias(name))
    return lists.select("tconst", F.col(name)["row"].alias(name))


def title_documents(title_basics: DataFrame, title_akas: DataFrame, title_principals: DataFrame, name_basics: DataFrame,
                    responses: DataFrame) -> DataFrame:
    """Every title of the dump with its names, people, ratings, box-office releases and store hits.

    Each list is gathered by title before it is joined, so every join meets one row a title.
    """
    names = title_akas.where(~is_missing("title")).groupBy(F.col("titleId").alias("tconst")) \
        .agg(F.array_sort(F.collect_set("title")).alias("names"))
    people = listed(title_roles(title_principals, name_basics, title_basics), "tconst", "people", ["billing", "nconst", "category"],
                    ["nconst", "primaryName", "category", "characters"])
    ratings = listed(ratings_pairs(responses), "imdbID", "ratings", ["Source"], ["Source", "Value"])
    releases = listed(box_office_page_parse(responses), "tconst", "releases", ["release_group", "rollout", "domestic", "all_worldwide"],
                      ["release_group", "rollout", "domestic", "all_worldwide"])
    hits = listed(search_hits_flat(responses).where("hit is not null"), "tconst", "store_hits", ["hit"], ["hit", "trackId", "trackName"])
    docs = typed_title_dump(title_basics).select("tconst", "primaryTitle", "titleType", "startYear", F.split("genres", ",").alias("genres"))
    for part in (names, people, ratings, releases, hits):
        docs = docs.join(part, "tconst", "left")
    return docs.select("tconst", "primaryTitle", "titleType", "startYear", *[
        F.coalesce(c, F.array()).alias(c) for c in ("genres", "names", "people", "ratings", "releases", "store_hits")])


def title_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save each title as one JSON object that a web page or search index can load, and return the saved records."""
    t, out = Tables(spark, folder), work_dir(spark, "title_documents")
    docs = save_table(title_documents(t.title_basics, t.title_akas, t.title_principals, t.name_basics, t.responses), f"{out}/records")
    to_json_records(docs).write.text(f"{out}/json")
    return docs
