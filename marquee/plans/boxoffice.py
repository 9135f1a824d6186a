"""Box-office pages to release rows.

Each box-office key's newest landed page (status 200) is parsed once
(``operators.html``) into long rows, which are written to the shared
checkpoint folder because several outputs read them. From there everything
is Spark: header renames, the all-release totals and the release details,
the default ``Original Release`` row, money text to integers, and the attach
of totals and details to the original release. Pages whose URL no longer ends
in the requested id were redirected: their tables are not trusted, but their
totals and details still are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import (DUMP_NULL, dash_null, hour_of, leading_label,
                                    strict_long, url_path_stem, usd_to_long)
from marquee.operators.html import extract_page_rows
from marquee.operators.latest import latest_per_key, newest_answers
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import Tables

ORIGINAL_RELEASE = "Original Release"

# Table headers as published, and the names the release rows use.
HEADER_RENAMES = {"Area": "Release Group", "Release Date": "Rollout", "Gross": "Domestic"}

# Totals and details attached to the original release, with their output columns.
TOTALS = {"AllDomestic": "all_domestic", "AllInternational": "all_international",
          "AllWorldwide": "all_worldwide"}
DETAILS = {"Domestic Distributor": "domestic_distributor", "Domestic Opening": "domestic_opening",
           "Earliest Release Date": "earliest_release_date", "MPAA": "mpaa",
           "Running Time": "running_time"}
MONEY_COLUMNS = ["domestic", "all_domestic", "all_international", "all_worldwide",
                 "domestic_opening"]
DISTRIBUTOR_NOISE = "See full company information"
DROPPED_DETAIL = "IMDbPro"
NOT_FOUND = "not found"

PAGE_PARSE_COLUMNS = ["tconst", "release_group", "rollout", "domestic", "all_domestic",
                      "all_international", "all_worldwide", "domestic_distributor",
                      "domestic_opening", "earliest_release_date", "mpaa", "running_time",
                      "search", "captured"]

# Runs without an explicit time use this one, so repeated runs agree.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def redirected(url: str = "url", key: str = "key") -> F.Column:
    """A page was redirected when its URL's path stem is not the requested key."""
    return url_path_stem(url) != F.col(key)


def latest_pages(responses: DataFrame) -> DataFrame:
    """Each box-office key's newest response when it is a 200: ``key, response_id, url, body,
    fetched_at, redirected``."""
    return newest_answers(responses, "boxoffice", "body") \
        .select("key", "response_id", "url", "body", "fetched_at", redirected().alias("redirected"))


def latest_page_index(responses: DataFrame) -> DataFrame:
    """``latest_pages`` without the bodies, for the steps that follow the parsing."""
    latest = latest_per_key(responses, provider="boxoffice").where(F.col("status") == 200)
    return latest.select("key", "response_id", "url", "fetched_at", redirected().alias("redirected"))


def parsed_rows(pages: DataFrame) -> DataFrame:
    """The pages' long rows, written once to the shared checkpoint folder."""
    ensure_checkpoint_dir(pages.sparkSession)
    return extract_page_rows(pages).checkpoint()


def box_office_redirects(responses: DataFrame) -> DataFrame:
    """Every distinct 200 box-office response with its redirect flag."""
    pages = responses.where((F.col("provider") == "boxoffice") & (F.col("status") == 200)) \
        .select("response_id", "key", redirected().alias("redirected"))
    return pages.distinct()


def box_office_redirects_job(spark: SparkSession, folder: str) -> DataFrame:
    return box_office_redirects(Tables(spark, folder).responses)


def renamed_header(c: str = "name") -> F.Column:
    out = F.col(c)
    for old, new in HEADER_RENAMES.items():
        out = F.when(F.col(c) == old, F.lit(new)).otherwise(out)
    return out


def table_cells(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Cells of trusted (not redirected) pages with standardised headers; ``pos`` is the column."""
    trusted = pages.where(~F.col("redirected")).select("key")
    return (rows.where(F.col("kind") == "cell").join(trusted, "key", "left_semi")
            .select("key", "table_no", "row_no", "pos", renamed_header().alias("header"),
                    dash_null("value").alias("value")))


def box_office_tables(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per ``(key, table_no, row_no, header)``; a repeated header keeps its first cell."""
    return (table_cells(rows, pages).groupBy("key", "table_no", "row_no", "header")
            .agg(F.min_by("value", "pos").alias("value")))


def box_office_summary(rows: DataFrame) -> DataFrame:
    """Totals as ``(key, name, value)`` with names such as ``AllDomestic``; first value wins."""
    s = rows.where(F.col("kind") == "summary").select("key", "pos",
                                                      leading_label("name").alias("name"), "value")
    return s.groupBy("key", "name").agg(F.min_by("value", "pos").alias("value"))


def box_office_details(rows: DataFrame) -> DataFrame:
    """Details as ``(key, name, value)``, or one ``Domestic Distributor = not found`` row."""
    found = rows.where((F.col("kind") == "flags") & (F.col("value") == "true")).select("key")
    missing = rows.where((F.col("kind") == "flags") & (F.col("value") != "true")) \
        .select("key", F.lit("Domestic Distributor").alias("name"), F.lit(NOT_FOUND).alias("value"))
    value = F.when(F.col("name") == "Domestic Distributor",
                   F.replace(F.col("value"), F.lit(DISTRIBUTOR_NOISE), F.lit(""))).otherwise(F.col("value"))
    d = (rows.where((F.col("kind") == "detail") & (F.col("name") != DROPPED_DETAIL))
         .join(found, "key", "left_semi").select("key", "pos", "name", value.alias("value")))
    first = d.groupBy("key", "name").agg(F.min_by("value", "pos").alias("value"))
    return first.unionByName(missing)


def page_parse(pages: DataFrame, rows: DataFrame, captured: F.Column,
               money_as_text: bool = False) -> DataFrame:
    """Release rows of every page, totals and details on the original release, money as integers.

    ``captured`` is evaluated per page (a run time, or the page's own fetch time).
    With ``money_as_text`` the money columns keep their page text, as saved state does.
    """
    cells = table_cells(rows, pages)

    def cell(header: str) -> F.Column:
        return F.min_by("value", F.when(F.col("header") == header, F.col("pos")))

    release = cells.groupBy("key", "table_no", "row_no").agg(
        cell("Release Group").alias("release_group"), cell("Rollout").alias("rollout"),
        cell("Domestic").alias("domestic"))
    first = F.min_by(F.struct("rollout", "domestic"), F.struct("table_no", "row_no"))
    release = release.groupBy("key", "release_group").agg(first.alias("_r")) \
        .select("key", "release_group", "_r.rollout", "_r.domestic")
    has_original = release.where(F.col("release_group") == ORIGINAL_RELEASE).select("key")
    defaults = (pages.select("key").join(has_original, "key", "left_anti")
                .select("key", F.lit(ORIGINAL_RELEASE).alias("release_group"),
                        F.lit(None).cast("string").alias("rollout"),
                        F.lit(None).cast("string").alias("domestic")))
    release = release.unionByName(defaults)

    extras = box_office_summary(rows).unionByName(box_office_details(rows))
    wanted = {**TOTALS, **DETAILS}
    extras = extras.where(F.col("name").isin(list(wanted))).groupBy("key").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(c) for n, c in wanted.items()])
    extras = extras.withColumnRenamed("key", "_extras_key")
    on_original = ((F.col("key") == F.col("_extras_key"))
                   & (F.col("release_group") == ORIGINAL_RELEASE))
    joined = release.join(extras, on_original, "left").drop("_extras_key")
    joined = joined.join(pages.select("key", F.col("url").alias("search"),
                                      captured.alias("captured")), "key")

    def out(c: str) -> F.Column:
        v = dash_null(c)
        return (usd_to_long(v) if c in MONEY_COLUMNS and not money_as_text else v).alias(c)

    return joined.select(
        F.col("key").alias("tconst"),
        *[out(c) for c in PAGE_PARSE_COLUMNS[1:-2]], "search", "captured")


def box_office_page_parse(responses: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    rows = parsed_rows(latest_pages(responses))
    return page_parse(latest_page_index(responses), rows, hour_of(F.lit(run_ts)))


def box_office_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    responses = Tables(spark, folder).responses
    return box_office_tables(parsed_rows(latest_pages(responses)), latest_page_index(responses)) \
        .select("key", "table_no", "row_no", "header", "value")


def box_office_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = latest_pages(Tables(spark, folder).responses)
    return box_office_summary(parsed_rows(pages))


def box_office_details_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = latest_pages(Tables(spark, folder).responses)
    return box_office_details(parsed_rows(pages))


def box_office_page_parse_job(spark: SparkSession, folder: str,
                              run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every box-office key's newest page as release rows, totals and details on the original."""
    return box_office_page_parse(Tables(spark, folder).responses, run_ts)


def original_releases(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("release_group") == ORIGINAL_RELEASE)


def box_office_gross_by_year(parsed: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Movies and summed domestic and worldwide gross per release year of the title."""
    years = title_basics.select("tconst", strict_long(F.when(F.col("startYear") != DUMP_NULL,
                                                             F.col("startYear")))
                                .try_cast("int").alias("year"))
    return (original_releases(parsed).join(years, "tconst")
            .groupBy("year").agg(F.countDistinct("tconst").alias("movies"),
                                 F.sum("all_domestic").alias("domestic"),
                                 F.sum("all_worldwide").alias("worldwide")))


def box_office_gross_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return box_office_gross_by_year(box_office_page_parse(t.responses), t.title_basics)


def approx_gross_quantiles(parsed: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of worldwide gross over original releases (rank error 1/accuracy)."""
    values = original_releases(parsed).where(F.col("all_worldwide").isNotNull())
    approx = values.agg(F.percentile_approx("all_worldwide", list(qs), accuracy).alias("v"))
    return approx.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def approx_gross_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_gross_quantiles(box_office_page_parse(Tables(spark, folder).responses))


BOX_OFFICE_REDIRECTS_SQL = r"""
SELECT response_id, key,
  regexp_replace(regexp_extract(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', ''),
                 '[?#].*$', ''), '([^/]+)/*$', 1), '(.)\.[^.]*$', '\1') <> key AS redirected
FROM (SELECT DISTINCT ON (response_id) * FROM responses WHERE provider = 'boxoffice' AND status = 200)
"""
