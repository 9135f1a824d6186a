"""Who is credited on which title, and what follows from shared credits.

Credits come from the principals dump, one row per person, title and role. The
jobs reduce them to distinct pairs before any join, and join names last, to the
rows that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import DUMP_NULL, digits_to_long, dump_null
from marquee.plans.boxoffice import box_office_page_parse, original_releases
from marquee.plans.titles import known_for_entries
from marquee.sources.tables import Tables

# A JSON array that holds nothing but texts; its escapes are checked by the parser.
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
TEXT_ARRAY = rf'^[ \t\r\n]*\[[ \t\r\n]*(?:{_TEXT}[ \t\r\n]*(?:,[ \t\r\n]*{_TEXT}[ \t\r\n]*)*+)?\][ \t\r\n]*\z'


def people_names(name_basics: DataFrame, key: str = "nconst", name: str = "primaryName") -> DataFrame:
    return name_basics.select(F.col("nconst").alias(key), dump_null("primaryName").alias(name))


def distinct_credits(title_principals: DataFrame) -> DataFrame:
    """``(tconst, nconst)`` once for each person on a title, whatever their roles."""
    return title_principals.select("tconst", "nconst").distinct()


def known_for_titles(name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Distinct ``(nconst, tconst)`` of known-for entries that name a title of the dump."""
    return known_for_entries(name_basics).distinct().join(title_basics.select("tconst"), "tconst", "left_semi")


def texts_of(array: str) -> Column:
    """The elements of a JSON array of texts; any other text gives NULL."""
    return F.when(F.col(array).rlike(TEXT_ARRAY), F.from_json(array, "array<string>"))


def title_roles(title_principals: DataFrame, name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """One row per title, person and category: names, billing, jobs, characters, known-for flag."""
    roles = title_principals.groupBy("tconst", "nconst", "category").agg(
        F.min(digits_to_long("ordering")).alias("billing"),
        F.array_sort(F.collect_set(dump_null("job"))).alias("jobs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(texts_of("characters"))))).alias("characters"))
    titles = title_basics.select("tconst", dump_null("primaryTitle").alias("primaryTitle"))
    known = known_for_titles(name_basics, title_basics).withColumn("known", F.lit(True))
    return (roles.join(titles, "tconst", "left").join(people_names(name_basics), "nconst", "left")
            .join(known, ["nconst", "tconst"], "left")
            .select("tconst", "nconst", "category", "primaryTitle", "primaryName", "billing", "jobs", "characters",
                    F.coalesce("known", F.lit(False)).alias("known_for")))


def title_principals_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, the people credited and their roles."""
    t = Tables(spark, folder)
    return title_roles(t.title_principals, t.name_basics, t.title_basics)


def frequent_collaborators(title_principals: DataFrame, name_basics: DataFrame, title_basics: DataFrame,
                           min_titles: int = 2, block: int = 500) -> DataFrame:
    """Pairs of people credited together on ``min_titles`` titles or more, with the span of years.

    People on fewer titles can be in no such pair, so they leave before titles
    are paired with themselves; most people of the dump have one title. The people
    of a title are dealt into blocks of about ``block``, and each two blocks meet on
    their own, so no task pairs all people of a title with very many credits.
    """
    credits = distinct_credits(title_principals)
    busy = credits.groupBy("nconst").agg(F.count("*").alias("n")).where(F.col("n") >= min_titles)
    years = title_basics.select("tconst", digits_to_long("startYear").alias("year"))
    credits = credits.join(busy, "nconst", "left_semi")
    blocks = credits.groupBy("tconst").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = credits.join(blocks, "tconst").withColumn("mine", F.pmod(F.xxhash64("nconst"), F.col("blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.join(years, "tconst", "left").select("tconst", F.col("nconst").alias("nconst_a"), "year", F.col("mine").alias("i"), each.alias("j"))
    b = dealt.select("tconst", F.col("nconst").alias("nconst_b"), F.col("mine").alias("j"), each.alias("i"))
    pairs = (a.join(b, ["tconst", "i", "j"]).where(F.col("nconst_a") < F.col("nconst_b"))
             .groupBy("nconst_a", "nconst_b")
             .agg(F.count("*").alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
             .where(F.col("titles") >= min_titles))
    return (pairs.join(people_names(name_basics, "nconst_a", "name_a"), "nconst_a", "left")
            .join(people_names(name_basics, "nconst_b", "name_b"), "nconst_b", "left")
            .select("nconst_a", "nconst_b", "name_a", "name_b", "titles", "first_year", "last_year"))


def frequent_collaborators_job(spark: SparkSession, folder: str) -> DataFrame:
    """People credited together on at least two titles."""
    t = Tables(spark, folder)
    return frequent_collaborators(t.title_principals, t.name_basics, t.title_basics)


def person_box_office(title_principals: DataFrame, name_basics: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per person with a title of known gross: titles, worldwide gross, and the best-earning title."""
    gross = original_releases(parsed).select("tconst", F.col("all_worldwide").alias("gross"))
    # The least of (-gross, tconst) is the greatest gross, the smallest id deciding ties.
    best = F.min(F.when(F.col("gross").isNotNull(), F.struct((-F.col("gross")).alias("loss"), "tconst")))
    people = (distinct_credits(title_principals).join(gross, "tconst", "left").groupBy("nconst")
              .agg(F.count("*").alias("credited"), F.count("gross").alias("grossing"),
                   F.sum("gross").alias("worldwide"), best.alias("best"))
              .where(F.col("grossing") > 0))
    return people.join(people_names(name_basics), "nconst", "left").select(
        "nconst", "primaryName", "credited", "grossing", "worldwide", F.col("best.tconst").alias("best_tconst"))


def person_box_office_job(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide gross of the titles each person is credited on."""
    t = Tables(spark, folder)
    return person_box_office(t.title_principals, t.name_basics, box_office_page_parse(t.responses))


def related_titles(name_basics: DataFrame, title_basics: DataFrame, k: int = 10) -> DataFrame:
    """For every title, the ``k`` titles whose known-for people overlap most with its own (Jaccard)."""
    links = known_for_titles(name_basics, title_basics)
    people = links.groupBy("tconst").agg(F.count("*").alias("n"))
    other = links.withColumnRenamed("tconst", "related_tconst")
    shared = (links.join(other, "nconst").where(F.col("tconst") != F.col("related_tconst"))
              .groupBy("tconst", "related_tconst").agg(F.count("*").alias("shared")))
    both = shared.join(people, "tconst").join(
        people.select(F.col("tconst").alias("related_tconst"), F.col("n").alias("m")), "related_tconst")
    scored = both.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    order = Window.partitionBy("tconst").orderBy(F.desc("similarity"), "related_tconst")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("tconst", "rank", "related_tconst", "shared", "similarity"))


def related_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles most related to each title through the people known for both."""
    t = Tables(spark, folder)
    return related_titles(t.name_basics, t.title_basics)


_KNOWN_FOR_SQL = f"""
SELECT DISTINCT nconst, tconst FROM (
  SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics WHERE knownForTitles <> '{DUMP_NULL}')
WHERE tconst IN (SELECT tconst FROM title_basics)
"""

TITLE_PRINCIPALS_ROLES_SQL = rf"""
WITH known AS ({_KNOWN_FOR_SQL}),
p AS (SELECT *, CASE WHEN json_valid(characters) AND json_type(CASE WHEN json_valid(characters) THEN characters END) = 'ARRAY'
                     THEN from_json(characters, '["JSON"]') END AS names FROM title_principals),
q AS (SELECT *, CASE WHEN len([x FOR x IN names IF coalesce(json_type(x), 'NULL') <> 'VARCHAR']) = 0
                     THEN [x->>'$' FOR x IN names] ELSE [] END AS texts FROM p),
g AS (SELECT tconst, nconst, category,
             min(CASE WHEN regexp_full_match(ordering, '[0-9]+') THEN TRY_CAST(ordering AS BIGINT) END) AS billing,
             coalesce(list_sort(list(DISTINCT job) FILTER (WHERE job <> '{DUMP_NULL}')), []) AS jobs,
             coalesce(list_sort(list_distinct(flatten(list(texts)))), []) AS characters
      FROM q GROUP BY ALL)
SELECT g.tconst, g.nconst, g.category, nullif(t.primaryTitle, '{DUMP_NULL}') AS primaryTitle,
       nullif(n.primaryName, '{DUMP_NULL}') AS primaryName, billing, jobs, characters, k.nconst IS NOT NULL AS known_for
FROM g LEFT JOIN title_basics t USING (tconst) LEFT JOIN name_basics n ON n.nconst = g.nconst
LEFT JOIN known k ON k.nconst = g.nconst AND k.tconst = g.tconst
"""

FREQUENT_COLLABORATORS_SQL = f"""
WITH c AS (SELECT DISTINCT tconst, nconst FROM title_principals),
y AS (SELECT tconst, CASE WHEN regexp_full_match(startYear, '[0-9]+') THEN TRY_CAST(startYear AS BIGINT) END AS year
      FROM title_basics),
p AS (SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS titles, min(year) AS first_year, max(year) AS last_year
      FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst LEFT JOIN y ON y.tconst = a.tconst
      GROUP BY ALL HAVING count(*) >= 2)
SELECT nconst_a, nconst_b, nullif(a.primaryName, '{DUMP_NULL}') AS name_a, nullif(b.primaryName, '{DUMP_NULL}') AS name_b,
       titles, first_year, last_year
FROM p LEFT JOIN name_basics a ON a.nconst = nconst_a LEFT JOIN name_basics b ON b.nconst = nconst_b
"""

RELATED_TITLES_SQL = f"""
WITH l AS ({_KNOWN_FOR_SQL}), n AS (SELECT tconst, count(*) AS n FROM l GROUP BY 1),
s AS (SELECT a.tconst, b.tconst AS related_tconst, count(*) AS shared
      FROM l a JOIN l b ON a.nconst = b.nconst AND a.tconst <> b.tconst GROUP BY ALL),
j AS (SELECT s.*, shared / (x.n + y.n - shared) AS similarity
      FROM s JOIN n x ON x.tconst = s.tconst JOIN n y ON y.tconst = s.related_tconst)
SELECT tconst, CAST(row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, related_tconst) AS INTEGER) AS rank,
       related_tconst, shared, similarity
FROM j QUALIFY rank <= 10
"""
