"""The wide movie table against SQL built from the other checked queries, and page readings."""

from marquee.functions.text import DUMP_NULL
from marquee.plans import boxoffice, catalog, ratings, search
from marquee.plans.wide import title_enrichment_wide
from marquee.sources.tables import Tables
from tests.oracle import duckdb_rows, norm
from tests.test_html_pages import parse_by_regex

WIDE_WITHOUT_GROSS_SQL = f"""
WITH l AS (
  SELECT key, arg_max_null(status, (fetched_at, response_id)) AS status,
         arg_max_null(body, (fetched_at, response_id)) AS body
  FROM responses WHERE provider = 'ratings' GROUP BY key),
u AS (SELECT key, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
r AS (SELECT key, TRY_CAST(b->>'imdbRating' AS DOUBLE) AS imdb_rating,
             CASE WHEN regexp_full_match(regexp_replace(b->>'BoxOffice', '[$,\\-]', '', 'g'), '[0-9]+')
                  THEN TRY_CAST(regexp_replace(b->>'BoxOffice', '[$,\\-]', '', 'g') AS BIGINT) END AS box_office_usd
      FROM u WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
p AS (SELECT imdbID, count(*) AS n FROM ({ratings.RATINGS_PAIRS_SQL}) GROUP BY 1),
f AS ({search.STRONG_MATCH_FLAGS_SQL}),
c AS (SELECT primaryTitle, count(DISTINCT id) AS n FROM ({catalog.TITLE_CATALOG_CANDIDATES_SQL}) GROUP BY 1)
SELECT t.tconst, NULLIF(t.primaryTitle, '{DUMP_NULL}') AS primaryTitle, r.imdb_rating, r.box_office_usd,
       coalesce(p.n, 0) AS rating_sources, f.strong AS strong_match, coalesce(c.n, 0) AS catalog_ids
FROM title_basics t
LEFT JOIN r ON r.key = t.tconst LEFT JOIN p ON p.imdbID = t.tconst LEFT JOIN f ON f.tconst = t.tconst
LEFT JOIN c ON c.primaryTitle = NULLIF(t.primaryTitle, '{DUMP_NULL}')
WHERE t.titleType = 'movie'
"""


def test_wide_view_matches_parts(spark, sf001):
    t = Tables(spark, sf001)
    got = title_enrichment_wide(t).collect()
    no_gross = sorted(tuple(norm(v) for k, v in r.asDict().items() if k != "all_worldwide")
                      for r in got)
    _, want = duckdb_rows(sf001, WIDE_WITHOUT_GROSS_SQL)
    assert no_gross == sorted(tuple(norm(v) for v in r) for r in want)
    gross = {}
    for p in boxoffice.latest_pages(t.responses).collect():
        for row in parse_by_regex(p.key, p.url, p.body or ""):
            if row[1] == "Original Release":
                gross[row[0]] = row[6]
    assert {r.tconst: r.all_worldwide for r in got} == {r.tconst: gross.get(r.tconst) for r in got}
