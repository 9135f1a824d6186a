"""Title documents against a plain assembly of the tables that they gather."""

import json
import os
from collections import defaultdict

import pytest

from marquee.functions.text import DUMP_NULL
from marquee.plans import boxoffice, credits, documents, dumps, ratings, search
from marquee.sources.tables import Tables


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_documents_hold_what_each_table_has(spark, request, folder):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    last = lambda v: (v is None, v)

    def gathered(rows, key, order, fields):
        out = defaultdict(list)
        for r in sorted(rows, key=lambda r: [last(r[o]) for o in order]):
            out[r[key]].append(tuple(r[f] for f in fields))
        return out

    names = defaultdict(set)
    for r in t.title_akas.collect():
        if r.title not in (None, DUMP_NULL):
            names[r.titleId].add(r.title)
    people = gathered(credits.title_principals_roles_job(spark, folder).collect(), "tconst", ["billing", "nconst", "category"],
                      ["nconst", "primaryName", "category", "characters"])
    rated = gathered(ratings.ratings_pairs_job(spark, folder).collect(), "imdbID", ["Source"], ["Source", "Value"])
    fields = ["release_group", "rollout", "domestic", "all_worldwide"]
    releases = gathered(boxoffice.box_office_page_parse_job(spark, folder).collect(), "tconst", fields, fields)
    hits = gathered([r for r in search.search_hits_flat_job(spark, folder).collect() if r.hit is not None], "tconst", ["hit"],
                    ["hit", "trackId", "trackName"])
    titles = {r.tconst: r for r in dumps.dump_typed_load_job(spark, folder).collect()}
    docs = documents.title_documents_job(spark, folder)
    rows = docs.collect()
    assert sorted(r.tconst for r in rows) == sorted(titles)
    for r in rows:
        title, plain = titles[r.tconst], lambda column: [tuple(x) for x in column]
        assert (r.primaryTitle, r.titleType, r.startYear) == (title.primaryTitle, title.titleType, title.startYear)
        assert r.genres == (title.genres.split(",") if title.genres is not None else []) and r.names == sorted(names[r.tconst])
        assert plain(r.people) == people[r.tconst] and plain(r.ratings) == rated[r.tconst]
        assert plain(r.releases) == releases[r.tconst] and plain(r.store_hits) == hits[r.tconst]
    saved = os.path.dirname(docs.inputFiles()[0].removeprefix("file:"))
    texts = [json.loads(r.value) for r in spark.read.text(os.path.join(os.path.dirname(saved), "json")).collect()]
    assert len(texts) == len(rows) and all(set(x) == set(docs.columns) for x in texts)
