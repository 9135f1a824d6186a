"""Credits on small invented rows, and people's gross against a plain recount."""

from collections import defaultdict

from marquee.plans import credits
from marquee.sources.tables import Tables

PRINCIPALS = "tconst string, ordering string, nconst string, category string, job string, characters string"


def test_roles_merge_repeats_and_ignore_text_that_is_no_list(spark):
    rows = [("t1", "3", "n1", "actor", "\\N", '["B", "A\\"x"]'), ("t1", "2", "n1", "actor", "lead", '["A\\"x"]'),
            ("t1", "x", "n1", "actor", "lead", '["C", 1]'), ("t1", "1", "n2", "writer", "\\N", "\\N"),
            ("t9", "-1", "n9", "actor", "\\N", '["open')]
    people = spark.createDataFrame([("n1", "Ann", "t1"), ("n2", "\\N", "t9")],
                                   "nconst string, primaryName string, knownForTitles string")
    titles = spark.createDataFrame([("t1", "One")], "tconst string, primaryTitle string")
    out = {(r.tconst, r.nconst): tuple(r)[3:] for r in
           credits.title_roles(spark.createDataFrame(rows, PRINCIPALS), people, titles).collect()}
    assert out == {("t1", "n1"): ("One", "Ann", 2, ["lead"], ['A"x', "B"], True),
                   ("t1", "n2"): ("One", None, 1, [], [], False),
                   ("t9", "n9"): (None, None, None, [], [], False)}


def test_people_gross_counts_each_title_once(spark, sf001):
    from marquee.plans.boxoffice import box_office_page_parse
    t = Tables(spark, sf001)
    parsed = box_office_page_parse(t.responses)
    gross = {r.tconst: r.all_worldwide for r in parsed.where(
        "release_group = 'Original Release' and all_worldwide is not null").collect()}
    titles = defaultdict(set)
    for r in t.title_principals.collect():
        titles[r.nconst].add(r.tconst)
    want = {}
    for person, ts in titles.items():
        paid = sorted((-gross[x], x) for x in ts if x in gross)
        if paid:
            want[person] = (len(ts), len(paid), -sum(g for g, _ in paid), paid[0][1])
    got = {r.nconst: tuple(r)[2:] for r in
           credits.person_box_office(t.title_principals, t.name_basics, parsed).collect()}
    assert got == want and want


def test_collaborators_are_the_same_however_titles_are_split(spark, tiny):
    t = Tables(spark, tiny)
    found = [sorted(credits.frequent_collaborators(t.title_principals, t.name_basics, t.title_basics, block=n).collect(), key=str)
             for n in (500, 3)]
    assert found[0] == found[1] and found[0]
