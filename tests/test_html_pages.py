"""Box-office pages: the reader on hand-made pages, and the jobs on landed pages."""

import datetime as dt
import re

import pyarrow as pa
from pyspark.sql import functions as F

from marquee.operators.html import PAGES, _extract_batches, page_rows
from marquee.plans import boxoffice
from marquee.sources.tables import Tables

# An invented page with every block the jobs read.
PAGE = """<html><body><section><h2>All Releases</h2>
  <div><span>Domestic (40%)</span><span>$400</span></div>
  <div><span>Worldwide</span><span>$1,000</span></div></section>
<section>
  <div><span>Domestic Distributor</span><span>Acme  FilmsSee full company information</span></div>
  <div><span>Earliest Release Date</span><span>May 1, 2001</span></div>
  <div><span>IMDbPro</span><span>more</span></div></section>
<table><tr><th>Area</th><th>Release Date</th><th>Gross</th></tr>
  <tr><td>France</td><td>–</td><td>$600</td></tr></table>"""


def pages_frame(spark, rows):
    pages = spark.createDataFrame(rows, "key string, response_id long, url string, body string")
    return pages.withColumn("fetched_at", F.lit(dt.datetime(2026, 5, 1, 10, 30))) \
        .withColumn("redirected", boxoffice.redirected())


def parse(spark, rows):
    pages = pages_frame(spark, rows)
    out = boxoffice.page_parse(pages, boxoffice.parsed_rows(pages), F.col("fetched_at"))
    return {r.release_group: r for r in out.collect()}


def test_page_reader_blocks():
    rows = page_rows(PAGE)
    kinds = {}
    for kind, *_rest in rows:
        kinds[kind] = kinds.get(kind, 0) + 1
    assert kinds == {"cell": 3, "summary": 2, "detail": 3, "flags": 1}


def test_page_parse_attaches_totals_to_original(spark):
    got = parse(spark, [("tt1", 1, "https://boxoffice.example/title/tt1/?ref_=bo_se_r_1", PAGE)])
    assert set(got) == {"France", "Original Release"}
    france, original = got["France"], got["Original Release"]
    assert (france.rollout, france.domestic, france.all_domestic) == (None, 600, None)
    assert (original.domestic, original.all_domestic, original.all_worldwide) == (None, 400, 1000)
    assert original.domestic_distributor == "Acme Films"
    assert original.earliest_release_date == "May 1, 2001"
    assert original.captured == dt.datetime(2026, 5, 1, 10, 30)


def test_redirect_keeps_only_original_release(spark):
    got = parse(spark, [("tt1", 1, "https://boxoffice.example/release/rl9/?ref_=x", PAGE)])
    assert set(got) == {"Original Release"}
    assert got["Original Release"].all_worldwide == 1000


def test_missing_heading_marks_distributor_not_found(spark):
    page = PAGE.replace("<h2>All Releases</h2>", "")
    got = parse(spark, [("tt1", 1, "https://boxoffice.example/title/tt1/", page)])
    o = got["Original Release"]
    assert o.domestic_distributor == "not found"
    assert (o.all_domestic, o.earliest_release_date) == (None, None)


def test_unclosed_and_empty_pages(spark):
    unclosed = "<table><tr><th>Release Group</th><th>Domestic</th><tr><td>Spain<td>$5"
    got = parse(spark, [("tt2", 2, "https://boxoffice.example/title/tt2/", unclosed),
                        ("tt3", 3, "https://boxoffice.example/title/tt3/", "")])
    assert got["Spain"].domestic == 5
    assert set(got) == {"Spain", "Original Release"}


def cells_by_regex(html):
    """Independent reading of the landed pages' regular tables."""
    out = []
    for t_no, table in enumerate(re.split(r"<table>", html)[1:]):
        table = table.split("</table>")[0]
        rows = re.split(r"<tr>", table)[1:]
        headers = re.findall(r"<th>(.*?)</th>", rows[0])
        renames = {"Area": "Release Group", "Release Date": "Rollout", "Gross": "Domestic"}
        headers = [renames.get(h, h) for h in headers]
        for r_no, row in enumerate(rows[1:]):
            for h, v in zip(headers, re.findall(r"<td>(.*?)(?=</td>|<td>|</tr>|$)", row, re.S)):
                v = v.strip()
                out.append((t_no, r_no, h, None if v == "–" else v))
    return out


def test_tables_match_independent_reading(spark, sf001):
    t = Tables(spark, sf001)
    pages = boxoffice.latest_pages(t.responses)
    got = {(r.key, r.table_no, r.row_no, r.header, r.value)
           for r in boxoffice.box_office_tables(boxoffice.parsed_rows(pages), pages).collect()}
    want = set()
    for p in pages.where(~F.col("redirected")).collect():
        for cell in cells_by_regex(p.body or ""):
            want.add((p.key,) + cell)
    assert got == want


def blocks_by_regex(html):
    """Independent reading of the landed pages' totals and details blocks."""
    summary, details = {}, {}
    heading = re.search(r"<h2>[^<]*All Releases[^<]*</h2>(.*?)(?:</section>|$)", html, re.S)
    if heading:
        for first, last in re.findall(r"<div><span>(.*?)</span>.*?<span>([^<]*)</span></div>",
                                      heading.group(1), re.S):
            label = first.strip()
            letters = re.match(r"[A-Za-z]+", label)
            summary.setdefault("All" + (letters.group(0) if letters else label), last.strip())
    anchor = re.search(r"<section>((?:(?!<section>).)*?<span>Earliest Release Date</span>.*?)"
                       r"(?:</section>|$)", html, re.S)
    if heading and anchor:
        for name, value in re.findall(r"<div><span>(.*?)</span><span>(.*?)</span></div>",
                                      anchor.group(1), re.S):
            name = name.replace("\n", "").strip()
            value = re.sub(" +", " ", value.replace("\n", "")).strip()
            if name == "Domestic Distributor":
                value = value.replace("See full company information", "")
            if name != "IMDbPro":
                details.setdefault(name, value)
    else:
        details = {"Domestic Distributor": "not found"}
    return summary, details


def test_totals_and_details_match_independent_reading(spark, sf001):
    pages = boxoffice.latest_pages(Tables(spark, sf001).responses)
    rows = boxoffice.parsed_rows(pages)
    got_s = {(r.key, r.name, r.value) for r in boxoffice.box_office_summary(rows).collect()}
    got_d = {(r.key, r.name, r.value) for r in boxoffice.box_office_details(rows).collect()}
    want_s, want_d = set(), set()
    for p in pages.collect():
        s, d = blocks_by_regex(p.body or "")
        want_s |= {(p.key, k, v) for k, v in s.items()}
        want_d |= {(p.key, k, v) for k, v in d.items()}
    assert got_s == want_s and got_d == want_d


def money(v):
    if v is None:
        return None
    digits = re.sub(r"[$,\-]", "", v)
    return int(digits) if re.fullmatch(r"[0-9]+", digits) and int(digits) < 2 ** 63 else None


def parse_by_regex(key, url, body):
    """Release rows of one page assembled from the independent readings."""
    stem = re.sub(r"(?<=.)\.[^.]*$", "", re.search(r"([^/]+)/*$", re.sub(
        r"[?#].*$", "", re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", url))).group(1))
    rows = {}
    if stem == key:
        cells = {}
        for t_no, r_no, h, v in cells_by_regex(body):
            cells.setdefault((t_no, r_no), {}).setdefault(h, v)
        for pos in sorted(cells):
            c = cells[pos]
            rows.setdefault(c.get("Release Group"), (c.get("Rollout"), c.get("Domestic")))
    rows.setdefault("Original Release", (None, None))
    summary, details = blocks_by_regex(body)

    def dash(v):
        return None if v == "–" else v
    out = set()
    for group, (rollout, domestic) in rows.items():
        orig = group == "Original Release"
        s = summary if orig else {}
        d = details if orig else {}
        out.add((key, group, dash(rollout), money(dash(domestic)),
                 money(dash(s.get("AllDomestic"))), money(dash(s.get("AllInternational"))),
                 money(dash(s.get("AllWorldwide"))), dash(d.get("Domestic Distributor")),
                 money(dash(d.get("Domestic Opening"))), dash(d.get("Earliest Release Date")),
                 dash(d.get("MPAA")), dash(d.get("Running Time")), url))
    return out


def test_page_parse_matches_independent_assembly(spark, sf001):
    t = Tables(spark, sf001)
    got = {tuple(r)[:-1] for r in boxoffice.box_office_page_parse(t.responses).collect()}
    want = set()
    for p in boxoffice.latest_pages(t.responses).collect():
        want |= parse_by_regex(p.key, p.url, p.body or "")
    assert got == want


def hrefs_by_parser(html):
    """Independent reading of link targets with the standard parser."""
    from html.parser import HTMLParser

    found = []

    class Links(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                found.extend(v for k, v in attrs if k == "href" and v is not None)

    p = Links()
    p.feed(html)
    p.close()
    return found


def test_gross_by_year_matches_independent_assembly(spark, sf001):
    t = Tables(spark, sf001)
    years = {r.tconst: (int(r.startYear) if re.fullmatch(r"[+-]?[0-9]+", r.startYear or "") else None)
             for r in t.title_basics.select("tconst", "startYear").collect()}
    totals = {}
    for p in boxoffice.latest_pages(t.responses).collect():
        for row in parse_by_regex(p.key, p.url, p.body or ""):
            if row[1] != "Original Release" or row[0] not in years:
                continue
            movies, dom, ww = totals.get(years[row[0]], (set(), None, None))
            movies.add(row[0])
            dom = dom if row[4] is None else (dom or 0) + row[4]
            ww = ww if row[6] is None else (ww or 0) + row[6]
            totals[years[row[0]]] = (movies, dom, ww)
    want = {y: (len(m), d, w) for y, (m, d, w) in totals.items()}
    got = {r.year: (r.movies, r.domestic, r.worldwide)
           for r in boxoffice.box_office_gross_by_year_job(spark, sf001).collect()}
    assert got == want


def test_rows_leave_the_reader_every_few_pages():
    n = 2 * PAGES + 1
    pages = pa.RecordBatch.from_pydict({"key": [f"tt{i}" for i in range(n)], "response_id": list(range(n)), "body": ["<p>page</p>"] * (n - 1) + [None]})
    held = [set(b.column("response_id").to_pylist()) for b in _extract_batches(iter([pages]))]
    assert [len(ids) for ids in held] == [PAGES, PAGES, 1] and set().union(*held) == set(range(n))
