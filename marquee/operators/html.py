"""Reading box-office pages: the one Python pass of the library.

Spark's ``xpath`` needs well-formed XML and landed pages leave tags unclosed,
so pages are parsed in Python workers with the standard ``html.parser`` into
a small element tree, once per page, inside ``mapInArrow``. Rows leave the worker
after every ``PAGES`` pages, so its memory doesn't follow the size of a task.
The pass returns long rows and nothing else; every rule that decides what the
rows mean (header names, labels, defaults, money, de-duplication) is applied
afterwards as Spark expressions.

Row kinds:

- ``cell``: ``table_no``, ``row_no``, ``name`` = the column header, ``value`` = cell text
- ``summary``: ``pos``, ``name`` = first span text, ``value`` = last span text of each
  div under the parent of the first ``h2`` containing ``All Releases``
- ``detail``: ``pos``, ``name`` and ``value`` of each div with two or more spans in the
  block two levels above the span whose text is ``Earliest Release Date``
- ``flags``: ``name`` = ``details_found``, ``value`` = ``true`` when the page has both the
  heading and the anchor, else ``false``

Cells carry their column index in ``pos``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# This module only needs the standard library and Arrow, so its functions
# travel to the Python workers by value: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_HEADING = "All Releases"
DETAILS_ANCHOR = "Earliest Release Date"

PAGE_ROW_SCHEMA = ("key string, response_id long, kind string, table_no int, row_no int, "
                   "pos int, name string, value string")
_PAGE_ROW = pa.schema([("key", pa.string()), ("response_id", pa.int64()), ("kind", pa.string()), ("table_no", pa.int32()),
                       ("row_no", pa.int32()), ("pos", pa.int32()), ("name", pa.string()), ("value", pa.string())])
PAGES = 100  # pages whose rows are held at a time

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# Starting one of these closes an open element of the listed kinds, without
# crossing the listed boundary elements.
_CLOSES = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "li": {"li"}, "p": {"p"}}
_BOUNDARY = {"tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
             "li": {"ul", "ol"}, "p": {"div", "section", "body"}}
_BLANKS = re.compile(" +")


class Node:
    __slots__ = ("tag", "parent", "children")

    def __init__(self, tag: str, parent: Node | None):
        self.tag = tag
        self.parent = parent
        self.children: list = []

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def descendants(self, tag: str) -> list[Node]:
        """Descendant elements named ``tag`` in document order."""
        found: list[Node] = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                continue
            if n.tag == tag:
                found.append(n)
            stack.extend(reversed(n.children))
        return found


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in _BOUNDARY[tag]:
                    break
                if t in _CLOSES[tag]:
                    del self.stack[i:]
                    break
        node = Node(tag, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    """An element tree of the page; unclosed elements end where their parent ends."""
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def page_rows(html: str) -> list[tuple]:
    """``(kind, table_no, row_no, pos, name, value)`` rows of one page."""
    root = parse_html(html)
    rows: list[tuple] = []
    for table_no, table in enumerate(root.descendants("table")):
        headers = None
        row_no = 0
        for tr in table.descendants("tr"):
            owner = tr.parent
            while owner is not None and owner.tag != "table":
                owner = owner.parent
            if owner is not table:
                continue
            cells = [c for c in tr.children if not isinstance(c, str) and c.tag in ("td", "th")]
            if headers is None:
                ths = [c for c in cells if c.tag == "th"]
                if ths:
                    headers = [c.text().strip() for c in ths]
                continue
            tds = [c for c in cells if c.tag == "td"]
            if not tds:
                continue
            for pos, (header, cell) in enumerate(zip(headers, tds)):
                rows.append(("cell", table_no, row_no, pos, header, cell.text().strip()))
            row_no += 1
    heading = next((h for h in root.descendants("h2") if SUMMARY_HEADING in h.text()), None)
    if heading is not None and heading.parent is not None:
        for pos, div in enumerate(heading.parent.descendants("div")):
            spans = div.descendants("span")
            if spans:
                rows.append(("summary", None, None, pos, spans[0].text().strip(),
                             spans[-1].text().strip()))
    anchor = next((s for s in root.descendants("span") if s.text() == DETAILS_ANCHOR), None)
    block = anchor.parent.parent if anchor is not None and anchor.parent is not None else None
    if block is not None:
        for pos, div in enumerate(block.descendants("div")):
            spans = div.descendants("span")
            if len(spans) >= 2:
                name = spans[0].text().replace("\n", "").strip()
                value = _BLANKS.sub(" ", spans[1].text().replace("\n", "")).strip()
                rows.append(("detail", None, None, pos, name, value))
    found = heading is not None and block is not None
    rows.append(("flags", None, None, 0, "details_found", str(found).lower()))
    return rows


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            out: list[tuple] = []
            for key, rid, body in zip(*(c.to_pylist() for c in batch.slice(start, PAGES).columns)):
                try:
                    rows = page_rows(body or "")
                except Exception as e:  # an unreadable page yields one row that says why
                    rows = [("error", None, None, 0, type(e).__name__, str(e))]
                out.extend((key, rid) + r for r in rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PAGE_ROW)], schema=_PAGE_ROW)


def extract_page_rows(pages: DataFrame) -> DataFrame:
    """Long rows of every page in ``pages(key, response_id, body)``; see the module notes."""
    return pages.select("key", "response_id", "body").mapInArrow(_extract_batches, PAGE_ROW_SCHEMA)
