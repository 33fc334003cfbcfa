"""Saved web pages to table rows and cells.

This is the one Python stage of the package.  Spark's ``xpath`` functions
reject ordinary HTML (``&nbsp;``, unclosed ``<img>``), and regular expressions
cannot follow nested tables, so each page is parsed with the standard
library's ``html.parser`` inside ``mapInArrow``: Arrow batches in, Arrow
batches out, one page at a time, no shuffle.  An Arrow batch may hold thousands
of pages, so their rows are handed on after every few megabytes of HTML, and a
page's tree has no references back up, so it is freed as soon as it is read.

The stage only finds the layout's table and describes its rows and cells; the
rules that pick rows and read values are native Spark expressions in
``ledgerflow.operators.extract``.  Per page it emits ``rows``, an array of

    struct<cls, role, cells: array<struct<cls, joined, text, reader,
                                          divs: array<struct<cls, text>>,
                                          img_title, span>>>

where ``joined`` is the element's text nodes each stripped of white space and
joined with nothing, ``text`` is its text with white-space runs made one space
and trimmed, ``reader`` is the joined text of its first screen-reader ``div``,
``img_title`` the title of its first ``img`` and ``span`` the text of its first
``span``.  Summary pages give ``entries``: the account names found, in
document order (null for an entry without a name element).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never have content; an unclosed <img> does not swallow the
# rest of the cell.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})
_NO_TEXT = frozenset({"script", "style", "template"})


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def cls(self) -> str | None:
        return self.attrs.get("class")

    def has_class(self, *names: str) -> bool:
        tokens = set((self.attrs.get("class") or "").split())
        return all(n in tokens for n in names)

    def descendants(self) -> Iterator["Node"]:
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str) -> list["Node"]:
        return [n for n in self.descendants() if n.tag == tag]

    def find(self, tag: str, *classes: str) -> "Node | None":
        for n in self.descendants():
            if n.tag == tag and n.has_class(*classes):
                return n
        return None

    def strings(self) -> Iterator[str]:
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                yield item
            elif item.tag not in _NO_TEXT:
                stack.extend(reversed(item.children))


def joined_text(node: Node) -> str:
    """Each text node stripped of white space (no-break space included),
    joined with nothing."""
    return "".join(s.strip() for s in node.strings())


def flat_text(node: Node) -> str:
    """The node's text with white-space runs made one space, trimmed."""
    return " ".join("".join(node.strings()).split())


TABLE_TAGS = frozenset({"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"})


class _TreeBuilder(HTMLParser):
    """A forgiving tree builder: void elements take no children, a new row or
    cell closes the open one, and a stray end tag is ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open = [self.root]  # the element being read, below those it stands in

    def _close_open(self, tag: str, stop: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in stop:
                return
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._close_open("tr", frozenset({"table", "#document"}))
        elif tag in ("td", "th"):
            self._close_open("td", frozenset({"tr", "table", "#document"}))
            self._close_open("th", frozenset({"tr", "table", "#document"}))
        elif tag == "li":
            self._close_open("li", frozenset({"ul", "ol", "#document"}))
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        # A stray end tag closes nothing outside its cell or table.
        holders = frozenset({"table"}) if tag in TABLE_TAGS else frozenset({"td", "th", "table"})
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in holders:
                return

    def handle_data(self, data):
        """The parser hands over a text in parts, as at a lone ``<``; it stays one text node."""
        children = self.open[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.open[-1].children.append(Node("#comment", {}))


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _cell(td: Node) -> dict:
    reader = td.find("div", "td-forscreenreader")
    img = td.find("img")
    span = td.find("span")
    return {
        "cls": td.cls(),
        "joined": joined_text(td),
        "text": flat_text(td),
        "reader": joined_text(reader) if reader is not None else None,
        "divs": [{"cls": d.cls(), "text": flat_text(d)} for d in td.find_all("div")],
        "img_title": img.attrs.get("title") if img is not None else None,
        "span": flat_text(span) if span is not None else None,
    }


def _row(tr: Node) -> dict:
    return {"cls": tr.cls(), "role": tr.attrs.get("data-role"), "cells": [_cell(td) for td in tr.find_all("td")]}


# Statement tables by layout: the classes that mark the transactions table.
POSITIONAL_TABLE = ("td-table", "td-table-border-row", "td-table-border-column", "td-margin-bottom-medium")
TAGGED_TABLE = ("rbc-transaction-list-table",)
CARD_TABLE = ("spend-manager-transaction-table",)


def _unique(nodes: list[Node]) -> list[Node]:
    seen, out = set(), []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def statement_rows(html: str, layout: str) -> list[dict]:
    """Candidate rows of the layout's transactions table, in document order.
    Positional: every row of the first matching table.  Tagged: every row of
    every matching table.  Card: every row of each matching table's bodies."""
    root = parse_html(html)
    tables = [t for t in root.find_all("table")]
    if layout == "positional":
        first = next((t for t in tables if t.has_class(*POSITIONAL_TABLE)), None)
        trs = first.find_all("tr") if first is not None else []
    elif layout == "tagged":
        trs = [tr for t in tables if t.has_class(*TAGGED_TABLE) for tr in t.find_all("tr")]
    elif layout == "card":
        trs = [tr for t in tables if t.has_class(*CARD_TABLE) for b in t.find_all("tbody") for tr in b.find_all("tr")]
    else:
        trs = []
    return [_row(tr) for tr in _unique(trs)]


def _first_name(entry: Node, tag: str, *classes: str) -> str | None:
    name = entry.find(tag, *classes)
    return flat_text(name) if name is not None else None


def summary_entries(html: str, layout: str) -> list[str | None]:
    """Account names listed inside the layout's banking or credit container,
    in document order; None for an entry without a name element."""
    root = parse_html(html)
    entries: list[Node] = []
    if layout == "positional":
        box = next((n for n in root.descendants() if n.attrs.get("id") == "pfsTableCA_BANKBanking"), None)
        if box is not None:
            entries = [n for n in box.descendants()
                       if n.tag == "tduf-balance-summary-account-row-content" and n.has_class("ng-star-inserted")]
        return [_first_name(e, "a", "uf-account-name-and-link") for e in entries]
    if layout == "tagged":
        lists = [ul for frame in root.find_all("rbc-frame") if frame.has_class("rbc-frame")
                 for ul in frame.find_all("ul") if ul.has_class("accounts-list")]
        if lists:
            entries = [li for li in lists[0].find_all("li") if li.has_class("accounts-table__row")]
        return [_first_name(e, "span", "accounts-table__account-name") for e in entries]
    if layout == "card":
        groups = [d for d in root.find_all("div") if d.has_class("account-groups-container", "credit-accounts")]
        entries = _unique([c for g in groups for c in g.find_all("div") if c.has_class("card-container")])
        return [_first_name(e, "div", "account-name") for e in entries]
    return []


_CELL = pa.struct([
    ("cls", pa.string()), ("joined", pa.string()), ("text", pa.string()), ("reader", pa.string()),
    ("divs", pa.list_(pa.struct([("cls", pa.string()), ("text", pa.string())]))),
    ("img_title", pa.string()), ("span", pa.string()),
])
_ROW = pa.struct([("cls", pa.string()), ("role", pa.string()), ("cells", pa.list_(_CELL))])

ROWS_TYPE = ("array<struct<cls: string, role: string, cells: array<struct<"
             "cls: string, joined: string, text: string, reader: string, "
             "divs: array<struct<cls: string, text: string>>, img_title: string, span: string>>>>")
ENTRIES_TYPE = "array<string>"


def _replace_html(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch's columns other than ``html``, with ``values`` appended."""
    keep = [i for i, n in enumerate(batch.schema.names) if n != "html"]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + [values],
                                      names=[batch.schema.names[i] for i in keep] + [name])


#: Characters of HTML after which the values read so far are handed on.
CHARS_AT_ONCE = 1 << 21


def _read_pages(batches: Iterator[pa.RecordBatch], name: str, read: Callable[[str, str], list],
                value_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Pages (with ``layout`` and ``html``) to the same columns with ``html``
    replaced by what ``read`` finds in each page."""
    for batch in batches:
        html, layout = batch.column("html"), batch.column("layout")
        start, chars, values = 0, 0, []
        for i in range(batch.num_rows):
            page = html[i].as_py()
            values.append(read(page, layout[i].as_py()))
            chars += len(page or "")
            if chars >= CHARS_AT_ONCE or i == batch.num_rows - 1:
                yield _replace_html(batch.slice(start, len(values)), name, pa.array(values, value_type))
                start, chars, values = i + 1, 0, []


def page_rows_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: statement pages to their candidate ``rows``."""
    return _read_pages(batches, "rows", statement_rows, pa.list_(_ROW))


def summary_entries_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: summary pages to their ``entries``."""
    return _read_pages(batches, "entries", summary_entries, pa.list_(pa.string()))
