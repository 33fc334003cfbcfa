"""A plain-Python restatement of the page row rules, for checking the Spark
extraction over every saved page.  It shares no code with the package: pages
are tokenized with a regular expression into a small element tree, and each
layout's rules are applied to that tree directly, one page at a time."""

from __future__ import annotations

import html
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_TOKEN = re.compile(r"<!--.*?-->|<!\w[^>]*>|<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)",
                    re.S)
_ATTR = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
         "wbr"}


class El:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.kids = tag, attrs, parent, []

    def walk(self):
        for k in self.kids:
            if isinstance(k, El):
                yield k
                yield from k.walk()

    def find(self, tag):
        return [e for e in self.walk() if e.tag == tag]

    def texts(self):
        for k in self.kids:
            if isinstance(k, El):
                if k.tag not in ("script", "style", "template"):
                    yield from k.texts()
            else:
                yield k

    def cls(self):
        return self.attrs.get("class") or ""


def parse(page: str) -> El:
    root = El("#root", {}, None)
    cur = root
    for m in _TOKEN.finditer(page):
        closing, tag, rest, text = m.group(1), m.group(2), m.group(3), m.group(4)
        if text is not None:
            cur.kids.append(html.unescape(text))
        elif tag is None:
            continue
        elif closing:
            tag = tag.lower()
            node = cur
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                cur = node.parent
        else:
            tag = tag.lower()
            attrs = {}
            for a in _ATTR.finditer(rest or ""):
                value = next((v for v in a.groups()[1:] if v is not None), "")
                attrs.setdefault(a.group(1).lower(), html.unescape(value))
            el = El(tag, attrs, cur)
            cur.kids.append(el)
            if tag not in _VOID and not (rest or "").rstrip().endswith("/"):
                cur = el
    return root


def joined(el: El) -> str:
    return "".join(t.strip() for t in el.texts())


def spaced(el: El) -> str:
    return " ".join("".join(el.texts()).split())


def money_or_zero(text: str) -> Decimal:
    t = text.strip().replace("−", "-").replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return Decimal("0.00")
    try:
        return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")


def positional_rows(page: str):
    want = {"td-table", "td-table-border-row", "td-table-border-column", "td-margin-bottom-medium"}
    table = next((t for t in parse(page).find("table") if want <= set(t.cls().split())), None)
    if table is None:
        return []
    out = []
    for tr in table.find("tr")[1:]:
        if "td-JShide td-details3" in tr.cls():
            continue
        cells = tr.find("td")
        if len(cells) != 5:
            continue
        reader = next((d for d in cells[1].find("div") if "td-forscreenreader" in d.cls().split()), None)
        desc = joined(reader if reader is not None else cells[1]).split("View more")[-1].strip()
        out.append((joined(cells[0]), desc, *[money_or_zero(joined(c)) for c in cells[2:5]]))
    return out


def tagged_rows(page: str):
    out = []
    for table in parse(page).find("table"):
        if "rbc-transaction-list-table" not in table.cls().split():
            continue
        for tr in table.find("tr"):
            if tr.attrs.get("data-role") != "transaction-list-table-transaction":
                continue
            cells = [c for c in tr.find("td") if "ng-star-inserted" in c.cls()]

            def cell(i):
                return cells[i] if i < len(cells) else None

            date = spaced(cell(0)) if cell(0) is not None else None
            desc = None
            if cell(1) is not None:
                parts = [spaced(d) for d in cell(1).find("div") if "ng-star-inserted" in d.cls()]
                desc = " ".join(p for p in parts if p)
            w = None if cell(2) is None else (spaced(cell(2)) if "rbc-transaction-list-withdraw" in cell(2).cls()
                                                else "")
            d = None if cell(3) is None else (spaced(cell(3)) if "rbc-transaction-list-deposit" in cell(3).cls()
                                                else "")
            b = spaced(cell(4)) if cell(4) is not None else None
            out.append((date, desc, w, d, b))
    return out


def card_rows(page: str):
    out = []
    for table in parse(page).find("table"):
        if "spend-manager-transaction-table" not in table.cls().split():
            continue
        for body in table.find("tbody"):
            for tr in body.find("tr"):
                tds = tr.find("td")
                if len(tds) < 4:
                    continue
                spans = tds[1].find("span")
                if not spans:
                    continue
                imgs = tds[1].find("img")
                category = imgs[0].attrs.get("title") if imgs else None
                out.append((spaced(tds[0]), category, spaced(spans[0]), spaced(tds[3])))
    return out


def _classed(el: El, tag: str, *names: str) -> bool:
    return el.tag == tag and set(names) <= set(el.cls().split())


def summary_accounts(page: str, layout: str):
    """(account, kind) in document order for one summary page."""
    root = parse(page)
    names = []
    if layout == "positional":
        box = next((e for e in root.walk() if e.attrs.get("id") == "pfsTableCA_BANKBanking"), None)
        entries = [] if box is None else [e for e in box.walk()
                                          if _classed(e, "tduf-balance-summary-account-row-content", "ng-star-inserted")]
        for e in entries:
            link = next((a for a in e.walk() if _classed(a, "a", "uf-account-name-and-link")), None)
            names.append(None if link is None else spaced(link))
    elif layout == "tagged":
        frame = next((e for e in root.walk() if _classed(e, "rbc-frame", "rbc-frame")), None)
        lists = [] if frame is None else [e for e in frame.walk() if _classed(e, "ul", "accounts-list")]
        entries = [] if not lists else [e for e in lists[0].walk() if _classed(e, "li", "accounts-table__row")]
        for e in entries:
            name = next((s for s in e.walk() if _classed(s, "span", "accounts-table__account-name")), None)
            names.append(None if name is None else spaced(name))
    else:
        seen, entries = set(), []
        for group in root.walk():
            if _classed(group, "div", "account-groups-container", "credit-accounts"):
                for e in group.walk():
                    if _classed(e, "div", "card-container") and id(e) not in seen:
                        seen.add(id(e))
                        entries.append(e)
        for e in entries:
            name = next((d for d in e.walk() if _classed(d, "div", "account-name")), None)
            names.append(None if name is None else spaced(name))
    kind = "credit" if layout == "card" else "banking"
    return [(n, kind) for n in names if n is not None]
