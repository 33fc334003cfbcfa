"""Extracts the main text of web pages by the ratios of their tag paths.

A page is read as blocks of text, each with its path of tags from the root.
For every path the text length and the punctuation per block are taken,
smoothed over neighbouring blocks and multiplied: running text scores high,
link lists and labels low.  Blocks above the page's threshold point out the
element that holds the main text.  All its blocks are returned, headings and
short paragraphs too, with headings right before it and closing sections and
lists right after it, or with the articles beside it.

Menus, sidebars, forms, adverts, reader comments and the like are left out by
their tag, role or class names.  Such a part is content after all in two cases:

- It wraps the page, as forms and layout classes do: it holds most of the
  running text, and no article or main element beside it has text of its own.
  Comments and notices, which can be longer than the article, only count if no
  other text runs.
- It lies inside an article, its name can also name a subject (``share``), and
  it holds sentences.

Broken markup is read as browsers read it: unclosed paragraphs end at the next
block, and stray end tags are ignored.  A null or empty page, or one without
text, gives an empty string.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pieces

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section select
    summary table tbody td tfoot th thead tr ul""".split())

#: Elements whose text is never shown as text.
NO_TEXT = frozenset("""button canvas datalist dialog head iframe noscript object script select style svg template textarea title""".split())

#: Elements around a page's content, or around all of it where the markup is broken.
AROUND = frozenset("aside footer form menu nav".split())

NO_CONTENT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())

#: Words in class names and ids of parts that are no content, whatever they hold.
NO_CONTENT_NAMES = frozenset("""ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer nav navbar newsletter pager pagination promo related replies respond sidebar
    sponsor sponsored subscribe""".split())

#: Such words that also name subjects of a text.
SUBJECT_NAMES = frozenset("banner menu modal navigation notice popup share sharing social toolbar widget widgets".split())

#: Words of parts that hold running text of their own.
TALK_NAMES = frozenset("comment comments consent cookie cookies disqus notice replies respond".split())

#: Elements that hold the content whatever their class names are.
PAGE_PARTS = frozenset("html body main article".split())

#: Shorter texts without punctuation may be labels of a form or menu.
LABEL_LENGTH = 40

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Open elements that a start tag ends, up to the nearest of the elements that hold them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}

#: Elements that hold text right after the main text.
CLOSING = frozenset("section p ul ol dl blockquote table pre figure h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())

_NAME = re.compile(r"[a-z0-9]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")


class _Element:
    __slots__ = ("tag", "parent", "path", "shown", "wrappers", "talk", "subject", "article")

    def __init__(self, tag: str, parent: _Element | None, shown: bool = True, doubtful: bool = False, words: frozenset[str] = frozenset()):
        self.tag, self.parent, self.shown = tag, parent, shown
        self.talk = not TALK_NAMES.isdisjoint(words)
        #: The elements around this one, itself included, that are no content unless they prove to be.
        self.wrappers: tuple[_Element, ...] = (parent.wrappers if parent else ()) + ((self,) if doubtful else ())
        self.path = f"{parent.path}/{tag}" if parent else tag
        around = parent.article if parent else None
        #: Whether this part of an article has only a name that may be its subject.
        self.subject = doubtful and around is not None and tag not in AROUND and NO_CONTENT_NAMES.isdisjoint(words)
        #: The innermost article or main element around this one, itself included.
        self.article = self if tag in ("article", "main") else around


class _Block(NamedTuple):
    element: _Element
    text: str
    #: Characters that belong to links.
    linked: int

    def runs(self) -> bool:
        """Whether this is text rather than a label of a menu or form."""
        return len(self.text) >= LABEL_LENGTH or _PUNCTUATION.search(self.text) is not None


class _Blocks(HTMLParser):
    """Collects the blocks that may be content.  Inline elements don't count as elements of a path."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None)]
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.linked, self.in_link = 0, False

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append(_Block(self.open[-1], text, self.linked))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        self.in_link = tag == "a" or self.in_link and tag not in BLOCKS
        if tag in VOID and tag != "hr" or tag not in BLOCKS and tag not in NO_TEXT and not attrs:
            return
        inside, names = self.open[-1], dict(attrs)
        words = frozenset(_NAME.findall(f"{names.get('class') or ''} {names.get('id') or ''}".lower()))
        shown = inside.shown and tag not in NO_TEXT and "hidden" not in names
        doubtful = tag in AROUND or tag not in PAGE_PARTS and (
            names.get("role") in NO_CONTENT_ROLES or not words.isdisjoint(NO_CONTENT_NAMES | SUBJECT_NAMES)
            or inside.article is None and (tag == "header" or "header" in words))
        if tag not in BLOCKS and shown == inside.shown and not doubtful:
            return
        if tag in BLOCKS:
            self.end_block()
            self.close_elements({"p"}, {"td", "th", "li", "div", "article", "section", "button"})
            if tag in ENDED_BY:
                self.close_elements(*ENDED_BY[tag])
        if tag != "hr":
            self.open.append(_Element(tag, self.open[-1], shown and self.open[-1].shown, doubtful, words))

    def close_elements(self, tags: set[str], holders: set[str]) -> None:
        """Ends the innermost open element of ``tags`` with all in it, unless one of ``holders`` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.end_block()
                del self.open[at:]
                return
            if self.open[at].tag in holders:
                return

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if tag in BLOCKS:
            self.end_block()
        if tag in BLOCKS or tag in NO_TEXT or self.open[-1].tag == tag:
            self.close_elements({tag}, {"td", "th"} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "td", "th") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].shown:
            self.text.append(data)
            self.linked += len(data) * self.in_link


def path_scores(blocks: list[_Block]) -> list[float]:
    """Per block: text length times punctuation of its path, each per block and smoothed over the neighbours."""
    sums: dict[str, list[int]] = {}
    for element, text, _ in blocks:
        own = sums.setdefault(element.path, [0, 0, 0])
        own[0] += 1
        own[1] += len(text)
        own[2] += len(_PUNCTUATION.findall(text))

    def smoothed(feature: int) -> list[float]:
        ratios = [sums[block.element.path][feature] / sums[block.element.path][0] for block in blocks]
        return [(before + 2 * own + after) / 4 for before, own, after in zip([ratios[0], *ratios], ratios, [*ratios[1:], ratios[-1]])]

    return [math.sqrt(length * (1 + marks)) for length, marks in zip(smoothed(1), smoothed(2))]


def content_blocks(blocks: list[_Block]) -> list[_Block]:
    """``blocks`` without those in parts that don't prove to be content."""
    proven = {wrapper for block in blocks for wrapper in block.element.wrappers
              if wrapper.subject and len(block.text) >= LABEL_LENGTH and _PUNCTUATION.search(block.text)}
    while True:
        kept, article, held = 0, False, {}
        for block in blocks:
            outer = next((wrapper for wrapper in block.element.wrappers if wrapper not in proven), None)
            if outer is None:
                kept += len(block.text) * block.runs()
                article = article or block.element.article is not None
            elif block.runs() and 2 * block.linked < len(block.text):
                held.setdefault(outer, [0, False])[0] += len(block.text)
                held[outer][1] |= block.element.article is not None and outer in _ancestors(block.element.article)
        wrapping = [] if article else [wrapper for wrapper, (length, main) in held.items()
                                       if main and not wrapper.talk or length > kept and (not wrapper.talk or not kept)]
        if not wrapping:
            return [block for block in blocks if proven.issuperset(block.element.wrappers)]
        proven.add(max(wrapping, key=lambda wrapper: (not wrapper.talk, held[wrapper][1], held[wrapper][0])))


def _ancestors(element: _Element | None) -> list[_Element]:
    found = []
    while element is not None:
        found.append(element)
        element = element.parent
    return found[::-1]


def main_blocks(blocks: list[_Block]) -> list[_Block]:
    """The blocks of the element that the path scores point out, with those beside it that belong to it."""
    scores = path_scores(blocks)
    threshold = max(scores) / 2
    chains = [_ancestors(block.element.article or block.element) for block, score in zip(blocks, scores) if score >= threshold]
    common = [level[0] for level in zip(*chains) if all(element is level[0] for element in level)]
    while len(common) > 1 and common[-1].tag not in ("article", "main", "section", "div", "body", "td"):
        common.pop()
    main = common[-1]
    if main.tag == "article":  # articles side by side are one text
        return [block for block in blocks if any(element is main or element.tag == "article" and element.parent is main.parent
                                                 for element in _ancestors(block.element))]
    inside = [main in _ancestors(block.element) for block in blocks]
    first, last = inside.index(True), len(inside) - inside[::-1].index(True)
    while first and blocks[first - 1].element.tag in HEADINGS:
        first -= 1
    while last < len(blocks) and 2 * blocks[last].linked < len(blocks[last].text) and not CLOSING.isdisjoint(
            element.tag for element in _ancestors(blocks[last].element)):
        last += 1
    return blocks[first:last]


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by empty lines."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = content_blocks(parser.blocks)
    return "\n\n".join(block.text for block in main_blocks(blocks)) if blocks else ""


def extract_text(html: Column) -> Column:
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for _, piece in pieces(pages) for page in piece.to_pylist()], pa.string())

    return texts(html)
