"""The one Python step on executors: parse a stored HTML page once into the facts the page jobs
need.

``parse_pages`` is an Arrow UDF returning a struct per page: headline, category
names, internal link count, word count, link targets in document order, whether the content
and category blocks exist, and whether the document is complete.  Everything downstream (link
resolution, scoping, de-duplication, loads) is plain Spark.

The parser is lenient in the way browsers are: entities are decoded, comments and the text of
``script`` and ``style`` are ignored, an end tag closes the nearest open element of its name
(and every element opened inside it), and elements still open at the end close with the input.
A start tag cut off by a truncated page is text, not an element.

Facts and words are handed on after every few pages, as they take many times the memory of the
HTML they come from.  Both UDFs are declared nondeterministic, or Spark would parse each page
twice: for the lists themselves and for a filter, which it adds, on lists that aren't empty.

This module imports only the standard library and PyArrow, and is shipped to Python workers by
value, so executors need not have the package installed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never hold content and so are never pushed on the open-element stack.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
    "param", "source", "track", "wbr",
])
RAW_TEXT = frozenset(["script", "style"])
WORD = re.compile(r"\w+")
#: What begins a tag, comment or declaration.
CUT_MARKUP = re.compile(r"<[a-zA-Z/!?]")

HEADLINE_ID = "firstHeading"
CONTENT_ID = "mw-content-text"
CATEGORIES_ID = "mw-normal-catlinks"
INTERNAL_PREFIX = "/wiki/"

PAGE_FACTS = (
    "headline string, categories array<string>, internal_links_count int, word_count int, "
    "hrefs array<string>, has_content boolean, has_categories boolean, complete boolean"
)

FACTS_TYPE = pa.struct([
    ("headline", pa.string()), ("categories", pa.list_(pa.string())),
    ("internal_links_count", pa.int32()), ("word_count", pa.int32()),
    ("hrefs", pa.list_(pa.string())), ("has_content", pa.bool_()),
    ("has_categories", pa.bool_()), ("complete", pa.bool_())])
#: Pages that are parsed before their results are handed on.
PAGES_AT_ONCE = 100


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str]] = []   # (tag, role) of open elements
        self.headline_parts: list[str] | None = None
        self.headline_done = False
        self.in_headline = 0
        self.content_seen = False
        self.in_content = 0
        self.content_parts: list[str] = []
        self.categories_seen = False
        self.in_categories = 0
        self.anchor_texts: list[list[str]] = []
        self.open_anchors: list[list[str]] = []
        self.internal_links = 0
        self.hrefs: list[str] = []
        self.raw_depth = 0

    def _role(self, tag: str, attrs: dict) -> str:
        ident = attrs.get("id")
        if tag == "h1" and ident == HEADLINE_ID and not self.headline_done \
                and self.headline_parts is None:
            self.headline_parts = []
            return "headline"
        if ident == CONTENT_ID and not self.content_seen:
            self.content_seen = True
            return "content"
        if ident == CATEGORIES_ID and not self.categories_seen:
            self.categories_seen = True
            return "categories"
        if tag == "a" and self.in_categories:
            return "category_anchor"
        return ""

    def _enter(self, role: str) -> None:
        if role == "headline":
            self.in_headline += 1
        elif role == "content":
            self.in_content += 1
        elif role == "categories":
            self.in_categories += 1
        elif role == "category_anchor":
            parts: list[str] = []
            self.anchor_texts.append(parts)
            self.open_anchors.append(parts)

    def _leave(self, tag: str, role: str) -> None:
        if tag in RAW_TEXT:
            self.raw_depth -= 1
        if role == "headline":
            self.in_headline -= 1
            self.headline_done = True
        elif role == "content":
            self.in_content -= 1
        elif role == "categories":
            self.in_categories -= 1
        elif role == "category_anchor":
            self.open_anchors.pop()

    def _anchor(self, attrs: dict) -> None:
        if "href" in attrs:
            href = attrs["href"] if attrs["href"] is not None else ""
            if href.startswith(INTERNAL_PREFIX):
                self.internal_links += 1
            self.hrefs.append(href.strip())

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and not self.raw_depth:
            self._anchor(a)
        if tag in VOID_ELEMENTS:
            return
        role = self._role(tag, a)
        self.stack.append((tag, role))
        if tag in RAW_TEXT:
            self.raw_depth += 1
        self._enter(role)

    def handle_startendtag(self, tag, attrs):
        if tag == "a" and not self.raw_depth:
            self._anchor(dict(attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    t, role = self.stack.pop()
                    self._leave(t, role)
                return

    def handle_data(self, data):
        if self.raw_depth:
            return
        if self.in_headline and self.headline_parts is not None:
            self.headline_parts.append(data)
        if self.in_content:
            self.content_parts.append(data)
        for parts in self.open_anchors:
            parts.append(data)

    def finish(self) -> None:
        # A tag or comment that is cut off at the end isn't text.
        if CUT_MARKUP.match(self.rawdata):
            self.rawdata = ""
        self.close()
        while self.stack:
            t, role = self.stack.pop()
            self._leave(t, role)

    def words(self) -> list[str]:
        """The words of the content block, once the page is finished."""
        return WORD.findall("".join(self.content_parts))


def page_words(html: str | None) -> list[str]:
    """The words that ``word_count`` counts, in lower case."""
    if html is None:
        return []
    p = _PageParser()
    p.feed(html)
    p.finish()
    return [word.lower() for word in p.words()]


def page_facts(html: str | None) -> dict:
    """Facts of one page (a plain function, also used by tests)."""
    if html is None:
        return {"headline": None, "categories": None, "internal_links_count": None,
                "word_count": None, "hrefs": None, "has_content": None,
                "has_categories": None, "complete": None}
    p = _PageParser()
    p.feed(html)
    p.finish()
    names = ["".join(parts).strip() for parts in p.anchor_texts]
    return {
        "headline": "".join(p.headline_parts).strip() if p.headline_parts is not None else "",
        "categories": names[1:],
        "internal_links_count": p.internal_links,
        "word_count": len(p.words()),
        "hrefs": p.hrefs,
        "has_content": p.content_seen,
        "has_categories": p.categories_seen,
        "complete": html.rstrip().lower().endswith("</html>"),
    }


def parsed(batches: Iterator[pa.Array], parse: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """What ``parse`` makes of each page, in arrays of at most ``PAGES_AT_ONCE`` pages."""
    for html in batches:
        for at in range(0, len(html), PAGES_AT_ONCE):
            yield pa.array([parse(page) for page in html[at:at + PAGES_AT_ONCE].to_pylist()], kind)


def parse_pages():
    """The Arrow UDF ``html string -> struct`` described above."""
    import sys

    from pyspark import cloudpickle
    from pyspark.sql.functions import arrow_udf

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @arrow_udf(PAGE_FACTS)
    def parse(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parsed(html, page_facts, FACTS_TYPE)

    return parse.asNondeterministic()


def parse_words():
    """The Arrow UDF ``html string -> array<string>`` that applies ``page_words``."""
    import sys

    from pyspark import cloudpickle
    from pyspark.sql.functions import arrow_udf

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @arrow_udf("array<string>")
    def parse(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parsed(html, page_words, pa.list_(pa.string()))

    return parse.asNondeterministic()
