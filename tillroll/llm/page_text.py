"""The main text of web pages, found by comparing pages of the same site.

Pages whose addresses lie next to each other are mostly built from the same
template.  Each page is therefore lined up with its nearest neighbour by URL
path on the same host: the lines that both have in the same order (their
longest common subsequence) belong to the template and are deleted.  Elements
beside the article, such as menus, forms and scripts, are skipped beforehand
unless they hold the article itself, and what a page marks as its article is
kept even where a neighbour carries a copy of it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.url_filter import HOST_AND_PATH, LOWER, UPPER

# Elements without article text, whose end tag must follow.
SKIPPED = frozenset("nav header footer aside form script style noscript template head title button select textarea iframe object svg dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a block of text; all others end the block before and after them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
PAGES_AT_ONCE = 256
MAIN = frozenset(("article", "main"))
# Names in a class, id or role, alone or joined with each other, that mean menus, notices, adverts, sidebars and reader comments.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo comment comments reply replies disqus "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer header masthead pagination pager share sharing "
    "social related recommended widget toolbar".split()
)


#: Whether a block lies outside any article, and how many skipped elements lie around its article, or forms around it.
#: The main text is where this is least.
Place = tuple[bool, int]


@dataclass(frozen=True)
class _Element:
    """An open element; ``skips`` and ``forms`` count those around its content, ``article`` the skips around its article."""

    tag: str = ""
    skips: int = 0
    forms: int = 0
    article: int | None = None

    def place(self) -> Place | None:
        """The place of the element's text, None if that is skipped."""
        if self.article is None:
            return (True, self.forms) if self.skips == self.forms else None
        return (False, self.article) if self.skips == self.article else None


class _Blocks(HTMLParser):
    """The text blocks of a page, each with its ``Place``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.open_tags: Counter[str] = Counter()
        self.words: list[str] = []
        self.place: Place | None = None  # of the first of the words
        self.blocks: list[tuple[str, Place]] = []

    def _inner(self) -> _Element:
        return self.open[-1] if self.open else _Element()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text and self.place:
            self.blocks.append((text, self.place))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1].tag == tag:
            self.open.pop()
            self.open_tags[tag] -= 1
        around = self._inner()
        names = [w for name, value in attrs if name in ("class", "id", "role") for w in (value or "").lower().split()]
        hidden = any(name == "hidden" for name, _ in attrs)
        own_header = tag == "header" and around.article is not None
        named = tag not in ("html", "body", *MAIN) and any(SKIPPED_NAMES.issuperset(re.split("[-_]+", name)) for name in names)
        skips = around.skips + (hidden or named or (tag in SKIPPED and not own_header))
        forms = around.forms + (tag == "form" and not hidden and not named)
        article = skips if tag in MAIN and around.article is None else around.article
        self.open.append(_Element(tag, skips, forms, article))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.open_tags[tag] and not (tag in INLINE and self.open[-1].tag not in INLINE):
            closed = self.open.pop().tag
            self.open_tags[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if place := self._inner().place():
            self.place = self.place if self.words else place
            self.words.append(data)


def text_blocks(html: str) -> list[tuple[str, Place]]:
    """The blocks of the main text of ``html`` in order, white space collapsed, each with its place.

    An ``article`` or ``main`` element counts before text outside, and the one
    with the fewest skipped elements around it before others, so that neither
    a form around the whole page nor articles among the comments mislead.
    Without one, text in forms counts only if there is no other.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    main = min((place for _, place in parser.blocks), default=None)
    return [(text, place) for text, place in parser.blocks if place == main]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``, in memory linear in their lengths."""
    found: set[int] = set()

    def lengths(x: list[str], y: list[str]) -> list[int]:
        row = [0] * (len(y) + 1)
        for line in x:
            corner = 0
            for j, other in enumerate(y, 1):
                corner, row[j] = row[j], corner + 1 if line == other else max(row[j], row[j - 1])
        return row

    parts = [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.add(a0)
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.add(a1)
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                found.add(a0)
            continue
        half = (a0 + a1) // 2
        head, tail = lengths(a[a0:half], b[b0:b1]), lengths(a[half:a1][::-1], b[b0:b1][::-1])[::-1]
        cut = max(range(len(head)), key=lambda j: head[j] + tail[j]) + b0
        parts += [(a0, half, b0, cut), (half, a1, cut, b1)]
    return found


def main_text(page: list[tuple[str, Place]], neighbour: list[tuple[str, Place]] | None) -> str:
    """The page's blocks without those it shares with ``neighbour``, joined by spaces.

    What the page marks as its article is kept, shared or not.
    """
    if page and not page[0][1][0]:
        return " ".join(text for text, _ in page)
    shared = set()
    if neighbour:
        known = {text for text, _ in neighbour}
        own = [i for i, (text, _) in enumerate(page) if text in known]
        texts = {page[i][0] for i in own}
        shared = {own[i] for i in common_lines([page[i][0] for i in own], [t for t, _ in neighbour if t in texts])}
    return " ".join(text for i, (text, _) in enumerate(page) if i not in shared)


def nearest(path: str, before: str | None, after: str | None) -> int:
    """-1 or 1 for the neighbouring path that shares the longer beginning with ``path``, 0 if there is none."""
    shared = [-1 if other is None else len(os.path.commonprefix([path, other])) for other in (before, after)]
    return 0 if max(shared) < 0 else -1 if shared[0] >= shared[1] else 1


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every row of ``pages``, empty if there is none.

    Pages are sorted by host and path in ranges, so a large host is shared by
    many tasks and a task holds three pages at a time; the first and last page
    of a range have one neighbour to compare with.  Pages without a host have
    none.  Null and empty pages give an empty text; repeated rows are
    extracted each time; further columns are not read.
    """
    url = F.coalesce("url", F.lit(""))
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )
    order = ["host", "path", "page_id", "url"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                yield row | {"blocks": text_blocks(row.pop("html") or "")}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page, done = None, None, []
        for after in chain(rows(batches), [None]):
            if page:
                beside = [x if x and x["host"] == page["host"] != "" else None for x in (before, after)]
                side = nearest(page["path"], *[x and x["path"] for x in beside])
                neighbour = beside[side > 0]["blocks"] if side else None
                done.append((page["page_id"], page["url"], main_text(page["blocks"], neighbour)))
            before, page = page, after
            if done and (after is None or len(done) == PAGES_AT_ONCE):
                kinds = (pa.int64(), pa.string(), pa.string())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*done, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])
                done = []

    ranges = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.mapInArrow(extracted, "page_id long, url string, text string")
