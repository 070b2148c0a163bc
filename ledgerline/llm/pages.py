"""The main text of web pages, by what neighbouring pages share and by their markup.

Pages of a site mostly differ in their article, while its frame repeats. Pages are sorted by host and
URL path, so each stands beside the page with the nearest path; copies of it are passed over. The text
lines of the two are aligned by longest common subsequence, and shared lines are deleted. Markup is a
hint: an ``article`` or ``main`` element that holds a line of the page's own stays whole, since articles
repeat headlines and phrases of their neighbours too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read

#: Elements whose whole content is not part of an article.
FRAME = {
    "head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu",
    "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video",
}
#: Words in the class, id or role of an element that mark its content the same way.
FRAME_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
#: Pages are copies of each other if less than this share of either one's text is missing in the other.
OWN_SHARE = 0.1
#: Alignments of up to so many pairs of lines are found in one table, longer ones in halves.
TABLE_CELLS = 10_000
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Blocks(HTMLParser):
    """Collects text blocks, each with the number of the article element it stands in, from 1, or 0."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, whether in the frame, number of its article
        self.articles = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, int]] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((text, self.open[-1][2] if self.open else 0))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        frame, article = self.open[-1][1:] if self.open else (False, 0)
        own = tag in ("article", "main")
        self.articles += own
        named = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        # An article's own header holds its headline.
        frame = frame or (tag in FRAME and not (tag == "header" and article)) or (not own and tag != "body" and bool(named & FRAME_WORDS))
        self.open.append((tag, frame, self.articles if own else article))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in ("article", "main", "body") and tag in INLINE | {"p"}:
                break  # closes nothing that is open here

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def text_blocks(html: str | None) -> list[tuple[str, int]]:
    """Text blocks outside the page's frame, in order, with white space made single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _prefix_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` with each prefix of ``b``.

    One bit per line of ``b``, cleared where the length grows; each line of ``a`` updates all at once.
    """
    places: dict[str, int] = {}
    for j, text in enumerate(b):
        places[text] = places.get(text, 0) | 1 << j
    full = bits = (1 << len(b)) - 1
    for text in a:
        met = bits & places.get(text, 0)
        bits = ((bits + met) | (bits - met)) & full
    same = np.unpackbits(np.frombuffer(bits.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - same.astype(np.int64))])


def _aligned(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, in memory that grows with their length."""
    if len(a) > 1 and len(a) * len(b) > TABLE_CELLS:
        half = len(a) // 2
        cut = int((_prefix_lengths(a[:half], b) + _prefix_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        return _aligned(a[:half], b[:cut]) + [half + i for i in _aligned(a[half:], b[cut:])]
    lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            lengths[i][j] = lengths[i + 1][j + 1] + 1 if a[i] == b[j] else max(lengths[i + 1][j], lengths[i][j + 1])
    found, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            found.append(i)
            i, j = i + 1, j + 1
        elif lengths[i + 1][j] >= lengths[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    both = set(own) & set(other)
    places = [i for i, text in enumerate(own) if text in both]
    own, other = [own[i] for i in places], [text for text in other if text in both]
    start = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    return {places[i] for i in [*range(start), *(start + i for i in _aligned(own[start:], other[start:]))]}


def _alike(a: str, b: str) -> int:
    """Characters that two paths have in common from their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _copies(a: list[tuple[str, int]], b: list[tuple[str, int]]) -> bool:
    """Whether two pages differ in no more than a few lines, as a print view does."""
    for own, other in ((a, b), (b, a)):
        there = {text for text, _ in other}
        if sum(len(text) for text, _ in own if text not in there) <= OWN_SHARE * sum(len(text) for text, _ in own):
            return True
    return False


def _main_text(page: tuple, before: tuple | None, after: tuple | None) -> str:
    _, host, path, blocks = page
    near = [p for p in (before, after) if p and host and p[1] == host]
    inside = [i for i, (_, article) in enumerate(blocks) if article]
    if near:
        other = max(near, key=lambda p: _alike(path, p[2]))
        gone = shared_lines([text for text, _ in blocks], [text for text, _ in other[3]])
        own = {blocks[i][1] for i in inside if i not in gone}
        gone -= {i for i in inside if blocks[i][1] in own}
    else:
        # Without a page to compare with, an element that holds most of the text is the article.
        marked = 2 * sum(len(blocks[i][0]) for i in inside) > sum(len(text) for text, _ in blocks)
        gone = set(range(len(blocks))) - set(inside) if marked else set()
    return "\n\n".join(text for i, (text, _) in enumerate(blocks) if i not in gone)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted; each waits with its copies for the next page that differs from them."""
    # The fullest copy stands for all: an empty page or a bare frame is like any page of its host.
    before, fullest, copies = None, None, []
    for batch in batches:
        done = []
        for key, url, host, path, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "host", "path", "html")), strict=True):
            page = ((key, url), host, path or "", text_blocks(html))
            if copies and not (host == fullest[1] and _copies(page[3], fullest[3])):
                done += [(*p[0], _main_text(p, before, page)) for p in copies]
                before, fullest, copies = fullest, None, []
            if fullest and page[3] == fullest[3]:
                page = (*page[:3], fullest[3])  # equal blocks are held once
            elif not fullest or sum(len(text) for text, _ in page[3]) > sum(len(text) for text, _ in fullest[3]):
                fullest = page
            copies.append(page)
        yield _texts(done)
    yield _texts([(*p[0], _main_text(p, before, None)) for p in copies])


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks are joined by an
    empty line. Null and empty pages have an empty text. A page without a URL, or with nothing but copies
    of it on its host, is judged by its markup. The nearest page is sought among those in the same range of sorted URLs, and
    ranges are as large as a task.
    """
    address = F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 2)
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.lower(address).alias("host"), path.alias("path"), "html")
    order = ["host", "path", "page_id"]
    return (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return main_texts(read(spark, data_dir, "pages"))
