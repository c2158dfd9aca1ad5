"""Main text of web pages by text-to-tag ratios.

The standard library's parser turns a page into lines of text, one for each
block. Prose has much text for each tag, menus and link lists little. The
ratios are smoothed along the page, so a short paragraph between long ones is
seen with them, and split into two clusters by a threshold. Regions of the page
whose mean ratio reaches the threshold are the content and are returned whole.
An article or main element speaks for a region; words such as "sidebar" in its
class speak against it, whatever its length. A table belongs to the region
around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold main text.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav header footer aside form "
    "button select textarea dialog menu".split()
)
# Elements that divide a page into regions.
REGIONS = frozenset("html body main article section div".split())
# Elements that start a new line of text.
BLOCKS = REGIONS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption "
    "address details summary hr hgroup fieldset".split()
)
# Elements that a stray end tag of something else closes nothing outside of.
BOUNDS = REGIONS | SKIPPED | {"td"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that HTML allows inside an open head; any other one ends it.
IN_HEAD = frozenset("head title script style noscript template base link meta".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = (BLOCKS | frozenset("nav header footer aside form dialog menu".split())) - frozenset(
    "html body caption thead tbody tfoot tr td th".split()
)
PARAGRAPH = frozenset(("p",))
PARAGRAPH_BOUNDS = frozenset("td th caption button object template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# For other start tags, the open elements that they end and the elements that the search for those does not leave.
ITEM_BOUNDS = (BLOCKS | SKIPPED) - frozenset("li dt dd address div p".split())
TERMS, CELLS, ROW_GROUPS = frozenset("dt dd".split()), frozenset("td th caption".split()), frozenset("thead tbody tfoot".split())
TABLE = frozenset(("table",))
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), ITEM_BOUNDS),
    **dict.fromkeys(TERMS, (TERMS, ITEM_BOUNDS)),
    **dict.fromkeys(CELLS, (CELLS, TABLE)),
    "tr": (CELLS | {"tr"}, TABLE),
    **dict.fromkeys(ROW_GROUPS, (CELLS | ROW_GROUPS | {"tr"}, TABLE)),
}
# Words in the class, id or role of a block that speak for something beside the main text.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar aside widget nav "
    "navbar navigation menu breadcrumb breadcrumbs header masthead footer comment comments disqus replies cookie cookies "
    "consent notice notices alert popup modal newsletter subscribe subscription signup login share sharing social related "
    "recommended pagination pager search complementary contentinfo".split()
)
# Words before them that make a name tell how the page is laid out instead.
LAYOUT = frozenset("has have with without no hide show".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SMOOTHING_LINES = 2.0
# What the ratio of a region in an article or main element is multiplied by.
ARTICLE_WEIGHT = 2.0
# The same for a region marked as something beside the main text, where no line's ratio counts for more than that of prose.
BESIDE_WEIGHT = 0.125
PROSE_RATIO = 40.0


class PageLines(HTMLParser):
    """Collects ``text, tags, region`` of each line of a page while the parser reads it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # name, skipped, region of the elements that are open
        self.skipped, self.region = False, 0
        self.parents = [0]  # region around each region
        self.marked: set[int] = set()  # regions with a word that speaks against them
        self.named: Counter[str] = Counter()  # how many of each name are open
        self.lines: list[tuple[str, int, int]] = []
        self.article_regions: set[int] = set()
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.region))
            self.tags = 0
        self.parts = []

    def leave(self, k: int) -> None:
        """Close the open element ``k`` and all that is open inside it."""
        _, self.skipped, self.region = self.open[k]
        self.named.subtract(name for name, _, _ in self.open[k:])
        del self.open[k:]

    def end_implied(self, names: frozenset[str], bounds: frozenset[str]) -> None:
        """Close the outermost open element among ``names`` inside the innermost one of ``bounds``."""
        if not any(self.named[name] for name in names):
            return
        found = None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in names:
                found = k
            elif self.open[k][0] in bounds:
                break
        if found is not None:
            self.leave(found)

    def end_omitted(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self.end_implied(*IMPLIED_ENDS[tag])
        if tag in HEADINGS and self.open and self.open[-1][0] in HEADINGS:
            self.leave(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            self.end_implied(PARAGRAPH, PARAGRAPH_BOUNDS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        self.end_omitted(tag)
        self.tags += not self.skipped
        if tag in VOID:
            return
        self.open.append((tag, self.skipped, self.region))
        self.named[tag] += 1
        self.skipped = self.skipped or tag in SKIPPED or any(k == "hidden" for k, _ in attrs)
        marked = tag in BLOCKS and tag not in ("html", "body", "main") and self.is_beside(attrs)
        if (tag in REGIONS or marked) and not self.skipped:
            around, self.region = self.region, len(self.parents)
            self.parents.append(around)
            if marked:
                self.marked.add(self.region)
            elif tag in ("article", "main") or around in self.article_regions:
                self.article_regions.add(self.region)

    @staticmethod
    def is_beside(attrs: list[tuple[str, str | None]]) -> bool:
        names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        parts = [[part.lower() for part in NAME_PARTS.findall(name)] for name in names]
        return any(part and part[0] not in LAYOUT and not BESIDE.isdisjoint(part) for part in parts)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        self.tags += not self.skipped
        if not self.named[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.leave(k)
                break
            if tag not in BOUNDS and self.open[k][0] in BOUNDS:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.leave(len(self.open) - 1)
        if not self.skipped:
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self.end_line()


def smoothed(values: np.ndarray, width: float = SMOOTHING_LINES) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    around = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return around(values) / around(np.ones(len(values)))


def threshold(values: np.ndarray) -> float:
    """The value halfway between the means of the two sides it makes."""
    found, before = values.mean(), None
    while found != before:
        above = values >= found
        if above.all() or not above.any():
            break
        before, found = found, (values[above].mean() + values[~above].mean()) / 2
    return found


def beside_regions(page: PageLines) -> np.ndarray:
    """Which regions are marked or inside a marked one.

    When all article and main elements of a page are inside marked regions, the
    marks around them say nothing.
    """
    count = len(page.parents)
    marked, holds = np.zeros(count, bool), np.zeros(count, bool)
    marked[list(page.marked)] = True
    inside = marked.copy()
    for r in range(1, count):
        inside[r] |= inside[page.parents[r]]
    articles = list(page.article_regions)
    if not articles or not inside[articles].all():
        return inside
    holds[articles] = True
    for r in range(count - 1, 0, -1):
        holds[page.parents[r]] |= holds[r]
    beside = marked & ~holds
    for r in range(1, count):
        beside[r] |= beside[page.parents[r]]
    return beside


def main_text(html: str | None) -> str:
    """Main text of a page: its lines in page order, joined by one space; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    ratios = sizes / np.maximum(1, [tags for _, tags, _ in page.lines])
    region = np.array([r for _, _, r in page.lines])
    in_article = np.zeros(len(page.parents), bool)
    in_article[list(page.article_regions)] = True
    beside = beside_regions(page)
    # What stands beside the text neither borrows from the ratios of its neighbours nor lends to them.
    inside = ~beside[region]
    if not inside.any():
        beside[:], inside[:] = False, True
    ratios[inside] = smoothed(ratios[inside])
    # A long line has a high ratio whatever it says, so length alone must not outweigh a mark.
    judged = np.where(inside, ratios, np.minimum(ratios, PROSE_RATIO))
    score = np.bincount(region, sizes * judged) / np.maximum(1, np.bincount(region, sizes))
    score *= np.where(beside, BESIDE_WEIGHT, np.where(in_article, ARTICLE_WEIGHT, 1))[: len(score)]
    # The best region is content even where one long line lifts the threshold above it.
    content = score >= min(threshold(ratios[inside]), score.max())
    return " ".join(text for text, _, r in page.lines if content[r])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of the html.

    A null or empty page gives an empty text; other columns stay, except
    earlier ones named ``text`` or ``n_chars``.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col).alias("_html"))
    schema = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(len(kept))]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    return rows.mapInArrow(run, schema)
