"""The main text of web pages from their markup.

The standard parser's events become lines, one for each block of text. A
line's text-to-tag ratio, smoothed over its neighbours with a Gaussian, tells
running text from menus and the like. Lines above the threshold form the
content clusters. The content region is the article or main element around
most of their text, or else the smallest element that holds all their long
lines; its lines are the page's text. Boxes that sites name as
extras, such as comments, are left out unless they wrap the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowstats.llm.text_batches import slices

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset("button head iframe noscript object script select style svg template textarea title".split())
#: Elements beside an article. One without its end tag counts as a box, as it may hold the rest of the page.
ASIDES = frozenset("aside dialog footer menu nav".split())
#: Elements that a head can hold; any other ends it.
HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Words by which sites name boxes around an article.
_BOX = (r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|masthead|menu|modal|"
        r"nav|navbar|navigation|newsletter|notices?|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|"
        r"subscribe|toolbar|widget")
#: Words about layout that can stand beside them. With any other word, as in related-work, it is no box's name.
_LAYOUT = (r"area|articles?|bar|block|body|bottom|box|btns?|buttons?|col|column|container|content|count|fixed|form|"
           r"global|group|header|icons?|inner|inline|items?|js|label|left|links?|list|main|media|message|mobile|module|"
           r"outer|overlay|page|panel|posts?|primary|right|row|secondary|section|signup|site|slot|stories|sticky|text|"
           r"this|thread|title|top|unit|wrap|wrapper|[a-z]*[0-9][a-z0-9]*")
#: A whole word of a class, id or role that names a box.
BOXES = re.compile(rf"(?:^|\s)[_-]*(?:(?:{_LAYOUT})[_-]+)*(?:{_BOX})(?:[_-]+(?:{_BOX}|{_LAYOUT}))*[_-]*(?=\s|$)", re.I)
ADVERTS = re.compile(r"(?:^|\s)(?:ads?|advert[a-z]*|promo[a-z]*|sponsor[a-z]*)(?=\s|$)", re.I)
#: Roles of elements beside the main content.
ROLES = frozenset("banner complementary contentinfo dialog navigation search".split())
#: Elements that hold an article's own text, whatever they are named.
TEXTS = frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: A box with this many times an article's text is no extra of it, whatever its name.
OUTWEIGHS = 4
#: Share of the clusters' text by which the article or main element is found.
MOST = 0.8


class _Lines(HTMLParser):
    """Collects lines as (text, tags, path of the open elements that hold it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.boxes: set[int] = set()
        self.articles: set[int] = set()
        self.titles: set[int] = set()
        self.begun: dict[int, int] = {}  # lines before each element that is left out at its end tag
        self.advert: list[str] = []  # inline elements open in an advert inside a line
        self.tags = self.elements = self.hidden = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, tuple(n for _, n, _ in self.open)))
        self.parts, self.tags, self.advert = [], 0, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.end_head(inside=tag == "body")
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in VOID and (self.advert or any(
                    name in ("class", "id") and value and ADVERTS.search(value) for name, value in attrs)):
                self.advert.append(tag)
            return
        self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open \
                and self.open[-1][0] == tag:
            self.close_last()  # these end where the next one starts
        in_article = any(t in ("article", "main") for t, _, _ in self.open)
        skip = tag in SKIPPED
        self.elements += 1
        if tag in ("article", "main"):
            self.articles.add(self.elements)
        elif tag in ASIDES or tag == "header" and not in_article:
            self.begun[self.elements] = len(self.lines)
            self.boxes.add(self.elements)
        elif tag == "form" or tag not in TEXTS and any(
                value and (name in ("class", "id", "role") and BOXES.search(value)
                           or name == "role" and value.lower() in ROLES) for name, value in attrs):
            self.boxes.add(self.elements)
        if tag == "h1":
            self.titles.add(self.elements)
        self.open.append((tag, self.elements, skip))
        self.hidden += skip

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_last(self) -> None:
        self.hidden -= self.open.pop()[2]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag in self.advert:
                while self.advert.pop() != tag:
                    pass
            return
        self.end_line()
        self.close_through(tag)

    def close_through(self, tag: str) -> None:
        if any(t == tag for t, _, _ in self.open):
            while self.open[-1][0] != tag:
                self.close_last()
            if (begun := self.begun.get(self.open[-1][1])) is not None:
                del self.lines[begun:]
            self.close_last()

    def end_head(self, inside: bool = False) -> None:
        """Close a head whose end tag was left out; ``inside``: also from within its elements."""
        if inside or self.open and self.open[-1][0] == "head":
            self.close_through("head")

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden and not self.advert:
            self.parts.append(data)


def _running(lines: list[tuple[str, int, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each line in a content cluster, 0 for the others; and which lines are dense themselves."""
    size = np.array([len(text) for text, _, _ in lines], float)
    ratio = size / np.maximum([tags for _, tags, _ in lines], 1)
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), kernel / kernel.sum(), "valid")
    least = min(smooth.mean(), smooth.std() or smooth.mean())
    size[smooth < least] = 0
    return size, ratio >= least


def _extras(page: _Lines) -> set[int]:
    """The named boxes of ``page`` that hold neither its article nor most of its running text."""
    size, _ = _running(page.lines)
    within: Counter[int] = Counter()
    own: Counter[int] = Counter()
    outside = {}
    for n, (text, _, path) in zip(size.tolist(), page.lines):
        for element in page.boxes.intersection(path):
            within[element] += n
        for place in range(len(path) - 1, -1, -1):
            if path[place] in page.boxes:
                break  # what a box in an article holds does not make it the page's article
            if path[place] in page.articles:
                own[path[place]] += len(text)
                outside[path[place]] = path[:place]
    # Comments and teasers can be articles too: the first large one is the page's own.
    most = max(own.values(), default=0)
    article = min((a for a, n in own.items() if OUTWEIGHS * n >= most), default=None)
    least = max(size.sum() / 2, OUTWEIGHS * own[article])
    return {box for box in page.boxes if within[box] <= least and box not in outside.get(article, ())}


def main_text(html: str | None) -> str:
    """The article of ``html``, its blocks joined by line breaks; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if lines and parser.boxes:
        extras = _extras(parser)
        lines = [line for line in lines if extras.isdisjoint(line[2])]
    if not lines:
        return ""
    size, dense = _running(lines)
    within: dict[int, float] = {}
    for n, (_, _, path) in zip(size.tolist(), lines):
        for element in path:
            within[element] = within.get(element, 0) + n
    # Elements are numbered in page order, so the last one that holds enough is the innermost.
    region = max((e for e, n in within.items() if n >= MOST * size.sum()), default=None)
    path = next((path[:path.index(region) + 1] for _, _, path in lines if region in path), ())
    around = [e for e in path if e in parser.articles]
    # A short line beside the clusters, such as a copyright, must not widen the region.
    shared = commonprefix([path for (_, _, path), is_dense in zip(lines, dense) if is_dense
                           and (not around or around[0] in path)])
    if around:
        region = max(parser.articles.intersection(shared), default=around[0])
    else:
        region = shared[-1] if shared else None
        single = [path for _, _, path in lines if region in path]
        if len(single) == 1 and len(lines) > 1:  # one long paragraph: its parent is the region
            region = single[0][-2] if len(single[0]) > 1 else None
    chosen = [i for i, (_, _, path) in enumerate(lines) if region is None or region in path]
    if not around:  # the title and lead can stand before the element that holds the text
        title = [i for i in range(chosen[0]) if not parser.titles.isdisjoint(lines[i][2])]
        chosen = [*range(title[-1] if title else chosen[0], chosen[0]), *chosen]
    return "\n".join(lines[i][0] for i in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``; a null or empty page has empty text."""
    kinds = dict(pages.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
