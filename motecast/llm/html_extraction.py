"""Extract the main text of web pages using text-to-tag ratios (after Weninger, Hsu and Han, 2010).

The standard library's streaming parser splits a page into lines, one per block of text. Each line is
scored by its ratio of characters to tags. The ratios are smoothed with a Gaussian kernel and split into
a low and a high cluster; the region containing the high cluster is the main content.
Link text and text that the markup identifies as boilerplate do not count towards the ratios.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

SMOOTHING_LINES = 1.0
# Score multiplier for containers that include the page's main heading, used when selecting the content.
_TITLE_BONUS = 3

# HTML tags, grouped by role.
_ROOT_TAGS = frozenset("html body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote p pre".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address caption dd details dl dt figcaption figure hr li ol summary table th tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond responses
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# In a name such as "has-sidebar", the keyword describes the surrounding layout, not the element itself.
_MODIFIERS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{99,};?")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add the result of ``main_text`` as ``text_col``, replacing any existing column of that name.

    Null, empty and contentless pages yield an empty string. Malformed HTML is parsed on a best-effort basis, and
    long pages are not truncated. Rows are processed independently, so ids, duplicates and other columns have no effect.
    """

    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in pages], pa.string())

    return pages.withColumn(text_col, extract_text(html_col))


def main_text(html: str | None) -> str:
    """Return a page's content blocks in order, separated by blank lines, with whitespace collapsed."""
    page = _Page()
    page.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html or ""))
    page.close()
    eligible = _eligible_lines(page)
    if not eligible.any():
        return ""
    ratios = eligible * np.array(
        [line.plain_chars / max(line.tags, 1) for line in page.lines]
    )
    smoothed = smooth(ratios)
    threshold = min(cluster_threshold(smoothed), smoothed[eligible].max())
    region = _content_region(page, eligible, smoothed >= threshold, ratios >= threshold)
    return "\n\n".join(
        page.lines[line_idx].text for line_idx in np.flatnonzero(eligible & region)
    )


def smooth(ratios: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios, so that short lines between long ones count as dense."""
    radius = round(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Split the ratios into two minimum-variance clusters on a log scale and return the upper cluster's minimum."""
    sorted_ratios = np.sort(ratios)
    if len(sorted_ratios) < 2:
        return sorted_ratios[0]
    log_ratios = np.log1p(sorted_ratios)
    lower_sizes = np.arange(1, len(sorted_ratios))
    separation = np.cumsum(log_ratios - log_ratios.mean())[:-1] ** 2 / (
        lower_sizes * (len(sorted_ratios) - lower_sizes)
    )
    return sorted_ratios[separation.argmax() + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element spanning lines ``start`` to ``end``. ``kind`` is a hash of its path of tags and classes."""

    tag: str
    parent: _Element | None = None
    kind: int = 0
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_unread: bool = False
    holds_title: bool = False

    @property
    def is_titled_part(self) -> bool:
        return self.holds_title and self.tag not in _ROOT_TAGS

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class _Line(NamedTuple):
    text: str
    plain_chars: int
    links: int
    tags: int
    block: _Element

    @property
    def is_menu(self) -> bool:
        return self.plain_chars < 0.3 * len(self.text) and (
            self.links > 2 or self.block.tag not in _PROSE_TAGS
        )


class _Page(HTMLParser):
    """HTML parser that splits a page into lines and records the line range of each block element."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.blocks: list[_Element] = []
        self._current = _Element("html")
        self._open = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = self._breaks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
        self._tags += 1
        self._links += tag == "a"
        if tag == "br":
            self._parts.append(" ")
            self._breaks += 1
            if self._breaks > 1:
                self._end_line()
        elif tag not in _VOID_TAGS and (
            attrs or tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        ):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if depth := self._open[tag]:
            while self._open[tag] == depth:
                self._leave()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._parts.append(data)
            if not data.isspace():
                self._breaks = 0
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current:
            self._leave()

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "a" and "href" not in attrs:
            return
        parent, keywords = self._current, set()
        if attrs and tag not in _HEADING_TAGS and tag not in ("html", "body", "main"):
            attr_text = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role")
            )
            keywords = {
                word.lower()
                for word in _NAME_WORDS.findall(_MODIFIERS.sub("", attr_text))
            }
        element = _Element(
            tag, parent, hash((parent.kind, tag, attrs.get("class"))), len(self.lines)
        )
        element.is_header = tag == "header" or "header" in keywords
        element.is_furniture = not keywords.isdisjoint(_BOILERPLATE_KEYWORDS) or (
            tag in _BOILERPLATE_TAGS and tag != "header"
        )
        # Following the HTML standard, treat a nested article as a comment on the outer article.
        element.is_furniture |= tag == "article" and self._open["article"] > 0
        is_hidden = "hidden" in attrs or bool(
            _HIDING_STYLE.search(attrs.get("style", ""))
        )
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCK_TAGS
        element.is_unread = (
            parent.is_unread
            or tag in _SKIPPED_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        element.holds_title = tag in ("h1", "main")
        self._current = element
        self._open[tag] += 1

    def _leave(self) -> None:
        element = self._current
        if element.tag in _BLOCK_TAGS:
            self._end_line()
            self.blocks.append(element)
        element.end = len(self.lines)
        self._current = element.parent
        self._open[element.tag] -= 1
        if element.parent:
            element.parent.holds_title |= element.holds_title

    def _end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next line."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = next(
                element
                for element in self._current.lineage()
                if element.tag in _BLOCK_TAGS
            )
            self.lines.append(
                _Line(
                    text,
                    max(len(text) - self._link_chars, 0),
                    self._links,
                    self._tags,
                    block,
                )
            )
            self._tags = 0
        self._parts = []
        self._links = self._link_chars = self._breaks = 0


def _eligible_lines(page: _Page) -> np.ndarray:
    """Return a mask of the lines that the markup does not rule out as content."""
    eligible = np.array([not line.is_menu for line in page.lines], bool)
    is_heading = np.array(
        [line.block.tag in _HEADING_TAGS for line in page.lines], bool
    )
    char_offsets = np.cumsum([0, *(line.plain_chars for line in page.lines)])
    for block in page.blocks:
        # A form, or an element with a misleading name, may wrap the whole article.
        contains_most_text = (
            2 * (char_offsets[block.end] - char_offsets[block.start]) > char_offsets[-1]
        )
        if block.holds_title and (
            block.tag == "article"
            or (contains_most_text and block.tag in _CONTAINER_TAGS)
        ):
            continue
        if block.is_furniture:
            eligible[block.start : block.end] = False
        elif block.is_header:
            is_page_header = block.parent.tag in _ROOT_TAGS
            eligible[block.start : block.end] &= is_heading[block.start : block.end] & (
                not is_page_header
            )
    in_main_content = np.zeros_like(eligible)
    for block in page.blocks:
        if block.holds_title and block.tag in ("article", "main"):
            in_main_content[block.start : block.end] = True
    return (
        eligible & in_main_content if (eligible & in_main_content).any() else eligible
    )


def _content_region(
    page: _Page, eligible: np.ndarray, in_high_cluster: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Return a line mask for the element containing most of the high cluster, plus the surrounding prose.

    Aligning the region to element boundaries keeps short first and last paragraphs that smoothing would drop.
    """
    scores = Counter()
    for line_idx in np.flatnonzero(eligible & in_high_cluster):
        scores[_container(page.lines[line_idx].block)] += page.lines[
            line_idx
        ].plain_chars
    best = max(
        scores,
        key=lambda container: scores[container]
        * (_TITLE_BONUS if container.is_titled_part else 1),
    )
    # An article may be split across several similar elements; unlike a sidebar, these contain only content.
    containers = [
        c
        for c in scores
        if c is best or (c.kind == best.kind and _is_all_content(c, eligible, is_dense))
    ]
    root = next(
        element
        for element in containers[0].lineage()
        if element.end >= containers[-1].end
    )
    root = next(
        (element for element in root.lineage() if element.tag == "article"), root
    )

    def get_prose_mask(container: _Element) -> np.ndarray:
        return np.array(
            [
                line.block.tag in _PROSE_TAGS and line.block.parent is container
                for line in page.lines
            ]
        )

    if root.tag in _ROOT_TAGS:
        # No element delimits the content, so fall back to the ratios for everything except top-level prose.
        is_container_text = np.array(
            [line.block.tag in _CONTAINER_TAGS for line in page.lines]
        )
        return get_prose_mask(root) | (
            in_high_cluster & (is_dense | ~is_container_text)
        )
    region = np.zeros(len(page.lines), bool)
    start = root.start
    if not root.holds_title and root.tag != "article":
        region |= get_prose_mask(root.parent) & (root.parent.tag not in _ROOT_TAGS)
        while start and page.lines[start - 1].block.tag in _HEADING_TAGS:
            start -= 1
    region[start : root.end] = True
    return region


def _is_all_content(
    element: _Element, eligible: np.ndarray, is_dense: np.ndarray
) -> bool:
    return (
        eligible[element.start : element.end].all()
        and is_dense[element.start : element.end].any()
    )


def _container(block: _Element) -> _Element:
    """Return the nearest container that groups lines. A section is treated as part of its enclosing element."""
    for element in block.lineage():
        is_multiline_container = (
            element.tag in _CONTAINER_TAGS and element.end - element.start > 1
        )
        is_nested_section = (
            element.tag == "section" and element.parent.tag not in _ROOT_TAGS
        )
        if element.tag in ("article", "main", "body", "html") or (
            is_multiline_container and not is_nested_section
        ):
            break
    return element
