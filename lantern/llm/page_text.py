"""Main text of web pages, from the ratio of text to tags.

The standard parser streams a page's events. Every block element starts a line; a line's
density is its text length per tag. Densities are smoothed with a Gaussian and split at
their standard deviation; the lines above it mark where the article is. It is the article
element that holds most of them, or else the smallest section that holds them all. All
blocks of that element belong to the text, short ones too, except those in parts that are
never content.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SECTIONS = {"html", "body", "main", "article", "section", "div", "td"}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, and whole names in class, id or role, of parts that are not the article.
SKIPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "menu", "dialog"}
SKIPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe",
    "ad-banner", "ad-box", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "comment-form", "comment-list", "comment-section", "commentlist", "comments-area", "comments-list", "comments-section",
    "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "main-menu", "main-nav", "main-navigation", "nav-bar", "nav-menu", "newsletter-form", "newsletter-signup",
    "page-footer", "page-header", "post-comments", "post-navigation", "primary-navigation", "related-articles", "related-content", "related-links", "related-posts", "related-stories",
    "share-bar", "share-buttons", "share-links", "side-bar", "site-footer", "site-header", "site-nav", "site-navigation", "social-buttons", "social-icons", "social-links", "social-media", "social-share",
    "sidebar-left", "sidebar-right", "left-sidebar", "right-sidebar", "top-menu", "top-nav", "widget-area",
}
#: Parts of an article that may be named by an id. It can also be made from the part's own title.
NAMED_BY_ID = {"div", "section", "ol", "ul"}
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
#: An article element is the article if it has this share of the dense text.
MOST = 0.6


class _Lines(HTMLParser):
    """Collects ``(text, tags, path of sections)`` for every block outside skipped parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.names: list[str] = []
        self._open: list[tuple[str, bool]] = []
        #: Sections named like a skipped part by their id, until a heading explains the name.
        self._doubtful: dict[int, str] = {}
        self._path: tuple[int, ...] = ()
        self._skipped = 0
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._path))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in INLINE or tag in VOID:
            return
        self._end_line()
        inside = any(name in ARTICLES for name, _ in self._open)
        named = {key: (value or "").lower().replace("_", "-").split() for key, value in attrs if key in ("class", "id", "role")}
        ids = SKIPPED_NAMES.intersection(named.pop("id", []))
        names = SKIPPED_NAMES.intersection(sum(named.values(), []))
        # inside an article most ids are made from titles, but reader comments are never its text
        if not inside or any("comment" in name for name in ids):
            names |= ids
        own_header = tag == "header" and inside
        skipped = tag in SKIPPED and not own_header or tag not in ("html", "body", *ARTICLES, *HEADINGS) and bool(names)
        doubtful = bool(ids) and not skipped and inside and tag in NAMED_BY_ID
        if doubtful:
            self._doubtful[len(self.names)] = min(ids)
        if skipped or doubtful or tag in SECTIONS:
            self._open.append((tag, skipped))
            self._skipped += skipped
            self._path += (len(self.names),)
            self.names.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in INLINE or tag in VOID:
            return
        if tag in HEADINGS:
            title = re.sub(r"\W+", "-", "".join(self._text).strip().lower()).strip("-")
            self._doubtful = {section: name for section, name in self._doubtful.items() if section not in self._path or name != title}
        self._end_line()
        if any(name == tag for name, _ in self._open):
            while self._open:
                name, skipped = self._open.pop()
                self._skipped -= skipped
                self._path = self._path[:-1]
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        self.lines = [line for line in self.lines if self._doubtful.keys().isdisjoint(line[2])]


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    page = _Lines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    density = np.array([len(text) / max(1, tags) for text, tags, _ in page.lines])
    padded = np.pad(density, 2, mode="edge")
    smooth = np.convolve(padded, SMOOTHING / SMOOTHING.sum(), "valid")
    dense = smooth >= min(density.std(), smooth.max())
    # short lines beside dense ones are smoothed up, but do not tell where the article is
    marks = dense & (density >= density.std())
    chosen = [(len(text), path) for (text, _, path), mark in zip(page.lines, (marks if marks.any() else dense).tolist(), strict=True) if mark]
    held = [0] * len(page.names)
    for size, path in chosen:
        for section in path:
            held[section] += size
    most = MOST * sum(size for size, _ in chosen)
    articles = (path[:k] for _, path in chosen for k, x in enumerate(path, 1) if page.names[x] in ARTICLES and held[x] > most)
    region = next(articles, None) or os.path.commonprefix([path for _, path in chosen])
    return "\n\n".join(text for text, _, path in page.lines if path[: len(region)] == region)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
            columns = [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null or empty
    html gives an empty text. Character references are decoded, and white space inside a
    block is one space. Repeated rows give repeated results.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for every row.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def crawled_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
