"""Main texts of web pages, with a site style tree.

Pages of one host share templates. Their element trees are merged by host:
branches with the same path of tags and classes form one node, which counts the
pages it occurs in and the contents it has there. Contents that differ from
page to page have high entropy and belong to articles. Contents that hardly
change are presentation and are removed, as is a block that most pages of the
host repeat. Pages with the same text count once, so copies of a page do not
make its text presentation, and what a page marks as its article is not judged.
Elements whose tag, role or class says what they are, such as menus, adverts or
comments, go at once, unless they are or contain the page's own article.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import blocks, stored

#: A node or block is judged once so many different pages of its host have it.
LEAST_PAGES = 10
#: Least entropy of a node's contents, as a share of the highest possible.
LEAST_IMPORTANCE = 0.2
#: A block that more than this share of a host's pages repeat is removed.
MOST_REPEATED = 0.5
#: Tasks that share the pages of one host.
HOST_SHARES = 64
BLOCK_CHARS = 1 << 22

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that end where one of the given elements starts.
ENDED_BY = {
    "p": BLOCK - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"},
}
#: An element is not ended from inside these.
SCOPE = {"ul", "ol", "table", "td", "th", "dl", "div", "article", "section", "main", "body", "blockquote"}
DROPPED_TAGS = set("""head script style noscript template nav aside footer form button select textarea input iframe object svg
    canvas audio video dialog menu""".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
DROPPED_NAMES = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice popup modal overlay newsletter subscribe subscription share sharing social sidebar menu nav navbar
    navigation breadcrumb breadcrumbs footer masthead comment comments disqus replies respond related recommended recommendations
    widget toolbar pagination pager login signup search hidden""".split())
#: Words that may stand beside these in a name, as in share-buttons. With any other, as in has-sidebar, a name says something else.
NEUTRAL_NAMES = set("area bar block box button buttons container icons inner links list section site wrapper".split())
#: An article in one of these is a teaser or is not shown; a main element there is still the page's.
ASIDE_TAGS = DROPPED_TAGS - {"head", "form"}
#: Elements whose content is not text.
CODE_TAGS = {"script", "style"}


def _names_dropped(names: str) -> bool:
    """Whether one of the class names or ids is that of an element to drop."""
    for name in names.lower().split():
        parts = {part for part in re.split(r"[-_0-9]+", name) if part}
        if parts & DROPPED_NAMES and parts <= DROPPED_NAMES | NEUTRAL_NAMES:
            return True
    return False


class Place(NamedTuple):
    """Where a block or element is: its path of tags and classes, the numbers of
    the elements to drop around it, and whether it is in an article or main
    element, in an article, and in an aside."""

    path: str = ""
    dropped: frozenset[int] = frozenset()
    main: bool = False
    article: bool = False
    aside: bool = False


class PageReader(HTMLParser):
    """Blocks of a page, and its main elements and outermost articles, with their places."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, Place]] = [("", Place())]
        self.found: list[tuple[str, Place]] = []
        self.mains: list[Place] = []
        #: With whether a main element is around it.
        self.articles: list[tuple[Place, bool]] = []
        self.pieces: list[str] = []
        self.n_dropped = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.found.append((text, self.stack[-1][1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            opened = self.stack[depth][0]
            if tag in ENDED_BY.get(opened, ()):
                self._close(depth)
                break
            if opened in SCOPE:
                break
        if tag in BLOCK:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        if tag in VOID:
            return
        values = {k: v or "" for k, v in attrs}
        roles = set(values.get("role", "").lower().split())
        around = self.stack[-1][1]
        is_main = tag == "main" or "main" in roles
        aside = tag in ASIDE_TAGS or bool(DROPPED_ROLES - {"form"} & roles)
        dropped = tag not in ("html", "body") and (
            aside
            or tag in DROPPED_TAGS
            or (tag == "header" and not around.main)
            or "form" in roles
            or (tag != "main" and _names_dropped(f"{values.get('class', '')} {values.get('id', '')}"))
            or "hidden" in values
            or values.get("aria-hidden") == "true"
            or re.search(r"display\s*:\s*none", values.get("style", "")) is not None
        )
        if dropped:
            self._end_block()
            self.n_dropped += 1
        path = around.path
        if tag in BLOCK:
            step = tag + "".join(f".{c}" for c in sorted(values.get("class", "").split()))
            path = f"{path}/{re.sub('[0-9]+', '0', step)}"
        place = Place(
            path, around.dropped | {self.n_dropped} if dropped else around.dropped, around.main or is_main or tag == "article",
            around.article or tag == "article", not is_main and (around.aside or aside))
        if is_main:
            self.mains.append(place)
        elif tag == "article" and not around.article:
            self.articles.append((place, around.main))
        self.stack.append((tag, place))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                self._close(depth)
                break

    def _close(self, depth: int) -> None:
        if any(e[0] in BLOCK for e in self.stack[depth:]) or self.stack[-1][1].dropped != self.stack[depth - 1][1].dropped:
            self._end_block()
        del self.stack[depth:]

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] not in CODE_TAGS:
            self.pieces.append(data)


def page_blocks(html: str) -> list[tuple[str, str | None]]:
    """Text and path of each block that may belong to the main text, in page
    order. If the page marks an article, only its blocks may; their path is None.

    No element goes that is or contains the page's main element or its article.
    If all articles are in elements to drop, a single one is the page's. Several
    are comments or teasers, unless the page has no other text."""
    page = PageReader(html)
    kept: frozenset[int] = frozenset()
    if all(place.dropped for place in page.mains):
        kept = kept.union(*(place.dropped for place in page.mains))
    inside = any(place.main and place.dropped <= kept for _, place in page.found)
    if not any(place.dropped <= kept for place, _ in page.articles):
        own = [place.dropped for place, in_main in page.articles if not place.aside and (in_main or not inside)]
        if len(own) == 1 or not any(place.dropped <= kept for _, place in page.found):
            kept = kept.union(*own)
    return [
        (text, None if place.main else place.path) for text, place in page.found
        if place.dropped <= kept and (place.main or not inside)
    ]


def _print(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _html(part: pd.DataFrame) -> list[str]:
    return [h if isinstance(h, str) else "" for h in part["html"]]


def style_tree(pages: DataFrame) -> DataFrame:
    """Nodes and blocks of low importance: arrays ``nodes`` and ``contents`` of
    fingerprints for each ``host`` that has some."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            html = _html(part)
            for block in blocks([len(h) for h in html], BLOCK_CHARS):
                rows = []
                for host, page in zip(part["host"].iloc[block], html[block]):
                    # A page counts once for each of its nodes and contents.
                    by_path: dict[str, list[str]] = {}
                    found = [(text, path) for text, path in page_blocks(page) if path is not None]
                    for text, path in found:
                        by_path.setdefault(path, []).append(text)
                    copy = _print(*(text for text, _ in found))
                    for path, texts in by_path.items():
                        rows.append((host, copy, _print(path), _print(*texts), True))
                        rows += [(host, copy, _print(path), c, False) for c in {_print(t) for t in texts}]
                yield pd.DataFrame(rows, columns=["host", "copy", "node", "content", "whole"])

    counts = (
        pages.select("host", "html").mapInPandas(read, "host string, copy long, node long, content long, whole boolean")
        .distinct().groupBy("host", "node", "content", "whole").agg(F.count("*").alias("n"))
    )
    counts = stored(counts, "style-tree")
    n = F.col("n")
    nodes = counts.where("whole").groupBy("host", "node").agg(
        F.sum("n").alias("pages"), F.sum(n * F.log(n.cast("double"))).alias("weighted"))
    # The entropy of contents over that of as many different ones.
    importance = 1 - F.col("weighted") / (F.col("pages") * F.log(F.col("pages").cast("double")))
    judged = nodes.where(F.col("pages") >= LEAST_PAGES)
    low = judged.where(importance < LEAST_IMPORTANCE).select("host", "node", F.lit(None).cast("long").alias("content"))
    repeated = (
        counts.where(~F.col("whole") & (n >= LEAST_PAGES)).join(judged, ["host", "node"])
        .where(n > MOST_REPEATED * F.col("pages")).select("host", F.lit(None).cast("long").alias("node"), "content")
    )
    return low.unionByName(repeated).groupBy("host").agg(F.collect_set("node").alias("nodes"), F.collect_set("content").alias("contents"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each whole page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per row: ``page_id``, ``url`` and ``text``. White space in a
    block becomes one space, and blocks are joined by an empty line. A NULL or
    empty page has an empty text. Pages without a host in ``url`` are judged
    together. Broken markup is read as far as browsers would. Other columns are
    ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            html = _html(part)
            for block in blocks([len(h) for h in html], BLOCK_CHARS):
                rows, texts = part.iloc[block], []
                for page, nodes, contents in zip(html[block], rows["nodes"], rows["contents"]):
                    low = set(nodes) if nodes is not None else ()
                    repeated = set(contents) if contents is not None else ()
                    texts.append("\n\n".join(
                        text for text, path in page_blocks(page)
                        if path is None or not (low and _print(path) in low) and not (repeated and _print(text) in repeated)))
                yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts})

    id_type = pages.schema["page_id"].dataType.simpleString()
    # A host may have a large part of all pages, so each of its shares gets a copy of the host's few low nodes.
    shared = keyed.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int"))
    tree = style_tree(keyed).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    return shared.join(tree, ["host", "share"], "left").select("page_id", "url", "html", "nodes", "contents").mapInPandas(
        extract, f"page_id {id_type}, url string, text string")
