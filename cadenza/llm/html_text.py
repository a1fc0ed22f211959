"""Main text of web pages, found by a vote of each host's pages on where it stands."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import join_stored, stored
from cadenza.llm.url_filter import url_host

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CONTAINERS = frozenset("body main article section div td table ul ol dl nav header footer aside form menu "
                       "dialog figure blockquote".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q "
                   "rb ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Their classes do not tell them apart: articles side by side are all main text.
WHOLE_TAGS = frozenset("main article".split())
CLUTTER_TAGS = frozenset("nav header footer aside form menu dialog".split())
CLUTTER_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                          "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation "
                          "newsletter notice popup promo related replies share sidebar social sponsored "
                          "subscribe widget".split())
# Names with these words say how a page looks or behaves (no-sidebar, comments-open), not what a part is.
STATE_WORDS = frozenset("closed disabled enabled has hidden hide is no not off on open show with without".split())


def is_clutter(tag: str, names: str) -> bool:
    """Whether a container's tag or one of its class, id and role names marks it as clutter."""
    if tag in CLUTTER_TAGS or tag == "body" or tag in WHOLE_TAGS:
        return tag in CLUTTER_TAGS
    words = [re.findall(r"[a-z]+", name) for name in names.split()]
    return any(not CLUTTER_NAMES.isdisjoint(w) and STATE_WORDS.isdisjoint(w) for w in words)


def widened(path: str, inside: dict[str, int]) -> str:
    """The container around ``path`` that holds the whole main text.

    That is the outermost main or article, or else the outermost container with further text.
    """
    names = path.split("/")
    around = ["/".join(names[:i]) for i in range(1, len(names) + 1)]
    marked = [p for p, name in zip(around, names) if name in WHOLE_TAGS]
    return next(iter(marked + [p for p, q in zip(around, around[1:]) if inside[p] > inside[q]]), path)


def blocks(page: str) -> tuple[str | None, list[tuple[tuple[str, ...], bool, str]]]:
    """Path of a page's main text, None if it has no text, and the page's text pieces in order.

    A piece has the generalised tag-class paths of the containers around it, outermost first,
    whether it is clutter, and its text.  A container scores the length of its own text outside
    links; the next one out gets half of that.  The best one is then widened to all of the main text.
    """
    stack: list[tuple[str, str, bool]] = []
    pieces, scores, inside, links, title, at = [], defaultdict(float), defaultdict(int), 0, False, 0

    def add(text: str) -> None:
        around = [s[0] for s in stack if s[2]]
        # The title in an article's own header belongs to its text.
        own = title and around == ["header"] and any(s[0] in WHOLE_TAGS for s in stack[:[s[0] for s in stack].index("header")])
        clutter = bool(around) and not own
        pieces.append((tuple(s[1] for s in stack), clutter, html.unescape(text) if "&" in text else text))
        if not clutter and not links and (size := len(text.strip())):
            for depth, part in ((1, 1.0), (2, 0.5)):
                if len(stack) >= depth:
                    scores[stack[-depth][1]] += size * part
            for s in stack:
                inside[s[1]] += size

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "h1":
            title = not m[2]
        if tag and tag not in INLINE:
            pieces.append(((), False, " "))
        if tag in CONTAINERS:
            links = 0
            if m[2]:
                depth = max((i for i, s in enumerate(stack) if s[0] == tag), default=None)
                if depth is not None:
                    del stack[depth:]
            else:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower()
                parts = re.findall(r"[a-z]+", names)
                name = tag if tag in WHOLE_TAGS else tag + "".join(f".{p}" for p in parts)
                path = f"{stack[-1][1]}/{name}" if stack else name
                stack.append((tag, path, is_clutter(tag, names)))
    if at < len(page):
        add(page[at:])
    best = max(scores, key=lambda p: (scores[p], p), default=None)
    return best and widened(best, inside), pieces


def best_path(page: str | None) -> str | None:
    """Path of the container with the main text; None for a page without text."""
    return blocks(page or "")[0]


def text_at(page: str | None, path: str | None) -> str:
    """Text of all containers at ``path`` without the clutter in them.

    A page that has no text there gives that of its own best container, or all its text.
    """
    own, pieces = blocks(page or "")
    for wanted in (path, own, None):
        text = "".join(t for around, clutter, t in pieces
                       if not clutter and (not around and t == " " or wanted is None or wanted in around))
        if text.strip():
            return " ".join(text.split())
    return ""


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text, path`` of every page.

    Each page votes for its best container's path; the path with most votes on a host is used for
    all its pages, the last in order among equals.  Pages without a host vote together.  A missing or
    empty page has an empty text.  Repeated rows vote and are answered each.
    """
    vote = F.pandas_udf(lambda s: s.map(best_path, na_action=None), "string")
    extract = F.pandas_udf(lambda s, p: pd.Series([text_at(a, b) for a, b in zip(s, p)], dtype=object), "string")
    host = F.coalesce(url_host(F.col(url)), F.lit(""))
    votes = (pages.select(host.alias("_host"), vote(F.col(page)).alias("_path")).where("_path is not null")
             .groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("_host").agg(F.max(F.struct("_n", "_path"))["_path"].alias("_path")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("_host"),
                        F.col(page).alias("_page"))
    found = join_stored(rows, stored(votes, "host-paths"), "_host", "left", 512)
    return found.select("page_id", "url", extract("_page", "_path").alias("text"), F.col("_path").alias("path"))
