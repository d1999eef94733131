"""Main text of web pages as the best-scoring contiguous run of their content.

A page is a sequence of words and tags.  Words score positive and tags negative, and a
linear scan finds the contiguous run of text blocks with the greatest sum.  The weights
of the tags come from labelled pages, those whose publisher marked the article: a tag that
keeps standing outside of articles costs much, one inside costs next to nothing.
Elements that hold menus, notices, adverts, comments and the like count as no text at all.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import hashed_sample, read, slices

# A quote begins a value only right after the equals sign; elsewhere it is a character like any other.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
# Comments, elements whose content is no text, tags, declarations and text, in this order.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|template|noscript|title|textarea|select|svg|iframe|object|button)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>"
    r"|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words in class names that mark what isn't part of an article.
NO_ARTICLE = frozenset("nav footer aside menu dialog head".split())
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disclaimer footer form login masthead menu nav navbar navigation newsletter notice notices "
                  "pagination popup promo related reply replies share sharing sidebar social sponsor sponsored "
                  "subscribe toolbar widget".split())
WHOLE = frozenset("html body main article".split())  # never hidden by a mark
# Elements that lay out a page, where a mark may be one word of a longer name, as in main-nav.  Elsewhere and within
# articles all other words of the name must be such as mean a part of a page: comment-list, but not social-history.
LAYOUT = frozenset("aside center div footer header nav ol section table ul".split())
PARTS = frozenset("area bar block box button buttons container content count form inner item items link links list outer posts row "
                  "section signup title wrap wrapper".split())
# What the start of an element ends if its end tag was left out, and the elements beyond which that doesn't reach.
TABLE = frozenset(["table"])
ENDS = {
    **dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split(),
                    (frozenset(["p"]), frozenset("table caption td th".split()))),
    "li": (frozenset(["li", "p"]), frozenset("ul ol menu dir table td th".split())),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd", "p"]), frozenset("dl table td th".split()))),
    **dict.fromkeys(["td", "th"], (frozenset("td th caption".split()), TABLE)),
    "tr": (frozenset("tr td th caption colgroup".split()), TABLE),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset("thead tbody tfoot tr td th caption colgroup".split()), TABLE)),
}
TITLE = 3.0  # what a page's main heading scores beside its words
DEAR = 3.0  # from this cost on an element apart from a page's articles counts as no part of them


def marked(name: str, attributes: str, within: bool = False) -> tuple[str, bool]:
    """The key of an element, its tag with its class names, and whether a mark says it is no article, unless it holds one.

    ``within`` tells that the element itself stands in an article.
    """
    found = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if attributes else []
    if name in WHOLE:
        return ".".join([name, *found]), False
    words = [frozenset(re.findall("[a-z]+", x)) for x in found]
    strict = within or name not in LAYOUT
    return ".".join([name, *found]), name == "form" or any(w & MARKS and not (strict and w - MARKS - PARTS) for w in words)


class OpenElements:
    """The elements that are open at one place of a page, each with something to remember about it."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, Any]] = []
        self.known: Counter = Counter()

    def start(self, name: str, about: Any) -> None:
        self.stack.append((name, about))
        self.known[name] += 1

    def end(self, name: str) -> Iterator[Any]:
        """Close the innermost element ``name`` with all in it; yields what was remembered about each."""
        last = None if self.known[name] else name
        while last != name:
            last, about = self.stack.pop()
            self.known[last] -= 1
            yield about

    def end_before(self, name: str) -> Iterator[Any]:
        """Close what the start of an element ``name`` ends; yields what was remembered about each."""
        ended, limits = ENDS.get(name, ((), ()))
        size = len(self.stack)
        if any(self.known[n] for n in ended):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in limits:
                    break
                if self.stack[i][0] in ended:
                    size = i
        while len(self.stack) > size:
            last, about = self.stack.pop()
            self.known[last] -= 1
            yield about


def count_tags(page: str) -> Counter:
    """(key, inside) counts of the start tags inside and outside of the page's only article; none if it has not just one.

    Elements around the article are neither.
    """
    counts: Counter = Counter()
    elements = OpenElements()
    inside, articles = False, 0
    for m in TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if name == "article":
            inside = not m[2]
            articles += inside
        for _ in elements.end(name) if m[2] else elements.end_before(name):
            pass
        if not name or m[2]:
            continue
        key = marked(name, m[4])[0]
        if name == "article":
            counts.subtract((around, False) for _, around in elements.stack)
        counts[key, inside and name != "article"] += 1
        if name not in INLINE and name not in EMPTY and not m[4].endswith("/"):
            elements.start(name, key)
    return counts if articles == 1 else Counter()


def tag_costs(pages: DataFrame, most_pages: int = 2000) -> dict[str, float]:
    """What each kind of tag costs, ln(1 + (outside + 1) / (inside + 1)), from up to ``most_pages`` labelled pages.

    The pages are the same on every run.  A kind that occurs only once says too little to be kept.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = sum(map(count_tags, batch["html"]), Counter())
            yield pd.DataFrame([(k, n * i, n * (not i)) for (k, i), n in total.items()], columns=["key", "inside", "outside"])

    labelled = pages.where(F.lower("html").contains("<article"))
    counts = (hashed_sample(labelled, "html", most_pages)
              .mapInPandas(count, "key string, inside bigint, outside bigint").groupBy("key")
              .agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).where("i + o > 1"))
    return {r.key: math.log1p((r.o + 1) / (r.i + 1)) for r in counts.collect()}


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The blocks of the best-scoring run, joined by empty lines; empty if the page has no text of its own.

    Tags within an article cost nothing, so the scan takes all its blocks, however short.  A class
    that no labelled page has costs what its tag does without one.
    """
    unseen = math.log(2)
    blocks: list[tuple[float, float, str]] = []  # what the tags before a block cost, its score, its text
    words: list[str] = []
    gap = spent = 0.0
    elements = OpenElements()  # with whether each hides its text, and for marked and dear ones what came before them
    doubtful: list[tuple[bool, range, int, int]] = []  # marked or just dear, its blocks, the articles and mains in it
    hidden = articles = mains = 0

    def inside() -> bool:
        return bool(elements.known["article"] or elements.known["main"])

    def close(title: bool = False) -> None:
        nonlocal gap, spent
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            score = len(text.split()) - spent + TITLE * title
            blocks.append((gap, max(score, 0.1) if inside() else score, text))
            gap = 0.0
        elif not inside():
            gap += spent
        words.clear()
        spent = 0.0

    def leave(hides: bool, before: tuple[bool, int, int, int] | None) -> None:
        nonlocal hidden
        hidden -= hides
        if before and before[1] < len(blocks):
            doubtful.append((before[0], range(before[1], len(blocks)), articles - before[2], mains - before[3]))

    for m in TOKEN.finditer(page or ""):
        if m[5] is not None:
            if not hidden:
                words.append(m[5])
            continue
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "img"):
                words.append(" ")
            spent += min(costs.get(name, unseen), unseen) / 10
            continue
        if not hidden:
            close(title=bool(m[2]) and name == "h1")
        if m[2]:
            for about in elements.end(name):
                leave(*about)
            gap += 0 if inside() else costs.get(name, unseen)
            continue
        for about in elements.end_before(name):
            leave(*about)
        within = inside()
        key, mark = marked(name, m[4], within)
        cost = costs.get(key, costs.get(name, unseen))
        gap += 0 if within else cost
        if name not in EMPTY and not m[4].endswith("/"):
            hides = name in NO_ARTICLE or (name == "header" and not within)
            dear = cost >= DEAR and not within and name in ("div", "section", "ul", "table")
            elements.start(name, (hides, (mark, len(blocks), articles, mains) if mark or dear else None))
            hidden += hides
            if not hidden:
                articles += name == "article" and "comment" not in key
                mains += name == "main"
    if not hidden:
        close()
    for _, about in elements.stack:
        leave(*about)
    # A mark on an element around the main part or all articles is about the layout.  What a tag costs only
    # tells something about elements without an article, on pages that have one elsewhere.
    apart = bytearray(len(blocks))
    for mark, inside, a, m in doubtful:
        if not m and (not a or a < articles if mark else not a and articles + mains):
            apart[inside.start:inside.stop] = b"\1" * len(inside)

    best, found, here, start = 0.0, (0, 0), 0.0, 0
    for i, (before, score, _) in enumerate(blocks):
        if here <= before:
            here, start = 0.0, i
        else:
            here -= before
        if apart[i]:
            continue
        here += score
        if here > best:
            best, found = here, (start, i + 1)
    return "\n\n".join(blocks[i][2] for i in range(*found) if not apart[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages`` (``html``); an input column of that name is replaced.

    A null or empty page, or one without text of its own, has an empty text.
    """
    costs, rows = tag_costs(pages), pages.drop("text")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "html"):
                yield part.drop(columns="html").assign(text=[main_text(p, costs) for p in part["html"]])

    schema = rows.drop("html").withColumn("text", F.lit("")).schema
    return rows.mapInPandas(extract, schema)


def run_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
