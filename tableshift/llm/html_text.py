"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages are sorted by host and URL path, so the page with the most similar address comes next. The text
lines of both are aligned by their longest common subsequence, and lines that both have (menus, notices,
adverts, footers) are deleted. Where a page marks its article, that is the main text, and lines in it may repeat
elsewhere; there the comparison decides on elements whose names only hint at something else, such as
'share-this' or 'share-price'. Elements that plainly name themselves as a menu, advert, form or the like always
go. A copy shares the main text too, so a page without an article is compared with the nearest page that is no
copy of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.sources.tables import read_table

# A quote only delimits a value after '='. A tag without an end runs on to the next '>'.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no text at all.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button", "object"}
# Elements around the main text, never part of it.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that name boilerplate.
BOILERPLATE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
               "social", "sponsored", "subscribe", "toolbar", "widget"}
# Words that say no more about an element than its place or form.
LAYOUT = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "inner",
          "item", "items", "left", "link", "links", "list", "main", "page", "panel", "posts", "right", "section", "site",
          "slot", "top", "unit", "wrapper"}
# Where a line lies: outside any article, in one, or there in an element whose name hints at boilerplate.
AROUND_ARTICLE, IN_ARTICLE, IN_DOUBT = range(3)
# Part of the characters of two copies of a page that may differ, as a date or a counter does.
COPY_DIFFERENCE = 0.05


def _boilerplate(name: str, attributes: str, in_main: bool) -> tuple[bool, bool]:
    """Whether an element is boilerplate for sure, and whether its name at least hints at it."""
    if name in AROUND or name == "header" and not in_main:
        return True, True
    if name in ("html", "body", "main"):
        return False, False
    names = [set(re.findall(r"[a-z]+", n)) for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    telling = [n for n in names if n & BOILERPLATE]
    return any(n <= BOILERPLATE | LAYOUT for n in telling), bool(telling)


def text_lines(page: str) -> list[tuple[str, int]]:
    """The text blocks of a page in order, and where each lies."""
    lines, text, at, main, skip, doubt = [], [], 0, 0, [], []
    last = page.rfind(">") + 1  # no tag ends behind it

    def close_block() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append((line, AROUND_ARTICLE if not main else IN_DOUBT if doubt else IN_ARTICLE))
        text.clear()

    while m := TOKEN.search(page, at, last):
        if not skip:
            text.append(page[at:m.start()])
        at = m.end()
        name, closing = (m[2] or "").lower(), m[1] == "/"
        if not name:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        if name in RAW and not closing:
            if not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if skip and name in MAIN and not closing and skip[0] not in MAIN:  # a menu that was never closed
            skip = []
        if skip:
            if name == skip[0] and name not in VOID:
                skip = skip[1:] if closing else [name, *skip]
            continue
        if name in ("br", "hr"):
            text.append(" ")
        opens = not closing and name not in VOID and not m[3].endswith("/")
        sure, hint = _boilerplate(name, m[3], main > 0) if opens else (False, False)
        if name not in INLINE and name != "br" or hint or doubt and name == doubt[0]:
            close_block()
        if sure:
            skip = [name]
        elif doubt and name == doubt[0] and not m[3].endswith("/"):
            doubt = doubt[1:] if closing else [name, *doubt]
        elif hint:
            doubt = [name]
        if name in MAIN and not sure:
            main = max(0, main + (-1 if closing else 1))
            doubt = doubt if main else []
    if not skip:
        text.append(page[at:])
    close_block()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both, found with one bit for each line of ``b``.

    Of the bitmaps, one for each line of ``a``, only every n-th is kept, n being the root of their number; those between are
    computed again on the way back.
    """
    both = set(a) & set(b)
    places, b = [k for k, line in enumerate(a) if line in both], [line for line in b if line in both]
    at: dict[str, int] = {}
    for k, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << k
    full, step = (1 << len(b)) - 1, max(1, isqrt(len(places)))

    def rows_from(row: int, part: list[int]) -> list[int]:
        rows = [row]
        for place in part:
            hit = rows[-1] & at[a[place]]
            rows.append((rows[-1] + hit | rows[-1] - hit) & full)
        return rows

    starts = [full]
    for k in range(0, len(places), step):
        starts.append(rows_from(starts[-1], places[k:k + step])[-1])
    found, k = set(), len(b)
    for part in range((len(places) - 1) // step, -1, -1):
        here = places[part * step:(part + 1) * step]
        rows = rows_from(starts[part], here)
        for i in range(len(here), 0, -1):  # zero bits below k count the length of the best alignment
            length = k - (rows[i] & (1 << k) - 1).bit_count()
            if length == k - (rows[i - 1] & (1 << k) - 1).bit_count():
                continue
            while k and length == k - 1 - (rows[i] & (1 << k - 1) - 1).bit_count():
                k -= 1
            found.add(here[i - 1])
            k -= 1
    return found


def is_copy(a: list[tuple[str, int]], b: list[tuple[str, int]]) -> bool:
    """Whether two pages have the same lines, but for a small part of the characters of each."""
    if a is b or a == b:
        return True
    lines, others = Counter(line for line, _ in a), Counter(line for line, _ in b)
    return all(sum(len(line) * n for line, n in (x - y).items()) <= COPY_DIFFERENCE * sum(len(line) * n for line, n in x.items())
               for x, y in ((lines, others), (others, lines)))


def shows_boilerplate(page: list[tuple[str, int]], near: list[tuple[str, int]]) -> bool:
    """Whether the lines that a page shares with a near one can be deleted without its main text."""
    return any(place != AROUND_ARTICLE for _, place in page) or not is_copy(page, near)


def main_text(page: list[tuple[str, int]], near: list[tuple[str, int]]) -> str:
    """Text of a page's article, or of all of a page without one, less the lines in question that a near page has too.

    In question is all of a page without an article, and elsewhere what lies in elements with doubtful names.
    """
    marked = any(place != AROUND_ARTICLE for _, place in page)
    if marked:
        page = [(line, place) for line, place in page if place != AROUND_ARTICLE]
    asked = [k for k, (_, place) in enumerate(page) if place != IN_ARTICLE]
    shared = common_lines([page[k][0] for k in asked], [line for line, place in near if place != IN_ARTICLE])
    gone = {asked[k] for k in shared}
    return " ".join(line for k, (line, _) in enumerate(page) if k not in gone)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each row of ``pages`` (page_id, url, html).

    The neighbour of a page is the one before it by host, path and page_id; the first page of a task takes
    the one after it. Copies of a page without an article element are passed over, and where a host has
    nothing else, all lines stay. Pages without a URL are compared with each other. Null or empty html gives
    an empty text; repeated pages each get their text; other columns are ignored.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    keyed = pages.select("page_id", "url", "html", F.lower(address).alias("host"), path.alias("path"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Of the host at hand: the page before, the last one that is no copy of it, and pages still without a neighbour.
        at, before, other, waiting = None, None, None, []
        for batch in batches:
            rows = []
            for page_id, url, page, host, _ in batch.itertuples(index=False):
                lines = text_lines(page or "")
                if host != at:
                    rows += [(*w[:2], main_text(w[2], [])) for w in waiting]
                    at, before, other, waiting = host, None, None, []
                if lines == before:
                    lines = before  # many waiting copies take the memory of one
                if waiting and shows_boilerplate(waiting[-1][2], lines):
                    rows += [(*w[:2], main_text(w[2], lines if shows_boilerplate(w[2], lines) else [])) for w in waiting]
                    waiting = []
                near = next((p for p in (before, other) if p is not None and shows_boilerplate(lines, p)), None)
                if near is None:
                    waiting.append((page_id, url, lines))
                else:
                    rows.append((page_id, url, main_text(lines, near)))
                if before is not None and not is_copy(lines, before):
                    other = before
                before = lines
            yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
        if waiting:
            yield pd.DataFrame([(*w[:2], main_text(w[2], [])) for w in waiting], columns=["page_id", "url", "text"])

    sorted_ = keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return sorted_.mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
