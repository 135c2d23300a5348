"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped and every block element becomes a line. Text lengths are summed over a sliding window of lines:
the main text begins where the sum first surges and ends where it last dives. Menus, forms, adverts and other parts that the
page itself marks as such carry no text, links weigh nothing, and lines inside an article element weigh enough to
stay together however short they are.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetspark.llm.tables import read_table

WINDOW = 3
# Characters in a window: a stretch of text has a window with SURGE, and reaches as far as each has DIVE.
SURGE, DIVE = 80, 20

# Each part of a tag can be read in one way only, so a page that ends inside a tag costs no more than others. As in
# browsers, such a tag reaches to the end. A quote without a partner is an ordinary character.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL)
MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

# Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "select", "button"}
APART = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "alertdialog", "dialog", "menu", "menubar"}
# First or last part of class names and ids of such elements.
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "header", "masthead", "menu", "modal",
         "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related",
         "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
PREFIXES = {"has", "is", "no", "with", "without"}
# With one of these, "sidebar" tells how a container is laid out.
SIDES = {"left", "right", "both"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that the next one of their kind closes.
SELF_CLOSING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}


def set_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Is this element beside the main text by its kind or role, or hidden?"""
    if name in APART:
        return not (in_article and name == "header")
    if name in ("html", "body", "main", "article") and not in_article:
        return False
    for kind, value in MARKS.findall(attributes):
        kind, words = kind.lower(), value.strip("\"'").lower().split()
        if kind == "hidden" or (kind == "aria-hidden" and words == ["true"]) or (kind == "role" and ROLES.intersection(words)):
            return True
    return False


def named_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Does a class name or id of this element suggest that it is beside the main text?"""
    if name in ("html", "body", "main", "article") and not in_article:
        return False
    for kind, value in MARKS.findall(attributes):
        for word in value.strip("\"'").lower().split() if kind.lower() in ("class", "id") else ():
            parts = [p for p in re.split(r"[-_\d]+", word) if p]
            if parts and parts[0] not in PREFIXES and (parts[0] in NAMES or parts[-1] in NAMES):
                if not (in_article and "header" in (parts[0], parts[-1])) and not ("sidebar" in parts and SIDES.intersection(parts)):
                    return True
    return False


def read_tags(page: str) -> list[tuple[str, str, bool, str]]:
    """The text before each tag, the tag's name, whether it closes, and its attributes; the last entry has no tag.

    Comments and elements whose content is no text have an empty name.
    """
    tags, at = [], 0
    for tag in TAG.finditer(page):
        if tag.start() < at:
            continue
        text, at = page[at:tag.start()], tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if name in RAW and not closing:
            end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.IGNORECASE).search(page, at)
            name, at = "", end.end() if end else len(page)
        tags.append((text, name, closing, tag[3] or ""))
    return [*tags, (page[at:], "", False, "")]


def main_holders(tags: list[tuple[str, str, bool, str]]) -> list[bool]:
    """Does the element that each tag opens hold most of the page's unlinked text, or an article, main or h1 element?

    Such an element is no side matter, whatever its class is called. Articles with a telling name of their own, such
    as single comments, don't count.
    """
    last = len(tags) - 1
    ends, opened = [last] * len(tags), defaultdict(list)
    for i, (_, name, closing, _) in enumerate(tags):
        if not closing and name and name not in VOID:
            opened[name].append(i)
        elif closing and opened[name]:
            for k in opened.pop(name) if name in SELF_CLOSING else [opened[name].pop()]:
                ends[k] = i
    total = found = articles = links = 0
    apart_until, before = -1, []
    for i, (text, name, closing, attributes) in enumerate(tags):
        if i > apart_until and not links:
            total += len("".join(text.split()))
        before.append((total, found))
        if i <= apart_until:
            continue
        if not closing and name not in VOID and name != "head" and set_apart(name, attributes, articles > 0):
            apart_until = ends[i]
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
            found += not closing and not named_apart(name, attributes, True)
        elif name == "h1":
            found += not closing
        elif name == "a":
            links = 0 if closing else 1
    return [2 * (before[end][0] - held) > total or before[end][1] > heads for (held, heads), end in zip(before, ends)]


def page_lines(page: str) -> list[tuple[str, int]]:
    """The lines of a page in order, each with its weight. Lines that are set apart are left out."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = articles = links = 0
    skipped, depth = "", 0
    tags, holders = read_tags(page), None

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, SURGE + len(text) if articles else max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    for i, (text, name, closing, attributes) in enumerate(tags[:-1]):
        if not skipped:
            parts.append(text)
            linked += len(text) if links else 0
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else name not in SELF_CLOSING
            if depth > 0 or (name != skipped and not (name in ("article", "main") and not closing and skipped == "head")):
                if not (skipped == "head" and name == "body"):
                    continue
            skipped = ""
            if closing:
                continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append(" ")
        apart = not closing and name not in VOID and set_apart(name, attributes, articles > 0)
        if not apart and not closing and name not in VOID and named_apart(name, attributes, articles > 0):
            holders = holders or main_holders(tags)
            apart = not holders[i]
        if apart:
            end_line()
            skipped, depth = name, 1
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
        elif name == "a":
            links = 0 if closing else 1
    if not skipped:
        parts.append(tags[-1][0])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The blocks from the first surge to the last dive of a page, joined by line feeds.

    Short list items or table cells part the stretches of one article, so all stretches count, and what lies between them.
    """
    lines = page_lines(page)
    weights = [w for _, w in lines]
    sums = [sum(weights[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(weights))]
    stretches, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total >= DIVE and start is None:
            start = i
        elif total < DIVE and start is not None:
            if max(sums[start:i]) >= SURGE:
                stretches.append((start, i))
            start = None
    first, last = 0, len(lines)
    if stretches:
        first, last = stretches[0][0], stretches[-1][1]
        # The window reaches over the ends: lines of nothing but links there are not part of the text.
        while first < last and not weights[first]:
            first += 1
        while first < last and not weights[last - 1]:
            last -= 1
    return "\n".join(text for text, _ in lines[first:last])


@F.arrow_udf(StringType())
def extract(pages: pa.Array) -> pa.Array:
    """Main text of a column of whole pages. A NULL or empty page has an empty text."""
    return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars. One row per page, repeated rows included."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
