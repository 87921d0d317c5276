"""Main text of a web page by the distribution of text over its lines.

Markup is stripped so that every block element becomes one line. Menus, footers, adverts,
forms, comments and the like, told by their element or class, are dropped. Text lengths
outside links are then summed over a sliding window of lines: where the sum surges the main
text begins, and where it dives for the last time it ends. Short lines next to it, such as
a heading, belong to it too: up to the edge of the article element, or without one up to
the next line made of links. All lines in this range are kept, linked ones too.

Pages may be cut off or badly nested. A page whose lines are all short keeps every line
of its articles, or without one every line that isn't a link; null and empty pages, and pages without text, give an empty string.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in a window, and the characters in it that make a surge.
WINDOW, SURGE = 3, 60

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|</[^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_SPACE = frozenset("br td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
_ASIDE = frozenset("nav footer aside form button select menu dialog".split())
#: Words in a class, id or role that mark such an element.
_MARKED = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if "=" not in attributes or tag in ("body", "html", "article", "main") and "comment" not in attributes:
        return False
    names = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower()
    return not _MARKED.isdisjoint(re.split(r"[^a-z0-9]+", names))


def lines_of(page: str) -> list[tuple[str, int, tuple[int, bool]]]:
    """The page's lines in order, but for menus and the like, each with its weight and section.

    The weight counts characters outside links. The section is a number that changes at each
    edge of an article, and whether the line is in one. A menu or the like leaves an empty line.
    """
    lines: list[tuple[str, int, tuple[int, bool]]] = []
    parts: list[str] = []
    linked, aside, depth, in_link, article, section = 0, None, 0, False, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(("" if aside else text, 0 if aside else max(len(text) - linked, 0), (section, article > 0)))
        parts.clear()
        linked = 0

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if m[3] is None:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not closing
        if tag in _SPACE:
            parts.append(" ")
        if tag not in _INLINE and tag not in _SPACE:
            end_line()
        if tag in ("article", "main"):
            article += -1 if closing else 1
            section += 1
        if tag in _VOID:
            continue
        if aside:
            if tag == aside:
                depth += -1 if closing else 1
                if depth == 0:
                    end_line()
                    aside = None
        elif not closing and _is_aside(tag, m[4], article > 0):
            end_line()
            aside, depth = tag, 1
    rest = page[at:]
    parts.append(rest[:rest.rfind("<")] if re.search(r"<[/!a-zA-Z][^>]*\Z", rest) else rest)
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by an empty line."""
    lines = lines_of(page or "")
    weights = [w for _, w, _ in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    high = [i for i, s in enumerate(sums) if s >= SURGE]
    first, last = 0, len(lines) - 1
    if high:
        first = next(i for i in range(high[0], len(lines)) if weights[i])
        last = next(i for i in range(min(high[-1] + WINDOW, len(lines)) - 1, -1, -1) if weights[i])

        def goes_on(i: int, edge: int) -> bool:
            section = lines[edge][2]
            return 0 <= i < len(lines) and lines[i][2] == section and (section[1] or weights[i] > 0)

        while goes_on(first - 1, first):
            first -= 1
        while goes_on(last + 1, last):
            last += 1
    return "\n\n".join(text for text, weight, section in lines[first:last + 1] if text and (high or weight or section[1]))


def extract_text(page: Column) -> Column:
    """The main text of each page; never null."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))
