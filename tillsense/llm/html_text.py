"""Main text of web pages, by text density.

A page is read as a stream of parser events and split into lines, one for
each block of text. Lines with much text for their tags, smoothed over their
neighbours, are content. The smallest element that holds nearly all of that
content is the article; its lines are the main text, short ones included.
Parts that are seldom article text, such as menus, forms and adverts, are left
out by their element or by what their class, id or role calls them, unless the
article or nearly all of the page's content turns out to be inside.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsense.llm.columns import with_columns

#: Elements that never hold article text.
SKIPPED = frozenset("head script style template noscript button select textarea iframe object svg canvas audio video".split())
#: Elements that hold article text only if they surround all of it.
DOUBTFUL = frozenset("nav footer aside form dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; any other one starts a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what isn't article text.
MARKED = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|header|masthead|comments?|disqus|replies|share|sharing|social|related|recommended|widget|toolbar|login|search|contentinfo|complementary"
)
#: Words that may stand beside a marking one. With any other word, as in related-work, the name says something else.
NEUTRAL = re.compile(r"[0-9]*|the|main|site|page|post|article|user|reader|top|bottom|left|right|side|box|bar|area|section|block|list|items?|links?|posts|articles|buttons?|form|content|inner|outer|wrap|wrapper|container|slot|unit|text|policy|thread")
#: Share of the page's content that the article holds at least.
MOST = 0.8


def is_marked(name: str) -> bool:
    """Whether one class, id or role names a part that isn't article text."""
    words = re.findall(r"[a-z]+|[0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    marks = [w for w in words if MARKED.fullmatch(w)]
    return bool(marks) and all(w in marks or NEUTRAL.fullmatch(w) for w in words)


class _Lines(HTMLParser):
    """Lines of text with their tags and the element around each; elements are numbered in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.names: Counter[str] = Counter()
        self.parents = [0]
        self.text: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, int]] = []
        self.articles: set[int] = set()
        self.doubtful: set[int] = set()
        self.headers: set[int] = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def close_last(self) -> str:
        name = self.open.pop()[0]
        self.names[name] -= 1
        return name

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_line()
        if self.open[-1][0] == "p" or tag == self.open[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.close_last()
        if tag in VOID:
            return
        element, (_, parent, skipped) = len(self.parents), self.open[-1]
        named = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
        if tag in DOUBTFUL or tag == "header" or tag not in ("html", "body", "article", "main") and any(map(is_marked, named)):
            self.doubtful.add(element)
        if tag == "header":
            self.headers.add(element)
        if tag in ("article", "main"):
            self.articles.add(element)
        self.parents.append(parent)
        self.open.append((tag, element, skipped or tag in SKIPPED))
        self.names[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            while self.names[tag] and self.close_last() != tag:
                pass

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)


def smooth(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian mean over neighbouring lines."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * width**2))
    near = np.convolve(np.ones(len(values)), kernel)[3:-3]
    return np.convolve(values, kernel)[3:-3] / near


def _content(lines: list[tuple[str, int, int]], parents: list[int]) -> list[float]:
    """Length of the dense text in each element."""
    length = np.array([len(text) for text, _, _ in lines], float)
    density = smooth(length / np.maximum(1, [tags for _, tags, _ in lines]))
    held = [0.0] * len(parents)
    for (_, _, element), weight in zip(lines, np.where(density >= density.std() * 0.5, length, 0).tolist(), strict=True):
        held[element] += weight
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    return held


def _within(some: set[int], parents: list[int]) -> list[bool]:
    """For each element, whether it is one of ``some`` or lies in one."""
    inside = [0 in some]
    for element in range(1, len(parents)):
        inside.append(element in some or inside[parents[element]])
    return inside


def _around(element: int, parents: list[int]) -> set[int]:
    """The element and all that hold it."""
    found = {element}
    while element:
        element = parents[element]
        found.add(element)
    return found


def _without_doubtful(parser: _Lines) -> list[tuple[str, int, int]]:
    """Lines outside doubtful elements, and inside those around the article or nearly all content."""
    parents, doubtful = parser.parents, parser.doubtful
    if not doubtful or not parser.lines:
        return parser.lines
    held = _content(parser.lines, parents)
    articles = [e for e in parser.articles if held[e] > 0]
    if articles:
        # an article outside all doubtful elements comes before any inside one
        left_out = _within(doubtful, parents)
        best = max(articles, key=lambda e: (not left_out[parents[e]], held[e], -e))
        around = _around(best, parents)
        titles = _within({best}, parents)
        # an article's own header holds its title
        doubtful = {e for e in doubtful if not (titles[e] and e in parser.headers)}
    else:
        around = {e for e, weight in enumerate(held) if weight >= MOST * held[0]}
    left_out, lines, tags = _within(doubtful - around, parents), [], 0
    for text, own, element in parser.lines:
        tags += own
        if not left_out[element]:
            lines.append((text, tags, element))
            tags = 0
    return lines


def main_text(html: str) -> str:
    """The article's blocks of text, one to a line; empty if there are none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_doubtful(parser)
    if not lines:
        return ""
    held = _content(lines, parser.parents)
    found = [e for e in parser.articles if held[e] > 0]
    if found:
        article = max(found, key=lambda e: (held[e], e))
    else:
        article = max(e for e, weight in enumerate(held) if weight >= MOST * held[0])
    inside = _within({article}, parser.parents)
    return "\n".join(text for text, _, element in lines if inside[element])


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a null page has an empty one."""

    def extract(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(x.as_py() or "") for x in part.column("html")], pa.string())]

    return with_columns(pages, "text string", extract, rows=100)
