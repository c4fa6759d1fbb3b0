"""The main text of web pages: the contiguous region of a page that scores best.

A page is a sequence of words and tags.  Words score positive, tags negative, with weights learned from labelled pages:
those that mark their article themselves.  One linear scan finds the region with the highest sum.  Elements that
hold no article text (menus, forms, scripts, and what the labelled pages show to be boilerplate) count for nothing, so
that a region can reach across an advert but not into it.  An element that holds the article is never one of them,
whatever it is called.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*+>(?:.*?</(?P=raw)\s*+>|.*)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+>", re.I | re.S)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
# Elements and class, id or role names that hold no article text on any page.
BOILERPLATE_TAGS = frozenset("nav footer aside form button select dialog menu".split())
BOILERPLATE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|site-?header|masthead|comments?|replies|disqus|newsletter|subscribe|share|social|"
    r"related|widget|search|login)(?:$|[\s_-])")

WORD = 1.0


class Weights(NamedTuple):
    """Scores of tags by name, of other tags, and the kinds of elements that only boilerplate uses."""

    tags: dict[str, float]
    other: float
    boilerplate: frozenset[str]


def _kinds(name: str, attributes: str) -> tuple[str, str]:
    """An element's name, and its name with its class, id and role."""
    labels = " ".join(a or b or c for a, b, c in LABELS.findall(attributes)) if "=" in attributes else ""
    return name, f"{name} {labels.lower()}" if labels else name


def _parts(page: str) -> Iterator[tuple[str, str, str]]:
    """Text and tags in page order: (text, '', ''), or ('', name with a slash if it closes, attributes)."""
    done = 0
    for match in TOKEN.finditer(page, 0, page.rfind(">") + 1):  # without a ">" ahead, each "<" would scan to the end
        if match.start() > done:
            yield page[done:match.start()], "", ""
        done = match.end()
        if match["name"]:
            yield "", match["close"] + match["name"].lower(), match["attributes"]
    if done < len(page):
        yield page[done:], "", ""


def learn_weights(pages: list[str]) -> Weights:
    """Weights from pages that mark exactly one article.

    A tag weighs the log of how much commoner it is outside articles than within, per word; an element kind that is
    often seen and never inside an article is boilerplate.
    """
    inside, outside, words = Counter(), Counter(), [1, 1]
    for page in pages:
        within = False
        for text, name, attributes in _parts(page):
            if name.lstrip("/") == "article":
                within = not name.startswith("/")
            elif name and not name.startswith("/"):
                (inside if within else outside).update(set(_kinds(name, attributes)))
            elif text:
                words[within] += len(text.split())
    tags = {}
    for kind in inside.keys() | outside.keys():
        rate = ((outside[kind] + 0.5) / words[0]) / ((inside[kind] + 0.5) / words[1])
        tags[kind] = -min(8.0, max(0.2, math.log(rate)))
    tags["article"] = -8.0
    structure = {"html", "head", "body", "meta", "main", "div", "section", "ul", "ol", "li", "a", "p", "span", "header"}
    often = max(5, len(pages) // 20)
    never = {kind for kind, count in outside.items() if count >= often and not inside[kind]}
    return Weights(tags, -1.0, frozenset(never - structure - VOID))


def _is_boilerplate(name: str, attributes: str, weights: Weights) -> bool:
    if name in BOILERPLATE_TAGS or name in ("html", "body"):
        return name in BOILERPLATE_TAGS
    if name in weights.boilerplate:
        return True
    if "=" not in attributes:
        return False
    kind = _kinds(name, attributes)[1]
    return kind in weights.boilerplate or bool(" " in kind and BOILERPLATE_NAMES.search(kind.partition(" ")[2]))


# Elements whose start ends an open paragraph, and those that end an open element of their own kind, up to a boundary.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_OWN_KIND = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"),
    "th": ("td th", "tr table"), "option": ("option", "select"),
}
# Boxes can hold anything; the other blocks hold running text and belong to the text beside them.
BOXES = frozenset("article aside details div fieldset footer form header main nav section table".split())
WHOLE_PAGE = frozenset(("", "html", "body", "form"))


class _Outline:
    """The elements of a page and its text in page order, with end tags that HTML lets authors leave out.

    Element 0 is the page.  ``items`` holds text, score and element of every piece of text and every tag.
    """

    def __init__(self, page: str, weights: Weights):
        self.names, self.parents, self.flagged = [""], [-1], [False]
        self.words, self.items = [0], []
        self.open = [0]
        self.inline = [Counter()]  # names of open inline elements, by enclosing block
        self.blocks = Counter()
        for text, tag, attributes in _parts(page):
            if text:
                count = len(text.split())
                self.words[self.open[-1]] += count
                self.items.append((text, WORD * count, self.open[-1]))
                continue
            name = tag.lstrip("/")
            score = weights.tags.get(name, weights.other)
            if tag.startswith("/"):
                self.items.append(("" if name in INLINE else " ", score, self.open[-1]))
                self._end(name)
                continue
            if name in ENDS_PARAGRAPH and self.blocks["p"]:
                self._end_up_to(("p",), BOXES)
            if name in ENDS_OWN_KIND:
                kinds, boundary = ENDS_OWN_KIND[name]
                if any(self.blocks[kind] for kind in kinds.split()):
                    self._end_up_to(kinds.split(), boundary.split())
            element = self.open[-1]
            if name not in VOID:
                element = len(self.names)
                self.names.append(name)
                self.parents.append(self.open[-1])
                self.flagged.append(_is_boilerplate(name, attributes, weights))
                self.words.append(0)
                self.open.append(element)
                if name in INLINE:
                    self.inline[-1][name] += 1
                else:
                    self.blocks[name] += 1
                    self.inline.append(Counter())
            self.items.append(("" if name in INLINE else " ", score, element))

    def _pop(self) -> str:
        name = self.names[self.open.pop()]
        if name in INLINE:
            self.inline[-1][name] -= 1
        else:
            self.inline.pop()
            self.blocks[name] -= 1
        return name

    def _end(self, name: str) -> None:
        """Close the innermost element of this name; one that isn't open, or only outside this block, has no effect."""
        if self.inline[-1][name] > 0 if name in INLINE else self.blocks[name] > 0:
            while self._pop() != name:
                pass

    def _end_up_to(self, kinds, boundary) -> None:
        """Close the innermost element of one of these kinds, unless a boundary stands in between."""
        for element in reversed(self.open):
            name = self.names[element]
            if name in kinds:
                self._end(name)
                return
            if name in boundary:
                return

    def skipped(self) -> list[bool]:
        """Whether each element is boilerplate.  One that holds a marked article or most of the words never is."""
        words, article = list(self.words), [name == "article" and not flag for name, flag in zip(self.names, self.flagged)]
        for i in range(len(words) - 1, 0, -1):
            words[self.parents[i]] += words[i]
            article[self.parents[i]] |= article[i]
        found = [False]
        for i in range(1, len(words)):
            found.append(found[self.parents[i]] or self.flagged[i] and not article[i] and 2 * words[i] <= words[0])
        return found

    def path(self, element: int) -> list[int]:
        """The element and what encloses it, the page first."""
        found = []
        while element >= 0:
            found.append(element)
            element = self.parents[element]
        return found[::-1]


def _widened(outline: _Outline, begin: int, end: int) -> list[bool]:
    """Which elements belong to the region from item ``begin`` to ``end`` although it doesn't reach them.

    In a marked article that is all.  In another box it is the running text beside the region, but no further boxes.
    """
    common = [a for a, b in zip(*(outline.path(outline.items[i][2]) for i in (begin, end - 1))) if a == b]
    names = outline.names
    articles = [i for i in common if names[i] == "article"]
    boxes = [i for i in common if names[i] in BOXES or names[i] in WHOLE_PAGE]
    home = (articles or boxes)[-1]
    belongs = [False] * len(names)
    if names[home] in WHOLE_PAGE:
        return belongs
    belongs[home] = True
    for i in range(home + 1, len(names)):
        belongs[i] = belongs[outline.parents[i]] and (bool(articles) or names[i] not in BOXES)
    return belongs


def main_text(page: str, weights: Weights) -> str:
    """The text of the best-scoring region: white space collapsed, character references decoded, blocks joined by a space.

    The region is widened to the block that encloses it, so that a short heading before an advert isn't lost.  Of regions
    with equal scores the first is taken; a page without words has none.
    """
    outline = _Outline(page, weights)
    skipped = outline.skipped()
    best, region, score, begin = 0.0, (0, 0), 0.0, 0
    for i, (text, value, element) in enumerate(outline.items):
        if skipped[element]:
            continue
        score += value
        if score > best:
            best, region = score, (begin, i + 1)
        if score <= 0:
            score, begin = 0.0, i + 1
    if not best:
        return ""
    begin, end = region
    while skipped[outline.items[begin][2]]:
        begin += 1
    belongs = _widened(outline, begin, end)
    # A skipped element still parts the text around it.
    pieces = [" " if skipped[element] else text for i, (text, _, element) in enumerate(outline.items)
              if begin <= i < end or belongs[element]]
    return " ".join(html.unescape("".join(pieces)).split())


def train_weights(pages: DataFrame, sample_rows: int = 1000, longest_bytes: int = 200_000) -> Weights:
    """Learn weights from at most ``sample_rows`` different pages with one marked article, chosen by a hash of their html.

    Pages above ``longest_bytes`` are left out, so that the sample is bounded in bytes too.  Hashes are chosen first, and
    only the chosen pages leave their tasks.
    """
    marked = pages.select("html", F.xxhash64("html").alias("h")).filter(F.octet_length("html") <= longest_bytes).filter(
        F.expr("regexp_count(html, '(?i)<article[ >]') = 1"))
    chosen = [row[0] for row in marked.select("h").distinct().orderBy("h").limit(sample_rows).collect()]
    if not chosen:
        return learn_weights([])
    sample = marked.filter(F.col("h") <= chosen[-1]).groupBy("h").agg(F.first("html").alias("html"))
    return learn_weights([row["html"] for row in sample.orderBy("h").collect()])


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """The main text of every page's whole html: ``page_id, url, text``, one row per row of ``pages``.

    A null html gives an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string")
