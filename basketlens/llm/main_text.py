"""The main text of web pages, found by the distribution of text over their lines.

Markup is stripped so that every block element makes a line, and each line is weighed by its text.
Links, labels such as a menu's, copyright notices and parts marked as no article weigh nothing,
nor does what stands outside the element that marks the article, if there is one.  The weights are
summed over a sliding window of lines: the text begins where the sums surge, with the headline that
leads there, and ends where they dive to nothing for the last time.  All lines between stay, but
for those in marked parts.  A part that holds the article or most of the text only wraps it,
whatever its class says.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Lines that are summed up.
WINDOW = 3
#: Weight of a window from which on the text begins, if any window weighs so much.
SURGE = 80

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|select|title|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+>",
    re.I | re.S,
)
#: Elements that begin and end a line.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"))
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in a class, id or role that mark a part as no article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related reply replies respond share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
#: Of these, the ones that mark a part even within an article, where others may name its subject.
_INSERT_WORDS = _ASIDE_WORDS - frozenset("menu notice notices reply replies respond social widget".split())
#: Elements that hold an article's own text, whatever their class.
_TEXT = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 li td th dt dd figcaption".split())
#: Of these, the ones that menus and lists of labels hardly use.
_PROSE = frozenset("p blockquote pre dd figcaption".split())
_SENTENCE_END = tuple(".!?:;…。！？\"'”’»)")
#: Text of this length is no label, even without an end mark.
_LABEL = 40
_NOTICE = re.compile(r"(?:©|\(c\)|copyright\b)|.{0,80}\ball rights reserved\b", re.I)
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
#: Elements whose class says nothing about their text: the page, and those that hold none.
_UNMARKED = frozenset("html body main area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an element without an end tag, and that element.
_CLOSES = {"p": "p", "li": "li", "body": "head"}
#: Classes that tell what stands beside a part or in it, not what it is.
_BESIDE = re.compile(r"(?<![\w-])(?:has|with|no)-[\w-]+")


@dataclass(eq=False)
class _Part:
    """The page, or an element in it that is marked as no article."""

    name: str
    #: The part around it.
    outer: _Part | None = None
    #: Whether it can be a wrapper of the article: its class says what it is, not its name.
    may_wrap: bool = True
    comments: bool = False
    #: Whether it stands in an article element.
    in_article: bool = False
    #: Open elements of its name, and open article elements in it.
    depth: int = 1
    articles: int = 0
    has_main: bool = False
    #: Characters in article elements, and in lines that are too long for a menu's.
    article: int = 0
    prose: int = 0
    usable: bool = False


def _marked_part(name: str, attributes: str, outer: _Part) -> _Part | None:
    """The element as a part, if its name, class, id or role marks it as no part of the article.

    An article's own header holds its title and stays.
    """
    in_article = outer.in_article or outer.articles > 0
    if name in _ASIDE and not (name == "header" and in_article):
        return _Part(name, outer, name == "form", False, in_article)
    if not attributes or name in _UNMARKED or in_article and name in _TEXT:
        return None
    # Within an article, an id is the anchor of a section.
    named = " ".join("".join(found[1:]) for found in _NAMED.findall(attributes)
                     if not (in_article and found[0].lower() == "id")).lower()
    words = set(re.split(r"[^a-z]+", _BESIDE.sub("", named)))
    comments = not words.isdisjoint(_COMMENT_WORDS & _INSERT_WORDS if in_article else _COMMENT_WORDS)
    if name == "article":
        return _Part(name, outer, False, True, in_article) if comments else None
    if words.isdisjoint(_INSERT_WORDS if in_article else _ASIDE_WORDS | _HEADER_WORDS):
        return None
    return _Part(name, outer, True, comments, in_article)


def _find_usable(parts: list[_Part]) -> None:
    """Mark the page, and the parts that wrap its article or most of its text, as usable.

    ``parts`` are in the order of the page, which comes first.  Comments may be longer than the
    article: they do not count, unless the page has no other text.
    """
    page, plain = parts[0], parts[0].prose
    own = [part.prose for part in parts]
    for part in reversed(parts[1:]):
        part.outer.has_main |= part.has_main
        if part.may_wrap and not part.comments:
            part.outer.article += part.article
            part.outer.prose += part.prose
    page.usable = True
    for part, prose in zip(parts[1:], own[1:]):
        if not (part.may_wrap and part.outer.usable):
            continue
        if part.comments:
            most = plain < SURGE <= part.prose and part.prose > page.prose
        else:
            most = part.article > plain or part.prose >= SURGE and 2 * part.prose > page.prose
        part.usable = part.has_main or most
        plain += prose if part.usable else 0


@dataclass(eq=False)
class Line:
    """A line of a page and what its markup says about it."""

    text: str
    part: _Part
    #: Whether it stands in an element that marks the article.
    inside: bool
    #: Level of a heading, 0 for other lines.
    level: int
    #: Characters that are links, and the element that began the line.
    linked: int
    element: str

    @property
    def label(self) -> bool:
        """Whether it may belong to a menu: short, no sentence, and not in a paragraph."""
        return not self.level and self.element not in _PROSE and len(self.text) < _LABEL and not (
            self.text.endswith(_SENTENCE_END))

    @property
    def weight(self) -> int:
        """Characters that speak for an article on a page that does not mark it."""
        if self.label or _NOTICE.match(self.text):
            return 0
        return max(0, len(self.text) - self.linked)


def page_lines(html: str) -> list[Line]:
    """The lines of a page, with parts that know whether they can hold article text."""
    lines: list[Line] = []
    pieces: list[str] = []
    parts = [_Part("")]
    around, named, done, level = [parts[0]], defaultdict(list), 0, 0
    linked, in_link, element = 0, False, ""

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(pieces)).split()):
            part = around[-1]
            lines.append(Line(text, part, part.in_article or part.articles > 0, level, linked, element))
            part.article += len(text) if part.articles else 0
            part.prose += len(text) if len(text) * WINDOW >= SURGE else 0
        pieces.clear()
        linked = 0

    def end_part(part: _Part) -> None:
        """End a part and all that are still open in it."""
        end_line()
        while part.depth:
            last = around.pop()
            last.depth = 0
            named[last.name].pop()

    for tag in _TAG.finditer(html):
        pieces.append(html[done : tag.start()])
        linked += tag.start() - done if in_link else 0
        done = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag["end"]
        if not tag["end"] and named.get(_CLOSES.get(name)):
            end_part(named[_CLOSES[name]][-1])
        marked = None if tag["end"] else _marked_part(name, tag["attributes"], around[-1])
        if name in _BLOCKS or marked:
            end_line()
            element = element if name == "br" else "" if tag["end"] else name
        if name in _HEADINGS:
            level = 0 if tag["end"] else int(name[1])
        if marked:
            parts.append(marked)
            around.append(marked)
            named[name].append(marked)
        elif named.get(name):
            part = named[name][-1]
            if tag["end"] and part.depth == 1:
                end_part(part)
            else:
                part.depth += -1 if tag["end"] else 1
        elif name in _ARTICLE:
            part = around[-1]
            part.articles = max(0, part.articles + (-1 if tag["end"] else 1))
            part.has_main |= name == "main" and not tag["end"]
    pieces.append(html[done:])
    end_line()
    _find_usable(parts)
    return lines


def surge_and_dive(weights: list[int]) -> tuple[int, int]:
    """The first line of the text and the one after its last, by sums over a sliding window."""
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    if not any(sums):
        return 0, 0
    surge = next(i for i, total in enumerate(sums) if total >= min(SURGE, max(sums)))
    while surge and sums[surge - 1]:
        surge -= 1
    begin = next(i for i in range(surge, len(weights)) if weights[i])
    return begin, max(i for i, weight in enumerate(weights) if weight) + 1


def _headline(lines: list[Line], usable: list[bool], begin: int) -> int:
    """The line with the headline that leads to the text, or else the text's first line.

    Share lists or adverts may stand between them.  The headline is the last heading of the highest
    level.  On a page without headings before the text, it is the last line there, unless that is a link
    or one label of several.
    """
    long = next((i for i in range(begin, len(lines)) if usable[i] and len(lines[i].text) * WINDOW >= SURGE), begin)
    headings = [(-lines[i].level, i) for i in range(long + 1) if usable[i] and lines[i].level]
    if headings:
        return min(begin, max(headings)[1])
    before = max((i for i in range(begin) if usable[i]), default=None)
    if before is None or begin != long or lines[before].inside or lines[before].linked or _NOTICE.match(lines[before].text):
        return begin
    return begin if before and usable[before - 1] and lines[before - 1].label else before


def main_text(html: str) -> str:
    """The article of a page, its lines joined by one space."""
    lines = page_lines(html)
    marked = any(line.part.usable and line.inside for line in lines)
    # What is put into an article does not part it; what stands elsewhere does.
    lines = [line for line in lines if line.part.usable or not (marked and line.inside)]
    usable = [line.part.usable and (line.inside or not marked) for line in lines]
    if not any(usable):
        return ""
    weights = [(len(line.text) if marked else line.weight) if use else 0 for line, use in zip(lines, usable)]
    if not any(weights):
        weights = [len(line.text) if use else 0 for line, use in zip(lines, usable)]
    begin, end = surge_and_dive(weights)
    begin = _headline(lines, usable, begin)
    return " ".join(lines[i].text for i in range(begin, end) if usable[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    ``page_id``, ``url``, ``text`` and ``n_chars`` for every row.  Character references are
    decoded and white space within a line becomes one space.  A null or empty page, or one
    without an article, has the empty text.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {id_type}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
