"""Extract the main text of web pages with two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides the clear blocks: those of menus, headers,
footers, sidebars, notices, adverts, forms and comments, and those made of links, are boilerplate; blocks of an article
element, and long ones with many stop words, are content.  In the second pass each short or unclear block takes the
label of its nearest decided neighbour, and of the one before it if both are as near and disagree.

Some pages stand in one form as a whole, or in a container with a name like sidebar.  So what a form holds, and an article
element in a container that only its name marks, is judged like the rest if it is more than the page has elsewhere.

A null page has no text.  Tags may be unclosed or cut off; whatever follows an unfinished tag is no text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Frequent function words of the languages that pages are expected in.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to under was we were which will with you "
    "als am auf aus bei bin das dass dem den der des die du ein eine einem einen einer er es für hat ich im ist mit nach "
    "nicht noch nur oder sich sie sind so um und uns von war wie wir zu zum zur über "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sont sur un une vous "
    "al como con cuando del el ella ellos era esta este fue ha hay las lo los más me mi muy no nos para pero por porque "
    "se si sin sobre su sus también un una y ya".split())

LONG = 200
SHORT = 70
DENSE = 0.25
LINKED = 0.5

#: As in browsers, a quote only opens a value right after an equals sign; elsewhere it is a character like any other.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
_NAME = (r"(?:ads?|advert\w*|adverti[sz]ement|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|"
         r"footer|contentinfo|sidebar|complementary|cookies?|consent|notices?|popup|modal|newsletter|subscribe|comments?|respond|"
         r"disqus|replies|share|sharing|social|related|search|login|signup)")
#: Class names, ids and roles of what isn't the article itself.  A name may have a place before it and a kind of box or a
#: number after it, as in site-header or comment-list-2; names such as has-sidebar tell something else of an element.
_BOILERPLATE_NAME = re.compile(
    rf"(?:(?:site|page|main|top|bottom|global|post|entry|widget|div|js)[-_]+)*{_NAME}(?:[-_]+(?:{_NAME}|area|list|wrapper|wrap|"
    r"container|content|inner|box|bar|section|block|slot|unit|widget|links?|items?|buttons?|icons?|title|form|body|text|message|"
    r"overlay|posts?|articles?|\d+))*", re.I)

_UNREAD = {"head", "title", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea",
           "select", "audio", "video", "canvas"}
_BOILERPLATE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "fieldset"}
_CONTENT = {"article", "main"}
_CONTAINERS = {"html", "body", "div", "section", "table", "thead", "tbody", "tfoot", "tr", "ul", "ol", "dl", "blockquote",
               "figure", "details", "center", "address", "form"} | _BOILERPLATE | _CONTENT
_LEAVES = {"p", "li", "td", "th", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "figcaption", "caption", "summary",
           "hr", "legend", "option"}


#: What a container's place says of its text: nothing, that it counts if it is most of the page, that only an article
#: element in it can count, or that it is boilerplate.
OPEN, WRAPPED, NAMED, CLOSED = range(4)


class Block(NamedTuple):
    text: str
    linked: int
    place: int
    article: bool


class Container(NamedTuple):
    tag: str = ""
    place: int = OPEN
    content: str = ""  # the innermost article or main element around its text


def _is_named(attributes: str) -> bool:
    return any(_BOILERPLATE_NAME.fullmatch(name) for m in _NAMES.findall(attributes) for name in "".join(m).split())


def _inside(outer: Container, tag: str, attributes: str) -> Container:
    """The container that a tag opens in another one."""
    place, content = outer.place, tag if tag in _CONTENT else outer.content
    if tag in _BOILERPLATE or _HIDDEN.search(attributes):
        place = CLOSED
    elif tag in _CONTENT:
        # Comments and teasers are often article elements too, within the article or with a name of their own.
        if place == NAMED and outer.content != "article" and not _is_named(attributes):
            place = WRAPPED
    elif tag == "form":
        place = max(place, NAMED if outer.content == "article" else WRAPPED)
    elif tag not in ("html", "body") and _is_named(attributes):
        place = max(place, NAMED)
    return Container(tag, place, content)


def blocks_of(page: str) -> Iterator[Block]:
    """The page's blocks in order, with white space joined and character references decoded."""
    parts: list[str] = []
    linked: list[str] = []
    around = [Container()]
    opened: Counter[str] = Counter()
    leaf, in_link, at = False, False, 0

    def close() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(text, len(" ".join(html.unescape("".join(linked)).split())), CLOSED if leaf else around[-1].place,
                        bool(around[-1].content))
        parts.clear()
        linked.clear()

    while at < len(page):
        token = _TOKEN.search(page, at)
        end = token.start() if token else len(page)
        parts.append(page[at:end])
        if in_link:
            linked.append(page[at:end])
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing, attributes = token[2].lower(), bool(token[1]), token[3]
        if tag in _UNREAD:
            if not closing and not attributes.endswith("/"):
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = stop.end() if stop else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in _CONTAINERS:
            yield from close()
            leaf = in_link = False
            if not closing:
                around.append(_inside(around[-1], tag, attributes))
                opened[tag] += 1
            elif opened[tag]:
                last = ""
                while last != tag:
                    last = around.pop().tag
                    opened[last] -= 1
        elif tag in _LEAVES:
            yield from close()
            leaf = not closing and bool(_HIDDEN.search(attributes) or _is_named(attributes))
            in_link = False
    yield from close()


def _label(block: Block) -> bool | None:
    """First pass: True for content, False for boilerplate, None if unclear."""
    if block.place >= NAMED:
        return False
    if block.article:
        return True
    if block.linked > LINKED * len(block.text):
        return False
    words = block.text.lower().split()
    dense = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= DENSE * len(words)
    if len(block.text) < SHORT or not dense and len(block.text) < LONG:
        return None
    return True if dense else None


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by blank lines."""
    blocks = list(blocks_of(page or ""))
    first = [_label(b) for b in blocks]
    size = {place: sum(len(b.text) for b, label in zip(blocks, first) if b.place == place and label is not False)
            for place in (OPEN, WRAPPED)}
    if size[WRAPPED] <= size[OPEN]:
        first = [False if b.place == WRAPPED else label for b, label in zip(blocks, first)]
    before: list[tuple[int, bool] | None] = []
    seen = None
    for i, label in enumerate(first):
        seen = (i, label) if label is not None else seen
        before.append(seen)
    kept: list[str] = []
    seen = None
    for i in range(len(blocks) - 1, -1, -1):
        seen = (i, first[i]) if first[i] is not None else seen
        near = [x for x in (seen, before[i]) if x is not None]
        # A page without any decided block keeps its long ones.
        if min(near, key=lambda x: abs(x[0] - i))[1] if near else len(blocks[i].text) >= SHORT:
            kept.append(blocks[i].text)
    return "\n\n".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` without html and with a column text, replaced if there; it is empty where a page has none."""
    out = [f for f in pages.schema.fields if f.name not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x) for x in batch.column("html").to_pylist()], pa.string())
            yield batch.select([f.name for f in out]).append_column("text", texts)

    rows = pages.select("html", *(f.name for f in out))
    return rows.mapInArrow(extract, T.StructType([*out, T.StructField("text", T.StringType())]))
