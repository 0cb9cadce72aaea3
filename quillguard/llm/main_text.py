"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks of text at its block-level tags. The first pass
decides what a block shows by itself: links make a menu, and a long text with
many function words is prose. Marked-up page furniture, such as navigation,
footers, forms, adverts and reader comments, is decided too. Short blocks and
text without function words stay open; the second pass gives them the label of
their nearest decided neighbours. An article element is a neighbourhood of its
own, so a short article between two menus is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.llm.common import table

LONG_CHARS = 70
PROSE_DENSITY = 0.25
LINK_DENSITY = 0.5

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be by for from has have in is it not of on or that the this to was were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht
sich sie sind um und von war wie wird zu zum
au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa se
ses son sont sur un une vous
al como con del el ella esta este la las lo los más no para pero por que se si sin son su sus una y
""".split())

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav noscript ol option p pre section select summary
table tbody td tfoot th thead tr ul
""".split())

# Elements, and words in class or id, that mark page furniture.
FURNITURE_TAGS = frozenset("aside button dialog footer form header menu nav noscript select".split())
FURNITURE_WORDS = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
login menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget
""".split())
ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Elements that end where another of their kind begins.
_ENDED_BY_NEXT = frozenset(["dd", "dt", "li", "option", "p", "td", "th", "tr"])
_NO_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|title|textarea|template|svg|iframe|math)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)
""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")

OPEN, ARTICLE, FURNITURE = "open", "article", "furniture"


class Block(NamedTuple):
    """Text between two block-level tags, how much of it is links, and the part of the page it lies in."""

    text: str
    link_chars: int
    part: str
    part_number: int
    heading: bool


def _part(tag: str, attributes: str, outer: str) -> str:
    """What the element makes of its content, inside a part of kind ``outer``."""
    if outer == FURNITURE:
        return FURNITURE
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if tag in FURNITURE_TAGS and not (tag == "header" and outer == ARTICLE):
        return FURNITURE
    if attributes and tag not in ("html", "body"):
        for found in _NAMED.findall(attributes):
            names = set(re.split(r"[^a-z]+", "".join(found).lower()))
            if names & FURNITURE_WORDS and not (outer == ARTICLE and names & {"header"}):
                return FURNITURE
    return outer


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space collapsed."""
    blocks: list[Block] = []
    texts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, str, int]] = [("", OPEN, 0)]
    parts, in_link, at = 0, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            tag, part, number = stack[-1]
            link_chars = len(" ".join(html.unescape(" ".join(linked)).split()))
            blocks.append(Block(text, link_chars, part, number, tag in HEADING_TAGS))
        texts.clear()
        linked.clear()

    def read(upto: int) -> None:
        if upto > at:
            texts.append(page[at:upto])
            if in_link:
                linked.append(page[at:upto])

    for found in _MARKUP.finditer(page):
        read(found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found["end"]
        elif tag == "br":
            texts.append(" ")
        if tag in BLOCK_TAGS:
            close()
        elif tag != "span":
            continue
        if found["end"]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            # An inline element ends with the block around it, not the other way round.
            if opened and (tag in BLOCK_TAGS or all(name == "span" for name, _, _ in stack[opened:])):
                if stack[-1][1:] != stack[opened - 1][1:]:
                    close()
                del stack[opened:]
        elif tag not in _NO_END:
            while stack[-1][0] == "span" and tag in BLOCK_TAGS:
                stack.pop()
            if stack[-1][0] in _ENDED_BY_NEXT and (stack[-1][0] == tag or stack[-1][0] == "p" and tag in BLOCK_TAGS):
                stack.pop()
            _, outer, number = stack[-1]
            part = _part(tag, found["attributes"], outer)
            if part != outer or tag in ARTICLE_TAGS and part == ARTICLE:
                close()
                parts += 1
                number = parts
            stack.append((tag, part, number))
    read(len(page))
    close()
    return blocks


def first_label(block: Block) -> bool | None:
    """Whether a block is main text, as far as it shows by itself."""
    if block.part == FURNITURE or block.link_chars > LINK_DENSITY * len(block.text):
        return False
    if len(block.text) < LONG_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    return True if sum(w in FUNCTION_WORDS for w in words) > PROSE_DENSITY * len(words) else None


def main_blocks(blocks: list[Block]) -> list[str]:
    """The texts of the blocks that are main text.

    An open block takes the label of its nearest decided neighbour, before or
    after it; if two are equally near and differ, it is left out, unless it is a
    heading, which goes with what follows. Page furniture
    has no neighbours, and in an article only blocks of that article have. Where
    nothing is decided, all is main text.
    """
    labels = [first_label(b) for b in blocks]

    def nearest(order: Iterable[int]) -> dict[int, tuple[int, bool]]:
        """The distance and label of the last decided block on the way to each open one."""
        found, last = {}, {}
        for i in order:
            place = blocks[i].part_number if blocks[i].part == ARTICLE else None
            if blocks[i].part == FURNITURE:
                continue
            if labels[i] is not None:
                last[place] = i
            elif place in last:
                found[i] = abs(i - last[place]), labels[last[place]]
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            sides = [side[i] for side in (before, after) if i in side]
            least = min((distance for distance, _ in sides), default=0)
            label = all(of for distance, of in sides if distance == least) or block.heading and after.get(i) == (least, True)
        if label:
            kept.append(block.text)
    return kept


def main_text(page: str) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    return "\n\n".join(main_blocks(page_blocks(page)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters.

    A null or empty page has an empty text. Pages are independent, so repeated
    rows give repeated results and nothing is shuffled; other columns are left out.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, folder, "pages"))
