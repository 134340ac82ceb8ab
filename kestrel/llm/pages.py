"""Extract the main text of web pages with two passes over their blocks.

The first pass decides the clear cases: blocks in menus, footers, adverts and the like go; of the others, long
blocks with many function words stay and link-heavy ones go; in languages whose function words aren't listed, long
blocks with few links stay. The second pass lets short, undecided blocks follow
their nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table

# Function words of the supported languages.
STOP_WORDS = frozenset(
    # English
    "a an and are as at be but by for from has have he in is it not of on or that the they this to was we which with you "
    # German
    "auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    # French
    "au aux avec ce dans de des du elle en est et il la le les ne par pas plus pour que qui sur un une "
    # Spanish
    "al como con del el ella las lo los más no para por se su sus una y".split()
)

# Elements whose content is never text of the page, and those that hold no article text.
_UNSEEN = "script style noscript template svg iframe object title textarea select button".split()
_ASIDE = frozenset("nav footer aside dialog menu header".split())
_ARTICLE = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_SECTIONS = _ASIDE | _ARTICLE | frozenset("form div section ul ol table figure span".split())

# Names of classes and ids that mark a section beside the article: by what its text is, and by its place on the page.
# States of the page (has-sidebar, comments-open) and names of page builders (elementor-widget) say nothing.
_STATE = r"(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!not[-_])(?<!with[-_])(?<!without[-_])(?:%s)(?![a-z])(?![-_](?:open|closed|enabled|disabled|on|off)\b)"
_BESIDE_TEXT = re.compile(
    _STATE % r"ad|ads|advert\w*|comments?|consent|cookies?|copyright|disqus|newsletter|notice|related|replies|respond|sponsor\w*|subscribe",
    re.IGNORECASE,
)
_BESIDE_PLACE = re.compile(
    _STATE % r"alert|banner|breadcrumbs?|footer|login|menu|modal|nav\w*|popup|promo\w*|share|sharing|sidebar|signup|social|toolbar|(?<![-_])widget",
    re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Letters of scripts that put no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_QUOTED_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_UNSEEN_END = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in _UNSEEN}


class Block(NamedTuple):
    text: str
    link_share: float  # of its characters
    beside: bool  # stands in a section that never belongs to the article
    in_article: bool
    heading: bool


class _Tag(NamedTuple):
    before: str  # text between the last tag and this one
    name: str
    closes: bool
    attributes: str


def _tags(html: str) -> Iterator[_Tag]:
    """The tags of a page with the text before each; one without a name ends the page. Takes linear time."""
    text_from = at = 0
    quotes = True
    while (at := html.find("<", at)) >= 0:
        tag = _TAG.match(html, at)
        if tag is None and html[at + 1 : at + 2] not in ("!", "?"):
            at += 1  # a plain "less than"
            continue
        before = html[text_from:at]
        if tag is None:
            comment = html.startswith("<!--", at)
            end = html.find("-->" if comment else ">", at)
            text_from = at = len(html) if end < 0 else end + (3 if comment else 1)
            yield _Tag(before, "!", False, "")
            continue
        rest = _QUOTED_REST.match(html, tag.end()) if quotes else None
        if rest is None:
            # A quote that never ends: from here on, tags end at the next ">".
            quotes = False
        end = rest.end() if rest else html.find(">", tag.end()) + 1
        name = tag[2].lower()
        yield _Tag(before, name, bool(tag[1]), html[tag.end() : end - 1] if end else "")
        if end and name in _UNSEEN_END and not tag[1]:
            closing = _UNSEEN_END[name].search(html, end)
            end = html.find(">", closing.end()) + 1 if closing else 0
        text_from = at = end or len(html)
        if not end:
            break
    yield _Tag(html[text_from:], "", False, "")


class _Section(NamedTuple):
    name: str
    aside: bool  # it or a section around it is an element that holds no article text
    in_article: bool
    named: int  # number of the innermost section around its text whose name may mark it


class _Named:
    """A section whose name, or kind, says that it stands beside the article."""

    def __init__(self, around: int, by_text: bool) -> None:
        self.around, self.by_text = around, by_text
        self.running = 0  # characters of running text
        self.has_article = self.has_main = False


def _beside(named: list[_Named], running: list[tuple[int, int]]) -> list[bool]:
    """Which named sections stand beside the article; the first one is the page itself.

    A name doesn't count where the section holds the main element or most of the page's running text, given as
    (section, characters). Comments and the like may well be longer than the article, so their text doesn't
    count, and they give way only where there is no other running text.
    """
    believed = [False]
    for section in named[1:]:
        believed.append(section.by_text or believed[section.around])
    for i, size in running:
        named[i].running += 0 if believed[i] else size
    for section in reversed(named[1:]):
        around = named[section.around]
        around.running += section.running
        around.has_article |= section.has_article
        around.has_main |= section.has_main
    total = named[0].running
    beside = [False]
    for section in named[1:]:
        most = total == 0 if section.by_text else 2 * section.running >= total
        holds = section.has_main or (most and (section.has_article or (section.running > 0 and 2 * section.running > total)))
        beside.append(beside[section.around] or not holds)
    return beside


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and white space collapsed."""
    blocks: list[Block] = []
    places: list[int] = []
    named = [_Named(0, False)]
    sections = [_Section("", False, False, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0
    in_link = heading = False
    for tag in _tags(html):
        parts.append(tag.before)
        linked += len(tag.before) * in_link
        if tag.name == "br":
            parts.append(" ")
        elif tag.name == "a":
            in_link = not tag.closes
        if tag.name in _BLOCKS or not tag.name:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, min(1.0, linked / len(text)), *sections[-1][1:3], heading))
                places.append(sections[-1].named)
            parts, linked = [], 0
            heading = not tag.closes and tag.name in _HEADINGS
        if tag.name not in _SECTIONS:
            continue
        if not tag.closes:
            around = sections[-1]
            # The header of an article holds its title.
            aside = around.aside or (tag.name in _ASIDE and not (tag.name == "header" and around.in_article))
            inside = around.named
            if tag.name in _ARTICLE:
                named[inside].has_article |= not aside
                named[inside].has_main |= tag.name == "main" and not aside
            else:
                names = _NAMES.findall(tag.attributes)
                by_text = any(_BESIDE_TEXT.search(n) for n in names)
                # A form stands beside the article, unless it is wrapped around the whole page.
                if by_text or tag.name == "form" or any(_BESIDE_PLACE.search(n) for n in names):
                    named.append(_Named(inside, by_text))
                    inside = len(named) - 1
            sections.append(_Section(tag.name, aside, around.in_article or tag.name in _ARTICLE, inside))
            opened[tag.name] += 1
        while tag.closes and opened[tag.name]:
            closed = sections.pop().name
            opened[closed] -= 1
            if closed == tag.name:
                break
    beside = _beside(named, [(i, len(b.text)) for i, b in zip(places, blocks) if not b.beside and _is_running(b)])
    return [b._replace(beside=b.beside or beside[i]) for i, b in zip(places, blocks)]


def _is_running(block: Block) -> bool:
    """Whether a block is long enough for running text and has few links."""
    return block.link_share <= 0.5 and (len(block.text.split()) >= 10 or len(_UNSPACED.findall(block.text)) >= 20)


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _first_pass(blocks: list[Block]) -> list[bool | None]:
    """Whether each block belongs to the article; None if that isn't clear.

    Stop words decide only on pages in a language that the list covers. Elsewhere length and links do.
    """
    counts = [_stop_words(b.text) if _is_running(b) else (0, 0) for b in blocks]
    covered = sum(common for common, _ in counts) >= 0.1 * sum(words for _, words in counts)

    def decide(block: Block, common: int, words: int) -> bool | None:
        if block.link_share > 0.5 and not block.in_article:
            return False
        if not words:
            return None
        if block.in_article or common >= 0.2 * words:
            return True
        if not covered:
            return True if block.link_share <= 0.2 else None
        return None if common >= 0.08 * words else False

    return [decide(b, *c) for b, c in zip(blocks, counts)]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by an empty line; empty if there is none."""
    blocks = [b for b in page_blocks(html or "") if not b.beside]
    # Article elements may also be teasers: they are the article if they hold most of the running text.
    running = [(len(b.text), b.in_article) for b in blocks if _is_running(b)]
    if 2 * sum(size for size, inside in running if inside) >= sum(size for size, _ in running):
        blocks = [b for b in blocks if b.in_article] or blocks
    else:
        blocks = [b._replace(in_article=False) for b in blocks]
    decided = _first_pass(blocks)
    # For each block the nearest decision before and after it, with its distance.
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for labels, nearest in ((decided, before), (decided[::-1], after)):
        last = None
        for i, label in enumerate(labels):
            last = (i, label) if label is not None else last
            nearest.append(last and (i - last[0], last[1]))
    after.reverse()

    def follows(i: int) -> bool:
        # A heading belongs to what comes after it. With nothing decided around it, a block stays.
        around = [n for n in ((after[i],) if blocks[i].heading and after[i] else (before[i], after[i])) if n]
        return not around or min(around, key=lambda n: (n[0], not n[1]))[1]

    return "\n\n".join(b.text for i, b in enumerate(blocks) if (follows(i) if decided[i] is None else decided[i]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with its ``html`` column replaced by ``text``, the main text of each page.

    A null or empty page has empty text. White space inside a block becomes one space, and blocks are joined
    by two line breaks. A page that was cut off is read as far as it goes.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.select(*[text_of("html").alias("text") if c == "html" else F.col(f"`{c}`") for c in pages.columns])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its address, main text and the text's length in characters."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
