"""Main text of web pages by rules on blocks, in two passes.

A page is cut into blocks of text at its block-level tags. The first pass decides the
clear cases by where a block stands, its share of link text, its length and its share of
stop words. Short and doubtful blocks wait for the second pass, where each takes the
side of its nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table
from quarry.session import ship_package

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind so und von war wie zu zum
    au aux avec ce ces dans de du elle en est et il je la le les leur lui mais ne nous ou par pas plus pour que qui sa se ses son sur un une vous
    al como con del el era esta este hay las lo los más no nos para pero por se si sin su sus también una y ya
""".split())

#: A comment, a self-closed drawing or formula, an element whose content is no text, a tag, a tag with a broken quote, or a declaration.
#: A tag ends before the next "<" outside quotes, so no part of a page is read again and again.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|title)(?=[\s/>])[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/<>]*)([^<>]*)>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr
""".split())
#: Elements whose ends are reliable enough to know what stands inside them.
CONTAINERS = frozenset("article aside body button dialog div fieldset figure footer form header label main menu nav ol section table ul".split())
NEVER_TEXT = frozenset("aside button dialog fieldset footer label menu nav".split())
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names in the class, id or role of elements that hold no article text, alone or along with words for a part of a page.
ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies
    respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets
""".split())
PARTS = frozenset("area bar block body box buttons container form inner items links list outer posts section site slot unit wrap wrapper".split())
#: First words of names that tell what else the page or its text has: ``has-sidebar``, ``content-sidebar-wrap``.
TELLING = frozenset("content has is main no page with without".split())
LONG, SHORT = 200, 70  # characters
MANY_STOPS, SOME_STOPS, LINKED = 0.32, 0.2, 0.33
GOOD, BAD = 1, 0


@dataclass
class Block:
    """A piece of text between two block-level tags; ``area`` numbers the article it stands in, 0 for none."""

    text: str
    linked: int
    aside: bool
    area: int
    heading: bool
    listed: bool


def names_aside(attributes: str) -> bool:
    """Whether a whole name among an element's attributes says that it holds no article text.

    The last word that isn't just a part of a page decides: ``reader-comments``, ``cookie-banner-inner``, not ``has-sidebar``.
    """
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [w for w in re.split(r"[-_]+", name) if w]
            while len(words) > 1 and words[-1] in PARTS:
                words.pop()
            if words and words[-1] in ASIDE_NAMES and words[0] not in TELLING:
                return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page, in order, with white space inside them turned into single spaces.

    Names and forms put an element aside only if it holds neither an article nor most of the page's long text.
    """
    out: list[Block] = []
    stack: list[tuple[str, bool, int, bool, int]] = [("", False, 0, False, 0)]  # element, aside, article, list, named element
    inside: Counter[str] = Counter()  # open elements by name
    outer, keeps = [0], [True]  # of each named element: the one around it, and whether its text may be the page's
    named_of: list[int] = []  # of each block
    parts: list[str] = []
    links = linked = areas = 0
    heading = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, aside, area, listed, named = stack[-1]
            out.append(Block(text, linked, aside, area, heading, listed))
            named_of.append(named)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text)

    at = 0
    for tag in TOKEN.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        ends = bool(tag[2] or tag[5])
        if name == "a":
            links = 0 if ends else 1
        if not name or name in INLINE:
            continue
        close()
        links = 0
        heading = name in ("h1", "h2", "h3", "h4", "h5", "h6") and not ends
        if name not in CONTAINERS:
            continue
        if ends:
            while inside[name]:  # ends all that stands in the element, too
                closed = stack.pop()[0]
                inside[closed] -= 1
                if closed == name:
                    break
            continue
        _, aside, area, listed, named = stack[-1]
        aside = aside or name in NEVER_TEXT or (name == "header" and not area)
        own = name == "form" or (name not in ("body", "main") and names_aside(tag[4] or tag[7] or ""))
        if own and not aside:
            outer.append(named)
            keeps.append(False)
            named = len(outer) - 1
        if name in ("article", "main") and not aside:
            if not own:
                around = named
                while not keeps[around]:
                    keeps[around] = True
                    around = outer[around]
            if not area:
                areas += 1
                area = areas
        inside[name] += 1
        stack.append((name, aside, area, listed or name in ("ul", "ol"), named))
    add(page[at:])
    close()

    if len(outer) > 1:
        long = [0] * len(outer)
        for block, named in zip(out, named_of):
            if not block.aside and len(block.text) >= LONG and block.linked <= LINKED * len(block.text):
                long[named] += len(block.text)
        for k in range(len(outer) - 1, 0, -1):  # elements come after those around them
            long[outer[k]] += long[k]
        drops = [False]
        for k in range(1, len(outer)):
            drops.append(drops[outer[k]] or not (keeps[k] or 2 * long[k] > long[0]))
        for block, named in zip(out, named_of):
            block.aside = block.aside or drops[named]
    return out


def first_pass(block: Block, usual: float = 1.0) -> int | None:
    """Good, bad or undecided, from the block alone.

    Inside an article the thresholds are lower: half the stop words will do, or half of what is ``usual`` there, as
    not every language's are known. What falls short is left to its neighbours, but for lists of links.
    """
    size = len(block.text)
    if block.aside:
        return BAD
    if block.linked > LINKED * size:
        return None if block.area and not block.listed else BAD
    if block.area:
        return GOOD if size >= SHORT and stop_share(block.text) >= min(SOME_STOPS, usual) / 2 else None
    if size < SHORT or block.heading:
        return BAD if block.linked else None
    stops = stop_share(block.text)
    if stops >= MANY_STOPS or (stops >= SOME_STOPS and size >= LONG):
        return GOOD
    return None if stops >= SOME_STOPS else BAD


def stop_share(text: str) -> float:
    """Share of stop words among the words of a text."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the main text: those decided as good and what goes along with them.

    An undecided block looks for the nearest decided ones before and after it within the
    same article. It is in if both are good, or if the nearer one is; a heading goes
    by what follows. Without decided neighbours, text marked as an article is in, but
    links only if the page has no good block.
    """
    articles: dict[int, list[str]] = {}
    for b in blocks:
        if b.area and not b.aside and len(b.text) >= SHORT and b.linked <= LINKED * len(b.text):
            articles.setdefault(b.area, []).append(b.text)
    usual = {area: stop_share(" ".join(texts)) for area, texts in articles.items()}
    decided = [first_pass(b, usual.get(b.area, 1.0)) for b in blocks]
    found = GOOD in decided
    before: list[int | None] = []
    after: list[int | None] = []
    for out, order in ((before, range(len(blocks))), (after, reversed(range(len(blocks))))):
        last: tuple[int, int] | None = None
        for k in order:
            if decided[k] is not None and not blocks[k].aside:
                last = (k, blocks[k].area)
            out.append(last[0] if last and last[1] == blocks[k].area else None)
    after.reverse()

    def good(k: int) -> bool:
        if decided[k] is not None:
            return decided[k] == GOOD
        near = [n for n in (before[k], after[k]) if n is not None]
        if not near:
            return bool(blocks[k].area) and not (found and blocks[k].linked > LINKED * len(blocks[k].text))
        if blocks[k].area or blocks[k].heading and after[k] is not None:
            return any(decided[n] == GOOD for n in (near if blocks[k].area else near[-1:]))
        return decided[min(near, key=lambda n: abs(n - k))] == GOOD

    return [b for k, b in enumerate(blocks) if good(k)]


def main_text(page: str) -> str:
    """The main text of a page, blocks joined by single spaces; empty if there is none."""
    return " ".join(b.text for b in main_blocks(blocks_of(page)))


def main_text_column(page: str | Column = "html") -> Column:
    """Main text of a column of whole pages; a NULL page is an empty one and gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(F.coalesce(page, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    ship_package(spark)
    pages = table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_column().alias("text")).withColumn("n_chars", F.length("text").cast("long"))
