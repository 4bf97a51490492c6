"""The main text of web pages, by two passes over their text blocks.

A page is cut into blocks at block-level tags.  The first pass judges each
block by its length, its share of stop words and its share of linked text:
long prose is good, link lists are bad, and short or unclear blocks stay open.
The second pass gives each open block the label of its nearest decided
neighbours.  What the page's own markup says comes first: menus, headers,
footers, sidebars, notices, adverts, forms and comments are bad whatever they
say, and all other blocks inside the article are good.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = "script style noscript template svg math iframe object canvas video audio select textarea title".split()
# Those that hold plain characters: when one is never closed, the page ends in it.
RAW = "script style noscript iframe textarea title".split()
# Elements that are no part of the main text.
ASIDE = "nav footer aside form menu dialog button".split()
# Names in a class, id or role that mark such parts as well: one of these words,
# alone or with words that only say where or what part of it something is.
# "has-sidebar" or "related-work" are no such names.
_ASIDE_WORDS = (
    "nav|navbar|navigation|menus?|breadcrumbs?|header|masthead|footer|side-?bars?|widgets?|ads?|adverts?|advertisements?|advertising|sponsor|sponsored"
    "|promos?|banner|cookies?|consent|gdpr|notices?|newsletter|subscribe|signup|popup|modal|comments?|disqus|replies|social|share|sharing|related"
    "|recommended|toolbar|contentinfo|complementary")
_PLACES = ("site|page|main|top|bottom|left|right|global|primary|secondary|post|entry|article|reader|user|inner|outer|box|bar|list|section|wrapper|wrap"
           "|container|area|block|links?|posts?|articles?|stories|items?|form|buttons?|content|title|text|slot|unit|[0-9]+")
ASIDE_NAME = re.compile(rf"(?:(?:{_PLACES})[-_]+)*(?:{_ASIDE_WORDS})(?:[-_]+(?:{_PLACES}|{_ASIDE_WORDS}))*", re.I)
COMMENTS = re.compile("comment|repl|disqus", re.I)
# Elements that flow within a line; every other tag starts a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
             "progress q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Common words of English, German, French and Spanish.
STOP_WORDS = set((
    "a an and are as at be by for from had has have he her his in is it its not of on or she that the their there they this "
    "to was we were which with you aber als auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat "
    "ich im in ist mit nicht noch sich sie sind und von war wie wird zu zum zur au aux avec ce ces cette dans de des du elle en est "
    "et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se ses son sur un une vous al como con del el ella "
    "en entre era es esta este ha lo los las más muy no o para pero por se sin su sus también una y").split())
LONG, SHORT, DENSE, SPARSE, LINKED = 200, 70, 0.3, 0.1, 0.5

TAG = re.compile(r"<(/?)([a-z][^\s/>]*)|<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTES = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Block:
    """One block: its text, the characters of it inside links, and whether the
    markup puts it inside the article or aside from it."""

    text: str
    linked: int
    article: bool
    aside: bool
    good: bool | None = None


class Tags:
    """Where the tags of a page end, found without reading any part of it again
    and again: what was once missing up to the end is not looked for later."""

    def __init__(self, html: str):
        self.html, self.broken, self.next_end, self.unclosed = html, False, -1, set()

    def end(self, at: int) -> int | None:
        """The place of the ``>`` that ends a tag whose attributes start at
        ``at``; None when it has none and its ``<`` is plain text.  After the
        first such tag quotes no longer hide a ``>``."""
        if not self.broken:
            stop = ATTRIBUTES.match(self.html, at).end()
            if self.html[stop : stop + 1] == ">":
                return stop
            self.broken = True
        if -1 < self.next_end < at or self.next_end == -1:
            self.next_end = self.html.find(">", at)
            if self.next_end == -1:
                self.next_end = len(self.html)
        return self.next_end if self.next_end < len(self.html) and self.html.find("<", at, self.next_end) == -1 else None

    def after_content(self, tag: str, at: int) -> int | None:
        """The place after the closing tag of an element, None without one."""
        if tag not in self.unclosed:
            if over := re.compile(rf"</{tag}(?=[\s/>])", re.I).search(self.html, at):
                return self.html.find(">", over.end()) + 1 or len(self.html)
            self.unclosed.add(tag)
        return None


def side_part(tag: str, rest: str, article: bool) -> int:
    """How surely an element is no part of the main text: 0 not at all, 1 by a
    name that a layout around the article may bear too, 2 surely."""
    if tag in ASIDE or (tag == "header" and not article):
        return 2
    names = [name for value in NAMED.findall(rest) for name in value.strip("\"'").split()] if rest and tag not in ("html", "body", "article", "main") else []
    found = [name for name in names if ASIDE_NAME.fullmatch(name)]
    return 2 if any(map(COMMENTS.search, found)) else min(1, len(found))


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text, in page order."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, inside the article, aside
    pieces: list[tuple[str, bool]] = []
    links, at, tags = 0, 0, Tags(html)

    def close_block() -> None:
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            linked = sum(len(" ".join(p.split())) for p, inside in pieces if inside)
            found.append(Block(text, linked, open_tags[-1][1], open_tags[-1][2] > 0))
        pieces.clear()

    while match := TAG.search(html, at):
        pieces.append((unescape(html[at : match.start()]), links > 0))
        at = match.end()
        if match[2] is None:
            continue
        stop = tags.end(at)
        if stop is None and tags.next_end == len(html):  # no tag ends any more
            at = match.start()
            break
        if stop is None:
            pieces.append((unescape(match[0]), links > 0))
            continue
        closing, tag, rest, at = match[1], match[2].lower(), html[at:stop], stop + 1
        if tag == "a":
            links = 0 if closing else 1
        if tag in HIDDEN and not closing:
            if tag in RAW or not rest.endswith("/"):
                at = tags.after_content(tag, at) or (len(html) if tag in RAW else at)
            continue
        if tag == "br":
            pieces.append((" ", False))
        if tag in INLINE:
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags[-1][0] == tag:
                open_tags.pop()
            _, article, aside = open_tags[-1]
            inside = tag in ("article", "main")
            if inside and aside == 1:  # the name was that of a layout around the article
                aside = 0
            open_tags.append((tag, article or inside, max(aside, side_part(tag, rest, article))))
    pieces.append((unescape(html[at:]), links > 0))
    close_block()
    return found


def judge(block: Block) -> bool | None:
    """First pass: good, bad, or open."""
    if block.aside:
        return False
    if block.article:
        return True
    if block.linked > LINKED * len(block.text):
        return False
    words = block.text.lower().split()
    dense = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    if len(block.text) >= SHORT and dense >= (SPARSE if len(block.text) >= LONG else DENSE):
        return True
    return False if len(block.text) >= LONG else None


def main_text(html: str) -> str:
    """The good blocks of a page, joined by line feeds."""
    page = blocks(html)
    for block in page:
        block.good = judge(block)
    decided = [i for i, b in enumerate(page) if b.good is not None]
    following = iter([*decided, None])
    last, coming = None, next(following)
    open_blocks = []
    for i, block in enumerate(page):
        if i == coming:
            last, coming = i, next(following)
        else:
            near = sorted((abs(i - j), not page[j].good) for j in (last, coming) if j is not None)
            # At equal distance a bad neighbour outweighs a good one.
            ties = [bad for distance, bad in near if distance == near[0][0]]
            open_blocks.append((block, bool(near) and not any(ties)))
    for block, good in open_blocks:
        block.good = good
    return "\n".join(b.text for b in page if b.good)


def extracted(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages give ''."""
    @F.pandas_udf("string")
    def texts(pages):
        return pages.map(main_text)

    return texts(F.coalesce(html, F.lit("")))
