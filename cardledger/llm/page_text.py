"""Main text of web pages by block rules in two passes.

A page falls into blocks at its block-level tags. The first pass decides blocks from where they stand (menus, footers,
notices and the like go), from the share of their text in links, and from their length and share of stop words; a page in a
language without stop words here is judged by length and links alone. The second pass gives each short block left open the
label of the nearest decided one. Standing in an article is added evidence: it decides blocks that are left open, unless
all that is decided around them in the article goes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie "
    "le la les de et un une du que est pour qui dans des en sur au par plus pas avec ce il sont ne se "
    "el los las del y que en se por con para una su al lo como más pero sus ha o este sí".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Tags whose text is never read, and tags that hold what surrounds an article.
UNREAD = frozenset("head script style noscript template svg math select button textarea iframe object canvas audio video title".split())
AROUND = frozenset("nav footer aside form menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base link meta noscript script style template title head html".split())
# Names in a tag's class, id or role that stand for such surroundings, alone or joined to others by hyphens. A name that
# says what an element has or lacks (has-sidebar, comments-open, ad-free) doesn't name the element.
AROUND_NAMES = re.compile(
    r"(?<!\S)(?!(?:has|no|not|with|without|is)[-_])(?:\w+[-_]+)*?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|comments?|"
    r"commentlist|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related|newsletter|"
    r"subscribe|subscription|pagination|login|signup|search|widget|toolbar|complementary|contentinfo)"
    r"(?:[-_]+(?!(?:open|closed|free|off|on|enabled|disabled)(?!\S))\w+)*(?!\S)",
    re.IGNORECASE,
)
SENTENCE = re.compile(r"(?:\S+\s+){1,}\S*[.!?…][\"'”’»)]*$")
LONG, SHORT = 200, 70
MANY_STOP_WORDS, SOME_STOP_WORDS, MOSTLY_LINKS = 0.30, 0.15, 0.4


@dataclass
class Element:
    """An open tag; ``named``: only its names speak against it, which does not count if it turns out to hold the article."""

    tag: str
    role: str
    named: bool = False
    holds_article: bool = False


@dataclass
class Block:
    text: str
    link_share: float
    within: bool
    article: bool
    named: list[Element]

    @property
    def around(self) -> bool:
        return self.within or any(not element.holds_article for element in self.named)


class _Blocks(HTMLParser):
    """Collects the blocks of a page; unclosed and stray tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.articles: set[str] = set()
        self.counts = {"unread": 0, "around": 0, "article": 0}
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            share = self.linked / len(text)
            self.blocks.append(Block(text, share, self.counts["around"] > 0, self.counts["article"] > 0, [e for e in self.open if e.named]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in VOID or tag in ("p", "a"):
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")) if attrs else ""
        if tag in UNREAD:
            role = "unread"
        elif tag in AROUND or tag == "header" and not self.counts["article"]:
            role = "around"
        else:
            role = "article" if tag in ("article", "main") else ""
        named = role in ("", "article") and tag not in ("body", "html") and bool(names and AROUND_NAMES.search(names))
        self.open.append(Element(tag, role, named))
        if role:
            self.counts[role] += 1
        if role == "article" and tag not in self.articles and not self.counts["around"]:  # later ones may be comments
            self.articles.add(tag)
            for element in self.open:
                element.holds_article = True

    def _end_head(self) -> None:
        """The end tag of <head> may be left out: whatever cannot stand in it ends it."""
        if self.open and self.open[-1].tag == "head":
            self.handle_endtag("head")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag == "a":
            self.links = 0
        if any(tag == element.tag for element in self.open):
            while True:
                element = self.open.pop()
                if element.role:
                    self.counts[element.role] -= 1
                if element.tag == tag:
                    break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.counts["unread"]:
            self.parts.append(data)
            self.linked += self.links * len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def _stop_words(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many words it has."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def _decided(block: Block, share: float | None) -> bool | None:
    """Whether a block is main text, or None if it could be either; share: of stop words, None where they tell nothing."""
    if block.around:
        return False
    if block.link_share > MOSTLY_LINKS:  # in an article a sentence may be a link for the most part
        return True if block.article and block.link_share < 1 and SENTENCE.match(block.text) else False
    if len(block.text) < SHORT:
        return None
    if share is None or share >= MANY_STOP_WORDS or len(block.text) >= LONG and share >= SOME_STOP_WORDS:
        return True
    return None if share >= SOME_STOP_WORDS or block.article or not block.link_share and len(block.text) < LONG else False


def _labels(blocks: list[Block]) -> list[bool | None]:
    counts = [_stop_words(block.text) for block in blocks]
    prose = [c for c, b in zip(counts, blocks, strict=True) if len(b.text) >= SHORT and not b.around and b.link_share <= MOSTLY_LINKS]
    known_language = sum(n for n, _ in prose) >= MANY_STOP_WORDS * sum(n for _, n in prose)
    labels = [_decided(b, n / of if known_language else None) for b, (n, of) in zip(blocks, counts, strict=True)]
    inside = [i for i, block in enumerate(blocks) if block.article and not block.around]
    before, after = {}, {}
    for places, near in ((inside, before), (inside[::-1], after)):
        last = None
        for i in places:
            near[i] = last
            last = last if labels[i] is None else labels[i]
    for i in inside:
        if labels[i] is None:
            labels[i] = before[i] is not False or after[i] is not False or bool(SENTENCE.match(blocks[i].text))
    return labels


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by empty lines."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    labels = _labels(blocks)
    known = [i for i, label in enumerate(labels) if label is not None]
    kept, at = [], 0
    for i, block in enumerate(blocks):
        while at + 1 < len(known) and abs(known[at + 1] - i) <= abs(known[at] - i):
            at += 1
        label = labels[i]
        if label is None:  # between two equally near ones the earlier decides, and with none at all the text stays
            near = at - 1 if at and i - known[at - 1] == abs(known[at] - i) else at
            label = labels[known[near]] if known else True
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars. A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def text_of(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html or ""))

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
