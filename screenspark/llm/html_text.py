"""Main text of web pages, by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides what is clear: blocks
of navigation, notices, adverts, comments and the like (by tag, class or id) and blocks that
are mostly links go; long blocks with many stop words stay. A page whose long blocks have few
stop words is in a language without a list, and there length alone decides. The second pass
keeps ambiguous blocks around good ones, except short blocks right next to a block of links.
If nothing is clearly good, as in a poem, all that is not clearly bad stays.

Marked containers and forms that hold most of the good text and look like the frame of the
whole page don't count as boilerplate. If article elements, or else main elements, hold most
of the good text, only what is inside can stay. Labels do not cross the edge of either.

Null, empty and tagless input is allowed: a page without text gives an empty string. Repeated
rows and other columns stay as they are.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.quality_rules import WORDS

#: No part of a tag outside quotes holds a "<", and nothing is tried twice: unclosed tags cost no more than other text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|math|select|textarea|title|object)\b[^<>]*+>"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*+>", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
#: Blocks that hold other blocks; only these are tracked from opening to closing tag.
HOLDERS = BLOCKS - frozenset("p hr h1 h2 h3 h4 h5 h6 html body".split())
BOILERPLATE = frozenset("nav footer aside form button menu dialog fieldset".split())
#: Names of elements that are boilerplate, alone or together with words about their form or place.
NAMES = re.compile(
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banners?|cookies?|consent|gdpr|notices?|alerts?|newsletter|subscribe|"
    r"subscription|signup|popup|modal|shar(?:e|ing)|social|sidebar|widgets?|related|recommend\w*|menu|nav\w*|breadcrumbs?|"
    r"pagination|pager|masthead|footer|comments?|commentlist|disqus|replies|respond|toolbar|login|search|complementary|"
    r"contentinfo")
FORMS = frozenset(
    "area articles bar block body bottom box button buttons card cards col column container content center entry feed form "
    "global group header holder icons image info inline inner item items law left link links list main media message "
    "module outer page panel popular post posts primary reader region right row secondary section side site slot stories "
    "text thread top unit user wrap wrapper".split())
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Class names such as has-sidebar tell what is inside or beside an element, not what it is.
ABOUT_OTHERS = frozenset("has with without no".split())
#: Scripts that put no spaces between words; two characters count as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
HEADING = re.compile("h[1-6]")
LONG_WORDS = 10
STOP_DENSITY = 0.15
LINK_DENSITY = 0.5
_STOP = frozenset(WORDS)


def marked(attributes: str) -> bool:
    """Whether a class, id or role names boilerplate: related-posts does, related-work and social-science don't."""
    for found in ATTRIBUTE.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            parts = [p for p in re.split(r"[_-]+", name) if p and not p.isdigit()]
            if not parts or parts[0] in ABOUT_OTHERS:
                continue
            named = [bool(NAMES.fullmatch(p)) for p in parts]
            if NAMES.fullmatch("".join(parts)) or any(named) and all(n or p in FORMS for n, p in zip(named, parts)):
                return True
    return False


@dataclass
class Frame:
    """A container marked as boilerplate; certain: by its tag; whole: it has a page's heading, menu or main element."""

    certain: bool
    form: bool
    whole: bool = False


@dataclass
class Place:
    """Where a block is: the number of its innermost article or main element (or 0), and what it is inside of."""

    section: int = 0
    article: bool = False
    main: bool = False
    frames: tuple[Frame, ...] = ()
    loose: bool = True


@dataclass
class Block:
    text: str
    linked: int
    place: Place
    heading: bool = False
    size: int = 0
    good: bool | None = None


def blocks_of(source: str) -> list[Block]:
    blocks: list[Block] = []
    held: list[tuple[str, Place]] = [("", Place())]
    parts: list[str] = []
    in_link, linked, at, sections, heading = False, 0, 0, 0, False

    def text(upto: int) -> None:
        nonlocal linked
        if upto > at:
            found = references.unescape(source[at:upto])
            parts.append(found)
            if in_link:
                linked += len("".join(found.split()))

    def close() -> None:
        nonlocal linked
        if parts:
            words = " ".join("".join(parts).split())
            if words:
                blocks.append(Block(words, linked, held[-1][1], heading))
            parts.clear()
        linked = 0

    for m in TOKEN.finditer(source):
        text(m.start())
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            if tag in ("td", "th") and held[-1][0] == "tr":
                parts.append(" ")
                continue
            close()
            in_link, heading = False, HEADING.fullmatch(tag) is not None and not m[2]
            if tag in ("h1", "main", "nav"):
                for frame in held[-1][1].frames:
                    frame.whole = True
            if tag not in HOLDERS:
                continue
            if m[2]:
                opened = next((i for i in range(len(held) - 1, 0, -1) if held[i][0] == tag), 0)
                if opened:
                    del held[opened:]
                continue
            outer = held[-1][1]
            certain = tag in BOILERPLATE and tag != "form" or tag == "header" and not outer.article
            hinted = marked(m[4])
            place = replace(outer, loose=False)
            if certain or hinted or tag == "form":
                place.frames += (Frame(certain, tag == "form" and not hinted),)
            elif tag in ("article", "main"):
                sections += 1
                place.section = sections
                place.article |= tag == "article"
                place.main |= tag == "main"
            held.append((tag, place))
    text(len(source))
    close()
    return blocks


def decide(blocks: list[Block]) -> None:
    """Label blocks by what they hold: mostly links, or long text."""
    dense = []
    for b in blocks:
        words = b.text.split()
        b.size = len(words) + (0 if b.text.isascii() else len(UNSPACED.findall(b.text)) // 2)
        if b.linked > LINK_DENSITY * sum(map(len, words)):
            b.good = False
        elif b.size >= LONG_WORDS:
            dense.append((b, sum(w.lower() in _STOP for w in words), len(words)))
    listed = sum(n for _, n, _ in dense) >= STOP_DENSITY * sum(n for _, _, n in dense)
    for b, stops, n in dense:
        if not listed or stops >= STOP_DENSITY * n:
            b.good = True
    for b, after in zip(blocks, blocks[1:]):
        # the heading of a text may be a link to it
        if b.heading and b.good is False and after.good and after.place.section == b.place.section:
            b.good = None


def without_boilerplate(blocks: list[Block]) -> list[Block]:
    """Blocks in no marked container, other than one that frames the page."""
    open_to = [b for b in blocks if not any(f.certain for f in b.place.frames)]
    held: dict[int, int] = {}
    for b in open_to:
        for f in b.place.frames if b.good else ():
            held[id(f)] = held.get(id(f), 0) + b.size
    # text in a marked container inside another one says nothing about the text beside it
    free = any(not b.place.frames for b in open_to)
    most = sum(b.size for b in open_to if b.good) / 2
    frames = lambda f: held.get(id(f), 0) > most and (f.form or f.whole or not free)
    return [b for b in open_to if all(map(frames, b.place.frames))]


def main_text(source: str | None) -> str:
    """The blocks that stay, joined by two line feeds."""
    blocks = blocks_of(source or "")
    decide(blocks)
    rows = without_boilerplate(blocks)
    good = [b for b in rows if b.good]
    kind = None
    for name in ("article", "main"):
        beside = [b for b in good if not getattr(b.place, name)]
        # a single paragraph outside all elements is a remark beside the text
        remark = len(beside) == 1 and beside[0].place.loose
        if any(getattr(b.place, name) for b in rows) and (
                remark or 2 * sum(b.size for b in beside) <= sum(b.size for b in good)):
            kind = name
            rows = [b for b in rows if getattr(b.place, name)]
            break
    if not any(b.good for b in rows):
        return "\n\n".join(b.text for b in rows if b.good is None)
    near_good = {b.place.section for b in rows if b.good}
    kept = []
    for i, b in enumerate(rows):
        around = [x.good for x in rows[max(0, i - 1):i + 2] if x is not b and x.place.section == b.place.section]
        by_links = b.size < LONG_WORDS and False in around and True not in around
        alone = kind == "article" or kind == "main" and not b.place.article
        if b.good or b.good is None and not by_links and (b.place.section in near_good or alone):
            kept.append(b.text)
    return "\n\n".join(kept)


def extracted(pages: DataFrame, html_col: str | Column = "html", text_col: str = "text") -> DataFrame:
    """Add text_col, the main text of html_col."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield sources.map(main_text)

    return pages.withColumn(text_col, texts(html_col))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
