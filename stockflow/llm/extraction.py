"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by their share of link text, length and stop-word density.
In an article element, few stop words only speak against a block that reads like an advert.  The second pass gives each undecided
block (mostly short ones) the label of its nearest decided neighbour, in the same article
if there is one.  Telling class names count against a block, but not if the element that
bears them holds most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it not of on or that the this to was with you
aber als auch auf aus das dem den der des die ein eine für ist mit nicht sich und von zu
au avec dans de des du en est et la le les ne pas par pour que qui sur un une
al como con del el es las lo los más no para por se su una y
""".split())

#: Words of adverts in the same languages.
SALES_WORDS = frozenset("""
brands buy deal deals discount free offer order sale save shipping shop stock
angebot angebote bestellen gratis kaufen rabatt sparen versand
achetez commandez livraison gratuite offre promo remise soldes
ahorra compra descuento envío oferta ofertas pedido rebajas
""".split())

SKIPPED = "script|style|noscript|template|textarea|select|svg|iframe|object|canvas|math|audio|video"
# Quotes enclose a value only after "=", and a tag that never ends takes the rest of the page, as in browsers.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S | re.I)
#: Elements within a line of text; any other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
meter nobr output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()) | {*SKIPPED.split("|")}
#: Elements that are followed until their end tag.
CONTAINERS = frozenset("""html body head article main section div nav header footer aside form menu dialog ul ol dl
table figure details address fieldset button blockquote p li dt dd tr td th""".split())
#: Elements whose end tag may be missing, with those that their start ends.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl menu table".split())
#: Elements that never hold main text.
BOILERPLATE = frozenset("head nav footer aside menu dialog button".split())
#: Words in class names and ids that speak against main text; "no-sidebar" or "has-sidebar" say nothing.
_HINT = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|foot\w*|"
    r"header|masthead|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscri\w*|signup|comments?|disqus|"
    r"respond|replies|share|sharing|social|related|recommend\w*|widget|pagination|pager|login|search|toolbar|"
    r"copyright|disclaimer)(?:$|[\s_\d-])", re.I)
_NAMED = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_OUTSIDE = re.compile(
    r"""\brole\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|form|dialog|alert)\b"""
    r"""|\baria-hidden\s*=\s*["']?true|(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

_REPLIES = re.compile(r"comment|disqus|respond|replies", re.I)
_EDGES = ".,;:!?\"'()[]#*$%&|<>«»„“”¿¡"

LONG, SHORT = 120, 60
MANY_LINKS, SOME_STOP_WORDS = 0.5, 0.2
MANY_SALES_WORDS = 4  # different ones


class Block(NamedTuple):
    """A piece of text between tags that end lines."""

    text: str
    links: float  # share of link text
    article: int  # number of the article or main element, or 0
    outside: bool  # in an element that never holds main text
    marked: int  # number of the innermost element with a telling name, or 0


class Marked(NamedTuple):
    """An element whose name speaks against main text."""

    parent: int
    replies: bool


def split_blocks(page: str) -> tuple[list[Block], list[Marked]]:
    """The blocks in page order and the marked elements (the first one stands for none)."""
    found: list[Block] = []
    marked = [Marked(0, False)]
    open_tags: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # name, then as in a block
    parts: list[str] = []
    links = articles = in_link = 0

    def close() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, min(1.0, links / len(text)), *open_tags[-1][1:]))
        parts.clear()
        links = 0

    def add(raw: str) -> None:
        nonlocal links
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            links += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = 0 if token[2] else 1
            continue
        close()
        in_link = 0
        if token[2]:
            if name in CONTAINERS:
                for k in range(len(open_tags) - 1, 0, -1):
                    if open_tags[k][0] == name:
                        del open_tags[k:]
                        break
            continue
        if open_tags[-1][0] == "p":
            open_tags.pop()
        if name not in CONTAINERS:
            continue
        if name in ENDED:
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] in LISTS:
                    break
                if open_tags[k][0] in ENDED[name]:
                    del open_tags[k:]
                    break
        _, article, outside, mark = open_tags[-1]
        names = token[4] or ""
        if name in ("article", "main"):
            articles += 1
            article = articles
        elif name not in ("html", "body"):
            outside = outside or name in BOILERPLATE or name == "header" and not article
            own = [m for m in _NAMED.findall(names) if _HINT.search(m.strip("\"'"))] if names else []
            if own or name in ("form", "fieldset"):
                marked.append(Marked(mark, any(map(_REPLIES.search, own))))
                mark = len(marked) - 1
        open_tags.append((name, article, outside or bool(names and _OUTSIDE.search(names)), mark))
    if at < len(page):
        add(page[at:])
    close()
    return found, marked


def _stop_words(text: str) -> float:
    """Share of stop words."""
    words = text.lower().split()
    return sum(w.strip(_EDGES) in STOP_WORDS for w in words) / len(words)


def _advertises(text: str) -> bool:
    return len(SALES_WORDS & {w.strip(_EDGES) for w in text.lower().split()}) >= MANY_SALES_WORDS


def _against(blocks: list[Block], marked: list[Marked]) -> list[bool | None]:
    """What each marked element says of its blocks: boilerplate (True), doubtful (False) or nothing (None)."""
    size, linked = [0.0] * len(marked), [0.0] * len(marked)
    first = [len(blocks)] * len(marked)
    for k, b in enumerate(blocks):
        if not b.outside:
            size[b.marked] += len(b.text)
            linked[b.marked] += len(b.text) * b.links
            first[b.marked] = min(first[b.marked], k)
    for k in range(len(marked) - 1, 0, -1):  # an element comes after those around it
        up = marked[k].parent
        size[up] += size[k]
        linked[up] += linked[k]
        first[up] = min(first[up], first[k])
    text = [a - b for a, b in zip(size, linked)]
    start = next((k for k, b in enumerate(blocks) if not b.outside and len(b.text) >= LONG and b.links <= MANY_LINKS), 0)
    says: list[bool | None] = [None]
    for k in range(1, len(marked)):
        above = says[marked[k].parent]
        if 2 * text[k] >= text[0] and size[k] >= LONG and not (marked[k].replies and start < first[k]):
            says.append(above)  # the page's layout
        else:
            says.append(bool(above) or size[k] < LONG or linked[k] > MANY_LINKS * size[k])
    return says


def main_text(page: str) -> str:
    """The main text's blocks in page order, joined by an empty line."""
    blocks, marked = split_blocks(page)
    against = _against(blocks, marked)
    apart = [b.outside or bool(against[b.marked]) for b in blocks]
    stops = [0.0 if a else _stop_words(b.text) for a, b in zip(apart, blocks)]
    # Without any such block the language is unknown, and stop words tell nothing.
    known = any(len(b.text) >= LONG and s >= SOME_STOP_WORDS and b.links <= MANY_LINKS for b, s in zip(blocks, stops))
    labels: list[bool | None] = []
    for b, bad, share in zip(blocks, apart, stops):
        if bad or b.links > MANY_LINKS:
            labels.append(False)
        elif b.article and len(b.text) >= LONG and against[b.marked] is None:
            # Lists of names and the like have few stop words too.
            labels.append(share >= SOME_STOP_WORDS / 4 or not _advertises(b.text))
        elif len(b.text) >= LONG and (share >= SOME_STOP_WORDS or not known) and against[b.marked] is None:
            labels.append(True)
        elif known and not b.article and share < SOME_STOP_WORDS / 2 and len(b.text) >= SHORT:
            labels.append(False)
        else:
            labels.append(None)
    elsewhere = any(good and not b.article for good, b in zip(labels, blocks))
    before, after = _decided(blocks, labels, apart, 1), _decided(blocks, labels, apart, -1)
    kept = []
    for k, b in enumerate(blocks):
        good = labels[k]
        if good is None:
            near = [(abs(j - k), not labels[j]) for j in (before[k], after[k]) if j is not None]
            if against[b.marked] is not None:  # doubtful text has to be surrounded by main text
                good = len(near) == 2 and not any(bad for _, bad in near)
            else:
                good = not min(near)[1] if near else bool(b.article) and not elsewhere
        if good:
            kept.append(b.text)
    return "\n\n".join(kept)


def _decided(blocks: list[Block], labels: list[bool | None], apart: list[bool], step: int) -> list[int | None]:
    """The last decided block before each one (after it, if ``step`` is -1).

    For a block of an article it is in the same article, and not in an element set apart there.
    """
    out: list[int | None] = [None] * len(blocks)
    last: dict[int, int] = {}
    for k in range(len(blocks))[::step]:
        article = blocks[k].article
        out[k] = last.get(article if article else -1)
        if labels[k] is not None:
            last[-1] = k
            if not apart[k]:
                last[article] = k
    return out


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Main text and its length in code points for every page.

    Null pages and pages without main text give an empty string.  Repeated rows give a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
