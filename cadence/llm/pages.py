"""Main text of web pages from a style tree per site.

The pages of one host share their layout.  Their elements are merged into one tree, where an element is known by
the tags, classes and ids on the way to it.  Two measures tell how much a node of that tree matters:

* content: text that stands in the same place of many pages says little about any of them.  A text found on
  n of the m pages that have the node has the entropy log n / log m, and the node's importance is one minus the
  mean over its texts;
* presentation: a node whose children form the same sequence on every page is part of the frame, one with many
  different sequences holds articles.  This is the entropy of the sequences over the pages.

Menus and adverts can change from page to page and look important by entropy alone, and articles that a site
repeats on different pages look unimportant.  Where a page names the role of an element (nav, footer, article, class="ad", ...), the
name therefore decides, and the measures decide about all other nodes: branches of an importance below one half
are removed from each page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import saved, strings

# Share of the content measure in a node's importance; presentation has the rest.
CONTENT = 0.9
# Unimportant nodes, over all hosts, that may be sent to every task.
SENT_NODES = 20_000

# A comment, a declaration, a tag (whole, or only its name if its end is hard to find), or text.
PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+>)?|[^<]++|<""", re.S)
# Ends a tag: the first > outside quotes.
TAG_END = re.compile(r"""(?:"[^"]*"|'[^']*'|[^'">])*+>""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose inside is no text of the page.
HIDDEN = {"script", "style", "head", "noscript", "template", "iframe", "svg", "select", "textarea", "button", "object", "canvas", "title"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
BLOCKS = {
    "html", "body", "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An open element of the second kind ends where one of the first kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
FRAME_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FRAME_WORDS = re.compile(
    r"ads?|advert.*|sponsor.*|promo.*|nav.*|menu.*|breadcrumbs?|footer|sidebar|aside|cookies?|consent|notice|comments?|replies|disqus|share|"
    r"social|related|newsletter|subscribe|popup|modal|login|search|contentinfo|complementary|widget")
# These name the frame of a page, but within an article its title.
HEADER_WORDS = {"header", "masthead", "banner"}
ARTICLE_WORDS = {"post", "posts", "entry", "article", "articles", "story", "stories"}
# Words that leave the meaning of a name as it is: site-footer is a footer, but with-sidebar is no sidebar.
PLAIN_WORDS = ARTICLE_WORDS | set(
    "site page global main top bottom left right primary secondary mobile desktop inner outer wrap wrapper container box block area section "
    "list item items link links button buttons bar form group slot unit title".split())
# Role of an article that stands inside a menu, sidebar or the like.
DOUBTFUL = 0.25


def _names_frame(names: str, in_article: bool) -> bool:
    """Whether one of the names says as a whole that an element belongs to the frame."""
    for name in names.lower().replace("side-bar", "sidebar").split():
        words = [w for w in re.split("[_-]+", name) if w]
        frame = {w for w in words if FRAME_WORDS.fullmatch(w)}
        header = HEADER_WORDS.intersection(words)
        if all(w in frame or w in header or w in PLAIN_WORDS or w.isdigit() for w in words) and (
                frame or header and not in_article and not ARTICLE_WORDS.intersection(words)):
            return True
    return False


@lru_cache(maxsize=20_000)
def _role(tag: str, names: str, parent: float) -> float:
    """1 inside an article, 0 inside a menu, footer, advert or the like, and 0.5 where nothing is said.

    A page has one main element, which counts wherever it stands.  Articles inside a frame can be the article in an
    oddly named wrapper, or comments and teasers; they are `DOUBTFUL`.
    """
    if tag in ("html", "body"):
        return parent
    if tag == "main":
        return 1.0
    in_article = parent in (1, DOUBTFUL)
    if parent == 0 or tag in FRAME_TAGS or _names_frame(names, in_article) or tag == "header" and not in_article:
        return DOUBTFUL if tag == "article" and not in_article else 0.0
    return 1.0 if tag == "article" and parent != DOUBTFUL else parent


def page_blocks(html: str) -> Iterator[tuple[int, int, str, float, str]]:
    """Blocks of text in page order: place in the style tree, place of the parent, tag, role, text."""
    stack: list[tuple[str, int, float]] = [("", 0, 0.5)]
    opened: Counter[str] = Counter()
    texts: list[str] = []
    # What follows the last > holds no tags.  Quotes and heads that never end are looked for only once.
    at, last_end, quotes_end, headless = 0, html.rfind(">"), True, False

    def block():
        text = " ".join(unescape("".join(texts)).split())
        texts.clear()
        if text:
            yield stack[-1][1], stack[-2][1] if len(stack) > 1 else 0, stack[-1][0], stack[-1][2], text

    def close(depth: int):
        opened.subtract(name for name, _, _ in stack[depth:])
        del stack[depth:]

    while at < len(html):
        if at > last_end:
            texts.append(html[at:].partition("<!--")[0])
            break
        piece = PIECE.match(html, at)
        at = piece.end()
        tag = piece[2]
        if tag is None:
            if piece[0][:2] not in ("<!", "<?"):
                texts.append(piece[0])
            continue
        attributes = piece[3]
        if attributes is None:
            end = TAG_END.match(html, at) if quotes_end else None
            quotes_end = end is not None
            attributes = html[at:end.end() if end else html.find(">", at) + 1]
            if not attributes:
                texts.append(piece[0])
                continue
            at += len(attributes)
        tag, attributes = tag.lower(), attributes[:-1]
        if tag in HIDDEN and not piece[1]:
            if attributes.rstrip().endswith("/") and tag not in RAW or tag == "head" and headless:
                continue
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            # A head without an end stops where the body begins.
            if end is None and tag == "head":
                headless = True
                continue
            at = end.end() if end else len(html)
            texts.append(" ")
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            if piece[1]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
                continue
            if stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
                close(len(stack) - 1)
            if tag in VOID:
                continue
            named = NAMED.findall(attributes) if "=" in attributes else []
            names = " ".join("".join(found[1:]) for found in named)
            # The id of a heading is a link target made from its text.
            telling = " ".join("".join(found[1:]) for found in named if found[0].lower() != "id") if tag in HEADINGS else names
            _, place, role = stack[-1]
            stack.append((tag, crc32(f"{tag} {names}".encode("utf-8", "replace"), place), _role(tag, telling, role)))
            opened[tag] += 1
    yield from block()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page adds to the style tree of its host: texts per node and the sequence of its children."""
    for batch in batches:
        rows = []
        for host, html in zip(strings(batch["host"]), strings(batch["html"])):
            texts, children = defaultdict(set), defaultdict(int)
            for place, parent, tag, _, text in page_blocks(html):
                texts[place, parent].add(crc32(text.encode("utf-8", "replace")) | len(text) << 32)
                children[parent] = crc32(tag.encode("utf-8", "replace"), children[parent])
            rows += [(host, place, parent, own, children[parent]) for (place, parent), found in texts.items() for own in found]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 4)], ["host", "node", "parent", "text", "children"])


def host_of(url: Column) -> Column:
    """Host of an address; an address without one, or null, belongs to the host of the empty name."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(host, frame): nodes of each host's style tree that are unimportant unless their role is named.

    Copies of a page count once: that an article was stored twice does not make it layout.
    """
    html = F.coalesce("html", F.lit(""))
    stored = pages.select(host_of(F.col("url")).alias("host"), html.alias("html"), F.xxhash64(html).alias("digest"), F.length(html).alias("length"))
    seen = saved(stored.dropDuplicates(["host", "digest", "length"]).select("host", "html").mapInArrow(
        _nodes, "host string, node long, parent long, text long, children long"))
    node = ["host", "node", "parent"]
    texts = seen.groupBy(*node, "text").agg(F.count("*").alias("n"))
    content = texts.groupBy(*node).agg(F.max("n").alias("most"), F.sum("n").alias("texts"), F.avg(F.log("n")).alias("entropy"))
    sequences = seen.groupBy(*node, "children").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*node))
    presentation = sequences.withColumn("share", share).groupBy(*node).agg(F.sum(-F.col("share") * F.log("share")).alias("spread"))
    # The logarithm of the number of pages makes both measures lie between 0 and 1; a single page says nothing.
    pages_seen = F.log(F.greatest(F.col("texts"), F.lit(2)))
    importance = CONTENT * (1 - F.col("entropy") / pages_seen) + (1 - CONTENT) * F.least(F.col("spread") / pages_seen, F.lit(1.0))
    low = content.join(presentation, node).where((F.col("texts") > 1) & (importance < 0.5))
    return low.groupBy("host").agg(F.collect_set("node").alias("frame"))


def _article(html: str, low: set[int]) -> str:
    """Text of the blocks that belong to the article; `low` are the unimportant nodes of the host."""
    blocks = list(page_blocks(html))
    text = "\n".join(t for place, _, _, role, t in blocks if role == 1 or role == 0.5 and place not in low)
    if any(role == 1 for _, _, _, role, _ in blocks):
        return text
    # No article stands outside the frame: one inside it is the page's own if it says more than all else.
    return max(text, "\n".join(t for _, _, _, role, t in blocks if role == DOUBTFUL), key=len)


def main_text(html: Column, frame: Column) -> Column:
    """Text of the article in a page: one line per block, empty if there is none or the page is null."""

    @F.arrow_udf("string")
    def text(pages: pa.Array, frames: pa.Array) -> pa.Array:
        return pa.array([_article(page, set(low or ())) for page, low in zip(strings(pages), frames.to_pylist())], pa.string())

    return text(html, frame)


def with_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (url, html, …) with a column `text`, one row per row."""
    rows = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"))
    frames = saved(unimportant_nodes(pages))
    # A few nodes are sent to every task, so that pages stay where they are; more are joined by host.
    if (frames.agg(F.sum(F.size("frame"))).first()[0] or 0) <= SENT_NODES:
        frames = F.broadcast(frames)
    return rows.join(frames, "host", "left").select("row.*", main_text(F.col("row.html"), F.col("frame")).alias("text"))
