"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text. Evidence from tags, attributes, links and
wording gives each block a cost of being called content and one of being called
boilerplate: the capacities of its edges to the two terminals. Blocks that
follow each other, or that are next to each other in the same element, are tied
by smoothness edges, weaker the further apart they lie in the document tree. The
minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.I)
LABEL_WORD = re.compile(r"[a-z]+", re.I)

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul video audio iframe".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind ends, as in a list of unclosed <p>.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}}
SELF_CLOSING |= {"dd": {"dt", "dd"}, "option": {"option"}}
ENDS_PARAGRAPH = BLOCK_TAGS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "option"}

CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog fieldset iframe head".split())
PAGE_TAGS = frozenset(["html", "body"])
CONTENT_NAMES = frozenset("article articlebody content entry main post story text body".split())
#: An element named so is about one article, so a header among them is the article's own.
ARTICLE_NAMES = frozenset("article entry post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer discussion disqus footer gdpr header login menu modal nav navbar navigation newsletter notice "
    "notification popup promo promoted promotion recommended related reply replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe tags toolbar widget".split()
)
#: Words that say where or how an element is laid out, not what it is about.
LAYOUT_WORDS = frozenset(
    "area article bar block body bottom box button buttons container content entry feed form fixed global group icon icons inline "
    "inner item items left links list main mobile outer page panel post posts primary right row secondary section site slot "
    "sticky thread title top unit wrap wrapper".split()
)
#: What an article or main element is called if it is one reader's comment.
COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

TIE = 1.0


def boilerplate_names(tag: str, names: list[str]) -> set[str]:
    """Names of boilerplate among an element's classes, ids and roles.

    A name such as ``site-footer`` counts as a whole: all its words must name
    boilerplate or its layout. ``related-work`` and ``comments-open`` thus don't
    count. Headings take their ids from their text, and classes of an article
    describe the article, so neither counts, unless the article is a comment.
    """
    if tag in HEADINGS:
        return set()
    found: set[str] = set()
    for name in names:
        words = {word.lower() for word in LABEL_WORD.findall(name)}
        if words <= BOILERPLATE_NAMES | LAYOUT_WORDS:
            found |= words & BOILERPLATE_NAMES
    return found & COMMENT_NAMES if tag in CONTENT_TAGS else found


@dataclass
class Block:
    """A run of text between block boundaries, with its place in the tree."""

    text: str
    linked: int
    path: tuple[int, ...]
    tag: str
    in_content: bool
    #: Numbers of the elements around the block that mark it as boilerplate, outermost first.
    marks: tuple[int, ...]

    @property
    def in_boilerplate(self) -> bool:
        return bool(self.marks)


def page_wrappers(blocks: list[Block], may_wrap: set[int]) -> set[int]:
    """Those elements of ``may_wrap`` that hold most of the page's text and leave no main content outside."""
    inside = dict.fromkeys(may_wrap, 0)
    above: dict[int, set[int]] = {}
    for block in blocks:
        for i, mark in enumerate(block.marks):
            if mark in may_wrap:
                inside[mark] += len(block.text)
                above[mark] = set(block.marks[:i])
    half = sum(len(block.text) for block in blocks) / 2
    return {
        mark for mark, size in inside.items()
        if size > half and not any(b.in_content and mark not in b.marks and above[mark].issuperset(b.marks) for b in blocks)
    }


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order; unclosed and misnested tags are tolerated."""
    blocks: list[Block] = []
    # Open elements: tag, number, inside content, inside an article or main element, marks of boilerplate.
    open_: list[tuple[str, int, bool, bool, tuple[int, ...]]] = [("", 0, False, False, ())]
    may_wrap: set[int] = set()
    parts: list[str] = []
    linked, links, number = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(entry[1] for entry in open_)
            tag, _, content, _, marks = open_[-1]
            blocks.append(Block(text, min(linked, len(text)), path, tag, content, marks))
        parts.clear()
        linked = 0

    def close_element(names: set[str], stop: frozenset[str]) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] in names:
                del open_[i:]
                return
            if open_[i][0] in stop:
                return

    for found in TOKEN.finditer(page):
        raw, slash, tag, attributes = found.groups()
        if tag is None:
            token = found[0]
            if raw is None and not token.startswith(("<!", "<?")):
                parts.append(token)
                if links:
                    linked += len(token.strip())
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if slash else 1
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        close_block()
        if slash:
            close_element({tag}, frozenset())
            continue
        if tag in ENDS_PARAGRAPH:
            close_element({"p"}, BLOCK_TAGS - {"p"})
        if tag in SELF_CLOSING and tag != "p":
            close_element(SELF_CLOSING[tag], frozenset(["ul", "ol", "table", "dl", "select"]))
        if tag in VOID_TAGS:
            continue
        number += 1
        named = [name for m in ATTRIBUTE.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
        names = {word.lower() for name in named for word in LABEL_WORD.findall(name)}
        _, _, content, in_article, marks = open_[-1]
        if tag in PAGE_TAGS:
            # Names and styles of the whole page tell nothing about its parts.
            open_.append((tag, number, content, in_article, marks))
            continue
        own_content = tag in CONTENT_TAGS or bool(names & CONTENT_NAMES)
        content = content or own_content
        unwanted = boilerplate_names(tag, named)
        if in_article or names & ARTICLE_NAMES:
            unwanted.discard("header")
        # A header belongs to the site, unless it is the article's own.
        site_header = tag == "header" and not content
        if tag in BOILERPLATE_TAGS or unwanted or HIDDEN.search(attributes) or site_header:
            marks = (*marks, number)
            if tag == "form":
                may_wrap.add(number)
        elif own_content:
            may_wrap.update(marks)
        open_.append((tag, number, content, in_article or tag in CONTENT_TAGS, marks))
    close_block()
    # A form or a named element around the whole page does not make the article in it boilerplate.
    if wrappers := page_wrappers(blocks, may_wrap):
        for block in blocks:
            block.marks = tuple(mark for mark in block.marks if mark not in wrappers)
    return blocks


def evidence(block: Block, page_has_content: bool) -> float:
    """Evidence for content (positive) or boilerplate (negative)."""
    words = block.text.count(" ") + 1
    score = -0.5 + min(words, 20) / 10 + (0.5 if block.text[-1] in ".!?:\"'”»" else 0)
    score += 0.5 if block.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") else 0
    score -= 3.0 * block.linked / len(block.text)
    if block.in_content:
        score += 4.0
    elif page_has_content:
        score -= 5.0
    if block.in_boilerplate:
        score -= 12.0
    return score


def tie_strength(a: Block, b: Block) -> float:
    """Smoothness between two blocks: full for neighbours in one element, less for each level up to a common one."""
    shared = 0
    for x, y in zip(a.path, b.path, strict=False):
        if x != y:
            break
        shared += 1
    return TIE / (1 + max(0, len(a.path) - shared - 1) + max(0, len(b.path) - shared - 1))


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Source side (content) of the minimum cut, by augmenting shortest paths level by level.

    A positive score is the capacity from the source, a negative one that to the sink.
    """
    n = len(scores)
    source, sink = n, n + 1
    heads: list[int] = []
    room: list[float] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def add(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            edges[x].append(len(heads))
            heads.append(y)
            room.append(capacity)

    for i, score in enumerate(scores):
        add(source, i, max(score, 0.0), 0.0)
        add(i, sink, max(-score, 0.0), 0.0)
    for a, b, capacity in ties:
        add(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and level[heads[e]] < 0:
                    level[heads[e]] = level[a] + 1
                    queue.append(heads[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        following = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                tight = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = heads[path[tight] ^ 1]
                del path[tight:]
                continue
            while following[a] < len(edges[a]):
                e = edges[a][following[a]]
                if room[e] > 1e-9 and level[heads[e]] == level[a] + 1:
                    break
                following[a] += 1
            else:
                if a == source:
                    break
                back = path.pop()
                a = heads[back ^ 1]
                following[a] += 1
                continue
            path.append(e)
            a = heads[e]


def main_text(page: str | None) -> str:
    """Content blocks of a page, joined by two line feeds; empty for a null or empty page."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    marked = any(b.in_content and not b.in_boilerplate for b in blocks)
    ties = [(i, i + 1, tie_strength(a, b)) for i, (a, b) in enumerate(zip(blocks[:-1], blocks[1:], strict=True))]
    last_in: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = block.path[-2] if len(block.path) > 1 else -1
        before = last_in.get(parent, i)
        if before < i - 1:
            ties.append((before, i, tie_strength(blocks[before], block)))
        last_in[parent] = i
    kept = minimum_cut([evidence(block, marked) for block in blocks], ties)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns other than html, then ``text``: the page's main text (an input column of that name is replaced)."""
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def main_texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
