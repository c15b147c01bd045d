"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score by the container they
stand in, with weights learned from pages whose markup names the article; each tag
costs a little. One linear scan finds the contiguous region with the highest total.
The text is that of the smallest element around the region, without the parts in it
that are never content, such as forms or adverts.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that weights are learned from, at most, drawn by hash.
MAX_LABELLED_PAGES = 2000
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?][^>]*>",
    re.S | re.I,
)
KIND = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that say nothing about where a word belongs.
PLAIN = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption br hr img".split())
ARTICLE = frozenset(("article", "main"))
NEVER = frozenset("head title nav footer aside menu dialog button".split())
#: Words in a class, id or role that name parts beside the article, unless the part holds the article or its heading.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup"
    r"|nav\w*|menu|breadcrumbs?|sidebar|widget|related|recommend\w*|share|sharing|social|comments?|respond|replies|disqus"
    r"|footer|masthead|site-header|header|pagination|pager|login|search|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
#: Elements whose end tag may be left out: the next of their kind ends them.
KINDS = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "td": "td", "th": "td", "tr": "tr", "tbody": "tbody", "thead": "tbody", "tfoot": "tbody", "option": "option"}
#: Further elements that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split()
)
#: Elements inside which those of a kind further out stay open.
HIDES = {"ul": ("li",), "ol": ("li",), "menu": ("li",), "dl": ("dt",), "table": ("td", "tr", "tbody"), "select": ("option",)}
WORD_SCORE, ASIDE_SCORE, TAG_COST = 4.0, -4.0, 0.5


@dataclass
class Element:
    """An open or closed element; ``aside`` also holds for all that is inside it.

    ``named`` elements are aside by their tag or class, unless they hold the article.
    ``words`` counts what belongs to an article element or follows a heading.
    """

    name: str
    context: str
    aside: bool
    article: bool
    parent: Element | None
    depth: int = field(default=0)
    named: bool = field(default=False)
    words: int = field(default=0)
    #: Open elements around this one, itself included, that a later one of their kind would end.
    ends: dict[str, Element] = field(default_factory=dict, repr=False)


Piece = tuple[Element, str, bool]


def read_page(page: str, names: bool = True) -> list[Piece]:
    """Texts and tags in order as (element, text, ends a block).

    Elements without an end tag end with the next of their kind, or with their parent. With
    ``names`` false, classes, ids and roles exclude nothing.
    """
    at = root = Element("", "", False, False, None)
    open_names: Counter[str] = Counter()
    pieces: list[Piece] = []
    elements: list[Element] = []
    last = 0
    for m in TOKEN.finditer(page):
        if m.start() > last:
            pieces.append((at, page[last : m.start()], False))
        last = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        last_open = None
        if m["end"]:
            while open_names[name]:
                open_names[at.name] -= 1
                found, at = at.name, at.parent
                if found == name:
                    break
        else:
            last_open = at.ends.get(KINDS.get(name, "p" if name in ENDS_P else ""))
            if name in KINDS and name != "p" and "p" in at.ends and last_open is None:
                last_open = at.ends["p"]
            while last_open is not None and at is not last_open.parent:
                open_names[at.name] -= 1
                at = at.parent
        if not m["end"] and name not in VOID:
            kind = " ".join("".join(k) for k in KIND.findall(m["attributes"])) if m["attributes"] else ""
            heading = name == "header" and not at.article
            named = names and (name == "form" or heading or (name not in ARTICLE | {"html", "body"} and bool(kind and ASIDE.search(kind))))
            context = at.context if name in PLAIN and not kind else f"{name} {kind}".strip()
            at = Element(name, context, at.aside or name in NEVER, at.article or name in ARTICLE, at, at.depth + 1, named, 0, at.ends)
            if name in KINDS or name in HIDES:
                at.ends = {k: e for k, e in at.ends.items() if k not in HIDES.get(name, ())} | ({KINDS[name]: at} if name in KINDS else {})
            open_names[name] += 1
            elements.append(at)
        pieces.append((at, "", name not in INLINE))
    if last < len(page):
        pieces.append((at, page[last:], False))
    if any(e.named for e in elements):
        for e in article_holders(pieces, elements):
            e.named = False
        for e in elements:
            e.aside = e.aside or e.named or e.parent.aside
    return pieces


def article_holders(pieces: list[Piece], elements: list[Element]) -> list[Element]:
    """Elements around the article and around its heading.

    The article is the article element with most words of its own; comments and teasers
    are often marked up as articles too. A page without one has it after the heading
    of the highest level that most words follow.
    """
    owner: dict[int, Element | None] = {id(None): None}
    for e in elements:
        owner[id(e)] = e if e.name in ARTICLE and not e.aside else owner.get(id(e.parent))
    headings = [e for e in elements if e.name in ("h1", "h2") and not e.aside]
    top = min((e.name for e in headings), default="")
    heading = None
    for element, text, _ in pieces:
        if element.name == top and not element.aside:
            heading = element
        if text and not element.aside:
            for e in (owner.get(id(element)), heading):
                if e is not None:
                    e.words += len(text.split())
    most = lambda found: max(found, key=lambda e: e.words, default=None)
    article = most([e for e in elements if e.name in ARTICLE and not e.aside])
    inside = headings if article is None else [e for e in headings if owner[id(e)] is article]
    first = min((e.name for e in inside), default="")
    inside = [e for e in inside if e.name == first]
    found = []
    for e in (article, most(inside) if article is None else next(iter(inside), None)):
        while e is not None and e.parent is not None:
            found.append(e)
            e = e.parent
    return found


def best_region(pieces: list[Piece], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the pieces with the highest total score, in one pass."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (element, text, _) in enumerate(pieces):
        if total <= 0:
            total, start = 0.0, i
        if text:
            score = ASIDE_SCORE if element.aside else weights.get(element.context, WORD_SCORE)
            total += score * len(text.split())
        else:
            total -= TAG_COST
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the article, white space as single spaces; empty if there is none."""
    page = page or ""
    return _region_text(read_page(page), weights) or _region_text(read_page(page, names=False), weights)


def _region_text(pieces: list[Piece], weights: dict[str, float]) -> str:
    start, end = best_region(pieces, weights)
    around, within = None, set()
    for element, text, _ in pieces[start:end]:
        if not text.strip() or element.aside:
            continue
        around = around or element
        # Go up from both until they meet; what lies inside once stays inside.
        path = []
        while id(element) not in within and element is not around:
            if element.depth > around.depth:
                path.append(id(element))
                element = element.parent
            else:
                within.add(id(around))
                around = around.parent
        within.update(path)
    if around is None:
        return ""
    while around.parent is not None and (around.name in PLAIN):
        around = around.parent
    inside = {id(around): True}
    out = []
    for element, text, block in pieces:
        key = id(element)
        if key not in inside:  # a parent always has a piece before its children
            inside[key] = inside.get(id(element.parent), False)
        if block:
            out.append(" ")
        elif text and inside[key] and not element.aside:
            out.append(html.unescape(text))
    return " ".join("".join(out).split())


def learn_weights(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> dict[str, float]:
    """Word scores by container, from pages of ``pages(html)`` that mark their article.

    The score is the log-odds of a word being inside the article, bounded so that no
    single container decides alone. Containers never seen keep the usual word score.
    """
    drawn = F.xxhash64("html")
    labelled = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    last = labelled.select(drawn.alias("at")).distinct().orderBy("at").limit(max_pages).agg(F.max("at")).first()[0]
    labelled = labelled.where(drawn <= F.lit(last).cast("long")).select("html", drawn.alias("at")).dropDuplicates(["at"]).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            inside, outside = Counter(), Counter()
            for page in b.column("html").to_pylist():
                for element, text, _ in read_page(page):
                    if text and element.context:
                        (inside if element.article else outside)[element.context] += len(text.split())
            names = list(inside | outside)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))], ["context", "inside", "outside"])

    counts = labelled.mapInArrow(count, "context string, inside long, outside long").groupBy("context").agg(F.sum("inside").alias("a"), F.sum("outside").alias("b"))
    # A container on one page in a thousand or fewer says nothing about others.
    rows = counts.where(F.col("a") + F.col("b") >= 50).collect()
    return {r["context"]: max(ASIDE_SCORE, min(WORD_SCORE, math.log((r["a"] + 1) / (r["b"] + 1)))) for r in rows}


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    Character references are decoded and blocks joined by one space. A null or empty
    page, or one without an article, has an empty text. Whole pages are read, repeated
    rows are handled one by one, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(p, weights) for p in b.column("html").to_pylist()]
            columns = [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
