"""Extracting the main text of web pages from the statistics of their tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import log1p

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe|object|select|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Elements that are part of a line of text and do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element in the key ends an open element named in the value.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_BOILERPLATE = frozenset("nav header footer aside button menu dialog head".split())
_BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|replies|disqus|"
    r"cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|share|sharing|social|related|recommended|widget|toolbar)(?:$|[\s_-])",
    re.I,
)
_COMMENTS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。,、;:!?]")


def _side_elements(doubtful: dict[tuple[int, ...], bool], holders: set[int], blocks: list[tuple[tuple[int, ...], bool, str]]) -> set[int]:
    """The doubtful elements that are boilerplate.

    A form or a telling name may also belong to a wrapper of the whole page. So an element stays
    if it holds an article or most of the page's prose, unless articles outside of all doubtful
    elements hold as much prose as it does. Reader comments go if there is any such article.

    ``doubtful`` has each element after those around it, and whether it is named as comments;
    ``blocks`` have the doubtful elements around them, whether they are in an article, and text.
    """
    inside: dict[int, int] = defaultdict(int)
    articles: dict[tuple[int, ...], int] = defaultdict(int)
    total = 0
    for around, in_article, text in blocks:
        prose = len(text) if _PUNCTUATION.search(text) else 0
        total += prose
        for element in around:
            inside[element] += prose
        if in_article:
            articles[around] += prose
    side = set()
    for around, comments in doubtful.items():
        own = inside[around[-1]]
        if around[-1] in holders or 2 * own > total:
            others = sum(articles.get(around[:i], 0) for i in range(len(around)))
            if not others or (own > others and not comments):
                continue
        side.add(around[-1])
    return side


def _blocks(html: str) -> list[tuple[str, int, str]]:
    """(tag path, region, text) of every block of text outside boilerplate elements, in page
    order. A region is an ``article`` or ``main`` element, or else the element around the block."""
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = [("", False, 0, ())]  # tag, in boilerplate, region, doubtful elements
    articles: set[int] = set()
    doubtful: dict[tuple[int, ...], bool] = {}
    holders: set[int] = set()
    found, words, last, opened = [], [], 0, 0

    def end_block() -> None:
        if words:
            text = " ".join(unescape("".join(words)).split())
            if text and not stack[-1][1]:
                holder = next((x for x in stack if x[2] in articles), stack[-2] if len(stack) > 1 else stack[-1])
                found.append(("/".join(x[0] for x in stack), holder[2], text, stack[-1][3]))
            words.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > last:
            words.append(html[last : m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in _INLINE:
            continue
        end_block()
        if m[2]:
            if any(x[0] == tag for x in stack[1:]):
                while stack.pop()[0] != tag:
                    pass
        else:
            while len(stack) > 1 and stack[-1][0] in _ENDS.get(tag, {"p"}):
                stack.pop()
            if tag not in _EMPTY:
                opened += 1
                names = [n[0] or n[1] or n[2] for n in _NAMES.findall(m[4] or "")] if tag not in ("html", "body") else []
                around = stack[-1][3]
                if tag == "form" or any(map(_BOILERPLATE_NAME.search, names)):
                    around += (opened,)
                    doubtful[around] = any(map(_COMMENTS_NAME.search, names))
                stack.append((tag, stack[-1][1] or tag in _BOILERPLATE, opened, around))
                if tag in ("article", "main"):
                    articles.add(opened)
                    if not stack[-1][1]:
                        holders.update(around)
    words.append(html[last:])
    end_block()
    side = _side_elements(doubtful, holders, [(around, region in articles, text) for _, region, text, around in found])
    return [(path, region, text) for path, region, text, around in found if side.isdisjoint(around)]


def main_text(html: str) -> str:
    """The main text of one page, a line per block.

    For every root-to-leaf tag path, the average text length and the average number of
    punctuation marks of its blocks are taken, each smoothed with the paths of the
    neighbouring blocks, and multiplied. Prose scores high on both, lists of links and labels
    on neither. Paths at or above half of the page's text-weighted mean score are content, and
    so is every block of a region that holds one: headings and short paragraphs stay with their
    article.
    """
    blocks = _blocks(html)
    by_path: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        for i, x in enumerate((1, len(text), len(_PUNCTUATION.findall(text)))):
            by_path[path][i] += x
    ratios = {p: (log1p(chars / n), log1p(marks / n)) for p, (n, chars, marks) in by_path.items()}
    score: dict[str, float] = defaultdict(float)
    for i, (path, _, _) in enumerate(blocks):
        near = [ratios[blocks[j][0]] for j in (i - 1, i, i, i + 1) if 0 <= j < len(blocks)]
        length, marks = (sum(x) / len(near) for x in zip(*near))
        score[path] = max(score[path], length * (0.1 + marks))
    total = sum(len(text) for _, _, text in blocks)
    bar = sum(score[path] * len(text) for path, _, text in blocks) / total / 2 if total else 0
    regions = {region for path, region, _ in blocks if score[path] >= bar}
    return "\n".join(text for _, region, text in blocks if region in regions)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page: the article without menus, headers,
    footers, sidebars, adverts, notices, forms, scripts, markup and reader comments. A form or a
    sidebar's name on an element around the whole article does not remove the article.

    White space inside a block becomes one space and blocks are joined by a line feed. A null
    or empty page, or one without text, gives an empty text. Repeated rows are extracted each;
    other columns are ignored. Each page is handled alone, so there is no shuffle.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
