"""Main text of web pages from tag-path ratios.

The text blocks of a page that share a path of tags from the root usually play
the same part: all menu entries lie on one path, all paragraphs on another.  For
each path, the length and punctuation of its blocks are averaged, smoothed over
neighbouring blocks and fused into one score.  Blocks on high-scoring paths show
where the article is; the smallest element that holds all of them is returned
whole, without the parts of it that are no article.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm.words import text_chunks

#: Share of the mean score of a page's characters that makes a block content.
THRESHOLD = 0.5
#: Weights of a block and its neighbours in the smoothed ratios.
KERNEL = (0.15, 0.2, 0.3, 0.2, 0.15)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text is no part of the article.
NO_ARTICLE = frozenset("head nav footer aside menu button select dialog noscript iframe object canvas audio video".split())
#: Start tags that end an open element of these names, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article main section div table td ul ol dl body html blockquote".split())
#: Words that name a part outside the article, at either end of a class or id such as ``reader-comments`` or
#: ``ad-slot``.  They are a hint only: a part with most of the page's content stays.
NO_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "alert popup modal newsletter subscribe subscription share sharing social related recommended sidebar widget nav "
    "navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead comment comments discussion disqus "
    "respond reply replies login signup search toolbar copyright".split()
)
#: Words that turn such a name into one of the page's layout, as in ``no-sidebar``.
LAYOUT_WORDS = frozenset("no not without with has have hide show layout".split())
#: Of these names, those that an article's section may have as its id because its heading says so.
HEADING_WORDS = frozenset(
    "advertising promotion consent notice alert subscription sharing navigation menu search copyright discussion".split()
)
NO_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(script|style|template|textarea|svg|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
#: Any attribute with its value, so that no name is found within another name or a value.
ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")
NOT_SHOWN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，]")


@dataclass
class Element:
    """An open element: its name and its path of names from the root.

    ``article`` tells whether it can hold article text.  It is ``doubtful`` if only a
    name or a form speaks against that.
    """

    name: str
    parent: Element | None = None
    path: str = ""
    article: bool = True
    doubtful: bool = False


@dataclass
class Block:
    """Text between two block boundaries."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


@functools.lru_cache(maxsize=1 << 14)
def _outside_article(name: str) -> bool:
    """Whether a class or id names a part outside the article: ``site-footer`` does, ``no-sidebar`` does not."""
    words = re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    return bool(words) and bool({words[0], words[-1]} & NO_ARTICLE_NAMES) and not LAYOUT_WORDS.intersection(words)


def _open(name: str, attributes: str, parent: Element) -> Element:
    found: dict[str, str] = {}
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        found.setdefault(key.lower(), "".join(values))
    classes, element_id = found.get("class", "").split(), found.get("id", "").strip()
    names = set(re.findall(r"[a-z]+", " ".join([*classes, element_id]).lower()))
    by_heading = name == "section" and element_id.lower() in HEADING_WORDS
    named = any(map(_outside_article, classes if by_heading else [*classes, element_id]))
    role = found.get("role", "").lower()
    other = (
        name in NO_ARTICLE
        or (name == "header" and not _inside(parent, ("article", "main")))
        or role in NO_ARTICLE_ROLES
        or "hidden" in found
        or NOT_SHOWN.search(found.get("style", "")) is not None
    )
    whole = name in ("main", "body", "html") or (name == "article" and not _inside(parent, ("article", "main")))
    doubtful = name == "form" or role == "form" or (named and not whole)
    label = name + "".join(f".{n}" for n in sorted(names))
    return Element(name, parent, f"{parent.path}/{label}", parent.article and not other, doubtful)


def _inside(element: Element | None, names: tuple[str, ...]) -> bool:
    while element is not None:
        if element.name in names:
            return True
        element = element.parent
    return False


def blocks_of(page: str) -> list[Block]:
    """All text blocks in page order.  Unclosed and stray tags are read as browsers do, roughly."""
    current = Element("")
    blocks = [Block(current)]
    links = 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links and not text.isspace():
                blocks[-1].linked += len(text)

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token[2] else 1
            continue
        links = 0
        if token[2]:
            element = current
            while element.parent is not None and element.name != name:
                element = element.parent
            if element.parent is not None:
                current = element.parent
        elif name not in VOID:
            closed = CLOSES.get(name, set()) | {"p"}
            element = current
            while element.name in closed or (name in CLOSES and element.name not in CONTAINERS and element.parent):
                current = element = element.parent or element
            current = _open(name, token[4], current)
        blocks.append(Block(current))
    add(page[at:])
    return blocks


def _text(block: Block) -> str:
    return " ".join(html.unescape("".join(block.parts)).split())


def _smoothed(values: list[float]) -> list[float]:
    half = len(KERNEL) // 2
    padded = [0.0] * half + values + [0.0] * half
    return [sum(w * padded[i + k] for k, w in enumerate(KERNEL)) for i in range(len(values))]


def block_scores(blocks: list[Block], texts: list[str]) -> list[float]:
    """Smoothed and fused length and punctuation ratios of each block's tag path."""
    count, length, marks = Counter(), Counter(), Counter()
    for block, text in zip(blocks, texts, strict=True):
        path = block.element.path
        count[path] += 1
        length[path] += max(0, len(text) - block.linked)
        marks[path] += len(PUNCTUATION.findall(text))
    paths = [b.element.path for b in blocks]
    by_length = _smoothed([length[p] / count[p] for p in paths])
    by_marks = _smoothed([marks[p] / count[p] for p in paths])
    return [(a * (1 + b)) ** 0.5 if blocks[i].element.article else 0.0 for i, (a, b) in enumerate(zip(by_length, by_marks, strict=True))]


def _within(element: Element | None) -> Iterator[Element]:
    """An element and all that it stands in, from the inside out."""
    while element is not None:
        yield element
        element = element.parent


def _content(blocks: list[Block], texts: list[str], scores: list[float]) -> list[int]:
    """The blocks whose tag path scores enough, by the mean over the path."""
    total = sum(map(len, texts))
    least = THRESHOLD * sum(s * len(t) for s, t in zip(scores, texts, strict=True)) / total if total else 0
    of_path: dict[str, list[float]] = defaultdict(list)
    for block, score in zip(blocks, scores, strict=True):
        if score > 0:
            of_path[block.element.path].append(score)
    means = {path: sum(found) / len(found) for path, found in of_path.items()}
    return [i for i, score in enumerate(scores) if score > 0 and means[blocks[i].element.path] >= least]


def _named(element: Element) -> Element | None:
    """The outermost article or main element that an element is or stands in."""
    return next((e for e in reversed(list(_within(element))) if e.name in ("article", "main")), None)


def _excluded(blocks: list[Block], texts: list[str], scores: list[float]) -> set[int]:
    """The doubtful elements that are no part of the article.

    One that holds most of the page's content is a wrapper of the article and stays,
    unless it stands beside an article or main element.
    """
    doubtful = {id(e) for b in blocks for e in _within(b.element) if e.doubtful}
    if not doubtful:
        return doubtful
    content = _content(blocks, texts, scores)
    held: dict[int, int] = defaultdict(int)
    with_named = set()
    for i in content:
        above = [id(e) for e in _within(blocks[i].element)]
        for element in doubtful.intersection(above):
            held[element] += len(texts[i])
        if _named(blocks[i].element):
            with_named.update(above)
    half = sum(len(texts[i]) for i in content) / 2
    return {e for e in doubtful if held[e] <= half or (with_named and e not in with_named)}


def _article(blocks: list[Block], content: list[int]) -> set[int]:
    """The elements that belong to the article as a whole, from its ``content``: the article and main elements
    with some of it, or else the smallest element that holds all."""
    named = {id(e) for i in content if (e := _named(blocks[i].element))}
    if named:
        return named
    shared: list[Element] = []
    for n, i in enumerate(content):
        above = list(_within(blocks[i].element))[::-1]
        shared = [a for a, b in zip(shared, above, strict=False) if a is b] if n else above
    return {id(e) for e in shared[-1:]}


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space.

    Content beside an article element stays too, if its own tag path scores enough."""
    blocks = [b for b in blocks_of(page or "") if b.parts]
    texts = [_text(b) for b in blocks]
    blocks, texts = [b for b, t in zip(blocks, texts, strict=True) if t], [t for t in texts if t]
    scores = block_scores(blocks, texts)
    excluded = _excluded(blocks, texts, scores)
    part = [b.element.article and not any(id(e) in excluded for e in _within(b.element)) for b in blocks]
    content = _content(blocks, texts, [s if p else 0.0 for s, p in zip(scores, part, strict=True)])
    article, chosen = _article(blocks, content), set(content)
    return " ".join(
        texts[i] for i, b in enumerate(blocks) if part[i] and (i in chosen or any(id(e) in article for e in _within(b.element)))
    )


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Null and empty pages, and pages without an article, give an empty text.  Plain
    text without tags is returned whole.  Repeated rows are each answered; other
    columns are ignored.
    """
    rows = pages.select(page_id, url, markup).toDF("page_id", "url", "html")
    id_type, url_type = (rows.schema[c].dataType.simpleString() for c in ("page_id", "url"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_chunks(batch.column(2), 1 << 22):
                texts = [main_text(p) for p in piece.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(piece)),
                        batch.column(1).slice(first, len(piece)),
                        pa.array(texts, pa.string()),
                        pa.array([len(t) for t in texts], pa.int64()),
                    ],
                    ["page_id", "url", "text", "n_chars"],
                )

    return rows.mapInArrow(extract, f"page_id {id_type}, url {url_type}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
