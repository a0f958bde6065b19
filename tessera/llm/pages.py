"""Main text of web pages by tag-path ratios.

The texts of a page are grouped by their path of block tags from the root. A
path's ratio is its amount of text and punctuation per block, which is high for
paragraphs and low for menus. Ratios are smoothed with those of the paths around
them in the page and fused with that of their parent, so that a heading stays
with its article, and paths over a share of the best one mark the content. All
that stands in the same article, or between the marked blocks, belongs to it,
lists and tables of short entries too. Parts that name themselves as something
else (nav, footer, class="ad") don't count, unless a part that is only named so
holds most of the marked text: then the name speaks of the page's layout.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import text_slices
from tessera.runtime import read_table

#: Share of the best path's ratio that marks a path as content.
SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*>.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_OTHER = frozenset("nav footer aside button menu dialog".split())
_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies copyright disqus footer login masthead menu modal"
    " nav navbar navigation newsletter notice notices popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Names that say what a page has or does, not what an element is: has-sidebar, no-comments.
_STATES = frozenset("has no with without is not hide show enable disable open close".split())
#: Share of the marked text that shows a named part to be the content after all. A name that ends
#: in what it says (post-comments) is surer than one that begins with it (comments-enabled).
_MOST = {"sure": 0.9, "likely": 0.5}
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Block(NamedTuple):
    """A text with the tags and the numbers of the elements around it, from the root.

    ``links`` if all its words are links; ``named`` has the elements around it
    that are no content by their name, with the kind of name.
    """

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    links: bool
    named: tuple[tuple[int, str], ...]

    def article(self) -> int | None:
        """The outermost article around the block."""
        return self.elements[self.path.index("article")] if "article" in self.path else None


def _kind(tag: str, attributes: str) -> str:
    """Whether an element's name says that it is something else than content: "", "sure" or "likely"."""
    if tag in ("html", "body", "article", "main"):
        return ""
    kind = "likely" if tag in ("form", "fieldset") else ""
    for name in re.findall(r"[^\s\"']+", " ".join(_NAMED.findall(attributes))):
        words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if words and words[0] not in _STATES:
            if words[-1] in _NAMES:
                return "sure"
            kind = "likely" if words[0] in _NAMES else kind
    return kind


def _blocks(page: str) -> list[Block]:
    """Blocks in page order; parts whose tags mark them as no content are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, int, str]] = []
    parts: list[str] = []
    linked = words = False

    def add(text: str) -> None:
        nonlocal words
        parts.append(text)
        words = words or (not linked and any(map(str.isalnum, html.unescape(text))))

    def flush() -> None:
        nonlocal words
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not (stack and stack[-1][1]):
            named = tuple((x[2], x[3]) for x in stack if x[3])
            blocks.append(Block(tuple(x[0] for x in stack), tuple(x[2] for x in stack), text, not words, named))
        words = False

    last = 0
    for token in _TOKEN.finditer(page):
        add(page[last : token.start()])
        last = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            linked = not token[2]
        if not tag or tag in _INLINE:
            if tag in ("br", "img"):
                parts.append(" ")
            continue
        flush()
        if tag == "head":
            continue  # its tags are optional, and what may stand in it has no text or is skipped by itself
        if token[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            # A new block ends an open paragraph, and a new item the one before.
            while stack and (stack[-1][0] == "p" or (tag == stack[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th", "option"))):
                stack.pop()
            inside = any(x[0] in ("article", "main") for x in stack)
            other = tag in _OTHER or (tag == "header" and not inside)
            stack.append((tag, other or bool(stack and stack[-1][1]), last, _kind(tag, token[4] or "")))
    add(page[last:])
    flush()
    return blocks


def _content(blocks: list[Block], marked: list[bool]) -> list[bool]:
    """Which blocks belong to the content that the marked ones are part of.

    Those are all blocks of an article with marked ones. If most marked text is
    in no article, the smallest element around it counts too, without the links
    before its first and after its last marked block, which are menus.
    """
    articles = {b.article() for b, m in zip(blocks, marked) if m} - {None}
    kept = [m or b.article() in articles for b, m in zip(blocks, marked)]
    loose = [i for i, b in enumerate(blocks) if marked[i] and b.article() is None]
    if 2 * sum(len(blocks[i].text) for i in loose) > sum(len(b.text) for b, m in zip(blocks, marked) if m):
        low, high = (pick(blocks[i].elements for i in loose) for pick in (min, max))
        depth = next((d for d, (x, y) in enumerate(zip(low, high)) if x != y), min(len(low), len(high)))
        for i, b in enumerate(blocks):
            kept[i] = kept[i] or (b.elements[:depth] == low[:depth] and (not b.links or loose[0] < i < loose[-1]))
    return kept


def _marked(blocks: list[Block]) -> list[bool]:
    """Which blocks stand on paths with a high ratio of text and punctuation."""
    size: dict[tuple[str, ...], list[int]] = {}
    for block in blocks:
        for key in {block.path, block.path[:-1] + ("*",)}:
            total = size.setdefault(key, [0, 0, 0])
            total[0] += len(block.text)
            total[1] += sum(map(block.text.count, ".,;:!?"))
            total[2] += 1
    ratio = {path: chars * (1 + marks / n) / n for path, (chars, marks, n) in size.items()}
    own = [ratio[b.path] for b in blocks]
    smooth = [sum(own[max(i - 1, 0) : i + 2]) / len(own[max(i - 1, 0) : i + 2]) for i in range(len(own))]
    paths: dict[tuple[str, ...], list[float]] = {}
    for block, value in zip(blocks, smooth):
        paths.setdefault(block.path, []).append(value)
    fused = {path: (sum(v) / len(v) + ratio[path[:-1] + ("*",)]) / 2 for path, v in paths.items()}
    least = SHARE * max(fused.values(), default=0)
    return [fused[b.path] >= least for b in blocks]


def _without_named(blocks: list[Block]) -> list[Block]:
    """The blocks outside of parts that are named as something else, but for parts that hold most of the marked text."""
    if not any(b.named for b in blocks):
        return blocks
    held: dict[tuple[int, str], int] = {}
    total = 0
    for block, marked in zip(blocks, _marked(blocks)):
        total += marked * len(block.text)
        for part in block.named:
            held[part] = held.get(part, 0) + marked * len(block.text)
    return [b for b in blocks if all(held[part] > _MOST[part[1]] * total for part in b.named)]


def main_text(page: str) -> str:
    """The content blocks of a page, with an empty line between them; empty if there are none."""
    blocks = _without_named(_blocks(page))
    return "\n\n".join(b.text for b, kept in zip(blocks, _content(blocks, _marked(blocks))) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html); null pages have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2):
            texts = [main_text(page) if page else "" for page in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
