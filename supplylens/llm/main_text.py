"""HTML extraction: the main text of a page, by two passes over its blocks.

A block is the text between two block-level tags. The first pass decides a block by where it stands
(inside an article, or inside a menu, footer, form or an element named like one), by the share of its text
that is links, and by its length and its density of stop words. Short blocks without links stay open.
The second pass gives each open block the label of its nearest decided neighbour.

Stop words are the frequent words of the pages' own languages. Where they don't fit a page, length and links
alone decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S
)
#: Elements whose content is not text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "select", "textarea", "iframe", "object"}
#: Elements whose content has no tags: only their own end tag ends them.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "textarea", "iframe", "title")}
#: Elements that hold boilerplate.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
MAIN = {"article", "main"}
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements without content, which need no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class, id and role names that mark boilerplate.
ASIDE_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|"""
    r"""complementary|consent|contentinfo|cookies?|disqus|footer|menu|nav\w*|newsletter|notices?|popup|promo\w*|"""
    r"""related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""",
    re.I,
)
LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})(?![a-z])""", re.I)
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = set(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the they"
    " this to was we were which with you"
    " als auch auf aus das dass dem den der des die ein eine er es für im ist mit nicht sich sie und von war"
    " wie wird zu"
    " au aux ce dans de du elle en est et il la le les mais ne par pas pour que qui se son sur un une"
    " al como con del el las lo los más no para pero por su una y".split()
)
#: A stop word makes up at least this share of its language's words, if so many words are known.
STOP_SHARE, LEAST_WORDS = 0.005, 2000
SHORT, LONG = 70, 200
LOW_STOPS, HIGH_STOPS = 0.15, 0.3
MAX_LINKS = 0.4


class Elements:
    """Block-level elements of a page in page order, and what each makes of its content.

    An element named like boilerplate is none if it holds the article: an article or main element and most of
    the page's text, with no article before it. Such names say how a page is laid out (``has-sidebar``).
    """

    def __init__(self):
        self.parent, self.kind, self.named, self.size = [-1], [""], [False], [0]

    def add(self, parent: int, kind: str, named: bool) -> int:
        for column, value in zip((self.parent, self.kind, self.named, self.size), (parent, kind, named, 0), strict=True):
            column.append(value)
        return len(self.parent) - 1

    def places(self) -> list[str]:
        """``main``, ``aside`` or empty for each element."""
        count = len(self.parent)
        size, last, holds = self.size[:], list(range(count)), [kind == "main" for kind in self.kind]
        for k in range(count - 1, 0, -1):
            up = self.parent[k]
            last[up] = max(last[up], last[k])
            if self.kind[k] != "aside":
                size[up] += size[k]
                holds[up] |= holds[k]
        out, article_end = [""], count
        for k in range(1, count):
            wraps = holds[k] and 2 * size[k] > size[0] and article_end >= k
            if out[self.parent[k]] == "aside" or self.kind[k] == "aside" or self.named[k] and not wraps:
                out.append("aside")
                continue
            out.append(self.kind[k] or out[self.parent[k]])
            if self.kind[k] == "main":
                article_end = min(article_end, last[k])
        return out


def blocks(page: str) -> list[tuple[str, int, str]]:
    """(text, characters inside links, where: ``main``, ``aside`` or empty) in page order."""
    elements = Elements()
    stack: list[tuple[str, int]] = [("", 0)]  # open block-level elements
    found: list[tuple[str, int, int]] = []
    texts: list[str] = []
    links = in_link = 0
    hidden, at = "", 0

    def end_block() -> None:
        text = " ".join("".join(texts).split())
        if text:
            found.append((text, links, stack[-1][1]))
            elements.size[stack[-1][1]] += len(text)

    while token := TOKEN.search(page, at):
        if not hidden and token.start() > at:
            text = html.unescape(page[at : token.start()])
            texts.append(text)
            links += len(text.strip()) * bool(in_link)
        at = token.end()
        if not token[2]:
            continue
        name, closing = token[2].lower(), bool(token[1])
        if name in RAW and not closing:
            end = RAW[name].search(page, at)
            at = end.start() if end else len(page)
        if hidden:
            if closing and name == hidden or hidden == "head" and name == "body":
                hidden = ""
            if name != "body" or closing:
                continue
        if name == "a":
            in_link = int(not closing)
        if name in INLINE:
            continue
        end_block()
        texts, links = [], 0
        if name in HIDDEN:
            hidden = "" if closing else name
        elif closing:
            if any(name == own for own, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name == "p" and stack[-1][0] == "p":
                stack.pop()
            kind = "aside" if name in ASIDE else "main" if name in MAIN else ""
            named = name not in ("html", "body") and bool(ASIDE_NAME.search(token[3]))
            stack.append((name, elements.add(stack[-1][1], kind, named)))
    if not hidden and at < len(page):
        texts.append(html.unescape(page[at:]))
    end_block()
    places = elements.places()
    return [(text, links, places[element]) for text, links, element in found]


def plain_words(text: str) -> list[str]:
    return [word.strip(".,;:!?") for word in text.lower().split()]


def is_open(text: str, links: int, where: str) -> bool:
    """Whether only its words can tell what a block is."""
    return not where and len(text) >= SHORT and links <= MAX_LINKS * len(text)


def first_pass(text: str, links: int, where: str, stop_words: set[str] | None) -> bool | None:
    """Whether a block is main text; None leaves it open. Without stop words, long blocks are main text."""
    if where:
        return where == "main"
    if links > MAX_LINKS * len(text):
        return False
    if len(text) < SHORT:
        return False if links else None
    if stop_words is None:
        return True
    words = plain_words(text)
    stops = sum(word in stop_words for word in words) / len(words)
    if stops >= HIGH_STOPS or len(text) >= LONG and stops >= LOW_STOPS:
        return True
    return None if stops >= LOW_STOPS else False


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Each open block takes the label of the nearest decided one, main text first if both are as near.

    If nothing on the page is decided, everything is main text.
    """
    if all(label is None for label in labels):
        return [True] * len(labels)
    far = len(labels) + 1
    nearest = [(far, False)] * len(labels)
    for order in (range(len(labels)), reversed(range(len(labels)))):
        distance, last = far, False
        for k in order:
            distance, last = (0, labels[k]) if labels[k] is not None else (distance + 1, last)
            nearest[k] = min(nearest[k], (distance, last), key=lambda x: (x[0], not x[1]))
    return [bool(label) for _, label in nearest]


def language(page: str) -> str:
    """Language that a page declares, or an empty text."""
    found = LANGUAGE.search(page)
    return found[1].lower() if found else ""


def main_text(page: str | None, frequent: dict[str, set[str]] | None = None) -> str:
    """Main text of a page: blocks in page order, joined by one space.

    ``frequent`` has the stop words of languages, besides those of ``STOP_WORDS``.
    """
    found = blocks(page or "")
    stop_words = STOP_WORDS
    words = [word for block in found if is_open(*block) for word in plain_words(block[0])]
    if words:
        stop_words = STOP_WORDS | (frequent or {}).get(language(page), set())
        if sum(word in stop_words for word in words) < LOW_STOPS * len(words):
            stop_words = None
    keep = second_pass([first_pass(*block, stop_words) for block in found])
    return " ".join(block[0] for block, good in zip(found, keep, strict=True) if good)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of long blocks outside boilerplate; a block that repeats in a batch counts once."""
    for batch in batches:
        seen, counts = set(), Counter()
        for page in batch.column(0).to_pylist():
            own = language(page)
            for text, links, where in blocks(page):
                if where != "aside" and is_open(text, links, "") and text not in seen:
                    seen.add(text)
                    counts.update((own, word) for word in plain_words(text))
        columns = [[k[0] for k in counts], [k[1] for k in counts], list(counts.values())]
        kinds = [pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["lang", "word", "n"]
        )


def frequent_words(pages: DataFrame) -> dict[str, set[str]]:
    """Stop words by declared language: at most ``1 / STOP_SHARE`` words for each."""
    words = pages.where("html is not null").select("html").mapInArrow(_count_words, "lang string, word string, n long")
    words = checkpointed(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_WORDS)
    found: dict[str, set[str]] = {}
    for row in words.join(F.broadcast(totals), "lang").where(F.col("n") >= STOP_SHARE * F.col("total")).collect():
        found.setdefault(row.lang, set()).add(row.word)
    return found


def _extract(batches: Iterator[pa.RecordBatch], frequent: dict[str, set[str]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), frequent) for page in batch.column(2)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars``. A null or empty page has an empty text."""
    kind = pages.schema["page_id"].dataType.simpleString()
    frequent = frequent_words(pages)
    return pages.select("page_id", "url", "html").mapInArrow(
        lambda it: _extract(it, frequent), f"page_id {kind}, url string, text string, n_chars long"
    )
