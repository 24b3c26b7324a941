"""Main text of web pages by what the pages of a host have in common.

Each page's containers are scored by the text that stands in them, links aside. The page
votes for the path of its best container, written as tags and classes without numbers.
The path with most votes on a host is then used to extract all its pages; a page that
has no such container, or hardly any text there, goes by its own best one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, saved, text_slices

#: A tag or comment that is cut off goes on to the end of the page; a quote that never closes is a sign like any other.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that begin and end a block of text; only these can hold the main text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_PARAGRAPH = frozenset(["p"])
#: Elements that never hold main text, and words of classes, ids and roles that say the same of any element.
NOISE_TAGS = frozenset("head nav footer aside form menu dialog button select option datalist template svg canvas object audio video".split()) | RAW
NOISE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar sidenav complementary "
    "header masthead footer contentinfo cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login search comment comments disqus replies respond "
    "related recommended recommendations share sharing social widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks of running text; what they hold counts for the container around them.
TEXT_TAGS = frozenset("p pre li dt dd".split()) | HEADINGS
#: Elements that end when another one of their kind begins, unless one of the elements named last stands between.
CLOSED_BY = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tr": ("tr", "table tbody thead tfoot"), **{tag: ("h1 h2 h3 h4 h5 h6", "div section article td li blockquote") for tag in HEADINGS},
}
CLOSED_BY = {tag: (frozenset(same.split()), frozenset(between.split())) for tag, (same, between) in CLOSED_BY.items()}
#: A sentence's end, which menus and captions lack.
_SENTENCE = re.compile(r"[.!?…。！？][\"'»”)\]]*(?:\s|$)")


@dataclass
class _Node:
    parent: int
    tag: str
    step: str  # tag and classes; empty for an inline element, which is no step of a path
    noise: bool
    container: int  # the element itself, or for running text the one around it


@dataclass
class Page:
    """The page's elements that are blocks, and its blocks of text with the element each stands in."""

    nodes: list[_Node] = field(default_factory=lambda: [_Node(-1, "", "", False, 0)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def _is_noise(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    if tag in NOISE_TAGS or "hidden" in attributes or (tag == "header" and not inside_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in ("class", "id", "role"):
        for value in attributes.get(name, "").split():
            words = [word for word in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()) if word]
            # has-sidebar and no-comments speak of the page around the element
            if words and words[0] not in ("has", "no", "with", "without") and not NOISE_WORDS.isdisjoint(words):
                return not (inside_article and words[-1] == "header")
    return False


def parse_page(source: str) -> Page:
    """Read HTML of any quality: tags may be unclosed, crossed or cut off."""
    page = Page()
    stack: list[tuple[str, int]] = [("", 0)]  # open elements; inline ones belong to the block around them
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    links = 0

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append((stack[-1][1], text, links))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not page.nodes[stack[-1][1]].noise:
            text = html.unescape(text)
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                links += len(text)

    def close(depth: int) -> None:
        open_tags.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def topmost(tags: frozenset[str], between: frozenset[str]) -> int:
        """Place of the innermost open element with one of ``tags``, or 0 if there is none or another one stands between."""
        if any(open_tags[tag] for tag in tags):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in tags:
                    return depth
                if stack[depth][0] in between:
                    break
        return 0

    at = 0
    while match := _MARKUP.search(source, at):
        add(source[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if depth := topmost(frozenset([tag]), frozenset()):
                if any(name in BLOCKS for name, _ in stack[depth:]):
                    flush()
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag in ("br", "wbr"):
                add(" " if tag == "br" else "")
            continue
        attributes = {name.lower(): a or b or c or "" for name, a, b, c in _ATTRIBUTE.findall(match[3])}
        if tag in BLOCKS:
            flush()
            # A block ends the paragraph it stands in, with the inline elements left open there.
            if depth := topmost(_PARAGRAPH, BLOCKS - _PARAGRAPH):
                close(depth)
            if tag in CLOSED_BY and (depth := topmost(*CLOSED_BY[tag])):
                close(depth)
        above = stack[-1][1]
        parent = page.nodes[above]
        inside = open_tags["article"] > 0 or open_tags["main"] > 0
        noise = parent.noise or _is_noise(tag, attributes, inside)
        if tag in BLOCKS or noise != parent.noise:
            step = ""  # an inline advert does not end the block around it
            if tag in BLOCKS:
                step = ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in attributes.get("class", "").lower().split()} - {""})])
            page.nodes.append(_Node(above, tag, step, noise, parent.container if tag in TEXT_TAGS or not step else len(page.nodes)))
            above = len(page.nodes) - 1
        stack.append((tag, above))
        open_tags[tag] += 1
    add(source[at:])
    flush()
    return page


def container_scores(page: Page) -> dict[int, float]:
    """Characters outside links in each container; a container counts half of what those within it hold."""
    scores: dict[int, float] = {}
    for node, text, links in page.blocks:
        node = page.nodes[node].container
        value = max(0.0, len(text) - 2.0 * links)
        while node >= 0 and value >= 1:
            scores[node] = scores.get(node, 0.0) + value
            node, value = page.nodes[node].parent, value / 2
    return scores


def best_container(page: Page) -> tuple[int, float]:
    """The container with the highest score, or the article or main element around it."""
    scores = container_scores(page)
    if not scores:
        return 0, 0.0
    best = max(scores, key=lambda node: (scores[node], -node))
    score, node = scores[best], best
    while node > 0:
        if page.nodes[node].tag in ("article", "main"):
            best = node
        node = page.nodes[node].parent
    return best, score


def path_to(page: Page, node: int) -> str:
    """Tags and classes of the elements from the page down to ``node``."""
    steps = []
    while node > 0:
        steps.append(page.nodes[node].step)
        node = page.nodes[node].parent
    return "/".join(filter(None, reversed(steps)))


def elements_at(page: Page, path: str) -> set[int]:
    """The elements that a path leads to, noise aside."""
    steps, found = path.split("/"), set()
    matched = [0]  # steps that lead to each element, or -1
    for i, node in enumerate(page.nodes[1:], 1):
        above = matched[node.parent]
        fits = 0 <= above < len(steps) and not node.noise and node.step == steps[above]
        matched.append(above + 1 if fits else -1)
        if matched[i] == len(steps):
            found.add(i)
    return found


def with_siblings(page: Page, chosen: set[int]) -> set[int]:
    """The chosen elements and those beside them that read like parts of the same article.

    These are headings, and elements with sentences that hardly stand in links. An article
    may come in several sections, with its title and introduction in elements of their own.
    """
    parents = {page.nodes[node].parent for node in chosen} - {-1}
    beside: list[int] = []  # for each element, the child of such a parent that it stands in, or -1
    length, linked, reads = Counter(), Counter(), set()
    for i, node in enumerate(page.nodes):
        beside.append(i if node.parent in parents else beside[node.parent] if node.parent >= 0 else -1)
        if node.tag in HEADINGS and not node.noise:
            reads.add(beside[i])
    for node, text, links in page.blocks:
        length[beside[node]] += len(text)
        linked[beside[node]] += links
        if _SENTENCE.search(text):
            reads.add(beside[node])
    return chosen | {node for node in reads if node > 0 and 4 * linked[node] < length[node]}


def main_text(source: str, path: str | None) -> str:
    """The text below the elements at ``path``, or below the page's own best container; a line per block."""
    page = parse_page(source)
    own, score = best_container(page)
    chosen = elements_at(page, path) if path else set()
    scores = container_scores(page)
    if 2 * sum(scores.get(node, 0.0) for node in chosen) < score or not chosen:
        chosen = {own}
    chosen = with_siblings(page, chosen)
    inside = []
    for i, node in enumerate(page.nodes):
        inside.append(i in chosen or (node.parent >= 0 and inside[node.parent]))
    return "\n".join(text for node, text, _ in page.blocks if inside[node])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of each ``page_id, url, html`` row.

    A null or empty html gives an empty text. Pages without a host vote together.
    Repeated rows give a row each; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), "html")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            paths, scores = [], []
            for source in batch.column("html").to_pylist():
                page = parse_page(source or "")
                node, score = best_container(page)
                paths.append(path_to(page, node))
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string()), pa.array(scores, pa.float64())], ["host", "path", "score"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(source or "", path) for source, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    votes = votes.where("score > 0").groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    winners = votes.groupBy(F.col("host").alias("of")).agg(F.max(F.struct("votes", "score", "path")).alias("best"))
    winners = saved(winners.select("of", F.col("best.path").alias("path")), "host-paths")
    kind = next(field.dataType.simpleString() for field in pages.schema if field.name == "page_id")
    return pages.join(winners, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages of a folder of tables, with its length in code points."""
    return extract_text(read_corpus_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
