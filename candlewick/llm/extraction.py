"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.tables import read_table

#: Elements whose content is never text of the page. They don't end a block: one may stand within a sentence.
HIDDEN = frozenset("title script style noscript template svg iframe object video audio canvas select textarea button".split())
#: Hidden elements whose content is no markup either, so that their first end tag ends them.
RAW = frozenset("title script style noscript textarea iframe".split())
#: Elements around the article: menus, footers, sidebars, forms, dialogs.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("body div article section main td blockquote center".split())
TEXT_BLOCKS = frozenset("p pre td blockquote li h1 h2 h3 h4 h5 h6 dd dt figcaption".split())
#: Classes, ids and roles of what isn't part of an article, as whole names, perhaps with a word for its place or shape.
UNWANTED = re.compile(
    r"(?:(?:site|page|main|post|article|user|global|top|left|right|bottom|in|google)[-_])?"
    r"(?:ads?|adverts?|advertisements?|advertising|adbox|adsense|banners?|sponsor(?:ed|s)?|promos?|promotions?|comments?|disqus|respond|repl(?:y|ies)|"
    r"cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|"
    r"sidebar|widgets?|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|footer|masthead|toolbar|search|skip|complementary|contentinfo|tags|"
    r"hidden|sr-only)"
    r"(?:[-_](?:area|section|list|box|container|wrapper|wrap|block|bar|inner|panel|widget|banner|thread|left|right|top|bottom|links?|buttons?|icons?|form|posts?|articles?|[0-9]+))?",
    re.I,
)
#: A quote counts only after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>?|<\?[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>?", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: If less than this share of a page's text is left, an element around the text was taken for something else.
LEAST_LEFT = 0.1
MIN_CHARS = 25
#: An article beside the best one joins it from this share of its score.
SIBLING_SHARE = 0.2
#: On a page without an article element, what stands beside the best container joins it if less than this share is links.
MAX_LINKS = 0.5


class Node:
    """An element with its blocks' texts, kept per element for scoring. ``unwanted`` marks one that isn't part of an article."""

    __slots__ = ("chars", "commas", "link_chars", "parent", "score", "tag", "unwanted")

    def __init__(self, tag: str, parent: Node | None, unwanted: bool):
        self.tag, self.parent, self.unwanted = tag, parent, unwanted
        self.score, self.chars, self.link_chars, self.commas = 0.0, 0, 0, 0

    def within(self) -> Iterator[Node]:
        """This element and those around it, from the inside."""
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def _is_unwanted(tag: str, text: str) -> bool:
    """Whether an element's name or attributes say that it isn't part of an article, or not shown."""
    if tag in ASIDE:
        return True
    if not text or tag in ("body", "html", "article", "main"):
        return False
    marks = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(text)}
    if marks.get("hidden", "false").lower() != "false" or marks.get("aria-hidden", "").lower() == "true":
        return True
    if re.search(r"display\s*:\s*none", marks.get("style", ""), re.I):
        return True
    return any(UNWANTED.fullmatch(name) for mark in ("class", "id", "role") for name in marks.get(mark, "").split())


def _end_of(tag: str, page: str, at: int) -> int | None:
    """Where the hidden element that begins before ``at`` ends, or None if it doesn't."""
    depth = 1
    for match in re.compile(rf"<(/?){tag}\b[^>]*>?", re.I).finditer(page, at):
        depth += -1 if match[1] else tag not in RAW and not match[0].endswith("/>")
        if not depth:
            return match.end()
    return len(page) if tag in RAW else None


def parse(page: str) -> list[tuple[str, Node]]:
    """The blocks of text of a page in order, each with the element that holds it.

    White space in a block is one space. Elements left open end where HTML ends them.
    """
    root = node = Node("html", None, False)
    blocks: list[tuple[str, Node]] = []
    run: list[str] = []
    links = 0
    endless = set()

    def end_block() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                blocks.append((text, node))

    at, size = 0, len(page)
    while at < size:
        match = TOKEN.search(page, at)
        text = page[at : match.start() if match else size]
        if text:
            run.append(text)
            if links:
                node.link_chars += len(text)
        if not match:
            break
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            run.append(" ")
        if tag in HIDDEN and not closing and not match[0].endswith("/>") and tag not in endless:
            end = _end_of(tag, page, at)
            if end is None:
                endless.add(tag)
            else:
                at = end
        if tag not in BLOCKS:
            continue
        end_block()
        if closing:
            up = node
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent:
                node = up.parent
            continue
        if node.tag == "p":
            node = node.parent or root
        up = node
        while up.parent and up.tag not in ENDS.get(tag, ()) and up.tag not in CONTAINERS and up.tag not in ("ul", "ol", "table", "dl", "select"):
            up = up.parent
        if up.parent and up.tag in ENDS.get(tag, ()):
            node = up.parent
        if tag not in VOID:
            node = Node(tag, node, _is_unwanted(tag, match[3]))
    end_block()
    return blocks


def _wanted(blocks: list[tuple[str, Node]]) -> list[tuple[str, Node]]:
    """The blocks outside unwanted elements. One that holds nearly all of the page's text isn't unwanted after all."""
    total = sum(len(text) for text, _ in blocks)
    while True:
        chars: dict[Node, int] = {}  # of the outermost unwanted elements
        kept = []
        for text, node in blocks:
            outermost = None
            for up in node.within():
                outermost = up if up.unwanted else outermost
            if outermost is None:
                kept.append((text, node))
            else:
                chars[outermost] = chars.get(outermost, 0) + len(text)
        most = max(chars, key=chars.get, default=None)
        if most is None or most.tag in ("nav", "footer", "menu") or total - sum(chars.values()) >= LEAST_LEFT * total or chars[most] < total / 2:
            return kept
        most.unwanted = False


def _beside(best: Node, blocks: list[tuple[str, Node]]) -> set[Node]:
    """The elements with the same parent as ``best`` whose text isn't mostly links."""
    chars: dict[Node, int] = {}
    links: dict[Node, int] = {}
    seen = set()
    for text, node in blocks:
        top = node
        while top.parent and top.parent is not best.parent:
            top = top.parent
        if top.parent:
            chars[top] = chars.get(top, 0) + len(text)
            links[top] = links.get(top, 0) + (0 if node in seen else node.link_chars)
            seen.add(node)
    return {x for x in chars if links[x] < MAX_LINKS * chars[x]}


def main_text(page: str | None) -> str:
    """The text of a page's article, its blocks joined by line ends; empty if there is none.

    Each block gives its container points for its length and commas and half of them to the
    container around it. Links lower a container's points. The best container is kept. If it is
    an article, so are articles beside it with enough points; if not, so is all beside it that
    isn't mostly links, such as a headline or a short last section, but for headers of the site.
    """
    blocks = _wanted(parse(page or ""))
    if not blocks:
        return ""
    containers: dict[Node, None] = {}

    def holder(node: Node) -> Node:
        while node.parent and node.tag not in CONTAINERS:
            node = node.parent
        return node

    for text, node in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= MIN_CHARS else 0.1
        container, share = holder(node), 1.0
        links = node.link_chars
        while container:
            containers[container] = None
            container.score += points * share
            container.chars += len(text)
            container.link_chars += links if container is not node else 0
            share /= 2
            container = holder(container.parent) if container.parent else None
    value = {c: c.score * (1 - min(1, c.link_chars / max(1, c.chars))) for c in containers}
    best = max(containers, key=value.get)  # the first of equals
    named = best
    while named and named.tag not in ("article", "main"):
        named = named.parent
    best = named or best
    if named:
        kept = {best} | {c for c in containers if c.parent is best.parent and c.tag == best.tag and value[c] >= SIBLING_SHARE * value.get(best, 0)}
    else:
        while best.parent and best.parent.chars == best.chars:  # an element around nothing else
            best = best.parent
        kept = {best} | _beside(best, blocks)

    def inside(node: Node) -> bool:
        in_header = False
        for up in node.within():
            if up is best:
                return True
            in_header |= up.tag == "header"
            if up in kept:
                return not in_header
        return False

    return "\n".join(text for text, node in blocks if inside(node))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without text, gives an empty text. Repeated rows give equal
    rows. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(x) for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": [len(x) for x in text]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_pages(read_table(spark, data_dir, "pages"))
