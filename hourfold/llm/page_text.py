"""The main text of web pages by composite text density (Sun et al., 2011).

A node's density is its characters per tag, lowered where much of them are links. Article text has
many dense children, so the subtree with the largest sum of its children's densities holds it. Only
nodes at least as dense as the thinnest one on the way from the body to the densest node can be chosen.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))*+)(?:>|\Z)""", re.S)  # a quote opens a value only after =
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FOREIGN = ("svg", "math")  # only here a slash before the > closes a tag
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
         "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul"}
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "html", "blockquote", "aside", "form"}
NOT_TEXT = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas", "object", "video", "audio", *RAW}
NOT_TEXT_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|notice|popup|modal"
                           r"|newsletter|subscribe|share|sharing|social|related|comments?|disqus|respond|replies|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies)(?:$|\s|[_-](?!open|closed|enabled|disabled))", re.I)


class Element:
    __slots__ = ("tag", "parent", "content", "names", "chars", "tags", "link_chars", "link_tags", "density", "total", "text")

    def __init__(self, tag: str, parent: Element | None, text: bool, names: str = ""):
        self.tag, self.parent, self.text, self.names = tag, parent, text, names
        self.content: list[Element | str] = []


def parse(source: str) -> tuple[Element, list[Element]]:
    """The page's root and all its elements, parents first; elements that never hold main text are marked."""
    root = node = Element("html", None, True)
    found, place = [root], 0
    opened = Counter()  # elements from the root to the node, by tag

    def leave(tags: set[str]) -> Element:
        """The parent of the nearest open element with one of the tags."""
        above = node
        while above.tag not in tags:
            opened[above.tag] -= 1
            above = above.parent
        opened[above.tag] -= 1
        return above.parent

    while True:
        mark = MARKUP.search(source, place)
        if text := source[place:mark.start() if mark else len(source)]:
            node.content.append(html.unescape(text))
        if not mark:
            _leave_out_by_name(found)
            return root, found
        place = mark.end()
        tag = (mark[2] or "").lower()
        if not tag or tag == "html":
            continue
        if mark[1]:
            if opened[tag]:
                node = leave({tag})
            continue
        closed = CLOSES.get(tag, {"p"} if tag in BLOCK else set())
        while any(opened[x] for x in closed):
            above = node
            while above.tag not in SCOPE | closed:
                above = above.parent
            if above.tag not in closed:
                break
            node = leave(closed)
        names = " ".join(filter(None, (x for m in NAMED.findall(mark[3]) for x in m)))
        child = Element(tag, node, node.text and tag not in NOT_TEXT and not (tag == "header" and not opened["article"] and not opened["main"]), names)
        node.content.append(child)
        found.append(child)
        ended = tag in VOID or mark[3].endswith("/") and (tag in FOREIGN or any(opened[x] for x in FOREIGN))
        if tag in RAW and not ended:
            end = re.compile(f"</{tag}", re.I).search(source, place)
            place = end.start() if end else len(source)
        if not ended:
            node = child
            opened[tag] += 1


def _leave_out_by_name(found: list[Element]) -> None:
    """Mark forms and elements named like page furniture as never holding main text, with all in them.

    Layout names such as "no-sidebar" and forms around a whole page say nothing about the text inside, so
    an element with a main element, an article or most of the page's text stays. Articles within an
    article are teasers or comments and don't count, and a discussion can be longer than its article.
    """
    chars, holds = {}, {}
    for node in reversed(found):
        children = [x for x in node.content if isinstance(x, Element) and x.text]
        chars[node] = sum(len(x.strip()) for x in node.content if isinstance(x, str)) + sum(chars[x] for x in children)
        holds[node] = {node.tag}.intersection(("article", "main")).union(*(holds[x] for x in children))
    in_article = {found[0]: False}
    for node in found[1:]:
        in_article[node] = node.tag == "article" or in_article[node.parent]
        named = node.tag == "form" or node.tag not in ("body", "article", "main") and NOT_TEXT_NAME.search(node.names)
        wraps = "main" in holds[node] or not DISCUSSION.search(node.names) and (
            2 * chars[node] > chars[found[0]] or "article" in holds[node] and not in_article[node])
        node.text = node.text and node.parent.text and (not named or wraps)


def measure(found: list[Element]) -> None:
    """Set density and total (the sum of the children's densities) of every element that may hold text."""
    for node in reversed(found):
        children = [x for x in node.content if isinstance(x, Element) and x.text]
        node.chars = sum(len(x.strip()) for x in node.content if isinstance(x, str)) + sum(x.chars for x in children)
        node.tags = len(children) + sum(x.tags for x in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(x.link_chars for x in children)
        node.link_tags = int(link) + sum(x.link_tags for x in children)
    body = max(found[0].chars, 1)
    share = found[0].link_chars / body
    for node in reversed(found):
        chars, tags, links = node.chars, max(1, node.tags), max(1, node.link_chars)
        base = math.log(chars * links / max(1, chars - node.link_chars) + share * chars + math.e)
        node.density = chars / tags * math.log(max(1, chars / links * tags / max(1, node.link_tags))) / math.log(max(base, 1.0001)) if chars else 0.0
        node.total = sum(x.density for x in node.content if isinstance(x, Element) and x.text)


def main_element(found: list[Element]) -> Element:
    texts = [x for x in found if x.text]
    node = densest = max(texts, key=lambda x: x.density)
    threshold = densest.density
    while node:
        threshold, node = min(threshold, node.density), node.parent
    best = max((x for x in texts if x.density >= threshold), key=lambda x: x.total)
    node = best
    while node:  # an article's own markup says where it ends
        if node.tag in ("article", "main"):
            return node
        node = node.parent
    return best


def blocks(node: Element) -> list[str]:
    """The texts of the node's blocks in page order, white space as single spaces."""
    lines, pending = [[]], [node]
    while pending:
        item = pending.pop()
        if item is None:
            lines.append([])
        elif isinstance(item, str):
            lines[-1].append(item)
        elif item.tag in ("br", "wbr"):
            lines[-1].append(" " if item.tag == "br" else "")
        elif item.text:
            edge = [None] if item.tag in BLOCK else []
            pending += edge + item.content[::-1] + edge
    return [text for line in lines if (text := " ".join("".join(line).split()))]


def main_text(source: str | None) -> str:
    """The page's main text, its blocks joined by empty lines."""
    if not source:
        return ""
    _, found = parse(source)
    measure(found)
    return "\n\n".join(blocks(main_element(found)))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    pages: page_id, url and html; other columns are ignored. Null, empty and textless pages give an
    empty text. Broken and cut-off markup is read as far as it goes.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(source) for source in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]})
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(rows, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
