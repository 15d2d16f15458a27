"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import read_input

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noscript template svg".split())
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends an open element of the second column unless one of the third stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that are never part of an article.
SIDE_TAGS = set("head nav header footer aside form button select menu dialog object label fieldset".split()) | RAW
SIDE_ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
#: Words in class and id names that mark such parts.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside widget cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login comment comments disqus respond reply replies share sharing social related "
    "recommended pagination pager copyright toolbar".split()
)
#: Names that begin so describe the page, not the element.
ABOUT_PAGE = ("has", "with", "without", "no")


def _is_side(tag: str, attributes: str) -> bool:
    if tag in SIDE_TAGS:
        return True
    if "=" not in attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "role" and value.lower() in SIDE_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = [p.lower() for p in NAME_PART.findall(word)]
                if parts and parts[0] not in ABOUT_PAGE and not SIDE_WORDS.isdisjoint(parts):
                    return True
    return False


class _Node:
    __slots__ = ("tag", "parent", "side", "children", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, side: bool):
        self.tag, self.parent, self.side, self.children = tag, parent, side, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _parse(source: str) -> tuple[list[_Node], list[tuple[_Node, str | None]]]:
    """Nodes in page order, and the texts with their node; None where a block starts or ends."""
    root = _Node("html", None, False)
    nodes, flow, stack, at = [root], [], [root], 0

    def close(to: int) -> None:
        if any(n.tag in BLOCKS for n in stack[to:]):
            flow.append((stack[to], None))
        del stack[to:]

    def text(upto: int) -> None:
        if upto > at:
            flow.append((stack[-1], html.unescape(source[at:upto])))

    while found := TOKEN.search(source, at):
        text(found.start())
        at = found.end()
        closing, name, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3) or ""
        if not name:
            continue
        if closing:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if place:
                close(place)
            continue
        if name in ("html", "body") and any(n.tag == name for n in stack):
            continue
        ended, until = ENDS.get(name, ({"p"}, {"td", "th", "table", "button", "object"}) if name in BLOCKS else ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in until:
                break
            if stack[i].tag in ended:
                close(i)
                break
        if name in BLOCKS:
            flow.append((stack[-1], None))
        elif name == "br":
            flow.append((stack[-1], " "))
        node = _Node(name, stack[-1], _is_side(name, attributes))
        stack[-1].children.append(node)
        nodes.append(node)
        if name in RAW:
            end = re.compile(f"</{name}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in VOID and not (attributes.endswith("/>") and name not in BLOCKS):
            stack.append(node)
    text(len(source))
    return nodes, flow


def main_text(source: str | None) -> str:
    """The article of an HTML page: its blocks in page order, one a line; empty if there is none.

    Menus, page headers and footers, sidebars, notices, adverts, forms, code
    and reader comments are set aside by tag, role and name. For every other
    node the composite text density is taken: characters per tag, less where
    links hold many of them. The block whose child blocks' densities have the
    largest sum is the core of the article and kept whole. What stands beside
    the path from there up to ``body`` is kept if it is at least as dense as the
    body, a heading, or part of a line and not mostly links.
    """
    if not source:
        return ""
    nodes, flow = _parse(source)
    for node in nodes:
        if node.tag == "main" or node.tag == "article" and not node.side:
            up = node.parent
            while up is not None:
                up.side = up.side and up.tag in SIDE_TAGS
                up = up.parent
    for node in nodes[1:]:
        node.side = node.side or node.parent.side
    in_link = {id(None): False}
    for node in nodes:
        in_link[id(node)] = node.tag == "a" or in_link[id(node.parent)]
    for node, piece in flow:
        if piece and not node.side:
            size = len("".join(piece.split()))
            node.chars += size
            node.link_chars += size * in_link[id(node)]
    for node in reversed(nodes[1:]):
        if not node.side:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags + (node.tag == "a")
    live = [n for n in nodes if not n.side and n.chars]
    if not live:
        return ""
    body = next((n for n in live if n.tag == "body"), nodes[0])
    for n in live:
        links, tags = max(n.link_chars, 1), max(n.tags, 1)
        base = math.log(n.chars * links / max(n.chars - n.link_chars, 1) + body.link_chars * n.chars / body.chars + math.e)
        n.density = n.chars / tags * math.log(max(n.chars * tags / (links * max(n.link_tags, 1)), 1.0) + 1) / base
    for n in live:
        n.total = sum(c.density for c in n.children if c.tag in BLOCKS) or n.density
    core = max((n for n in live if n.tag in BLOCKS), key=lambda n: n.total)
    path = [core]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    kept, on_path = {id(path[-1])}, {id(n) for n in path}
    for n in nodes[1:]:
        if id(n.parent) in kept and not n.side:
            beside = id(n.parent) in on_path and id(n) not in on_path and n.parent is not core
            in_line = n.tag not in BLOCKS and 2 * n.link_chars <= n.chars
            if not beside or in_line or n.tag in HEADINGS or n.density >= body.density:
                kept.add(id(n))
    blocks, line = [], []
    for node, piece in [*flow, (path[-1], None)]:
        if piece is None:
            if words := "".join(line).split():
                blocks.append(" ".join(words))
            line = []
        elif id(node) in kept:
            line.append(piece)
    return "\n".join(blocks)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``, with its length ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. A NULL or empty page has an empty text. Each row stands alone; an
    empty table gives no rows.
    """
    extract = F.pandas_udf(_main_texts, "string")
    texts = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_articles(read_input(spark, tables_dir, "pages"))
