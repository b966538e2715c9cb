"""Main text of web pages, with the help of all pages of the same site.

Pages of one host share a layout. Merging their trees shows, for each node, how
much its content and its presentation, the sequence of its children's tags,
vary from page to page: articles differ, menus and notices repeat. Elements and
runs of text are nodes by their place in the tree, and branches are nodes by
their names, wherever they stand. A node with little entropy of both kinds over
the site is removed from every page. So is what the markup calls something other
than the article, unless that would leave no article: a name counts as a whole, a
part of a name only where most of the text is links, and a form only if it does
not hold most of the page. Two passes over the pages: the first gathers
short digests of each node, the second extracts the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.rows import map_texts
from seismart.llm.url_filter import host_of
from seismart.session import broadcast_if_at_most, materialize

#: A node is judged by its site if so many different pages have it, and goes below this entropy (0: same everywhere, 1: always new).
LEAST_PAGES, LEAST_IMPORTANCE = 8, 0.2
BROADCAST_NODES = 200_000

#: Elements that form branches; all others belong to the branch around them.
BRANCHES = frozenset("body div section article main aside nav header footer form dialog menu figure table".split())
MAIN = frozenset(["article", "main"])
#: Elements that are never part of an article, and names in class, id or role that say the same of a part of a page.
NOISE_TAGS = frozenset("head nav footer aside menu dialog button select textarea iframe object svg noscript template".split())
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus"
    " footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Elements whose names count; those of others mark places in a text.
NAMED = (BRANCHES | frozenset("ul ol dl fieldset".split())) - {"body"}
#: Their content is no markup.
RAW = frozenset(["script", "style", "textarea", "title", "xmp"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr td th".split()
)
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav"
    " ol p pre section table ul".split()
)

#: A quoted value may hold a ">"; if its quotes do not match up, the tag ends at the next one.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)(?:((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)|([^>]*))>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT = re.compile(r"[^a-z0-9]+")


class Tree:
    """A page's block elements and runs of text outside noise; a node's number is larger than its parent's, the root is 0."""

    def __init__(self) -> None:
        self.parents, self.places = [0], [0]
        self.children: list[list[str]] = [[]]

    def add(self, parent: int, tag: str) -> int:
        self.parents.append(parent)
        self.places.append(len(self.children[parent]))
        self.children[parent].append(tag)
        self.children.append([])
        return len(self.parents) - 1

    def digests(self) -> tuple[list[int], list[int]]:
        """For each node a digest of its place, equal on pages that agree on the way to it, and one of its children's tags."""
        styles = [_digest(" ".join(tags)) for tags in self.children]
        keys = [0]
        for parent, place in zip(self.parents[1:], self.places[1:]):
            keys.append(_digest(f"{keys[parent]} {styles[parent]} {place}"))
        return keys, styles


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries: its branch, whether it lies in an article, its node in the tree.

    ``doubts`` are the numbers of the elements around it that may be something
    other than the article, and ``linked`` is how much of the text is links.
    """

    branch: str
    in_main: bool
    doubts: tuple[int, ...]
    node: int
    text: str
    linked: int


@dataclass(frozen=True)
class Doubt:
    """An element that may be something other than the article, by its whole name, a part of its name, or as a form."""

    reason: str
    in_main: bool


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""


def _doubt(tag: str, names: str, in_main: bool) -> Doubt | None:
    if tag == "form":
        return Doubt("form", in_main)
    if not names or tag not in NAMED or tag in MAIN and not in_main:
        return None
    if not NOISE_WORDS.isdisjoint(names.split()):
        return Doubt("name", in_main)
    return None if NOISE_WORDS.isdisjoint(_SPLIT.split(names)) else Doubt("part", in_main)


def blocks(page: str | None, tree: Tree, doubts: list[Doubt]) -> Iterator[Block]:
    """The page's text blocks in order, white space reduced to single spaces; unclosed and stray tags are tolerated.

    The page's nodes are added to ``tree`` and its doubtful elements to
    ``doubts``; both are whole after the last block. Elements that are never part
    of an article are left out.
    """
    page = page or ""
    #: Open elements as (tag, branch, in_main, noise, node, doubts, in_link).
    stack: list[tuple[str, str, bool, bool, int, tuple[int, ...], bool]] = [("", "", False, False, 0, (), False)]
    pieces: list[str] = []
    at = linked = 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        _, branch, in_main, noise, node, around, _ = stack[-1]
        if not noise and (text := " ".join(html.unescape("".join(pieces)).split())):
            yield Block(branch, in_main, around, tree.add(node, "#text"), text, min(linked, len(text)))
        pieces.clear()
        linked = 0

    while match := _TAG.search(page, at):
        pieces.append(page[at : match.start()])
        if stack[-1][6]:
            linked += match.start() - at
        at = match.end()
        closing, tag, attributes, broken = match.groups()
        if tag is None:
            continue
        tag, attributes = tag.lower(), attributes or broken or ""
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in ("td", "th"):
            pieces.append(" ")
        if tag not in INLINE:
            yield from finished()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if stack[-1][1:6] != stack[depth - 1][1:6]:
                    yield from finished()
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag in ENDS_PARAGRAPH:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == "p" or stack[i][0] in BRANCHES), 0)
            if stack[depth][0] == "p":
                del stack[depth:]
        if tag in VOID or attributes.endswith("/"):
            continue
        _, branch, in_main, noise, node, around, in_link = stack[-1]
        names = _names(attributes)
        noise = noise or tag in NOISE_TAGS or tag in RAW or tag == "header" and not in_main
        if noise and not stack[-1][3]:
            yield from finished()
        if not noise and (doubt := _doubt(tag, names, in_main)):
            around = (*around, len(doubts))
            doubts.append(doubt)
        if tag in BRANCHES:
            branch = f"{branch}/{tag}{'.' if names else ''}{names}"
        if not noise and tag not in INLINE:
            node = tree.add(node, tag)
        stack.append((tag, branch, in_main or tag in MAIN, noise, node, around, in_link or tag == "a"))
    pieces.append(page[at:])
    yield from finished()


def _of_page(page: str | None, tree: Tree) -> list[Block]:
    """Blocks that may be main text by their markup: if the page has an article, only what lies in it.

    An article counts even if something around it has a name that speaks against it.
    """
    doubts: list[Doubt] = []
    found = list(blocks(page, tree, doubts))
    lengths, links = [0] * len(doubts), [0] * len(doubts)
    for block in found:
        for n in block.doubts:
            lengths[n] += len(block.text)
            links[n] += block.linked
    total = sum(len(b.text) for b in found)
    holds = {"name": lambda n: True, "part": lambda n: 2 * links[n] > lengths[n], "form": lambda n: doubts[n].in_main or 2 * lengths[n] <= total}
    noise = {n for n, doubt in enumerate(doubts) if holds[doubt.reason](n)}
    clean = [b for b in found if noise.isdisjoint(b.doubts)]
    return (
        [b for b in clean if b.in_main]
        or [b for b in found if b.in_main and not any(n in noise and doubts[n].in_main for n in b.doubts)]
        or clean
    )


def main_text(page: str | None, removed: frozenset[int] | set[int] = frozenset()) -> str:
    """The page's main text, one line a block, without the nodes in ``removed``."""
    tree = Tree()
    found = _of_page(page, tree)
    if removed:
        gone: list[bool] = []
        for key, parent in zip(tree.digests()[0], tree.parents):
            gone.append(key in removed or bool(gone) and gone[parent])
        found = [b for b in found if not gone[b.node] and _digest(b.branch) not in removed]
    return "\n".join(b.text for b in found)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _node_digests(page: str | None) -> list[dict[str, int]]:
    """For each node that may be main text, digests of its place, its parent's, its children's tags, its text and all the page says.

    Branches are listed by their names too, without a parent and children.
    """
    tree = Tree()
    found = _of_page(page, tree)
    whole = _digest("\n".join(b.text for b in found))
    branches: dict[str, list[str]] = {}
    texts: dict[int, list[str]] = {}
    for block in found:
        branches.setdefault(block.branch, []).append(block.text)
        texts[block.node] = [block.text]
    keys, styles = tree.digests()
    rows = [{"node": _digest(b), "parent": 0, "style": 0, "content": _digest("\n".join(t)), "page": whole} for b, t in branches.items()]
    said: dict[int, list[str]] = {}
    for node in range(len(keys) - 1, 0, -1):  # children before their parents
        if own := texts.get(node) or said.pop(node, None):
            content = _digest("\n".join(own))
            said.setdefault(tree.parents[node], []).append(str(content))
            rows.append({"node": keys[node], "parent": keys[tree.parents[node]], "style": styles[node], "content": content, "page": whole})
    return rows


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(host, node) of the nodes that look and say the same on most pages of their site; ``pages`` is (host, text).

    Copies of a page count once. The importance of a node is the entropy of
    its contents or of its presentations over the pages that have it, whichever
    is larger, as a share of the highest possible. Of nodes within each other
    only the outermost is returned.
    """
    names = ["node", "parent", "style", "content", "page"]

    def per_task():
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
        return lambda texts: {"nodes": pa.array([_node_digests(t) for t in texts], kind)}

    digests = map_texts(pages, f"nodes array<struct<{','.join(f'{n}:bigint' for n in names)}>>", per_task)
    each = digests.select("host", F.inline("nodes")).distinct()
    seen = each.select("host", "node", "parent", F.posexplode(F.array("content", "style")).alias("kind", "value"))
    values = seen.groupBy("host", "node", "parent", "kind", "value").agg(F.count("*").alias("n"))
    kinds = values.groupBy("host", "node", "parent", "kind").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
    # -sum(n/N log(n/N)) / log N = 1 - sum(n log n) / (N log N)
    importance = 1 - F.col("repeated") / (F.col("pages") * F.log("pages"))
    nodes = kinds.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "node", "parent").agg(F.max(importance).alias("importance"))
    found = materialize(nodes.where(F.col("importance") < LEAST_IMPORTANCE).select("host", "node", "parent"))
    outer = found.select("host", F.col("node").alias("parent"))
    return found.join(outer, ["host", "parent"], "left_anti").select("host", "node")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, url, text) for each row of ``pages``; text is empty where there is none, also for null pages.

    Pages without a valid URL form a site of their own.
    """
    host: Column = host_of(F.col(url_col))
    removed = materialize(unimportant_nodes(pages.select(host.alias("host"), F.col(html_col).alias("text"))))
    by_host = removed.groupBy("host").agg(F.collect_list("node").alias("removed"))
    by_host = broadcast_if_at_most(by_host, removed.count(), BROADCAST_NODES)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    rows = rows.join(by_host, "host", "left").select("id", "url", F.struct("html", "removed").alias("text"))

    def per_task():
        return lambda pages: {"text_found": pa.array([main_text(p["html"], set(p["removed"] or ())) for p in pages], pa.string())}

    return map_texts(rows, "text_found string", per_task).withColumnRenamed("text_found", "text")
