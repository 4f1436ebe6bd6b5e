"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Over all pages of a host, each text is
counted together with the elements that lead to it: what nearly every page
repeats at the same place is template, what varies is content.  The element
around all of a page's varying text is its wrapper, so each layout of a host
has its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from hashlib import blake2b
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, saved, text_of

# A text belongs to the template if this share of a host's pages repeat it; a few odd pages may lack it.
REPEATED_SHARE = 0.9
MAX_BROADCAST_HOSTS = 200_000
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>(?:.*?</\1\s*>|.*)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*(?:>|$)|<[!?][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Elements that only format text; they start no block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same kind closes.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
ASIDE_ELEMENTS = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsor sponsored subscribe".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dd dt".split())


class Node:
    """An element with its names (class, id and role) and its child elements and texts in order."""

    __slots__ = ("tag", "names", "parts")

    def __init__(self, tag: str, names: str = "") -> None:
        self.tag, self.names, self.parts = tag, names, []

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    @property
    def step(self) -> str:
        return f"{self.tag} {self.names}"

    @property
    def aside(self) -> bool:
        return self.tag in ASIDE_ELEMENTS or bool(self.names and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", self.names)))


def parse(html: str) -> Node:
    """The tree of block elements; unclosed and stray tags are tolerated."""
    root = Node("html")
    stack, at = [root], 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    for token in TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].parts.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        names = NAMES.findall(token[4]) if tag and not token[2] and token[4] else ()
        names = " ".join("".join(n) for n in names).lower()
        if tag in ("br", "hr"):
            stack[-1].parts.append(" ")
        elif not tag or tag in VOID or tag in ("html", "body") or (tag in INLINE and not token[2] and not names):
            continue
        elif token[2]:
            close((tag,))
        else:
            if tag in CLOSES_PARAGRAPH:
                close(("p",), ("div", "article", "section", "td", "li"))
            if tag in SELF_CLOSING:
                close(SELF_CLOSING[tag], ("ul", "ol", "dl", "table"))
            node = Node(tag, names)
            stack[-1].parts.append(node)
            stack.append(node)
    stack[-1].parts.append(html[at:])
    return root


def blocks(node: Node, template: frozenset[str] = frozenset()) -> list[str]:
    """Texts of the blocks below ``node`` in page order, without asides and template texts."""
    found: list[str] = []
    open_text: list[str] = []

    def flush(tag: str) -> None:
        text = " ".join(unescape("".join(open_text)).split())
        open_text.clear()
        if text and (tag in PROSE or text not in template):
            found.append(text)

    # An explicit stack: pages may nest more deeply than Python may recurse.
    work: list[tuple[Node, int]] = [(node, 0)]
    while work:
        own, at = work.pop()
        if at == len(own.parts):
            if own.tag not in INLINE:
                flush(own.tag)
            continue
        work.append((own, at + 1))
        part = own.parts[at]
        if isinstance(part, str):
            open_text.append(part)
        elif not part.aside:
            if part.tag not in INLINE:
                flush(own.tag)
            work.append((part, 0))
    flush(node.tag)
    return found


def own_text(node: Node) -> str:
    """The text that an element holds itself, outside its child elements."""
    return " ".join(unescape("".join(p for p in node.parts if isinstance(p, str))).split())


def standing_texts(tree: Node) -> list[tuple[Node, int]]:
    """Elements outside asides that hold text of their own, each with a key of the text and the steps to it."""

    def digest(*parts: bytes) -> bytes:
        return blake2b(b"\0".join(parts), digest_size=8).digest()

    found, work = [], [(tree, b"")]
    while work:
        node, above = work.pop()
        place = digest(above, node.step.encode())
        if text := own_text(node):
            found.append((node, int.from_bytes(digest(place, text.encode()), "little", signed=True)))
        work.extend((c, place) for c in node.children if not c.aside)
    return found


def wrapper(tree: Node, repeated: Set[int], n_pages: int) -> tuple[list[str], frozenset[str]]:
    """The path to a page's content, and template texts inside it, given the keys that its host's ``n_pages`` repeat."""
    known = [node for node, key in standing_texts(tree) if key in repeated]
    # Two pages may share a text by chance, so theirs only guide the path.
    template = frozenset(own_text(node) for node in known if node.tag not in PROSE and n_pages > 2)
    return content_path(tree, {id(node) for node in known}), template


def induce(pages: list[str]) -> tuple[list[str], list[str]]:
    """One wrapper for all of a few pages at hand: the path to their content, and the template texts inside it."""
    trees = [parse(p) for p in dict.fromkeys(pages)]
    counts = Counter(key for tree in trees for key in {key for _, key in standing_texts(tree)})
    repeated = {key for key, n in counts.items() if n >= max(2, REPEATED_SHARE * len(trees))}
    paths, templates = zip(*(wrapper(tree, repeated, len(trees)) for tree in trees), strict=True)
    path = [steps[0] for steps in takewhile(lambda x: len(set(x)) == 1, zip(*paths, strict=False))]
    return path, sorted(frozenset().union(*templates))


def content_path(tree: Node, repeated: Set[int] = frozenset()) -> list[str]:
    """Steps to the lowest elements that hold all varying text outside asides, down to an article or main element.

    ``repeated`` holds the ``id`` of every element whose own text belongs to the template.
    """
    order = [tree]
    for node in order:
        order.extend(c for c in node.children if not c.aside)
    varying: dict[int, int] = {}
    for node in reversed(order):
        own = 0 if id(node) in repeated else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        varying[id(node)] = own + sum(varying.get(id(c), 0) for c in node.children)
    nodes, path, size = [tree], [], varying[id(tree)]
    while size and not any(n.tag in ("article", "main") for n in nodes):
        inside: dict[str, list[Node]] = {}
        for child in (c for n in nodes for c in n.children if c.tag not in PROSE and not c.aside):
            inside.setdefault(child.step, []).append(child)
        step = next((s for s, own in inside.items() if sum(varying[id(c)] for c in own) == size), None)
        if step is None:
            break
        nodes = inside[step]
        path.append(step)
    return path


def reached(tree: Node, path: list[str]) -> list[Node]:
    """All elements that the steps of ``path`` lead to, in page order."""
    nodes = [tree]
    for step in path:
        nodes = [c for n in nodes for c in n.children if c.step == step]
    return nodes


def article(tree: Node, path: list[str], template: frozenset[str]) -> str:
    """The text at ``path`` without template texts; a page without that element uses its own."""
    nodes = reached(tree, path) or reached(tree, content_path(tree))
    return "\n\n".join(text for node in nodes for text in blocks(node, template))


def extract(html: str, path: list[str], template: frozenset[str]) -> str:
    """A page's main text by a wrapper that :func:`induce` learned."""
    return article(parse(html), path, template)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page without what surrounds it.

    Returns one row per input row: the id, the url, ``text`` (blocks in page
    order, separated by an empty line) and ``n_chars``.  Null and empty pages
    give an empty text.  Pages whose url has no host count as one host's.
    Sentences that articles of a host share stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_of(html_col).alias("html"), host.alias("host")
    )
    # Copies of a page count once, or all of their text would seem to be template.
    filled = rows.where("html != ''").select("host", F.xxhash64("html").alias("page"), "html")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({key for _, key in standing_texts(parse(h))}) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("page"), pa.array(found, pa.list_(pa.int64()))], names=["host", "page", "keys"]
            )

    sizes = saved(filled.groupBy("host").agg(F.count_distinct("page").alias("n_pages")), "host-pages")
    standing = filled.mapInArrow(keys, "host string, page long, keys array<long>").select("host", "page", F.explode("keys").alias("key"))
    counts = standing.groupBy("host", "key").agg(F.count_distinct("page").alias("n")).where("n > 1")
    templates = saved(
        counts.join(broadcast_up_to(sizes, MAX_BROADCAST_HOSTS), "host")
        .where(F.col("n") >= REPEATED_SHARE * F.col("n_pages"))
        .groupBy("host", "n_pages")
        .agg(F.collect_list("key").alias("repeated")),
        "templates",
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, repeated, n_pages in zip(*(batch.column(c).to_pylist() for c in ("html", "repeated", "n_pages")), strict=True):
                tree = parse(html)
                texts.append(article(tree, *wrapper(tree, frozenset(repeated or ()), n_pages or 1)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(broadcast_up_to(templates, MAX_BROADCAST_HOSTS), "host", "left")
        .select("id", "url", "html", "repeated", "n_pages")
        .mapInArrow(apply, f"id {kind}, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
    )
