"""Extract the main text of web pages with a style tree per site.

The pages of one host are merged into a tree: elements at the same path of tag and class names are one node.
A node's importance is the entropy, over the site's pages, of what it shows and of the children that it
lays out. Branches of low importance are removed from each page, as are elements that say by name that they
hold no article text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.session import new_work_dir
from hourglass.sources.tables import table_path

#: Branches below this importance, of at most 1, are removed.
LEAST_IMPORTANCE = 0.1
#: Weight of a node's contents against its layouts, to the power of the number of layouts.
CONTENTS = 0.9
#: So many unimportant nodes travel with the job at most, 8 bytes each; more are joined to their pages.
SENT_NODES = 1_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_HREF = re.compile(r"\bhref\s*=", re.I)
#: Elements that never hold article text.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
#: Class, id and role names of menus, headers, footers, sidebars, notices, adverts, forms and comments.
_ASIDE_NAMES = re.compile(
    r"^(?:ad|ads|advert\w*|banner\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|header|masthead|footer|sidebar\w*|aside|"
    r"complementary|contentinfo|cookie\w*|consent\w*|notice\w*|alert\w*|popup|modal|newsletter|subscribe|subscription|login|search|"
    r"form|share|sharing|social|related|recommended|pagination|pager|comments?|commentlist|respond|replies|disqus\w*)$", re.I)
#: Elements within a line of text; all others begin and end a block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
#: A new one of these ends an open one of the same group, unless a container was opened in between.
_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_CONTAINERS = {"div", "ul", "ol", "dl", "table", "article", "section", "blockquote"}
#: Elements that stand for the page or its article; they are never judged as a branch.
_WHOLE = {"html", "body", "main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLANK = re.compile(r"[\x20\x09-\x0D]+")
_MASK = (1 << 63) - 1


class Block(NamedTuple):
    node: int      #: a key of ``Page.parents``
    text: str
    wording: str   #: the text outside links


class Page(NamedTuple):
    blocks: list[Block]      #: of the article, in page order
    parents: dict[int, int]  #: every node's parent, parents first
    whole: set[int]          #: nodes that are never judged


class _Open(NamedTuple):
    tag: str
    node: int
    aside: bool
    inside: bool            #: within a marked article or main part
    first: dict[str, int]   #: per tag: place in the stack of the first one opened in the same container


def _stays_open(token: re.Match) -> bool:
    """Whether a comment, script or the like has no end, so that the rest of the page belongs to it."""
    if token[0].startswith("<!--"):
        return not token[0].endswith("-->")
    return token[1] is not None and not re.search(rf"</{token[1]}\s*>\Z", token[0], re.I)


def _node(parent: int, label: str) -> int:
    return xxhash.xxh64_intdigest(label, parent) >> 1


def _squeezed(parts: list[str]) -> str:
    return _BLANK.sub(" ", html.unescape("".join(parts))).strip(" ")


def read_page(page: str, site: str = "") -> Page:
    """The blocks of a page's article and the nodes that hold them, hashes of ``site`` and their path.

    Where the page marks an article or main part, only that part counts. Headings and plain paragraphs in it have
    no node of their own but belong to the one around them, so articles that share paragraphs keep them. Text beside other elements is a node below theirs.
    """
    root = _node(0, site)
    stack = [_Open("", root, False, False, {})]
    parents, whole = {root: root}, {root}
    found: list[tuple[bool, Block]] = []
    parts: list[str] = []
    linked: set[int] = set()
    link: int | None = None
    open_tags: dict[str, int] = {}
    labels: dict[tuple[str, str], tuple[str, bool, bool]] = {}
    at = 0

    def flush() -> None:
        nonlocal link
        if parts:
            top = stack[-1]
            if not top.aside and (text := _squeezed(parts)):
                node = top.node
                if top.tag != "p" and not (top.inside and top.tag in _HEADINGS):
                    node = _node(top.node, "text")
                    parents.setdefault(node, top.node)
                found.append((top.inside, Block(node, text, _squeezed([x for k, x in enumerate(parts) if k not in linked]) if linked else text)))
            parts.clear()
            linked.clear()
        link = None

    def close(level: int) -> None:
        for gone in stack[level:]:
            open_tags[gone.tag] -= 1
        del stack[level:]

    def push(entry: _Open) -> None:
        open_tags[entry.tag] = open_tags.get(entry.tag, 0) + 1
        stack.append(entry)

    # Nothing after the last '>' can be a tag. Looking for one there would start over at every '<'.
    last, rest = page.rfind(">") + 1, None
    for token in _TOKEN.finditer(page, 0, last):
        if token.end() == last and _stays_open(token):
            rest = ""
        if token.start() > at:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if token[2]:
            if tag == "a" and link is not None:
                linked.update(range(link, len(parts)))
                link = None
            is_open = open_tags.get(tag)
            if tag not in _INLINE or is_open:
                flush()
                if is_open:
                    level = len(stack) - 1
                    while stack[level].tag != tag:
                        level -= 1
                    close(level)
            continue
        if (known := labels.get((tag, token[4]))) is None:
            names = [x for m in _NAMES.findall(token[4]) for x in "".join(m).split()] if token[4] else []
            off = tag in _ASIDE_TAGS or any(map(_ASIDE_NAMES.match, names)) or bool(token[4] and _HIDDEN.search(token[4]))
            known = labels[tag, token[4]] = ".".join([tag, *sorted(names)]), off, tag in ("article", "main") or "main" in names
        label, off, marks = known
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif off and tag not in _VOID:
                flush()
                push(stack[-1]._replace(tag=tag, aside=True))
            elif tag == "a" and _HREF.search(token[4]):
                link = len(parts)
            continue
        flush()
        if tag in _VOID:
            continue
        ended = [k for x in _ENDS.get(tag, ()) if (k := stack[-1].first.get(x, len(stack))) < len(stack) and stack[k].tag == x]
        if ended:
            close(min(ended))
        top = stack[-1]
        off = top.aside or off or (tag == "header" and not top.inside)
        node = top.node
        if not off and not (top.inside and (tag in _HEADINGS or label == "p")):
            node = _node(top.node, label)
            parents.setdefault(node, top.node)
            if tag in _WHOLE:
                whole.add(node)
        first = top.first
        k = first.get(tag, len(stack))
        if k >= len(stack) or stack[k].tag != tag:
            first[tag] = len(stack)
        push(_Open(tag, node, off, top.inside or marks, {} if tag in _CONTAINERS else first))
    parts.append(page[at:].partition("<!--")[0] if rest is None else rest)
    flush()
    marked = any(inside for inside, _ in found)
    return Page([block for inside, block in found if inside or not marked], parents, whole)


def branches(page: Page) -> dict[int, tuple[int, int]]:
    """(contents, layout) of each judged node that shows something, as hashes.

    Contents are the texts of the whole branch outside links, or in them if there are no others: a heading over
    changing links shows the same on every page. The layout is the set of children.
    """
    words, texts, layout = {}, {}, {}
    for block in page.blocks:
        texts[block.node] = texts.get(block.node, 0) + _node(1, block.text)
        if block.wording:
            words[block.node] = words.get(block.node, 0) + _node(1, block.wording)
    for node, parent in reversed(page.parents.items()):
        if node in texts and node != parent:
            texts[parent] = texts.get(parent, 0) + texts[node]
            layout[parent] = layout.get(parent, 0) + node
            if node in words:
                words[parent] = words.get(parent, 0) + words[node]
    return {node: (words.get(node, text) & _MASK, layout.get(node, 0) & _MASK) for node, text in texts.items() if node not in page.whole}


def _shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What every node of every page shows; ``page`` is a hash of all that the page shows."""
    for batch in batches:
        seen = set()
        for host, page in zip(batch.column("_host").to_pylist(), batch.column("html").to_pylist()):
            read = read_page(page or "", host)
            whole = _node(2, "\n".join(x.text for x in read.blocks))
            for node, (contents, layout) in branches(read).items():
                seen.add((whole, node, False, contents))
                if layout:
                    seen.add((whole, node, True, layout))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*seen)], ["page", "node", "is_layout", "value"])


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(node): the nodes of all sites that are much the same on all their pages.

    Importance is the entropy of the contents over its largest value, weighed against that of the layouts. A node
    of a single page has importance 1. Pages that show the same count once, so a page with many copies keeps its text.
    """
    values = (pages.select("_host", "html").mapInArrow(_shown, "page long, node long, is_layout boolean, value long")
              .groupBy("node", "is_layout", "value").agg(F.count_distinct("page").alias("n")))
    only = lambda layout, x: F.coalesce(F.sum(F.when(F.col("is_layout") == layout, x)), F.lit(0))
    nodes = values.groupBy("node").agg(*[only(layout, x).alias(name) for layout, x, name in (
        (False, F.col("n"), "pages"), (False, F.col("n") * F.log("n"), "same"),
        (True, F.col("n"), "laid_out"), (True, F.col("n") * F.log("n"), "same_layout"), (True, F.lit(1), "layouts"))])
    # Entropy over its largest value: (log N - sum(n log n) / N) / log N.
    entropy = lambda total, same: F.when(F.col(total) > 1, 1 - F.col(same) / F.col(total) / F.log(total)).otherwise(0.0)
    contents = F.pow(F.lit(CONTENTS), F.col("layouts"))
    importance = contents * entropy("pages", "same") + (1 - contents) * entropy("laid_out", "same_layout")
    return nodes.where((F.col("pages") > 1) & (importance < LEAST_IMPORTANCE)).select("node")


def _text_without(page: Page, off: set[int]) -> str:
    gone = {}
    for node, parent in page.parents.items():
        gone[node] = node in off or gone.get(parent, False)
    return "\n".join(block.text for block in page.blocks if not gone[block.node])


def _nodes_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, node) for key, host, page in zip(*(batch.column(x).to_pylist() for x in ("_key", "_host", "html")))
                for node in read_page(page or "", host).parents]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["_of", "node"])


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` (url, html) with ``text`` and ``n_chars``.

    Blocks are joined by line feeds, white space within a block is one space. A null or empty page has
    an empty text; pages without a url form one site. Columns of the input named text or n_chars are
    replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("text", "n_chars", "_host", "_off")
    hosted = pages.withColumn("_host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit("")))
    folder = new_work_dir(spark, "page-nodes")
    unimportant_nodes(hosted).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    if nodes.count() <= SENT_NODES:
        sent = np.sort(nodes.toArrow()["node"].to_numpy())
        hosted = hosted.withColumn("_off", F.lit(None).cast("array<long>"))
    else:
        sent = np.empty(0, np.int64)
        hosted = hosted.withColumn("_key", F.xxhash64("_host", "html"))
        off = (hosted.select("_key", "_host", "html").mapInArrow(_nodes_of_pages, "_of long, node long").distinct()
               .join(nodes, "node").groupBy("_of").agg(F.collect_list("node").alias("_off")))
        hosted = hosted.join(off, hosted["_key"] == off["_of"], "left").drop("_key", "_of")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, page, off in zip(*(batch.column(x).to_pylist() for x in ("_host", "html", "_off"))):
                read = read_page(page or "", host)
                if len(sent):
                    own = np.fromiter(read.parents, np.int64, len(read.parents))
                    off = own[sent[np.minimum(np.searchsorted(sent, own), len(sent) - 1)] == own].tolist()
                texts.append(_text_without(read, set(off or ())))
            kept = [x for x in batch.schema.names if x not in ("_host", "_off")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in kept), pa.array(texts, pa.string()), pa.array(np.array([len(x) for x in texts], np.int64))],
                [*kept, "text", "n_chars"])

    return hosted.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")).drop("html")
