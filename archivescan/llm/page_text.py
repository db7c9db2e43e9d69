"""Main text of web pages by wrapper induction over the pages of a host.

A page becomes a small tree: its containers (sections, lists, tables) are the
nodes, neighbours of one kind count as one node, and each node holds its text
blocks. Every page is aligned with one reference page of its host by simple
tree matching, which gives its nodes the same slot numbers as on other pages.
A text that fills the same slot on most different pages of a host belongs to the template;
slots whose text varies are content.

Menus, adverts and footers can vary as well, so slots that their element or
class names as such are left out. A name that only mentions them decides nothing. If a page marks its article, only text in it can be
content; what the host repeats in most of its different articles is template there too.

Null, empty and text-free pages give an empty string. Repeated rows and ids keep
a row each; pages without a valid address are treated as one host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.word_encoder import text_slices
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table figure details".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption caption summary address hr".split())
SPACES = frozenset(["br", "img", "wbr"])
# Elements whose content is never shown; they don't end the paragraph around them.
UNSEEN_TAGS = frozenset(["script", "style", "title"])
# Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("head nav footer aside form noscript template button select textarea svg iframe object "
                             "dialog menu".split())
# Words in a class, id or role that name menus, notices, adverts, forms and reader comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup login share sharing social related "
    "recommended recommendations comment comments disqus reply replies sidebar widget menu nav navbar navigation "
    "breadcrumb breadcrumbs footer copyright pagination pager toolbar search complementary contentinfo".split())
# These frame the whole page outside an article, but hold the title inside one.
HEADER_NAMES = frozenset(["header", "masthead", "banner"])
# Words that go with the others in one name, as in comment-list, and don't change what it stands for.
PART_NAMES = frozenset("area bar block body box button buttons container form icons inner item items link links list panel posts "
                       "reader section site top bottom left right user widgets wrap wrapper".split())
# A container with one of these names holds content, whatever its other names say.
CONTENT_NAMES = frozenset("article content entry post story".split())
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset(["main", "articlebody"])
DEEPEST = 60
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# References and templates of all hosts up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


@lru_cache(10_000)
def names_boilerplate(named: str, in_article: bool) -> bool:
    """Whether one of the names in a class, id or role stands for boilerplate as a whole.

    ``comment-list`` does; ``comments-open`` and ``with-sidebar`` only mention it.
    """
    boilerplate = BOILERPLATE_NAMES if in_article else BOILERPLATE_NAMES | HEADER_NAMES
    names = [{word.lower() for word in NAME.findall(name)} for name in named.split()]
    return (not any(words and words <= CONTENT_NAMES for words in names)
            and any(words & boilerplate and words <= boilerplate | PART_NAMES for words in names))


class Node:
    """A container: its label, text blocks in page order and child containers."""

    __slots__ = ("label", "children", "slot", "article")

    def __init__(self, label: str, article: bool):
        self.label, self.article, self.children, self.slot = label, article, [], -1


class PageTree(HTMLParser):
    """Builds the container tree of a page and the list of its ``(node, text)`` blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("page", False)
        self.open = [("page", self.root)]  # element and node, None inside boilerplate
        self.blocks: list[tuple[Node, str]] = []
        self.words: list[str] = []
        self.unseen = False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append((self.open[-1][1], text))
            self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.unseen = tag in UNSEEN_TAGS
        if tag in SPACES:
            self.words.append(" ")
        elif tag in CONTAINERS or tag in BOILERPLATE_TAGS:
            self._end_block()
            if tag == "body":
                del self.open[1:]
            self._open(tag, dict(attrs))
        elif tag in BLOCKS:
            self._end_block()

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self.open[-1][1]
        if parent is None:
            self.open.append((tag, None))
            return
        named = " ".join(attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")) if attrs else ""
        marks = tag in ARTICLE_TAGS or (attrs.get("itemprop") or attrs.get("role") or "").lower() in ARTICLE_NAMES
        article = parent.article or marks
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")
        framing = not parent.article and tag == "header"
        # Names don't count on what marks the article; an article inside another one is often a reader's comment.
        by_name = tag != "body" and (parent.article or not marks) and names_boilerplate(named, parent.article)
        if tag in BOILERPLATE_TAGS or hidden or framing or by_name:
            self.open.append((tag, None))
            return
        # Numbers in names, and all names of articles, differ from page to page.
        label = f"{tag} {named.split()[0].rstrip('0123456789')}" if named.strip() and tag not in ARTICLE_TAGS else tag
        if len(self.open) > DEEPEST:
            node = parent
        elif parent.children and parent.children[-1].label == label:
            node = parent.children[-1]
        else:
            node = Node(label, article)
            parent.children.append(node)
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        self.unseen = False
        if tag in BLOCKS:
            self._end_block()
        elif tag in CONTAINERS or tag in BOILERPLATE_TAGS:
            self._end_block()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None and not self.unseen:
            self.words.append(data)


def number_slots(node: Node, after: int = 0) -> int:
    """Give the nodes of a reference page their slot numbers."""
    node.slot = after
    for child in node.children:
        after = number_slots(child, after + 1)
    return after


def match_trees(reference: Node, page: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-keeping alignment of two trees with equal labels, as node pairs."""
    if reference.label != page.label:
        return 0, []
    above = [(0, [])] * (len(page.children) + 1)
    for ours in reference.children:
        row = [(0, [])]
        for j, theirs in enumerate(page.children):
            size, pairs = match_trees(ours, theirs)
            best = max(row[j], above[j + 1], key=lambda found: found[0])
            if size and above[j][0] + size > best[0]:
                best = above[j][0] + size, above[j][1] + pairs
            row.append(best)
        above = row
    return above[-1][0] + 1, [(reference, page), *above[-1][1]]


def page_blocks(html: str | None, reference: Node | None) -> list[dict]:
    """``slot, text`` of the text blocks of a page, only those in its article if it marks one. Blocks without a slot have -1."""
    page = PageTree(html or "")
    if reference is not None:
        for ours, theirs in match_trees(reference, page.root)[1]:
            theirs.slot = ours.slot
    marked = any(node is not None and node.article for node, _ in page.blocks)
    return [{"slot": node.slot, "text": text} for node, text in page.blocks if node is not None and (node.article or not marked)]


def _small(table: DataFrame, size: str) -> DataFrame:
    """Broadcast a staged table if the sizes in column ``size`` allow it."""
    total = table.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def extract_page_text(pages: DataFrame, url: str = "url", html: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      least_pages: int = 5, template_share: float = 0.5) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text with a line for each block.

    A text is template if at least ``least_pages`` different pages of a host, and more than
    ``template_share`` of them, hold it in the same slot. Pages with the same blocks count as one.
    """
    ensure_workers(pages.sparkSession)
    rows = pages.select(*(F.col(name).alias(f"_{name}") for name in keep), F.col(html).alias("html"),
                        F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit("")).alias("host"))
    # The reference is the page with the smallest digest, whatever the partitions.
    digest = F.xxhash64("html")
    chosen = rows.filter("html is not null").groupBy("host").agg(F.min(digest).alias("digest"))
    references = stage(rows.select("host", "html", digest.alias("digest")).join(chosen, ["host", "digest"], "left_semi")
                       .groupBy("host").agg(F.min("html").alias("reference"))
                       .withColumn("size", F.octet_length("reference")), "page-references")
    others = [field for field in rows.schema if field.name.startswith("_") or field.name == "host"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str | None, Node | None] = {None: None}
        for batch in batches:
            for part in text_slices(batch, "html"):
                blocks = []
                for page, reference in zip(part.column("html").to_pylist(), part.column("reference").to_pylist()):
                    if reference not in trees:
                        if len(trees) > 1_000:
                            trees = {None: None}
                        trees[reference] = PageTree(reference).root
                        number_slots(trees[reference])
                    blocks.append(page_blocks(page, trees[reference]))
                kind = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())]))
                yield pa.RecordBatch.from_arrays([*(part.column(field.name) for field in others), pa.array(blocks, kind)],
                                                 [*(field.name for field in others), "blocks"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others)
    aligned = stage(rows.join(_small(references, "size").drop("size"), "host", "left")
                    .mapInArrow(align, f"{fields}, blocks array<struct<slot: int, text: string>>"), "page-blocks")

    slotted = F.filter("blocks", lambda block: block["slot"] >= 0)
    texts = F.array_distinct(F.transform(slotted, lambda block: F.xxhash64(block["slot"], block["text"])))
    # Copies of a page count once, or an article that fills a host would be its template.
    contents = stage(aligned.filter(F.size(slotted) > 0).select("host", F.xxhash64(slotted).alias("content"), texts.alias("entries"))
                     .dropDuplicates(["host", "content"]), "page-contents")
    host_pages = contents.groupBy("host").agg(F.count("*").alias("pages"))
    templates = stage(contents.select("host", F.explode("entries").alias("entry")).groupBy("host", "entry").count()
                      .filter(F.col("count") >= least_pages).join(host_pages, "host")
                      .filter(F.col("count") > F.col("pages") * template_share)
                      .groupBy("host").agg(F.collect_set("entry").alias("template"))
                      .withColumn("size", F.size("template") * 8), "page-templates")
    content = F.filter("blocks", lambda block: (block["slot"] < 0) | F.col("template").isNull()
                       | ~F.array_contains(F.col("template"), F.xxhash64(block["slot"], block["text"])))
    return (aligned.join(_small(templates, "size").drop("size"), "host", "left")
            .select(*(F.col(f"_{name}").alias(name) for name in keep),
                    F.array_join(F.transform(content, lambda block: block["text"]), "\n").alias("text")))


def main_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = extract_page_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
