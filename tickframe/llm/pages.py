"""Main text of web pages with the help of a style tree for each site.

The pages of a host are merged into one tree of element paths. A path's
importance is the larger of two entropies over the host's pages: that of its
presentation (the elements below it) and that of its content (their text). A
branch that looks and reads alike on page after page has little of either and
is removed from every page: menus, footers, notices, whatever their elements are
called. Copies of a page count once, since they say nothing about what a site
repeats.

Some furniture differs from page to page, such as readers' comments or related
links, and some sites have too few pages to compare. There the kind or the name
of an element is taken as a hint, unless the element holds the main text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import map_batches, stored
from tickframe.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var".split())
#: Elements whose text isn't part of what a page shows as text.
UNSEEN = frozenset("head script style noscript template iframe object svg button select textarea".split())
#: Elements that never hold a page's main text.
FURNITURE = frozenset("nav footer aside dialog menu".split())
#: Words in a class, id or role that hint at furniture.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header masthead menu nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: How the class, id or role of readers' comments begins; these can be longer than the text they are on.
COMMENTS = regex.compile(r"(?:^|\s)(?:comments?|disqus)(?![a-z])")
CENTRAL = frozenset(("article", "main"))
#: Elements of running text, which a site may repeat without their being furniture.
PROSE = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dt dd li ol ul dl table tbody thead tr td th".split())
#: What a new element of this kind ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}

#: Characters of all hosts' branch lists up to which they are sent to every task, and the parts of a host beyond.
BROADCAST_CHARS, PARTS = 20_000_000, 64

#: A block's path, its text, and how much of that is outside links.
Block = tuple[tuple[str, ...], str, int]


class Marked:
    """An element whose name or kind hints at furniture; whether it is shows when the whole page is read."""

    __slots__ = ("around", "comments", "central", "furniture", "kept", "prose")

    def __init__(self, around: Marked | None = None, comments: bool = False, central: bool = False, furniture: bool = False) -> None:
        self.around, self.comments, self.central, self.furniture = around, comments, central, furniture
        self.kept, self.prose = around is None, 0

    def keep(self) -> None:
        """This element and those around it are no furniture."""
        while not self.kept:
            self.kept, self = True, self.around


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text in page order: ``whole_blocks`` are all, ``kept_blocks`` those outside furniture.

    A path names the open block elements from the outside in, each with its
    first class.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Marked()
        self.open: list[tuple[str, str, Marked | None]] = []  # tag, name in paths, innermost marked element (None where nothing is seen)
        self.link = False
        self.parts: list[tuple[str, Marked, int]] = []
        self.blocks: list[tuple[tuple[str, ...], list[tuple[str, Marked, int]]]] = []
        self.marked: list[Marked] = []
        self.articles: list[Marked] = []  # the innermost marked element of each article
        self.titles: list[bool] = []  # for each h1, whether it is in an article or main element

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append((tuple(name for _, name, _ in self.open), self.parts))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join([v or "" for k, v in attrs if k in ("class", "id", "role")]).lower() if attrs else ""
        hints = MARKS.intersection(regex.split(r"[^a-z]+", named)) if named else ()
        if tag == "br":
            self.parts.append((" ", self.page, 0))
        elif tag == "a":
            self.link = any(k == "href" for k, _ in attrs)
        if tag in VOID or (tag in INLINE and not hints):
            return
        if tag not in INLINE:
            self.end_block()
            self._close({"p"} | ENDS.get(tag, set()))
        inner = self.open[-1][2] if self.open else self.page
        if tag in UNSEEN:
            inner = None
        elif inner and tag in FURNITURE:
            inner = inner if inner.furniture else Marked(inner, furniture=True)
        elif inner and not inner.furniture and (hints or tag in ("form", "header", "h1", "article", "main")):
            inner = self._judge(tag, named, hints, inner)
        style = next((v or "" for k, v in attrs if k == "class"), "").split()[:1]
        self.open.append((tag, ".".join([tag, *style]), inner))

    def _judge(self, tag: str, named: str, hints: Iterable[str], inner: Marked) -> Marked:
        """The innermost marked element inside a new element, which may be that itself."""
        central = any(t in CENTRAL for t, _, _ in self.open)
        if central:  # a header in there heads the text
            hints = {*hints} - {"header"}
        if (hints and tag not in ("html", "body")) or tag == "form" or (tag == "header" and not central):
            inner = Marked(inner, inner.comments or bool(COMMENTS.search(named)), central or tag in CENTRAL)
            self.marked.append(inner)
        if tag in ("main", "h1"):
            inner.keep()
        if tag == "h1":
            self.titles.append(central)
        if tag == "article" and not inner.comments:
            self.articles.append(inner)
        return inner

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element if it is one of ``tags``, and so on outwards."""
        while self.open and self.open[-1][0] in tags:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        inner = self.open[-1][2] if self.open else self.page
        if inner:
            prose = 0 if self.link else len(data.strip())
            inner.prose += prose
            self.parts.append((data, inner, prose))

    def whole_blocks(self) -> list[tuple[tuple[str, ...], str]]:
        """The path and text of every block, furniture included."""
        self.end_block()
        joined = ((path, " ".join("".join([data for data, _, _ in parts]).split())) for path, parts in self.blocks)
        return [(path, text) for path, text in joined if text]

    def kept_blocks(self) -> list[Block]:
        """The blocks outside furniture.

        A marked element is none if it holds a main element, an h1, the page's
        only article or most of its prose. Outside an article with the page's
        only h1, prose doesn't count: there the main text is known.
        """
        self.end_block()
        for m in reversed(self.marked):
            if not m.comments:
                m.around.prose += m.prose
        for m in self.marked:
            if 2 * m.prose > self.page.prose and not m.comments and (m.central or self.titles != [True]):
                m.keep()
        if len(self.articles) == 1:
            self.articles[0].keep()
        blocks = []
        for path, parts in self.blocks:
            if text := " ".join("".join([data for data, m, _ in parts if m.kept]).split()):
                blocks.append((path, text, sum(prose for _, m, prose in parts if m.kept)))
        return blocks


def parse(html: str) -> PageBlocks:
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    return parser


def read_blocks(html: str) -> list[Block]:
    """The blocks of text outside furniture."""
    return parse(html).kept_blocks()


def central_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks in article and main elements if these hold most of the prose, else all."""
    central = [b for b in blocks if any(name.split(".")[0] in CENTRAL for name in b[0])]
    return central if central and 2 * sum(b[2] for b in central) >= sum(b[2] for b in blocks) else blocks


def hash_lines(texts: Iterable[str]) -> int:
    """A signed 64-bit hash of ``texts``, one to a line."""
    return int.from_bytes(xxhash.xxh3_64_digest("\n".join(texts)), "big", signed=True)


def drop_branches(blocks: list[Block], gone: set[str]) -> list[Block]:
    """``blocks`` without the branches ``gone``, the shortest first; one that holds all the text left by then stays."""
    held: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, _ in blocks:
        for depth in range(1, len(path) + 1):
            if "/".join(path[:depth]) in gone:
                held[path[:depth]] += len(text)
    for branch in sorted(held, key=lambda b: (held[b], b)):
        blocks = [b for b in blocks if b[0][: len(branch)] != branch] or blocks
    return blocks


def site_styles(pages: DataFrame) -> DataFrame:
    """One row for each branch of a host's distinct pages: ``host``, ``page`` (a hash of its blocks), ``path`` and hashes of its ``presentation`` and ``content``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            branches: dict[str, list[tuple[str, str]]] = defaultdict(list)
            blocks = parse(html.as_py() or "").whole_blocks()
            for path, text in blocks:
                for depth in range(1, len(path) + 1):
                    if path[depth - 1].split(".")[0] not in PROSE:
                        branches["/".join(path[:depth])].append(("/".join(path[depth:]), text))
            page = hash_lines("/".join(path) + "\n" + text for path, text in blocks)
            for path, below in branches.items():
                rows.append((host.as_py(), page, path, *map(hash_lines, zip(*below))))
        columns = [*zip(*rows)] or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "page", "path", "presentation", "content"])

    return map_batches(pages.select("host", "html"), run, "host string, page long, path string, presentation long, content long").distinct()


def unimportant_branches(styles: DataFrame, min_pages: int, least: float) -> DataFrame:
    """Each host's paths found on ``min_pages`` pages whose importance is below ``least``, as the array ``removed``.

    Entropies are in shares of the greatest possible one, that of pages which
    all differ. Pages are counted by their features before anything is
    gathered by host.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("feature")) for k in ("presentation", "content")]))
    counted = styles.select("host", "path", kinds.alias("f")).groupBy("host", "path", "f").agg(F.count("*").alias("n"))
    pages = F.sum("n")
    entropy = F.when(pages > 1, (F.log2(pages) - F.sum(F.col("n") * F.log2("n")) / pages) / F.log2(pages)).otherwise(1.0)
    branches = counted.groupBy("host", "path", "f.kind").agg(pages.alias("pages"), entropy.alias("entropy")).groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
    return branches.where((F.col("pages") >= min_pages) & (F.col("importance") < least)).groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("removed"))


def with_removed(hosted: DataFrame, removed: DataFrame) -> DataFrame:
    """Pages with the branches ``removed`` from their host.

    The lists go to every task if they are small together. Otherwise each is
    copied to ``PARTS`` parts of its host, so that no host's pages meet in one task.
    """
    size = removed.agg(F.sum(F.length(F.concat_ws("/", "removed", "_host")))).first()[0] or 0
    part = F.pmod(F.xxhash64("html"), F.lit(PARTS))
    if size <= BROADCAST_CHARS:
        removed, same = F.broadcast(removed), F.col("host") == F.col("_host")
    else:
        removed = removed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        same = (F.col("host") == F.col("_host")) & (part == F.col("_part"))
    return hosted.join(removed, same, "left").select("page_id", "url", "html", "removed")


def main_text(pages: DataFrame, min_pages: int = 5, least: float = 0.2) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of every page.

    Blocks are joined by newlines, with white space inside a block made one
    space. A null or empty page has an empty text. Pages without a url count
    as one more host. Repeated pages are extracted each, and no page loses all
    of its text to what its site repeats.
    """
    hosted = pages.select("page_id", "url", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host"), "html")
    marked = with_removed(hosted, stored(unimportant_branches(site_styles(hosted), min_pages, least), "site_branches"))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for html, gone in zip(batch["html"], batch["removed"]):
            blocks, gone = read_blocks(html.as_py() or ""), gone.as_py()
            texts.append("\n".join(b[1] for b in central_blocks(drop_branches(blocks, {*gone}) if gone else blocks)))
        return pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(marked, extract, f"page_id {kind}, url string, text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
