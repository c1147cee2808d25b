"""Main text of web pages through site style trees.

The pages of one host are merged into a style tree: elements with the same
tags and classes from the root down are one node.  What a node holds on many
pages tells template from content.  A text that is spread evenly over the
pages has a high entropy and says nothing about any of them; a text found on
one page has none.  A node's content importance is one minus the mean entropy
of its distinct texts; its presentation importance is the entropy of the
styles its parent shows.  Branches of low importance are removed from every
page.  The fewer pages show a node, the less its entropy counts.

Pages with the same text count once in their host's tree, so an article that
was stored or crawled many times doesn't look like a template.

Markup can settle a branch by itself: navigation, forms, adverts and the like
have no importance, and where a page marks its article, all of that is read
and nothing else.  A name is no proof, though: a branch that holds the page's
article, or nearly all of its text, is a layout and stays.

A host is never gathered in one place.  Texts are counted per host, node and
hash, so a host with a third of all pages is counted by many tasks.
"""

import re
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from logweave.llm.columns import held_columns, kept_columns
from logweave.operators.joins import bounded_broadcast
from logweave.sources.tables import read_table
from logweave.workspace import checkpoint

#: Elements without text to read, and elements that are page furniture.
SILENT = set("head title script style noscript template svg math iframe object canvas audio video".split())
FURNITURE = set("nav header footer aside form menu dialog button select textarea".split())
#: Words in classes, ids and roles that name furniture.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar header masthead footer comment "
    "comments reply replies respond discussion share sharing social related recommended newsletter subscribe signup login "
    "search pagination pager widget toolbar complementary contentinfo".split()
)
#: Names of reader comments, whose single entries are often marked as articles.
COMMENT_NAMES = set("comment comments reply replies respond discussion".split())
#: Words before a name that say what a layout has, not what it is.
LAYOUT_WORDS = set("has no with without is show hide".split())
#: Articles and elements of running text.  Here a name counts only if it stands alone, not in "market-share".
TEXT_ELEMENTS = set("article p h1 h2 h3 h4 h5 h6 blockquote pre li td th dt dd figcaption".split())
#: Elements that don't interrupt a line of text, and elements that have no end tag.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of another one ends.  A paragraph ends at any.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

PLAIN, ARTICLE, REMOVED = range(3)
#: Nodes below this importance are removed.
LEAST_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
#: Pages at which a node's entropy counts in part: half of it does after one page more than this.
DOUBTED_PAGES = 1.5
#: A named branch with more than this share of a page's text is a layout.
LAYOUT_SHARE = 0.9


@lru_cache(maxsize=1 << 14)
def furniture_names(tag: str, classes: str, others: str) -> frozenset[str]:
    """The words in an element's classes, id and role that name it as furniture."""
    found = set()
    for name in f"{classes} {others}".lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in LAYOUT_WORDS and (len(words) == 1 or tag not in TEXT_ELEMENTS):
            found |= FURNITURE_NAMES.intersection(words)
    return frozenset(found & COMMENT_NAMES if tag == "article" else found)


class PageBlocks(HTMLParser):
    """Reads a page into ``blocks``: (node, parent node, standing, text) of every run of text between block elements.

    A node is the hash of its parent's and its own style, so deep pages take
    no more room than flat ones.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Tag, node, parent node, innermost suspect, outermost marked article, and whether the text is read.
        self.open: list[tuple[str, int, int, int, int, bool]] = [("", 0, 0, 0, 0, True)]
        self.found: list[tuple[int, int, int, int, str]] = []
        #: Branches that look like furniture: the one around each, and whether it may turn out to be a layout.
        self.suspects: list[tuple[int, bool, bool]] = [(0, False, False)]
        #: The innermost suspect around each marked article.
        self.articles: list[int] = [0]
        #: For each node a sum over the styles of its children.
        self.children: dict[int, int] = {}
        self.known: set[int] = set()
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        removed = self.furniture()
        self.blocks = [
            (node, parent, REMOVED if removed[suspect] else ARTICLE if article else PLAIN, text)
            for node, parent, suspect, article, text in self.found
        ]

    def furniture(self) -> list[bool]:
        """Which of the suspects go, with all that they hold."""
        held, told = [0] * len(self.suspects), [0] * len(self.articles)
        for _, _, suspect, article, text in self.found:
            held[suspect] += len(text)
            told[article] += len(text)
        in_comments = [False] * len(self.suspects)
        for i, (around, comments, _) in enumerate(self.suspects):
            in_comments[i] = comments or in_comments[around]
        for i in range(len(self.suspects) - 1, 0, -1):
            held[self.suspects[i][0]] += held[i]
        layouts = {0}
        marked = [i for i in range(1, len(told)) if told[i] and not in_comments[self.articles[i]]]
        if marked:
            at = self.articles[max(marked, key=told.__getitem__)]
            while at:
                layouts.add(at)
                at = self.suspects[at][0]
        removed = [False] * len(self.suspects)
        for i, (around, _, by_name) in enumerate(self.suspects):
            layout = i in layouts or by_name and held[i] > LAYOUT_SHARE * held[0]
            removed[i] = removed[around] or not layout
        return removed

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.found.append((*self.open[-1][1:5], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        named = {name: value or "" for name, value in attrs}
        classes = " ".join(sorted(named.get("class", "").split()))
        names = frozenset()
        if named and tag not in ("html", "body", "main"):
            names = furniture_names(tag, classes, f"{named.get('id', '')} {named.get('role', '')}")
        if tag in INLINE and not names and self.open[-1][0] not in INLINE or tag in ("br", "wbr"):
            return
        self.end_block()
        if tag in VOID:
            return
        while self.open[-1][0] == "p" or self.open[-1][0] in ENDED_BY.get(tag, ()):
            self.open.pop()
        _, parent, _, suspect, article, read = self.open[-1]
        if names or tag in FURNITURE:
            comments = not names.isdisjoint(COMMENT_NAMES)
            self.suspects.append((suspect, comments, not comments and (tag == "form" or tag not in FURNITURE)))
            suspect = len(self.suspects) - 1
        if not article and (tag in ("article", "main") or named.get("role") == "main"):
            self.articles.append(suspect)
            article = len(self.articles) - 1
        node = _number(f"{parent} {tag}.{classes}")
        if node not in self.known:
            self.known.add(node)
            self.children[parent] = self.children.get(parent, 0) + node
        self.open.append((tag, node, parent, suspect, article, read and tag not in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and self.open[-1][0] not in INLINE:
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][5]:
            self.text.append(data)


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def tree_entries(html: str | None) -> dict[str, int | list[dict[str, int | bool]]]:
    """What a page adds to its host's tree: for each node its distinct texts, and the styles beside it.

    The whole page is listed, furniture and marked articles too: what one page
    marks, another may show without a mark.  ``content`` is the same for pages
    whose text without furniture is.
    """
    page = PageBlocks(html or "")
    texts = {(node, True, _number(text)) for node, _, _, text in page.blocks}
    styles = {(node, False, _number(str(page.children.get(parent, 0)))) for node, parent, _, _ in page.blocks}
    entries = [{"node": node, "is_text": is_text, "value": value} for node, is_text, value in sorted(texts | styles)]
    return {"content": _number("\n".join(text for _, _, standing, text in page.blocks if standing != REMOVED)), "entries": entries}


def main_text(html: str | None, templates: list[int] | None) -> str:
    """The page's whole article; if it marks none, all that is neither furniture nor in the host's template nodes."""
    blocks = PageBlocks(html or "").blocks
    article = [text for _, _, standing, text in blocks if standing == ARTICLE]
    removed = set(templates or ())
    return " ".join(article or [text for node, _, standing, text in blocks if standing == PLAIN and node not in removed])


def importance(entries: DataFrame) -> DataFrame:
    """Importance of every node (host, node, pages, importance), from rows (host, node, is_text, value).

    Every page gives one row for each distinct text of a node and one for the
    styles beside it.  A node known from a single page is fully important,
    and the more pages show it, the more its entropies count.
    """
    counts = entries.groupBy("host", "node", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    pages = F.sum(F.when(~F.col("is_text"), F.col("n")))
    spread = F.avg(F.when(F.col("is_text"), F.log("n")))
    # The entropy of styles seen n times each on m pages is log(m) - sum(n log n) / m.
    repeated = F.sum(F.when(~F.col("is_text"), F.col("n") * F.log("n")))
    nodes = counts.groupBy("host", "node").agg(pages.alias("pages"), spread.alias("spread"), repeated.alias("repeated"))
    most = F.log("pages")
    content, presentation = 1 - F.col("spread") / most, 1 - F.col("repeated") / F.col("pages") / most
    weighed = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    trust = (F.col("pages") - 1) / (F.col("pages") - 1 + DOUBTED_PAGES)
    return nodes.select("host", "node", "pages", F.when(F.col("pages") > 1, 1 - trust * (1 - weighed)).otherwise(1.0).alias("importance"))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


ENTRY = StructType([StructField("node", LongType()), StructField("is_text", BooleanType()), StructField("value", LongType())])


@F.arrow_udf(StructType([StructField("content", LongType()), StructField("entries", ArrayType(ENTRY))]))
def _entries(pages: pa.Array) -> pa.Array:
    entry = pa.struct([("node", pa.int64()), ("is_text", pa.bool_()), ("value", pa.int64())])
    return pa.array([tree_entries(html) for html in pages.to_pylist()], pa.struct([("content", pa.int64()), ("entries", pa.list_(entry))]))


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist(), templates.to_pylist()), pa.string())


def extract_text(df: DataFrame, html: str = "html", url: str = "url", output: str = "text") -> DataFrame:
    """Add the main text of every page; empty if it has none or ``html`` is null.

    White space within a block becomes one space, and so do the breaks
    between blocks.  Pages without a host share a tree.  Repeated rows get the
    same text and an empty table stays empty.  Other columns stay as they
    are, except one that is named like ``output``.
    """
    pages = df.select(host_of(F.col(url)).alias("host"), _entries(html).alias("page")).select("host", "page.*")
    # Copies can differ in the styles beside their text; the smallest entries make the choice the same in every run.
    different = pages.groupBy("host", "content").agg(F.min("entries").alias("entries"))
    entries = different.select("host", F.explode("entries").alias("e")).select("host", "e.*")
    low = importance(entries).where(F.col("importance") < LEAST_IMPORTANCE)
    templates = checkpoint(low.groupBy("host").agg(F.collect_list("node").alias("templates")))
    rows = df.select(host_of(F.col(url)).alias("host"), *held_columns(df))
    joined = rows.join(bounded_broadcast(templates, 10_000), "host", "left")
    return joined.select(*kept_columns(df, [output]), _main_text(f"_{df.columns.index(html)}", "templates").alias(output))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
