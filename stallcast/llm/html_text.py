"""Main text of web pages, without the template of their site.

Sites repeat their menus, notices and teasers on many pages.  Every block
element of a page is hashed with all it contains; Spark counts in how many
different pages of a host each hash occurs, and elements that recur in
``LEAST_PAGES`` or more are deleted from the host's pages.  Copies of a page
count once, so that a mirrored article is not taken for a template.

Elements whose tag or class says that they are no content (menus, adverts,
forms, comments and so on) are deleted anyway.  Where a page marks its
article, only text inside it is kept, and there only boxes can be template;
elsewhere lists can be too.  Headings and paragraphs that recur are content,
unless the box around them recurs as well.  A class never costs a page its article:
one inside or with such a class counts unless the page has another.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, written

LEAST_PAGES = 8

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)"
                 r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")
TOKEN = re.compile(r"[^\s\"'=]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea noscript template iframe svg title".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
MAIN = frozenset(("article", "main"))
BOXES = frozenset("div section aside table".split())
LISTS = frozenset("ul ol dl".split())
# Tags without content; a page's header is one, an article's own header is not.
NO_CONTENT = frozenset("nav footer aside menu dialog button select head".split())
# Words in class, id or role that mark no content.
NO_CONTENT_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar
    navigation newsletter notice notices notification popup promo related replies respond share sharing
    sidebar social sponsored sponsor subscribe toolbar widget""".split())
# Words that make a class a statement about the page, such as "no-sidebar".
STATES = frozenset("""no not non has have with without is open opened closed enabled disabled allowed on off
    hidden hide show supported layout free""".split())
# How sure a block belongs to the article.
OUTSIDE, DOUBTFUL, IN_MAIN, IN_ARTICLE = range(4)
BY_CLASS = "class"
# Layouts that may hold the article itself.
MAY_HOLD_MAIN = frozenset("form header".split())


class _Element:
    __slots__ = ("tag", "first", "hash", "dropped", "in_main")

    def __init__(self, tag: str, first: int, dropped: str, in_main: int):
        self.tag, self.first, self.dropped, self.in_main = tag, first, dropped, in_main
        self.hash = xxhash.xxh64(tag)


def _marked(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    tokens = (set(WORD.findall(token)) for m in NAMES.finditer(attributes) for token in TOKEN.findall(m[1].lower()))
    return any(token & NO_CONTENT_WORDS and not token & STATES for token in tokens)


def read_page(html: str, template: Set[int] = frozenset()) -> tuple[list[str], list[int]]:
    """The blocks of main text, and hashes of the elements that could be
    template.  Elements whose hash is in ``template`` are left out."""
    blocks: list[tuple[str, int]] = []  # text, how sure it is of the article
    hashes: list[int] = []
    words: list[str] = []  # of the block being read
    stack = [_Element("", 0, "", OUTSIDE)]
    open_tags: collections.Counter[str] = collections.Counter()
    at = 0
    # Behind the last ">" no tag ends: all is text, up to an open comment.
    last = html.rfind(">") + 1
    html = html[:comment] if (comment := html.find("<!--", last)) >= 0 else html

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append((text, stack[-1].in_main))

    def close() -> None:
        element = stack[-1]
        if element.tag in BLOCKS:
            end_block()
        stack.pop()
        open_tags[element.tag] -= 1
        stack[-1].hash.update(element.hash.digest())
        may_be_template = element.tag in BOXES or not element.in_main and element.tag in LISTS
        if may_be_template and not element.dropped and len(blocks) > element.first:
            found = element.hash.intdigest() - (1 << 63)
            hashes.append(found)
            if found in template:
                del blocks[element.first:]

    def text_until(end: int) -> None:
        if end > at:
            stack[-1].hash.update(html[at:end].strip().encode("utf-8", "replace"))
            if not stack[-1].dropped:
                words.append(unescape(html[at:end]))

    while tag := TAG.search(html, at, last):
        text_until(tag.start())
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if open_tags[name]:
                while stack[-1].tag != name:
                    close()
                close()
        elif name in RAW:
            ending = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at, last)
            at = ending.end() if ending else len(html)
        elif name in VOID:
            if name in BLOCKS:
                end_block()
            elif name == "br":
                words.append(" ")
        else:
            if name in BLOCKS:
                end_block()
                if stack[-1].tag == name and name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                    close()  # these end where the next one begins
            parent = stack[-1]
            dropped, in_main = parent.dropped, parent.in_main
            if name in MAIN and dropped in MAY_HOLD_MAIN:
                dropped = ""
            if name in MAIN and (dropped == BY_CLASS or not dropped and _marked(name, tag[3])):
                dropped, in_main = "", DOUBTFUL
            elif name in MAIN and not dropped and in_main != DOUBTFUL:
                in_main = max(in_main, IN_ARTICLE if name == "article" else IN_MAIN)
            elif not dropped and (name in NO_CONTENT or name in MAY_HOLD_MAIN
                                  and not (in_main and name == "header")):
                dropped = name
            elif not dropped and _marked(name, tag[3]):
                dropped = BY_CLASS
            open_tags[name] += 1
            stack.append(_Element(name, len(blocks), dropped, OUTSIDE if dropped else in_main))
    text_until(len(html))
    while len(stack) > 1:
        close()
    end_block()
    surest = max((inside for _, inside in blocks), default=OUTSIDE)
    least = IN_MAIN if surest == IN_ARTICLE else min(surest, DOUBTFUL)
    return [text for text, inside in blocks if inside >= least], hashes


def _pages(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        host.alias("host"))


def site_templates(pages: DataFrame) -> DataFrame:
    """Rows (page_id, template): hashes of the elements of each page that
    recur in many different pages of its host."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                blocks, hashes = read_page(html)
                text = xxhash.xxh64("\n".join(blocks)).intdigest() - (1 << 63)
                rows += [(page, host, text, h) for h in set(hashes)]
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "host", "text", "hash"])

    elements = map_arrow(_pages(pages).select("page_id", "host", "html"), run,
                         "page_id long, host string, text long, hash long")
    elements = written(elements, "page-elements")
    common = elements.groupBy("host", "hash", "text").agg(F.lit(1).alias("one")).groupBy(
        "host", "hash").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    common = written(common.select("host", "hash"), "common-elements")
    return elements.join(common, ["host", "hash"]).groupBy("page_id").agg(
        F.collect_set("hash").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text), one per page: the blocks of main text in
    page order, one a line, with single blanks inside.

    A NULL or empty page has an empty text; a NULL url is a host of its own
    with all others like it.  Rows with equal page_id share their templates.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(read_page(html.as_py(), frozenset(template.as_py() or ()))[0])
                     for html, template in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    templates = written(site_templates(pages), "page-templates")
    known = _pages(pages).join(templates, "page_id", "left").select("page_id", "url", "html", "template")
    return map_arrow(known, run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    return extract_text(read_corpus(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
