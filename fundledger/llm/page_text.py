"""Main text of web pages by a style tree for each site.

All pages of a host are laid over each other.  A node of the tree is a place in
the markup: the chain of its containers with their classes.  Its content
importance is the entropy of what the host's pages show there, relative to its
maximum: menus and notices that repeat have little, articles much.  Its
presentation importance comes from what containers are for; navigation,
forms or adverts have none.  Branches without presentation importance are cut from
each page.  Where content importance is low, what repeats is cut, and what only few
of the host's pages show there stays.

Hosts with fewer than ``PAGES`` pages say too little about repetition; there
only presentation counts.  Paragraphs and headings of an article are judged by
presentation alone, so that pages which copy an article keep it.

Blocks of text lose outer and repeated white space and are joined by blanks in
page order.  Null and empty pages have the empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundledger.session import job_folder
from fundledger.sinks import stored

PAGES, LEAST_ENTROPY = 8, 0.3
#: Share of a place's pages below which a content is rare there.
RARE = 0.01
#: Repeated contents that are broadcast at most; more are joined by shuffles, with
#: the pages of a host dealt into so many parts.
BROADCAST_CONTENTS, PARTS = 100_000, 32

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others separate blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    "head script style noscript template iframe object svg canvas audio video nav header footer aside button select textarea input dialog menu".split()
)
#: Words in a class, id or role that name what surrounds an article.
NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner banners breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright"
    " disclaimer disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo"
    " promoted recommended related reply replies respond rail share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
PLAIN = frozenset("article main p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tbody thead tr td th figure figcaption header html body".split())
#: Words by which a class tells what a page has or lacks, not what the element is.
STATES = frozenset("closed has no not open with without".split())
#: Words of classes that hold the title of an article, not of the site, beside ``header``.
ARTICLES = frozenset("article content entry page post story".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_IN_ARTICLE, _IN_FORM = re.compile(r"/(article|main)(?=[./]|$)"), re.compile(r"/form(?=[./]|$)")
_PROSE = re.compile(r"/(p|h[1-6])(?=[./]|$)")

BLOCKS = T.ArrayType(T.StructType([T.StructField("place", T.StringType()), T.StructField("plain", T.BooleanType()), T.StructField("text", T.StringType()), T.StructField("first", T.BooleanType())]))


def _named_aside(tag: str, names: str, inside: bool) -> bool:
    """Whether one of an element's ``names`` calls it surroundings; ``inside`` an article, headers are its own."""
    if tag in ("html", "body", "main"):
        return False
    for name in names.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        found = words & NAMES
        if inside or words & ARTICLES:
            found -= {"header", "masthead"}
        if tag == "form":
            found -= {"form"}
        if found and not words & STATES:
            return True
    return False


class _Blocks(HTMLParser):
    """Blocks of one page outside surroundings: (place, plain, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, place, plain, surroundings
        self.blocks: list[tuple[str, bool, str]] = []
        self.parts: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            _, place, plain, _ = self.open[-1] if self.open else ("", "", True, False)
            self.blocks.append((place, plain, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append("" if tag == "wbr" else " ")
            return
        _, place, plain, aside = self.open[-1] if self.open else ("", "", True, False)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        named = {w.lower() for w in _WORDS.findall(names)}
        inside = bool(_IN_ARTICLE.search(place))
        calls_aside = _named_aside(tag, names, inside)
        aside = aside or calls_aside or tag in ASIDE and not (tag == "header" and inside)
        if tag in INLINE:
            self.open.append((tag, place, plain, aside))
            return
        self._end_block()
        if tag == "p":  # a paragraph ends the one before it
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == "p":
                    del self.open[i:]
                    _, place, plain, above = self.open[-1] if self.open else ("", "", True, False)
                    aside = above or calls_aside
                    break
                if self.open[i][0] not in INLINE:
                    break
        mark = tag + "".join(f".{w}" for w in sorted(named))
        plain = tag in ("article", "main") or inside and plain and not named and tag in PLAIN
        self.open.append((tag, f"{place}/{mark}", plain, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """Blocks of text with their place, without those in surroundings.

    ``plain`` blocks are paragraphs, headings or lists of an article.  Forms are
    surroundings too, unless they hold most of the page's text, prose among it: some
    sites put the whole page into one form.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    held = [b for b in parser.blocks if _IN_FORM.search(b[0])]
    if not held:
        return parser.blocks
    rest = [b for b in parser.blocks if not _IN_FORM.search(b[0])]
    length = lambda blocks: sum(len(text) for _, _, text in blocks)
    return parser.blocks if length(held) > length(rest) and any(_PROSE.search(b[0]) for b in held) else rest


def _marked(blocks: list[tuple[str, bool, str]]) -> list[dict]:
    """Blocks as rows; ``first`` tells whether the page shows the text at that place for the first time."""
    seen, rows = set(), []
    for place, plain, text in blocks:
        rows.append({"place": place, "plain": plain, "text": text, "first": (place, text) not in seen})
        seen.add((place, text))
    return rows


@F.arrow_udf(BLOCKS)
def _blocks(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("place", pa.string()), ("plain", pa.bool_()), ("text", pa.string()), ("first", pa.bool_())]))
    return pa.array([_marked(page_blocks(p.as_py())) for p in pages], kind)


def _content(block: Column) -> Column:
    """Hash of a text and its place."""
    return F.xxhash64(block["place"], block["text"])


def repeated_contents(pages: DataFrame) -> DataFrame:
    """``host`` and ``repeated``: what repeats where the host's pages mostly show the same.

    ``pages`` has ``host`` and ``blocks``.  Equal contents are counted, as
    hashes, before entropy is taken, so a host with very many pages is spread
    over all tasks.  A content repeats if ``PAGES`` pages or half of them show
    it, and it is not ``RARE`` there.
    """
    shown = pages.select("host", F.explode(F.filter("blocks", lambda b: ~b["plain"])).alias("b")).select("host", "b.place", _content(F.col("b")).alias("content"), "b.first")
    counts = shown.groupBy("host", "place", "content").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if("first").alias("pages"))
    places = counts.groupBy("host", "place").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("nlogn"), F.sum("pages").alias("all_pages"))
    entropy = (F.log("all") - F.col("nlogn") / F.col("all")) / F.log("all")
    low = places.filter(F.col("all") >= PAGES).filter(entropy < LEAST_ENTROPY).select("host", "place", "all_pages")
    often = (F.col("pages") >= F.least(F.lit(PAGES), F.col("all_pages") / 2)) & (F.col("pages") >= RARE * F.col("all_pages"))
    # At most 1 / RARE contents for each place of the site's templates.
    return counts.join(low, ["host", "place"]).filter(often).groupBy("host").agg(F.collect_list("content").alias("repeated"))


def _with_repeated(pages: DataFrame, contents: DataFrame) -> DataFrame:
    """``pages`` with what their host repeats, without shuffling texts while that is little."""
    if (contents.agg(F.sum(F.size("repeated"))).first()[0] or 0) <= BROADCAST_CONTENTS:
        return pages.join(F.broadcast(contents), "host", "left")
    spread = contents.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return pages.withColumn("_part", F.pmod(F.xxhash64("blocks"), F.lit(PARTS)).cast("int")).join(spread, ["host", "_part"], "left")


def main_text(df: DataFrame, html_col: str = "html", url_col: str = "url", name: str = "main_text") -> DataFrame:
    """``df`` without ``html_col``, and with the column ``name``: the page's main text."""
    own = [c for c in df.columns if c not in (html_col, name)]
    host = F.lower(F.regexp_extract(F.col(url_col), "://([^/?#]*)", 1))
    rows = df.select(F.struct(*own).alias("row"), F.coalesce(host, F.lit("")).alias("host"), _blocks(html_col).alias("blocks"))
    rows = stored(rows, job_folder(df.sparkSession, "page-blocks"))
    repeated = stored(repeated_contents(rows), job_folder(df.sparkSession, "repeated-contents"))
    rows = _with_repeated(rows, repeated).withColumn("repeated", F.coalesce("repeated", F.array().cast("array<bigint>")))
    kept = F.filter("blocks", lambda b: b["plain"] | ~F.array_contains("repeated", _content(b)))
    return rows.select("row.*", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias(name))
