"""Main text of web pages, by comparing each page with its nearest neighbour on the site.

Pages of one template repeat their menus and notices. So each page is paired with the page
on the same host whose URL path is closest, the text lines of both are aligned by their
longest common subsequence, and shared lines go. Copies and edited copies of the page share
its content too, so they are passed over. Markup has the last word: text inside an
``article`` is content even if a neighbour quotes it, and what a page puts into navigation,
forms, adverts and the like is not, even if no neighbour repeats it.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running import checkpointed, running_total

PAGES_PER_BLOCK = 256
# Elements whose text is no part of an article.
ASIDE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
         "select", "style", "svg", "template", "textarea"}
# Words that mark such an element when a class, id or role consists of them and of LAYOUT words.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "contentinfo", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
               "related", "search", "share", "sidebar", "social", "sponsored", "subscribe"}
LAYOUT = {"area", "bar", "block", "bottom", "box", "container", "content", "inner", "item", "left", "links", "list", "main", "page", "panel",
          "primary", "right", "section", "site", "slot", "top", "unit", "widget", "wrap", "wrapper"}
COMMENTS = {"comment", "comments", "reply", "replies"}
# A start tag ends an open element of these names, unless one of the others was opened since.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
OPEN, ARTICLE = 0, 1
# Lines of so many bytes are sentences rather than labels.
SENTENCE = 60


def _named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role of an element says that it is no part of the article."""
    if tag in ("html", "body", "main"):
        return False
    marks = COMMENTS if tag == "article" else ASIDE_NAMES
    for name in " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v).split():
        words = set(re.findall(r"[a-z]+", name))
        if words & marks and words <= ASIDE_NAMES | COMMENTS | LAYOUT:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects (kind, line) for each text block outside asides; kind tells article text from the rest."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self._open: list[tuple[str, bool]] = []
        self._opened: Counter[str] = Counter()
        self._asides = self._articles = 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((ARTICLE if self._articles else OPEN, line))
        self._text = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        self._end_implied(tag)
        aside = tag in ASIDE or (tag == "header" and not self._articles) or _named_aside(tag, attrs)
        self._open.append((tag, aside))
        self._opened[tag] += 1
        self._asides += aside
        self._articles += tag == "article"

    def _end_implied(self, tag: str) -> None:
        """Close what this start tag ends: a paragraph before the next block, a list item before the next item."""
        ended, kept = ENDED_BY.get(tag, (set(), set()))
        if tag not in INLINE and self._opened["p"]:
            block = next((name for name, _ in reversed(self._open) if name not in INLINE), None)
            if block == "p":
                self._close("p")
        if any(self._opened[name] for name in ended):
            open_ = next((name for name, _ in reversed(self._open) if name in ended or name in kept), None)
            if open_ in ended:
                self._close(open_)

    def _close(self, tag: str) -> None:
        """Close the innermost element of that name, and whatever was left open inside it."""
        name = ""
        while name != tag:
            name, aside = self._open.pop()
            self._opened[name] -= 1
            self._asides -= aside
            self._articles -= name == "article"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        # An end tag without a start is ignored.
        if self._opened[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._asides:
            self._text.append(data)


def text_lines(html: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, without asides: (OPEN or ARTICLE, text in single blanks)."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.lines


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    where: dict[int, int] = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    # Row i has a zero bit wherever the subsequence of a[:i] and b grows.
    every, row, rows = (1 << len(b)) - 1, (1 << len(b)) - 1, []
    for x in a:
        match = row & where.get(x, 0)
        row = (row + match | row - match) & every
        rows.append(row)
    places, i, j = [], len(a), len(b)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> j - 1 & 1:
                places.append(i)
                j -= 1
    return places[::-1]


def _outline(pages: DataFrame, page: str, url: str, html: str) -> DataFrame:
    """Hashes of the lines outside articles, with host and path; all that the comparison needs.

    The lowest bit of a hash tells sentences from labels.
    """
    from xxhash import xxh64_intdigest

    def hashed(line: bytes) -> int:
        return (xxh64_intdigest(line) - (1 << 63)) & -2 | (len(line) >= SENTENCE)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            lines = [[hashed(x.encode()) for kind, x in text_lines(t.as_py()) if kind == OPEN] for t in batch]
            yield pa.array(lines, pa.list_(pa.int64()))

    run.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    parts = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)", 2)
    return (pages.select(F.col(page).alias("_page"), F.xxhash64(html).alias("_content"), F.lower(parts).alias("_host"), path.alias("_path"),
                         F.arrow_udf(run, "array<long>")(F.col(html)).alias("_lines"))
            .where((F.size("_lines") > 0) & (F.col("_host") != "")))


def _nearest(left: dict | None, row: dict, right: dict | None) -> dict | None:
    def closeness(other: dict | None) -> int:
        if other is None or other["_host"] != row["_host"]:
            return -1
        return next((i for i, (x, y) in enumerate(zip(row["_path"], other["_path"], strict=False)) if x != y), min(len(row["_path"]), len(other["_path"])))

    a, b = closeness(left), closeness(right)
    return None if max(a, b) < 0 else left if a >= b else right


def _differ(a: set[int], b: set[int]) -> bool:
    """Whether two pages share some lines, but less than half of either; copies and edited copies share more."""
    return 0 < 2 * len(a & b) < min(len(a), len(b))


def _references(ordered: DataFrame) -> DataFrame:
    """For each block and host in it, up to two pages of the host that differ from each other.

    A page and its copies can resemble only one of them, so the other tells their template
    even if the copies fill whole blocks.
    """
    places = ordered.select("_block", "_host").distinct()
    first = ordered.groupBy("_host").agg(F.min_by("_lines", "_at").alias("_lines"))
    # Joined by block, pages of a large host stay spread over many tasks.
    pairs = ordered.join(places.join(first.withColumnRenamed("_lines", "_other"), "_host"), ["_block", "_host"])
    common = F.size(F.array_intersect("_lines", "_other"))
    least = F.least(F.size(F.array_distinct("_lines")), F.size(F.array_distinct("_other")))
    # A page without any common line may have another template, so it comes last.
    second = pairs.where(2 * common < least).groupBy("_host").agg(F.min_by("_lines", F.struct(common == 0, "_at")).alias("_lines"))
    return places.join(first.unionByName(second), "_host")


def _shared_with_template(rows: list[dict], i: int, references: list[dict]) -> list[int]:
    """Places of the lines that row ``i`` shares with the nearest page that is no copy of it."""
    row = rows[i]

    def nearest(fits) -> dict | None:
        def first(places) -> dict | None:
            near = itertools.takewhile(lambda r: r["_host"] == row["_host"], (rows[k] for k in places))
            return next((r for r in near if fits(r)), None)

        return _nearest(first(range(i - 1, -1, -1)), row, first(range(i + 1, len(rows))))

    def differs(other: dict) -> bool:
        return _differ(row["_set"], other["_set"])

    other = nearest(differs) or next((r for r in references if differs(r)), None)
    if other:
        return common_lines(row["_lines"], other["_lines"])
    # Short pages are mostly template, so all pages of their kind look alike. Common sentences, though, point to a copy.
    other = nearest(lambda r: not row["_set"] <= r["_set"])
    shared = common_lines(row["_lines"], other["_lines"]) if other else []
    return [] if any(row["_lines"][k] & 1 for k in shared) else shared


def template_lines(pages: DataFrame, page: str, url: str, html: str) -> DataFrame:
    """Lines (by place among those outside articles) that each page shares with its nearest neighbour.

    Columns _page, _content and _shared. Sorted by host and path, the nearest page is the next
    one before or after that is no copy. Blocks of the sorted order are compared independently,
    each with its two border pages, so a host of any size spreads over many tasks. Where a block
    holds nothing but copies of a page, another page of the host takes the neighbour's place.
    """
    # Dealing rows out by range reads them twice; the copy keeps pages from being parsed for both.
    outline = checkpointed(_outline(pages, page, url, html).withColumn("_one", F.lit(1).cast("long")))
    ordered = running_total(outline, ["_host", "_path", "_page", "_content"], "_one", "_at")
    block = F.floor(F.col("_at") / PAGES_PER_BLOCK)
    here = F.array_distinct(F.array(F.floor((F.col("_at") - 1) / PAGES_PER_BLOCK), block, F.floor((F.col("_at") + 1) / PAGES_PER_BLOCK)))
    kind = ordered.select("_page", "_content", F.lit(None).cast("array<int>").alias("_shared")).schema

    def compare(table: pa.Table) -> pa.Table:
        rows, references = [], {}
        for row in table.to_pylist():
            row["_set"] = set(row["_lines"])
            if row["_at"] is None:
                references.setdefault(row["_host"], []).append(row)
            else:
                rows.append(row)
        rows.sort(key=lambda r: r["_at"])
        out = []
        for i, row in enumerate(rows):
            if row["_at"] // PAGES_PER_BLOCK != row["_block"]:
                continue
            shared = _shared_with_template(rows, i, references.get(row["_host"], []))
            if shared:
                out.append({"_page": row["_page"], "_content": row["_content"], "_shared": shared})
        return pa.Table.from_pylist(out, pa.schema([table.schema.field("_page"), ("_content", pa.int64()), ("_shared", pa.list_(pa.int32()))]))

    references = _references(ordered.withColumn("_block", block))
    return (ordered.withColumn("_block", F.explode(here)).unionByName(references, allowMissingColumns=True)
            .groupBy("_block").applyInArrow(compare, kind).dropDuplicates(["_page", "_content"]))


def main_text(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page: its blocks in order, one per line.

    A page with ``article`` elements gives their text, any other page all text that is neither
    set aside by markup nor shared with the nearest page that is no copy. Character references are decoded and
    white space within a block becomes one blank. Null and empty pages give empty text; pages
    without a URL have no neighbour; rows that repeat a page get the same text. An existing
    column named like ``out`` is replaced.
    """
    shared = template_lines(pages, page, url, html)
    joined = pages.withColumn("_content", F.xxhash64(html)).join(
        shared.withColumnsRenamed({"_page": "_other", "_content": "_same"}), (F.col(page) == F.col("_other")) & (F.col("_content") == F.col("_same")), "left")

    def extract(html: pa.Array, shared: pa.Array) -> pa.Array:
        texts = []
        for page, gone in zip(html, shared, strict=True):
            lines = text_lines(page.as_py())
            if any(kind == ARTICLE for kind, _ in lines):
                kept = [x for kind, x in lines if kind == ARTICLE]
            else:
                gone = set(gone.as_py() or [])
                kept = [x for i, (_, x) in enumerate(lines) if i not in gone]
            texts.append("\n".join(kept))
        return pa.array(texts, pa.string())

    extract.__annotations__ = {"html": pa.Array, "shared": pa.Array, "return": pa.Array}
    return joined.withColumn(out, F.arrow_udf(extract, "string")(F.col(html), F.col("_shared"))).drop("_content", "_other", "_same", "_shared")
