"""Main text of web pages by comparing each page with its neighbour on the same host.

Every page is cut into lines at its block elements.  Pages are paired with the
next one by URL path within their host that is not a copy, the lines of the two
are aligned by longest common subsequence, and lines that both pages have are
deleted as part of the site's frame.  Markup decides where it speaks plainly: lines in menus,
footers, adverts and the like always go, and lines of an ``article`` element
always stay, for neighbouring articles may quote the same passage.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)  # a tag that never ends reaches to the end of the page
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements within a line of text; all others end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FRAME = frozenset("nav footer aside form menu dialog button select head header".split())
ARTICLE = frozenset("article main".split())
FRAME_WORDS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
                        "menu nav navbar navigation breadcrumb breadcrumbs sidebar header footer comment comments disqus replies share "
                        "sharing social related newsletter subscribe search login complementary contentinfo".split())


# Comments are often articles themselves, so an article within does not make their list part of the layout.
REPLY_WORDS = frozenset("comment comments disqus replies related".split())
# What may stand beside a frame word in a compound name: "ad-slot" is an advert, but "has-sidebar" is no sidebar.
PART_WORDS = frozenset("area bar block body box button buttons container form global group icons inner item items link links list main module "
                       "page post posts primary secondary section signup site slot thread top trail unit widget wrap wrapper x".split())
# Cells of the largest alignment table, a bit each.
TABLE_CELLS = 1 << 24
# Elements that hold the whole text, whatever their class says about the layout.
WHOLE = ARTICLE | {"html", "body"}


@dataclass
class Line:
    text: str
    frame: bool
    article: bool


@lru_cache(10_000)
def _frame_words(token: str) -> frozenset[str]:
    """The frame words of a class, id or role, if it names a part of the frame."""
    parts = frozenset(filter(None, re.split(r"[^a-z]+", token)))
    return parts & FRAME_WORDS if parts <= FRAME_WORDS | PART_WORDS else frozenset()


def _marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element certainly holds part of the frame, and whether its class, id or role says so.

    The header of an article does not.
    """
    if name in FRAME and not (name == "header" and in_article):
        return True, False
    if name in WHOLE or not attributes:
        return False, False
    words = {w for m in _HINTS.finditer(attributes) for token in (m[1] or m[2] or m[3] or "").lower().split() for w in _frame_words(token)}
    return bool(words & REPLY_WORDS), bool(words - ({"header"} if in_article else set()))


@dataclass(frozen=True)
class _Place:
    """Where a text stands: in the frame for certain, in which elements that are frame by their names, and in which article."""

    frame: bool = False
    named: int = 0  # the innermost one
    article: int = 0


def _layout(found: list[tuple[str, _Place]], articles: list[_Place], around_named: list[int]) -> set[int]:
    """The elements named like frame that are layout: those around an article with more text than the page has outside its frame."""
    if not any(around.named and not around.frame for around in articles):
        return set()
    sizes = [0] * len(articles)
    for text, place in found:
        if place.article and not place.frame and place.named == articles[place.article - 1].named:
            sizes[place.article - 1] += len(text)
    largest = max(range(len(articles)), key=sizes.__getitem__)
    clear = sum(len(text) for text, place in found if not place.frame and not place.named)
    layout, named = set(), articles[largest].named if sizes[largest] > clear else 0
    while named:
        layout.add(named)
        named = around_named[named]
    return layout


def lines_of(page: str) -> list[Line]:
    """The page's lines of text in order, without scripts, styles and comments in the markup."""
    found: list[tuple[str, _Place]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, _Place]] = []
    articles: list[_Place] = []  # where each outermost article stands
    outside = place = _Place()
    around_named = [0]  # for each element named like frame, the one around it
    opened: Counter[str] = Counter()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, place))
        parts.clear()

    def close() -> str:
        name = open_elements.pop()[0]
        opened[name] -= 1
        return name

    at = 0
    for m in _TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_line()
        if name in VOID:
            continue
        if m[2]:
            while opened[name] and close() != name:
                pass
        elif not m[4].endswith("/") and (name not in INLINE or m[4]):
            if name not in INLINE and open_elements and open_elements[-1][0] in ("p", name if name == "li" else "p"):
                close()  # its end tag may be left out
                place = open_elements[-1][1] if open_elements else outside
            inner = place
            certain, by_name = _marks(name, m[4], bool(place.article))
            if certain and not place.frame:
                inner = replace(inner, frame=True)
            elif by_name:
                around_named.append(inner.named)
                inner = replace(inner, named=len(around_named) - 1)
            if name in ARTICLE and not place.article:
                articles.append(inner)
                inner = replace(inner, article=len(articles))
            open_elements.append((name, inner))
            opened[name] += 1
        else:
            continue
        now = open_elements[-1][1] if open_elements else outside
        if parts and (now.frame, now.named) != (place.frame, place.named):  # an inline element that changes where the text belongs
            end_line()
        place = now
    parts.append(page[at:])
    end_line()
    layout = _layout(found, articles, around_named) | {0}
    return [Line(text, p.frame or p.named not in layout, bool(p.article)) for text, p in found]


def common_lines(a: list, b: list) -> set[int]:
    """The places in ``a`` of a longest common subsequence with ``b``.

    Common ends always belong to one.  What lies between is aligned by a table
    if it is small, and otherwise halved first, so that memory grows with the
    number of lines and not with its square.
    """
    least = min(len(a), len(b))
    begin = next((i for i in range(least) if a[i] != b[i]), least)
    end = next((i for i in range(least - begin) if a[-1 - i] != b[-1 - i]), least - begin)
    found = {*range(begin), *range(len(a) - end, len(a))}
    a, b = a[begin:len(a) - end], b[begin:len(b) - end]
    if not a or not b:
        return found
    if len(a) * len(b) <= TABLE_CELLS or len(b) == 1:
        return found | {begin + i for i in _by_table(a, b)}
    half = len(b) // 2
    before, after = _common_upto(a, b[:half]), _common_upto(a[::-1], b[half:][::-1])[::-1]
    cut = int(np.argmax(before + after))
    found |= {begin + i for i in common_lines(a[:cut], b[:half])}
    return found | {begin + cut + i for i in common_lines(a[cut:], b[half:])}


def _rows(a: list, b: list) -> Iterator[int]:
    """The rows of the usual table as bit sets, one per line of ``b``: a zero marks a place of ``a`` where the subsequence grows."""
    places: dict = {}
    for i, line in enumerate(a):
        places.setdefault(line, []).append(i)
    # Only the sets of frequent lines are kept, as each takes a bit for every line of ``a``.
    often = {line: sum(1 << i for i in at) for line, at in places.items() if len(at) > 64}
    row = full = (1 << len(a)) - 1
    yield row
    for line in b:
        same = row & (often[line] if line in often else sum(1 << i for i in places.get(line, ())))
        row = (row + same | row & ~same) & full
        yield row


def _common_upto(a: list, b: list) -> np.ndarray:
    """The length of the longest common subsequence of ``b`` with the first 0, 1, 2, ... lines of ``a``."""
    for row in _rows(a, b):
        pass
    grown = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(a)] == 0
    return np.concatenate([[0], np.cumsum(grown)])


def _by_table(a: list, b: list) -> set[int]:
    rows = list(_rows(a, b))
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif not rows[j - 1] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def text_key(text: str) -> int:
    """A 64-bit hash that stands for a text where only equality counts."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def main_text(page: str, neighbour: list[int]) -> str:
    """The page's main text, one line per block, given the keys of the neighbour's lines outside articles."""
    lines = lines_of(page)
    outside = [i for i, line in enumerate(lines) if not line.article]
    shared = {outside[i] for i in common_lines([text_key(lines[i].text) for i in outside], neighbour)} if neighbour else set()
    return "\n".join(line.text for i, line in enumerate(lines) if not line.frame and i not in shared)


def content_key(lines: list[Line]) -> int:
    """Equal for pages that differ at most in their marked frames, such as copies with other adverts."""
    return text_key("\n".join(line.text for line in lines if not line.frame))


def neighbours(pages: DataFrame, folder: str) -> DataFrame:
    """(id, neighbour) for pages (id, url, content): the nearest page by URL path within the host that has another text.

    It is the page before, or after the first; pages whose host has no other
    text are left out.  Copies have the same content key and are paired as one
    page, as a page compared with its own copy would lose everything.  Pages are dealt
    out by ranges of host and path, so that a large host spans many tasks; the
    pages at the ends of a range are handed to the next ones.
    """
    order = ["host", "path", "id"]
    url = F.lower(F.coalesce("url", F.lit("")))
    keyed = pages.select(
        F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1).alias("host"),
        F.rtrim(F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1), F.lit("/")).alias("path"), "id", "content")
    keyed = keyed.withColumn("copies", F.xxhash64("host", "content"))
    firsts = keyed.groupBy("copies").agg(F.min(F.struct(*order)).alias("first")).select("first.*", "copies")
    firsts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/order")
    placed = pages.sparkSession.read.parquet(f"{folder}/order")
    row = F.struct(*order)
    parts = Window.orderBy("part")  # one row per task of the step before
    ends = placed.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    ends = ends.select("part", F.array(F.lag("last").over(parts), F.lead("first").over(parts)).alias("rows"))
    ends = ends.select("part", F.explode("rows").alias("row")).where("row IS NOT NULL")
    own = placed.withColumn("own", F.lit(True)).unionByName(ends.select("row.*", "part", F.lit(False).alias("own")), allowMissingColumns=True)
    near = Window.partitionBy("part").orderBy(*order)
    before, after = F.lag(F.struct("host", "id")).over(near), F.lead(F.struct("host", "id")).over(near)
    paired = own.withColumns({"before": before, "after": after}).where("own").select(
        "copies", F.when(F.col("before.host") == F.col("host"), F.col("before.id"))
        .when(F.col("after.host") == F.col("host"), F.col("after.id")).alias("neighbour")).where("neighbour IS NOT NULL")
    return keyed.select("id", "copies").join(paired, "copies").where("id <> neighbour").select("id", "neighbour").dropDuplicates(["id"])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every page; the text is empty if there is none or ``html`` is null."""
    spark, folder = pages.sparkSession, new_work_dir(pages.sparkSession, "main-text")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = pa.struct([("content", pa.int64()), ("lines", pa.list_(pa.int64()))])

    @F.arrow_udf("content long, lines array<long>")
    def page_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cut = (lines_of(p.as_py() or "") for p in batch)
            yield pa.array([{"content": content_key(lines), "lines": [text_key(line.text) for line in lines if not line.article]} for lines in cut], kind)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for page, near in batches:
            yield pa.array([main_text(p.as_py() or "", n.as_py() or []) for p, n in zip(page, near)], pa.string())

    pages.select("id", "url", page_lines("html").alias("page")).write.parquet(f"{folder}/lines")
    stored = spark.read.parquet(f"{folder}/lines")
    lines = stored.select(F.col("id").alias("neighbour"), "page.lines").dropDuplicates(["neighbour"])
    neighbours(stored.select("id", "url", "page.content"), folder).join(lines, "neighbour").select("id", "lines").write.parquet(f"{folder}/neighbours")
    near = spark.read.parquet(f"{folder}/neighbours")
    return pages.join(near, "id", "left").select(F.col("id").alias("page_id"), "url", text_of("html", "lines").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
