"""Main text of web pages.

Markup settles most of a page: scripts, navigation, adverts, forms, comments and the like are never
text, and an ``article`` (or ``main``) element holds the text if there is one. Boilerplate without such marks
is what a site repeats, and a suffix array over all pages of a host (:mod:`host_suffixes`) shows it. From an article,
the notices go that nearly all articles of the host have; a line that some of them share is text. On pages without an
article, blocks that are mostly made of passages found on several different pages are removed. Unique runs stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.host_suffixes import PASSAGE, notice_places, page_tokens, repeated_places
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Elements whose content is not text of the page; tags in the first ones are not read.
RAW = frozenset("script style textarea title iframe".split())
SILENT = frozenset("noscript template svg math object select button".split())
#: Elements that hold the text, the surest first.
ZONES = ("article", "main")
#: Elements around the text.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
#: Values of class, id and role attributes that mark furniture, alone or with the words below before or after them.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer menu nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social
    sponsor sponsored subscribe toolbar widget contentinfo complementary search""".split())
BEFORE_NAMES = "site page main top bottom global primary secondary post entry header".split()
AFTER_NAMES = """area articles bar block box button buttons container form icons inner item items link links list posts section
    slot stories unit wrap wrapper""".split()
#: Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose end tag may be left out, and the tags that then end them.
ENDED_BY = {
    "p": frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
        h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()),
    "li": frozenset(["li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset("td th tr tbody tfoot".split())),
    "tr": frozenset("tr tbody tfoot".split()),
}

#: A tag that is never closed ends at the next one. Nothing is read twice, so broken pages take no longer.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+(?:>|(?=<)|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)(?:>|(?=<)|\Z)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LISTED = "|".join(sorted(FURNITURE_NAMES))
_FURNITURE_NAME = re.compile(rf"(?:(?:{'|'.join(BEFORE_NAMES)})[-_]+)*(?:{_LISTED})(?:[-_]+(?:{_LISTED}|{'|'.join(AFTER_NAMES)}|\d+))*")
_HEADING = re.compile("h[1-6]")
_VALUE = re.compile(r"""=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_HIDDEN = re.compile(r"""(?:^|\s)(?:aria-hidden\s*=\s*["']?true|style\s*=\s*(?:"[^"]*|'[^']*|\S*)display\s*:\s*none)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _hidden(attributes: str) -> bool:
    """Whether the element is hidden on every screen: by an attribute or its only class, not by one class of several."""
    if "hid" not in attributes and "none" not in attributes.lower():
        return False
    alone = any(kind.lower() == "class" and value.strip("\"' ").lower() == "hidden" for kind, value in _NAMES.findall(attributes))
    return alone or "hidden" in _VALUE.sub("", attributes).lower().split() or _HIDDEN.search(attributes) is not None


def _furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    # The id of a heading is made from its words and says nothing about its place.
    values = [value for kind, value in _NAMES.findall(attributes) if kind.lower() != "id" or not _HEADING.fullmatch(tag)]
    names = [name for value in values for name in value.strip("\"'").lower().split()]
    if tag in INLINE:  # inside a line, a comment is one in program code
        names = [name for name in names if "comment" not in name]
    return any(_FURNITURE_NAME.fullmatch(name) for name in names) or _hidden(attributes)


class _Open:
    """The open elements around a place in the page, the outermost first."""

    def __init__(self):
        self.names: list[str] = []
        self._zones: list[tuple[str, ...]] = [()]
        self._count: Counter[str] = Counter()

    def push(self, tag: str) -> None:
        self.names.append(tag)
        self._count[tag] += 1
        zones = self._zones[-1]
        self._zones.append((*zones, tag) if tag in ZONES and tag not in zones else zones)

    def cut(self, stay: int) -> None:
        self._count.subtract(self.names[stay:])
        del self.names[stay:], self._zones[stay + 1:]

    def zones(self) -> tuple[str, ...]:
        return self._zones[-1]

    def has(self, tag: str) -> bool:
        return self._count[tag] > 0


def _after_start(tag: str, around: list[str]) -> int:
    """How many of the elements around a start tag stay open."""
    stay = len(around)
    for k in range(len(around) - 1, -1, -1):
        if tag in ENDED_BY.get(around[k], ()):
            stay = k
        elif around[k] not in ENDED_BY and around[k] not in INLINE:
            break
    return stay


def _after_end(tag: str, around: _Open, skipped: int) -> int:
    """How many of the elements around an end tag stay open. A stray end tag does not end the article."""
    if not around.has(tag):
        return len(around.names)
    around = around.names
    for k in range(len(around) - 1, -1, -1):
        if around[k] == tag:
            return k
        if around[k] in ZONES and tag not in ZONES and not 0 <= skipped < k:
            break
    return len(around)


def _read(html: str, look_inside: bool) -> tuple[list[str], str, bool]:
    """Text blocks, the element that they come from, and whether a form or an article was skipped.

    With ``look_inside``, forms are read and an article ends the skipping of what is around it.
    """
    blocks: dict[str, list[str]] = {"": [], **{zone: [] for zone in ZONES}}
    line: list[str] = []
    # Open elements, the place of the skipped one among them, and how many of its name are open if it stands inside a line.
    around = _Open()
    skipped, same, at, passed = -1, 0, 0, False

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            for zone in ("", *around.zones()):
                blocks[zone].append(text)
        line.clear()

    while True:
        found = _TAG.search(html, at)
        if skipped < 0:
            line.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at, (close, tag, attributes) = found.end(), found.groups()
        if not tag:
            continue
        tag = tag.lower()
        alone = tag in _VOID or attributes.endswith("/")
        if tag in INLINE:
            if skipped >= 0:
                if around.names[skipped] == tag and not alone:
                    same += -1 if close else 1
                    if not same:
                        around.cut(skipped)
                        skipped = -1
            elif attributes and not close and not alone and _furniture(tag, attributes, True):
                end_block()
                skipped, same = len(around.names), 1
                around.push(tag)
            elif tag == "br":
                line.append(" ")
            continue
        if skipped < 0:
            end_block()
        if tag in RAW and not close and not alone:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        around.cut(_after_end(tag, around, skipped) if close else _after_start(tag, around.names))
        if len(around.names) <= skipped:
            skipped = -1
        if close or alone:
            continue
        if skipped >= 0 and tag in ZONES and around.names[skipped] not in SILENT:
            if look_inside or around.names[skipped] == "form":
                skipped = -1
            passed = True
        if skipped < 0 and (tag in SILENT or _furniture(tag, attributes, bool(around.zones()))):
            passed = passed or tag == "form"
            if tag != "form" or not look_inside:
                skipped = len(around.names)
        around.push(tag)
    end_block()
    return (*next(((blocks[z], z) for z in ZONES if blocks[z]), (blocks[""], "")), passed)


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """Text blocks in page order without furniture, and whether they come from an article or main element.

    An article inside furniture, or a form, is the page's text if it is longer than the text outside.
    """
    blocks, zone, passed = _read(html or "", False)
    if passed and zone != "article":
        inner, inner_zone, _ = _read(html, True)
        if sum(map(len, inner)) > sum(map(len, blocks)) * (1 if inner_zone != zone else 2):
            blocks, zone = inner, inner_zone
    return blocks, bool(zone)


def _own_text(blocks: list[str], places: list[int] | None) -> str:
    """The blocks that are not mostly repeated passages."""
    if places:
        sizes = np.array([len(tokens) for tokens in page_tokens(blocks)])
        change = np.zeros(sizes.sum() + 1, np.int64)
        change[places] += 1
        change[np.array(places) + PASSAGE] -= 1
        covered = np.add.reduceat(np.cumsum(change)[:-1] > 0, np.cumsum(sizes) - sizes, dtype=np.int64)
        blocks = [text for text, share in zip(blocks, covered / sizes, strict=True) if share <= 0.5]
    return "\n\n".join(blocks)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``url`` and ``text``, blocks joined by an empty line.

    Character references are decoded and white space inside a block is one space. Null or empty html
    gives an empty text. Pages without a host, as from a null url, are compared with each other. Ids may
    repeat. Other columns are ignored. ``pages`` must come from files or a written table.
    """
    scratch = ScratchTables(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = [page_blocks(html) for html in part.column(2).to_pylist()]
                text = pa.array(["\n\n".join(b) if sure else None for b, sure in found], pa.string())
                blocks = pa.array([None if sure else b for b, sure in found], pa.list_(pa.string()))
                yield pa.record_batch([part.column(0), part.column(1), text, blocks, part.column(3)], ["id", "url", "text", "blocks", "page"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [_own_text(*x) for x in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(text, pa.string())], ["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"),
                        F.monotonically_increasing_id().alias("page"))
    read = scratch.write(rows.mapInArrow(run, f"id {kind}, url string, text string, blocks array<string>, page long"), "page-blocks")
    read = read.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit("")))

    articles = read.where("text is not null")
    notices = notice_places(articles.select("page", "host", "text"), scratch)
    own = F.array_join(F.filter(F.split("text", "\n\n"), lambda _, place: ~F.array_contains("places", place)), "\n\n")
    settled = articles.join(notices, "page", "left").select("id", "url", F.when(F.col("places").isNull(), F.col("text")).otherwise(own).alias("text"))

    open_ = read.where("text is null")
    repeated = repeated_places(open_.select("page", "host", "blocks"), scratch)
    cleaned = open_.join(repeated, "page", "left").select("id", "url", "blocks", "places").mapInArrow(clean, f"id {kind}, url string, text string")
    return settled.unionAll(cleaned).toDF(id_col, "url", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
