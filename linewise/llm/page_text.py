"""Main text of web pages, by differencing pages that are neighbours in their host.

The different texts of a host are ordered by path, so that the nearest address stands beside
each. The text blocks of both are aligned by a longest common subsequence; what they share
is the site's own text and goes, together with everything that the markup itself sets apart:
menus, headers, footers, sidebars, notices, adverts, forms, scripts. Where a page marks articles,
each of them stays or goes as a whole, so that an article keeps a line that its neighbour quotes
and a teaser that stands on both pages is dropped.

Only addresses and digests are sorted and only hashes of blocks are compared. The text of the
pages moves only if many of them lose blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StringType, StructType

from linewise.llm.similar_sets import stored
from linewise.operators.sequences import previous_rows

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*+"|'[^']*+'|[^'">])*+)(?:>|$|(?=['"]))""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

# Elements whose content is raw text and never shown.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"})
# Elements that hold no article text.
ASIDE = frozenset({"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"})
# Words in class, id or role that mark such content in general-purpose elements.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset({"article", "main"})
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)


def _set_apart(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("body", "html") or not attributes:
        return False
    words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", m[1].lower())}
    return not words.isdisjoint(ASIDE_WORDS)


def text_blocks(page: str | None) -> list[tuple[str, int]]:
    """The blocks of text on a page that its markup does not set apart, in page order, each
    with the number of the innermost article that it lies in (0 if in none). Unclosed and wrongly nested elements are tolerated; a tag
    with a quote that is never closed ends there."""
    blocks: list[tuple[str, int]] = []
    open_tags: list[tuple[str, bool, int]] = []  # tag, set apart, article
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    apart, article, n_articles = False, 0, 0

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, article))

    page, at = page or "", 0
    while at < len(page):
        m = _TAG.search(page, at)
        if not apart:
            parts.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br" and not apart:
            parts.append(" ")
        if m[1]:
            if n_open[tag]:
                closed = None
                while closed != tag:
                    closed = open_tags.pop()[0]
                    n_open[closed] -= 1
                _, apart, article = open_tags[-1] if open_tags else ("", False, 0)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in BLOCKS or tag in ASIDE:
            if tag in ARTICLE:
                article = n_articles = n_articles + 1
            apart = apart or _set_apart(tag, m[3], article > 0)
            open_tags.append((tag, apart, article))
            n_open[tag] += 1
        elif tag not in VOID and not apart and _set_apart(tag, m[3], article > 0):
            flush()
            apart = True
            open_tags.append((tag, apart, article))
            n_open[tag] += 1
    flush()
    return blocks


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    One row of the usual table is a single number with a bit for each line of ``other``; a bit is
    0 where the subsequence grows. Lines that start or end both pages alike are matched first.
    Few rows are kept and those between them are computed again, so that long pages fit."""
    start = 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(lines) - end, len(lines))}
    middle, rest = lines[start : len(lines) - end], other[start : len(other) - end]
    places: dict = {}
    for j, line in enumerate(rest):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(rest)) - 1

    def rows_from(row: int, part: list) -> list[int]:
        rows = [row]
        for line in part:
            grown = row & places.get(line, 0)
            row = (row + grown | row - grown) & every
            rows.append(row)
        return rows

    step = isqrt(len(middle)) + 1
    parts = [middle[i : i + step] for i in range(0, len(middle), step)]
    kept = [every]
    for part in parts:
        kept.append(rows_from(kept[-1], part)[-1])
    j = len(rest)
    for k in reversed(range(len(parts))):
        rows = rows_from(kept[k], parts[k])
        i = len(parts[k])
        while i and j:
            if rows[i] >> j - 1 & 1:
                j -= 1
            else:
                i -= 1
                if rows[i] >> j - 1 & 1:
                    found.add(start + k * step + i)
                    j -= 1
    return found


_BLOCKS = ArrayType(StructType().add("text", StringType()).add("article", IntegerType()))


@F.arrow_udf(ArrayType(BooleanType()))
def _shared(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    """For each block of a page whether its neighbour shares it."""
    found = []
    for page, neighbour in zip(pages, neighbours):
        blocks = page.as_py()
        shared = shared_lines(blocks, neighbour.as_py())
        found.append([i in shared for i in range(len(blocks))])
    return pa.array(found, type=pa.list_(pa.bool_()))


def own_blocks(articles: list[int], shared: list[bool]) -> list[bool] | None:
    """For each block whether it is main text: an article stays whole if any of its blocks is the
    page's own, and without articles each block stands for itself. None if nothing shared has to
    go, or if the page would be left without text."""
    parts = articles if any(articles) else range(1, len(articles) + 1)
    own = {part for part, elsewhere in zip(parts, shared) if part and not elsewhere}
    return [part in own for part in parts] if own and not own.issuperset(filter(None, parts)) else None


@F.arrow_udf(ArrayType(BooleanType()))
def _own_blocks(articles: pa.Array, shared: pa.Array) -> pa.Array:
    return pa.array([own_blocks(a.as_py(), s.as_py()) for a, s in zip(articles, shared)], type=pa.list_(pa.bool_()))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first columns as they are, then a digest of the page's text and its blocks."""
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            blocks = [text_blocks(body.as_py()) for body in part.column("body")]
            digests = [blake2b("\n".join(text for text, _ in page).encode("utf-8", "replace"), digest_size=16).digest() for page in blocks]
            rows = [[{"text": text, "article": article} for text, article in page] for page in blocks]
            block = pa.struct([("text", pa.string()), ("article", pa.int32())])
            columns = [*part.columns[:-1], pa.array(digests, type=pa.binary()), pa.array(rows, type=pa.list_(block))]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "digest", "blocks"])


def _alike(path: str, other: str) -> Column:
    """How far two paths agree from their start."""
    differs = F.zip_with(F.split(path, ""), F.split(other, ""), lambda a, b: ~a.eqNullSafe(b))
    return F.when(F.col(path) == F.col(other), F.length(path) + 2).otherwise(F.array_position(differs, True))


def _nearest(texts: DataFrame) -> DataFrame:
    """For every text that is not alone on its host, its ``row`` and the row of the nearest text there.

    The texts are cut into ranges of addresses, whose borders are joined afterwards, so a host of
    any size is spread over many tasks and the cuts do not show in the result."""
    ranged = texts.repartitionByRange("host", "path", "digest").withColumn("part", F.spark_partition_id())
    pairs = previous_rows(stored(ranged, "page-places"), ["host"], ["path", "digest"], ["row"], F.col("part"), "near_")
    own, near = ["digest", "row", "path"], ["near_digest", "near_row", "near_path"]
    ways = [
        F.struct(*(F.col(c).alias(name) for c, name in zip([*these, *those[1:3]], [*own, "other", "other_path"])))
        for these, those in ((own, near), (near, own))
    ]
    return (
        pairs.select("host", F.inline(F.array(*ways)))
        .where("row is not null and other is not null")
        .groupBy("host", "digest", "row")
        .agg(F.max_by("other", F.struct(_alike("path", "other_path"), "other")).alias("other"))
    )


def extract_main_text(
    pages: DataFrame, url: str = "url", page: str = "html", into: str = "main_text", keep: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """The columns ``keep``, ``url`` and the main text of every page (empty where there is none).

    Every page is compared with the nearest page of its host that has another text. Of a page that
    marks articles, those with text of their own are the main text. Elsewhere it is all text but for
    the blocks that both pages share. Copies of a text stand at the first of their paths and get the
    same result. Null addresses count as one host, null pages have no text, and repeated pages each
    have a row.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(address, r"^(?:[a-zA-Z][\w+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    kept = [c for c in keep if c not in (url, into)]
    rows = pages.select(F.struct(*kept, url).alias("page"), host.alias("host"), path.alias("path"), F.col(page).alias("body"))
    schema = rows.drop("body").schema.add("digest", BinaryType()).add("blocks", _BLOCKS)
    parsed = stored(rows.mapInArrow(_parsed, schema).withColumn("row", F.monotonically_increasing_id()), "page-blocks")

    distinct = parsed.where(F.size("blocks.text") > 0).groupBy("host", "digest")
    nearest = _nearest(distinct.agg(F.min("path").alias("path"), F.min("row").alias("row")))
    pair = F.array(*(F.struct(F.lit(c == "row").alias("own"), F.col(c).alias("row")) for c in ("row", "other")))
    wanted = nearest.select("host", "digest", F.inline(pair))
    hashes = parsed.select("row", F.transform("blocks.text", lambda text: F.xxhash64(text)).alias("hashes")).join(wanted, "row")
    own_hashes, near_hashes = (F.first(F.when(side, F.col("hashes")), ignorenulls=True) for side in (F.col("own"), ~F.col("own")))
    shared = (
        hashes.groupBy("host", "digest")
        .agg(own_hashes.alias("own_hashes"), near_hashes.alias("near_hashes"))
        .where(F.arrays_overlap("own_hashes", "near_hashes"))
        .select("host", "digest", _shared("own_hashes", "near_hashes").alias("shared"))
    )
    articles = parsed.select("row", "host", "digest", F.col("blocks.article").alias("articles"))
    losing = articles.join(shared, ["host", "digest"]).select("row", _own_blocks("articles", "shared").alias("own"))
    # A stored list of the pages that lose blocks has a known size, so a short one goes to the pages instead of moving them.
    losing = stored(losing.where("own is not null"), "page-losses")
    marked = F.exists("blocks.article", lambda article: article > 0)
    main = F.filter("blocks", lambda block, i: F.coalesce(F.get("own", i), (block["article"] > 0) | ~marked))
    texts = parsed.join(losing, "row", "left").select("page", F.array_join(main["text"], " ").alias("text"))
    return texts.select("page.*", F.col("text").alias(into))
