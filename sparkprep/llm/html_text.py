"""Main text of web pages: page structure, then differences between neighbouring URLs.

Pages are read into lines, one for each block of text. Whatever a page marks as menu, form,
advert and the like is left out. The frame of the site shows by comparison: pages of a host are
sorted by URL path, each is aligned with the nearest different page, and lines that both share go.
Where pages mark their article, the mark tells copies of an article from other pages, so that
copies at two URLs do not delete each other. A line inside a marked article goes only if most pages
of the host share it with their neighbour; a sentence that recurs in a few articles stays.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, blocks
from sparkprep.session import bound_arrow_batches, reliable_checkpoint

# What follows a tag's name: quotes count after "=" only. A "<" outside them means that the tag
# never closed, so damaged pages are read in linear time.
ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
# Comments, elements whose content is no markup, tags, and text.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*+)({ATTRIBUTES})>|<[!?/][^<>]*+>|([^<]+|<)", re.IGNORECASE | re.DOTALL)
HINTS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
DROPPED = set("head nav footer aside button select menu dialog object canvas audio video".split())
MAIN = {"article", "main"}
# Whole names in a class, id or role that mark an element as not part of the article.
NOT_ARTICLE = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
                  "footer menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
                  "social sponsor sponsored subscribe toolbar widget".split())
# A discussion can be longer than its article, so its length says nothing.
DISCUSSION = set("comment comments disqus replies".split())


def read_lines(page: str) -> tuple[list[str], list[bool]]:
    """The text blocks of a page in order, and whether each lies in a marked article.

    Forms and elements with a name in ``NOT_ARTICLE`` are left out, unless they hold most of the
    text in marked articles or, on pages without any, most of the page's text.
    """
    found: list[tuple[list[tuple[str, int]], bool]] = []  # blocks: texts with the number of the doubtful element around them
    open_: list[str] = []       # open elements
    times = Counter()           # how many of each are open
    dropped = -1                # depth at which a dropped element began, -1 if none
    articles = 0                # marked articles that are open
    doubtful: list[int] = []    # depths of the open elements that are left out unless they hold most of the text
    parents = [0]               # for each doubtful element the one around it; 0 stands for the page
    inside = 0                  # the innermost one that is open
    parts: list[tuple[str, int]] = []

    def end_block() -> None:
        nonlocal parts
        if parts:
            found.append((parts, articles > 0))
            parts = []

    def leave() -> None:
        nonlocal dropped, inside
        if len(open_) <= dropped:
            dropped = -1
        while doubtful and len(open_) <= doubtful[-1]:
            doubtful.pop()
            inside = parents[inside]

    for token in TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text is not None:
            if dropped < 0:
                parts.append((text, inside))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br" and dropped < 0:
                parts.append((" ", inside))
        elif dropped < 0:
            end_block()
        if closing:
            if times[tag]:
                while True:
                    last = open_.pop()
                    times[last] -= 1
                    articles -= last in MAIN
                    if last == tag:
                        break
                leave()
        elif tag not in VOID and not attributes.endswith("/"):
            if tag == "p":  # ends the paragraph before it and what that left open
                depth = len(open_)
                while times["p"] and depth and open_[depth - 1] in INLINE:
                    depth -= 1
                if depth and open_[depth - 1] == "p":
                    times.subtract(open_[depth - 1:])
                    del open_[depth - 1:]
                    leave()
            if dropped < 0:
                names = _names(attributes) if attributes and tag not in ("body", "html") else set()
                if tag in DROPPED or tag == "header" and not articles or "hidden" in names or not DISCUSSION.isdisjoint(names):
                    dropped = len(open_)
                elif tag == "form" or not NOT_ARTICLE.isdisjoint(names):
                    doubtful.append(len(open_))
                    parents.append(inside)
                    inside = len(parents) - 1
            open_.append(tag)
            times[tag] += 1
            articles += tag in MAIN
    if dropped < 0:
        end_block()

    held = [0] * len(parents)
    marked = any(main and any(text.strip() for text, _ in block) for block, main in found)
    for block, main in found:
        if main or not marked:
            for text, around in block:
                held[around] += len(text.strip())
    for i in range(len(parents) - 1, 0, -1):
        held[parents[i]] += held[i]
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and 2 * held[i] > held[0]
    lines, in_article = [], []
    for block, main in found:
        if line := " ".join(html.unescape("".join(text for text, around in block if kept[around])).split()):
            lines.append(line)
            in_article.append(main)
    return lines, in_article


def _names(attributes: str) -> set[str]:
    """The names in class, id, role and label, and "hidden" for elements that are not shown."""
    names = {name for m in HINTS.finditer(attributes) for name in m[1].strip("\"'").lower().split()} - {"hidden"}
    return names | {"hidden"} if HIDDEN.search(attributes) else names


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``: the longest rising run of
    matching places."""
    where = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        where[b[j]].append(j)
    ends: list[int] = []            # smallest last place in b of a run of each length
    tails: list[tuple] = []         # the runs themselves, linked backwards
    for i, line in enumerate(a):
        for j in where.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, tails[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                tails.append(link)
            elif j < ends[k]:
                ends[k], tails[k] = j, link
    out, link = [], tails[-1] if tails else None
    while link:
        out.append(link[0])
        link = link[1]
    return out[::-1]


def _same_text(a: dict, b: dict) -> bool:
    """Whether two pages have the same lines, or one holds more than two thirds of the lines and of
    the characters that the other marks as its article."""
    if a["lines"] == b["lines"]:
        return True
    for page, other in ((a, set(b["lines"])), (b, set(a["lines"]))):
        marked = [(line, size) for line, size in zip(page["lines"], page["marked"]) if size]
        both = [size for line, size in marked if line in other]
        if 3 * len(both) > 2 * len(marked) and 3 * sum(both) > 2 * sum(size for _, size in marked):
            return True
    return False


def _nearest(rows: list[dict], before: dict | None, after: dict | None) -> list[dict | None]:
    """For each page of a sorted list the nearest page of its host with another text: the one of
    the two around it whose path begins alike for longer."""
    def walk(rows: list[dict], last: dict | None) -> list[dict | None]:
        out, other = [], None  # other: the last page that differs from ``last``
        for row in rows:
            if last is None or last["host"] != row["host"]:
                other = None
            elif not _same_text(last, row):
                other = last
            last = row
            out.append(other)
        return out

    def alike(a: str, b: str) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    back, ahead = walk(rows, before), walk(rows[::-1], after)[::-1]
    return [max((p for p in (x, y) if p), key=lambda p: alike(p["path"], row["path"]), default=None) for row, x, y in zip(rows, back, ahead)]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the HTML, plus ``text``: the blocks of the main text, joined
    by line ends.

    Null and empty pages, and pages without text, have an empty text. A page whose URL is null
    belongs to a host without a name. Copies of a page or of its article are no neighbours of it,
    so they do not delete each other. Lines of a marked article go only if over half of the host's
    pages share them with their neighbour. Pages without a neighbour keep the lines of their marked
    article, or all lines if they mark none.
    Rows that repeat count as copies. A column named ``text`` is replaced.
    """
    bound_arrow_batches(pages.sparkSession, BATCH_BYTES)
    keep = [c for c in pages.columns if c.lower() not in ("text", html_col.lower())]
    source = pages.select(*keep, F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("_html"))
    source = source.withColumn("_key", F.xxhash64("_html"))
    url = F.lower(F.coalesce(F.col(url_col).cast("string"), F.lit("")))
    host = F.regexp_replace(F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), r"^www\.", "")
    path = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "_html", BATCH_BYTES // 2):
            found, marked = [], []
            for page in batch.column(3).to_pylist():
                lines, main = read_lines(page)
                found.append([xxhash.xxh64_intdigest(x) >> 1 for x in lines])
                marked.append([len(x) * inside for x, inside in zip(lines, main)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.int64())), pa.array(marked, pa.list_(pa.int32()))],
                                             ["host", "path", "key", "lines", "marked"])

    # Hashes of the lines, and the lengths of those in a marked article, are enough to compare pages.
    outlines = (source.select(host.alias("host"), path.alias("path"), F.col("_key").alias("key"), "_html")
                .mapInArrow(outline, "host string, path string, key bigint, lines array<bigint>, marked array<int>")
                .where("size(lines) > 0").dropDuplicates(["host", "path", "key"]))
    slices = reliable_checkpoint(outlines.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key"))
    row = F.struct("host", "path", "key", "lines", "marked")
    edges = sorted(((r["part"], r["first"].asDict(), r["last"].asDict()) for r in slices.groupBy(F.spark_partition_id().alias("part"))
                    .agg(F.min(row).alias("first"), F.max(row).alias("last")).toLocalIterator()), key=lambda e: e[0])
    around = {part: (edges[i - 1][2] if i else None, edges[i + 1][1] if i + 1 < len(edges) else None) for i, (part, _, _) in enumerate(edges)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            near = _nearest(rows, *around[rows[0]["part"]])
            shared = [shared_lines(row["lines"], other["lines"]) if other else None for row, other in zip(rows, near)]
            doubtful = [None if places is None else list({row["lines"][i] for i in places if row["marked"][i]}) for row, places in zip(rows, shared)]
            inside = [None if places is None else [row["lines"][i] if row["marked"][i] else None for i in places] for row, places in zip(rows, shared)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows]) for c in ("host", "path", "key")]
                + [pa.array(shared, pa.list_(pa.int32())), pa.array(inside, pa.list_(pa.int64())), pa.array(doubtful, pa.list_(pa.int64()))],
                ["_host", "_path", "_key", "_places", "_inside", "_doubtful"])

    compared = (slices.withColumn("part", F.spark_partition_id())
                .mapInArrow(compare, "_host string, _path string, _key bigint, _places array<int>, _inside array<bigint>, _doubtful array<bigint>"))
    # Lines of marked articles that most pages of a host share: at most twice as many as a page has on average.
    sizes = slices.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("pages"))
    frequent = (compared.select("_host", F.explode("_doubtful").alias("line")).groupBy("_host", "line").count()
                .join(sizes, "_host").where("2 * count > pages").groupBy("_host").agg(F.collect_list("line").alias("_frequent")))
    # Each host's short list is repeated for 64 parts of its pages, so that a large host is joined in many tasks.
    frequent = frequent.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(63))))
    frame = (compared.where("_places is not null").withColumn("_part", F.pmod("_key", F.lit(64)).cast("int")).join(frequent, ["_host", "_part"], "left")
             .select("_host", "_path", "_key", F.expr("""filter(_places, (place, i) ->
                 _inside[i] is null or array_contains(coalesce(_frequent, array()), _inside[i]))""").alias("_shared")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "_html", BATCH_BYTES // 2):
            texts = []
            for page, shared in zip(batch.column(len(keep)).to_pylist(), batch.column(len(keep) + 1).to_pylist()):
                lines, main = read_lines(page)
                if shared is None:
                    kept = [line for line, inside in zip(lines, main) if inside or not any(main)]
                else:
                    gone = set(shared)
                    kept = [line for i, line in enumerate(lines) if i not in gone]
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema]
    return (source.withColumns({"_host": host, "_path": path}).join(frame, ["_host", "_path", "_key"], "left")
            .select(*keep, "_html", "_shared").mapInArrow(write, ", ".join([*fields, "text string"])))
