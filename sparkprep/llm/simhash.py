"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` bits agree in at least one of
``max_bits + 1`` bit blocks, so rows meet in the task of a block value they share. There
they are sorted by Gray rank, in which neighbours share most bits. Each upper node holds the
bits that all codes below it have in common; two nodes whose common bits already differ too
much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, raw_texts
from sparkprep.llm.graph import connected_components
from sparkprep.session import bound_arrow_batches, reliable_checkpoint

FAN = 16
PAIRS_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash over the XXH64 of every run of ``words`` words; A-Z count as a-z. Shorter
    texts are one run; texts without words give 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 15):
        part = ends[at:at + (1 << 15)]
        hashes = np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts[at:], part)], np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """(id, fp) per row; fp is the 64-bit fingerprint as a signed integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = raw_texts(batch.column(1))
            data = data.tobytes()
            values = np.fromiter((fingerprint(data[a:b], words) for a, b in zip(ends[:-1], ends[1:])), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(compute, f"id {kind}, fp bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in Gray-code order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs i < j of ``codes`` with equal ``groups`` whose codes differ in at
    most ``max_bits`` bits. ``codes`` are sorted by group, then by Gray rank."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    levels = [(codes, np.full(len(codes), full), groups, groups)]
    while len(levels[-1][0]) > 1:
        pattern, mask, first, last = levels[-1]
        cut = np.arange(0, len(pattern), FAN)
        same = np.bitwise_and.reduceat(mask, cut) & ~(np.bitwise_or.reduceat(pattern, cut) ^ np.bitwise_and.reduceat(pattern | ~mask, cut))
        levels.append((np.bitwise_and.reduceat(pattern, cut) & same, same, np.minimum.reduceat(first, cut), np.maximum.reduceat(last, cut)))
    a, b = np.divmod(np.arange(FAN * FAN), FAN)
    todo = [(len(levels) - 1, np.zeros(min(1, len(codes)), np.int64), np.zeros(min(1, len(codes)), np.int64))]
    while todo:
        level, i, j = todo.pop()
        pattern, mask, first, last = levels[level]
        near = (np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_bits) & (first[j] <= last[i]) & (first[i] <= last[j])
        i, j = i[near], j[near]
        if not level:
            yield i[i < j], j[i < j]
            continue
        below = len(levels[level - 1][0])
        step = PAIRS_AT_ONCE // (FAN * FAN)
        for at in range(0, len(i), step):
            x = (i[at:at + step, None] * FAN + a).ravel()
            y = (j[at:at + step, None] * FAN + b).ravel()
            keep = (x <= y) & (y < below)
            todo.append((level - 1, x[keep], y[keep]))


def spanning_links(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the index of a code of its component, equal within components."""
    root = np.arange(len(codes))
    for i, j in close_pairs(codes, groups, max_bits):
        while True:
            x, y = root[i], root[j]
            open_ = x != y
            if not open_.any():
                break
            i, j, x, y = i[open_], j[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def link_fingerprints(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all codes of column ``fp`` within ``max_bits`` bits of each
    other, directly or through others; at most one link per code and block."""
    cuts = np.linspace(0, 64, max_bits + 2).astype(int)
    keys = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fp", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)).alias("value"))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((gray_rank(fp), key))
            key, fp = key[order], fp[order]
            root = spanning_links(fp, key, max_bits)
            found = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(fp[found].view(np.int64)), pa.array(fp[root[found]].view(np.int64))], ["a", "b"])

        keys, fps = [], []
        for batch in batches:
            keys.append(np.asarray(batch.column(0)))
            fps.append(np.asarray(batch.column(1)).view(np.uint64))
            if sum(map(len, keys)) >= ROWS_AT_ONCE:  # whole groups go; the last one may continue
                key, fp = np.concatenate(keys), np.concatenate(fps)
                end = int(np.searchsorted(key, key[-1]))
                if end:
                    yield linked(key[:end], fp[:end])
                keys, fps = [key[end:]], [fp[end:]]
        if keys:
            yield linked(np.concatenate(keys), np.concatenate(fps))

    routed = (codes.select("fp").distinct().select("fp", F.explode(F.array(*keys)).alias("k"))
              .select(F.shiftleft("k.value", 4).bitwiseOR(F.col("k.block")).alias("key"), "fp"))
    return (routed.repartition("key").sortWithinPartitions("key").mapInArrow(join, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Equal fingerprints meet before the search,
    so groups of copies cost one code each. Repeated rows come back as often as they occur.
    """
    bound_arrow_batches(docs.sparkSession, BATCH_BYTES)
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, words))
    codes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    parts = connected_components(link_fingerprints(codes, max_bits))
    named = codes.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "component").select("fp", "component_id")
    return (prints.join(components, "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
