"""Removal of passages that occur more than once in a corpus, with suffix arrays.

Strings of ``length`` bytes that are equal contain the same rarest piece: the one of their
32-byte pieces with the smallest hash. Each text is cut into runs of places whose strings
share that piece, its anchor, so equal strings always meet in the shard of one anchor. Runs
that are equal as a whole are counted and kept once. The different ones of a shard get a
suffix array, in which equal strings are neighbours with a long common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, blocks, raw_texts
from sparkprep.llm.suffix import common_prefixes, suffix_array
from sparkprep.session import bound_arrow_batches, output_path, reliable_checkpoint

ANCHOR = 32
# Shards are sorted together up to so many bytes; sorting takes about 60 times as much memory.
SHARD_BYTES = 1 << 19
MIXERS = np.random.default_rng(5).integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def piece_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for every ``length`` bytes (8 or more) of ``data``, from each place on. Equal bytes
    have equal numbers; different ones may share one, so it serves to choose anchors only."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.ndarray((len(data) - 7,), np.uint64, np.ascontiguousarray(data), strides=(1,)).copy()
    covered, level = 8, 0
    while covered < length:  # two overlapping halves cover any length
        step = min(covered, length - covered)
        hashes = hashes[:-step] * MIXERS[level] + hashes[step:]
        covered, level = covered + step, level + 1
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIXERS[-1]
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], up_to[width - 1:width - 1 + count])


def cut_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings share their anchor: first place, number of places, anchor,
    hash of all their bytes, and whether the anchor occurs in them more than once."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    width = length - ANCHOR + 1
    hashes = piece_hashes(data, ANCHOR)
    lowest = _lowest(hashes, width)
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    last = np.append(first[1:], len(lowest)) - 1
    anchor = lowest[first]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    twice = np.zeros(len(first), bool)
    for at in range(0, len(first), 2048):
        part = slice(at, at + 2048)
        left = (windows[first[part]] == anchor[part, None]).argmax(axis=1) + first[part]
        right = last[part] + width - 1 - (windows[last[part]] == anchor[part, None])[:, ::-1].argmax(axis=1)
        twice[part] = left != right
    view = memoryview(np.ascontiguousarray(data))
    content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b + length]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
    return first, last - first + 1, anchor, content, twice


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def repeated_places(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the ``length`` bytes from each place on occur at another place."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = b"\0".join([*pieces, b""])
    ends = np.cumsum(sizes + 1)
    limit = np.repeat((ends - 1).astype(np.int32), sizes + 1)
    text = np.frombuffer(data, np.uint8).astype(np.uint16) + 2
    text[ends - 1] = 1
    order = suffix_array(np.append(text, np.uint16(0)))[1:]
    before = np.full(len(data), -1, np.int32)
    before[order[1:]] = order[:-1]
    long = common_prefixes(data, before, limit) >= length
    repeated = long.copy()
    repeated[before[long]] = True
    return [repeated[e - 1 - s:max(e - length, e - 1 - s)] for s, e in zip(sizes.tolist(), ends.tolist())]


def whole_shards(batches: Iterator[pa.RecordBatch], limit: int = SHARD_BYTES) -> Iterator[pa.Table]:
    """Rows sorted by ``anchor`` in tables of about ``limit`` bytes of ``piece``, however large the batches
    are. All rows of an anchor are in one table."""
    held, size = [], 0
    for batch in blocks(batches, "piece", limit):
        held.append(batch)
        size += batch["piece"].nbytes
        if size >= limit:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table["anchor"].to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))  # the last shard may continue
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size = table.slice(cut)["piece"].nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   shard_limit: int = 2 << 20) -> DataFrame:
    """All columns of ``docs`` but the text, plus ``n_bytes``, ``removed`` and ``kept``.

    Every byte covered by a string of ``length`` UTF-8 bytes that also starts at another place
    of any text, the same one included, is removed. ``removed`` lists the (start, end) of each
    removed stretch in bytes; ``kept`` is the rest. Strings never reach from one text into the
    next. Null texts count as empty. Rows that repeat id and text are copies of each other.
    Columns named like a result are replaced. ``length`` must exceed 40.

    An anchor whose different runs exceed ``shard_limit`` bytes is not sorted in one task: the
    strings of its runs get a 128-bit hash each and are counted across all tasks instead.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark, BATCH_BYTES)
    results = ("n_bytes", "removed", "kept")
    keep = [c for c in docs.columns if c.lower() not in (*results, text_col.lower())]
    keyed = docs.select(*keep, F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("_text"))
    keyed = keyed.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64("_text").alias("hash")))
    key_type = keyed.schema["_key"].dataType.simpleString()
    texts = keyed.select("_key", "_text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = raw_texts(batch.column(1))
            rows, parts = [], []
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                if b - a >= length:
                    parts.append(cut_runs(data[a:b], length))
                    rows.append(np.full(len(parts[-1][0]), i))
            if rows:
                first, count, anchor, content, twice = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(first), pa.array(count),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(twice)], ["_key", "start", "places", "anchor", "content", "twice"])

    path = output_path(spark, "runs")
    texts.mapInArrow(runs, f"_key {key_type}, start bigint, places bigint, anchor bigint, content bigint, twice boolean").write.parquet(path)
    found = spark.read.parquet(path)
    shared = found.join(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("any")).where("n > 1 or any").select("anchor"), "anchor", "left_semi")
    contents = reliable_checkpoint(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), F.min(F.struct("_key", "start", "places")).alias("first")))
    whole = (shared.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
             .select("_key", "start", (F.col("start") + F.col("places") - 1 + length).alias("end")))

    shards = contents.groupBy("anchor").agg(
        F.sum(F.col("first.places") + length).alias("bytes"), F.count(F.lit(1)).alias("kinds"), F.max(F.expr("twice and n = 1")).alias("inner"))
    wanted = (contents.join(shards.where("kinds > 1 or inner"), "anchor")
              .select("first.*", "anchor", (F.col("n") == 1).alias("alone"), (F.col("bytes") > shard_limit).alias("wide"))
              .groupBy("_key").agg(F.collect_list(F.struct("start", "places", "anchor", "alone", "wide")).alias("runs")))
    pieces = texts.join(wanted, "_key").select("_key", "_text", F.explode("runs").alias("r")).select(
        "_key", "r.*", F.expr(f"substring(_text, int(r.start) + 1, int(r.places) + {length - 1})").alias("piece"))

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(table: pa.Table) -> pa.RecordBatch:
            flags = repeated_places(table["piece"].to_pylist(), length)
            rows, begin, end = [], [], []
            for i, (start, alone) in enumerate(zip(table["start"].to_pylist(), table["alone"].to_pylist())):
                if alone and flags[i].any():
                    a, b = _ranges(flags[i])
                    rows.append(np.full(len(a), i))
                    begin.append(a + start)
                    end.append(b - 1 + length + start)
            rows, begin, end = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, begin, end))
            return pa.RecordBatch.from_arrays([table["_key"].combine_chunks().take(pa.array(rows)), pa.array(begin), pa.array(end)], ["_key", "start", "end"])

        return map(solve, whole_shards(batches))

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                piece = memoryview(batch.column(3)[i].as_py())
                hashes = [xxhash.xxh3_128_digest(piece[at:at + length]) for at in range(len(piece) - length + 1)]
                places = np.arange(len(hashes)) + batch.column(1)[i].as_py()
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(hashes), i))), pa.array(places), pa.array([batch.column(2)[i].as_py()] * len(hashes)), pa.array(hashes, pa.binary())], ["_key", "start", "alone", "hash"])

    spans = f"_key {key_type}, start bigint, end bigint"
    sorted_ = (pieces.where("not wide").select("_key", "start", "anchor", "alone", "piece")
               .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_shards, spans))
    strings = (pieces.where("wide").select("_key", "start", "alone", "piece")
               .mapInArrow(hash_strings, f"_key {key_type}, start bigint, alone boolean, hash binary"))
    counted = (strings.where("alone").join(strings.groupBy("hash").count().where("count > 1").select("hash"), "hash", "left_semi")
               .select("_key", "start", (F.col("start") + length).alias("end")))
    covered = whole.union(sorted_).union(counted).groupBy("_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, parts in zip(batch.column(len(keep)), batch.column(len(keep) + 1)):
                text, merged, rest, at = text.as_py(), [], [], 0
                for start, end in sorted((p["start"], p["end"]) for p in parts.as_py() or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for m in merged:
                    rest.append(text[at:m["start"]])
                    at = m["end"]
                removed.append(merged)
                kept.append(b"".join([*rest, text[at:]]))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], [*keep, *results])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.select(*keep).schema]
    return (keyed.join(covered, "_key", "left").select(*keep, "_text", "_spans")
            .mapInArrow(cut, ", ".join([*fields, "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"])))
