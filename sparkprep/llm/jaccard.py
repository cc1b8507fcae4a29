"""Groups of documents with nearly the same word n-grams, by adaptive multi-match prefixes.

A document's set holds its distinct runs of words. If two sets are similar enough and all
n-grams are put in one order, rare ones first, then the beginnings of both sets share one n-gram;
beginnings longer by k - 1 share k. Every document picks its own k: a longer beginning meets more
documents, but fewer of them share enough to be compared in full. Its cost is estimated from
how often the n-grams occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, raw_texts
from sparkprep.llm.graph import connected_components
from sparkprep.session import bound_arrow_batches, output_path, reliable_checkpoint

SLOTS = 1 << 22  # counters of n-grams; n-grams that share one only look more frequent
SLOTS_AT_ONCE = 1 << 16
MOST_MATCHES = 8
LIST_ROWS = 4096  # documents with one n-gram that a task compares at once
SKETCH_BITS = 512
ID_SLOTS = 1 << 23
COMPARED_AT_ONCE = 50  # n-grams of a full comparison that cost as much as one shared n-gram


class WordHashes(dict):
    """64-bit hashes of words, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers in which every bit depends on all."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(32)


def word_runs(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; A-Z count as a-z. Shorter
    texts are one run; texts without words have none."""
    found = text.lower().split()
    single = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    words = min(words, len(found))
    runs = np.full(len(found) - words + 1 if words else 0, words, np.uint64)
    for k in range(words):
        runs = _mix(runs ^ single[k:k + len(runs)])
    return np.unique(runs)


def _sets(batch: pa.RecordBatch, words: int, hashes: WordHashes) -> Iterator[np.ndarray]:
    data, ends = raw_texts(batch.column(1))
    data = data.tobytes()
    return (word_runs(data[a:b], words, hashes) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def count_runs(texts: DataFrame, words: int) -> np.ndarray:
    """How many sets hold an n-gram of each slot. The table has the same size for every corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = np.zeros(SLOTS, np.int32), WordHashes()
        for batch in batches:
            slots = np.concatenate([np.zeros(0, np.uint64), *_sets(batch, words, hashes)]) % SLOTS
            counts += np.bincount(slots.astype(np.int64), minlength=SLOTS).astype(np.int32)
        if counts.any():
            parts = counts.reshape(-1, SLOTS_AT_ONCE)
            for at in range(len(parts)):
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([zlib.compress(parts[at].tobytes(), 1)])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int32).astype(np.int64)
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.minimum(counts, 2 ** 31 - 1).astype(np.int32).tobytes()])], ["part", "counts"])

    out = np.zeros((SLOTS // SLOTS_AT_ONCE, SLOTS_AT_ONCE), np.int32)
    schema = "part long, counts binary"
    for part, counts in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.int32)
    return out.ravel()


def needed(size: int, percent: int) -> int:
    """The least number of n-grams that a similar set shares with one of ``size``."""
    return -(-size * percent // 100)


def choose_matches(frequency: np.ndarray, size: int, percent: int) -> int:
    """How many shared n-grams to ask for at the lowest estimated cost: meetings by each n-gram of
    the beginning, and full comparisons, of which there can be no more than meetings / matches."""
    most = min(MOST_MATCHES, needed(size, percent))
    first = size - needed(size, percent) + 1
    meetings = np.cumsum(frequency[:first + most - 1])[first - 1:]
    return int(np.argmin(meetings * (1 + size / COMPARED_AT_ONCE / np.arange(1, most + 1)))) + 1


def sketch(runs: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` classes holds an odd number of ``runs``. Two sets differ in at
    least as many n-grams as their sketches differ in bits."""
    return np.packbits(np.bincount((runs >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1).view(np.int64)


def beginnings(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, size, digest, matches, runs, sketch) of every text's set. ``runs`` is its beginning, in the
    order of frequency, for ``matches`` shared n-grams."""
    frequency = texts.sparkSession.sparkContext.broadcast(count_runs(texts, words))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for runs in _sets(batch, words, hashes):
                if not len(runs):
                    rows.append((0, b"", 0, [], []))
                    continue
                often = frequency.value[runs % SLOTS]
                order = np.lexsort((runs, often))
                matches = choose_matches(often[order].astype(np.int64), len(runs), percent)
                first = runs[order[:len(runs) - needed(len(runs), percent) + matches]]
                rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), matches, first.view(np.int64), sketch(runs)))
            kinds = (pa.int32(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))], ["id", "size", "digest", "matches", "runs", "sketch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(compute, f"id {kind}, size int, digest binary, matches int, runs array<long>, sketch array<long>")


def meetings(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents of different parts that share enough n-grams of their beginnings, and may be
    similar by their sizes and sketches.

    ``rows`` has a row for each n-gram of a beginning. The documents with one n-gram are compared
    in blocks of about ``LIST_ROWS``, each pair of blocks by a task of its own, so an n-gram may
    occur in any share of the documents.
    """
    blocks = F.ceil(F.col("rows") / LIST_ROWS).cast("int")
    slot = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = (rows.withColumn("blocks", blocks).withColumn("slot", slot)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("run", F.least("slot", "other"), F.greatest("slot", "other")).alias("cell"), "run", "node", "slot", (F.col("slot") == F.col("other")).alias("inner"),
                      "part", "level", "matches", "size", "sketch"))

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        run, node, slot, inner, part, level, matches, size = (table.column(k).to_numpy() for k in range(1, 9))
        bits = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        for i in range(len(node) - 1):
            j = slice(i + 1, None)
            least, total = np.minimum(matches[i], matches[j]), size[i] + size[j]
            near = (part[j] != part[i]) & (run[j] == run[i]) & (inner[i] if inner[i] else slot[j] != slot[i]) & (np.maximum(level[i], level[j]) <= least)
            near &= np.minimum(size[i], size[j]) * 100 >= np.maximum(size[i], size[j]) * percent
            found = np.flatnonzero(near)
            differ = np.bitwise_count(bits[j][found] ^ bits[i]).sum(axis=1, dtype=np.int64)
            found = found[differ <= total[found] - 2 * -(-total[found] * percent // (100 + percent))]
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([node[i]]), pa.array([node[j][found]]), pa.array([least[found]])], ["a", "b", "least"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches):
            yield from compare(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches):
            b, least = (table[c].combine_chunks().flatten().to_numpy() for c in ("b", "least"))
            b, first, times = np.unique(b, return_index=True, return_counts=True)
            b = b[times >= least[first]]
            yield pa.RecordBatch.from_arrays([table["a"].combine_chunks()[:1], pa.array([b])], ["a", "b"])

    # The smaller node of a pair stands first, so that all its meetings come together.
    met = spread.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(meet, "a long, b array<long>, least array<int>")
    return met.repartition("a").sortWithinPartitions("a").mapInArrow(count, "a long, b array<long>").select("a", F.explode("b").alias("b"))


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which ``batches`` are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != key[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and a few others.

    They pass a bitmap of hashed ids, which has the same size for every corpus, so that a later
    join need not move all texts."""
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)) + 1  # bitmaps count from 1
    flags = np.zeros(ID_SLOTS // 8, np.uint8)
    for bucket, bits in ids.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        flags[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    flags = texts.sparkSession.sparkContext.broadcast(flags)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            yield batch.select([0, 1]).filter(pa.array((flags.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return texts.select("id", "text", slot.alias("slot")).mapInArrow(keep, texts.schema)


def similar_pairs(texts: DataFrame, traits: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar. The sets are made again from the texts,
    which are smaller."""
    pairs = reliable_checkpoint(pairs)
    for end in "ab":
        pairs = pairs.join(traits.select(F.col("node").alias(end), F.col("id").alias(f"id_{end}"), F.col("digest").alias(f"digest_{end}")), end)
    near = with_ids(texts, pairs.select(F.col("id_a").alias("id")).union(pairs.select("id_b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last = WordHashes(), (None, None)
        for batch in batches:
            keep = []
            for text_a, text_b, digest_a, digest_b in zip(*(batch.column(k) for k in range(2, 6))):
                text_b = text_b.as_py()
                if last[0] != text_b:  # rows with one b follow each other
                    last = text_b, word_runs(text_b.encode(), words, hashes)
                x, y = word_runs(text_a.as_py().encode(), words, hashes), last[1]
                common = len(x) + len(y) - len(np.union1d(x, y))
                own = xxhash.xxh3_128_digest(x.tobytes()) == digest_a.as_py() and xxhash.xxh3_128_digest(y.tobytes()) == digest_b.as_py()
                keep.append(own and common * 100 >= (len(x) + len(y) - common) * percent)  # an id may have several texts
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(near.select(F.col("id").alias("id_a"), F.col("text").alias("text_a")), "id_a")
            .join(near.select(F.col("id").alias("id_b"), F.col("text").alias("text_b")), "id_b"))
    return reliable_checkpoint(both.select("a", "b", "text_a", "text_b", "digest_a", "digest_b").mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word runs share at least ``percent`` in a
    hundred of all runs in either. ``component_id`` is the smallest id reachable over links.
    A text with fewer words is one run; null and blank texts have no run and no link. Repeated
    rows come back as often as they occur; other columns are dropped.

    Equal sets count as one document. Documents that share an n-gram are first compared with one
    of them only, which joins large groups of near copies at little cost; pairs are then sought
    between documents that are still apart.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark, BATCH_BYTES)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    path = output_path(spark, "beginnings")
    beginnings(texts, words, percent).withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    classes = reliable_checkpoint(found.where("size > 0").groupBy("digest").agg(F.min("node").alias("node")))
    single = found.join(classes.select("node"), "node", "left_semi")
    base = F.col("size") - F.ceil(F.col("size") * percent / 100)  # n-grams up to this place belong to every beginning
    runs = single.select("node", "size", F.posexplode("runs").alias("at", "run")).select("node", "run", F.greatest(F.lit(1), F.col("at") - base + 1).cast("int").alias("level"))
    often = runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows"), F.min("node").alias("first")).where("rows > 1")
    shared = reliable_checkpoint(runs.join(often, "run"))

    traits = reliable_checkpoint(single.join(shared.select("node").distinct(), "node", "left_semi").select("node", "id", "digest", "size", "matches", "sketch"))

    star = shared.where("node <> first").groupBy(F.col("first").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    for end in "ab":
        star = star.join(traits.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("matches").alias(f"matches_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    differ = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, v) -> s + v)")
    total = F.col("size_a") + F.col("size_b")
    star = star.where("met >= least(matches_a, matches_b)").where(differ <= total - 2 * F.ceil(total * percent / (100 + percent))).select("a", "b")
    near = similar_pairs(texts, traits, star, words, percent)
    parts = connected_components(near)
    apart = (shared.join(traits.select("node", "size", "matches", "sketch"), "node").join(parts, "node", "left")
             .withColumn("part", F.coalesce("component", "node")))
    mixed = apart.groupBy("run").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("run")
    links = near.union(similar_pairs(texts, traits, meetings(apart.join(mixed, "run", "left_semi"), percent), words, percent))

    named = (found.select("id", "size", "digest", "node").join(classes.withColumnRenamed("node", "class"), "digest", "left")
             .withColumn("class", F.coalesce("class", "node"))
             .join(connected_components(links).withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), "component_id")
