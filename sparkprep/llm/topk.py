"""Exact top-k search by inner product with a bit-sliced index.

The integer components of a block of vectors are stored as bitmaps: slice b of component d
holds bit b of that component for every vector. A query's scores are added up in the same
form, by carry-save adders on whole bitmaps, and the best rows are read off from the most
significant slice downward. Rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

BLOCK_ROWS = 1 << 16
MAX_TASKS = 10_000


class BitSlicedIndex:
    """Bitmaps over the rows of an integer matrix."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = int(values.min(initial=0))
        self.bits = max(1, int(values.max(initial=0) - self.low).bit_length())
        lifted = np.ascontiguousarray((values - self.low).T).astype(np.uint64)
        pad = -self.rows % 64
        planes = [np.packbits(np.pad((lifted >> np.uint64(b) & np.uint64(1)).astype(np.uint8), ((0, 0), (0, pad))), axis=1, bitorder="little").view(np.uint64)
                  for b in range(self.bits)]
        self.slices = np.stack(planes)  # bit, component, words
        self.inverse = ~self.slices
        self.all = np.packbits(np.arange(self.rows + pad) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of every row's inner product with ``weights``, up
        to a constant that is the same for all rows. A negative weight counts the inverse."""
        size = np.abs(weights)
        columns: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + self.bits)]
        for j in range(int(size.max(initial=0)).bit_length()):
            has = (size >> j & 1).astype(bool)
            plus, minus = np.flatnonzero(has & (weights > 0)), np.flatnonzero(has & (weights < 0))
            for b in range(self.bits):
                columns[j + b] += [self.slices[b, plus], self.inverse[b, minus]]
        out, carried = [], []
        at = 0
        while at < len(columns) or carried:
            todo = np.concatenate([*(columns[at] if at < len(columns) else []), *carried])
            carried = []
            while len(todo) > 2:
                third = len(todo) // 3
                a, b, c = todo[:third], todo[third:2 * third], todo[2 * third:3 * third]
                half = a ^ b
                carried.append((a & b) | (half & c))
                todo = np.concatenate([half ^ c, todo[3 * third:]])
            if len(todo) == 2:
                carried.append(todo[:1] & todo[1:])
                todo = todo[:1] ^ todo[1:]
            out.append(todo[0] if len(todo) else np.zeros_like(self.all))
            at += 1
        return out

    def top(self, weights: np.ndarray, k: int) -> np.ndarray:
        """The rows of the ``k`` highest inner products, ties to smaller row numbers."""
        tied, sure = self.all.copy(), np.zeros_like(self.all)
        missing = k
        for plane in reversed(self.scores(weights)):
            ahead = tied & plane
            n = int(np.bitwise_count(ahead).sum())
            if n > missing:
                tied = ahead
            else:
                sure |= ahead
                tied &= ~plane
                missing -= n
                if not missing:
                    break
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        return np.concatenate([rows(sure), rows(tied)[:missing]])


def _matrix(values: pa.ListArray) -> np.ndarray:
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query with all
    vectors of another id, ranks from 1, ties to the smaller id; fewer if there are fewer.

    Both tables have ``vec_id`` and ``values``, an array of integers. Rows with a null id, a
    null array or a null component take no part. Shorter arrays count as if filled up with
    zeros. Repeated rows count as often as they occur, and other columns are ignored.

    Vectors are dealt at random to blocks of about 65,536 rows, so that a repeated id fills no
    block. The queries travel to the blocks, and a task indexes its block once, then reads
    queries as they come. Only a table with fewer blocks than the cluster has cores
    sends each block to several tasks, which share the queries.
    """
    usable = "vec_id is not null and values is not null and not exists(values, x -> x is null)"
    vectors, queries = (t.where(usable).select(F.col("vec_id").cast("long"), F.col("values").cast("array<bigint>")) for t in (vectors, queries))
    n_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    shares = max(1, vectors.sparkSession.sparkContext.defaultParallelism // n_blocks)
    # A draw must not change when a lost task is repeated, so it is written down.
    dealt = vectors if n_blocks == 1 else reliable_checkpoint(vectors.withColumn("block", F.floor(F.rand(7) * n_blocks)))
    block = F.lit(0) if n_blocks == 1 else F.col("block")

    def routed(rows: DataFrame, block: Column, share: Column, is_query: bool) -> DataFrame:
        return (rows.withColumn("_block", block).withColumn("_share", share)
                .select((F.col("_block") * shares + F.col("_share")).cast("int").alias("part"), F.lit(is_query).alias("is_query"), "vec_id", "values"))

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = (routed(dealt, block, each(shares), False)
           .union(routed(queries, each(n_blocks), F.pmod(F.xxhash64("vec_id"), F.lit(shares)), True))
           .repartitionById(min(n_blocks * shares, MAX_TASKS), F.col("part") % MAX_TASKS)
           .sortWithinPartitions("part", "is_query", "vec_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, index = None, [], None
        for batch in batches:
            parts, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(parts)]):
                if start == end:
                    continue
                if parts[start] != part:
                    part, held, index = parts[start], [], None
                rows = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(rows)
                elif held or index:
                    if index is None:
                        ids = np.concatenate([r.column(2).to_numpy() for r in held])
                        values = _matrix(pa.concat_arrays([r.column(3) for r in held]))
                        held, index = [], BitSlicedIndex(values)
                    yield _nearest(index, ids, values, rows, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest(index: BitSlicedIndex, ids: np.ndarray, values: np.ndarray, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """(query_id, vec_id, score) of the best ``k`` rows of one block; ``ids`` ascend."""
    asked = _matrix(queries.column(3))
    width = min(asked.shape[1], values.shape[1])
    query_ids, near_ids, scores = [], [], []
    for query_id, query in zip(queries.column(2).to_numpy(), asked):
        weights = np.zeros(values.shape[1], np.int64)
        weights[:width] = query[:width]
        own = np.searchsorted(ids, [query_id, query_id + 1])
        rows = index.top(weights, k + int(own[1] - own[0]))
        rows = rows[ids[rows] != query_id]
        score = values[rows] @ weights
        best = np.lexsort((ids[rows], -score))[:k]
        query_ids.append(np.full(len(best), query_id))
        near_ids.append(ids[rows[best]])
        scores.append(score[best])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (query_ids, near_ids, scores)], ["query_id", "vec_id", "score"])
