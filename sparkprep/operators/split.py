"""Reproducible train / validation / test splits, class balance and oversampling.

Membership depends only on a seeded hash of each row's content, never on
partitioning or file order.  Exact per-class counts need each row's rank within
its class; a window over a whole class would put it in one task, so rows are
ranked inside hash-prefix buckets instead (the prefix preserves hash order), and a
small ``(class, bucket)`` count table supplies each bucket's running offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col

SPLIT_COL = "split"


def row_hash(df: DataFrame, seed: int, cols: list[str] | None = None) -> Column:
    """A seeded 64-bit hash of a row's content."""
    cols = cols if cols is not None else df.columns
    return F.xxhash64(F.lit(f"sparkprep:{seed}"), *[col(c) for c in cols])


def _bucket_bits(rows: int, per_bucket: int = 2_000) -> int:
    """Enough hash-prefix buckets that one bucket holds about ``per_bucket`` rows.  Buckets are
    small so that even one class of a mid-sized table is spread over all cores, and so are all
    later steps on the ranked rows."""
    return max(0, min(20, math.ceil(math.log2(max(1, rows) / per_bucket)))) if rows > per_bucket else 0


def ranked_within(df: DataFrame, groups: list[str], seed: int, rows: int | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """``df`` plus ``_rank`` (0-based, by seeded hash then content) and ``_size`` within
    ``groups``.  Rows with identical content are interchangeable, so ties among them
    are harmless.  ``by`` names the columns to hash (default: all); rows that agree in them
    get neighbouring ranks, in one task, so each value should have few rows."""
    content = df.columns
    h = row_hash(df, seed, by or content)
    if rows is None:
        rows = df.count()
    bits = _bucket_bits(rows)
    hashed = df.select("*", h.alias("_h"), F.shiftright(h, 64 - bits).alias("_b") if bits else F.lit(0).alias("_b"))
    gcols = [col(g) for g in groups]
    counts = hashed.groupBy(*gcols, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    # (group, bucket) rows are few; their running sums give each bucket's offset.
    w = Window.partitionBy(*gcols).orderBy("_b")
    offsets = counts.select(
        *[col(g).alias(f"_k{i}") for i, g in enumerate(groups)], F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*gcols)).alias("_size"),
    )
    within = Window.partitionBy(*gcols, "_b").orderBy("_h", *[col(c).asc_nulls_first() for c in content])
    numbered = hashed.withColumn("_rn", F.row_number().over(within))
    cond = F.col("_b") == F.col("_ob")
    for i, g in enumerate(groups):
        cond = cond & col(g).eqNullSafe(F.col(f"_k{i}"))
    joined = numbered.join(offsets, cond)
    return joined.select(*[col(c) for c in content], (F.col("_off") + F.col("_rn") - 1).alias("_rank"), "_size")


def three_way(df: DataFrame, groups: list[str], seed: int = 42, by: list[str] | None = None) -> DataFrame:
    """70/15/15 within each group: of ``n`` rows, ``h = (3n + 9) div 10`` are held out,
    ``(h + 1) div 2`` of them to test and the rest to validation; groups under 3 rows
    stay in train.  Rows that agree in the columns ``by`` share a split, except where a
    cut falls between them."""
    ranked = ranked_within(df, groups, seed, by=by)
    n, r = F.col("_size"), F.col("_rank")
    held = F.floor((n * 3 + 9) / 10)
    test = F.floor((held + 1) / 2)
    split = (
        F.when(n < 3, F.lit("train"))
        .when(r < test, F.lit("test"))
        .when(r < held, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.select(*[col(c) for c in df.columns], split.alias(SPLIT_COL))


def two_way(df: DataFrame, groups: list[str], test_size: float = 0.2, seed: int = 42,
            by: list[str] | None = None) -> DataFrame:
    """Train/test within each group: ``ceil(test_size * n)`` test rows for groups of at
    least 2 rows; smaller groups stay in train.  ``by`` as in ``three_way``."""
    ranked = ranked_within(df, groups, seed, by=by)
    n, r = F.col("_size"), F.col("_rank")
    # Computed in exact integer arithmetic on the rate's decimal digits.
    scale = 10 ** 6
    num = int(round(test_size * scale))
    test = F.floor((n * num + (scale - 1)) / scale)
    split = F.when(n < 2, F.lit("train")).when(r < test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*[col(c) for c in df.columns], split.alias(SPLIT_COL))


def split_summary(split: DataFrame, target: str, max_classes: int | None = 15) -> DataFrame:
    """Per (split, class): rows and share of the split, and the class percentage within
    the split (both to 1 decimal, half-even).  Above ``max_classes`` classes nothing is
    reported."""
    cells = split.groupBy(SPLIT_COL, col(target)).agg(F.count(F.lit(1)).alias("class_rows"))
    if max_classes is not None:
        classes = F.size(F.collect_set(col(target)).over(Window.partitionBy()))
        cells = cells.withColumn("_classes", classes).where(F.col("_classes") <= max_classes).drop("_classes")
    # One row per (split, class): the windows are bounded by that small table.
    per_split = Window.partitionBy(SPLIT_COL)
    everything = Window.partitionBy()
    split_rows = F.sum("class_rows").over(per_split)
    total = F.sum("class_rows").over(everything)
    return cells.select(
        SPLIT_COL,
        col(target),
        split_rows.cast("long").alias("split_rows"),
        F.bround(F.lit(100.0) * split_rows / total, 1).alias("split_share"),
        F.col("class_rows").cast("long"),
        F.bround(F.lit(100.0) * F.col("class_rows") / split_rows, 1).alias("class_pct"),
    )


def balance_drift(summary: DataFrame, target: str, points: float = 5.0) -> DataFrame:
    """Classes present in both train and validation whose percentages differ by more
    than ``points``."""
    tr = summary.where(F.col(SPLIT_COL) == "train").select(col(target), F.col("class_pct").alias("train_pct"))
    va = summary.where(F.col(SPLIT_COL) == "validation").select(col(target), F.col("class_pct").alias("validation_pct"))
    both = tr.join(va, target)
    gap = F.abs(F.col("train_pct") - F.col("validation_pct"))
    return both.select(col(target), "train_pct", "validation_pct", gap.alias("gap"), (gap > points).alias("drift"))


def oversample(train: DataFrame, target: str, seed: int = 42, threshold: float = 0.7) -> DataFrame:
    """When the largest class holds more than ``threshold`` of the rows, replace every
    other class by ``m`` draws with replacement from itself (``m`` = majority size);
    otherwise return ``train`` unchanged.

    Draw ``i`` of class ``c`` takes the row of rank ``hash(seed, c, i) mod size(c)``.
    The draw table is ``spark.range(m)`` per minority class, joined to the ranked rows
    on ``(class, rank)``; nothing is collected except the per-class counts.
    """
    spark = train.sparkSession
    sizes = train.groupBy(col(target)).agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return train
    total = sum(r["n"] for r in sizes)
    top = max(sizes, key=lambda r: (r["n"],))
    m = top["n"]
    if m / total <= threshold:
        return train
    majority = top[target]
    minority = [(r[target], r["n"]) for r in sizes if not (r[target] == majority)]
    if not minority:
        return train
    dtype = train.schema[target].dataType.simpleString()
    classes = spark.createDataFrame(minority, f"_cls {dtype}, _n long")
    draws = spark.range(m).crossJoin(F.broadcast(classes)).select(
        F.col("_cls"),
        F.pmod(F.xxhash64(F.lit(f"draw:{seed}"), F.col("_cls"), F.col("id")), F.col("_n")).alias("_want"),
    )
    ranked = ranked_within(train.where(col(target) != F.lit(majority)), [target], seed)
    picked = draws.join(ranked, (col(target) == F.col("_cls")) & (F.col("_rank") == F.col("_want")))
    kept = train.where(col(target).eqNullSafe(F.lit(majority)))
    return kept.unionByName(picked.select(*[col(c) for c in train.columns]))


def class_shares(df: DataFrame, target: str, stage: str) -> DataFrame:
    """``stage, class, rows, share`` (share of all rows, 0..1) for reports."""
    counts = df.groupBy(col(target)).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.lit(stage).alias("stage"), col(target).cast("string").alias("class"),
                         F.col("rows").cast("long"),
                         (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))
