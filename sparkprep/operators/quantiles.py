"""Exact, linearly interpolated quantiles that scale past one task's memory.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a window ordered over a whole column runs in one task.  Here the
work is spread out instead:

1. ``groupBy(group, value).count()`` collapses repeated values map-side, so a hot
   value that holds a third of the rows becomes one row.
2. The distinct values are range-partitioned on ``(group, value)``; a running
   count inside each range slice needs only that slice.
3. The slices are checkpointed once; their totals form a table of at most
   ``partitions + groups`` rows whose running sum gives every slice its offset.
4. Only the rows holding the ranks that a quantile needs survive the final filter.

The result equals NumPy's ``percentile(..., method='linear')`` and DuckDB's
``quantile_cont``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import q
from ..session import reliable_checkpoint


def value_counts(df: DataFrame, value: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null ``(by, value)`` with their row count ``_c``; repeats collapse map-side."""
    return df.where(F.col(q(value)).isNotNull()).groupBy(*[q(b) for b in by], q(value)).agg(
        F.count(F.lit(1)).alias("_c")
    )


def value_ranks(counts: DataFrame, value: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rank intervals of counted values (as made by ``value_counts``).

    Columns: ``by..., value, _c`` (rows holding the value), ``_start`` (0-based rank of
    the value's first row within its group), ``_n`` (non-null rows of the group).
    """
    by = list(by)
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *[q(b) for b in by], q(value)).withColumn(
        "_pid", F.spark_partition_id()
    )
    in_slice = Window.partitionBy("_pid", *[q(b) for b in by]).orderBy(q(value))
    local = ranged.withColumn(
        "_cum", F.sum("_c").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Range bounds come from a sample; the slices are read twice below, so they are
    # written once to the shared checkpoint folder rather than recomputed (a second
    # sample could cut the slices differently).
    local = reliable_checkpoint(local)
    slices = local.groupBy("_pid", *[q(b) for b in by]).agg(F.sum("_c").alias("_slice"))
    group_order = Window.partitionBy(*[q(b) for b in by]).orderBy("_pid")
    side = [f"_s{i}" for i in range(len(by))]
    slices = slices.select(
        F.col("_pid").alias("_spid"),
        *[F.col(q(b)).alias(s_) for b, s_ in zip(by, side)],
        F.coalesce(
            F.sum("_slice").over(group_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_slice").over(Window.partitionBy(*[q(b) for b in by])).alias("_n"),
    )
    cond = F.col("_pid") == F.col("_spid")
    for b, s_ in zip(by, side):
        cond = cond & F.col(q(b)).eqNullSafe(F.col(s_))
    # At most ``partitions + groups`` rows on the right; adaptive execution broadcasts it.
    joined = local.join(slices, cond, "inner")
    return joined.select(
        *[F.col(q(b)) for b in by],
        F.col(q(value)),
        F.col("_c"),
        (F.col("_before") + F.col("_cum") - F.col("_c")).alias("_start"),
        F.col("_n"),
    )


def exact_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """One row per group that has a non-null value: ``by..., n, <name> for name in probs``.

    ``value`` must already be numeric with NaN turned into NULL.
    """
    return quantiles_from_counts(value_counts(df, value, by), value, probs, by)


def quantiles_from_counts(
    counts: DataFrame, value: str, probs: dict[str, float], by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """As ``exact_quantiles`` but from a table of ``(by, value, _c)`` counts."""
    return quantiles_from_ranks(value_ranks(counts, value, by), value, probs, by)


def quantiles_after_insert(
    ranks: DataFrame, value: str, probs: dict[str, float], by: str, inserts: dict
) -> dict:
    """Quantiles of each group after inserting ``k`` copies of a value ``m``
    (``inserts = {group: (m, k)}``), read from the rank table of the original values.

    In the merged order the copies sit right after the ``L`` values below ``m``, so
    merged rank ``t`` is original rank ``t`` below ``L``, the value ``m`` up to
    ``L + k``, and original rank ``t - k`` above.  Two small aggregations over the rank
    table replace a second ranking pass.  Returns ``{group: {name: quantile}}`` for
    groups with values.
    """
    spark = ranks.sparkSession
    rows = [(g, float(m), int(k)) for g, (m, k) in inserts.items() if m is not None]
    ins = spark.createDataFrame(rows, f"_g string, _m double, _k long") if rows else None
    base = ranks.select(F.col(q(by)).cast("string").alias("_g"), F.col(q(value)).alias("_v"), "_c", "_start", "_n")
    if ins is not None:
        # One row per group: a bounded broadcast.
        base = base.join(F.broadcast(ins), "_g", "left")
    else:
        base = base.select("*", F.lit(None).cast("double").alias("_m"), F.lit(0).cast("long").alias("_k"))
    below = {r["_g"]: (r["_n"], r["_L"]) for r in base.groupBy("_g").agg(
        F.first("_n").alias("_n"), F.sum(F.when(F.col("_v") < F.col("_m"), F.col("_c")).otherwise(0)).alias("_L")).collect()}
    want: dict = {}
    plan: dict = {}
    for g, (n, low) in below.items():
        m, k = inserts.get(g, (None, 0))
        k = k if m is not None else 0
        total = n + k
        for name, p in probs.items():
            h = (total - 1) * p
            picks = []
            for t in (int(math.floor(h)), int(math.ceil(h))):
                if t < low:
                    picks.append(("rank", t))
                elif t < low + k:
                    picks.append(("value", m))
                else:
                    picks.append(("rank", t - k))
            plan[(g, name)] = (picks, h - math.floor(h))
            for kind, r in picks:
                if kind == "rank":
                    want.setdefault(g, set()).add(r)
    lookups = [(g, r) for g, rs in want.items() for r in rs]
    found: dict = {}
    if lookups:
        need = spark.createDataFrame(lookups, "_g string, _r long")
        # At most four ranks per group: a bounded broadcast.
        hit = base.join(F.broadcast(need), (base["_g"] == need["_g"]) & (need["_r"] >= base["_start"])
                        & (need["_r"] < base["_start"] + base["_c"]))
        found = {(r[0], r[1]): r[2] for r in hit.select(need["_g"], need["_r"], base["_v"]).collect()}
    out: dict = {}
    for (g, name), (picks, frac) in plan.items():
        vals = [found[(g, r)] if kind == "rank" else r for kind, r in picks]
        lo, hi = vals
        out.setdefault(g, {})[name] = lo if lo == hi else lo + frac * (hi - lo)
    return out


def quantiles_from_ranks(
    ranks: DataFrame, value: str, probs: dict[str, float], by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Quantiles from a rank table made by ``value_ranks``."""
    by = list(by)
    v = F.col(q(value))
    n = F.col("_n")
    start = F.col("_start")
    end = start + F.col("_c")
    picks = []
    keep = F.lit(False)
    for name, p in probs.items():
        h = (n - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        in_lo = (lo >= start) & (lo < end)
        in_hi = (hi >= start) & (hi < end)
        keep = keep | in_lo | in_hi
        picks.append((name, h, lo, in_lo, in_hi))
    aggs = [F.first("_n").alias("n")]
    for name, _h, _lo, in_lo, in_hi in picks:
        aggs.append(F.max(F.when(in_lo, v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(in_hi, v)).alias(f"_{name}_hi"))
        aggs.append(F.first(_h - _lo).alias(f"_{name}_frac"))
    got = ranks.where(keep).groupBy(*[q(b) for b in by]).agg(*aggs)
    out = [F.col(q(b)) for b in by] + [F.col("n")]
    for name, *_ in picks:
        lo_v = F.col(f"_{name}_lo")
        hi_v = F.col(f"_{name}_hi")
        frac = F.col(f"_{name}_frac")
        # NumPy's linear rule: lo + frac * (hi - lo), exact when both ends agree.
        out.append(F.when(lo_v == hi_v, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return got.select(*out)


def approx_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], by: list[str] | tuple[str, ...] = (), accuracy: int = 10000
) -> DataFrame:
    """Quantiles within ``1/accuracy`` rank error, in one streaming aggregation."""
    by = list(by)
    names = list(probs)
    arr = F.percentile_approx(F.col(q(value)), [float(probs[k]) for k in names], accuracy)
    got = df.where(F.col(q(value)).isNotNull()).groupBy(*[q(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_qs")
    )
    return got.select(
        *[F.col(q(b)) for b in by], "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)]
    )
