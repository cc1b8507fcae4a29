"""Exploratory statistics: the tables behind histograms, box plots, correlation
heat maps, scatter trend lines and category bar charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_text, clean_numeric, col, family, q, to_long
from .quantiles import exact_quantiles


def histogram(df: DataFrame, cols: list[str], max_bins: int = 40, min_bins: int = 10) -> DataFrame:
    """Equal-width histogram of the column (among ``cols``) with the largest sample
    deviation, name ascending on ties.  ``min(max_bins, max(min_bins, distinct))`` bins
    over ``[min, max]``, the last bin closed; empty bins included."""
    spark = df.sparkSession
    sds = df.agg(*[F.stddev_samp(clean_numeric(df, c)).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    ranked = sorted(
        ((sds[f"_s{i}"], c) for i, c in enumerate(cols)),
        key=lambda t: (t[0] is None, -(t[0] or 0.0), t[1]),
    )
    name = ranked[0][1]
    v = clean_numeric(df, name)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count_distinct("v").alias("d"))
    params = stats.select(
        "lo",
        "hi",
        F.least(F.lit(max_bins), F.greatest(F.lit(min_bins), F.col("d"))).cast("int").alias("bins"),
    ).select("*", ((F.col("hi") - F.col("lo")) / F.col("bins")).alias("w"))
    # The parameters are one row: a bounded broadcast.
    binned = vals.crossJoin(F.broadcast(params)).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.col("bins")))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = params.select("lo", "w", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.lit(name).alias("column_name"),
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    ).orderBy("bin")


def box_stats(df: DataFrame, value: str, by: list[str] | tuple[str, ...] = (), k: float = 1.5) -> DataFrame:
    """Per group: rows (non-null values), quartiles, IQR, whiskers at the last values
    within ``k`` IQR of the box, and the values beyond the whiskers."""
    by = list(by)
    keys = [f"_g{i}" for i in range(len(by))]
    vals = df.select(*[col(b).alias(k_) for b, k_ in zip(by, keys)], col(value).alias("_v")).where(
        F.col("_v").isNotNull())
    qs = exact_quantiles(vals, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(
        *[F.col(k_).alias(f"_f{k_}") for k_ in keys], "n", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(k) * iqr).alias("_hi"),
    )
    if keys:
        on = None
        for k_ in keys:
            c = F.col(k_).eqNullSafe(F.col(f"_f{k_}"))
            on = c if on is None else on & c
        # One row per group; adaptive execution broadcasts it when it is small.
        joined = vals.join(fences, on, "inner")
    else:
        # One row in all: a bounded broadcast.
        joined = vals.crossJoin(F.broadcast(fences))
    v = F.col("_v")
    first = [F.first(c).alias(c) for c in ("n", "q1", "median", "q3", "iqr")]
    res = joined.groupBy(*keys).agg(
        *first,
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        # Values beyond the whiskers are exactly those strictly outside the fences.
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return res.select(
        *[F.col(k_).alias(b) for k_, b in zip(keys, by)],
        F.col("n").cast("long").alias("rows"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def grouped_box_stats(df: DataFrame, value: str, by: str, top: int = 3) -> DataFrame:
    """``box_stats`` per group, with ``top3`` marking the ``top`` largest medians
    (group ascending on ties, null last)."""
    stats = box_stats(df, value, [by])
    # One row per group: the global ranking window is bounded by the number of groups.
    w = Window.orderBy(F.col("median").desc(), F.col(q(by)).asc_nulls_last())
    return stats.select(
        F.col(q(by)), "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        (F.row_number().over(w) <= top).alias("top3"),
    )


def _pair_r(x, y):
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return sxx, syy, sxy, F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present, in one
    aggregation; undefined (constant side or under two rows) is 0."""
    vals = {c: clean_numeric(df, c) for c in cols}
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            *_, r = _pair_r(vals[x], vals[y])
            aggs.append(F.struct(F.regr_count(vals[y], vals[x]).alias("pairs"),
                                 (F.when(F.regr_sxx(vals[y], vals[x]) > 0, F.lit(1.0)) if i == j else r).alias("r")).alias(f"_{i}_{j}"))
    one = df.agg(*aggs)
    cells = {}
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            cells[f"{x}\u0000{y}"] = F.col(f"_{a}_{b}")
    long = to_long(one, cells, name_col="_pair", value_col="_cell")
    return long.select(
        F.split(F.col("_pair"), "\u0000").getItem(0).alias("x"),
        F.split(F.col("_pair"), "\u0000").getItem(1).alias("y"),
        F.col("_cell.pairs").cast("long").alias("pairs"),
        F.coalesce(F.col("_cell.r"), F.lit(0.0)).alias("r"),
    )


def strongest_pair(corr: DataFrame, cols: list[str]) -> DataFrame:
    """The off-diagonal pair (x before y in ``cols`` order) with the largest |r|; ties go
    to the earlier pair.  Without any non-zero r: the first two columns with r = 0."""
    spark = corr.sparkSession
    pos = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "name string, pos int")
    px = pos.withColumnRenamed("name", "x").withColumnRenamed("pos", "px")
    py = pos.withColumnRenamed("name", "y").withColumnRenamed("pos", "py")
    pairs = corr.join(px, "x").join(py, "y").where(F.col("px") < F.col("py"))
    fallback = spark.createDataFrame([(cols[0], cols[1], 0.0, 1, 0.0, 0, 1)],
                                     "x string, y string, r double, pri int, a double, px int, py int")
    cands = pairs.where(F.col("r") != 0).select("x", "y", "r", F.lit(0).alias("pri"), F.abs("r").alias("a"), "px", "py")
    return cands.unionByName(fallback).orderBy("pri", F.col("a").desc(), "px", "py").limit(1).select("x", "y", "r")


def trendline(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: rows used, OLS slope and intercept of ``y`` on ``x``, r² and Pearson r;
    all but rows null when a side is constant or under two rows."""
    xv, yv = col(x), col(y)
    n = F.regr_count(yv, xv)
    sxx, syy, sxy = F.regr_sxx(yv, xv), F.regr_syy(yv, xv), F.regr_sxy(yv, xv)
    one = df.agg(n.alias("n"), sxx.alias("sxx"), syy.alias("syy"), sxy.alias("sxy"),
                 F.regr_avgx(yv, xv).alias("mx"), F.regr_avgy(yv, xv).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return one.select(
        F.col("n").cast("long").alias("rows"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
        F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
    )


def top_categories(df: DataFrame, k: int = 15, max_distinct: int = 15) -> DataFrame:
    """Value counts of the first string or boolean column with at most ``max_distinct``
    distinct non-null values: ``column_name, value, rows, rank`` (top ``k``)."""
    spark = df.sparkSession
    cands = [f for f in df.schema.fields if family(f.dataType) in ("string", "boolean")]
    # A sketch rules out clearly wide columns in one pass; the rest are counted exactly.
    approx = df.agg(*[F.approx_count_distinct(col(f.name)).alias(f"_a{i}") for i, f in enumerate(cands)]).first()
    narrow = [f for i, f in enumerate(cands) if approx[f"_a{i}"] <= 4 * max_distinct]
    chosen = None
    if narrow:
        # Sets of a few dozen values at most: bounded, and one pass without row expansion.
        ex = df.agg(*[F.size(F.collect_set(col(f.name))).alias(f"_e{i}") for i, f in enumerate(narrow)]).first()
        for i, f in enumerate(narrow):
            if ex[f"_e{i}"] <= max_distinct:
                chosen = f
                break
    schema = "column_name string, value string, rows bigint, rank int"
    if chosen is None:
        return spark.createDataFrame([], schema)
    text = as_text(col(chosen.name), chosen.dataType)
    counts = df.select(text.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), "value").limit(k)
    w = Window.orderBy(F.col("rows").desc(), "value")
    return top.select(F.lit(chosen.name).alias("column_name"), "value", "rows",
                      F.row_number().over(w).cast("int").alias("rank"))
