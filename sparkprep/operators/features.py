"""Feature engineering and selection: calendar parts, numeric transforms, text
lengths, one-hot levels, scaling and variance ranking.

Data-dependent features have a fit half (one aggregation whose small result is
read on the driver) and an apply half (one projection), so the statistics of one
table can be applied to any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_numeric, col, columns_of, to_long, unique_names


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, day of week (Monday 0), weekend flag and cyclic month."""
    month = F.month(ts)
    dow = F.weekday(ts)
    angle = F.lit(2 * math.pi) * month / F.lit(12.0)
    return {
        "year": F.year(ts).cast("int"),
        "month": month.cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "dow": dow.cast("int"),
        "is_weekend": F.when(dow.isNull(), F.lit(None)).when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    }


def log_allowed(df: DataFrame, cols: list[str], allow_zero: bool = False) -> dict[str, bool]:
    """Fit step of log1p: a column qualifies when it has no missing value and every
    value is above 0 (``allow_zero``: at least 0)."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = clean_numeric(df, c)
        bad = v.isNull() | ((v < 0) if allow_zero else (v <= 0))
        aggs.append(F.count_if(bad).alias(f"_b{i}"))
    got = df.agg(*aggs).first()
    return {c: got[f"_b{i}"] == 0 for i, c in enumerate(cols)}


def numeric_transforms_long(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per (row, column): value, sqrt of max(value, 0), square, and log1p where
    the whole column qualifies."""
    allowed = log_allowed(df, cols)
    long = to_long(df, {c: clean_numeric(df, c) for c in cols}, keep=[key])
    v = F.col("value")
    allowed_names = [c for c in cols if allowed[c]]
    ok = F.col("column_name").isin(allowed_names) if allowed_names else F.lit(False)
    return long.select(
        col(key),
        "column_name",
        "value",
        F.sqrt(F.when(v < 0, F.lit(0.0)).otherwise(v)).alias("sqrt"),
        (v * v).alias("squared"),
        F.when(ok, F.log1p(v)).alias("log1p"),
    )


def auto_feature_plan(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Columns the automatic preset adds: ``feature, source, transform``.

    Timestamps add calendar parts and the cyclic month; numeric columns (the new
    calendar parts included, but not sine, cosine or weekend flags) add ``_sqrt``
    and, where every value is above 0, ``_log1p``; strings add ``_length``.
    """
    spark = df.sparkSession
    skip = set(exclude)
    plan: list[tuple[str, str, str]] = []
    ts_cols = [c for c in columns_of(df, "timestamp") if c not in skip]
    num_cols = [c for c in columns_of(df, "numeric") if c not in skip]
    str_cols = [c for c in columns_of(df, "string") if c not in skip]
    derived: dict[str, Column] = {}
    for c in ts_cols:
        parts = date_parts(col(c))
        for p in ("year", "month", "day", "dow", "is_weekend"):
            plan.append((f"{c}_{p}", c, "date_part"))
        for p in ("month_sin", "month_cos"):
            plan.append((f"{c}_{p}", c, "cyclic"))
        for p in ("year", "month", "day", "dow"):
            derived[f"{c}_{p}"] = parts[p]
    sources = {c: clean_numeric(df, c) for c in num_cols}
    sources.update({k: v.cast("double") for k, v in derived.items()})
    if sources:
        got = df.agg(*[F.count_if(v.isNull() | (v <= 0)).alias(f"_b{i}") for i, v in enumerate(sources.values())]).first()
        for i, name in enumerate(sources):
            plan.append((f"{name}_sqrt", name, "sqrt"))
            if got[f"_b{i}"] == 0:
                plan.append((f"{name}_log1p", name, "log1p"))
    for c in str_cols:
        plan.append((f"{c}_length", c, "length"))
    return spark.createDataFrame(plan, "feature string, source string, transform string")


def manual_features(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """The manual preset: all columns of ``df``, then year, month, day and weekday of every
    timestamp, then ``_squared`` and ``_log1p`` of every numeric column, the new ones included.

    ``_log1p`` is null in every row unless the whole column has no null and no value below 0.
    """
    stamps = [c for c in columns_of(df, "timestamp") if c not in exclude]
    wide = df.select("*", *[date_parts(col(c))[part].alias(f"{c}_{part}") for c in stamps for part in ("year", "month", "day", "dow")])
    numeric = columns_of(wide, "numeric", exclude=exclude)
    allowed = log_allowed(wide, numeric, allow_zero=True)
    added = []
    for c in numeric:
        v = clean_numeric(wide, c)
        log = F.log1p(v) if allowed[c] else F.lit(None).cast("double")
        added += [(v * v).alias(f"{c}_squared"), log.alias(f"{c}_log1p")]
    return wide.select("*", *added)


def select_by_variance(df: DataFrame, cols: list[str], k: int = 50, fallback: int = 10) -> DataFrame:
    """Columns with sample variance above 0, highest first (name ascending on ties),
    at most ``k``; if none varies, the first ``fallback`` columns in schema order."""
    one = df.agg(*[F.var_samp(clean_numeric(df, c)).alias(f"_v{i}") for i, c in enumerate(cols)])
    long = to_long(one, {c: F.col(f"_v{i}") for i, c in enumerate(cols)}, value_col="variance")
    pos = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    long = long.join(pos, "column_name")
    varying = long.where(F.col("variance") > 0)
    # At most one row per column: both global windows are bounded by the column count.
    ranked = varying.select("column_name", "variance",
                            F.row_number().over(Window.orderBy(F.col("variance").desc(), "column_name")).cast("int").alias("rank"))
    ranked = ranked.where(F.col("rank") <= k)
    first = long.where(F.col("_pos") < fallback).select(
        "column_name", "variance", (F.col("_pos") + 1).cast("int").alias("rank"))
    none_vary = varying.agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == 0)
    return ranked.unionByName(first.crossJoin(none_vary).drop("_k"))


def one_hot_levels(df: DataFrame, cols: list[str], max_levels: int = 100, drop_first: bool = True) -> DataFrame:
    """Indicator columns of a one-hot encoding: the ``max_levels`` most frequent values
    per column (value ascending on ties); with ``drop_first`` the smallest kept value is
    dropped.  ``column_name, level, indicator, rows``.

    ``row_number() <= max_levels`` per column runs as a partial top-n before the
    shuffle, so a wide column never gathers in one task."""
    long = to_long(df, {c: col(c).cast("string") for c in cols}).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value"))
    kept = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_levels)
    if drop_first:
        first = Window.partitionBy("column_name").orderBy(F.col("value"))
        kept = kept.withColumn("_first", F.row_number().over(first)).where(F.col("_first") > 1)
    return kept.select(
        "column_name",
        F.col("value").alias("level"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("indicator"),
        F.col("rows").cast("long").alias("rows"),
    )


def encode_one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Apply a fitted one-hot encoding: each ``(column, level)`` becomes a 0/1 column
    ``<column>_<level>``; the source columns are dropped.  One projection."""
    kept = [c for c in df.columns if c not in levels]
    pairs = [(c, level) for c, lv in levels.items() for level in lv]
    # Levels such as ``USD`` and ``usd`` would collide: Spark compares names ignoring case.
    names = unique_names([f"{c}_{level}" for c, level in pairs], kept)
    ind = [F.when(col(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name)
           for (c, level), name in zip(pairs, names)]
    return df.select(*[col(c) for c in kept], *ind)


def fit_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (a zero or undefined deviation gives 1)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(col(c)).alias(f"_m{i}"), F.stddev_pop(col(c)).alias(f"_s{i}")]
    got = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        m = got[f"_m{i}"]
        s = got[f"_s{i}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0) else float(s))
    return out


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-score the fitted columns in one projection; other columns pass through."""
    out = []
    for c in df.columns:
        if c in stats:
            m, s = stats[c]
            out.append(((col(c) - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def select_columns(df: DataFrame, chosen: list[str], target: str | None = None) -> DataFrame:
    """Keep the named columns that exist, once each and in the given order, plus the target."""
    seen, keep = set(), []
    for c in list(chosen) + ([target] if target else []):
        if c in df.columns and c not in seen:
            seen.add(c)
            keep.append(c)
    return df.select(*[col(c) for c in keep])
