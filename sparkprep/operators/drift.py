"""How far the values of new rows have moved from those of earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_numeric, col, to_long
from .quantiles import value_ranks


def column_drift(df: DataFrame, old: Column, numeric: list[str], categorical: list[str]) -> DataFrame:
    """``column_name, old_missing, new_missing, shift`` for every listed column.

    ``old`` tells earlier rows from new ones.  Missing shares are null on a side without rows.
    ``shift`` runs from 0 (equal distributions) to 1: for numbers the largest gap between the
    two cumulative distributions, for categories half the sum of the gaps between shares.  It
    is null if one side has no value.  Values are counted before anything is sorted, and the
    running sums are taken in range slices, so no column is gathered in one task.
    """
    marked = df.withColumn("_old", old)
    parts = []
    if numeric:
        gaps, missing = _gaps(marked, {c: clean_numeric(marked, c) for c in numeric})
        upto = value_ranks(gaps, "value", ["column_name"]).groupBy("column_name").agg(
            F.max(F.abs(F.col("_start") + F.col("_c"))).alias("shift"))
        parts.append(missing.join(upto, "column_name", "left"))
    if categorical:
        gaps, missing = _gaps(marked, {c: col(c).cast("string") for c in categorical})
        parts.append(missing.join(gaps.groupBy("column_name").agg((F.sum(F.abs("_c")) / 2).alias("shift")), "column_name", "left"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("column_name", "old_missing", "new_missing", "shift")


def _gaps(marked: DataFrame, values: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Per value, its share of the old values less its share of the new ones (``_c``); and per
    column the missing shares."""
    counts = to_long(marked, values, keep=["_old"]).groupBy("column_name", "value").agg(
        F.count_if("_old").alias("_o"), F.count_if(~F.col("_old")).alias("_w"))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("_o").alias("_all_o"), F.sum("_w").alias("_all_w"),
        F.sum(F.when(known, F.col("_o")).otherwise(0)).alias("_has_o"), F.sum(F.when(known, F.col("_w")).otherwise(0)).alias("_has_w"))
    # One row per column: a bounded broadcast.
    gaps = counts.where(known).join(F.broadcast(totals), "column_name").select(
        "column_name", "value", (F.try_divide("_o", "_has_o") - F.try_divide("_w", "_has_w")).alias("_c"))
    missing = totals.select("column_name", (1 - F.try_divide("_has_o", "_all_o")).alias("old_missing"),
                            (1 - F.try_divide("_has_w", "_all_w")).alias("new_missing"))
    return gaps, missing
