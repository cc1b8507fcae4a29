"""Model evaluation over prediction tables: accuracy and support-weighted precision,
recall and F1, ROC AUC with ties counting half, regression errors and confusion
matrices.  Every metric is an aggregation per run; rows never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import reliable_checkpoint


def classification_metrics(pred: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per group: rows, accuracy and support-weighted precision, recall and F1 over the
    classes seen in ``actual``; a zero denominator gives 0."""
    cells = pred.groupBy(*[col(b) for b in by], col(actual).alias("_a"), col(predicted).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    # ``cells`` has at most runs x classes^2 rows: everything below is small.
    per_actual = cells.groupBy(*by, "_a").agg(
        F.sum("_n").alias("support"), F.sum(F.when(F.col("_a") == F.col("_p"), F.col("_n")).otherwise(0)).alias("tp"))
    per_pred = cells.groupBy(*by, F.col("_p").alias("_a")).agg(F.sum("_n").alias("predicted_n"))
    cls = per_actual.join(per_pred, [*by, "_a"], "left")
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_n")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
    weighted = cls.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        F.sum("tp").alias("_tp"),
        F.sum(p * F.col("support")).alias("_wp"),
        F.sum(r * F.col("support")).alias("_wr"),
        F.sum(f1 * F.col("support")).alias("_wf"),
    )
    n = F.col("rows")
    return weighted.select(
        *by,
        n.cast("long").alias("rows"),
        (F.col("_tp") / n).alias("accuracy"),
        (F.col("_wp") / n).alias("precision"),
        (F.col("_wr") / n).alias("recall"),
        (F.col("_wf") / n).alias("f1"),
    )


def ordered_running_sums(df: DataFrame, by: list[str], order: str, cols: list[str], largest: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """For each distinct ``(by, order)`` row of ``df``: ``_below_<c>`` = sum of ``c`` over
    rows of the same group with a smaller ``order`` value, and for the columns in ``largest``
    ``_largest_<c>`` = their greatest value there (null if none).

    Rows are range-partitioned on ``(by, order)``; each slice sums locally and a table
    of one row per slice supplies the offsets, so no group has to fit in one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *[col(b) for b in by], col(order)).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *[col(b) for b in by]).orderBy(col(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_lb_{c}") for c in cols],
                          *[F.max(c).over(w).alias(f"_lm_{c}") for c in largest])
    local = reliable_checkpoint(local)
    slices = local.groupBy("_pid", *[col(b) for b in by]).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in cols], *[F.max(c).alias(f"_m_{c}") for c in largest])
    gw = Window.partitionBy(*[col(b) for b in by]).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = slices.select(F.col("_pid").alias("_opid"), *[col(b).alias(f"_ob{i}") for i, b in enumerate(by)],
                         *[F.coalesce(F.sum(f"_s_{c}").over(gw), F.lit(0)).alias(f"_off_{c}") for c in cols],
                         *[F.max(f"_m_{c}").over(gw).alias(f"_offm_{c}") for c in largest])
    cond = F.col("_pid") == F.col("_opid")
    for i, b in enumerate(by):
        cond = cond & col(b).eqNullSafe(F.col(f"_ob{i}"))
    joined = local.join(offs, cond)
    return joined.select(*[col(c) for c in df.columns],
                         *[(F.col(f"_lb_{c}") + F.col(f"_off_{c}")).alias(f"_below_{c}") for c in cols],
                         *[F.greatest(f"_lm_{c}", f"_offm_{c}").alias(f"_largest_{c}") for c in largest])


def roc_auc(scored: DataFrame, by: list[str], actual: str = "actual", score: str = "score", positive=1) -> DataFrame:
    """Per group: positives, negatives (rows with a score) and the probability that a
    random positive outscores a random negative, ties counting one half.

    Scores are counted per distinct value first, so a score shared by many rows is one
    row; the negatives below each score come from ordered running sums."""
    levels = scored.where(col(score).isNotNull()).groupBy(*[col(b) for b in by], col(score).alias("_s")).agg(
        F.count_if(col(actual) == F.lit(positive)).alias("_pos"),
        F.count_if(col(actual) != F.lit(positive)).alias("_neg"),
    )
    groups = scored.select(*[col(b) for b in by]).distinct()
    zero = F.lit(0).cast("long")
    return groups.join(auc_of_levels(levels, by), by, "left").select(
        *by, F.coalesce("positives", zero).alias("positives"), F.coalesce("negatives", zero).alias("negatives"), "auc")


def auc_of_levels(levels: DataFrame, by: list[str]) -> DataFrame:
    """``roc_auc`` of counted scores: one row per group and score ``_s`` with its positives
    ``_pos`` and negatives ``_neg``.  ``auc`` is null for a group that lacks a class."""
    below = ordered_running_sums(levels, by, "_s", ["_neg"])
    per = below.groupBy(*by).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below__neg") + F.lit(0.5) * F.col("_neg"))).alias("_wins"),
    )
    pos, neg = F.col("positives"), F.col("negatives")
    return per.select(*by, pos.cast("long").alias("positives"), neg.cast("long").alias("negatives"),
                      F.when((pos > 0) & (neg > 0), F.col("_wins") / (pos.cast("double") * neg)).alias("auc"))


def regression_metrics(pred: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per group: rows, R² (null when actual is constant), RMSE and MAE."""
    err = col(predicted) - col(actual)
    agg = pred.groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.var_pop(col(actual)) * F.count(col(actual))).alias("_sst"),
    )
    return agg.select(
        *by, F.col("rows").cast("long"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.sqrt("_mse").alias("rmse"), "mae",
    )


def confusion_matrix(pred: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per group, one row per (actual, predicted) pair of the group's labels (the union
    of its actual and predicted values), zero cells included."""
    cells = pred.groupBy(*[col(b) for b in by], col(actual).alias("actual"), col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    labels = cells.select(*by, F.col("actual").alias("label")).unionByName(
        cells.select(*by, F.col("predicted").alias("label"))).distinct()
    # Label pairs per group: classes x classes, not rows x rows.
    grid = labels.withColumnRenamed("label", "actual").join(labels.withColumnRenamed("label", "predicted"), by)
    return grid.join(cells, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
