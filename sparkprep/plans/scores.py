"""Evaluation jobs over stored model outputs: ``txn_scores`` (two-class scores),
``topic_predictions`` (text classes) and ``amount_estimates`` (regression)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics
from ..sources.tables import read_named


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of every classifier run."""
    scores = read_named(spark, data_dir, "txn_scores").select(
        F.lit("txn_scores").alias("source"), "run_id",
        F.col("actual").cast("string").alias("actual"), F.col("predicted").cast("string").alias("predicted"))
    topics = read_named(spark, data_dir, "topic_predictions").select(
        F.lit("topic_predictions").alias("source"), "run_id", "actual", "predicted")
    return metrics.classification_metrics(scores.unionByName(topics), ["source", "run_id"])


CLASSIFICATION_METRICS_SQL = """
WITH p AS (SELECT 'txn_scores' AS source, run_id, actual::VARCHAR AS a, predicted::VARCHAR AS p FROM txn_scores
           UNION ALL SELECT 'topic_predictions', run_id, actual, predicted FROM topic_predictions),
c AS (SELECT source, run_id, a AS cls, count(*) AS support, count(*) FILTER (WHERE a = p) AS tp FROM p GROUP BY ALL),
d AS (SELECT source, run_id, p AS cls, count(*) AS pn FROM p GROUP BY ALL),
k AS (SELECT c.*, coalesce(d.pn, 0) AS pn,
             CASE WHEN coalesce(d.pn, 0) = 0 THEN 0 ELSE tp / d.pn END AS pr, tp / support AS re
      FROM c LEFT JOIN d USING (source, run_id, cls))
SELECT source, run_id, sum(support)::BIGINT AS rows, sum(tp) / sum(support) AS accuracy,
       sum(pr * support) / sum(support) AS precision, sum(re * support) / sum(support) AS recall,
       sum(CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END * support) / sum(support) AS f1
FROM k GROUP BY source, run_id
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each scored run."""
    return metrics.roc_auc(read_named(spark, data_dir, "txn_scores"), ["run_id"])


ROC_AUC_SQL = """
WITH s AS (SELECT run_id, score, actual FROM txn_scores WHERE score IS NOT NULL),
c AS (SELECT run_id, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg FROM s GROUP BY run_id),
w AS (SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.actual = 1 AND b.actual <> 1 GROUP BY a.run_id),
r AS (SELECT DISTINCT run_id FROM txn_scores)
SELECT r.run_id, coalesce(c.pos, 0)::BIGINT AS positives, coalesce(c.neg, 0)::BIGINT AS negatives,
       CASE WHEN c.pos > 0 AND c.neg > 0 THEN w.wins / (c.pos * c.neg) END AS auc
FROM r LEFT JOIN c USING (run_id) LEFT JOIN w USING (run_id)
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, RMSE and MAE of each regression run."""
    return metrics.regression_metrics(read_named(spark, data_dir, "amount_estimates"), ["run_id"])


REGRESSION_METRICS_SQL = """
SELECT run_id, count(*)::BIGINT AS rows,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((predicted - actual) ^ 2) / (var_pop(actual) * count(actual)) END AS r2,
       sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae
FROM amount_estimates GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted counts of every text-classifier run, zero cells included."""
    return metrics.confusion_matrix(read_named(spark, data_dir, "topic_predictions"), ["run_id"])


CONFUSION_MATRIX_SQL = """
WITH l AS (SELECT DISTINCT run_id, actual AS label FROM topic_predictions
           UNION SELECT DISTINCT run_id, predicted FROM topic_predictions),
c AS (SELECT run_id, actual, predicted, count(*) AS n FROM topic_predictions GROUP BY ALL)
SELECT a.run_id, a.label AS actual, b.label AS predicted, coalesce(c.n, 0)::BIGINT AS rows
FROM l a JOIN l b ON a.run_id = b.run_id
LEFT JOIN c ON c.run_id = a.run_id AND c.actual = a.label AND c.predicted = b.label
"""


def misclassified_examples(spark: SparkSession, data_dir: str, k: int = 3, width: int = 280) -> DataFrame:
    """The first ``k`` wrong predictions (smallest complaint id) of every text-classifier
    run, with the complaint text cut to ``width`` characters."""
    preds = read_named(spark, data_dir, "topic_predictions")
    wrong = preds.where(F.col("actual") != F.col("predicted"))
    # row_number() <= k per run is evaluated as a partial top-k before the shuffle.
    w = Window.partitionBy("run_id").orderBy("complaint_id")
    first = wrong.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
    texts = read_named(spark, data_dir, "complaint_texts").select("complaint_id", "body")
    wanted = texts.join(first.select("complaint_id").distinct(), "complaint_id", "left_semi")
    bodies = wanted.groupBy("complaint_id").agg(F.min("body").alias("body"))
    return first.join(bodies, "complaint_id", "left").select(
        "run_id", "complaint_id", "actual", "predicted",
        F.substring(F.coalesce(F.col("body"), F.lit("")), 1, width).alias("text"))


MISCLASSIFIED_EXAMPLES_SQL = """
WITH w AS (SELECT * FROM topic_predictions WHERE actual <> predicted
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY complaint_id) <= 3),
b AS (SELECT complaint_id, min(body) AS body FROM complaint_texts GROUP BY complaint_id)
SELECT w.run_id, w.complaint_id, w.actual, w.predicted, substring(coalesce(b.body, ''), 1, 280) AS text
FROM w LEFT JOIN b USING (complaint_id)
"""
