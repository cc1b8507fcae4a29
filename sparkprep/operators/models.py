"""Baseline modelling with MLlib: a fitted feature preparation (one-hot levels and
scaling learnt on the train split), candidate classifiers and regressors, the
leaderboard, key drivers, refit-and-test and batch scoring of saved models.

MLlib does the fitting, distributed over the cached feature table; only small
results (levels, scaler statistics, metrics, coefficients) reach the driver.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, unique_names
from . import metrics
from .features import fit_scaler

FEATURES = "features"
LABEL = "label"
TREE_DEPTH = 10
REGRESSION_DEPTH = 6
# Convergence tolerance of the linear solvers (a common default for these solvers);
# the iteration counts stay upper bounds.
SOLVER_TOL = 1e-4
# Forest training knobs that change speed, not the model: more tree nodes split per
# pass over the data, and node ids cached between passes.
FOREST_TUNING = {"maxMemoryInMB": 1024, "cacheNodeIds": True}


@dataclass
class FeaturePrep:
    """A fitted feature preparation: numeric columns (scaled), one-hot levels and the
    class list of the target.  Applying it is one projection and a vector assembly."""

    key: str
    target: str
    numeric: list[str]
    levels: dict[str, list[str]]
    scaler: dict[str, list[float]] = field(default_factory=dict)
    classes: list[str] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        return unique_names(list(self.numeric) + [f"{c}_{lv}" for c, lvs in self.levels.items() for lv in lvs])

    def apply(self, df: DataFrame) -> DataFrame:
        """``key, target, label, features``; unknown levels give all-zero indicators and
        missing columns count as 0."""
        cols = []
        for c in self.numeric:
            v = col(c).cast("double") if c in df.columns else F.lit(0.0)
            m, s = self.scaler.get(c, (0.0, 1.0))
            cols.append(F.coalesce((v - F.lit(m)) / F.lit(s), F.lit(0.0)))
        label = F.lit(None).cast("double")
        if self.classes and self.target in df.columns:
            idx = F.create_map(*[F.lit(v) for i, c in enumerate(self.classes) for v in (c, float(i))])
            label = F.element_at(idx, col(self.target).cast("string"))
        keep = [c for c in (self.key, self.target) if c in df.columns]
        # All indicators are one sparse count of "<place of the column>:<value>" among the levels.
        words = [F.concat(F.lit(f"{i}:"), col(c).cast("string")) for i, c in enumerate(self.levels) if c in df.columns]
        levels = [f"{i}:{lv}" for i, lvs in enumerate(self.levels.values()) for lv in lvs]
        # Generated names may hold spaces or dots; positional names keep the assembly simple.
        staged = df.select(*[col(c) for c in keep], label.alias(LABEL), *[e.alias(f"_f{i}") for i, e in enumerate(cols)],
                           F.array_compact(F.array(*words)).cast("array<string>").alias("_words"))
        parts = [f"_f{i}" for i in range(len(cols))]
        if levels:
            staged = CountVectorizerModel.from_vocabulary(levels, inputCol="_words", outputCol="_hot").transform(staged)
            parts.append("_hot")
        return VectorAssembler(inputCols=parts, outputCol=FEATURES, handleInvalid="keep").transform(staged).select(*keep, LABEL, FEATURES)

    def save(self, path: str, spark) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "prep string").coalesce(1).write.mode(
            "errorifexists").text(os.path.join(path, "prep"))

    @staticmethod
    def load(path: str, spark) -> "FeaturePrep":
        text = spark.read.text(os.path.join(path, "prep")).first()[0]
        return FeaturePrep(**json.loads(text))


def fit_prep(train: DataFrame, key: str, target: str, numeric: list[str], categorical: list[str],
             max_levels: int = 100, drop_first: bool = False, scale: bool = True) -> FeaturePrep:
    """Learn levels, scaler statistics and classes from ``train`` only."""
    from .features import one_hot_levels

    levels: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        for r in one_hot_levels(train, categorical, max_levels, drop_first).select("column_name", "level").collect():
            levels[r["column_name"]].append(r["level"])
        for c in levels:
            levels[c].sort()
    stats = fit_scaler(train.select(*[col(c).cast("double").alias(c) for c in numeric]), numeric) if (scale and numeric) else {}
    classes = sorted(str(r[0]) for r in train.select(col(target).cast("string")).where(col(target).isNotNull()).distinct().collect())
    return FeaturePrep(key, target, list(numeric), levels, {k: list(v) for k, v in stats.items()}, classes)


def level_places(train: DataFrame, columns: list[str], max_levels: int = 100) -> dict[str, Column]:
    """One numeric feature for each text column: the place of its value among the column's
    most frequent ones on ``train``, in alphabetical order, and 0 for all others."""
    from .features import one_hot_levels

    levels: dict[str, list[str]] = {}
    if columns:
        for r in one_hot_levels(train, columns, max_levels, False).select("column_name", "level").collect():
            levels.setdefault(r["column_name"], []).append(r["level"])
    return {f"{c}_level": F.array_position(F.array(*[F.lit(v) for v in sorted(levels[c])]), col(c).cast("string"))
            for c in columns if c in levels}


# ---------------------------------------------------------------------------
# Candidates


def classifier(name: str, n_train: int, n_classes: int, trees: int = 200, seed: int = 42):
    """An MLlib estimator for a candidate name, with the workflow's settings."""
    if name == "logistic_regression":
        # C = 1 in the penalised-likelihood form equals regParam = 1 / n in MLlib's mean-loss form.
        return LogisticRegression(maxIter=1000, tol=SOLVER_TOL, regParam=1.0 / max(1, n_train), elasticNetParam=0.0,
                                  standardization=False, featuresCol=FEATURES, labelCol=LABEL)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=trees, maxDepth=TREE_DEPTH, seed=seed, featureSubsetStrategy="sqrt",
                                      featuresCol=FEATURES, labelCol=LABEL, **FOREST_TUNING)
    if name == "gradient_boosting":
        gbt = GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=seed, featuresCol=FEATURES, labelCol=LABEL)
        return gbt if n_classes <= 2 else OneVsRest(classifier=gbt, featuresCol=FEATURES, labelCol=LABEL,
                                                    parallelism=min(8, n_classes))
    if name == "linear_svm":
        svm = LinearSVC(maxIter=200, tol=SOLVER_TOL, regParam=1.0 / max(1, n_train), featuresCol=FEATURES, labelCol=LABEL)
        return svm if n_classes <= 2 else OneVsRest(classifier=svm, featuresCol=FEATURES, labelCol=LABEL,
                                                    parallelism=min(8, n_classes))
    raise ValueError(f"unknown candidate {name}")


def mlp(n_features: int, n_classes: int, hidden: int = 128, epochs: int = 10, steps: int = 10, seed: int = 42):
    """A network with one hidden layer.  An epoch takes ``steps`` steps, as it would with small batches;
    here each step sees all rows."""
    return MultilayerPerceptronClassifier(layers=[n_features, hidden, max(2, n_classes)], maxIter=epochs * steps, tol=SOLVER_TOL, seed=seed,
                                          featuresCol=FEATURES, labelCol=LABEL)


def scored(model, data: DataFrame) -> DataFrame:
    """Predictions with ``prediction`` and, when the model gives one, ``probability``."""
    return model.transform(data)


def evaluate(pred: DataFrame) -> dict:
    """Accuracy and support-weighted precision, recall and F1 of ``label`` vs ``prediction``."""
    m = metrics.classification_metrics(
        pred.select(F.col(LABEL).cast("string").alias("actual"), F.col("prediction").cast("string").alias("predicted")),
        []).first()
    if m is None:
        return {"rows": 0, "accuracy": None, "precision": None, "recall": None, "f1": None}
    return m.asDict()


def leaderboard(train: DataFrame, valid: DataFrame, candidates: list[tuple[str, dict]], n_classes: int,
                round_f1: int | None = 3) -> tuple[DataFrame, dict]:
    """Fit each candidate on ``train``, score ``valid``; rank by F1 (rounded when asked),
    earlier candidate first on ties.  Failures get null scores, a caveat and the last rank.
    Returns the table and the fitted models by name."""
    spark = train.sparkSession
    n_train = train.count()
    rows, fitted = [], {}
    for order, (name, opts) in enumerate(candidates):
        try:
            est = classifier(name, n_train, n_classes, **opts)
            model = est.fit(train)
            res = evaluate(scored(model, valid))
            fitted[name] = model
            rows.append((name, res["accuracy"], res["f1"], None, order))
        except Exception as exc:  # a failed candidate becomes a caveat, as in the workflow
            rows.append((name, None, None, f"{name} failed: {type(exc).__name__}: {str(exc)[:200]}", order))
    ok = [r for r in rows if r[2] is not None]
    key = (lambda r: (-round(r[2], round_f1), r[4])) if round_f1 is not None else (lambda r: (-r[2], r[4]))
    ranked = sorted(ok, key=key) + [r for r in rows if r[2] is None]
    out = [(r[0], r[1], r[2], i + 1, i == 0 and r[2] is not None, r[3]) for i, r in enumerate(ranked)]
    table = spark.createDataFrame(out, "model string, accuracy double, f1 double, rank int, winner boolean, caveat string")
    return table, fitted


def key_drivers(model, names: list[str], k: int = 5) -> list[tuple[str, float]]:
    """Top ``k`` features by positive importance (trees) or largest absolute coefficient
    over all classes (linear models), name ascending on ties."""
    if hasattr(model, "featureImportances"):
        weights = list(model.featureImportances.toArray())
        pairs = [(n, float(w)) for n, w in zip(names, weights) if w > 0]
    elif hasattr(model, "coefficientMatrix"):
        mat = model.coefficientMatrix.toArray()
        pairs = [(n, float(abs(mat[:, i]).max())) for i, n in enumerate(names)]
    elif hasattr(model, "coefficients"):
        pairs = [(n, float(abs(w))) for n, w in zip(names, model.coefficients.toArray())]
    else:
        pairs = []
    pairs.sort(key=lambda t: (-t[1], t[0]))
    return pairs[:k]


def positive_probability(pred: DataFrame, positive_index: int = 1) -> DataFrame:
    return pred.withColumn("_p1", F.when(F.col("probability").isNotNull(),
                                         vector_to_array("probability")[positive_index]))


def auc_of(pred: DataFrame, positive_index: int = 1) -> float | None:
    scored_rows = positive_probability(pred, positive_index).select(
        F.lit(0).alias("g"), F.col(LABEL).cast("int").alias("actual"), F.col("_p1").alias("score"))
    r = metrics.roc_auc(scored_rows, ["g"], positive=positive_index).first()
    return None if r is None else r["auc"]


# ---------------------------------------------------------------------------
# Regression and clustering


def fit_linear(train: DataFrame):
    """Least squares.  The normal equations serve up to their limit of 4,096 features; indicators that
    add up to one another make them singular, which the solver then settles by iteration."""
    width = train.select(FEATURES).first()
    return LinearRegression(solver="normal" if width and width[0].size <= 4096 else "l-bfgs", regParam=0.0, elasticNetParam=0.0, standardization=False,
                            featuresCol=FEATURES, labelCol=LABEL).fit(train)


def fit_forest_regressor(train: DataFrame, trees: int = 300, seed: int = 42, depth: int = REGRESSION_DEPTH):
    """A random forest; each split looks at a third of the features."""
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                 featuresCol=FEATURES, labelCol=LABEL, **FOREST_TUNING).fit(train)


def fit_boosted_regressor(train: DataFrame, seed: int = 42):
    return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", seed=seed,
                        featuresCol=FEATURES, labelCol=LABEL).fit(train)


def regression_scores(pred: DataFrame) -> dict:
    r = metrics.regression_metrics(pred.select(F.lit(0).alias("g"), F.col(LABEL).alias("actual"),
                                               F.col("prediction").alias("predicted")), ["g"]).first()
    return {"r2": r["r2"], "rmse": r["rmse"], "mae": r["mae"]}


def fit_regressor(name: str, train: DataFrame, trees: int = 300):
    """A candidate regressor by its name, fitted."""
    return {"linear_regression": fit_linear, "random_forest": lambda t: fit_forest_regressor(t, trees),
            "gradient_boosting": fit_boosted_regressor}[name](train)


REGRESSORS = ["linear_regression", "random_forest", "gradient_boosting"]


def regression_leaderboard(train: DataFrame, valid: DataFrame, trees: int = 300) -> DataFrame:
    """Least squares, a random forest and boosted trees fitted on ``train`` and ranked by R
    squared on ``valid``, earlier candidate first on ties.  One that fails has null scores, a
    caveat and the last rank, and never wins."""
    rows = []
    for name in REGRESSORS:
        try:
            rows.append((name, regression_scores(fit_regressor(name, train, trees).transform(valid)), None))
        except Exception as exc:  # a failed candidate becomes a caveat
            rows.append((name, {"r2": None, "rmse": None, "mae": None}, f"{name} failed: {type(exc).__name__}: {str(exc)[:200]}"))
    rows.sort(key=lambda r: (r[1]["r2"] is None, -(r[1]["r2"] or 0.0)))
    out = [(name, s["r2"], s["rmse"], s["mae"], i + 1, i == 0 and s["r2"] is not None, caveat) for i, (name, s, caveat) in enumerate(rows)]
    return train.sparkSession.createDataFrame(
        out, "model string, r2 double, rmse double, mae double, rank int, winner boolean, caveat string")


def fit_kmeans(train: DataFrame, k: int, restarts: int = 10, seed: int = 42):
    """Best of ``restarts`` k-means fits (lowest within-cluster sum of squares), run to
    convergence so each centre is the mean of its rows."""
    # k-means keeps the bare vectors itself unless its input is stored already, and passes over them faster.
    vectors = train.select(FEATURES)
    best = None
    for i in range(restarts):
        model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-9, featuresCol=FEATURES).fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1]


def silhouette(model, data: DataFrame) -> float | None:
    """Mean silhouette of the rows; null where all of them are in one cluster."""
    found = model.transform(data)
    if found.select("prediction").distinct().count() < 2:
        return None
    return ClusteringEvaluator(featuresCol=FEATURES, predictionCol="prediction").evaluate(found)


def cluster_table(model, train: DataFrame, names: list[str]) -> DataFrame:
    """``cluster, train_rows, centre``: each centre the mean of its assigned rows."""
    assigned = model.transform(train).select(F.col("prediction").cast("int").alias("cluster"),
                                             vector_to_array(FEATURES).alias("_x"))
    n = len(names)
    agg = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("train_rows"),
        *[F.avg(F.col("_x")[i]).alias(f"_c{i}") for i in range(n)])
    return agg.select("cluster", F.col("train_rows").cast("long"),
                      F.array(*[F.col(f"_c{i}") for i in range(n)]).alias("centre"))


def save_model(model, path: str) -> None:
    model.write().save(path)


def persist(df: DataFrame) -> DataFrame:
    """Cache a feature table for iterative fitting (spills to disk when memory is short)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)

