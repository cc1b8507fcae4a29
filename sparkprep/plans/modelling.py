"""Model jobs over the card-transaction table: candidate fits, the leaderboard, key
drivers, refit-and-test, batch scoring, clustering and model-ready splits.

Every job starts from the cleaned, labelled rows with a stratified 70/15/15 split
(checkpointed once so each split reads the same rows), learns one-hot levels and
scaling on the train split only, and fits MLlib models on a cached feature table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import columns_of, nan_to_null
from ..operators import clean, features, models, split
from ..operators.models import LABEL, FeaturePrep
from ..session import output_path, reliable_checkpoint
from ..sources import sinks
from . import transactions as tx
from .runs import stored_run

NUMERIC = ["merchant_id", "account_id", "amount", "installments", "account_age_days", "prior_disputes"]
REGRESSION_FEATURES = ["installments", "account_age_days", "prior_disputes"]
PRESETS = {
    "auto": [("logistic_regression", {}), ("random_forest", {"trees": 200})],
    "manual": [("logistic_regression", {}), ("random_forest", {"trees": 300}), ("gradient_boosting", {})],
}


def split_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned, labelled rows with their stratified split, materialised."""
    return reliable_checkpoint(tx.split_rows(spark, data_dir, seed))


def prepared(rows: DataFrame, preset: str = "auto"):
    """``(prep, train, valid, test)`` feature tables from split rows, fitted on the train split."""
    categorical = columns_of(rows, "string", exclude=(tx.KEY, tx.TARGET, split.SPLIT_COL))
    train_rows = rows.where(F.col(split.SPLIT_COL) == "train")
    prep = models.fit_prep(train_rows, tx.KEY, tx.TARGET, NUMERIC, categorical, drop_first=(preset == "auto"))
    parts = {s: prep.apply(rows.where(F.col(split.SPLIT_COL) == s)) for s in ("train", "validation", "test")}
    train = models.persist(parts["train"])
    return prep, train, parts["validation"], parts["test"]


def _single(spark: SparkSession, data_dir: str, name: str, opts: dict, extra: dict | None = None) -> DataFrame:
    prep, train, valid, _ = prepared(split_table(spark, data_dir))
    n_train = train.count()
    model = models.classifier(name, n_train, len(prep.classes), **opts).fit(train)
    res = models.evaluate(models.scored(model, valid))
    train.unpersist()
    row = {"model": name, **(extra or {}), "train_rows": n_train, "accuracy": res["accuracy"], "f1": res["f1"]}
    schema = "model string, " + "".join(f"{k} int, " for k in (extra or {})) + "train_rows bigint, accuracy double, f1 double"
    return spark.createDataFrame([tuple(row.values())], schema)


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, up to 1,000 iterations) scored on validation."""
    return _single(spark, data_dir, "logistic_regression", {})


def fit_forest_classifier(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """Random forest classifier (seed 42) scored on validation."""
    return _single(spark, data_dir, "random_forest", {"trees": trees}, {"trees": trees})


def fit_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 stages, depth 3, rate 0.1) scored on validation."""
    return _single(spark, data_dir, "gradient_boosting", {})


LEADERBOARD_SCHEMA = "model string, accuracy double, f1 double, rank int, winner boolean, caveat string"


def _winner(split_rows: DataFrame, preset: str = "auto"):
    """``(prep, leaderboard rows, fitted models, winner)`` of the preset's candidates."""
    prep, train, valid, _ = prepared(split_rows, preset)
    table, fitted = models.leaderboard(train, valid, PRESETS[preset], len(prep.classes),
                                       3 if preset == "auto" else None)
    rows = [tuple(r) for r in table.collect()]
    train.unpersist()
    return prep, rows, fitted, next((r[0] for r in rows if r[4]), None)


def ranked_run(spark: SparkSession, data_dir: str, preset: str = "auto") -> str:
    """The folder of the stored ranking of the preset's candidates over the transaction table as it is
    now, with all weighted features of the winner; made if there is none."""
    def build(path: str) -> None:
        prep, rows, fitted, win = _winner(split_table(spark, data_dir), preset)
        drivers = models.key_drivers(fitted[win], prep.feature_names, len(prep.feature_names)) if win else []
        sinks.write_parquet(spark.createDataFrame(rows, LEADERBOARD_SCHEMA).coalesce(1), os.path.join(path, "leaderboard"))
        sinks.write_parquet(spark.createDataFrame([(n, w, i + 1) for i, (n, w) in enumerate(drivers)], "feature string, weight double, rank int").coalesce(1),
                            os.path.join(path, "drivers"))

    return stored_run("leaderboard", tx.load(spark, data_dir), {"candidates": PRESETS[preset]}, build)


def model_leaderboard(spark: SparkSession, data_dir: str, preset: str = "auto") -> DataFrame:
    """The preset's candidates ranked by validation F1, with the winner marked."""
    return spark.read.parquet(os.path.join(ranked_run(spark, data_dir, preset), "leaderboard"))


def key_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The winning model's top five features."""
    return spark.read.parquet(os.path.join(ranked_run(spark, data_dir), "drivers")).where(F.col("rank") <= k)


def importance_ranked_features(spark: SparkSession, data_dir: str, trees: int = 300, k: int = 20) -> DataFrame:
    """Features ranked by importance from a random forest fitted on train."""
    prep, train, _, _ = prepared(split_table(spark, data_dir))
    model = models.classifier("random_forest", 0, len(prep.classes), trees=trees).fit(train)
    train.unpersist()
    names = prep.feature_names
    imp = list(model.featureImportances.toArray())
    pos = sorted([(n, float(w)) for n, w in zip(names, imp) if w > 0], key=lambda t: (-t[1], t[0]))[:k]
    if not pos:
        pos = [(n, 0.0) for n in names[:k]]
    return spark.createDataFrame([(n, w, i + 1) for i, (n, w) in enumerate(pos)], "feature string, importance double, rank int")


def refit_and_score(spark: SparkSession, data_dir: str, out: str | None = None, preset: str = "auto"):
    """Refit the winner on train plus validation, score test, save prep and model, and
    write the predictions.  Returns ``(predictions, test metrics, model folder)``."""
    table, cleaning = clean.clean_and_store(tx.load(spark, data_dir), tx.KEY, tx.TARGET, list(tx.ORDER))
    rows = reliable_checkpoint(split.three_way(clean.drop_unlabeled(table, tx.TARGET), [tx.TARGET], by=[tx.KEY]))
    categorical = columns_of(rows, "string", exclude=(tx.KEY, tx.TARGET, split.SPLIT_COL))
    win = model_leaderboard(spark, data_dir, preset).where("winner").select("model").first()
    win = win and win[0]
    fit_rows = rows.where(F.col(split.SPLIT_COL).isin("train", "validation"))
    prep = models.fit_prep(fit_rows, tx.KEY, tx.TARGET, NUMERIC, categorical, drop_first=(preset == "auto"))
    fit_data = models.persist(prep.apply(fit_rows))
    opts = dict(PRESETS[preset])[win or "logistic_regression"]
    model = models.classifier(win or "logistic_regression", fit_data.count(), len(prep.classes), **opts).fit(fit_data)
    fit_data.unpersist()
    path = out or output_path(spark, "refit_and_score_test")
    prep.save(os.path.join(path, "model"), spark)
    cleaning.save(os.path.join(path, "model", "cleaning"), spark)
    models.save_model(model, os.path.join(path, "model", "estimator"))
    test = prep.apply(rows.where(F.col(split.SPLIT_COL) == "test"))
    pred = models.positive_probability(models.scored(model, test))
    classes = prep.classes
    to_class = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    out_rows = pred.select(tx.KEY, F.col(tx.TARGET).alias("actual"), to_class.cast("int").alias("predicted"),
                           F.bround("_p1", 4).alias("probability"))
    written = sinks.write_parquet(out_rows, os.path.join(path, "predictions"))
    res = models.evaluate(pred)
    auc = models.auc_of(pred) if len(classes) == 2 else None
    report = spark.createDataFrame([(win, res["accuracy"], res["precision"], res["recall"], res["f1"], auc)],
                                   "model string, accuracy double, precision double, recall double, f1 double, auc double")
    sinks.write_json(report, os.path.join(path, "test_metrics"))
    return written, report, os.path.join(path, "model")


def refit_and_score_test(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-row test predictions of the refitted winner; the test accuracy, precision,
    recall, F1 and AUC are written beside them."""
    if out:
        return refit_and_score(spark, data_dir, out)[0]
    return spark.read.parquet(os.path.join(refit_run(spark, data_dir), "predictions"))


def refit_run(spark: SparkSession, data_dir: str) -> str:
    """The folder of the winner refitted on the transaction table as it is now; made if there is none."""
    return stored_run("refit", tx.load(spark, data_dir), {"candidates": PRESETS["auto"]}, lambda path: refit_and_score(spark, data_dir, path) and None)


def load_model(path: str, spark: SparkSession):
    """A saved feature preparation and its fitted estimator."""
    from pyspark.ml.classification import (
        GBTClassificationModel,
        LogisticRegressionModel,
        OneVsRestModel,
        RandomForestClassificationModel,
    )

    prep = FeaturePrep.load(path, spark)
    for kind in (LogisticRegressionModel, RandomForestClassificationModel, GBTClassificationModel, OneVsRestModel):
        try:
            return prep, kind.load(os.path.join(path, "estimator"))
        except Exception:
            continue
    raise ValueError(f"no fitted estimator under {path}")


def predict_table(spark: SparkSession, rows: DataFrame, model_path: str) -> DataFrame:
    """Score a whole table with a saved model: clean it with the saved training statistics,
    conform it to the training features and predict class and probability per row."""
    prep, model = load_model(model_path, spark)
    cleaning = clean.CleaningStats.load(os.path.join(model_path, "cleaning"), spark)
    tidy = clean.apply_cleaning(rows, cleaning, fill_timestamps=False)
    pred = models.positive_probability(models.scored(model, prep.apply(tidy)))
    to_class = F.element_at(F.array(*[F.lit(c) for c in prep.classes]), F.col("prediction").cast("int") + 1)
    return pred.select(prep.key, to_class.cast("int").alias("predicted"), F.bround("_p1", 4).alias("probability"))


def batch_predict(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted class and probability for every row of the transaction table, from a
    saved model (trained and saved first when no folder is given)."""
    if model_path is None:
        model_path = os.path.join(refit_run(spark, data_dir), "model")
    return predict_table(spark, tx.load(spark, data_dir), model_path)


def time_split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud baseline as it would have done live: for each calendar quarter but the first, trained on
    all earlier ones.  Medians, fences, levels and scaling know the training quarters only."""
    txns = tx.load(spark, data_dir)
    numbers = {c: nan_to_null(F.col(c)) for c, kind in txns.dtypes if kind in ("double", "float")}
    rows = txns.withColumns(numbers).dropDuplicates().where(F.col(tx.TARGET).isNotNull() & F.col("txn_ts").isNotNull())
    rows = reliable_checkpoint(rows.withColumn("_quarter", F.trunc("txn_ts", "quarter")))
    counts = rows.groupBy("_quarter").count().orderBy("_quarter").collect()
    out, n_train = [], 0
    for (quarter, n_test), (_, n_before) in zip(counts[1:], counts):
        n_train += n_before
        past, now = rows.where(F.col("_quarter") < F.lit(quarter)).drop("_quarter"), rows.where(F.col("_quarter") == F.lit(quarter)).drop("_quarter")
        out.append((quarter, n_train, n_test, *_scores_on(past, now, n_train)))
    return spark.createDataFrame(out, "quarter_start date, train_rows bigint, test_rows bigint, accuracy double, f1 double, auc double")


def _scores_on(past: DataFrame, now: DataFrame, n_train: int) -> tuple[float | None, float | None, float | None]:
    """Accuracy, F1 and AUC on ``now`` of the logistic baseline fitted on ``past``."""
    if past.select(tx.TARGET).distinct().count() < 2:
        return None, None, None
    stats = clean.fit_cleaning(past, tx.KEY, tx.TARGET, list(tx.ORDER))
    past, now = (clean.apply_cleaning(part, stats, fill_timestamps=False) for part in (past, now))
    prep = models.fit_prep(past, tx.KEY, tx.TARGET, NUMERIC, columns_of(past, "string", exclude=(tx.KEY, tx.TARGET)), drop_first=True)
    train = models.persist(prep.apply(past))
    pred = models.persist(models.classifier("logistic_regression", n_train, len(prep.classes)).fit(train).transform(prep.apply(now)))
    res = models.evaluate(pred)
    auc = models.auc_of(pred) if pred.select(LABEL).distinct().count() == 2 else None
    train.unpersist()
    pred.unpersist()
    return res["accuracy"], res["f1"], auc


# ---------------------------------------------------------------------------
# Regression and clustering


def _regression_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The cleaned table with a random 70/15/15 split, materialised."""
    return reliable_checkpoint(split.three_way(tx.cleaned_once(spark, data_dir), [], seed, [tx.KEY]))


def _regression_frames(rows: DataFrame, feature_cols: list[str], fit_on: tuple[str, ...] = ("train",), encoded: bool = True) -> dict[str, DataFrame]:
    """Feature tables for predicting ``amount``: ``fit`` (the splits ``fit_on``, from which the levels of
    text columns are learned), ``validation`` and ``test``."""
    categorical = columns_of(rows, "string", exclude=(tx.KEY, tx.TARGET, split.SPLIT_COL)) if encoded else []
    fit_rows = rows.where(F.col(split.SPLIT_COL).isin(*fit_on))
    # No class list: the target is a number.
    learned = models.fit_prep(fit_rows.withColumn("_none", F.lit(None).cast("string")), tx.KEY, "_none", feature_cols, categorical, drop_first=True, scale=False)
    prep = FeaturePrep(tx.KEY, "amount", learned.numeric, learned.levels)

    def frame(part: DataFrame) -> DataFrame:
        return prep.apply(part).drop(LABEL).withColumnRenamed("amount", LABEL).where(F.col(LABEL).isNotNull())

    return {"fit": frame(fit_rows), **{s: frame(rows.where(F.col(split.SPLIT_COL) == s)) for s in ("validation", "test")}}


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of amount on installments, account age and prior disputes."""
    frames = _regression_frames(_regression_rows(spark, data_dir), REGRESSION_FEATURES, encoded=False)
    model = models.fit_linear(models.persist(frames["fit"]))
    res = models.regression_scores(model.transform(frames["validation"]))
    coef = list(model.coefficients.toArray())
    return spark.createDataFrame([(float(model.intercept), *map(float, coef), res["r2"], res["rmse"], res["mae"])],
                                 "intercept double, coef_installments double, coef_account_age_days double, "
                                 "coef_prior_disputes double, r2 double, rmse double, mae double")


AMOUNT_FEATURES = [c for c in NUMERIC if c != "amount"]


def _one_regressor(spark: SparkSession, data_dir: str, name: str, trees: int = 300) -> DataFrame:
    frames = _regression_frames(_regression_rows(spark, data_dir), AMOUNT_FEATURES)
    train = models.persist(frames["fit"])
    res = models.regression_scores(models.fit_regressor(name, train, trees).transform(frames["validation"]))
    train.unpersist()
    return spark.createDataFrame([(name, res["r2"], res["rmse"], res["mae"])], "model string, r2 double, rmse double, mae double")


def fit_forest_regressor(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """Random forest regression of amount on the numeric features and the indicators of all text
    columns, scored on validation."""
    return _one_regressor(spark, data_dir, "random_forest", trees)


def fit_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted regression of amount (100 stages of depth 3) on the numeric
    features and the indicators of all text columns, scored on validation."""
    return _one_regressor(spark, data_dir, "gradient_boosting")


def _ranked_regressors(rows: DataFrame, trees: int) -> DataFrame:
    frames = _regression_frames(rows, AMOUNT_FEATURES)
    train = models.persist(frames["fit"])
    table = models.regression_leaderboard(train, frames["validation"], trees)
    train.unpersist()
    return table


def regression_leaderboard(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    """The candidate regressors of amount ranked by validation R squared, with the winner marked."""
    return _ranked_regressors(_regression_rows(spark, data_dir), trees)


def refit_and_score_regression(spark: SparkSession, data_dir: str, out: str | None = None, trees: int = 300) -> DataFrame:
    """The winning regressor fitted again on train plus validation: its amount for every test row.
    Predictions, test metrics and the model are written."""
    rows = _regression_rows(spark, data_dir)
    board = _ranked_regressors(rows, trees).where("winner").first()
    name = board["model"] if board else "linear_regression"
    frames = _regression_frames(rows, AMOUNT_FEATURES, ("train", "validation"))
    fit_data = models.persist(frames["fit"])
    model = models.fit_regressor(name, fit_data, trees)
    fit_data.unpersist()
    path = out or output_path(spark, "refit_and_score_regression")
    models.save_model(model, os.path.join(path, "model"))
    pred = model.transform(frames["test"])
    written = sinks.write_parquet(pred.select(tx.KEY, F.bround(LABEL, 4).alias("actual"), F.bround("prediction", 4).alias("predicted")),
                                  os.path.join(path, "predictions"))
    scores = models.regression_scores(written.select(F.col("actual").alias(LABEL), F.col("predicted").alias("prediction")))
    sinks.write_json(spark.createDataFrame([(name, *scores.values())], "model string, r2 double, rmse double, mae double"), os.path.join(path, "test_metrics"))
    return written


def _fitted_kmeans(spark: SparkSession, data_dir: str, restarts: int):
    """The k-means model, and the scaled train and validation rows, all kept until released."""
    rows = _regression_rows(spark, data_dir)
    train_rows = rows.where(F.col(split.SPLIT_COL) == "train")
    stats = features.fit_scaler(train_rows.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC]), NUMERIC)
    prep = FeaturePrep(tx.KEY, tx.TARGET, NUMERIC, {}, {k: list(v) for k, v in stats.items()}, [])
    train = models.persist(prep.apply(train_rows))
    model = models.fit_kmeans(train, min(5, train.count()), restarts)
    return model, train, prep.apply(rows.where(F.col(split.SPLIT_COL) == "validation"))


def kmeans_clusters(spark: SparkSession, data_dir: str, restarts: int = 10) -> DataFrame:
    """k-means of scaled numeric features: cluster sizes and centres on the train split."""
    model, train, _ = _fitted_kmeans(spark, data_dir, restarts)
    out = reliable_checkpoint(models.cluster_table(model, train, NUMERIC))
    train.unpersist()
    return out


def kmeans_silhouette(spark: SparkSession, data_dir: str, restarts: int = 10) -> DataFrame:
    """How well the k-means clusters separate the validation rows (squared Euclidean): one row
    with a value from -1 to 1, 0 where there is nothing to compare."""
    model, train, valid = _fitted_kmeans(spark, data_dir, restarts)
    rows, score = valid.count(), models.silhouette(model, valid)
    train.unpersist()
    return spark.createDataFrame([(len(model.clusterCenters()), rows, round(score or 0.0, 3))],
                                 "clusters int, validation_rows bigint, silhouette double")


# ---------------------------------------------------------------------------
# Model-ready splits


def prepare_model_splits(spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Clean, drop unlabelled rows, one-hot encode, split 70/15/15, scale on train and
    oversample train; write the three split tables and report their sizes."""
    rows = split_table(spark, data_dir, seed)
    categorical = columns_of(rows, "string", exclude=(tx.KEY, tx.TARGET, split.SPLIT_COL))
    train_rows = rows.where(F.col(split.SPLIT_COL) == "train")
    levels_df = features.one_hot_levels(train_rows, categorical, 100, drop_first=True).collect()
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for r in levels_df:
        levels[r["column_name"]].append(r["level"])
    encoded = features.encode_one_hot(rows, {c: sorted(v) for c, v in levels.items()})
    stats = features.fit_scaler(encoded.where(F.col(split.SPLIT_COL) == "train"), NUMERIC)
    scaled = reliable_checkpoint(features.apply_scaler(encoded, stats))
    path = out or output_path(spark, "prepare_model_splits")
    train = split.oversample(scaled.where(F.col(split.SPLIT_COL) == "train"), tx.TARGET, seed)
    sinks.write_parquet(train, os.path.join(path, "train"))
    for s in ("validation", "test"):
        sinks.write_parquet(scaled.where(F.col(split.SPLIT_COL) == s), os.path.join(path, s))
    written = spark.read.parquet(*[os.path.join(path, s) for s in ("train", "validation", "test")])
    return written.groupBy(split.SPLIT_COL, tx.TARGET).agg(F.count(F.lit(1)).alias("rows")).select(
        split.SPLIT_COL, tx.TARGET, F.col("rows").cast("long"), F.lit(len(written.columns)).alias("columns"))
