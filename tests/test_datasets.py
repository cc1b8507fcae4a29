"""Datasets built from several sources, saved models and rankings, by the rules they must keep."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from sparkprep.operators import clean, drift, models
from sparkprep.operators.models import FeaturePrep
from sparkprep.plans import modelling, transactions


def test_drift_of_equal_and_separate_ranges(spark):
    df = spark.createDataFrame([(True, 1.0, 1.0, "a", None), (True, 2.0, 2.0, None, None), (False, 1.0, 8.0, "b", 1.0), (False, 2.0, 9.0, "a", 2.0)],
                               "old boolean, same double, apart double, kind string, only_new double")
    got = {r.column_name: (r.old_missing, r.new_missing, r["shift"]) for r in drift.column_drift(df, F.col("old"), ["same", "apart", "only_new"], ["kind"]).collect()}
    assert got == {"same": (0.0, 0.0, 0.0), "apart": (0.0, 0.0, 1.0), "only_new": (1.0, 0.0, None), "kind": (0.5, 0.0, 0.5)}


def test_regressors_rank_by_fit(spark):
    df = spark.range(200).select("id", (F.col("id") % 20).cast("double").alias("x")).withColumn("label", 3 * F.col("x") + 1)
    data = FeaturePrep("id", "id", ["x"], {}, {}, []).apply(df).drop("label").join(df.select("id", "label"), "id")
    rows = models.regression_leaderboard(data.where("id < 150"), data.where("id >= 150"), trees=3).collect()
    assert rows[0].model == "linear_regression" and math.isclose(rows[0].r2, 1.0)
    assert [r["rank"] for r in rows] == [1, 2, 3] and [r.winner for r in rows] == [True, False, False]
    assert all(0 <= r.mae <= r.rmse for r in rows)


def test_a_saved_model_cleans_with_its_own_statistics(spark, data_root, monkeypatch):
    monkeypatch.setitem(modelling.PRESETS, "auto", [("logistic_regression", {})])
    data = f"{data_root}/sf0.001"
    _, _, path = modelling.refit_and_score(spark, data)
    assert clean.CleaningStats.load(f"{path}/cleaning", spark).medians == transactions.cleaned(spark, data)[1].medians
    txns = transactions.load(spark, data)
    alone = txns.where("amount is null").limit(5)  # no amounts to learn a median from
    everywhere = {tuple(r) for r in modelling.predict_table(spark, txns, path).collect()}
    found = modelling.predict_table(spark, alone, path).collect()
    assert len(found) == alone.count() > 0 and {tuple(r) for r in found} <= everywhere


def test_times_may_have_a_fraction(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00.123456",), ("2024-03-05T10:00:00.5",), ("2024-03-05T10:00:00",), ("05 Mar 2024",), ("pending",)], "t string")
    found = [r[0] for r in df.select(clean.parse_timestamp(F.col("t"), transactions.DATE_FORMATS)).collect()]
    ten = dt.datetime(2024, 3, 5, 10)
    assert found == [ten.replace(microsecond=123456), ten.replace(microsecond=500000), ten, dt.datetime(2024, 3, 5), None]
