"""Model jobs by the laws they must keep: closed forms, ranks, honest splits, stored runs."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparkprep.operators import clean, images, models, split
from sparkprep.plans import modelling, transactions
from sparkprep.session import reliable_checkpoint


def test_versions_of_a_key_share_a_split(spark):
    df = spark.range(6000).select((F.col("id") % 2000).alias("key"), "id", F.lit(1).alias("y"))
    found = split.three_way(df, ["y"], by=["key"])
    assert {r["split"]: r["count"] for r in found.groupBy("split").count().collect()} == {"train": 4200, "validation": 900, "test": 900}
    # Only the two cuts between the splits can fall within a key.
    assert found.groupBy("key").agg(F.countDistinct("split").alias("n")).where("n > 1").count() <= 2
    assert found.exceptAll(split.three_way(df.repartition(7), ["y"], by=["key"])).isEmpty()


def test_one_class_is_ranked_in_many_tasks(spark):
    df = spark.range(40_000).select("id", F.lit(1).alias("y"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = split.three_way(df, ["y"], by=["id"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(rows) > 2 and max(r["count"] for r in rows) < 30_000


def test_splits_do_not_clean_the_table_again(spark, data_root):
    data = f"{data_root}/sf0.001"
    for job in (transactions.split_rows, transactions.stratified_split, transactions.holdout_split):
        assert job(spark, data).inputFiles() == []


def test_stored_cleaning_removes_repeats_once(spark, data_root, monkeypatch):
    plans = []
    store = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or reliable_checkpoint(df)
    monkeypatch.setattr(clean, "reliable_checkpoint", store)
    found = transactions.cleaned_once(spark, f"{data_root}/sf0.001")
    assert "InMemoryTableScan" in plans[-1]
    table, _ = transactions.cleaned(spark, f"{data_root}/sf0.001")
    assert found.count() > 0 and found.exceptAll(table).isEmpty() and table.exceptAll(found).isEmpty()


def test_reports_on_the_cleaned_table_read_it_stored(spark, data_root, monkeypatch):
    stored, store = [], clean.clean_and_store
    monkeypatch.setattr(clean, "clean_and_store", lambda *args: stored.append(args[-1]) or store(*args))
    assert transactions.one_hot_levels(spark, f"{data_root}/sf0.001").count() > 0
    assert transactions.manual_feature_table(spark, f"{data_root}/sf0.001").count() > 0
    assert "card_present" in stored[0] and "txn_ts" not in stored[0] and stored[1] is None


def test_kmeans_keeps_bare_vectors(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id", "double(id % 3) AS x")
    train = models.persist(models.FeaturePrep("id", "none", ["x"], {}).apply(rows))
    stored, fit = [], models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, df: stored.append(df.storageLevel) or fit(self, df))
    model = models.fit_kmeans(train, 3, 2)
    train.unpersist()
    assert sorted(round(float(c[0]), 6) for c in model.clusterCenters()) == [0, 1, 2]
    assert len(stored) == 2 and not any(s.useMemory or s.useDisk for s in stored)


def test_corrections_stay_in_the_split_of_their_transaction(spark, data_root):
    rows = transactions.split_rows(spark, f"{data_root}/sf0.01")
    per_id = rows.groupBy("txn_id").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("split").alias("splits")).where("rows > 1")
    seen, torn = per_id.agg(F.count(F.lit(1)), F.count_if(F.col("splits") > 1)).first()
    assert seen > 0 and torn <= max(4, seen // 20)


def test_linear_regression_equals_least_squares(spark, data_root):
    data = f"{data_root}/sf0.001"
    train = modelling._regression_frames(modelling._regression_rows(spark, data), modelling.REGRESSION_FEATURES, encoded=False)["fit"]
    made = np.array([[*r[0], r[1]] for r in train.select(vector_to_array("features"), "label").collect()])
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(made)), made[:, :-1]]), made[:, -1], rcond=None)
    row = modelling.fit_linear_regression(spark, data).first()
    assert np.allclose([row.intercept, row.coef_installments, row.coef_account_age_days, row.coef_prior_disputes], want, rtol=1e-3, atol=1e-6)
    assert row.mae <= row.rmse


def test_leaderboard_and_drivers(spark, data_root, monkeypatch):
    monkeypatch.setitem(modelling.PRESETS, "auto", [("logistic_regression", {}), ("random_forest", {"trees": 5})])
    data = f"{data_root}/sf0.001"
    rows = modelling.model_leaderboard(spark, data).orderBy("rank").collect()
    monkeypatch.setattr(modelling, "_winner", None)  # the drivers are those of the stored run
    assert [r["rank"] for r in rows] == [1, 2] and [r.winner for r in rows] == [True, False]
    assert rows[0].f1 >= rows[1].f1
    drivers = modelling.key_drivers(spark, data).collect()
    assert 0 < len(drivers) <= 5 and [r["rank"] for r in drivers] == list(range(1, len(drivers) + 1))
    assert [abs(r.weight) for r in drivers] == sorted((abs(r.weight) for r in drivers), reverse=True)


def test_image_folders_with_jpeg_files(spark, scratch_dir):
    jvm = spark._jvm
    kind = jvm.java.awt.image.BufferedImage
    for name, fmt, colours in (("a.jpg", "jpg", kind.TYPE_INT_RGB), ("b.gif", "gif", kind.TYPE_INT_RGB), ("c.png", "png", kind.TYPE_BYTE_GRAY)):
        img = kind(640, 400, colours)
        img.setRGB(0, 0, 0xFFFFFF)
        assert jvm.javax.imageio.ImageIO.write(img, fmt, jvm.java.io.File(f"{scratch_dir}/{name}"))
    with open(f"{scratch_dir}/d.jpg", "wb") as file:
        file.write(b"no image")
    found = images.read_image_folder(spark, scratch_dir)
    assert {(r.path.rsplit("/", 1)[1], r.width, r.height, len(r.data)) for r in found.collect()} == {
        (n, 640, 400, 640 * 400 * 3) for n in ("a.jpg", "b.gif", "c.png")}
    assert {(r.width, r.height) for r in images.thumbnails(found).collect()} == {(320, 200)}


def test_refitted_regressor_on_the_test_split(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    found = modelling.refit_and_score_regression(spark, data, f"{scratch_dir}/r", trees=5)
    table = transactions.cleaned(spark, data)[0]
    held = (3 * table.count() + 9) // 10
    assert found.count() == (held + 1) // 2
    assert found.select("txn_id", "actual").exceptAll(table.select("txn_id", F.bround("amount", 4))).isEmpty()
    error, spread = found.agg(F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)), F.stddev("actual")).first()
    assert error <= 1.2 * spread
    metrics = spark.read.json(f"{scratch_dir}/r/test_metrics").first()
    assert np.isclose(metrics.rmse, error)


def test_quarters_train_on_the_past(spark, data_root):
    rows = modelling.time_split_backtest(spark, f"{data_root}/sf0.01").orderBy("quarter_start").collect()
    assert len(rows) == 3 and all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(rows, rows[1:]))
    assert all(0 <= v <= 1 for r in rows for v in r[3:]) and min(r.accuracy for r in rows) > 0.9
