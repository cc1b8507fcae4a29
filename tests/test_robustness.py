"""Inputs that are damaged, very large or unusual. All of them are made up for the tests."""

import io
import zipfile

from pyspark.sql import functions as F

from sparkprep.operators import clean, images, metrics


def blobs(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def archive(member, text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, text)
    return out.getvalue()


def test_numbers_are_decimal(spark):
    given = [" 12.5 ", "-3", ".5", "1e3", "12f", "5d", "NaN", "Infinity", "", "1 2", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(given)], "i int, v string")
    found = [r.n for r in df.select("i", clean.parse_number(F.col("v")).alias("n")).orderBy("i").collect()]
    assert found == [12.5, -3.0, 0.5, 1000.0] + [None] * 7


def test_auc_of_equal_scores(spark):
    scored = spark.createDataFrame([(1, 1, 0.5), (1, 0, 0.5), (1, 1, 0.9)], "run int, actual int, score double")
    assert metrics.roc_auc(scored, ["run"]).first().auc == 0.75


def test_clusters_are_scored_once(spark, data_root):
    from sparkprep.plans import modelling

    row = modelling.kmeans_silhouette(spark, f"{data_root}/sf0.001", restarts=2).collect()
    assert len(row) == 1 and -1 <= row[0].silhouette <= 1 and row[0].clusters == 5


def test_regressors_use_every_level(spark, data_root):
    from sparkprep.plans import modelling

    rows = modelling._regression_rows(spark, f"{data_root}/sf0.001")
    width = modelling._regression_frames(rows, ["installments"])["fit"].first().features.size
    texts = [c for c, kind in rows.dtypes if kind == "string" and c != "split"]
    train = rows.where("split = 'train'")
    assert width == 1 + sum(min(100, train.select(c).distinct().count()) - 1 for c in texts)


def test_one_cluster_has_no_silhouette(spark):
    from pyspark.ml.linalg import Vectors

    from sparkprep.operators import models

    made = spark.createDataFrame([(Vectors.dense(float(i)),) for i in (1, 2, 90)], ["features"])
    model = models.fit_kmeans(made, 2, restarts=1)
    near = spark.createDataFrame([(Vectors.dense(float(i)),) for i in (1, 2)], ["features"])
    assert models.silhouette(model, made) > 0 and models.silhouette(model, near) is None and models.silhouette(model, made.limit(0)) is None
