"""Small hand-worked cases for the operators, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.operators import clean, explore, features, metrics, split, text
from sparkprep.operators import images as imgops

CLEAN_SCHEMA = "id bigint, x double, cat string, ts timestamp_ntz, label int"


def cleaning_rows(spark):
    d = dt.datetime
    rows = [
        (1, 1.0, "b", None, 0),
        (2, 2.0, "a", d(2024, 1, 6), 0),
        (3, None, None, None, 0),
        (4, 4.0, " c ", d(2024, 1, 8), 0),
        (5, 100.0, "d", d(2024, 1, 9), 1),
        (5, 100.0, "d", d(2024, 1, 9), 1),
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_date_parts_saturday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 6),), (None,)], "ts timestamp_ntz")
    parts = features.date_parts(F.col("ts"))
    rows = df.select(parts["dow"].alias("dow"), parts["is_weekend"].alias("w")).collect()
    assert (rows[0]["dow"], rows[0]["w"]) == (5, 1)
    assert (rows[1]["dow"], rows[1]["w"]) == (None, None)


def test_stratified_counts(spark):
    rows = [(i, 0) for i in range(80)] + [(100 + i, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, y int")
    got = split.three_way(df, ["y"]).groupBy("y", "split").count().collect()
    counts = {(r["y"], r["split"]): r["count"] for r in got}
    assert counts == {(0, "train"): 56, (0, "validation"): 12, (0, "test"): 12,
                      (1, "train"): 14, (1, "validation"): 3, (1, "test"): 3}


def test_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "id long, y int")
    a = {r["id"]: r["split"] for r in split.three_way(df, ["y"], seed=7).collect()}
    b = {r["id"]: r["split"] for r in split.three_way(df.repartition(5), ["y"], seed=7).collect()}
    assert a == b


def test_holdout_counts(spark):
    df = spark.createDataFrame([(i, 0) for i in range(11)] + [(50, 1)], "id long, y int")
    got = {(r["y"], r["split"]): r["count"] for r in split.two_way(df, ["y"]).groupBy("y", "split").count().collect()}
    assert got == {(0, "test"): 3, (0, "train"): 8, (1, "train"): 1}


def test_oversample_rules(spark):
    df = spark.createDataFrame([(i, 0) for i in range(56)] + [(100 + i, 1) for i in range(14)], "id long, y int")
    out = split.oversample(df, "y")
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {0: 56, 1: 56}
    assert out.join(df, ["id", "y"], "left_anti").count() == 0
    small = spark.createDataFrame([(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(3)], "id long, y int")
    assert split.oversample(small, "y").count() == 10


def test_classification_metrics_and_auc(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.4, 0), (1, 0.4, 0), (1, 0.8, 1)],
                               "actual int, score double, predicted int").withColumn("g", F.lit(1))
    m = metrics.classification_metrics(df.select("g", F.col("actual").cast("string").alias("actual"),
                                                 F.col("predicted").cast("string").alias("predicted")), ["g"]).first()
    assert math.isclose(m["accuracy"], 0.75)
    assert math.isclose(m["precision"], 0.8333333, rel_tol=1e-6)
    assert math.isclose(m["recall"], 0.75)
    assert math.isclose(m["f1"], 0.7333333, rel_tol=1e-6)
    assert math.isclose(metrics.roc_auc(df, ["g"]).first()["auc"], 0.875)


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    actual = rng.integers(0, 2, 300)
    score = np.round(rng.random(300), 1)
    rows = [(int(g), int(a), float(s)) for g, a, s in zip(rng.integers(0, 3, 300), actual, score)]
    df = spark.createDataFrame(rows, "g int, actual int, score double")
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [s for gg, a, s in rows if gg == g and a == 1]
        neg = [s for gg, a, s in rows if gg == g and a == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert math.isclose(got[g], wins / (len(pos) * len(neg)))


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = list(np.round(rng.normal(10, 5, 997), 2)) + [3.0] * 400 + [float("nan"), None]
    groups = [i % 3 for i in range(len(vals))]
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in zip(groups, vals)], "g int, v double")
    df = df.select("g", F.nanvl("v", F.lit(None).cast("double")).alias("v"))
    from sparkprep.operators.quantiles import exact_quantiles

    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["g"]).collect()}
    for g in range(3):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None and not np.isnan(v)])
        for name, p in (("q1", 25), ("med", 50), ("q3", 75)):
            assert math.isclose(got[g][name], float(np.percentile(xs, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_fill_forward_matches_pandas(spark):
    rng = np.random.default_rng(5)
    keys = list(range(300))
    vals = [None if rng.random() < 0.4 else int(rng.integers(0, 1000)) for _ in keys]
    vals[0] = vals[1] = None
    df = spark.createDataFrame(list(zip(keys, vals)), "k long, v long").repartition(7)
    got = {r["k"]: r["v"] for r in clean.fill_forward(df, ["v"], ["k"]).collect()}
    import pandas as pd

    s = pd.Series(vals, dtype="Int64").ffill().bfill()
    assert [got[k] for k in keys] == [int(x) for x in s]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]] + [(None,)], "v double")
    rows = explore.histogram(df, ["v"]).collect()
    assert len(rows) == 10 and sum(r["rows"] for r in rows) == 4 and rows[-1]["rows"] == 1
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    assert explore.histogram(const, ["v"]).collect()[0]["rows"] == 2


def test_normalize_text(spark):
    df = spark.createDataFrame([("Don't STOP, café!",), (None,)], "t string")
    got = [r[0] for r in df.select(text.normalize(F.col("t"))).collect()]
    assert got == ["don t stop caf", ""]
    again = spark.createDataFrame([(g,) for g in got], "t string").select(text.normalize(F.col("t"))).collect()
    assert [r[0] for r in again] == got


def test_length_buckets(spark):
    docs = [" ".join(["w"] * n) for n in (0, 20, 21, 100, 101)]
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    got = {r["bucket"]: r["documents"] for r in text.length_buckets(df, "t").collect()}
    assert got == {"short": 2, "medium": 2, "long": 1}


def test_tfidf_weights_unigrams(spark):
    docs = spark.createDataFrame([(0, "aa bb"), (1, "aa cc")], "d long, t string")
    vocab = spark.createDataFrame([("aa", 2, 2, 0), ("bb", 1, 1, 1), ("cc", 1, 1, 2)], "term string, df long, count long, index int")
    w = {r["term"]: r["weight"] for r in text.tfidf_weights(docs, "t", "d", text.idf_table(vocab, 2)).collect() if r["_d"] == 0}
    assert math.isclose(w["aa"], 0.579739, rel_tol=1e-5) and math.isclose(w["bb"], 0.814802, rel_tol=1e-5)


def test_lemmatize_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["cards", "fee", "cards"]), (2, [])], "id long, t array<string>")
    lex = spark.createDataFrame([("cards", "card")], "form string, lemma string")
    got = {r["id"]: r["o"] for r in text.lemmatize(df, "t", "o", lex).collect()}
    assert got == {1: ["card", "fee", "card"], 2: []}


def test_lemmatize_with_a_large_lexicon(spark):
    lex = spark.range(25_000).select(F.concat(F.lit("form"), "id").alias("form"), F.concat(F.lit("lemma"), "id").alias("lemma"))
    lex = lex.union(spark.createDataFrame([("form7", "zz"), (None, "x"), ('a"\\b', "quote")], "form string, lemma string"))
    df = spark.range(4000).select("id", F.array(F.concat(F.lit("form"), "id"), F.lit("other"), F.lit('a"\\b')).alias("t"))
    rows = text.lemmatize(df, "t", "o", lex).collect()
    assert len(rows) == 4000 and all(r["o"] == [f"lemma{r['id']}", "other", "quote"] for r in rows)


def test_psnr_and_flip(spark):
    a = np.random.default_rng(0).integers(0, 240, (12, 16, 3)).astype(np.uint8)
    assert imgops.psnr(a, a + 10) == 28.131
    assert imgops.psnr(a, a) is None
    assert np.array_equal(a[:, ::-1][:, ::-1], a)


def test_area_resize_is_mean():
    img = np.arange(4 * 4 * 3, dtype=np.uint8).reshape(4, 4, 3)
    out = imgops.resize_area(img, 2, 2)
    assert out[0, 0, 0] == round(img[:2, :2, 0].mean())


@pytest.mark.parametrize("n,m", [(5, 3), (1, 1)])
def test_correlation_laws(spark, n, m):
    rng = np.random.default_rng(n)
    rows = [(float(rng.random()), float(rng.random()), 1.0) for _ in range(n * 10)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["x"], x["y"]): x["r"] for x in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == r[("b", "a")] and r[("a", "a")] == 1.0 and r[("c", "c")] == 0.0 and r[("a", "c")] == 0.0


def test_quantiles_after_insert_match_numpy(spark):
    from sparkprep.operators.quantiles import quantiles_after_insert, value_counts, value_ranks

    rng = np.random.default_rng(11)
    rows, inserts, data = [], {}, {}
    for g, (n, k) in {"a": (101, 7), "b": (40, 0), "c": (5, 30), "d": (1, 3)}.items():
        vals = list(np.round(rng.normal(0, 3, n), 1))
        rows += [(g, float(v)) for v in vals]
        m = float(np.median(vals))
        inserts[g] = (m, k)
        data[g] = np.array(vals + [m] * k)
    df = spark.createDataFrame(rows, "g string, v double")
    ranks = value_ranks(value_counts(df, "v", ["g"]), "v", ["g"])
    got = quantiles_after_insert(ranks, "v", {"q1": 0.25, "q3": 0.75}, "g", inserts)
    for g, arr in data.items():
        assert math.isclose(got[g]["q1"], float(np.percentile(arr, 25)), abs_tol=1e-9)
        assert math.isclose(got[g]["q3"], float(np.percentile(arr, 75)), abs_tol=1e-9)


def test_strip_timezones_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0),)], "ts timestamp")
    got = clean.strip_timezones(df, "UTC").first()["ts"]
    assert got == dt.datetime(2024, 3, 5, 10, 0)
    assert dict(clean.strip_timezones(df, "UTC").dtypes)["ts"] == "timestamp_ntz"


def test_augment_draws_counts_and_sizes(spark):
    images = spark.createDataFrame([(f"/i/{i}.png",) for i in range(7)], "path string")
    recipes = spark.createDataFrame([(1, "balanced", 5, 10, 4000), (2, None, 0, 100, 100), (3, "document", 40, 300, 200)],
                                    "recipe_id int, preset string, augment_count int, out_width int, out_height int")
    draws = imgops.augment_draws(images, recipes, seed=42)
    rows = draws.collect()
    assert len(rows) == 45
    assert {(r["recipe_id"], r["width"], r["height"]) for r in rows} == {(1, 64, 2048), (3, 300, 200)}
    assert sorted(r["output_index"] for r in rows if r["recipe_id"] == 3) == list(range(1, 41))
    again = {(r["recipe_id"], r["output_index"]): r["source_path"] for r in imgops.augment_draws(images.repartition(3), recipes).collect()}
    assert again == {(r["recipe_id"], r["output_index"]): r["source_path"] for r in rows}
    empty = spark.createDataFrame([], "path string")
    with pytest.raises(ValueError):
        imgops.augment_draws(empty, recipes)


def test_split_summary_and_class_limit(spark):
    rows = [(i, i % 2, "train" if i % 10 < 7 else ("validation" if i % 10 < 9 else "test")) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, y int, split string")
    got = {(r["split"], r["y"]): (r["split_rows"], r["class_pct"]) for r in split.split_summary(df, "y").collect()}
    assert got[("train", 0)] == (140, 57.1)
    many = spark.createDataFrame([(i, i % 16, "train") for i in range(64)], "id long, y int, split string")
    assert split.split_summary(many, "y").count() == 0


def test_one_hot_names_unique_ignoring_case(spark):
    df = spark.createDataFrame([("USD",), ("usd",), ("EUR",)], "currency string")
    out = features.encode_one_hot(df, {"currency": ["EUR", "USD", "usd"]})
    assert out.columns == ["currency_EUR", "currency_USD", "currency_usd_2"]
    assert out.count() == 3


def test_kmeans_laws(spark):
    from sparkprep.operators import models
    from sparkprep.operators.models import FeaturePrep

    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(c, 0.3, (40, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, a double, b double")
    prep = FeaturePrep("id", "id", ["a", "b"], {}, {}, [])
    feats = prep.apply(df)
    model = models.fit_kmeans(feats, 3, restarts=3)
    table = {r["cluster"]: (r["train_rows"], r["centre"]) for r in models.cluster_table(model, feats, ["a", "b"]).collect()}
    assert sum(n for n, _ in table.values()) == len(pts)
    assigned = [r["prediction"] for r in model.transform(feats).orderBy("id").collect()]
    for k, (n, centre) in table.items():
        members = pts[[i for i, p in enumerate(assigned) if p == k]]
        assert np.allclose(members.mean(axis=0), centre)
        dists = np.linalg.norm(pts[:, None, :] - np.array([c for _, c in table.values()])[None], axis=2)
    keys = list(table)
    nearest = [keys[j] for j in dists.argmin(axis=1)]
    assert nearest == assigned
