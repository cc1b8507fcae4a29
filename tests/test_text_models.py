"""Saved text classifiers on a small corpus made up for the tests."""

import random

import pytest

from sparkprep.plans import corpus

WORDS = {"card": "card plastic chip pin", "Loan ": "loan rate credit term", "transfer": "wire account send receive"}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    rows = []
    for i in range(240):
        topic = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[topic].split() + ["bank", "today"], k=12)), (topic, topic, None, "")[i % 4]))
    rows += [(900, None, None), (901, "", ""), (902, "pin chip card", None), (902, "pin chip card", None)]
    spark.createDataFrame(rows, "complaint_id long, body string, topic string").write.parquet(f"{folder}/complaint_texts.parquet")
    spark.createDataFrame([("cards", "card")], "form string, lemma string").write.parquet(f"{folder}/lemma_pairs.parquet")
    return folder


def test_missing_topics_are_filled_in_by_the_saved_model(spark, data, scratch_dir):
    assert corpus.text_classifier(spark, data, out=f"{scratch_dir}/model").first().accuracy > 0.9
    found = corpus.label_unlabelled_complaints(spark, data, f"{scratch_dir}/model", f"{scratch_dir}/a").collect()
    again = corpus.label_unlabelled_complaints(spark, data, f"{scratch_dir}/model", f"{scratch_dir}/b").collect()
    assert sorted(found) == sorted(again) and len(found) == 124
    assert all(r.predicted in WORDS and 1 / 3 <= r.probability <= 1 for r in found)
    assert {r.predicted for r in found if r.complaint_id == 902} == {"card"}
    written = spark.read.parquet(f"{scratch_dir}/a/corpus")
    assert written.count() == 244 and written.where("coalesce(topic, '') = ''").isEmpty()


def test_without_two_topics_nothing_is_predicted(spark, data, scratch_dir):
    spark.read.parquet(f"{data}/complaint_texts.parquet").where("coalesce(topic, 'card') in ('card', '')").write.parquet(f"{scratch_dir}/complaint_texts.parquet")
    spark.read.parquet(f"{data}/lemma_pairs.parquet").write.parquet(f"{scratch_dir}/lemma_pairs.parquet")
    found = corpus.label_unlabelled_complaints(spark, scratch_dir).collect()
    assert found and all(r.predicted is None and r.probability is None for r in found)


@pytest.mark.parametrize("kind", ["linear_svm", "mlp"])
def test_other_text_models_beat_the_majority(spark, data, kind):
    row = corpus.text_classifier(spark, data, kind).first()
    assert row.status == "ok" and row.accuracy > 0.6
