"""Each job with a SQL statement of its result is compared with DuckDB at sf0.01."""

import os

import pytest

from sparkprep.plans import corpus, scores, transactions
from tests.helpers import assert_same, duck


def test_latest_transaction_version(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = transactions.latest_transaction_version(spark, data_dir).select("txn_id", "versions", "ingested_at").toPandas()
    want = duck(data_dir).execute(transactions.LATEST_TRANSACTION_VERSION_SQL).df()
    assert_same(got, want[list(got.columns)])


def test_quality_score_raw(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = transactions.quality_score(spark, data_dir).where("stage = 'raw'").toPandas()
    want = duck(data_dir).execute(transactions.QUALITY_SCORE_RAW_SQL).df()
    assert_same(got, want[list(got.columns)])


def test_clean_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = transactions.clean_table(spark, data_dir).toPandas()
    want = duck(data_dir).execute(transactions.CLEAN_TABLE_SQL).df()
    assert_same(got, want[list(got.columns)])


def test_split_laws_on_transactions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    three = transactions.stratified_split(spark, data_dir).groupBy("is_fraud", "split").count().collect()
    two = transactions.holdout_split(spark, data_dir).groupBy("is_fraud", "split").count().collect()
    for rows, check in ((three, "three"), (two, "two")):
        per = {}
        for r in rows:
            per.setdefault(r["is_fraud"], {})[r["split"]] = r["count"]
        for counts in per.values():
            n = sum(counts.values())
            if check == "three":
                held = (3 * n + 9) // 10
                assert counts.get("test", 0) == (held + 1) // 2
                assert counts.get("validation", 0) == held - (held + 1) // 2
            else:
                assert counts.get("test", 0) == -(-n // 5)


def test_stop_word_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert corpus.SPARK_ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
