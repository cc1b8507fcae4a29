"""Jobs that compare rows with earlier ones: account histories, page changes, leaks; and the
labelled corpus.  All rows are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sparkprep.plans import fraud

SCHEMA = "txn_id long, account_id long, txn_ts timestamp_ntz, merchant_id long, amount double"


def test_account_history_of_known_rows(spark):
    day = lambda d, s=0: dt.datetime(2024, 5, 1) + dt.timedelta(days=d, seconds=s)
    made = [(1, 7, day(0), 5, 10.0), (2, 7, day(90), 6, 20.0), (3, 7, day(90), 5, None), (4, 7, day(97), 6, math.inf),
            (5, 7, day(97, 1), None, 1.0), (6, 7, None, 5, 1.0), (7, 8, day(50), 5, 3.0)]
    got = {r.txn_id: tuple(r)[3:] for r in fraud.account_history(spark.createDataFrame(made, SCHEMA)).collect()}
    assert got == {
        1: (0, 0, None, None, True),
        2: (0, 1, 10.0, 90 * 86400, True),      # exactly 90 days before counts
        3: (0, 1, 10.0, 90 * 86400, False),     # equal times are not earlier
        4: (2, 2, 20.0, 7 * 86400, False),      # exactly 7 days before counts
        5: (1, 3, 20.0, 1, None),
        6: (None, None, None, None, None),
        7: (0, 0, None, None, True),
    }


def test_later_transactions_change_no_earlier_history(spark):
    made = spark.range(400).select(F.col("id").alias("txn_id"), (F.col("id") % 3).alias("account_id"),
                                   F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id * 37 % 200))").alias("txn_ts"),
                                   (F.col("id") % 11).alias("merchant_id"), (F.col("id") / 7).alias("amount"))
    cut = F.col("txn_ts") < F.lit("2024-04-01").cast("timestamp_ntz")
    whole = fraud.account_history(made).where(cut).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, fraud.account_history(made.where(cut)).collect()))


def test_a_column_that_repeats_the_target_is_a_leak(spark):
    day = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id))"
    made = spark.range(100).select("id", (F.col("id") % 5 == 0).cast("int").alias("y"), F.expr(day).alias("at"),
                                   (-(F.col("id") % 5 == 0).cast("double")).alias("twin"), F.when(F.col("id") % 5 == 0, "bad").alias("kind"),
                                   F.lit("same").alias("constant"), F.concat(F.lit("new"), "id").alias("unseen"))
    scan = lambda cut: {r.column_name: (r.auc, r.leak) for r in fraud.leak_scan(made, "y", "at", cut, exclude=("id", "at")).collect()}
    assert scan("2024-02-20") == {"twin": (1.0, True), "kind": (1.0, True), "constant": (0.5, False), "unseen": (0.5, False)}
    assert scan("2023-01-01") == {"twin": (1.0, True), "kind": (None, False), "constant": (None, False), "unseen": (None, False)}
