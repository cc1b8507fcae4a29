"""Jobs around the fraud models: what an account did before, where stored models fail, and
which columns give the target away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_numeric, columns_of, is_integral, nan_to_null, to_long, utrim
from ..operators import metrics
from ..session import output_path
from ..sources import sinks
from ..sources.tables import read_named
from .transactions import KEY, TARGET, load

DAY = 86_400_000_000


def _micros(column: str) -> str:
    return f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast({column} as timestamp_ntz))"


def account_history(txns: DataFrame) -> DataFrame:
    """Each transaction with its account's use of the card before it.

    ``txns`` has one row per ``txn_id``.  Only transactions with a smaller ``txn_ts`` count, and
    rows without a time have no history.  All windows are differences of running totals over the
    account's times, so the transactions of a busy account are spread over many tasks.  Amounts
    are added as decimals with nine places: later transactions never change an earlier mean.
    Amounts that no such decimal can hold (infinite ones, say) count as missing.
    """
    rows = txns.select("txn_id", "account_id", "txn_ts", "merchant_id", F.expr(_micros("txn_ts")).alias("at"),
                       F.expr("try_cast(amount as decimal(38, 9))").alias("amount"))
    timed = rows.where("at is not null")
    zero = F.lit(0).cast("long")
    used = timed.select("account_id", "at", F.lit(1).cast("long").alias("n"), "amount", F.col("at").alias("seen"))
    starts = timed.select("account_id", F.explode(F.array(F.col("at") - 7 * DAY, F.col("at") - 90 * DAY)).alias("at"),
                          zero.alias("n"), F.lit(None).cast("decimal(38, 9)").alias("amount"), F.lit(None).cast("long").alias("seen"))
    levels = used.unionByName(starts).groupBy("account_id", "at").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38, 9)").alias("total"),
        F.count("amount").alias("amounts"), F.max("seen").alias("seen"))
    before = metrics.ordered_running_sums(levels, ["account_id"], "at", ["n", "total", "amounts"], ["seen"])

    def totals(name: str, days: int) -> DataFrame:
        return before.select("account_id", (F.col("at") + days * DAY).alias("at"), F.struct(
            F.col("_below_n").alias("n"), F.col("_below_total").alias("total"), F.col("_below_amounts").alias("amounts"),
            F.col("_largest_seen").alias("seen")).alias(name))

    first_use = timed.where("merchant_id is not null").groupBy("account_id", "merchant_id").agg(F.min("at").alias("first_at"))
    joined = rows.join(first_use, ["account_id", "merchant_id"], "left")
    for name, days in (("now", 0), ("week", 7), ("quarter", 90)):
        joined = joined.join(totals(name, days), ["account_id", "at"], "left")
    return joined.select(
        "txn_id", "account_id", "txn_ts",
        F.expr("now.n - week.n").alias("txns_7d"), F.expr("now.n - quarter.n").alias("txns_90d"),
        F.expr("try_divide(cast(now.total - quarter.total as double), now.amounts - quarter.amounts)").alias("mean_amount_90d"),
        F.expr("(at - now.seen) div 1000000").alias("seconds_since_last"),
        (F.col("at") == F.col("first_at")).alias("new_merchant"))


def account_history_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Features of an account's earlier card use for every transaction, written as a table.

    Of several versions of a transaction the one ingested last counts."""
    txns = load(spark, data_dir).withColumn("amount", nan_to_null(F.col("amount")))
    fields = ["ingested_at", "txn_ts", "account_id", "merchant_id", "amount"]
    latest = txns.groupBy(KEY).agg(F.max(F.struct(*fields)).alias("last")).select(KEY, "last.*")
    return sinks.write_parquet(account_history(latest), out or output_path(spark, "account_history"))


ACCOUNT_HISTORY_FEATURES_SQL = """
WITH v AS (SELECT txn_id, ingested_at, txn_ts, account_id, merchant_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns),
t AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC NULLS LAST, txn_ts DESC NULLS LAST,
        account_id DESC NULLS LAST, merchant_id DESC NULLS LAST, amount DESC NULLS LAST) = 1),
h AS (SELECT a.txn_id, count(*) FILTER (WHERE b.txn_ts >= a.txn_ts - INTERVAL 7 DAY) AS n7,
             count(*) FILTER (WHERE b.txn_ts >= a.txn_ts - INTERVAL 90 DAY) AS n90,
             avg(b.amount) FILTER (WHERE b.txn_ts >= a.txn_ts - INTERVAL 90 DAY) AS mean90,
             max(b.txn_ts) AS last_ts, bool_or(b.merchant_id = a.merchant_id) AS known
      FROM t a JOIN t b ON a.account_id = b.account_id AND b.txn_ts < a.txn_ts GROUP BY a.txn_id)
SELECT txn_id, account_id, txn_ts,
       CASE WHEN txn_ts IS NOT NULL THEN coalesce(n7, 0) END::BIGINT AS txns_7d,
       CASE WHEN txn_ts IS NOT NULL THEN coalesce(n90, 0) END::BIGINT AS txns_90d,
       mean90 AS mean_amount_90d, (epoch_us(txn_ts) - epoch_us(last_ts)) // 1000000 AS seconds_since_last,
       CASE WHEN txn_ts IS NOT NULL AND merchant_id IS NOT NULL THEN NOT coalesce(known, false) END AS new_merchant
FROM t LEFT JOIN h USING (txn_id)
"""

SLICED_COLUMNS = ("channel", "mcc_group", "currency")


def error_slices(scores: DataFrame, txns: DataFrame, columns: tuple[str, ...] = SLICED_COLUMNS) -> DataFrame:
    """Missed frauds and false alarms of each run by the value of each column.

    Values are trimmed and in lower case.  Of several versions of a transaction those ingested
    last count, and of their values the smallest.  Scores of unknown transactions count under null."""
    age = F.coalesce(-F.expr(_micros("ingested_at")), F.lit(2**63 - 1))

    def latest(name: str):
        value = F.lower(utrim(F.col(name)))
        return F.min(F.struct(age.alias("age"), value.isNull().alias("missing"), value.alias("value")))["value"].alias(name)

    values = txns.groupBy("txn_id").agg(*[latest(c) for c in columns])
    known = scores.select("run_id", "txn_id", "actual", "predicted").join(values, "txn_id", "left")
    long = to_long(known, {c: F.col(c) for c in columns}, keep=["run_id", "actual", "predicted"])
    return long.groupBy("run_id", "column_name", "value").agg(
        F.count("*").alias("rows"), F.count_if(F.col("actual") == 1).alias("frauds"),
        F.count_if((F.col("actual") == 1) & (F.col("predicted") == 0)).alias("missed"),
        F.count_if((F.col("actual") == 0) & (F.col("predicted") == 1)).alias("false_alarms"))


def fraud_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each stored fraud model fails: errors by channel, merchant category and currency."""
    return error_slices(read_named(spark, data_dir, "txn_scores"), load(spark, data_dir))


def _fraud_error_slices_sql() -> str:
    value = r"regexp_replace(lower({}), '^\s+|\s+$', '', 'g')"
    parts = " UNION ALL ".join(
        f"SELECT run_id, '{c}' AS column_name, {c} AS value, actual, predicted FROM txn_scores LEFT JOIN v USING (txn_id)" for c in SLICED_COLUMNS)
    return f"""
WITH l AS (SELECT txn_id, max(ingested_at) AS ingested_at FROM card_txns GROUP BY txn_id),
v AS (SELECT txn_id, {', '.join(f"min({value.format(c)}) AS {c}" for c in SLICED_COLUMNS)} FROM card_txns JOIN l USING (txn_id, ingested_at) GROUP BY txn_id),
r AS ({parts})
SELECT run_id, column_name, value, count(*)::BIGINT AS rows, count(*) FILTER (WHERE actual = 1)::BIGINT AS frauds,
       count(*) FILTER (WHERE actual = 1 AND predicted = 0)::BIGINT AS missed,
       count(*) FILTER (WHERE actual = 0 AND predicted = 1)::BIGINT AS false_alarms
FROM r GROUP BY ALL
"""


FRAUD_ERROR_SLICES_SQL = _fraud_error_slices_sql()


def leak_scan(df: DataFrame, target: str, time: str, cut: str, exclude: tuple[str, ...] = (), limit: float = 0.999) -> DataFrame:
    """How well each column alone ranks the rows by a 0/1 target; ``leak`` from ``limit`` on.

    Numbers and times rank by their value, in the better direction.  Texts and booleans rank rows
    from ``cut`` on by the share of positives that their value had before; new values get the share of
    all earlier rows.  ``auc`` is null where the ranked rows lack a class or nothing lies before the cut."""
    skip = (*exclude, target)
    measured = columns_of(df, "numeric", "timestamp", exclude=skip)
    times = columns_of(df, "timestamp")
    whole = [c for c in measured if c in times or is_integral(df, c)]
    named = [c for c in df.columns if c not in measured and c not in skip]
    positive, negative = F.count_if(F.col(target) == 1), F.count_if(F.col(target) != 1)

    def ranked(values: dict) -> DataFrame:
        levels = to_long(df, values, keep=[target]).where("value is not null").groupBy("column_name", F.col("value").alias("_s"))
        auc = metrics.auc_of_levels(levels.agg(positive.alias("_pos"), negative.alias("_neg")), ["column_name"])
        return auc.select("column_name", F.greatest("auc", 1 - F.col("auc")).alias("auc"))

    found = []
    if whole:  # as whole numbers, since a double cannot tell large ones apart
        found.append(ranked({c: F.expr(_micros(c)) if c in times else F.col(c).cast("long") for c in whole}))
    if other := [c for c in measured if c not in whole]:
        found.append(ranked({c: clean_numeric(df, c) for c in other}))
    if named:
        cut_at = F.lit(cut).cast("timestamp_ntz")
        sides = df.withColumn("_old", F.col(time) < cut_at).where("_old is not null")
        counts = to_long(sides, {c: F.col(c).cast("string") for c in named}, keep=[target, "_old"]).groupBy("column_name", "value").agg(
            F.count_if(F.col("_old") & (F.col(target) == 1)).alias("old_pos"), F.count_if("_old").alias("old"),
            F.count_if(~F.col("_old") & (F.col(target) == 1)).alias("pos"), F.count_if(~F.col("_old") & (F.col(target) != 1)).alias("neg"))
        overall = sides.where("_old").agg(F.avg((F.col(target) == 1).cast("double")).alias("overall"))  # one row
        share = F.coalesce(F.try_divide("old_pos", "old"), "overall")
        levels = (counts.where("pos + neg > 0").join(F.broadcast(overall)).groupBy("column_name", share.alias("_s"))
                  .agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")).where("_s is not null"))
        found.append(metrics.auc_of_levels(levels, ["column_name"]).select("column_name", "auc"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns if c not in skip], "column_name string")
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    return names.join(scored, "column_name", "left").select("column_name", "auc", F.coalesce(F.col("auc") >= limit, F.lit(False)).alias("leak"))


def target_leak_scan(spark: SparkSession, data_dir: str, cut: str = "2024-07-01 00:00:00") -> DataFrame:
    """Columns of the labelled transactions that give fraud away on their own."""
    txns = load(spark, data_dir)
    txns = txns.withColumn("amount", nan_to_null(F.col("amount"))).where(F.col(TARGET).isNotNull()).distinct()
    return leak_scan(txns, TARGET, "ingested_at", cut, exclude=(KEY,))


def _target_leak_scan_sql() -> str:
    whole = "merchant_id account_id installments account_age_days prior_disputes".split()
    named = "posted_date amount_text currency channel mcc_group card_present email phone memo".split()
    cut = "TIMESTAMP '2024-07-01 00:00:00'"
    scores = [f"SELECT '{c}' AS column_name, true AS either, {c}::DOUBLE AS score, is_fraud FROM t" for c in (*whole, "amount")]
    scores += [f"SELECT '{c}', true, epoch_us({c})::DOUBLE, is_fraud FROM t" for c in ("txn_ts", "ingested_at")]
    scores += [f"""SELECT '{c}', false, coalesce(h.share, o.share), is_fraud FROM t CROSS JOIN o
        LEFT JOIN (SELECT {c} AS v, avg((is_fraud = 1)::INT) AS share FROM t WHERE ingested_at < {cut} GROUP BY 1) h ON h.v IS NOT DISTINCT FROM t.{c}
        WHERE ingested_at >= {cut}""" for c in named]
    return f"""
WITH t AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM card_txns WHERE is_fraud IS NOT NULL),
o AS (SELECT avg((is_fraud = 1)::INT) AS share FROM t WHERE ingested_at < {cut}),
s AS ({' UNION ALL '.join(scores)}),
l AS (SELECT column_name, either, score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud <> 1) AS neg
      FROM s WHERE score IS NOT NULL GROUP BY ALL),
b AS (SELECT *, sum(neg) OVER (PARTITION BY column_name ORDER BY score) - neg AS below FROM l),
a AS (SELECT column_name, either, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
      FROM b GROUP BY ALL),
r AS (SELECT column_name, CASE WHEN either THEN greatest(auc, 1 - auc) ELSE auc END AS auc FROM a)
SELECT column_name, r.auc, coalesce(r.auc >= 0.999, false) AS leak FROM (SELECT DISTINCT column_name FROM s) LEFT JOIN r USING (column_name)
"""


TARGET_LEAK_SCAN_SQL = _target_leak_scan_sql()
