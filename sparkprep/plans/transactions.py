"""Jobs over the card-transaction export (``card_txns``): profiling, charts and cleaning.

Each job takes ``(spark, data_dir)``, reads ``card_txns.parquet`` below ``data_dir``
and returns a lazy DataFrame.  SQL constants beside a job state the same result
for DuckDB over the same Parquet files and serve as its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import columns_of, nan_to_null, to_long
from ..operators import clean, drift, explore, features, profile, split
from ..operators.clean import clip, iqr_fences
from ..operators.quantiles import exact_quantiles
from ..session import output_path, reliable_checkpoint
from ..sources import sinks
from ..sources.tables import read_named

TABLE = "card_txns"
KEY = "txn_id"
TARGET = "is_fraud"
ORDER = ("txn_id", "ingested_at")


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, TABLE)


# ---------------------------------------------------------------------------
# Outliers per merchant category


def capped_means_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant category: rows, amounts outside the whole column's IQR fences,
    and the mean amount after clipping to those fences."""
    txns = load(spark, data_dir).select("mcc_group", nan_to_null(F.col("amount")).alias("amount"))
    fences = iqr_fences(txns, "amount").select("lo", "hi")
    # The fences are one row: joining it is a broadcast of a fixed-size table.
    joined = txns.crossJoin(F.broadcast(fences))
    a, lo, hi = F.col("amount"), F.col("lo"), F.col("hi")
    return joined.groupBy("mcc_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a < lo) | (a > hi)).alias("capped"),
        F.avg(clip(a, lo, hi)).alias("mean_capped"),
    )


CAPPED_MEANS_BY_GROUP_SQL = """
WITH t AS (SELECT mcc_group, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns),
f AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM t),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM f)
SELECT mcc_group, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE amount < lo OR amount > hi)::BIGINT AS capped,
       avg(CASE WHEN amount < lo THEN lo WHEN amount > hi THEN hi ELSE amount END) AS mean_capped
FROM t, b GROUP BY mcc_group
"""


# ---------------------------------------------------------------------------
# Profiles


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and modalities of the uploaded table."""
    return profile.dataset_overview(load(spark, data_dir))


DATASET_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS rows, 19 AS columns,
  CASE WHEN greatest(avg(length(posted_date)), avg(length(amount_text)), avg(length(currency)), avg(length(channel)),
       avg(length(mcc_group)), avg(length(email)), avg(length(phone)), avg(length(memo))) > 40
       THEN 'Tabular,Text' ELSE 'Tabular' END AS modalities
FROM card_txns
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column with any missing value, worst first."""
    return profile.missing_profile(load(spark, data_dir))


def _missing_sql_union() -> str:
    cols = ["txn_id", "merchant_id", "account_id", "txn_ts", "ingested_at", "posted_date", "amount", "amount_text",
            "currency", "channel", "mcc_group", "card_present", "installments", "account_age_days",
            "prior_disputes", "email", "phone", "memo", "is_fraud"]
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c == "amount" else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond})::BIGINT AS missing, "
                     f"count(*) AS n FROM card_txns")
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = f"""
WITH m AS ({_missing_sql_union()})
SELECT column_name, missing, round_even(100.0 * missing / n, 1) AS missing_pct,
       (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS rank
FROM m WHERE missing > 0
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of every column of the uploaded table."""
    return profile.column_profile(load(spark, data_dir), list(ORDER))


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and quartiles of every column for very large uploads."""
    return profile.profile_approx(load(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 rows (key order) and 10 columns as display text."""
    return profile.preview_rows(load(spark, data_dir), list(ORDER), n=10, max_cols=10)


def seeded_row_sample(spark: SparkSession, data_dir: str, n: int = 15000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most ``n`` rows."""
    return profile.seeded_sample(load(spark, data_dir), n, seed)


def detect_target_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column most likely to be the prediction target."""
    return profile.detect_target(load(spark, data_dir))


def detect_task_type(spark: SparkSession, data_dir: str, targets: tuple[str, ...] = ("is_fraud", "amount", "channel")) -> DataFrame:
    """Classification or regression for each candidate target."""
    return profile.detect_task(load(spark, data_dir), list(targets))


DETECT_TASK_TYPE_SQL = """
SELECT 'is_fraud' AS target,
       CASE WHEN count(DISTINCT is_fraud) <= 15 THEN 'classification' ELSE 'regression' END AS task,
       count(DISTINCT is_fraud)::BIGINT AS "distinct" FROM card_txns
UNION ALL
SELECT 'amount', CASE WHEN count(DISTINCT a) IN (2, 3) AND bool_and(a IN (0, 1, 2) OR a IS NULL)
         AND ((count(DISTINCT a) = 2 AND bool_and(a IN (0, 1) OR a IS NULL)) OR count(DISTINCT a) = 3)
       THEN 'classification' ELSE 'regression' END, count(DISTINCT a)::BIGINT
FROM (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM card_txns)
UNION ALL
SELECT 'channel', 'classification', count(DISTINCT channel)::BIGINT FROM card_txns
"""


# ---------------------------------------------------------------------------
# Chart tables


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of the numeric column with the largest deviation."""
    txns = load(spark, data_dir)
    cols = columns_of(txns, "numeric", exclude=(KEY,))
    return explore.histogram(txns, cols)


VALUE_HISTOGRAM_SQL = """
WITH t AS (SELECT merchant_id::DOUBLE AS merchant_id, account_id::DOUBLE AS account_id,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
                  installments::DOUBLE AS installments, account_age_days::DOUBLE AS account_age_days,
                  prior_disputes::DOUBLE AS prior_disputes, is_fraud::DOUBLE AS is_fraud FROM card_txns),
l AS (UNPIVOT t ON COLUMNS(*) INTO NAME column_name VALUE v),
s AS (SELECT column_name, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi, count(DISTINCT v) AS d
      FROM l GROUP BY column_name),
c AS (SELECT * FROM s ORDER BY sd DESC NULLS LAST, column_name LIMIT 1),
p AS (SELECT column_name, lo, hi, least(40, greatest(10, d))::INT AS bins, (hi - lo) / least(40, greatest(10, d)) AS w FROM c),
b AS (SELECT CASE WHEN p.hi = p.lo THEN 1 ELSE least(floor((l.v - p.lo) / p.w)::INT + 1, p.bins) END AS bin
      FROM l JOIN p USING (column_name) WHERE l.v IS NOT NULL)
SELECT p.column_name, g.bin::INT AS bin, p.lo + (g.bin - 1) * p.w AS lower, p.lo + g.bin * p.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS rows
FROM p, range(1, (SELECT bins FROM p) + 1) g(bin)
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of ``amount``."""
    txns = load(spark, data_dir).select(nan_to_null(F.col("amount")).alias("amount"))
    return explore.box_stats(txns, "amount").drop("rows")


BOX_STATS_SQL = """
WITH t AS (SELECT amount AS v FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM t),
w AS (SELECT q1, median, q3, q3 - q1 AS iqr,
        (SELECT min(v) FROM t WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max(v) FROM t WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT w.*, (SELECT count(*) FROM t WHERE v < lower_whisker OR v > upper_whisker)::BIGINT AS outliers FROM w
"""


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of ``amount`` per channel, flagging the three highest medians."""
    txns = load(spark, data_dir).select("channel", nan_to_null(F.col("amount")).alias("amount"))
    return explore.grouped_box_stats(txns, "amount", "channel")


GROUPED_BOX_STATS_SQL = """
WITH t AS (SELECT channel, amount AS v FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT channel, count(*)::BIGINT AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM t GROUP BY channel),
w AS (SELECT q.channel, any_value(rows) AS rows, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN t ON t.channel IS NOT DISTINCT FROM q.channel GROUP BY q.channel)
SELECT *, row_number() OVER (ORDER BY median DESC, channel ASC NULLS LAST) <= 3 AS top3 FROM w
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    txns = load(spark, data_dir)
    return explore.correlation_matrix(txns, columns_of(txns, "numeric", exclude=(KEY, TARGET)))


def _corr_sql() -> str:
    cols = ["merchant_id", "account_id", "amount", "installments", "account_age_days", "prior_disputes"]
    val = {c: (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "amount" else f"{c}::DOUBLE") for c in cols}
    parts = []
    for x in cols:
        for y in cols:
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, regr_count(({val[y]}), ({val[x]}))::BIGINT AS pairs, "
                f"coalesce(CASE WHEN regr_sxx(({val[y]}), ({val[x]})) > 0 AND regr_syy(({val[y]}), ({val[x]})) > 0 "
                f"THEN greatest(-1.0, least(1.0, regr_sxy(({val[y]}), ({val[x]})) / sqrt(regr_sxx(({val[y]}), ({val[x]})) * regr_syy(({val[y]}), ({val[x]}))))) END, 0.0) AS r "
                f"FROM card_txns")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def strongest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric pair with the largest absolute correlation."""
    txns = load(spark, data_dir)
    cols = columns_of(txns, "numeric", exclude=(KEY, TARGET))
    return explore.strongest_pair(explore.correlation_matrix(txns, cols), cols)


STRONGEST_PAIR_SQL = f"""
WITH c AS ({_corr_sql()}),
o AS (SELECT * FROM (VALUES ('merchant_id', 0), ('account_id', 1), ('amount', 2), ('installments', 3),
      ('account_age_days', 4), ('prior_disputes', 5)) v(name, pos)),
p AS (SELECT c.x, c.y, c.r, ox.pos AS px, oy.pos AS py FROM c JOIN o ox ON ox.name = c.x JOIN o oy ON oy.name = c.y
      WHERE ox.pos < oy.pos)
SELECT x, y, r FROM (
  SELECT x, y, r, 0 AS pri, abs(r) AS a, px, py FROM p WHERE r <> 0
  UNION ALL SELECT 'merchant_id', 'account_id', 0.0, 1, 0, 0, 1)
ORDER BY pri, a DESC, px, py LIMIT 1
"""


def trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of amount against account age."""
    txns = load(spark, data_dir).select(
        F.col("account_age_days").cast("double").alias("x"), nan_to_null(F.col("amount")).alias("y")
    )
    return explore.trendline(txns, "x", "y")


TRENDLINE_SQL = """
WITH t AS (SELECT account_age_days::DOUBLE AS x, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS y FROM card_txns),
s AS (SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my FROM t)
SELECT n::BIGINT AS rows,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN my - (sxy / sxx) * mx END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN (sxy * sxy) / (sxx * syy) END AS r2,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM s
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the first low-cardinality text column."""
    return explore.top_categories(load(spark, data_dir), k=15)


# ---------------------------------------------------------------------------
# Feature views


def date_part_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and cyclic month of each transaction time."""
    txns = load(spark, data_dir)
    parts = features.date_parts(F.col("txn_ts"))
    return txns.select(KEY, *[parts[k].alias(k) for k in ("year", "month", "day", "dow", "is_weekend", "month_sin", "month_cos")])


DATE_PART_FEATURES_SQL = """
SELECT txn_id, year(txn_ts)::INT AS year, month(txn_ts)::INT AS month, day(txn_ts)::INT AS day,
       (isodow(txn_ts) - 1)::INT AS dow, CASE WHEN txn_ts IS NULL THEN NULL WHEN isodow(txn_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * month(txn_ts) / 12) AS month_sin, cos(2 * pi() * month(txn_ts) / 12) AS month_cos
FROM card_txns
"""


NUMERIC_TRANSFORM_COLUMNS = ("amount", "installments", "account_age_days", "prior_disputes")


def numeric_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root, square and (where every value allows) log1p of numeric columns, long format."""
    txns = load(spark, data_dir)
    return features.numeric_transforms_long(txns, KEY, list(NUMERIC_TRANSFORM_COLUMNS))


def _numeric_transforms_sql() -> str:
    parts = []
    for c in NUMERIC_TRANSFORM_COLUMNS:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "amount" else f"{c}::DOUBLE"
        parts.append(
            f"SELECT txn_id, '{c}' AS column_name, {v} AS value, "
            f"CASE WHEN ({v}) IS NULL THEN NULL ELSE sqrt(greatest({v}, 0)) END AS sqrt, ({v}) * ({v}) AS squared, "
            f"CASE WHEN (SELECT count(*) FILTER (WHERE ({v}) IS NULL OR ({v}) <= 0) FROM card_txns) = 0 "
            f"THEN ln(1 + ({v})) END AS log1p FROM card_txns")
    return " UNION ALL ".join(parts)


NUMERIC_TRANSFORMS_SQL = _numeric_transforms_sql()


def variance_ranked_features(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top numeric features by sample variance."""
    txns = load(spark, data_dir)
    return features.select_by_variance(txns, columns_of(txns, "numeric", exclude=(KEY, TARGET)), k)


VARIANCE_RANKED_FEATURES_SQL = """
WITH v AS (
  SELECT 'merchant_id' AS column_name, var_samp(merchant_id) AS variance FROM card_txns UNION ALL
  SELECT 'account_id', var_samp(account_id) FROM card_txns UNION ALL
  SELECT 'amount', var_samp(CASE WHEN isnan(amount) THEN NULL ELSE amount END) FROM card_txns UNION ALL
  SELECT 'installments', var_samp(installments) FROM card_txns UNION ALL
  SELECT 'account_age_days', var_samp(account_age_days) FROM card_txns UNION ALL
  SELECT 'prior_disputes', var_samp(prior_disputes) FROM card_txns)
SELECT column_name, variance, (row_number() OVER (ORDER BY variance DESC, column_name))::INT AS rank
FROM v WHERE variance > 0 QUALIFY rank <= 50
"""


def engineered_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the automatic feature-engineering preset adds, with source and transform."""
    return features.auto_feature_plan(load(spark, data_dir), exclude=(KEY, TARGET))


# ---------------------------------------------------------------------------
# Cleaning

# Date layouts that uploaded text columns use, in the order they are tried. Times may have a
# fraction of up to six digits.
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd MMM yyyy", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"]


def cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, clean.CleaningStats]:
    """The cleaned transaction table (not yet written) and its fitted statistics."""
    return clean.clean_table(load(spark, data_dir), KEY, TARGET, list(ORDER))


def clean_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deduplicate and repair the transaction table, write it, and return the written table."""
    table, _ = cleaned(spark, data_dir)
    return sinks.write_parquet(table, out or output_path(spark, "clean_table"))


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning changed: rows in and kept, repeats, cells filled and capped, strings trimmed."""
    txns = load(spark, data_dir)
    stats = clean.fit_cleaning(txns.dropDuplicates(), KEY, TARGET, list(ORDER))
    return clean.cleaning_metrics(txns, stats)


def fill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing transaction times forward in key order, backward for leading gaps."""
    txns = load(spark, data_dir).select(KEY, "ingested_at", "txn_ts", F.col("txn_ts").isNull().alias("filled"))
    return clean.fill_forward(txns, ["txn_ts"], list(ORDER)).select(KEY, "ingested_at", "txn_ts", "filled")


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the raw and the cleaned table."""
    raw = profile.quality_score(load(spark, data_dir)).select(F.lit("raw").alias("stage"), "*")
    table, _ = cleaned(spark, data_dir)
    tidy = profile.quality_score(table).select(F.lit("cleaned").alias("stage"), "*")
    return raw.unionByName(tidy)


def coerce_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns that mostly hold dates or numbers, typed."""
    txns = load(spark, data_dir)
    strings = columns_of(txns, "string")
    typed = clean.coerce_text_columns(txns, strings, list(ORDER), DATE_FORMATS)
    return typed.select(KEY, *strings)


def one_hot_levels(spark: SparkSession, data_dir: str, drop_first: bool = True) -> DataFrame:
    """Indicator columns of the one-hot encoding of the cleaned table's text columns."""
    txns = load(spark, data_dir)
    table = cleaned_once(spark, data_dir, columns_of(txns, "string", "boolean"))
    return features.one_hot_levels(table, columns_of(table, "string"), 100, drop_first)


# ---------------------------------------------------------------------------
# Splits


def cleaned_once(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cleaned table, or these columns of it, materialised: splits read it several times, and
    would otherwise clean it each time."""
    return clean.clean_and_store(load(spark, data_dir), KEY, TARGET, list(ORDER), columns)[0]


def labelled(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Cleaned rows with a known label, with all columns or only these."""
    return clean.drop_unlabeled(cleaned_once(spark, data_dir, columns), TARGET)


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned, labelled rows with a stratified 70/15/15 ``split`` column. Corrections of a
    transaction stay in its split."""
    return split.three_way(labelled(spark, data_dir), [TARGET], seed, [KEY])


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train, validation or test for each labelled row, 70/15/15 within each class."""
    return split.three_way(labelled(spark, data_dir, [KEY, TARGET]), [TARGET], seed, [KEY])


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train or test for each labelled row, 20% test within each class."""
    return split.two_way(labelled(spark, data_dir, [KEY, TARGET]), [TARGET], test_size, seed, [KEY])


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per split, and class percentages within each split."""
    return split.split_summary(stratified_split(spark, data_dir), TARGET)


def balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes whose train and validation shares differ by more than five points."""
    return split.balance_drift(split_class_balance(spark, data_dir), TARGET)


def oversampled_train(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Oversampled train rows, and the class shares before and after."""
    train = split_rows(spark, data_dir, seed).where(F.col(split.SPLIT_COL) == "train").drop(split.SPLIT_COL)
    train = reliable_checkpoint(train)
    balanced = split.oversample(train, TARGET, seed)
    shares = split.class_shares(train, TARGET, "before").unionByName(split.class_shares(balanced, TARGET, "after"))
    return balanced, shares


def oversample_train(spark: SparkSession, data_dir: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Train rows after drawing minority classes up to the majority size.  The class shares
    before and after are written as a table (``out``)."""
    balanced, shares = oversampled_train(spark, data_dir, seed)
    shares.write.mode("overwrite").parquet(out or output_path(spark, "oversample_shares"))
    return balanced.select(KEY, TARGET)


SCALED_COLUMNS = ("amount", "installments", "account_age_days", "prior_disputes")


def standard_scale_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of numeric features with the train split's mean and population deviation."""
    rows = split_rows(spark, data_dir)
    stats = features.fit_scaler(rows.where(F.col(split.SPLIT_COL) == "train"), list(SCALED_COLUMNS))
    scaled = features.apply_scaler(rows, stats)
    return to_long(scaled, {c: F.col(c) for c in SCALED_COLUMNS}, keep=[KEY, split.SPLIT_COL],
                   value_col="scaled")


# ---------------------------------------------------------------------------
# Corrections and late arrivals


def latest_transaction_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``txn_id``: the most recently ingested version (re-sent corrections
    replace earlier ones), with the number of versions seen.

    ``max_by`` aggregates partially before the shuffle, so a transaction re-sent on a
    third of all rows still reduces map-side."""
    txns = load(spark, data_dir)
    others = [c for c in txns.columns if c != KEY]
    # Ties in ingested_at are broken by the row content, so the choice never depends on order.
    order = F.struct(F.col("ingested_at"), F.xxhash64(*[F.col(c) for c in txns.columns]))
    latest = txns.groupBy(KEY).agg(F.max_by(F.struct(*others), order).alias("_r"),
                                   F.count(F.lit(1)).alias("versions"))
    return latest.select(KEY, *[F.col(f"_r.{c}").alias(c) for c in others], F.col("versions").cast("long"))


LATEST_TRANSACTION_VERSION_SQL = """
SELECT txn_id, count(*)::BIGINT AS versions, max(ingested_at) AS ingested_at FROM card_txns GROUP BY txn_id
"""


def ingest_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel (as stored): rows with both times, the median, 90th and 99th
    percentile of the delay from use to ingestion in hours, and the share over a day."""
    txns = load(spark, data_dir).where(F.col("txn_ts").isNotNull())
    # Zone-less difference, so the session's time zone (and its clock changes) plays no part.
    delay = txns.select("channel", (F.expr("timestampdiff(MICROSECOND, txn_ts, ingested_at)") / 3.6e9).alias("hours"))
    qs = exact_quantiles(delay, "hours", {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}, ["channel"])
    late = delay.groupBy("channel").agg(F.avg(F.when(F.col("hours") > 24, 1.0).otherwise(0.0)).alias("late_share"))
    return qs.join(late, qs["channel"].eqNullSafe(late["channel"])).select(
        qs["channel"], F.col("n").cast("long").alias("rows"), "p50_hours", "p90_hours", "p99_hours", "late_share")


INGEST_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT channel, (epoch_us(ingested_at) - epoch_us(txn_ts)) / 3.6e9 AS hours FROM card_txns
           WHERE txn_ts IS NOT NULL)
SELECT channel, count(*)::BIGINT AS rows, quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
       quantile_cont(hours, 0.99) AS p99_hours, avg(CASE WHEN hours > 24 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY channel
"""


DRIFT_NUMERIC = ("amount", "installments", "account_age_days", "prior_disputes")
DRIFT_CATEGORICAL = ("currency", "channel", "mcc_group", "card_present")


def new_rows_drift(spark: SparkSession, data_dir: str, cut: str = "2024-10-01 00:00:00") -> DataFrame:
    """How far the features of transactions ingested from ``cut`` on have moved from earlier ones."""
    old = F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz")
    return drift.column_drift(load(spark, data_dir), old, list(DRIFT_NUMERIC), list(DRIFT_CATEGORICAL))


def _new_rows_drift_sql() -> str:
    def values(columns: tuple[str, ...], kind: str) -> str:
        known = {"amount": "CASE WHEN isnan(amount) THEN NULL ELSE amount END"}
        return " UNION ALL ".join(f"SELECT '{c}' AS column_name, ingested_at < TIMESTAMP '2024-10-01' AS old, "
                                  f"({known.get(c, c)})::{kind} AS v FROM card_txns" for c in columns)

    gaps = ("SELECT column_name, v, count(*) FILTER (WHERE old) / nullif(n_old, 0) - count(*) FILTER (WHERE NOT old) / nullif(n_new, 0) AS gap "
            "FROM {} JOIN m USING (column_name) WHERE v IS NOT NULL GROUP BY column_name, v, n_old, n_new")
    return f"""
WITH n AS ({values(DRIFT_NUMERIC, "DOUBLE")}), c AS ({values(DRIFT_CATEGORICAL, "VARCHAR")}),
m AS (SELECT column_name, avg((v IS NULL)::INT) FILTER (WHERE old) AS old_missing, avg((v IS NULL)::INT) FILTER (WHERE NOT old) AS new_missing,
             count(v) FILTER (WHERE old) AS n_old, count(v) FILTER (WHERE NOT old) AS n_new
      FROM (SELECT column_name, old, v::VARCHAR AS v FROM n UNION ALL SELECT * FROM c) GROUP BY column_name),
upto AS (SELECT column_name, sum(gap) OVER (PARTITION BY column_name ORDER BY v) AS total FROM ({gaps.format("n")})),
s AS (SELECT column_name, max(abs(total)) AS shift FROM upto GROUP BY column_name
      UNION ALL SELECT column_name, sum(abs(gap)) / 2 FROM ({gaps.format("c")}) GROUP BY column_name)
SELECT column_name, old_missing, new_missing, shift FROM m LEFT JOIN s USING (column_name)
"""


NEW_ROWS_DRIFT_SQL = _new_rows_drift_sql()


FILL_TIMESTAMPS_SQL = """
WITH o AS (SELECT txn_id, ingested_at, txn_ts,
                  last_value(txn_ts IGNORE NULLS) OVER (ORDER BY txn_id, ingested_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
           FROM card_txns),
f AS (SELECT txn_ts AS first_ts FROM card_txns WHERE txn_ts IS NOT NULL ORDER BY txn_id, ingested_at LIMIT 1)
SELECT txn_id, ingested_at, coalesce(ff, (SELECT first_ts FROM f)) AS txn_ts, txn_ts IS NULL AS filled FROM o
"""


def _top_categories_sql() -> str:
    cols = ["posted_date", "amount_text", "currency", "channel", "mcc_group", "card_present", "email", "phone", "memo"]
    text = {c: (f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END" if c == "card_present" else c) for c in cols}
    distinct = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(DISTINCT {c}) AS d FROM card_txns" for i, c in enumerate(cols))
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {text[c]} AS value FROM card_txns" for c in cols)
    return f"""
WITH d AS ({distinct}),
c AS (SELECT column_name FROM d WHERE d <= 15 ORDER BY pos LIMIT 1),
v AS ({values}),
n AS (SELECT v.column_name, v.value, count(*)::BIGINT AS rows FROM v JOIN c USING (column_name)
      WHERE v.value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows, (row_number() OVER (ORDER BY rows DESC, value))::INT AS rank
FROM n QUALIFY rank <= 15
"""


TOP_CATEGORIES_SQL = _top_categories_sql()

QUALITY_SCORE_RAW_SQL = f"""
WITH m AS ({_missing_sql_union()}),
cells AS (SELECT sum(missing) AS missing_cells, any_value(n) AS n FROM m),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_txns))
SELECT 'raw' AS stage, 100.0 * missing_cells / (n * 19) AS missing_pct, 100.0 * (n - distinct_rows) / n AS duplicate_pct,
       least(100, greatest(0, round_even(100 - (0.6 * 100.0 * missing_cells / (n * 19) + 0.3 * 100.0 * (n - distinct_rows) / n), 0)))::INT AS score
FROM cells, d
"""


def _clean_table_sql() -> str:
    numeric = ["merchant_id", "account_id", "amount", "installments", "account_age_days", "prior_disputes"]
    texts = ["posted_date", "amount_text", "currency", "channel", "mcc_group", "card_present", "email", "phone", "memo"]
    space = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    num_val = {c: (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "amount" else f"{c}::DOUBLE") for c in numeric}
    txt_val = {c: (f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END" if c == "card_present" else c) for c in texts}
    medians = ", ".join(f"quantile_cont({num_val[c]}, 0.5) AS m_{c}" for c in numeric)
    modes = ", ".join(
        f"(SELECT v FROM (SELECT {txt_val[c]} AS v, count(*) AS n FROM d WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY n DESC, v LIMIT 1) AS mode_{c}" for c in texts)
    imputed = ", ".join(f"coalesce({num_val[c]}, m_{c}) AS i_{c}" for c in numeric)
    fences = ", ".join(f"quantile_cont(i_{c}, 0.25) AS q1_{c}, quantile_cont(i_{c}, 0.75) AS q3_{c}" for c in numeric)

    def capped(c: str) -> str:
        v, lo, hi = f"i_{c}", f"q1_{c} - 1.5 * (q3_{c} - q1_{c})", f"q3_{c} + 1.5 * (q3_{c} - q1_{c})"
        return (f"CASE WHEN q3_{c} - q1_{c} = 0 OR {v} IS NULL THEN {v} WHEN {v} < {lo} THEN {lo} "
                f"WHEN {v} > {hi} THEN {hi} ELSE {v} END AS {c}")

    def trimmed(c: str) -> str:
        return f"regexp_replace(coalesce({txt_val[c]}, mode_{c}, 'Unknown'), '^{space}+|{space}+$', '', 'g') AS {c}"

    def filled(c: str) -> str:
        return (f"coalesce(last_value({c} IGNORE NULLS) OVER (ORDER BY txn_id, ingested_at ROWS BETWEEN UNBOUNDED "
                f"PRECEDING AND CURRENT ROW), (SELECT {c} FROM d WHERE {c} IS NOT NULL ORDER BY txn_id, ingested_at LIMIT 1)) AS {c}")

    order = ["txn_id", "merchant_id", "account_id", "txn_ts", "ingested_at", "posted_date", "amount", "amount_text",
             "currency", "channel", "mcc_group", "card_present", "installments", "account_age_days", "prior_disputes",
             "email", "phone", "memo", "is_fraud"]
    out = []
    for c in order:
        if c in numeric:
            out.append(capped(c))
        elif c in texts:
            out.append(trimmed(c))
        elif c in ("txn_ts", "ingested_at"):
            out.append(filled(c))
        else:
            out.append(c)
    return f"""
WITH d AS (SELECT DISTINCT * FROM card_txns),
s AS (SELECT {medians}, {modes} FROM d),
i AS (SELECT d.*, s.*, {imputed} FROM d, s),
f AS (SELECT {fences} FROM i)
SELECT {", ".join(out)} FROM i, f
"""


CLEAN_TABLE_SQL = _clean_table_sql()


def manual_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned table with calendar parts, squares and logarithms, written for encoding and training."""
    table = cleaned_once(spark, data_dir)
    return sinks.write_parquet(features.manual_features(table, (KEY, TARGET)), out or output_path(spark, "manual_features"))


def _manual_feature_table_sql() -> str:
    parts = {"year": "year({})::INT", "month": "month({})::INT", "day": "day({})::INT", "dow": "(isodow({}) - 1)::INT"}
    dates = {f"{c}_{name}": expr.format(c) for c in ("txn_ts", "ingested_at") for name, expr in parts.items()}
    numeric = ["merchant_id", "account_id", "amount", "installments", "account_age_days", "prior_disputes", *dates]
    added = ", ".join(
        f"{c}::DOUBLE * {c} AS {c}_squared, CASE WHEN (SELECT count(*) FROM wide WHERE {c} IS NULL OR {c} < 0) = 0 "
        f"THEN ln(1 + {c}) END AS {c}_log1p" for c in numeric)
    return f"""
WITH cleaned AS ({CLEAN_TABLE_SQL}),
wide AS MATERIALIZED (SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in dates.items())} FROM cleaned)
SELECT *, {added} FROM wide
"""


MANUAL_FEATURE_TABLE_SQL = _manual_feature_table_sql()


def _cleaning_metrics_sql() -> str:
    numeric = ["merchant_id", "account_id", "amount", "installments", "account_age_days", "prior_disputes"]
    texts = ["posted_date", "amount_text", "currency", "channel", "mcc_group", "card_present", "email", "phone", "memo"]
    stamps = ["txn_ts", "ingested_at"]
    num_val = {c: (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "amount" else f"{c}::DOUBLE") for c in numeric}
    medians = ", ".join(f"quantile_cont({num_val[c]}, 0.5) AS m_{c}" for c in numeric)
    imputed = ", ".join(f"coalesce({num_val[c]}, m_{c}) AS i_{c}" for c in numeric)
    fences = ", ".join(f"quantile_cont(i_{c}, 0.25) AS q1_{c}, quantile_cont(i_{c}, 0.75) AS q3_{c}" for c in numeric)
    filled = " + ".join(
        [f"(CASE WHEN count({num_val[c]}) > 0 THEN count(*) - count({num_val[c]}) ELSE 0 END)" for c in numeric]
        + [f"(count(*) - count({c}))" for c in texts]
        + [f"(CASE WHEN count({c}) > 0 THEN count(*) - count({c}) ELSE 0 END)" for c in stamps])
    capped = " + ".join(
        f"count(*) FILTER (WHERE q3_{c} - q1_{c} <> 0 AND (i_{c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
        f"OR i_{c} > q3_{c} + 1.5 * (q3_{c} - q1_{c})))" for c in numeric)
    return f"""
WITH d AS (SELECT DISTINCT * FROM card_txns),
s AS (SELECT {medians} FROM d),
i AS (SELECT d.*, s.*, {imputed} FROM d, s),
f AS (SELECT {fences} FROM i),
fill AS (SELECT ({filled})::BIGINT AS cells_filled FROM d),
cap AS (SELECT ({capped})::BIGINT AS cells_capped FROM i, f)
SELECT (SELECT count(*) FROM card_txns)::BIGINT AS rows_in, (SELECT count(*) FROM d)::BIGINT AS rows_kept,
       ((SELECT count(*) FROM card_txns) - (SELECT count(*) FROM d))::BIGINT AS duplicates_removed,
       cells_filled, cells_capped, {len(texts)} AS strings_normalised
FROM fill, cap
"""


CLEANING_METRICS_SQL = _cleaning_metrics_sql()


def _quality_sql(relation: str, stage: str) -> str:
    cols = ["txn_id", "merchant_id", "account_id", "txn_ts", "ingested_at", "posted_date", "amount", "amount_text",
            "currency", "channel", "mcc_group", "card_present", "installments", "account_age_days", "prior_disputes",
            "email", "phone", "memo", "is_fraud"]
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if c == "amount" else f"(count(*) - count({c}))"
                       for c in cols)
    return f"""
SELECT '{stage}' AS stage, 100.0 * cells / (n * 19) AS missing_pct, 100.0 * (n - k) / n AS duplicate_pct,
       least(100, greatest(0, round_even(100 - (0.6 * 100.0 * cells / (n * 19) + 0.3 * 100.0 * (n - k) / n), 0)))::INT AS score
FROM (SELECT ({nulls}) AS cells, count(*) AS n FROM {relation}),
     (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM {relation}))
"""


QUALITY_SCORE_SQL = (f"WITH cleaned AS ({CLEAN_TABLE_SQL}) " + _quality_sql("card_txns", "raw")
                     + " UNION ALL " + _quality_sql("cleaned", "cleaned"))


def _one_hot_levels_sql() -> str:
    texts = ["posted_date", "amount_text", "currency", "channel", "mcc_group", "card_present", "email", "phone", "memo"]
    values = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM cleaned" for c in texts)
    return f"""
WITH cleaned AS ({CLEAN_TABLE_SQL}),
v AS ({values}),
n AS (SELECT column_name, level, count(*)::BIGINT AS rows FROM v WHERE level IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level) <= 100)
SELECT column_name, level, column_name || '_' || level AS indicator, rows FROM top
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1
"""


ONE_HOT_LEVELS_SQL = _one_hot_levels_sql()


PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY txn_id, ingested_at))::INT AS position,
       coalesce(txn_id::VARCHAR, 'n/a') AS txn_id, coalesce(merchant_id::VARCHAR, 'n/a') AS merchant_id,
       coalesce(account_id::VARCHAR, 'n/a') AS account_id,
       coalesce(strftime(txn_ts, '%Y-%m-%d %H:%M:%S'), 'n/a') AS txn_ts,
       coalesce(strftime(ingested_at, '%Y-%m-%d %H:%M:%S'), 'n/a') AS ingested_at,
       coalesce(posted_date, 'n/a') AS posted_date,
       coalesce(printf('%.4f', CASE WHEN isnan(amount) THEN NULL ELSE amount END), 'n/a') AS amount,
       coalesce(amount_text, 'n/a') AS amount_text, coalesce(currency, 'n/a') AS currency,
       coalesce(channel, 'n/a') AS channel
FROM (SELECT * FROM card_txns ORDER BY txn_id, ingested_at LIMIT 10)
"""
