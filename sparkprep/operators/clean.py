"""Cleaning: deduplication, imputation, ordered timestamp fill, outlier capping, trimming.

Every step is a projection over statistics gathered in a few aggregations, so the
whole cleaning is two statistics passes plus one fill pass over the data.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_text, clean_numeric, col, family, q, to_long, utrim
from ..session import reliable_checkpoint
from .firsts import first_values
from .quantiles import exact_quantiles, quantiles_after_insert, quantiles_from_ranks, value_ranks


def iqr_fences(df: DataFrame, value: str, k: float = 1.5, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Quartiles and fences ``Q1 - k·IQR`` and ``Q3 + k·IQR`` of a numeric column, per group."""
    qs = exact_quantiles(df, value, {"q1": 0.25, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        *[F.col(q(b)) for b in by],
        "n",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lo"),
        (F.col("q3") + F.lit(k) * iqr).alias("hi"),
    )


def clip(c: Column, lo: Column, hi: Column) -> Column:
    """Clip to ``[lo, hi]`` keeping NULL as NULL (``least/greatest`` would not)."""
    return F.when(c.isNull(), c).when(c < lo, lo).when(c > hi, hi).otherwise(c)


def fill_forward(df: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """Forward-fill ``cols`` in ``order``; leading nulls take the first non-null value.

    Only the keys and ``cols`` are put in order: they are range-partitioned on ``order``
    (plus a hash of the row and a per-row tiebreak, so even a key repeated on a third of
    the rows is split across slices).  Each slice fills itself; a table of one row per
    slice carries the last value of earlier slices forward and supplies the first value
    overall.  The values found are then joined to the rows that miss one; all other rows
    pass through unmoved.  Rows tied on ``order`` follow each other by their hash.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(*[col(c) for c in df.columns]).alias("_row")
    keys = [f"_k{i}" for i in range(len(order))]
    values = [f"_v{i}" for i in range(len(cols))]
    narrow = df.select(*[col(o).alias(k) for o, k in zip(order, keys)], row_hash, *[col(c).alias(v) for c, v in zip(cols, values)],
                       F.monotonically_increasing_id().alias("_tie"))
    ordering = [*keys, "_row", "_tie"]
    ranged = narrow.repartitionByRange(parts, *ordering).withColumn("_pid", F.spark_partition_id())
    upto = Window.partitionBy("_pid").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.last(v, ignorenulls=True).over(upto).alias(f"_ff{i}") for i, v in enumerate(values)])
    # The slices are used twice; checkpointing them keeps both uses on the same cut.
    local = reliable_checkpoint(local)
    pos = F.struct(*ordering)
    slices = local.groupBy("_pid").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), pos)).alias(f"_last{i}") for i, v in enumerate(values)],
        *[F.min_by(v, F.when(F.col(v).isNotNull(), pos)).alias(f"_first{i}") for i, v in enumerate(values)],
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per slice: the global windows and the broadcast below are bounded by the
    # number of shuffle partitions.
    carry = slices.select(
        F.col("_pid").alias("_cpid"),
        *[F.last(f"_last{i}", ignorenulls=True).over(before).alias(f"_carry{i}") for i in range(len(cols))],
        *[F.first(f"_first{i}", ignorenulls=True).over(everything).alias(f"_lead{i}") for i in range(len(cols))],
    )
    # Equal rows miss the same values and get the same ones, so one row per hash is enough.
    found = (local.where(_any_null(values)).join(F.broadcast(carry), F.col("_pid") == F.col("_cpid"))
             .groupBy(*keys, F.col("_row").alias("_found"))
             .agg(*[F.first(F.coalesce(F.col(f"_ff{i}"), F.col(f"_carry{i}"), F.col(f"_lead{i}"))).alias(f"_fill{i}")
                    for i in range(len(cols))]))
    same = F.col("_row") == F.col("_found")
    for o, k in zip(order, keys):
        same = same & col(o).eqNullSafe(F.col(k))
    gaps = df.where(_any_null(cols)).select("*", row_hash).join(found, same, "left")
    filled = [F.coalesce(col(c), F.col(f"_fill{cols.index(c)}")).alias(c) if c in cols else col(c) for c in df.columns]
    return df.where(~_any_null(cols)).union(gaps.select(*filled))


def _any_null(names: list[str]) -> Column:
    return reduce(or_, [col(c).isNull() for c in names])


@dataclass
class CleaningStats:
    """What cleaning learned from a table; applying it to any table is one projection."""

    key: str | None
    target: str | None
    numeric: list[str]
    strings: list[str]
    booleans: list[str]
    timestamps: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    fences: dict[str, tuple[float, float] | None] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "cleaning string").coalesce(1).write.text(path)

    @staticmethod
    def load(path: str, spark: SparkSession) -> CleaningStats:
        return CleaningStats(**json.loads(spark.read.text(path).first()[0]))


def _split_columns(df: DataFrame, key: str | None, target: str | None):
    skip = {c for c in (key, target) if c}
    fams = {f.name: family(f.dataType) for f in df.schema.fields}
    numeric = [c for c in df.columns if fams[c] == "numeric" and c not in skip]
    strings = [c for c in df.columns if fams[c] == "string" and c not in skip]
    booleans = [c for c in df.columns if fams[c] == "boolean" and c not in skip]
    timestamps = [c for c in df.columns if fams[c] == "timestamp" and c not in skip]
    return numeric, strings, booleans, timestamps


def fit_cleaning(deduped: DataFrame, key: str | None, target: str | None, order: list[str], k: float = 1.5) -> CleaningStats:
    """Medians, modes and IQR fences of a deduplicated table.

    Fences are those of the imputed column, whose distribution is the original values
    plus the median repeated once per null; both come from one ranked table of value
    counts (``quantiles_after_insert``), without a second pass over the rows.  The
    modes are counted on a second driver thread while the quantiles run.
    """
    numeric, strings, booleans, timestamps = _split_columns(deduped, key, target)
    stats = CleaningStats(key, target, numeric, strings, booleans, timestamps, order=list(order))
    cats = strings + booleans
    with ThreadPoolExecutor(max_workers=1) as pool:
        modes_job = pool.submit(_modes, deduped, cats) if cats else None
        if numeric:
            counts = to_long(deduped, {c: clean_numeric(deduped, c) for c in numeric}).groupBy(
                "column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
            counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
            nulls = {r["column_name"]: r["_c"] for r in counts.where(F.col("value").isNull()).collect()}
            ranks = value_ranks(counts.where(F.col("value").isNotNull()), "value", ["column_name"])
            med = quantiles_from_ranks(ranks, "value", {"median": 0.5}, ["column_name"]).collect()
            stats.medians = {c: None for c in numeric}
            stats.medians.update({r["column_name"]: r["median"] for r in med})
            inserts = {c: (m, nulls.get(c, 0)) for c, m in stats.medians.items() if m is not None}
            fen = quantiles_after_insert(ranks, "value", {"q1": 0.25, "q3": 0.75}, "column_name", inserts)
            stats.fences = {c: None for c in numeric}
            for c, qs in fen.items():
                iqr = qs["q3"] - qs["q1"]
                if iqr != 0:
                    stats.fences[c] = (qs["q1"] - k * iqr, qs["q3"] + k * iqr)
            counts.unpersist()
        if modes_job is not None:
            stats.modes = {c: "Unknown" for c in cats}
            stats.modes.update(modes_job.result())
    return stats


def _modes(deduped: DataFrame, cats: list[str]) -> dict[str, str]:
    """Most frequent untrimmed text of each column, smallest on ties."""
    texts = to_long(deduped, {c: as_text(col(c), deduped.schema[c].dataType) for c in cats}).where(
        F.col("value").isNotNull())
    rows = texts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")).groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("_c")).alias("a"), F.col("value").alias("b"))).alias("mode")).collect()
    return {r["column_name"]: r["mode"] for r in rows}


def apply_cleaning(df: DataFrame, stats: CleaningStats, fill_timestamps: bool = True) -> DataFrame:
    """Impute, cap and trim in one projection, then fill timestamps in key order.

    Key and target pass through untouched; numeric columns become double and
    booleans the text ``True``/``False``.
    """
    out = []
    for c in df.columns:
        if c in stats.numeric:
            v = clean_numeric(df, c)
            m = stats.medians.get(c)
            if m is not None:
                v = F.coalesce(v, F.lit(float(m)))
            fence = stats.fences.get(c)
            if fence is not None:
                v = clip(v, F.lit(float(fence[0])), F.lit(float(fence[1])))
            out.append(v.alias(c))
        elif c in stats.strings or c in stats.booleans:
            v = as_text(col(c), df.schema[c].dataType)
            v = F.coalesce(v, F.lit(stats.modes.get(c, "Unknown")))
            out.append(utrim(v).alias(c))
        else:
            out.append(col(c))
    cleaned = df.select(*out)
    if fill_timestamps and stats.timestamps:
        cleaned = fill_forward(cleaned, stats.timestamps, stats.order)
    return cleaned


def clean_table(df: DataFrame, key: str | None, target: str | None, order: list[str]) -> tuple[DataFrame, CleaningStats]:
    """Deduplicate, then impute medians and modes, fill timestamps, cap at the IQR
    fences (unless IQR is 0) and trim strings.  Returns the cleaned rows and the fitted
    statistics."""
    # The deduplicated rows feed three statistics passes and the final projection; keep
    # them instead of repeating the shuffle.
    deduped = df.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    stats = fit_cleaning(deduped, key, target, order)
    cleaned = apply_cleaning(deduped, stats)
    # The result is read once, later: its plan removes the repeats again instead of holding
    # the whole table in the executors' storage until then.
    deduped.unpersist()
    return cleaned, stats


def clean_and_store(df: DataFrame, key: str | None, target: str | None, order: list[str],
                    columns: list[str] | None = None) -> tuple[DataFrame, CleaningStats]:
    """Like ``clean_table``, with the rows, or these columns of them, materialised.  The deduplicated
    rows are kept until then, so repeats are removed only once."""
    deduped = df.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    stats = fit_cleaning(deduped, key, target, order)
    cleaned = apply_cleaning(deduped, stats)
    stored = reliable_checkpoint(cleaned.select(*[col(c) for c in columns or cleaned.columns]))
    deduped.unpersist()
    return stored, stats


def cleaning_metrics(df: DataFrame, stats: CleaningStats) -> DataFrame:
    """One row of counts: rows in and kept, repeats removed, cells really filled, cells
    changed by capping, and string and boolean columns trimmed."""
    deduped = df.dropDuplicates()
    kept = deduped.agg(F.count(F.lit(1)).alias("rows_kept"), *_filled_and_capped(deduped, stats))
    rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
    return rows_in.crossJoin(kept).select(
        F.col("rows_in").cast("long"),
        F.col("rows_kept").cast("long"),
        (F.col("rows_in") - F.col("rows_kept")).cast("long").alias("duplicates_removed"),
        F.col("cells_filled").cast("long"),
        F.col("cells_capped").cast("long"),
        F.lit(len(stats.strings) + len(stats.booleans)).cast("int").alias("strings_normalised"),
    )


def _filled_and_capped(deduped: DataFrame, stats: CleaningStats) -> list[Column]:
    filled = F.lit(0).cast("long")
    capped = F.lit(0).cast("long")
    for c in stats.numeric:
        v = clean_numeric(deduped, c)
        m = stats.medians.get(c)
        if m is not None:
            filled = filled + F.count_if(v.isNull())
            v = F.coalesce(v, F.lit(float(m)))
        fence = stats.fences.get(c)
        if fence is not None:
            capped = capped + F.count_if((v < F.lit(float(fence[0]))) | (v > F.lit(float(fence[1]))))
    for c in stats.strings + stats.booleans:
        filled = filled + F.count_if(col(c).isNull())
    for c in stats.timestamps:
        # A column with no value at all stays null and counts nothing.
        filled = filled + F.when(F.count(col(c)) > 0, F.count_if(col(c).isNull())).otherwise(F.lit(0))
    return [filled.alias("cells_filled"), capped.alias("cells_capped")]


def coerce_text_columns(df: DataFrame, cols: list[str], order: list[str], date_formats: list[str],
                        probe: int = 50, threshold: float = 0.8) -> DataFrame:
    """Type string columns that mostly hold dates or numbers.

    The first ``probe`` non-null values of each column (in ``order``) decide: more than
    ``threshold`` parsing as a date in one of ``date_formats`` makes a timestamp column;
    else more than ``threshold`` parsing as a number makes a double column.  Values that
    do not parse become null; other columns stay unchanged.
    """
    if not cols:
        return df
    first = first_values(df, {c: col(c) for c in cols}, order, probe)
    v = F.col("value")
    rates = first.groupBy("column_name").agg(
        F.avg(F.when(parse_timestamp(v, date_formats).isNotNull(), 1.0).otherwise(0.0)).alias("dates"),
        F.avg(F.when(parse_number(v).isNotNull(), 1.0).otherwise(0.0)).alias("numbers"),
    ).collect()
    kind = {}
    for r in rates:
        if r["dates"] > threshold:
            kind[r["column_name"]] = "timestamp"
        elif r["numbers"] > threshold:
            kind[r["column_name"]] = "double"
    out = []
    for c in df.columns:
        if kind.get(c) == "timestamp":
            out.append(parse_timestamp(col(c), date_formats).alias(c))
        elif kind.get(c) == "double":
            out.append(parse_number(col(c)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def parse_timestamp(c: Column, formats: list[str]) -> Column:
    """The first format that parses the whole text, as a zone-less timestamp."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats])


def parse_number(c: Column) -> Column:
    """A decimal number with surrounding whitespace allowed; anything else is null, type
    suffixes such as ``12f`` and words such as ``NaN`` included."""
    text = utrim(c)
    return F.when(text.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def strip_timezones(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Zoned timestamps become zone-less wall-clock times in ``tz``; other columns pass
    through.  Spark keeps no zone per column, so the zone is a parameter."""
    from pyspark.sql import types as T

    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            wall = F.to_utc_timestamp(F.from_utc_timestamp(col(f.name), tz), session_tz).cast("timestamp_ntz")
            out.append(wall.alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def drop_unlabeled(df: DataFrame, target: str) -> DataFrame:
    """Rows with a known target; for text targets the empty string counts as unknown."""
    from pyspark.sql import types as T

    keep = col(target).isNotNull()
    if isinstance(df.schema[target].dataType, T.StringType):
        keep = keep & (col(target) != "")
    return df.where(keep)
