"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that changes over the course of training. The integral of that
schedule sets how many words the source supplies; inverting its running total tells at
which moment of training each copy of a document is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]++"


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times the
    source's size; what a full source leaves over goes to the others by weight.
    Sources fill up in the order of capacity per weight, so one ordered pass finds the
    common level. The table has one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sizes.withColumns({"_cap": cap, "_level": level})
            .withColumn("_final", F.min(F.when(F.col("_cap") > F.col("_level") * F.col("weight"), F.struct(F.col("_cap") / F.col("weight"), "source", "_level"))).over(every)["_level"])
            .withColumn("target", F.coalesce(F.least("_cap", F.col("_final") * F.col("weight")), "_cap"))
            .drop("_cap", "_level", "_final"))


def curriculum(docs: DataFrame, schedule: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", max_repeats: int = 3, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """All rows and columns of ``docs`` plus ``size``, ``source_size``, ``target``, ``taken``
    and ``copies``, an array of (position, words) with one entry for each time the document
    is used.

    ``schedule`` has one row per source: ``source`` and ``points``, an array of structs
    (t, weight) with t rising from 0 to 1 and straight lines between the points; weights are
    above 0. Positions run from 0 to 1. The last copy from a source may be due in part only;
    its ``words`` says how many. Null texts and texts without words have size 0 and are never
    taken; a null source is a source of its own; sources without a schedule get weight 1.
    Ties and repeated rows are interchangeable. Columns named like a result are replaced.

    Documents of a source follow each other by a hash. The running sum is taken within hash
    ranges, whose totals supply the offsets, so a source may hold any share of the rows.
    """
    results = ["size", "source_size", "target", "taken", "copies"]
    keep = [c for c in docs.columns if c.lower() not in results]
    hashed = F.xxhash64(F.lit(seed), id_col)
    sized = docs.select(*keep).withColumns({
        "size": F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"),
        "_src": F.struct(F.col(source_col).alias("source")), "_h": hashed,
        "_b": F.pmod(hashed, F.lit(buckets)).cast("int")})
    ranges = sized.groupBy("_src", "_b").agg(F.sum("size").alias("_sum"))
    sizes = ranges.groupBy("_src").agg(F.sum("_sum").alias("source_size")).select("_src", F.col("_src.source").alias("source"), "source_size")

    flat = F.expr("array(named_struct('t', 0D, 'weight', 1D), named_struct('t', 1D, 'weight', 1D))")
    planned = (schedule.select(F.struct("source").alias("_src"), F.expr(
        "transform(points, p -> named_struct('t', double(p.t), 'weight', double(p.weight)))").alias("points")))
    sources = (sizes.join(planned, "_src", "left").withColumn("points", F.coalesce("points", flat))
               .withColumn("_segments", F.expr("""
                   aggregate(sequence(2, size(points)),
                     named_struct('sum', 0D, 'parts', cast(array() as array<struct<t:double,weight:double,slope:double,before:double>>)),
                     (a, i) -> named_struct(
                       'sum', a.sum + (points[i-1].t - points[i-2].t) * (points[i-1].weight + points[i-2].weight) / 2,
                       'parts', concat(a.parts, array(named_struct('t', points[i-2].t, 'weight', points[i-2].weight,
                         'slope', (points[i-1].weight - points[i-2].weight) / (points[i-1].t - points[i-2].t), 'before', a.sum)))))"""))
               .withColumn("weight", F.col("_segments.sum")))
    targets = source_targets(sources, max_repeats).select("_src", "source_size", "target", "weight", F.col("_segments.parts").alias("_parts"))
    offsets = (ranges.withColumn("_offset", F.sum("_sum").over(Window.partitionBy("_src").orderBy("_b")) - F.col("_sum"))
               .join(targets, "_src").drop("_sum"))

    inside = Window.partitionBy("_src", "_b").orderBy("_h", id_col, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (sized.withColumn("_end", F.sum("size").over(inside)).join(offsets, ["_src", "_b"])
              .withColumn("_start", F.col("_offset") + F.col("_end") - F.col("size")))
    # Copy k covers the source's words from k * source_size + _start on; the target cuts off the rest.
    due = placed.withColumn("_due", F.expr(f"""
        filter(transform(sequence(0, {max_repeats - 1}), k -> named_struct('from', k * source_size + _start,
          'words', greatest(0, least(size, cast(round(target) as bigint) - k * source_size - _start)))), c -> c.words > 0)"""))
    moment = """transform(transform(_due, c -> named_struct('words', c.words, 'y', (c.from + c.words / 2D) / target * weight)),
        c -> named_struct('position', aggregate(filter(_parts, s -> s.before <= c.y), 0D, (a, s) ->
             s.t + 2 * (c.y - s.before) / (s.weight + sqrt(greatest(0D, s.weight * s.weight + 2 * s.slope * (c.y - s.before))))),
           'words', c.words))"""
    return (due.withColumn("copies", F.expr(moment))
            .withColumn("taken", F.expr("aggregate(_due, 0L, (a, c) -> a + c.words)"))
            .select(*keep, *results))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One whole document per copy, range-sorted by position, with ``mixed``'s columns and
    ``position``. A copy that is due in part counts if that is at least half of it."""
    columns = [c for c in mixed.columns if c.lower() not in ("copies", "position")]
    return (mixed.select(*columns, F.explode(F.expr("filter(copies, c -> 2 * c.words >= size)")).alias("_copy"))
            .select(*columns, F.col("_copy.position").alias("position")).orderBy("position"))
