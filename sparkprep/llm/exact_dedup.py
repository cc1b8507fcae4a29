"""Exact duplicates by progressive refinement.

Texts are compared after every run of white space has become one space. Rows are grouped
by length and a hash of the first characters; only rows whose group has company get a
hash of the whole text, and only those hashes decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs of white space other than a single space; replacing them leaves lone spaces alone.
_LOOSE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, slots: int = 1 << 26, parts: int = 64) -> DataFrame:
    """All rows and columns of ``docs`` plus ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id stays. Null and empty texts are equal to
    each other. Rows that repeat both id and text stay once. An empty table gives no rows.
    Columns of ``docs`` named like the three results are replaced.

    The lengths and prefix hashes that occur more than once are sent to the tasks as a bitmap
    of ``slots`` bits in rows of 64, so that table is bounded at every size of the corpus (a
    million rows by default); rows of other groups that share a bit are hashed needlessly, but
    never wrongly.

    One text may make up any share of the rows: its rows are spread over ``parts`` by their
    ids, counted there, and joined with the result of the whole group there.
    """
    results = ("keep_id", "group_size", "kept")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in results])
    text = normalised(F.col(text_col))
    keyed = docs.withColumns({"_len": F.length(text), "_head": F.xxhash64(F.substring(text, 1, prefix_chars))})
    slot = F.pmod(F.xxhash64("_len", "_head"), F.lit(slots))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    shared = (keyed.groupBy("_len", "_head").count().where("count > 1").select(word.alias("_word"), bit.alias("_bit"))
              .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    hashed = (keyed.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(shared), "_word", "left")
              .withColumn("_shared", F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False)))
              .withColumn("_full", F.when(F.col("_shared"), F.sha2(text, 256)).otherwise(""))
              .withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
              .drop("_word", "_bits", "_bit"))
    key = ["_len", "_head", "_full"]
    whole = Window.partitionBy(*key)  # one row for each part
    groups = (hashed.where("_shared").groupBy(*key, "_part").agg(F.min(id_col).alias("_low"), F.count(F.lit(1)).alias("_n"))
              .select(*key, "_part", F.min("_low").over(whole).alias("keep_id"), F.sum("_n").over(whole).alias("group_size"))
              .where("group_size > 1"))
    # Rows that repeat an id as well are told apart within that id alone, never within a whole group.
    same_row = Window.partitionBy(F.xxhash64(*key, id_col), id_col).orderBy("_len")
    return (hashed.join(groups, [*key, "_part"], "left")
            .withColumn("_nth", F.row_number().over(same_row))
            .withColumn("kept", (F.col("_nth") == 1)
                        & (F.col("keep_id").isNull() | F.col(id_col).eqNullSafe(F.col("keep_id"))))
            .withColumns({"keep_id": F.coalesce("keep_id", id_col),
                          "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
            .select(*docs.columns, *results))
