"""Ready jobs over the tables of a text corpus: ``documents``, ``pages`` and ``embeddings``.

Each takes a session and the folder of the tables. They apply an operator to a whole table
and reduce its output to ids, counts and digests that are easy to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparkprep.llm import bpe, exact_dedup, html_text, jaccard, language, mixing, personal_data, repeats, secrets, simhash, topk, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (language.fold(F.col("doc_id")) == 2).alias("held_out"))
    held_out = F.coalesce("held_out", F.lit(False))
    model = language.train(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    return (language.identify(docs, model, ["doc_id", "held_out"])
            .select("doc_id", "held_out", "lang_pred", "score", "bits", "rejected"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document linked to it."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_weights(docs: DataFrame) -> DataFrame:
    """A schedule for ``curriculum``: sources in the order of their names, null last, weigh 1,
    2 and 3 in turn. Every second one is due rather early, the others rather late."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight, tilt = F.pmod(place, F.lit(3)) + 1.0, F.when(place % 2 == 0, 0.5).otherwise(-0.5)
    return docs.select("source").distinct().select("source", F.array(
        F.struct(F.lit(0.0).alias("t"), (weight * (1 + tilt)).alias("weight")),
        F.struct(F.lit(1.0).alias("t"), (weight * (1 - tilt)).alias("weight"))).alias("points"))


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and when first."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.curriculum(docs, source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("first_position"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of their decoding."""
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return bpe.decode(encoded.drop("ends")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all documents with the same text."""
    docs = _table(spark, data_dir, "documents")
    found = exact_dedup.exact_duplicates(docs.withColumn("text_sha256", F.sha2(exact_dedup.normalised(F.col("text")), 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats in strings of 400 bytes, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _span_list(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document. The first three kinds are counted and digested apart from
    tokens with a checksum."""
    found = secrets.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.withColumn("base", F.expr("filter(secrets, s -> s.kind <> 'checked')"))
    count = lambda kind: F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("secrets").alias("spans"))


def _whole_vectors(spark: SparkSession, data_dir: str, shift: int = 0) -> DataFrame:
    """Every embedding without a missing or infinite component, in 64ths, as integers."""
    vectors = _table(spark, data_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    return vectors.select("vec_id", F.expr(f"transform(embedding, x -> floor(64 * double(x)) + {shift})").alias("values"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    vectors = _whole_vectors(spark, data_dir)
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html_text.main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what exact rules find, and
    all spans with those that the boosted trees add."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [*personal_data.PATTERNS, *personal_data.PROPOSED]
    names = ", ".join(f"'{k}'" for k in kinds)
    count = lambda n: F.size(F.expr(f"filter(base, s -> s.kind = {n})")).cast("long")
    listed = lambda spans: F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end))"), ",")
    return found.select("doc_id", *(count(n).alias(f"n_{k}") for n, k in enumerate(personal_data.PATTERNS)),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 16 components with the largest variance, in standard deviations."""
    found = whitening.whiten(_whole_vectors(spark, data_dir, 1_000_000))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of different three-word runs of every document, and the smallest document linked to
    it by sharing nine tenths of them."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))
