"""Text corpus operators: normalisation, stop words, lemmas, corpus statistics,
n-gram vocabulary and smoothed TF-IDF.

Documents are processed row by row with built-in array functions (no Python on
the executors); corpus-wide counts are shuffled aggregations with map-side
combining, and only a vocabulary of at most ``max_features`` terms is broadcast.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from .quantiles import exact_quantiles


def default_stop_words() -> list[str]:
    """Spark MLlib's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def normalize(c: Column) -> Column:
    """Lower-case; everything but ASCII letters and digits becomes a space; spaces
    collapse; ends trimmed.  Null becomes the empty string."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9]+", " "))


def words(c: Column) -> Column:
    """Space-separated words of normalised text; empty text has none."""
    return F.filter(F.split(c, " "), lambda t: t != F.lit(""))


def remove_stop_words(df: DataFrame, tokens: str, out: str, stop_words: list[str]) -> DataFrame:
    """Drop listed words, keeping order and repeats (a JVM hash-set lookup per token)."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, stopWords=list(stop_words), caseSensitive=True)
    return remover.transform(df)


def lemmatize(df: DataFrame, tokens: str, out: str, lexicon: DataFrame, max_in_plan: int = 100_000) -> DataFrame:
    """Replace every token found in the ``(form, lemma)`` lexicon; order and repeats kept.
    Of several lemmas of a form the smallest counts.

    A lexicon of up to ``max_in_plan`` forms travels with the plan as a hash table: an array
    of small maps, where a token's hash names the only map that can hold it.  That needs no
    shuffle and works in streams.  A larger lexicon is joined to the tokens; a stream cannot
    do that and raises ``ValueError``.
    """
    known = lexicon.where("form is not null and lemma is not null").groupBy("form").agg(F.min("lemma").alias("lemma"))
    pairs = known.select("form", "lemma", F.xxhash64("form").alias("hash")).limit(max_in_plan + 1).collect()
    if not pairs:
        return df.withColumn(out, col(tokens))
    if len(pairs) > max_in_plan:
        if df.isStreaming:
            raise ValueError(f"a stream takes lexicons of up to {max_in_plan} forms; raise max_in_plan or clean the table in batches")
        return _lemmatize_by_join(df, tokens, out, known)
    table: list[dict[str, str]] = [{} for _ in pairs]
    for form, lemma, number in pairs:
        table[number % len(table)][form] = lemma
    slots = F.from_json(F.lit(json.dumps(table, ensure_ascii=False)), "array<map<string,string>>")

    def lemma_of(token: Column) -> Column:
        slot = F.pmod(F.xxhash64(token), F.lit(len(table))).cast("int")
        return F.coalesce(F.element_at(F.get(slots, slot), token), token)

    return df.withColumn(out, F.transform(col(tokens), lemma_of))


def _lemmatize_by_join(df: DataFrame, tokens: str, out: str, known: DataFrame) -> DataFrame:
    """Each document's distinct tokens meet the lexicon, and only the forms found there come
    back to it.  Documents are matched by a digest of their tokens, so copies share a row."""
    keyed = df.withColumn("_tokens_id", F.sha2(F.to_json(col(tokens)), 256))
    found = (keyed.select("_tokens_id", F.explode(F.array_distinct(col(tokens))).alias("form")).join(known, "form")
             .groupBy("_tokens_id").agg(F.map_from_entries(F.collect_set(F.struct("form", "lemma"))).alias("_lemmas")))
    lemmas = F.transform(col(tokens), lambda token: F.coalesce(F.element_at("_lemmas", token), token))
    return keyed.join(found, "_tokens_id", "left").withColumn(out, lemmas).drop("_tokens_id", "_lemmas")


def clean_corpus(df: DataFrame, text: str, out: str, lexicon: DataFrame | None, stop_words: list[str]) -> DataFrame:
    """``out`` = normalised text without stop words, lemmatised, joined by single spaces."""
    staged = df.withColumn("_norm_tokens", words(normalize(col(text))))
    staged = remove_stop_words(staged, "_norm_tokens", "_kept_tokens", stop_words)
    if lexicon is not None:
        staged = lemmatize(staged, "_kept_tokens", "_lemma_tokens", lexicon)
    else:
        staged = staged.withColumn("_lemma_tokens", F.col("_kept_tokens"))
    return staged.withColumn(out, F.array_join("_lemma_tokens", " ")).drop("_norm_tokens", "_kept_tokens", "_lemma_tokens")


def word_counts(c: Column) -> Column:
    return F.size(words(c))


def corpus_stats(df: DataFrame, text: str) -> DataFrame:
    """One row: documents, empty documents, mean and median words, vocabulary size."""
    n = df.select(word_counts(col(text)).alias("_w"))
    basic = n.agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("_w") == 0).alias("empty_documents"),
                  F.avg("_w").alias("mean_words"))
    med = exact_quantiles(n.select(F.col("_w").cast("double").alias("_w")), "_w", {"median_words": 0.5}).drop("n")
    vocab = df.select(F.explode(words(col(text))).alias("_t")).agg(F.count_distinct("_t").alias("vocabulary"))
    return basic.crossJoin(med).crossJoin(vocab).select(
        F.col("documents").cast("long"), F.col("empty_documents").cast("long"), "mean_words",
        "median_words", F.col("vocabulary").cast("long"))


def top_terms(terms: DataFrame, term: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent values of ``term`` (ascending on ties): ``name, count, rank``."""
    counts = terms.groupBy(col(term).alias(name)).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(name)).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col(name))
    # At most k rows reach the window.
    return top.select(name, F.col("count").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def bigrams(tokens: Column) -> Column:
    """Adjacent pairs of an array, joined by a space; fewer than two tokens give none."""
    n = F.size(tokens)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)))


def length_buckets(df: DataFrame, text: str, short: int = 20, medium: int = 100) -> DataFrame:
    """Always three rows: short (0..``short`` words), medium, long (over ``medium``)."""
    w = word_counts(col(text))
    one = df.agg(F.count_if(w <= short).alias("s"), F.count_if((w > short) & (w <= medium)).alias("m"),
                 F.count_if(w > medium).alias("l"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("short").alias("bucket"), F.col("s").cast("long").alias("documents")),
        F.struct(F.lit("medium").alias("bucket"), F.col("m").cast("long").alias("documents")),
        F.struct(F.lit("long").alias("bucket"), F.col("l").cast("long").alias("documents")))))


def ngram_terms(text: Column) -> Column:
    """Unigrams (tokens of at least two letters or digits) and bigrams of adjacent kept tokens."""
    toks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[a-z0-9]{2,}"), 0)
    return F.concat(toks, bigrams(toks))


def ngram_vocabulary(docs: DataFrame, text: str, row_id: str, max_features: int = 5000,
                     min_df: int = 1, max_df: float = 1.0) -> DataFrame:
    """Terms within the document-frequency limits, the ``max_features`` most frequent
    (term ascending on ties): ``term, df, count, index`` (index in term order)."""
    n_docs = docs.count()
    per_doc = docs.select(col(row_id).alias("_d"), F.explode(ngram_terms(col(text))).alias("term")).groupBy(
        "_d", "term").agg(F.count(F.lit(1)).alias("_c"))
    stats = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("_c").alias("count"))
    upper = math.floor(max_df * n_docs) if isinstance(max_df, float) else int(max_df)
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= upper))
    top = kept.orderBy(F.col("count").desc(), F.col("term")).limit(max_features)
    # At most max_features rows: the window over them is bounded.
    return top.select("term", F.col("df").cast("long"), F.col("count").cast("long"),
                      (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"))


def idf_table(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed inverse document frequency ``ln((1 + N) / (1 + df)) + 1`` per term."""
    return vocab.select("term", "index", (F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))


def tfidf_weights(docs: DataFrame, text: str, row_id: str, idf: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``keep..., term, weight`` for every document and vocabulary term it contains:
    raw count times idf, divided by the document's Euclidean norm.

    The idf table has at most ``max_features`` rows, a bounded broadcast."""
    terms = docs.select(col(row_id).alias("_d"), *[col(k) for k in keep], F.explode(ngram_terms(col(text))).alias("term"))
    counts = terms.groupBy("_d", *keep, "term").agg(F.count(F.lit(1)).alias("_c"))
    raw = counts.join(F.broadcast(idf.select("term", "idf")), "term").select(
        "_d", *keep, "term", (F.col("_c") * F.col("idf")).alias("_w"))
    # One document per window partition: bounded by the document's length.
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("_d")))
    return raw.select("_d", *keep, "term", (F.col("_w") / norm).alias("weight"))


def tfidf_vectors(docs: DataFrame, text: str, vocab_terms: list[str], idf_values: list[float], out: str = "features") -> DataFrame:
    """Sparse TF-IDF vectors over a fitted vocabulary, all in MLlib's JVM transformers:
    term counts, times idf, L2-normalised.  The vocabulary is at most ``max_features``
    terms, so the fitted model is small."""
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    staged = docs.withColumn("_terms", ngram_terms(col(text)))
    counts = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="_terms", outputCol="_tf").transform(staged)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(idf_values), inputCol="_tf", outputCol="_tfidf").transform(counts)
    return Normalizer(p=2.0, inputCol="_tfidf", outputCol=out).transform(weighted).drop("_terms", "_tf", "_tfidf")
