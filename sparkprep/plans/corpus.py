"""Text workflow over the complaint corpus (``complaint_texts``) and its lemma lexicon
(``lemma_pairs``): cleaning, corpus profile, vocabulary, TF-IDF and classifiers.

Every row of the corpus is a document, repeats included; a row id taken right
after the scan tells repeated rows apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, text
from ..session import output_path
from ..sources import sinks
from ..sources.tables import read_named

ROW_ID = "_row"


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with a per-row id (stable for a given file layout)."""
    return read_named(spark, data_dir, "complaint_texts").withColumn(ROW_ID, F.monotonically_increasing_id())


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "lemma_pairs")


def preprocessed(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """``_row, complaint_id, body, topic, body_cleaned`` for every corpus row."""
    words = text.default_stop_words() if stop_words is None else stop_words
    docs = complaints(spark, data_dir).select(ROW_ID, "complaint_id", "body", "topic")
    return text.clean_corpus(docs, "body", "body_cleaned", lexicon(spark, data_dir), words)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased complaint text with only ASCII letters, digits and single spaces."""
    docs = read_named(spark, data_dir, "complaint_texts")
    return docs.select("complaint_id", text.normalize(F.col("body")).alias("normalized"))


NORMALIZE_TEXT_SQL = """
SELECT complaint_id, trim(regexp_replace(lower(coalesce(body, '')), '[^a-z0-9]+', ' ', 'g')) AS normalized
FROM complaint_texts
"""


def remove_stopwords(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Normalised words without stop words, order and repeats kept."""
    words = text.default_stop_words() if stop_words is None else stop_words
    docs = normalize_text(spark, data_dir).select("complaint_id", text.words(F.col("normalized")).alias("_t"))
    return text.remove_stop_words(docs, "_t", "tokens", words).select("complaint_id", "tokens")


def lemmatize_tokens(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Tokens replaced by their lexicon lemma, and the cleaned text."""
    lem = text.lemmatize(remove_stopwords(spark, data_dir, stop_words), "tokens", "_lem", lexicon(spark, data_dir))
    return lem.select("complaint_id", F.col("_lem").alias("tokens"), F.array_join("_lem", " ").alias("cleaned"))


def corpus_preprocess(spark: SparkSession, data_dir: str, out: str | None = None,
                      stop_words: list[str] | None = None, samples: int = 5, width: int = 500) -> DataFrame:
    """Clean the corpus into ``body_cleaned``, write it with before/after samples, and
    return the written table."""
    cleaned = preprocessed(spark, data_dir, stop_words).drop(ROW_ID)
    path = out or output_path(spark, "corpus_preprocess")
    written = sinks.write_parquet(cleaned, os.path.join(path, "cleaned"))
    sample = written.orderBy("complaint_id", "body").limit(samples).select(
        "complaint_id",
        F.substring(F.coalesce("body", F.lit("")), 1, width).alias("original"),
        F.substring("body_cleaned", 1, width).alias("cleaned"))
    sinks.write_json(sample, os.path.join(path, "samples"))
    return written


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocessed(spark, data_dir)


def corpus_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Documents, empty documents, mean and median words and vocabulary; written as JSON."""
    stats = text.corpus_stats(_cleaned(spark, data_dir), "body_cleaned")
    return sinks.write_json(stats, out or output_path(spark, "corpus_stats"))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent cleaned words."""
    terms = _cleaned(spark, data_dir).select(F.explode(text.words(F.col("body_cleaned"))).alias("w"))
    return text.top_terms(terms, "w", k, "word")


def top_bigrams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent adjacent word pairs within documents."""
    terms = _cleaned(spark, data_dir).select(F.explode(text.bigrams(text.words(F.col("body_cleaned")))).alias("b"))
    return text.top_terms(terms, "b", k, "bigram")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned documents by word count: short, medium, long."""
    return text.length_buckets(_cleaned(spark, data_dir), "body_cleaned")


def ngram_vocabulary(spark: SparkSession, data_dir: str, max_features: int = 5000) -> DataFrame:
    """The TF-IDF vocabulary: most frequent unigrams and bigrams."""
    return text.ngram_vocabulary(_cleaned(spark, data_dir), "body_cleaned", ROW_ID, max_features)


def tfidf_fit(spark: SparkSession, data_dir: str, max_features: int = 5000) -> tuple[DataFrame, DataFrame, int]:
    """Cleaned documents, the idf table and the document count."""
    docs = _cleaned(spark, data_dir)
    n_docs = docs.count()
    vocab = text.ngram_vocabulary(docs, "body_cleaned", ROW_ID, max_features)
    return docs, text.idf_table(vocab, n_docs), n_docs


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights of every document over the vocabulary."""
    docs, idf, _ = tfidf_fit(spark, data_dir)
    return text.tfidf_weights(docs, "body_cleaned", ROW_ID, idf, ["complaint_id"]).select("complaint_id", "term", "weight")


def _summary(weights: DataFrame, n_docs: int, features: int) -> DataFrame:
    nz = weights.agg(F.count(F.lit(1)).alias("nonzeros"))
    denom = n_docs * features
    return nz.select(
        F.lit(n_docs).cast("long").alias("documents"), F.lit(features).cast("long").alias("features"),
        F.col("nonzeros").cast("long"),
        (F.lit(1.0) - F.col("nonzeros") / F.lit(denom)).alias("sparsity") if denom else F.lit(1.0).alias("sparsity"))


def tfidf_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, features, non-zeros and sparsity of the TF-IDF matrix."""
    docs, idf, n_docs = tfidf_fit(spark, data_dir)
    weights = text.tfidf_weights(docs, "body_cleaned", ROW_ID, idf)
    return _summary(weights, n_docs, idf.count())


def top_tfidf_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The terms with the highest mean weight over all documents."""
    docs, idf, n_docs = tfidf_fit(spark, data_dir)
    weights = text.tfidf_weights(docs, "body_cleaned", ROW_ID, idf)
    means = weights.groupBy("term").agg(F.bround(F.sum("weight") / F.lit(n_docs), 6).alias("mean_weight"))
    top = means.orderBy(F.col("mean_weight").desc(), "term").limit(k)
    from pyspark.sql import Window
    return top.select("term", "mean_weight",
                      F.row_number().over(Window.orderBy(F.col("mean_weight").desc(), "term")).cast("int").alias("rank"))


def corpus_tfidf_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the vocabulary and weights, save the vectoriser (vocabulary with idf) and the
    document-term matrix, reload the saved vectoriser and report the matrix shape."""
    path = out or output_path(spark, "corpus_tfidf_features")
    docs, idf, n_docs = tfidf_fit(spark, data_dir)
    saved_idf = sinks.write_parquet(idf.withColumn("documents", F.lit(n_docs).cast("long")), os.path.join(path, "vectoriser"))
    weights = text.tfidf_weights(docs, "body_cleaned", ROW_ID, saved_idf, ["complaint_id"])
    matrix = sinks.write_parquet(weights.select(F.col("_d").alias("row"), "complaint_id", "term", "weight"),
                                 os.path.join(path, "matrix"))
    return _summary(matrix, n_docs, saved_idf.count())


# ---------------------------------------------------------------------------
# Text classifiers

CLASSIFIER_SCHEMA = ("status string, train_rows bigint, test_rows bigint, accuracy double, precision double, "
                     "recall double, f1 double")


def text_classifier(spark: SparkSession, data_dir: str, kind: str = "logistic_regression", out: str | None = None,
                    test_size: float = 0.2, seed: int = 42, max_features: int = 5000) -> DataFrame:
    """Topic classifier on TF-IDF features with a stratified 80/20 split: fit the
    vocabulary and model on train, report test metrics, save the model and the test
    confusion matrix.  A status replaces the metrics when there are too few labels or rows."""
    from ..operators import metrics, models, split
    from ..operators.models import FEATURES, LABEL

    docs = clean.drop_unlabeled(preprocessed(spark, data_dir), "topic")
    # The split hashes a row's content only, so the layout of the files has no part in it.
    labelled = split.two_way(docs.select("complaint_id", "topic", "body_cleaned"), ["topic"], test_size, seed)
    from ..session import reliable_checkpoint

    labelled = reliable_checkpoint(labelled.withColumn(ROW_ID, F.monotonically_increasing_id()))
    classes = sorted(r[0] for r in labelled.select("topic").distinct().collect())
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    if len(classes) < 2:
        return spark.createDataFrame([("too_few_labels", n_train, n_test, None, None, None, None)], CLASSIFIER_SCHEMA)
    if n_train < 2 or n_test == 0:
        return spark.createDataFrame([("too_few_rows", n_train, n_test, None, None, None, None)], CLASSIFIER_SCHEMA)
    vocab = text.ngram_vocabulary(train, "body_cleaned", ROW_ID, max_features)
    idf = text.idf_table(vocab, n_train).orderBy("index").collect()
    terms, weights = [r["term"] for r in idf], [float(r["idf"]) for r in idf]
    index = F.create_map(*[F.lit(v) for i, c in enumerate(classes) for v in (c, float(i))])

    def features(df: DataFrame) -> DataFrame:
        return text.tfidf_vectors(df.withColumn(LABEL, F.element_at(index, F.col("topic"))), "body_cleaned", terms, weights, FEATURES)

    train_x = models.persist(features(train))
    if kind == "logistic_regression":
        from pyspark.ml.classification import LogisticRegression

        est = LogisticRegression(maxIter=200, tol=models.SOLVER_TOL, regParam=1.0 / n_train, elasticNetParam=0.0,
                                 standardization=False, featuresCol=FEATURES, labelCol=LABEL)
    elif kind == "linear_svm":
        est = models.classifier("linear_svm", n_train, len(classes))
    else:
        est = models.mlp(len(terms), len(classes))
    model = est.fit(train_x)
    train_x.unpersist()
    pred = model.transform(features(test))
    labels = F.array(*[F.lit(c) for c in classes])
    named = pred.select(F.col("topic").alias("actual"),
                        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"))
    path = out or output_path(spark, f"text_{kind}")
    model.write().save(os.path.join(path, "model"))
    sinks.write_parquet(idf_frame(spark, terms, weights), os.path.join(path, "vectoriser"))
    sinks.write_parquet(spark.createDataFrame(list(enumerate(classes)), "index int, topic string"), os.path.join(path, "classes"))
    sinks.write_parquet(metrics.confusion_matrix(named.withColumn("run", F.lit(0)), ["run"]).drop("run"),
                        os.path.join(path, "confusion_matrix"))
    m = metrics.classification_metrics(named, []).first()
    return spark.createDataFrame([("ok", n_train, n_test, m["accuracy"], m["precision"], m["recall"], m["f1"])],
                                 CLASSIFIER_SCHEMA)


def idf_frame(spark: SparkSession, terms: list[str], weights: list[float]) -> DataFrame:
    return spark.createDataFrame([(t, i, w) for i, (t, w) in enumerate(zip(terms, weights))], "term string, index int, idf double")


def text_quick_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression topic classifier (C = 1, 200 iterations) on TF-IDF features."""
    return text_classifier(spark, data_dir, "logistic_regression")


def text_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM topic classifier, one class against the rest."""
    return text_classifier(spark, data_dir, "linear_svm")


def text_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward topic classifier: one hidden layer of 128 units, 10 epochs."""
    return text_classifier(spark, data_dir, "mlp")


def predict_topics(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``predicted`` and ``probability``: the topic that the saved classifier gives the text in
    ``body_cleaned``.  Vocabulary, weights and model are loaded as they were saved."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.util import DefaultParamsReader

    from ..operators.models import FEATURES

    spark = docs.sparkSession
    model = DefaultParamsReader.loadParamsInstance(os.path.join(model_path, "model"), spark)
    saved = spark.read.parquet(os.path.join(model_path, "vectoriser")).orderBy("index").collect()  # at most max_features terms
    classes = [r["topic"] for r in spark.read.parquet(os.path.join(model_path, "classes")).orderBy("index").collect()]
    found = model.transform(text.tfidf_vectors(docs, "body_cleaned", [r["term"] for r in saved], [r["idf"] for r in saved], FEATURES))
    place = F.col("prediction").cast("int") + 1
    return found.select(*docs.columns, F.element_at(F.array(*[F.lit(c) for c in classes]), place).alias("predicted"),
                        F.element_at(vector_to_array("probability"), place).alias("probability"))


def label_unlabelled_complaints(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """The topic of every complaint without one, by the classifier saved at ``model_path`` (trained and
    saved first when no folder is given).  The whole corpus is written with these topics filled in."""
    path = out or output_path(spark, "labelled_complaints")
    trained = True
    if model_path is None:
        model_path = os.path.join(path, "classifier")
        trained = text_classifier(spark, data_dir, out=model_path).first()["status"] == "ok"
    docs = preprocessed(spark, data_dir).drop(ROW_ID)
    missing = F.coalesce("topic", F.lit("")) == ""
    if trained:
        found = predict_topics(docs.where(missing), model_path)
    else:
        found = docs.where(missing).withColumns({"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    known = docs.where(~missing).withColumns({"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    corpus = known.unionByName(found).withColumn("filled_in", missing).withColumn("topic", F.when(missing, F.col("predicted")).otherwise(F.col("topic")))
    written = sinks.write_parquet(corpus, os.path.join(path, "corpus"))
    return written.where("filled_in").select("complaint_id", "predicted", "probability")


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-call text workflow: clean, profile, vectorise and train; one summary table of
    ``section, metric, value``."""
    docs = preprocessed(spark, data_dir)
    stats = text.corpus_stats(docs, "body_cleaned").first().asDict()
    buckets = {r["bucket"]: r["documents"] for r in text.length_buckets(docs, "body_cleaned").collect()}
    n_docs = stats["documents"]
    vocab = text.ngram_vocabulary(docs, "body_cleaned", ROW_ID)
    idf = text.idf_table(vocab, n_docs)
    weights = text.tfidf_weights(docs, "body_cleaned", ROW_ID, idf)
    shape = _summary(weights, n_docs, idf.count()).first().asDict()
    clf = text_quick_classifier(spark, data_dir).first().asDict()
    rows = [("profile", k, str(v)) for k, v in stats.items()]
    rows += [("length", k, str(v)) for k, v in buckets.items()]
    rows += [("tfidf", k, str(v)) for k, v in shape.items()]
    rows += [("classifier", k, None if v is None else str(v)) for k, v in clf.items()]
    return spark.createDataFrame(rows, "section string, metric string, value string")


# ---------------------------------------------------------------------------
# SQL statements of the text jobs

# Spark MLlib's English stop-word list (``StopWordsRemover.loadDefaultStopWords("english")``),
# written out so that the SQL statements below can use it.
SPARK_ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
""".split()


def _cleaned_corpus_sql() -> str:
    stop = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in SPARK_ENGLISH_STOP_WORDS) + "]"
    return f"""
docs AS (SELECT row_number() OVER () AS rid, complaint_id, body, topic,
                list_filter(string_split(trim(regexp_replace(lower(coalesce(body, '')), '[^a-z0-9]+', ' ', 'g')), ' '),
                            lambda t: t <> '' AND NOT list_contains({stop}, t)) AS toks
         FROM complaint_texts),
u AS (SELECT rid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM docs),
l AS (SELECT u.rid, list(coalesce(p.lemma, u.tok) ORDER BY u.pos) AS lem
      FROM u LEFT JOIN lemma_pairs p ON p.form = u.tok GROUP BY u.rid),
cleaned AS (SELECT docs.rid, docs.complaint_id, docs.body, docs.topic, coalesce(array_to_string(l.lem, ' '), '') AS body_cleaned,
                   coalesce(l.lem, []::VARCHAR[]) AS words
            FROM docs LEFT JOIN l USING (rid))"""


CORPUS_PREPROCESS_SQL = "WITH " + _cleaned_corpus_sql() + " SELECT complaint_id, body, topic, body_cleaned FROM cleaned"

TOP_WORDS_SQL = "WITH " + _cleaned_corpus_sql() + """,
w AS (SELECT unnest(words) AS word FROM cleaned)
SELECT word, count(*)::BIGINT AS count, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank
FROM w GROUP BY word QUALIFY rank <= 10
"""

TOP_BIGRAMS_SQL = "WITH " + _cleaned_corpus_sql() + """,
b AS (SELECT words[i] || ' ' || words[i + 1] AS bigram
      FROM (SELECT words, unnest(generate_series(1, len(words) - 1)) AS i FROM cleaned WHERE len(words) >= 2))
SELECT bigram, count(*)::BIGINT AS count, (row_number() OVER (ORDER BY count(*) DESC, bigram))::INT AS rank
FROM b GROUP BY bigram QUALIFY rank <= 10
"""

LENGTH_BUCKETS_SQL = "WITH " + _cleaned_corpus_sql() + """
SELECT 'short' AS bucket, count(*) FILTER (WHERE len(words) <= 20)::BIGINT AS documents FROM cleaned
UNION ALL SELECT 'medium', count(*) FILTER (WHERE len(words) > 20 AND len(words) <= 100)::BIGINT FROM cleaned
UNION ALL SELECT 'long', count(*) FILTER (WHERE len(words) > 100)::BIGINT FROM cleaned
"""

CORPUS_STATS_SQL = "WITH " + _cleaned_corpus_sql() + """
SELECT count(*)::BIGINT AS documents, count(*) FILTER (WHERE len(words) = 0)::BIGINT AS empty_documents,
       avg(len(words)) AS mean_words, quantile_cont(len(words), 0.5) AS median_words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(words) AS w FROM cleaned))::BIGINT AS vocabulary
FROM cleaned
"""


def _tfidf_sql() -> str:
    return "WITH " + _cleaned_corpus_sql() + """,
tok AS (SELECT rid, complaint_id, regexp_extract_all(body_cleaned, '[a-z0-9]{2,}') AS t FROM cleaned),
terms AS (SELECT rid, complaint_id, unnest(t) AS term FROM tok
          UNION ALL
          SELECT rid, complaint_id, t[i] || ' ' || t[i + 1]
          FROM (SELECT rid, complaint_id, t, unnest(generate_series(1, len(t) - 1)) AS i FROM tok WHERE len(t) >= 2)),
per AS (SELECT rid, complaint_id, term, count(*) AS c FROM terms GROUP BY ALL),
st AS (SELECT term, count(*) AS df, sum(c) AS cnt FROM per GROUP BY term),
vocab AS (SELECT term, df::BIGINT AS df, cnt::BIGINT AS count,
                 (row_number() OVER (ORDER BY term) - 1)::INT AS index
          FROM (SELECT * FROM st ORDER BY cnt DESC, term LIMIT 5000)),
n AS (SELECT count(*) AS docs FROM cleaned),
idf AS (SELECT term, ln((1 + docs) / (1 + df)) + 1 AS idf FROM vocab, n),
w AS (SELECT per.rid, per.complaint_id, per.term, per.c * idf.idf AS w FROM per JOIN idf USING (term)),
weights AS (SELECT rid, complaint_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight FROM w)"""


NGRAM_VOCABULARY_SQL = _tfidf_sql() + " SELECT term, df, count, index FROM vocab"

TFIDF_WEIGHTS_SQL = _tfidf_sql() + " SELECT complaint_id, term, weight FROM weights"

TFIDF_SUMMARY_SQL = _tfidf_sql() + """
SELECT docs::BIGINT AS documents, (SELECT count(*) FROM vocab)::BIGINT AS features,
       (SELECT count(*) FROM weights)::BIGINT AS nonzeros,
       CASE WHEN docs * (SELECT count(*) FROM vocab) = 0 THEN 1.0
            ELSE 1 - (SELECT count(*) FROM weights) / (docs * (SELECT count(*) FROM vocab)) END AS sparsity
FROM n
"""

TOP_TFIDF_TERMS_SQL = _tfidf_sql() + """
SELECT term, mean_weight, (row_number() OVER (ORDER BY mean_weight DESC, term))::INT AS rank
FROM (SELECT term, round_even(sum(weight) / any_value(docs), 6) AS mean_weight FROM weights, n GROUP BY term)
QUALIFY rank <= 20
"""


REMOVE_STOPWORDS_SQL = "WITH " + _cleaned_corpus_sql() + " SELECT complaint_id, toks AS tokens FROM docs"

LEMMATIZE_TOKENS_SQL = "WITH " + _cleaned_corpus_sql() + """
SELECT complaint_id, words AS tokens, body_cleaned AS cleaned FROM cleaned
"""
