"""A text corpus made ready for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the
columns of ``documents``; the last returns their tokens. ``run`` writes every stage's result
and reads it again for the next one, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import bpe, exact_dedup, language, mixing, simhash
from sparkprep.llm.queries import source_weights
from sparkprep.session import output_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and those that fit no learned language."""
    model = language.train(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    return language.identify(docs, model).where("not rejected").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of all with the same text."""
    return exact_dedup.exact_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    found = simhash.near_duplicates(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights, in training order."""
    return mixing.in_training_order(mixing.curriculum(docs, source_weights(docs))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return bpe.encode(docs.select("doc_id", "source", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
