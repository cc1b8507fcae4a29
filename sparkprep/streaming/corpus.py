"""Incremental corpus cleaning: complaints are cleaned as their files arrive and
appended to the cleaned-corpus table, resuming after a stop without loss or repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text
from ..session import output_path
from ..sources.tables import read_named
from .sources import drain_to_parquet, file_stream


def clean_stream(stream: DataFrame, lexicon: DataFrame, stop_words: list[str]) -> DataFrame:
    """The stateless cleaning of each arriving row."""
    rows = stream.select("complaint_id", "body", "topic")
    return text.clean_corpus(rows, "body", "body_cleaned", lexicon, stop_words)


def run(spark: SparkSession, folder: str, pattern: str, lexicon: DataFrame, out: str,
        stop_words: list[str] | None = None) -> DataFrame:
    """Drain the complaint files under ``folder`` into ``out``; returns the cleaned table."""
    words = text.default_stop_words() if stop_words is None else stop_words
    stream = file_stream(spark, folder, pattern)
    drain_to_parquet(clean_stream(stream, lexicon, words), out, "corpus_clean")
    return spark.read.parquet(f"{out}/data")


def stream_corpus_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean ``complaint_texts`` as a stream and return the appended cleaned rows."""
    lexicon = read_named(spark, data_dir, "lemma_pairs")
    path = out or output_path(spark, "stream_corpus_clean")
    return run(spark, data_dir, "complaint_texts.parquet", lexicon, path).select(
        "complaint_id", "body", "topic", F.col("body_cleaned"))
