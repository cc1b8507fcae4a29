"""Sinks: tables written as Parquet, header CSV or JSON, read back lazily.

Reading the written table back both returns what was stored and cuts the lineage,
so later steps do not recompute the job that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Header CSV with standard quoting; every column is written as text."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return df.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
