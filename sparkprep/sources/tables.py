"""Table sources: Parquet tables by name, and delimited files read by extension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Delimiters by file extension; anything else is not a table file.
DELIMITERS = {".csv": ",", ".txt": ",", ".tsv": "\t"}


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one table file by extension: ``.csv``/``.txt`` comma, ``.tsv`` tab, ``.parquet``.

    Delimited files have a header row, standard quoting (doubled quotes, quoted
    commas and newlines) and inferred column types.  An unknown extension is an error.
    """
    ext = os.path.splitext(path)[1].lower()
    if ext == ".parquet":
        return spark.read.parquet(path)
    if ext not in DELIMITERS:
        raise ValueError(f"unsupported table file extension: {ext or '(none)'}")
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("sep", DELIMITERS[ext])
        .csv(path)
    )
