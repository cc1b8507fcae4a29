"""Upload readers on files the test builds, streaming resume, and the odd tables."""

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.sources import images as codec
from sparkprep.streaming import corpus as corpus_stream

BLOB_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def blobs(spark, files):
    return spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files], BLOB_SCHEMA)


def test_bmp_round_trip():
    import numpy as np

    img = (np.arange(5 * 7 * 3) % 256).astype(np.uint8).reshape(5, 7, 3)
    pixels, mode = codec.decode(codec.encode_bmp(img))
    assert mode == "RGB" and np.array_equal(codec.to_bgr(pixels, mode), img)


def test_stream_resumes_without_loss_or_repeats(spark, data_root, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    os.makedirs(src)
    table = pd.read_parquet(os.path.join(data_root, "sf0.001", "complaint_texts.parquet"))
    parts = [table.iloc[i::3] for i in range(3)]
    lex = spark.read.parquet(os.path.join(data_root, "sf0.001", "lemma_pairs.parquet"))
    out = os.path.join(scratch_dir, "out")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(src, f"part{i}.parquet"))
    corpus_stream.run(spark, src, "part*.parquet", lex, out)
    parts[2].to_parquet(os.path.join(src, "part2.parquet"))
    result = corpus_stream.run(spark, src, "part*.parquet", lex, out)
    assert result.count() == len(table)
    assert result.groupBy("complaint_id", "body").count().agg(F.sum("count")).first()[0] == len(table)
