"""Image dataset jobs: catalogue, thumbnails, quality metrics and augmented datasets.

Images are rows ``(key, height, width, nChannels, data)`` with raw 8-bit BGR bytes.
Each image is decoded and transformed inside the task that holds it by an Arrow
batch function (``mapInPandas``); joins, draws and exports are ordinary Spark
operations, so no image ever passes through the driver.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_arrow_batches, spread
from ..sources import images as codec
from ..sources.uploads import extension
from .split import ranked_within

IMAGE_SCHEMA = "path string, width int, height int, data binary"

# ---------------------------------------------------------------------------
# Catalogue


def _catalog(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in it:
        out = []
        for path, length, content in zip(batch["path"], batch["length"], batch["content"]):
            try:
                pixels, mode = codec.decode(bytes(content))
                out.append((True, int(pixels.shape[1]), int(pixels.shape[0]), mode))
            except (codec.DecodeError, ValueError, IndexError, struct.error):
                out.append((False, None, None, None))
        frame = pd.DataFrame(out, columns=["decodable", "width", "height", "mode"])
        frame.insert(0, "size_bytes", batch["length"].astype("int64").values)
        frame.insert(0, "path", batch["path"].values)
        frame["width"] = frame["width"].astype("Int32")
        frame["height"] = frame["height"].astype("Int32")
        yield frame


def allowed(blobs: DataFrame) -> DataFrame:
    return blobs.where(extension(F.col("path")).isin(*codec.IMAGE_EXTENSIONS))


def image_catalog(blobs: DataFrame) -> DataFrame:
    """``path, filename, size_bytes, decodable, width, height, mode`` for every file with
    an image extension."""
    bound_arrow_batches(blobs.sparkSession)
    cat = spread(allowed(blobs).select("path", "length", "content"), "path").mapInPandas(
        _catalog, "path string, size_bytes bigint, decodable boolean, width int, height int, mode string")
    return cat.select("path", F.substring_index("path", "/", -1).alias("filename"), "size_bytes", "decodable",
                      "width", "height", "mode")


def _decoded(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in it:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                pixels, mode = codec.decode(bytes(content))
            except (codec.DecodeError, ValueError, IndexError, struct.error):
                continue
            bgr = codec.to_bgr(pixels, mode)
            out.append((path, bgr.shape[1], bgr.shape[0], bgr.tobytes()))
        yield pd.DataFrame(out, columns=["path", "width", "height", "data"])


def decoded_images(blobs: DataFrame) -> DataFrame:
    """Decodable images with an image extension as ``path, width, height, data`` (BGR)."""
    bound_arrow_batches(blobs.sparkSession)
    return spread(allowed(blobs).select("path", "content"), "path").mapInPandas(_decoded, IMAGE_SCHEMA)


def _as_bgr(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in it:
        data = []
        for w, h, channels, pixels in zip(batch["width"], batch["height"], batch["nChannels"], batch["data"]):
            img = np.frombuffer(pixels, dtype=np.uint8).reshape(h, w, channels)
            data.append((np.repeat(img, 3, axis=2) if channels == 1 else img[:, :, :3]).tobytes())
        yield batch[["path", "width", "height"]].assign(data=data)


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """The image files below a folder, JPEG and GIF included, as ``path, width, height, data``
    (BGR), decoded by Spark's image source. Files that are no images are left out."""
    bound_arrow_batches(spark)
    files = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(path)
    return files.select(F.col("image.origin").alias("path"), "image.width", "image.height", "image.nChannels", "image.data").mapInPandas(
        _as_bgr, IMAGE_SCHEMA)


def _array(width: int, height: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)


# ---------------------------------------------------------------------------
# Thumbnails and quality


def _area_weights(src: int, dst: int) -> np.ndarray:
    """Weights (dst x src) averaging the source cells each destination cell covers."""
    scale = src / dst
    w = np.zeros((dst, src))
    for i in range(dst):
        lo, hi = i * scale, (i + 1) * scale
        a, b = int(math.floor(lo)), min(src, int(math.ceil(hi)))
        for j in range(a, b):
            w[i, j] = min(hi, j + 1) - max(lo, j)
        w[i] /= w[i].sum()
    return w


def resize_area(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Area-average resample (each output pixel the mean of the input area it covers),
    as two matrix products."""
    h, w, _ = img.shape
    if (w, h) == (width, height):
        return img.copy()
    wy, wx = _area_weights(h, height), _area_weights(w, width)
    rows = np.tensordot(wy, img.astype(np.float64), axes=(1, 0))          # height x w x c
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)          # height x width x c
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def fit_size(width: int, height: int, box_w: int, box_h: int) -> tuple[int, int]:
    """The size within the box that keeps the aspect ratio, rounded down; never larger than the image."""
    if width <= box_w and height <= box_h:
        return width, height
    if width * box_h >= height * box_w:
        return box_w, max(1, height * box_w // width)
    return max(1, width * box_h // height), box_h


def luma(bgr: np.ndarray) -> np.ndarray:
    """ITU-R 601 luma, rounded to 8 bits."""
    b, g, r = bgr[:, :, 0].astype(np.float64), bgr[:, :, 1], bgr[:, :, 2]
    return np.clip(np.rint(0.299 * r + 0.587 * g + 0.114 * b), 0, 255).astype(np.uint8)


def _thumbs(size: int):
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in it:
            out = []
            for path, w, h, data in zip(batch["path"], batch["width"], batch["height"], batch["data"]):
                nw, nh = fit_size(int(w), int(h), size, size)
                img = _array(int(w), int(h), data)
                res = img if (nw, nh) == (w, h) else resize_area(img, nw, nh)
                out.append((path, nw, nh, res.tobytes()))
            yield pd.DataFrame(out, columns=["path", "width", "height", "data"])
    return run


def thumbnails(images: DataFrame, size: int = 320) -> DataFrame:
    """Images shrunk to fit ``size`` x ``size`` with their aspect ratio (area average)."""
    return images.mapInPandas(_thumbs(size), IMAGE_SCHEMA)


def _flip_all(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in it:
        out = []
        for path, w, h, data in zip(batch["path"], batch["width"], batch["height"], batch["data"]):
            out.append((path, w, h, _array(int(w), int(h), data)[:, ::-1].tobytes()))
        yield pd.DataFrame(out, columns=["path", "width", "height", "data"])


def flip_horizontal(images: DataFrame) -> DataFrame:
    return images.mapInPandas(_flip_all, IMAGE_SCHEMA)


def psnr(a: np.ndarray, b: np.ndarray) -> float | None:
    mse = np.mean((a.astype(np.float64) - b.astype(np.float64)) ** 2)
    if mse == 0:
        return None
    return round(10 * math.log10(255.0 ** 2 / mse), 3)


def ssim(a: np.ndarray, b: np.ndarray, win: int = 7, k1: float = 0.01, k2: float = 0.03) -> float | None:
    """Mean structural similarity of two grey images with a ``win`` x ``win`` uniform
    window (sample covariances), over windows that lie inside the image; the data range
    is that of ``b``."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if min(x.shape) < win:
        return None
    rng = float(y.max() - y.min())
    if rng == 0:
        return None
    c1, c2 = (k1 * rng) ** 2, (k2 * rng) ** 2
    n = win * win

    def box(z: np.ndarray) -> np.ndarray:
        s = np.lib.stride_tricks.sliding_window_view(z, (win, win))
        return s.mean(axis=(2, 3))

    ux, uy = box(x), box(y)
    norm = n / (n - 1)
    vx = norm * (box(x * x) - ux * ux)
    vy = norm * (box(y * y) - uy * uy)
    vxy = norm * (box(x * y) - ux * uy)
    s = ((2 * ux * uy + c1) * (2 * vxy + c2)) / ((ux ** 2 + uy ** 2 + c1) * (vx + vy + c2))
    return round(float(s.mean()), 4)


def _quality(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in it:
        out = []
        for row in batch.itertuples(index=False):
            if (row.w1, row.h1) != (row.w2, row.h2):
                out.append((row.path, None, None))
                continue
            a, b = _array(int(row.w1), int(row.h1), row.d1), _array(int(row.w2), int(row.h2), row.d2)
            out.append((row.path, psnr(a, b), ssim(luma(a), luma(b))))
        yield pd.DataFrame(out, columns=["path", "psnr", "ssim"])


def image_quality(original: DataFrame, processed: DataFrame) -> DataFrame:
    """PSNR over all channels and SSIM of luma for each pair sharing ``path``; null when
    sizes differ (PSNR also when the images are identical)."""
    a = original.select("path", F.col("width").alias("w1"), F.col("height").alias("h1"), F.col("data").alias("d1"))
    b = processed.select(F.col("path").alias("_p"), F.col("width").alias("w2"), F.col("height").alias("h2"),
                         F.col("data").alias("d2"))
    pairs = spread(a.join(b, F.col("path") == F.col("_p")).drop("_p"), "path")
    return pairs.mapInPandas(_quality, "path string, psnr double, ssim double")


# ---------------------------------------------------------------------------
# Augmentation

def augment_draws(images: DataFrame, recipes: DataFrame, seed: int = 42, lo: int = 64, hi: int = 2048) -> DataFrame:
    """One row per (recipe, output index 1..count): a source image drawn with replacement
    by a seeded hash of (seed, recipe, index), and the clamped output size."""
    n = images.count()
    wanted = recipes.where("augment_count > 0").select(
        "recipe_id", "preset", *[F.least(F.greatest(F.col(f"out_{side}"), F.lit(lo)), F.lit(hi)).alias(side) for side in ("width", "height")],
        F.explode(F.sequence(F.lit(1), F.col("augment_count"))).alias("output_index"))
    if n == 0 and not wanted.isEmpty():
        raise ValueError("no decodable source image to augment")
    # Sources are ranked by a seeded hash of their path in bucketed slices, never in one task.
    ranked = ranked_within(images.select("path"), [], seed, n)
    draws = wanted.withColumn("_want", F.pmod(F.xxhash64(F.lit(f"augment:{seed}"), F.col("recipe_id"),
                                                         F.col("output_index").cast("int")), F.lit(max(n, 1))))
    return draws.join(ranked, F.col("_want") == F.col("_rank")).select(
        F.col("recipe_id").cast("int"), F.col("output_index").cast("int"), F.col("path").alias("source_path"),
        F.col("width").cast("int"), F.col("height").cast("int"), "preset")
