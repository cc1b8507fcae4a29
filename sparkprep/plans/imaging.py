"""Jobs over stored image files (``image_blobs``) and step recipes (``image_recipes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import images
from ..session import reliable_checkpoint
from ..sources.tables import read_named


def blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "image_blobs")


def recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "image_recipes")


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, size, decodability, dimensions and colour mode of every image file."""
    return images.image_catalog(blobs(spark, data_dir))


def image_thumbnails(spark: SparkSession, data_dir: str, size: int = 320) -> DataFrame:
    """Every decodable image shrunk to fit ``size`` x ``size``."""
    return images.thumbnails(images.decoded_images(blobs(spark, data_dir)), size)


def image_quality_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSNR and SSIM of each thumbnail against its horizontally flipped version."""
    thumbs = reliable_checkpoint(image_thumbnails(spark, data_dir))
    return images.image_quality(thumbs, images.flip_horizontal(thumbs))


def augment_draw_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Which source image each augmented output uses, and the output size."""
    cat = images.image_catalog(blobs(spark, data_dir)).where("decodable").select("path")
    return images.augment_draws(cat, recipes(spark, data_dir), seed).drop("preset")
