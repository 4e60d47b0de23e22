"""Jobs over stored match frames: loading image files, pixel features, finding the players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import frames as fr
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.sources.images import read_images, wide_rows
from kavir.sources.sinks import stored_result


def load_annotated_frames(spark: SparkSession, folder: str, annotations: DataFrame) -> DataFrame:
    """Frames of the image files in ``folder``, each named by its ``image_id``, with their annotations.

    Damaged files are skipped. Annotations of images that aren't in the folder are left out.
    """
    images = read_images(spark, folder).withColumn("image_id", F.col("name").try_cast("long"))
    frames = images.filter("image_id is not null").select("image_id", "width", "height", "pixels")
    return fr.with_annotations(frames, annotations)


def pixel_features(spark: SparkSession, base: str) -> DataFrame:
    """Colour, position, texture and edge features of every pixel of every readable frame."""
    return fr.pixel_features(read_table(wide_rows(spark), base, "images"))


def player_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Players of every readable frame, measured against the drawn polygons.

    Each frame's player mask is stored under ``player_masks``.
    """
    images = read_table(wide_rows(spark), base, "images")
    found = fr.segment_players(fr.with_annotations(images, read_table(spark, base, "image_annotations")))
    return stored_result(found, work_dir(spark, f"player_masks/{input_tag(base)}")).drop("width", "height", "mask")
