"""Image files as rows of pixels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAMES = "name string, width int, height int, pixels array<int>"


def wide_rows(spark: SparkSession) -> SparkSession:
    """Hand rows with whole images to Python workers a few at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return spark


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image file in ``folder``: ``name, width, height, pixels``.

    ``name`` is the file name without its ending. ``pixels`` holds red, green and blue (0-255)
    of each pixel, row after row from the top; grey images repeat their value. Files are decoded
    where they are read, and those that can't be are left out.
    """
    files = wide_rows(spark).read.format("image").option("dropInvalid", True).load(folder).select("image.*")
    name = F.regexp_extract("origin", r"([^/]+?)(\.[^./]*)?$", 1)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = []
            for data, channels in zip(batch.column("data").to_pylist(), batch.column("nChannels").to_pylist()):
                stored = np.frombuffer(data, np.uint8).reshape(-1, channels)  # blue, green, red, perhaps alpha
                pixels.append(np.ascontiguousarray(stored[:, [2, 1, 0] if channels > 1 else [0, 0, 0]]).ravel().astype(np.int32))
            columns = [batch.column(c) for c in ("name", "width", "height")] + [pa.array(pixels, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["name", "width", "height", "pixels"])

    return files.select(name.alias("name"), "width", "height", "nChannels", "data").mapInArrow(decode, FRAMES)
