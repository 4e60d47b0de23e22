"""Writers: named results, partitioned archives, CSV exports, JSON messages, resumable appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kavir.sources.tables import read_if_stored


def save_result(df: DataFrame, path: str) -> None:
    """Replace the Parquet result at ``path`` (a rerun overwrites, never appends)."""
    df.write.mode("overwrite").parquet(path)


def stored_result(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet result at ``path`` and return it read back."""
    save_result(df, path)
    return df.sparkSession.read.parquet(path)


def count_written(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet result; answered from file footers, not a recompute."""
    return spark.read.parquet(path).count()


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun idempotent: the partitions written are
    replaced and any other partition of the archive is left alone.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set(key, before)


def write_csv(df: DataFrame, path: str) -> None:
    """A headed CSV export; array and struct columns are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        cols.append(F.to_json(field.name).alias(field.name) if name in ("array", "struct", "map") else F.col(field.name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


#: Message times keep their microseconds.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_messages(df: DataFrame) -> DataFrame:
    """One JSON message per row in a ``value`` column, nulls kept as JSON nulls."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", **_TIMES}).alias("value"))


def write_messages(df: DataFrame, path: str) -> None:
    """Write one JSON message per row as text lines (the file form of a topic)."""
    to_messages(df).write.mode("overwrite").text(path)


def read_messages(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_messages` wrote at ``path``."""
    return spark.read.text(path).select(F.from_json("value", schema, _TIMES).alias("row")).select("row.*")


def append_new(incoming: DataFrame, path: str, key: str) -> None:
    """Append only rows whose ``key`` is not stored at ``path`` yet (resume without redoing).

    The stored keys are read as one column and anti-joined, so a stop between runs
    never duplicates rows and a rerun after completion appends nothing.
    """
    spark = incoming.sparkSession
    existing = read_if_stored(spark, path)
    fresh = incoming if existing is None else incoming.join(existing.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(path)
