"""Shared steps of the corpus operators: reading tables, staged tables, Arrow batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavir.session import work_dir
from kavir.sources import read_table


#: Folders that this process wrote.
_written: list[str] = []


def read_corpus(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A stored table, with Arrow batches small enough for long texts in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return read_table(spark, base, table)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    A table used by several later steps is then computed once, and a lost executor costs a
    read instead of a recomputation. Every call takes a new folder, which stays until
    :func:`remove_staged`, since the result that is read from it is computed later.
    """
    path = work_dir(df.sparkSession, f"llm/{name}", fresh=True)
    _written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> None:
    """Delete all tables staged by this process. Call it once the results have been written."""
    context = spark.sparkContext
    while _written:
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
