"""Text files whose records span lines: quoted CSV and JSON arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str], missing: Sequence[str] = ("", "N/A")) -> DataFrame:
    """Rows of headed CSV files, every column as text.

    Quoted cells may hold commas, line breaks, backslashes and doubled quotes; text is kept exactly.
    A cell that equals one of ``missing`` is null. A file is read by one task, so large exports
    should come in several files.
    """
    rows = (
        spark.read.schema(", ".join(f"`{c}` string" for c in columns))
        .options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n", mode="FAILFAST")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    return rows.select(*(F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in columns))


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One row per element of files that each hold one JSON array, with or without a byte-order mark."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)
