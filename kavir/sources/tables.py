"""Reading the stored tables.

One Parquet table per name under a base folder. Readers never select or filter here:
callers project and filter, and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kavir.session import prepare


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``base`` (UTC session zone is set first)."""
    prepare(spark)
    return spark.read.parquet(table_path(base, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet.

    Only a missing path counts as "nothing stored"; any other read error is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
