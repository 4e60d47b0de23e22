"""Session settings every job relies on, and the shared work folder for written state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and ANSI-safe defaults the jobs assume.

    Timestamps in the tables are UTC instants; day, hour and week boundaries are all
    computed in UTC, so the session zone must be UTC whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, the same in every process.

    ``spark.checkpoint.dir`` is used as configured. ``SparkContext.getCheckpointDir`` is
    not: Spark appends a random subfolder there for each process, so written state and
    stream checkpoints would be lost to the next one. An application that only called
    ``setCheckpointDir`` gets the folder it passed; with neither, a folder under
    ``spark.sql.warehouse.dir`` is used. Spark's own checkpoint folder is set too when unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not root:
        if current:
            return current.rstrip("/").rsplit("/", 1)[0]
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for ``name`` under the checkpoint root; ``fresh`` adds a unique suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/kavir/{name}{suffix}"


def input_tag(base: str) -> str:
    """A short name for an input folder, which keeps the stored state of inputs apart."""
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]
