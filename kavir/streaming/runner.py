"""Running streaming queries over stored tables, with idempotent sinks and restarts.

Sinks are ``foreachBatch`` writers that overwrite ``<sink>/batch_id=<n>``: a batch replayed
after a failure or restart replaces its own output, so every row lands exactly once. The
checkpoint of each query lives under the shared checkpoint root and is keyed by the
source folder, so a rerun over the same input resumes and a new input starts fresh.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kavir.session import input_tag, prepare, work_dir


def stream_table(spark: SparkSession, base: str, name: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` stored under ``base`` in file order.

    The table is ``<name>.parquet``, one file or a folder of part files; with ``glob``, the
    files under ``base`` that match it. The schema is read once; ``max_files`` bounds files
    per batch.
    """
    prepare(spark)
    max_files = max_files or int(spark.conf.get("kavir.stream.maxFilesPerTrigger", "0") or 0)
    # A stream takes a single file only through a pattern, so the name is one with one choice.
    path = base if glob else f"{base.rstrip('/')}/{{{name}}}.parquet"
    options = {"pathGlobFilter": glob} if glob else {}
    schema = spark.read.options(**options).parquet(path).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_dir(spark: SparkSession, name: str, base: str) -> str:
    """Folder holding the sink and checkpoint of query ``name`` over source ``base``."""
    return work_dir(spark, f"streams/{name}/{input_tag(base)}")


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function that overwrites ``path/batch_id=<n>`` with the batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        if fmt == "json":
            df.write.mode("overwrite").text(target)
        else:
            df.write.mode("overwrite").parquet(target)

    return write


def run_available(stream: DataFrame, writer, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Process everything available now (in as many batches as the source yields), then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


class Closing(NamedTuple):
    """A ``rule`` over stored rows with a ``timestamp``, whose results a stream writes to ``sink``.

    A result whose time ``ends`` is t depends only on rows from t - ``reach`` to t. Rows more than
    ``delay`` behind the latest one may be left out.
    """

    rule: Callable[[DataFrame], DataFrame]
    ends: str
    delay: timedelta
    reach: timedelta
    sink: str


def run_closing(
    stream: DataFrame, results: Mapping[str, Closing], folder: str, shared: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> dict[str, DataFrame]:
    """All rows of each of the ``results`` over the stream, each written once no timely row can change it.

    A batch is computed together with the recent rows kept from the batch before, and keeps those that
    later results need. So a long log is shuffled and spilled like any table, and only its last minutes
    are held between batches. Results still open after the last batch come from the rows it kept.
    All rules get the rows as ``shared`` returns them, which several rules compute only once for a batch.
    """
    recent = f"{folder}/recent"

    def latest(rows: DataFrame) -> Column:
        """The time of the latest row (null without rows)."""
        return F.timestamp_micros(F.lit(rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]).cast("long"))

    def step(df: DataFrame, batch_id: int) -> None:
        kept = read_sink(df.sparkSession, f"{recent}/batch_id={batch_id - 1}", stream.schema)
        rows, before = kept.unionByName(df), latest(kept)
        now = latest(rows)
        ready = shared(rows).persist() if len(results) > 1 else shared(rows)
        try:
            for rule, ends, delay, _, sink in results.values():
                start, end = before - F.lit(delay), now - F.lit(delay)
                done = (F.col(ends) < end) & F.coalesce(F.col(ends) >= start, F.lit(True))
                batch_writer(sink)(rule(ready).filter(done), batch_id)
        finally:
            if len(results) > 1:
                ready.unpersist()
        needed = max(result.delay + result.reach for result in results.values())
        batch_writer(recent)(rows.filter(F.col("timestamp") >= now - F.lit(needed)), batch_id)

    run_available(stream, step, f"{folder}/offsets")
    stored = read_sink(stream.sparkSession, recent, stream.schema, "batch_id")
    last = stored.agg(F.max("batch_id")).first()[0]
    rows = stored.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")
    now, found = latest(rows), {}
    for name, (rule, ends, delay, _, sink) in results.items():
        still_open = rule(shared(rows)).filter(F.col(ends) >= now - F.lit(delay))
        found[name] = read_sink(stream.sparkSession, sink, still_open.schema).unionByName(still_open)
    return found


def read_sink(spark: SparkSession, path: str, schema: StructType, *keep: str) -> DataFrame:
    """Rows written by a batch sink (``batch_id`` only if kept), or an empty frame."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(path).select(*schema.names, *keep)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full).select(*schema.names, *keep)
