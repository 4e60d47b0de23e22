"""Validation jobs for the ingest topic: route messages, and daily error summaries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import validation as v
from kavir.session import work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result


def routed_result(spark: SparkSession, valid_path: str, error_path: str) -> DataFrame:
    """Per-message result rebuilt from the two sinks: each message is in exactly one."""
    valid = spark.read.parquet(valid_path).select(
        "message_id", "transaction_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("errors")
    )
    errors = spark.read.parquet(error_path).select(
        "message_id", "transaction_id", F.lit(False).alias("is_valid"), "errors"
    )
    return valid.unionByName(errors)


def route_messages(messages: DataFrame, out_dir: str) -> DataFrame:
    """Validate messages, write the valid table and the error log under ``out_dir``.

    The checked rows are persisted so parsing runs once for both sinks; both writes
    overwrite, so a rerun replaces the previous output.
    """
    spark = messages.sparkSession
    checked = v.check_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_result(v.valid_payments(checked), f"{out_dir}/valid")
        save_result(v.error_log(checked), f"{out_dir}/errors")
    finally:
        checked.unpersist()
    return routed_result(spark, f"{out_dir}/valid", f"{out_dir}/errors")


def validate_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    """Route every raw payment message to the valid table or the error log, with its codes."""
    return route_messages(read_table(spark, base, "payment_messages"), work_dir(spark, "validated_messages"))


def validation_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily rejected-message counts and shares per error code."""
    return v.error_summary(v.check_messages(read_table(spark, base, "payment_messages")))
