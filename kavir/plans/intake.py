"""The payment job from raw messages to reports: judge, keep each payment once, archive, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import validation as v
from kavir.plans.runs import batch_reports, run_reports
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result, stored_result


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the message received first, ties to the smaller ``message_id``."""
    first = F.min_by(F.struct(*valid.columns), F.struct("received_at", "message_id")).alias("m")
    return valid.groupBy("transaction_id").agg(first).select("m.*")


def take_in(messages: DataFrame, out_dir: str) -> DataFrame:
    """Write payments, error log, archive and all batch reports of ``messages`` under ``out_dir``.

    Every table is replaced whole, so a run over more messages leaves what one run over all of
    them would. Returns the written commission report of the valid payments.
    """
    spark = messages.sparkSession
    checked = stored_result(v.check_messages(messages), f"{out_dir}/checked")
    save_result(v.error_log(checked), f"{out_dir}/errors")
    valid = v.valid_payments(checked, "received_at")
    payments = stored_result(first_deliveries(valid), f"{out_dir}/payments")
    dated = payments.withColumn("partition_date", F.date_format("timestamp", "yyyyMMdd"))
    archive = dated.write.mode("overwrite").option("partitionOverwriteMode", "static")
    archive.partitionBy("partition_date").parquet(f"{out_dir}/archive")
    save_result(run_reports(spark, payments, batch_reports(), f"{out_dir}/results"), f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/results/commission_efficiency")


def payment_intake_run(spark: SparkSession, base: str) -> DataFrame:
    """Commission totals per merchant category, from the raw payment messages alone."""
    return take_in(read_table(spark, base, "payment_messages"), work_dir(spark, f"intake/{input_tag(base)}"))
