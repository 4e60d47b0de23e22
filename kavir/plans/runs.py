"""Scheduled batch jobs: each reads the log once, writes named results, returns a manifest.

The deduplicated log is written once as a staging table under the checkpoint root and
every report reads that table, so the raw log is scanned and shuffled once per run and
the lineage of all reports is cut at a durable table an executor loss cannot take away.
Each report is written once (overwrite) and its row count comes from the written files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import history, payments as pay, temporal
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.sources.sinks import count_written, save_result, stored_result, write_partitioned

# Columns the reports read; the staging table keeps only these.
REPORT_COLUMNS = [
    "transaction_id",
    "timestamp",
    "customer_id",
    "merchant_id",
    "merchant_category",
    "status",
    "commission_type",
    "commission_amount",
    "amount",
    "customer_type",
    "location",
]

Report = Callable[[DataFrame], DataFrame]

#: Reports made from another written report instead of the log.
DERIVED: dict[str, tuple[str, Report]] = {
    "peak_times": ("temporal_patterns", pay.peak_times),
    "optimal_commission_types": ("commission_profitability", pay.optimal_commission_types),
}


def results_dir(spark: SparkSession, base: str) -> str:
    """Where the results of one input folder are written; those of other inputs stay apart."""
    return work_dir(spark, f"results/{input_tag(base)}")


def stage_deduped(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Write the deduplicated log once and return it read back from storage."""
    payments = read_table(spark, base, "payments").select(*REPORT_COLUMNS)
    return stored_result(pay.dedupe_payments(payments), work_dir(spark, f"staging/{name}/{input_tag(base)}"))


def store_profiles(spark: SparkSession, base: str, written: str) -> None:
    """Replace the input's stored customer profiles with those written at ``written``."""
    save_result(spark.read.parquet(written), work_dir(spark, f"customer_profiles/{input_tag(base)}"))


def run_reports(spark: SparkSession, tx: DataFrame, reports: dict[str, Report | None], out_dir: str, prefix: str = "") -> DataFrame:
    """Write each report under ``out_dir/<prefix><name>`` and return ``(result, rows)``.

    A report without a function is in ``DERIVED`` and follows the one it is made from.
    """
    manifest = []
    for name, report in reports.items():
        path = f"{out_dir}/{prefix}{name}"
        if report is None:
            source, derive = DERIVED[name]
            save_result(derive(spark.read.parquet(f"{out_dir}/{prefix}{source}")), path)
        else:
            save_result(report(tx), path)
        manifest.append((name, count_written(spark, path)))
    return spark.createDataFrame(manifest, "result string, rows bigint")


def pattern_reports() -> dict[str, Report | None]:
    return {
        "temporal_patterns": pay.temporal_patterns,
        "peak_times": None,
        "customer_segments": pay.customer_segments,
        "merchant_comparison": pay.merchant_comparison,
        "time_of_day_analysis": pay.time_of_day_analysis,
        "spending_trends": pay.spending_trends,
    }


def history_reports() -> dict[str, Report]:
    return {
        "daily_merchant_summary": history.daily_merchant_summary,
        "weekly_customer_segments": history.weekly_customer_segments,
        "monthly_commissions": history.monthly_commissions,
        "customer_profiles_build": history.customer_profiles,
    }


def commission_reports() -> dict[str, Report | None]:
    return {
        "commission_efficiency": pay.commission_efficiency,
        "commission_profitability": pay.commission_profitability,
        "optimal_commission_types": None,
    }


def batch_reports() -> dict[str, Report | None]:
    return {**commission_reports(), **pattern_reports(), **history_reports()}


def pattern_report_run(spark: SparkSession, base: str) -> DataFrame:
    """The transaction-pattern job: six pattern reports written as named results."""
    return run_reports(spark, stage_deduped(spark, base, "patterns"), pattern_reports(), results_dir(spark, base))


def batch_report_run(spark: SparkSession, base: str) -> DataFrame:
    """All thirteen batch payment reports over one scan of the log.

    The customer profiles also replace the stored ones.
    """
    tx = stage_deduped(spark, base, "batch")
    manifest = run_reports(spark, tx, batch_reports(), results_dir(spark, base))
    store_profiles(spark, base, f"{results_dir(spark, base)}/customer_profiles_build")
    return manifest


def archive(payments: DataFrame, path: str) -> DataFrame:
    """Archive raw rows (copies included) partitioned by UTC event date ``yyyyMMdd``.

    Returns rows per partition written, counted from the same input.
    """
    dated = payments.withColumn("partition_date", F.date_format("timestamp", "yyyyMMdd"))
    write_partitioned(dated, path, "partition_date")
    return dated.groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))


def archive_payments(spark: SparkSession, base: str) -> DataFrame:
    """Archive the raw payment log partitioned by event date; rows per partition."""
    return archive(read_table(spark, base, "payments"), work_dir(spark, f"archive/payments/{input_tag(base)}"))


def history_aggregation_run(spark: SparkSession, base: str) -> DataFrame:
    """The history job: archive the log, then the daily, weekly, monthly and profile tables."""
    archived = archive_payments(spark, base).agg(F.sum("rows").alias("rows")).select(
        F.lit("archive_payments").alias("result"), F.col("rows").cast("bigint")
    )
    tx = stage_deduped(spark, base, "history")
    manifest = run_reports(spark, tx, history_reports(), results_dir(spark, base), prefix="history_")
    store_profiles(spark, base, f"{results_dir(spark, base)}/history_customer_profiles_build")
    return archived.unionByName(manifest)


def merchant_activity_run(spark: SparkSession, base: str) -> DataFrame:
    """The temporal job: business-hours violations, band activity and spike summary."""
    tx = stage_deduped(spark, base, "merchant_activity")
    zones = read_table(spark, base, "tz_boxes")
    reports = {
        "business_hours_violations": lambda t: temporal.business_hours_violations(t, zones),
        "category_activity": temporal.category_activity,
        "transaction_spikes": temporal.transaction_spikes,
    }
    return run_reports(spark, tx, reports, results_dir(spark, base))
