"""History aggregates of the payment log: daily, weekly and monthly tables, profiles, series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavir.operators.payments import DEFAULT_AS_OF


def daily_merchant_summary(tx: DataFrame) -> DataFrame:
    """Count, volume and mean amount per UTC date (``yyyy-MM-dd``), merchant and category."""
    return (
        tx.select(
            F.date_format("timestamp", "yyyy-MM-dd").alias("date"),
            "merchant_id",
            "merchant_category",
            "amount",
        )
        .groupBy("date", "merchant_id", "merchant_category")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("daily_volume"),
            F.avg("amount").alias("avg_transaction_amount"),
        )
    )


def weekly_customer_segments(tx: DataFrame) -> DataFrame:
    """Exact distinct customers and volume per ISO week-year, ISO week and customer type.

    The ISO week-numbering year is used with the ISO week, so 2024-12-30 is 2025 week 1.
    """
    keyed = tx.select(
        F.expr("extract(YEAROFWEEK FROM timestamp)").cast("int").alias("year"),
        F.weekofyear("timestamp").cast("int").alias("week_num"),
        "customer_type",
        "customer_id",
        "amount",
    )
    return (
        keyed.groupBy("year", "week_num", "customer_type")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("weekly_volume"),
        )
        .withColumn("week_label", F.concat_ws("-", F.col("year").cast("string"), F.col("week_num").cast("string")))
    )


def monthly_commissions(tx: DataFrame) -> DataFrame:
    """Commission sum, mean and commission-to-amount ratio per ``yyyy-MM`` and category."""
    return (
        tx.select(F.date_format("timestamp", "yyyy-MM").alias("month"), "merchant_category", "commission_amount", "amount")
        .groupBy("month", "merchant_category")
        .agg(
            F.sum("commission_amount").alias("total_commission"),
            F.avg("commission_amount").alias("avg_commission"),
            F.try_divide(F.sum("commission_amount"), F.sum("amount")).alias("commission_ratio"),
        )
    )


def customer_profiles(tx: DataFrame) -> DataFrame:
    """Spending profile per customer: mean, sample deviation, count, extremes, first type.

    The customer type is the one on the earliest row by ``(timestamp, transaction_id)``,
    a deterministic choice where the stored type varies between rows.
    """
    return tx.groupBy("customer_id").agg(
        F.avg("amount").alias("avg_transaction_amount"),
        F.stddev_samp("amount").alias("stddev_transaction_amount"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.max("amount").alias("max_transaction_amount"),
        F.min("amount").alias("min_transaction_amount"),
        F.min_by("customer_type", F.struct("timestamp", "transaction_id")).alias("customer_type"),
    )


def retain_recent(tx: DataFrame, as_of: datetime = DEFAULT_AS_OF, ttl: timedelta = timedelta(hours=24)) -> DataFrame:
    """Rows strictly newer than ``as_of - ttl`` (later rows are kept too), as a TTL index keeps."""
    cutoff = F.lit(as_of - ttl).cast("timestamp")
    return tx.filter(F.col("timestamp") > cutoff).select(
        "transaction_id", "timestamp", "customer_id", "merchant_id", "amount"
    )


SPANS = {"24h": timedelta(hours=24), "7d": timedelta(days=7), "30d": timedelta(days=30)}
DEFAULT_SPAN_AS_OF = DEFAULT_AS_OF


def span_filter(as_of: datetime, span: str) -> Column:
    """``as_of - span <= timestamp <= as_of`` (unknown spans mean 7 days)."""
    length = SPANS.get(span, SPANS["7d"])
    return (F.col("timestamp") >= F.lit(as_of - length).cast("timestamp")) & (
        F.col("timestamp") <= F.lit(as_of).cast("timestamp")
    )


def _filled(counts: DataFrame, unit: str, step: str, granularity: str) -> DataFrame:
    """Left-join bucket counts to every bucket between the first and the last one.

    The bucket list comes from ``sequence`` over one aggregate row; its length is bounded
    by the span (at most 30 x 24 hours), so broadcasting it is safe.
    """
    bounds = counts.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    grid = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {step}"))).alias("bucket_start")
    )
    return (
        F.broadcast(grid)
        .join(counts, "bucket_start", "left")
        .select(
            F.lit(granularity).alias("granularity"),
            "bucket_start",
            F.col("total_amount") if unit == "hour" else F.lit(None).cast("double").alias("total_amount"),
            F.coalesce(F.col("transaction_count"), F.lit(0).cast("long")).alias("transaction_count"),
        )
    )


def volume_series(tx: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: str = "7d") -> DataFrame:
    """Hourly totals and counts over ``[as_of - span, as_of]``; daily counts for 7d and 30d.

    Empty buckets between the first and the last populated one are zero. The range filter
    is on the raw ``timestamp`` column, so it reaches the Parquet scan.
    """
    length = SPANS.get(span, SPANS["7d"])
    rows = tx.filter(span_filter(as_of, span)).select("timestamp", "amount")
    hourly = rows.groupBy(F.date_trunc("hour", "timestamp").alias("bucket_start")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")
    )
    out = _filled(hourly, "hour", "HOUR", "hour")
    if length > timedelta(hours=24):
        daily = rows.groupBy(F.date_trunc("day", "timestamp").alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("transaction_count")
        )
        out = out.unionByName(_filled(daily, "day", "DAY", "day"))
    return out
