"""The real-time payment jobs: windowed metrics, fraud rules and message validation.

Each job streams the stored table in file order until it has caught up
(``availableNow``), writing through an idempotent batch sink with a checkpoint, so it
can be stopped and restarted at any point. A window or alert is written once, when no
timely payment can change it any more. When a bounded run ends, those still open are
answered from the payments kept for them, so the returned table is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import alerts
from kavir.operators import validation as v
from kavir.operators.payments import dedupe_payments
from kavir.plans.validation import routed_result
from kavir.sources import read_table
from kavir.sources.sinks import read_messages, write_messages
from kavir.streaming.runner import Closing, batch_writer, read_sink, run_available, run_closing, stream_dir, stream_table

#: The columns that each kind of job reads; the others stay in the files.
METRIC_COLUMNS = ["transaction_id", "timestamp", "merchant_id", "merchant_category", "commission_type", "amount", "commission_amount"]
RULE_COLUMNS = ["transaction_id", "timestamp", "customer_id", "merchant_id", "amount"]


class Metric(NamedTuple):
    """A windowed metric of payments without repeated deliveries; ``span`` is the length of its windows."""

    compute: Callable[[DataFrame], DataFrame]
    delay: timedelta
    span: timedelta


def top_commission_merchants(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the most commission in each 5-minute window."""
    return alerts.rank_in_window(alerts.merchant_window_commission(tx), n)


METRICS = {
    "category_insights": Metric(alerts.category_insights, timedelta(minutes=2), timedelta(minutes=1)),
    "commission_by_type": Metric(alerts.commission_by_type, timedelta(minutes=2), timedelta(minutes=1)),
    "commission_ratio": Metric(alerts.commission_ratio, timedelta(minutes=2), timedelta(minutes=1)),
    "top_commission_merchants": Metric(top_commission_merchants, timedelta(minutes=10), timedelta(minutes=5)),
}


def windowed_metrics(
    spark: SparkSession, base: str, name: str, metrics: Mapping[str, Metric], glob: str | None = None
) -> dict[str, DataFrame]:
    """Run ``metrics`` as the one stream ``name`` over the payments and return their full results.

    The payments are read, and repeated deliveries dropped, once for all of them.
    """
    folder = stream_dir(spark, name, base + (glob or ""))
    results = {
        key: Closing(metric.compute, "window_end", metric.delay, metric.span, f"{folder}/closed/{key}")
        for key, metric in metrics.items()
    }
    src = stream_table(spark, base, "payments", glob=glob).select(*METRIC_COLUMNS)
    return run_closing(src, results, folder, lambda tx: dedupe_payments(tx).drop("transaction_id"))


def _metric_stream(spark: SparkSession, base: str, name: str, glob: str | None) -> DataFrame:
    return windowed_metrics(spark, base, name, {name: METRICS[name]}, glob)[name]


def category_insights_stream(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Per-category count, mean amount and commission in 1-minute windows sliding 20 s."""
    return _metric_stream(spark, base, "category_insights", glob)


def commission_by_type_stream(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Commission total and count per commission type in 1-minute windows sliding 20 s."""
    return _metric_stream(spark, base, "commission_by_type", glob)


def commission_ratio_stream(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Commission-to-amount ratio per category in 1-minute windows sliding 20 s."""
    return _metric_stream(spark, base, "commission_ratio", glob)


def top_commission_merchants_stream(spark: SparkSession, base: str, glob: str | None = None, n: int = 10) -> DataFrame:
    """The ten merchants with the most commission in each 5-minute window."""
    name = "top_commission_merchants"
    metric = METRICS[name]._replace(compute=lambda tx: top_commission_merchants(tx, n))
    return windowed_metrics(spark, base, name, {name: metric}, glob)[name]


def _rule_stream(spark: SparkSession, base: str, name: str, glob: str | None, columns: list[str], *closing) -> DataFrame:
    """The alerts of one fraud rule, which gets repeated deliveries too, over the payment stream."""
    folder = stream_dir(spark, name, base + (glob or ""))
    src = stream_table(spark, base, "payments", glob=glob).select(*columns)
    return run_closing(src, {name: Closing(*closing, f"{folder}/closed")}, folder)[name]


def velocity_alerts_stream(spark: SparkSession, base: str, glob: str | None = None, limit: int = 5) -> DataFrame:
    """Customers with more than five payments in a 2-minute window sliding 30 s."""
    return _rule_stream(
        spark, base, "velocity_alerts", glob, RULE_COLUMNS,
        lambda tx: alerts.velocity_alerts(tx, limit), "window_end", timedelta(minutes=2), timedelta(minutes=2),
    )


def amount_alerts_stream(spark: SparkSession, base: str, glob: str | None = None, factor: float = 10.0) -> DataFrame:
    """Payments above ten times the customer's profiled mean (stream-static join).

    The rule needs no state, so a row is never too late; repeated deliveries are dropped
    when the sink is read.
    """
    folder = stream_dir(spark, "amount_alerts", base + (glob or ""))
    profiles = read_table(spark, base, "customer_profiles")
    stream = alerts.amount_alerts(stream_table(spark, base, "payments", glob=glob), profiles, factor)
    run_available(stream, batch_writer(f"{folder}/sink"), f"{folder}/checkpoint")
    emitted = read_sink(spark, f"{folder}/sink", stream.schema)
    return emitted.dropDuplicates(["transaction_id"])


def geo_alerts_stream(
    spark: SparkSession, base: str, glob: str | None = None, km: float = 50.0, seconds: int = 300
) -> DataFrame:
    """Consecutive payments of a customer over ``km`` apart within ``seconds``.

    A customer's payments are kept between batches until no later one can form an alert with them.
    """
    return _rule_stream(
        spark, base, "geo_alerts", glob, [*RULE_COLUMNS, "location"],
        lambda tx: alerts.geo_alerts(tx, km, seconds), "fraud_timestamp", timedelta(minutes=5),
        timedelta(seconds=seconds + 1),  # the seconds between two payments are rounded down
    )


def fraud_alert_stream(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """One alert feed of the three rules; each rule runs as its own query and checkpoint.

    The feed is written as one JSON message per alert, from the rules' own sinks: a restart
    replaces it, so no alert is lost or repeated.
    """
    velocity = velocity_alerts_stream(spark, base, glob)
    geo = geo_alerts_stream(spark, base, glob)
    amount = amount_alerts_stream(spark, base, glob)
    feed = alerts.fraud_feed(velocity, geo.withColumn("distance_km", F.col("raw_distance_km")), amount)
    sink = f"{stream_dir(spark, 'fraud_alerts', base + (glob or ''))}/messages"
    write_messages(feed, sink)
    return read_messages(spark, sink, feed.schema)


def live_volume(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Payments per minute, however late they arrive; empty minutes are filled in.

    The stream stores each delivery's id and time. Repeated deliveries are dropped and
    minutes counted when the sink is read, so no state can expire.
    """
    folder = stream_dir(spark, "live_volume", base + (glob or ""))
    stream = stream_table(spark, base, "payments", glob=glob).select("transaction_id", "timestamp")
    run_available(stream, batch_writer(f"{folder}/sink"), f"{folder}/checkpoint")
    deliveries = read_sink(spark, f"{folder}/sink", stream.schema)
    return alerts.fill_minutes(alerts.minute_counts(deliveries.dropDuplicates(["transaction_id"])))


def validate_payment_stream(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """Validate the ingest topic continuously into a valid sink and an error sink."""
    folder = stream_dir(spark, "validate_payment_stream", base + (glob or ""))
    src = stream_table(spark, base, "payment_messages", glob=glob)
    valid_sink, error_sink = f"{folder}/valid", f"{folder}/errors"

    def route(df: DataFrame, batch_id: int) -> None:
        checked = v.check_messages(df).persist()
        try:
            v.valid_payments(checked).write.mode("overwrite").parquet(f"{valid_sink}/batch_id={batch_id}")
            v.error_log(checked).write.mode("overwrite").parquet(f"{error_sink}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    run_available(src, route, f"{folder}/checkpoint")
    return routed_result(spark, valid_sink, error_sink)


def payment_stream_app(spark: SparkSession, base: str, glob: str | None = None) -> DataFrame:
    """The whole real-time job: fraud rules and windowed metrics into their sinks.

    Returns one row per sink with its row count after the run.
    """
    results = {"fraud_alerts": fraud_alert_stream(spark, base, glob)}
    results |= windowed_metrics(spark, base, "windowed_metrics", METRICS, glob)
    rows = [(name, df.count()) for name, df in results.items()]
    return spark.createDataFrame(rows, "sink string, rows bigint")


def velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Velocity alerts of the payment stream, as the alert table."""
    return velocity_alerts_stream(spark, base)


def geo_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Impossible-journey alerts of the payment stream, as the alert table."""
    return geo_alerts_stream(spark, base).select(
        "customer_id", "prev_transaction_id", "transaction_id", "distance_km", "seconds_apart", "fraud_timestamp"
    )


def amount_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Amount-anomaly alerts of the payment stream, as the alert table."""
    return amount_alerts_stream(spark, base).select(
        "transaction_id", "customer_id", "amount", "avg_transaction_amount", "fraud_timestamp"
    )
