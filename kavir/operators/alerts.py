"""Fraud rules and windowed payment metrics, written once for stored logs and streams.

:mod:`kavir.streaming` applies them to each batch of a stream, together with the recent
payments that windows and pairs still need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavir.functions.geo import haversine_km
from kavir.operators.sequences import with_previous

EVIDENCE = "array<struct<transaction_id:string,timestamp:timestamp,amount:double,merchant_id:string>>"


def evidence_row(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}transaction_id").alias("transaction_id"),
        F.col(f"{prefix}timestamp").alias("timestamp"),
        F.col(f"{prefix}amount").alias("amount"),
        F.col(f"{prefix}merchant_id").alias("merchant_id"),
    )


def _window_cols(*extra: str) -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *[F.col(c) for c in extra]]


def category_insights(tx: DataFrame, length: str = "1 minute", slide: str = "20 seconds") -> DataFrame:
    """Per sliding window and category: count, mean amount and total commission."""
    return (
        tx.groupBy(F.window("timestamp", length, slide), "merchant_category")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg("amount").alias("avg_amount"),
            F.sum("commission_amount").alias("total_commission"),
        )
        .select(*_window_cols("merchant_category", "transaction_count", "avg_amount", "total_commission"))
    )


def commission_by_type(tx: DataFrame, length: str = "1 minute", slide: str = "20 seconds") -> DataFrame:
    """Per sliding window and commission type: commission total and count."""
    return (
        tx.groupBy(F.window("timestamp", length, slide), "commission_type")
        .agg(F.sum("commission_amount").alias("total_commission_by_type"), F.count(F.lit(1)).alias("transaction_count"))
        .select(*_window_cols("commission_type", "total_commission_by_type", "transaction_count"))
    )


def commission_ratio(tx: DataFrame, length: str = "1 minute", slide: str = "20 seconds") -> DataFrame:
    """Per sliding window and category: commission over amount."""
    return (
        tx.groupBy(F.window("timestamp", length, slide), "merchant_category")
        .agg(F.sum("commission_amount").alias("total_commission"), F.sum("amount").alias("total_amount"))
        .withColumn("commission_ratio", F.try_divide(F.col("total_commission"), F.col("total_amount")))
        .select(*_window_cols("merchant_category", "commission_ratio", "total_commission", "total_amount"))
    )


def merchant_window_commission(tx: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Per tumbling window and merchant: commission total and count (before ranking)."""
    return (
        tx.groupBy(F.window("timestamp", length), "merchant_id")
        .agg(F.sum("commission_amount").alias("total_commission"), F.count(F.lit(1)).alias("transaction_count"))
        .select(*_window_cols("merchant_id", "total_commission", "transaction_count"))
    )


def rank_in_window(per_merchant: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` merchants by commission in each window (ties: merchant id ascending).

    ``row_number`` over a window partition followed by a filter plans as a per-partition
    group limit, so only the leading rows of each window survive the sort.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("window_start").orderBy(F.col("total_commission").desc(), F.col("merchant_id").asc())
    return (
        per_merchant.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("window_start", "window_end", "rank", "merchant_id", "total_commission", "transaction_count")
    )


def velocity_alerts(tx: DataFrame, limit: int = 5, length: str = "2 minutes", slide: str = "30 seconds") -> DataFrame:
    """Customers with more than ``limit`` payments in a sliding window, with the rows as evidence.

    Deliveries are counted per customer and stretch of ``length`` first. A window touches two
    stretches at most, so one of them holds half of its payments. Only payments near such a stretch
    are listed and counted exactly, without repeated ones: copies share their windows.
    """
    stretch, step = F.window("timestamp", length)["start"], F.expr(f"INTERVAL {length}")
    counts = tx.groupBy("customer_id", stretch.alias("stretch")).count().filter(F.col("count") * 2 > limit)
    busy = counts.select("customer_id", F.explode(F.sequence(F.col("stretch") - step, F.col("stretch") + step, step)).alias("stretch"))
    near = tx.withColumn("stretch", stretch).join(busy, ["customer_id", "stretch"], "left_semi")
    key = ["window", "customer_id"]
    rows = near.select(F.window("timestamp", length, slide).alias("window"), "customer_id", "transaction_id", evidence_row().alias("_row"))
    once = rows.dropDuplicates([*key, "transaction_id"])
    listed = once.groupBy(*key).agg(F.count(F.lit(1)).alias("transaction_count"), F.collect_list("_row").alias("_rows"))
    return listed.filter(F.col("transaction_count") > limit).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "customer_id",
        "transaction_count",
        F.array_max(F.col("_rows.timestamp")).alias("fraud_timestamp"),
        F.array_sort(
            "_rows",
            lambda a, b: F.when(a["timestamp"] < b["timestamp"], -1)
            .when(a["timestamp"] > b["timestamp"], 1)
            .when(a["transaction_id"] < b["transaction_id"], -1)
            .when(a["transaction_id"] > b["transaction_id"], 1)
            .otherwise(0),
        ).cast(EVIDENCE).alias("transactions"),
    )


def amount_alerts(tx: DataFrame, profiles: DataFrame, factor: float = 10.0) -> DataFrame:
    """Payments above ``factor`` times the customer's profiled mean; no profile, no alert.

    A stream-static inner join: the profile table is the static side.
    """
    prof = profiles.select("customer_id", "avg_transaction_amount")
    return (
        tx.join(prof, "customer_id", "inner")
        .filter(F.col("amount") > F.lit(factor) * F.col("avg_transaction_amount"))
        .select(
            "transaction_id",
            "customer_id",
            "amount",
            "avg_transaction_amount",
            F.col("timestamp").alias("fraud_timestamp"),
            "merchant_id",
        )
    )


def geo_pairs(tx: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each located payment with its customer's previous located payment.

    Rows are split by ``(customer, time bucket)`` so a very active customer does not put
    all its rows in one task; see :func:`kavir.operators.sequences.with_previous`.
    """
    located = tx.filter(F.col("location").isNotNull()).select(
        "customer_id",
        "transaction_id",
        "timestamp",
        "amount",
        "merchant_id",
        F.col("location.lat").alias("lat"),
        F.col("location.lng").alias("lng"),
    )
    return with_previous(
        located,
        "customer_id",
        ["timestamp", "transaction_id"],
        ["amount", "merchant_id", "lat", "lng"],
        F.date_trunc("hour" if bucket == "1 hour" else "day", "timestamp"),
    ).filter(F.col("prev_transaction_id").isNotNull())


def geo_alerts(tx: DataFrame, km: float = 50.0, seconds: int = 300) -> DataFrame:
    """Consecutive payments of a customer more than ``km`` apart within ``seconds``.

    Repeated deliveries may stay in ``tx``: a copy follows its original at no distance, and both
    stand for the same previous payment.
    """
    pairs = geo_pairs(tx)
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng"))
    secs = F.floor((F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / 1_000_000).cast("long")
    return (
        pairs.withColumn("raw_distance_km", dist)
        .withColumn("distance_km", F.round("raw_distance_km", 3))
        .withColumn("seconds_apart", secs)
        .filter((F.col("raw_distance_km") > km) & (F.col("seconds_apart") <= seconds))
        .select(
            "customer_id",
            "prev_transaction_id",
            "transaction_id",
            "distance_km",
            "raw_distance_km",
            "seconds_apart",
            F.col("timestamp").alias("fraud_timestamp"),
            "prev_timestamp",
            "prev_amount",
            "prev_merchant_id",
            "amount",
            "merchant_id",
        )
    )


def _fmt_int(c: Column) -> Column:
    return F.format_string("%.0f", c)


def fraud_feed(velocity: DataFrame, geo: DataFrame, amount: DataFrame, limit: int = 5) -> DataFrame:
    """One alert layout for the three rules, with readable descriptions."""
    v = velocity.select(
        F.lit("VELOCITY_CHECK").alias("fraud_type"),
        "customer_id",
        F.format_string(
            "Customer %s made %d transactions in 2 minutes (threshold: %d)", F.col("customer_id"), F.col("transaction_count"), F.lit(limit)
        ).alias("fraud_description"),
        "fraud_timestamp",
        "transactions",
    )
    g = geo.withColumn("timestamp", F.col("fraud_timestamp")).select(
        F.lit("GEO_IMPOSSIBILITY").alias("fraud_type"),
        "customer_id",
        F.format_string("Customer %s moved %.1f km in %d seconds", F.col("customer_id"), F.col("distance_km"), F.col("seconds_apart")).alias(
            "fraud_description"
        ),
        "fraud_timestamp",
        F.array(evidence_row("prev_"), evidence_row()).cast(EVIDENCE).alias("transactions"),
    )
    a = amount.withColumn("timestamp", F.col("fraud_timestamp")).select(
        F.lit("AMOUNT_ANOMALY").alias("fraud_type"),
        "customer_id",
        F.concat(
            F.lit("Customer "),
            F.col("customer_id"),
            F.lit(" made transaction of "),
            _fmt_int(F.col("amount")),
            F.lit(" which is >1000% of their average ("),
            F.format_number(F.col("avg_transaction_amount"), 2),
            F.lit(")"),
        ).alias("fraud_description"),
        "fraud_timestamp",
        F.array(evidence_row()).cast(EVIDENCE).alias("transactions"),
    )
    return v.unionByName(g).unionByName(a)


def minute_counts(tx: DataFrame) -> DataFrame:
    """Payments per UTC minute."""
    return tx.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start")).agg(F.count(F.lit(1)).alias("payments"))


def fill_minutes(counts: DataFrame) -> DataFrame:
    """Every minute from the first to the last counted one; missing minutes are 0."""
    bounds = counts.agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    return grid.join(counts, "minute_start", "left").select(
        "minute_start", F.coalesce(F.col("payments"), F.lit(0).cast("long")).alias("payments")
    )
