"""Temporal merchant analysis: local business hours, day bands and hourly spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.common import broadcast_if_small


def zone_cells(zones: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Index time-zone boxes by the grid cells they touch.

    One row per cell with the boxes touching it, sorted by ``zone_id``. Turning the range
    lookup into an equi-join on the cell lets the planner hash or broadcast it instead of
    comparing every payment with every box.
    """
    lat_lo = F.floor(F.col("lat_min") / cell_degrees)
    lat_hi = F.floor(F.col("lat_max") / cell_degrees)
    lng_lo = F.floor(F.col("lng_min") / cell_degrees)
    lng_hi = F.floor(F.col("lng_max") / cell_degrees)
    box = F.struct("zone_id", "tz_name", "lat_min", "lat_max", "lng_min", "lng_max")
    return (
        zones.select(
            F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"),
            lng_lo.alias("lng_lo"),
            lng_hi.alias("lng_hi"),
            box.alias("box"),
        )
        .select("cell_lat", F.explode(F.sequence("lng_lo", "lng_hi")).alias("cell_lng"), "box")
        .groupBy("cell_lat", "cell_lng")
        .agg(F.array_sort(F.collect_list("box")).alias("boxes"))
    )


def locate_zone(tx: DataFrame, zones: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Attach ``tz_name`` of the smallest-id box containing each row's location (inclusive).

    Rows with a null location or outside every box are dropped.
    """
    cells = broadcast_if_small(zone_cells(zones, cell_degrees))
    lat = F.col("location.lat")
    lng = F.col("location.lng")
    keyed = tx.withColumn("cell_lat", F.floor(lat / cell_degrees)).withColumn(
        "cell_lng", F.floor(lng / cell_degrees)
    )
    hit = F.try_element_at(
        F.filter(
            "boxes",
            lambda b: (b["lat_min"] <= lat) & (lat <= b["lat_max"]) & (b["lng_min"] <= lng) & (lng <= b["lng_max"]),
        ),
        F.lit(1),
    )
    joined = keyed.join(cells, ["cell_lat", "cell_lng"], "inner").withColumn("zone", hit)
    return joined.filter(F.col("zone").isNotNull()).withColumn("tz_name", F.col("zone.tz_name")).drop(
        "cell_lat", "cell_lng", "boxes", "zone"
    )


def business_hours_violations(tx: DataFrame, zones: DataFrame, open_hour: int = 9, close_hour: int = 17) -> DataFrame:
    """Payments whose local hour (IANA rules of the location's zone) is outside business hours."""
    located = locate_zone(tx.select("transaction_id", "merchant_id", "timestamp", "location"), zones)
    local_hour = F.hour(F.from_utc_timestamp("timestamp", F.col("tz_name")))
    return (
        located.select("transaction_id", "merchant_id", "tz_name", local_hour.cast("int").alias("local_hour"))
        .filter((F.col("local_hour") < open_hour) | (F.col("local_hour") >= close_hour))
    )


# The four six-hour bands of the day: label and first UTC hour.
DAY_BANDS = [
    ("Late Night (12AM-6AM)", 0),
    ("Morning (6AM-12PM)", 6),
    ("Afternoon (12PM-6PM)", 12),
    ("Evening (6PM-12AM)", 18),
]


def category_activity(tx: DataFrame) -> DataFrame:
    """Count, volume and mean amount per category and six-hour band of the UTC day.

    The band is computed from the hour (``floor(h / 6) * 6``), an equi-key rather than a
    range join, so the aggregate stays one partial-plus-final stage.
    """
    start = (F.floor(F.hour("timestamp") / 6) * 6).cast("int")
    label = F.lit(None).cast("string")
    for name, first in reversed(DAY_BANDS):
        label = F.when(F.col("start_hour") == first, F.lit(name)).otherwise(label)
    return (
        tx.select("merchant_category", start.alias("start_hour"), "amount")
        .groupBy("merchant_category", "start_hour")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
        )
        .withColumn("time_segment", label)
        .select("merchant_category", "time_segment", "start_hour", "transaction_count", "total_amount", "avg_amount")
    )


def transaction_spikes(tx: DataFrame, rows: int = 24, k: float = 3.0, min_avg: float = 5.0) -> DataFrame:
    """Hours where a merchant's count exceeds the mean of its previous ``rows`` hourly rows by
    ``k`` sample deviations (when that mean exceeds ``min_avg``), summarised per merchant and
    category.

    The window partitions hourly aggregates by merchant, so even a merchant holding a large
    share of payments contributes at most one row per hour and category to its partition.
    """
    hourly = (
        tx.select("merchant_id", "merchant_category", F.date_trunc("hour", "timestamp").alias("hour"))
        .groupBy("merchant_id", "merchant_category", "hour")
        .agg(F.count(F.lit(1)).alias("hourly_count"))
    )
    w = Window.partitionBy("merchant_id").orderBy("hour", "merchant_category").rowsBetween(-rows, -1)
    scored = hourly.withColumn("m", F.avg("hourly_count").over(w)).withColumn(
        "s", F.stddev_samp("hourly_count").over(w)
    )
    spikes = scored.filter(
        F.col("s").isNotNull() & (F.col("m") > min_avg) & (F.col("hourly_count") > F.col("m") + k * F.col("s"))
    )
    return spikes.groupBy("merchant_id", "merchant_category").agg(
        F.count(F.lit(1)).alias("spike_count"),
        F.max("hourly_count").alias("peak_volume"),
        F.avg("hourly_count").alias("avg_spike_volume"),
        F.max("hour").alias("last_spike_time"),
    )
