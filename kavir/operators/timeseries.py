"""Daily series features: calendar and periodic terms, lagged statistics, direction labels.

A daily series is ordered once with :func:`kavir.operators.ordering.positions`; rolling
frames, leads and lookback sequences are evaluated block-wise by
:func:`kavir.operators.ordering.trailing`, never in a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavir.operators.ordering import positions, trailing


def calendar_features(date: Column) -> dict[str, Column]:
    """Weekday (Monday 0), day of year, ISO week, quarter and weekend flag."""
    wd = F.weekday(date)
    return {
        "weekday": wd.cast("int"),
        "day_of_year": F.dayofyear(date).cast("int"),
        "iso_week": F.weekofyear(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "is_weekend": wd >= 5,
    }


def periodic_features(date: Column, harmonics: int = 2) -> dict[str, Column]:
    """Sine and cosine of month/12, weekday/7 and k x day-of-year/365.25 (k = 1..harmonics)."""
    two_pi = 2 * math.pi
    month, wd, doy = F.month(date), F.weekday(date), F.dayofyear(date)
    out = {
        "month_sin": F.sin(two_pi * month / 12),
        "month_cos": F.cos(two_pi * month / 12),
        "weekday_sin": F.sin(two_pi * wd / 7),
        "weekday_cos": F.cos(two_pi * wd / 7),
    }
    for k in range(1, harmonics + 1):
        out[f"doy_sin_{k}"] = F.sin(two_pi * k * doy / 365.25)
        out[f"doy_cos_{k}"] = F.cos(two_pi * k * doy / 365.25)
    return out


def lagged_stats(series: DataFrame, value: str, windows=(3, 7, 14), order: str = "date") -> DataFrame:
    """Mean and sample deviation of the previous n rows (not the row itself); null until n exist."""
    ordered = positions(series, [order], "_pos")
    widest = max(windows)

    def cols(_, o):
        out = {}
        for n in windows:
            frame = o.rowsBetween(-n, -1)
            full = F.count(F.col(value)).over(frame) == n
            out[f"lag_mean_{n}"] = F.when(full, F.avg(value).over(frame))
            out[f"lag_sd_{n}"] = F.when(full, F.stddev_samp(value).over(frame))
        return out

    return trailing(ordered, "_pos", widest, 0, cols).drop("_pos")


def direction_labels(prices: DataFrame, horizon: int = 3, lookback: int = 30, order: str = "date") -> DataFrame:
    """Up (1) if the close ``horizon`` rows ahead is higher, 0 if not, null at the end; with the
    previous ``lookback`` rows' ``[close, volume]`` pairs, oldest first. Rows without a full
    lookback are dropped."""
    ordered = positions(prices, [order], "_pos")

    def cols(_, o):
        ahead = F.lead("close", horizon).over(o)
        back = o.rowsBetween(-lookback, -1)
        return {
            "label": F.when(ahead.isNull(), F.lit(None).cast("int")).otherwise((ahead > F.col("close")).cast("int")),
            "sequence": F.collect_list(F.array(F.col("close").cast("double"), F.col("volume").cast("double"))).over(back),
        }

    out = trailing(ordered, "_pos", lookback, horizon, cols)
    return out.filter(F.size("sequence") == lookback).drop("_pos")


def chronological_split(df: DataFrame, order: str = "date", shares=(0.7, 0.15, 0.15)) -> DataFrame:
    """``split``: the last ``ceil(test x n)`` rows are test, the ``ceil(validation x n)`` before
    them validation, the rest train (no shuffling)."""
    n = df.count()
    n_test = math.ceil(shares[2] * n)
    n_val = math.ceil(shares[1] * n)
    ordered = positions(df, [order], "_pos")
    first_test = n - n_test
    first_val = first_test - n_val
    split = (
        F.when(F.col("_pos") >= first_test, "test").when(F.col("_pos") >= first_val, "validation").otherwise("train")
    )
    return ordered.withColumn("split", split).drop("_pos")
