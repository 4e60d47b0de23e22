"""Payment report jobs over a folder of stored tables.

Each job reads ``payments`` from ``base``, removes redelivered copies once and returns one
report. The ``*_SQL`` constants state the same reports in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavir.operators import history, payments as pay, temporal
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.sources.sinks import stored_result

# Deduplicated payment log with a UTC wall-clock timestamp, shared by the DuckDB statements.
DEDUPED_PAYMENTS_SQL = """
tx AS (
  SELECT * EXCLUDE ("timestamp"), "timestamp" AS ts_tz, timezone('UTC', "timestamp") AS ts
  FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
)"""


def deduped(spark: SparkSession, base: str) -> DataFrame:
    return pay.dedupe_payments(read_table(spark, base, "payments"))


def dedupe_payments(spark: SparkSession, base: str) -> DataFrame:
    """The payment log with each transaction once, every column as stored."""
    return deduped(spark, base)


DEDUPE_PAYMENTS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT transaction_id, ts_tz AS "timestamp", customer_id, merchant_id, merchant_category, payment_method,
       amount, location, device_info, status, commission_type, commission_amount, vat_amount, total_amount,
       customer_type, risk_level, failure_reason, received_at
FROM tx
"""


def commission_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Which merchant categories earn the most commission."""
    return pay.commission_efficiency(deduped(spark, base))


COMMISSION_EFFICIENCY_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT merchant_category, sum(commission_amount) AS total_commissions, avg(commission_amount) AS avg_commission,
       sum(commission_amount) / sum(amount) AS commission_ratio, count(*) AS transaction_count
FROM tx GROUP BY merchant_category
"""


def commission_profitability(spark: SparkSession, base: str) -> DataFrame:
    """Net commission profit per category and commission type at a 1% processing cost."""
    return pay.commission_profitability(deduped(spark, base))


COMMISSION_PROFITABILITY_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT merchant_category, commission_type, avg(commission_amount) AS avg_commission,
       sum(commission_amount) - 0.01 * sum(amount) AS net_profit, count(*) AS transaction_count
FROM tx GROUP BY merchant_category, commission_type
"""


def optimal_commission_types(spark: SparkSession, base: str) -> DataFrame:
    """Per category, the most profitable commission type."""
    return pay.optimal_commission_types(pay.commission_profitability(deduped(spark, base)))


OPTIMAL_COMMISSION_TYPES_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
p AS (SELECT merchant_category, commission_type, sum(commission_amount) - 0.01 * sum(amount) AS net_profit
      FROM tx GROUP BY merchant_category, commission_type)
SELECT merchant_category, commission_type AS optimal_commission_type, net_profit AS estimated_profit
FROM p QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY net_profit DESC, commission_type) = 1
"""


def temporal_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Payment counts and volume by weekday, hour, day part and category."""
    return pay.temporal_patterns(deduped(spark, base))


DAY_PART_SQL = """CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(ts) BETWEEN 12 AND 17 THEN 'afternoon' ELSE 'evening/night' END"""

TEMPORAL_PATTERNS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       {DAY_PART_SQL} AS day_part, merchant_category,
       count(*) AS transaction_count, sum(amount) AS total_volume, avg(amount) AS avg_amount
FROM tx GROUP BY ALL
"""


def peak_times(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest weekday-hour-category cells."""
    return pay.peak_times(pay.temporal_patterns(deduped(spark, base)))


PEAK_TIMES_SQL = f"""
WITH p AS ({TEMPORAL_PATTERNS_SQL})
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, day_of_week, hour, merchant_category) AS INTEGER) AS rank,
       day_of_week, hour, day_part, merchant_category, transaction_count, total_volume, avg_amount
FROM p ORDER BY rank LIMIT 10
"""


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Customers segmented by frequency, spend and recency at 2026-03-29."""
    return pay.customer_segments(deduped(spark, base))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
c AS (SELECT customer_id, count(*) AS transaction_frequency, sum(amount) AS total_spent,
             avg(amount) AS avg_transaction_size,
             CAST(DATE '2026-03-29' - CAST(max(ts) AS DATE) AS INTEGER) AS days_since_last_purchase
      FROM tx GROUP BY customer_id)
SELECT *, CASE WHEN transaction_frequency > 50 THEN 'High Frequency'
               WHEN total_spent > 5000000 THEN 'High Value'
               WHEN days_since_last_purchase < 7 THEN 'Active' ELSE 'Standard' END AS segment
FROM c
"""


def merchant_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Categories compared by count, volume, mean size and approval rate."""
    return pay.merchant_comparison(deduped(spark, base))


MERCHANT_COMPARISON_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT merchant_category, count(*) AS total_transactions, sum(amount) AS total_volume,
       avg(amount) AS avg_transaction_size, avg(CASE WHEN status = 'approved' THEN 1.0 ELSE 0.0 END) AS approval_rate
FROM tx GROUP BY merchant_category
"""


def time_of_day_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Count and mean amount per day part and category."""
    return pay.time_of_day_analysis(deduped(spark, base))


TIME_OF_DAY_ANALYSIS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT {DAY_PART_SQL} AS day_part, merchant_category, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM tx GROUP BY ALL
"""


def spending_trends(spark: SparkSession, base: str) -> DataFrame:
    """Weekly category volume against the previous observed week."""
    return pay.spending_trends(deduped(spark, base))


SPENDING_TRENDS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
w AS (SELECT merchant_category,
             to_timestamp(floor(epoch(ts) / 604800) * 604800) AS week_start,
             count(*) AS weekly_transactions, sum(amount) AS weekly_volume
      FROM tx GROUP BY ALL)
SELECT merchant_category, week_start, weekly_transactions, weekly_volume,
       lag(weekly_volume) OVER (PARTITION BY merchant_category ORDER BY week_start) AS previous_week_volume,
       weekly_volume - lag(weekly_volume) OVER (PARTITION BY merchant_category ORDER BY week_start) AS volume_change,
       coalesce(weekly_volume - lag(weekly_volume) OVER (PARTITION BY merchant_category ORDER BY week_start) > 0, false)
         AS is_increasing
FROM w
"""


def daily_merchant_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily count, volume and mean per merchant and category."""
    return history.daily_merchant_summary(deduped(spark, base))


DAILY_MERCHANT_SUMMARY_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT strftime(ts, '%Y-%m-%d') AS date, merchant_id, merchant_category, count(*) AS transaction_count,
       sum(amount) AS daily_volume, avg(amount) AS avg_transaction_amount
FROM tx GROUP BY ALL
"""


def weekly_customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers and volume per ISO week and customer type."""
    return history.weekly_customer_segments(deduped(spark, base))


WEEKLY_CUSTOMER_SEGMENTS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT CAST(isoyear(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week_num, customer_type,
       count(DISTINCT customer_id) AS unique_customers, sum(amount) AS weekly_volume,
       CAST(isoyear(ts) AS VARCHAR) || '-' || CAST(weekofyear(ts) AS VARCHAR) AS week_label
FROM tx GROUP BY ALL
"""


def monthly_commissions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly commission totals, means and ratio per category."""
    return history.monthly_commissions(deduped(spark, base))


MONTHLY_COMMISSIONS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT strftime(ts, '%Y-%m') AS month, merchant_category, sum(commission_amount) AS total_commission,
       avg(commission_amount) AS avg_commission, sum(commission_amount) / sum(amount) AS commission_ratio
FROM tx GROUP BY ALL
"""


def customer_profiles_build(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer spending profiles for the amount alert rule, stored; a rerun replaces them."""
    return stored_result(history.customer_profiles(deduped(spark, base)), work_dir(spark, f"customer_profiles/{input_tag(base)}"))


CUSTOMER_PROFILES_BUILD_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT customer_id, avg(amount) AS avg_transaction_amount, stddev_samp(amount) AS stddev_transaction_amount,
       count(*) AS total_transactions, max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount,
       arg_min(customer_type, (ts, transaction_id)) AS customer_type
FROM tx GROUP BY customer_id
"""


def retain_recent_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments newer than 24 hours before 2026-03-29, stored; a rerun replaces them.

    Copies of a transaction are identical, so the time filter runs before deduplication,
    where it reaches the Parquet scan.
    """
    recent = pay.dedupe_payments(history.retain_recent(read_table(spark, base, "payments")))
    return stored_result(recent, work_dir(spark, f"recent_payments/{input_tag(base)}"))


RETAIN_RECENT_PAYMENTS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT transaction_id, ts_tz AS "timestamp", customer_id, merchant_id, amount
FROM tx WHERE ts > TIMESTAMP '2026-03-28 00:00:00'
"""


def volume_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly and daily payment series over the seven days before 2026-03-29, gaps as zero.

    The span filter runs before deduplication (copies are identical), so it is pushed to
    the Parquet scan.
    """
    raw = read_table(spark, base, "payments")
    window = history.span_filter(history.DEFAULT_SPAN_AS_OF, "7d")
    return history.volume_series(pay.dedupe_payments(raw.filter(window)))


def business_hours_violations(spark: SparkSession, base: str) -> DataFrame:
    """Payments outside 09:00-17:00 local time of the payment location's zone."""
    return temporal.business_hours_violations(deduped(spark, base), read_table(spark, base, "tz_boxes"))


def category_activity(spark: SparkSession, base: str) -> DataFrame:
    """Count, volume and mean amount per category and six-hour band."""
    return temporal.category_activity(deduped(spark, base))


CATEGORY_ACTIVITY_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL}
SELECT merchant_category,
       CASE floor(hour(ts) / 6) WHEN 0 THEN 'Late Night (12AM-6AM)' WHEN 1 THEN 'Morning (6AM-12PM)'
            WHEN 2 THEN 'Afternoon (12PM-6PM)' ELSE 'Evening (6PM-12AM)' END AS time_segment,
       CAST(floor(hour(ts) / 6) * 6 AS INTEGER) AS start_hour,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM tx GROUP BY ALL
"""


def transaction_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Merchants with hourly count spikes above three deviations of the previous 24 hourly rows."""
    return temporal.transaction_spikes(deduped(spark, base))


TRANSACTION_SPIKES_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
h AS (SELECT merchant_id, merchant_category, date_trunc('hour', ts) AS hour, count(*) AS hourly_count
      FROM tx GROUP BY ALL),
s AS (SELECT *, avg(hourly_count) OVER w AS m, stddev_samp(hourly_count) OVER w AS s
      FROM h WINDOW w AS (PARTITION BY merchant_id ORDER BY hour, merchant_category
                          ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT merchant_id, merchant_category, count(*) AS spike_count, max(hourly_count) AS peak_volume,
       avg(hourly_count) AS avg_spike_volume, max(hour) AS last_spike_time
FROM s WHERE s IS NOT NULL AND m > 5 AND hourly_count > m + 3 * s
GROUP BY merchant_id, merchant_category
"""


BUSINESS_HOURS_VIOLATIONS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
z AS (SELECT t.transaction_id, t.merchant_id, t.ts_tz, min(b.zone_id) AS zone_id
      FROM tx t JOIN tz_boxes b
        ON t.location.lat BETWEEN b.lat_min AND b.lat_max AND t.location.lng BETWEEN b.lng_min AND b.lng_max
      GROUP BY ALL),
h AS (SELECT z.transaction_id, z.merchant_id, b.tz_name, CAST(hour(timezone(b.tz_name, z.ts_tz)) AS INTEGER) AS local_hour
      FROM z JOIN tz_boxes b USING (zone_id))
SELECT * FROM h WHERE local_hour < 9 OR local_hour >= 17
"""

VOLUME_SERIES_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
r AS (SELECT * FROM tx WHERE ts BETWEEN TIMESTAMP '2026-03-22 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'),
h AS (SELECT date_trunc('hour', ts) AS b, sum(amount) AS total_amount, count(*) AS n FROM r GROUP BY 1),
d AS (SELECT date_trunc('day', ts) AS b, count(*) AS n FROM r GROUP BY 1),
hg AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM h),
dg AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 DAY)) AS b FROM d)
SELECT 'hour' AS granularity, hg.b AS bucket_start, h.total_amount, coalesce(h.n, 0) AS transaction_count
FROM hg LEFT JOIN h USING (b)
UNION ALL
SELECT 'day', dg.b, NULL, coalesce(d.n, 0) FROM dg LEFT JOIN d USING (b)
"""


def top_merchants(spark: SparkSession, base: str) -> DataFrame:
    """The five merchants with the most payments."""
    return pay.top_merchants(deduped(spark, base))


TOP_MERCHANTS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
m AS (
  SELECT merchant_id, count(*) AS transaction_count, sum(amount) AS total_amount,
         first(merchant_category ORDER BY ts, transaction_id) AS merchant_category
  FROM tx GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, merchant_id) AS INTEGER) AS rank, m.*
FROM m ORDER BY rank LIMIT 5
"""


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    """The twenty customers with the most payments."""
    return pay.top_customers(deduped(spark, base))


TOP_CUSTOMERS_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
c AS (
  SELECT customer_id, count(*) AS transaction_count,
         trim(first(customer_type ORDER BY ts, transaction_id)) AS customer_type
  FROM tx GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, customer_id) AS INTEGER) AS rank, c.*
FROM c ORDER BY rank LIMIT 20
"""


def customer_daily_frequency(spark: SparkSession, base: str) -> DataFrame:
    """The twenty customers who pay most often on the days they pay at all."""
    return pay.customer_daily_frequency(deduped(spark, base))


CUSTOMER_DAILY_FREQUENCY_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
c AS (
  SELECT customer_id, count(DISTINCT CAST(ts AS DATE)) AS active_days,
         count(*) / count(DISTINCT CAST(ts AS DATE)) AS avg_daily_transactions
  FROM tx GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_daily_transactions DESC, customer_id) AS INTEGER) AS rank, c.*
FROM c ORDER BY rank LIMIT 20
"""


def hourly_customer_types(spark: SparkSession, base: str) -> DataFrame:
    """How many payments each customer type makes in each hour of the log."""
    return pay.hourly_customer_types(deduped(spark, base))


HOURLY_CUSTOMER_TYPES_SQL = f"""
WITH {DEDUPED_PAYMENTS_SQL},
p AS (SELECT timezone('UTC', date_trunc('hour', ts)) AS hour, trim(customer_type) AS customer_type FROM tx)
SELECT h.hour, t.customer_type, count(p.hour) AS transaction_count
FROM (SELECT DISTINCT hour FROM p) h CROSS JOIN (SELECT DISTINCT customer_type FROM p) t
LEFT JOIN p ON p.hour = h.hour AND p.customer_type IS NOT DISTINCT FROM t.customer_type
GROUP BY h.hour, t.customer_type
"""
