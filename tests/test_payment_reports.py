"""Payment reports against their DuckDB statements, and boundary rows built by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kavir.plans import payments as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.dedupe_payments, jobs.DEDUPE_PAYMENTS_SQL),
    (jobs.commission_efficiency, jobs.COMMISSION_EFFICIENCY_SQL),
    (jobs.commission_profitability, jobs.COMMISSION_PROFITABILITY_SQL),
    (jobs.optimal_commission_types, jobs.OPTIMAL_COMMISSION_TYPES_SQL),
    (jobs.temporal_patterns, jobs.TEMPORAL_PATTERNS_SQL),
    (jobs.peak_times, jobs.PEAK_TIMES_SQL),
    (jobs.customer_segments, jobs.CUSTOMER_SEGMENTS_SQL),
    (jobs.merchant_comparison, jobs.MERCHANT_COMPARISON_SQL),
    (jobs.time_of_day_analysis, jobs.TIME_OF_DAY_ANALYSIS_SQL),
    (jobs.spending_trends, jobs.SPENDING_TRENDS_SQL),
    (jobs.daily_merchant_summary, jobs.DAILY_MERCHANT_SUMMARY_SQL),
    (jobs.weekly_customer_segments, jobs.WEEKLY_CUSTOMER_SEGMENTS_SQL),
    (jobs.monthly_commissions, jobs.MONTHLY_COMMISSIONS_SQL),
    (jobs.customer_profiles_build, jobs.CUSTOMER_PROFILES_BUILD_SQL),
    (jobs.retain_recent_payments, jobs.RETAIN_RECENT_PAYMENTS_SQL),
    (jobs.category_activity, jobs.CATEGORY_ACTIVITY_SQL),
    (jobs.transaction_spikes, jobs.TRANSACTION_SPIKES_SQL),
    (jobs.business_hours_violations, jobs.BUSINESS_HOURS_VIOLATIONS_SQL),
    (jobs.volume_series, jobs.VOLUME_SERIES_SQL),
    (jobs.top_merchants, jobs.TOP_MERCHANTS_SQL),
    (jobs.top_customers, jobs.TOP_CUSTOMERS_SQL),
    (jobs.customer_daily_frequency, jobs.CUSTOMER_DAILY_FREQUENCY_SQL),
    (jobs.hourly_customer_types, jobs.HOURLY_CUSTOMER_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    if "location" in df.columns:
        df = df.withColumn("location", F.to_json("location")).withColumn("device_info", F.to_json("device_info"))
        sql = sql.replace("amount, location, device_info", "amount, to_json(location), to_json(device_info)")
    assert_same(df, duck(sf001), sql)


def _tx(spark, rows):
    schema = (
        "transaction_id string, timestamp timestamp, customer_id string, merchant_id string, "
        "merchant_category string, status string, commission_type string, amount double, "
        "commission_amount double, customer_type string"
    )
    return spark.createDataFrame(rows, schema)
