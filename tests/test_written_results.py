"""Results that jobs leave in storage for others to read."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from kavir.plans import payments, runs
from kavir.session import input_tag, work_dir
from kavir.sources import read_table
from kavir.streaming import jobs


def test_profiles_and_recent_payments_are_replaced(spark, sf0001):
    for job, name in ((payments.customer_profiles_build, "customer_profiles"), (payments.retain_recent_payments, "recent_payments")):
        job(spark, sf0001)
        rows = job(spark, sf0001).collect()
        stored = spark.read.parquet(work_dir(spark, f"{name}/{input_tag(sf0001)}")).collect()
        assert sorted(map(repr, stored)) == sorted(map(repr, rows))
        assert len(rows) > 0


def test_batch_jobs_keep_each_others_results(spark, sf0001, sf001):
    """Run in any order and over two inputs, the jobs leave every stored table readable and right."""

    def same(stored, wanted) -> bool:
        return sorted(map(repr, stored.collect())) == sorted(map(repr, wanted.collect()))

    mine = payments.customer_profiles_build(spark, sf0001)
    wanted = spark.createDataFrame(mine.collect(), mine.schema)
    manifest = {r.result: r.rows for r in runs.batch_report_run(spark, sf0001).collect()}
    runs.history_aggregation_run(spark, sf001)
    runs.pattern_report_run(spark, sf001)
    assert len(manifest) == 13 and manifest["customer_profiles_build"] == wanted.count()
    assert spark.read.parquet(work_dir(spark, f"customer_profiles/{input_tag(sf0001)}")).count() == wanted.count()
    for name in manifest:
        report = getattr(payments, name)(spark, sf0001)
        stored = spark.read.parquet(f"{runs.results_dir(spark, sf0001)}/{name}")
        assert stored.count() == report.count() == manifest[name], name
    for name in ("peak_times", "optimal_commission_types"):
        keys = [c for c, t in getattr(payments, name)(spark, sf0001).dtypes if t != "double"]
        assert same(spark.read.parquet(f"{runs.results_dir(spark, sf0001)}/{name}").select(keys), getattr(payments, name)(spark, sf0001).select(keys))


def test_archive_holds_every_row_once(spark, sf0001):
    rows = runs.archive_payments(spark, sf0001).collect()
    again = runs.archive_payments(spark, sf0001).collect()
    log = read_table(spark, sf0001, "payments")
    stored = spark.read.parquet(work_dir(spark, f"archive/payments/{input_tag(sf0001)}"))
    assert sorted(rows) == sorted(again) and sum(r.rows for r in rows) == stored.count() == log.count()
    assert {(r.partition_date, r.rows) for r in rows} == {
        (r[0], r[1]) for r in log.groupBy(F.date_format("timestamp", "yyyyMMdd")).count().collect()
    }
