"""Streams over several batches and a restart, against the batch forms of the same rules."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from kavir.operators import alerts
from kavir.streaming import jobs, runner
from kavir.streaming.runner import stream_dir

PARTS = 6


@pytest.fixture(scope="module")
def tables(sf001):
    """The payment log and messages, with the profiles, as Arrow tables."""
    return {
        "payments": pq.read_table(os.path.join(sf001, "payments.parquet")),
        "payment_messages": pq.read_table(os.path.join(sf001, "payment_messages.parquet")),
        "customer_profiles": pq.read_table(os.path.join(sf001, "customer_profiles.parquet")),
    }


def _write_parts(folder, table, name, parts):
    step = -(-table.num_rows // PARTS)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _run_in_two_parts(spark, tables, job, name):
    """Stream the first half of the arrival-ordered files, stop, add the rest, restart.

    Returns the final result and the folder holding all files.
    """
    folder = tempfile.mkdtemp(prefix="kavir-stream-")
    pq.write_table(tables["customer_profiles"], os.path.join(folder, "customer_profiles.parquet"))
    glob = f"{name}-*.parquet"
    spark.conf.set("kavir.stream.maxFilesPerTrigger", "1")
    try:
        _write_parts(folder, tables[name], name, range(PARTS // 2))
        job(spark, folder, glob).count()
        _write_parts(folder, tables[name], name, range(PARTS // 2, PARTS))
        return job(spark, folder, glob), folder
    finally:
        spark.conf.unset("kavir.stream.maxFilesPerTrigger")


def _keyed(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_validation_stream_equals_batch(spark, tables, sf001):
    from kavir.operators import validation as v

    out, _ = _run_in_two_parts(spark, tables, jobs.validate_payment_stream, "payment_messages")
    got = _keyed(out, ["message_id"])
    msgs = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    want = _keyed(v.validation_result(v.check_messages(msgs)), ["message_id"])
    assert got == want


def _payments(spark, rows):
    """Made-up payments of (id, customer, second of the day, latitude)."""
    at = "timestamp_seconds(1767225600 + s) AS timestamp"
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, s double, lat double").selectExpr(
        "transaction_id", "customer_id", at, "1.0D AS amount", "'m' AS merchant_id", "named_struct('lat', lat, 'lng', 0.0D) AS location"
    )


def test_only_recent_payments_are_kept_between_batches(spark):
    """A log of a day leaves its last minutes to the next batch, not all its windows."""
    base = tempfile.mkdtemp(prefix="kavir-stream-")
    burst = [(f"b{i}", "c1", 40_000.0 + i, 0.0) for i in range(6)]
    rows = [(f"p{i}", f"c{i % 7}", i * 60.0, 0.0) for i in range(1_440)] + burst
    _payments(spark, rows).write.parquet(f"{base}/payments.parquet")
    alerted = jobs.velocity_alerts_stream(spark, base).collect()
    assert {(r.customer_id, r.transaction_count) for r in alerted} <= {("c1", 6), ("c1", 7)} and len(alerted) >= 3
    kept = spark.read.parquet(f"{stream_dir(spark, 'velocity_alerts', base)}/recent")
    assert 0 < kept.count() <= 5


def test_rules_take_repeated_deliveries_once(spark):
    rows = [(f"p{i}", "c1", 10.0 * i, float(i // 3)) for i in range(6)]
    once, twice = _payments(spark, rows), _payments(spark, rows + rows[2:])
    assert alerts.velocity_alerts(once).count() > 0
    assert sorted(alerts.velocity_alerts(twice).collect()) == sorted(alerts.velocity_alerts(once).collect())
    assert alerts.velocity_alerts(_payments(spark, rows[:4] + rows[:4])).count() == 0
    assert [r.transaction_id for r in alerts.geo_alerts(twice).collect()] == ["p3"]


def test_bursts_across_stretches_alert_whole(spark):
    """Six payments, three on each side of a full two minutes, fill the windows that hold them all."""
    rows = [(f"p{i}", "c1", 105.0 + 5 * i, 0.0) for i in range(6)] + [("q", "c1", 400.0, 0.0)]
    found = alerts.velocity_alerts(_payments(spark, rows)).collect()
    assert sorted(r.window_start.timestamp() - 1767225600 for r in found) == [30, 60, 90]
    assert all([t.transaction_id for t in r.transactions] == [f"p{i}" for i in range(6)] for r in found)


def test_whole_job_reads_payments_once_for_all_metrics(spark, tables, monkeypatch):
    """Its four metrics share one stream and have the same rows as streams of their own."""
    started, run = [], runner.run_available
    monkeypatch.setattr(runner, "run_available", lambda *args: started.append(args) or run(*args))
    out, folder = _run_in_two_parts(spark, tables, jobs.payment_stream_app, "payments")
    assert len(started) == 2 * 3  # two fraud rules with windows and the metrics, before and after the restart
    rows = {r.sink: r.rows for r in out.collect()}
    glob = "payments-*.parquet"
    shared = jobs.windowed_metrics(spark, folder, "windowed_metrics", jobs.METRICS, glob)
    spark.conf.set("kavir.stream.maxFilesPerTrigger", "1")
    try:
        own = {
            "category_insights": jobs.category_insights_stream(spark, folder, glob),
            "top_commission_merchants": jobs.top_commission_merchants_stream(spark, folder, glob),
        }
    finally:
        spark.conf.unset("kavir.stream.maxFilesPerTrigger")
    for name, alone in own.items():
        assert sorted(shared[name].collect()) == sorted(alone.collect())
        assert rows[name] == alone.count() > 0
