"""Messages, classes and stored tables that were once misread."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from kavir.operators import evaluation, validation
from kavir.plans import series
from kavir.sources import read_table
from kavir.streaming import jobs
from tests.conftest import data_root


def test_only_one_json_object_passes(spark):
    # An invented payment; its variants have text after the object or quoted numbers.
    good = {
        "transaction_id": "t", "timestamp": "2026-03-02T10:00:00Z", "customer_id": "c", "merchant_id": "m",
        "merchant_category": "retail", "payment_method": "pos", "amount": 100, "location": {"lat": 1.5, "lng": 2},
        "device_info": {}, "status": "approved", "commission_type": "flat", "commission_amount": 2, "vat_amount": 9,
        "total_amount": 111, "customer_type": "CIP", "risk_level": 1, "failure_reason": None,
    }
    text = json.dumps(good)
    bad = [text + " x", text + text, text + ', "a": 1', text + "} x", text.replace("100", '"NaN"'), text.replace("111", '"Infinity"')]
    rows = [(i, t, datetime(2026, 3, 2, 11)) for i, t in enumerate([text, f" {text}\n", *bad])]
    checked = validation.check_messages(spark.createDataFrame(rows, "message_id long, payload string, received_at timestamp"))
    errors = {r.message_id: r.errors for r in checked.collect()}
    assert errors == {0: [], 1: []} | {i: ["ERR_PARSE"] for i in range(2, len(rows))}


def test_missing_classes_are_one_class(spark):
    preds = spark.createDataFrame([("a", "a"), (None, "a"), ("a", None), (None, None)], "label string, prediction string")
    report = evaluation.classification_report(preds).filter(F.col("class").isNull()).collect()
    assert [(r.precision, r.recall, r.support) for r in report] == [(0.0, 0.0, 2)]


def test_orders_without_date_do_not_count(spark):
    assert series.daily_orders(spark, f"{data_root()}/odd").filter("date is null").count() == 0


def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path):
    payments = read_table(spark, sf0001, "payments")
    payments.repartition(3).write.parquet(f"{tmp_path}/payments.parquet")
    volume = jobs.live_volume(spark, str(tmp_path))
    assert volume.agg(F.sum("payments")).first()[0] == payments.select("transaction_id").distinct().count()
