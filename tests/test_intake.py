"""The payment job from raw messages: laws on repeated, invalid and later messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kavir.operators import validation as v
from kavir.plans.intake import take_in
from kavir.sources import read_table


def _stored(spark, out_dir: str) -> dict[str, list[str]]:
    tables = ["payments", "errors", "archive", "manifest", "results/commission_efficiency", "results/peak_times"]
    return {t: sorted(map(repr, spark.read.parquet(f"{out_dir}/{t}").collect())) for t in tables}


def test_intake(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "payment_messages")
    got = {r.merchant_category: r for r in take_in(messages, f"{tmp_path}/all").collect()}

    first: dict[str, tuple] = {}
    for r in v.valid_payments(v.check_messages(messages), "received_at").collect():
        key = (r.received_at, r.message_id)
        if r.transaction_id not in first or key < first[r.transaction_id][0]:
            first[r.transaction_id] = (key, r)
    want: dict[str, list] = {}
    for _, r in first.values():
        want.setdefault(r.merchant_category, []).append(r)
    assert got.keys() == want.keys()
    for c, rows in want.items():
        fees, amounts = sum(r.commission_amount for r in rows), sum(r.amount for r in rows)
        assert (got[c].total_commissions, got[c].commission_ratio) == pytest.approx((fees, fees / amounts))
        assert got[c].transaction_count == len(rows)

    take_in(messages.filter("message_id % 2 = 0"), f"{tmp_path}/grown")
    take_in(messages, f"{tmp_path}/grown")
    assert _stored(spark, f"{tmp_path}/grown").keys() == _stored(spark, f"{tmp_path}/all").keys()
    for name, rows in _stored(spark, f"{tmp_path}/grown").items():
        if "efficiency" not in name:  # sums of doubles may differ in the last digit
            assert rows == _stored(spark, f"{tmp_path}/all")[name], name

    valid = v.check_messages(messages).filter("is_valid").select(messages.columns)
    again = valid.withColumns({"message_id": F.expr("message_id + 1000000"), "received_at": F.expr("received_at + INTERVAL 1 MINUTE")})
    take_in(messages.unionByName(again), f"{tmp_path}/again")
    assert _stored(spark, f"{tmp_path}/again")["payments"] == _stored(spark, f"{tmp_path}/all")["payments"]
