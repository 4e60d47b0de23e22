"""Message validation against a plain-Python checker, and hand-written boundary messages."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from kavir.operators import validation as v
from kavir.plans import validation as jobs

FIELDS = v.PAYMENT_FIELDS
NUMERIC = {"amount", "commission_amount", "vat_amount", "total_amount"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$")


def python_errors(payload: str, received_at: datetime) -> list[str]:
    """Straightforward per-message reading of the rules, used as the expected answer."""
    body = payload[1:] if payload.startswith("\ufeff") else payload
    try:
        obj = json.loads(body)
    except ValueError:
        return ["ERR_PARSE"]
    if not isinstance(obj, dict) or set(obj) - set(FIELDS) or set(v.REQUIRED_FIELDS) - set(obj):
        return ["ERR_PARSE"]
    for f in v.REQUIRED_FIELDS:
        if obj[f] is None:
            return ["ERR_PARSE"]
    for f in NUMERIC:
        if isinstance(obj[f], bool) or not isinstance(obj[f], (int, float)):
            return ["ERR_PARSE"]
    if isinstance(obj["risk_level"], bool) or not isinstance(obj["risk_level"], int):
        return ["ERR_PARSE"]
    loc = obj["location"]
    if not isinstance(loc, dict) or not all(isinstance(loc.get(k), (int, float)) for k in ("lat", "lng")):
        return ["ERR_PARSE"]
    ts_text = obj["timestamp"]
    if not isinstance(ts_text, str) or not ISO.match(ts_text):
        return ["ERR_PARSE"]
    try:
        ts = datetime.fromisoformat(ts_text.rstrip("Z")).replace(tzinfo=timezone.utc)
    except ValueError:
        return ["ERR_PARSE"]
    errs = []
    if float(obj["amount"]) + float(obj["vat_amount"]) + float(obj["commission_amount"]) != float(obj["total_amount"]):
        errs.append("ERR_AMOUNT")
    if ts > received_at or ts < received_at - timedelta(hours=24):
        errs.append("ERR_TIME")
    dev = obj.get("device_info")
    if obj["payment_method"] == "mobile" and dev and dev.get("os") not in ("iOS", "Android"):
        errs.append("ERR_DEVICE")
    return errs


def test_matches_python_checker(spark, sf001):
    got = {r.message_id: (r.is_valid, list(r.errors)) for r in jobs.validate_payment_messages(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/payment_messages.parquet").to_pylist()
    assert len(got) == len(table)
    for row in table:
        want = python_errors(row["payload"], row["received_at"])
        assert got[row["message_id"]] == (not want, want), (row["message_id"], row["payload"][:120])


def _payment(**over):
    base = {
        "transaction_id": "t1", "timestamp": "2026-03-02T10:00:00Z", "customer_id": "cust_1",
        "merchant_id": "merch_1", "merchant_category": "retail", "payment_method": "pos", "amount": 100000,
        "location": {"lat": 35.7, "lng": 51.3}, "device_info": {}, "status": "approved",
        "commission_type": "flat", "commission_amount": 2000.0, "vat_amount": 9000.0, "total_amount": 111000.0,
        "customer_type": "individual", "risk_level": 1, "failure_reason": None,
    }
    base.update(over)
    return {k: x for k, x in base.items() if x != "<absent>"}


def test_boundary_messages(spark):
    arrival = datetime(2026, 3, 3, 10, 0, 0)
    cases = {
        1: (json.dumps(_payment()), []),
        2: (json.dumps(_payment(promo_code="X")), ["ERR_PARSE"]),
        3: (json.dumps(_payment(status="<absent>")), ["ERR_PARSE"]),
        4: (json.dumps(_payment(total_amount=111001.0)), ["ERR_AMOUNT"]),
        5: (json.dumps(_payment(timestamp="2026-03-02T10:00:00Z")), []),  # exactly 24 hours old
        6: (json.dumps(_payment(timestamp="2026-03-03T10:00:01Z")), ["ERR_TIME"]),  # 1 s in the future
        7: (json.dumps(_payment(payment_method="mobile", device_info={})), []),
        8: (json.dumps(_payment(payment_method="mobile", device_info={"app_version": "1"})), ["ERR_DEVICE"]),
        9: (json.dumps(_payment(payment_method="mobile", device_info={"os": "Other"}, total_amount=1.0,
                                timestamp="2026-03-01T00:00:00Z")), ["ERR_AMOUNT", "ERR_TIME", "ERR_DEVICE"]),
        10: ("\ufeff" + json.dumps(_payment()), []),
        11: (json.dumps(_payment(failure_reason="<absent>", device_info="<absent>")), []),
        12: (json.dumps(_payment(amount="100000")), ["ERR_PARSE"]),
        13: (json.dumps(_payment(risk_level=2.5)), ["ERR_PARSE"]),
        14: (json.dumps(_payment(timestamp="yesterday")), ["ERR_PARSE"]),
        15: ('{"transaction_id": "t1", "timestamp": "2026-03', ["ERR_PARSE"]),
        16: ("[]", ["ERR_PARSE"]),
        17: ("", ["ERR_PARSE"]),
        18: (json.dumps(_payment(location=None)), ["ERR_PARSE"]),
    }
    # Payloads above are made up for the test.
    rows = [(mid, 0, mid, arrival, "cust_1", payload) for mid, (payload, _) in cases.items()]
    msgs = spark.createDataFrame(
        rows, "message_id long, log_partition int, log_offset long, received_at timestamp, msg_key string, payload string"
    )
    got = {r.message_id: list(r.errors) for r in v.check_messages(msgs).collect()}
    for mid, (_, want) in cases.items():
        assert got[mid] == want, (mid, got[mid], want)


def test_error_summary_shares(spark, sf001):
    summary = jobs.validation_error_summary(spark, sf001).collect()
    assert summary and all(0 < r.share <= 1 for r in summary)
    assert {r.error_code for r in summary} <= set(v.ERROR_CODES)
