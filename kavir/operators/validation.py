"""Parsing and business-rule validation of raw payment messages.

A message is JSON text. It parses when it is one object whose keys are exactly the payment
fields (``device_info`` and ``failure_reason`` may be absent or null), every value has its
type, and the timestamp is ISO-8601 date-time text. Parsed messages then get the business
rule codes in a fixed order. Everything is column expressions, so validation runs inside
whole-stage code generation with no Python per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 17 fields of a payment message, in wire order.
PAYMENT_FIELDS = [
    "transaction_id",
    "timestamp",
    "customer_id",
    "merchant_id",
    "merchant_category",
    "payment_method",
    "amount",
    "location",
    "device_info",
    "status",
    "commission_type",
    "commission_amount",
    "vat_amount",
    "total_amount",
    "customer_type",
    "risk_level",
    "failure_reason",
]
OPTIONAL_FIELDS = ["device_info", "failure_reason"]
REQUIRED_FIELDS = [f for f in PAYMENT_FIELDS if f not in OPTIONAL_FIELDS]

# Error codes, in the order they are reported.
ERR_PARSE = "ERR_PARSE"
ERR_AMOUNT = "ERR_AMOUNT"
ERR_TIME = "ERR_TIME"
ERR_DEVICE = "ERR_DEVICE"
ERROR_CODES = [ERR_PARSE, ERR_AMOUNT, ERR_TIME, ERR_DEVICE]

# Operating systems a mobile payment may report.
MOBILE_OS = ["iOS", "Android"]

CORRUPT = "_corrupt_record"
WIRE_SCHEMA = (
    "transaction_id string, timestamp string, customer_id string, merchant_id string, "
    "merchant_category string, payment_method string, amount double, "
    "location struct<lat:double,lng:double>, device_info map<string,string>, status string, "
    "commission_type string, commission_amount double, vat_amount double, total_amount double, "
    f"customer_type string, risk_level int, failure_reason string, {CORRUPT} string"
)
# ISO-8601 date-time: date, 'T', time, optional fraction, optional 'Z' (UTC).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def _one_value(body: Column) -> Column:
    """Whether the text is one JSON value and nothing else: it then fits between two keys.

    Spark's JSON functions stop reading after the first value, whatever follows.
    """
    framed = F.json_object_keys(F.concat(F.lit('{"value":'), body, F.lit(',"end":0}')))
    return framed == F.array(F.lit("value"), F.lit("end"))


def _parsed_ok(body: Column, rec: Column, ts: Column) -> Column:
    keys = F.json_object_keys(body)
    fields = F.array(*[F.lit(f) for f in PAYMENT_FIELDS])
    required = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    cond = (
        keys.isNotNull()
        & _one_value(body)
        & (F.size(F.array_except(keys, fields)) == 0)
        & (F.size(F.array_except(required, keys)) == 0)
        & rec[CORRUPT].isNull()
        & ts.isNotNull()
        & rec["location"]["lat"].isNotNull()
        & rec["location"]["lng"].isNotNull()
    )
    for f in REQUIRED_FIELDS:
        cond = cond & rec[f].isNotNull()
    # Quoted texts such as "NaN" and "Infinity" are read as numbers, but aren't JSON numbers.
    for number in (rec["amount"], rec["commission_amount"], rec["vat_amount"], rec["total_amount"],
                   rec["location"]["lat"], rec["location"]["lng"]):
        cond = cond & (F.abs(number) < float("inf"))
    return F.coalesce(cond, F.lit(False))


def rule_errors(p: Column, received_at: Column) -> Column:
    """Business-rule codes of a parsed payment struct ``p``, in rule order.

    ERR_AMOUNT: amount + VAT + commission differs from the total (exact, in that order).
    ERR_TIME: event time after arrival, or more than 24 hours before it (24 h passes).
    ERR_DEVICE: a mobile payment with a non-empty device map whose ``os`` is not allowed.
    """
    amount_bad = (p["amount"] + p["vat_amount"] + p["commission_amount"]) != p["total_amount"]
    time_bad = (p["timestamp"] > received_at) | (p["timestamp"] < received_at - F.expr("INTERVAL 24 HOURS"))
    device_bad = (
        (p["payment_method"] == "mobile")
        & (F.size(p["device_info"]) > 0)
        & ~F.coalesce(p["device_info"]["os"].isin(*MOBILE_OS), F.lit(False))
    )
    return F.array_compact(
        F.array(
            F.when(amount_bad, F.lit(ERR_AMOUNT)),
            F.when(time_bad, F.lit(ERR_TIME)),
            F.when(device_bad, F.lit(ERR_DEVICE)),
        )
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message.

    Returns the message columns plus ``payment`` (the typed 17-field struct, null when
    unparsed), ``transaction_id``, ``errors`` (codes in order) and ``is_valid``.
    """
    body = F.regexp_replace(F.col("payload"), "^\ufeff", "")
    rec = F.from_json(body, WIRE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    staged = messages.withColumn("_body", body).withColumn("_rec", rec)
    ts_text = F.col("_rec.timestamp")
    ts = F.when(ts_text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(F.regexp_replace(ts_text, "Z$", "")))
    staged = staged.withColumn("_ts", ts)
    ok = _parsed_ok(F.col("_body"), F.col("_rec"), F.col("_ts"))
    payment = F.struct(
        *[(F.col("_ts") if f == "timestamp" else F.col(f"_rec.{f}")).alias(f) for f in PAYMENT_FIELDS]
    )
    staged = staged.withColumn("payment", F.when(ok, payment))
    errors = F.when(
        F.col("payment").isNull(), F.array(F.lit(ERR_PARSE))
    ).otherwise(rule_errors(F.col("payment"), F.col("received_at")))
    return (
        staged.withColumn("errors", errors)
        .withColumn("transaction_id", F.col("payment.transaction_id"))
        .withColumn("is_valid", F.size("errors") == 0)
        .drop("_body", "_rec", "_ts")
    )


def validation_result(checked: DataFrame) -> DataFrame:
    """One row per message: ``message_id, transaction_id, is_valid, errors``."""
    return checked.select("message_id", "transaction_id", "is_valid", "errors")


def valid_payments(checked: DataFrame, *extra: str) -> DataFrame:
    """Typed payment rows of the valid messages: the message id, the 17 fields and ``extra`` columns."""
    fields = [F.col(f"payment.{f}").alias(f) for f in PAYMENT_FIELDS]
    return checked.filter("is_valid").select("message_id", *fields, *extra)


def error_log(checked: DataFrame) -> DataFrame:
    """Rejected messages: transaction id (null if unparsed), codes and the original payload."""
    return checked.filter(~F.col("is_valid")).select(
        "message_id", "transaction_id", "errors", F.col("payload").alias("original_data"), "received_at"
    )


def error_summary(checked: DataFrame) -> DataFrame:
    """Per UTC day of arrival and error code: rejected messages and their share of the day.

    One aggregate per day counts all messages and each code at once, so there is a single
    partial-plus-final stage and no join back to daily totals.
    """
    day = F.to_date("received_at")
    daily = checked.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.array_contains("errors", code)).alias(code) for code in ERROR_CODES],
    )
    stacked = daily.select(
        "day",
        "_total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("error_code"), F.col(c).alias("messages")) for c in ERROR_CODES])).alias("e"),
    )
    return stacked.filter(F.col("e.messages") > 0).select(
        "day",
        F.col("e.error_code").alias("error_code"),
        F.col("e.messages").alias("messages"),
        (F.col("e.messages") / F.col("_total")).alias("share"),
    )
