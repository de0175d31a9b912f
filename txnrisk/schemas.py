"""Column lists and schemas of the raw, processed and request tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw transaction columns, in the order the producer writes them.
RAW_COLUMNS = [
    "transaction_id", "timestamp", "amount", "merchant_category",
    "card_number", "cardholder_name", "cardholder_address", "merchant_name",
    "merchant_city", "merchant_country", "transaction_type", "device_type",
    "ip_address", "is_fraud", "hour", "day_of_week", "month", "is_weekend",
    "is_night",
]

# Columns added by the landing system to every raw row.
ARRIVAL_COLUMNS = ["source_file", "ingested_at"]

# Personal data that never reaches the processed table.
PERSONAL_COLUMNS = ["card_number", "cardholder_name", "cardholder_address", "ip_address"]

MERCHANT_TEXT_COLUMNS = ["merchant_category", "merchant_name", "merchant_city", "merchant_country"]

PRODUCER_CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "is_weekend", "is_night"]

# The 19 processed (feature table) columns, in their fixed order.
PROCESSED_COLUMNS = [
    "transaction_id", "timestamp", "amount", "amount_log",
    "merchant_category", "merchant_name", "merchant_city", "merchant_country",
    "transaction_type", "device_type", "hour", "day_of_week", "month",
    "is_weekend", "is_night", "is_high_risk_country", "is_online_transaction",
    "is_mobile_device", "is_fraud",
]

PARTITION_COLUMNS = ["merchant_category", "is_fraud"]

# The 14 fields of a scoring request, in the endpoint's order.
REQUEST_FIELDS = [
    "amount", "merchant_category", "transaction_type", "device_type",
    "merchant_country", "timestamp", "hour", "day_of_week", "month",
    "is_weekend", "is_night", "is_high_risk_country", "is_online_transaction",
    "is_mobile_device",
]

_PROCESSED_TYPES = {
    "transaction_id": T.StringType(), "timestamp": T.TimestampType(),
    "amount": T.DoubleType(), "amount_log": T.DoubleType(),
    "merchant_category": T.StringType(), "merchant_name": T.StringType(),
    "merchant_city": T.StringType(), "merchant_country": T.StringType(),
    "transaction_type": T.StringType(), "device_type": T.StringType(),
}

PROCESSED_SCHEMA = T.StructType([
    T.StructField(name, _PROCESSED_TYPES.get(name, T.IntegerType()), True)
    for name in PROCESSED_COLUMNS
])

RAW_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

RAW_INT_COLUMNS = ["is_fraud"] + PRODUCER_CALENDAR_COLUMNS

# Allowed values of the scoring form's pick lists.
MERCHANT_CATEGORIES = ["retail", "food", "travel", "entertainment", "utilities"]
TRANSACTION_TYPES = ["online", "in_store", "atm"]
DEVICE_TYPES = ["mobile", "desktop", "pos_terminal", "atm"]

# The landed raw table: text columns as in CSV, typed label and calendar
# fields, and the two arrival columns.
RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in RAW_INT_COLUMNS else T.StringType())
     for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())])

# A scoring request as the endpoint logs it.
REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()), T.StructField("body", T.StringType())])
