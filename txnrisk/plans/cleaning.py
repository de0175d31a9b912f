"""Jobs over the raw transaction drops: parsing, filling, dedup and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import (amount_log, day_of_week, hour_of, is_high_risk_country,
                               is_mobile_device, is_night, is_online_transaction,
                               is_weekend, month_of, parse_timestamp_text, round_cents)
from txnrisk.operators import clean as C
from txnrisk.operators import reports as R
from txnrisk.session import ensure_utc, table
from txnrisk.schemas import MERCHANT_TEXT_COLUMNS
from txnrisk.sources.parquet import read_processed


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction table of ``data_dir`` (session time zone set to UTC)."""
    ensure_utc(spark)
    return table(spark, data_dir, "card_txns")


def current_transactions(spark: SparkSession, data_dir: str,
                         processed: str | None = None) -> DataFrame:
    """The current processed table: latest arrival of each id, cleaned.

    Built from the raw drops in ``data_dir``, or read from ``processed``, the
    root of a feature table kept current by the ETL, upsert or ingest jobs,
    which spares the deduplication shuffle over all raw rows.
    """
    if processed is not None:
        ensure_utc(spark)
        return read_processed(spark, processed)
    return C.current_table(raw_transactions(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ETL transformation over the raw table: 19 processed columns, one row per id."""
    return C.clean_transactions(raw_transactions(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's timestamp text next to the UTC instant it denotes (NULL when unreadable)."""
    raw = raw_transactions(spark, data_dir)
    return raw.select("transaction_id", F.col("timestamp").alias("raw_timestamp"),
                      parse_timestamp_text("timestamp").alias("timestamp"))


def fill_merchant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category, name, city and country with missing values set to 'unknown'."""
    raw = raw_transactions(spark, data_dir).select("transaction_id", *MERCHANT_TEXT_COLUMNS)
    return C.fill_text(raw)


def fill_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's amount as a number, missing or unreadable amounts set to 0.0."""
    raw = raw_transactions(spark, data_dir).select(
        "transaction_id", F.col("amount").alias("raw_amount"), "amount")
    return C.fill_amount(raw)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw row per transaction_id: the latest arrival."""
    return C.latest_arrival(raw_transactions(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cleaned without deduplication, projected onto the 19 processed columns."""
    return C.select_features(C.clean_rows(raw_transactions(spark, data_dir)))


def _parsed(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    return raw.select("transaction_id", parse_timestamp_text("timestamp").alias("timestamp"), *cols)


def feature_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each parsed timestamp."""
    return _parsed(spark, data_dir).withColumn("hour", hour_of("timestamp"))


def feature_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each parsed timestamp under both calendars (Sunday = 1 and Monday = 0)."""
    return _parsed(spark, data_dir).withColumns({
        "day_sunday1": day_of_week("timestamp", "sunday1"),
        "day_monday0": day_of_week("timestamp", "monday0")})


def feature_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of each parsed timestamp."""
    return _parsed(spark, data_dir).withColumn("month", month_of("timestamp"))


def feature_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend flag of each parsed timestamp: Friday/Saturday (ETL) and Saturday/Sunday (form)."""
    return _parsed(spark, data_dir).withColumns({
        "weekend_sunday1": is_weekend("timestamp", "sunday1"),
        "weekend_monday0": is_weekend("timestamp", "monday0")})


def feature_is_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night flag of each parsed timestamp: 22:00:00 until 06:00:00."""
    return _parsed(spark, data_dir).withColumn("is_night", is_night("timestamp"))


def _filled_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir).select("transaction_id", "amount")
    return C.fill_amount(raw)


def feature_amount_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of the filled amount plus one."""
    return _filled_amount(spark, data_dir).withColumn("amount_log", amount_log("amount"))


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled amounts rounded to cents, half to even on the value times one hundred."""
    return _filled_amount(spark, data_dir).withColumn("amount_cents", round_cents("amount"))


def feature_high_risk_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for merchant countries on the high-risk list (exact text)."""
    raw = raw_transactions(spark, data_dir)
    return raw.select("transaction_id", "merchant_country",
                      is_high_risk_country("merchant_country").alias("is_high_risk_country"))


def feature_is_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for online transactions."""
    raw = raw_transactions(spark, data_dir)
    return raw.select("transaction_id", "transaction_type",
                      is_online_transaction("transaction_type").alias("is_online_transaction"))


def feature_is_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for transactions made from a mobile device."""
    raw = raw_transactions(spark, data_dir)
    return raw.select("transaction_id", "device_type",
                      is_mobile_device("device_type").alias("is_mobile_device"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, and whether their copies agree."""
    return R.duplicate_delivery_report(raw_transactions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transactions arrive after they happen, per event day."""
    return R.late_arrival_report(raw_transactions(spark, data_dir))


def calendar_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose producer calendar fields disagree with their own timestamp."""
    return R.calendar_mismatch_audit(raw_transactions(spark, data_dir))


def country_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant-country spellings equal up to case and outer white space, grouped."""
    return R.country_text_variants(raw_transactions(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and fraud ratio per source drop file."""
    return R.dataset_summary(raw_transactions(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data-quality check on the raw table."""
    return R.quality_audit(raw_transactions(spark, data_dir))
