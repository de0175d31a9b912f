"""Dashboard jobs over the current processed table.

Each job over the current table rebuilds it from the raw drops in
``data_dir``, or reads it from ``processed``, the root of a written feature
table, when given (no deduplication shuffle over all raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import parse_timestamp_text
from txnrisk.operators import reports as R
from txnrisk.operators import sketches as SK
from txnrisk.plans.cleaning import current_transactions, raw_transactions


def daily_fraud_rate(spark: SparkSession, data_dir: str,
                     processed: str | None = None) -> DataFrame:
    """Transactions, fraud cases and fraud rate per UTC day of the current table."""
    return R.daily_fraud_rate(current_transactions(spark, data_dir, processed))


def fraud_summary(spark: SparkSession, data_dir: str,
                  processed: str | None = None) -> DataFrame:
    """The dashboard's three headline figures and their display text."""
    return R.fraud_summary(current_transactions(spark, data_dir, processed))


def stats_document(spark: SparkSession, data_dir: str,
                   processed: str | None = None) -> DataFrame:
    """The daily series and headline figures as one statistics document."""
    return R.stats_document(current_transactions(spark, data_dir, processed))


def hourly_fraud_profile(spark: SparkSession, data_dir: str,
                         processed: str | None = None) -> DataFrame:
    """Fraud rate by hour of day, split by the ETL's weekend flag."""
    return R.hourly_fraud_profile(current_transactions(spark, data_dir, processed))


def merchant_fraud_top_k(spark: SparkSession, data_dir: str,
                         processed: str | None = None) -> DataFrame:
    """The 20 merchants with the most fraud cases."""
    return R.merchant_fraud_top_k(current_transactions(spark, data_dir, processed), k=20)


def category_partition_skew(spark: SparkSession, data_dir: str,
                            processed: str | None = None) -> DataFrame:
    """Rows per output folder of the feature table, with share and rank."""
    return R.category_partition_skew(current_transactions(spark, data_dir, processed))


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            processed: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category."""
    cur = current_transactions(spark, data_dir, processed)
    return SK.approx_quantiles(cur, "amount", [0.5, 0.9, 0.99], by=["merchant_category"])


def approx_distinct_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cards per event day over all raw rows, repeats kept.

    Grouped (``1234 5678 ...``) and plain writings of a number are one card.
    """
    raw = raw_transactions(spark, data_dir)
    ts = parse_timestamp_text("timestamp")
    card = F.regexp_replace("card_number", " ", "")
    rows = (raw.select(ts.alias("ts"), card.alias("card"))
            .filter(F.col("ts").isNotNull() & F.col("card").isNotNull()))
    return SK.approx_distinct(rows, "card", by=[F.to_date("ts").alias("date")], name="cards")


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding at least 1% of raw rows, found with bounded memory."""
    raw = raw_transactions(spark, data_dir)
    return SK.heavy_hitters(raw, "merchant_name", support=0.01, error=0.001)
