"""Published fraud-statistics documents: scan and explode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import json as J

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _parsed(df: DataFrame, body: str) -> DataFrame:
    return (J.with_json(df, body, "_json")
            .withColumn("_valid", J.is_json_object(body, F.col("_json"))))


def _scalars(v):
    return {
        "avg_fraud_rate": J.number_value(J.field(v, "avg_fraud_rate"), "double"),
        "total_transactions": J.number_value(J.field(v, "total_transactions"), "bigint"),
        "detected_fraud": J.number_value(J.field(v, "detected_fraud"), "bigint"),
    }


def stats_json_scan(df: DataFrame, body: str = "body") -> DataFrame:
    """Validity, scalars and series lengths of each statistics document."""
    p = _parsed(df, body)
    v, ok = F.col("_json"), F.col("_valid")
    dates = F.size(F.try_variant_get(v, "$.date", "array<variant>"))
    rates = F.size(F.try_variant_get(v, "$.fraud_rate", "array<variant>"))
    dates = F.when(dates >= 0, dates)
    rates = F.when(rates >= 0, rates)
    cols = {name: F.when(ok, c) for name, c in _scalars(v).items()}
    return p.select("snapshot_id", "published_at", ok.alias("valid"),
                    *[c.alias(n) for n, c in cols.items()],
                    F.when(ok, dates).alias("dates"), F.when(ok, rates).alias("rates"),
                    F.coalesce(ok & (dates == rates), F.lit(False)).alias("aligned"))


def load_fraud_stats(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per document and position of its date series.

    An unreadable document yields a single row with ``error`` true instead of
    failing the job.
    """
    p = _parsed(df, body)
    v, ok = F.col("_json"), F.col("_valid")
    dates = F.try_variant_get(v, "$.date", "array<variant>")
    rates = F.try_variant_get(v, "$.fraud_rate", "array<variant>")
    scal = _scalars(v)
    base = p.select("snapshot_id", "published_at", ok.alias("_ok"), dates.alias("_dates"),
                    rates.alias("_rates"), *[c.alias(n) for n, c in scal.items()])
    good = base.filter("_ok").select("*", F.posexplode("_dates").alias("position", "_d"))
    day_text = J.string_value(F.col("_d"))
    rate = F.get("_rates", F.col("position"))  # NULL behind the end of a shorter series
    good = good.select(
        "snapshot_id", "published_at", F.col("position").cast("int").alias("position"),
        F.when(day_text.rlike(DATE_PATTERN), day_text.try_cast("date")).alias("day"),
        J.number_value(rate).alias("fraud_rate"),
        "avg_fraud_rate", "total_transactions", "detected_fraud", F.lit(False).alias("error"))
    bad = base.filter(~F.col("_ok")).select(
        "snapshot_id", "published_at", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("fraud_rate"),
        F.lit(None).cast("double").alias("avg_fraud_rate"),
        F.lit(None).cast("bigint").alias("total_transactions"),
        F.lit(None).cast("bigint").alias("detected_fraud"), F.lit(True).alias("error"))
    return good.unionByName(bad)


def usable_points(loaded: DataFrame) -> DataFrame:
    """Daily points with a day and a finite rate, with their publication order."""
    r = F.col("fraud_rate")
    return (loaded.filter(F.col("day").isNotNull() & r.isNotNull() & ~F.isnan(r))
            .select("day", "snapshot_id", "published_at", "position", "fraud_rate"))
