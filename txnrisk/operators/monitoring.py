"""Monitoring of the fraud rate and of model inputs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model inputs and their PSI binning: categorical text and flags bin by value.
PSI_CATEGORICAL = ["merchant_category", "transaction_type", "device_type",
                   "is_high_risk_country", "is_online_transaction", "is_mobile_device", "is_night"]


def amount_log_bin(c):
    """PSI bin of amount_log: its floor, 'lt0' below 0, '8plus' from 8, NULL kept."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c < 0, F.lit("lt0")).when(c >= 8, F.lit("8plus"))
            .otherwise(F.floor(c).cast("bigint").cast("string")))


def population_stability(df: DataFrame, period: str, baseline: str, recent: str,
                         floor_share: float = 0.0001, limit: float = 0.2) -> DataFrame:
    """PSI of each model input between two periods; one row per feature.

    Rows are unpivoted to (feature, bin, period) and counted in one
    aggregation; a bin absent from one period gets ``floor_share``.
    """
    bins = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("bin"))
            for name in PSI_CATEGORICAL]
    bins.append(F.struct(F.lit("amount_log").alias("feature"),
                         amount_log_bin(F.col("amount_log")).alias("bin")))
    long = (df.filter(F.col(period).isin(baseline, recent))
            .select(F.col(period).alias("_period"), F.explode(F.array(*bins)).alias("_x"))
            .select("_period", "_x.feature", "_x.bin"))
    counts = long.groupBy("feature", "bin").agg(
        F.count_if(F.col("_period") == baseline).alias("_ce"),
        F.count_if(F.col("_period") == recent).alias("_ca"))
    per_feature = Window.partitionBy("feature")
    e = F.col("_ce") / F.sum("_ce").over(per_feature)
    a = F.col("_ca") / F.sum("_ca").over(per_feature)
    shares = counts.select("feature",
                           F.when(F.col("_ce") == 0, floor_share).otherwise(e).alias("e"),
                           F.when(F.col("_ca") == 0, floor_share).otherwise(a).alias("a"))
    term = (F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))
    return (shares.groupBy("feature")
            .agg(F.count(F.lit(1)).cast("int").alias("bins"), F.sum(term).alias("psi"))
            .withColumn("drifted", F.col("psi") > limit))


def threshold_breaches(daily: DataFrame, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Days whose rate exceeds ``factor`` times the plain mean of the ``days`` before.

    The window runs over the daily series (one row per calendar day).
    """
    d = F.unix_date("date")
    before = Window.orderBy(d).rangeBetween(-days, -1)
    base = daily.select("date", "fraud_rate",
                        F.avg("fraud_rate").over(before).alias("baseline"),
                        F.count(F.lit(1)).over(before).alias("_k"))
    return (base.filter((F.col("_k") == days) & (F.col("baseline") > 0)
                        & (F.col("fraud_rate") > factor * F.col("baseline")))
            .select("date", "fraud_rate", "baseline",
                    (F.col("fraud_rate") / F.col("baseline")).alias("ratio")))
