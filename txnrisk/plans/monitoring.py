"""Model-free monitoring jobs: fixed-score AUC, drift and rate alerts.

Each job reads the current table from the raw drops, or from ``processed``,
the root of a written feature table, when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.search import best_candidate as pick_best
from txnrisk.operators import cards as CU
from txnrisk.operators import metrics as M
from txnrisk.operators import monitoring as MO
from txnrisk.operators import reports as R
from txnrisk.operators import served as SV
from txnrisk.plans.cleaning import current_transactions, raw_transactions
from txnrisk.session import table


def _labelled(spark: SparkSession, data_dir: str,
              processed: str | None = None) -> DataFrame:
    cur = current_transactions(spark, data_dir, processed)
    return cur.filter(F.col("is_fraud").isNotNull() & F.col("amount_log").isNotNull())


def rule_score():
    """A fixed arithmetic fraud score: amount_log plus weighted risk flags."""
    return (F.col("amount_log") + 2 * F.col("is_high_risk_country")
            + F.col("is_online_transaction") + F.col("is_mobile_device"))


def roc_auc(spark: SparkSession, data_dir: str, processed: str | None = None) -> DataFrame:
    """Exact AUC of a fixed rule score against the fraud label."""
    rows = _labelled(spark, data_dir, processed)
    return M.auc_table(rows, rule_score(), "is_fraud")


def fixed_leaderboard(spark: SparkSession, data_dir: str,
                      processed: str | None = None) -> DataFrame:
    """AUC of three fixed scoring rules, one row per candidate."""
    rows = _labelled(spark, data_dir, processed)
    candidates = F.array(
        F.struct(F.lit(1).alias("candidate_id"), F.col("amount_log").alias("score")),
        F.struct(F.lit(2).alias("candidate_id"),
                 (F.col("is_high_risk_country") + F.col("is_online_transaction")
                  + F.col("is_mobile_device")).cast("double").alias("score")),
        F.struct(F.lit(3).alias("candidate_id"), rule_score().alias("score")))
    long = rows.select("is_fraud", F.inline(candidates))
    return M.auc_table(long, "score", "is_fraud", by=["candidate_id"])


def best_candidate(spark: SparkSession, data_dir: str, processed: str | None = None) -> DataFrame:
    """The best of three fixed scoring rules by AUC."""
    return pick_best(fixed_leaderboard(spark, data_dir, processed)).select("candidate_id", "auc")


def threshold_breach_alerts(spark: SparkSession, data_dir: str,
                            processed: str | None = None) -> DataFrame:
    """Days whose fraud rate exceeds twice the mean of the seven days before."""
    daily = R.daily_fraud_rate(current_transactions(spark, data_dir, processed))
    return MO.threshold_breaches(daily)


def feature_psi_drift(spark: SparkSession, data_dir: str,
                      processed: str | None = None) -> DataFrame:
    """Population stability of each model input between October and November."""
    cur = current_transactions(spark, data_dir, processed).filter(F.col("timestamp").isNotNull())
    month = F.date_format("timestamp", "yyyy-MM")
    return MO.population_stability(cur.withColumn("_month", month), "_month", "2025-10", "2025-11")


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each transaction's card did before it: recent count and spend, last use, known merchant."""
    return CU.card_velocity(CU.card_uses(raw_transactions(spark, data_dir)))


def compromised_merchant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with the share of their cards that turned fraudulent after use there."""
    return CU.compromised_merchants(CU.card_uses(raw_transactions(spark, data_dir)))


def endpoint_input_monitor(spark: SparkSession, data_dir: str, processed: str | None = None) -> DataFrame:
    """Per input of the endpoint: values missing, mistyped, or never met in training."""
    return SV.input_monitor(table(spark, data_dir, "score_requests"), current_transactions(spark, data_dir, processed))


def judged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the endpoint's score and the fraud finding reported later."""
    return SV.judged_requests(*(table(spark, data_dir, name)
                                for name in ("score_requests", "score_responses", "request_outcomes")))


def served_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly AUC and confusion counts of the probabilities that the endpoint really answered."""
    return SV.weekly_quality(judged_requests(spark, data_dir))


def recalibrate_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that later findings bear out, for every score the endpoint has answered."""
    return SV.recalibrated(judged_requests(spark, data_dir))
