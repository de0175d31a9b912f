"""Jobs over the scoring endpoint's request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import requests as Q
from txnrisk.operators import responses as P
from txnrisk.operators import stats as S
from txnrisk.plans.history import merged_history
from txnrisk.session import ensure_utc, table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, data_dir, name)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request with the form's limits checked and its violations listed."""
    req = _table(spark, data_dir, "score_requests")
    return Q.validate_requests(req).select("request_id", "received_at", "is_valid", "violations")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 request fields rebuilt from each request's five inputs and its own timestamp."""
    return Q.request_features(_table(spark, data_dir, "score_requests"))


def request_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt request fields serialised as the endpoint's JSON body."""
    return Q.encode_requests(request_features(spark, data_dir))


def request_clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose calendar fields were read from another clock than their timestamp."""
    return Q.request_clock_consistency(_table(spark, data_dir, "score_requests"))


def response_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each endpoint response, or the reason it is unusable."""
    resp = _table(spark, data_dir, "score_responses")
    return P.decode_responses(resp).select("request_id", "responded_at", "status_code",
                                           "probability", "error")


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded probabilities turned into the form's high/low risk decision."""
    decoded = P.decode_responses(_table(spark, data_dir, "score_responses"))
    return P.label_risk(decoded).select("request_id", "responded_at", "probability",
                                        "risk_label", "is_flagged")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded probabilities on a 0 to 100 scale and as percent text."""
    decoded = P.decode_responses(_table(spark, data_dir, "score_responses"))
    return P.score_display(decoded).select("request_id", "probability", "score", "percent_text")


def endpoint_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily responses, errors, unusable bodies and high-risk share of the endpoint."""
    return P.endpoint_daily_health(_table(spark, data_dir, "score_responses"))


def request_response_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request paired with its response: latency, unanswered and repeated answers."""
    return P.request_response_match(_table(spark, data_dir, "score_requests"),
                                    _table(spark, data_dir, "score_responses"))


def stats_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalars and series lengths of each published statistics document."""
    return S.stats_json_scan(_table(spark, data_dir, "stats_snapshots"))


def load_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series of every published document as rows, unreadable ones reported."""
    loaded = S.load_fraud_stats(_table(spark, data_dir, "stats_snapshots"))
    return loaded.select("snapshot_id", "position", "day", "fraud_rate", "avg_fraud_rate",
                         "total_transactions", "detected_fraud", "error")


def stats_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every published document into a stored daily history.

    Documents are applied in publication order: all earlier documents form
    the stored history, and the latest publication is upserted into it.
    """
    return merged_history(spark, _table(spark, data_dir, "stats_snapshots"))
