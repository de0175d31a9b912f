"""Endpoint responses: decoding, risk labels and endpoint health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import is_flagged, percent_text, risk_label, risk_score
from txnrisk.functions import json as J

PROBABILITY_KEY = "predicted_probability"
NON_FINITE = r":\s*[+-]?(?:NaN|INF|Infinity)(?=\s*[,}])"


def decode_responses(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``probability`` and ``error`` (malformed, missing_key, not_number).

    Bodies are parsed as strict JSON, which keeps token types.  Only those that are
    valid but for non-finite numbers (``NaN``) are checked again with a number in
    their place, and read by ``from_json``, which accepts them.
    """
    text = F.col(body)
    parsed = J.with_json(df, text, "_json")
    finite = F.when(F.col("_json").isNull() & text.rlike(NON_FINITE), F.regexp_replace(text, NON_FINITE, ": 0"))
    parsed = J.with_json(parsed.withColumn("_finite", finite), "_finite", "_finite_json")
    value = J.field(F.col("_json"), PROBABILITY_KEY)
    loose = F.when(J.is_json_object("_finite", F.col("_finite_json")),
                   F.from_json(text, f"{PROBABILITY_KEY} double", {"mode": "PERMISSIVE"})[PROBABILITY_KEY])
    strict = J.is_json_object(body, F.col("_json"))
    error = (F.when(strict & value.isNull(), "missing_key").when(strict & ~J.is_number(value), "not_number")
             .when(~strict & ~J.is_json_object("_finite", F.col("_finite_json")), "malformed")
             .when(~strict & loose.isNull(), "missing_key"))
    return (parsed.withColumn("probability", F.when(F.col("_json").isNotNull(), J.number_value(value)).otherwise(loose))
            .withColumn("error", error).drop("_json", "_finite", "_finite_json"))


def label_risk(df: DataFrame, prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Add the risk label and 0/1 flag of a probability column."""
    return df.withColumns({"risk_label": risk_label(prob, threshold),
                           "is_flagged": is_flagged(prob, threshold)})


def score_display(df: DataFrame, prob: str = "probability") -> DataFrame:
    """Add the 0-100 score and the two-decimal percent text of a probability column."""
    return df.withColumns({"score": risk_score(prob), "percent_text": percent_text(prob)})


def endpoint_daily_health(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Responses, error statuses, usable bodies and high-risk share per UTC day."""
    decoded = decode_responses(df)
    p = F.col("probability")
    usable = p.isNotNull() & ~F.isnan(p) & p.between(0.0, 1.0)
    return (decoded.groupBy(F.to_date("responded_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("status_code") != 200).alias("non_200"),
                 F.count_if(usable).alias("usable"),
                 F.count_if(usable & (p > threshold)).alias("flagged_high"))
            .withColumn("usable_share", F.col("usable") / F.col("responses")))


def request_response_match(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct request with its first response, latency and response count.

    Both sides are aggregated to one row per request_id before the join, so
    the join is one-to-one and both inputs arrive hash-partitioned on the key.
    """
    req = requests.groupBy("request_id").agg(F.min("received_at").alias("first_received"))
    first = F.min(F.struct("responded_at", "status_code"))
    resp = responses.groupBy("request_id").agg(F.count(F.lit(1)).alias("responses"),
                                               first.alias("_first"))
    joined = req.join(resp, "request_id", "left")
    first_responded = F.col("_first.responded_at")
    latency = (F.unix_micros(first_responded) - F.unix_micros(F.col("first_received"))) / 1000.0
    return joined.select("request_id", "first_received",
                         F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
                         first_responded.alias("first_responded"),
                         latency.alias("latency_ms"),
                         F.col("_first.status_code").alias("first_status"))
