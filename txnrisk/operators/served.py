"""The live endpoint judged by its own logs: answers, later findings, and inputs."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import json as J
from txnrisk.operators.metrics import auc_table
from txnrisk.operators.requests import parse_bodies
from txnrisk.operators.responses import decode_responses
from txnrisk.schemas import REQUEST_FIELDS
from txnrisk.session import cut_lineage

TEXT_FIELDS = ["merchant_category", "transaction_type", "device_type", "merchant_country"]


def judged_requests(requests: DataFrame, responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per request_id: first_received, body, score and label.

    ``body`` is the earliest received.  ``score`` is the probability of the earliest
    usable answer, and the highest of those given at the same time.  ``label`` is the
    finding of the latest report, NULL while it is undecided.
    """
    asked = requests.groupBy("request_id").agg(F.min(F.struct("received_at", "body")).alias("first"))
    p = F.col("probability")
    answers = (decode_responses(responses).where(p.between(0.0, 1.0) & ~F.isnan(p)).groupBy("request_id")
               .agg(F.min(F.struct(F.col("responded_at"), (-p).alias("less"))).alias("answer")))
    findings = outcomes.groupBy("request_id").agg(F.max(F.struct("reported_at", "is_fraud")).alias("report"))
    return (asked.join(answers, "request_id", "left").join(findings, "request_id", "left")
            .select("request_id", F.col("first.received_at").alias("first_received"), F.col("first.body").alias("body"),
                    (-F.col("answer.less")).alias("score"), F.col("report.is_fraud").alias("label")))


def weekly_quality(judged: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Requests, scores, findings, AUC and confusion counts per week of the first receipt (from Monday)."""
    rows = cut_lineage(judged.select(F.to_date(F.date_trunc("week", "first_received")).alias("week"), "score", "label"))
    weeks = rows.groupBy("week").agg(F.count("*").alias("requests"), F.count("score").alias("scored"))
    quality = auc_table(rows, "score", "label", by=["week"], threshold=threshold)
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return weeks.join(quality, "week", "left").select(
        "week", "requests", "scored", none("rows").alias("labelled"), none("positives").alias("frauds"), "auc",
        *[none(name).alias(name) for name in ("tp", "fp", "fn")])


def recalibrated(judged: DataFrame) -> DataFrame:
    """For each distinct score: requests, frauds, and the probability that the findings bear out.

    ``calibrated`` never falls as the score rises, and of all such functions it has the
    smallest squared error over the requests with a score and a label.
    """
    known = judged.where("score is not null and label is not null")
    counts = cut_lineage(known.groupBy((F.col("score") + 0.0).alias("score")).agg(  # -0.0 becomes 0.0
        F.count("*").alias("requests"), F.count_if(F.col("label") == 1).alias("frauds")))
    if counts.isEmpty():
        return counts.withColumn("calibrated", F.lit(None).cast("double"))
    rate = counts.withColumn("rate", F.col("frauds") / F.col("requests")).withColumn("weight", F.col("requests").cast("double"))
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(rate)
    return fitted.transform(rate).select("score", "requests", "frauds", "calibrated")


def input_monitor(requests: DataFrame, trained: DataFrame) -> DataFrame:
    """Per request field: values missing, of the wrong JSON type, or never met in the table ``trained``.

    Both sides are reduced to their distinct values before they are compared.  An
    amount counts as met between the smallest and the largest trained amount.
    """
    fields = [name for name in REQUEST_FIELDS if name != "timestamp"]
    listed = [name for name in fields if name != "amount"]
    met = cut_lineage(trained.groupBy(*listed).agg(F.min("amount").alias("low"), F.max("amount").alias("high")))
    low, high = met.agg(F.min("low"), F.max("high")).first()
    # Numbers are compared by value, so both sides write them as doubles; -0.0 becomes 0.0.
    number = lambda value: (value.cast("double") + 0.0).cast("string")
    known = met.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), (F.col(name) if name in TEXT_FIELDS else number(F.col(name))).alias("value"))
        for name in listed])).alias("v")).select("v.*").where("value is not null").distinct()

    # One row a field first, so that each value is read from its body once and judged by one expression.
    sent = (parse_bodies(requests.select("body")).where("_is_object").select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), J.field(F.col("_json"), name).alias("json")) for name in fields])).alias("v"))
        .select("v.*"))
    value, text = F.col("json"), F.col("field").isin(TEXT_FIELDS)
    missing = value.isNull() | F.coalesce(J.kind(value) == "VOID", F.lit(False))
    right_type = F.when(text, J.is_string(value)).otherwise(J.is_number(value))
    inside = F.coalesce(J.number_value(value).between(F.lit(low), F.lit(high)), F.lit(False))
    state = (F.when(missing, "missing").when(~right_type, "wrong_type")
             .when(F.col("field") == "amount", F.when(inside, "met").otherwise("unseen")))
    told = F.when(text, J.string_value(value)).otherwise(number(J.number_value(value)))
    served = (sent.select("field", state.alias("state"), F.when(state.isNull(), told).alias("value"))
              .groupBy("field", "state", "value").agg(F.count("*").alias("n")))
    judged = served.join(known.withColumn("known", F.lit(True)), ["field", "value"], "left")
    state = F.coalesce("state", F.when(F.col("known"), "met").otherwise("unseen"))
    total = lambda name: F.sum(F.when(state == name, F.col("n")).otherwise(0))
    found = judged.groupBy("field").agg(F.sum("n").alias("requests"), total("missing").alias("missing"),
                                        total("wrong_type").alias("wrong_type"), total("unseen").alias("unseen"))
    every = requests.sparkSession.createDataFrame([(name,) for name in fields], "field string")
    counted = [F.coalesce(name, F.lit(0)).alias(name) for name in ("requests", "missing", "wrong_type", "unseen")]
    return every.join(found, "field", "left").select("field", *counted).withColumn(
        "unseen_share", F.try_divide("unseen", "requests"))
