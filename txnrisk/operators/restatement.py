"""How late and repeated deliveries changed daily figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import parse_timestamp_text


def figure_changes(raw: DataFrame) -> DataFrame:
    """Per arrival date and event day: how the arrivals changed the day's transactions and frauds.

    A transaction that arrives again takes its earlier version out of the figures and
    puts the new one in, so the figures of every date follow from running sums instead
    of one rebuilt table per date.  Returns as_of, day (NULL without a readable time),
    transactions, frauds, new_ids and updated_ids.
    """
    rows = raw.select("transaction_id", "ingested_at", F.to_date("ingested_at").alias("as_of"), F.struct(
        F.to_date(parse_timestamp_text("timestamp")).alias("day"),
        F.when(F.col("is_fraud") == 1, 1).otherwise(0).alias("fraud")).alias("now"))
    arrivals = Window.partitionBy("transaction_id").orderBy("ingested_at")
    later = F.lead("as_of").over(arrivals)
    last_of_date = rows.withColumn("later", later).where("later is null or later > as_of")
    versions = last_of_date.withColumn("earlier", F.lag("now").over(arrivals))
    is_new = F.col("earlier").isNull()
    entry = lambda sign, version, new, updated: F.struct(
        F.col(f"{version}.day").alias("day"), F.lit(sign).alias("transactions"),
        (sign * F.col(f"{version}.fraud")).alias("frauds"), new.cast("int").alias("new_ids"),
        updated.cast("int").alias("updated_ids"))
    entered = entry(1, "now", is_new, ~is_new)
    left = entry(-1, "earlier", F.lit(0), F.lit(0))
    changes = versions.select("as_of", F.explode(F.when(is_new, F.array(entered)).otherwise(F.array(entered, left)))
                              .alias("c")).select("as_of", "c.*")
    names = ["transactions", "frauds", "new_ids", "updated_ids"]
    return changes.groupBy("as_of", "day").agg(*[F.sum(name).alias(name) for name in names])


def restatement_history(changes: DataFrame) -> DataFrame:
    """One row per arrival date with the figures published then and the days they restated.

    Works on ``figure_changes``, which has at most one row per pair of dates.
    """
    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    n, frauds = F.sum("transactions").over(so_far), F.sum("frauds").over(so_far)
    days = changes.withColumns({"n": n, "f": frauds}).withColumns(
        {"n_before": F.col("n") - F.col("transactions"), "f_before": F.col("f") - F.col("frauds")})
    dated = F.col("day").isNotNull()
    rate_changed = (F.col("n") == 0) | (F.try_divide("f", "n") != F.try_divide("f_before", "n_before"))
    in_series = lambda count: (dated & (F.col(count) > 0)).cast("int")
    dates = days.groupBy("as_of").agg(
        F.sum("new_ids").alias("new_ids"), F.sum("updated_ids").alias("updated_ids"),
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"),
        F.sum(in_series("n") - in_series("n_before")).alias("series_days"),
        F.count_if(dated & (F.col("n_before") > 0) & rate_changed).alias("restated_days"))
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    total, detected = F.sum("transactions").over(running), F.sum("frauds").over(running)
    return dates.select("as_of", "new_ids", "updated_ids", total.alias("total_transactions"),
                        detected.alias("detected_fraud"), (detected / total).alias("avg_fraud_rate"),
                        F.sum("series_days").over(running).alias("series_days"), "restated_days")
