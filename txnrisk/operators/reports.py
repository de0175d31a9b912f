"""Dashboard series, headline figures and data-quality reports.

Every report is a grouped aggregation with partial (map-side) aggregation,
so a hot key - one day, one merchant, one file - costs one partial row per
map task instead of one overloaded reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import (HIGH_RISK_COUNTRIES, day_of_week, hour_of, is_night,
                               is_weekend, month_of, parse_amount_text,
                               parse_timestamp_text, round_cents, strip_space)
from txnrisk.schemas import PRODUCER_CALENDAR_COLUMNS, RAW_COLUMNS

MICROS_PER_HOUR = 3_600_000_000


def _count_flag(flag: Column) -> Column:
    return F.sum(F.when(flag, 1).otherwise(0)).cast("bigint")


def daily_fraud_rate(df: DataFrame, flag_col: str = "is_fraud") -> DataFrame:
    """Transactions, fraud cases and fraud rate per UTC day of a non-NULL timestamp."""
    return (df.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 _count_flag(F.col(flag_col) == 1).alias("fraud_cases"))
            .withColumn("fraud_rate", F.col("fraud_cases") / F.col("transactions")))


def _headline(total: Column, detected: Column) -> list[Column]:
    avg = F.when(total > 0, detected / total)
    return [
        total.alias("total_transactions"), detected.alias("detected_fraud"),
        avg.alias("avg_fraud_rate"),
        F.when(avg.isNotNull(), F.format_string("%.2f%%", round_cents(avg * 100.0))).alias("rate_text"),
        F.format_number(total, 0).alias("total_text"),
        F.format_number(detected, 0).alias("detected_text"),
    ]


def fraud_summary(df: DataFrame, flag_col: str = "is_fraud") -> DataFrame:
    """The three headline figures (all rows, undated included) with display text."""
    agg = df.agg(F.count(F.lit(1)).alias("t"),
                 F.coalesce(_count_flag(F.col(flag_col) == 1), F.lit(0).cast("bigint")).alias("d"))
    return agg.select(*_headline(F.col("t"), F.col("d")))


def stats_document(df: DataFrame, flag_col: str = "is_fraud") -> DataFrame:
    """The daily series and the headline figures as one document row.

    One aggregation pass per day; undated rows are a group of their own, which
    counts in the totals only.
    """
    return document_of_days(df.groupBy(F.to_date("timestamp").alias("date"))
                            .agg(F.count(F.lit(1)).alias("transactions"),
                                 _count_flag(F.col(flag_col) == 1).alias("fraud_cases")))


def document_of_days(daily: DataFrame) -> DataFrame:
    """The document row of a daily table (date, transactions, fraud_cases), at most one row a day."""
    series = F.sort_array(F.collect_list(F.when(
        F.col("date").isNotNull(),
        F.struct("date", (F.col("fraud_cases") / F.col("transactions")).alias("fraud_rate")))))
    doc = daily.agg(series.alias("s"),
                    F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("t"),
                    F.coalesce(F.sum("fraud_cases"), F.lit(0)).cast("bigint").alias("d"))
    return doc.select(
        F.transform("s", lambda x: x["date"]).alias("date"),
        F.transform("s", lambda x: x["fraud_rate"]).alias("fraud_rate"),
        F.when(F.col("t") > 0, F.col("d") / F.col("t")).alias("avg_fraud_rate"),
        F.col("t").alias("total_transactions"),
        F.col("d").alias("detected_fraud"))


def dataset_summary(df: DataFrame, by: str = "source_file") -> DataFrame:
    """Row count, column count, labelled rows and fraud ratio per ``by`` value."""
    ncols = len(df.columns)
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), F.count("is_fraud").alias("labelled"),
                 F.avg("is_fraud").alias("_ratio"))
            .select(by, "rows", F.lit(ncols).alias("columns"), "labelled",
                    round_cents(F.col("_ratio"), 4).alias("fraud_ratio")))


def quality_audit(df: DataFrame, expected_ratio: float = 0.01,
                  tolerance: float = 0.01) -> DataFrame:
    """One row per check: value and whether it passed.

    All counters come from one aggregation pass, then unpivoted.  Repeated ids
    are counted apart, over the id column alone, so the shuffle by id carries
    nothing else.
    """
    present = sum(1 for c in RAW_COLUMNS if c in df.columns)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"missing_{i}") for i, c in enumerate(df.columns)]
    if "amount" in df.columns:
        aggs.append(F.count_if(parse_amount_text("amount").isNull()).alias("missing_amount_text"))
    if "is_fraud" in df.columns:
        aggs.append(F.avg("is_fraud").alias("fraud_ratio"))
    a = df.agg(*aggs)

    def check(name: str, value: Column, passed: Column) -> Column:
        v = value.cast("double")
        return F.struct(F.lit(name).alias("check"), v.alias("value"), passed.alias("passed"))

    rows = F.col("row_count")
    checks = [check("row_count", rows, rows > 0),
              check("columns_present", F.lit(present), F.lit(present == len(RAW_COLUMNS)))]
    for i, c in enumerate(df.columns):
        m = F.col(f"missing_{i}")
        checks.append(check(f"missing:{c}", m, m == 0))
    if "amount" in df.columns:
        m = F.col("missing_amount_text")
        checks.append(check("missing_amount_text", m, m == 0))
    if "is_fraud" in df.columns:
        r = F.col("fraud_ratio")
        checks.append(check("fraud_ratio", r,
                            F.coalesce(F.abs(r - expected_ratio) <= tolerance, F.lit(False))))
    report = a.select(F.inline(F.array(*checks)))
    if "transaction_id" in df.columns:
        ids = df.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
        repeated = F.coalesce(F.sum("n") - F.count("transaction_id"), F.lit(0))
        report = report.unionByName(ids.agg(repeated.alias("r")).select(
            F.inline(F.array(check("repeated_ids", F.col("r"), F.col("r") == 0)))))
    return report


def hourly_fraud_profile(df: DataFrame) -> DataFrame:
    """Fraud rate by hour and the ETL's weekend flag."""
    return (df.filter(F.col("hour").isNotNull())
            .groupBy("hour", "is_weekend")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 _count_flag(F.col("is_fraud") == 1).alias("fraud_cases"))
            .withColumn("fraud_rate", F.col("fraud_cases") / F.col("transactions")))


def merchant_fraud_top_k(df: DataFrame, k: int = 20, exclude: str = "unknown") -> DataFrame:
    """The ``k`` merchants with the most fraud cases.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a
    merge of k rows per partition; only the final k rows are ranked.
    """
    per_merchant = (df.filter(F.col("merchant_name") != exclude)
                    .groupBy("merchant_name")
                    .agg(F.count(F.lit(1)).alias("transactions"),
                         _count_flag(F.col("is_fraud") == 1).alias("frauds")))
    order = [F.col("frauds").desc(), F.col("transactions").desc(), F.col("merchant_name").asc()]
    top = per_merchant.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "merchant_name", "transactions", "frauds",
                      (F.col("frauds") / F.col("transactions")).alias("fraud_rate"))


def category_partition_skew(df: DataFrame) -> DataFrame:
    """Rows per (merchant_category, is_fraud) output partition, with share and rank.

    The grouped result has one row per output folder, so the final share and
    rank windows run over that small table only.
    """
    groups = df.groupBy("merchant_category", "is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("rows").desc(), F.col("merchant_category").asc(),
                           F.col("is_fraud").asc_nulls_last())
    return groups.select("merchant_category", "is_fraud", "rows",
                         (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                         F.row_number().over(order).alias("rank"))


def country_text_variants(df: DataFrame, countries=HIGH_RISK_COUNTRIES) -> DataFrame:
    """Country spellings equal up to case and outer white space, grouped."""
    c = F.col("merchant_country")
    spellings = (df.filter(c.isNotNull())
                 .withColumn("normal_form", F.lower(strip_space(c)))
                 .filter(F.col("normal_form") != "")
                 .groupBy("normal_form", "merchant_country")
                 .agg(F.count(F.lit(1)).alias("n"),
                      _count_flag(c.isin(*countries)).alias("f")))
    return (spellings.groupBy("normal_form")
            .agg(F.sort_array(F.collect_list("merchant_country")).alias("variants"),
                 F.sum("n").cast("bigint").alias("rows"),
                 F.sum("f").cast("bigint").alias("flagged_rows"))
            .filter(F.size("variants") >= 2))


def _digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values; each has its length in front, so different rows never read alike."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_delivery_report(df: DataFrame) -> DataFrame:
    """Transactions delivered more than once, and whether their copies agree.

    Repeated ids are found from the id column alone; only their rows are then
    compared: first the distinct rows with their multiplicity, then one row per
    id.  A SHA-256 digest stands for a row's raw columns, so whole rows are never
    shuffled.  All steps aggregate map-side, so even a very hot id arrives as one
    partial row per map task.
    """
    repeated = (df.groupBy(F.col("transaction_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1"))
    raw = [c for c in RAW_COLUMNS if c != "transaction_id"]
    df = df.withColumn("_content", _digest(raw)).drop(*raw)
    # Not a semi join: Spark would move it before the digest, to whole rows.
    df = df.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id"))).drop("_id", "_n")
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = (whole.groupBy("transaction_id")
              .agg(F.sum("n").cast("bigint").alias("copies"),
                   F.count(F.lit(1)).alias("distinct_rows"),
                   F.count_distinct("source_file").alias("files"),
                   F.min("ingested_at").alias("first_arrival"),
                   F.max("ingested_at").alias("last_arrival"),
                   F.min("_content").alias("_lo"), F.max("_content").alias("_hi")))
    return (per_id
            .select("transaction_id", "copies", "files", "first_arrival", "last_arrival",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
                    (F.col("copies") - F.col("distinct_rows")).alias("exact_copies")))


def late_arrival_report(df: DataFrame) -> DataFrame:
    """Arrival delay after the event time, per UTC event day."""
    ts = parse_timestamp_text("timestamp")
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("_ts"))
    return (df.select(ts.alias("_ts"), "ingested_at")
            .filter(F.col("_ts").isNotNull())
            .groupBy(F.to_date("_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_flag(delay > 24 * MICROS_PER_HOUR).alias("late_1d"),
                 _count_flag(delay > 7 * 24 * MICROS_PER_HOUR).alias("late_7d"),
                 (F.max(delay) / float(MICROS_PER_HOUR)).alias("max_delay_hours")))


def calendar_mismatch_audit(df: DataFrame) -> DataFrame:
    """Raw rows whose producer calendar fields disagree with their own timestamp."""
    ts = F.col("_ts")
    expected = {"hour": hour_of(ts), "day_of_week": day_of_week(ts, "monday0"),
                "month": month_of(ts), "is_weekend": is_weekend(ts, "monday0"),
                "is_night": is_night(ts)}
    present = ts.isNotNull()
    for c in PRODUCER_CALENDAR_COLUMNS:
        present = present & F.col(c).isNotNull()
    # Exploding a one-element array keeps the parser from being copied into
    # every expression that reads the parsed time.
    considered = df.select("transaction_id", "ingested_at", *PRODUCER_CALENDAR_COLUMNS, F.explode(
        F.array(parse_timestamp_text("timestamp"))).alias("_ts")).filter(present)
    mismatched = F.array_compact(F.array(*[
        F.when(F.col(c) != expected[c], F.lit(c)) for c in PRODUCER_CALENDAR_COLUMNS]))
    return (considered.select("transaction_id", "ingested_at", ts.alias("timestamp"),
                              mismatched.alias("mismatched"),
                              is_weekend(ts, "sunday1").alias("etl_weekend"))
            .filter(F.size("mismatched") > 0))


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``quarantined``: unusable timestamp or amount text."""
    t, a = F.col("timestamp"), F.col("amount")
    reasons = F.array_compact(F.array(
        F.when(t.isNotNull() & parse_timestamp_text(t).isNull(), F.lit("timestamp")),
        F.when(t.isNull(), F.lit("timestamp_missing")),
        F.when(a.isNotNull() & parse_amount_text(a).isNull(), F.lit("amount")),
        F.when(a.isNull(), F.lit("amount_missing"))))
    return df.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)
