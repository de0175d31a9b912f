"""Labelled synthetic transaction tables of any size, generated on Spark.

Every random value is drawn from a hash of (seed, column, row id), so the
same parameters give the same rows whatever the number of partitions or
executors.  Fraud is injected on an exact random sample (see
``sampling.mark_sample``), so the fraud count is exactly int(n x ratio).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import (HIGH_RISK_COUNTRIES, day_of_week, hour_of, is_night,
                               is_weekend, month_of, round_cents)
from txnrisk.operators.sampling import mark_sample
from txnrisk.schemas import DEVICE_TYPES, MERCHANT_CATEGORIES, RAW_COLUMNS, TRANSACTION_TYPES

SPAN_MICROS = 30 * 24 * 3600 * 1_000_000
#: Rows that one task generates at most, unless told otherwise; a written file is as large.
ROWS_PER_TASK = 250_000

# Invented word lists for identity columns (no real people, places or merchants).
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Faro", "Gita", "Hale", "Ines", "Joss",
               "Kira", "Lio", "Mira", "Nils", "Oona", "Pax", "Quin", "Rhea", "Sol", "Tova"]
LAST_NAMES = ["Ambergate", "Brightwell", "Coldharbor", "Dunmore", "Eastling", "Fernhill",
              "Greystone", "Hollowmere", "Ivesdale", "Juniperow", "Kestrelby", "Larchmont"]
STREETS = ["Alder", "Birch", "Cedar", "Willow", "Maple", "Rowan", "Hazel", "Linden"]
STREET_KINDS = ["Street", "Lane", "Road", "Way", "Court", "Row"]
CITIES = ["Avenmoor", "Brackwater", "Calderby", "Dunfield", "Elmsworth", "Farrowick",
          "Glenhaven", "Harrowgate", "Ivybridge", "Kingsmere"]
REGIONS = ["AL", "BX", "CE", "DR", "EV", "FX", "GL", "HN"]
MERCHANT_WORDS = ["Amber", "Blue", "Copper", "Golden", "Harbor", "Silver", "Quiet", "Urban"]
MERCHANT_NOUNS = ["Falcon", "Fern", "Kettle", "Lantern", "Orchard", "Pebble", "Tide", "Willow"]
MERCHANT_KINDS = ["Market", "Diner", "Tours", "Stage", "Telecom", "Goods", "Cafe", "Rentals"]
COUNTRIES = ["USA", "United Kingdom", "Canada", "France", "Australia", "Germany", "Japan",
             "Mexico", "Spain", "India", "Italy", "Netherlands"]


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A draw in (0, 1) from the top 53 bits of a hash of (seed, column, id)."""
    h = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{column}"), row_id), 11)
    return (h.cast("double") + 0.5) / float(2 ** 53)


def pick(values: list[str], u: Column) -> Column:
    """One of ``values`` uniformly for a draw ``u`` in (0, 1)."""
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def normal(seed: int, column: str, row_id: Column) -> Column:
    """A standard normal draw (Box-Muller over two uniform draws)."""
    u1, u2 = uniform(seed, column + "#1", row_id), uniform(seed, column + "#2", row_id)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def transaction_ids(spark: SparkSession, n: int, first_id: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """Ids ``TXN`` + zero-padded number for ``first_id`` .. ``first_id + n - 1``."""
    partitions = partitions or max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    ids = spark.range(first_id, first_id + n, numPartitions=partitions)
    return ids.withColumn("transaction_id", F.format_string("TXN%08d", F.col("id")))


def base_transactions(spark: SparkSession, n: int, seed: int, as_of: dt.datetime,
                      first_id: int = 0, partitions: int | None = None) -> DataFrame:
    """n unlabelled transactions over the 30 days before ``as_of``.

    Amounts are log-normal (mu 4, sigma 1) rounded to cents; category, type
    and device are independent and uniform.  Keeps the ``id`` column.
    """
    rid = F.col("id")
    end = F.unix_micros(F.lit(as_of).cast("timestamp"))
    offset = F.floor(uniform(seed, "timestamp", rid) * float(SPAN_MICROS + 1)).cast("bigint")
    return transaction_ids(spark, n, first_id, partitions).select(
        "id", "transaction_id",
        F.timestamp_micros(end - offset).alias("timestamp"),
        round_cents(F.exp(4.0 + normal(seed, "amount", rid))).alias("amount"),
        pick(MERCHANT_CATEGORIES, uniform(seed, "merchant_category", rid)).alias("merchant_category"),
        pick(TRANSACTION_TYPES, uniform(seed, "transaction_type", rid)).alias("transaction_type"),
        pick(DEVICE_TYPES, uniform(seed, "device_type", rid)).alias("device_type"),
        F.lit(0).alias("is_fraud"))


def _digits(seed: int, column: str, rid: Column, width: int) -> Column:
    n = F.floor(uniform(seed, column, rid) * float(10 ** width)).cast("bigint")
    return F.lpad(n.cast("string"), width, "0")


def add_identities(df: DataFrame, seed: int) -> DataFrame:
    """Invented card, holder, address, merchant and IPv4 columns, independent per row."""
    rid = F.col("id")
    u = lambda col: uniform(seed, col, rid)
    number = F.floor(u("house") * 9899 + 100).cast("int").cast("string")
    octet = lambda i: F.floor(u(f"ip{i}") * 256).cast("int").cast("string")
    return df.withColumns({
        "card_number": F.concat(_digits(seed, "card_a", rid, 8), _digits(seed, "card_b", rid, 8)),
        "cardholder_name": F.concat_ws(" ", pick(FIRST_NAMES, u("first")), pick(LAST_NAMES, u("last"))),
        "cardholder_address": F.concat(
            number, F.lit(" "), pick(STREETS, u("street")), F.lit(" "), pick(STREET_KINDS, u("kind")),
            F.lit("\n"), pick(CITIES, u("home_city")), F.lit(", "), pick(REGIONS, u("region")),
            F.lit(" "), _digits(seed, "zip", rid, 5)),
        "merchant_name": F.concat_ws(" ", pick(MERCHANT_WORDS, u("m1")), pick(MERCHANT_NOUNS, u("m2")),
                                     pick(MERCHANT_KINDS, u("m3"))),
        "merchant_city": pick(CITIES, u("merchant_city")),
        "merchant_country": pick(COUNTRIES, u("merchant_country")),
        "ip_address": F.concat_ws(".", octet(1), octet(2), octet(3), octet(4)),
    })


def inject_fraud(df: DataFrame, ratio: float = 0.01, *, seed: int, key: str = "transaction_id",
                 countries=HIGH_RISK_COUNTRIES) -> DataFrame:
    """Write the fraud pattern onto exactly int(n x ratio) randomly chosen rows.

    Chosen rows get label 1, amount times a draw in [2, 10], one of the listed
    countries, a mobile device and the online type.  Other rows keep their
    values with label 0.
    """
    marked = mark_sample(df, key, ratio, seed)
    k = F.col(key)
    hit = F.col("selected")
    factor = 2.0 + 8.0 * uniform(seed, "fraud_factor", k)
    return marked.withColumns({
        "is_fraud": F.when(hit, 1).otherwise(0),
        "amount": F.when(hit, F.col("amount") * factor).otherwise(F.col("amount")),
        "merchant_country": F.when(hit, pick(list(countries), uniform(seed, "fraud_country", k)))
                             .otherwise(F.col("merchant_country")),
        "device_type": F.when(hit, F.lit("mobile")).otherwise(F.col("device_type")),
        "transaction_type": F.when(hit, F.lit("online")).otherwise(F.col("transaction_type")),
    }).drop("selected")


def generate_transactions(spark: SparkSession, n: int = 10000, fraud_ratio: float = 0.01, *,
                          seed: int, as_of: dt.datetime, first_id: int = 0,
                          partitions: int | None = None) -> DataFrame:
    """The generator's 19 raw columns: base rows, identities, fraud, calendar, cents."""
    base = add_identities(base_transactions(spark, n, seed, as_of, first_id, partitions), seed)
    out = inject_fraud(base, fraud_ratio, seed=seed)
    ts = F.col("timestamp")
    out = out.withColumns({
        "amount": round_cents("amount"),
        "hour": hour_of(ts), "day_of_week": day_of_week(ts, "monday0"), "month": month_of(ts),
        "is_weekend": is_weekend(ts, "monday0"), "is_night": is_night(ts)})
    return out.select(*RAW_COLUMNS)


def generate_splits(spark: SparkSession, train: int = 100000, test: int = 20000,
                    fraud_ratio: float = 0.01, *, seed: int, as_of: dt.datetime) -> DataFrame:
    """Train and test tables with disjoint id ranges, each with its exact fraud share."""
    tr = generate_transactions(spark, train, fraud_ratio, seed=seed, as_of=as_of, first_id=0)
    te = generate_transactions(spark, test, fraud_ratio, seed=seed, as_of=as_of, first_id=train)
    return (tr.withColumn("split", F.lit("train"))
            .unionByName(te.withColumn("split", F.lit("test"))))
