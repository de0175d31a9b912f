"""What the cards behind transactions did: recent use, and where they were compromised.

Card numbers are only used as keys; no result holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.clean import fill_amount, fill_text, latest_arrival, parse_timestamp
from txnrisk.session import cut_lineage

DAY_MICROS = 24 * 3600 * 1_000_000


def card_uses(raw: DataFrame) -> DataFrame:
    """The latest arrival of every transaction with its card.

    Returns transaction_id, card, at (microseconds), amount, merchant_name and
    is_fraud.  Grouped and plain writings of a number are one card; an empty number
    is no card.
    """
    rows = raw.select("transaction_id", "timestamp", "amount", "merchant_name", "is_fraud", "ingested_at",
                      F.nullif(F.replace("card_number", F.lit(" "), F.lit("")), F.lit("")).alias("card"))
    rows = latest_arrival(fill_amount(fill_text(parse_timestamp(rows), ["merchant_name"])))
    return rows.select("transaction_id", "card", F.unix_micros("timestamp").alias("at"), "amount",
                       "merchant_name", "is_fraud")


def card_velocity(uses: DataFrame) -> DataFrame:
    """Each transaction with what its card did strictly before it.

    Transactions without card or time have no history.  Each of them is a group of
    its own, so the many rows without a card never meet in one task.  All windows
    share the partitioning by card.
    """
    alone = F.col("card").isNull() | F.col("at").isNull()
    keyed = uses.select("transaction_id", "at", "amount", "merchant_name",
                        F.when(alone, F.struct(F.lit("").alias("card"), F.col("transaction_id").alias("id")))
                        .otherwise(F.struct(F.col("card"), F.lit("").alias("id"))).alias("user"))
    before = Window.partitionBy("user").orderBy("at")
    recent = before.rangeBetween(-DAY_MICROS, -1)
    last = F.max("at").over(before.rangeBetween(Window.unboundedPreceding, -1))
    first_there = F.min("at").over(Window.partitionBy("user", "merchant_name"))
    spent = F.sum(F.when(F.col("amount") > 0, F.col("amount"))).over(recent)
    dated = F.col("at").isNotNull()
    return keyed.select(
        "transaction_id",
        F.when(dated, F.count("at").over(recent)).otherwise(0).alias("count_24h"),
        F.when(dated, F.coalesce(spent, F.lit(0.0))).otherwise(0.0).alias("spend_24h"),
        ((F.col("at") - last) / 1e6).alias("seconds_since_last"),
        F.when((first_there < F.col("at")) & (F.col("merchant_name") != "unknown"), 1).otherwise(0)
        .alias("known_merchant"))


def compromised_merchants(uses: DataFrame) -> DataFrame:
    """Per merchant: its cards, and how many of them turned fraudulent after their first use there.

    ``other_share`` is the share of fraudulent cards among those never used there.
    """
    known = uses.where("card is not null and at is not null")
    there = known.groupBy("card", "merchant_name").agg(
        F.min("at").alias("first_use"), F.min(F.when(F.col("is_fraud") == 1, F.col("at"))).alias("fraud"))
    first_fraud = F.min("fraud").over(Window.partitionBy("card"))
    visits = cut_lineage(there.select("card", "merchant_name", "first_use", first_fraud.alias("first_fraud")))
    hit = F.col("first_fraud").isNotNull()
    every, every_hit = visits.agg(F.count_distinct("card"), F.count_distinct(F.when(hit, F.col("card")))).first()
    found = visits.where("merchant_name <> 'unknown'").groupBy("merchant_name").agg(
        F.count("*").alias("cards"), F.count_if(F.col("first_fraud") > F.col("first_use")).alias("victims"),
        F.count_if(hit).alias("hit"))
    others = F.lit(every) - F.col("cards")
    return found.select("merchant_name", "cards", "victims", (F.col("victims") / F.col("cards")).alias("victim_share"),
                        F.when(others > 0, (F.lit(every_hit) - F.col("hit")) / others).alias("other_share"))
