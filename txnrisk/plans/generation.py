"""Data-generation jobs anchored at the latest arrival time of the raw table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import parse_timestamp_text
from txnrisk.operators import generate as G
from txnrisk.operators.clean import current_table
from txnrisk.operators.sampling import mark_sample
from txnrisk.plans.etl import read_landed
from txnrisk.schemas import RAW_COLUMNS, RAW_INT_COLUMNS
from txnrisk.session import run_dir
from txnrisk.sources import csv as csv_io

SEED = 42


def latest_arrival_time(spark: SparkSession, data_dir: str):
    """The newest ``ingested_at`` of the raw table: one scalar."""
    return read_landed(spark, data_dir).agg(F.max("ingested_at")).first()[0]


def base_transactions(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    """Generated unlabelled transactions anchored at the raw table's latest arrival."""
    as_of = latest_arrival_time(spark, data_dir)
    return G.base_transactions(spark, n, SEED, as_of).drop("id")


def identity_columns(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Invented identity columns added to generated transactions."""
    as_of = latest_arrival_time(spark, data_dir)
    out = G.add_identities(G.base_transactions(spark, n, SEED, as_of), SEED)
    return out.select("transaction_id", "card_number", "cardholder_name", "cardholder_address",
                      "merchant_name", "merchant_city", "merchant_country", "ip_address")


def sample_exact(spark: SparkSession, data_dir: str, ratio: float = 0.01) -> DataFrame:
    """An exact random sample of the raw table's distinct transaction ids."""
    ids = read_landed(spark, data_dir).select("transaction_id").distinct()
    return mark_sample(ids, "transaction_id", ratio, SEED)


def inject_fraud(spark: SparkSession, data_dir: str, ratio: float = 0.01) -> DataFrame:
    """The generator's fraud pattern written onto an exact sample of the current table."""
    cur = current_table(read_landed(spark, data_dir)).withColumn("is_fraud", F.lit(0))
    out = G.inject_fraud(cur, ratio, seed=SEED)
    return out.select("transaction_id", "amount", "merchant_country", "transaction_type",
                      "device_type", "is_fraud")


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The generator's full raw table anchored at the raw table's latest arrival."""
    as_of = latest_arrival_time(spark, data_dir)
    return G.generate_transactions(spark, n, 0.01, seed=SEED, as_of=as_of)


def train_test_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test splits generated with disjoint id ranges."""
    as_of = latest_arrival_time(spark, data_dir)
    out = G.generate_splits(spark, 100000, 20000, 0.01, seed=SEED, as_of=as_of)
    return out.select("split", "transaction_id", "timestamp", "amount", "merchant_category",
                      "merchant_country", "transaction_type", "device_type", "is_fraud")


def read_generated(spark: SparkSession, path: str) -> DataFrame:
    """Generated CSV read back with its types restored."""
    text = csv_io.read_raw(spark, path).drop("source_path")
    return text.withColumns({
        "timestamp": parse_timestamp_text("timestamp"),
        "amount": F.col("amount").try_cast("double"),
        **{c: F.col(c).try_cast("int") for c in RAW_INT_COLUMNS}})


def generate_labelled_datasets(spark: SparkSession, data_dir: str,
                               train: int = 100000, test: int = 20000) -> DataFrame:
    """Write train and test CSV to separate folders and read both back."""
    as_of = latest_arrival_time(spark, data_dir)
    root = run_dir(spark, "generated")
    parts = []
    for split, n, first in (("train", train, 0), ("test", test, train)):
        path = os.path.join(root, split)
        rows = G.generate_transactions(spark, n, 0.01, seed=SEED, as_of=as_of, first_id=first)
        csv_io.write_raw(rows, path, mode="errorifexists")
        parts.append(read_generated(spark, path).withColumn("split", F.lit(split)))
    return parts[0].unionByName(parts[1]).select("split", *RAW_COLUMNS)
