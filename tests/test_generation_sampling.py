"""Laws of the generator and of exact hash-rank sampling, splitting and folds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import HIGH_RISK_COUNTRIES
from txnrisk.operators import generate as G
from txnrisk.operators.sampling import assign_folds, mark_sample, stratified_split

AS_OF = dt.datetime(2025, 12, 1, 12, 0, 0)


def test_fraud_count_is_exact_and_follows_the_pattern(spark):
    rows = G.generate_transactions(spark, 2000, 0.01, seed=7, as_of=AS_OF)
    fraud = rows.filter("is_fraud = 1")
    assert fraud.count() == 20
    assert fraud.filter((F.col("transaction_type") != "online") | (F.col("device_type") != "mobile")
                        | ~F.col("merchant_country").isin(*HIGH_RISK_COUNTRIES)).count() == 0
    assert rows.filter("is_fraud = 0").count() == 1980


def test_truncated_quota(spark):
    keys = spark.range(100).select(F.format_string("K%03d", "id").alias("k"))
    assert mark_sample(keys, "k", 0.29, 1).filter("selected").count() == 28
    assert mark_sample(keys.limit(99), "k", 0.01, 1).filter("selected").count() == 0


def test_larger_tables_are_generated_by_more_tasks(spark):
    ids = G.transaction_ids(spark, 40 * G.ROWS_PER_TASK)
    assert ids.rdd.getNumPartitions() == 40


def test_generated_rows_ignore_partitioning(spark):
    a = G.generate_transactions(spark, 3000, 0.01, seed=3, as_of=AS_OF, partitions=1)
    b = G.generate_transactions(spark, 3000, 0.01, seed=3, as_of=AS_OF, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_calendar_fields_and_cents_agree_with_timestamp(spark):
    rows = G.generate_transactions(spark, 3000, 0.02, seed=11, as_of=AS_OF)
    ts = F.col("timestamp")
    wrong = rows.filter(
        (F.col("hour") != F.hour(ts)) | (F.col("month") != F.month(ts))
        | (F.col("day_of_week") != F.weekday(ts))
        | (F.col("is_weekend") != F.when(F.weekday(ts) >= 5, 1).otherwise(0))
        | (F.col("is_night") != F.when((F.hour(ts) >= 22) | (F.hour(ts) <= 5), 1).otherwise(0))
        | (F.abs(F.col("amount") * 100 - F.round(F.col("amount") * 100)) > 1e-6)
        | (ts > F.lit(AS_OF)) | (ts < F.lit(AS_OF - dt.timedelta(days=30))))
    assert wrong.count() == 0
    assert rows.select("transaction_id").distinct().count() == 3000
    assert rows.filter(~F.col("transaction_id").rlike(r"^TXN\d{8,}$")).count() == 0


def test_identity_columns_are_well_formed(spark):
    rows = G.add_identities(G.base_transactions(spark, 500, 5, AS_OF), 5)
    bad = rows.filter(
        ~F.col("card_number").rlike(r"^\d{16}$")
        | (F.size(F.split("cardholder_name", " ")) < 2)
        | ~F.col("cardholder_address").contains("\n")
        | ~F.col("ip_address").rlike(r"^(25[0-5]|2[0-4]\d|1?\d?\d)(\.(25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
        | (F.length("merchant_name") == 0) | (F.length("merchant_city") == 0))
    assert bad.count() == 0


def test_train_and_test_splits_never_collide(spark):
    both = G.generate_splits(spark, 1000, 300, 0.01, seed=2, as_of=AS_OF)
    assert both.select("transaction_id").distinct().count() == 1300
    counts = {r["split"]: r["f"] for r in both.groupBy("split").agg(F.sum("is_fraud").alias("f")).collect()}
    assert counts == {"train": 10, "test": 3}


def _labelled_keys(spark, n_pos, n_neg):
    pos = spark.range(n_pos).select(F.format_string("P%05d", "id").alias("k"), F.lit(1).alias("y"))
    neg = spark.range(n_neg).select(F.format_string("N%05d", "id").alias("k"), F.lit(0).alias("y"))
    return pos.unionByName(neg)


def test_stratified_split_is_exact_per_label_and_layout_free(spark):
    keys = _labelled_keys(spark, 37, 1203)
    a = stratified_split(keys, "k", "y", 0.2, 9)
    b = stratified_split(keys.repartition(5), "k", "y", 0.2, 9)
    hold = {r["y"]: r["count"] for r in a.filter("share = 'holdout'").groupBy("y").count().collect()}
    assert hold == {1: 7, 0: 240}
    assert sorted(a.collect()) == sorted(b.collect())


def test_stratified_split_refuses_a_tiny_class(spark):
    with pytest.raises(ValueError):
        stratified_split(_labelled_keys(spark, 4, 100), "k", "y", 0.2, 1)


def test_folds_are_balanced_per_label(spark):
    folds = assign_folds(_labelled_keys(spark, 23, 501), "k", "y", 5, 4)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y, total in ((1, 23), (0, 501)):
        per = [r["count"] for r in sizes if r["y"] == y]
        assert sum(per) == total and len(per) == 5
        assert max(per) - min(per) <= 1


def test_base_distributions_at_full_size(spark):
    rows = G.base_transactions(spark, 100000, 42, AS_OF)
    n = rows.count()
    assert n == 100000
    for col, values in (("merchant_category", 5), ("transaction_type", 3), ("device_type", 4)):
        for r in rows.groupBy(col).count().collect():
            assert abs(r["count"] / n - 1 / values) <= 0.01
    median = rows.agg(F.percentile("amount", 0.5)).first()[0]
    assert abs(median - 54.6) <= 0.03 * 54.6
    assert rows.filter("is_fraud != 0").count() == 0
