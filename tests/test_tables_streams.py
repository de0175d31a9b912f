"""Sinks, merges, incremental runs and streams: results equal their one-shot batch forms."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import  spark_rows
from txnrisk.operators import clean as C
from txnrisk.operators import incremental as inc
from txnrisk.plans.etl import read_landed
from txnrisk.schemas import PROCESSED_COLUMNS, RAW_COLUMNS
from txnrisk.session import run_dir
from txnrisk.sources import csv as csv_io
from txnrisk.sources import parquet as pq


def _processed_row(tid, category, fraud, amount):
    ts = dt.datetime(2025, 10, 3, 23, 0, 0)
    return (tid, ts, amount, None, category, "m", "c", "USA", "online", "mobile",
            23, 6, 10, 1, 1, 0, 1, 1, fraud)


def test_upsert_moves_updates_inserts_and_empties_partitions(spark):
    from txnrisk.schemas import PROCESSED_SCHEMA
    path = os.path.join(run_dir(spark, "test-upsert"), "t")
    existing = [_processed_row("A", "food", 0, 1.0), _processed_row("B", "food", 0, 2.0),
                _processed_row("C", "travel", 1, 3.0), _processed_row("D", "retail", None, 4.0)]
    pq.write_processed(spark.createDataFrame(existing, PROCESSED_SCHEMA), path)
    # C leaves travel/1, which becomes empty; A changes amount; E is new; D keeps a NULL label.
    batch = [_processed_row("C", "food", 0, 30.0), _processed_row("A", "food", 0, 10.0),
             _processed_row("E", "travel", 0, 5.0)]
    pq.upsert_processed(spark, spark.createDataFrame(batch, PROCESSED_SCHEMA), path)
    got = sorted((r["transaction_id"], r["merchant_category"], r["is_fraud"], r["amount"])
                 for r in pq.read_processed(spark, path).collect())
    assert got == [("A", "food", 0, 10.0), ("B", "food", 0, 2.0), ("C", "food", 0, 30.0),
                   ("D", "retail", None, 4.0), ("E", "travel", 0, 5.0)]


def test_csv_round_trip_keeps_text(spark, odd):
    raw = read_landed(spark, odd).select(*RAW_COLUMNS)
    path = os.path.join(run_dir(spark, "test-csv"), "raw")
    csv_io.write_raw(raw, path)
    back = csv_io.read_raw(spark, path).drop("source_path")
    text = raw.select(*[F.col(c).cast("string") for c in RAW_COLUMNS])
    assert back.exceptAll(text).isEmpty() and text.exceptAll(back).isEmpty()


def test_incremental_restart_equals_one_uninterrupted_run(spark, sf0001):
    raw = read_landed(spark, sf0001)
    work = run_dir(spark, "test-incremental")
    t1, p1 = os.path.join(work, "a", "t"), os.path.join(work, "a", "p")
    t2, p2 = os.path.join(work, "b", "t"), os.path.join(work, "b", "p")
    inc.run_until_done(spark, raw, t1, p1, max_files=None)
    inc.run_until_done(spark, raw, t2, p2, max_files=37, max_runs=3)
    inc.run_until_done(spark, read_landed(spark, sf0001), t2, p2, max_files=37)
    assert inc.run_once(spark, raw, t2, p2) == 0
    one, resumed = pq.read_processed(spark, t1), pq.read_processed(spark, t2)
    assert sorted(one.collect()) == sorted(resumed.collect())
    progress = inc.read_progress(spark, p2)
    assert progress.count() == progress.select("source_file").distinct().count() \
        == raw.select("source_file").distinct().count()
    assert resumed.count() == raw.select("transaction_id").distinct().count()


def _land_drops(spark, data_dir, folder, drops, upto):
    raw = read_landed(spark, data_dir)
    files = [r["source_file"] for r in raw.groupBy("source_file").agg(F.min("ingested_at").alias("a"))
             .orderBy("a", "source_file").collect()]
    per = -(-len(files) // drops)
    for i in range(upto):
        chunk = files[i * per:(i + 1) * per]
        target = os.path.join(folder, f"drop-{i:04d}")
        if chunk and not os.path.exists(target):
            raw.filter(F.col("source_file").isin(chunk)).coalesce(1).write.parquet(target)


def test_clean_plan_shuffles_once_without_python(spark, sf0001):
    plan = C.clean_transactions(read_landed(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_partition_filters_reach_the_scan(spark, sf0001):
    path = os.path.join(run_dir(spark, "test-prune"), "t")
    pq.write_processed(C.clean_transactions(read_landed(spark, sf0001)), path)
    df = pq.read_processed(spark, path, categories=["food"]).filter(F.col("amount") > 10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(merchant_category" in plan
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,10.0)]" in plan
    assert df.columns == PROCESSED_COLUMNS


def test_csv_split_files_bind_by_their_own_header(spark, sf0001):
    raw = (read_landed(spark, sf0001).select(*RAW_COLUMNS)
           .withColumn("cardholder_address", F.regexp_replace("cardholder_address", "\n", " ")))
    path = os.path.join(run_dir(spark, "test-csv-split"), "raw")
    csv_io.write_raw(raw.coalesce(2), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        back = csv_io.read_raw(spark, path, multiline=False)
        assert back.rdd.getNumPartitions() > 2
        back = back.drop("source_path").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    text = raw.select(*[F.col(c).cast("string") for c in RAW_COLUMNS]).collect()
    assert sorted(back, key=repr) == sorted(text, key=repr)


def test_dashboards_read_the_written_feature_table_alike(spark, odd):
    from txnrisk.plans import dashboard, monitoring
    from txnrisk.plans.etl import run_etl
    path = os.path.join(run_dir(spark, "test-dashboards"), "t")
    run_etl(read_landed(spark, odd), path)
    for job in (dashboard.daily_fraud_rate, dashboard.fraud_summary, dashboard.hourly_fraud_profile,
                monitoring.roc_auc, monitoring.feature_psi_drift):
        assert spark_rows(job(spark, odd, processed=path)) == spark_rows(job(spark, odd))
