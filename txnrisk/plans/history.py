"""The stored daily fraud-rate history built from published documents."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import stats as S
from txnrisk.session import cut_lineage, path_exists, run_dir


def day_winners(points: DataFrame) -> DataFrame:
    """Per day: the winning point and how many documents gave a value."""
    key = F.struct(F.col("published_at"), F.col("snapshot_id"), (-F.col("position")).alias("neg_pos"),
                   F.col("fraud_rate"))
    return (points.groupBy("day")
            .agg(F.max(key).alias("_w"), F.count_distinct("snapshot_id").alias("documents"))
            .select("day", F.col("_w.fraud_rate").alias("fraud_rate"),
                    F.col("_w.snapshot_id").alias("snapshot_id"),
                    F.col("_w.published_at").alias("published_at"),
                    (-F.col("_w.neg_pos")).alias("position"), "documents"))


def upsert_days(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge day rows of new documents into stored day rows (documents disjoint)."""
    key = F.struct("published_at", "snapshot_id", (-F.col("position")).alias("neg_pos"), "fraud_rate")
    both = existing.unionByName(batch)
    return (both.groupBy("day")
            .agg(F.max(key).alias("_w"), F.sum("documents").cast("bigint").alias("documents"))
            .select("day", F.col("_w.fraud_rate").alias("fraud_rate"),
                    F.col("_w.snapshot_id").alias("snapshot_id"),
                    F.col("_w.published_at").alias("published_at"),
                    (-F.col("_w.neg_pos")).alias("position"), "documents"))


def merge_published(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Merge published documents into the daily history stored at ``root``; return the history.

    Documents merged before are left out, so a repeated call changes nothing.
    Each merge writes a new table of days and then records its documents with
    that table's name; a merge stopped in between leaves the old history valid.
    """
    record = os.path.join(root, "documents")
    fresh, version, stored = snapshots.filter(F.col("published_at").isNotNull()), 0, None
    if path_exists(spark, record):
        merged = spark.read.parquet(record)
        last = merged.orderBy(F.col("version").desc()).first()
        version, stored = last["version"], spark.read.parquet(os.path.join(root, last["days"]))
        done = merged.select(F.col("snapshot_id").alias("_id"), F.col("published_at").alias("_at"))
        fresh = fresh.join(done, F.col("snapshot_id").eqNullSafe(F.col("_id"))
                           & (F.col("published_at") == F.col("_at")), "left_anti")
    fresh = cut_lineage(fresh)
    if stored is None or not fresh.isEmpty():
        days = day_winners(S.usable_points(S.load_fraud_stats(fresh)))
        name = f"days-{version + 1}-{uuid.uuid4().hex[:8]}"
        (days if stored is None else upsert_days(stored, days)).write.parquet(os.path.join(root, name))
        stored = spark.read.parquet(os.path.join(root, name))
        if not fresh.isEmpty():
            (fresh.select("snapshot_id", "published_at", F.lit(version + 1).alias("version"), F.lit(name).alias("days"))
             .distinct().write.mode("append").parquet(record))
    return stored.select("day", "fraud_rate", "snapshot_id", "documents")


def merged_history(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """All published documents merged into one daily history, the latest publication last."""
    latest = snapshots.agg(F.max("published_at")).first()[0]
    root = os.path.join(run_dir(spark, "fraud_history"), "history")
    merge_published(spark, snapshots.filter(F.col("published_at") < F.lit(latest)), root)
    return merge_published(spark, snapshots, root)
