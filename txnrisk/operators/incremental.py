"""Incremental ETL over arriving source files, with saved progress.

Each run takes the raw source files not yet recorded in the progress table,
oldest first (by first arrival), optionally at most ``max_files`` of them,
and appends to the processed table only the transaction ids it does not
hold yet; a transaction re-delivered in a later file never adds a row.
Inside one run the copy from the earliest file wins, so a run over several
files equals a sequence of one-file runs.

The rows are written before the files are recorded.  A run that stops in
between is repeated in full by the next run, and the anti-join against the
table makes that repeat add nothing twice.  Progress and table are plain
Parquet folders, so a restart needs nothing but their paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.clean import clean_rows, deduplicate, select_features
from txnrisk.schemas import PARTITION_COLUMNS, PROCESSED_COLUMNS
from txnrisk.sources.parquet import read_processed
from txnrisk.session import cut_lineage, path_exists

PROGRESS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("first_arrival", T.TimestampType()),
    T.StructField("run", T.LongType())])


def read_progress(spark: SparkSession, progress: str) -> DataFrame:
    """Source files already processed, with the run that processed them."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress)


def landed_files(raw: DataFrame) -> DataFrame:
    """One row per source file with its first arrival time."""
    return raw.groupBy("source_file").agg(F.min("ingested_at").alias("first_arrival"))


def pending_files(spark: SparkSession, files: DataFrame, progress: str) -> DataFrame:
    """The landed files that no run has processed yet."""
    if path_exists(spark, progress):
        files = files.join(read_progress(spark, progress).select("source_file"),
                           "source_file", "left_anti")
    return files


def run_once(spark: SparkSession, raw: DataFrame, table: str, progress: str,
             max_files: int | None = None, calendar: str = "sunday1",
             files: DataFrame | None = None) -> int:
    """Process the next pending files; returns how many files the run took.

    ``files`` is the list of ``landed_files`` where the caller holds it already;
    otherwise the raw rows are scanned for it.
    """
    pending = pending_files(spark, landed_files(raw) if files is None else files, progress)
    if max_files is not None:
        pending = pending.orderBy("first_arrival", "source_file").limit(int(max_files))
    # The file list of one run is checkpointed so rows and progress agree on it.
    chosen = pending.checkpoint(eager=True)
    if chosen.isEmpty():
        return 0
    if max_files is not None:  # at most max_files names: the scan skips row groups without them
        raw = raw.filter(F.col("source_file").isin([r[0] for r in chosen.select("source_file").collect()]))
    rows = raw.join(chosen, "source_file")
    first = deduplicate(rows, ["transaction_id"],
                        [F.col("first_arrival"), F.col("source_file"), F.col("ingested_at")])
    new = select_features(clean_rows(first.drop("first_arrival"), calendar))
    if path_exists(spark, table):
        # The table's ids are first cut to those of this run (Spark broadcasts
        # the run's ids where they are few, and the table is not shuffled then),
        # and the run drops them.
        held = read_processed(spark, table).select("transaction_id")
        held_here = held.join(new.select("transaction_id"), "transaction_id", "left_semi")
        new = new.join(held_here, "transaction_id", "left_anti")
    (new.select(*PROCESSED_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table))
    run_id = 1
    if path_exists(spark, progress):
        run_id = (read_progress(spark, progress).agg(F.max("run")).first()[0] or 0) + 1
    (chosen.withColumn("run", F.lit(run_id).cast("bigint")).select(*PROGRESS_SCHEMA.fieldNames())
     .write.mode("append").parquet(progress))
    return chosen.count()


def run_until_done(spark: SparkSession, raw: DataFrame, table: str, progress: str,
                   max_files: int | None = None, max_runs: int | None = None) -> int:
    """Repeat ``run_once`` until no file is pending or ``max_runs`` runs were made."""
    runs, files = 0, cut_lineage(landed_files(raw))
    while max_runs is None or runs < max_runs:
        if run_once(spark, raw, table, progress, max_files, files=files) == 0:
            break
        runs += 1
    return runs
