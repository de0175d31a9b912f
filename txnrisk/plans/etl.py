"""The ETL jobs: raw drops to the partitioned feature table, and the sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import clean as C
from txnrisk.operators import incremental as inc
from txnrisk.operators import reports as R
from txnrisk.operators import restatement as RS
from txnrisk.schemas import RAW_COLUMNS, RAW_TABLE_SCHEMA
from txnrisk.session import cut_lineage, ensure_utc, run_dir
from txnrisk.sources import csv as csv_io
from txnrisk.sources import documents
from txnrisk.sources import parquet as pq


def landed_path(data_dir: str) -> str:
    """Where the raw transaction table lies in a folder of tables."""
    return os.path.join(data_dir, "card_txns.parquet")


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction table, read with its explicit schema."""
    ensure_utc(spark)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(landed_path(data_dir))


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transactions of the month after the landed ones."""
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(os.path.join(data_dir, "incoming_txns.parquet"))


def run_etl(raw: DataFrame, out: str, mode: str = "errorifexists", keep: str = "latest") -> None:
    """Clean raw rows and write the partitioned feature table at ``out``."""
    pq.write_processed(C.clean_transactions(raw, keep=keep), out, mode=mode)


def prepare_features_etl(spark: SparkSession, data_dir: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Raw drops to the feature table on disk, read back from its root.

    ``out`` is the table's place (default: a new folder under the shared one).
    A table already there is refused unless ``mode`` is ``overwrite``.
    """
    out = out or os.path.join(run_dir(spark, "processed"), "transactions")
    run_etl(read_landed(spark, data_dir), out, mode=mode)
    return pq.read_processed(spark, out)


def parquet_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table partitioned by category then label; read it back."""
    out = os.path.join(run_dir(spark, "partitioned"), "transactions")
    cleaned = C.clean_transactions(read_landed(spark, data_dir))
    pq.write_processed(cleaned, out, mode="overwrite")
    return pq.read_processed(spark, out)


def parquet_scan(spark: SparkSession, data_dir: str,
                 categories: tuple[str, ...] = ("retail", "food")) -> DataFrame:
    """Training input for some categories, reading only their folders."""
    out = os.path.join(run_dir(spark, "scan"), "transactions")
    run_etl(read_landed(spark, data_dir), out)
    return pq.read_processed(spark, out, categories=list(categories))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as header CSV and read the files back as text."""
    out = os.path.join(run_dir(spark, "csv"), "raw")
    raw = read_landed(spark, data_dir).select(*RAW_COLUMNS)
    csv_io.write_raw(raw, out, mode="errorifexists")
    return csv_io.read_raw(spark, out).drop("source_path")


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows with unusable timestamp or amount text and set them aside.

    Quarantined rows are written unchanged, with their reasons, to their own
    table; the returned table keeps every row.
    """
    flagged = R.quarantine_reasons(read_landed(spark, data_dir))
    out = os.path.join(run_dir(spark, "quarantine"), "rows")
    flagged.filter("quarantined").drop("quarantined").write.mode("errorifexists").parquet(out)
    return flagged.select("transaction_id", "ingested_at", "quarantined", "reasons")


def landing_etl(spark: SparkSession, prefix: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Every CSV file under ``prefix`` cleaned into the feature table at ``out``.

    The files carry no arrival time, so among repeated ids the earliest event
    time survives (ties broken by the other columns).
    """
    ensure_utc(spark)
    raw = csv_io.typed_raw(csv_io.read_raw(spark, prefix))
    run_etl(raw, out, mode=mode, keep="earliest")
    return pq.read_processed(spark, out)


def publish_fraud_stats(spark: SparkSession, data_dir: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Build the dashboard's statistics document, write it, and read it back.

    ``out`` is the document's place (default: a new folder under the shared one).
    A document already there is refused unless ``mode`` is ``overwrite``.
    """
    raw = read_landed(spark, data_dir)
    doc = R.stats_document(C.current_table(raw))
    out = out or os.path.join(run_dir(spark, "published"), "fraud_stats")
    documents.write_document(doc, out, mode=mode)
    return documents.read_document(spark, out)


def stats_restatement_history(spark: SparkSession, data_dir: str, document_out: str | None = None,
                              history_out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The published figures as they stood after each day's arrivals, and the days restated since.

    Writes the latest statistics document to ``document_out`` and the history to
    ``history_out`` (default: new folders under the shared one).  With ``mode``
    ``overwrite`` a rerun replaces both.
    """
    changes = cut_lineage(RS.figure_changes(read_landed(spark, data_dir)))
    days = changes.groupBy(F.col("day").alias("date")).agg(
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("fraud_cases"))
    document_out = document_out or os.path.join(run_dir(spark, "published"), "fraud_stats")
    documents.write_document(R.document_of_days(days.where("transactions > 0")), document_out, mode=mode)
    history_out = history_out or os.path.join(run_dir(spark, "restatements"), "history")
    history = RS.restatement_history(changes)
    history.write.mode(mode).parquet(history_out)
    return spark.read.schema(history.schema).parquet(history_out)


UPSERT_CUTOFF = "2025-11-15 00:00:00"


def upsert_processed_transactions(spark: SparkSession, data_dir: str,
                                  cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Write the table of rows landed before ``cutoff``, then merge the later rows in.

    Each side keeps the latest arrival of every id, so the merged table is
    the current table of all rows.
    """
    raw = read_landed(spark, data_dir)
    at = F.to_timestamp(F.lit(cutoff))
    out = os.path.join(run_dir(spark, "upsert"), "transactions")
    run_etl(raw.filter(F.col("ingested_at") < at), out)
    batch = C.clean_transactions(raw.filter(F.col("ingested_at") >= at), keep="latest")
    pq.upsert_processed(spark, batch, out)
    return pq.read_processed(spark, out)


def incremental_etl_append(spark: SparkSession, data_dir: str, files_per_run: int = 64,
                           runs_before_stop: int = 2) -> DataFrame:
    """Incremental runs over the raw drops, stopped after a few runs and restarted.

    The restart shares nothing with the first runs but the two folders.
    """
    work = run_dir(spark, "incremental")
    table, progress = os.path.join(work, "transactions"), os.path.join(work, "progress")
    raw = read_landed(spark, data_dir)
    inc.run_until_done(spark, raw, table, progress, files_per_run, max_runs=runs_before_stop)
    inc.run_until_done(spark, read_landed(spark, data_dir), table, progress, files_per_run)
    return pq.read_processed(spark, table)
