"""The processed feature table as Parquet partitioned by category, then label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import PARTITION_COLUMNS, PROCESSED_COLUMNS, PROCESSED_SCHEMA
from txnrisk.session import cut_lineage


def write_processed(df: DataFrame, path: str, mode: str = "errorifexists",
                    partition_by: Sequence[str] = tuple(PARTITION_COLUMNS)) -> None:
    """Write one folder level per partition column (NULL gets its own folder).

    The ``rebalance`` hint groups rows by folder so each folder gets few files,
    while AQE splits an oversized folder (a hot category) into several tasks.
    ``mode`` is explicit so a rerun replaces (``overwrite``) or refuses
    (``errorifexists``), never appends by accident.
    """
    (df.hint("rebalance", *partition_by)
       .write.mode(mode).partitionBy(*partition_by).parquet(path))


def read_processed(spark: SparkSession, path: str,
                   categories: Sequence[str] | None = None) -> DataFrame:
    """Read the table from its root with the explicit processed schema.

    Partition values come back typed from the folder names.  ``categories``
    (exact text) prunes the scan to those folders only.  Empty text has the folder
    of missing values; cleaning leaves no category missing, so it comes back as
    empty text.
    """
    df = spark.read.schema(PROCESSED_SCHEMA).parquet(path)
    if categories is not None:
        wanted = F.col("merchant_category").isin(*categories)
        df = df.filter(wanted | F.col("merchant_category").isNull() if "" in categories else wanted)
    return df.withColumn("merchant_category", F.coalesce("merchant_category", F.lit(""))).select(*PROCESSED_COLUMNS)


def _partition_folder(spark: SparkSession, row, partition_by: Sequence[str]) -> str:
    """Folder of one partition, escaped exactly as Spark names it on write."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    parts = []
    for c in partition_by:
        v = row[c]
        parts.append(utils.getPartitionPathString(c, None if v is None else str(v)))
    return "/".join(parts)


def _partition_filter(rows, partition_by: Sequence[str]):
    """A filter selecting exactly the given partitions (NULL values included)."""
    cond = F.lit(False)
    for row in rows:
        one = F.lit(True)
        for c in partition_by:
            one = one & F.col(c).eqNullSafe(F.lit(row[c]))
        cond = cond | one
    return cond


def upsert_processed(spark: SparkSession, batch: DataFrame, path: str,
                     key: str = "transaction_id",
                     partition_by: Sequence[str] = tuple(PARTITION_COLUMNS)) -> None:
    """Merge ``batch`` (one row per key) into the partitioned table at ``path``.

    A key present in the batch loses its old row, wherever it was; new keys
    are inserted.  Only the partitions that lose or gain a row are read and
    rewritten, with dynamic partition overwrite.  Finding them scans the key
    and partition columns of the table once; their list (at most the table's
    partition count) becomes a partition filter, so the other folders are
    never read.  The new content of the touched partitions is checkpointed to
    the shared folder before the write, so the write never reads from the
    folders it replaces.
    """
    parts = list(partition_by)
    batch = cut_lineage(batch.select(*PROCESSED_COLUMNS))  # read four times below
    existing = read_processed(spark, path)
    keys = batch.select(key)
    replaced = existing.join(keys, key, "left_semi").select(*parts)
    # Bounded by the number of partitions of the table, so it may reach the driver.
    touched = replaced.unionByName(batch.select(*parts)).distinct().collect()
    if not touched:
        return
    kept = existing.filter(_partition_filter(touched, parts)).join(keys, key, "left_anti")
    content = kept.unionByName(batch).checkpoint(eager=True)
    present = {tuple(r) for r in content.select(*parts).distinct().collect()}
    # Partitions whose every row moved elsewhere.
    emptied = [r for r in touched if tuple(r[c] for c in parts) not in present]
    (content.hint("rebalance", *parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
    # An emptied partition is replaced by an empty file.
    for row in emptied:
        folder = f"{path.rstrip('/')}/{_partition_folder(spark, row, parts)}"
        empty = spark.createDataFrame([], PROCESSED_SCHEMA).drop(*parts)
        empty.write.mode("overwrite").parquet(folder)
