"""Intermediate tables of the corpus operators, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.session import run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read files that survive lost executors instead of recomputing.  The
    shuffle files behind ``df`` are freed as soon as it is written.
    """
    path = run_dir(df.sparkSession, name) + "/table"
    before = df.sparkSession.conf.get(FREE_SHUFFLES)
    df.sparkSession.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        df.sparkSession.conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
