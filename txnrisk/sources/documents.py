"""The dashboard's statistics document as a single JSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATS_SCHEMA = T.StructType([
    T.StructField("date", T.ArrayType(T.DateType())),
    T.StructField("fraud_rate", T.ArrayType(T.DoubleType())),
    T.StructField("avg_fraud_rate", T.DoubleType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("detected_fraud", T.LongType()),
])


def write_document(doc: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-row document as one JSON file in the folder ``path``."""
    doc.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read statistics documents written by ``write_document``."""
    return spark.read.schema(STATS_SCHEMA).json(path)
