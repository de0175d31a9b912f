"""Preparation of a training corpus: from raw documents to a mixed, clean set.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns
a table; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontaminate import remove_contaminated
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.near_dedup import near_duplicates
from txnrisk.llm.quality import keep_good, learn_quality
from txnrisk.llm.storage import saved
from txnrisk.session import table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs, learn_quality(docs, table(spark, data_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents repeat, and copies of which nothing else is left."""
    clean = drop_repeated_lines(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and rows without id.

    Rows that share an id are judged and removed by their own texts.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id", "text_hash")
    same = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the table ``benchmark``."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take sources by weight; documents repeat as their source's target asks."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written once."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
