"""Removal of lines that many documents repeat, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.text import WHITE_SPACE, ascii_lower, whole
from txnrisk.session import table


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in the ascending array ``dropped``: the runs between them."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    end = lambda i: F.coalesce(F.get(dropped, i), F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)),
                                 lambda i: F.slice(lines, start(i) + 1, end(i) - start(i))))


def _cleaned(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """For each row of ``docs``: the row itself as ``doc``, the ``kept`` text, n_lines and n_dropped.

    Lines travel as 128-bit hashes.  Only the last step moves texts, once.
    """
    row = [F.coalesce("doc_id", F.lit(-1)).alias("row_doc"), F.xxhash64("doc_id", "text").alias("row_hash")]
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = saved(docs.select("doc_id", *row, F.posexplode(F.split(whole("text"), "\n")).alias("at", "line"))
                  .select("doc_id", "row_doc", "row_hash", "at", key.alias("key"))
                  .where(F.char_length("key") >= min_chars)
                  .select("doc_id", "row_doc", "row_hash", "at", F.xxhash64("key").alias("h1"),
                          F.xxhash64(F.lit(1), "key").alias("h2")), "line-keys")
    repeated = saved(lines.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2")
                     .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
                     .where(F.col("n_docs") >= min_docs), "repeated-lines")
    dropped = (lines.join(repeated, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("row_doc", "row_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    found = (docs.select(F.struct(*docs.columns).alias("doc"), *row).join(dropped, ["row_doc", "row_hash"], "left")
             .withColumn("lines", F.split(whole("doc.text"), "\n")))
    kept = F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    return found.select("doc", F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept).alias("kept"),
                        F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _with_kept_text(docs: DataFrame) -> list[Column]:
    return [F.col("kept").alias("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents hold, but for one of them.

    Lines are compared without white space at their ends and with A-Z as a-z; those
    of fewer than ``min_chars`` characters always stay.  A repeated line stays in the
    document with the largest doc_id that holds it, as often as it stands there.
    Returns the columns of ``docs`` with the remaining lines as ``text``.  A null text stays
    null and counts as one empty line.  Rows with one doc_id count as one document; a row
    without doc_id keeps no repeated line.  Rows of which only white space is left are
    copies of what stays elsewhere, and go; rows that lost no line always stay.
    """
    found = _cleaned(docs, min_docs, min_chars)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("kept", F.lit(WHITE_SPACE)) == "")
    return found.where(~emptied).select(*_with_kept_text(docs))


def count_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """All rows of ``docs`` as ``drop_repeated_lines`` leaves them, emptied ones too: doc_id, text, n_lines, n_dropped."""
    return _cleaned(docs, min_docs, min_chars).select(
        F.col("doc.doc_id").alias("doc_id"), F.col("kept").alias("text"), "n_lines", "n_dropped")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a checksum of what remains."""
    clean = count_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(whole("text").cast("binary"), 256).alias("kept_sha256"))
