"""Raw CSV drops: read every file under a prefix, bind columns by each file's header.

Spark's CSV reader takes column names from one header for all files, so a
file whose header lists columns in another order would be read wrongly.
Instead the first line of each file gives its column names, every record is
read by position, and values are mapped to names through that small per-file
table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schemas import RAW_COLUMNS, RAW_INT_COLUMNS
from txnrisk.session import cut_lineage

# Stands for a quoted empty field while reading, so "" stays empty text
# while an empty unquoted field becomes NULL.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_READ_OPTIONS = {
    "header": "true", "enforceSchema": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARK, "mode": "PERMISSIVE", "recursiveFileLookup": "true",
}

#: Header text up to this length in all goes to every task, so the records are not shuffled.
BROADCAST_CHARS = 64 << 20

_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _headers(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per file: ``_file`` and the column names on its first line with text."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(prefix)
             .select(F.col("_metadata.file_path").alias("_file"), "value", F.struct(
                 "_metadata.file_block_start", F.monotonically_increasing_id()).alias("_seq"))
             .filter(F.trim("value") != ""))
    first = lines.groupBy("_file").agg(F.min_by("value", "_seq").alias("_line"))
    bare = lambda n: F.replace(F.regexp_replace(n, '^\ufeff?"?|"?$', ""), F.lit('""'), F.lit('"'))
    return cut_lineage(first.select("_file", F.transform(
        F.split("_line", _COMMA_OUTSIDE_QUOTES, -1), bare).alias("_names")))


def _path_only(p: str) -> str:
    p = p[5:] if p.startswith("file:") else p
    return os.path.abspath(p) if "://" not in p else p.rstrip("/")


def read_raw(spark: SparkSession, prefix: str, columns: list[str] | None = None,
             multiline: bool = True) -> DataFrame:
    """Every header CSV under ``prefix`` as one table of text columns.

    Returns ``source_path`` (path relative to the prefix) and ``columns``
    (default: the 19 raw columns), bound by header name per file.  A
    header-only file adds no rows; an empty field is NULL, a quoted empty
    field is empty text.  ``multiline`` keeps quoted line breaks inside one
    record; such files are read whole, one task per file.  The header itself
    must be on one line.
    """
    columns = list(columns or RAW_COLUMNS)
    headers = _headers(spark, prefix)
    width, size = headers.agg(F.max(F.size("_names")), F.sum(F.length(F.concat_ws(",", "_names")))).first()
    width = width or len(columns)
    # Where each wanted column stands is looked up once a file, not once a record.
    headers = headers.select("_file", F.array(
        *[F.array_position("_names", F.lit(c)).cast("int") for c in columns]).alias("_places"))
    if (size or 0) <= BROADCAST_CHARS:
        headers = F.broadcast(headers)
    positional = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    options = dict(_READ_OPTIONS, multiLine=str(multiline).lower())
    records = spark.read.schema(positional).options(**options).csv(prefix)
    data = records.select(F.col("_metadata.file_path").alias("_file"), F.array(
        *[F.col(f"c{i}") for i in range(width)]).alias("_values")).join(headers, "_file")
    base = _path_only(prefix).rstrip("/") + "/"
    # File paths come percent-encoded; a plus sign stands for itself in them.
    file = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    rel = F.substr(file, F.instr(file, base) + len(base))

    def value(place: Column) -> Column:
        v = F.get("_values", place - 1)  # NULL at -1, for a column that the file lacks
        return F.when(v == F.lit(EMPTY_MARK), F.lit("")).otherwise(v)

    # One expression for all columns keeps the generated code small enough for the JVM to compile.
    found = data.select(rel.alias("source_path"), F.transform("_places", value).alias("_found"))
    return found.select("source_path", *[F.get("_found", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def typed_raw(df: DataFrame) -> DataFrame:
    """Raw text rows with the label and calendar fields read as integers."""
    return df.withColumns({c: F.col(c).try_cast("int") for c in RAW_INT_COLUMNS if c in df.columns})


def _field(value: Column) -> Column:
    """One CSV field: NULL is empty; empty text, edge white space and special characters are quoted."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    special = (value == "") | value.rlike('[",\\r\\n]|^\\s|\\s$')
    return F.coalesce(F.when(special, quoted).otherwise(value), F.lit(""))


def write_raw(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV files, each with a header line.

    Fields with a comma, quote, line break or edge white space are quoted,
    inner quotes doubled; NULL is an empty field and empty text is ``""``.
    Reading the files back with ``read_raw`` returns the same text.  Spark's
    CSV writer cannot quote edge white space, so the lines are built here and
    written as text files.
    """
    header = F.lit(",".join(df.columns) + "\n")
    # Each task writes one file, and the ids of its rows count from a multiple of 2^33.
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    line = F.concat_ws(",", *[_field(F.col(c).cast("string")) for c in df.columns])
    (df.select(F.concat(F.when(first, header).otherwise(""), line).alias("line"))
     .write.mode(mode).option("maxRecordsPerFile", 0).text(path))
