"""Exact, reproducible sampling and splitting by hash rank.

Every key gets a 63-bit pseudo-random number from (seed, key).  Ranking keys
by that number within a group gives exact sample sizes, exact per-label
holdout shares and balanced folds, independent of how the data is
partitioned.  The rank is computed without a global sort: rows are counted
per hash bucket (the top bits), a running offset per bucket comes from that
small histogram, and rows are ranked only inside their own bucket.  A sample
needs ranks only in the bucket where its quota ends: every other row is in or
out by its bucket alone and is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"


def hash_number(key: Column | str, seed: int, salt: str = "") -> Column:
    """Non-negative 63-bit pseudo-random number of (seed, salt, key)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{salt}"), key), 1)


def _bucketed(df: DataFrame, key: str, seed: int, by: Sequence[str], bits: int, salt: str) -> DataFrame:
    """Add ``_h``, ``_bucket``, its size ``_c``, the rows before it ``_off``, and ``_group_rows``.

    ``by`` must have few distinct values (a label): the bucket histogram has
    at most 2**bits rows per group and is broadcast.
    """
    keys = list(by) or [_ALL]
    base = df if by else df.withColumn(_ALL, F.lit(0))
    base = (base.withColumn("_h", hash_number(key, seed, salt))
            .withColumn("_bucket", F.shiftrightunsigned("_h", 63 - bits)))
    counts = base.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            "_c", F.sum("_c").over(Window.partitionBy(*keys)).alias("_group_rows"))
    return base.join(F.broadcast(offsets), [*keys, "_bucket"]).drop(_ALL)


def _rank(key: str, by: Sequence[str]) -> Column:
    """Place of a bucketed row within its ``by`` group, from 0."""
    inside = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    return F.col("_off") + F.row_number().over(inside) - 1


def hash_rank(df: DataFrame, key: str, seed: int, by: Sequence[str] = (),
              bits: int = 16, salt: str = "") -> DataFrame:
    """Add ``_rank`` (0-based, by hash order within ``by``) and ``_group_rows``."""
    ranked = _bucketed(df, key, seed, by, bits, salt).withColumn("_rank", _rank(key, by))
    return ranked.drop("_h", "_bucket", "_off", "_c")


def _first_by_hash(df: DataFrame, key: str, ratio: float, seed: int, by: Sequence[str] = (),
                   bits: int = 16, salt: str = "") -> DataFrame:
    """Add ``selected``: true on the first int(rows x ratio) rows of each ``by`` group in hash order."""
    rows = _bucketed(df, key, seed, by, bits, salt).withColumn("_quota", _quota(F.col("_group_rows"), ratio))
    cut = (F.col("_off") < F.col("_quota")) & (F.col("_off") + F.col("_c") > F.col("_quota"))
    whole = rows.filter(~cut).withColumn("selected", F.col("_off") < F.col("_quota"))
    split = rows.filter(cut).withColumn("selected", _rank(key, by) < F.col("_quota"))
    return whole.unionByName(split).select(*df.columns, "selected")


def _quota(rows: Column, ratio: float) -> Column:
    """int(rows x ratio), truncated like Python's int() of the double product."""
    return F.floor(rows.cast("double") * F.lit(float(ratio)))


def mark_sample(df: DataFrame, key: str, ratio: float, seed: int) -> DataFrame:
    """Add ``selected``: true on exactly int(n x ratio) keys, uniformly at random."""
    return _first_by_hash(df, key, ratio, seed, salt="sample")


def stratified_split(df: DataFrame, key: str, label: str = "is_fraud",
                     holdout: float = 0.2, seed: int = 42, min_rows: int = 5) -> DataFrame:
    """Add ``share``: exactly int(holdout x rows) 'holdout' rows per label value.

    Raises ``ValueError`` when a label value has fewer than ``min_rows`` rows.
    """
    sizes = df.groupBy(label).count().collect()
    small = {r[label]: r["count"] for r in sizes if r["count"] < min_rows}
    if len(sizes) < 2 or small:
        raise ValueError(f"each label needs at least {min_rows} rows to split; "
                         f"got {dict((r[label], r['count']) for r in sizes)}")
    marked = _first_by_hash(df, key, holdout, seed, by=[label], salt="split")
    return marked.withColumn("share", F.when(F.col("selected"), "holdout").otherwise("train")).drop("selected")


def assign_folds(df: DataFrame, key: str, label: str = "is_fraud", folds: int = 5,
                 seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..folds; each fold holds within one row of 1/folds of each label."""
    ranked = hash_rank(df, key, seed, by=[label], salt="folds")
    return ranked.withColumn("fold", (F.col("_rank") % folds + 1).cast("int")).drop("_rank", "_group_rows")
