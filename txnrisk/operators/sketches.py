"""Approximate aggregates whose memory does not grow with the data.

* ``approx_quantiles``: Spark's mergeable quantile summary per group
  (``percentile_approx``); the rank error is at most rows / accuracy and the
  returned values are values of the group.
* ``approx_distinct``: HyperLogLog++ per group (``approx_count_distinct``).
* ``heavy_hitters``: Misra-Gries summaries.  Each map task folds its Arrow
  batches into at most ``k`` counters; only those summaries are shuffled and
  summed.  Counts are underestimated by at most rows / (k + 1) in total, so
  every value holding ``support`` of the rows is reported and nothing below
  ``support - error`` is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage


def approx_quantiles(df: DataFrame, col: str | Column, probs: Sequence[float],
                     by: Sequence[str] = (), names: Sequence[str] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Columns ``*by, rows`` and one column per probability (default ``p50`` ...)."""
    c = F.col(col) if isinstance(col, str) else col
    names = list(names) if names else [f"p{round(p * 100):d}" for p in probs]
    q = F.percentile_approx(c.cast("double"), [float(p) for p in probs], accuracy)
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(*by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, col: str | Column, by: Sequence[str | Column] = (),
                    rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """Columns ``*by, rows`` and the approximate distinct count of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               F.approx_count_distinct(c, rsd).cast("bigint").alias(name))


def _summarise(col: str, k: int):
    """Per-partition Misra-Gries fold over Arrow batches, vectorised per batch."""

    def run(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            values = pdf[col].dropna()
            rows += len(values)
            if values.empty:
                continue
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                floor = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > floor] - floor
        out = pd.DataFrame({"value": summary.index.astype(object), "count": summary.values,
                            "rows": 0})
        total = pd.DataFrame({"value": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Values of ``col`` (NULLs ignored) holding at least ``support`` of the rows.

    Returns ``col, est_rows``: est_rows is at most the true count and at most
    ``error`` x rows below it.  Values with fewer than ``(support - error)`` x
    rows never appear.  One pass over the data; each task keeps at most
    ``ceil(1 / error)`` counters.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)
    parts = (df.select(F.col(col).cast("string").alias(col))
             .mapInPandas(_summarise(col, k), "value string, count bigint, rows bigint"))
    # The small summary table is read twice below, the data only once.
    merged = cut_lineage(parts.groupBy("value").agg(F.sum("count").alias("est"), F.sum("rows").alias("n")))
    # Total row count as a scalar subquery over the same small summary table.
    total = merged.filter(F.col("value").isNull()).select(F.sum("n")).scalar()
    return (merged.filter(F.col("value").isNotNull() & (F.col("est") >= (support - error) * total))
            .select(F.col("value").alias(col), F.col("est").cast("bigint").alias("est_rows")))
