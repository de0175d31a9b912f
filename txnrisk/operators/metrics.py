"""Exact classification metrics computed as distributed aggregations.

``auc_table`` is the tie-aware area under the ROC curve (the Mann-Whitney
statistic) per group.  Scores are first counted per distinct value.  Many distinct
scores are then sorted into ranges of about ``range_rows`` each, so the running count
of lower-scored negatives is a window inside one range plus an offset per range.  The
number of ranges follows the number of scores, so no task gets more of them as data
grows, and the result is exact wherever the ranges are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

_ALL = "_all_rows"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_ranges(counts: DataFrame, order: Sequence[str], range_rows: int) -> tuple[DataFrame, int]:
    """Write ``counts`` with ``_range``, its range in the order of columns, and return the number of ranges."""
    counts = cut_lineage(counts)
    ranges = max(1, -(-counts.count() // range_rows))
    if ranges == 1:
        return counts.withColumn("_range", F.lit(0)), 1
    # Written again, because a second read could cut the ranges at other scores.
    placed = counts.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    return cut_lineage(placed), ranges


def auc_table(df: DataFrame, score: Column | str, label: Column | str,
              by: Sequence[str] = (), range_rows: int = 1_000_000,
              threshold: float | None = None) -> DataFrame:
    """Columns ``*by, positives, negatives, auc`` (auc NULL when a class is empty).

    Rows without a score, a label or a group are left out.  With ``threshold`` the confusion counts ``rows, tp, fp, tn, fn`` (flagged
    strictly above the threshold) are added from the same per-score counts.
    """
    keys = list(by) or [_ALL]
    base = df if by else df.withColumn(_ALL, F.lit(0))
    s, y = _col(score).cast("double"), _col(label)
    counts = (base.filter(s.isNotNull() & y.isNotNull())
              .groupBy(*keys, s.alias("_s"))
              .agg(F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n")))
    ranged, ranges = score_ranges(counts.dropna(subset=keys), [*keys, "_s"], range_rows)
    inside = Window.partitionBy(*keys, "_range").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.withColumn("_below", F.coalesce(F.sum("_n").over(inside), F.lit(0))).withColumn("_off", F.lit(0))
    if ranges > 1:
        earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_kn")).select(
            *keys, "_range", F.coalesce(F.sum("_kn").over(earlier), F.lit(0)).alias("_off"))
        joined = joined.drop("_off").join(offsets, [*keys, "_range"])
    wins = F.col("_p") * (F.col("_below") + F.col("_off") + 0.5 * F.col("_n"))
    aggs = [F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("positives"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("negatives"), F.sum(wins).alias("_u")]
    if threshold is not None:
        above = F.col("_s") > F.lit(threshold)
        aggs += [F.sum(F.col("_p") + F.col("_n")).cast("bigint").alias("rows"),
                 F.sum(F.when(above, F.col("_p")).otherwise(0)).cast("bigint").alias("tp"),
                 F.sum(F.when(above, F.col("_n")).otherwise(0)).cast("bigint").alias("fp"),
                 F.sum(F.when(~above, F.col("_n")).otherwise(0)).cast("bigint").alias("tn"),
                 F.sum(F.when(~above, F.col("_p")).otherwise(0)).cast("bigint").alias("fn")]
    out = joined.groupBy(*by).agg(*aggs)  # without groups one row, also for no input
    out = out.withColumn("auc", F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                       F.col("_u") / (F.col("positives") * F.col("negatives"))))
    return out.drop("_u")


def threshold_sweep(df: DataFrame, prob: Column | str, label: Column | str,
                    thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts, precision and recall at each threshold in one pass."""
    p, y = _col(prob), _col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = p > F.lit(t)
        aggs += [F.count_if(flagged & (y == 1)).alias(f"tp{i}"),
                 F.count_if(flagged & (y == 0)).alias(f"fp{i}"),
                 F.count_if(~flagged & (y == 1)).alias(f"fn{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                     F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
            for i, t in enumerate(thresholds)]
    long = wide.select(F.inline(F.array(*rows)))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select("threshold", "tp", "fp", "fn",
                       F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                       F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))
