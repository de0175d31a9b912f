"""Approximate aggregates and AUC against brute-force answers on small made-up rows."""

import itertools
import random

from pyspark.sql import functions as F

from txnrisk.operators import metrics as M
from txnrisk.operators import sketches as SK


def _skewed_names(spark, n=20000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 0.3:
            name = "hot"  # one value holds about a third of all rows
        elif r < 0.32:
            name = "warm"
        elif r < 0.33:
            name = None
        elif r < 0.336:
            name = "edge"
        else:
            name = f"m{rng.randrange(4000)}"
        rows.append((i, name))
    return spark.createDataFrame(rows, "id long, name string").repartition(13)


def test_heavy_hitters_bounds(spark):
    df = _skewed_names(spark)
    exact = {r["name"]: r["count"] for r in df.filter("name IS NOT NULL").groupBy("name").count().collect()}
    n = sum(exact.values())
    got = {r["name"]: r["est_rows"] for r in SK.heavy_hitters(df, "name", 0.01, 0.001).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert exact[name] - 0.001 * n <= est <= exact[name]


def test_quantiles_lie_in_the_rank_band(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.lognormvariate(3, 1), 2)) for g in ("a", "b") for _ in range(5000)]
    rows += [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r["g"]: r for r in SK.approx_quantiles(df, "x", [0.5, 0.9, 0.99], by=["g"]).collect()}
    for g in ("a", "b", "c"):
        values = sorted(x for gg, x in rows if gg == g)
        n = len(values)
        assert out[g]["rows"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[g][col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_distinct_count_within_five_percent(spark):
    rows = [(d, f"card{(d * 7919 + i) % 30000}") for d in range(3) for i in range(12000)]
    df = spark.createDataFrame(rows, "d int, card string")
    got = {r["d"]: r for r in SK.approx_distinct(df, "card", by=["d"], name="cards").collect()}
    for d in range(3):
        exact = len({c for dd, c in rows if dd == d})
        assert got[d]["rows"] == 12000
        assert abs(got[d]["cards"] - exact) <= 0.05 * exact


def _pairwise_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(1)
    rows = [(g, float(rng.randrange(12)), int(rng.random() < 0.3)) for g in ("a", "b") for _ in range(400)]
    rows += [("c", 1.0, 0), ("c", 2.0, 0)]  # a group with one class only
    rows += [("a", None, 1), ("b", 3.0, None)]  # unusable rows are ignored
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in M.auc_table(df, "s", "y", by=["g"], range_rows=20).collect()}
    for g in ("a", "b", "c"):
        want = _pairwise_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_threshold_sweep_counts(spark):
    rows = [(i / 100.0, int(i % 3 == 0)) for i in range(100)]
    df = spark.createDataFrame(rows, "p double, y int")
    out = {r["threshold"]: r for r in M.threshold_sweep(df, "p", "y", [0.0, 0.5, 0.99]).collect()}
    for t, r in out.items():
        tp = sum(1 for p, y in rows if p > t and y == 1)
        fp = sum(1 for p, y in rows if p > t and y == 0)
        fn = sum(1 for p, y in rows if p <= t and y == 1)
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn)
        assert r["precision"] == (tp / (tp + fp) if tp + fp else None)


def test_score_ranges_stay_bounded_as_scores_grow(spark):
    for n in (2_000, 20_000):
        counts = spark.range(n).select((F.col("id") * 7919 % n / n).alias("s"))
        ranged, ranges = M.score_ranges(counts, ["s"], range_rows=500)
        assert ranges == n // 500
        parts = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.min("s").alias("low"), F.max("s").alias("high"))
        parts = parts.orderBy("_range").collect()
        assert max(r["n"] for r in parts) <= 1_000
        assert all(a["high"] < b["low"] for a, b in zip(parts, parts[1:]))
