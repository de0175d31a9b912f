"""Random division of exact quotas among output shards, by a tree of hypergeometric draws.

A node of the tree holds how many blocks of each source belong to its shards.  Its left
half takes a random choice of them: how many come from each source follows a
multivariate hypergeometric distribution, drawn one source after the other from the
univariate one.  The right half keeps the rest, so the counts of every source and of
every shard add up exactly.  Only counts travel; no block is ranked against blocks of
another source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The tree has this many levels, so two to that power of output shards.
LEVELS = 5
#: Sources are divided in this many parts, whose own quotas are drawn first.
PARTS = 256
#: Counts further than this many standard deviations from the mean have no weight in double precision.
REACH = 12


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(good: Column, total: Column, picks: Column, dice: Column) -> Column:
    """How many of ``good`` items are in a random choice of ``picks`` out of ``total``.

    ``dice`` is uniform from 0 to below 1; the count is found by inverting the distribution.
    """
    def draw(p: Column) -> Column:
        # Weight of k + 1 against the weight of k.
        ratio = lambda k: (p.good - k) * (p.picks - k) / ((k + 1) * (p.total - p.good - p.picks + k + 1))
        mean = p.good * p.picks / F.greatest(p.total, F.lit(1.0))
        spread = F.sqrt(mean * (1 - p.good / F.greatest(p.total, F.lit(1.0)))) + 1
        low = F.greatest(F.lit(0.0), p.picks + p.good - p.total, F.floor(mean - REACH * spread)).cast("long")
        high = F.least(p.good, p.picks, F.ceil(mean + REACH * spread)).cast("long")
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        step = lambda s, k: F.struct((s.weight * ratio(k)).alias("weight"), (s["sum"] + s.weight).alias("sum"))

        def invert(r: Column) -> Column:
            first = F.struct(start.alias("at"), r.low.alias("k"))
            after = lambda s, k: _bound(step(s["at"], k), lambda n: F.struct(
                n.alias("at"), (s.k + F.when(n["sum"] <= p.dice * r.all, 1).otherwise(0)).alias("k")))
            return F.least(F.aggregate(F.sequence(r.low, r.high), first, after, lambda s: s.k), r.high)

        everything = F.aggregate(F.sequence(low, high), start, step, lambda s: s["sum"])
        return _bound(F.struct(low.alias("low"), high.alias("high"), everything.alias("all")), invert)

    return _bound(F.struct(good.cast("double").alias("good"), total.cast("double").alias("total"),
                           picks.cast("double").alias("picks"), dice.alias("dice")), draw)


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)


def _left_counts(members: Column, picks: Column, *seed: Column) -> Column:
    """How many blocks of each of ``members`` (key, n) are among ``picks`` random ones of them all."""
    def draw(state: Column, m: Column) -> Column:
        dice = F.pmod(F.xxhash64(*seed, m.key), F.lit(1 << 52)) / float(1 << 52)
        return _bound(hypergeometric(m.n, state.total, state.picks, dice), lambda k: F.struct(
            (state.total - m.n).alias("total"), (state.picks - k).alias("picks"),
            F.concat(state.left, F.array(k)).alias("left")))

    start = F.struct(_sum(F.transform(members, lambda m: m.n)).alias("total"), picks.alias("picks"),
                     F.array().cast("array<bigint>").alias("left"))
    return F.aggregate(members, start, draw, lambda state: state.left)


def _divide(rows: DataFrame, seed: str) -> DataFrame:
    """Split ``members`` (key, n) of each row among the shards, which have ``room`` for so many blocks each.

    Returns part, shard, key and n; a row's room adds up to the sum of its members.
    """
    rows = rows.select("part", "members", "room", F.lit(0).alias("shard"))
    for level in range(LEVELS):
        half = 2 ** (LEVELS - level - 1)
        near, far = F.slice("room", 1, half), F.slice("room", half + 1, half)
        rows = rows.withColumn("left", _left_counts(F.col("members"), _sum(near), F.lit(seed), F.lit(level), "shard"))
        take = lambda count: F.zip_with("members", "left", lambda m, k: F.struct(m.key.alias("key"), count(m.n, k).alias("n")))
        child = lambda side, count, room: F.struct(
            take(count).alias("members"), room.alias("room"), (2 * F.col("shard") + side).alias("shard"))
        rows = rows.select("part", F.inline(F.array(child(0, lambda n, k: k, near), child(1, lambda n, k: n - k, far))))
    return rows.select("part", "shard", F.inline("members"))


def shard_quotas(counts: DataFrame) -> DataFrame:
    """Deal the blocks of ``counts`` (source, n) to shards: (source, shard, n), without empty quotas.

    Shards differ by one block at most.  The quotas of ``PARTS`` groups of sources are drawn
    first and then divided within each group, so no task needs all sources.  The same
    counts give the same quotas; a null source is a source.
    """
    parts = (counts.withColumn("part", F.pmod(F.xxhash64(F.lit(3), "source"), F.lit(PARTS)).cast("int"))
             .groupBy("part").agg(F.sort_array(F.collect_list(F.struct(F.col("source").alias("key"), "n"))).alias("members")))
    sizes = parts.select(F.col("part").alias("key"), _sum(F.transform("members", lambda m: m.n)).alias("n"))
    shards = 2 ** LEVELS
    upto = lambda shard: F.floor(F.col("total") * shard / shards)
    root = (sizes.agg(F.sort_array(F.collect_list(F.struct("key", "n"))).alias("members"), F.sum("n").alias("total"))
            .where("total > 0").select(F.lit(0).alias("part"), "members",
                                       F.array(*[upto(s + 1) - upto(s) for s in range(shards)]).alias("room")))
    room = (_divide(root, "parts").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("room"))
            .select(F.col("key").alias("part"), F.col("room.n").alias("room")))
    return (_divide(parts.join(F.broadcast(room), "part"), "sources").where("n > 0")
            .select(F.col("key").alias("source"), "shard", "n"))
