"""Mixing of sources to target weights by exact block quotas.

Each source is cut into blocks by a hash of its documents.  Its quota is a random set
of blocks whose words add up to the source's target, large blocks being decided on
first so that small ones can fill what is left; a target above the source's size takes
whole passes first.  A splitting tree then divides the quotas of all sources among the
output shards (see ``quota_tree``).  Each shard takes its count of blocks from a random
order of the source's own blocks, and its documents are shuffled within the shard.

Only blocks of one source are ever ordered, at most ``BLOCKS`` * 3 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.quota_tree import shard_quotas
from txnrisk.llm.storage import saved
from txnrisk.llm.text import WORD, whole
from txnrisk.session import table

#: Blocks of each source.
BLOCKS = 1024
#: Sources weigh this much in the order of their names, repeating; no name comes last.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_PASSES = 3


def share_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that each source should give.

    The targets share the sum of all sizes by weight.  A source stops at
    ``MAX_PASSES`` times its size; what it leaves is shared again by weight.  Sources
    are filled in the order of size by weight, so one pass finds the level at which
    the rest share.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    capacity = MAX_PASSES * F.col("source_size")
    by_level = Window.orderBy(F.col("level"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    return (weighed.withColumn("level", capacity / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("rest", (F.col("total") - F.coalesce(F.sum(capacity).over(before), F.lit(0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            # The first source whose cap is above its share ends the filling; it and the later ones share the rest.
            .withColumn("open", F.max(F.when(F.col("level") >= F.col("rest"), F.col("rest"))).over(everything))
            .withColumn("target", F.least(capacity.cast("double"),
                                          F.coalesce("open", F.col("level")) * F.col("weight")))
            .select("source", "source_size", "target"))


def _chosen(blocks: Column, rest: Column, size: Column) -> Column:
    """Those of a source's ``blocks`` (words, block, dice) whose words come to ``rest`` of its ``size``.

    The largest block is decided on first.  Each is taken with the share that is still
    missing of the words still undecided, so every block has the same chance.  Where one
    choice would leave a target that the smaller blocks cannot meet, the other is made.
    """
    share = F.when(size > 0, rest / size).otherwise(1.0)

    def decide(state: Column, b: Column) -> Column:
        after = state.left - b.words
        # How far the best sum of the smaller blocks stays from the target with and without this block.
        miss = lambda missing: F.greatest(-missing, missing - after, F.lit(0.0))
        with_it, without = miss(state.missing - b.words), miss(state.missing)
        chance = F.when(b.words > 0, state.missing / state.left).otherwise(share)
        take = (with_it < without) | ((with_it == without) & (b.dice < chance))
        return F.struct((state.missing - F.when(take, b.words).otherwise(0)).alias("missing"), after.alias("left"),
                        F.when(take, F.concat(state.taken, F.array(b.block))).otherwise(state.taken).alias("taken"))

    start = F.struct(rest.cast("double").alias("missing"), size.cast("long").alias("left"),
                     F.array().cast("array<int>").alias("taken"))
    return F.aggregate(F.sort_array(blocks, asc=False), start, decide, lambda state: state.taken)


def _draws(blocks: DataFrame) -> DataFrame:
    """The blocks to take: (source, block, pass), from (source, block, words, source_size, target).

    Whole passes take every block; the rest of the target is met by some of them.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    dice = F.pmod(F.xxhash64(F.lit(1), "source", "block"), F.lit(1 << 30)) / (1 << 30)
    sources = (blocks.groupBy("source", "source_size", "target")
               .agg(F.collect_list(F.struct("words", "block", dice.alias("dice"))).alias("blocks"))
               .withColumn("passes", F.least(passes, F.lit(MAX_PASSES)).cast("int")))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    once_more = F.array_contains("chosen", F.col("b.block")).cast("int")
    return (sources.withColumn("chosen", _chosen(F.col("blocks"), rest, F.col("source_size")))
            .select("source", "passes", "chosen", F.explode("blocks").alias("b"))
            .select("source", "b.block", (F.col("passes") + once_more).alias("times")).where("times > 0")
            .select("source", "block", F.explode(F.sequence(F.lit(1), "times")).alias("pass")))


def _dealt(draws: DataFrame) -> DataFrame:
    """Give each drawn block an output ``shard``.

    The quota tree says how many blocks of a source each shard gets; the shards then take
    that many, one after the other, from a random order of the source's own blocks.
    """
    draws = saved(draws, "drawn-blocks")
    quotas = shard_quotas(draws.groupBy("source").agg(F.count("*").alias("n")))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    ends = (quotas.select("source", F.struct(upto.alias("end"), "shard").alias("quota"))
            .groupBy("source").agg(F.sort_array(F.collect_list("quota")).alias("quotas")))
    dice = F.xxhash64(F.lit(10), "source", "block", "pass")
    rank = F.row_number().over(Window.partitionBy("source").orderBy(dice, "block", "pass"))
    mine = F.filter("quotas", lambda q: q.end >= F.col("rank"))[0].shard
    return (_joined(draws.withColumn("rank", rank), ends, ["source"])
            .select("source", "block", "pass", mine.alias("shard")))


def mix_plan(sized: DataFrame) -> DataFrame:
    """Where each block of each source goes: (source, block, source_size, target, draws).

    ``sized`` has source, block and size (words) for each document.  ``draws`` is an
    array of (pass, shard), null for a block that is not taken.
    """
    blocks = saved(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = share_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    blocks = saved(_joined(blocks, targets, ["source"]), "block-targets")
    draws = (_dealt(_draws(blocks)).groupBy("source", "block")
             .agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws")))
    return saved(_joined(blocks.drop("words"), draws, ["source", "block"]), "mix-plan")


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys match."""
    same = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, same, "left").drop(*[right[k] for k in keys])


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of the text, and ``block``, the document's part of its source."""
    return docs.withColumns({"size": F.regexp_count(whole("text"), F.lit(WORD)).cast("long"),
                             "block": F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(BLOCKS)).cast("int")})


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source) as often as the mix takes them.

    Adds ``pass`` and ``shard``, in place of columns of these names; the rows of a shard stand together in random order.
    The same rows give the same mix.  Null sources are one source.  Texts without
    words have size 0 and go with their block.
    """
    own = [c for c in docs.columns if c not in ("pass", "shard")]
    sized = with_sizes(docs.select(F.struct(*own).alias("row"), "doc_id", "text", "source"))
    plan = mix_plan(sized.select("source", "block", "size")).where("draws is not null")
    place = F.xxhash64(F.lit(99), "doc_id", "pass")
    return (_joined(sized.select("row", "source", "block"), plan, ["source", "block"])
            .select("row.*", F.inline("draws"))
            .repartitionByRange("shard", place).sortWithinPartitions("shard", place))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: its words times the passes that draw it."""
    docs = with_sizes(table(spark, data_dir, "documents")).select("doc_id", "source", "block", "size")
    docs = saved(docs, "document-sizes")
    taken = F.col("size") * F.coalesce(F.size("draws"), F.lit(0))
    return (_joined(docs, mix_plan(docs), ["source", "block"])
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source"))
