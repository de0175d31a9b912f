"""Near-duplicate documents by MinHash with tensored banding.

Banding needs many tables, each with its own MinHash values.  Here two small
collections of ten value pairs each are computed, and every combination of a pair
from the first with a pair from the second is the key of one table: 100 tables of
four values for 40 values instead of 400.  Two documents with a similarity of 0.75
share a key with probability 0.9995.

Candidates never appear as all pairs of a bucket.  First each document is compared
with the most typical document of its buckets, which joins nearly every group of
copies.  What is left are buckets whose members are still in different groups; of
their pairs only those are compared that can reach the threshold at all, given how
many shingles of each document occur nowhere else.  Links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected
from txnrisk.llm.storage import saved
from txnrisk.llm.words import mix, shingle_sets
from txnrisk.session import table

#: Documents are linked when 100 * shared shingles >= 75 * shingles of both.
SIMILARITY_PERCENT = 75
#: MinHash pairs in each of the two collections.
PAIRS = 10
#: Bits of the bitmap that bounds from below how many shingles two sets do not share.
BITS = 1024

SIGNATURES = "doc_id long, text_hash long, n_shingles long, set_id binary, pairs array<long>"


def _digest(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A 128-bit digest of each row's shingle set, whatever the order of its words."""
    return np.stack([_sums(mix(hashes, 101 + k), rows, n) for k in range(2)], axis=1)


def _sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    at = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    return sums[at[1:]] - sums[at[:-1]]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, digest of the set, and the MinHash value pairs."""
    for batch in batches:
        for first, n, hashes, rows in shingle_sets(batch.column("text")):
            sizes = np.bincount(rows, minlength=n)
            filled = np.flatnonzero(sizes)
            pairs = np.zeros((len(filled), 2 * PAIRS), np.uint64)
            if len(filled):
                at = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
                for k in range(2 * PAIRS):
                    a, b = (np.minimum.reduceat(mix(hashes, 7 + 2 * k + j), at) for j in range(2))
                    pairs[:, k] = mix(a) + mix(b, 1)
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, 2 * PAIRS, 0))))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, n).cast(pa.int64()),
                batch.column("text_hash").slice(first, n),
                pa.array(sizes.astype(np.int64)),
                _binary(_digest(hashes, rows, n)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pairs.ravel().view(np.int64))),
            ], names=["doc_id", "text_hash", "n_shingles", "set_id", "pairs"])


def _binary(digest: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(16), len(digest), [None, pa.py_buffer(digest.tobytes())]).cast(pa.binary())


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set, and its bitmap, of each document whose set is the one in ``set_id``."""
    for batch in batches:
        for first, n, hashes, rows in shingle_sets(batch.column("text")):
            at = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n)))).astype(np.int32)
            bits = np.zeros((n, BITS), bool)
            bits[rows, (hashes % np.uint64(BITS)).astype(np.int64)] = True
            words = np.packbits(bits, axis=1).view(np.int64)
            asked = batch.column("set_id").slice(first, n)
            out = pa.RecordBatch.from_arrays(
                [asked, pa.ListArray.from_arrays(pa.array(at), pa.array(hashes.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (BITS // 64)),
                                          pa.array(words.ravel()))],
                names=["set_id", "shingles", "bits"])
            yield out.filter(pc.equal(asked, _binary(_digest(hashes, rows, n))))


def _buckets(sets: DataFrame) -> DataFrame:
    """The table keys of each set: (key, one, two, set_id, typical), from value pairs one and two.

    A key can only be shared if both of its value pairs are, so pairs that occur
    once go before keys are formed.  ``typical`` grows with the number of sets that
    share a set's value pairs.
    """
    pairs = sets.select("set_id", F.posexplode("pairs").alias("slot", "value"))
    shared = saved(pairs.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1"), "shared-pairs")
    in_first = F.col("slot") < PAIRS
    return (pairs.join(shared, ["slot", "value"]).groupBy("set_id")
            .agg(F.sum("n").alias("typical"),
                 F.collect_list(F.when(in_first, F.xxhash64("slot", "value"))).alias("firsts"),
                 F.collect_list(F.when(~in_first, F.xxhash64("slot", "value"))).alias("seconds"))
            .select("set_id", "typical", F.explode("firsts").alias("one"), "seconds")
            .select("set_id", "typical", "one", F.explode("seconds").alias("two"))
            .select(F.xxhash64("one", "two").alias("key"), "one", "two", "set_id", "typical"))


def _linked(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    full = full.select("set_id", "shingles")
    return (pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
            .where(_similar(shared, F.size("set_a"), F.size("set_b"))).select("a", "b"))


def _similar(shared: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * shared >= SIMILARITY_PERCENT * (size_a + size_b - shared)


def _open_pairs(members: DataFrame, groups: DataFrame, full: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a bucket, are in different groups and may still be similar.

    Two bounds leave out pairs without comparing sets.  Two sets share no more than
    what is left of the smaller one without the shingles that no other set has.  And
    they differ in at least as many shingles as their bitmaps do in bits.  A pair that
    shares several keys is taken at the first of them.
    """
    own = (full.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    keys = members.groupBy("set_id").agg(F.sort_array(F.collect_set("one")).alias("ones"),
                                         F.sort_array(F.collect_set("two")).alias("twos"))
    known = (full.select("set_id", F.size("shingles").alias("size"), "bits").join(own, "set_id", "left")
             .join(groups.toDF("set_id", "root"), "set_id", "left").join(keys, "set_id")
             .select("set_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"), "bits",
                     "ones", "twos", F.coalesce("root", "set_id").alias("group")))
    known = saved(known, "known-sets")
    placed = members.join(known.select("set_id", "group", "size", "common"), "set_id")
    mixed = (placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.max_by("group", F.struct("typical", "set_id")).alias("main"))
             .where("low <> high").select("key", "main"))
    able = _similar(F.col("common"), F.col("size"), F.col("common"))
    placed = saved(placed.where(able).join(mixed, "key").select("key", "one", "two", "main", "set_id")
                   .join(known, "set_id"), "mixed-buckets")
    x, y = placed.where("group <> main").alias("x"), placed.alias("y")
    differ = sum((F.bit_count(F.get("x.bits", F.lit(i)).bitwiseXOR(F.get("y.bits", F.lit(i))))
                  for i in range(BITS // 64)), F.lit(0))
    sizes = F.col("x.size"), F.col("y.size")
    first = lambda values: F.get(F.array_intersect(f"x.{values}", f"y.{values}"), F.lit(0))
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
                  & ((F.col("y.group") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id")))
                  & _similar(F.least("x.common", "y.common"), *sizes)
                  & _similar((sizes[0] + sizes[1] - differ) / 2, *sizes)
                  & (F.col("x.one") == first("ones")) & (F.col("x.two") == first("twos"))
                  ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are near copies.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links), kept (whether the row has that doc_id) and text_hash (xxhash64 of the
    text, which tells rows of one doc_id apart), one row per input row.
    A null or empty text has no shingles and is linked with nothing, so it is
    kept.  Rows that repeat a doc_id are judged by their own texts.  A row without
    doc_id is grouped with texts of the same shingles only.
    """
    docs = docs.select("doc_id", "text")
    described = saved(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_signatures, SIGNATURES), "signatures")
    sets = saved(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("pairs").alias("pairs")), "shingle-sets")

    buckets = saved(_buckets(sets), "buckets")
    hubs = saved(buckets.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.struct("typical", "set_id")).alias("hub")).where("n > 1"), "hubs")
    members = saved(buckets.join(hubs, "key").select("key", "one", "two", "set_id", "typical", "hub"), "members")
    asked = sets.select("set_id", "doc_id").join(members.select("set_id").distinct(), "set_id", "left_semi")
    full = saved(docs.join(asked, "doc_id").mapInArrow(_full_sets, "set_id binary, shingles array<long>, bits array<long>")
                 .dropDuplicates(["set_id"]), "full-sets")

    nearest = (members.where("set_id <> hub.set_id").groupBy(F.col("set_id").alias("a"))
               .agg(F.max("hub").alias("hub")).select("a", F.col("hub.set_id").alias("b")))
    groups = connected(_linked(nearest, full))
    links = _linked(_open_pairs(members, groups, full), full)
    groups = connected(groups.toDF("a", "b").union(links))

    grouped = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = grouped.groupBy(F.coalesce("root", "set_id").alias("group")).agg(F.min("doc_id").alias("component_id"))
    found = saved(grouped.select("set_id", F.coalesce("root", "set_id").alias("group"))
                  .join(smallest, "group").select("set_id", "component_id"), "groups")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.join(found, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the table ``documents``."""
    return near_duplicates(table(spark, data_dir, "documents")).drop("text_hash")
