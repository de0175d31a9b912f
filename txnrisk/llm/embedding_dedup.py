"""Near-duplicate embeddings by randomised rotations.

Every vector is turned by a random rotation and kept as the signs of its coordinates,
one bit each, with a correction factor: how well the signs stand for the vector.  Sign
codes and factor give an unbiased estimate of the inner product with any other vector
and a bound on its error.  Only pairs that the bound cannot rule out are computed exactly.

Which vectors meet at all is decided by further rotations: two vectors share a bucket
if the same coordinates are the largest in each after the same rotations.  There are as many
tables of buckets as it takes for a pair at the threshold to be missed once in ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected
from txnrisk.llm.storage import saved
from txnrisk.session import table

COSINE = 0.9
#: One in so many pairs at the threshold never meets in a bucket.  Closer pairs are missed far more rarely.
MISSED = 1000
#: Rotations are added to the bucket keys until a bucket holds no more vectors than this on average.
BUCKET = 1000
#: Estimates are trusted up to so many standard errors.
ERRORS = 5.0
#: Numbers in one side of a comparison, which bounds a task's memory.
TILE = 1 << 17


_ROTATIONS: dict[tuple[int, int], np.ndarray] = {}


def _rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` components, the same in every process."""
    if (size, number) not in _ROTATIONS:
        rotation, signs = np.linalg.qr(np.random.default_rng((size, number)).normal(size=(size, size)))
        _ROTATIONS[size, number] = rotation * np.sign(np.diag(signs))
    return _ROTATIONS[size, number]


def _largest(units: np.ndarray, number: int) -> np.ndarray:
    """The signed place of each vector's largest coordinate after a rotation."""
    turned = units @ _rotation(units.shape[1], number)
    place = np.abs(turned).argmax(axis=1)
    return 2 * place + (turned[np.arange(len(turned)), place] > 0)


def plan_tables(vectors: int, size: int) -> tuple[int, int]:
    """How many tables, and how many rotations for each key, so many vectors need.

    How often two vectors at the threshold agree is measured on random pairs.
    """
    width = max(1, math.ceil(math.log(max(vectors, 1) / BUCKET, 2 * size))) if size > 1 else 1
    pairs = np.random.default_rng(size).normal(size=(2, 4000, size))
    one = pairs[0] / np.linalg.norm(pairs[0], axis=1, keepdims=True)
    away = pairs[1] - (pairs[1] * one).sum(axis=1, keepdims=True) * one
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    agree = np.mean(_largest(one, 1) == _largest(COSINE * one + math.sqrt(1 - COSINE ** 2) * away, 1))
    _ROTATIONS.clear()  # tasks make their own instead of being sent them
    rate = min(max(agree, 1e-3) ** width, 0.999)
    return math.ceil(math.log(1 / MISSED) / math.log(1 - rate)), width


def _units(column: pa.Array) -> np.ndarray:
    """Equally long vectors in double precision, scaled to length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def encode(vectors: DataFrame, tables: int, width: int) -> DataFrame:
    """Add ``code``, ``factor`` and the bucket ``keys`` to vectors (node, copies, embedding) that have a direction."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = _units(part.column("embedding"))
                turned = units @ _rotation(int(size), 0)
                factor = np.abs(turned).sum(axis=1) / math.sqrt(size)
                bits = np.packbits(turned > 0, axis=1)
                keys = np.full((len(units), tables), size, np.int64)
                for k in range(tables * width):
                    keys[:, k // width] = keys[:, k // width] * (2 * size) + _largest(units, k + 1)
                ends = np.arange(len(units) + 1, dtype=np.int32) * tables
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(factor),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    names=[*part.schema.names, "code", "factor", "keys"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("node", "copies", "embedding").mapInArrow(
        encoded, f"node string, copies long, embedding {kind}, code binary, factor double, keys array<long>")


def _compare(rows: pa.Table) -> pa.Table:
    """Links between the vectors of two parts of a bucket, or within one, as a row for each linked vector.

    A pair counts in the first table whose bucket it shares.
    """
    rows = rows.combine_chunks()
    part, low, high, slot = (rows[name].to_numpy() for name in ("part", "low", "high", "slot"))
    units, factor = _units(rows["embedding"].chunk(0)), rows["factor"].to_numpy()
    n, size = units.shape
    keys = rows["keys"].chunk(0).flatten().to_numpy().reshape(n, -1)
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(n, -1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (units @ _rotation(size, 0)).astype(np.float32)
    error = ERRORS * np.sqrt(np.maximum(1 / factor ** 2 - 1, 0) / max(size - 1, 1)) + 1e-4
    copies, links, linked = rows["copies"].to_numpy(), np.zeros(n, np.int64), np.zeros((n, n), bool)
    one = low[0] == high[0]
    left, right = np.flatnonzero(part == low[0]), np.flatnonzero(part == high[0])
    for start in range(0, len(left), 256):
        here = left[start:start + 256]
        estimate = signs[here] @ turned[right].T / (factor[here, None] * math.sqrt(size))
        open_pairs = estimate + error[here, None] >= COSINE
        if one:
            open_pairs &= right > here[:, None]
        some, others = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        exact = units[here[some]] @ units[right[others]].T
        x, y = np.nonzero((exact >= COSINE) & open_pairs[np.ix_(some, others)])
        a, b = here[some[x]], right[others[y]]
        new = np.ones(len(a), bool)
        for earlier in range(slot[0]):
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
        linked[a, b] = linked[b, a] = True
    found = np.flatnonzero(links)
    nodes = rows["node"]
    return pa.table({"node": nodes.take(pa.array(found)), "links": pa.array(links[found]),
                     "root": nodes.take(pa.array(_groups(linked)[found]))})


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    root = np.full(len(linked), -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([first]) if root[first] < 0 else np.zeros(0, np.int64)
        while len(reached):
            root[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def near_embeddings(vectors: DataFrame) -> DataFrame:
    """Link all ``vectors`` (vec_id, embedding) whose cosine is at least ``COSINE``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable) and kept (whether the row has that vec_id), a row for each input
    row.  Vectors that are null, empty or zero, or hold a null or non-finite component,
    are linked with nothing; so are vectors with different numbers of components.  Every link
    is confirmed in double precision.  Equal vectors are compared once and count as many.
    """
    value = F.col("embedding")
    sound = (F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    node = F.when(sound, F.concat_ws("-", F.hex(F.xxhash64(value)), F.hex(F.xxhash64(F.lit(1), value))))
    vectors = vectors.select("vec_id", "embedding").withColumn("node", node)
    distinct = saved(vectors.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors")
    count, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tables, width = plan_tables(count, size or 1)
    coded = saved(encode(distinct, tables, width), "coded-vectors")

    limit = max(16, TILE // (size or 1))
    buckets = coded.select(F.posexplode("keys").alias("slot", "key")).groupBy("slot", "key").count().where("count > 1")
    buckets = saved(buckets.select("slot", "key", F.ceil(F.col("count") / limit).alias("parts")), "vector-buckets")
    found = None
    for slot in range(tables):  # one after the other, so that only one table's vectors are on disk at a time
        placed = (coded.withColumn("key", F.col("keys")[slot]).join(buckets.where(F.col("slot") == slot), "key")
                  .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                  .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
        links = saved(placed.drop("parts", "other").groupBy("key", "low", "high").applyInArrow(
            _compare, "node string, links long, root string"), "vector-links")
        found = links if found is None else found.union(links)

    groups = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (distinct.select("node", "vec_id", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    smallest = nodes.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    nodes = nodes.join(smallest, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return vectors.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every vector in the table ``embeddings``."""
    return near_embeddings(table(spark, data_dir, "embeddings"))
