"""Alignment of two tokenizers: which tokens of one cover the text of which of the other.

Both encode every whole document once.  The end offsets of the tokens of both are two
ascending lists, and merging them gives all overlaps.  Binary searches along diagonals
cut the merge of many documents into pieces of equal work, however long each document
is.  A piece finds its overlaps alone; ends that fall on both sides of a cut are
stitched when groups are closed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.tokenizers import BytePairs, Pieces
from txnrisk.session import table

VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Tokens merged in one piece.
PIECE = 1 << 18
#: Documents are merged together until they have about this many bytes.
SLICE_BYTES = 4 << 20

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<struct<a:int,b:int,links:long>>")


def cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two ascending lists passes every ``piece``-th diagonal, first and last place included.

    Of equal values those of ``a`` come first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        before = np.zeros(len(low), bool)
        before[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonals - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlaps of tokens that end at ``a`` and ``b``, two ascending lists with the same last end.

    Returns the overlapping tokens of each side, and the tokens of each side with which groups end.
    """
    at_a, at_b = cuts(a, b, piece)
    links, ends = [], []
    for from_a, to_a, from_b, to_b in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        ends_a, ends_b = a[from_a:to_a], b[from_b:to_b]
        # The text up to an end is shared with the other side's first token that ends there or later.
        links.append((np.arange(from_a, to_a), from_b + np.searchsorted(ends_b, ends_a)))
        over = from_a + np.searchsorted(ends_a, ends_b, side="right")
        here = np.arange(from_b, to_b)
        both = (over > 0) & (a[over - 1] == ends_b)  # the equal end may lie in the piece before
        links.append((over[~both], here[~both]))
        ends.append((over[both] - 1, here[both]))
    return *map(np.concatenate, zip(*links)), *map(np.concatenate, zip(*ends))


class Aligner:
    """Two vocabularies and the rule that joins their tokens."""

    def __init__(self, a: BytePairs, b: Pieces):
        self.sides = a, b
        self._ready = None

    def __getstate__(self) -> dict:
        return {"sides": self.sides, "_ready": None}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a text by both; none if either does not give the text back."""
        if self._ready is None:
            self._ready = [np.array(side.tokens(), object) for side in self.sides]
        if text:
            data = (" " + text).encode()
            found = self.sides[0].encode(" " + text), self.sides[1].encode(text)
            if all(b"".join(tokens[ids].tolist()) == data for tokens, ids in zip(self._ready, found)):
                return found
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def align(self, texts: list[str]) -> pa.Table:
        """Groups and overlapping pairs of each text, in the columns of ``ALIGNED`` but for doc_id."""
        found = [self.encode(text) for text in texts]
        a, b = (np.concatenate([tokens[side] for tokens in found]) for side in (0, 1))
        sizes_a, sizes_b = (np.array([len(tokens[side]) for tokens in found]) for side in (0, 1))
        first_a, first_b = (np.concatenate(([0], np.cumsum(sizes))) for sizes in (sizes_a, sizes_b))
        ends_a, ends_b = (np.cumsum([0, *map(len, tokens[ids])])[1:] for tokens, ids in zip(self._ready or [[]] * 2, (a, b))
                          ) if len(a) else (a, b)
        link_a, link_b, last_a, last_b = overlaps(ends_a, ends_b) if len(a) else (a,) * 4

        document = np.searchsorted(first_a, link_a, side="right") - 1
        vocabulary = len(self._ready[1]) if self._ready else 1
        span = vocabulary * (len(self._ready[0]) if self._ready else 1)
        key, links = np.unique(document * span + a[link_a].astype(np.int64) * vocabulary + b[link_b], return_counts=True)
        pairs = pa.StructArray.from_arrays(
            [pa.array((key % span // vocabulary).astype(np.int32)), pa.array((key % vocabulary).astype(np.int32)),
             pa.array(links)], ["a", "b", "links"])
        rows = np.arange(len(texts) + 1)
        return pa.table({
            "n_a": sizes_a, "n_b": sizes_b,
            "n_groups": np.diff(np.searchsorted(last_a, first_a)),
            "n_links": np.bincount(document, minlength=len(texts)),
            "groups": pa.array(_written(a, b, last_a, last_b, first_a + first_b), pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(np.searchsorted(key, rows * span).astype(np.int32)), pairs)})


def _written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, first: np.ndarray) -> list[str]:
    """The groups of each document as text, such as ``5,6|9;7|10,11``."""
    parts = np.empty(len(a) + len(b), object)
    for tokens, lasts, others, mark, later in ((a, last_a, last_b, "|", 0), (b, last_b, last_a, ";", 1)):
        ids, which = np.unique(tokens, return_inverse=True)
        group = np.searchsorted(lasts, np.arange(len(tokens)))
        before = np.concatenate(([0], others + 1))[group + later]  # tokens of the other side written earlier
        place = np.arange(len(tokens)) + before
        parts[place] = np.array([f"{i}," for i in ids], object)[which]
        parts[place[lasts]] = np.array([f"{i}{mark}" for i in ids], object)[which[lasts]]
    return ["".join(parts[start:end].tolist())[:-1] for start, end in zip(first[:-1], first[1:])]


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Align the tokens of both vocabularies in each text of ``docs`` (doc_id, text).

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, ``groups`` (token ids of both
    sides, group by group, as ``5,6|9;7|10,11``) and ``pairs``: how many overlaps the text has of
    each pair of ids.  A group ends wherever tokens of both sides end.  Texts that are null or
    empty, or that a tokenizer changes, have no tokens: zeros and empty groups.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            taken = np.cumsum(pa.compute.binary_length(texts).to_numpy()) // SLICE_BYTES
            edges = np.flatnonzero(np.diff(taken, prepend=-1)).tolist() + [len(texts)]
            for start, end in zip(edges[:-1], edges[1:]):
                found = aligner.align(texts.slice(start, end - start).to_pylist())
                ids = batch.column("doc_id").slice(start, end - start).cast(pa.int64())
                yield from found.add_column(0, "doc_id", ids).to_batches()

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def alignment_digests(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """How usual the overlaps of each of ``docs`` are in the whole table.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (overlaps whose pair is the most frequent of
    its second id in the table, ties included), count_sum (the frequencies of all overlaps added
    up) and groups_sha256, a row for each input row.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    texts = saved(align_tokens(docs, aligner).withColumn("groups_sha256", digest).drop("groups")
                  .withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = texts.select("row", F.inline("pairs"))
    counts = links.groupBy("a", "b").agg(F.sum("links").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    counts = saved(counts.withColumn("best", (F.col("count") == most).cast("long")), "pair-counts")
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("links") * F.col("best")).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment digests of the table ``documents``; ``tokenizers`` is the vocabularies' folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = Aligner(BytePairs(os.path.join(folder, VOCABULARIES[0])), Pieces(os.path.join(folder, VOCABULARIES[1])))
    return alignment_digests(table(spark, data_dir, "documents"), aligner)
