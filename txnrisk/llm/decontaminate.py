"""Search for benchmark items inside documents by size-partitioned MinHash.

A short item inside a long document has almost no Jaccard similarity with the
whole of it.  Items are therefore partitioned by size, and for each size class
documents are read in overlapping windows of twice that size, so that an item and
a window that holds it are similar enough for MinHash.  Windows whose smallest hash
is also that of an item give candidates; each is confirmed by counting the item's
shingles in the whole document.  Items of under five words are looked up as they are,
among all runs of as many words.

Documents are read once for each block of items and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.words import SHINGLE_WORDS, distinct_in_rows, mix, shingle_hashes, slices, word_bounds, word_hashes
from txnrisk.session import table

#: An item is in a document that holds at least this share of its five-word shingles.
CONTAINMENT = 0.75
#: MinHash functions.  With three quarters of an item in a window at least 99.9 % are found.
HASHES = 40
#: Characters of items that are searched in one pass; bounds what is sent to the tasks.
BLOCK_CHARS = 16_000_000


class ItemIndex:
    """MinHash values of one block of items, by size class."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        hashes, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        lengths = np.zeros(len(ids), np.int64)
        for first, data, offsets in slices(pa.array(texts, pa.string())):
            starts, ends, at = word_bounds(data, offsets)
            lengths += np.bincount(at + first, minlength=len(ids))
            h, at = shingle_hashes(word_hashes(data, starts, ends), at)
            hashes.append(h)
            rows.append(at + first)
        self.hashes, rows = distinct_in_rows(np.concatenate(hashes), np.concatenate(rows))
        self.ids = pa.array(ids, pa.int64())
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(ids)))))
        short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
        self.short_sizes = np.unique(lengths[short]).tolist()
        values = self.hashes[self.bounds[short]]
        self.short = np.sort(values), short[np.argsort(values)]
        sizes = np.where(lengths < SHINGLE_WORDS, 0, np.diff(self.bounds))
        self.classes = {}
        for size in sorted({1 << int(n - 1).bit_length() for n in sizes if n}):
            items = np.flatnonzero((sizes > size // 2) & (sizes <= size))
            mine = np.isin(rows, items)
            at = np.searchsorted(rows[mine], items)
            minima = [np.minimum.reduceat(mix(self.hashes[mine], k + 1), at) for k in range(HASHES)]
            order = [np.argsort(m) for m in minima]
            self.classes[size] = [(m[o], items[o]) for m, o in zip(minima, order)]

    def _candidates(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct row * items + item of windows that share a smallest hash with an item."""
        first = np.searchsorted(rows, rows)
        place = np.arange(len(rows)) - first
        blocks = {}
        for size in self.classes:
            at = np.flatnonzero(place % size == 0)
            blocks[size] = at, np.append(rows[at[1:]] == rows[at[:-1]], False)
        found = [np.empty(0, np.int64)]
        for k in range(HASHES):
            mixed = mix(hashes, k + 1)
            for size, (at, more) in blocks.items():
                least = np.minimum.reduceat(mixed, at)
                least[:-1] = np.where(more[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                found += self._equal(least, rows[at], *self.classes[size][k])
        return np.unique(np.concatenate(found))

    def _equal(self, hashes: np.ndarray, rows: np.ndarray, values: np.ndarray, items: np.ndarray) -> Iterator[np.ndarray]:
        """row * items + item wherever a hash is the value of an item; ``values`` ascend."""
        low = np.searchsorted(values, hashes)
        hit = np.flatnonzero(values[np.minimum(low, len(values) - 1)] == hashes)
        while len(hit):
            yield rows[hit] * len(self.ids) + items[low[hit]]
            low[hit] += 1
            hit = hit[low[hit] < len(values)]
            hit = hit[values[low[hit]] == hashes[hit]]

    def _short_items(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct row * items + item for the items of under five words."""
        found = [np.empty(0, np.int64)]
        for size in self.short_sizes:
            found += self._equal(*shingle_hashes(words, rows, size), *self.short)
        return np.unique(np.concatenate(found))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, shingles of the item, those in the text) for every item that is in a text."""
        for start, data, offsets in slices(texts):
            starts, ends, rows = word_bounds(data, offsets)
            if not len(rows):
                continue
            words = word_hashes(data, starts, ends)
            for pair in self._short_items(words, rows):
                row, item = divmod(int(pair), len(self.ids))
                yield start + row, item, 1, 1
            if not self.classes:
                continue
            hashes, rows = shingle_hashes(words, rows)
            for pair in self._candidates(hashes, rows):
                row, item = divmod(int(pair), len(self.ids))
                own = self.hashes[self.bounds[item]:self.bounds[item + 1]]
                low, high = np.searchsorted(rows, (row, row + 1))
                shared = int(np.isin(own, hashes[low:high]).sum())
                if shared >= CONTAINMENT * len(own):
                    yield start + row, item, len(own), shared


def _blocks(items: DataFrame) -> Iterator[ItemIndex]:
    ids, texts, chars = [], [], 0
    for item_id, text in items.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield ItemIndex(ids, texts)
            ids, texts, chars = [], [], 0
    if ids:
        yield ItemIndex(ids, texts)


FOUND = "doc_id long, item_id long, n_shingles long, n_shared long, containment double"


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every item of ``items`` (item_id, text) that is in a text of ``docs`` (doc_id, text).

    Returns doc_id, item_id, n_shingles (of the item), n_shared (of these, in the
    document) and containment.  An item of under five words counts as one
    shingle and matches where its words stand in that order.  An item without item_id
    is reported with a null one.  Null and empty texts and items match nothing; repeated rows are reported as often as they stand.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(sent.value.matches(batch.column("text")))
                row, item, size, shared = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)).cast(pa.int64()), sent.value.ids.take(pa.array(item)),
                     pa.array(size), pa.array(shared), pa.array(shared / np.maximum(size, 1))],
                    names=["doc_id", "item_id", "n_shingles", "n_shared", "containment"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, FOUND))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds none of ``items``, with all their columns."""
    for index in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in sent.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the table ``documents`` that hold an item of the table ``benchmark``."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
