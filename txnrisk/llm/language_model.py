"""Log probabilities of texts under a Katz back-off model of up to three words.

Sequences seen up to five times are discounted by the Good-Turing rule.  What a context
loses is given to the words never seen after it, in proportion to their probability
after the context without its first word, so that all words after a context add up to one.

Texts are cut into words once and stored as blocks of a few megabytes.  For each length
of sequence, blocks send their distinct sequences as hashes and are told how often the
learning texts have them (``shared_sums``), so a frequent word or pair costs one entry a
block.  The last step scores each block from these counts alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shared_sums import (ASKS, STEPS, answer, answers, ask, one_of_each, pack, pack_keys, told, unpack,
                                     unpack_keys)
from txnrisk.llm.storage import saved
from txnrisk.llm.text import fold
from txnrisk.llm.words import mix, slices, word_bounds, word_hashes
from txnrisk.session import table

#: Words in the longest sequences.
ORDER = 3
#: Sequence counts above this are reliable: they lose only ``RESERVE`` occurrences, so
#: that every context leaves something to unseen words.
DISCOUNTED, RESERVE = 5, 0.125
#: Sequences that one task adds up, about.
PART_KEYS = 1_000_000
#: Documents of this one of seven folds are scored but not learnt from.
HELD_OUT_FOLD, FOLDS = 2, 7

#: Hashes that stand for the edges of a text.
START, END = 1, 2

BLOCKS = "doc_id array<long>, held binary, sizes binary, words binary, uses binary, ranks binary, length long, learnt long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as ranks in the block's own list of word hashes; frequent words rank low, which packs well."""
    for batch in batches:
        for first, data, offsets in slices(batch.column("text")):
            starts, ends, rows = word_bounds(data, offsets)
            n = len(offsets) - 1
            sizes = np.bincount(rows, minlength=n) + 2
            after = np.cumsum(sizes)
            stream = np.zeros(after[-1], np.uint64)
            stream[after - sizes], stream[after - 1] = START, END
            stream[stream == 0] = word_hashes(data, starts, ends)
            words, codes = _vocabulary(stream)
            uses = np.bincount(codes)
            ranks = one_of_each(_by_use(uses), len(words))[codes]
            held = batch.column("held_out").slice(first, n).to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("doc_id").slice(first, n).cast("int64")),
                 *(pa.array([x], pa.binary()) for x in (
                     pack(held), pack(sizes), pack_keys(words), *(pack(x.astype(np.uint32)) for x in (uses, ranks)))),
                 pa.array([len(stream)]), pa.array([int((sizes[~held] - 1).sum())])],
                names=["doc_id", "held", "sizes", "words", "uses", "ranks", "length", "learnt"])


def _vocabulary(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a text, ascending, and which one stands at each place.

    Words repeat, so only the distinct ones are sorted.
    """
    found = pa.array(stream).dictionary_encode()
    words = found.dictionary.to_numpy()
    order = np.argsort(words)
    return words[order], np.argsort(order)[found.indices.to_numpy()]


def _by_use(uses: np.ndarray) -> np.ndarray:
    """The places of a block's words, most frequent first."""
    return np.argsort(-uses.astype(np.int64), kind="stable")


class _Block:
    """The sequences of up to ``longest`` words of one block, by the position of their last word."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch, row: int = 0, longest: int = ORDER):
        value = lambda name: blocks.column(name)[row]
        self.id = value("block").as_py()
        self.held, self.sizes = unpack(value("held"), np.bool_), unpack(value("sizes"), np.int64)
        self.words = unpack_keys(value("words"))
        self.codes = _by_use(unpack(value("uses"), np.uint32))[unpack(value("ranks"), np.uint32)]
        stream = self.words[self.codes]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(stream)) - np.repeat(self.starts, self.sizes)
        self.hashes = {1: stream}
        for k in range(2, longest + 1):
            self.hashes[k] = np.zeros_like(stream)
            self.hashes[k][1:] = mix(mix(self.hashes[k - 1][:-1], k) + stream[1:], k)

    def distinct(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions with ``k`` words, their distinct sequences, and which one each position has."""
        where = np.flatnonzero(self.place >= k - 1)
        if k == 1:
            return where, self.words, self.codes
        return where, *np.unique(self.hashes[k][where], return_inverse=True)


def _ask_counts(k: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ask how often the learnt texts and the held-out ones have each sequence of ``k`` words."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch, row, longest=k)
                whole = block.place >= k - 1
                # Counts need no positions, and sorting values alone is several times faster.
                keys, uses = np.unique(block.hashes[k][whole], return_counts=True)
                held_keys, held_uses = np.unique(
                    block.hashes[k][whole & np.repeat(block.held, block.sizes)], return_counts=True)
                held = np.zeros_like(uses)
                held[np.searchsorted(keys, held_keys)] = held_uses
                context = held * (k < ORDER)  # the longest sequences are no contexts
                yield from ask(f"count {k}", block.id, keys, np.stack([uses - held, context]), parts)
    return counts


def _learnt_and_asked(sums: np.ndarray) -> np.ndarray:
    """How often a sequence was learnt, and only whether held-out texts have it."""
    return np.stack((sums[0], sums[1] > 0))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many distinct sequences were learnt once, twice and so on; the last class has all higher counts."""
    for batch in batches:
        for sums, mine in zip(batch.column("sums"), batch.column("mine")):
            (count, _), mine = told(sums, mine, 2)
            found = np.bincount(np.minimum(count[mine], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
            yield pa.RecordBatch.from_arrays([pa.array(range(1, len(found))), pa.array(found[1:])], names=["n", "found"])


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Share that a sequence seen 1 .. DISCOUNTED times keeps, by Good-Turing.

    Where there are too few sequences for a share between 0 and 1, half an occurrence is taken.
    """
    n = [0.0] + [float(counts_of_counts.get(r, 0)) for r in range(1, DISCOUNTED + 2)]
    kept = []
    for r in range(1, DISCOUNTED + 1):
        tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
        share = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        share = round(share * STEPS) / STEPS
        kept.append(share if 0 < share < 1 else round((r - 0.5) / r * STEPS) / STEPS)
    return kept


class _Counted:
    """A block with the learnt counts of its sequences.

    ``n[k]`` is the count at each position and ``left[k]`` what the discount leaves of it.
    ``keys[k]`` are the distinct sequences and ``codes[k]`` which one each position has.
    """

    def __init__(self, block: _Block, sums: pa.Table, kept: dict[int, list[float]], all_words: float):
        self.n, self.left, self.keys, self.codes, self._mine, self._held = ({} for _ in range(6))
        self._all_words = all_words
        for k in range(1, ORDER + 1):
            where, self.keys[k], at = block.distinct(k)
            (count, held), mine = answer(sums, f"count {k}", 2)
            self._mine[k], self._held[k] = mine & (count > 0), held > 0
            if k == 1:
                left = count + 1
            else:
                shares = np.array([0.0, *kept[k]])
                few = np.minimum(count, DISCOUNTED).astype(np.int64)
                left = np.where(count > DISCOUNTED, count - RESERVE, count * shares[few])
            self.n[k], self.left[k] = np.zeros((2, len(block.place)))
            self.n[k][where], self.left[k][where] = count[at], left[at]
            self.codes[k] = np.zeros(len(block.place), np.int32)
            self.codes[k][where] = at

    def total(self, k: int, positions: np.ndarray) -> np.ndarray | float:
        """The count of each position's context, so left / total is the probability of a seen word."""
        return self._all_words if k == 1 else self.n[k - 1][positions - 1]

    def own(self, block: _Block, k: int) -> np.ndarray:
        """A position of each learnt sequence that falls to this block and whose context held-out texts have too.

        Only held-out texts meet words not seen after a context.
        """
        where = np.flatnonzero(block.place >= k - 1)
        own = where[one_of_each(self.codes[k][where], len(self.keys[k]))[self._mine[k]]]
        return own[self._held[k - 1][self.codes[k - 1][own - 1]]]

    def contexts(self, k: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct contexts of some positions, ascending, and which one each position has.

        They are among the sequences one word shorter, which are in order already.
        """
        codes = self.codes[k - 1][positions - 1]
        used = np.zeros(len(self.keys[k - 1]), bool)
        used[codes] = True
        return self.keys[k - 1][used], (np.cumsum(used) - 1)[codes]

    def open(self, block: _Block, k: int) -> np.ndarray:
        """Positions whose context is known but never had this word after it."""
        unseen = np.flatnonzero((block.place >= k - 1) & (self.n[k] == 0))
        return unseen[self.total(k, unseen) > 0]


def _ask_rests(kept: dict[int, list[float]], all_words: float, parts: int) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Send what each context lost and what its seen words have without its first word; ask for open contexts."""
    def rests(blocks: pa.Table, sums: pa.Table) -> pa.Table:
        block = _Block(blocks)
        counted, out = _Counted(block, sums, kept, all_words), []
        for k in range(2, ORDER + 1):
            own = counted.own(block, k)
            keys, at = counted.contexts(k, own)
            given = [np.bincount(at, x[own], len(keys)) for x in (counted.n[k] - counted.left[k], counted.left[k - 1])]
            out += ask(f"rest {k}", block.id, keys, np.stack(given), parts, wanted=False)
            asked, _ = counted.contexts(k, counted.open(block, k))
            out += ask(f"rest {k}", block.id, asked, np.zeros((2, len(asked))), parts)
        return pa.Table.from_batches(out)
    return rests


def _score(kept: dict[int, list[float]], all_words: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def scores(blocks: pa.Table, sums: pa.Table) -> pa.Table:
        block = _Block(blocks)
        counted = _Counted(block, sums, kept, all_words)
        base = np.log10(counted.left[1] / all_words)
        log_p = base.copy()
        for k in range(2, ORDER + 1):
            seen, open_ = np.flatnonzero(counted.n[k] > 0), counted.open(block, k)
            _, at = counted.contexts(k, open_)
            lost, lower = answer(sums, f"rest {k}", 2)[0][:, at]
            unseen = 1 - lower / counted.total(k - 1, open_)
            log_p[open_] += np.log10(lost / counted.total(k, open_) / np.maximum(unseen, 1e-12))
            log_p[seen] = np.log10(counted.left[k][seen] / counted.total(k, seen))
        word = block.place > 0
        by_doc = lambda x: pa.array(np.add.reduceat(np.where(word, x, 0), block.starts))
        return pa.table({
            "doc_id": blocks["doc_id"].combine_chunks().flatten(), "held_out": pa.array(block.held),
            "n_tokens": pa.array(block.sizes - 1), "n_known": by_doc((counted.n[1] > 0).astype(np.int64)),
            "base_score": by_doc(base), "score": by_doc(log_p)})
    return scores


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, held_out) that are not held out, and score all rows.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that were learnt), train_tokens, base_score (words alone) and score (back-off
    model), both log10 probabilities.  A null or empty text is one end token.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = saved(docs.mapInArrow(_encode, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    length, tokens = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("length", "learnt"))).first()
    parts = length // PART_KEYS + 1
    texts = blocks.drop("doc_id", "length", "learnt")
    sums = [saved(answers(texts.mapInArrow(_ask_counts(k, parts), ASKS), _learnt_and_asked), "sequence-counts")
            for k in range(1, ORDER + 1)]
    found = [{r["n"]: r["found"] for r in t.select("sums", "mine").mapInArrow(_frequencies, "n long, found long")
              .groupBy("n").agg(F.sum("found").alias("found")).collect()} for t in sums]
    types = sum(found[0].values()) - (tokens > 0)  # the mark before each text is no word
    kept = {k: discounts(found[k - 1]) for k in range(2, ORDER + 1)}
    all_words = float(tokens + types + 1)

    with_answers = lambda: blocks.groupBy("block").cogroup(reduce(DataFrame.union, sums).groupBy("block"))
    sums.append(saved(answers(with_answers().applyInArrow(_ask_rests(kept, all_words, parts), ASKS)), "context-rests"))
    return (with_answers().applyInArrow(_score(kept, all_words), SCORES)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of all documents outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out")))
