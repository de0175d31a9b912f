"""Spelling variants: words that differ from a far more frequent word by one character.

A word that differs from another in one place still holds one of the other's halves
unchanged, at its start or at its end.  Search schemes use this: match one half
exactly, then extend over the other half with one error.  The vocabulary is dealt out
by halves, and each block of it gets a full-text index (FM index) over its words between delimiters.
An index only extends to the left, so blocks for unchanged starts hold their words
mirrored: together the two kinds of block are the two directions of one index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.text import ascii_lower, whole
from txnrisk.session import table

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
#: Shorter and rarer words are left out.
SHORTEST, RAREST = 7, 2
#: A word is a variant of a near word that is at least this many times as frequent.
TIMES = 10
#: One in so many occurrences of a word in a document loses a character.
NOISE = 31
#: Words in one index, about.
BLOCK = 100_000


class WordIndex:
    """An FM index over distinct words in code-point order, each between two delimiters.

    A state of the search is an interval of suffix ranks: the places in the vocabulary
    where the text matched so far stands.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "".join(word + "\0" for word in words)).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)  # the delimiter gets 0
        codes = np.append(codes, len(self.letters))  # an end mark above all letters
        self.size = len(codes)
        before = codes[self._suffix_order(codes) - 1]  # the character before each suffix
        order = np.argsort(before, kind="stable")
        self.before, self.steps = before, before[order] * self.size + order

    def _suffix_order(self, codes: np.ndarray) -> np.ndarray:
        """Suffixes in order.  The words are sorted, so suffixes equal up to the delimiter keep their places."""
        delimiters = np.flatnonzero(codes == 0)
        at = np.arange(self.size)
        left = np.append(delimiters, self.size - 1)[np.searchsorted(delimiters, at)] - at
        bits = int(len(self.letters)).bit_length()
        width = 62 // bits
        padded, key = np.concatenate((codes, np.zeros(width, codes.dtype))), np.zeros(self.size, np.int64)
        for k in range(width):
            key = key << bits | np.where(k <= left, padded[k:k + self.size], 0)
        while width <= left.max():
            rank = np.unique(key, return_inverse=True)[1] + 1
            rest = np.where(width <= left, rank[np.minimum(at + width, self.size - 1)], 0)
            key, width = rank * (self.size + 1) + rest, 2 * width
        return np.argsort(key, kind="stable")

    def encode(self, text: str) -> np.ndarray:
        """The index's codes of characters; one that it does not hold gets a code that never matches."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[codes] == points, codes, len(self.letters) + 1)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character to the left; empty ones have low = high."""
        return (np.searchsorted(self.steps, code * self.size + low),
                np.searchsorted(self.steps, code * self.size + high))

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All extensions by a letter: (number of the interval, letter, low, high)."""
        found, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        lows, highs = found // (self.size + 1), found % (self.size + 1)
        interval, rank = _spread(highs - lows)
        pairs = np.unique(interval * (len(self.letters) + 1) + self.before[lows[interval] + rank])
        interval, code = pairs // (len(self.letters) + 1), pairs % (len(self.letters) + 1)
        keep = (code > 0) & (code < len(self.letters))
        interval, code = interval[keep], code[keep]
        new = self.extend(code, lows[interval], highs[interval])
        first = np.searchsorted(interval, np.arange(len(found) + 1))
        state, k = _spread(np.diff(first)[which])
        taken = first[which[state]] + k
        return state, code[taken], new[0][taken], new[1][taken]

    def search(self, words: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) that differ by one character.

        The last ``halves`` characters of each word match exactly, the rest with one error.
        Among equal neighbours only the leftmost is deleted or inserted, so a pair is found once.
        """
        text = self.encode("\0" + "\0".join(words))
        sizes = np.array([len(word) for word in words])
        start = np.cumsum(sizes + 1) - sizes
        asked, left = np.arange(len(words)), sizes.copy()
        low, high = np.zeros(len(words), np.int64), np.full(len(words), np.searchsorted(self.steps, self.size))
        hits = []
        while len(asked):
            free = left <= (sizes - halves)[asked]  # the exact half is behind
            a, i, lo, hi = asked[free], left[free], low[free], high[free]
            here = text[start[a] + i - 1]
            state, code, new_low, new_high = self.extensions(lo, hi)
            other = (i[state] == 0) | (code != here[state])
            state, code, new_low, new_high = state[other], code[other], new_low[other], new_high[other]
            replaced = i[state] > 0
            deleted = (i > 0) & ((i == 1) | (text[start[a] + i - 2] != here))
            hits.append(self._finish(text, start, *map(np.concatenate, (
                (a[state], a[state][replaced], a[deleted]),
                (i[state], i[state][replaced] - 1, i[deleted] - 1),
                (new_low, new_low[replaced], lo[deleted]),
                (new_high, new_high[replaced], hi[deleted])))))
            low, high = self.extend(text[start[asked] + left - 1], low, high)
            go = (left > 0) & (low < high)
            asked, left, low, high = asked[go], left[go] - 1, low[go], high[go]
        return tuple(map(np.concatenate, zip(*hits))) if hits else (np.zeros(0, np.int64),) * 2

    def _finish(self, text, start, asked, left, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Match what is left of each word exactly, up to the delimiter before it."""
        hits = []
        while len(asked):
            low, high = self.extend(np.where(left > 0, text[start[asked] + left - 1], 0), low, high)
            found = low < high
            done = found & (left == 0)
            hits.append((asked[done], low[done]))  # delimiters come first and in the order of their words
            go = found & (left > 0)
            asked, left, low, high = asked[go], left[go] - 1, low[go], high[go]
        return tuple(map(np.concatenate, zip(*hits))) if hits else (np.zeros(0, np.int64),) * 2


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: each member's group and its number in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _near_in_block(rows: pa.Table) -> pa.Table:
    """The near words of the asking words among the other words of one block."""
    turn = -1 if rows["mirrored"][0].as_py() else 1
    words = [word[::turn] for word in rows["word"].to_pylist()]
    n, half = rows["n"].to_numpy(), rows["half"].to_numpy()
    counts = {word: count for word, count, own in zip(words, n, half) if own == 0}
    known, asks = sorted(counts), np.flatnonzero(half)
    pairs = np.zeros((2, 0), np.int64)
    if known and len(asks):
        pairs = WordIndex(known).search([words[i] for i in asks], half[asks])
    return pa.table({"word": pa.array([words[asks[i]][::turn] for i in pairs[0]], pa.string()),
                     "near": pa.array([known[i][::turn] for i in pairs[1]], pa.string()),
                     "near_n": pa.array([counts[known[i]] for i in pairs[1]], pa.int64())})


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced code point.

    Returns (word, near, near_n), each pair in both directions.  Words must be distinct, at least two
    code points long and without the character U+0000.  A half that more than ``block`` words
    share is dealt over several blocks, and words that ask for it go to each of them.
    """
    size = F.char_length("word")
    # A word of m code points leaves its first m/2 (rounded down) or all others unchanged.
    # Others of its length, or one more or less, must be found under that half.
    starts = F.array_distinct(F.array(*[F.floor((size + d) / 2) for d in (-1, 0, 1)]))
    ends = F.array_distinct(F.array(*[F.ceil((size + d) / 2) for d in (-1, 0, 1)]))
    known, asking = (
        [F.transform(lengths, lambda h: F.struct(F.lit(mirrored).alias("mirrored"), h.cast("int").alias("shared"),
                                                 F.when(F.lit(asks), h).otherwise(0).cast("int").alias("half")))
         for mirrored, lengths in sides]
        for asks, sides in ((False, ((True, starts), (False, ends))),
                            (True, ((True, F.array(F.floor(size / 2))), (False, F.array(F.ceil(size / 2)))))))
    half = F.when(F.col("mirrored"), F.left("word", F.col("shared"))).otherwise(F.right("word", F.col("shared")))
    rows = (words.select("word", "n", F.inline(F.concat(*known, *asking))).where("shared > 0")
            .select("word", "n", "mirrored", "half", F.xxhash64("mirrored", half).alias("key")))
    common = (rows.where("half = 0").groupBy("key").count().where(F.col("count") > block)
              .select("key", F.ceil(F.col("count") / block).alias("parts")))
    rows = rows.join(common, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.when(F.col("half") == 0, F.array(F.pmod(F.xxhash64("word"), "parts"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = max(1, -(-4 * words.count() // block))
    return (rows.withColumn("part", F.explode(part))
            .withColumn("block", F.pmod(F.xxhash64("key", "part"), F.lit(blocks)))
            .select("mirrored", "block", "word", "n", "half").groupBy("mirrored", "block")
            .applyInArrow(_near_in_block, "word string, near string, near_n long").distinct())


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of each of ``words`` (word, n).

    Returns word, form (the most frequent near word, if it is ``TIMES`` as frequent as the
    word; of equally frequent ones the first in code-point order), root (where following
    forms ends; the word itself without a form), n, n_near and form_n.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= TIMES * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")),
        "word-forms")
    # Each step doubles how far a root lies ahead, and each form is ten times as frequent as the last.
    roots = saved(found.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.toDF("root", "next")
        moved = saved(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of ``docs`` (doc_id, text) occurs, with typing errors put in.

    A word is a whole run of letters, A-Z in lower case.  About one in ``NOISE`` pairs of a
    document and a word loses a character there, always the same one; so there are
    variants whose usual spelling is known.  Null texts have no words.
    """
    runs = F.regexp_extract_all(whole("text"), F.lit(f"{LETTERS}{{{SHORTEST},}}"), F.lit(0))
    word = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower(F.col("run")).alias("run"))
    word = word.withColumn("hash", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary")))
    at = (F.col("hash") % F.char_length("run")).cast("int")
    typed = F.when(F.col("hash") % NOISE == 0, F.concat(F.left("run", at), F.substring("run", at + 2, F.char_length("run"))))
    return (word.select(F.coalesce(typed, "run").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where((F.char_length("word") >= SHORTEST) & (F.col("n") >= RAREST)))


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of every word in the table ``documents``."""
    return spelling_variants(saved(word_counts(table(spark, data_dir, "documents")), "word-counts"))
