"""Language identification from words, with shorter and shorter letter groups for unknown ones.

A known word counts with its log frequency in each language.  A word that was never
learnt falls back to its groups of four letters, then three, two and one; the first
length with a known group decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.text import fold, whole
from txnrisk.session import table

#: About this many documents of each language are learnt from, chosen by a hash; all where there are no more.
MAX_LEARNT = 6000
#: Words seen less often in them are left to their letter groups.
MIN_COUNT = 3
MAX_LETTERS = 4
UNKNOWN = "und"
HELD_OUT_FOLD, FOLDS = 1, 3

_LETTERS = re.compile(r"[^\W\d_]+")
#: Scores of unknown words that a task remembers.
_REMEMBERED = 200_000


class LanguageModel:
    """Log frequencies of words and letter groups in each language.

    Counts are weighed so that all languages have the same total.  What was never seen
    in a language is then equally unlikely in each, however little of it was learnt.
    """

    def __init__(self, languages: list[str], counts: list[tuple[int, str, list[int]]]):
        self.languages = languages
        self.groups: dict[int, dict[str, list[float]]] = {n: {} for n in range(MAX_LETTERS + 1)}
        for n in self.groups:  # 0: whole words
            mine = [(key, c) for size, key, c in counts if size == n]
            if mine:
                seen = np.array([c for _, c in mine], float)
                totals = seen.sum(axis=0)
                seen = seen * (totals.max() / np.maximum(totals, 1)) + 0.5
                self.groups[n] = dict(zip([key for key, _ in mine], np.log(seen / seen.sum(axis=0)).tolist()))

    def word(self, word: str) -> list[float]:
        """Log likelihood of a word in each language; zeros if nothing of it is known."""
        known = self.groups[0].get(word)
        if known is not None:
            return known
        edged = f" {word} "
        for n in range(MAX_LETTERS, 0, -1):
            found = [g for i in range(len(edged) - n + 1) if (g := self.groups[n].get(edged[i:i + n])) is not None]
            if found:
                return [sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        remembered: dict[str, int] = {}
        rows: list[list[float]] = []
        for text in texts:
            found = _LETTERS.findall((text.as_py() or "").lower())
            # Number signs such as a half count as part of words, but are no letters.
            if not self.languages or not any(c.isalpha() for word in found for c in word):
                yield UNKNOWN, 0.0
                continue
            if len(remembered) > _REMEMBERED:
                remembered, rows = {}, []
            for word in found:
                if word not in remembered:
                    remembered[word] = len(rows)
                    rows.append(self.word(word))
            used, times = np.unique(np.fromiter(map(remembered.__getitem__, found), np.int64, len(found)),
                                    return_counts=True)
            total = times @ np.array([rows[i] for i in used.tolist()])
            best = int(np.argmax(total))
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum())


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the documents with a ``lang``, but for the held-out fold."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                          & (fold("doc_id", FOLDS) != HELD_OUT_FOLD))
    shares = labelled.groupBy("lang").agg((MAX_LEARNT / F.count("*")).alias("share"))
    dice = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    words = (labelled.join(F.broadcast(shares), "lang").where(dice < F.col("share"))
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    words = saved(words, "language-words")
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    edged = F.concat(F.lit(" "), "word", F.lit(" "))
    groups = [words.select(F.lit(size).alias("size"), "lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length(edged) - size + 1), lambda i, size=size: F.substr(edged, i, F.lit(size)))
    ).alias("key")).where(F.char_length("key") == size) for size in range(1, MAX_LETTERS + 1)]
    counts = words.select(F.lit(0).alias("size"), "lang", "n", F.col("word").alias("key"))
    for more in groups:
        counts = counts.union(more)
    counts = counts.groupBy("size", "key").agg(
        F.sum("n").alias("n"), *[F.coalesce(F.sum(F.when(F.col("lang") == v, F.col("n"))), F.lit(0)).alias(f"n{i}")
                                 for i, v in enumerate(languages)])
    return LanguageModel(languages, [(r[0], r[1], list(r[3:])) for r in counts.where(F.col("n") >= MIN_COUNT).collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    ``score`` is the probability of the language among those learnt.  A text that is
    null or has no letter is ``und`` with score 0; equal languages go by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(sent.value.predict(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", whole("text").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; held-out rows had no part in learning."""
    docs = table(spark, data_dir, "documents")
    return identify_languages(docs, learn_languages(docs)).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
