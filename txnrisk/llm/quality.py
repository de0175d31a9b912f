"""Text quality as a sparse ensemble of rules over text statistics.

Short decision trees propose rules: every path from a root to a node is a
conjunction of comparisons.  A logistic regression with an L1 penalty keeps the few
rules that matter.  Rules, weights and statistics are Spark column expressions, so
scoring is a projection of the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved
from txnrisk.llm.text import fold, whole, words
from txnrisk.session import table

#: At most this many labelled documents are learnt from, chosen by a hash of their ids.
MAX_LABELLED = 50_000
#: A document is good if its score reaches this.
GOOD_FROM = 0.3
#: Labelled documents in this one of five folds are never learnt from.
HELD_OUT_FOLD, FOLDS = 0, 5


def statistics(docs: DataFrame) -> DataFrame:
    """Add the struct column ``stats`` with shape statistics of ``text``; all 0 for a text without words."""
    text = whole("text")
    length = F.greatest(F.char_length("_text"), F.lit(1))
    n_words = F.greatest(F.size("_words"), F.lit(1))
    left = lambda pattern: F.char_length(F.regexp_replace("_text", pattern, ""))
    return (docs.withColumn("_text", text).withColumn("_words", words(F.col("_text")))
            .withColumn("stats", F.struct(
                (F.size("_words") / n_words * F.char_length("_text") / n_words).alias("word_length"),
                (F.size(F.array_distinct("_words")) / n_words).alias("distinct_words"),
                (left("[^A-Z]+") / length).alias("capitals"),
                (left("[^!#$%&*|<>{}=~^@_\\\\]+") / length).alias("symbols"),
                (left("[^0-9]+") / length).alias("digits"),
                (left("[^.,;:?]+") / n_words).alias("marks")))
            .drop("_text", "_words"))


@dataclass
class QualityRules:
    """A fitted ensemble: rules as SQL conditions over ``stats``, with their weights."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Probability that a document is good, from its ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(tree: str, names: list[str]) -> set[str]:
    """Every path of a printed decision tree as a conjunction."""
    found, path = set(), []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", tree, re.M):
        path = [(i, c) for i, c in path if i < len(indent)]
        path.append((len(indent), f"stats.{names[int(feature)]} {sign} {float(value)!r}D"))
        found.add(" AND ".join(sorted({c for _, c in path})))
    return found


def fit_rules(labelled: DataFrame) -> QualityRules:
    """Learn from rows with ``stats`` and ``quality`` (0 or 1).

    With labels of one kind only, every document gets that kind's score; without
    labels every document is good.
    """
    labelled = saved(labelled.select("stats", F.col("quality").cast("double").alias("label"))
                     .where("label in (0, 1)").repartition(4), "quality-sample")
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return QualityRules(-20.0 if share == 0 else 20.0, {})
    names = labelled.schema["stats"].dataType.names
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, featureSubsetStrategy="all", subsamplingRate=0.7,
                                    seed=7).fit(vectors)
    rules = sorted(set().union(*(_paths(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return QualityRules(20.0 if share >= 0.5 else -20.0, {})
    holds = labelled.select("label", *[F.expr(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    holds = VectorAssembler(inputCols=holds.columns[1:], outputCol="features").transform(holds)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, standardization=False, maxIter=60).fit(holds)
    return QualityRules(lasso.intercept,
                        {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6})


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit rules on the documents that ``labels`` (doc_id, quality) marks, but for the held-out fold."""
    chosen = (labels.select("doc_id", "quality").dropna()
              .where(fold("doc_id", FOLDS) != HELD_OUT_FOLD).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    return fit_rules(statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))


def keep_good(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``GOOD_FROM``."""
    rows = statistics(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return rows.where(rules.score() >= GOOD_FROM).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of every document; held-out rows had no part in learning."""
    docs = table(spark, data_dir, "documents")
    rules = learn_quality(docs, table(spark, data_dir, "labels"))
    return (statistics(docs.select("doc_id", "text"))
            .select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), rules.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
