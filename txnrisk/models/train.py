"""MLlib pipelines for the fraud classifier.

Text columns are indexed with an extra bucket for unseen and NULL values,
numeric NULLs are imputed inside the pipeline, so fitting and scoring never
fail on dirty rows.  Encoders and imputers are fitted on the training rows
only, because they are pipeline stages.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Sequence
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import (Imputer, OneHotEncoder, QuantileDiscretizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.features import BASE_COLUMNS, FeatureSettings, model_inputs

PROBABILITY = "predicted_probability"
#: Training rows that one task reads at most, about; trees keep a few hundred bytes of each.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Candidate:
    """One search candidate: an id, a name and a factory for its estimator."""
    candidate_id: int
    algorithm: str
    make: Callable[[], Estimator]
    one_hot: bool = True


def logistic(reg: float = 0.001) -> Callable[[], Estimator]:
    """Factory of an L2-regularised logistic regression."""
    return lambda: LogisticRegression(labelCol="label", featuresCol="features",
                                      maxIter=100, regParam=reg, elasticNetParam=0.0)


def boosted_trees(trees: int = 20, depth: int = 4) -> Callable[[], Estimator]:
    """Factory of a gradient-boosted tree classifier."""
    return lambda: GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees,
                                 maxDepth=depth, stepSize=0.1, seed=7)


def random_forest(trees: int = 40, depth: int = 6) -> Callable[[], Estimator]:
    """Factory of a random forest classifier."""
    return lambda: RandomForestClassifier(labelCol="label", featuresCol="features",
                                          numTrees=trees, maxDepth=depth, seed=7)


DEFAULT_CANDIDATES = (
    Candidate(1, "logistic_regression", logistic(0.001), one_hot=True),
    Candidate(2, "gradient_boosted_trees", boosted_trees(20, 4), one_hot=False),
)


def candidate_grid(penalties: Sequence[float] = (0.001, 0.01, 0.1), trees: Sequence[int] = (20, 40),
                   depths: Sequence[int] = (4, 6)) -> tuple[Candidate, ...]:
    """Every combination of the given parameters: logistic regressions, boosted trees and forests."""
    made = [("logistic_regression", logistic(p), True) for p in penalties]
    for name, family in (("gradient_boosted_trees", boosted_trees), ("random_forest", random_forest)):
        made += [(name, family(n, depth), False) for n, depth in product(trees, depths)]
    return tuple(Candidate(i, name, make, one_hot) for i, (name, make, one_hot) in enumerate(made, 1))


class GroupedTrees(Estimator):
    """Fits boosted trees on the distinct training rows, each weighing as many rows as are like it.

    The trees are those of all rows, but every tree passes over far fewer.
    """

    def __init__(self, trees: GBTClassifier):
        super().__init__()
        self.trees = trees

    def _fit(self, dataset: DataFrame):
        groups = dataset.groupBy("label", "features").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
        try:
            return self.trees.setWeightCol("weight").fit(groups)
        finally:
            groups.unpersist()


def build_pipeline(settings: FeatureSettings, estimator: Estimator, one_hot: bool = True,
                   cut: Sequence[str] = (), ranges: int = 32) -> Pipeline:
    """Indexers (unseen and NULL text kept), imputer, optional one-hot, assembler, estimator.

    The numeric columns ``cut`` are replaced by the number of their range, of ``ranges`` with equally many rows.
    """
    cats = list(settings.categorical)
    nums = list(settings.numeric)
    indexers = [StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats],
                              handleInvalid="keep")] if cats else []
    imputer = Imputer(inputCols=nums, outputCols=[f"{c}__imp" for c in nums], strategy="mean")
    stages = [*indexers, imputer]
    cat_cols = [f"{c}__idx" for c in cats]
    if one_hot and cats:
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=[f"{c}__vec" for c in cats],
                                    handleInvalid="keep"))
        cat_cols = [f"{c}__vec" for c in cats]
    if cut:
        stages.append(QuantileDiscretizer(inputCols=[f"{c}__imp" for c in cut], outputCols=[f"{c}__range" for c in cut],
                                          numBuckets=ranges, handleInvalid="keep"))
        # Ranges are marked as categories; nothing is missing here, but an imputer's output is a plain number.
        stages.append(Imputer(inputCols=[f"{c}__range" for c in cut], outputCols=[f"{c}__cut" for c in cut]))
    stages.append(VectorAssembler(inputCols=cat_cols + [f"{c}__cut" if c in cut else f"{c}__imp" for c in nums],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def training_rows(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Labelled rows with model inputs and a double ``label`` column."""
    rows = df.filter(F.col(settings.label).isNotNull())
    return model_inputs(rows, settings).withColumn("label", F.col(settings.label).cast("double"))


def spread_partitions(df: DataFrame) -> int | None:
    """Into how many partitions ``df`` must be dealt; None if no partition has more than ``ROWS_PER_TASK`` rows."""
    sizes = df.groupBy(F.spark_partition_id()).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    return -(-total // ROWS_PER_TASK) if (largest or 0) > ROWS_PER_TASK else None


def fit(df: DataFrame, settings: FeatureSettings, candidate: Candidate) -> PipelineModel:
    """Fit the candidate's pipeline on the labelled rows of ``df``.

    Rows in too large partitions are dealt out evenly, and their model inputs are kept
    for all passes of the fit, so a task reads no more of them as the table grows.
    Trees need a bin for every category, so their number of bins follows the data.
    Boosted trees tell no more values of a number apart than they have bins.  For large
    tables its ranges are found first, and rows alike in all inputs are learnt from as one.
    """
    df = df.filter(F.col(settings.label).isNotNull())
    parts = spread_partitions(df)
    if parts:
        needed = {settings.label, *BASE_COLUMNS, *settings.categorical}
        df = df.select(*[c for c in df.columns if c in needed]).repartition(parts)
    rows, estimator = training_rows(df, settings), candidate.make()
    if parts:
        rows = rows.select("label", *settings.categorical, *settings.numeric)
        # Read a few times only; memory is left to the estimator, which passes over its own copy many times.
        rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        if settings.categorical and not candidate.one_hot and estimator.hasParam("maxBins"):
            sizes = rows.agg(*[F.count_distinct(c) for c in settings.categorical]).first()
            estimator.setMaxBins(max(estimator.getMaxBins(), max(sizes) + 2))
        if parts and isinstance(estimator, GBTClassifier) and estimator.getSubsamplingRate() == 1.0:
            bins = estimator.getMaxBins()
            values = rows.agg(*[F.approx_count_distinct(c) for c in settings.numeric]).first()
            cut = [c for c, n in zip(settings.numeric, values) if n > bins]
            return build_pipeline(settings, GroupedTrees(estimator), candidate.one_hot, cut, bins).fit(rows)
        return build_pipeline(settings, estimator, candidate.one_hot).fit(rows)
    finally:
        if parts:
            rows.unpersist()


def score(df: DataFrame, model: PipelineModel, settings: FeatureSettings,
          out: str = PROBABILITY) -> DataFrame:
    """``df`` unchanged plus one column: the fraud probability in [0, 1].

    Derived features are rebuilt from base columns with the model's settings
    for the model only; the caller's own columns are carried through as they
    were, and the pipeline's working columns are dropped.
    """
    keep = [c for c in df.columns if c != out]
    carried = df.select(F.struct(*keep).alias("__row"), *[c for c in BASE_COLUMNS if c in keep])
    scored = model.transform(model_inputs(carried, settings))
    return scored.select("__row.*", vector_to_array("probability")[1].alias(out))
