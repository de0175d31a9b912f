"""Training, evaluation and batch scoring jobs for the fraud classifier.

The training job writes the processed table, reads it back from its root,
splits it per label by hash rank, searches candidates within budgets and
saves the winner with its feature settings in the model registry (a folder
under the shared checkpoint folder).  Scoring jobs load the saved model by
name and train it first only if the registry does not hold it yet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models import search as S
from txnrisk.models import train as T
from txnrisk.models.explain import explain_scores
from txnrisk.models.features import BASE_COLUMNS, FeatureSettings
from txnrisk.models.registry import (TRAINED_ON, fingerprint, load_version, promote, register,
                                     version_trained_on)
from txnrisk.models.serving import score_requests
from txnrisk.models.store import load_model, save_model
from txnrisk.operators import metrics as M
from txnrisk.operators.clean import current_table, deduplicate
from txnrisk.operators.requests import read_inputs, request_columns, validate_requests
from txnrisk.operators.sampling import assign_folds, stratified_split
from txnrisk.plans.etl import landed_path, read_incoming, read_landed, run_etl
from txnrisk.plans.monitoring import judged_requests
from txnrisk.session import cut_lineage, run_dir, shared_dir, table
from txnrisk.sources.parquet import read_processed

MODEL_NAME = "fraud_model"
#: Name under which the endpoint's own model is kept.
ENDPOINT_MODEL = "endpoint_model"
SEED = 42
HOLDOUT = 0.2
SETTINGS = FeatureSettings()
# Candidate fits run side by side; each is a series of distributed jobs.
SEARCH_PARALLELISM = 2


def registry(spark: SparkSession) -> str:
    """The model registry folder under the shared folder."""
    return os.path.join(shared_dir(spark), "model-registry")


def registered_name(data_dir: str, name: str = MODEL_NAME) -> str:
    """Registry entry of ``name`` trained on the tables in ``data_dir``."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{name}-{digest}"


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a known fraud label."""
    return df.filter(F.col("is_fraud").isNotNull())


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current processed table rebuilt from the raw drops."""
    return current_table(read_landed(spark, data_dir))


def holdout_split(df: DataFrame) -> DataFrame:
    """Train/holdout shares of the labelled rows of ``df``.

    Only what a model needs is kept, in one copy in the shared folder: the id,
    the label and the base columns.  The counts of the split and every fit then
    read that copy instead of rebuilding the current table.
    """
    rows = cut_lineage(labelled(df).select("transaction_id", "is_fraud", *BASE_COLUMNS))
    return stratified_split(rows, "transaction_id", "is_fraud", HOLDOUT, SEED)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/holdout share of every labelled transaction of the current table."""
    return holdout_split(current(spark, data_dir)).select("transaction_id", "is_fraud", "share")


def shares(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and the holdout rows of a split."""
    return split.filter(F.col("share") == "train"), split.filter(F.col("share") == "holdout")


def train_fraud_model(spark: SparkSession, data_dir: str,
                      candidates=T.DEFAULT_CANDIDATES, max_candidates: int = 100,
                      max_fit_seconds: float = 3600, max_total_seconds: float = 86400) -> DataFrame:
    """Processed table to a saved classifier; returns the leaderboard.

    The winner becomes the next version of the model for the tables in ``data_dir``.
    """
    known = fingerprint(spark, landed_path(data_dir))
    board, best, model = search_winner(spark, read_landed(spark, data_dir), candidates, max_candidates,
                                       max_fit_seconds, max_total_seconds)
    register(spark, model, SETTINGS, registry(spark), registered_name(data_dir), known)
    return board.select("candidate_id", "algorithm", "holdout_auc", (F.col("candidate_id") == F.lit(best)).alias("is_best"))


def search_winner(spark: SparkSession, raw: DataFrame, candidates=T.DEFAULT_CANDIDATES, max_candidates: int = 100,
                  max_fit_seconds: float = 3600, max_total_seconds: float = 86400):
    """Clean ``raw`` transactions and search a classifier on them: (leaderboard, id of the best, its model)."""
    processed = os.path.join(run_dir(spark, "training-input"), "transactions")
    run_etl(raw, processed)
    split = holdout_split(read_processed(spark, processed))
    train, hold = shares(split)
    board, models = S.search(spark, train, hold, SETTINGS, candidates, max_candidates,
                             max_fit_seconds, max_total_seconds, SEARCH_PARALLELISM)
    board = board.filter(F.col("status") == "finished").cache()
    best = S.best_candidate(board, "holdout_auc").first()
    if best is None:
        raise RuntimeError("no candidate finished within the budgets")
    return board, best["candidate_id"], models[best["candidate_id"]]


def renewed_model(spark: SparkSession, data_dir: str):
    """A model trained like the saved one, on the following month's transactions too."""
    both = read_landed(spark, data_dir).unionByName(read_incoming(spark, data_dir))
    return search_winner(spark, both)[2], SETTINGS


def saved_model(spark: SparkSession, data_dir: str):
    """The registered model for ``data_dir``.

    A new version is trained first if there is none or the transactions have changed since.
    """
    name, known = registered_name(data_dir), fingerprint(spark, landed_path(data_dir))
    version = version_trained_on(spark, registry(spark), name, known)
    if version is None:
        train_fraud_model(spark, data_dir)
        version = version_trained_on(spark, registry(spark), name, known)
        if version is None:
            raise RuntimeError(f"the transactions in {data_dir} changed while a model was trained on them")
    return load_version(spark, registry(spark), name, version)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and confusion counts of the saved model on the holdout share."""
    model, settings = saved_model(spark, data_dir)
    _, hold = shares(holdout_split(current(spark, data_dir)))
    scored = T.score(hold, model, settings)
    res = M.auc_table(scored, T.PROBABILITY, "is_fraud", threshold=0.5)
    return res.select("rows", "auc", "tp", "fp", "tn", "fn")


def _fit_and_evaluate(spark: SparkSession, data_dir: str, candidate: T.Candidate):
    split = holdout_split(current(spark, data_dir))
    train, hold = shares(split)
    model = T.fit(train, SETTINGS, candidate)
    auc = S.holdout_auc(model, hold, SETTINGS)
    sizes = {r["share"]: r["count"] for r in split.groupBy("share").count().collect()}
    return model, auc, sizes


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic-regression pipeline fitted on the train share, scored on the holdout."""
    _, auc, sizes = _fit_and_evaluate(spark, data_dir, T.DEFAULT_CANDIDATES[0])
    return spark.createDataFrame([(sizes.get("train", 0), sizes.get("holdout", 0), auc)],
                                 "training_rows bigint, holdout_rows bigint, holdout_auc double")


def gbt_classifier_fit(spark: SparkSession, data_dir: str, trees: int = 20, depth: int = 4) -> DataFrame:
    """A gradient-boosted tree candidate fitted on the train share, with its holdout AUC."""
    cand = T.Candidate(2, "gradient_boosted_trees", T.boosted_trees(trees, depth), one_hot=False)
    model, auc, _ = _fit_and_evaluate(spark, data_dir, cand)
    used = len(model.stages[-1].trees)
    return spark.createDataFrame([(used, depth, auc)], "trees int, max_depth int, holdout_auc double")


LOGIT_TERMS = ["amount_log", "is_high_risk_country", "is_online_transaction", "is_mobile_device",
               "is_night"]


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised maximum-likelihood logistic regression, fitted by IRLS."""
    rows = labelled(current(spark, data_dir)).filter(F.col("amount_log").isNotNull())
    rows = rows.select(*[F.col(c).cast("double") for c in LOGIT_TERMS],
                       F.col("is_fraud").cast("double").alias("label"))
    # IRLS passes over the rows once per iteration: read them from a written
    # copy, not by rebuilding the current table each time.
    rows = cut_lineage(rows)
    data = VectorAssembler(inputCols=LOGIT_TERMS, outputCol="features").transform(rows)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0,
                                      maxIter=100, tol=1e-10, fitIntercept=True).fit(data)
    terms = [("intercept", float(glm.intercept))]
    terms += [(t, float(c)) for t, c in zip(LOGIT_TERMS, glm.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def cross_validated_auc(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Each labelled row held out exactly once; one default-classifier fit per fold."""
    rows = cut_lineage(labelled(current(spark, data_dir)))
    data = assign_folds(rows, "transaction_id", "is_fraud", folds, SEED).persist()
    parts = []
    for k in range(1, folds + 1):
        model = T.fit(data.filter(F.col("fold") != k), SETTINGS, T.DEFAULT_CANDIDATES[0])
        scored = T.score(data.filter(F.col("fold") == k), model, SETTINGS)
        res = M.auc_table(scored, T.PROBABILITY, "is_fraud").first()
        parts.append((k, res["positives"] + res["negatives"], res["positives"], res["auc"]))
    data.unpersist()
    return spark.createDataFrame(parts, "fold int, rows bigint, positives bigint, auc double")


def model_search(spark: SparkSession, data_dir: str, max_candidates: int = 100,
                 max_fit_seconds: float = 3600, max_total_seconds: float = 86400) -> DataFrame:
    """Leaderboard of a grid of candidates within the three budgets, by successive halving.

    ``rows_share`` is the share of the training rows on which a candidate was fitted last;
    the winner is the best of those fitted on all.
    """
    candidates = T.candidate_grid(penalties=(0.001, 0.05), trees=(20,), depths=(4, 6))
    split = holdout_split(current(spark, data_dir))
    train, hold = shares(split)
    board, _ = S.halving_search(spark, train, hold, SETTINGS, candidates, "transaction_id", max_candidates,
                                max_fit_seconds, max_total_seconds, SEARCH_PARALLELISM)
    return board


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model with its settings, load it in a new session, score with both."""
    model, _, _ = _fit_and_evaluate(spark, data_dir, T.DEFAULT_CANDIDATES[0])
    root = run_dir(spark, "roundtrip")
    save_model(spark, model, SETTINGS, root, "fraud_classifier")
    other = spark.newSession()
    loaded, settings = load_model(other, root, "fraud_classifier")
    cur = current(spark, data_dir)
    before = T.score(cur, model, SETTINGS, out="p_before")
    both = T.score(before, loaded, settings, out="p_after")
    return both.select("transaction_id", "p_before", "p_after")


def scored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table with the saved model's fraud probability."""
    model, settings = saved_model(spark, data_dir)
    return T.score(current(spark, data_dir), model, settings)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's fraud probability for every transaction of the current table."""
    return scored_current(spark, data_dir).select("transaction_id", T.PROBABILITY)


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at thresholds 0.05 to 0.95."""
    scored = labelled(scored_current(spark, data_dir))
    return M.threshold_sweep(scored, T.PROBABILITY, "is_fraud", THRESHOLDS)


def scored_vs_label_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per day: transactions, actual fraud, model alerts and caught fraud."""
    scored = scored_current(spark, data_dir).filter(F.col("timestamp").isNotNull())
    flagged = F.col(T.PROBABILITY) > threshold
    return (scored.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("is_fraud") == 1).alias("actual_fraud"),
                 F.count_if(flagged).alias("flagged"),
                 F.count_if(flagged & (F.col("is_fraud") == 1)).alias("caught"))
            .withColumn("flagged_rate", F.col("flagged") / F.col("transactions")))


def daily_auc_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: AUC and confusion counts of the saved model."""
    scored = labelled(scored_current(spark, data_dir)).filter(F.col("timestamp").isNotNull())
    scored = scored.withColumn("date", F.to_date("timestamp"))
    res = M.auc_table(scored, T.PROBABILITY, "is_fraud", by=["date"], threshold=0.5)
    return res.select("date", "rows", "auc", "tp", "fp", "tn", "fn")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per distinct request, written to an output table."""
    model, settings = saved_model(spark, data_dir)
    req = table(spark, data_dir, "score_requests")
    one = deduplicate(req, ["request_id"], [F.col("received_at").asc()])
    out = os.path.join(run_dir(spark, "scored-requests"), "requests")
    (score_requests(one, model, settings)
     .select("request_id", "is_valid", "violations", T.PROBABILITY, "risk_label")
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def promote_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The endpoint's answers against a newly trained model, on served requests with a known outcome.

    The challenger learns from transactions only.  If its AUC is higher, it becomes the next
    version of the endpoint's model, with its feature settings, and answers requests
    received from now on (``txnrisk.streaming.rollout``); otherwise nothing changes.
    """
    model, settings = saved_model(spark, data_dir)
    known = judged_requests(spark, data_dir).where("score is not null and label is not null")
    known = validate_requests(read_inputs(known))
    rows = request_columns(known.where("is_valid"), keep=["score", "label"]).drop("_is_object")
    both = F.array(F.struct(F.lit("served").alias("model"), F.col("score").alias("p")),
                   F.struct(F.lit("challenger").alias("model"), F.col(T.PROBABILITY).alias("p")))
    scored = cut_lineage(T.score(rows, model, settings).select("label", F.inline(both)))
    found = {r["model"]: r for r in M.auc_table(scored, "p", "label", by=["model"], threshold=0.5).collect()}
    auc = {name: found[name]["auc"] if name in found else None for name in ("served", "challenger")}
    wins = None not in auc.values() and auc["challenger"] > auc["served"]
    if wins:
        name = registered_name(data_dir, ENDPOINT_MODEL)
        version = register(spark, model, settings, registry(spark), name, settings.extra.get(TRAINED_ON))
        promote(spark, registry(spark), name, version, dt.datetime.now(dt.timezone.utc) if version > 1 else None)
    counts = ("rows", "positives", "auc", "tp", "fp", "tn", "fn")
    none = (0, 0, None, 0, 0, 0, 0)
    return spark.createDataFrame(
        [(name, *([found[name][c] for c in counts] if name in found else none), wins == (name == "challenger"))
         for name in auc],
        "model string, requests bigint, frauds bigint, auc double, tp bigint, fp bigint, tn bigint, fn bigint, "
        "deployed boolean")


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each form input adds to the probability of every valid request, by the saved model."""
    one = deduplicate(table(spark, data_dir, "score_requests"), ["request_id"], [F.col("received_at").asc()])
    valid = validate_requests(read_inputs(one)).where("is_valid")
    return explain_scores(request_columns(valid), *saved_model(spark, data_dir))
