"""Model search under trial-count, per-fit and total time budgets.

Each candidate is fitted and scored in its own Spark job group from a worker
thread, several at once if asked; one that overruns its budget is cancelled
through the job group and recorded as such.  Only metrics reach the driver.
"""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Sequence

from pyspark import InheritableThread
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.features import FeatureSettings
from txnrisk.models.train import PROBABILITY, Candidate, fit, score
from txnrisk.operators.metrics import auc_table
from txnrisk.session import cut_lineage

log = logging.getLogger(__name__)

#: Positive rows that the smallest sample of a search should hold.
LEAST_POSITIVES = 50

LEADERBOARD_SCHEMA = ("candidate_id int, algorithm string, status string, "
                      "holdout_auc double, fit_seconds double")


def holdout_auc(model: PipelineModel, holdout: DataFrame, settings: FeatureSettings) -> float | None:
    """AUC of ``model``'s probabilities on the labelled holdout rows (NULL if a class is missing)."""
    scored = score(holdout.filter(F.col(settings.label).isNotNull()), model, settings)
    row = auc_table(scored, PROBABILITY, settings.label).first()
    return None if row is None else row["auc"]


class _Fit:
    """One candidate fitted and scored in its own thread and Spark job group."""

    def __init__(self, spark: SparkSession, train: DataFrame, holdout: DataFrame,
                 settings: FeatureSettings, cand: Candidate):
        self.cand = cand
        self.group = f"fit-{cand.candidate_id}-{uuid.uuid4().hex[:8]}"
        self.box: dict = {}
        self.started = time.monotonic()
        sc = spark.sparkContext

        def work():
            sc.setJobGroup(self.group, f"candidate {cand.candidate_id}", interruptOnCancel=True)
            try:
                model = fit(train, settings, cand)
                self.box["auc"] = holdout_auc(model, holdout, settings)
                self.box["model"] = model
            except Exception as exc:
                self.box["error"] = exc

        self.thread = InheritableThread(target=work, daemon=True)
        self.thread.start()

    def cancel(self, spark: SparkSession) -> None:
        spark.sparkContext.cancelJobGroup(self.group)
        self.thread.join(60)


def search(spark: SparkSession, train: DataFrame, holdout: DataFrame, settings: FeatureSettings,
           candidates: Sequence[Candidate], max_candidates: int = 100,
           max_fit_seconds: float = 3600, max_total_seconds: float = 86400,
           parallelism: int = 1):
    """Fit candidates within the budgets; return (leaderboard, models).

    Up to ``parallelism`` fits run at once (each is a series of Spark jobs,
    so concurrent fits share the cluster).  A candidate starts only while
    total time is left; a fit that, with its scoring on the holdout rows, runs
    longer than ``max_fit_seconds`` or past the total budget is cancelled
    through its job group and recorded as ``cancelled``; candidates never
    started are ``skipped``.  Only the ``max_candidates`` first candidates are
    considered.  The reason of a failed fit is logged as a warning.
    """
    start = time.monotonic()
    pending = list(candidates)[:max_candidates]
    running: list[_Fit] = []
    results: dict[int, tuple] = {}
    models: dict[int, PipelineModel] = {}
    while pending or running:
        while pending and len(running) < max(parallelism, 1):
            if time.monotonic() - start >= max_total_seconds:
                for cand in pending:
                    results[cand.candidate_id] = (cand.candidate_id, cand.algorithm, "skipped", None, 0.0)
                pending = []
                break
            running.append(_Fit(spark, train, holdout, settings, pending.pop(0)))
        for job in list(running):
            now = time.monotonic()
            over = (now - job.started >= max_fit_seconds) or (now - start >= max_total_seconds)
            if job.thread.is_alive() and not over:
                continue
            if job.thread.is_alive():
                job.cancel(spark)
                status = "cancelled"
            else:
                status = "failed" if "error" in job.box else "finished"
                if status == "failed":
                    log.warning("candidate %s (%s) failed: %s", job.cand.candidate_id,
                                job.cand.algorithm, job.box["error"])
            seconds = time.monotonic() - job.started
            auc = None
            if status == "finished":
                models[job.cand.candidate_id] = job.box["model"]
                auc = job.box["auc"]
            results[job.cand.candidate_id] = (job.cand.candidate_id, job.cand.algorithm, status,
                                              auc, seconds)
            running.remove(job)
        if running:
            time.sleep(0.05)
    rows = [results[c.candidate_id] for c in list(candidates)[:max_candidates]]
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA), models


def halving_plan(candidates: int, positives: int) -> list[tuple[int, float]]:
    """For each step of successive halving: how many candidates are left, and the share of rows they learn from.

    Every step halves the candidates and doubles the rows, so each costs about as much
    as one or two fits on all rows.  No share has fewer than ``LEAST_POSITIVES`` positive rows.
    """
    steps = min(int(math.log2(max(candidates, 1))), int(math.log2(max(positives / LEAST_POSITIVES, 1))))
    return [(max(candidates >> step, 1), 0.5 ** (steps - step)) for step in range(steps + 1)]


def halving_search(spark: SparkSession, train: DataFrame, holdout: DataFrame, settings: FeatureSettings,
                   candidates: Sequence[Candidate], key: str, max_candidates: int = 100,
                   max_fit_seconds: float = 3600, max_total_seconds: float = 86400, parallelism: int = 1):
    """Fit many candidates on few rows and only the better half on twice as many, up to all rows.

    Budgets and results are those of ``search``; the leaderboard also has ``rows_share``, the
    share of the training rows in a candidate's last fit, and ``fit_seconds`` of all its fits.
    Rows are sampled by a hash of ``key``, and each sample holds the one before it.
    """
    start, alive = time.monotonic(), list(candidates)[:max_candidates]
    plan = halving_plan(len(alive), train.where(F.col(settings.label) == 1).count())
    rows, models = {}, {}
    for left, share in plan:
        parts = round(plan[0][1] ** -1)
        alive = alive[:left]
        sample = train
        if share < 1:
            sample = cut_lineage(train.where(F.pmod(F.xxhash64(F.lit("halving"), key), F.lit(parts)) < round(share * parts)))
        board, fitted = search(spark, sample, holdout, settings, alive, len(alive), max_fit_seconds,
                               max_total_seconds - (time.monotonic() - start), parallelism)
        for r in board.collect():
            spent = rows[r["candidate_id"]][4] if r["candidate_id"] in rows else 0.0
            rows[r["candidate_id"]] = (*r[:4], spent + r["fit_seconds"], share)
        models = fitted
        alive.sort(key=lambda c: (-(rows[c.candidate_id][3] or 0.0), c.candidate_id))
    return spark.createDataFrame(list(rows.values()), f"{LEADERBOARD_SCHEMA}, rows_share double"), models


def best_candidate(leaderboard: DataFrame, metric: str = "auc") -> DataFrame:
    """The finished candidate with the highest metric; ties go to the smallest id."""
    finished = leaderboard.filter(F.col(metric).isNotNull() & ~F.isnan(metric))
    return finished.orderBy(F.col(metric).desc(), F.col("candidate_id").asc()).limit(1)
