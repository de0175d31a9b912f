"""Model life-cycle jobs: drift-triggered retraining and the nightly whole run."""

from __future__ import annotations

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.models import search as S
from txnrisk.models import train as T
from txnrisk.models.features import BASE_COLUMNS
from txnrisk.models.serving import score_requests
from txnrisk.models.store import load_model, model_exists, save_model
from txnrisk.operators import metrics as M
from txnrisk.operators import monitoring as MO
from txnrisk.operators.clean import clean_rows, clean_transactions, current_table, deduplicate
from txnrisk.operators.sampling import assign_folds
from txnrisk.plans import generation as GEN
from txnrisk.plans.etl import read_incoming, read_landed, run_etl
from txnrisk.plans.training import (SEARCH_PARALLELISM, SEED, SETTINGS, current, holdout_split,
                                    labelled, registered_name, registry, shares)
from txnrisk.session import cut_lineage, path_exists, run_dir, table
from txnrisk.sources import parquet as pq

DRIFT_REPORT_SCHEMA = "check string, value double, threshold double, triggered boolean"
#: Rows that each label needs before a model is trained and compared.
MIN_LABEL_ROWS = 5


def _smaller_label(df: DataFrame) -> int:
    """Rows of the rarer of the two labels."""
    return min(df.agg(F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud") == 0)).first())


def _fit_best(spark: SparkSession, train: DataFrame, hold: DataFrame,
              max_fit_seconds: float = 3600, max_total_seconds: float = 86400):
    board, models = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES,
                             max_fit_seconds=max_fit_seconds, max_total_seconds=max_total_seconds,
                             parallelism=SEARCH_PARALLELISM)
    best = S.best_candidate(board.filter(F.col("status") == "finished"), "holdout_auc").first()
    if best is None:
        raise RuntimeError("no candidate finished within the budgets")
    return models[best["candidate_id"]], best["holdout_auc"]


def _auc(df: DataFrame, model, settings) -> float | None:
    row = M.auc_table(T.score(df, model, settings), T.PROBABILITY, "is_fraud").first()
    return None if row is None else row["auc"]


def _seen_ids(spark: SparkSession, name: str) -> str:
    """Folder of the incoming transaction ids that the model ``name`` was fitted or chosen on."""
    return os.path.join(registry(spark), f"{name}-seen-ids")


def _retrain(spark: SparkSession, name: str, known: DataFrame, fresh: DataFrame, model, settings):
    """Fit, choose and compare on separate rows; report rows of the outcome.

    Of five equal folds of the ``fresh`` rows, three train the candidates
    (with all ``known`` rows), one chooses among them, and one compares the
    chosen with the serving model.
    """
    folds = cut_lineage(assign_folds(labelled(fresh), "transaction_id", "is_fraud", 5, SEED))
    choose, compare = folds.filter("fold = 4"), folds.filter("fold = 5")
    train = labelled(known).unionByName(folds.filter("fold < 4").select(known.columns))
    new_model, _ = _fit_best(spark, train, choose)
    old_auc, new_auc = _auc(compare, model, settings), _auc(compare, new_model, SETTINGS)
    replaced = new_auc is not None and (old_auc is None or new_auc >= old_auc)
    if replaced:
        # The ids go first: after a stop in between, the old model is measured on fewer rows.
        (folds.filter("fold < 5").select("transaction_id")
         .write.mode("append").parquet(_seen_ids(spark, name)))
        save_model(spark, new_model, SETTINGS, registry(spark), name, overwrite=True)
    return [("retrained", 1.0, None, True), ("old_model_holdout_auc", old_auc, None, None),
            ("new_model_holdout_auc", new_auc, None, None),
            ("replaced", 1.0 if replaced else 0.0, None, replaced)]


def drift_triggered_retrain(spark: SparkSession, data_dir: str, cutoff: str = "2025-11-01",
                            psi_limit: float = 0.2, auc_floor: float = 0.75,
                            recent_days: int = 7) -> DataFrame:
    """Watch incoming transactions and retrain the model when they drift.

    The serving model learns from transactions before ``cutoff``; the rest,
    up to the latest arrival, are the incoming traffic.  Two monitors run on it: the population
    stability index of every model input (baseline: before the cutoff) and
    the AUC of the serving model on the last ``recent_days`` days of labelled
    incoming rows, without those it has learnt from.  When any PSI exceeds
    ``psi_limit`` or that AUC falls below ``auc_floor``, a new model is
    searched, and it replaces the serving model if it scores at least as well
    on incoming rows that neither model has seen.

    Returns one row per check, then the outcome.  Drift is reported without a
    model, too.  ``retrain_blocked`` is a row of its own: triggered when a
    monitor fired but a label has too few unseen incoming rows to train and compare;
    its value is the size of the smaller label.
    """
    # "Now" is the latest arrival: no real event happens after it arrives, so
    # rows dated later (clock or text damage) are left out of the monitors.
    now = GEN.latest_arrival_time(spark, data_dir)
    cur = current(spark, data_dir).filter(F.col("timestamp").isNotNull()
                                          & (F.col("timestamp") <= F.lit(now)))
    at = F.to_timestamp(F.lit(cutoff))
    cur = cur.withColumn("_period", F.when(F.col("timestamp") < at, "baseline").otherwise("incoming"))
    return retrain_on_drift(spark, cur, registered_name(data_dir, "drift_watched_model"),
                            psi_limit, auc_floor, recent_days)


def following_month_retrain(spark: SparkSession, data_dir: str, psi_limit: float = 0.2,
                            auc_floor: float = 0.75, recent_days: int = 7) -> DataFrame:
    """Watch the month after the training data and renew the model when customers or fraud change.

    The serving model learns from all landed transactions; the incoming traffic is the
    table of the following month.  Monitors, retraining and report are those of
    ``retrain_on_drift``.
    """
    def period(raw: DataFrame, name: str) -> DataFrame:
        # No real event happens after the latest arrival; rows dated later have a damaged time.
        now = F.lit(raw.agg(F.max("ingested_at")).first()[0])
        return current_table(raw).filter(F.col("timestamp") <= now).withColumn("_period", F.lit(name))

    both = period(read_landed(spark, data_dir), "baseline").unionByName(
        period(read_incoming(spark, data_dir), "incoming"))
    return retrain_on_drift(spark, both, registered_name(data_dir, "monthly_watched_model"),
                            psi_limit, auc_floor, recent_days)


def retrain_on_drift(spark: SparkSession, cur: DataFrame, name: str, psi_limit: float,
                     auc_floor: float, recent_days: int) -> DataFrame:
    """Compare the incoming with the baseline rows of ``cur`` and renew the model ``name`` if they drifted.

    ``cur`` is a processed table with ``_period``, 'baseline' or 'incoming'.  Without a
    saved model, one is trained on the baseline first.  See ``drift_triggered_retrain``
    for the monitors and the report.
    """
    cur = cut_lineage(cur)
    periods = {p: cur.filter(F.col("_period") == p).select("transaction_id", "is_fraud", *BASE_COLUMNS)
               for p in ("baseline", "incoming")}
    base, incoming = periods["baseline"], periods["incoming"]

    psi = MO.population_stability(cur, "_period", "baseline", "incoming", limit=psi_limit)
    checks = [(f"psi:{r['feature']}", None if r["psi"] is None else float(r["psi"]), psi_limit, bool(r["drifted"]))
              for r in psi.orderBy("feature").collect()]

    if not model_exists(spark, registry(spark), name):
        label_rows = _smaller_label(base)
        if label_rows < MIN_LABEL_ROWS:
            return spark.createDataFrame(checks + [
                ("recent_auc", None, auc_floor, False), ("retrained", 0.0, None, False),
                ("no_model:baseline_label_rows", float(label_rows), float(MIN_LABEL_ROWS), True)], DRIFT_REPORT_SCHEMA)
        model, _ = _fit_best(spark, *shares(holdout_split(base)))
        save_model(spark, model, SETTINGS, registry(spark), name, overwrite=True)
    model, settings = load_model(spark, registry(spark), name)

    known, fresh = base, incoming
    if path_exists(spark, _seen_ids(spark, name)):
        seen = spark.read.parquet(_seen_ids(spark, name))
        fresh = incoming.join(seen, "transaction_id", "left_anti")
        known = base.unionByName(incoming.join(seen, "transaction_id", "left_semi").select(base.columns))
    last = incoming.agg(F.max("timestamp")).first()[0]
    recent = labelled(fresh.filter(F.col("timestamp") > F.lit(last) - F.expr(
        f"INTERVAL {int(recent_days)} DAYS")))
    recent_auc = _auc(recent, model, settings)
    checks.append(("recent_auc", recent_auc, auc_floor, recent_auc is not None and recent_auc < auc_floor))

    fired, short = any(c[3] for c in checks), _smaller_label(fresh)
    blocked = fired and short < MIN_LABEL_ROWS
    checks.append(("retrain_blocked", float(short), float(MIN_LABEL_ROWS), blocked))
    if fired and not blocked:
        outcome = _retrain(spark, name, known, fresh, model, settings)
    else:
        outcome = [("retrained", 0.0, None, False)]
    return spark.createDataFrame(checks + outcome, DRIFT_REPORT_SCHEMA)


NIGHTLY_SCHEMA = "stage string, rows bigint, seconds double, metric string, value double"


def end_to_end_nightly(spark: SparkSession, data_dir: str, fraud_ratio: float = 0.01,
                       test_share: float = 0.2) -> DataFrame:
    """The scheduled whole run, one row per stage.

    1. generate labelled train and test CSV as large as the landed table
       (test ``test_share`` of train), with disjoint id ranges;
    2. clean the train CSV and write the partitioned feature table;
    3. search candidates on the feature table read back from its root;
    4. deploy: save the winner under a name and load it back;
    5. check scoring: AUC on the generated test split, and scoring of the
       logged endpoint requests (every distinct request gets a valid
       probability or a violation).
    """
    stages = []
    work = run_dir(spark, "nightly")
    t0 = time.monotonic()
    n_train = read_landed(spark, data_dir).count()
    n_test = max(int(n_train * test_share), 1)
    as_of = GEN.latest_arrival_time(spark, data_dir)
    paths = {}
    for split, n, first in (("train", n_train, 0), ("test", n_test, n_train)):
        paths[split] = os.path.join(work, "raw", split)
        rows = GEN.G.generate_transactions(spark, n, fraud_ratio, seed=SEED, as_of=as_of,
                                           first_id=first)
        GEN.csv_io.write_raw(rows, paths[split], mode="errorifexists")
    stages.append(("generate", n_train + n_test, time.monotonic() - t0, "fraud_ratio", fraud_ratio))

    t0 = time.monotonic()
    processed = os.path.join(work, "processed")
    run_etl(GEN.read_generated(spark, paths["train"]), processed, keep="earliest")
    features = pq.read_processed(spark, processed)
    stages.append(("etl", features.count(), time.monotonic() - t0, "columns",
                   float(len(features.columns))))

    t0 = time.monotonic()
    train, hold = shares(holdout_split(features))
    model, auc = _fit_best(spark, train, hold)
    stages.append(("train", labelled(features).count(), time.monotonic() - t0, "holdout_auc", auc))

    t0 = time.monotonic()
    name = "nightly_fraud_model"
    save_model(spark, model, SETTINGS, os.path.join(work, "registry"), name)
    deployed, settings = load_model(spark, os.path.join(work, "registry"), name)
    stages.append(("deploy", 1, time.monotonic() - t0, "saved", 1.0))

    t0 = time.monotonic()
    test = GEN.read_generated(spark, paths["test"])
    test_rows = labelled(clean_transactions(test, keep="earliest"))
    test_auc = _auc(test_rows, deployed, settings)
    stages.append(("check_test_split", n_test, time.monotonic() - t0, "auc", test_auc))

    t0 = time.monotonic()
    req = deduplicate(table(spark, data_dir, "score_requests"), ["request_id"],
                      [F.col("received_at").asc()])
    scored = score_requests(req, deployed, settings)
    check = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("is_valid") & F.col(T.PROBABILITY).between(0, 1)).alias("ok"),
                       F.count_if(~F.col("is_valid") & (F.size("violations") > 0)).alias("rejected")
                       ).first()
    share = (check["ok"] + check["rejected"]) / check["n"] if check["n"] else None
    stages.append(("check_requests", check["n"], time.monotonic() - t0, "answered_share", share))
    return spark.createDataFrame(stages, NIGHTLY_SCHEMA)


#: Weeks of the backtest, by their first day.
BACKTEST_WEEKS = tuple(dt.date(2025, 11, 3) + dt.timedelta(weeks=k) for k in range(9))


def training_window_backtest(spark: SparkSession, data_dir: str, weeks=BACKTEST_WEEKS, recent_days: int = 28) -> DataFrame:
    """Weekly retraining on all history, on recent arrivals only, and not at all.

    Every week is judged on its transactions that had not arrived when it began.  One row
    per week and history: week, history ('all', 'recent', 'frozen': the first week's
    model), training_rows, test_rows, frauds and auc.
    """
    later = read_incoming(spark, data_dir)
    raw = read_landed(spark, data_dir).unionByName(later).dropDuplicates(["transaction_id", "ingested_at"])
    # A row is the latest of its id from its arrival until the next one.
    arrivals = Window.partitionBy("transaction_id").orderBy("ingested_at")
    rows = clean_rows(raw).select("transaction_id", "is_fraud", *BASE_COLUMNS, "ingested_at").withColumns({
        "replaced_at": F.lead("ingested_at").over(arrivals),
        "first_at": F.min("ingested_at").over(Window.partitionBy("transaction_id"))})
    rows = cut_lineage(labelled(rows))
    day = lambda date: F.lit(date).cast("timestamp")

    def known(week: dt.date, history: str):
        inside = (F.col("ingested_at") < day(week)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= day(week)))
        if history == "recent":
            inside &= F.col("ingested_at") >= day(week - dt.timedelta(days=recent_days))
        return inside

    runs = [(week, history) for week in weeks for history in ("all", "recent")]
    sizes = rows.agg(*[F.count_if(known(*run) & (F.col("is_fraud") == label)) for run in runs for label in (0, 1)]).first()
    sizes = {run: (sizes[2 * i], sizes[2 * i + 1]) for i, run in enumerate(runs)}
    fit = lambda run: T.fit(rows.where(known(*run)), SETTINGS, T.DEFAULT_CANDIDATES[0]) if min(sizes[run]) else None
    with ThreadPoolExecutor(SEARCH_PARALLELISM) as pool:  # each fit is a series of distributed jobs
        models = dict(zip(runs, pool.map(fit, runs)))
    first = (weeks[0], "all")
    judged = [(week, history, sum(sizes[source]), models[source]) for week in weeks
              for history, source in (("all", (week, "all")), ("recent", (week, "recent")), ("frozen", first))]

    parts = []
    for week, history, _, model in judged:
        end = week + dt.timedelta(weeks=1)
        test = rows.where((F.col("first_at") >= day(week)) & F.col("replaced_at").isNull()
                          & (F.col("timestamp") >= day(week)) & (F.col("timestamp") < day(end)))
        scored = T.score(test, model, SETTINGS) if model else test.withColumn(T.PROBABILITY, F.lit(0.5))
        parts.append(scored.select(F.lit(week).alias("week"), F.lit(history).alias("history"), "is_fraud", T.PROBABILITY))
    found = M.auc_table(reduce(DataFrame.union, parts), T.PROBABILITY, "is_fraud", by=["week", "history"])
    plan = spark.createDataFrame([(week, history, n, model is not None) for week, history, n, model in judged],
                                 "week date, history string, training_rows bigint, fitted boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return plan.join(found, ["week", "history"], "left").select(
        "week", "history", "training_rows", (count("positives") + count("negatives")).alias("test_rows"),
        count("positives").alias("frauds"), F.when(F.col("fitted"), F.col("auc")).alias("auc"))
