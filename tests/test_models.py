"""Training, persistence, budgets and scoring of the fraud classifier."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.models import registry
from txnrisk.models import search as S
from txnrisk.models import train as T
from txnrisk.models.features import FeatureSettings
from txnrisk.models.store import load_model, save_model
from txnrisk.operators.clean import current_table
from txnrisk.operators.sampling import stratified_split
from txnrisk.plans import training
from txnrisk.plans.etl import read_landed
from txnrisk.session import run_dir

SETTINGS = FeatureSettings()


@pytest.fixture(scope="module")
def shares(spark, sf001):
    cur = current_table(read_landed(spark, sf001)).filter("is_fraud IS NOT NULL")
    split = stratified_split(cur, "transaction_id", "is_fraud", 0.2, 42).cache()
    yield split.filter("share = 'train'"), split.filter("share = 'holdout'")
    split.unpersist()


@pytest.fixture(scope="module")
def model(shares):
    return T.fit(shares[0], SETTINGS, T.DEFAULT_CANDIDATES[0])


def test_holdout_auc_clears_the_bar(shares, model):
    hold = shares[1]
    assert hold.filter("is_fraud = 1").count() >= 30
    assert S.holdout_auc(model, hold, SETTINGS) >= 0.75


def test_large_partitions_are_dealt_out_before_a_fit(spark, shares, monkeypatch):
    rows = shares[0].coalesce(1)
    assert T.spread_partitions(rows) is None
    monkeypatch.setattr(T, "ROWS_PER_TASK", 2000)
    assert T.spread_partitions(rows) == -(-rows.count() // 2000) > 1
    sizes = []
    plain = T.build_pipeline

    def watched(*args):
        pipeline = plain(*args)
        fit = pipeline.fit
        pipeline.fit = lambda df: (sizes.extend(df.rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect()), fit(df))[1]
        return pipeline

    monkeypatch.setattr(T, "build_pipeline", watched)
    model = T.fit(rows, SETTINGS, T.DEFAULT_CANDIDATES[1])
    assert sum(sizes) == rows.count() and max(sizes) <= 2100
    assert S.holdout_auc(model, shares[1], SETTINGS) >= 0.75


def test_boosted_trees_learn_from_rows_that_are_alike_as_one(spark, shares, monkeypatch):
    train, hold = shares
    whole = T.fit(train, SETTINGS, T.DEFAULT_CANDIDATES[1])
    monkeypatch.setattr(T, "ROWS_PER_TASK", 2000)
    given = []
    plain = T.GBTClassifier.fit
    monkeypatch.setattr(T.GBTClassifier, "fit", lambda self, df: (
        given.append(df.agg(F.count("*"), F.sum("weight")).first()), plain(self, df))[1])
    # Every row comes three times with slightly different amounts.
    near = train.withColumn("amount", F.explode(F.array(*[F.col("amount") * f for f in (1.0, 1.0001, 1.0002)])))
    model = T.fit(near.coalesce(1), SETTINGS, T.DEFAULT_CANDIDATES[1])
    (groups, weight), = given
    assert weight == 3 * train.count() and groups < weight / 2
    assert abs(S.holdout_auc(model, hold, SETTINGS) - S.holdout_auc(whole, hold, SETTINGS)) < 0.03
    # Amounts are still numbers to the trees, not categories.
    first = len(SETTINGS.categorical)  # the place of the amount among the inputs
    rules = model.stages[-1].toDebugString
    assert f"feature {first} <=" in rules and f"feature {first} in" not in rules
    save_model(spark, model, SETTINGS, root := run_dir(spark, "test-models"), "trees")
    loaded, settings = load_model(spark, root, "trees")
    assert S.holdout_auc(loaded, hold, settings) == S.holdout_auc(model, hold, SETTINGS)


def test_saved_model_scores_like_the_fitted_one(spark, sf0001, model):
    root = run_dir(spark, "test-models")
    save_model(spark, model, SETTINGS, root, "m")
    loaded, settings = load_model(spark.newSession(), root, "m")
    assert settings == SETTINGS
    rows = current_table(read_landed(spark, sf0001))
    both = T.score(T.score(rows, model, SETTINGS, out="a"), loaded, settings, out="b")
    assert both.filter(~(F.col("a") == F.col("b")) | ~F.col("a").between(0, 1)).count() == 0
    assert both.count() == rows.count()


def test_every_row_gets_a_probability(spark, odd, model):
    scored = T.score(current_table(read_landed(spark, odd)), model, SETTINGS)
    bad = scored.filter(F.col(T.PROBABILITY).isNull() | F.isnan(T.PROBABILITY)
                        | ~F.col(T.PROBABILITY).between(0, 1))
    assert bad.count() == 0


def test_budgets_are_honoured(spark, shares):
    train, hold = shares
    board, models = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES, max_candidates=1)
    assert board.count() == 1 and list(models) == [1]
    board, models = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES[:1],
                             max_fit_seconds=0.0)
    assert [r["status"] for r in board.collect()] == ["cancelled"] and not models
    board, _ = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES, max_total_seconds=0)
    assert {r["status"] for r in board.collect()} == {"skipped"}


def test_logistic_regression_is_the_likelihood_maximum(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in training.logistic_regression_fit(spark, sf001).collect()}
    rows = (training.labelled(training.current(spark, sf001)).filter("amount_log IS NOT NULL")
            .select(*training.LOGIT_TERMS, "is_fraud").toPandas())
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in training.LOGIT_TERMS])
    y = rows["is_fraud"].astype(float).to_numpy()
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    for term, b in zip(["intercept"] + training.LOGIT_TERMS, beta):
        assert abs(got[term] - b) <= max(1e-3, 1e-3 * abs(b))


def test_drift_triggers_a_compared_retrain(spark, sf001):
    from txnrisk.plans import lifecycle
    report = {r["check"]: r for r in lifecycle.drift_triggered_retrain(spark, sf001, psi_limit=0.0).collect()}
    assert all(r["triggered"] for c, r in report.items() if c.startswith("psi:"))
    assert report["retrained"]["triggered"]
    old, new = report["old_model_holdout_auc"]["value"], report["new_model_holdout_auc"]["value"]
    assert 0.5 < old <= 1 and 0.5 < new <= 1
    assert report["replaced"]["triggered"] == (new >= old)


def test_changed_customers_of_the_following_month_renew_the_model(spark, sf001, tmp_path):
    from txnrisk.plans import lifecycle
    # A folder of its own, so that no model of an earlier run is found.
    for name in ("card_txns", "incoming_txns"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    report = {r["check"]: r for r in lifecycle.following_month_retrain(spark, str(tmp_path)).collect()}
    # Customers buy online from desktops more often; the hours and amounts stay the same.
    assert report["psi:device_type"]["triggered"] and report["psi:transaction_type"]["triggered"]
    assert not report["psi:is_night"]["triggered"] and not report["psi:amount_log"]["triggered"]
    # The new fraud pattern escapes the old model.
    assert report["recent_auc"]["triggered"] and report["replaced"]["triggered"]
    assert report["new_model_holdout_auc"]["value"] > report["old_model_holdout_auc"]["value"]


def test_parallel_search_gives_the_same_leaderboard(spark, shares):
    train, hold = shares
    one, _ = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES, parallelism=1)
    two, _ = S.search(spark, train, hold, SETTINGS, T.DEFAULT_CANDIDATES, parallelism=2)
    a = sorted((r["candidate_id"], r["status"], r["holdout_auc"]) for r in one.collect())
    b = sorted((r["candidate_id"], r["status"], r["holdout_auc"]) for r in two.collect())
    assert a == b and all(s == "finished" for _, s, _ in a)


def test_cross_validation_holds_every_labelled_row_out_once(spark, sf0001):
    folds = training.cross_validated_auc(spark, sf0001).collect()
    labelled = training.labelled(training.current(spark, sf0001))
    total, positives = labelled.count(), labelled.filter("is_fraud = 1").count()
    assert [r["fold"] for r in sorted(folds)] == [1, 2, 3, 4, 5]
    assert sum(r["rows"] for r in folds) == total
    assert sum(r["positives"] for r in folds) == positives
    assert max(r["positives"] for r in folds) - min(r["positives"] for r in folds) <= 1
    assert max(r["rows"] - r["positives"] for r in folds) - min(r["rows"] - r["positives"] for r in folds) <= 1


def test_nightly_run_reports_every_stage(spark, sf0001):
    from txnrisk.plans import lifecycle
    stages = {r["stage"]: r for r in lifecycle.end_to_end_nightly(spark, sf0001).collect()}
    assert list(stages) == ["generate", "etl", "train", "deploy", "check_test_split", "check_requests"]
    n = read_landed(spark, sf0001).count()
    assert stages["generate"]["rows"] == n + int(n * 0.2)
    assert stages["etl"]["rows"] == n
    assert stages["train"]["value"] >= 0.75 and stages["check_test_split"]["value"] >= 0.75
    assert stages["check_requests"]["value"] == 1.0


def test_a_grid_combines_every_parameter():
    grid = T.candidate_grid(penalties=(0.1, 0.2), trees=(5,), depths=(2, 3))
    assert [c.candidate_id for c in grid] == list(range(1, 7))
    assert [c.algorithm for c in grid].count("random_forest") == 2


def test_drift_is_reported_when_retraining_is_blocked(spark, tmp_path):
    # Made-up transactions: no fraud arrives after the cutoff.
    from txnrisk.plans import lifecycle
    from txnrisk.schemas import RAW_TABLE_SCHEMA
    names = RAW_TABLE_SCHEMA.fieldNames()
    rows = []
    for i in range(200):
        late = i >= 120
        row = {"transaction_id": f"t{i}", "timestamp": f"2025-{'11' if late else '10'}-{i % 20 + 5:02d}T10:00:00",
               "amount": str(5 + i % 40), "merchant_category": "travel" if late else "food",
               "merchant_country": "USA", "transaction_type": "online", "device_type": "mobile",
               "is_fraud": int(not late and i % 6 == 0), "source_file": "a",
               "ingested_at": dt.datetime(2025, 12, 1)}
        rows.append(tuple(row.get(n) for n in names))
    spark.createDataFrame(rows, RAW_TABLE_SCHEMA).write.parquet(str(tmp_path / "card_txns.parquet"))
    report = {r["check"]: r for r in lifecycle.drift_triggered_retrain(spark, str(tmp_path)).collect()}
    assert report["psi:merchant_category"]["triggered"] and report["retrain_blocked"]["triggered"]
    assert report["retrained"]["value"] == 0.0


def test_challenger_is_judged_on_the_served_requests(spark, sf001):
    rows = {r["model"]: r for r in training.promote_challenger_model(spark, sf001).collect()}
    served, challenger = rows["served"], rows["challenger"]
    assert served["requests"] == challenger["requests"] > 0 and served["frauds"] == challenger["frauds"] > 0
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["requests"] for r in rows.values())
    assert challenger["deployed"] == (challenger["auc"] > served["auc"]) and served["deployed"] != challenger["deployed"]
    endpoint = training.registered_name(sf001, training.ENDPOINT_MODEL)
    assert registry.latest_version(spark, training.registry(spark), endpoint) > 0 or not challenger["deployed"]


def test_halving_fits_fifty_candidates_at_the_cost_of_ten():
    plan = S.halving_plan(50, 10**6)
    assert plan[0][0] == 50 and plan[-1] == (1, 1.0)
    assert sum(left * share for left, share in plan) <= 10
    assert S.halving_plan(50, 120) == [(50, 0.5), (25, 1.0)]
    assert S.halving_plan(0, 0) == [(1, 1.0)]


def test_halving_finds_a_model_as_good_as_the_full_search(spark, shares):
    train, hold = shares
    grid = [T.Candidate(i, "logistic_regression", T.logistic(10.0 ** -i)) for i in range(-1, 4)]
    full, _ = S.search(spark, train, hold, SETTINGS, grid)
    board, models = S.halving_search(spark, train, hold, SETTINGS, grid, "transaction_id")
    assert board.count() == len(grid) and board.where("rows_share < 1").count() > 0
    best = S.best_candidate(board.where("rows_share = 1"), "holdout_auc").first()
    assert best["candidate_id"] in models
    assert best["holdout_auc"] >= full.agg(F.max("holdout_auc")).first()[0] - 0.01


def test_versions_follow_the_training_data(spark, model, tmp_path):
    root, data = run_dir(spark, "test-registry"), str(tmp_path / "rows")
    spark.range(5).write.parquet(data)
    before = registry.fingerprint(spark, data)
    assert registry.version_trained_on(spark, root, "m", before) is None
    assert registry.register(spark, model, SETTINGS, root, "m", before) == 1
    assert registry.version_trained_on(spark, root, "m", before) == 1
    spark.range(6).write.mode("append").parquet(data)
    after = registry.fingerprint(spark, data)
    assert after != before and registry.version_trained_on(spark, root, "m", after) is None
    assert registry.register(spark, model, SETTINGS, root, "m", after) == 2
    assert registry.load_version(spark, root, "m", 1)[1].extra["trained_on"] == before
    with pytest.raises(ValueError):
        registry.promote(spark, root, "m", 3)
