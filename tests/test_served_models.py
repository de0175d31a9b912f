"""Recalibrated scores, explained scores and the backtest against plain Python."""

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from txnrisk.models import train as T
from txnrisk.models.explain import SAMPLE, explain_scores
from txnrisk.models.features import FeatureSettings
from txnrisk.operators.clean import current_table
from txnrisk.operators.served import input_monitor, recalibrated
from txnrisk.plans import lifecycle
from txnrisk.plans.etl import read_landed

SETTINGS = FeatureSettings()


def pooled(points):
    """Weighted isotonic regression by pooling neighbours that fall."""
    blocks = []
    for score, requests, frauds in sorted(points):
        blocks.append([frauds, requests, [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return {score: frauds / requests for frauds, requests, scores in blocks for score in scores}


def test_recalibration_is_the_best_rising_function(spark):
    rng = random.Random(2)
    judged = [(s := round(rng.random(), 2), int(rng.random() < s / 2)) for _ in range(3000)] + [(None, 1), (0.5, None), (-0.0, 0), (0.0, 1)]
    table = spark.createDataFrame(judged, "score double, label int")
    rows = recalibrated(table).collect()
    want = pooled([(r.score, r.requests, r.frauds) for r in rows])
    assert len(rows) == len(want) == len({s for s, y in judged if s is not None and y is not None})
    assert all(r.calibrated == pytest.approx(want[r.score], abs=1e-9) for r in rows)
    four = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "score double, label int")
    assert [r.calibrated for r in recalibrated(four).orderBy("score").collect()] == [0.0, 0.5, 0.5, 1.0]
    assert recalibrated(four.limit(0)).count() == 0


def test_parts_are_means_over_all_orders(spark, sf0001):
    rows = current_table(read_landed(spark, sf0001)).where("is_fraud IS NOT NULL").cache()
    model = T.fit(rows, SETTINGS, T.DEFAULT_CANDIDATES[0])
    at = dt.datetime(2025, 11, 8, 23, 30)
    asked = [(1, at, 950.0, "travel", "in_store", "pos_terminal", "Russia"), (2, at, 100.0, "retail", "online", "mobile", "Brazil"),
             (3, at, *SAMPLE.values())]
    columns = "request_id long, timestamp timestamp, amount double, merchant_category string, transaction_type string, device_type string, merchant_country string"
    requests = spark.createDataFrame(asked, columns)
    got = {r.request_id: r for r in explain_scores(requests, model, SETTINGS).collect()}
    names = list(SAMPLE)
    sets = [s for n in range(6) for s in itertools.combinations(range(5), n)]
    every = spark.createDataFrame([(i, at, *[asked[0][2 + k] if k in s else SAMPLE[n] for k, n in enumerate(names)])
                                   for i, s in enumerate(sets)], columns)
    p = {frozenset(sets[r.request_id]): r[T.PROBABILITY] for r in T.score(every, model, SETTINGS).collect()}
    orders = list(itertools.permutations(range(5)))
    for k, name in enumerate(names):
        changes = [p[frozenset(o[:o.index(k) + 1])] - p[frozenset(o[:o.index(k)])] for o in orders]
        assert got[1][f"{name}_part"] == pytest.approx(sum(changes) / len(orders), abs=1e-9)
    for r in got.values():
        assert r.base_probability + sum(r[f"{n}_part"] for n in names) == pytest.approx(r[T.PROBABILITY], abs=1e-9)
    assert all(got[3][f"{n}_part"] == 0 for n in names) and got[2]["amount_part"] == 0


def test_backtest_learns_only_from_what_had_arrived(spark, sf001):
    weeks = lifecycle.BACKTEST_WEEKS[1:6:4]
    rows = {(r.week, r.history): r for r in lifecycle.training_window_backtest(spark, sf001, weeks).collect()}
    assert set(rows) == {(w, h) for w in weeks for h in ("all", "recent", "frozen")}
    raw = [read_landed(spark, sf001), spark.read.parquet(f"{sf001}/incoming_txns.parquet")]
    both = raw[0].unionByName(raw[1])
    for week in weeks:
        before = current_table(both.where(F.col("ingested_at") < F.lit(week).cast("timestamp"))).where("is_fraud is not null")
        assert rows[week, "all"].training_rows == before.count()
        arrived = both.where(F.col("ingested_at") < F.lit(week).cast("timestamp")).select("transaction_id")
        new = current_table(both).join(arrived, "transaction_id", "left_anti").where("is_fraud is not null")
        end = week + dt.timedelta(weeks=1)
        new = new.where((F.col("timestamp") >= F.lit(week).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp")))
        assert {rows[week, h].test_rows for h in ("all", "recent", "frozen")} == {new.count()}
        assert rows[week, "all"].training_rows > rows[week, "recent"].training_rows
    first = rows[weeks[0], "frozen"]
    assert first.auc == rows[weeks[0], "all"].auc >= 0.75
    assert rows[weeks[1], "frozen"].training_rows == first.training_rows


def test_input_monitor_reads_each_value_from_its_body_once(spark):
    """All bodies are made up for the test."""
    known = dict(merchant_category="food", transaction_type="atm", device_type="atm", merchant_country="US", hour=3,
                 day_of_week=1, month=5, is_weekend=0, is_night=1, is_high_risk_country=0, is_online_transaction=0,
                 is_mobile_device=0)
    trained = spark.createDataFrame([Row(amount=a, **known) for a in (5.0, 10.0)])
    sent = [dict(known, amount=7), dict(known, amount=7), dict(known, amount=11.5, hour=3.0, is_weekend=-0.0, month=6),
            dict(known, amount="7", hour="3", merchant_country=5), dict(known, amount=None, merchant_country="us"), {}]
    bodies = [json.dumps(body) for body in sent] + ["[1]", "null", "", '{"hour": 3', None]
    requests = spark.createDataFrame([(body,) for body in bodies], "body string")
    monitor = input_monitor(requests, trained)
    found = {r.field: (r.requests, r.missing, r.wrong_type, r.unseen) for r in monitor.collect()}
    assert found == dict.fromkeys(known, (6, 1, 0, 0)) | {
        "amount": (6, 2, 1, 1), "hour": (6, 1, 1, 0), "month": (6, 1, 0, 1), "merchant_country": (6, 1, 1, 1)}
    plan = monitor._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$.{name},") for name in found] == [1] * len(found)
