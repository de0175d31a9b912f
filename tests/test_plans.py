"""Physical plan shapes: no shuffles in row-wise features, no cross joins, no Python."""

import pytest

from tests.test_reference_sql import CASES
from txnrisk.operators import clean as C
from txnrisk.plans.etl import read_landed
from txnrisk.session import table

ROW_WISE = ["parse_timestamp", "fill_merchant_fields", "fill_amount", "select_features",
            "feature_hour", "feature_day_of_week", "feature_month", "feature_is_weekend",
            "feature_is_night", "feature_amount_log", "feature_high_risk_country",
            "feature_is_online", "feature_is_mobile", "round_amount", "validate_requests",
            "request_features", "response_json_decode", "risk_label", "risk_score"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_WISE)
def test_row_wise_jobs_never_shuffle(spark, sf0001, name):
    assert "Exchange" not in _plan(CASES[name][0](spark, sf0001))


@pytest.mark.parametrize("name, parsers", [
    ("validate_requests", 1), ("request_features", 1), ("stats_json_scan", 1), ("load_fraud_stats", 2),
    ("response_json_decode", 2), ("endpoint_daily_health", 2)])
def test_each_body_is_parsed_once(spark, sf0001, name, parsers):
    """Responses have a second parser for NaN; documents one each for good and bad ones."""
    optimised = CASES[name][0](spark, sf0001)._jdf.queryExecution().optimizedPlan()
    assert optimised.toString().count("parseJson") == parsers


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_cross_joins_or_python(spark, sf0001, name):
    plan = _plan(CASES[name][0](spark, sf0001))
    nodes = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas", "NestedLoopJoin"]
    for node in nodes:
        assert node not in plan


def test_cleaning_is_idempotent(spark, odd):
    once = C.clean_transactions(read_landed(spark, odd))
    twice = C.clean_transactions(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_repeated_deliveries_are_found_without_moving_whole_rows(spark, sf0001):
    def joined(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        found = [below[0].output().mkString(",")] if node.nodeName() == "Join" else []
        return found + [text for child in below for text in joined(child)]

    report = CASES["duplicate_delivery_report"][0](spark, sf0001)
    sides = joined(report._jdf.queryExecution().optimizedPlan())
    assert len(sides) == 1 and "transaction_id" in sides[0] and "cardholder_address" not in sides[0]
