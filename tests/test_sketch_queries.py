"""The approximate queries stay within their stated error of exact DuckDB answers."""

import pytest

from tests.compare import duck
from txnrisk.plans import dashboard
from txnrisk.plans import reference_sql as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return folder, duck(folder)


def test_distinct_cards_within_five_percent(spark, data):
    folder, con = data
    exact = {d: (rows, cards) for d, rows, cards in con.execute(
        ref.DISTINCT_CARDS_DAILY_EXACT_SQL).fetchall()}
    got = {r["date"]: r for r in dashboard.approx_distinct_cards_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (rows, cards) in exact.items():
        assert got[d]["rows"] == rows
        assert abs(got[d]["cards"] - cards) <= 0.05 * cards


def test_amount_quantiles_in_rank_band(spark, data):
    folder, con = data
    got = {r["merchant_category"]: r for r in dashboard.approx_amount_quantiles(spark, folder).collect()}
    sizes = dict(con.execute(ref.CURRENT_AMOUNTS_SQL + " SELECT merchant_category, count(*) FROM a GROUP BY 1").fetchall())
    assert {k: v["rows"] for k, v in got.items()} == sizes
    for cat, row in got.items():
        n = sizes[cat]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below, upto, present = con.execute(
                ref.CURRENT_AMOUNTS_SQL + " SELECT count(*) FILTER (WHERE amount < $v), "
                "count(*) FILTER (WHERE amount <= $v), count(*) FILTER (WHERE amount = $v) "
                "FROM a WHERE merchant_category = $c", {"v": row[col], "c": cat}).fetchone()
            assert present > 0
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n


def test_top_merchants_bounds(spark, data):
    folder, con = data
    exact = dict(con.execute("SELECT merchant_name, count(*) FROM card_txns "
                             "WHERE merchant_name IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r["merchant_name"]: r["est_rows"] for r in dashboard.approx_top_merchants(spark, folder).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.005 * n
