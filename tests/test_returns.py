import datetime as dt
import math

import numpy as np
import pytest

from panelcast.operators import returns
from panelcast.plans import returns_queries as rq
from tests.oracle import assert_matches_sql

CASES = [
    (rq.ticker_returns, rq.TICKER_RETURNS_SQL),
    (rq.correlation_of_returns, rq.CORRELATION_OF_RETURNS_SQL),
    (rq.return_beta, rq.RETURN_BETA_SQL),
    (rq.max_drawdown, rq.MAX_DRAWDOWN_SQL),
    (rq.rolling_beta, rq.ROLLING_BETA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_return_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, rel=1e-7, abs_tol=1e-9) > 0


def _cells(spark, series):
    rows = [
        (ticker, dt.date(2024, 1, 1) + dt.timedelta(days=d), None if p is None else float(p))
        for ticker, ps in series.items()
        for d, p in enumerate(ps)
        if p is not None
    ]
    return spark.createDataFrame(rows, "ticker string, date date, price double")


def test_zero_price_and_gap(spark):
    # Day 3 of G is missing, so the return on day 4 spans the gap.
    out = returns.daily_returns(_cells(spark, {"Z": [10, 0, 5, 10], "G": [4, 5, None, 6]}), 2)
    got = {(r["ticker"], r["t"]): r for r in out.collect()}
    assert set(got) == {("Z", 1), ("Z", 2), ("Z", 3), ("G", 1), ("G", 2)}
    assert got["Z", 1]["pct_return"] == pytest.approx(-100.0) and got["Z", 1]["log_return"] is None
    assert got["Z", 2]["pct_return"] is None and got["Z", 2]["log_return"] is None
    assert got["Z", 3]["pct_return"] == pytest.approx(100.0)
    assert got["Z", 3]["log_return"] == pytest.approx(math.log(2))
    assert got["Z", 3]["volatility"] is None
    assert got["G", 2]["prev_price"] == 5.0 and got["G", 2]["pct_return"] == pytest.approx(20.0)
    expected = np.std([math.log(5 / 4), math.log(6 / 5)], ddof=1) * math.sqrt(252)
    assert got["G", 2]["volatility"] == pytest.approx(expected)


def test_volatility_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    prices = list(100 * np.exp(np.cumsum(rng.normal(scale=0.02, size=60))))
    out = returns.daily_returns(_cells(spark, {"R": prices, "C": [3.0] * 10}), 5).orderBy("ticker", "t").collect()
    logs = np.diff(np.log(prices))
    vols = {r["t"]: r["volatility"] for r in out if r["ticker"] == "R"}
    for t in range(1, 60):
        if t < 5:
            assert vols[t] is None
        else:
            assert vols[t] == pytest.approx(np.std(logs[t - 5 : t], ddof=1) * math.sqrt(252), rel=1e-9)
    flat = [r for r in out if r["ticker"] == "C"]
    assert all(r["pct_return"] == 0 for r in flat)
    assert [r["volatility"] for r in flat][4:] == [0.0] * 5


def test_window_must_hold_two_returns(spark):
    with pytest.raises(ValueError):
        returns.daily_returns(_cells(spark, {"A": [1, 2]}), 1)


def test_beta_of_a_levered_series(spark):
    rng = np.random.default_rng(7)
    idx = list(100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=50))))
    ratios = [b / a for a, b in zip(idx[:-1], idx[1:])]
    levered = [20.0]
    for r in ratios:
        levered.append(levered[-1] * (1 + 2 * (r - 1)))
    cells = _cells(spark, {"IDX": idx, "LEV": levered, "FLAT": [5.0] * 50})
    rets = returns.daily_returns(cells)
    out = returns.return_beta(rets.where("ticker != 'IDX'"), rets.where("ticker = 'IDX'"))
    got = {r["ticker"]: r for r in out.collect()}
    assert got["LEV"]["index_ticker"] == "IDX" and got["LEV"]["n_obs"] == 49
    assert got["LEV"]["beta"] == pytest.approx(2.0) and got["LEV"]["alpha"] == pytest.approx(0.0, abs=1e-9)
    assert got["LEV"]["correlation"] == pytest.approx(1.0)
    assert got["FLAT"]["beta"] == pytest.approx(0.0, abs=1e-12)


def day(d):
    return dt.date(2024, 1, 1) + dt.timedelta(days=d)


def test_drawdown_takes_the_last_peak_before_the_deepest_trough(spark):
    out = returns.max_drawdown(
        _cells(spark, {"D": [10, 12, 9, 12, 6, 8, 3.5, 20], "UP": [1, 2, 3], "Z": [0, 0, 4, 2]})
    )
    got = {r["ticker"]: r for r in out.collect()}
    d = got["D"]
    assert (d["peak_date"], d["peak_price"], d["trough_date"], d["trough_price"]) == (day(3), 12.0, day(6), 3.5)
    assert d["drawdown_pct"] == pytest.approx((3.5 / 12 - 1) * 100)
    up = got["UP"]
    assert up["drawdown_pct"] == 0 and up["trough_date"] == day(0) and up["peak_date"] == day(0)
    # Leading zero prices have no running high, so the fall starts at 4.
    assert got["Z"]["drawdown_pct"] == pytest.approx(-50.0) and got["Z"]["peak_date"] == day(2)


def test_rolling_beta_matches_brute_force(spark):
    rng = np.random.default_rng(13)
    idx = list(100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=40))))
    stock = list(30 * np.exp(np.cumsum(rng.normal(scale=0.02, size=40))))
    # The stock misses day 10, so its return on day 11 spans two days and
    # has no partner, like the index returns of both days.
    cells = _cells(spark, {"IDX": idx, "S": stock[:10] + [None] + stock[11:]})
    rets = returns.daily_returns(cells)
    out = returns.rolling_beta(rets.where("ticker = 'S'"), rets.where("ticker = 'IDX'"), 6).orderBy("date").collect()
    r_idx = {day(d): (idx[d] / idx[d - 1] - 1) * 100 for d in range(1, 40)}
    days = [d for d in range(1, 40) if d != 10]
    r_s = {}
    for k, d in enumerate(days):
        prev = days[k - 1] if k else 0
        r_s[day(d)] = (stock[d] / stock[prev] - 1) * 100
    assert [r["date"] for r in out] == [day(d) for d in days if d != 11]
    for k, r in enumerate(out):
        if k < 5:
            assert r["beta"] is None
            continue
        x = np.array([r_idx[o["date"]] for o in out[k - 5 : k + 1]])
        y = np.array([r_s[o["date"]] for o in out[k - 5 : k + 1]])
        expected = np.mean((x - x.mean()) * (y - y.mean())) / np.var(x)
        assert r["beta"] == pytest.approx(expected, rel=1e-9)
