"""Series monitoring queries, wide prices, intraday roll-up, ARIMA orders and regressions from a panel file."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import forecast, series_events
from panelcast.operators.panel import column_names, price_matrix
from panelcast.plans import feed_queries, model_queries, panel_queries, series_queries
from tests.oracle import assert_matches_sql

CASES = [
    (series_queries.missing_price_days, series_queries.MISSING_PRICE_DAYS_SQL),
    (series_queries.performance_dashboard, series_queries.PERFORMANCE_DASHBOARD_SQL),
    (series_queries.trading_signals, series_queries.TRADING_SIGNALS_SQL),
    (panel_queries.price_matrix, panel_queries.PRICE_MATRIX_SQL),
    (feed_queries.intraday_daily_bars, feed_queries.INTRADAY_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    rows = assert_matches_sql(query(spark, data_dir), data_dir, sql, rel=1e-7, abs_tol=1e-9)
    assert rows > 0 or folder == "odd"


def _cells(spark, series: dict[str, dict[int, float]]):
    first = dt.date(2024, 1, 1)
    rows = [(k, first + dt.timedelta(days=d), float(p)) for k, s in series.items() for d, p in s.items()]
    return spark.createDataFrame(rows, "ticker string, date date, price double")


def test_cells_off_trading_days_do_not_break_a_gap(spark):
    cells = _cells(spark, {"A": {0: 1, 5: 1, 9: 1}, "B": {3: 1}})
    trading = cells.select("date").where("false").union(
        spark.createDataFrame([(dt.date(2024, 1, 1 + d),) for d in (0, 3, 4, 6, 7, 9, 11)], "date date")
    )
    got = [tuple(r) for r in series_events.missing_price_days(cells, trading).collect()]
    assert got == [("A", dt.date(2024, 1, 4), dt.date(2024, 1, 8), 4)]


def test_signals_do_not_depend_on_later_prices(spark):
    prices = dict(enumerate(10 + np.sin(np.arange(60) / 4)))
    whole = series_events.average_crossings(_cells(spark, {"A": prices}), 3, 9).orderBy("date").collect()
    part = series_events.average_crossings(_cells(spark, {"A": {d: p for d, p in prices.items() if d < 40}}), 3, 9)
    assert part.orderBy("date").collect() == whole[: part.count()] and 0 < part.count() < len(whole)
    assert {a["signal"] != b["signal"] for a, b in zip(whole, whole[1:])} == {True}
    assert whole[0]["change_pct"] is None and whole[1]["change_pct"] is not None


def test_tickers_that_differ_in_case_have_their_own_columns(spark):
    tickers = ["", "A", "Date", "a", "a "]
    assert column_names(tickers) == ["(empty)", "A", "Date (2)", "a (2)", "a "]
    wide = price_matrix(_cells(spark, {t: {0: i} for i, t in enumerate(tickers)}), tickers)
    assert list(wide.first())[1:] == [0, 1, 2, 3, 4]


def test_arima_orders_are_labelled_and_ranked(spark):
    random, change, price = np.random.default_rng(3), 0.0, 500.0
    walk = {}
    for day in range(2500):
        change = 0.6 * change + random.normal()
        price += change
        walk[day] = price
    frame = forecast.split_frame(_cells(spark, {"AR": walk, "FLAT": dict.fromkeys(range(9), 5), "S": {0: 1, 1: 2, 2: 3}}))
    rows = {(r["ticker"], r["method"]): r for r in model_queries.compare_arima_orders(frame).collect()}
    fits = [r for (ticker, _), r in rows.items() if ticker == "AR"]
    assert len(fits) == 5 and max(fits, key=lambda r: r["aic"])["method"] == "ARIMA(0, 1, 0)"
    assert [r["rank"] for r in sorted(fits, key=lambda r: r["rmse"])] == [1, 2, 3, 4, 5]
    assert rows["FLAT", "ARIMA(0, 1, 0)"]["aic"] is None and rows["S", "ARIMA(0, 1, 0)"]["mae"] == 1
