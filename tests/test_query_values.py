"""Values of the residual, trend, parameter and recursive queries, worked out again with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import forecast as fc
from panelcast.plans import feed_queries, inputs, model_queries, panel_queries, regression_queries
from tests.test_regression import cells_of


def complete_rows(prices: pd.DataFrame) -> dict[str, pd.DataFrame]:
    """Rows of each series (ticker, date, price) with a defined lag, return and logarithm."""
    found = {}
    for ticker, rows in prices.sort_values("date").groupby("ticker"):
        rows = rows.assign(t=np.arange(len(rows), dtype=float), lag=rows["price"].shift())
        found[ticker] = rows[rows["lag"].notna() & (rows["lag"] != 0) & (rows["price"] > 0)]
    return found


@pytest.fixture(scope="module")
def panel_rows(spark, sf0001):
    panel = inputs.price_panel(spark, sf0001).select("ticker", "date", "adj_close").toPandas().dropna()
    return complete_rows(panel.groupby(["ticker", "date"])["adj_close"].mean().rename("price").reset_index())


def test_residuals_equal_least_squares_in_numpy(spark, sf0001, panel_rows):
    got = regression_queries.regression_residuals(spark, sf0001).toPandas()
    spans = {(r["ticker"], r["analysis"]): r for r in regression_queries.actual_vs_fitted_range(spark, sf0001).collect()}
    scales = {"linear": (lambda p: p, lambda f: f), "log10": (np.log10, lambda f: 10**f), "ln": (np.log, np.exp), "multiple": (lambda p: p,) * 2}
    checked = 0
    for ticker, rows in panel_rows.items():
        if len(rows) < 2:
            assert ticker not in set(got["ticker"])
            continue
        for analysis, (scale, back) in scales.items():
            y = scale(rows["price"].to_numpy())
            columns = [rows["t"]] if analysis != "multiple" else [rows["t"], rows["lag"], np.log10(rows["price"])]
            design = np.column_stack([np.ones(len(rows)), *((c - c.mean()) / (c.std(ddof=0) or 1.0) for c in columns)])
            fitted = design @ np.linalg.lstsq(design, y, rcond=1e-9)[0]
            mine = got[(got["ticker"] == ticker) & (got["analysis"] == analysis)].sort_values("t")
            assert mine["t"].tolist() == rows["t"].astype(int).tolist()
            near = {"rel": 1e-6, "abs": 1e-6}
            assert mine["actual"].to_numpy() == pytest.approx(y, **near)
            assert mine["fitted"].to_numpy() == pytest.approx(fitted, **near)
            assert mine["residual"].to_numpy() == pytest.approx(y - fitted, **near)
            assert mine["fitted_price"].to_numpy() == pytest.approx(back(fitted), **near)
            span = spans.pop((ticker, analysis))
            assert (span["min_actual"], span["max_actual"], span["n_points"]) == (pytest.approx(y.min()), pytest.approx(y.max()), len(y))
            assert span["max_abs_residual"] == pytest.approx(np.abs(y - fitted).max(), **near)
            checked += 1
    assert checked >= 12 and not spans


def test_current_trends_equal_lines_through_the_merged_bars(spark, sf0001):
    bars = feed_queries.merged_bars(spark, sf0001).select("ticker", "date", "adj_close").toPandas()
    rows = complete_rows(bars.rename(columns={"adj_close": "price"}))
    got = {r["ticker"]: r for r in regression_queries.current_bar_trends(spark, sf0001).collect()}
    assert got.keys() == set(bars["ticker"])
    for ticker, r in got.items():
        x, y = (rows[ticker][c].to_numpy(float) for c in ("t", "price"))
        assert r["n_obs"] == len(x) and (r["status"] == "too_short") == (len(x) < 2)
        if len(x) >= 2:
            slope, intercept = np.polyfit(x, y, 1)
            error = y - slope * x - intercept
            assert (r["slope"], r["annual_change"]) == pytest.approx((slope, 252 * slope), rel=1e-6, abs=1e-9)
            assert (r["rmse"], r["mae"]) == pytest.approx((math.sqrt(np.mean(error**2)), np.abs(error).mean()), rel=1e-6, abs=1e-9)


def test_parameters_agree_with_the_fits_they_describe(spark, sf0001):
    rows = model_queries.model_parameters(spark, sf0001).toPandas()
    assert not rows.duplicated(["ticker", "method", "name"]).any()
    value = rows.set_index(["ticker", "method", "name"])["value"]
    fits = {r["ticker"]: r for r in model_queries.arima_exact_fit(spark, sf0001).collect()}
    assert fits
    for ticker, fit in fits.items():
        assert (value[ticker, "arima", "aic"], value[ticker, "arima", "bic"]) == pytest.approx((fit["aic"], fit["bic"]))
        assert [value[ticker, "arima", f"ar.L{i}"] for i in range(1, 6)] == pytest.approx(fit["ar"])
    frame = fc.split_frame(panel_queries.usable_cells(spark, sf0001)).where("t < split").toPandas()
    for ticker, train in frame.groupby("ticker"):
        if len(train) >= 2:
            line = np.polyfit(train["t"].astype(float), train["adj_close"], 1)
            assert [value[ticker, "linear_trend", n] for n in ("slope", "intercept")] == pytest.approx(line, rel=1e-6, abs=1e-8)
    trees = value.xs("gradient_boosting", level="method").unstack()
    assert (trees[["n_estimators", "learning_rate"]] == [100, 0.1]).all(axis=None)


@pytest.mark.parametrize("method", ["random_forest", "gradient_boosting"])
def test_a_prediction_counts_as_the_newest_price(spark, method):
    walk = list(np.cumsum(np.random.default_rng(8).normal(size=200)) + 60)

    def path(series: list[float], steps: int) -> list[float]:
        frame = fc.split_frame(cells_of(spark, {"W": series}), lags=5)
        rows = model_queries.tree_model(frame, method, steps).where("segment = 'future'").orderBy("t").collect()
        return [r["value"] for r in rows]

    # One more price leaves the training rows as they are, so both series have the same model.
    whole = path(walk, 4)
    assert path([*walk, whole[0]], 3) == pytest.approx(whole[1:])


def test_recursive_forecast_numbers_its_steps(spark, sf0001):
    rows = model_queries.recursive_forecast(spark, sf0001, 3).toPandas()
    lengths = fc.series_bounds(fc.split_frame(panel_queries.usable_cells(spark, sf0001))).toPandas().set_index("ticker")["n"]
    assert set(rows["method"]) == {"random_forest", "gradient_boosting"}
    assert (rows["t"] == rows["ticker"].map(lengths) + rows["step"] - 1).all()
    assert rows.groupby(["ticker", "method"])["step"].apply(sorted).map(tuple).unique().tolist() == [(1, 2, 3)]
