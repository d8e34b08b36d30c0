import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import smoothing, trees
from panelcast.operators import forecast as fc
from panelcast.plans import model_queries as mq
from tests.test_regression import cells_of


def _tree_rows(spark, series, method, periods=30):
    frame = fc.split_frame(cells_of(spark, series), 0.2, 5)
    return frame, trees.tree_forecasts(trees.tree_model_input(frame, 5), method, periods, 5)


def test_top_lag_importance_labels_true_lags(spark):
    # The next value equals the previous one plus noise, so lag 1 dominates.
    rng = np.random.default_rng(5)
    walk = list(np.cumsum(rng.normal(size=400)) + 50)
    _, rows = _tree_rows(spark, {"W": walk}, "random_forest")
    top = trees.top_lag_importance(rows).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and top[0]["lag"] == 1


def test_no_lag_of_a_flat_series_is_important(spark):
    _, rows = _tree_rows(spark, {"F": [37.3] * 60}, "random_forest")
    top = trees.top_lag_importance(rows).orderBy("rank").collect()
    assert [(r["lag"], r["importance"]) for r in top] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_recursive_forecast_groups_the_series_once(spark, sf0001):
    plan = mq.recursive_forecast(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsIn") == 1


def test_smoothing_errors_of_a_grid_equal_those_of_single_weights():
    y = np.cumsum(np.random.default_rng(7).normal(size=150)) + 30
    alpha, beta = np.array([0.0, 0.4, 1.0]), np.array([0.0, 0.3, 0.2])
    for a, b, sse, level, trend in zip(alpha, beta, *smoothing._grid_sse(y, alpha, beta)):
        assert smoothing.holt_state(y, a, b, level, trend)[2] == pytest.approx(sse)


def test_smoothing_follows_a_grid_in_blocks_of_steps(monkeypatch):
    multiply, calls = np.multiply, []
    monkeypatch.setattr(np, "multiply", lambda *args, **kwargs: calls.append(1) or multiply(*args, **kwargs))
    smoothing._grid_sse(np.arange(50.0 * smoothing.BLOCK_STEPS), np.array([0.5]), np.array([0.1]))
    assert len(calls) <= 2 * smoothing.BLOCK_STEPS


def test_forecast_report_ranks_five_methods(spark, sf0001):
    report = mq.forecast_report(spark, sf0001).collect()
    methods = {r["method"] for r in report}
    assert methods == set(mq.METHODS)
    by_ticker = {}
    for r in report:
        by_ticker.setdefault(r["ticker"], []).append(r)
    for rows in by_ticker.values():
        ranked = sorted(rows, key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
        assert [r["rmse"] for r in ranked] == sorted(r["rmse"] for r in rows)
    assert {r["protocol"] for r in report if r["method"] == "random_forest"} == {"one_step"}


def test_error_by_horizon_pools_series_by_step(spark):
    rng = np.random.default_rng(12)
    walk = list(np.cumsum(rng.normal(size=120)) + 80)
    line = [50 + 0.5 * t for t in range(40)]
    frame = fc.split_frame(cells_of(spark, {"W": walk, "L": line, "ONE": [4.0]}))
    preds = mq.multi_step_rows(frame, 5)
    got = {(r["method"], r["h"]): r for r in mq.error_by_horizon(preds, frame).collect()}
    # Brute force: score every prediction row against its actual in pandas.
    p = preds.where("segment = 'test_pred'").toPandas()
    a = frame.where("segment = 'test'").select("ticker", "t", "adj_close", "split").toPandas()
    m = p.merge(a, on=["ticker", "t"])
    m["h"] = m["t"] - m["split"] + 1
    unit = {"W": np.abs(np.diff(walk[: int(m[m["ticker"] == "W"]["split"].iloc[0])])).mean(), "L": 0.5}
    m["e"] = (m["adj_close"] - m["value"]) / m["ticker"].map(unit)
    m = m[m["ticker"] != "ONE"]
    assert len(got) == len(m.groupby(["method", "h"]))
    for (method, h), g in m.groupby(["method", "h"]):
        row = got[method, h]
        assert row["n_series"] == len(g)
        assert row["mae"] == pytest.approx(g["e"].abs().mean(), rel=1e-9, abs=1e-12)
        assert row["rmse"] == pytest.approx(float(np.sqrt((g["e"] ** 2).mean())), rel=1e-9, abs=1e-12)
    # The line's holdout is met exactly by its trend at every step, and the
    # longer walk alone reaches the later steps.
    line_err = m[(m["ticker"] == "L") & (m["method"] == "linear_trend")]["e"].abs()
    assert line_err.max() < 1e-9
    assert got["linear_trend", 1]["n_series"] == 2
    assert got["linear_trend", 20]["n_series"] == 1
