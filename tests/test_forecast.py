import pytest
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc
from panelcast.plans import forecast_queries as fq
from tests.oracle import assert_matches_sql
from tests.test_regression import TEN, cells_of

CASES = [
    (fq.train_test_split, fq.TRAIN_TEST_SPLIT_SQL),
    (fq.lag_matrix, fq.LAG_MATRIX_SQL),
    (fq.walk_forward_windows, fq.WALK_FORWARD_WINDOWS_SQL),
    (fq.forecast_horizon, fq.FORECAST_HORIZON_SQL),
    (fq.linear_trend_forecast, fq.LINEAR_TREND_FORECAST_SQL),
    (fq.trend_forecast_metrics, fq.TREND_FORECAST_METRICS_SQL),
    (fq.forecast_summary, fq.FORECAST_SUMMARY_SQL),
    (fq.holt_forecast_given_weights, fq.HOLT_FORECAST_GIVEN_WEIGHTS_SQL),
    (fq.random_walk_forecast, fq.RANDOM_WALK_FORECAST_SQL),
    (fq.closed_form_leaderboard, fq.CLOSED_FORM_LEADERBOARD_SQL),
    (fq.forecast_timeline, fq.FORECAST_TIMELINE_SQL),
    (fq.series_readiness, fq.SERIES_READINESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, rel=1e-7, abs_tol=1e-7) > 0


def test_ten_point_split_and_windows(spark):
    frame = fc.split_frame(cells_of(spark, {"X": TEN}), 0.2, 5)
    rows = frame.orderBy("t").collect()
    assert sum(r["segment"] == "train" for r in rows) == 8
    lm = fc.lag_matrix(frame, 5).orderBy("t").collect()
    assert len(lm) == 3 and lm[0]["features"] == [10, 12, 11, 14, 13] and lm[0]["target"] == 16
    wf = fc.walk_forward_windows(frame, 5).orderBy("t").collect()
    assert [(r["features"], r["target"]) for r in wf] == [([14, 13, 16, 18, 17], 20), ([13, 16, 18, 17, 20], 22)]


def test_split_rounds_in_double(spark):
    frame = fc.split_frame(cells_of(spark, {"X": list(range(1, 91))}), 0.3)
    assert frame.where("segment = 'train'").count() == 62


def test_ten_point_trend_and_metrics(spark):
    frame = fc.split_frame(cells_of(spark, {"X": TEN}))
    preds = fc.linear_trend_forecast(frame, 3).orderBy("t").collect()
    assert [round(p["value"], 6) for p in preds] == [18.857143, 19.964286, 21.071429, 22.178571, 23.285714]
    assert [p["segment"] for p in preds] == ["test_pred"] * 2 + ["future"] * 3
    m = fc.holdout_metrics(fc.tag(fc.linear_trend_forecast(frame, 3), "linear_trend", "multi_step"), frame).collect()[0]
    assert m["mae"] == pytest.approx(1.589286, abs=1e-6) and m["rmse"] == pytest.approx(1.650796, abs=1e-6)
    assert m["mape"] == pytest.approx(0.074838, abs=1e-6)


def test_ten_point_holt(spark):
    frame = fc.split_frame(cells_of(spark, {"X": TEN}))
    out = fc.holt_given_weights(frame, 0.5, 0.25, 8.0, 2.0, 30)
    state = out.where("segment = 'state'").collect()[0]
    assert state["level"] == pytest.approx(17.998795, abs=1e-6) and state["trend"] == pytest.approx(1.183071, abs=1e-6)
    assert state["sse"] == pytest.approx(21.053498, abs=1e-6)
    hold = [r["value"] for r in out.where("segment = 'test_pred'").orderBy("t").collect()]
    assert hold == pytest.approx([19.181866, 20.364937], abs=1e-6)
    fut = out.where("segment = 'future'").orderBy("t").collect()
    assert len(fut) == 30 and fut[0]["value"] == pytest.approx(21.548008, abs=1e-6)


def test_holt_continues_a_line(spark):
    frame = fc.split_frame(cells_of(spark, {"L": [100 + 2 * t for t in range(50)]}))
    out = fc.holt_given_weights(frame, 0.5, 0.25, 98.0, 2.0, 5).where("segment != 'state'").collect()
    for r in out:
        assert r["value"] == pytest.approx(100 + 2 * r["t"], abs=1e-9)


def test_random_walk_and_short_series(spark):
    frame = fc.split_frame(cells_of(spark, {"X": TEN, "ONE": [5.0], "TWO": [1.0, 2.0]}))
    rw = fc.random_walk_forecast(frame, 30)
    assert {r["value"] for r in rw.where("ticker = 'X'").collect()} == {17.0}
    assert rw.where("ticker != 'X'").count() == 0
    assert rw.where("ticker = 'X' AND segment = 'future'").count() == 30


def test_periods_must_be_positive(spark):
    frame = fc.split_frame(cells_of(spark, {"X": TEN}))
    with pytest.raises(ValueError):
        fc.forecast_horizon(frame, 0)
    with pytest.raises(ValueError):
        fc.split_frame(cells_of(spark, {"X": TEN}), 1.0)


def test_leaderboard_ranks_by_rmse(spark, sf001):
    board = fq.closed_form_leaderboard(spark, sf001)
    for r in board.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("rank", "rmse"))).alias("v")).collect():
        rmses = [x["rmse"] for x in r["v"]]
        assert rmses == sorted(rmses)
