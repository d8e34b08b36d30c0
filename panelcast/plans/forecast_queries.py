"""Forecast queries: the chronological split, lag windows, the closed-form
forecasters, their holdout metrics, leaderboard and timeline.

Each function takes ``(spark, data_dir)`` and works on the daily cells of the
stored panel; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features
from panelcast.operators import forecast as fc
from panelcast.plans import inputs, panel_queries

TEST_SIZE = fc.DEFAULT_TEST_SIZE
PERIODS = fc.DEFAULT_PERIODS
LAGS = fc.DEFAULT_LAGS


def split_frame(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, lags: int | None = LAGS) -> DataFrame:
    """Daily cells of the stored panel with ordinal, split, segment and lag window."""
    return fc.split_frame(panel_queries.usable_cells(spark, data_dir), test_size, lags)


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Chronological split of every series."""
    return fc.train_test_split(split_frame(spark, data_dir, test_size, None))


_SPLIT_SQL = f"""
cells AS (
  SELECT ticker, date, avg(adj_close) AS price FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY ticker, date
), sp0 AS (
  SELECT ticker, date, row_number() OVER w - 1 AS t, price AS adj_close,
         count(*) OVER (PARTITION BY ticker) AS n,
         list_value({', '.join(f'lag(price, {j}) OVER w' for j in range(LAGS, 0, -1))}) AS lags,
         lag(price, {LAGS}) OVER w IS NOT NULL AS has_lags
  FROM cells WINDOW w AS (PARTITION BY ticker ORDER BY date)
), sp AS (
  SELECT *, CAST(floor(n * CAST({1.0 - TEST_SIZE!r} AS DOUBLE)) AS BIGINT) AS split,
         CASE WHEN t < CAST(floor(n * CAST({1.0 - TEST_SIZE!r} AS DOUBLE)) AS BIGINT) THEN 'train' ELSE 'test' END
           AS segment
  FROM sp0
)"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_SPLIT_SQL}
SELECT ticker, t, date, adj_close, segment, split FROM sp
"""


def lag_matrix(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Training rows with the previous ``lags`` prices as features."""
    return fc.lag_matrix(split_frame(spark, data_dir, TEST_SIZE, lags), lags)


LAG_MATRIX_SQL = f"""
WITH {_SPLIT_SQL}
SELECT ticker, t, lags AS features, adj_close AS target FROM sp WHERE t >= {LAGS} AND t < split
"""


def walk_forward_windows(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Test rows with the previous actual prices as one-step inputs."""
    return fc.walk_forward_windows(split_frame(spark, data_dir, TEST_SIZE, lags), lags)


WALK_FORWARD_WINDOWS_SQL = f"""
WITH {_SPLIT_SQL}
SELECT ticker, t, lags AS features, adj_close AS target FROM sp WHERE t >= split AND t >= {LAGS}
"""


def forecast_horizon(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Holdout and future ordinals of every series."""
    return fc.forecast_horizon(split_frame(spark, data_dir, TEST_SIZE, None), periods)


_BOUNDS_SQL = """
bounds AS (SELECT ticker, max(n) AS n, max(split) AS split FROM sp GROUP BY ticker)"""

FORECAST_HORIZON_SQL = f"""
WITH {_SPLIT_SQL}, {_BOUNDS_SQL},
h AS (SELECT ticker, n, split, unnest(range(split, n + {PERIODS})) AS t FROM bounds)
SELECT ticker, t, CASE WHEN t < n THEN 'test' ELSE 'future' END AS segment, t - split + 1 AS h FROM h
"""


def linear_trend_forecast(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Training line of each series extended over holdout and future."""
    return fc.linear_trend_forecast(split_frame(spark, data_dir, TEST_SIZE, None), periods)


_TREND_SQL = f"""
trend_fit AS (
  SELECT ticker, max(n) AS n, max(split) AS split,
         count(*) FILTER (WHERE segment = 'train') AS n_train,
         regr_slope(CASE WHEN segment = 'train' THEN adj_close END, CAST(t AS DOUBLE)) AS slope,
         regr_intercept(CASE WHEN segment = 'train' THEN adj_close END, CAST(t AS DOUBLE)) AS intercept
  FROM sp GROUP BY ticker
), trend_h AS (
  SELECT ticker, n, slope, intercept, unnest(range(split, n + {PERIODS})) AS t
  FROM trend_fit WHERE n_train >= 2 AND n > split
), trend AS (
  SELECT ticker, CASE WHEN t < n THEN 'test_pred' ELSE 'future' END AS segment, t,
         intercept + slope * t AS value
  FROM trend_h
)"""

LINEAR_TREND_FORECAST_SQL = f"""
WITH {_SPLIT_SQL}, {_TREND_SQL}
SELECT * FROM trend
"""


def trend_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and MAPE of the linear trend forecast per series."""
    frame = split_frame(spark, data_dir, TEST_SIZE, None)
    preds = fc.tag(fc.linear_trend_forecast(frame, PERIODS), "linear_trend", "multi_step")
    metrics = fc.holdout_metrics(preds, frame)
    tickers = fc.series_bounds(frame).select("ticker")
    ok = F.col("n_test").isNotNull()
    return tickers.join(metrics, "ticker", "left").select(
        "ticker",
        F.lit("linear_trend").alias("method"),
        F.lit("multi_step").alias("protocol"),
        F.col("n_test").cast("bigint").alias("n_test"),
        "mae",
        "rmse",
        "mape",
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


def _metrics_sql(preds: str) -> str:
    return f"""
SELECT p.ticker, p.method, count(*) AS n_test,
       avg(abs(a.adj_close - p.value)) AS mae,
       sqrt(avg((a.adj_close - p.value) * (a.adj_close - p.value))) AS rmse,
       avg(abs(a.adj_close - p.value) / greatest(abs(a.adj_close), 2.220446049250313e-16)) AS mape
FROM ({preds}) p JOIN sp a ON a.ticker = p.ticker AND a.t = p.t AND a.segment = 'test'
WHERE p.segment = 'test_pred'
GROUP BY p.ticker, p.method"""


TREND_FORECAST_METRICS_SQL = f"""
WITH {_SPLIT_SQL}, {_TREND_SQL},
m AS ({_metrics_sql("SELECT *, 'linear_trend' AS method FROM trend")})
SELECT b.ticker, 'linear_trend' AS method, 'multi_step' AS protocol, m.n_test, m.mae, m.rmse, m.mape,
       CASE WHEN m.n_test IS NULL THEN 'too_short' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ticker FROM sp) b LEFT JOIN m ON b.ticker = m.ticker
"""


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last future value of the trend forecast per series."""
    return fc.forecast_summary(linear_trend_forecast(spark, data_dir))


FORECAST_SUMMARY_SQL = f"""
WITH {_SPLIT_SQL}, {_TREND_SQL}
SELECT ticker, arg_min(value, t) AS first_value, arg_max(value, t) AS last_value,
       arg_max(value, t) - arg_min(value, t) AS change, count(*) AS periods
FROM trend WHERE segment = 'future' GROUP BY ticker
"""


# Weights of the fixed-weight smoothing query and its leaderboard entry.
HOLT_ALPHA = 0.5
HOLT_BETA = 0.25


def holt_forecast_given_weights(
    spark: SparkSession,
    data_dir: str,
    alpha: float = HOLT_ALPHA,
    beta: float = HOLT_BETA,
    level0: float | None = None,
    trend0: float = 0.0,
) -> DataFrame:
    """Additive-trend smoothing with given weights and initial state."""
    frame = split_frame(spark, data_dir, TEST_SIZE, None)
    return fc.holt_given_weights(frame, alpha, beta, level0, trend0, PERIODS)


_HOLT_SQL = f"""
train AS (SELECT ticker, t, adj_close AS y FROM sp WHERE segment = 'train'),
holt_rec AS (
  SELECT ticker, CAST(-1 AS BIGINT) AS t, y AS l, CAST(0.0 AS DOUBLE) AS b, CAST(0.0 AS DOUBLE) AS sse
  FROM train WHERE t = 0
  UNION ALL
  SELECT r.ticker, x.t,
         CAST({HOLT_ALPHA!r} AS DOUBLE) * x.y + CAST({1.0 - HOLT_ALPHA!r} AS DOUBLE) * (r.l + r.b),
         CAST({HOLT_BETA!r} AS DOUBLE) * ((CAST({HOLT_ALPHA!r} AS DOUBLE) * x.y
             + CAST({1.0 - HOLT_ALPHA!r} AS DOUBLE) * (r.l + r.b)) - r.l)
           + CAST({1.0 - HOLT_BETA!r} AS DOUBLE) * r.b,
         r.sse + (x.y - r.l - r.b) * (x.y - r.l - r.b)
  FROM holt_rec r JOIN train x ON x.ticker = r.ticker AND x.t = r.t + 1
), holt_state AS (
  SELECT ticker, arg_max(l, t) AS l, arg_max(b, t) AS b, arg_max(sse, t) AS sse FROM holt_rec GROUP BY ticker
), holt_h AS (
  SELECT s.ticker, b.n, b.split, s.l, s.b, unnest(range(b.split, b.n + {PERIODS})) AS t
  FROM holt_state s JOIN bounds b ON s.ticker = b.ticker
), holt AS (
  SELECT ticker, CASE WHEN t < n THEN 'test_pred' ELSE 'future' END AS segment, t, l + (t - split + 1) * b AS value
  FROM holt_h
)"""

HOLT_FORECAST_GIVEN_WEIGHTS_SQL = f"""
WITH RECURSIVE {_SPLIT_SQL}, {_BOUNDS_SQL}, {_HOLT_SQL}
SELECT ticker, 'state' AS segment, CAST(NULL AS BIGINT) AS t, CAST(NULL AS DOUBLE) AS value,
       l AS level, b AS trend, sse FROM holt_state
UNION ALL
SELECT ticker, segment, t, value, NULL, NULL, NULL FROM holt
"""


def random_walk_forecast(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """ARIMA(0, 1, 0): every prediction repeats the last training price."""
    return fc.random_walk_forecast(split_frame(spark, data_dir, TEST_SIZE, None), periods)


_RANDOM_WALK_SQL = f"""
rw_fit AS (
  SELECT ticker, max(n) AS n, max(split) AS split, count(*) FILTER (WHERE segment = 'train') AS n_train,
         arg_max(adj_close, t) FILTER (WHERE segment = 'train') AS last_train
  FROM sp GROUP BY ticker
), rw_h AS (
  SELECT ticker, n, last_train, unnest(range(split, n + {PERIODS})) AS t
  FROM rw_fit WHERE n_train >= 2 AND n > split
), rw AS (
  SELECT ticker, CASE WHEN t < n THEN 'test_pred' ELSE 'future' END AS segment, t, last_train AS value FROM rw_h
)"""

RANDOM_WALK_FORECAST_SQL = f"""
WITH {_SPLIT_SQL}, {_RANDOM_WALK_SQL}
SELECT * FROM rw
"""


def closed_form_forecasts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The split frame and the tagged forecasts of the three closed-form methods."""
    frame = split_frame(spark, data_dir, TEST_SIZE, None)
    preds = fc.stack(
        [
            fc.tag(fc.linear_trend_forecast(frame, PERIODS), "linear_trend", "multi_step"),
            fc.tag(fc.holt_given_weights(frame, HOLT_ALPHA, HOLT_BETA, None, 0.0, PERIODS)
                   .where(F.col("segment") != "state"), "holt", "multi_step"),
            fc.tag(fc.random_walk_forecast(frame, PERIODS), "random_walk", "multi_step"),
        ]
    )
    return frame, preds


def closed_form_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the closed-form forecasters per series by holdout RMSE."""
    frame, preds = closed_form_forecasts(spark, data_dir)
    metrics = fc.holdout_metrics(preds, frame).withColumn("protocol", F.lit("multi_step"))
    return fc.leaderboard(metrics).select(
        "ticker", "method", "protocol", F.col("n_test").cast("bigint").alias("n_test"), "mae", "rmse", "mape", "rank"
    )


_ALL_PREDS_SQL = """
preds AS (
  SELECT *, 'linear_trend' AS method FROM trend
  UNION ALL SELECT *, 'holt' AS method FROM holt
  UNION ALL SELECT *, 'random_walk' AS method FROM rw
)"""

CLOSED_FORM_LEADERBOARD_SQL = f"""
WITH RECURSIVE {_SPLIT_SQL}, {_BOUNDS_SQL}, {_TREND_SQL}, {_HOLT_SQL}, {_RANDOM_WALK_SQL}, {_ALL_PREDS_SQL},
m AS ({_metrics_sql("SELECT * FROM preds")})
SELECT ticker, method, 'multi_step' AS protocol, n_test, mae, rmse, mape,
       row_number() OVER (PARTITION BY ticker ORDER BY rmse, method) AS rank
FROM m
"""


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast rows per series and closed-form method on one axis."""
    frame, preds = closed_form_forecasts(spark, data_dir)
    methods = preds.where(F.col("segment") == "test_pred").select("ticker", "method").distinct()
    return fc.timeline(frame, preds, methods)


FORECAST_TIMELINE_SQL = f"""
WITH RECURSIVE {_SPLIT_SQL}, {_BOUNDS_SQL}, {_TREND_SQL}, {_HOLT_SQL}, {_RANDOM_WALK_SQL}, {_ALL_PREDS_SQL},
methods AS (SELECT DISTINCT ticker, method FROM preds WHERE segment = 'test_pred')
SELECT m.ticker, m.method, s.segment, s.t, s.adj_close AS value FROM methods m JOIN sp s ON s.ticker = m.ticker
UNION ALL
SELECT p.ticker, p.method, p.segment, p.t, p.value FROM preds p
WHERE (p.ticker, p.method) IN (SELECT (ticker, method) FROM methods)
"""


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel ticker, the sizes that decide which models can run."""
    cells = panel_queries.usable_cells(spark, data_dir)
    tickers = inputs.price_panel(spark, data_dir).select("ticker").distinct()
    return fc.series_readiness(
        tickers, features.feature_frame(cells), fc.split_frame(cells, TEST_SIZE, None), LAGS
    )


SERIES_READINESS_SQL = f"""
WITH {_SPLIT_SQL},
feat AS (
  SELECT ticker,
         count(*) FILTER (WHERE lag_p IS NOT NULL AND lag_p <> 0 AND price > 0) AS n_features
  FROM (SELECT ticker, adj_close AS price, lag(adj_close) OVER (PARTITION BY ticker ORDER BY t) AS lag_p FROM sp)
  GROUP BY ticker
), per AS (
  SELECT ticker, count(*) AS n_cells,
         count(*) FILTER (WHERE segment = 'train') AS n_train,
         count(*) FILTER (WHERE segment = 'test') AS n_test,
         count(*) FILTER (WHERE t >= {LAGS} AND t < split) AS n_lag_rows
  FROM sp GROUP BY ticker
), tick AS (SELECT DISTINCT ticker FROM price_panel), joined AS (
  SELECT k.ticker, coalesce(p.n_cells, 0) AS n_cells, coalesce(f.n_features, 0) AS n_features,
         coalesce(p.n_train, 0) AS n_train, coalesce(p.n_test, 0) AS n_test, coalesce(p.n_lag_rows, 0) AS n_lag_rows
  FROM tick k LEFT JOIN per p ON k.ticker = p.ticker LEFT JOIN feat f ON k.ticker = f.ticker
)
SELECT ticker, CAST(n_cells AS BIGINT) AS n_cells, CAST(n_features AS BIGINT) AS n_features,
       CAST(n_train AS BIGINT) AS n_train, CAST(n_test AS BIGINT) AS n_test, CAST(n_lag_rows AS BIGINT) AS n_lag_rows,
       CASE WHEN n_cells = 0 THEN 'empty' WHEN n_features < 2 OR n_test = 0 THEN 'too_short'
            WHEN n_lag_rows = 0 THEN 'no_lags' ELSE 'ready' END AS status
FROM joined
"""
