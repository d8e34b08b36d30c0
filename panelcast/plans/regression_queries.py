"""Regression queries: features, the four fits and their diagnostics.

Each function takes ``(spark, data_dir)``.  The feature frame is built once
per query from the stored panel's daily cells; Spark reuses its shuffle for
every fit that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.numeric import normal_quantile_sql
from panelcast.operators import diagnostics, features, regression
from panelcast.plans import feed_queries, panel_queries


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of the stored panel with features and a completeness flag."""
    return features.feature_frame(panel_queries.usable_cells(spark, data_dir))


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal, lagged price, percent return and log10 price per series."""
    return features.regression_features(panel_queries.usable_cells(spark, data_dir))


_CELLS_SQL = """
cells AS (
  SELECT ticker, date, avg(adj_close) AS price FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY ticker, date
)"""
_FRAME_SQL = """
frame0 AS (
  SELECT ticker, date, row_number() OVER w - 1 AS t, price AS adj_close, lag(price) OVER w AS price_lag,
         CASE WHEN lag(price) OVER w <> 0 THEN (price / lag(price) OVER w - 1) * 100 END AS return_pct,
         CASE WHEN price > 0 THEN log10(price) END AS log_price
  FROM cells WINDOW w AS (PARTITION BY ticker ORDER BY date)
), frame AS (
  SELECT *, (price_lag IS NOT NULL AND return_pct IS NOT NULL AND log_price IS NOT NULL) AS complete FROM frame0
)"""

REGRESSION_FEATURES_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL}
SELECT ticker, t, date, adj_close, price_lag, return_pct, log_price FROM frame WHERE complete
"""


def _line_fit_sql(y: str) -> str:
    """CTEs ``pts`` (per row) and ``fit`` (per ticker) of an OLS line of y on t."""
    return f"""
pts AS (
  SELECT ticker, CAST(t AS DOUBLE) AS x, CASE WHEN complete THEN {y} END AS y FROM frame
), line AS (
  SELECT ticker, count(y) AS m, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, avg(y) AS ybar
  FROM pts GROUP BY ticker
), fit AS (
  SELECT l.ticker, l.m, l.slope, l.intercept,
         sum((p.y - (l.intercept + l.slope * p.x)) * (p.y - (l.intercept + l.slope * p.x))) AS sse,
         sum((p.y - l.ybar) * (p.y - l.ybar)) AS sst,
         avg(abs(p.y - (l.intercept + l.slope * p.x))) AS mae
  FROM line l JOIN pts p ON l.ticker = p.ticker
  GROUP BY l.ticker, l.m, l.slope, l.intercept
), summary AS (
  SELECT ticker, m AS n_obs,
         CASE WHEN m >= 2 THEN slope END AS slope,
         CASE WHEN m >= 2 THEN intercept END AS intercept,
         CASE WHEN m >= 2 THEN (CASE WHEN sst = 0 THEN 1.0 ELSE 1 - sse / sst END) END AS r2,
         CASE WHEN m >= 2 THEN sqrt(sse / m) END AS rmse,
         CASE WHEN m >= 2 THEN mae END AS mae,
         CASE WHEN m < 2 THEN 'too_short' ELSE 'ok' END AS status
  FROM fit
)"""


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price on ordinal for every series."""
    return regression.linear_regression(feature_frame(spark, data_dir))


LINEAR_REGRESSION_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL}, {_line_fit_sql('adj_close')}
SELECT ticker, n_obs, slope, intercept, r2, rmse, mae, slope * 252 AS annual_change, status FROM summary
"""


def log10_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of log10 price on ordinal, with implied growth."""
    return regression.log_regression(feature_frame(spark, data_dir), "10")


LOG10_REGRESSION_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL}, {_line_fit_sql('log10(adj_close)')}
SELECT ticker, n_obs, slope AS slope_log, intercept AS intercept_log, r2, rmse,
       (pow(10.0, slope) - 1) * 100 AS daily_pct, (pow(10.0, slope) - 1) * 100 * 252 AS annual_pct, status
FROM summary
"""


def ln_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of natural-log price on ordinal, with implied growth."""
    return regression.log_regression(feature_frame(spark, data_dir), "e")


LN_REGRESSION_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL}, {_line_fit_sql('ln(adj_close)')}
SELECT ticker, n_obs, slope AS slope_log, intercept AS intercept_log, r2, rmse,
       (exp(slope) - 1) * 100 AS daily_pct, (exp(slope) - 1) * 100 * 252 AS annual_pct, status
FROM summary
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series z-scores of the three regression features."""
    return features.standardize_features(regression_features(spark, data_dir))


STANDARDIZE_FEATURES_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL},
rows AS (SELECT ticker, t, CAST(t AS DOUBLE) AS xt, price_lag, log_price FROM frame WHERE complete)
SELECT ticker, t,
       (xt - avg(xt) OVER k) / CASE WHEN stddev_pop(xt) OVER k = 0 THEN 1.0 ELSE stddev_pop(xt) OVER k END AS z_t,
       (price_lag - avg(price_lag) OVER k)
         / CASE WHEN stddev_pop(price_lag) OVER k = 0 THEN 1.0 ELSE stddev_pop(price_lag) OVER k END AS z_price_lag,
       (log_price - avg(log_price) OVER k)
         / CASE WHEN stddev_pop(log_price) OVER k = 0 THEN 1.0 ELSE stddev_pop(log_price) OVER k END AS z_log_price
FROM rows WINDOW k AS (PARTITION BY ticker)
"""


def multiple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price on standardized ordinal, lagged price and log price per series."""
    return regression.multiple_regression(feature_frame(spark, data_dir))


def standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized weight, sign, mean and scale per series and feature."""
    return regression.standardized_coefficients(regression.multiple_coefficients(feature_frame(spark, data_dir)))


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and residual per series, model and ordinal."""
    return regression.residual_rows(feature_frame(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty residual bins per series for the linear, log10 and multiple fits."""
    return diagnostics.residual_histogram(regression.residual_rows(feature_frame(spark, data_dir), ("linear", "log10", "multiple")))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot data of the linear fit's residuals."""
    return diagnostics.residual_qq(regression.residual_rows(feature_frame(spark, data_dir), ("linear",)))


RESIDUAL_QQ_SQL = f"""
WITH {_CELLS_SQL}, {_FRAME_SQL}, {_line_fit_sql('adj_close')},
res AS (
  SELECT p.ticker, p.y - (l.intercept + l.slope * p.x) AS residual, p.x
  FROM pts p JOIN line l ON p.ticker = l.ticker WHERE l.m >= 2 AND p.y IS NOT NULL
), ranked AS (
  SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY residual, x) AS i,
         count(*) OVER (PARTITION BY ticker) AS m, residual AS sample
  FROM res
), pos AS (
  SELECT *, CASE WHEN i = m THEN pow(0.5, 1.0 / m) WHEN i = 1 THEN 1 - pow(0.5, 1.0 / m)
                 ELSE (i - 0.3175) / (m + 0.365) END AS u
  FROM ranked
), pts2 AS (
  SELECT ticker, i, {normal_quantile_sql('u')} AS theoretical, sample FROM pos
)
SELECT ticker, CAST(i AS BIGINT) AS i, theoretical, sample,
       regr_slope(sample, theoretical) OVER k AS slope,
       regr_intercept(sample, theoretical) OVER k AS intercept,
       CASE WHEN regr_sxx(sample, theoretical) OVER k * regr_syy(sample, theoretical) OVER k > 0
            THEN regr_sxy(sample, theoretical) OVER k
                 / sqrt(regr_sxx(sample, theoretical) OVER k * regr_syy(sample, theoretical) OVER k) END AS r
FROM pts2 WINDOW k AS (PARTITION BY ticker)
"""


def actual_vs_fitted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of actual values and largest residual per series and model."""
    return diagnostics.actual_vs_fitted_range(regression_residuals(spark, data_dir))


def current_bar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of every symbol's merged daily bars."""
    frame = features.feature_frame(feed_queries.current_bar_cells(spark, data_dir))
    return regression.linear_regression(frame)
