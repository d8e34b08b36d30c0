"""Return queries: daily percent and log returns with rolling volatility
per series, and pairwise correlation of stock returns.

Price levels of most stocks trend upward together, so their correlations
are high whatever the stocks do day to day; correlating daily returns
measures how the series move together instead.  Each function takes
``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import correlation, panel, returns
from panelcast.plans import inputs, panel_queries
from panelcast.plans.correlation_queries import STOCK_CELLS_SQL, pairs_sql

WINDOW = returns.VOLATILITY_WINDOW


def ticker_returns(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Every series' daily percent and log returns between consecutive
    cells, with the annualized volatility of the last ``window`` log
    returns."""
    return returns.daily_returns(panel_queries.usable_cells(spark, data_dir), window)


def _returns_sql(cells: str, window: int = WINDOW) -> str:
    """CTEs ending in ``rets`` over the (ticker, date, price) CTE ``cells``."""
    return f"""
r0 AS (
  SELECT ticker, date, row_number() OVER w - 1 AS t, price, lag(date) OVER w AS prev_date,
         lag(price) OVER w AS prev_price
  FROM {cells} WINDOW w AS (PARTITION BY ticker ORDER BY date)
), r1 AS (
  SELECT *, CASE WHEN prev_price <> 0 THEN (price / prev_price - 1) * 100 END AS pct_return,
         CASE WHEN price > 0 AND prev_price > 0 THEN ln(price) - ln(prev_price) END AS log_return
  FROM r0
), rets AS (
  SELECT ticker, date, t, price, prev_date, prev_price, pct_return, log_return,
         CASE WHEN count(log_return) OVER v = {window} THEN stddev_samp(log_return) OVER v * sqrt(252) END
           AS volatility
  FROM r1 WINDOW v AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
)"""


_CELLS_SQL = """
cells AS (
  SELECT ticker, date, avg(adj_close) AS price FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY ticker, date
)"""

TICKER_RETURNS_SQL = f"""
WITH {_CELLS_SQL}, {_returns_sql("cells")}
SELECT * FROM rets WHERE t > 0
"""


def correlation_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily percent returns for every pair of stock
    series (``ticker_a <= ticker_b``), over the days for which both have a return."""
    rets = returns.daily_returns(panel_queries.stock_cells(spark, data_dir))
    return correlation.price_correlations(returns.return_cells(rets))


CORRELATION_OF_RETURNS_SQL = f"""
WITH {pairs_sql(STOCK_CELLS_SQL + ", " + _returns_sql("cells") + """, return_cells AS (
  SELECT ticker, {'to': date, 'from': prev_date} AS date, pct_return AS price FROM rets WHERE t > 0 AND pct_return IS NOT NULL
)""", "return_cells")}
SELECT * FROM pairs
"""


def _stock_and_index_returns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = panel_queries.usable_cells(spark, data_dir)
    universe = inputs.universe(spark, data_dir)
    stock = returns.daily_returns(panel.exclude_index(cells, universe))
    index = returns.daily_returns(cells.join(panel.index_tickers(universe), "ticker", "left_semi"))
    return stock, index


def return_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta, alpha and correlation of every stock series' daily percent
    returns against each benchmark index's, over the same days."""
    return returns.return_beta(*_stock_and_index_returns(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str, window: int = returns.BETA_WINDOW) -> DataFrame:
    """Beta of every stock series on each benchmark index over the trailing
    ``window`` shared trading days, on every shared day."""
    return returns.rolling_beta(*_stock_and_index_returns(spark, data_dir), window)


_PAIRED_RETURNS_SQL = f"""
{_CELLS_SQL}, {_returns_sql("cells")},
idx AS (SELECT ticker FROM universe WHERE kind = 'index'),
s AS (SELECT ticker, date, prev_date, pct_return AS r FROM rets
      WHERE t > 0 AND pct_return IS NOT NULL AND ticker NOT IN (SELECT ticker FROM idx)),
i AS (SELECT ticker AS index_ticker, date, prev_date, pct_return AS r_index FROM rets
      WHERE t > 0 AND pct_return IS NOT NULL AND ticker IN (SELECT ticker FROM idx)
)"""

RETURN_BETA_SQL = f"""
WITH {_PAIRED_RETURNS_SQL}, m AS (
  SELECT ticker, index_ticker, count(*) AS n_obs, avg(r) AS mean_r, avg(r_index) AS mean_index,
         regr_sxx(r, r_index) AS sxx, regr_syy(r, r_index) AS syy, regr_sxy(r, r_index) AS sxy
  FROM s JOIN i USING (date, prev_date) GROUP BY ticker, index_ticker
)
SELECT ticker, index_ticker, n_obs,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS beta,
       mean_r - CASE WHEN sxx > 0 THEN sxy / sxx END * mean_index AS alpha,
       CASE WHEN sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS correlation
FROM m
"""


ROLLING_BETA_SQL = f"""
WITH {_PAIRED_RETURNS_SQL}, f AS (
  SELECT ticker, index_ticker, date, r, r_index,
         count(*) OVER v AS k, var_pop(r_index) OVER v AS vx, covar_pop(r, r_index) OVER v AS cxy
  FROM s JOIN i USING (date, prev_date)
  WINDOW v AS (PARTITION BY ticker, index_ticker ORDER BY date
               ROWS BETWEEN {returns.BETA_WINDOW - 1} PRECEDING AND CURRENT ROW)
)
SELECT ticker, index_ticker, date, r, r_index,
       CASE WHEN k = {returns.BETA_WINDOW} AND vx > 0 THEN cxy / vx END AS beta
FROM f
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' deepest fall from a running high, with its dates."""
    return returns.max_drawdown(panel_queries.usable_cells(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {_CELLS_SQL}, hi AS (
  SELECT ticker, date, price,
         max({{'p': price, 'd': date}}) OVER (PARTITION BY ticker ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high
  FROM cells
), dd AS (
  SELECT ticker, date, price, high.p AS peak_price, high.d AS peak_date,
         CASE WHEN high.p > 0 THEN (price / high.p - 1) * 100 END AS dd
  FROM hi
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dd, date) AS k FROM dd WHERE dd IS NOT NULL
)
SELECT ticker, peak_date, peak_price, date AS trough_date, price AS trough_price, dd AS drawdown_pct
FROM ranked WHERE k = 1
"""
