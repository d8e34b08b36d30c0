"""Queries about single series for daily monitoring: gaps, recent changes and trading signals.

Each function takes ``(spark, data_dir)``.  The SQL constants state the same
results for DuckDB; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import panel, series_events
from panelcast.plans import inputs, panel_queries

_CELLS_SQL = """
cells AS (
  SELECT ticker, date, avg(adj_close) AS price FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY ticker, date
), prices AS (
  SELECT * FROM cells WHERE price > 0 AND isfinite(price)
)"""


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of trading days without a price inside each series; an index's cells tell the trading days."""
    cells, universe = panel_queries.usable_cells(spark, data_dir), inputs.universe(spark, data_dir)
    trading_days = cells.join(panel.index_tickers(universe), "ticker", "left_semi").select("date").distinct()
    return series_events.missing_price_days(panel.exclude_index(cells, universe), trading_days)


MISSING_PRICE_DAYS_SQL = f"""
WITH {_CELLS_SQL}, idx AS (SELECT ticker FROM universe WHERE kind = 'index'),
trading AS (
  SELECT date, row_number() OVER (ORDER BY date) AS k
  FROM (SELECT DISTINCT date FROM cells WHERE ticker IN (SELECT ticker FROM idx))
), spans AS (
  SELECT ticker, min(date) AS first, max(date) AS last FROM cells
  WHERE ticker NOT IN (SELECT ticker FROM idx) GROUP BY ticker
), missing AS (
  SELECT s.ticker, t.date, t.k - row_number() OVER (PARTITION BY s.ticker ORDER BY t.date) AS stretch
  FROM spans s JOIN trading t ON t.date BETWEEN s.first AND s.last
  ANTI JOIN cells c ON c.ticker = s.ticker AND c.date = t.date
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days
FROM missing GROUP BY ticker, stretch
"""


def performance_dashboard(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest price of every series up to ``as_of`` with recent changes and the yearly range.

    Without ``as_of`` it is the latest date that has a price.
    """
    prices = series_events.positive_prices(panel_queries.usable_cells(spark, data_dir))
    as_of = as_of or prices.agg(F.max("date")).first()[0]
    day = F.lit(as_of).cast("date")
    changes = series_events.price_changes(prices.where(F.col("date") <= day))
    return changes.withColumn("days_stale", F.datediff(day, "last_date").cast("bigint"))


def _change_sql(condition: str) -> str:
    return f"(any_value(last_price) / arg_max(price, date) FILTER (WHERE {condition}) - 1) * 100"


PERFORMANCE_DASHBOARD_SQL = f"""
WITH {_CELLS_SQL}, latest AS (
  SELECT ticker, max(date) AS last_date, arg_max(price, date) AS last_price FROM prices GROUP BY ticker
)
SELECT ticker, last_date, any_value(last_price) AS last_price,
       {_change_sql("date <= last_date - 7")} AS change_7d,
       {_change_sql("date <= last_date - 30")} AS change_30d,
       {_change_sql("date <= last_date - 365")} AS change_365d,
       {_change_sql("year(date) < year(last_date)")} AS change_ytd,
       max(price) FILTER (WHERE date > last_date - 365) AS high_365d,
       min(price) FILTER (WHERE date > last_date - 365) AS low_365d,
       (SELECT max(date) FROM prices) - last_date AS days_stale
FROM prices JOIN latest USING (ticker) GROUP BY ticker, last_date
"""


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossings of the 50-day and the 200-day average price of every series."""
    return series_events.average_crossings(series_events.positive_prices(panel_queries.usable_cells(spark, data_dir)))


TRADING_SIGNALS_SQL = f"""
WITH {_CELLS_SQL}, averages AS (
  SELECT ticker, date, price, row_number() OVER w AS n,
         avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS short_avg,
         avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS long_avg
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), sides AS (
  SELECT *, short_avg > long_avg AS up, lag(short_avg > long_avg) OVER (PARTITION BY ticker ORDER BY date) AS was_up
  FROM averages WHERE n >= 200 AND abs(short_avg - long_avg) > 1e-9 * long_avg
)
SELECT ticker, date, CASE WHEN up THEN 'buy' ELSE 'sell' END AS signal, price, short_avg, long_avg,
       (price / lag(price) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS change_pct
FROM sides WHERE up <> was_up
"""
