"""Panel queries: loading, daily cells, market statistics and selections.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants state the same results for DuckDB over views named after the input
tables; the tests compare both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import market, panel
from panelcast.plans import inputs
from panelcast.session import fresh_output_dir


def load_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored panel row with NaN prices as NULL."""
    return inputs.price_panel(spark, data_dir)


LOAD_PRICE_PANEL_SQL = """
SELECT ticker, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume
FROM price_panel
"""


def daily_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean price per (ticker, date) over usable rows."""
    return panel.daily_price_cells(inputs.price_panel(spark, data_dir))


DAILY_PRICE_CELLS_SQL = """
SELECT ticker, date, avg(adj_close) AS price, count(*) AS n_rows
FROM price_panel
WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
GROUP BY ticker, date
"""


def market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable panel rows of stock series (index tickers left out)."""
    return panel.exclude_index(
        panel.usable_rows(inputs.price_panel(spark, data_dir)), inputs.universe(spark, data_dir)
    )


def market_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market statistics with an exact median."""
    return market.market_daily_aggregate(market_rows(spark, data_dir))


MARKET_DAILY_AGGREGATE_SQL = """
SELECT date,
       avg(adj_close) AS avg_price,
       median(adj_close) AS median_price,
       stddev_samp(adj_close) AS std_price,
       min(adj_close) AS min_price,
       max(adj_close) AS max_price,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       avg(volume) AS avg_volume,
       count(*) AS stock_count
FROM price_panel
WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
  AND ticker NOT IN (SELECT ticker FROM universe WHERE kind = 'index')
GROUP BY date
"""


def market_aggregate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market statistics with a sketch-based median for very large panels."""
    return market.market_daily_aggregate(market_rows(spark, data_dir), approx_median=True)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: usable rows, date range and price range."""
    return panel.series_profile(inputs.price_panel(spark, data_dir))


SERIES_PROFILE_SQL = """
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       min(adj_close) AS min_price, max(adj_close) AS max_price
FROM price_panel
WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
GROUP BY ticker
"""


def panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct tickers and distinct days of the usable panel."""
    return panel.panel_counts(inputs.price_panel(spark, data_dir))


PANEL_COUNTS_SQL = """
SELECT count(*) AS n_records, count(DISTINCT ticker) AS n_tickers, count(DISTINCT date) AS n_dates
FROM price_panel
WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
"""


# The pinned as-of day and span of the lookback query.
LOOKBACK_AS_OF = "2024-08-23"
LOOKBACK_YEARS = 10


def lookback_bars(
    spark: SparkSession, data_dir: str, as_of: str = LOOKBACK_AS_OF, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Panel rows within ``years`` 365-day years before ``as_of``."""
    return panel.lookback_rows(inputs.price_panel(spark, data_dir), as_of, years)


LOOKBACK_BARS_SQL = f"""
SELECT ticker, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume
FROM price_panel
WHERE date >= DATE '{LOOKBACK_AS_OF}' - INTERVAL {365 * LOOKBACK_YEARS} DAY
  AND date < DATE '{LOOKBACK_AS_OF}'
"""


def first_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default series for single-series analyses."""
    return panel.first_ticker(inputs.price_panel(spark, data_dir), inputs.universe(spark, data_dir))


FIRST_TICKER_SQL = """
WITH present AS (
  SELECT DISTINCT ticker FROM price_panel WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
), cand AS (
  SELECT u.ticker, u.position, 0 AS tier FROM universe u JOIN present p ON u.ticker = p.ticker
  WHERE u.kind IN ('stock', 'fund')
  UNION ALL
  SELECT ticker, NULL AS position, 1 AS tier FROM present
)
SELECT ticker, CAST(position AS BIGINT) AS position FROM cand
ORDER BY tier, position, ticker LIMIT 1
"""


def series_for_ticker(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's ordered daily series; by default the first ticker's."""
    pnl = inputs.price_panel(spark, data_dir)
    cells = panel.daily_price_cells(pnl, with_volume=True)
    chosen = ticker if ticker is not None else panel.first_ticker(pnl, inputs.universe(spark, data_dir))
    return panel.series_for_ticker(cells, chosen)


SERIES_FOR_TICKER_SQL = f"""
WITH chosen AS ({FIRST_TICKER_SQL}),
cells AS (
  SELECT ticker, date, avg(adj_close) AS adj_close, sum(volume) AS volume
  FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND ticker IN (SELECT ticker FROM chosen)
  GROUP BY ticker, date
)
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS t,
       adj_close, CAST(volume AS BIGINT) AS volume
FROM cells
"""


def usable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cells of the stored panel, the input of the series analyses."""
    return panel.daily_price_cells(inputs.price_panel(spark, data_dir))


def stock_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cells of stock series only (index tickers left out)."""
    return panel.exclude_index(usable_cells(spark, data_dir), inputs.universe(spark, data_dir))


def price_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stock prices as a wide table, and return its rows with the prices as one array.

    The table ``price_matrix`` in ``out_dir`` has a row per date and a column
    per ticker.  Spark needs the tickers to plan its columns, so they are
    collected: one string per series.  The array has them in binary order.
    """
    path = os.path.join(out_dir or fresh_output_dir(spark, "price-matrix"), "price_matrix")
    cells = stock_cells(spark, data_dir)
    tickers = sorted(row["ticker"] for row in cells.select("ticker").distinct().collect())
    wide = panel.price_matrix(cells, tickers)
    wide.write.mode("overwrite").parquet(path)
    columns = ["`" + name.replace("`", "``") + "`" for name in wide.columns[1:]]
    table = spark.read.schema(wide.schema).parquet(path)
    return table.select("date", F.array(*columns).cast("array<double>").alias("prices"))


PRICE_MATRIX_SQL = """
WITH cells AS (
  SELECT ticker, date, avg(adj_close) AS price FROM price_panel
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
    AND ticker NOT IN (SELECT ticker FROM universe WHERE kind = 'index')
  GROUP BY ticker, date
)
SELECT d.date, list(c.price ORDER BY t.ticker) AS prices
FROM (SELECT DISTINCT date FROM cells) d CROSS JOIN (SELECT DISTINCT ticker FROM cells) t
LEFT JOIN cells c ON c.date = d.date AND c.ticker = t.ticker
GROUP BY d.date
"""
