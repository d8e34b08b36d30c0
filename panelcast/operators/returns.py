"""Daily returns and rolling volatility per series.

Returns are taken between consecutive daily cells of a series, so a gap in
the calendar (a holiday, a missing delivery) makes one return span it.  All
columns come from one window pass ``partitionBy(ticker).orderBy(date)``; a
series is one row per day, so a window partition is bounded by the days the
series spans however many raw rows a symbol has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import ln_pos, safe_div
from panelcast.operators.features import series_window

# Returns in a volatility window (about one trading month) and trading days
# per year used to annualize it.
VOLATILITY_WINDOW = 21
TRADING_DAYS = 252
# Shared trading days in a rolling beta window (about one quarter).
BETA_WINDOW = 63


def daily_returns(cells: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Every cell after a series' first, with its percent and log return and
    the annualized volatility of the last ``window`` log returns.

    ``pct_return`` is ``(price / previous - 1) * 100``, undefined when the
    previous price is zero.  ``log_return`` is ``ln(price / previous)``,
    undefined unless both prices are positive.  ``volatility`` is the sample
    standard deviation of the ``window`` log returns ending at the row, times
    ``sqrt(252)``; it is NULL until ``window`` defined log returns are in the
    window.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    w = series_window()
    price = F.col("price")
    prev = F.lag(price, 1).over(w)
    log_ret = ln_pos(price) - ln_pos(prev)
    base = cells.select(
        "ticker",
        "date",
        (F.row_number().over(w) - 1).cast("bigint").alias("t"),
        price.alias("price"),
        F.lag("date", 1).over(w).alias("prev_date"),
        prev.alias("prev_price"),
        ((safe_div(price, prev) - 1) * 100).alias("pct_return"),
        log_ret.alias("log_return"),
    )
    trailing = w.rowsBetween(-(window - 1), Window.currentRow)
    n_defined = F.count("log_return").over(trailing)
    vol = F.stddev_samp("log_return").over(trailing) * F.lit(math.sqrt(TRADING_DAYS))
    return base.where(F.col("t") > 0).select(
        "ticker",
        "date",
        "t",
        "price",
        "prev_date",
        "prev_price",
        "pct_return",
        "log_return",
        F.when(n_defined == window, vol).alias("volatility"),
    )


def return_cells(returns: DataFrame, column: str = "pct_return") -> DataFrame:
    """Defined returns as ``(ticker, date, price)`` cells, the layout the
    correlation operators take.

    ``date`` is a number that stands for both ends of the return, so only
    returns over the same days are paired.
    """
    days = F.unix_date("date").cast("bigint")
    period = F.shiftleft(days, 20) + F.datediff("date", "prev_date")
    return returns.where(F.col(column).isNotNull()).select("ticker", period.alias("date"), F.col(column).alias("price"))


def _paired_returns(stock_returns: DataFrame, index_returns: DataFrame, column: str) -> DataFrame:
    """Returns of both sides over the same days: after a gap in one series, a date alone would pair unequal spans."""
    s = stock_returns.where(F.col(column).isNotNull()).select("ticker", "date", "prev_date", F.col(column).alias("r"))
    i = index_returns.where(F.col(column).isNotNull()).select(
        F.col("ticker").alias("index_ticker"), "date", "prev_date", F.col(column).alias("r_index")
    )
    return s.join(i, ["date", "prev_date"])


def rolling_beta(
    stock_returns: DataFrame, index_returns: DataFrame, window: int = BETA_WINDOW, column: str = "pct_return"
) -> DataFrame:
    """Beta of each stock series on each index over the trailing ``window``
    shared trading days, on every shared day.

    ``beta`` is NULL until ``window`` shared days are in the frame, and when
    the index is flat over them.  The window is partitioned by (series,
    index) and ordered by date, so a partition holds at most one row per
    day.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    w = Window.partitionBy("ticker", "index_ticker").orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    var_index = F.var_pop("r_index").over(w)
    beta = F.when((F.count(F.lit(1)).over(w) == window) & (var_index > 0), F.covar_pop("r", "r_index").over(w) / var_index)
    return _paired_returns(stock_returns, index_returns, column).select(
        "ticker", "index_ticker", "date", "r", "r_index", beta.alias("beta")
    )


def return_beta(stock_returns: DataFrame, index_returns: DataFrame, column: str = "pct_return") -> DataFrame:
    """Per stock series and benchmark index: least-squares slope (beta) and
    intercept (alpha, in return units per day) of the stock's daily returns
    on the index's, their correlation and the shared dates used.

    The index side has one row per index and day, so Spark broadcasts it
    when its measured size is under the threshold and shuffles both sides
    by date otherwise; each date meets at most one cell per series.  The
    grouped regression moments combine map-side.
    """
    moments = (
        _paired_returns(stock_returns, index_returns, column)
        .groupBy("ticker", "index_ticker")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg("r").alias("mean_r"),
            F.avg("r_index").alias("mean_index"),
            F.regr_sxx("r", "r_index").alias("sxx"),
            F.regr_syy("r", "r_index").alias("syy"),
            F.regr_sxy("r", "r_index").alias("sxy"),
        )
    )
    # A flat index leaves beta undefined; a flat stock leaves the
    # correlation undefined.
    beta = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    corr = F.when(
        (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))),
    )
    return moments.select(
        "ticker",
        "index_ticker",
        "n_obs",
        beta.alias("beta"),
        (F.col("mean_r") - beta * F.col("mean_index")).alias("alpha"),
        corr.alias("correlation"),
    )


def max_drawdown(cells: DataFrame) -> DataFrame:
    """Per series: the largest fall from a running high to a later low.

    ``peak_date`` is the last day the series stood at the running high
    before the trough; ``trough_date`` is the earliest day of the deepest
    fall.  ``drawdown_pct`` is ``(trough / peak - 1) * 100``, zero for a
    series that never falls.  Rows whose running high is not positive have
    no defined drawdown and are skipped.  One window pass per series keeps
    the running high; the deepest row per series is a map-side-combined
    ``min`` over a struct.
    """
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.max(F.struct(F.col("price").alias("p"), F.col("date").alias("d"))).over(w)
    rows = cells.select("ticker", "date", "price", high.alias("high")).select(
        "ticker",
        "date",
        "price",
        F.col("high.p").alias("peak_price"),
        F.col("high.d").alias("peak_date"),
        ((safe_div(F.col("price"), F.when(F.col("high.p") > 0, F.col("high.p"))) - 1) * 100).alias("dd"),
    )
    deepest = F.min(F.struct("dd", "date", "peak_date", "peak_price", "price")).alias("m")
    return (
        rows.where(F.col("dd").isNotNull())
        .groupBy("ticker")
        .agg(deepest)
        .select(
            "ticker",
            F.col("m.peak_date").alias("peak_date"),
            F.col("m.peak_price").alias("peak_price"),
            F.col("m.date").alias("trough_date"),
            F.col("m.price").alias("trough_price"),
            F.col("m.dd").alias("drawdown_pct"),
        )
    )
