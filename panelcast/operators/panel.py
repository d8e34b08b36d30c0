"""Panel-level operators: usable rows, daily cells, profiles and selections.

A *cell* is one price per (ticker, date): the mean of that day's usable
closes.  Cells are the daily series every correlation, regression and
forecast works on, so a series holds at most one row per calendar day and
its length is bounded by the span of the data, not by its volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_rows(panel: DataFrame, price_col: str = "adj_close") -> DataFrame:
    """Rows whose price is present (NaN already turned into NULL)."""
    return panel.where(F.col(price_col).isNotNull() & ~F.isnan(F.col(price_col)))


def index_tickers(universe: DataFrame) -> DataFrame:
    """Tickers the universe marks as benchmark indexes."""
    return universe.where(F.col("kind") == "index").select("ticker")


def exclude_index(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Drop rows of index tickers.

    An anti join rather than a collected list: Spark broadcasts the small
    side when its measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise.
    """
    return df.join(index_tickers(universe), on="ticker", how="left_anti")


def daily_price_cells(panel: DataFrame, price_col: str = "adj_close", with_volume: bool = False) -> DataFrame:
    """One price per (ticker, date): the mean of that day's usable prices.

    Repeated and conflicting rows all count.  Partial aggregation runs before
    the shuffle, so a ticker with many rows per day still sends one partial
    row per task and day.
    """
    aggs = [F.avg(price_col).alias("price"), F.count(F.lit(1)).alias("n_rows")]
    if with_volume:
        aggs.append(F.sum("volume").alias("volume"))
    return usable_rows(panel, price_col).groupBy("ticker", "date").agg(*aggs)


def series_profile(panel: DataFrame) -> DataFrame:
    """Per ticker: usable row count, first and last date, price range."""
    return (
        usable_rows(panel)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("adj_close").alias("min_price"),
            F.max("adj_close").alias("max_price"),
        )
    )


def panel_counts(panel: DataFrame) -> DataFrame:
    """Exactly one row: usable records, distinct tickers and distinct days.

    The distinct counts are exact; Spark plans them as a two-level
    aggregation, so no single task sees every key.
    """
    return usable_rows(panel).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count_distinct("date").alias("n_dates"),
    )


def lookback_rows(panel: DataFrame, as_of: dt.date | str, years: int = 10) -> DataFrame:
    """Rows with ``as_of - 365*years days <= date < as_of``; leap days ignored."""
    end = F.to_date(F.lit(str(as_of)))
    start = F.date_sub(end, 365 * years)
    return panel.where((F.col("date") >= start) & (F.col("date") < end))


def first_ticker(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """The default series: the earliest-listed stock or fund with a usable price.

    Falls back to the smallest usable panel ticker (binary order) with NULL
    position when no universe symbol qualifies.  Always exactly one row,
    unless the panel has no usable row at all.
    """
    present = usable_rows(panel).select("ticker").distinct()
    listed = (
        universe.where(F.col("kind").isin("stock", "fund"))
        .join(present, "ticker", "left_semi")
        .select("ticker", F.col("position").cast("bigint").alias("position"), F.lit(0).alias("tier"))
    )
    unlisted = present.select("ticker", F.lit(None).cast("bigint").alias("position"), F.lit(1).alias("tier"))
    # One global aggregate over both candidate sets; partial aggregation
    # reduces each task to a single candidate before the final merge.
    best = listed.unionByName(unlisted).agg(
        F.min(F.struct("tier", "position", "ticker")).alias("best")
    )
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.ticker").alias("ticker"), F.col("best.position").alias("position")
    )


def series_for_ticker(cells: DataFrame, ticker) -> DataFrame:
    """One ticker's daily cells in date order, with 0-based ordinal ``t``.

    ``ticker`` is a string or a one-row DataFrame with a ``ticker`` column;
    the match is exact.  ``cells`` must carry ``volume`` (see
    :func:`daily_price_cells` with ``with_volume=True``).
    """
    if isinstance(ticker, DataFrame):
        chosen = cells.join(ticker.select("ticker"), "ticker", "left_semi")
    else:
        chosen = cells.where(F.col("ticker") == F.lit(ticker))
    w = Window.partitionBy("ticker").orderBy("date")
    return chosen.select(
        "ticker",
        "date",
        (F.row_number().over(w) - 1).cast("bigint").alias("t"),
        F.col("price").alias("adj_close"),
        F.col("volume").cast("bigint").alias("volume"),
    )


NUMERIC_TYPES = ("double", "float", "int", "bigint", "smallint", "tinyint")


def resolve_series(
    df: DataFrame,
    value_col: str | None = None,
    ticker_col: str | None = "ticker",
    date_col: str = "date",
    default_label: str = "SERIES",
) -> DataFrame:
    """Shape any price table as ``(ticker, date, adj_close)`` for the series
    operators.

    The value is ``value_col`` when given, else ``adj_close`` when present,
    else the first numeric column other than the date.  A table without a
    ticker column is one series labeled ``default_label``.  An unknown
    ``value_col`` raises instead of silently choosing another column.
    """
    numeric = [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES and f.name != date_col]
    if value_col is not None:
        if value_col not in df.columns:
            raise ValueError(f"unknown value column {value_col!r}")
        chosen = value_col
    elif "adj_close" in df.columns:
        chosen = "adj_close"
    elif numeric:
        chosen = numeric[0]
    else:
        raise ValueError("no numeric value column")
    ticker = F.col(ticker_col) if ticker_col and ticker_col in df.columns else F.lit(default_label)
    return df.select(
        ticker.cast("string").alias("ticker"),
        F.col(date_col).alias("date"),
        F.col(f"`{chosen}`").try_cast("double").alias("adj_close"),
    )


def column_names(tickers: list[str]) -> list[str]:
    """A column name per ticker: the ticker itself, numbered where it would clash.

    Table columns are matched without regard to case, and ``date`` is taken.
    """
    taken, names = {"date"}, []
    for ticker in tickers:
        name, n = ticker or "(empty)", 1
        while name.lower() in taken:
            n += 1
            name = f"{ticker} ({n})"
        taken.add(name.lower())
        names.append(name)
    return names


def price_matrix(cells: DataFrame, tickers: list[str]) -> DataFrame:
    """Daily cells as a wide table: one row per date, one column per ticker in the given order."""
    wide = cells.groupBy("date").pivot("ticker", tickers).agg(F.first("price"))
    return wide.toDF("date", *column_names(tickers))
