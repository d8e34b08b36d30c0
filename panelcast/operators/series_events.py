"""What happened to each series: gaps in its prices, changes up to its latest
price, and crossings of its moving averages.

All take daily cells, so a series is one row per day and a window partition
is bounded by the days it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import series_window

CHANGE_DAYS = (7, 30, 365)
SHORT_DAYS, LONG_DAYS = 50, 200
# Averages closer than this share of the longer one count as equal.
EQUAL_AVERAGES = 1e-9


def positive_prices(cells: DataFrame) -> DataFrame:
    """Cells with a finite price above zero."""
    return cells.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select("ticker", "date", "price")


def missing_price_days(cells: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Longest stretches of trading days without a cell between a series' first and last one.

    ``trading_days`` has a row per ``date``.  Each series' span is laid out by
    calendar day and joined to them, so the work grows with the days that the
    series cover.  The cells seen so far number the stretches: cells on other
    dates are not among the rows and so break none.
    """
    spans = cells.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    expected = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("date")).join(trading_days, "date")
    priced = cells.select("ticker", "date", F.lit(1).alias("priced"))
    days = expected.join(priced, ["ticker", "date"], "left").withColumn(
        "seen", F.count("priced").over(series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        days.where("priced IS NULL")
        .groupBy("ticker", "seen")
        .agg(F.min("date").alias("first_missing"), F.max("date").alias("last_missing"), F.count(F.lit(1)).alias("n_days"))
        .drop("seen")
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Latest price per series, its change in percent over 7, 30 and 365 days and since the
    last price of the year before, and its range over 365 days.

    A change is NULL if no price is old enough.
    """
    rows = prices.withColumn("last_date", F.max("date").over(Window.partitionBy("ticker")))

    def latest(condition) -> F.Column:
        return F.max_by("price", F.when(condition, F.col("date")))

    def change(base: str) -> F.Column:
        return ((F.col("last_price") / F.col(base) - 1) * 100).alias(f"change_{base}")

    recent = F.when(F.col("date") > F.date_sub("last_date", 365), F.col("price"))
    bases = {f"{n}d": F.col("date") <= F.date_sub("last_date", n) for n in CHANGE_DAYS}
    bases["ytd"] = F.col("date") < F.trunc("last_date", "year")
    found = rows.groupBy("ticker", "last_date").agg(
        F.max_by("price", "date").alias("last_price"),
        *(latest(condition).alias(name) for name, condition in bases.items()),
        F.max(recent).alias("high_365d"),
        F.min(recent).alias("low_365d"),
    )
    return found.select("ticker", "last_date", "last_price", *map(change, bases), "high_365d", "low_365d")


def average_crossings(prices: DataFrame, short: int = SHORT_DAYS, long: int = LONG_DAYS) -> DataFrame:
    """Days on which the mean of the last ``short`` prices passes that of the last ``long`` ones.

    ``signal`` is ``buy`` when the short mean turns above the long one and
    ``sell`` when it turns below; days on which both are equal change
    nothing.  ``change_pct`` compares the price with that of the signal
    before.  Rows depend on earlier prices only.
    """
    w = series_window()
    averages = prices.select(
        "ticker",
        "date",
        "price",
        F.row_number().over(w).alias("n"),
        F.avg("price").over(w.rowsBetween(1 - short, 0)).alias("short_avg"),
        F.avg("price").over(w.rowsBetween(1 - long, 0)).alias("long_avg"),
    )
    apart = F.abs(F.col("short_avg") - F.col("long_avg")) > EQUAL_AVERAGES * F.col("long_avg")
    sides = averages.where((F.col("n") >= long) & apart).withColumn("up", F.col("short_avg") > F.col("long_avg"))
    turns = sides.withColumn("before", F.lag("up").over(w)).where("up <> before")
    return turns.select(
        "ticker",
        "date",
        F.when(F.col("up"), "buy").otherwise("sell").alias("signal"),
        "price",
        "short_avg",
        "long_avg",
        ((F.col("price") / F.lag("price").over(w) - 1) * 100).alias("change_pct"),
    )
