"""Per-series features over daily cells.

All columns come from one window pass ``partitionBy(ticker).orderBy(date)``,
so building them costs a single shuffle by ticker; the regressions and
diagnostics downstream reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import log10_pos, safe_div

FEATURES = ("t", "price_lag", "log_price")


def series_window(key: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def feature_frame(cells: DataFrame, lag: int = 1) -> DataFrame:
    """Every cell with ordinal, lagged price, percent return, log10 price and
    a ``complete`` flag.

    ``t`` is assigned before anything is dropped, so a clean series of ``n``
    cells yields features at ``t = lag .. n-1``.  ``return_pct`` is always the
    one-row return; it is undefined when the previous price is zero, and
    ``log_price`` is undefined for a non-positive price.
    """
    w = series_window()
    price = F.col("price")
    prev = F.lag(price, 1).over(w)
    return (
        cells.select(
            "ticker",
            "date",
            (F.row_number().over(w) - 1).cast("bigint").alias("t"),
            price.alias("adj_close"),
            F.lag(price, lag).over(w).alias("price_lag"),
            ((safe_div(price, prev) - 1) * 100).alias("return_pct"),
            log10_pos(price).alias("log_price"),
        )
        .withColumn(
            "complete",
            F.col("price_lag").isNotNull() & F.col("return_pct").isNotNull() & F.col("log_price").isNotNull(),
        )
    )


def regression_features(cells: DataFrame, lag: int = 1) -> DataFrame:
    """Feature rows with every feature defined."""
    return (
        feature_frame(cells, lag)
        .where("complete")
        .select("ticker", "t", "date", "adj_close", "price_lag", "return_pct", "log_price")
    )


def standardize_features(features: DataFrame) -> DataFrame:
    """Per-ticker z-scores of ``t``, ``price_lag`` and ``log_price``.

    Mean and population std over the ticker's rows; a zero std scales by 1.
    Window aggregates over the ticker partition keep the rows in place.
    """
    k = Window.partitionBy("ticker")
    cols = {}
    for name in FEATURES:
        x = F.col(name).cast("double")
        std = F.stddev_pop(x).over(k)
        scale = F.when(std == 0, F.lit(1.0)).otherwise(std)
        cols[f"z_{name}"] = (x - F.avg(x).over(k)) / scale
    return features.select("ticker", "t", *[v.alias(n) for n, v in cols.items()])
