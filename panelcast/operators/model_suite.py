"""Every per-series forecaster in one grouped pass.

Estimated smoothing, ARIMA, the forest and boosting each fit one series at
a time in Python.  Run one by one, each would shuffle and range-partition
the same series again; here one range-partitioned input reaches all four,
and each group fits them in turn.  The rows equal those of the separate
operators, tagged with ``method``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import arima, smoothing, trees
from panelcast.operators.forecast import DEFAULT_LAGS, DEFAULT_PERIODS
from panelcast.operators.model_output import MODEL_SCHEMA, no_rows, spread_by_series
from panelcast.session import ship_package

SUITE_SCHEMA = T.StructType(MODEL_SCHEMA.fields + [T.StructField("method", T.StringType())])
TREE_METHODS = ("random_forest", "gradient_boosting")
METHODS = ("holt", "arima", *TREE_METHODS)


def _empty() -> pd.DataFrame:
    return no_rows().assign(method=pd.Series([], dtype="object"))


def series_models(
    frame: DataFrame,
    periods: int = DEFAULT_PERIODS,
    lags: int = DEFAULT_LAGS,
    order=arima.DEFAULT_ORDER,
    methods=METHODS,
) -> DataFrame:
    """Rows of the estimated Holt, ARIMA ``order``, forest and boosting
    models of every series (those named in ``methods``), with a ``method``
    column.

    ``frame`` is a split frame (see
    :func:`panelcast.operators.forecast.split_frame`), with ``lags``-long
    feature windows when a tree model is asked for.  Holt and ARIMA see the
    training rows; the tree models see the rows with a full window.
    """
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown methods: {sorted(unknown)}")
    with_trees = any(m in TREE_METHODS for m in methods)
    if with_trees:
        tree_cols = [F.col("features"), trees.seed_column(lags).alias("seed")]
    else:
        no_window = F.lit(None).cast("array<double>")
        tree_cols = [no_window.alias("features"), no_window.alias("seed")]
    inputs = frame.select("ticker", "t", "n", "split", "adj_close", *tree_cols)

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        ticker = key[0]
        pdf = pdf.sort_values("t")
        parts = []
        train = pdf[pdf["t"] < pdf["split"]]
        if not train.empty:
            if "holt" in methods:
                parts.append(smoothing.holt_series_rows(ticker, train, periods).assign(method="holt"))
            if "arima" in methods:
                parts.append(arima.arima_series_rows(ticker, train, order, periods).assign(method="arima"))
        lagged = pdf[pdf["features"].notna()].rename(columns={"adj_close": "target"})
        if with_trees and not lagged.empty:
            for method in (m for m in TREE_METHODS if m in methods):
                parts.append(trees.tree_series_rows(ticker, lagged, method, periods, lags).assign(method=method))
        parts = [p for p in parts if len(p)]
        return pd.concat(parts, ignore_index=True) if parts else _empty()

    ship_package(frame.sparkSession)
    return spread_by_series(inputs).groupBy("ticker").applyInPandas(run, SUITE_SCHEMA)


def arima_orders(train: DataFrame, orders) -> DataFrame:
    """Holdout forecasts and parameters of several ARIMA orders per series, each labelled by its order.

    An order that cannot be fitted to a series has no rows for it.
    """

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [arima.arima_series_rows(key[0], pdf, order, 0).assign(method=arima.order_label(order)) for order in orders]
        parts = [p for p in parts if len(p)]
        return pd.concat(parts, ignore_index=True) if parts else _empty()

    ship_package(train.sparkSession)
    return spread_by_series(train).groupBy("ticker").applyInPandas(run, SUITE_SCHEMA)
