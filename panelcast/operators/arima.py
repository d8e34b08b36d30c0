"""ARIMA(p, d, q) per series, fitted on training prices only.

The series is differenced ``d`` times (a mean is estimated only when
``d = 0``), and the ARMA part is fitted by exact maximum likelihood
(:mod:`panelcast.operators.arma`), so AIC and BIC can be compared between
orders with the same ``d``.

Each series is one ``applyInPandas`` group of its training rows; a series
that cannot be fitted yields no rows and does not stop the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.operators.arma import ArmaFit, fit_arma
from panelcast.operators.forecast import DEFAULT_PERIODS
from panelcast.operators.model_output import MODEL_SCHEMA, horizon_rows, model_rows, no_rows, spread_by_series
from panelcast.session import ship_package

DEFAULT_ORDER = (5, 1, 2)
Order = tuple[int, int, int]


def parameter_count(order: Order) -> int:
    """Coefficients and variance, and the mean of a series that is not differenced."""
    p, d, q = order
    return p + q + 1 + (d == 0)


def criteria(fit: ArmaFit, order: Order) -> tuple[float, float]:
    """AIC and BIC."""
    k = parameter_count(order)
    return 2 * k - 2 * fit.log_likelihood, k * math.log(len(fit.shocks)) - 2 * fit.log_likelihood


def arma_forecast(z: np.ndarray, e: np.ndarray, phi: np.ndarray, theta: np.ndarray, steps: int) -> np.ndarray:
    """Multi-step forecasts with future shocks set to zero."""
    hist = list(z)
    shocks = list(e)
    out = []
    for _ in range(steps):
        v = sum(phi[i] * hist[-1 - i] for i in range(len(phi)))
        v += sum(theta[j] * shocks[-1 - j] for j in range(len(theta)) if j < len(shocks))
        hist.append(v)
        shocks.append(0.0)
        out.append(v)
    return np.array(out)


def undifference(y: np.ndarray, d: int, w_future: np.ndarray) -> np.ndarray:
    """Integrate forecasts of the ``d``-times differenced series back to levels."""
    levels = [y]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    fut = w_future
    for k in range(d, 0, -1):
        fut = levels[k - 1][-1] + np.cumsum(fut)
    return fut


def fit_arima(y: np.ndarray, order: Order = DEFAULT_ORDER) -> tuple[Callable[[int], np.ndarray], list[str], list[float]]:
    """Fit on ``y`` and return a forecaster plus named parameters."""
    p, d, q = order
    w = np.diff(y, n=d)
    # An order without coefficients only needs one value, for its variance.
    if len(w) <= (parameter_count(order) if p + q else 0):
        raise ValueError("series too short for the order")
    fit = fit_arma(w, p, q, d == 0)
    parameters = {f"ar.L{i}": v for i, v in enumerate(fit.ar, 1)} | {f"ma.L{j}": v for j, v in enumerate(fit.ma, 1)}
    if d == 0:
        parameters["const"] = fit.mean
    aic, bic = criteria(fit, order)
    parameters |= {"sigma2": fit.sigma2, "loglik": fit.log_likelihood, "aic": aic, "bic": bic}

    def forecast(steps: int) -> np.ndarray:
        return undifference(y, d, arma_forecast(w - fit.mean, fit.shocks, fit.ar, fit.ma, steps) + fit.mean)

    return forecast, list(parameters), list(parameters.values())


def order_label(order) -> str:
    """Name of an order in results, such as ``ARIMA(5, 1, 2)``."""
    return "ARIMA({}, {}, {})".format(*order)


def arima_series_rows(ticker: str, pdf: pd.DataFrame, order=DEFAULT_ORDER, periods: int = DEFAULT_PERIODS) -> pd.DataFrame:
    """Holdout and future forecasts plus parameters of one series from its
    training rows (``t``, ``adj_close``, ``n``, ``split``); no rows when the
    fit fails or diverges."""
    pdf = pdf.sort_values("t")
    split, n = int(pdf["split"].iloc[0]), int(pdf["n"].iloc[0])
    y = pdf["adj_close"].to_numpy(dtype="float64")
    if len(y) < 2 or n <= split:
        return no_rows()
    try:
        forecast, names, values = fit_arima(y, tuple(order))
        path = forecast(n - split + periods)
    except (ValueError, np.linalg.LinAlgError, FloatingPointError):
        return no_rows()
    if not np.all(np.isfinite(path)):
        return no_rows()
    return pd.concat(
        [horizon_rows(ticker, split, n, path), model_rows(ticker, "param", None, names, values)], ignore_index=True
    )


def arima_forecasts(train: DataFrame, order=DEFAULT_ORDER, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Holdout and future forecasts plus parameters of ARIMA ``order`` for
    every series with at least two training rows and one test row."""
    if min(order) < 0:
        raise ValueError("order must be non-negative")

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return arima_series_rows(key[0], pdf, order, periods)

    ship_package(train.sparkSession)
    return spread_by_series(train).groupBy("ticker").applyInPandas(run, MODEL_SCHEMA)


FIT_SCHEMA = (
    "ticker string, n_obs long, ar array<double>, ma array<double>, mean double, sigma2 double, "
    "log_likelihood double, aic double, bic double"
)


def arima_fits(train: DataFrame, order: Order = DEFAULT_ORDER) -> DataFrame:
    """Parameters and exact log likelihood, AIC and BIC of one order for every series.

    ``train`` holds training rows with ticker, t and adj_close.  A series has
    no row if its differences are no more than the parameters, are not all
    finite or are all equal.
    """
    if min(order) < 0:
        raise ValueError("order must be non-negative")
    columns = [part.split()[0] for part in FIT_SCHEMA.split(", ")]

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        p, d, q = order
        x = np.diff(pdf.sort_values("t")["adj_close"].to_numpy("float64"), n=d)
        if len(x) <= parameter_count(order) or not np.all(np.isfinite(x)) or np.all(x == x[0]):
            return pd.DataFrame(columns=columns)
        fit = fit_arma(x, p, q, d == 0)
        row = (key[0], len(x), fit.ar, fit.ma, fit.mean, fit.sigma2, fit.log_likelihood, *criteria(fit, order))
        return pd.DataFrame([row], columns=columns)

    ship_package(train.sparkSession)
    return spread_by_series(train).groupBy("ticker").applyInPandas(run, FIT_SCHEMA)
