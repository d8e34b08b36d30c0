"""Additive-trend exponential smoothing with estimated weights and start.

For fixed weights the one-step errors are linear in the initial level and
trend, so those have a closed-form least-squares solution.  The weights are
searched on a grid with ``0 <= beta <= alpha <= 1`` that narrows around the
best point over a few rounds; the whole grid is followed at once, in blocks of
time steps.  Each series is one group of an ``applyInPandas`` over
its training rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.operators.forecast import DEFAULT_PERIODS
from panelcast.operators.model_output import MODEL_SCHEMA, spread_by_series, horizon_rows, model_rows, no_rows
from panelcast.session import ship_package

GRID_POINTS = 21
GRID_ROUNDS = 4
BLOCK_STEPS = 64


def _grid_sse(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    """For each (alpha, beta): best initial level and trend and their SSE.

    The recursion is linear, so it runs over one block of steps without data,
    from a unit level and from a unit trend.  What each price of a block adds
    to later predictions, and what the state before the block adds, follows
    from that by products.
    """
    size, g = min(BLOCK_STEPS, len(y)), len(alpha)
    # After each step: level and trend (second axis) of both unit starts (third).
    state = np.empty((size + 1, 2, 2, g))
    state[0] = np.eye(2)[:, :, None]
    for (level, trend), (new_level, new_trend) in zip(state, state[1:]):
        np.multiply(1.0 - alpha, level + trend, out=new_level)
        np.add(beta * (new_level - level), (1.0 - beta) * trend, out=new_trend)
    pred = state[:size].sum(axis=1)
    # A price moves the level by alpha and the trend by alpha * beta.
    moved = alpha * (state[:size, :, 0] + beta * state[:size, :, 1])
    seen_later = moved.sum(axis=1)[::-1]
    carried = moved[::-1].reshape(size, -1)
    units, data = state[0].copy(), np.zeros((2, g))
    s11, s12, s22, s1r, s2r, srr = np.zeros((6, g))
    for start in range(0, len(y), size):
        block = y[start : start + size]
        steps = len(block)
        from_level, from_trend = pred[:steps, 0], pred[:steps, 1]
        if start == 0 or steps < size:
            ll, lt, tt = (np.einsum("sg,sg->g", u, v) for u, v in ((from_level, from_level), (from_level, from_trend), (from_trend, from_trend)))
        earlier = np.lib.stride_tricks.sliding_window_view(np.r_[np.zeros(size), block], size)[:steps]
        r = block[:, None] - earlier @ seen_later
        r -= from_level * data[0]
        r -= from_trend * data[1]
        lr, tr = np.einsum("sg,sg->g", from_level, r), np.einsum("sg,sg->g", from_trend, r)
        (l1, l2), (t1, t2) = units
        s11 += l1 * l1 * ll + 2 * l1 * t1 * lt + t1 * t1 * tt
        s12 += l1 * l2 * ll + (l1 * t2 + l2 * t1) * lt + t1 * t2 * tt
        s22 += l2 * l2 * ll + 2 * l2 * t2 * lt + t2 * t2 * tt
        s1r += l1 * lr + t1 * tr
        s2r += l2 * lr + t2 * tr
        srr += np.einsum("sg,sg->g", r, r)
        if steps == size:
            data = (block @ carried).reshape(2, g) + state[size, :, 0] * data[0] + state[size, :, 1] * data[1]
            units = state[size, :, 0, None] * units[0] + state[size, :, 1, None] * units[1]
    det = s11 * s22 - s12 * s12
    ok = det > 1e-12 * np.maximum(s11 * s22, 1e-300)
    safe = np.where(ok, det, 1.0)
    level0 = np.where(ok, (s22 * s1r - s12 * s2r) / safe, y[0])
    trend0 = np.where(ok, (s11 * s2r - s12 * s1r) / safe, 0.0)
    sse = srr - 2 * (level0 * s1r + trend0 * s2r) + level0 * level0 * s11 + 2 * level0 * trend0 * s12 + trend0 * trend0 * s22
    return np.maximum(sse, 0.0), level0, trend0


def holt_state(y: np.ndarray, alpha: float, beta: float, level0: float, trend0: float):
    """Final level and trend and the one-step SSE for given parameters."""
    level, trend, sse = float(level0), float(trend0), 0.0
    for yt in y:
        pred = level + trend
        sse += (yt - pred) ** 2
        new_level = alpha * yt + (1 - alpha) * pred
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, sse


def fit_holt(y: np.ndarray, points: int = GRID_POINTS, rounds: int = GRID_ROUNDS):
    """Weights, initial state and SSE minimizing the one-step squared error."""
    a_lo, a_hi, b_lo, b_hi = 0.0, 1.0, 0.0, 1.0
    best = None
    for _ in range(rounds):
        aa, bb = np.meshgrid(np.linspace(a_lo, a_hi, points), np.linspace(b_lo, b_hi, points))
        keep = bb <= aa + 1e-15
        alpha, beta = aa[keep], bb[keep]
        sse, l0, t0 = _grid_sse(y, alpha, beta)
        k = int(np.argmin(sse))
        if best is None or sse[k] <= best[4]:
            best = (float(alpha[k]), float(beta[k]), float(l0[k]), float(t0[k]), float(sse[k]))
        step_a = (a_hi - a_lo) / (points - 1)
        step_b = (b_hi - b_lo) / (points - 1)
        a_lo, a_hi = max(0.0, best[0] - step_a), min(1.0, best[0] + step_a)
        b_lo, b_hi = max(0.0, best[1] - step_b), min(1.0, best[1] + step_b)
    return best


def holt_series_rows(ticker: str, pdf: pd.DataFrame, periods: int = DEFAULT_PERIODS) -> pd.DataFrame:
    """Estimated Holt forecasts and parameters of one series from its
    training rows (``t``, ``adj_close``, ``n``, ``split``)."""
    pdf = pdf.sort_values("t")
    split, n = int(pdf["split"].iloc[0]), int(pdf["n"].iloc[0])
    y = pdf["adj_close"].to_numpy(dtype="float64")
    if len(y) < 2 or n <= split:
        return no_rows()
    alpha, beta, l0, t0, _ = fit_holt(y)
    level, trend, sse = holt_state(y, alpha, beta, l0, t0)
    steps = np.arange(1, n - split + periods + 1)
    params = model_rows(
        ticker,
        "param",
        None,
        ["alpha", "beta", "level0", "trend0", "sse", "level", "trend"],
        [alpha, beta, l0, t0, sse, level, trend],
    )
    return pd.concat([horizon_rows(ticker, split, n, level + steps * trend), params], ignore_index=True)


def holt_estimated(train: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Estimated Holt forecasts and parameters for every series.

    ``train`` holds the training rows with ``n`` and ``split`` (see
    :func:`panelcast.operators.model_output.training_input`).  Series with
    fewer than two training rows or no test row are left out.
    """

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return holt_series_rows(key[0], pdf, periods)

    ship_package(train.sparkSession)
    return spread_by_series(train).groupBy("ticker").applyInPandas(run, MODEL_SCHEMA)
