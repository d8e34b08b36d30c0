"""Exact Gaussian likelihood of an ARMA model, and the fit that maximizes it.

The shocks of a series are a linear function of what came before its first
value: the earlier values and shocks, which are unknown but have a known joint
normal distribution.  Integrating over them gives the exact likelihood from a
few filtered columns and one small linear system, so no step runs over time in
Python but a short one for the impulse response of the moving average.
Mean and variance have closed forms; only the coefficients are searched for.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NEGLIGIBLE = 1e-18
# Keeps roots off the unit circle, where a series has no variance.
LARGEST_PARTIAL = 1.0 - 1e-6


@dataclass(frozen=True)
class ArmaFit:
    """Parameters of a fit, its log likelihood, and the expected shock at each value of the series."""

    ar: np.ndarray
    ma: np.ndarray
    mean: float
    sigma2: float
    log_likelihood: float
    shocks: np.ndarray


def _impulse(ma: np.ndarray, n: int) -> np.ndarray:
    """Response of the shocks to one unit: the first n terms of 1 / (1 + ma_1 z + ma_2 z^2 + ...).

    The terms of a whole block follow from the last ones before it, by one small matrix.
    """
    q = len(ma)
    out = np.zeros(n + q)
    out[q] = 1.0
    if q:
        size = math.isqrt(n) + 1
        block = np.vstack([np.eye(q), np.zeros((size, q))])
        for t in range(q, size + q):
            block[t] = -ma[::-1] @ block[t - q : t]
        for t in range(q + 1, n + q, size):
            last = out[t - q : t]
            if np.abs(last).max() < NEGLIGIBLE:
                break
            out[t : t + size] = (block[q:] @ last)[: n + q - t]
    return out[q:]


def _filtered(columns: np.ndarray, response: np.ndarray, size: int | None = None) -> np.ndarray:
    """Each column convolved with a response, cut to its own length.

    ``size`` is that of the transform, by default as short as the response allows.
    """
    if not response[1:].any():
        return columns
    response = np.trim_zeros(response, "b")
    size = size or 1 << (len(columns) + len(response) - 2).bit_length()
    spectrum = np.fft.rfft(columns, size, axis=0) * np.fft.rfft(response, size)[:, None]
    return np.fft.irfft(spectrum, size, axis=0)[: len(columns)]


def _past_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Covariance of the last p values and q shocks before the series, newest first, in units of the shock variance.

    Coefficients run along the last axis; there may be several sets of them.
    """
    sets, p, q = ar.shape[:-1], ar.shape[-1], ma.shape[-1]
    theta = np.concatenate([np.ones((*sets, 1)), ma], axis=-1)
    psi = theta.copy()
    for j in range(1, q + 1):
        k = min(p, j)
        psi[..., j] += (ar[..., :k] * psi[..., j - k : j][..., ::-1]).sum(axis=-1)
    cov = np.zeros((*sets, p + q, p + q))
    cov[..., np.arange(p + q), np.arange(p + q)] = 1.0
    if p:
        system, right = np.zeros((*sets, p + 1, p + 1)), np.zeros((*sets, p + 1, 1))
        system[..., np.arange(p + 1), np.arange(p + 1)] = 1.0
        for k in range(min(p, q) + 1):
            right[..., k, 0] = (theta[..., k:] * psi[..., : q + 1 - k]).sum(axis=-1)
        for i in range(p):
            k = np.arange(p + 1)
            system[..., k, np.abs(k - 1 - i)] -= ar[..., i, None]
        gamma = np.linalg.solve(system, right)[..., 0]
        cov[..., :p, :p] = gamma[..., np.abs(np.subtract.outer(np.arange(p), np.arange(p)))]
        for i in range(min(p, q)):
            cov[..., i, p + i :] = cov[..., p + i :, i] = psi[..., : q - i]
    return cov


def _starts(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """What each earlier value and shock adds to the first shocks, before these act on later ones."""
    p, q = ar.shape[-1], ma.shape[-1]
    start = np.zeros((*ar.shape[:-1], max(p, q), p + q))
    for i in range(p):
        start[..., : p - i, i] = -ar[..., i:]
    for j in range(q):
        start[..., : q - j, p + j] = -ma[..., j:]
    return start


def exact_fit(x: np.ndarray, ar: np.ndarray, ma: np.ndarray, with_mean: bool) -> ArmaFit:
    """The best mean (zero unless ``with_mean``) and variance for given coefficients, with the exact log likelihood.

    The model is x_t - mean = sum ar_i (x_(t-i) - mean) + e_t + sum ma_j e_(t-j).
    """
    n, p, q = len(x), len(ar), len(ma)
    columns = np.column_stack([x, np.ones(n)]) if with_mean else x[:, None]
    direct = columns.copy()
    for i in range(min(p, n - 1)):
        direct[i + 1 :] -= ar[i] * columns[: n - 1 - i]
    response = _impulse(ma, n)
    # One size for all coefficients, so that its rounding does not disturb the slope of the likelihood.
    shocks = _filtered(direct, response, 1 << (2 * n - 1).bit_length())
    past, log_det, correction = np.zeros((n, p + q)), 0.0, np.zeros((p + q, shocks.shape[1]))
    if p + q:
        start = _starts(ar, ma)
        reach = np.r_[np.zeros(len(start) - 1), response]
        past = np.lib.stride_tricks.sliding_window_view(reach, len(start)) @ start[::-1]
        cov = _past_covariance(ar, ma)
        system = np.eye(p + q) + cov @ (past.T @ past)
        sign, log_det = np.linalg.slogdet(system)
        if sign <= 0:
            raise np.linalg.LinAlgError("covariance is not positive")
        correction = np.linalg.solve(system, cov @ (past.T @ shocks))
    cross = shocks.T @ shocks - (past.T @ shocks).T @ correction
    mean = float(cross[0, 1] / cross[1, 1]) if with_mean else 0.0
    blend = np.array([1.0, -mean])[: len(cross)]
    sigma2 = max(float(blend @ cross @ blend) / n, 0.0)
    log_likelihood = -0.5 * (n * (math.log(2 * math.pi * max(sigma2, 1e-300)) + 1) + log_det)
    return ArmaFit(ar, ma, mean, sigma2, log_likelihood, (shocks - past @ correction) @ blend)


def _shocks_of(signals: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Undo the moving average of each set of coefficients (sets × q) in its signals (sets × signals × time).

    Time is cut into blocks.  One matrix undoes it within all blocks, and what
    the last shocks of a block add to the next one follows from block to block.
    """
    sets, count, n = signals.shape
    q = ma.shape[1]
    if not q:
        return signals
    size = max(math.isqrt(n) + 1, q)
    response = np.zeros((sets, 2 * size - 1))
    response[:, size - 1] = 1.0
    backwards = -ma[:, ::-1]
    for t in range(size, 2 * size - 1):
        k = min(q, t)
        response[:, t] = np.einsum("sk,sk->s", backwards[:, q - k :], response[:, t - k : t])
    within = np.lib.stride_tricks.sliding_window_view(response, size, axis=1)[:, :, ::-1]
    blocks = np.zeros((sets, count, -(-n // size) * size))
    blocks[:, :, :n] = signals
    out = (blocks.reshape(sets, -1, size) @ within.transpose(0, 2, 1)).reshape(sets, count, -1, size)
    carried = (within[:, :, :q] @ _starts(ma[:, :0], ma)).transpose(0, 2, 1)
    # The last shocks of every block, newest first.
    last = np.ascontiguousarray(out[:, :, :, : -q - 1 : -1].transpose(2, 0, 1, 3))
    step = np.ascontiguousarray(carried[:, :, : -q - 1 : -1])
    for before, after in zip(last, last[1:]):
        after += before @ step
    out[:, :, 1:] += last[:-1].transpose(1, 2, 0, 3) @ carried[:, None]
    return out.reshape(sets, count, -1)[:, :, :n]


def likelihoods(x: np.ndarray, ar: np.ndarray, ma: np.ndarray, with_mean: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood, variance and shocks of :func:`exact_fit` for several sets of coefficients (sets × p, sets × q) at once."""
    (sets, p), q, n = ar.shape, ma.shape[1], len(x)
    columns = np.stack([x, np.ones(n)]) if with_mean else x[None, :]
    lagged = np.zeros((p + 1, *columns.shape))
    for i in range(min(p + 1, n)):
        lagged[i, :, i:] = columns[:, : n - i]
    signals = np.zeros((sets, len(columns) + 1, n))
    signals[:, :-1] = (np.c_[np.ones(sets), -ar] @ lagged.reshape(p + 1, -1)).reshape(sets, -1, n)
    signals[:, -1, 0] = 1.0
    found = _shocks_of(signals, ma)
    shocks, response = found[:, :-1], found[:, -1]
    start = _starts(ar, ma)
    reach = np.zeros((sets, max(p, q), n))
    for i in range(min(max(p, q), n)):
        reach[:, i, i:] = response[:, : n - i]
    turned = start.transpose(0, 2, 1)
    past_shocks = turned @ (reach @ shocks.transpose(0, 2, 1))
    cov = _past_covariance(ar, ma)
    system = np.eye(p + q) + cov @ (turned @ (reach @ reach.transpose(0, 2, 1)) @ start)
    sign, log_det = np.linalg.slogdet(system)
    correction = np.linalg.solve(system, cov @ past_shocks)
    cross = shocks @ shocks.transpose(0, 2, 1) - past_shocks.transpose(0, 2, 1) @ correction
    blend = np.ones((sets, len(columns), 1))
    if with_mean:
        blend[:, 1, 0] = -cross[:, 0, 1] / cross[:, 1, 1]
    sigma2 = np.maximum((blend.transpose(0, 2, 1) @ cross @ blend)[:, 0, 0] / n, 0.0)
    log_likelihood = -0.5 * (n * (np.log(2 * math.pi * np.maximum(sigma2, 1e-300)) + 1) + log_det)
    known = (blend.transpose(0, 2, 1) @ shocks - (start @ correction @ blend).transpose(0, 2, 1) @ reach)[:, 0]
    return np.where(sign > 0, log_likelihood, -np.inf), sigma2, known


def stable_coefficients(free: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary autoregression from any real numbers, by way of partial autocorrelations.

    They run along the last axis; there may be several sets of them.
    """
    out = free[..., :0]
    partials = LARGEST_PARTIAL * np.tanh(free)
    for i in range(free.shape[-1]):
        partial = partials[..., i : i + 1]
        out = np.concatenate([out - partial * out[..., ::-1], partial], axis=-1)
    return out


def free_parameters(coefficients: np.ndarray) -> np.ndarray:
    """The inverse of :func:`stable_coefficients`; coefficients beyond its range are drawn to its edge."""
    rest, free = np.asarray(coefficients, float), []
    while len(rest):
        partial = float(np.clip(rest[-1], -0.98, 0.98))
        free.append(math.atanh(partial))
        rest = (rest[:-1] + partial * rest[-2::-1]) / (1 - partial**2) if len(rest) > 1 else rest[:0]
    return np.array(free[::-1])


def most_likely(
    fits: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]], start: np.ndarray, steps: int = 50
) -> tuple[float, np.ndarray]:
    """Climb from ``start`` to locally highest likelihood, and return that and where it is; never ends below its start.

    ``fits`` gives log likelihood, variance and shocks at several points at
    once.  The slope comes from differences of the likelihood.  The change of
    the shocks gives the curvature, so that few steps suffice (damped scoring).
    """
    at, damping = start, 1e-3
    best, sigma2, shocks = (found[0] for found in fits(at[None, :]))
    for _ in range(steps if len(start) else 0):
        width = 1e-6 * np.maximum(1.0, np.abs(at))
        near, _, near_shocks = fits(at + np.diag(width))
        slope = (near - best) / width
        if not np.all(np.isfinite(slope)):
            break
        turn = (near_shocks - shocks) / width[:, None] / math.sqrt(max(sigma2, 1e-300))
        curvature = turn @ turn.T + 1e-9 * np.eye(len(at))
        gain = 0.0
        while gain <= 0.0 and damping < 1e8:
            move = np.clip(np.linalg.solve(curvature + damping * np.diag(np.diag(curvature)), slope), -1.0, 1.0)
            new = [found[0] for found in fits((at + move)[None, :])]
            gain = new[0] - best
            damping *= 0.1 if gain > 0.0 else 8.0
        if gain > 0.0:
            at, (best, sigma2, shocks), damping = at + move, new, max(damping, 1e-9)
        if gain < 1e-5:
            break
    return best, at


def _start(x: np.ndarray, p: int, q: int) -> np.ndarray:
    """First guess: a long autoregression gives shocks, and one regression on earlier values and shocks the coefficients."""

    def lagged(series: np.ndarray, lags: int, first: int) -> np.ndarray:
        return np.column_stack([series[first - k : len(series) - k] for k in range(1, lags + 1)] or [np.empty((len(series) - first, 0))])

    long = min(max(p + q + 5, 10), len(x) // 4) if q else 0
    shocks = np.zeros(len(x))
    if long:
        past = lagged(x, long, long)
        shocks[long:] = x[long:] - past @ np.linalg.lstsq(past, x[long:], rcond=None)[0]
    first = long + max(p, q)
    found = np.linalg.lstsq(np.column_stack([lagged(x, p, first), lagged(shocks, q, first)]), x[first:], rcond=None)[0]
    return np.r_[free_parameters(found[:p]), free_parameters(-found[p:])]


def fit_arma(x: np.ndarray, p: int, q: int, with_mean: bool) -> ArmaFit:
    """Fit a stationary, invertible ARMA(p, q) by exact maximum likelihood.

    The search starts from a regression and from independent values, so the
    result is never less likely than the latter.  If nothing is left to
    explain, because all values are zero or equal the mean, coefficients are zero.
    """

    independent = np.zeros(p + q)

    def coefficients(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return stable_coefficients(free[..., :p]), -stable_coefficients(free[..., p:])

    def fits(free: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        try:
            return likelihoods(x, *coefficients(free), with_mean)
        except np.linalg.LinAlgError:
            return np.full(len(free), -np.inf), np.ones(len(free)), np.zeros((len(free), len(x)))

    centred = x - x.mean() if with_mean else x
    if p + q == 0 or np.abs(centred).max() <= 1e-12 * np.abs(x).max():
        return exact_fit(x, *coefficients(independent), with_mean)
    starts = [independent]
    if len(x) > 4 * (p + q) + 4:
        starts.append(_start(centred, p, q))
    _, best = max((most_likely(fits, start) for start in starts), key=lambda found: found[0])
    return exact_fit(x, *coefficients(best), with_mean)
