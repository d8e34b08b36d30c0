"""Exact ARMA likelihood against a dense normal density, and the fits that rest on it."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelcast.operators import arma
from panelcast.operators.arma import exact_fit, fit_arma, free_parameters, stable_coefficients


def simulated(ar: list[float], ma: list[float], n: int, seed: int) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n + 300)
    x = np.zeros(n + 300)
    for t in range(5, n + 300):
        x[t] = shocks[t] + sum(a * x[t - i] for i, a in enumerate(ar, 1)) + sum(m * shocks[t - j] for j, m in enumerate(ma, 1))
    return x[300:]


def dense_log_density(x: np.ndarray, ar, ma, mean: float, sigma2: float) -> float:
    """Joint normal log density from the full covariance matrix."""
    theta, psi = [1.0, *ma], np.zeros(3000)
    for j in range(len(psi)):
        psi[j] = (theta[j] if j < len(theta) else 0.0) + sum(a * psi[j - i] for i, a in enumerate(ar, 1) if j >= i)
    gamma = np.array([psi[: len(psi) - k] @ psi[k:] for k in range(len(x))]) * sigma2
    cov = gamma[np.abs(np.subtract.outer(np.arange(len(x)), np.arange(len(x))))]
    z = x - mean
    return -0.5 * (len(x) * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1] + z @ np.linalg.solve(cov, z))


@pytest.mark.parametrize("p, q, with_mean", [(0, 0, True), (1, 0, True), (0, 1, False), (0, 2, True), (2, 1, False), (5, 2, True)])
def test_likelihood_equals_the_dense_normal_density(p, q, with_mean):
    x = simulated([0.5], [0.4], 120, 1) + 3 * with_mean
    fit = exact_fit(x, np.array([0.5, -0.3, 0.1, 0.05, 0.02][:p]), np.array([0.4, 0.2][:q]), with_mean)
    best = dense_log_density(x, fit.ar, fit.ma, fit.mean, fit.sigma2)
    assert fit.log_likelihood == pytest.approx(best, abs=1e-6)
    assert dense_log_density(x, fit.ar, fit.ma, fit.mean, 1.01 * fit.sigma2) < best
    if with_mean:
        assert max(dense_log_density(x, fit.ar, fit.ma, fit.mean + d, fit.sigma2) for d in (-0.01, 0.01)) < best


@pytest.mark.parametrize("p, q, with_mean", [(1, 0, True), (0, 2, False), (2, 1, True), (5, 2, False), (1, 3, True)])
def test_likelihoods_of_several_sets_equal_single_ones(p, q, with_mean):
    rng = np.random.default_rng(6)
    x = simulated([0.5], [0.4], 150, 7) + 3 * with_mean
    ar, ma = rng.normal(scale=0.1, size=(3, p)), rng.normal(scale=0.2, size=(3, q))
    for a, m, log_likelihood, sigma2, shocks in zip(ar, ma, *arma.likelihoods(x, ar, ma, with_mean)):
        fit = exact_fit(x, a, m, with_mean)
        assert (log_likelihood, sigma2) == pytest.approx((fit.log_likelihood, fit.sigma2))
        assert shocks == pytest.approx(fit.shocks)


def test_a_search_filters_its_neighbouring_coefficients_together(monkeypatch):
    single, calls = arma.exact_fit, []
    monkeypatch.setattr(arma, "exact_fit", lambda *args: calls.append(1) or single(*args))
    fit_arma(simulated([0.6], [0.3], 400, 8), 2, 1, False)
    assert len(calls) == 1


def test_coefficients_follow_from_free_parameters():
    free = np.array([0.3, -0.8, 0.1])
    assert free_parameters(stable_coefficients(free)) == pytest.approx(free, abs=1e-4)


def test_fit_reaches_the_highest_likelihood_of_a_fine_grid():
    x = simulated([0.6], [], 1600, 2)
    grid = max(exact_fit(x, np.array([a]), np.zeros(0), False).log_likelihood for a in np.arange(0.5, 0.7, 0.0005))
    assert fit_arma(x, 1, 0, False).log_likelihood >= grid - 1e-4
    x = simulated([], [0.5], 400, 3)
    grid = max(exact_fit(x, np.zeros(0), np.array([m]), False).log_likelihood for m in np.arange(0.3, 0.7, 0.001))
    assert fit_arma(x, 0, 1, False).log_likelihood >= grid - 1e-4


def test_a_short_response_needs_a_short_transform(monkeypatch):
    transform, sizes = np.fft.rfft, []
    monkeypatch.setattr(np.fft, "rfft", lambda a, n, axis=-1: sizes.append(n) or transform(a, n, axis=axis))
    x = np.random.default_rng(2).normal(size=(2000, 1))
    filtered = arma._filtered(x, arma._impulse(np.array([0.3]), 2000))
    assert filtered[1:, 0] == pytest.approx(x[1:, 0] - 0.3 * filtered[:-1, 0])
    assert max(sizes) == 2048
