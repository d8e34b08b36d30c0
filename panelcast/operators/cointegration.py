"""Pairs of series whose prices keep returning to a fixed relation.

Two series can be highly correlated in level and still drift apart.  Here each
pair's log prices are regressed on each other, and the residuals are tested
for a pull back to zero (the two-step test of Engle and Granger).  Pairs are
computed in blocks of series, as correlations are: each group lays its series
out by day, and both regressions of every pair follow from sums over its shared
days, which are matrix products.  Only a pair whose sums would lose too many
digits is regressed day by day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.correlation import (
    PAIR_SCHEMA,
    block_count,
    matrices,
    packed_series,
    pair_moments,
    to_block_pairs,
)
from panelcast.session import ship_package

MIN_SHARED_DATES = 252
# Usual 5 % bound of the test for two series with a constant.
CRITICAL_VALUE = -3.34
LEAST_UNEXPLAINED = 1e-12
# Below this share of the squares they are taken from, sums of changes or deviations are taken again day by day.
DOUBTFUL = 1e-5
PAIRS_AT_ONCE = 256

COINTEGRATION_SCHEMA = T.StructType(
    [*PAIR_SCHEMA.fields[:3], *(T.StructField(name, T.DoubleType()) for name in ("hedge_ratio", "t_stat", "half_life"))]
)


def pull_to_relation(y: np.ndarray, x: np.ndarray, shared: np.ndarray) -> dict[str, np.ndarray]:
    """Regress each column of ``y`` on that of ``x`` over its shared days, and each change of the residual on its last value.

    All are matrices by day and pair.  Returns per pair the number of days,
    the slope, the t statistic of the second regression and its coefficient;
    the last three are NaN where a series is flat or explained entirely.
    """
    n = shared.sum(axis=0)
    dy, dx = (np.where(shared, v - np.where(shared, v, 0.0).sum(axis=0) / np.maximum(n, 1), 0.0) for v in (y, x))
    syy, sxx = (dy * dy).sum(axis=0), (dx * dx).sum(axis=0)
    flat = [np.where(shared, v, np.inf).min(axis=0) == np.where(shared, v, -np.inf).max(axis=0) for v in (y, x)]
    slope = (dx * dy).sum(axis=0) / sxx
    residual = np.where(shared, dy - slope * dx, np.nan)
    # The value on the last shared day: days without one of the prices are skipped, not counted as a change.
    last_shared = np.maximum.accumulate(np.where(shared, np.arange(len(shared))[:, None], -1), axis=0)
    before = np.vstack([np.full((1, shared.shape[1]), -1), last_shared[:-1]])
    pairs = shared & (before >= 0)
    earlier = np.where(pairs, np.take_along_axis(residual, np.maximum(before, 0), axis=0), 0.0)
    change = np.where(pairs, residual - earlier, 0.0)
    squares = (earlier * earlier).sum(axis=0)
    pull = (earlier * change).sum(axis=0) / squares
    error = ((change - pull * earlier) ** 2).sum(axis=0)
    t_stat = pull / np.sqrt(error / (n - 2) / squares)
    usable = ~flat[0] & ~flat[1] & (np.nansum(residual**2, axis=0) > LEAST_UNEXPLAINED * syy)
    return {"n_obs": n} | {k: np.where(usable, v, np.nan) for k, v in (("hedge_ratio", slope), ("t_stat", t_stat), ("pull", pull))}


def _step_sums(xa: np.ndarray, ma: np.ndarray, xb: np.ndarray, mb: np.ndarray) -> dict[str, np.ndarray]:
    """Per pair: products of each shared day's values with those of the shared day before, and the first and last values.

    ``ab`` is a's value times b's earlier one.  Neighbouring days are matrix
    products; steps over days that one of the two lacks are added one by one.
    """
    sums = {
        "aa": (xa[1:] * xa[:-1]).T @ (mb[1:] * mb[:-1]),
        "bb": (ma[1:] * ma[:-1]).T @ (xb[1:] * xb[:-1]),
        "ab": (xa[1:] * ma[:-1]).T @ (xb[:-1] * mb[1:]),
        "ba": (xa[:-1] * ma[1:]).T @ (xb[1:] * mb[:-1]),
    }
    ends = {name: np.zeros(sums["aa"].shape) for name in ("first_a", "first_b", "last_a", "last_b")}
    # One row per series of b, each after an empty day, so that no run of shared days crosses rows.
    has_a, has_b = (np.vstack([np.zeros((1, m.shape[1]), bool), m > 0]).T.copy() for m in (ma, mb))
    width = has_b.shape[1]
    for i, days in enumerate(has_a):
        shared = (has_b & days).ravel()
        edges = np.flatnonzero(shared[1:] != shared[:-1]) + 1
        if len(edges) % 2:
            edges = np.append(edges, len(shared))
        if len(edges) == 0:
            continue
        row, start = np.divmod(edges[::2], width)
        start, stop = start - 1, (edges[1::2] - 1) % width - 1
        new = np.append(True, row[1:] != row[:-1])
        old = np.append(new[1:], True)
        for name, day, at in (("first", start[new], row[new]), ("last", stop[old], row[old])):
            ends[f"{name}_a"][i, at], ends[f"{name}_b"][i, at] = xa[day, i], xb[day, at]
        at, now, before = row[~new], start[~new], stop[~old]
        a_now, a_before, b_now, b_before = xa[now, i], xa[before, i], xb[now, at], xb[before, at]
        for name, step in (("aa", a_now * a_before), ("bb", b_now * b_before), ("ab", a_now * b_before), ("ba", b_now * a_before)):
            sums[name][i] += np.bincount(at, step, minlength=len(has_b))
    return sums | ends


def pulls_of_block(xa: np.ndarray, ma: np.ndarray, xb: np.ndarray, mb: np.ndarray, a_first: np.ndarray) -> dict[str, np.ndarray]:
    """The results of :func:`pull_to_relation` for every series of ``a`` with every one of ``b``.

    ``a_first`` says for which pairs a's series is regressed on b's; for the
    others it is the other way round.  ``doubtful`` marks the pairs whose
    figures are not exact enough.
    """
    ca, cb = (x - m * (x.sum(axis=0) / np.maximum(m.sum(axis=0), 1)) for x, m in ((xa, ma), (xb, mb)))
    s = pair_moments(ca, ma, cb, mb) | _step_sums(ca, ma, cb, mb)

    def ordered(of_a: str, of_b: str) -> tuple[np.ndarray, np.ndarray]:
        return np.where(a_first, s[of_a], s[of_b]), np.where(a_first, s[of_b], s[of_a])

    n = s["n"]
    (sum_y, sum_x), (yy, xx), (step_yy, step_xx) = ordered("sum_a", "sum_b"), ordered("sum_aa", "sum_bb"), ordered("aa", "bb")
    (first_y, first_x), (last_y, last_x) = ordered("first_a", "first_b"), ordered("last_a", "last_b")
    syy, sxx, sxy = yy - sum_y**2 / n, xx - sum_x**2 / n, s["sum_ab"] - sum_y * sum_x / n
    slope = sxy / sxx
    intercept = (sum_y - slope * sum_x) / n
    first, last = first_y - slope * first_x, last_y - slope * last_x
    products = step_yy - slope * (s["ab"] + s["ba"]) + slope**2 * step_xx
    products -= intercept * (2 * n * intercept - first - last) - (n - 1) * intercept**2
    residual = syy - slope * sxy
    squares = residual - (last - intercept) ** 2
    changes = residual - (first - intercept) ** 2 - 2 * products + squares
    pull = (products - squares) / squares
    error = changes - pull**2 * squares
    t_stat = pull / np.sqrt(error / (n - 2) / squares)
    scale = yy + slope**2 * xx
    sound = (syy > DOUBTFUL * yy) & (sxx > DOUBTFUL * xx) & (np.minimum(np.minimum(error, squares), residual) > DOUBTFUL * scale)
    doubtful = ~(sound & (np.abs(t_stat - CRITICAL_VALUE) > 1e-6))
    return {"n_obs": n, "hedge_ratio": slope, "t_stat": t_stat, "pull": pull, "doubtful": doubtful}


def _block_pairs(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    a = pdf[pdf["side"] == 0]
    b = a if key[0] == key[1] else pdf[pdf["side"] == 1]
    if a.empty or b.empty:
        return pd.DataFrame(columns=COINTEGRATION_SCHEMA.names)
    days = np.unique(np.concatenate([*a["days"], *b["days"]]))
    (xa, ma), (xb, mb) = (matrices(side, "price", days) for side in (a, b))
    names_a, names_b = a["ticker"].to_numpy(), b["ticker"].to_numpy()
    a_first = names_a[:, None] < names_b
    with np.errstate(all="ignore"):
        fit = pulls_of_block(xa, ma, xb, mb, a_first)
        wanted = (fit["n_obs"] >= MIN_SHARED_DATES) & (a_first if key[0] == key[1] else names_a[:, None] != names_b)
        rows, columns = np.nonzero(wanted & fit.pop("doubtful"))
        for lo in range(0, len(rows), PAIRS_AT_ONCE):
            i, j = rows[lo : lo + PAIRS_AT_ONCE], columns[lo : lo + PAIRS_AT_ONCE]
            y, x = np.where(a_first[i, j], xa[:, i], xb[:, j]), np.where(a_first[i, j], xb[:, j], xa[:, i])
            for name, values in pull_to_relation(y, x, (ma[:, i] > 0) & (mb[:, j] > 0)).items():
                fit[name][i, j] = values
        i, j = np.nonzero(wanted & (fit["t_stat"] < CRITICAL_VALUE))
        found = pd.DataFrame({name: values[i, j] for name, values in fit.items()})
        half_life = np.where(found["pull"] > -1, -np.log(2) / np.log1p(found["pull"]), np.nan)
    names = {
        "ticker_a": np.where(a_first[i, j], names_a[i], names_b[j]),
        "ticker_b": np.where(a_first[i, j], names_b[j], names_a[i]),
        "n_obs": found["n_obs"].astype("int64"),
        "half_life": half_life,
    }
    return found.assign(**names)[COINTEGRATION_SCHEMA.names]


def cointegrated_pairs(cells: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Pairs ``ticker_a < ticker_b`` with at least 252 shared dates whose residuals pull back to zero.

    ``hedge_ratio`` is the slope of a's log price on b's, ``t_stat`` the test
    statistic and ``half_life`` the shared dates in which half of a deviation
    is gone (NULL if the pull overshoots).  Prices must be finite and positive;
    others are left out.  A pair with a flat series or an exact relation has no row.
    """
    usable = cells.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    logs = usable.select("ticker", "date", F.ln("price").alias("price"))
    ship_package(cells.sparkSession)
    series = to_block_pairs(packed_series(logs, "price"), n_blocks or block_count(logs))
    return series.groupBy("lo", "hi").applyInPandas(_block_pairs, COINTEGRATION_SCHEMA)
