import datetime as dt

import numpy as np
import pytest
from pyspark.sql import types as T

from panelcast.operators import cointegration


def ragged_cells(spark):
    prices = {
        "A": [10, 11, 13, 12, 14],
        "B": [20, 22, 26, 24, None],
        "C": [30, None, 27, 29, None],
        "K": [5, 5, 5, 5, None],
        "Z": [None, None, None, None, 3],
    }
    rows = [
        (t, dt.date(2024, 1, 1 + d), float(p), 1)
        for t, ps in prices.items()
        for d, p in enumerate(ps)
        if p is not None
    ]
    return spark.createDataFrame(rows, "ticker string, date date, price double, n_rows bigint")


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_cointegration_finds_the_pair_that_returns(spark, n_blocks):
    random = np.random.default_rng(7)
    walk = np.cumsum(random.normal(0, 0.01, (600, 3)), axis=0)
    gap = np.zeros(600)
    for i in range(1, 600):
        gap[i] = 0.9 * gap[i - 1] + random.normal(0, 0.001)
    logs = {"W1": walk[:, 0], "W2": walk[:, 1], "TIED": 1 + 0.5 * walk[:, 0] + gap, "COPY": 2 * walk[:, 0], "FLAT": 0 * gap, "NEW": walk[:200, 2]}
    start = dt.date(2020, 1, 1)
    rows = [(t, start + dt.timedelta(i), float(np.exp(v)), 1) for t, x in logs.items() for i, v in enumerate(x) if i % 7 or t == "W1"]
    cells = spark.createDataFrame([*rows, ("W2", start, -1.0, 1)], "ticker string, date date, price double, n_rows bigint")
    found = {(r["ticker_a"], r["ticker_b"]): r for r in cointegration.cointegrated_pairs(cells, n_blocks).collect()}
    assert set(found) == {("TIED", "W1"), ("COPY", "TIED")}
    tied = found["TIED", "W1"]
    assert tied["n_obs"] == 514 and tied["hedge_ratio"] == pytest.approx(0.5, abs=0.1) and 3 < tied["half_life"] < 12


def test_cointegration_from_sums_equals_day_by_day_regressions():
    random = np.random.default_rng(11)
    x = np.cumsum(random.normal(0, 0.01, (400, 9)), axis=0) + 3
    mask = (random.random(x.shape) > 0.1).astype(float)
    mask[:90, 0] = mask[300:, 5] = 0
    x *= mask
    a, b = slice(0, 4), slice(4, 9)
    a_first = random.random((4, 5)) > 0.5
    found = cointegration.pulls_of_block(x[:, a], mask[:, a], x[:, b], mask[:, b], a_first)
    assert not found["doubtful"].any()
    for i, j in np.ndindex(4, 5):
        y, z = (i, 4 + j) if a_first[i, j] else (4 + j, i)
        want = cointegration.pull_to_relation(x[:, [y]], x[:, [z]], (mask[:, [y]] > 0) & (mask[:, [z]] > 0))
        for name, value in want.items():
            assert found[name][i, j] == pytest.approx(value[0], rel=1e-9)
