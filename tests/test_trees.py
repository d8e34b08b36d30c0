"""The NumPy tree learner on its own, checked against brute force."""

import numpy as np
import pytest

from panelcast.operators import trees


def _best_stump(x, y, w):
    """Brute force: the lowest weighted squared error over every feature and
    every mid-point between consecutive distinct values."""
    best = (np.inf, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for lo, hi in zip(values[:-1], values[1:]):
            thr = (lo + hi) / 2
            left = x[:, f] <= thr
            sse = 0.0
            for side in (left, ~left):
                ws = w[side]
                mean = np.sum(ws * y[side]) / np.sum(ws)
                sse += np.sum(ws * (y[side] - mean) ** 2)
            if sse < best[0] - 1e-9:
                best = (sse, f, thr)
    return best


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_stump_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(60, 3)), 1)  # rounding makes tied values
    y = 2.0 * (x[:, 1] > 0.3) + rng.normal(scale=0.1, size=60)
    w = rng.integers(0, 3, 60).astype(float)
    stump = trees.grow_trees(x, y, w[None, :], 1, trees.feature_orders(np.random.default_rng(0), 1, 3))
    sse, f, thr = _best_stump(x[w > 0], y[w > 0], w[w > 0])
    assert stump.feature[0] == f
    assert stump.threshold[0] == pytest.approx(thr)
    pred = stump.predict_each(x)[0]
    assert np.sum(w * (y - pred) ** 2) == pytest.approx(sse)


def test_full_tree_fits_distinct_rows_exactly():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 4))
    y = rng.normal(size=200)
    tree = trees.grow_trees(x, y, np.ones((1, 200)), None, trees.feature_orders(np.random.default_rng(0), 1, 4))
    assert np.allclose(tree.predict_each(x)[0], y)


def test_trees_grown_together_keep_their_own_rows():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, 2))
    y = x[:, 0] * 3 + rng.normal(size=80)
    w = np.zeros((2, 80))
    w[0, :40] = 1.0
    w[1, 40:] = 1.0
    both = trees.grow_trees(x, y, w, None, trees.feature_orders(np.random.default_rng(0), 2, 2))
    pred = both.predict_each(x)
    assert np.allclose(pred[0, :40], y[:40])
    assert np.allclose(pred[1, 40:], y[40:])


def test_merged_sets_predict_like_their_parts():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 3))
    y = rng.normal(size=50)
    a = trees.grow_trees(x, y, np.ones((2, 50)), 3, trees.feature_orders(np.random.default_rng(1), 2, 3))
    b = trees.grow_trees(x, y ** 2, np.ones((1, 50)), None, trees.feature_orders(np.random.default_rng(2), 1, 3))
    merged = trees.TreeSet.merge([a, b])
    q = rng.normal(size=(10, 3))
    assert np.array_equal(merged.predict_each(q), np.concatenate([a.predict_each(q), b.predict_each(q)]))
    assert merged.gain.shape == (3, 3)


def test_batches_change_no_prediction(monkeypatch):
    rng = np.random.default_rng(10)
    walk = np.round(np.cumsum(rng.normal(size=240)) + 40, 2)
    x, y = np.stack([walk[i : 235 + i] for i in range(5)], axis=1), walk[5:]
    together = trees.Forest(n_trees=30).fit(x, y)
    monkeypatch.setattr(trees, "FOREST_BATCH_ENTRIES", 500)
    apart = trees.Forest(n_trees=30).fit(x, y)
    q = x + rng.normal(size=x.shape)
    assert np.array_equal(together.predict(q), apart.predict(q))
    assert np.array_equal(together.importances(), apart.importances())


def test_flat_series_is_predicted_exactly():
    x, y = np.full((50, 5), 37.3), np.full(50, 37.3)
    forest = trees.Forest().fit(x, y)
    assert (forest.predict(x) == 37.3).all()
    assert forest.importances() == pytest.approx([0.2] * 5)


def test_forest_in_batches_stays_in_range(monkeypatch):
    rng = np.random.default_rng(9)
    walk = np.cumsum(rng.normal(size=300)) + 50
    x = np.stack([walk[i : 295 + i] for i in range(5)], axis=1)
    y = walk[5:]
    monkeypatch.setattr(trees, "FOREST_BATCH_ENTRIES", 1000)
    forest = trees.Forest(n_trees=12).fit(x, y)
    assert len(forest.trees.roots) == 12
    pred = forest.predict(x + rng.normal(size=x.shape))
    assert pred.min() >= y.min() and pred.max() <= y.max()
    assert forest.importances().sum() == pytest.approx(1.0)


def test_a_forest_sorts_its_rows_once(monkeypatch):
    rng = np.random.default_rng(11)
    x, y = rng.normal(size=(300, 4)), rng.normal(size=300)
    sort, sizes = np.argsort, []
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kwargs: sizes.append(np.size(a)) or sort(a, *args, **kwargs))
    trees.Forest(n_trees=20).fit(x, y)
    trees.Boosting(n_stages=20).fit(x, y)
    assert sum(sizes) <= 2 * x.size


def test_boosting_learns_without_walking_its_trees(monkeypatch):
    rng = np.random.default_rng(12)
    x = np.round(rng.normal(size=(400, 3)), 1)  # rounding makes tied values
    y = x[:, 0] ** 2 + rng.normal(size=400)
    walk, walks = trees.TreeSet.predict_each, []
    monkeypatch.setattr(trees.TreeSet, "predict_each", lambda self, rows: walks.append(len(rows)) or walk(self, rows))
    trees.Boosting(n_stages=5).fit(x, y)
    assert not walks


@pytest.mark.parametrize("depth", [2, None])
def test_fitted_values_are_the_predictions_of_the_learned_rows(depth):
    rng = np.random.default_rng(13)
    x, y = np.round(rng.normal(size=(120, 3)), 1), rng.normal(size=120)
    w = rng.integers(0, 3, (4, 120)).astype(float)
    fitted = np.empty((4, 120))
    tree = trees.grow_trees(x, y, w, depth, trees.feature_orders(rng, 4, 3), fitted=fitted)
    assert np.array_equal(fitted[w > 0], tree.predict_each(x)[w > 0])
