"""Per-series tree ensembles on lagged prices: a seeded random forest and
gradient boosting, one model per series.

Every series gets its own model, so a series' forecasts never depend on the
other series in the panel.  Spark builds the lag windows (see
:func:`panelcast.operators.forecast.split_frame`), groups the rows by ticker
and runs :func:`tree_forecasts` on each group; only the small learner below
runs in Python, vectorized with NumPy.  A group is one daily series, so its
size is bounded by the trading days it spans.

The learner grows regression trees level by level with exact splits at
mid-points between consecutive distinct values, weighted squared error and
impurity-decrease importances.  A forest's trees are independent, so they
grow together: each level is one vectorized pass over the bootstrap entries
of all trees (in batches bounded by ``FOREST_BATCH_ENTRIES``), and a model's
trees share one node table, so a prediction walks all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.forecast import DEFAULT_LAGS, DEFAULT_PERIODS
from panelcast.operators.model_output import MODEL_SCHEMA, spread_by_series, model_rows, no_rows
from panelcast.session import ship_package

SEED = 42
FOREST_TREES = 100
BOOSTING_STAGES = 100
BOOSTING_RATE = 0.1
BOOSTING_DEPTH = 5

# Bootstrap entries a forest grows at once; more trees than this allows are
# grown in batches, small enough for a processor's cache.
FOREST_BATCH_ENTRIES = 40_000
# Up to so many nodes in a level, equal values are looked for at the best splits first.
FEW_NODES = 32


SETTINGS = {
    "random_forest": {"n_estimators": FOREST_TREES},
    "gradient_boosting": {"n_estimators": BOOSTING_STAGES, "learning_rate": BOOSTING_RATE, "max_depth": BOOSTING_DEPTH},
}


def settings(method: str, lags: int) -> dict[str, float]:
    """Settings of a tree model that learns from ``lags`` previous prices."""
    return SETTINGS[method] | ({"max_features": lags} if method == "random_forest" else {})


@dataclass
class TreeSet:
    """Regression trees in flat node arrays; tree ``r`` starts at node
    ``roots[r]``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray  # (trees, features): weighted squared-error decrease

    @staticmethod
    def merge(sets: list[TreeSet]) -> TreeSet:
        """One set holding the trees of ``sets`` in order."""
        offsets = np.cumsum([0] + [len(s.value) for s in sets[:-1]])

        def shift(a, off):
            return np.where(a >= 0, a + off, a)

        return TreeSet(
            np.concatenate([s.roots + off for s, off in zip(sets, offsets)]),
            np.concatenate([s.feature for s in sets]),
            np.concatenate([s.threshold for s in sets]),
            np.concatenate([shift(s.left, off) for s, off in zip(sets, offsets)]),
            np.concatenate([shift(s.right, off) for s, off in zip(sets, offsets)]),
            np.concatenate([s.value for s in sets]),
            np.concatenate([s.gain for s in sets]),
        )

    def predict_each(self, x: np.ndarray) -> np.ndarray:
        """Predictions of every tree, shaped (trees, rows)."""
        n_trees, k = len(self.roots), len(x)
        node = np.repeat(self.roots, k)
        row = np.tile(np.arange(k), n_trees)
        idx = np.flatnonzero(self.feature[node] >= 0)
        while len(idx):
            nd = node[idx]
            go_left = x[row[idx], self.feature[nd]] <= self.threshold[nd]
            nd = np.where(go_left, self.left[nd], self.right[nd])
            node[idx] = nd
            idx = idx[self.feature[nd] >= 0]
        return self.value[node].reshape(n_trees, k)


def feature_orders(rng: np.random.Generator, n_trees: int, n_features: int) -> np.ndarray:
    """For each tree the order in which it tries the features."""
    return rng.permuted(np.tile(np.arange(n_features), (n_trees, 1)), axis=1)


@dataclass
class SortedRows:
    """The rows of a feature table in the order of each feature, shared by all trees that learn from it."""

    order: np.ndarray  # (features, rows)
    rank: np.ndarray  # (features, rows): equal values share a rank

    @staticmethod
    def of(x: np.ndarray) -> SortedRows:
        ranks = [np.unique(column, return_inverse=True)[1] for column in x.T]
        return SortedRows(np.argsort(x.T, axis=1, kind="stable"), np.array(ranks, dtype=np.int32))


def _sides(entries: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Each row's entries on side 1, then those on side 2, in the order they had; entries on side 0 are done."""
    sides = side.take(entries, mode="clip").ravel()
    flat = entries.ravel()
    return np.concatenate([flat.take(np.flatnonzero(sides == s)).reshape(len(entries), -1) for s in (1, 2)], axis=1)


def grow_trees(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    max_depth: int | None,
    orders: np.ndarray,
    presorted: SortedRows | None = None,
    fitted: np.ndarray | None = None,
) -> TreeSet:
    """Grow one weighted least-squares regression tree per row of
    ``weights`` (trees × rows), all trees level by level together.

    Rows with zero weight do not take part in a tree.  A node splits while
    its targets differ and some split lowers the weighted squared error;
    ``max_depth=None`` grows until leaves are pure or unsplittable.  Splits
    fall at mid-points between consecutive distinct values.  A tie in gain
    goes to the feature that comes first in the tree's row of ``orders``.
    ``fitted`` (trees × rows) receives each tree's prediction for the rows it
    learned from.

    Rows are sorted once per feature.  ``by_feature`` holds them in each of
    these orders and ``own`` in their own, every node of a level being one
    block of columns; a split keeps the order within its two sides, so no level
    sorts again.  Targets are summed as whole numbers of a tiny unit, so no
    tree's sums depend on the trees grown beside it.  All splits get a score
    that is quick to compute, and only the best of each node their gain.
    """
    n_trees, n = weights.shape
    n_features = x.shape[1]
    presorted = presorted or SortedRows.of(x)
    weight, target = weights.ravel(), np.tile(y, n_trees)
    equal_weights = bool((weight == 1.0).all())
    fitted = np.empty(n_trees * n) if fitted is None else fitted.reshape(-1)
    whole, side = np.zeros(n_trees * n, dtype=np.int64), (weight > 0).astype(np.int8)
    tree_start = np.arange(n_trees)[:, None] * n
    by_feature = (presorted.order[orders.T] + tree_start).reshape(n_features, -1)
    own = np.flatnonzero(side)
    rank = presorted.rank[orders.T].ravel()
    rank_start = np.arange(n_features)[:, None] * (n_trees * n)
    unit = 2.0**61 / (weights.sum(axis=1).max() * (np.ptp(y) or 1.0))
    gain = np.zeros((n_trees, n_features))
    sizes = np.count_nonzero(weights > 0, axis=1)
    owner = np.arange(n_trees)
    levels, next_id, depth = [], n_trees, 0
    while True:
        n_level = len(sizes)
        feature, threshold = np.full(n_level, -1), np.zeros(n_level)
        left, right = np.full(n_level, -1), np.full(n_level, -1)
        node = np.repeat(np.arange(n_level), sizes)
        t = target[own]
        w = 1.0 if equal_weights else weight[own]
        tw = sizes.astype("float64") if equal_weights else np.bincount(node, w, minlength=n_level)
        mean = np.bincount(node, w * t, minlength=n_level) / tw
        levels.append((feature, threshold, left, right, mean))
        node_mean = mean[node]
        fitted[own] = node_mean
        if max_depth is not None and depth >= max_depth:
            break
        # A node is pure when no target differs from the one before it.
        mixed = np.zeros(n_level, dtype=bool)
        mixed[node[1:][(t[1:] != t[:-1]) & (node[1:] == node[:-1])]] = True
        open_nodes = np.flatnonzero(mixed)
        if not len(open_nodes):
            break
        if len(open_nodes) < n_level:
            stays = mixed[node]
            side[own[~stays]] = 0
            at = np.flatnonzero(stays)
            own, t, node_mean = own[at], t[at], node_mean[at]
            w = w if equal_weights else w[at]
            sizes, tw, owner = sizes[open_nodes], tw[open_nodes], owner[open_nodes]
            node = np.repeat(np.arange(len(sizes)), sizes)
        if depth or not equal_weights:
            by_feature = _sides(by_feature, side)
        # Centre targets per node so gains do not cancel against large
        # price levels.
        whole[own] = np.rint(w * (t - node_mean) * unit).astype(np.int64)
        ends = np.cumsum(sizes) - 1
        starts = ends - sizes + 1
        places = np.arange(len(node))
        # What lies left of a split after each entry.  A node holds the same
        # entries in every order, so its sums are those of any.
        whole_left = np.cumsum(whole.take(by_feature, mode="clip"), axis=1)
        before = np.append(0, whole_left[0, ends[:-1]])
        total = (whole_left[0, ends] - before) / unit
        whole_left -= before[node]
        if equal_weights:
            lw = (places - starts[node] + 1.0)[None, :]
        else:
            lw = np.cumsum(weight.take(by_feature, mode="clip"), axis=1)
            lw -= np.append(0.0, lw[0, ends[:-1]])[node]
        # As centred targets add up to nothing, the gain of a split is in
        # proportion to this score within a node, but for rounding.
        both = tw[node] - lw
        both *= lw
        both[:, ends] = np.inf
        score = whole_left.astype("float64")
        score *= score
        score /= both
        # No split falls between equal values.  Where nodes are few, the best
        # splits seldom do, and only then are all looked at.
        for mask in (False, True) if len(sizes) <= FEW_NODES else (True,):
            if mask:
                ranks = rank.take(by_feature + rank_start, mode="clip")
                score[:, :-1][ranks[:, 1:] == ranks[:, :-1]] = 0.0
            highest = score.max(axis=0)
            top = np.maximum.reduceat(highest, starts)
            least = np.where(top > 0, top * (1 - 1e-9), np.inf)[node]
            place = np.flatnonzero(highest >= least)
            tried, at = np.nonzero(score.take(place, axis=1) >= least[place])
            place = place[at]
            first = tried * (n_trees * n)
            if mask or (rank[by_feature[tried, place] + first] != rank[by_feature[tried, place + 1] + first]).all():
                break
        of = node[place]
        near_lw = lw[0 if equal_weights else tried, place]
        lwy = whole_left[tried, place] / unit
        rwy = total[of] - lwy
        near_gain = lwy * lwy / near_lw + rwy * rwy / (tw[of] - near_lw) - (total * total / tw)[of]
        best_gain = np.zeros(len(sizes))
        np.maximum.at(best_gain, of, near_gain)
        chosen = best_gain > 0
        if not chosen.any():
            break
        # The first feature in the tree's order with the largest gain wins,
        # at its first split with that gain: written last, it stays.
        wins = np.flatnonzero(near_gain == best_gain[of])[::-1]
        used_order, cut = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
        used_order[of[wins]], cut[of[wins]] = tried[wins], place[wins]
        # Entries up to the cut go left; those of a node without a split are done.
        in_order = by_feature.ravel().take(used_order[node] * len(node) + places)
        goes = (places > cut[node]).view(np.int8) + np.int8(1)
        if not chosen.all():
            goes *= chosen[node]
        side[in_order] = goes
        split, cut, tried = open_nodes[chosen], cut[chosen], used_order[chosen]
        owner, best_gain, sizes, starts = owner[chosen], best_gain[chosen], sizes[chosen], starts[chosen]
        used = orders[owner, tried]
        lo_x, hi_x = x[in_order[cut] % n, used], x[in_order[cut + 1] % n, used]
        mid = (lo_x + hi_x) / 2.0
        feature[split], threshold[split] = used, np.where(mid >= hi_x, lo_x, mid)
        left[split] = next_id + np.arange(len(split))
        right[split] = left[split] + len(split)
        np.add.at(gain, (owner, used), best_gain)
        # All left sides come first, then all right sides.
        own = _sides(own[None, :], side)[0]
        n_left = cut - starts + 1
        sizes, owner = np.concatenate([n_left, sizes - n_left]), np.concatenate([owner, owner])
        next_id, depth = next_id + 2 * len(split), depth + 1
    return TreeSet(np.arange(n_trees), *(np.concatenate(parts) for parts in zip(*levels)), gain)


class Forest:
    """Bootstrap forest trying every feature at every split."""

    def __init__(self, n_trees: int = FOREST_TREES, seed: int = SEED):
        self.n_trees, self.seed, self.trees = n_trees, seed, None

    def fit(self, x: np.ndarray, y: np.ndarray) -> Forest:
        rng = np.random.default_rng(self.seed)
        n = len(y)
        draws = rng.integers(0, n, (self.n_trees, n))
        weights = np.zeros((self.n_trees, n))
        np.add.at(weights, (np.repeat(np.arange(self.n_trees), n), draws.ravel()), 1.0)
        orders = feature_orders(rng, self.n_trees, x.shape[1])
        batch = max(1, FOREST_BATCH_ENTRIES // max(n, 1))
        parts = (slice(lo, lo + batch) for lo in range(0, self.n_trees, batch))
        rows = SortedRows.of(x)
        self.trees = TreeSet.merge([grow_trees(x, y, weights[part], None, orders[part], rows) for part in parts])
        self.low, self.high = float(y.min()), float(y.max())
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean of the trees; rounding never carries it out of the training targets' range."""
        return np.clip(self.trees.predict_each(x).mean(axis=0), self.low, self.high)

    def importances(self) -> np.ndarray:
        gain = self.trees.gain
        total = gain.sum(axis=1, keepdims=True)
        per_tree = np.divide(gain, total, out=np.zeros_like(gain), where=total > 0)
        imp = per_tree.mean(axis=0)
        s = imp.sum()
        # Without any split, as on a flat series, all features matter alike.
        return imp / s if s > 0 else np.full(len(imp), 1 / len(imp))


class Boosting:
    """Squared-loss gradient boosting from the mean, fixed depth and rate."""

    def __init__(
        self, n_stages: int = BOOSTING_STAGES, rate: float = BOOSTING_RATE, depth: int = BOOSTING_DEPTH, seed: int = SEED
    ):
        self.n_stages, self.rate, self.depth, self.seed = n_stages, rate, depth, seed
        self.trees, self.init = None, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> Boosting:
        rng = np.random.default_rng(self.seed)
        self.init = float(np.mean(y))
        pred = np.full(len(y), self.init)
        ones, step = np.ones((1, len(y))), np.empty((1, len(y)))
        stages, rows = [], SortedRows.of(x)
        for _ in range(self.n_stages):
            tree = grow_trees(x, y - pred, ones, self.depth, feature_orders(rng, 1, x.shape[1]), rows, step)
            stages.append(tree)
            pred = pred + self.rate * step[0]
        self.trees = TreeSet.merge(stages)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        # Stage sums are added in stage order, as during fitting.
        out = np.full(len(x), self.init)
        for stage in self.trees.predict_each(x):
            out = out + self.rate * stage
        return out

    def importances(self) -> np.ndarray:
        g = self.trees.gain.sum(axis=0)
        return g / g.sum() if g.sum() > 0 else g


def roll_forward(model, window: np.ndarray, steps: int) -> np.ndarray:
    """Predict ``steps`` values, each fed back as the newest lag."""
    w = np.asarray(window, dtype="float64").copy()
    out = np.empty(steps)
    for i in range(steps):
        out[i] = model.predict(w[None, :])[0]
        w = np.append(w[1:], out[i])
    return out


def tree_model_input(frame: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """The rows a series' tree model needs, built by Spark windows.

    Training rows (``lags <= t < split``), walk-forward test rows, and the
    series' last row, which carries the newest ``lags`` prices as the seed
    of the recursive future path.
    """
    return frame.where(F.col("features").isNotNull()).select(
        "ticker", "t", "n", "split", "features", F.col("adj_close").alias("target"), seed_column(lags).alias("seed")
    )


def seed_column(lags: int = DEFAULT_LAGS):
    """On a series' last row, its newest ``lags`` prices: the window the
    recursive future path starts from; NULL on other rows."""
    return F.when(
        F.col("t") == F.col("n") - 1,
        F.concat(F.slice("features", 2, lags - 1), F.array(F.col("adj_close"))) if lags > 1 else F.array("adj_close"),
    )


def tree_series_rows(
    ticker: str, pdf: pd.DataFrame, method: str, periods: int = DEFAULT_PERIODS, lags: int = DEFAULT_LAGS
) -> pd.DataFrame:
    """One series' tree model from its rows with a full lag window
    (``t``, ``n``, ``split``, ``features``, ``target``, ``seed``)."""
    pdf = pdf.sort_values("t")
    split, n = int(pdf["split"].iloc[0]), int(pdf["n"].iloc[0])
    train = pdf[pdf["t"] < split]
    if train.empty:
        return no_rows()
    x = np.stack(train["features"].to_numpy()).astype("float64")
    y = train["target"].to_numpy(dtype="float64")
    model = Forest().fit(x, y) if method == "random_forest" else Boosting().fit(x, y)
    parts = []
    test = pdf[pdf["t"] >= split]
    if not test.empty:
        xt = np.stack(test["features"].to_numpy()).astype("float64")
        parts.append(model_rows(ticker, "test_pred", test["t"].to_numpy(), None, model.predict(xt)))
    seed_row = pdf[pdf["t"] == n - 1]
    if not seed_row.empty:
        path = roll_forward(model, np.asarray(seed_row["seed"].iloc[0], dtype="float64"), periods)
        parts.append(model_rows(ticker, "future", np.arange(n, n + periods), None, path))
    # No lag matters where no tree splits, as on a flat series.
    imp = model.importances() if model.trees.gain.any() else np.zeros(lags)
    # Feature j holds the price j positions after the oldest lag, so its
    # true distance back is lags - j.
    parts.append(model_rows(ticker, "importance", lags - np.arange(lags), None, imp))
    fixed = settings(method, lags)
    parts.append(model_rows(ticker, "param", None, list(fixed), list(fixed.values())))
    return pd.concat(parts, ignore_index=True)


def tree_forecasts(
    inputs: DataFrame, method: str, periods: int = DEFAULT_PERIODS, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """One-step holdout predictions, a recursive future path and parameter
    rows (feature importances by true lag) per series.

    ``method`` is ``random_forest`` or ``gradient_boosting``; series without a
    training row get no rows.
    """
    if method not in ("random_forest", "gradient_boosting"):
        raise ValueError(method)

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return tree_series_rows(key[0], pdf, method, periods, lags)

    ship_package(inputs.sparkSession)
    return spread_by_series(inputs).groupBy("ticker").applyInPandas(run, MODEL_SCHEMA)


def top_lag_importance(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most important lags per series, ties to the smaller lag."""
    w = Window.partitionBy("ticker").orderBy(F.col("value").desc(), F.col("t").asc())
    imp = rows.where(F.col("segment") == "importance")
    return (
        imp.select("ticker", F.row_number().over(w).cast("bigint").alias("rank"), F.col("t").alias("lag"), F.col("value").alias("importance"))
        .where(F.col("rank") <= k)
    )
