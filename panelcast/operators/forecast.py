"""Forecast frame: chronological split, lag windows, horizons, the
closed-form forecasters, holdout metrics and the leaderboard.

A forecast is a set of rows ``(ticker, segment, t, value)`` on the series'
ordinal axis: ``test_pred`` rows cover the holdout ordinals and ``future``
rows the ordinals ``n .. n + periods - 1``.  No calendar dates are invented.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import DOUBLE_EPS
from panelcast.operators.features import series_window

DEFAULT_TEST_SIZE = 0.2
DEFAULT_PERIODS = 30
DEFAULT_LAGS = 5

FORECAST_COLUMNS = ["ticker", "segment", "t", "value"]


def _check(test_size: float | None = None, periods: int | None = None, lags: int | None = None) -> None:
    if test_size is not None and not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    if periods is not None and periods < 1:
        raise ValueError("periods must be at least 1")
    if lags is not None and lags < 1:
        raise ValueError("lags must be at least 1")


def split_frame(cells: DataFrame, test_size: float = DEFAULT_TEST_SIZE, lags: int | None = None) -> DataFrame:
    """Every cell with ordinal ``t``, series length ``n``, split ``s`` and
    segment (``train`` when ``t < s``).

    ``s = floor(n * (1.0 - test_size))`` in double precision, so 90 cells at
    0.3 give 62 training rows.  With ``lags`` the frame also carries
    ``features``: the previous ``lags`` prices, oldest first (NULL until
    enough history exists), built in the same window pass.
    """
    _check(test_size=test_size, lags=lags)
    w = series_window()
    k = Window.partitionBy("ticker")
    cols = [
        "ticker",
        "date",
        (F.row_number().over(w) - 1).cast("bigint").alias("t"),
        F.col("price").alias("adj_close"),
        F.count(F.lit(1)).over(k).alias("n"),
    ]
    if lags:
        lagged = [F.lag("price", j).over(w) for j in range(lags, 0, -1)]
        cols.append(F.when(F.lag("price", lags).over(w).isNotNull(), F.array(*lagged)).alias("features"))
    df = cells.select(*cols)
    split = F.floor(F.col("n").cast("double") * F.lit(1.0 - test_size)).cast("bigint")
    return df.withColumn("split", split).withColumn(
        "segment", F.when(F.col("t") < F.col("split"), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(frame: DataFrame) -> DataFrame:
    return frame.select("ticker", "t", "date", "adj_close", "segment", "split")


def lag_matrix(frame: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """Training rows with a full lag window: ``lags <= t < split``."""
    return frame.where((F.col("t") >= lags) & (F.col("t") < F.col("split"))).select(
        "ticker", "t", "features", F.col("adj_close").alias("target")
    )


def walk_forward_windows(frame: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """Test rows with the previous actual prices, reaching back into train."""
    return frame.where((F.col("t") >= F.col("split")) & (F.col("t") >= lags)).select(
        "ticker", "t", "features", F.col("adj_close").alias("target")
    )


def series_bounds(frame: DataFrame) -> DataFrame:
    """Per ticker: ``n`` and ``split`` (one row per series)."""
    return frame.groupBy("ticker").agg(F.max("n").alias("n"), F.max("split").alias("split"))


def forecast_horizon(frame: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Holdout ordinals ``split .. n-1`` and future ordinals ``n .. n+periods-1``
    per ticker, with step ``h = t - split + 1``."""
    _check(periods=periods)
    return _horizon(series_bounds(frame), periods).select(
        "ticker",
        "t",
        F.when(F.col("t") < F.col("n"), F.lit("test")).otherwise(F.lit("future")).alias("segment"),
        "h",
    )


def _horizon(per_ticker: DataFrame, periods: int) -> DataFrame:
    """Explode one row per ticker (with ``n`` and ``split``) into its horizon."""
    t = F.explode(F.sequence(F.col("split"), F.col("n") + F.lit(periods - 1)))
    return per_ticker.select("*", t.alias("t")).withColumn("h", F.col("t") - F.col("split") + 1)


def _predict(per_ticker: DataFrame, periods: int, value: Column) -> DataFrame:
    rows = _horizon(per_ticker, periods)
    return rows.select(
        "ticker",
        F.when(F.col("t") < F.col("n"), F.lit("test_pred")).otherwise(F.lit("future")).alias("segment"),
        F.col("t").cast("bigint").alias("t"),
        value.alias("value"),
    )


def trend_fit(frame: DataFrame) -> DataFrame:
    """Per ticker: the least-squares line of price on ordinal over training
    rows, with ``n``, ``split`` and the training-row count."""
    train_y = F.when(F.col("segment") == "train", F.col("adj_close"))
    x = F.col("t").cast("double")
    return frame.groupBy("ticker").agg(
        F.max("n").alias("n"),
        F.max("split").alias("split"),
        F.count(train_y).alias("n_train"),
        F.regr_slope(train_y, x).alias("slope"),
        F.regr_intercept(train_y, x).alias("intercept"),
    )


def linear_trend_forecast(frame: DataFrame, periods: int = DEFAULT_PERIODS, fit: DataFrame | None = None) -> DataFrame:
    """Training line extended over holdout and future ordinals; tickers with
    fewer than two training rows or no test row get no rows."""
    _check(periods=periods)
    fit = fit if fit is not None else trend_fit(frame)
    usable = fit.where((F.col("n_train") >= 2) & (F.col("n") > F.col("split")))
    return _predict(usable, periods, F.col("intercept") + F.col("slope") * F.col("t"))


def random_walk_forecast(frame: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """ARIMA(0, 1, 0) without drift: every prediction is the last training price."""
    _check(periods=periods)
    is_train = F.col("segment") == "train"
    last = frame.groupBy("ticker").agg(
        F.max("n").alias("n"),
        F.max("split").alias("split"),
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.max_by(F.when(is_train, F.col("adj_close")), F.when(is_train, F.col("t"))).alias("last_train"),
    )
    usable = last.where((F.col("n_train") >= 2) & (F.col("n") > F.col("split")))
    return _predict(usable, periods, F.col("last_train"))


def holt_given_weights(
    frame: DataFrame,
    alpha: float = 0.5,
    beta: float = 0.25,
    level0: float | None = None,
    trend0: float = 0.0,
    periods: int = DEFAULT_PERIODS,
) -> DataFrame:
    """Additive-trend exponential smoothing with fixed weights and start.

    The recursion runs JVM-side as an ``aggregate`` over each series'
    training prices sorted by ordinal: one array per series, bounded by the
    number of trading days the series spans.  Output: a ``state`` row with
    the final level, trend and one-step squared error, then ``test_pred``
    and ``future`` rows with ``value = level + h * trend``.
    """
    _check(periods=periods)
    train = frame.where(F.col("segment") == "train")
    series = train.groupBy("ticker").agg(
        F.max("n").alias("n"),
        F.max("split").alias("split"),
        F.sort_array(F.collect_list(F.struct("t", F.col("adj_close").alias("y")))).alias("s"),
    )
    l0 = F.lit(float(level0)) if level0 is not None else F.col("s")[0]["y"]
    init = F.struct(l0.cast("double").alias("l"), F.lit(float(trend0)).alias("b"), F.lit(0.0).alias("sse"))
    a, b = float(alpha), float(beta)

    def step(acc, x):
        pred = acc["l"] + acc["b"]
        level = F.lit(a) * x["y"] + F.lit(1.0 - a) * pred
        trend = F.lit(b) * (level - acc["l"]) + F.lit(1.0 - b) * acc["b"]
        err = x["y"] - pred
        return F.struct(level.alias("l"), trend.alias("b"), (acc["sse"] + err * err).alias("sse"))

    state = series.select("ticker", "n", "split", F.aggregate("s", init, step).alias("st"))
    state = state.select("ticker", "n", "split", "st.l", "st.b", "st.sse")
    state_rows = state.select(
        "ticker",
        F.lit("state").alias("segment"),
        F.lit(None).cast("bigint").alias("t"),
        F.lit(None).cast("double").alias("value"),
        F.col("l").alias("level"),
        F.col("b").alias("trend"),
        "sse",
    )
    preds = _predict(state, periods, F.col("l") + F.col("h") * F.col("b")).select(
        *FORECAST_COLUMNS,
        F.lit(None).cast("double").alias("level"),
        F.lit(None).cast("double").alias("trend"),
        F.lit(None).cast("double").alias("sse"),
    )
    return state_rows.unionByName(preds)


def holdout_metrics(preds: DataFrame, frame: DataFrame, method_col: str = "method") -> DataFrame:
    """MAE, RMSE and MAPE (a fraction) of ``test_pred`` rows against the
    actual price at the same ordinal, per (ticker, method)."""
    actual = frame.where(F.col("segment") == "test").select("ticker", "t", F.col("adj_close").alias("actual"))
    e = F.col("actual") - F.col("value")
    scored = preds.where(F.col("segment") == "test_pred").join(actual, ["ticker", "t"])
    return scored.groupBy("ticker", method_col).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(DOUBLE_EPS))).alias("mape"),
    )


def tag(preds: DataFrame, method: str, protocol: str) -> DataFrame:
    return preds.select(*FORECAST_COLUMNS).withColumns({"method": F.lit(method), "protocol": F.lit(protocol)})


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank each ticker's methods by RMSE ascending, ties by method name."""
    w = Window.partitionBy("ticker").orderBy(F.col("rmse").asc_nulls_last(), "method")
    return metrics.withColumn("rank", F.row_number().over(w).cast("bigint"))


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def forecast_summary(preds: DataFrame) -> DataFrame:
    """First and last future value per ticker and their difference."""
    fut = preds.where(F.col("segment") == "future")
    return fut.groupBy("ticker").agg(
        F.min_by("value", "t").alias("first_value"),
        F.max_by("value", "t").alias("last_value"),
        F.count(F.lit(1)).alias("periods"),
    ).select(
        "ticker", "first_value", "last_value", (F.col("last_value") - F.col("first_value")).alias("change"), "periods"
    )


def timeline(frame: DataFrame, preds: DataFrame, methods: DataFrame) -> DataFrame:
    """Train, test, holdout-prediction and future rows on one ordinal axis
    for every (ticker, method) in ``methods``."""
    actual = frame.select("ticker", "segment", "t", F.col("adj_close").alias("value"))
    actual_rows = methods.select("ticker", "method").join(actual, "ticker")
    pred_rows = preds.join(methods.select("ticker", "method"), ["ticker", "method"], "left_semi")
    cols = ["ticker", "method", "segment", "t", "value"]
    return actual_rows.select(*cols).unionByName(pred_rows.select(*cols))


def series_readiness(
    panel_tickers: DataFrame, features_frame: DataFrame, frame: DataFrame, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Per ticker of the panel: sizes that decide which models can run.

    ``features_frame`` is the regression feature frame and ``frame`` the
    split frame of the same cells; both are reduced to one row per ticker
    before they meet.
    """
    feats = features_frame.groupBy("ticker").agg(F.count(F.when(F.col("complete"), 1)).alias("n_features"))
    per = frame.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("segment") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("segment") == "test", 1)).alias("n_test"),
        F.count(F.when((F.col("t") >= lags) & (F.col("t") < F.col("split")), 1)).alias("n_lag_rows"),
    )
    counts = ("n_cells", "n_features", "n_train", "n_test", "n_lag_rows")
    out = panel_tickers.join(per, "ticker", "left").join(feats, "ticker", "left").select(
        "ticker", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    status = (
        F.when(F.col("n_cells") == 0, F.lit("empty"))
        .when((F.col("n_features") < 2) | (F.col("n_test") == 0), F.lit("too_short"))
        .when(F.col("n_lag_rows") == 0, F.lit("no_lags"))
        .otherwise(F.lit("ready"))
    )
    return out.withColumn("status", status)
