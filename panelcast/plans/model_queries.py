"""Model-based forecast queries: estimated smoothing, ARIMA, tree ensembles,
their parameters, and the five-method forecast report.

Each function takes ``(spark, data_dir)``.  All models see training prices
only; the tree models score the holdout one step ahead from actual prices
and roll the future forward recursively, the others forecast many steps
ahead from the end of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import arima, model_suite, smoothing, trees
from panelcast.operators import forecast as fc
from panelcast.operators.model_output import forecast_rows, training_input
from panelcast.plans import forecast_queries
from panelcast.session import fresh_output_dir

PERIODS = fc.DEFAULT_PERIODS
LAGS = fc.DEFAULT_LAGS
ARIMA_ORDER = arima.DEFAULT_ORDER
COMPARED_ORDERS = ((0, 1, 0), (1, 1, 0), (0, 1, 1), (1, 1, 1), ARIMA_ORDER)


def _frame(spark: SparkSession, data_dir: str, lags: int | None = None) -> DataFrame:
    return forecast_queries.split_frame(spark, data_dir, fc.DEFAULT_TEST_SIZE, lags)


def holt_model(frame: DataFrame, periods: int = PERIODS) -> DataFrame:
    return smoothing.holt_estimated(training_input(frame), periods)


def arima_model(frame: DataFrame, order=ARIMA_ORDER, periods: int = PERIODS) -> DataFrame:
    return arima.arima_forecasts(training_input(frame), order, periods)


def tree_model(frame: DataFrame, method: str, periods: int = PERIODS, lags: int = LAGS) -> DataFrame:
    return trees.tree_forecasts(trees.tree_model_input(frame, lags), method, periods, lags)


def holt_forecast(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Additive-trend smoothing with weights and start estimated per series."""
    return forecast_rows(holt_model(_frame(spark, data_dir), periods))


def arima_forecast(spark: SparkSession, data_dir: str, order=ARIMA_ORDER, periods: int = PERIODS) -> DataFrame:
    """ARIMA of the given order per series: holdout and future, many steps ahead."""
    return forecast_rows(arima_model(_frame(spark, data_dir), order, periods))


def arima_exact_fit(spark: SparkSession, data_dir: str, order=ARIMA_ORDER) -> DataFrame:
    """ARIMA parameters of every series with exact log likelihood, AIC and BIC, to compare models by."""
    return arima.arima_fits(training_input(_frame(spark, data_dir)), order)


def random_forest_forecast(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Seeded forest per series on lagged prices."""
    return forecast_rows(tree_model(_frame(spark, data_dir, LAGS), "random_forest", periods))


def gradient_boosting_forecast(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Seeded boosted trees per series on lagged prices."""
    return forecast_rows(tree_model(_frame(spark, data_dir, LAGS), "gradient_boosting", periods))


def top_lag_importance(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most important lags of each series' forest, by true lag."""
    return trees.top_lag_importance(tree_model(_frame(spark, data_dir, LAGS), "random_forest"), k)


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = PERIODS) -> DataFrame:
    """Roll each series forward ``steps`` times with both lag models, feeding
    every prediction back as the newest lag."""
    frame = _frame(spark, data_dir, LAGS)
    rows = model_suite.series_models(frame, steps, LAGS, methods=model_suite.TREE_METHODS).where("segment = 'future'")
    bounds = fc.series_bounds(frame).select("ticker", "n")
    return (
        rows.join(bounds, "ticker")
        .select("ticker", "method", (F.col("t") - F.col("n") + 1).alias("step"), "t", "value")
    )


METHODS = {
    "linear_trend": "multi_step",
    "holt": "multi_step",
    "arima": "multi_step",
    "random_forest": "one_step",
    "gradient_boosting": "one_step",
}


def all_model_rows(frame: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Rows of all five forecasters, tagged with ``method``.

    ``frame`` carries lag windows.  The linear trend's rows come from its
    closed form; the four per-series models run in one grouped pass.
    """
    trend = fc.linear_trend_forecast(frame, periods).select(
        "ticker", "segment", "t", F.lit(None).cast("string").alias("name"), "value"
    )
    parts = [
        trend.withColumn("method", F.lit("linear_trend")),
        model_suite.series_models(frame, periods, LAGS, ARIMA_ORDER),
    ]
    return fc.stack(parts)


def _trend_parameters(frame: DataFrame) -> DataFrame:
    """Slope and intercept of each series' trend line."""
    fit = fc.trend_fit(frame)
    usable = fit.where((F.col("n_train") >= 2) & (F.col("n") > F.col("split")))
    return usable.select(
        "ticker",
        F.lit("linear_trend").alias("method"),
        F.explode(
            F.array(
                F.struct(F.lit("slope").alias("name"), F.col("slope").alias("value")),
                F.struct(F.lit("intercept").alias("name"), F.col("intercept").alias("value")),
            )
        ).alias("p"),
    ).select("ticker", "method", "p.name", "p.value")


def model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted forecaster's parameters per series as name-value rows:
    trend slope, smoothing weights, ARIMA coefficients and information
    criteria, ensemble size and rate.

    The settings of the tree models are the same for every series that has a
    full lag window to learn from, so no trees are grown for them.
    """
    frame = _frame(spark, data_dir, LAGS)
    fitted = model_suite.series_models(frame, order=ARIMA_ORDER, methods=("holt", "arima")).where("segment = 'param'")
    settings = F.array(
        *(
            F.struct(F.lit(method).alias("method"), F.lit(name).alias("name"), F.lit(float(value)).alias("value"))
            for method in trees.SETTINGS
            for name, value in trees.settings(method, LAGS).items()
        )
    )
    learned = frame.where("features is not null and t < split").select("ticker").distinct()
    return (
        _trend_parameters(frame)
        .unionByName(fitted.select("ticker", "method", "name", "value"))
        .unionByName(learned.select("ticker", F.inline(settings)))
    )


def ranked_methods(rows: DataFrame, frame: DataFrame) -> DataFrame:
    """Score the holdout predictions of :func:`all_model_rows` and rank each series' methods by RMSE."""
    metrics = fc.holdout_metrics(rows.where(F.col("segment") == "test_pred"), frame)
    protocol = F.create_map(*[F.lit(x) for kv in METHODS.items() for x in kv])
    return fc.leaderboard(metrics.withColumn("protocol", protocol[F.col("method")])).select(
        "ticker", "method", "protocol", F.col("n_test").cast("bigint").alias("n_test"), "mae", "rmse", "mape", "rank"
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five forecasters per series, scored on the holdout and ranked by RMSE.

    ``protocol`` says how the holdout was predicted: ``multi_step`` from the
    end of training, or ``one_step`` from the actual previous prices.  A
    method that could not run for a series is left out, not ranked.
    """
    frame = _frame(spark, data_dir, LAGS)
    return ranked_methods(all_model_rows(frame), frame)


def multi_step_rows(frame: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Prediction rows of the three forecasters that predict the holdout many
    steps ahead from the end of training, tagged with ``method``."""
    return fc.stack(
        [
            fc.linear_trend_forecast(frame, periods).select("ticker", "segment", "t", "value").withColumn(
                "method", F.lit("linear_trend")
            ),
            model_suite.series_models(frame, periods, order=ARIMA_ORDER, methods=("holt", "arima"))
            .where(F.col("segment").isin("test_pred", "future"))
            .select("ticker", "segment", "t", "value", "method"),
        ]
    )


def error_by_horizon(preds: DataFrame, frame: DataFrame) -> DataFrame:
    """Holdout error per method and step ahead ``h`` (``h = 1`` is the first
    test row), pooled over series: how fast each forecaster degrades.

    Each error is divided by its series' mean absolute one-step change in
    training, so ``mae`` and ``rmse`` have no currency and neither a dear
    series nor a zero price rules a step.  A series that never moves in
    training has no such unit and is left out.  One row per (series, method, h) enters each group, and the
    aggregation combines map-side, so a step shared by every series costs
    one partial row per task.
    """
    actual = frame.where(F.col("segment") == "test").select(
        "ticker", "t", F.col("adj_close").alias("actual"), (F.col("t") - F.col("split") + 1).alias("h")
    )
    steps = Window.partitionBy("ticker").orderBy("t")
    change = F.abs(F.col("adj_close") - F.lag("adj_close").over(steps))
    train = frame.where(F.col("segment") == "train").select("ticker", change.alias("change"))
    units = train.groupBy("ticker").agg(F.avg("change").alias("unit")).where("unit > 0")
    e = (F.col("actual") - F.col("value")) / F.col("unit")
    scored = preds.where(F.col("segment") == "test_pred").join(actual, ["ticker", "t"]).join(units, "ticker")
    return scored.groupBy("method", "h").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled holdout MAE and RMSE of the trend, smoothing and ARIMA forecasts
    by steps ahead, pooled over every series."""
    frame = _frame(spark, data_dir)
    return error_by_horizon(multi_step_rows(frame), frame).select(
        "method", F.col("h").cast("bigint").alias("h"), "n_series", "mae", "rmse"
    )


def compare_arima_orders(frame: DataFrame, orders=COMPARED_ORDERS) -> DataFrame:
    """Rank ARIMA orders per series by holdout error, with the Akaike criterion of each fit.

    The fitted rows are written once, since both the scores and the criteria read them.
    """
    path = fresh_output_dir(frame.sparkSession, "arima-orders")
    fitted = model_suite.arima_orders(training_input(frame), orders)
    fitted.write.parquet(path)
    rows = frame.sparkSession.read.schema(fitted.schema).parquet(path)

    def parameter(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("value")))

    criteria = rows.where("segment = 'param'").groupBy("ticker", "method").agg(
        F.when(parameter("sigma2") > 0, parameter("aic")).alias("aic")
    )
    scores = fc.leaderboard(fc.holdout_metrics(rows, frame)).join(criteria, ["ticker", "method"])
    return scores.select("ticker", "method", "n_test", "mae", "rmse", "mape", "aic", "rank")


def arima_order_comparison(spark: SparkSession, data_dir: str, orders=COMPARED_ORDERS) -> DataFrame:
    """Several ARIMA orders fitted to every series and ranked by holdout error."""
    return compare_arima_orders(_frame(spark, data_dir), orders)
