"""Forecast of each series' volatility over the next month, by one model for all series.

Volatility comes in calm and stormy stretches of very different length, so the
model is a linear regression of next month's volatility on the volatilities of
the last week, month, quarter and year.  It is fitted once over the rows of
all series, from sums that Spark adds up, and so also serves series that are
too young to be learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.features import series_window
from panelcast.operators.model_output import spread_by_series
from panelcast.session import stored

MONTH = 21
LOOKBACKS = {"week": 5, "month": MONTH, "quarter": 63, "year": 252}
# Keeps the fit defined where two lookbacks are the same, as in short series.
RIDGE = 1e-6


def volatility_frame(cells: DataFrame) -> DataFrame:
    """One row per price with a month of returns behind and a month ahead of it.

    ``week`` to ``year`` are the sample standard deviations of the latest log
    returns, as many as there are up to the length of the name; ``actual`` is
    that of the next month, which ends on ``known_on``.
    """
    w = series_window()
    prices = cells.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    change = F.ln("price") - F.ln(F.lag("price").over(w))
    # The long windows cost far more than their few bytes suggest, so series are spread over all task slots.
    returns = spread_by_series(prices).select("ticker", "date", change.alias("change"))

    def deviation(first: int, last: int) -> Column:
        return F.stddev_samp("change").over(w.rowsBetween(first, last))

    past = {name: deviation(1 - length, 0) for name, length in LOOKBACKS.items()}
    frame = returns.withColumns(
        past | {"actual": deviation(1, MONTH), "known_on": F.lead("date", MONTH).over(w), "t": F.row_number().over(w) - 1}
    )
    return frame.where((F.col("t") >= MONTH) & F.col("known_on").isNotNull()).drop("t", "change")


def split_date(cells: DataFrame, share: float = 0.8) -> dt.date | None:
    """The first date of the later part, after ``share`` of all dates with a usable price; None without any."""
    dates = cells.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select("date").distinct()
    row = dates.orderBy("date").offset(round(share * 1000) * dates.count() // 1000).first()
    return row and row["date"]


def pooled_volatility_forecast(cells: DataFrame) -> DataFrame:
    """Predicted and actual volatility of every series over the month after each date of the last fifth.

    The model learns only from months that end before that part.  Without
    any, the last month's volatility is the prediction.  An empty table gives
    no rows.
    """
    frame, cut = stored(volatility_frame(cells), "volatility"), split_date(cells)
    later = frame.where(F.col("date") >= F.lit(cut))
    train = frame.where(F.col("known_on") < F.lit(cut))
    predicted = F.col("month")
    if cut is not None and not train.isEmpty():
        vectors = VectorAssembler(inputCols=list(LOOKBACKS), outputCol="features").transform(train)
        model = LinearRegression(labelCol="actual", regParam=RIDGE).fit(vectors.select("features", "actual"))
        predicted = sum((F.col(name) * float(c) for name, c in zip(LOOKBACKS, model.coefficients)), F.lit(float(model.intercept)))
    return later.select("ticker", "date", "actual", F.greatest(predicted, F.lit(0.0)).alias("predicted"))
