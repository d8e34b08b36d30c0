"""Volatility forecasts and portfolios, against SQL, fine grids and simulated prices with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import volatility

CELLS = "ticker string, date date, price double"
START = dt.date(2020, 1, 1)


def cells_of(spark, prices: dict[str, np.ndarray]):
    rows = [(t, START + dt.timedelta(i), float(p)) for t, x in prices.items() for i, p in enumerate(x) if p == p]
    return spark.createDataFrame(rows, CELLS)


def test_pooled_model_tells_calm_series_from_wild_ones(spark):
    random = np.random.default_rng(1)
    levels = np.linspace(0.005, 0.03, 50)
    walks = {f"W{i:02}": 100 * np.exp(np.cumsum(random.normal(0, level, 2000))) for i, level in enumerate(levels)}
    walks["NEW"] = np.r_[np.full(1700, np.nan), 100 * np.exp(np.cumsum(random.normal(0, 0.02, 300)))]
    walks["FLAT"] = np.full(2000, 5.0)
    cells = cells_of(spark, walks)
    rows = volatility.pooled_volatility_forecast(cells).toPandas()
    cut = START + dt.timedelta(1600)
    assert len(rows) == 51 * (2000 - 21 - 1600) + 300 - 21 - 21 and rows["date"].min() == cut
    assert rows["predicted"].notna().all() and (rows["predicted"] >= 0).all()
    train = volatility.volatility_frame(cells).where((F.col("known_on") < F.lit(cut)) & F.col("ticker").startswith("W"))
    mean = train.agg(F.avg("actual")).first()[0]
    walks_only = rows[rows["ticker"].str.startswith("W")]
    assert ((walks_only["actual"] - walks_only["predicted"]) ** 2).sum() < 0.5 * ((walks_only["actual"] - mean) ** 2).sum()
    changed = cut + dt.timedelta(50)
    later = cells.withColumn("price", F.when(F.col("date") >= F.lit(changed), F.col("price") * 3).otherwise(F.col("price")))
    early = rows[rows["date"] < changed].set_index(["ticker", "date"])["predicted"]
    again = volatility.pooled_volatility_forecast(later).toPandas().set_index(["ticker", "date"])["predicted"]
    assert again[early.index].to_numpy() == pytest.approx(early.to_numpy(), rel=1e-9)
    assert volatility.pooled_volatility_forecast(cells.limit(0)).count() == 0
