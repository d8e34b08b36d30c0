import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import market, panel
from panelcast.plans import panel_queries as pq
from tests.oracle import assert_matches_sql

CASES = [
    (pq.load_price_panel, pq.LOAD_PRICE_PANEL_SQL),
    (pq.daily_price_cells, pq.DAILY_PRICE_CELLS_SQL),
    (pq.market_daily_aggregate, pq.MARKET_DAILY_AGGREGATE_SQL),
    (pq.series_profile, pq.SERIES_PROFILE_SQL),
    (pq.panel_counts, pq.PANEL_COUNTS_SQL),
    (pq.lookback_bars, pq.LOOKBACK_BARS_SQL),
    (pq.first_ticker, pq.FIRST_TICKER_SQL),
    (pq.series_for_ticker, pq.SERIES_FOR_TICKER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql) > 0


def ragged_panel(spark):
    rows = []
    prices = {
        "A": [10, 11, 13, 12, 14],
        "B": [20, 22, 26, 24, None],
        "C": [30, None, 27, 29, None],
        "K": [5, 5, 5, 5, None],
    }
    vols = {"A": 100, "B": 200, "C": 300, "K": 400}
    for t, prices_by_day in enumerate(zip(*prices.values())):
        for ticker, p in zip(prices, prices_by_day):
            if p is not None:
                rows.append((ticker, dt.date(2024, 1, 1 + t), None, None, None, float(p), vols[ticker]))
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, adj_close double, volume bigint")


def test_market_aggregate_ragged(spark):
    out = {r["date"].day: r for r in market.market_daily_aggregate(ragged_panel(spark)).collect()}
    assert out[1]["avg_price"] == pytest.approx(16.25)
    assert out[1]["median_price"] == pytest.approx(15)
    assert out[1]["std_price"] == pytest.approx(11.086779, rel=1e-6)
    assert out[2]["median_price"] == pytest.approx(11)
    assert out[3]["median_price"] == pytest.approx(19.5)
    assert out[5]["std_price"] is None and out[5]["stock_count"] == 1
    assert out[2]["total_volume"] == 700


def test_market_aggregate_null_volume_sums_to_zero(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 1.0, None), ("A", dt.date(2024, 1, 1), 1.0, None)],
        "ticker string, date date, adj_close double, volume bigint",
    )
    row = market.market_daily_aggregate(df).collect()[0]
    assert row["total_volume"] == 0 and row["avg_volume"] is None and row["stock_count"] == 2


def test_approx_median_rank_within_one_percent(spark, sf001):
    approx = pq.market_aggregate_approx(spark, sf001)
    rows = pq.market_rows(spark, sf001)
    w = "date"
    ranked = rows.select(w, "adj_close").groupBy(w).agg(F.sort_array(F.collect_list("adj_close")).alias("v"))
    joined = approx.join(ranked, w).collect()
    for r in joined:
        values, n = r["v"], r["stock_count"]
        middle = -(-n // 2)
        tol = -(-n // 100)
        positions = [i + 1 for i, x in enumerate(values) if x == r["median_price"]]
        assert positions and min(abs(p - middle) for p in positions) <= tol


def test_first_ticker_falls_back_to_smallest(spark):
    pnl = spark.createDataFrame([("ZZ", dt.date(2024, 1, 1), 1.0), ("AA", dt.date(2024, 1, 1), 2.0)], "ticker string, date date, adj_close double")
    uni = spark.createDataFrame([("QQ", 1, "stock")], "ticker string, position bigint, kind string")
    row = panel.first_ticker(pnl, uni).collect()
    assert [tuple(r) for r in row] == [("AA", None)]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1), float("nan"))], "ticker string, date date, adj_close double")
    from panelcast.sources.tables import clean_panel_prices

    out = clean_panel_prices(df.withColumn("open", F.lit(1.0)).withColumn("high", F.lit(None).cast("double")).withColumn("low", F.lit(float("nan"))))
    r = out.collect()[0]
    assert r["adj_close"] is None and r["low"] is None and r["open"] == 1.0


def test_resolve_series_picks_target_and_label(spark):
    one = spark.createDataFrame([(dt.date(2024, 1, 1), 100, 3.5)], "date date, volume bigint, close double")
    out = panel.resolve_series(one, value_col="close").collect()[0]
    assert tuple(out) == ("SERIES", dt.date(2024, 1, 1), 3.5)
    first = panel.resolve_series(one).collect()[0]
    assert first["adj_close"] == 100.0
    with pytest.raises(ValueError):
        panel.resolve_series(one, value_col="missing")
    multi = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, 2.0)], "ticker string, date date, open double, adj_close double")
    assert panel.resolve_series(multi).collect()[0]["adj_close"] == 2.0


@pytest.mark.parametrize("accuracy", [10, 10000])
def test_exact_median_by_selection_matches_buffered_median(spark, accuracy):
    import random

    rnd = random.Random(7)
    rows = []
    for day in range(1, 6):
        n = [1, 2, 501, 2000, 3001][day - 1]
        for _ in range(n):
            # Many repeated values on some days exercise ties at the middle.
            v = float(rnd.randint(0, 20)) if day == 4 else rnd.gauss(100, 15)
            rows.append((dt.date(2024, 1, day), v))
    df = spark.createDataFrame(rows, "date date, adj_close double")
    got = {r["date"]: r["median"] for r in market.exact_median(df, "date", "adj_close", accuracy).collect()}
    want = {r["date"]: r["m"] for r in df.groupBy("date").agg(F.median("adj_close").alias("m")).collect()}
    assert got.keys() == want.keys()
    for d, m in want.items():
        assert got[d] == pytest.approx(m, rel=1e-12, abs=1e-12)
