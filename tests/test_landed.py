import datetime as dt
import os

from panelcast.operators import feed, market
from panelcast.sources.landed import read_landed_csv, read_panel_csv


def _write(root: str, ticker: str, name: str, text: str) -> None:
    folder = os.path.join(root, f"ticker={ticker}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_landed_csv_layouts(spark, scratch):
    # Every symbol and price here is made up for the test.
    root = os.path.join(scratch, "landed")
    _write(root, "ZONE", "a.csv",
           "Date,Open,High,Low,Close,Volume,Dividends\n"
           "2024-03-08 00:00:00-05:00,1,2,0.5,10,100,0\n"
           "2024-03-11 00:00:00+09:00,1,2,0.5,11,100,0\n")
    _write(root, "ALT", "a.csv", "Datetime,Close,Open,High,Low,Volume\n2024-03-08,10,1,2,0.5,50\n")
    _write(root, "NOVOL", "a.csv", "Date,Open,High,Low,Close\n2024-03-08,1,2,0.5,12\n")
    _write(root, "GAP", "a.csv",
           "Date,Open,High,Low,Close,Volume\n2024-03-06,1,2,0.5,,5\n2024-03-07,1,2,0.5,NaN,5\n2024-03-08,1,2,0.5,12,\n")
    files, rows = read_landed_csv(spark, root, run_id=1)
    by_ticker = {r["ticker"]: r for r in files.collect()}
    assert by_ticker["ALT"]["header"][0] == "Datetime" and by_ticker["GAP"]["n_lines"] == 3
    alt = rows.where("ticker = 'ALT'").first()
    assert alt["close"] == 10.0 and alt["open"] == 1.0 and alt["volume"] == 50
    assert rows.where("ticker = 'NOVOL'").first()["volume"] is None
    universe = spark.createDataFrame(
        [(t, i, "stock") for i, t in enumerate(["ZONE", "ALT", "NOVOL", "GAP"])], "ticker string, position bigint, kind string"
    )
    runs = spark.createDataFrame(
        [(1, dt.date(2024, 3, 12), None, None, 1)], "run_id bigint, as_of date, start_date string, end_date string, lookback_years int"
    )
    bars = feed.ingest_bars(rows, files, runs, universe, 1)
    got = sorted((b["ticker"], str(b["date"]), b["adj_close"]) for b in bars.collect())
    assert got == [("ALT", "2024-03-08", 10.0), ("GAP", "2024-03-08", 12.0), ("ZONE", "2024-03-08", 10.0), ("ZONE", "2024-03-11", 11.0)]
    verdict = {v["ticker"]: v["reason"] for v in feed.validate_feed_files(files, rows, universe).collect()}
    assert verdict["NOVOL"] == "missing_column" and verdict["ZONE"] is None


def test_landed_files_merge_into_daily_bars(spark, scratch):
    # Numeric symbols keep their zeros, and of two lines for a day the later one counts, in files read in blocks.
    root = os.path.join(scratch, "landed")
    days = [str(dt.date(2020, 1, 1) + dt.timedelta(days=i // 2)) for i in range(400)]
    lines = "".join(f"{day},1,2,0.5,{i},100\n" for i, day in enumerate(days))
    for ticker in ("0700", "0005", "A B"):
        _write(root, ticker, "a.csv", "Date,Open,High,Low,Close,Volume\n" + lines)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        files, rows = read_landed_csv(spark, root, run_id=1)
        universe = spark.createDataFrame([(t, 1, "stock") for t in ("0700", "A B")], "ticker string, position bigint, kind string")
        bars = feed.latest_delivery(feed.daily_candidates(rows, files, universe)).collect()
        numbers = [r["line_no"] for r in rows.where("ticker = '0005'").orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert numbers == list(range(2, 402))
    assert {b["ticker"] for b in bars} == {"0700", "A B"} and len(bars) == 400
    assert all(b["adj_close"] % 2 == 1 and b["line_no"] == b["adj_close"] + 2 for b in bars)


def test_panel_csv_round_trip(spark, sf001, scratch):
    from panelcast.plans import panel_queries

    panel = panel_queries.load_price_panel(spark, sf001)
    out = os.path.join(scratch, "panel_csv")
    panel.write.option("header", True).csv(out)
    back = read_panel_csv(spark, out)
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0
    a = {r["date"]: r["avg_price"] for r in market.market_daily_aggregate(back.where("adj_close IS NOT NULL")).collect()}
    assert len(a) > 0
