import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.stamps import parse_stamp
from panelcast.operators import feed
from panelcast.plans import feed_queries as fq
from tests.oracle import assert_matches_sql

CASES = [
    (fq.parse_feed_stamps, fq.PARSE_FEED_STAMPS_SQL),
    (fq.universe_bars, fq.UNIVERSE_BARS_SQL),
    (fq.run_date_ranges, fq.RUN_DATE_RANGES_SQL),
    (fq.validate_feed_files, fq.VALIDATE_FEED_FILES_SQL),
    (fq.ingest_bars, fq.INGEST_BARS_SQL),
    (fq.index_bars, fq.INDEX_BARS_SQL),
    (fq.missing_tickers, fq.MISSING_TICKERS_SQL),
    (fq.upsert_daily_bars, fq.UPSERT_DAILY_BARS_SQL),
    (fq.current_market_daily, fq.CURRENT_MARKET_DAILY_SQL),
    (fq.rejected_feed_lines, fq.REJECTED_FEED_LINES_SQL),
    (fq.feed_quality_report, fq.FEED_QUALITY_REPORT_SQL),
    (fq.bar_revision_audit, fq.BAR_REVISION_AUDIT_SQL),
    (fq.late_landed_files, fq.LATE_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql) >= 0


def test_parse_stamp_keeps_wall_clock(spark):
    df = spark.createDataFrame(
        [("2024-03-08 00:00:00-05:00",), ("2024-03-11 00:00:00+09:00",), ("2024-03-11",), ("2024-02-30",), ("junk",),
         ("2024-03-11 09:30:00",)],
        "stamp string",
    )
    got = [tuple(r) for r in df.select(parse_stamp(F.col("stamp")).alias("p")).select("p.*").collect()]
    assert got[0] == (dt.datetime(2024, 3, 8), dt.date(2024, 3, 8), -300)
    assert got[1] == (dt.datetime(2024, 3, 11), dt.date(2024, 3, 11), 540)
    assert got[2] == (dt.datetime(2024, 3, 11), dt.date(2024, 3, 11), None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (dt.datetime(2024, 3, 11, 9, 30), dt.date(2024, 3, 11), None)


def _dirty_feed(spark):
    """A tiny landed feed: every symbol here is made up for the test."""
    full = ["Date", "Open", "High", "Low", "Close", "Volume"]
    files = [
        (1, 1, "ZONE", full + ["Dividends"], "1d", dt.datetime(2024, 3, 12), 2),
        (2, 1, "ALT", ["Datetime", "Open", "High", "Low", "Close", "Volume"], "1d", dt.datetime(2024, 3, 12), 1),
        (3, 1, "GAP", full, "1d", dt.datetime(2024, 3, 12), 3),
        (4, 1, "DUP", full, "1d", dt.datetime(2024, 3, 12), 2),
        (5, 1, "NOVOL", ["Date", "Open", "High", "Low", "Close"], "1d", dt.datetime(2024, 3, 12), 1),
        (6, 1, "VOID", full, "1d", dt.datetime(2024, 3, 12), 1),
        (7, 1, "EXTRA", full, "1d", dt.datetime(2024, 3, 12), 1),
    ]
    nan = float("nan")
    lines = [
        (1, 1, "ZONE", 2, "2024-03-08 00:00:00-05:00", 1.0, 1.0, 1.0, 10.0, 5),
        (2, 1, "ZONE", 3, "2024-03-11 00:00:00+09:00", 1.0, 1.0, 1.0, 11.0, 5),
        (3, 2, "ALT", 2, "2024-03-08", 1.0, 1.0, 1.0, 10.0, 5),
        (4, 3, "GAP", 2, "2024-03-06", 1.0, 1.0, 1.0, None, 5),
        (5, 3, "GAP", 3, "2024-03-07", 1.0, 1.0, 1.0, nan, 5),
        (6, 3, "GAP", 4, "2024-03-08", 1.0, 1.0, 1.0, 12.0, None),
        (7, 4, "DUP", 2, "2024-03-08", 1.0, 1.0, 1.0, 10.0, 5),
        (8, 4, "DUP", 3, "2024-03-08", 1.0, 1.0, 1.0, 12.0, 5),
        (9, 5, "NOVOL", 2, "2024-03-08", 1.0, 1.0, 1.0, 12.0, None),
        (10, 6, "VOID", 2, "2024-03-08", 1.0, 1.0, 1.0, None, 5),
        (11, 7, "EXTRA", 2, "2024-03-08", 1.0, 1.0, 1.0, 3.0, 5),
    ]
    universe = [(t, i, "stock") for i, t in enumerate(["ZONE", "ALT", "GAP", "DUP", "NOVOL", "VOID", "ABSENT"])]
    runs = [(1, dt.date(2024, 3, 12), None, None, 1, dt.datetime(2024, 3, 12), None, "finished")]
    f = spark.createDataFrame(files, "file_id bigint, run_id bigint, ticker string, header array<string>, interval string, landed_at timestamp, n_lines bigint")
    r = spark.createDataFrame(lines, "row_id bigint, file_id bigint, ticker string, line_no int, stamp string, open double, high double, low double, close double, volume bigint")
    u = spark.createDataFrame(universe, "ticker string, position bigint, kind string")
    runs_df = spark.createDataFrame(runs, "run_id bigint, as_of date, start_date string, end_date string, lookback_years int, started_at timestamp, finished_at timestamp, status string")
    return r, f, runs_df, u


def test_dirty_feed_ingest(spark):
    r, f, runs, u = _dirty_feed(spark)
    bars = feed.ingest_bars(r, f, runs, u, 1)
    got = sorted((b["ticker"], str(b["date"]), b["adj_close"]) for b in bars.collect())
    assert got == [
        ("ALT", "2024-03-08", 10.0),
        ("DUP", "2024-03-08", 10.0),
        ("DUP", "2024-03-08", 12.0),
        ("GAP", "2024-03-08", 12.0),
        ("ZONE", "2024-03-08", 10.0),
        ("ZONE", "2024-03-11", 11.0),
    ]
    missing = sorted(tuple(x) for x in feed.missing_tickers(u, bars).collect())
    assert [m[0] for m in missing] == ["ABSENT", "NOVOL", "VOID"]
    assert {m[2] for m in missing} == {3}
    verdict = {v["ticker"]: v["reason"] for v in feed.validate_feed_files(f, r, u).collect()}
    assert verdict["NOVOL"] == "missing_column" and verdict["VOID"] == "no_usable_close"
    assert verdict["EXTRA"] == "not_requested" and verdict["ZONE"] is None


def test_upsert_is_order_free(spark):
    r, f, runs, u = _dirty_feed(spark)
    cands = feed.daily_candidates(r, f, u)
    whole = feed.latest_delivery(cands)
    first = feed.latest_delivery(cands.where(F.col("file_id") <= 3))
    rest = feed.latest_delivery(cands.where(F.col("file_id") > 3))
    merged = feed.merge_bars(rest, first)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))


def test_distinct_closes_are_counted_on_revised_days_only(spark, sf0001):
    plan = fq.bar_revision_audit(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand") :]
