import os

import pytest
from pyspark.sql import functions as F

from panelcast.operators import feed
from panelcast.plans import feed_queries, inputs, refresh
from tests.oracle import assert_matches_sql, duckdb_rows


def test_refresh_returns_market_statistics_of_run(spark, sf001, scratch):
    out = refresh.market_data_refresh(spark, sf001, 1, scratch)
    assert_matches_sql(out, sf001, refresh.MARKET_DATA_REFRESH_SQL, rel=1e-9, abs_tol=1e-9)
    for name in ("stock_bars", "market_daily", "correlations"):
        assert os.path.isdir(os.path.join(scratch, name))


def test_write_market_tables_counts(spark, sf001, scratch):
    got = {r["table_name"]: r["n_rows"] for r in refresh.write_market_tables(spark, sf001, 1, scratch).collect()}
    _, stock = duckdb_rows(sf001, f"SELECT count(*) FROM ({feed_queries.INGEST_BARS_SQL})")
    _, index = duckdb_rows(sf001, f"SELECT count(*) FROM ({feed_queries.INDEX_BARS_SQL})")
    assert got["stock_bars"] == stock[0][0]
    assert got.get("index_bars", 0) == index[0][0]
    _, days = duckdb_rows(sf001, f"SELECT count(*) FROM ({refresh.MARKET_DATA_REFRESH_SQL})")
    assert got["market_daily"] == days[0][0]
    back = refresh.read_csv_table(spark, os.path.join(scratch, "stock_bars"), refresh.BAR_SCHEMA)
    want = feed_queries.ingest_bars(spark, sf001, 1)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_run_without_stock_bars_writes_nothing(spark, sf001, scratch):
    assert refresh.market_data_refresh(spark, sf001, 999, scratch).count() == 0
    assert refresh.write_market_tables(spark, sf001, 999, scratch).count() == 0
    assert not os.listdir(scratch)


def test_resume_processes_every_file_once(spark, sf001, scratch):
    log = refresh.resume_refresh_after_stop(spark, sf001, scratch)
    files = inputs.feed_files(spark, sf001)
    assert log.count() == files.count() == log.select("file_id").distinct().count()
    bars = refresh.processed_bars(spark, scratch)
    rows, runs, uni = inputs.feed_rows(spark, sf001), inputs.fetch_runs(spark, sf001), inputs.universe(spark, sf001)
    want = feed.ingest_all_runs(rows, files, runs, uni)
    assert bars.count() == want.count() == bars.select("row_id").distinct().count()
    assert log.agg(F.sum("n_bars")).first()[0] == want.count()
    again = refresh.process_runs(spark, sf001, scratch)
    assert again.count() == log.count() and refresh.processed_bars(spark, scratch).count() == want.count()


def test_stopped_pass_leaves_later_runs_untouched(spark, sf001, scratch):
    files = inputs.feed_files(spark, sf001)
    stop_run = 7
    log = refresh.process_runs(spark, sf001, scratch, (stop_run, 3))
    per_run = {r["run_id"]: r["n"] for r in log.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = {r["run_id"]: r["n"] for r in files.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(per_run.get(r) == total[r] for r in total if r < stop_run)
    assert per_run.get(stop_run) == min(3, total[stop_run])
    assert not any(r > stop_run for r in per_run)
    resumed = refresh.process_runs(spark, sf001, scratch)
    assert resumed.count() == files.count() == resumed.select("file_id").distinct().count()


def test_refresh_does_not_compute_correlations_to_see_whether_there_are_any(spark, sf0001, scratch, monkeypatch):
    kind, looked_at = type(spark.range(0)), []
    is_empty = kind.isEmpty
    monkeypatch.setattr(kind, "isEmpty", lambda df: looked_at.append(df.columns) or is_empty(df))
    counts = refresh.refresh_run(spark, sf0001, 1, scratch)
    assert counts["correlations"] and looked_at
    assert not any("correlation" in columns or "median_price" in columns for columns in looked_at)
