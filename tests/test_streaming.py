import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import feed
from panelcast.plans import inputs, panel_queries
from panelcast.sources.tables import FEED_ROWS_SCHEMA, PRICE_PANEL_SCHEMA
from panelcast.streaming import streams


def _split_into_files(spark, src: str, schema, dest: str, parts: int, seed: int) -> list[str]:
    """Copy a table into ``parts`` Parquet files in shuffled row order."""
    df = spark.read.schema(schema).parquet(src).orderBy(F.rand(seed))
    staging = dest + "_staging"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_and_survives_restart(spark, sf001, scratch):
    files = _split_into_files(spark, os.path.join(sf001, "feed_rows.parquet"), FEED_ROWS_SCHEMA, scratch + "/lines", 4, 1)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    for f in files[:2]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    streams.ingest_stream(spark, sf001, out, source=incoming)
    for f in files[2:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    got = streams.ingest_stream(spark, sf001, out, source=incoming)
    rows, fl, runs, uni = (inputs.feed_rows(spark, sf001), inputs.feed_files(spark, sf001),
                           inputs.fetch_runs(spark, sf001), inputs.universe(spark, sf001))
    want = feed.ingest_all_runs(rows, fl, runs, uni)
    assert got.count() == want.count() == got.select("row_id").distinct().count()
    assert _same(got, want)
    again = streams.ingest_stream(spark, sf001, out, source=incoming)
    assert again.count() == want.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_market_aggregate_equals_batch(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    files = _split_into_files(spark, os.path.join(data_dir, "price_panel.parquet"), PRICE_PANEL_SCHEMA, scratch + "/p", 5, 2)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    for i, f in enumerate(files):
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        if i == 2:
            streams.market_stream(spark, data_dir, out, source=incoming, files_per_trigger=2)
    got = streams.market_stream(spark, data_dir, out, source=incoming, files_per_trigger=2)
    want = panel_queries.market_daily_aggregate(spark, data_dir)
    g = {r["date"]: r for r in got.collect()}
    w = {r["date"]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for d, r in w.items():
        for c in want.columns[1:]:
            if r[c] is None:
                assert g[d][c] is None
            else:
                assert g[d][c] == pytest.approx(r[c], rel=1e-9, abs=1e-9)


def test_late_price_changes_only_its_own_pairs(spark, sf0001, scratch):
    day, noise = dt.date(2024, 1, 1), np.random.default_rng(4).normal(size=(60, 9))
    rows = [(f"T{i}", day + dt.timedelta(d), None, None, None, float(50 + noise[d, i]), 7) for d in range(60) for i in range(9)]
    panel = spark.createDataFrame(rows, PRICE_PANEL_SCHEMA)
    late = panel.where("ticker = 'T1' and date = '2024-02-03'").withColumn("adj_close", F.lit(1.5))
    incoming, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    panel.write.parquet(incoming)
    before = {(r["ticker_a"], r["ticker_b"]): r["correlation"] for r in streams.correlation_stream(spark, sf0001, out, source=incoming).collect()}
    late.write.mode("append").parquet(incoming)
    after = {(r["ticker_a"], r["ticker_b"]): r["correlation"] for r in streams.correlation_stream(spark, sf0001, out, source=incoming).collect()}
    changed = {pair for pair, value in after.items() if value != before[pair]}
    assert len(changed) == 8 and all("T1" in pair for pair in changed)
    parts = [len([name for name in os.listdir(f"{out}/pairs/v={v}") if name.startswith("part=")]) for v in (0, 1)]
    assert 0 < parts[1] < parts[0]
