"""Tables that feed queries keep: quarantined lines, stored daily bars and the state of a stopped refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelcast.plans import feed_queries, inputs, refresh


def test_quarantine_holds_the_lines_of_rejected_files(spark, sf001, scratch):
    verdicts = feed_queries.validate_feed_files(spark, sf001, scratch)
    rejected = {r["file_id"]: (r["n_rows"], r["reason"]) for r in verdicts.where("not accepted and n_rows > 0").collect()}
    lines = spark.read.parquet(os.path.join(scratch, "quarantine"))
    counts = lines.groupBy("file_id", "reason").count().collect()
    assert {r["file_id"]: (r["count"], r["reason"]) for r in counts} == rejected


def test_merging_run_by_run_equals_one_merge(spark, sf001, scratch):
    rows, files, universe = (f(spark, sf001) for f in (inputs.feed_rows, inputs.feed_files, inputs.universe))
    for first, last in ((3, 99), (0, 1), (2, 2)):
        some = files.where(F.col("run_id").between(first, last))
        stored = feed_queries.merge_new_files(spark, rows, some, universe, scratch)
    again = feed_queries.merge_new_files(spark, rows, files, universe, scratch)
    want = feed_queries.merged_bars(spark, sf001)
    columns = want.columns
    assert stored.count() == again.count() == want.count()
    assert again.select(columns).exceptAll(want).count() == 0


def test_a_pass_without_bars_logs_its_files(spark, sf001, scratch, monkeypatch):
    whole = inputs.universe
    monkeypatch.setattr(inputs, "universe", lambda s, d: whole(s, d).where("kind = 'index'"))
    log = refresh.process_runs(spark, sf001, scratch, (1, 3))
    assert [r["n_bars"] for r in log.collect()] == [0, 0, 0]
