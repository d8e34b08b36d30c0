"""Refresh jobs: a whole refresh run, its written result tables, and
resuming refresh work after a run stopped midway.

Every job writes under an output folder it is given (or a fresh folder
under the cluster's shared checkpoint folder).  Derived tables are computed
from the bar table read back from storage, which cuts lineage: a lost
executor recomputes from the written bars, not from the raw feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import correlation, feed, market, panel
from panelcast.operators.market import MARKET_COLUMNS
from panelcast.plans import feed_queries, inputs
from panelcast.session import fresh_output_dir, path_exists
from panelcast.sources.sinks import read_csv_table, write_csv_table

DEFAULT_RUN_ID = 1

BAR_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
MARKET_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKET_COLUMNS[1:6]]
    + [
        T.StructField("total_volume", T.LongType()),
        T.StructField("avg_volume", T.DoubleType()),
        T.StructField("stock_count", T.LongType()),
    ]
)
MISSING_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("n_missing", T.LongType()),
    ]
)
SCHEMAS = {
    "stock_bars": BAR_SCHEMA,
    "index_bars": BAR_SCHEMA,
    "market_daily": MARKET_SCHEMA,
    "correlations": correlation.PAIR_SCHEMA,
    "missing_tickers": MISSING_SCHEMA,
}
TABLE_ORDER = ("stock_bars", "index_bars", "market_daily", "correlations")


def _write_checked(df: DataFrame, path: str, schema: T.StructType) -> int:
    """Write ``df`` as CSV with a header, read it back, check the count and return it.

    The written row count is observed during the write itself, so the table
    is computed once.
    """
    seen = Observation(f"rows:{path}")
    write_csv_table(df.observe(seen, F.count(F.lit(1)).alias("n")), path)
    expected = seen.get["n"]
    got = read_csv_table(df.sparkSession, path, schema).count()
    if got != expected:
        raise RuntimeError(f"{path}: wrote {expected} rows but read back {got}")
    return got


def refresh_run(spark: SparkSession, data_dir: str, run_id: int, out_dir: str) -> dict[str, int]:
    """Ingest one run, derive statistics and correlations, write the tables to ``out_dir``.

    Returns the row count of every table written.  A table without rows is
    not written, unless it would leave one of an earlier run in its place;
    with no stock bar at all nothing is written, not even the index.  The
    statistics come from a Parquet copy of the bars, so that the CSV tables
    are parsed once, to count their rows.
    """
    rows, files = inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir)
    runs, uni = inputs.fetch_runs(spark, data_dir), inputs.universe(spark, data_dir)
    counts: dict[str, int] = {}

    def write(name: str, table: DataFrame, source: DataFrame | None = None) -> None:
        """Write a table; ``source`` has rows if it has, and is quicker to look at."""
        path = os.path.join(out_dir, name)
        if path_exists(spark, path) or not (table if source is None else source).isEmpty():
            n = _write_checked(table, path, SCHEMAS[name])
            if n:
                counts[name] = n

    copy = fresh_output_dir(spark, "refresh-bars")
    feed.ingest_bars(rows, files, runs, uni, run_id).write.parquet(copy)
    bars = spark.read.schema(BAR_SCHEMA).parquet(copy)
    if bars.isEmpty():
        return counts
    write("stock_bars", bars)
    write("index_bars", feed.ingest_bars(rows, files, runs, uni, run_id, kinds=feed.INDEX_KINDS))
    write("market_daily", market.market_daily_aggregate(bars), bars)
    write("correlations", correlation.price_correlations(panel.daily_price_cells(bars)), panel.usable_rows(bars))
    write("missing_tickers", feed.missing_tickers(uni, bars))
    return counts


def market_data_refresh(
    spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID, out_dir: str | None = None
) -> DataFrame:
    """Whole refresh run; returns the written daily market statistics.

    Writes stock bars, index bars, daily statistics, pairwise correlations
    of the daily means and the missing symbols.  With no stock bar nothing
    is written and no row is returned.
    """
    out = out_dir or fresh_output_dir(spark, f"refresh-run-{run_id}")
    if not refresh_run(spark, data_dir, run_id, out):
        return spark.createDataFrame([], MARKET_SCHEMA)
    return read_csv_table(spark, os.path.join(out, "market_daily"), MARKET_SCHEMA)


def write_market_tables(
    spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID, out_dir: str | None = None
) -> DataFrame:
    """One row per written result table of a refresh run, with its row count
    as read back from storage."""
    out = out_dir or fresh_output_dir(spark, f"market-tables-{run_id}")
    counts = refresh_run(spark, data_dir, run_id, out)
    summary = [(name, counts[name]) for name in TABLE_ORDER if name in counts]
    return spark.createDataFrame(summary, "table_name string, n_rows bigint")


# ------------------------------------------------------------ resume


LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("n_bars", T.LongType()),
        T.StructField("pass", T.IntegerType()),
    ]
)


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    return spark.createDataFrame([], LOG_SCHEMA)


def process_runs(
    spark: SparkSession, data_dir: str, state_dir: str, stop_at: tuple[int, int] | None = None
) -> DataFrame:
    """Process every landed file once, resuming after a stop.

    State lives in ``state_dir``: ``bars`` is the bar table with one
    partition per pass, and ``log`` lists processed files.  A file is logged
    only after its bars are written.  After a crash in between, the next pass
    has the same number and overwrites that partition, so the bar table never
    holds a line twice.  Logged files are skipped, so running again changes
    nothing.

    Files of different runs do not interact, so all pending files go
    through in one pass; the result equals processing the runs one by one
    in run order.  ``stop_at = (run_id, k)`` stops the pass inside that run
    after its first ``k`` files (by ``file_id``), as an interrupted run
    leaves the state: earlier runs done, later runs untouched.
    """
    rows, files = inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir)
    runs, uni = inputs.fetch_runs(spark, data_dir), inputs.universe(spark, data_dir)
    bars_path, log_path = os.path.join(state_dir, "bars"), os.path.join(state_dir, "log")
    done = _read_log(spark, log_path)
    number = (done.agg(F.max("pass")).first()[0] or 0) + 1
    pending = files.join(done.select("file_id"), "file_id", "left_anti")
    if stop_at is not None:
        run_id, k = stop_at
        prefix = files.where(F.col("run_id") == run_id).select("file_id").orderBy("file_id").limit(k)
        pending = pending.where(F.col("run_id") < run_id).unionByName(
            pending.join(prefix, "file_id", "left_semi")
        )
    if pending.isEmpty():
        return _read_log(spark, log_path)
    bars = feed.ingest_lines(rows, pending, runs, uni)
    pass_path = os.path.join(bars_path, f"pass={number}")
    bars.write.mode("overwrite").parquet(pass_path)
    counts = spark.read.schema(bars.schema).parquet(pass_path).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_bars"))
    entries = pending.join(counts, "file_id", "left").select(
        "file_id", "run_id", "ticker", F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
        F.lit(number).alias("pass"),
    )
    entries.write.mode("append").parquet(log_path)
    return _read_log(spark, log_path)


def resume_refresh_after_stop(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Process all runs as a stopped run left them, then resume.

    The first pass stops inside the first run recorded as stopped, after
    half of its files; the second pass resumes from the log.  Every file of
    every run ends up processed exactly once, with the bar rows it
    contributed.
    """
    state = state_dir or fresh_output_dir(spark, "refresh-state")
    stopped = [
        (r["run_id"], r["n_files"])
        for r in inputs.fetch_runs(spark, data_dir)
        .where(F.col("status") == "stopped")
        .join(inputs.feed_files(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_files")), "run_id")
        .orderBy("run_id")
        .limit(1)
        .collect()
    ]
    if stopped:
        run_id, n_files = stopped[0]
        process_runs(spark, data_dir, state, (run_id, n_files // 2))
    log = process_runs(spark, data_dir, state)
    return log.select("file_id", "run_id", "ticker", "n_bars", F.lit(True).alias("processed"))


def processed_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """The bar table built by :func:`process_runs`."""
    return spark.read.parquet(os.path.join(state_dir, "bars"))


def _market_sql(bars_sql: str) -> str:
    return f"""
WITH bars AS ({bars_sql})
SELECT date, avg(adj_close) AS avg_price, median(adj_close) AS median_price, stddev_samp(adj_close) AS std_price,
       min(adj_close) AS min_price, max(adj_close) AS max_price,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, avg(volume) AS avg_volume, count(*) AS stock_count
FROM bars GROUP BY date
"""


# Daily statistics of the default run's clean stock bars, every bar row counting.
MARKET_DATA_REFRESH_SQL = _market_sql(feed_queries.INGEST_BARS_SQL)
