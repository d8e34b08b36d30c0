"""Feed queries: stamp parsing, file validation, clean ingest, merged bars
and the audits of what the vendor delivered.

Each function takes ``(spark, data_dir)``; the SQL constants state the same
results for DuckDB over views named after the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import feed, market, panel
from panelcast.operators.feed import UPSERT_COLUMNS
from panelcast.plans import inputs
from panelcast.session import fresh_output_dir, path_exists

# The refresh run the single-run queries clean by default.
DEFAULT_RUN_ID = 1

# DuckDB fragments shared by the statements below.
_LAYOUT_OK_SQL = (
    "(list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume']) "
    "AND (list_contains(header, 'Date') OR list_contains(header, 'Datetime')))"
)
_PARSED_LINES_SQL = r"""
parsed AS (
  SELECT r.*,
         try_strptime(regexp_extract(r.stamp, '^(\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?)(?:[+-]\d{2}:\d{2})?$', 1),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS ts
  FROM feed_rows r
)"""
_RUN_RANGES_SQL = """
ranges AS (
  SELECT run_id,
         coalesce(try_cast(start_date AS DATE), CAST(as_of - 365 * lookback_years AS DATE)) AS start_date,
         coalesce(try_cast(end_date AS DATE), as_of) AS end_date
  FROM fetch_runs
)"""
_NAN_TO_NULL_BARS_SQL = """
       CASE WHEN isnan(l.open) THEN NULL ELSE l.open END AS open,
       CASE WHEN isnan(l.high) THEN NULL ELSE l.high END AS high,
       CASE WHEN isnan(l.low) THEN NULL ELSE l.low END AS low"""


def parse_feed_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock timestamp, day and dropped offset of every feed line."""
    return feed.parse_feed_stamps(inputs.feed_rows(spark, data_dir))


PARSE_FEED_STAMPS_SQL = f"""
WITH {_PARSED_LINES_SQL}
SELECT row_id, ts, CAST(ts AS DATE) AS date,
       CAST(CASE WHEN ts IS NOT NULL AND regexp_matches(stamp, '[+-]\\d{{2}}:\\d{{2}}$')
            THEN (CASE WHEN substr(stamp, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(stamp, -5, 2) AS INTEGER) * 60 + CAST(substr(stamp, -2, 2) AS INTEGER))
            END AS INTEGER) AS offset_minutes
FROM parsed
"""


def universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines of requested symbols with the symbol's kind and position."""
    return feed.universe_lines(inputs.feed_rows(spark, data_dir), inputs.universe(spark, data_dir))


UNIVERSE_BARS_SQL = """
SELECT r.row_id, r.ticker, u.kind, CAST(u.position AS BIGINT) AS position
FROM feed_rows r JOIN universe u ON r.ticker = u.ticker
"""


def run_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved fetch range of every refresh run."""
    return feed.run_date_ranges(inputs.fetch_runs(spark, data_dir))


RUN_DATE_RANGES_SQL = f"""
WITH {_RUN_RANGES_SQL}
SELECT run_id, start_date, end_date, CAST(end_date - start_date AS BIGINT) AS n_days FROM ranges
"""


def validate_feed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject each landed file, with the first failing reason.

    The lines of rejected files are written to the table ``quarantine`` in
    ``out_dir``, with their file's reason.
    """
    files, rows = inputs.feed_files(spark, data_dir), inputs.feed_rows(spark, data_dir)
    out = out_dir or fresh_output_dir(spark, "feed-validation")
    verdicts_path = os.path.join(out, "verdicts")
    feed.validate_feed_files(files, rows, inputs.universe(spark, data_dir)).write.mode("overwrite").parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    feed.quarantined_lines(rows, verdicts).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return verdicts


VALIDATE_FEED_FILES_SQL = f"""
WITH stats AS (
  SELECT file_id, count(*) AS n_rows,
         count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS n_usable
  FROM feed_rows GROUP BY file_id
), judged AS (
  SELECT f.file_id, f.ticker, f.run_id,
         CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
         CAST(coalesce(s.n_usable, 0) AS BIGINT) AS n_usable,
         CASE WHEN coalesce(s.n_rows, 0) = 0 THEN 'empty'
              WHEN NOT {_LAYOUT_OK_SQL} THEN 'missing_column'
              WHEN f.ticker NOT IN (SELECT ticker FROM universe) THEN 'not_requested'
              WHEN coalesce(s.n_usable, 0) = 0 THEN 'no_usable_close'
         END AS reason
  FROM feed_files f LEFT JOIN stats s ON f.file_id = s.file_id
)
SELECT file_id, ticker, run_id, n_rows, n_usable, reason IS NULL AS accepted, reason FROM judged
"""


def _ingest_sql(kinds: str, run_id: int) -> str:
    return f"""
WITH {_PARSED_LINES_SQL}, {_RUN_RANGES_SQL},
files AS (
  SELECT f.file_id, f.run_id FROM feed_files f JOIN universe u ON f.ticker = u.ticker
  WHERE u.kind IN ({kinds}) AND f.run_id = {run_id} AND {_LAYOUT_OK_SQL}
)
SELECT l.row_id, l.ticker, l.ts, CAST(l.ts AS DATE) AS date,{_NAN_TO_NULL_BARS_SQL},
       l.close AS adj_close, l.volume
FROM parsed l JOIN files f ON l.file_id = f.file_id JOIN ranges g ON g.run_id = f.run_id
WHERE l.close IS NOT NULL AND NOT isnan(l.close)
  AND CAST(l.ts AS DATE) >= g.start_date AND CAST(l.ts AS DATE) < g.end_date
"""


def stock_bars(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Clean stock and fund bars of one run."""
    return feed.ingest_bars(
        inputs.feed_rows(spark, data_dir),
        inputs.feed_files(spark, data_dir),
        inputs.fetch_runs(spark, data_dir),
        inputs.universe(spark, data_dir),
        run_id,
    )


def ingest_bars(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Clean stock and fund bars of one refresh run."""
    return stock_bars(spark, data_dir, run_id)


INGEST_BARS_SQL = _ingest_sql("'stock', 'fund'", DEFAULT_RUN_ID)


def index_bars(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Clean bars of the benchmark index for one run, kept apart from stocks."""
    return feed.ingest_bars(
        inputs.feed_rows(spark, data_dir),
        inputs.feed_files(spark, data_dir),
        inputs.fetch_runs(spark, data_dir),
        inputs.universe(spark, data_dir),
        run_id,
        kinds=feed.INDEX_KINDS,
    )


INDEX_BARS_SQL = _ingest_sql("'index'", DEFAULT_RUN_ID)


def missing_tickers(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Requested stocks and funds that yielded no bar in a run."""
    return feed.missing_tickers(inputs.universe(spark, data_dir), stock_bars(spark, data_dir, run_id))


MISSING_TICKERS_SQL = f"""
WITH bars AS ({INGEST_BARS_SQL}),
missing AS (
  SELECT ticker, CAST(position AS BIGINT) AS position FROM universe
  WHERE kind IN ('stock', 'fund') AND ticker NOT IN (SELECT ticker FROM bars)
)
SELECT ticker, position, CAST(count(*) OVER () AS BIGINT) AS n_missing FROM missing
"""


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily bar table with its merge keys (landed_at, line_no)."""
    return feed.upsert_daily_bars(
        inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir), inputs.universe(spark, data_dir)
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current bar per (ticker, date): the latest landed delivery wins.

    The bars are kept in ``table_dir``, and only files that landed there for
    the first time are merged, see :func:`merge_new_files`.
    """
    table = table_dir or fresh_output_dir(spark, "daily-bars")
    files, rows = inputs.feed_files(spark, data_dir), inputs.feed_rows(spark, data_dir)
    return merge_new_files(spark, rows, files, inputs.universe(spark, data_dir), table).select(*UPSERT_COLUMNS)


def merge_new_files(
    spark: SparkSession, rows: DataFrame, files: DataFrame, universe: DataFrame, table_dir: str
) -> DataFrame:
    """Merge files that are not in the stored bar table yet, and return the table.

    ``bars`` is partitioned by month, and only months that a new file has
    lines for are read and replaced.  ``merged_files`` lists the files whose
    bars are in the table.  It is written last: a merge that died before is
    repeated, which gives the same bars.
    """
    bars_path, log_path = os.path.join(table_dir, "bars"), os.path.join(table_dir, "merged_files")
    if path_exists(spark, log_path):
        files = files.join(spark.read.parquet(log_path), "file_id", "left_anti")
    month = F.date_format("date", "yyyy-MM").alias("month")
    new = feed.upsert_daily_bars(rows, files, universe).select("*", month)
    fresh = os.path.join(fresh_output_dir(spark, "bar-merge"), "bars")
    new.write.parquet(fresh)
    schema, new = new.schema, spark.read.schema(new.schema).parquet(fresh)
    if path_exists(spark, bars_path):
        old = spark.read.schema(schema).parquet(bars_path).join(new.select("month").distinct(), "month", "left_semi")
        both = feed.merge_bars(old, new).select("*", month)
        fresh = os.path.join(fresh_output_dir(spark, "bar-merge"), "bars")
        both.write.parquet(fresh)
        new = spark.read.schema(both.schema).parquet(fresh)
    by_month = new.repartition("month").write.partitionBy("month").mode("overwrite")
    by_month.option("partitionOverwriteMode", "dynamic").parquet(bars_path)
    files.select("file_id").write.mode("append").parquet(log_path)
    return spark.read.schema(schema).parquet(bars_path)


_DAILY_CANDIDATES_SQL = f"""
cand AS (
  SELECT l.*, CAST(l.ts AS DATE) AS date, f.landed_at
  FROM parsed l JOIN feed_files f ON l.file_id = f.file_id
  WHERE f.interval = '1d' AND {_LAYOUT_OK_SQL} AND f.ticker IN (SELECT ticker FROM universe)
    AND l.close IS NOT NULL AND NOT isnan(l.close) AND l.ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rk
  FROM cand
), bars AS (
  SELECT l.ticker, l.date,{_NAN_TO_NULL_BARS_SQL}, l.close AS adj_close, l.volume, l.file_id
  FROM ranked l WHERE rk = 1
)"""

UPSERT_DAILY_BARS_SQL = f"""
WITH {_PARSED_LINES_SQL}, {_DAILY_CANDIDATES_SQL}
SELECT * FROM bars
"""


def current_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market statistics over the merged bars, index left out.

    A symbol has one merged bar a day, so a date has few distinct prices, and
    counting these merges the feed once instead of twice.
    """
    bars = panel.exclude_index(merged_bars(spark, data_dir), inputs.universe(spark, data_dir))
    return market.market_daily_from_counts(market.price_counts(bars))


CURRENT_MARKET_DAILY_SQL = f"""
WITH {_PARSED_LINES_SQL}, {_DAILY_CANDIDATES_SQL}
SELECT date,
       avg(adj_close) AS avg_price, median(adj_close) AS median_price, stddev_samp(adj_close) AS std_price,
       min(adj_close) AS min_price, max(adj_close) AS max_price,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, avg(volume) AS avg_volume,
       count(*) AS stock_count
FROM bars WHERE ticker NOT IN (SELECT ticker FROM universe WHERE kind = 'index')
GROUP BY date
"""


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listing: lines no clean ingest keeps, with the first reason."""
    return feed.rejected_feed_lines(
        inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir), inputs.universe(spark, data_dir)
    )


REJECTED_FEED_LINES_SQL = f"""
WITH {_PARSED_LINES_SQL}, verdict AS ({VALIDATE_FEED_FILES_SQL}),
judged AS (
  SELECT l.row_id, l.file_id, l.ticker,
         coalesce(v.reason,
                  CASE WHEN l.close IS NULL THEN 'null_close'
                       WHEN isnan(l.close) THEN 'nan_close'
                       WHEN l.ts IS NULL THEN 'bad_stamp' END) AS reason
  FROM parsed l LEFT JOIN verdict v ON l.file_id = v.file_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, counts of landed lines by problem or oddity."""
    return feed.feed_quality_report(inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir))


FEED_QUALITY_REPORT_SQL = f"""
WITH {_PARSED_LINES_SQL},
lines AS (
  SELECT l.*, coalesce({_LAYOUT_OK_SQL}, false) AS layout_ok,
         count(*) OVER (PARTITION BY l.file_id, l.stamp) AS same_stamp
  FROM parsed l LEFT JOIN feed_files f ON l.file_id = f.file_id
)
SELECT ticker,
       count(*) AS n_lines,
       count(*) FILTER (WHERE NOT layout_ok) AS n_bad_layout,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       count(*) FILTER (WHERE isnan(close)) AS n_nan_close,
       count(*) FILTER (WHERE close <= 0) AS n_nonpositive,
       count(*) FILTER (WHERE volume IS NULL) AS n_null_volume,
       count(*) FILTER (WHERE same_stamp > 1) AS n_same_stamp,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS TIME) <> TIME '00:00:00') AS n_intraday
FROM lines GROUP BY ticker
"""


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days whose daily deliveries disagree, and by how much."""
    rows = inputs.feed_rows(spark, data_dir)
    files = inputs.feed_files(spark, data_dir)
    return feed.bar_revision_audit(rows, files, merged_bars(spark, data_dir))


BAR_REVISION_AUDIT_SQL = f"""
WITH {_PARSED_LINES_SQL}, {_DAILY_CANDIDATES_SQL},
lines AS (
  SELECT l.ticker, CAST(l.ts AS DATE) AS date, l.file_id, l.close
  FROM parsed l JOIN feed_files f ON l.file_id = f.file_id
  WHERE f.interval = '1d' AND l.close IS NOT NULL AND NOT isnan(l.close) AND l.ts IS NOT NULL
), g AS (
  SELECT ticker, date, count(DISTINCT file_id) AS n_files, count(DISTINCT close) AS n_values,
         min(close) AS min_close, max(close) AS max_close
  FROM lines GROUP BY ticker, date
)
SELECT g.ticker, g.date, g.n_files, g.n_values, g.min_close, g.max_close,
       CASE WHEN g.min_close <> 0 THEN (g.max_close - g.min_close) / abs(g.min_close) * 100 END AS spread_pct,
       b.adj_close AS latest_close
FROM g LEFT JOIN bars b ON g.ticker = b.ticker AND g.date = b.date
WHERE g.n_files >= 2 AND g.n_values >= 2
"""


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after the next refresh run had started."""
    return feed.late_landed_files(inputs.feed_files(spark, data_dir), inputs.fetch_runs(spark, data_dir))


LATE_LANDED_FILES_SQL = """
WITH nxt AS (
  SELECT r.run_id, r.started_at,
         (SELECT min(o.started_at) FROM fetch_runs o WHERE o.started_at > r.started_at) AS next_started
  FROM fetch_runs r
)
SELECT f.file_id, f.run_id, f.ticker, f.landed_at, n.next_started,
       CAST(floor((epoch_us(f.landed_at) - epoch_us(n.started_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM feed_files f JOIN nxt n ON f.run_id = n.run_id
WHERE n.next_started IS NOT NULL AND f.landed_at > n.next_started
"""


def current_bar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bars as daily cells (one bar per date is one cell)."""
    return merged_bars(spark, data_dir).select(
        "ticker", "date", F.col("adj_close").alias("price"), F.lit(1).cast("bigint").alias("n_rows")
    )


def intraday_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday deliveries of all runs rolled up into one bar per symbol and day."""
    rows, files = inputs.feed_rows(spark, data_dir), inputs.feed_files(spark, data_dir)
    return feed.intraday_daily_bars(rows, files, inputs.universe(spark, data_dir))


INTRADAY_DAILY_BARS_SQL = f"""
WITH {_PARSED_LINES_SQL}, ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.ticker, l.ts
                                 ORDER BY f.landed_at DESC, l.file_id DESC, l.line_no DESC) AS rk
  FROM parsed l JOIN feed_files f ON l.file_id = f.file_id
  WHERE f.interval <> '1d' AND {_LAYOUT_OK_SQL} AND f.ticker IN (SELECT ticker FROM universe)
    AND l.close IS NOT NULL AND NOT isnan(l.close) AND l.ts IS NOT NULL
), once AS (
  SELECT l.ticker, l.ts,{_NAN_TO_NULL_BARS_SQL}, l.close, l.volume FROM ranked l WHERE rk = 1
)
SELECT ticker, CAST(ts AS DATE) AS date, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS adj_close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM once GROUP BY ticker, CAST(ts AS DATE)
"""
