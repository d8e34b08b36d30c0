"""Cleaning landed vendor feeds into daily price bars.

Inputs are the refresh runs (``fetch_runs``), the landed files
(``feed_files``, one per symbol and run, with the file's header) and their
data lines (``feed_rows``, the largest table).  File-level decisions are made
on the file table and joined to the lines on ``file_id``; the file side is
small enough for Spark to broadcast when its measured size allows, and the
join shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import nan_to_null
from panelcast.functions.stamps import is_midnight, parse_stamp

# Header names a usable daily-bar file must carry (exact, case-sensitive).
REQUIRED_COLUMNS = ("Open", "High", "Low", "Close", "Volume")
# One of these must name the date column.
DATE_COLUMNS = ("Date", "Datetime")

STOCK_KINDS = ("stock", "fund")
INDEX_KINDS = ("index",)

BAR_COLUMNS = ["row_id", "ticker", "ts", "date", "open", "high", "low", "adj_close", "volume"]


def layout_ok(header: Column) -> Column:
    """True when a file header has every required column and a date column."""
    has_all = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_all = has_all & F.array_contains(header, name)
    has_date = F.lit(False)
    for name in DATE_COLUMNS:
        has_date = has_date | F.array_contains(header, name)
    return F.coalesce(has_all & has_date, F.lit(False))


def usable_close(close: Column) -> Column:
    return close.isNotNull() & ~F.isnan(close)


def parse_feed_stamps(rows: DataFrame) -> DataFrame:
    """Per line: wall-clock timestamp, its day and the dropped offset."""
    return rows.select("row_id", parse_stamp(F.col("stamp")).alias("p")).select(
        "row_id", "p.ts", "p.date", "p.offset_minutes"
    )


def with_stamp(rows: DataFrame) -> DataFrame:
    """Lines with ``ts`` and ``date`` parsed from their stamp."""
    return rows.withColumn("_p", parse_stamp(F.col("stamp"))).withColumns(
        {"ts": F.col("_p.ts"), "date": F.col("_p.date")}
    ).drop("_p")


def universe_lines(rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Lines of requested symbols (exact match), with kind and position."""
    return rows.select("row_id", "ticker").join(
        universe.select("ticker", "kind", F.col("position").cast("bigint").alias("position")), "ticker"
    ).select("row_id", "ticker", "kind", "position")


def run_date_ranges(runs: DataFrame) -> DataFrame:
    """Each run's fetch range ``start_date <= date < end_date``.

    NULL bounds default to ``as_of - 365*lookback_years`` days and ``as_of``;
    the range never depends on the current clock.
    """
    start = F.coalesce(
        F.try_to_date(F.col("start_date"), "yyyy-MM-dd"),
        F.date_sub(F.col("as_of"), F.col("lookback_years") * 365),
    )
    end = F.coalesce(F.try_to_date(F.col("end_date"), "yyyy-MM-dd"), F.col("as_of"))
    return runs.select(
        "run_id",
        start.alias("start_date"),
        end.alias("end_date"),
    ).withColumn("n_days", F.datediff("end_date", "start_date").cast("bigint"))


def file_line_stats(rows: DataFrame) -> DataFrame:
    """Per file: line count and count of lines with a usable close."""
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(usable_close(F.col("close")), 1)).alias("n_usable"),
    )


def validate_feed_files(files: DataFrame, rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Accept or reject every landed file, with the first failing reason.

    Reasons in order: ``empty``, ``missing_column``, ``not_requested``,
    ``no_usable_close``.
    """
    stats = file_line_stats(rows)
    requested = universe.select("ticker", F.lit(True).alias("_requested"))
    joined = files.join(stats, "file_id", "left").join(requested, "ticker", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    n_usable = F.coalesce(F.col("n_usable"), F.lit(0)).cast("bigint")
    reason = (
        F.when(n_rows == 0, F.lit("empty"))
        .when(~layout_ok(F.col("header")), F.lit("missing_column"))
        .when(F.col("_requested").isNull(), F.lit("not_requested"))
        .when(n_usable == 0, F.lit("no_usable_close"))
    )
    return joined.select(
        "file_id",
        "ticker",
        "run_id",
        n_rows.alias("n_rows"),
        n_usable.alias("n_usable"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def quarantined_lines(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of the files that :func:`validate_feed_files` rejected, with the file's reason."""
    return rows.join(verdicts.where(~F.col("accepted")).select("file_id", "reason"), "file_id")


def eligible_files(files: DataFrame, universe: DataFrame, kinds) -> DataFrame:
    """Files with a usable layout whose ticker is requested with one of ``kinds``."""
    wanted = universe.where(F.col("kind").isin(*kinds)).select("ticker")
    return files.where(layout_ok(F.col("header"))).join(wanted, "ticker", "left_semi")


def clean_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files with a usable close and a parsed stamp."""
    keep = files.select("file_id", "run_id")
    lines = rows.where(F.col("close").isNotNull() & ~F.isnan(F.col("close"))).join(keep, "file_id")
    return with_stamp(lines)


def ingest_lines(
    rows: DataFrame, files: DataFrame, runs: DataFrame, universe: DataFrame, kinds=STOCK_KINDS
) -> DataFrame:
    """Clean bars of the given files, each with its ``file_id`` and ``run_id``.

    Files need a usable layout and a requested ticker of one of ``kinds``;
    lines need a usable close and a wall-clock day inside their run's range.
    A line lies in one file and a file in one run, so each line appears at
    most once.  Repeated lines, several lines per day and intraday times
    are all kept.
    """
    lines = clean_lines(rows, eligible_files(files, universe, kinds)).join(run_date_ranges(runs), "run_id")
    kept = lines.where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date")))
    return kept.select(
        "row_id",
        "file_id",
        "run_id",
        "ticker",
        "ts",
        "date",
        nan_to_null(F.col("open")).alias("open"),
        nan_to_null(F.col("high")).alias("high"),
        nan_to_null(F.col("low")).alias("low"),
        F.col("close").alias("adj_close"),
        "volume",
    )


def ingest_bars(
    rows: DataFrame, files: DataFrame, runs: DataFrame, universe: DataFrame, run_id: int, kinds=STOCK_KINDS
) -> DataFrame:
    """Clean bars of one refresh run (see :func:`ingest_lines`)."""
    run_files = files.where(F.col("run_id") == F.lit(run_id))
    run_rows = runs.where(F.col("run_id") == F.lit(run_id))
    return ingest_lines(rows, run_files, run_rows, universe, kinds).select(*BAR_COLUMNS)


def ingest_all_runs(
    rows: DataFrame, files: DataFrame, runs: DataFrame, universe: DataFrame, kinds=STOCK_KINDS
) -> DataFrame:
    """Bars of every run at once with their ``run_id``: the union of
    :func:`ingest_bars` over all runs."""
    return ingest_lines(rows, files, runs, universe, kinds).select(
        "row_id", "run_id", *[c for c in BAR_COLUMNS if c != "row_id"]
    )


def missing_tickers(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Requested stocks and funds without a bar, and how many there are.

    The count is one aggregated row that joins every result row, so the rows
    themselves never meet in one task.
    """
    wanted = universe.where(F.col("kind").isin(*STOCK_KINDS)).select(
        "ticker", F.col("position").cast("bigint").alias("position")
    )
    missing = wanted.join(bars.select("ticker").distinct(), "ticker", "left_anti")
    return missing.join(F.broadcast(missing.agg(F.count(F.lit(1)).alias("n_missing"))))


def daily_candidates(rows: DataFrame, files: DataFrame, universe: DataFrame) -> DataFrame:
    """Lines eligible for the merged daily bar table: daily files, usable
    layout, requested ticker of any kind, usable close, valid stamp."""
    return _delivered_lines(rows, files.where(F.col("interval") == "1d"), universe)


def _delivered_lines(rows: DataFrame, files: DataFrame, universe: DataFrame) -> DataFrame:
    keep = eligible_files(files, universe, ("stock", "fund", "index")).select("file_id", "landed_at")
    lines = rows.where(usable_close(F.col("close"))).join(keep, "file_id")
    return with_stamp(lines).where(F.col("date").isNotNull())


def intraday_daily_bars(rows: DataFrame, files: DataFrame, universe: DataFrame) -> DataFrame:
    """One bar per ticker and day from the lines of intraday files.

    Of several lines with the same time the one delivered last counts.  The
    first shuffle is by ticker and time and the second one carries partial
    bars, so a symbol with very many lines is spread over all tasks.
    """
    lines = _delivered_lines(rows, files.where(F.col("interval") != "1d"), universe)
    prices = [nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low")]
    latest = F.max(F.struct("landed_at", "file_id", "line_no", *prices, "close", "volume")).alias("b")
    bars = lines.groupBy("ticker", "ts").agg(latest).select("ticker", "ts", F.to_date("ts").alias("date"), "b.*")
    return bars.groupBy("ticker", "date").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def latest_delivery(candidates: DataFrame) -> DataFrame:
    """Keep, per (ticker, date), the line of the latest landed file.

    Ties go to the larger ``file_id``, then the larger ``line_no``.  This is
    a ``max`` over a struct, so Spark combines map-side before the shuffle
    and a symbol-day with many deliveries never gathers in one buffer.
    The merge is associative: applying it run by run in any grouping gives
    the same table as one merge of everything.
    """
    best = candidates.groupBy("ticker", "date").agg(
        F.max(
            F.struct(
                "landed_at",
                "file_id",
                "line_no",
                nan_to_null(F.col("open")).alias("open"),
                nan_to_null(F.col("high")).alias("high"),
                nan_to_null(F.col("low")).alias("low"),
                F.col("close").alias("adj_close"),
                "volume",
            )
        ).alias("b")
    )
    return best.select(
        "ticker",
        "date",
        "b.open",
        "b.high",
        "b.low",
        "b.adj_close",
        "b.volume",
        "b.file_id",
        "b.landed_at",
        "b.line_no",
    )


def merge_bars(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` bars into ``current``: changed keys update, new
    keys insert.  Both sides carry ``landed_at`` and ``line_no``."""
    cols = ["ticker", "date", "open", "high", "low", "adj_close", "volume", "file_id", "landed_at", "line_no"]
    both = current.select(*cols).unionByName(incoming.select(*cols)).withColumnRenamed("adj_close", "close")
    return latest_delivery(both)


UPSERT_COLUMNS = ["ticker", "date", "open", "high", "low", "adj_close", "volume", "file_id"]


def upsert_daily_bars(rows: DataFrame, files: DataFrame, universe: DataFrame) -> DataFrame:
    """One current bar per (ticker, date) over all runs: latest delivery wins."""
    return latest_delivery(daily_candidates(rows, files, universe))


def rejected_feed_lines(rows: DataFrame, files: DataFrame, universe: DataFrame) -> DataFrame:
    """Every line that no run's clean ingest keeps, ignoring date ranges.

    The reason is the file's rejection reason, else ``null_close``,
    ``nan_close`` or, for a stamp that is no valid date, ``bad_stamp``.
    """
    verdict = validate_feed_files(files, rows, universe).select("file_id", F.col("reason").alias("file_reason"))
    lines = with_stamp(rows).join(verdict, "file_id", "left")
    reason = F.coalesce(
        F.col("file_reason"),
        F.when(F.col("close").isNull(), F.lit("null_close"))
        .when(F.isnan(F.col("close")), F.lit("nan_close"))
        .when(F.col("date").isNull(), F.lit("bad_stamp")),
    )
    return lines.select("row_id", "file_id", "ticker", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_quality_report(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per ticker of the lines: counts of each problem or oddity.

    Two aggregation levels: per (ticker, file, stamp) first, which also
    yields the repeated-stamp groups, then per ticker.  Both combine
    map-side, so a symbol holding a large share of the lines is summed in
    parallel before its single final row is built.
    """
    layout = files.select("file_id", layout_ok(F.col("header")).alias("_layout_ok"))
    lines = rows.join(layout, "file_id", "left").withColumn("_ts", parse_stamp(F.col("stamp")).getField("ts"))
    close = F.col("close")
    per_stamp = lines.groupBy("ticker", "file_id", "stamp").agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(~F.coalesce(F.col("_layout_ok"), F.lit(False)), 1)).alias("bad_layout"),
        F.count(F.when(close.isNull(), 1)).alias("null_close"),
        F.count(F.when(F.isnan(close), 1)).alias("nan_close"),
        F.count(F.when(close <= 0, 1)).alias("nonpositive"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volume"),
        F.count(F.when(F.col("_ts").isNotNull() & ~is_midnight(F.col("_ts")), 1)).alias("intraday"),
    )
    return per_stamp.groupBy("ticker").agg(
        F.sum("c").cast("bigint").alias("n_lines"),
        F.sum("bad_layout").cast("bigint").alias("n_bad_layout"),
        F.sum("null_close").cast("bigint").alias("n_null_close"),
        F.sum("nan_close").cast("bigint").alias("n_nan_close"),
        F.sum("nonpositive").cast("bigint").alias("n_nonpositive"),
        F.sum("null_volume").cast("bigint").alias("n_null_volume"),
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("bigint").alias("n_same_stamp"),
        F.sum("intraday").cast("bigint").alias("n_intraday"),
    )


def bar_revision_audit(rows: DataFrame, files: DataFrame, bars: DataFrame) -> DataFrame:
    """Symbol-days delivered by several daily files with differing closes.

    ``bars`` is the merged table of :func:`upsert_daily_bars`; its close is
    reported as the winning value.
    """
    daily = files.where(F.col("interval") == "1d").select("file_id")
    lines = with_stamp(rows.where(usable_close(F.col("close"))).join(daily, "file_id")).where(
        F.col("date").isNotNull()
    )
    # Most days have one file or one close.  Extremes tell them apart in little
    # memory, so that distinct values are counted on revised days only.
    days = lines.groupBy("ticker", "date").agg(
        *(extreme(c).alias(f"{name}_{c}") for c in ("file_id", "close") for name, extreme in (("low", F.min), ("high", F.max)))
    )
    disputed = days.where("low_file_id < high_file_id and low_close < high_close").select("ticker", "date")
    grouped = lines.join(disputed, ["ticker", "date"], "left_semi").groupBy("ticker", "date").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct("close").alias("n_values"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    revised = grouped.where((F.col("n_files") >= 2) & (F.col("n_values") >= 2))
    spread = F.when(
        F.col("min_close") != 0, (F.col("max_close") - F.col("min_close")) / F.abs(F.col("min_close")) * 100
    )
    latest = bars.select("ticker", "date", F.col("adj_close").alias("latest_close"))
    return revised.join(latest, ["ticker", "date"], "left").select(
        "ticker",
        "date",
        F.col("n_files").cast("bigint").alias("n_files"),
        F.col("n_values").cast("bigint").alias("n_values"),
        "min_close",
        "max_close",
        spread.alias("spread_pct"),
        "latest_close",
    )


def late_landed_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files that landed after the next run had started.

    ``next_started`` comes from the run table alone (one row per run, a
    small fixed table), then joins to the files by ``run_id``.
    """
    starts = runs.select(F.col("started_at").alias("s")).distinct()
    nxt = starts.withColumn("next_started", F.lead("s").over(Window.orderBy("s")))
    run_next = runs.select("run_id", "started_at").join(nxt, F.col("started_at") == F.col("s")).select(
        "run_id", "started_at", "next_started"
    )
    delay = F.floor((F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000))
    return (
        files.join(run_next, "run_id")
        .where(F.col("next_started").isNotNull() & (F.col("landed_at") > F.col("next_started")))
        .select(
            "file_id",
            "run_id",
            "ticker",
            "landed_at",
            "next_started",
            delay.cast("bigint").alias("delay_seconds"),
        )
    )
