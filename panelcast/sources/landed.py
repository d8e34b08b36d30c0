"""Landed vendor CSV files as the file and line tables ingest works on.

Vendors deliver one CSV per symbol under ``<root>/ticker=<SYMBOL>/``; files
differ in layout (``Date`` or ``Datetime``, with or without ``Volume``,
extra columns).  A CSV reader applies one schema by position to every file,
so instead all files are scanned once as text: each file's header line is
found, and every data line's fields are looked up by name in its own
file's header.  The result has the shape of the ``feed_files`` and
``feed_rows`` tables, so validation and clean ingest apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Column names the line table takes from a file, and the header names that
# supply them (the first name present wins).
FIELD_SOURCES = {
    "stamp": ("Date", "Datetime"),
    "open": ("Open",),
    "high": ("High",),
    "low": ("Low",),
    "close": ("Close",),
    "volume": ("Volume",),
    "dividends": ("Dividends",),
    "stock_splits": ("Stock Splits",),
}


def _field(fields, header, names) -> F.Column:
    pos = F.lit(0)
    for name in reversed(names):
        p = F.array_position(header, name)
        pos = F.when(p > 0, p).otherwise(pos)
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def _numbered(text: DataFrame) -> DataFrame:
    """Add ``line_no``, counted from 1 in each file.

    A file's lines are numbered within the blocks that tasks read, and a
    block starts after the lines of the blocks before it.  So only counts by
    block are shuffled, and a retried task gives the same numbers.
    """
    blocks = text.groupBy("file_id", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    starts = blocks.select("file_id", "block", offset.alias("offset"))
    return text.join(starts, ["file_id", "block"]).withColumn("line_no", (F.col("at") + F.col("offset")).cast("int"))


def read_landed_csv(
    spark: SparkSession, root: str, run_id: int | None = None, interval: str = "1d"
) -> tuple[DataFrame, DataFrame]:
    """``(files, rows)`` of the CSV files under ``root``.

    ``files``: file_id, run_id, ticker, path, header, interval, landed_at,
    n_lines.  ``rows``: row_id, file_id, ticker, line_no, stamp, open, high,
    low, close, volume, dividends, stock_splits.  ``ticker`` is the text
    after ``ticker=`` in the folder's name, and ``interval`` is what was asked
    of the vendor.  Empty strings and non-numeric prices become NULL; ``NaN``
    stays NaN, as the vendor wrote it.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.url_decode(F.regexp_extract("_metadata.file_path", "/ticker=([^/]*)/[^/]*$", 1)).alias("ticker"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value"),
        )
        .withColumn("file_id", F.xxhash64("path"))
    )
    # A header line names its columns, so it does not start with a digit.
    is_header = ~F.col("value").rlike(r"^\s*\d")
    headers = text.where(is_header).groupBy("file_id").agg(
        F.min("value").alias("header_line")
    )
    counts = text.where(~is_header).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    files = (
        text.select("file_id", "ticker", "path", "landed_at")
        .distinct()
        .join(headers, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            F.lit(run_id).cast("bigint").alias("run_id"),
            "ticker",
            "path",
            F.transform(F.split(F.coalesce("header_line", F.lit("")), ","), lambda c: F.trim(c)).alias("header"),
            F.lit(interval).alias("interval"),
            "landed_at",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )
    lines = _numbered(text).where(~is_header).join(files.select("file_id", "header"), "file_id")
    fields = F.transform(F.split(F.col("value"), ","), lambda c: F.trim(c))
    lines = lines.withColumn("_f", fields)
    picked = {name: _field(F.col("_f"), F.col("header"), src) for name, src in FIELD_SOURCES.items()}
    rows = lines.select(
        F.xxhash64("file_id", "line_no").alias("row_id"),
        "file_id",
        "ticker",
        "line_no",
        picked["stamp"].alias("stamp"),
        *[picked[c].try_cast("double").alias(c) for c in ("open", "high", "low", "close")],
        picked["volume"].try_cast("double").try_cast("bigint").alias("volume"),
        picked["dividends"].try_cast("double").alias("dividends"),
        picked["stock_splits"].try_cast("double").alias("stock_splits"),
    )
    return files, rows


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """A panel written as CSV with a header (``Date, Open, High, Low, Adj
    Close, Volume, Ticker`` or the lower-case names), typed and with NaN
    prices as NULL."""
    raw = spark.read.option("header", True).csv(path)
    rename = {c: c.strip().lower().replace(" ", "_") for c in raw.columns}
    df = raw.select([F.col(f"`{c}`").alias(n) for c, n in rename.items()])
    typed = df.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.to_date(F.substring("date", 1, 10)).alias("date"),
        *[F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")).alias(c)
          for c in ("open", "high", "low", "adj_close")],
        F.col("volume").try_cast("double").try_cast("bigint").alias("volume"),
    )
    return typed
