"""Streaming versions of ingest, daily statistics and correlations.

Sources are Parquet files arriving in a folder (or one landed file), read
with an explicit schema.  Every query keeps a checkpoint, so a restart resumes
where it stopped: the Parquet file sink commits each batch exactly once, and
the tables that statistics are kept in are versioned by batch
(:mod:`panelcast.streaming.versions`), so a replayed batch counts once.  Each job drains what is available
(``trigger(availableNow=True)``) and returns the result table read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import correlation, feed, market, panel
from panelcast.plans import inputs
from panelcast.session import fresh_output_dir
from panelcast.sources.tables import FEED_ROWS_SCHEMA, PRICE_PANEL_SCHEMA, clean_panel_prices, table_path
from panelcast.streaming.versions import VersionedTable, parts_of

STREAM_BAR_COLUMNS = ["row_id", "run_id", "ticker", "ts", "date", "open", "high", "low", "adj_close", "volume"]


INT, LONG, DOUBLE = T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path``, all that have arrived or so many per micro-batch.

    ``path`` is a folder that receives files, or a single landed file (then
    its folder is the base path and only that file is read).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, name + "*"))
    return reader.parquet(path)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------- ingest


def ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str, source: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Clean bars of every run from a stream of feed lines.

    Files, runs and the universe are static tables joined to the stream;
    each line belongs to one file and so one run.  The Parquet sink and its
    checkpoint make every line land exactly once, across restarts.
    """
    lines = file_stream(spark, source or table_path(data_dir, "feed_rows"), FEED_ROWS_SCHEMA, files_per_trigger)
    bars = feed.ingest_lines(
        lines,
        inputs.feed_files(spark, data_dir),
        inputs.fetch_runs(spark, data_dir),
        inputs.universe(spark, data_dir),
    ).select(*STREAM_BAR_COLUMNS)
    table, ckpt = os.path.join(out_dir, "bars"), os.path.join(out_dir, "checkpoint")
    query = (
        bars.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.parquet(table).select(*STREAM_BAR_COLUMNS)


def stream_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed feed lines into the clean bar table; returns the table."""
    return ingest_stream(spark, data_dir, out_dir or fresh_output_dir(spark, "stream-ingest"))


# ------------------------------------------------------- market statistics


def _stock_rows(spark: SparkSession, data_dir: str, source: str | None, files_per_trigger: int | None) -> DataFrame:
    rows = file_stream(spark, source or table_path(data_dir, "price_panel"), PRICE_PANEL_SCHEMA, files_per_trigger)
    usable = panel.usable_rows(clean_panel_prices(rows))
    return panel.exclude_index(usable, inputs.universe(spark, data_dir))


def _kept_current(rows: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give every new micro-batch of ``rows`` to ``update`` until the source is drained."""
    query = (
        rows.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def _month(date: str = "date") -> Column:
    return (F.year(date) * 12 + F.month(date)).alias("part")


PRICE_COUNT_SCHEMA = _schema(part=INT, date=T.DateType(), price=DOUBLE, n=LONG, volume=LONG, volumes=LONG)
MARKET_STATE_SCHEMA = _schema(
    part=INT,
    date=T.DateType(),
    **{name: LONG if name in ("total_volume", "stock_count") else DOUBLE for name in market.MARKET_COLUMNS[1:]},
)


def market_stream(
    spark: SparkSession, data_dir: str, out_dir: str, source: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Daily market statistics maintained over a stream of panel rows.

    The state is a table of row counts per date and distinct price.  A batch
    reads and rewrites only the months it has rows for, however late they
    come, and derives the statistics of those months from the counts.
    """
    counts = VersionedTable(spark, os.path.join(out_dir, "price_counts"), PRICE_COUNT_SCHEMA)
    daily = VersionedTable(spark, os.path.join(out_dir, "market_daily"), MARKET_STATE_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = market.price_counts(batch).select(_month(), "*")
        months = parts_of(new)
        if not months:
            return
        together = counts.current(batch_id, months).unionByName(new).groupBy("part", "date", "price")
        counts.write(together.agg(*(F.sum(name).alias(name) for name in ("n", "volume", "volumes"))), batch_id)
        current = counts.current(batch_id + 1, months)
        daily.write(market.market_daily_from_counts(current).select(_month(), "*"), batch_id)

    _kept_current(_stock_rows(spark, data_dir, source, files_per_trigger), update, os.path.join(out_dir, "checkpoint"))
    return daily.current().select(*market.MARKET_COLUMNS)


def stream_market_aggregate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored panel into daily market statistics; returns the final state."""
    return market_stream(spark, data_dir, out_dir or fresh_output_dir(spark, "stream-market"))


# ----------------------------------------------------------- correlations


CELL_SCHEMA = _schema(part=INT, ticker=T.StringType(), date=T.DateType(), price_sum=DOUBLE, n_rows=LONG)
ORIGIN_SCHEMA = _schema(part=INT, ticker=T.StringType(), origin=DOUBLE)
PAIR_STATE_SCHEMA = T.StructType([*_schema(part=INT), *correlation.MOMENT_SCHEMA])
# Fixed for the life of a stream, since it decides in which part a pair is stored.
PAIR_BLOCKS = 16


def correlation_stream(
    spark: SparkSession, data_dir: str, out_dir: str, source: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Pairwise correlations kept current over a stream of panel rows.

    The state is the count and power sums of every pair, from which its
    correlation follows, and the daily prices behind them by month.  A batch
    reads the dates it has rows for, takes the old prices of these dates out
    of the sums and adds the new ones; only parts with a pair that changed are
    rewritten.  Prices count from each series' first one, so that sums stay
    small beside the differences they must show.
    """
    cells = VersionedTable(spark, os.path.join(out_dir, "cells"), CELL_SCHEMA)
    origins = VersionedTable(spark, os.path.join(out_dir, "origins"), ORIGIN_SCHEMA)
    pairs = VersionedTable(spark, os.path.join(out_dir, "pairs"), PAIR_STATE_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(_month(), "ticker", "date", F.col("adj_close").alias("price_sum"), F.lit(1).cast("bigint").alias("n_rows"))
        months = parts_of(new)
        if not months:
            return
        old = cells.current(batch_id, months)
        together = old.unionByName(new).groupBy("part", "ticker", "date")
        cells.write(together.agg(F.sum("price_sum").alias("price_sum"), F.sum("n_rows").alias("n_rows")), batch_id)

        known = origins.current(batch_id)
        first = new.groupBy("ticker").agg(F.min(F.struct("date", "price_sum"))["price_sum"].alias("origin"))
        added = first.join(known, "ticker", "left_anti").select(F.lit(0).alias("part"), "ticker", "origin")
        origins.write(known.unionByName(added), batch_id)

        price = F.col("price_sum") / F.col("n_rows")
        after = cells.current(batch_id + 1, months).join(new.select("date").distinct(), "date", "left_semi")
        both = (
            after.select("ticker", "date", price.alias("after"))
            .join(old.select("ticker", "date", price.alias("before")), ["ticker", "date"], "left")
            .join(origins.current(batch_id + 1).select("ticker", "origin"), "ticker")
        )
        moved = both.select("ticker", "date", *((F.col(name) - F.col("origin")).alias(name) for name in ("before", "after")))
        blocks = [correlation.block_of(ticker, PAIR_BLOCKS) for ticker in ("ticker_a", "ticker_b")]
        part = F.least(*blocks) * PAIR_BLOCKS + F.greatest(*blocks)
        # Groups hold a bounded number of series, however many share a part of the table.
        n_blocks = max(PAIR_BLOCKS, correlation.block_count(origins.current(batch_id + 1)))
        changes = correlation.moment_changes(moved, n_blocks).select(part.alias("part"), "*").persist()
        try:
            touched = pairs.current(batch_id, parts_of(changes)).unionByName(changes).groupBy("part", "ticker_a", "ticker_b")
            pairs.write(touched.agg(*(F.sum(name).alias(name) for name in correlation.MOMENTS)), batch_id)
        finally:
            changes.unpersist()

    _kept_current(_stock_rows(spark, data_dir, source, files_per_trigger), update, os.path.join(out_dir, "checkpoint"))
    return correlation.correlations_from_moments(origins.current(), pairs.current().drop("part"), PAIR_BLOCKS)


def stream_price_correlations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored panel into pairwise correlations; returns the final state."""
    return correlation_stream(spark, data_dir, out_dir or fresh_output_dir(spark, "stream-correlations"))
