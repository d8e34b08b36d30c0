"""Typed readers for the input tables.

Every reader applies an explicit schema, so a file never decides its own
column types, and Parquet scans keep predicate pushdown and column pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numeric import nan_to_null

PRICE_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

FEED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("interval", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
    ]
)

FETCH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("lookback_years", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

UNIVERSE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "price_panel": PRICE_PANEL_SCHEMA,
    "feed_rows": FEED_ROWS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "universe": UNIVERSE_SCHEMA,
}

PRICE_COLUMNS = ("open", "high", "low", "adj_close")


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``: a Parquet file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_price_panel(spark: SparkSession, path: str) -> DataFrame:
    """The stored price panel with NaN prices turned into NULL.

    Spark's ``avg`` and ``max`` skip NULL but propagate NaN, so every later
    aggregate relies on this step.  All rows are kept, repeats included.
    """
    df = spark.read.schema(PRICE_PANEL_SCHEMA).parquet(path)
    return clean_panel_prices(df)


def clean_panel_prices(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in the price columns of a panel-shaped frame."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS})


def read_feed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed lines with the explicit line schema."""
    return spark.read.schema(FEED_ROWS_SCHEMA).parquet(path)
