"""Loading the input tables of one data folder.

Each query function of the ``plans`` modules takes ``(spark, data_dir)``,
where ``data_dir`` holds one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import load_price_panel, read_table, table_path


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel, NaN prices turned into NULL."""
    return load_price_panel(spark, table_path(data_dir, "price_panel"))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universe")


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")
