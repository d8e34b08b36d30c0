"""Tables written between the steps of an operator, and joins with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import fresh_output_dir

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The result has no lineage, so later steps neither repeat the work nor
    depend on the executors that did it.
    """
    path = fresh_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_keys(df: DataFrame, keys: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a table of a few narrow columns that has been written.

    Up to ``BROADCAST_ROWS`` rows go to every task, so that ``df`` is not
    shuffled; a larger table is joined through a shuffle.
    """
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)
