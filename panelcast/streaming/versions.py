"""Tables that a stream keeps current by rewriting only the parts that a batch touches.

A table is a folder ``v=<batch>`` per micro-batch, with a folder ``part=<n>``
for each part written in it.  A part's current rows are those of its newest
version.  A batch reads versions older than itself and writes its own, so a
replayed batch gives the same table, and an interrupted one leaves no trace:
its folder has no success mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """A table below ``root`` whose rows have a whole number ``part``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _entries(self, path: str) -> list[str]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []

    def current(self, before: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The newest rows of all parts, or of some; ``before`` leaves out that version and later ones."""
        newest: dict[str, str] = {}
        versions = sorted(int(name[2:]) for name in self._entries(self.root) if name.startswith("v="))
        for version in versions:
            folder = os.path.join(self.root, f"v={version}")
            names = self._entries(folder) if before is None or version < before else []
            if "_SUCCESS" in names:
                newest |= {name: os.path.join(folder, name) for name in names if name.startswith("part=")}
        wanted = newest if parts is None else {f"part={part}" for part in parts} & newest.keys()
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*(newest[name] for name in wanted)).select(self.schema.names)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write the new rows of all parts that ``rows`` has; other parts stay as they are."""
        path = os.path.join(self.root, f"v={version}")
        rows.select(self.schema.names).write.mode("overwrite").partitionBy("part").parquet(path)


def parts_of(rows: DataFrame) -> list[int]:
    """The distinct parts in ``rows``; there are few by design."""
    return [row["part"] for row in rows.select("part").distinct().collect()]
