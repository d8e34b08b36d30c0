"""Connected components of a large undirected graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.staging import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds one row per undirected link between the long columns
    ``a`` and ``b``; repeats and self-links do no harm.  Returns ``node`` and
    ``component`` for the nodes that have a link.  Each round connects the
    neighbours of a node to the smallest of them, first the larger ones and
    then the smaller ones, until nothing changes.  A node's minimum is an
    aggregate, so a node with very many links is never gathered in one task.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    edges = written(edges, "component-links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        centre = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("centre"))
        edges = (
            both.where("other > node")
            .join(centre, "node")
            .select(F.col("other").alias("high"), F.col("centre").alias("low"))
            .distinct()
        )
        edges = written(edges, "component-links")
        lowest = edges.groupBy("high").agg(F.min("low").alias("centre"))
        edges = (
            edges.join(lowest, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("centre").alias("low"))
            .where("high <> low")
            .distinct()
        )
        edges = written(edges, "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = now
