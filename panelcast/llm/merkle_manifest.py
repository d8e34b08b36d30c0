"""Manifest of a dataset as a hash tree, with a proof for every row.

The rows of each language form a tree: leaves in order of doc_id, and every
eight neighbours under one parent, up to one root.  These roots are the leaves
of a last tree, ordered by language.  A node is labelled with the interval of
leaf ranks that it covers, so no pointers are kept.  Intervals of one level
start at multiples of its width, so the parent whose interval contains a node
is found by an equal join, level by level, and a node's siblings are what is
left of the parent's interval without its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.staging import join_keys, written

CHILDREN = 8
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_ROWS_BITS = 33  # monotonically_increasing_id holds the row number of a partition in so many low bits
_PATH = "array<struct<before:string,after:string>>"


def row_digest(**replaced: Column) -> Column:
    """SHA-256 of a row: its columns as byte count, colon and value, or a hyphen for null; some may be replaced."""
    values = [replaced.get(name, F.col(name)).cast("string") for name in ROW_COLUMNS]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256
    )


def _ranked(leaves: DataFrame) -> DataFrame:
    """Give each leaf the interval ``first`` to ``last`` (exclusive) of its rank within its tree, and the tree's ``size``.

    Leaves are sorted over all tasks, and a tree may span many of them: a
    leaf's rank is its place in its task after the tree's leaves in earlier tasks.
    """
    order = ["tree", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = written(placed, "sorted-leaves").withColumn("task", F.shiftright("place", _ROWS_BITS))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("begin"), F.count("*").alias("leaves"))
    tree = Window.partitionBy("tree")
    before = F.sum("leaves").over(tree.orderBy("task")) - F.col("leaves")
    runs = runs.select("tree", "task", (before - F.col("begin")).alias("shift"), F.sum("leaves").over(tree).alias("size"))
    first = F.col("place") + F.col("shift")
    return join_keys(placed, written(runs, "leaf-runs"), ["tree", "task"], "inner").select(
        "tree", "key", "digest", "received", "size", first.alias("first"), (first + 1).alias("last")
    )


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes that cover ``width`` leaves each, over all trees that still have several nodes."""
    kept = [name for name in ("key", "received") if name in nodes.columns]
    several = nodes.where(F.col("size") > width // CHILDREN)
    groups = several.groupBy("tree", "size", (F.col("first") - F.col("first") % width).alias("start")).agg(
        F.max("last").alias("last"), F.sort_array(F.collect_list(F.struct("first", "last", "digest", *kept))).alias("children")
    )
    digest = F.sha2(F.array_join("children.digest", ""), 256)
    return groups.select("tree", "size", F.col("start").alias("first"), "last", "children", digest.alias("digest"))


def _siblings(family: Column, first: Column, last: Column) -> Column:
    """One step of a path: the digests in a parent's interval before and after the interval from first to last."""
    before = F.filter(family, lambda node: node["last"] <= first)
    after = F.filter(family, lambda node: node["first"] >= last)
    return F.array(F.struct(*(F.array_join(side["digest"], "").alias(name) for side, name in ((before, "before"), (after, "after")))))


def _with_paths(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Add the path from each node to its root, by way of the level above, whose nodes cover ``width`` leaves and have paths."""
    parents = above.select("tree", F.col("first").alias("start"), F.col("children").alias("family"), F.col("path").alias("upper"))
    joined = nodes.withColumn("start", F.col("first") - F.col("first") % width).join(parents, ["tree", "start"], "left")
    path = F.concat(_siblings(F.col("family"), F.col("first"), F.col("last")), F.col("upper"))
    return joined.select(*nodes.columns, F.coalesce(path, F.array().cast(_PATH)).alias("path"))


def hash_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a hash tree over the leaves of each ``tree``, ordered by ``key``.

    ``leaves`` has tree, key, digest and received (another digest that goes
    with the leaf, or null).  Returns the leaves with their ``path``, which has
    the digests before and after the node at every level up to the root, and a
    table of each tree's root.
    """
    leaves = written(_ranked(leaves), "ranked-leaves")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [], 1
    while width < largest:
        width *= CHILDREN
        levels.append(written(_parents(levels[-1] if levels else leaves, width), "tree-level"))

    lone = leaves.where("size = 1")
    roots = lone.select("tree", F.col("digest").alias("root"))
    members = lone.select("tree", "key", "digest", "received", F.array().cast(_PATH).alias("path"))
    for i, level in enumerate(levels, 1):
        finished = level.where(F.col("size") <= CHILDREN**i)
        roots = roots.unionByName(finished.select("tree", F.col("digest").alias("root")))
    if levels:
        above = levels[-1].withColumn("path", F.array().cast(_PATH))
        for i in range(len(levels) - 1, 0, -1):
            above = _with_paths(levels[i - 1], above, CHILDREN ** (i + 1))
        leaf = above.select("tree", "children", "path", F.explode("children").alias("leaf"))
        path = F.concat(_siblings(F.col("children"), F.col("leaf.first"), F.col("leaf.last")), F.col("path"))
        members = members.unionByName(leaf.select("tree", "leaf.key", "leaf.digest", "leaf.received", path.alias("path")))
    return members, written(roots, "tree-roots")


def folded(path: Column, digest: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verified_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """A proof for every document, and whether its text as received still fits the manifest.

    ``docs`` needs doc_id, source, lang, n_chars and text; ``received`` names
    the column that holds the text of the copy to verify.  Returns doc_id, leaf
    (digest of the row), subroot (root of its language), root (of the table),
    path (digests before and after the node, from the leaf up to the root),
    folded_root (recomputed from the received text) and verified.

    Null and empty values have different digests.  A null lang is a tree of
    its own.  Repeated rows are leaves of their own, and rows that share a
    doc_id are ordered by digest.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    received_digest = F.when(~F.col(received).eqNullSafe(F.col("text")), row_digest(text=F.col(received)))
    leaves = docs.select(
        tree.alias("tree"), F.col("doc_id").alias("key"), row_digest().alias("digest"), received_digest.alias("received")
    )
    members, subroots = hash_trees(written(leaves, "row-digests"))
    languages = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("received")
    )
    tops, roots = hash_trees(languages)
    tops = tops.join(roots, "tree").select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top"), "root")
    rows = join_keys(members, written(tops, "language-roots"), "tree", "inner")
    rows = rows.withColumn("path", F.concat("path", "top"))
    rows = rows.withColumn("folded_root", folded(F.col("path"), F.coalesce("received", "digest")))
    return rows.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
