"""How quality filters interact: what each one removes in every order in which they can run.

Documents are first counted by the set of filters that they fail.  The orders
of the filters are ranked lexicographically, so all orders that begin alike
are neighbours: a document that fails a given set is removed at a given step
in whole intervals of ranks.  Its count is added at the start of each interval
and taken off at the end, and one running sum over the ranks gives the totals
of every order.  No document is looked at again for another order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.expressions import words_of
from panelcast.llm.staging import written

# A: few words, B: few distinct words, C: many capitals, D: markup symbols, E: copy of another document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MEASURES = ("documents", "good", "toxic")


def failed_by_text(text: Column, words: Column) -> Column:
    """The filters A to D that a text fails, as a sum of powers of two; ``words`` are the text's words."""
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((failed.cast("int") * (1 << i) for i, failed in enumerate(fails)), F.lit(0))


def removal_intervals(failed: int, left: str = FILTERS, first: int = 0) -> Iterator[tuple[int, int, int]]:
    """Step at which a document failing these filters is removed, with the ranks of the orders: first, and end exclusive."""
    width = factorial(len(left) - 1)
    for i, name in enumerate(left):
        if failed >> FILTERS.index(name) & 1:
            yield len(FILTERS) - len(left) + 1, first + i * width, first + (i + 1) * width
        elif len(left) > 1:
            yield from removal_intervals(failed, left.replace(name, ""), first + i * width)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``failed`` (a set of filters), and how many of them are labelled good or toxic.

    Copies have the same text, so they fail the same of the filters A to D.
    Each text's first document passes E and all others fail it: counting all
    documents and then the first ones gives both without a join of copies.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words_of(text).alias("words"))
    rows = words.select(
        "doc_id", "part", failed_by_text(F.col("text"), F.col("words")).alias("failed"), F.unhex(F.sha2("text", 256)).alias("text_key")
    )
    label = labels.groupBy("doc_id").agg(
        *(F.max((F.col(column) == 1).cast("int")).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic")))
    )
    known = rows.join(label, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("documents", F.lit(1))
    known = written(known, "filter-failures")
    fields = ["part", "failed", *MEASURES]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", *fields)).alias("first")
    firsts = known.groupBy("text_key").agg(first).select(*(f"first.{name}" for name in fields))
    copies = known.select((F.col("failed") + COPY).alias("copy_failed"), "*").drop("failed").withColumnRenamed("copy_failed", "failed")
    not_copies = firsts.select("part", (F.col("failed") + COPY).alias("failed"), *((-F.col(name)).alias(name) for name in MEASURES))
    rows = copies.select(fields).unionByName(firsts).unionByName(not_copies)
    return rows.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in MEASURES))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes per part of the corpus, for all orders of the filters.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and
    toxic.  Returns a row per part (source, empty if null), filter_order and
    step, with counts of documents: kept after the step, removed at it,
    redundant (failing its filter but gone before), unique_fails (failing its
    filter alone), good_lost and toxic_lost (removed here and labelled so), and
    shapley (removed by its filter, over all orders).

    A null text counts as empty.  Of documents with the same text all but the
    one with the smallest doc_id are copies, also where a row repeats; a null
    doc_id comes last and has no label.  If a doc_id has several labels, any of
    them counts.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = written(failure_counts(docs, labels), "filter-counts")
    edges = [
        (failed, step, rank, sign)
        for failed in range(1, 2 ** len(FILTERS))
        for step, first, end in removal_intervals(failed)
        for rank, sign in ((first, 1), (end, -1))
    ]
    edges = spark.createDataFrame(edges, "failed int, step int, rank int, sign int")
    changes = counts.join(F.broadcast(edges), "failed").select(
        "part", "step", "rank", *((F.col(name) * F.col("sign")).alias(name) for name in MEASURES)
    )

    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    names = F.array(*map(F.lit, FILTERS))
    fails = [F.sum(F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("documents")).otherwise(0)) for i in range(len(FILTERS))]
    alone = [F.sum(F.when(F.col("failed") == 1 << i, F.col("documents")).otherwise(0)) for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(F.sum("documents").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    ranks = F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) - 1))
    grid = parts.select("*", F.explode(steps).alias("step")).select("*", F.explode(ranks).alias("rank"))

    change = changes.groupBy("part", "step", "rank").agg(*(F.sum(name).alias(name) for name in MEASURES))
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    removed = grid.join(change, ["part", "step", "rank"], "left").select(
        "part", "step", "total", "fails", "alone", F.get(orders, F.col("rank")).alias("filter_order"),
        *(F.sum(F.coalesce(name, F.lit(0))).over(by_rank).alias(name) for name in MEASURES),
    )
    position = F.array_position(names, F.substr("filter_order", F.col("step"), F.lit(1))).cast("int")
    removed = removed.withColumn("filter_number", position)
    until_step = Window.partitionBy("part", "filter_order").orderBy("step")
    of_filter = F.element_at("fails", F.col("filter_number"))
    return removed.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("documents").over(until_step)).alias("kept"),
        F.col("documents").alias("removed"),
        (of_filter - F.col("documents")).alias("redundant"),
        F.element_at("alone", F.col("filter_number")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter_number")).alias("shapley"),
    )
