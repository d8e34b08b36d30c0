"""Exact histogram of encoded document lengths, and what it says of every context limit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.staging import written
from panelcast.llm.token_ids import TextEncoder, Vocabulary, read_vocabulary
from panelcast.session import ship_package

LENGTHS_PER_BLOCK = 1024


def _count(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["tokens"])

    return count


def length_histogram(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Number of documents by encoded length of the whole text; a null text has length 0."""
    ship_package(docs.sparkSession)
    lengths = docs.select("text").mapInArrow(_count(vocabulary or read_vocabulary()), "tokens long")
    return lengths.groupBy("tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals and quantile ranks for every length that occurs, taken as a context limit.

    Per length: ``tokens``; ``documents`` of exactly that length;
    ``documents_longer``; ``truncated_tokens``, what is left of the corpus if
    every document is cut to that many tokens; ``share_within``, the share of
    documents that need no cut, so that the p-quantile of the lengths is the
    first one with a share of at least p.  For a limit L between two lengths,
    add (L - ``tokens``) * ``documents_longer`` to the ``truncated_tokens`` of
    the shorter one.  An empty histogram gives no rows.

    Suffix sums are taken within blocks of neighbouring lengths, and then
    over the blocks, of which there are as many as the longest text has
    thousands of tokens.
    """
    sums = ("documents", "corpus_tokens")
    rows = histogram.withColumn("corpus_tokens", F.col("tokens") * F.col("documents")).withColumn(
        "block", F.floor(F.col("tokens") / LENGTHS_PER_BLOCK)
    )
    blocks = rows.groupBy("block").agg(*(F.sum(c).alias(c) for c in sums))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in sums),
        *(F.sum(c).over(every).alias(f"all_{c}") for c in sums),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = [F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"later_{c}") for c in sums]
    return (
        rows.join(blocks, "block")
        .withColumns({"documents_longer": longer[0], "tokens_longer": longer[1]})
        .select(
            "tokens",
            "documents",
            "documents_longer",
            (F.col("all_corpus_tokens") - F.col("tokens_longer") + F.col("tokens") * F.col("documents_longer")).alias(
                "truncated_tokens"
            ),
            (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_within"),
        )
    )


def token_length_report(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """The exact length histogram of ``docs`` with its suffix sums, see :func:`context_limits`."""
    return context_limits(written(length_histogram(docs, vocabulary), "length-histogram"))
