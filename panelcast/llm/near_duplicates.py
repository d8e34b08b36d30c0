"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every distinct five-word shingle has one 64-bit hash, and a document's sketch
is its smallest hashes.  Documents meet in inverted lists of three
neighbouring retained values: two documents at the similarity limit share
such a run with a probability beyond 1 - 1e-9, while documents that share one
passage rarely do.  A list never yields all its pairs:

1. every member is compared with the first member of its list, which a hash picks;
2. after the links found so have been joined into components, only members
   outside the first one's component are compared with the rest of the list.

So a pair of one list is either compared or already connected.  Sizes, a
parity bitmap and the estimate from the union's sketch discard pairs before
the full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.staging import join_keys, written
from panelcast.llm.word_codes import mix, shingle_sets, text_bytes
from panelcast.session import ship_package

SIMILARITY_PERCENT = 85
SKETCH_SIZE = 64
LISTED_VALUES = 48
PARITY_WORDS = 8
# A pair at the limit shares 54 of the 64 smallest values of its union on average, and 36 or fewer once in 10^8 pairs.
LEAST_SHARED = 36
ROWS_PER_BATCH = 500


def _signature(found: np.ndarray) -> tuple[int, list[int], list[int]]:
    """A key of the whole set, its smallest values, and a bitmap of odd counts by hash."""
    key = mix(np.array([found.sum(dtype=np.uint64) ^ mix(found).sum(dtype=np.uint64)])) + np.uint64(len(found))
    odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    bitmap = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return int(key.view(np.int64)[0]), found[:SKETCH_SIZE].view(np.int64).tolist(), bitmap.tolist()


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, whole.num_rows, ROWS_PER_BATCH):
            batch = whole.slice(i, ROWS_PER_BATCH)
            sizes, keys, sketches, bitmaps = [], [], [], []
            for found in shingle_sets(*text_bytes(batch.column(2))):
                key, sketch, bitmap = _signature(found)
                sizes.append(len(found))
                keys.append(key)
                sketches.append(sketch)
                bitmaps.append(bitmap)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(bitmaps, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "sketch", "parity"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, whole.num_rows, ROWS_PER_BATCH):
            sets = list(shingle_sets(*text_bytes(whole.slice(i, ROWS_PER_BATCH).column(0))))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_signature(x)[0] for x in sets], pa.int64()), pa.ListArray.from_arrays(ends, values)],
                ["set_key", "shingles"],
            )


def document_sketches(docs: DataFrame) -> DataFrame:
    """Per row of documents: doc_id, a key of the text, the set's size and key, its sketch and parity bitmap."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _sketch_batches,
        "doc_id long, text_key long, n_shingles long, set_key long, sketch array<long>, parity array<long>",
    )


def _least_common(n: Column, m: Column) -> Column:
    """Fewest common shingles with which sets of n and m reach the limit."""
    return F.ceil(SIMILARITY_PERCENT * (n + m) / (100 + SIMILARITY_PERCENT))


def _may_link() -> Column:
    """Whether sizes and parity allow a link; no pair that reaches the limit is refused.

    Each bit in which two parity bitmaps differ stands for at least one
    shingle that only one of the sets has.
    """
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    differing = sum(
        (F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0)
    )
    fits = 100 * F.least(n, m) >= SIMILARITY_PERCENT * F.greatest(n, m)
    return fits & (differing <= n + m - 2 * _least_common(n, m))


def _confirmed_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Of written pairs (low, high) of set keys, those whose full sets reach the limit."""
    a, b = sketches.alias("a"), sketches.alias("b")
    smallest = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(smallest, F.array_intersect("a.sketch", "b.sketch")))
    whole = F.greatest("a.n_shingles", "b.n_shingles") <= SKETCH_SIZE
    likely = (
        pairs.join(a, F.col("low") == F.col("a.set_key"))
        .join(b, F.col("high") == F.col("b.set_key"))
        .where(_may_link())
        .where(whole | (shared >= LEAST_SHARED))
        .select("low", "high", F.col("a.text_key").alias("low_text"), F.col("b.text_key").alias("high_text"))
    )
    likely = written(likely, "likely-links")
    texts = written(
        likely.select(F.explode(F.array("low_text", "high_text")).alias("text_key")).distinct(), "compared-texts"
    )
    texts = join_keys(docs.select(F.xxhash64("text").alias("text_key"), "text"), texts, "text_key", "left_semi")
    sets = texts.dropDuplicates(["text_key"]).select("text").mapInArrow(_set_batches, "set_key long, shingles array<long>")
    sets = written(sets.dropDuplicates(["set_key"]), "compared-sets")
    low, high = sets.toDF("low", "low_set"), sets.toDF("high", "high_set")
    common = F.size(F.array_intersect("low_set", "high_set"))
    return written(
        likely.join(low, "low")
        .join(high, "high")
        .where(common >= _least_common(F.size("low_set"), F.size("high_set")))
        .select("low", "high"),
        "links",
    )


def duplicate_components(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Components of the distinct shingle sets: ``node`` and ``component``, for sets with a link."""
    sets = written(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(*(F.any_value(c).alias(c) for c in ("text_key", "n_shingles", "sketch", "parity"))),
        "distinct-sets",
    )
    # A set of fewer than six shingles has no partner but its own copies.
    runs = F.transform(
        F.sequence(F.lit(1), F.least(F.size("sketch"), F.lit(LISTED_VALUES)) - 2),
        lambda i: F.xxhash64(*(F.get("sketch", i - 1 + j) for j in range(3))),
    )
    # With its run each post has the run before it, to know where a stretch of runs shared by two sets begins.
    listed = sets.where("n_shingles > 5").select("set_key", runs.alias("runs"))
    posts = listed.select(
        "set_key",
        F.inline(F.transform("runs", lambda r, i: F.struct(r.alias("run"), F.get("runs", i - 1).alias("before")))),
    )
    # Each list has a first member of its own choice, so a group that fills many lists is tied together by many.
    first = F.min_by("set_key", F.xxhash64("set_key", "run"))
    lists = posts.groupBy("run").agg(F.count("*").alias("members"), first.alias("first"))
    lists = written(lists.where("members > 1").select("run", "first"), "lists")
    members = written(join_keys(posts, lists, "run", "inner"), "list-members")

    pairs = written(
        members.where("set_key <> first").select(F.least("first", "set_key").alias("low"), F.greatest("first", "set_key").alias("high")).distinct(),
        "first-pairs",
    )
    links = _confirmed_links(pairs, sets, docs)
    found = written(connected_components(links, "low", "high"), "first-components")

    labelled = (
        members.join(found.toDF("set_key", "label"), "set_key", "left")
        .join(found.toDF("first", "first_label"), "first", "left")
        .select(
            "run",
            "before",
            "set_key",
            F.coalesce("label", "set_key").alias("label"),
            (F.coalesce("label", "set_key") != F.coalesce("first_label", "first")).alias("outside"),
        )
    )
    open_runs = labelled.where("outside").select("run").distinct()
    labelled = labelled.join(open_runs, "run", "left_semi").join(
        sets.select("set_key", "n_shingles", "parity"), "set_key"
    )
    labelled = written(labelled, "open-lists")
    a, b = labelled.where("outside").alias("a"), labelled.alias("b")
    once = ~F.col("b.outside") | (F.col("a.set_key") < F.col("b.set_key"))
    begins = F.col("a.before").isNull() | ~F.col("a.before").eqNullSafe(F.col("b.before"))
    pairs = (
        a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.label") != F.col("b.label")) & once & begins & _may_link())
        .select(F.least("a.set_key", "b.set_key").alias("low"), F.greatest("a.set_key", "b.set_key").alias("high"))
        .distinct()
    )
    more = _confirmed_links(written(pairs, "second-pairs"), sets, docs)
    return written(connected_components(links.union(more), "low", "high"), "components")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.85.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, ``n_shingles`` (size of the
    set; one to four words count as one shingle), ``component_id`` (smallest
    doc_id that can be reached over links, itself included) and ``kept``
    (whether that is its own).  A text without words, or null, has no
    shingles and is linked with nothing.  Rows that repeat a doc_id are kept
    or dropped together, and a null doc_id stands last.  ``group_key`` names
    the component by its sets, and ``text_key`` is the text's hash.
    """
    sketches = written(document_sketches(docs), "sketches")
    components = duplicate_components(docs, sketches)
    rows = sketches.select("doc_id", "text_key", "n_shingles", "set_key")
    rows = rows.join(components.toDF("set_key", "component"), "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return rows.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("component").alias("group_key"),
        "text_key",
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all columns.

    Of rows with the same doc_id and text one stays.  Documents without words
    are no duplicates and all stay.
    """
    groups = near_duplicate_groups(docs).where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    row_key = F.xxhash64("doc_id", "text_key")
    rows = written(groups.select("group_key", order.alias("place"), row_key.alias("row_key")), "duplicate-rows")
    first = rows.groupBy("group_key").agg(F.min("place").alias("first"))
    rows = rows.groupBy("group_key", "place", "row_key").count().join(first, "group_key")
    stays = F.col("place") == F.col("first")
    gone = written(rows.where(~stays | (F.col("count") > 1)).select("row_key", stays.alias("repeated")), "dropped-rows")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", F.xxhash64("text")))
    repeated = join_keys(keyed, gone.where("repeated").select("row_key"), "row_key", "left_semi")
    kept = join_keys(keyed, gone.select("row_key"), "row_key", "left_anti")
    return kept.union(repeated.dropDuplicates(["row_key"])).select(*docs.columns)
