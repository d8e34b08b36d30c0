"""Find benchmark items inside documents by SimHash fingerprints of item-sized windows.

A window has as many words as an item.  Windows that share no five-word
shingle with any item have similarity zero, so only the others get a
fingerprint.  Of two 64-bit fingerprints at most 23 bits apart, at least one
of eight blocks is at most 2 bits apart; an index that lists every item under
all such neighbours of its blocks therefore finds every item in that radius.
Candidates are confirmed by the exact similarity of their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import let, window_hashes
from panelcast.llm.staging import join_keys, written

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty string may stand first and last."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the weighted majority of that bit in the shingles' hashes."""

    def majority(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, bit).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(
            F.lit(0).cast("bigint")
        )

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), majority)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: Column) -> Column:
    cut = (F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(2**BLOCK_BITS - 1) for i in range(BLOCKS))
    return F.array(*(F.struct(F.lit(i).alias("block"), value.cast("int").alias("value")) for i, value in enumerate(cut)))


def _similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight, where a shingle weighs as often as it occurs."""

    def times(shingle: Column, shingles: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == shingle))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(s, a), times(s, b)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where whole texts of ``docs`` hold an item of ``benchmark``, exactly or nearly.

    Needs doc_id and text, and item_id and text; words are compared in lower
    case without punctuation.  Returns a row per document and item with a
    window of similarity 0.8 or more: doc_id, item_id, ``similarity`` and
    ``first_word`` of the best window, the first of equals, and ``text_key``,
    the hash of the document's text.  Items of fewer than five words have no
    shingle and match nothing, as do null and empty texts.  Repeated rows
    count once.
    """
    items = benchmark.select("item_id", F.filter(_words(F.col("text")), lambda w: w != "").alias("words"))
    items = items.select("item_id", F.size("words").alias("n"), window_hashes(F.col("words"), SHINGLE_WORDS).alias("shingles"))
    items = written(
        items.where(F.size("shingles") > 0).distinct().withColumn("fingerprint", _fingerprint(F.col("shingles"))), "items"
    )
    seeds = items.select("n", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    seeds = written(seeds.groupBy("shingle").agg(F.collect_set(F.struct("offset", "n")).alias("places")), "item-shingles")

    text_key = F.xxhash64("text").alias("text_key")
    shingles = docs.where("text is not null").select(
        "doc_id", text_key, F.posexplode(let(_words(F.col("text")), lambda w: window_hashes(w, SHINGLE_WORDS))).alias("at", "shingle")
    )
    hits = (
        join_keys(shingles, seeds, "shingle", "inner")
        .select("doc_id", "text_key", "at", F.explode("places").alias("place"))
        .select("doc_id", "text_key", (F.col("at") - F.col("place.offset")).alias("first_word"), F.col("place.n").alias("n"))
        .distinct()
    )
    hits = written(hits, "windows")
    places = written(hits.groupBy("text_key").agg(F.collect_set(F.struct("first_word", "n")).alias("windows")), "text-windows")
    texts = join_keys(docs.select(text_key, "text"), places.select("text_key"), "text_key", "left_semi")
    texts = texts.dropDuplicates(["text_key"]).join(places, "text_key")

    def window(words: Column, place: Column) -> Column:
        begin = F.greatest(place["first_word"], F.lit(0))
        inside = F.slice(words, begin + 1, place["first_word"] + place["n"] - begin)
        return F.struct(place["first_word"], place["n"], let(inside, lambda w: window_hashes(w, SHINGLE_WORDS)).alias("shingles"))

    windows = texts.select(
        "text_key",
        F.explode(let(_words(F.col("text")), lambda w: F.transform("windows", lambda p: window(w, p)))).alias("w"),
    ).select("text_key", "w.*")
    windows = written(windows.withColumn("fingerprint", _fingerprint(F.col("shingles"))), "fingerprints")

    neighbours = F.filter(
        F.sequence(F.lit(0), F.lit(2**BLOCK_BITS - 1)),
        lambda v: F.bit_count(v.bitwiseXOR(F.col("own.value"))) <= BLOCK_RADIUS,
    )
    index = (
        items.select("*", F.explode(_blocks(F.col("fingerprint"))).alias("own"))
        .select("item_id", "n", F.col("fingerprint").alias("item_print"), F.col("own.block").alias("block"), F.explode(neighbours).alias("value"))
    )
    near = (
        windows.select("text_key", "first_word", "n", "fingerprint", F.inline(_blocks(F.col("fingerprint"))))
        .join(index, ["n", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("text_key", "first_word", "n", "item_id")
        .distinct()
    )
    found = (
        near.join(windows.drop("fingerprint"), ["text_key", "first_word", "n"])
        .join(items.select("item_id", "n", F.col("shingles").alias("item_shingles")), ["item_id", "n"])
        .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("text_key", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
    )
    return (
        hits.select("doc_id", "text_key")
        .distinct()
        .join(found, "text_key")
        .select("doc_id", "item_id", "best.similarity", F.greatest(-F.col("best.place"), F.lit(0)).alias("first_word"), "text_key")
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all columns."""
    found = written(benchmark_matches(docs, benchmark).select("text_key").distinct(), "matched-texts")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return join_keys(keyed, found.toDF("_text_key"), "_text_key", "left_anti").select(*docs.columns)
