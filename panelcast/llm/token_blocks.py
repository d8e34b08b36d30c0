"""Token ids of a corpus in a compact binary format with random access.

A folder in this format has two Parquet tables.

``blocks``: runs of whole documents, ordered by doc_id, with ``shard`` (the
task that wrote them), ``first`` (ids before the block in its shard),
``length``, ``bits``, the arrays ``doc_ids`` and ``doc_lengths``, and ``ids``.
Every id takes ``bits`` bits, the least that hold any id of the vocabulary,
with the lowest bit first; so eight ids fill ``bits`` bytes, and id number i of
a block begins in byte i * bits // 8.

``shards``: ``shard`` and ``begin``, the ids in all shards before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.staging import join_keys
from panelcast.llm.token_ids import TextEncoder, Vocabulary, read_vocabulary
from panelcast.session import ship_package

END_OF_TEXT = 2
# A block closes with the document that brings it to so many ids.
BLOCK_IDS = 65_536

_BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("length", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("ids", pa.binary()),
    ]
)
_BLOCK_DDL = "shard int, first long, length long, bits int, doc_ids array<long>, doc_lengths array<long>, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store ids with ``bits`` bits each; the last group of eight is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = groups[:, place] << np.uint64(shift)
        for i in range(-(-(shift + bits) // 8)):
            packed[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed: bytes, bits: int, first: int, length: int) -> np.ndarray:
    """Read ``length`` ids from number ``first`` on, without touching the bytes of others but their groups of eight."""
    begin, end = first // 8, -(-(first + length) // 8)
    groups = np.frombuffer(packed, np.uint8, (end - begin) * bits, begin * bits).reshape(-1, bits).astype(np.uint64)
    ids = np.empty((len(groups), 8), np.uint32)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = np.zeros(len(groups), np.uint64)
        for i in range(-(-(shift + bits) // 8)):
            value |= groups[:, byte + i] << np.uint64(8 * i)
        ids[:, place] = value >> np.uint64(shift) & np.uint64(2**bits - 1)
    return ids.ravel()[first - 8 * begin :][:length]


def _encode(vocabulary: Vocabulary, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bits, shard = TextEncoder(vocabulary), vocabulary.id_bits(), TaskContext.get().partitionId()
        first, length, names, pieces = 0, 0, [], []

        def block() -> pa.RecordBatch:
            row = [shard, first, length, bits, names, list(map(len, pieces)), pack_ids(np.concatenate(pieces), bits)]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _BLOCK.types)], schema=_BLOCK)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                pieces.append(np.append(encoder.encode(text.as_py()), np.uint32(end)))
                length += len(pieces[-1])
                if length >= BLOCK_IDS:
                    yield block()
                    first, length, names, pieces = first + length, 0, [], []
        if names:
            yield block()

    return encode


def write_token_blocks(docs: DataFrame, path: str, vocabulary: Vocabulary | None = None, end: int = END_OF_TEXT) -> None:
    """Encode every whole text, end it with the id ``end`` and write all ids in order of doc_id.

    ``docs`` needs doc_id and text.  A null or empty text has only the end id.
    Rows without doc_id come first, and rows that repeat a doc_id stand side by
    side.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(_encode(vocabulary or read_vocabulary(), end), _BLOCK_DDL)
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("length").alias("ids"))
    # One row per writing task, so a single window over all of them stays small.
    begin = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    lengths.select("shard", begin.alias("begin")).write.parquet(f"{path}/shards")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a folder, with ``first`` counted from the first id of the whole corpus."""
    blocks, shards = (spark.read.parquet(f"{path}/{name}") for name in ("blocks", "shards"))
    return join_keys(blocks, shards, "shard", "inner").withColumn("first", F.col("first") + F.col("begin")).drop("begin", "shard")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = unpack_ids(row["ids"], row["bits"], 0, row["length"]).astype("<u4")
            bounds = np.cumsum([0, *row["doc_lengths"]])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            columns = [pa.array(x, pa.int64()) for x in (row["doc_ids"], bounds[:-1] + row["first"], sums)]
            yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "start", "ids_crc32", "ids"])


def token_documents(blocks: DataFrame) -> DataFrame:
    """Each document's doc_id, ``start`` (ids of all documents before it) and ``ids``, its end id included.

    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(blocks.sparkSession)
    columns = blocks.select("first", "length", "bits", "doc_ids", "doc_lengths", "ids")
    return columns.mapInArrow(_documents, "doc_id long, start long, ids_crc32 long, ids array<int>")


def token_range(blocks: DataFrame, start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` to ``end`` (exclusive) of the corpus, as a data loader asks for them.

    Only the blocks that hold them are read, and of these only the bytes needed.
    """
    needed = blocks.where((F.col("first") < end) & (F.col("first") + F.col("length") > start))
    begin = F.greatest(F.lit(start) - F.col("first"), F.lit(0))
    group = F.floor(begin / 8)
    stop = F.least(F.lit(end) - F.col("first"), F.col("length"))
    part = F.substring("ids", (group * F.col("bits") + 1).cast("int"), (F.ceil(stop / 8) - group).cast("int") * F.col("bits"))
    rows = needed.select("first", "bits", (begin - group * 8).alias("skip"), (stop - begin).alias("count"), part.alias("part")).collect()
    found = [unpack_ids(bytes(r["part"]), r["bits"], r["skip"], r["count"]) for r in sorted(rows)]
    return np.concatenate([np.zeros(0, np.uint32), *found])
