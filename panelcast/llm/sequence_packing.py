"""Packing of tokenized documents and examples into training sequences.

Documents are cut into pieces that fit a sequence, and pieces are placed by a
vector bin packing heuristic: a sequence has room for so many tokens, segments
and loss-bearing tokens, and takes the piece whose size vector has the largest
dot product with the room it has left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.token_ids import TextEncoder, Vocabulary, read_vocabulary
from panelcast.session import ship_package

END_OF_DOCUMENT = 0
# Pieces packed at a time; each further batch leaves at most a few sequences with room.
PIECES_PER_BATCH = 100_000


@dataclass(frozen=True)
class SequenceLimits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def _cut(vocabulary: Vocabulary, tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), tokens):
                    piece = ids[start : start + tokens]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return cut


def document_pieces(docs: DataFrame, vocabulary: Vocabulary | None = None, tokens: int = 1024) -> DataFrame:
    """Encode every whole text, end it with id 0 and cut it into pieces of at most ``tokens`` ids.

    Needs doc_id and text; a null text has only the end id.  Returns per piece
    doc_id, start (ids of its document before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers) and doc_tokens.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _cut(vocabulary or read_vocabulary(), tokens),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long",
    )


def place(sizes: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of each piece, and its offset there.

    ``sizes`` has a row (tokens, loss-bearing tokens) per piece.  Pieces of
    one size are interchangeable, so the heuristic looks at distinct sizes.
    """
    capacity = np.array([limits.tokens, limits.loss_tokens, limits.segments], float)
    if (sizes > capacity[:2]).any():
        raise ValueError("a piece exceeds what a sequence may hold")
    kinds, kind_of, left = np.unique(sizes, axis=0, return_inverse=True, return_counts=True)
    waiting = np.split(np.argsort(kind_of.ravel(), kind="stable"), np.cumsum(left)[:-1])
    need = np.column_stack([kinds, np.ones(len(kinds))])
    shares = need / capacity
    taken = np.zeros(len(kinds), int)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    number, room = 0, capacity.copy()
    for _ in range(len(sizes)):
        fits = (taken < left) & (need <= room).all(axis=1)
        if not fits.any():
            number, room = number + 1, capacity.copy()
            fits = taken < left
        best = int(np.argmax(np.where(fits, shares @ (room / capacity), -1.0)))
        piece = waiting[best][taken[best]]
        taken[best] += 1
        sequence[piece], offset[piece] = number, limits.tokens - room[0]
        room -= need[best]
    return sequence, offset


def _pack(limits: SequenceLimits) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 36
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal number
            pieces = pd.concat(held, ignore_index=True)
            pieces = pieces.sort_values(list(pieces.columns), ignore_index=True)
            sequence, offset = place(pieces[["length", "loss_tokens"]].to_numpy(), limits)
            result = pieces.assign(sequence_id=sequence + number, offset=offset)
            number += int(sequence.max()) + 1
            held.clear()
            return result

        for frame in frames:
            if len(frame):
                held.append(frame)
            if sum(map(len, held)) >= PIECES_PER_BATCH:
                yield packed()
        if held:
            yield packed()

    return pack


def pack_pieces(pieces: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Place pieces in sequences within all limits, with little room left over.

    ``pieces`` needs ``length`` (tokens) and may have ``loss_tokens``; without
    it, all tokens of a piece but the first bear loss, since nothing in the
    piece predicts that one.  Its other columns are kept, so they must be
    narrow.  Adds ``sequence_id`` and ``offset`` (tokens before the piece in
    its sequence, without gaps).
    """
    ship_package(pieces.sparkSession)
    if "loss_tokens" not in pieces.columns:
        pieces = pieces.withColumn("loss_tokens", F.col("length") - 1)
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    return pieces.drop("sequence_id", "offset").hint("rebalance").mapInPandas(_pack(limits), schema)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary | None = None, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Cut and pack whole documents; each id of each document lies in exactly one piece.

    Returns the columns of :func:`document_pieces` with ``sequence_id`` and
    ``offset``.  Every row of ``docs`` counts, also one that repeats a doc_id
    or has none.  An empty table gives no pieces.
    """
    packed = pack_pieces(document_pieces(docs, vocabulary, min(limits.tokens, limits.loss_tokens)), limits)
    return packed.drop("loss_tokens")
