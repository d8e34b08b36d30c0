"""Text quality learned without labels.

Simple heuristics vote on every document or abstain.  Expectation-maximization
over the counts of all vote patterns estimates how reliable each heuristic is
and so how likely a document with a given pattern is good.  These
probabilities train a linear scorer on hashed character trigrams, which also
judges documents on which the heuristics are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.linear_model import fit_logistic, probability
from panelcast.llm.staging import written
from panelcast.llm.word_codes import text_bytes, word_codes
from panelcast.session import ship_package

GOOD, BAD, SILENT = 1, 0, 2
HEURISTICS = ("symbols", "capitals", "bars", "repetition", "sentences", "word_length")
SAMPLE_DOCUMENTS = 5_000
BUCKETS = 1 << 16
REPEAT_BINS = 10
ROUNDS = 60
HASH_PARTS = 10**12
# How often a heuristic is expected to object to good and to bad documents, before any are seen.  The
# expectation weighs as much as all documents together.
OBJECTS_IF_GOOD, OBJECTS_IF_BAD = 0.0002, 0.2
SCALE = 30.0
ROWS_PER_BATCH = 500

_KINDS = np.zeros(256, np.uint8)
for _i, _characters in enumerate((b"#*$%&<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"|", b".!?"), 1):
    _KINDS[list(_characters)] = _i


def _votes(data: np.ndarray, codes: np.ndarray) -> list[int]:
    """Votes of the heuristics on one text, in their order."""
    n = len(codes)
    if n == 0:
        return [BAD] * len(HEURISTICS)
    _, symbols, upper, lower, bars, ends = np.bincount(_KINDS[data], minlength=6).tolist()
    fresh = len(np.unique(codes)) / n

    def vote(bad: bool, good: bool) -> int:
        return BAD if bad else GOOD if good else SILENT

    return [
        vote(symbols > 0.2 * n, symbols < 0.02 * n),
        vote(upper > lower, upper < 0.2 * lower),
        vote(bars > 0.2 * n, n >= 20 and bars == 0),
        vote(n >= 10 and fresh < 0.4, n >= 10 and fresh > 0.5),
        vote(n >= 60 and ends * 60 < n, 4 * ends <= n <= 40 * ends),
        vote(len(data) > 20 * n, 3 * n < len(data) < 12 * n),
    ]


def _features(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Buckets of all byte trigrams, and at last one for the share of words that repeat earlier ones."""
    wide = data.astype(np.uint32)
    trigrams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)
    repeated = 1 - len(np.unique(codes)) / max(1, len(codes))
    return np.append(trigrams, BUCKETS + min(REPEAT_BINS - 1, int(repeated * REPEAT_BINS)))


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and word codes of each text."""
    for i in range(0, batch.num_rows, ROWS_PER_BATCH):
        data, offsets = text_bytes(batch.column(column).slice(i, ROWS_PER_BATCH))
        codes, _, words = word_codes(data, offsets)
        for k in range(len(offsets) - 1):
            yield data[offsets[k] : offsets[k + 1]], codes[words[k] : words[k + 1]]


def _pattern_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns = ["".join(map(str, _votes(*text))) for text in _texts(batch, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.string())], ["pattern"])


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns, buckets, counts = [], [], []
        for data, codes in _texts(batch, 0):
            found, n = np.unique(_features(data, codes), return_counts=True)
            patterns.append("".join(map(str, _votes(data, codes))))
            buckets.append(found.astype(np.int32))
            counts.append(n.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(patterns, pa.string()), *(pa.array(x, pa.list_(pa.int32())) for x in (buckets, counts))],
            ["copies", "pattern", "buckets", "counts"],
        )


def estimate_quality(patterns: dict[str, int]) -> dict[str, float]:
    """Probability that a document with each vote pattern is good.

    Votes are taken to be independent given the quality, and silence tells nothing.  At first a document
    counts as bad if any heuristic objects, since each looks for a defect of
    its own that the others do not see.
    """
    votes = np.array([[int(v) for v in p] for p in patterns])
    n = np.array(list(patterns.values()), float)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        log_odds = np.log((n @ good + 1) / (n @ (1 - good) + 1)) * np.ones(len(n))
        for heuristic in votes.T:
            cast = heuristic != SILENT
            for value in (BAD, GOOD):
                said = heuristic == value
                expected = [OBJECTS_IF_GOOD, OBJECTS_IF_BAD] if value == BAD else [1 - OBJECTS_IF_GOOD, 1 - OBJECTS_IF_BAD]
                if_good = (n[said] @ good[said] + expected[0] * n.sum()) / (n[cast] @ good[cast] + n.sum())
                if_bad = (n[said] @ (1 - good[said]) + expected[1] * n.sum()) / (n[cast] @ (1 - good[cast]) + n.sum())
                log_odds[said] += np.log(if_good / if_bad)
        good = probability(log_odds)
    return dict(zip(patterns, good.tolist(), strict=True))


def _score(weights: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = []
            for data, codes in _texts(batch, 1):
                found = weights[_features(data, codes)]
                logits.append(bias + found[:-1].sum() * SCALE / max(1, len(found) - 1) + found[-1] if len(codes) else -30.0)
            scores = probability(np.array(logits, float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= 0.5)], ["doc_id", "score", "kept"]
            )

    return score


def sample_texts(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """About ``size`` distinct texts that a hash picks, each with its number of ``copies``.

    Texts without words are left out, since their score is fixed.
    """
    texts = docs.select("text").where(F.col("text").rlike(r"[^ \t-\r]"))
    distinct = texts.agg(F.approx_count_distinct("text", 0.02).alias("n")).first()["n"]
    picked = F.pmod(F.xxhash64("text"), F.lit(HASH_PARTS)) < int(min(1.0, size / max(1, distinct)) * HASH_PARTS)
    return texts.where(picked).groupBy("text").agg(F.count("*").alias("copies"))


def score_quality(docs: DataFrame) -> DataFrame:
    """Score every whole text and tell whether it should be kept.

    Returns doc_id, ``score`` (0 to 1) and ``kept`` (a score of at least one
    half).  Votes are counted over all documents.  The scorer learns from
    about ``SAMPLE_DOCUMENTS`` distinct texts, each weighted by its number of
    copies.  A text without words, or null, scores 0.
    """
    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(_pattern_batches, "pattern string").groupBy("pattern").count()
    patterns = {row["pattern"]: row["count"] for row in written(counts, "vote-patterns").orderBy("pattern").collect()}
    good = estimate_quality(patterns) if patterns else {}
    columns = "copies long, pattern string, buckets array<int>, counts array<int>"
    sample = sample_texts(docs).mapInArrow(_sample_batches, columns).toArrow()
    weights, bias = np.zeros(BUCKETS + REPEAT_BINS), 0.0
    if sample.num_rows:
        lists = sample.column("buckets").combine_chunks()
        rows = np.repeat(np.arange(sample.num_rows), np.diff(lists.offsets.to_numpy()))
        buckets, n = lists.flatten().to_numpy(), sample.column("counts").combine_chunks().flatten().to_numpy().astype(float)
        ordinary = buckets < BUCKETS
        totals = np.bincount(rows, n * ordinary, sample.num_rows)
        values = np.where(ordinary, n * SCALE / np.maximum(totals[rows], 1), 1.0)
        target = np.array([good[p] for p in sample.column("pattern").to_pylist()])
        copies = sample.column("copies").to_numpy().astype(float)
        share = copies @ (target > 0.5) / copies.sum()
        balance = copies * np.where(target > 0.5, 0.5 / max(share, 0.01), 0.5 / max(1 - share, 0.01))
        weights, bias = fit_logistic(rows, buckets, values, target, balance, len(weights))
    return docs.select("doc_id", "text").mapInArrow(
        _score(weights.astype(np.float32), bias), "doc_id long, score double, kept boolean"
    )
