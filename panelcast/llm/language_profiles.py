"""Language of a text by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters in
order.  A text has the language whose profile is the least out of place
against the text's own list.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import ship_package

UNDETERMINED = "und"
PROFILE_SIZE = 400
GRAMS_PER_FLUSH = 2_000_000

_LETTERS = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])
_SHIFT = np.uint64(21)
_SPACE = np.uint32(ord(" "))


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters within words; a word also has a space at both ends."""
    one = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    one = np.where(_LETTERS[one], one, _SPACE)
    one = one[np.concatenate(([True], (one[1:] != _SPACE) | (one[:-1] != _SPACE)))].astype(np.uint64)
    if len(one) < 2:
        return np.zeros(0, np.uint64)
    two = one[:-1] << _SHIFT | one[1:]
    three = (two[:-1] << _SHIFT | one[2:])[one[1:-1] != _SPACE]
    return np.concatenate([one[one != _SPACE], two, three])


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed over as many texts as fit in memory."""
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, grams in held.items():
            codes, n = _counted(np.concatenate(grams))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"],
            )

    for batch in batches:
        for lang, text in zip(*(batch.column(i) for i in range(2)), strict=True):
            grams = _grams(text.as_py())
            held.setdefault(lang.as_py(), []).append(grams)
            size += len(grams)
            if size > GRAMS_PER_FLUSH:
                yield from counts()
                held.clear()
                size = 0
    yield from counts()


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The most frequent n-grams of each language in order, counted over all texts whose ``lang`` is known.

    Rows without text or lang teach nothing.  A profile has at most
    ``PROFILE_SIZE`` n-grams, so the result is small; ties go by the n-gram.
    """
    ship_package(docs.sparkSession)
    counts = (
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _predict(profiles: dict[str, list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(profiles)
        known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64).view(np.uint64))
        places = np.full((len(known) + 1, len(names)), np.nan)
        for i, name in enumerate(names):
            grams = np.array(profiles[name], np.int64).view(np.uint64)
            places[np.searchsorted(known, grams), i] = np.arange(len(grams))

        def language(text: str | None) -> tuple[str, float]:
            grams = _grams(text or "")
            if not len(grams) or not names:
                return UNDETERMINED, 0.0
            codes, n = _counted(grams)
            rank = n.max() - n
            rank = rank.astype(np.uint16) if rank.max() < 2**16 else rank
            own = codes[np.argsort(rank, kind="stable")[:PROFILE_SIZE]]
            at = np.searchsorted(known, own)
            at = np.where(known[np.minimum(at, len(known) - 1)] == own, at, len(known))
            away = np.abs(places[at] - np.arange(len(own))[:, None])
            distance = np.where(np.isnan(away), PROFILE_SIZE, away).mean(axis=0)
            best = int(np.argmin(distance))
            return names[best], 1 - float(distance[best]) / PROFILE_SIZE

        for batch in batches:
            found = [language(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([name for name, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    return predict


def predict_languages(docs: DataFrame, profiles: dict[str, list[int]], keep_text: bool = True) -> DataFrame:
    """Predict the language of every whole text from its characters alone.

    Returns the columns of ``docs``, without ``text`` if so asked, with ``lang_pred`` and
    ``score``, which is 1 if the text's n-grams stand in the profile's order
    and 0 if it shares none.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if there are no profiles.  Equal
    distances go to the first language by name.  Columns named like a result
    are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "score", *([] if keep_text else ["text"]))
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *found])
    return docs.select(*kept.columns, F.col("text").alias("_text")).mapInArrow(_predict(profiles), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure the predictions and so teaches nothing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn profiles from the labelled documents that are not held out, and predict the language of all.

    Returns doc_id, ``held_out``, ``lang_pred`` and ``score`` for every row.
    A document without an id is not held out.
    """
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_languages(rows, profiles, keep_text=False)


def least_score(docs: DataFrame, profiles: dict[str, list[int]]) -> float:
    """Score below which a text is in none of the profiles' languages.

    It is half of what 99 % of the labelled texts reach whose language is predicted rightly.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    right = predict_languages(labelled, profiles, keep_text=False).where("lang = lang_pred")
    return (right.agg(F.percentile_approx("score", 0.01).alias("low")).first()["low"] or 0.0) / 2


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all columns; a null ``lang`` becomes the predicted one.

    A text without a letter has no language, and neither has one that resembles no profile, such as one in a
    script of its own.  If no document is labelled, all texts with a letter stay as they are.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score(docs, profiles))
    predicted = predict_languages(docs, profiles).where(told)
    return predicted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)
