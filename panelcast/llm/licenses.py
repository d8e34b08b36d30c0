"""Licence notices in whole texts, found paragraph by paragraph.

A paragraph is a run of lines with text, without the marks that comments put
before them, so a notice is read whole however it is wrapped.  A logistic
regression on hashed words and word pairs tells how likely each stretch of a
paragraph is to belong to a licence family.  It is trained on variations of
the families' notices against paragraphs of the corpus.  Stretches below a
calibrated probability are of no known family, and a prediction counts only if
the paragraph also resembles one of the family's notices.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.linear_model import fit_logistic
from panelcast.llm.word_codes import mix, text_bytes, word_codes
from panelcast.session import ship_package

# Public notices of each family: titles, headers of source files, first sentences of the licences, and short references.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD 3-Clause License",
        "BSD 2-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc": (
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE",
        "GNU LESSER GENERAL PUBLIC LICENSE",
        "GNU AFFERO GENERAL PUBLIC LICENSE",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by",
        "You should have received a copy of the GNU General Public License along with this program",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": ("All rights reserved", "Copyright. All rights reserved. Reproduction without permission is prohibited"),
}
FAMILIES = tuple(NOTICES)
BUCKETS = 1 << 16
VARIATIONS = 20
SAMPLE_TEXTS = 10_000
SAMPLE_CHARS = 300
# A notice may be a few words inside a long paragraph, so stretches of several lengths are scored.
STRETCH_WORDS = (4, 8, 16)
LEAST_LIKENESS = 0.6
ROWS_PER_BATCH = 500

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = ord(" ")


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


_NOTICE_PAIRS = {family: [set(_pairs(_words(notice))) for notice in notices] for family, notices in NOTICES.items()}


def _likeness(pairs: set[tuple[str, str]], family: str) -> tuple[float, set[tuple[str, str]]]:
    """The largest share of a notice's neighbouring word pairs among ``pairs``, and the notice's pairs."""
    return max(((len(pairs & notice) / len(notice), notice) for notice in _NOTICE_PAIRS[family]), key=lambda found: found[0])


def _features(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and of pairs with the next word, the byte where each word starts, and the first word of each paragraph."""
    codes, starts, words = word_codes(_PLAIN[data], edges)
    pairs = mix(codes + np.append(codes[1:], codes[:0] if not len(codes) else [np.uint64(0)]) * np.uint64(3))
    last = words[1:][np.diff(words) > 0] - 1
    pairs[last] = codes[last]
    shift = np.uint64(48)
    return (codes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64), starts, words


def _paragraph_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which paragraphs begin, and the end: at every text's start, and after lines without a letter or digit."""
    lines = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    solid = np.concatenate([[0], np.cumsum(_PLAIN[data] != ord(" "))])
    empty = np.diff(solid[lines]) == 0
    return np.union1d(offsets, lines[1:][empty])


def train_classifier(texts: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights and biases of all families, and the lowest logit that counts as known.

    ``texts`` are ordinary stretches of the corpus.  Half of them serve to
    calibrate: at most one in a thousand may reach the limit.
    """
    random = np.random.default_rng(11)
    ordinary = [words for words in (re.findall(r"[^\W_]+", text) for text in texts) if len(words) >= 4]

    def stretch(most: int) -> list[str]:
        if not ordinary or not most:
            return []
        words = ordinary[random.integers(len(ordinary))]
        first = random.integers(len(words))
        return words[first : first + most]

    examples, families = [], []
    for i, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            for _ in range(VARIATIONS):
                words = [w for w in _words(notice) if random.random() > 0.1] or _words(notice)
                first = random.integers(max(1, len(words) - STRETCH_WORDS[-1] + 1))
                examples.append([*stretch(random.integers(0, 4)), *words[first : first + STRETCH_WORDS[-1]]])
                families.append(i)
    plain = [stretch(int(random.choice(STRETCH_WORDS))) for _ in ordinary]
    plain = [words for words in plain if max(_likeness(set(_pairs(_words(" ".join(words)))), f)[0] for f in FAMILIES) < 0.3]
    examples += plain
    families = np.array(families + [-1] * len(plain))
    learn = (families >= 0) | (np.arange(len(examples)) % 2 == 0)
    data, edges = text_bytes(pa.array([" ".join(words) for words in examples], pa.string()))
    single, pairs, _, words = _features(data, edges)
    rows = np.repeat(np.arange(len(examples)), np.diff(words))
    rows, buckets = np.concatenate([rows, rows]), np.concatenate([single, pairs + BUCKETS])
    values = np.ones(len(rows))
    weights, biases, highest = [], [], np.full(len(examples), -np.inf)
    for i in range(len(FAMILIES)):
        target = (families == i).astype(float)
        balance = np.where(target > 0, 0.5 / target.mean(), 0.5) * learn
        w, bias = fit_logistic(rows, buckets, values, target, balance, 2 * BUCKETS)
        weights.append(w)
        biases.append(bias)
        highest = np.maximum(highest, np.bincount(rows, w[buckets], len(examples)) + bias)
    held = highest[~learn]
    limit = max(0.0, float(np.quantile(held, 0.999))) if len(held) else 0.0
    return np.array(weights, np.float32), np.array(biases), limit


Notice = tuple[int, int, str, float, float]


def _scan(model: tuple[np.ndarray, np.ndarray, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights, biases, limit = model

    def likely(single: np.ndarray, pairs: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
        """First and last word of every stretch that reaches the limit, with its family and logit."""
        begins, ends = (np.repeat(edge, np.diff(words)) for edge in (words[:-1], words[1:]))
        sums = [np.concatenate([[0.0], np.cumsum(w[single] + w[pairs + BUCKETS], dtype=float)]) for w in weights]
        for length in STRETCH_WORDS:
            first = np.flatnonzero((np.arange(len(single)) - begins) % (length // 4) == 0)
            last = np.minimum(first + length, ends[first])
            best = np.full(len(first), -np.inf)
            for total, bias in zip(sums, biases, strict=True):
                np.maximum(best, total[last] - total[first] + bias, out=best)
            for i in np.flatnonzero(best >= limit):
                logits = [total[last[i]] - total[first[i]] + bias for total, bias in zip(sums, biases, strict=True)]
                yield int(first[i]), int(last[i]), FAMILIES[int(np.argmax(logits))], float(max(logits))

    def notices(data: np.ndarray, offsets: np.ndarray) -> Iterator[Notice]:
        single, pairs, starts, words = _features(data, _paragraph_edges(data, offsets))
        bounds, found = np.append(starts, len(data)), {}
        paragraph = np.repeat(np.arange(len(words) - 1), np.diff(words))
        for first, last, family, logit in likely(single, pairs, words):
            # The notice may be longer than the stretch that gave it away.
            begin = max(first - STRETCH_WORDS[-1], words[paragraph[first]])
            end = min(last + STRETCH_WORDS[-1], words[paragraph[first] + 1])
            text = [_words(data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")) for i in range(begin, end)]
            near = _pairs([w[0] if w else "" for w in text])
            likeness, notice = _likeness(set(near), family)
            if likeness >= LEAST_LIKENESS:
                shared = [begin + i for i, pair in enumerate(near) if pair in notice]
                place = (shared[0], shared[-1] + 2, family)
                found[place] = max(found.get(place, (0.0, -np.inf)), (likeness, logit))
        # Where notices of two families overlap, the closer likeness counts.
        owner, hits = np.full(len(single), "", object), {}
        for (first, last, family), (likeness, logit) in sorted(found.items(), key=lambda hit: (*hit[1], hit[0]), reverse=True):
            if all(name in ("", family) for name in owner[first:last]):
                owner[first:last] = family
                row = int(np.searchsorted(offsets, starts[first], "right")) - 1
                line = int(np.count_nonzero(data[offsets[row] : starts[first]] == ord("\n")))
                hits.setdefault((row, line, family), (float(1 / (1 + np.exp(-logit))), likeness))
        for place, scores in sorted(hits.items()):
            yield *place, *scores

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(i, ROWS_PER_BATCH)
                hits = list(notices(*text_bytes(batch.column(1))))
                columns = list(zip(*hits, strict=True)) or [[]] * 5
                types = (pa.int64(), pa.string(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(columns[0], pa.int64())),
                        *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True)),
                    ],
                    ["doc_id", "paragraph", "family", "probability", "likeness"],
                )

    return scan


def sample_texts(docs: DataFrame, n: int = SAMPLE_TEXTS) -> DataFrame:
    """A short stretch each of ``n`` documents; a hash picks them and the place, so that all text counts alike in every run."""
    pick = F.xxhash64("doc_id", "text").alias("pick")
    place = F.pmod("pick", F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    stretches = docs.where("text is not null").select("text", pick).select("pick", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
    return stretches.orderBy("pick", "text").limit(n).select("text")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text.

    Returns a row per notice: doc_id, ``paragraph`` (the number of the line,
    from 0, on which it begins), ``family``, the classifier's ``probability``
    and the ``likeness`` to the closest notice of that family.  Documents
    without a notice, and null and empty texts, have no row; repeated rows are
    repeated.  The classifier learns ordinary text from at most
    ``SAMPLE_TEXTS`` documents.
    """
    ship_package(docs.sparkSession)
    model = train_classifier([row["text"] for row in sample_texts(docs).collect()])
    return docs.select("doc_id", "text").mapInArrow(
        _scan(model), "doc_id long, paragraph long, family string, probability double, likeness double"
    )
