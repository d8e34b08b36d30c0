"""Column expressions for words, their windows and pattern matches inside whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
# An array is copied whenever it grows, so long ones are built in parts of this size.
PART = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than space, tab, newline, vertical tab, form feed and carriage return."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def window_hashes(words: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` neighbouring words; ``words`` must be a variable or a column."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size)))
    )
    return F.when(F.size(words) >= size, windows).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of start, end (code points, exclusive) and found."""
    spans = "array<struct<start:bigint,end:bigint,found:string>>"
    empty = F.array().cast(spans)

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.char_length(pair["gap"])
            end = begin + F.char_length(pair["found"])
            span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
            return F.when(
                pair["found"].isNotNull(), F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))
            ).otherwise(state)

        def add_part(state: Column, part: Column) -> Column:
            start = F.struct(state["at"].alias("at"), empty.alias("spans"))
            more = F.aggregate(part, start, step)
            return let(more, lambda m: F.struct(m["at"].alias("at"), F.array_append(state["parts"], m["spans"]).alias("parts")))

        def in_parts(every: Column) -> Column:
            firsts = F.sequence(F.lit(1), F.size(every), F.lit(PART))
            start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{spans}>").alias("parts"))
            return F.aggregate(F.transform(firsts, lambda i: F.slice(every, i, PART)), start, add_part, lambda s: F.flatten(s["parts"]))

        return F.when(F.size(found) > 0, let(pairs, in_parts)).otherwise(empty)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)
