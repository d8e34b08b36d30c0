"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import let, window_hashes, words_of

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST_PERCENT = 50
MOST_SYMBOL_PERCENT = 10
# Shares from which separators, shouted words and phrases of page furniture speak against a whole line.
MENU_PERCENT = 20
SHOUTED_PERCENT = 20
BOILERPLATE_PERCENT = 25

# Phrases of page furniture, matched in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "click here",
    "sign up for",
    "subscribe to",
    "skip to content",
    "javascript",
    "lorem ipsum",
)
_NO_SYMBOLS = r"[^#*$%&|<>]+"
_NO_LETTER = r"^\P{L}*$"
# Quotation marks such as » and › are no separators.
_SEPARATOR = r"[|>·•]"
_ENTRY_WORD = r"[^ \t-\r|>·•]++"
_SHOUTED = r"\S!!++"
_WORD = r"[^ \t-\r]++"
_BOILERPLATE = "|".join(BOILERPLATE)


def _share_reaches(line: Column, least: int, percent: int, part: str, whole: str) -> Column:
    """Whether ``part`` occurs at least ``least`` times and at least ``percent`` times per 100 of ``whole``."""
    n = F.regexp_count(line, F.lit(part))
    return (n >= least) & (100 * n >= percent * F.regexp_count(line, F.lit(whole)))


def _is_boilerplate(line: Column) -> Column:
    rest = F.char_length(F.regexp_replace(line, _BOILERPLATE, ""))
    return line.rlike(_BOILERPLATE) & (100 * rest <= (100 - BOILERPLATE_PERCENT) * F.char_length(line))


def _failed_rule(line: Column) -> Column:
    """Name of the first rule that a line breaks, null for a good line.

    Every rule but the first goes by a share of the line, so that a long line is not lost for a few words.
    """
    symbols = F.char_length(F.regexp_replace(line, _NO_SYMBOLS, ""))
    return (
        F.when(line.rlike(_NO_LETTER), "no_letter")
        .when(line.rlike(_SEPARATOR) & _share_reaches(line, 2, MENU_PERCENT, _SEPARATOR, _ENTRY_WORD), "navigation")
        .when(100 * symbols > MOST_SYMBOL_PERCENT * F.char_length(line), "symbols")
        .when(F.contains(line, F.lit("!!")) & _share_reaches(line, 3, SHOUTED_PERCENT, _SHOUTED, _WORD), "punctuation")
        .when(_is_boilerplate(F.lower(line)), "boilerplate")
    )


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(ordered: Column) -> Column:
            same = F.transform(
                ordered,
                lambda x, j: F.when(
                    (F.get(ordered, j - 1)["h"] == x["h"]) | (F.get(ordered, j + 1)["h"] == x["h"]), x["i"]
                ),
            )
            return F.array_sort(F.filter(same, lambda i: i.isNotNull()))

        state = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            let(placed, repeats),
            state,
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n")),
            lambda s: s["n"],
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return let(window_hashes(words, WINDOW_WORDS), count)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge every line and then every document, over whole texts.

    Adds to the columns of ``docs``: ``n_words``; ``word_chars`` (code points
    in words); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words``;
    ``base_failed`` (fewer than 10 words, or more than 20 % of them
    repeated); ``clean_text`` (the lines that break no rule) and ``kept``,
    which is false if the base failed or more than half of the text is lost
    with its lines.  A null text is empty and so not kept.  Columns with
    these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = let(
        lines,
        lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).alias("repeated"),
            F.filter(found, lambda line: _failed_rule(line).isNull()).alias("good"),
        ),
    )
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")
    docs = docs.drop(*made).withColumns({"_measured": measured, "_lines": split})
    word_chars = F.char_length(F.regexp_replace(text, r"[ \t-\r]+", ""))
    docs = docs.withColumns(
        {
            "n_words": F.col("_measured.n").cast("long"),
            "word_chars": word_chars.cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(text, _NO_SYMBOLS, "")).cast("long"),
            "n_dup_lines": F.col("_lines.repeated").cast("long"),
            "n_repeat_words": F.col("_measured.repeated").cast("long"),
            "clean_text": F.array_join("_lines.good", "\n"),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.char_length(F.regexp_replace("clean_text", r"[ \t-\r]+", ""))
    kept = ~F.col("base_failed") & (100 * left >= (100 - MOST_LOST_PERCENT) * F.col("word_chars"))
    return docs.withColumn("base_failed", failed).withColumn("kept", kept).drop("_measured", "_lines")
