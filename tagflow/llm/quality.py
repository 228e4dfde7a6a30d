"""Quality rules: clean a document line by line, then judge what is left.

Every line is tested on its own first.  A line fails when its punctuation is
abnormal (mostly symbols, or an exclamation mark for every word), when it is
navigation (a row of short items between bars or arrows) or when it is
boilerplate (a phrase that site templates repeat).  Failing lines are removed,
and a document that loses too large a share of its text is rejected.

Everything is built from SQL functions on one row at a time: no shuffle, no
Python, and a very long text costs time in proportion to its length (apart
from sorting its word windows, and only when some of them repeat).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import words_of

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•"

# Phrases of site templates, compared in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
    "this site uses cookies",
)
BOILERPLATE_WORDS = 40  # a longer line only mentions the phrase
WORD_CHAR = r"[^\x20\x09-\x0D]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_PERCENT = 50


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are in ``chars``."""
    return F.regexp_count(text, F.lit("[" + chars + "]"))


def measure_line(line: Column) -> Column:
    """What the line rules look at, computed once per line."""
    n_words = F.size(F.split(line, " "))
    return F.struct(
        line.alias("line"),
        F.length(line).alias("length"),
        n_words.alias("n_words"),
        count_chars(line, SYMBOLS).alias("symbols"),
        count_chars(line, SEPARATORS).alias("separators"),
        F.when(line.contains("!"), count_chars(line, "!")).otherwise(0).alias("shouts"),
        F.when(n_words <= BOILERPLATE_WORDS, F.lower(line).rlike("|".join(BOILERPLATE))).otherwise(False).alias("template"),
    )


def line_fails(m: Column) -> Column:
    """True for a measured line that fails a punctuation, navigation or boilerplate rule."""
    symbols = m["symbols"] * 12 > m["length"]
    shouting = (m["n_words"] >= 3) & (m["shouts"] > m["n_words"])
    navigation = (m["separators"] >= 2) & (m["separators"] * 4 >= m["n_words"])
    return symbols | shouting | navigation | m["template"]


def _window_hashes(words: Column) -> Column:
    """One hash per window of five successive words."""
    last = F.size(words) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_windows(hashes: Column) -> Column:
    """The windows with their positions, sorted by hash; empty when none repeats."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed).otherwise(F.array().cast("array<struct<h:bigint,at:int>>"))


def _repeat_positions(placed: Column) -> Column:
    """Positions, in order, of windows that equal a neighbour in hash order."""
    same = F.filter(
        placed,
        lambda w, i: F.coalesce(F.get(placed, i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(placed, i + 1)["h"] == w["h"], F.lit(False)),
    )
    return F.sort_array(F.transform(same, lambda w: w["at"]))


def _covered_words(positions: Column) -> Column:
    """Words covered by windows at the given positions, each word once."""
    steps = F.transform(positions, lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def judge_quality(docs: DataFrame, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """One row of measures and a verdict per document (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than ten words or with more than a
    fifth of their words in repeated five-word windows.  ``kept`` is true when
    that did not happen and the failing lines hold at most
    ``max_lost_percent`` of the characters.  ``clean_text`` holds the lines that
    passed.

    A null or empty text has no words and fails.  Rows are judged one by one,
    so repeated rows and null ids pass through, and other columns are ignored.
    """
    text = F.col("text")
    staged = (
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
        .withColumn("words", words_of(text))
        .withColumn("lines", F.split(text, "\n", -1))
        .withColumn("windows", _window_hashes(F.col("words")))
        .withColumn("placed", _repeated_windows(F.col("windows")))
        .withColumn("repeats", _repeat_positions(F.col("placed")))
        .withColumn("worded", F.filter("lines", lambda x: x.rlike(WORD_CHAR)))
        .withColumn("passed", F.filter(F.transform("lines", measure_line), lambda m: ~line_fails(m)))
    )
    n_words = F.size("words").cast("long")
    measured = staged.select(
        "doc_id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        _covered_words(F.col("repeats")).cast("long").alias("n_repeat_words"),
        F.array_join(F.transform("passed", lambda m: m["line"]), "\n").alias("clean_text"),
        F.length("text").alias("length"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * F.length("clean_text") >= (100 - max_lost_percent) * F.col("length")))
        .drop("length")
    )
