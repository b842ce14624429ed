"""Judging documents by a table of thresholds, compiled into Spark column expressions.

Every measure is a ratio of counts over the whole text.  The table below states the
range that good prose stays in; a document is kept when all measures are in range.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.llm.rows import whole_row
from coursestats.llm.words import words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are by this from at or an be "
    "der die das und ist ein eine mit von zu den auf für sich nicht des dem im "
    "le la les de et un une est que dans pour des en du sur par au il "
    "el los las que y en por para con una se del lo su"
).split()

# measure: (lowest, highest) share that is accepted
RULES = {
    "mean_word_chars": (2.0, 15.0),
    "symbols_per_word": (0.0, 0.1),
    "stop_word_share": (0.02, 0.9),
    "repeated_line_share": (0.0, 0.5),
    "repeated_word_share": (0.0, 0.5),
}


def _repeated_window_words(tokens: str) -> Column:
    """Words of the array column ``tokens`` inside three-word windows found at least twice.

    Windows are sorted by hash so that equal ones meet; the covered words are then
    counted from the gaps between the windows' starts.
    """
    ordered = f"""sort_array(transform(sequence(0, size({tokens}) - 3), i ->
        struct(xxhash64({tokens}[i], {tokens}[i + 1], {tokens}[i + 2]) AS h, i AS i)))"""
    starts = """sort_array(transform(filter(transform(w, (x, k) ->
        struct(x.i AS i, x.h <=> get(w, k - 1).h OR x.h <=> get(w, k + 1).h AS again)),
        x -> x.again), x -> x.i))"""
    covered = "aggregate(transform(s, (x, k) -> least(3, coalesce(get(s, k + 1) - x, 3))), 0, (n, x) -> n + x)"
    # A one-element array names an intermediate value inside a single expression.
    return F.expr(f"""CASE WHEN size({tokens}) < 4 THEN 0 ELSE
        transform(transform(array({ordered}), w -> {starts}), s -> {covered})[0] END""")


def measure_text(documents: DataFrame) -> DataFrame:
    """doc_id and the word, symbol, line and repetition counts of each whole text.

    A NULL text has no words and all counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", text.alias("body"), words(F.col("text")).alias("tokens"),
                             F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
                             .alias("lines"))
    return split.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words("tokens").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("tokens", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def judge_quality(documents: DataFrame, rules: dict[str, tuple[float, float]] = RULES) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated three-word windows; those are never kept.  Others are kept when every
    measure of ``rules`` is within its range.  Repeated rows are judged alike.
    """
    measures = {
        "mean_word_chars": F.col("word_chars") / F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "stop_word_share": F.col("n_stop_words") / F.col("n_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_word_share": F.col("n_repeat_words") / F.col("n_words"),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = reduce(and_, (measures[name].between(*bounds) for name, bounds in rules.items()))
    return measure_text(documents).withColumn("base_failed", failed).withColumn(
        "kept", F.when(failed, False).otherwise(F.coalesce(within, F.lit(False))))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that the rules reject, in the same columns."""
    whole = documents.select(whole_row(documents), "text")
    judged = judge_quality(whole.select(F.struct("row").alias("doc_id"), "text"))
    # A filter on a generated column stays above it; one on a plain column would be moved
    # down and split the text again for every count that the rules use.
    verdict = judged.select("doc_id", F.explode(F.array("kept")).alias("good"))
    return verdict.where("good").select("doc_id.row.*")
