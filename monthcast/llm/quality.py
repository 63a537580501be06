"""Weakly supervised quality filtering using only native Spark expressions.

Each labeling rule votes good, votes bad or abstains. A label model estimates each rule's accuracy
from their agreement. Filtering uses its posterior, so one bad vote does not reject a document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.frames import (
    WORD_PATTERN,
    let,
    unique_column_name,
    materialize,
    text_key,
    text_or_empty,
    with_finding,
)
from monthcast.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# The most common function words in English, French, German, Spanish and Portuguese.
STOP_WORDS = (
    "the of and to in is that for with it "
    "le la les de des et un une du est "
    "der die das und ist nicht zu den von mit "
    "el los y en que por con del "
    "o os e do da em para"
).split()


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signals used by the rules as long columns, overwriting same-named columns.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by n-grams of size ``REPEAT_WINDOW`` that repeat within the text.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    temp_columns = {
        words_col: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines_col: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    # Most characters are lowercase letters or whitespace, so strip them before counting the rest.
    stripped_text = F.regexp_replace(text, r"[\x20\p{Ll}\p{Lo}\p{M}\x09-\x0D]+", "")
    distinct_words = F.array_distinct(words_col)
    signals = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(stripped_text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(words_col)),
        "n_lines": F.size(lines_col),
        "n_distinct_words": F.size(distinct_words),
        "n_stop_words": F.size(F.array_intersect(distinct_words, F.lit(STOP_WORDS))),
        "n_capitals": F.regexp_count(stripped_text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(stripped_text, F.lit(r"\P{L}")),
        "n_exclamations": F.regexp_count(stripped_text, F.lit("!")),
    }
    counts = {name: signal.cast("long") for name, signal in signals.items()}
    return docs.withColumns(temp_columns).withColumns(counts).drop(words_col, lines_col)


def vote(bad: Column, good: Column) -> Column:
    """Build a rule's vote expression, which abstains when both conditions are false or null."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default labeling rules, with thresholds adapted from Rae et al. (2021)."""
    symbol_ratio = F.try_divide("n_symbols", "n_words")
    non_letter_ratio = F.try_divide("n_non_letters", "n_words")
    uppercase_ratio = F.try_divide("n_capitals", "word_chars")
    exclamation_ratio = F.try_divide("n_exclamations", "n_words")
    mean_word_length = F.try_divide("word_chars", "n_words")
    dup_line_ratio = F.try_divide("n_dup_lines", "n_lines")
    repeat_ratio = F.try_divide("n_repeat_words", "n_words")
    # Use a ratio of logarithms because the plain type-token ratio decreases with text length.
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    n_stop_words = F.col("n_stop_words")
    return {
        "symbols": vote(symbol_ratio > 0.1, symbol_ratio < 0.02),
        "non_letters": vote(
            (non_letter_ratio > 0.5) & (F.col("n_words") >= 50), non_letter_ratio < 0.4
        ),
        "capitals": vote(uppercase_ratio > 0.4, uppercase_ratio < 0.15),
        "exclamations": vote(exclamation_ratio > 0.3, exclamation_ratio < 0.05),
        "word_length": vote(
            ~mean_word_length.between(2, 12), mean_word_length.between(3, 10)
        ),
        "duplicate_lines": vote(dup_line_ratio > 0.3, dup_line_ratio < 0.2),
        "repeated_phrases": vote(repeat_ratio > 0.25, repeat_ratio < 0.15),
        "word_variety": vote(lexical_diversity < 0.75, lexical_diversity > 0.85),
        "stop_words": vote(
            (n_stop_words < 2) & (F.col("n_words") >= 50), n_stop_words >= 2
        ),
    }


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add quality signals, ``quality_probability``, ``base_failed`` and ``kept`` to every row.

    ``rules`` are ``vote`` expressions over the signals or any other column. Texts with fewer than
    ``MIN_WORDS`` words (including null and empty texts) or more than ``MAX_REPEAT_PERCENT`` percent
    repeated words are ``base_failed`` and always rejected. Signals are computed once on the full
    text and materialized, so pass ``keep_text=False`` if the text is not needed downstream.

    IDs are ignored and rows are not deduplicated. ``min_probability`` is inclusive. Output columns
    overwrite input columns of the same name, and empty input produces empty output.
    """
    votes = list((rules or default_rules()).values())
    signals_df = with_signals(docs)
    signals_df = materialize(
        signals_df if keep_text else signals_df.drop("text"), "quality-signals"
    )
    probability = fit_label_model(signals_df, votes).posterior(votes)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return signals_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
        }
    )


def keep_good_documents(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows that pass ``score_quality``, preserving the input schema."""
    texts = docs.select(text_key().alias("text_key"), "text")
    scored = score_quality(texts, min_probability=min_probability, keep_text=False)
    rejected = scored.filter(~F.col("kept")).select(
        "text_key", F.col("kept").alias("finding")
    )
    flag_col = unique_column_name(docs, "kept")
    flagged = with_finding(
        docs, materialize(rejected.distinct(), "rejected-texts"), flag_col
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts, so only the rest need an exact comparison.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    window_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts, lambda i: F.xxhash64(F.slice(hashes, i, REPEAT_WINDOW))
        ),
    )

    def build_window(start: Column) -> Column:
        phrase = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    dup_starts = let(
        F.sort_array(F.transform(starts, build_window)), _duplicate_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(window_hashes))
            == F.size(words) - (REPEAT_WINDOW - 1),
            0,
        )
        .otherwise(let(F.sort_array(dup_starts), _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        previous = F.get(windows, index - 1)
        following = F.get(windows, index + 1)
        return (window["phrase"] == previous["phrase"]) | (
            window["phrase"] == following["phrase"]
        )

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
    )
