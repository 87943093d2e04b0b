"""Document quality filtering: two base checks, then a decision list learned from labelled documents.

Statistics and rules are Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ballast.llm.decision_list import DecisionList, learn_decision_list
from ballast.llm.frames import WORD_PATTERN, sample_by_label, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistic name -> regex character class to count.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}
# Ratio features available to the rules, as (numerator, denominator) statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    sample_per_class: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Fit a decision list that predicts label 0, training on documents that pass the base checks.

    Samples at most ``sample_per_class`` ids per label and deduplicates examples with the same label
    and features. Returns an empty list unless both labels are present.
    """
    sample = sample_by_label(
        docs,
        labels,
        label_col,
        per_class=sample_per_class,
        id_col=id_col,
        text_col=text_col,
    )
    features = _build_feature_columns()
    examples = (
        with_text_statistics(sample)
        .filter(~_fails_base_checks())
        .groupBy("label", *(column.alias(name) for name, column in features.items()))
        .agg(F.min("draw").alias("draw"))
        .orderBy("draw", *features)
        .limit(2 * sample_per_class)
        .collect()
    )
    feature_values = {
        name: np.array([row[name] for row in examples], float) for name in features
    }
    return learn_decision_list(
        feature_values, np.array([row.label == 0 for row in examples], bool)
    )


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, *, text_col: str = "text"
) -> DataFrame:
    """Add the :func:`with_text_statistics` columns, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with more
    than half of their words repeated. For all other texts, ``rejected_by`` describes the first matching
    learned rule. Rows are evaluated independently on their full text, so duplicates get the same result.
    A value equal to a threshold does not exceed it. Input columns are preserved unless an output column
    has the same name. Empty input returns no rows.
    """
    evaluated = with_text_statistics(docs, text_col).withColumn(
        "base_failed", _fails_base_checks()
    )
    evaluated = evaluated.withColumn(
        "rejected_by",
        when(~col("base_failed"), rules.first_match(_build_feature_columns())),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def filter_quality(
    docs: DataFrame, rules: DecisionList, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    nested = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return evaluate_quality(nested, rules).filter("kept").select("row.*")


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count columns listed in ``STATISTICS``. All counts are 0 for null text.

    ``word_chars`` counts the code points in words. ``n_repeat_words`` counts the words covered by any
    word trigram that occurs more than once. ``n_lines`` counts the lines that contain a word, and
    ``n_dup_lines`` counts how many of those duplicate an earlier line.
    """
    text = coalesce(col(text_col), lit(""))

    def compute_stats(tokens: Column, lines: Column) -> Column:
        counts = (
            size(tokens),
            length(array_join(tokens, "")),
            size(array_distinct(tokens)),
            _count_repeated_words(tokens),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            *(
                regexp_count(text, lit(pattern))
                for pattern in _CHARACTER_CLASSES.values()
            ),
        )
        return struct(
            *(
                column.cast("long").alias(name)
                for name, column in zip(STATISTICS, counts)
            )
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Emit the counts from a generator so that Spark does not recompute them in every filter that uses them.
    stats = inline(zip_with(array(words(text)), array(lines), compute_stats))
    return docs.select(
        *(docs[f"`{name}`"] for name in docs.columns if name.lower() not in STATISTICS),
        stats,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so this is O(n log n) regardless of the number of repeats.
    """

    def build_trigram(_: Column, pos: Column) -> Column:
        key = concat_ws(" ", tokens[pos], tokens[pos + 1], tokens[pos + 2])
        return struct(key.alias("key"), pos.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram["key"] == get(sorted_trigrams, i - 1)["key"])
            | (trigram["key"] == get(sorted_trigrams, i + 1)["key"]),
        )
        positions = transform(repeated["at"], lambda pos: array(pos, pos + 1, pos + 2))
        return size(array_distinct(flatten(positions)))

    trigrams = transform(
        F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0))), build_trigram
    )
    return _let(sort_array(trigrams), count_covered_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"length": col("n_words").cast("double")}
