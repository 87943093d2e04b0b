"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases found in a language's reference text. The phrase
count times the log of the reference length estimates the text's cross entropy under that language,
and the language with the lowest estimate is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    xxhash64,
)

from ballast.llm.arrays import flatten_bytes
from ballast.llm.cross_parsing import PhraseCounter, split_into_segments
from ballast.llm.frames import broadcast_if_small, with_computed_columns
from ballast.sources.tables import create_local_df
from ballast.sources.workspace import materialize

UNDETERMINED = "und"

# Texts are split into segments of this length for vectorized parsing. The value does not affect the counts.
_SEGMENT_BYTES = 256
# Each task caches the tables of the first languages up to this total size, and rebuilds the rest for each batch.
_KEPT_TABLE_BYTES = 128 << 20
# Non-letter ASCII characters carry little information about the language, so they are mapped to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The name, phrase-counting automaton, cost per phrase in nats, and log prior of each language."""

    languages: tuple[str, ...]
    counters: tuple[PhraseCounter, ...]
    phrase_costs: tuple[float, ...]
    log_priors: tuple[float, ...]


def fit_language_model(
    docs: DataFrame,
    *,
    bytes_per_language: int = 50_000,
    texts_per_language: int = 1024,
    max_languages: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of whole texts, for every language with a text that contains a letter.

    Up to ``texts_per_language`` texts are sampled by text hash, so the sample is deduplicated and does
    not depend on ids or row order. In hash order, each text is added to its language's reference if it
    still fits within ``bytes_per_language``, counting a run of digits, punctuation and spaces as one
    byte. If all sampled texts of a language exceed the budget, the shortest is used. An automaton needs
    about 300 times the size of its reference in memory. More than ``max_languages`` languages raise a
    ``ValueError``, and empty input gives a model with no languages.
    """
    labeled_df = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).dropna()
    labeled_df = labeled_df.filter(_has_letter(col("text"))).withColumn(
        "draw", xxhash64("text")
    )
    # Keep the minimum hash per bucket, so even the largest language is pre-aggregated map-side.
    buckets = labeled_df.groupBy(
        "lang", pmod("draw", lit(texts_per_language)).alias("place")
    )
    min_hashes_df = materialize(
        buckets.agg(F.min("draw").alias("draw"), F.count("*").alias("n_docs"))
    )
    doc_counts = dict(
        sorted(
            min_hashes_df.groupBy("lang").agg(F.sum("n_docs")).take(max_languages + 1)
        )
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")

    sample_keys_df = broadcast_if_small(
        min_hashes_df.select("lang", "draw"), 2 * len(doc_counts) * texts_per_language
    )
    sample_df = materialize(
        labeled_df.join(sample_keys_df, ["lang", "draw"], "left_semi").distinct()
    )
    n_bytes = octet_length(regexp_replace("text", r"[\x00-\x7F&&[^A-Za-z]]+", " ")) + 1
    reference_keys_df = _select_reference_texts(
        sample_df.select("lang", "draw", n_bytes), bytes_per_language
    )
    texts_by_lang = {lang: [] for lang in doc_counts}
    for row in sorted(
        sample_df.join(reference_keys_df, ["lang", "draw"], "left_semi").collect()
    ):
        texts_by_lang[row.lang].append(row.text)
    references = [
        _normalize_texts(pa.array([" ".join(texts)]))[0].tobytes()
        for texts in texts_by_lang.values()
    ]
    return LanguageModel(
        tuple(texts_by_lang),
        tuple(map(PhraseCounter, references)),
        tuple(np.log(len(reference) + 1) for reference in references),
        tuple(np.log(doc_counts[lang]) for lang in texts_by_lang),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, a posterior probability from 0 to 1.

    Each row is classified independently on its full text, with no limit on match length, so duplicate
    rows get the same result. Ties are broken by training frequency, then by language name. The result
    is ``und`` with score 0 if the text is null, empty or has no letters, or if the model has no
    languages. Existing columns with the two output names are overwritten, and empty input returns no rows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list[np.ndarray]:
        costs = count_phrases(model, texts) * model.phrase_costs - model.log_priors
        score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        predictions = np.array(model.languages)[costs.argmin(axis=1)]
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        return [
            np.where(is_valid, predictions, UNDETERMINED),
            np.where(is_valid, score, 0.0),
        ]

    text = col(text_col)
    return with_computed_columns(
        docs, "lang_pred STRING, score DOUBLE", predict_batch, text, _has_letter(text)
    )


def count_phrases(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the phrase count of each text in each language, as an (n_texts, n_languages) array."""
    segments, text_indices = split_into_segments(
        *_normalize_texts(texts), _SEGMENT_BYTES
    )
    fits_in_cache = (
        np.cumsum([counter.table_bytes for counter in model.counters])
        <= _KEPT_TABLE_BYTES
    )
    counts = (
        counter.count(segments, text_indices, cache)
        for counter, cache in zip(model.counters, fits_in_cache)
    )
    return np.column_stack(
        [np.bincount(text_indices, count, len(texts)) for count in counts]
    )


def _select_reference_texts(sizes_df: DataFrame, budget: int) -> DataFrame:
    """Select each language's reference texts from (language, hash, size) rows, returning ``lang`` and ``draw``."""
    selected = []
    for lang, rows in groupby(sorted(sizes_df.collect()), itemgetter(0)):
        candidates = [(size, text_hash) for _, text_hash, size in rows]
        remaining = budget
        for size, text_hash in candidates:
            if size <= remaining:
                selected.append({"lang": lang, "draw": text_hash})
                remaining -= size
        if remaining == budget:
            selected.append({"lang": lang, "draw": min(candidates)[1]})
    return create_local_df(sizes_df.sparkSession, selected, "lang STRING, draw LONG")


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with a single space before and after each word."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == 32) & (data[:-1] == 32)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
