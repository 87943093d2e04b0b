"""Tests for phrase fingerprints against a reference LZ78 parser and the exact Jaccard similarity of phrase sets."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ballast.llm.phrase_fingerprints import (
    fingerprint_to_hex,
    iter_lz78_dictionaries,
    fingerprint_texts,
    jaccard_similarity,
    compute_signatures,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, table


def extract_phrases(text: str) -> set[str]:
    return set(next(iter_lz78_dictionaries([text]))[0])


def reference_phrases(text: str) -> set[str]:
    phrases, start = set(), 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in phrases:
            phrases.add(text[start:stop])
            start = stop
    return phrases


def bottom_k_hashes(text: str | None, size: int) -> list[int]:
    return sorted(
        {
            xxhash.xxh3_64_intdigest(phrase.encode()) >> 33
            for phrase in reference_phrases(text or "")
        }
    )[:size]


def estimate_jaccard(first: list[int], second: list[int], size: int) -> float:
    sample = sorted({*first, *second})[:size]
    return (
        sum(value in first and value in second for value in sample) / len(sample)
        if sample
        else 1.0
    )


def compute_similarities(spark, pairs, size) -> list[float]:
    df = table(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = fingerprint_texts(df, {"a": "a", "b": "b"}, size=size)
    return [
        value
        for _, value in sorted(
            fingerprints_df.select("n", jaccard_similarity("a", "b", size)).collect()
        )
    ]


def test_lz78_parse_matches_known_example():
    assert extract_phrases("abababababa") == {"a", "b", "ab", "aba", "ba"}


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("ab😀", max_size=60))
def test_phrases_are_prefix_closed_and_cover_text(text):
    phrases = extract_phrases(text)
    assert all(len(phrase) == 1 or phrase[:-1] in phrases for phrase in phrases)
    assert text[sum(map(len, phrases)) :] in {"", *phrases}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab😀", max_size=80),
    st.lists(st.tuples(st.integers(0, 80), st.text("ab😀", max_size=20)), max_size=8),
)
def test_incremental_fingerprints_match_independent_computation(text, edits):
    revisions = [text, *(text[:prefix_len] + suffix for prefix_len, suffix in edits)]
    assert [sig.tolist() for sig in compute_signatures(revisions, 99)] == [
        bottom_k_hashes(rev, 99) for rev in revisions
    ]


def test_parses_only_changed_suffix_of_revision():
    text = prose(0, 2000)
    prefix = text[: len(text) * 3 // 4]
    n_reused = [
        n
        for _, n in iter_lz78_dictionaries(
            [text, f"{prefix}#{prose(1, 500)}", f"{prefix[:9]}#", ""]
        )
    ]
    assert n_reused == [0, len(reference_phrases(prefix)), 0, 0]


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    df = table(spark, "raw BINARY", [(b"caf\xe9 noir",)]).select(
        col("raw").cast("string").alias("text")
    )
    assert fingerprint_texts(df).first().fingerprint == bottom_k_hashes(
        "caf\ufffd noir", 128
    )


def test_fingerprints_are_bottom_k_hashes_of_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), prose(1, 200), prose(1, 200)]
    docs = documents(
        spark, [*enumerate(texts), (None, "no id"), (0, None)]
    ).withColumnRenamed("size", "fingerprint")
    result = fingerprint_texts(docs, size=64)
    assert result.columns == docs.columns
    rows = result.select(
        "text", "fingerprint", fingerprint_to_hex("fingerprint")
    ).collect()
    assert len(rows) == len(texts) + 2
    for text, fingerprint, fingerprint_hex in rows:
        assert fingerprint == bottom_k_hashes(text, 64)
        assert fingerprint_hex == "".join(f"{value:08x}" for value in fingerprint)


def test_similarity_approximates_exact_jaccard_of_phrase_sets(spark):
    text, other = prose(0, 1500), prose(1, 1500)
    pairs = [
        (text, text[: len(text) * tenths // 10] + other[len(text) * tenths // 10 :])
        for tenths in range(11)
    ]
    exact = [
        len(extract_phrases(a) & extract_phrases(b))
        / len(extract_phrases(a) | extract_phrases(b))
        for a, b in pairs
    ]
    estimated = compute_similarities(spark, pairs, 512)
    assert np.abs(np.subtract(estimated, exact)).max() < 0.06
    assert estimated[0] < 0.5 < estimated[7] < estimated[10] == 1


def test_similarity_is_exact_for_short_and_empty_texts(spark):
    pairs = [("abc", "abd"), ("abc", "xyz"), ("", None), ("", "a"), ("same", "same")]
    assert compute_similarities(spark, pairs, 128) == [0.5, 0.0, 1.0, 0.0, 1.0]


@pytest.mark.usefixtures("foreign_session")
def test_similarity_is_null_for_null_fingerprint(spark):
    df = table(spark, "a ARRAY<INT>, b ARRAY<INT>", [(None, [1]), ([], None)])
    assert_rows_equal(df.select(jaccard_similarity("a", "b")), [(None,), (None,)])


def test_empty_input(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
