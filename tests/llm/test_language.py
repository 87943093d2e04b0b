"""Tests for cross parsing against substring search, and language identification on held-out synthetic texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballast.llm import language
from ballast.llm.arrays import lengths_to_offsets
from ballast.llm.cross_parsing import PhraseCounter, split_into_segments
from ballast.llm.language import count_phrases, fit_language_model, identify_language
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ALPHABETS = {
    "aa": "aaabcdeefg",
    "bb": "abbbcddefgg",
    "cyrillic": "абвгдежз",
    "han": "天地玄黃宇宙",
}


def n_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        start, count = stop, count + 1
    return count


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=40), st.lists(st.text("abcé", max_size=30), max_size=5))
def test_phrase_counts_match_greedy_substring_search(reference, texts):
    reference, texts = reference.encode(), [text.encode() for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    segments, text_indices = split_into_segments(data, offsets, 4)
    counts = np.bincount(
        text_indices, PhraseCounter(reference).count(segments, text_indices), len(texts)
    )
    assert counts.tolist() == [n_phrases(text, reference) for text in texts]


@pytest.mark.parametrize("kept_bytes", [0, 1 << 30])
def test_matches_span_segments_in_long_texts(spark, monkeypatch, kept_bytes):
    monkeypatch.setattr(language, "_KEPT_TABLE_BYTES", kept_bytes)
    references = {"periodic": "ab" * 350 + "a", "prose": prose(0, 2000)}
    model = fit_language_model(
        table(spark, SCHEMA, [(0, text, lang) for lang, text in references.items()])
    )
    texts = [
        references["prose"],
        "ab" * 20_000,
        f"{prose(1, 3000)} {references['prose'][500:4000].strip()} end",
    ]
    expected = [
        [
            n_phrases(f" {text} ".encode(), f" {ref} ".encode())
            for ref in references.values()
        ]
        for text in texts
    ]
    assert (
        expected[0][1] == 1
        and count_phrases(model, pa.array(texts)).tolist() == expected
    )


def test_model_trains_on_mostly_numeric_and_oversized_texts(spark):
    rows = [
        (i, prose(i, 30, ALPHABETS["aa"]) + " 12,5" * 20_000, "aa") for i in range(8)
    ]
    rows += [(i, prose(i, 500 + i, ALPHABETS["bb"]), "bb") for i in range(3)]
    rows += [(i, prose(i, 9, ALPHABETS["han"]), "han") for i in range(300)]
    model = fit_language_model(table(spark, SCHEMA, rows), bytes_per_language=2000)
    sizes = np.exp(model.phrase_costs).round() - 2
    assert (
        sizes[0] == sum(len(prose(i, 30, ALPHABETS["aa"])) + 1 for i in range(8))
        and 1900 < sizes[2] <= 2000
    )
    assert sizes[1] == min(len(text) + 1 for _, text, lang in rows if lang == "bb")
    held_out = documents(
        spark,
        [(i, prose(99, 60, ALPHABETS[lang])) for i, lang in enumerate(model.languages)],
    )
    assert [
        row.lang_pred for row in sorted(identify_language(held_out, model).collect())
    ] == ["aa", "bb", "han"]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(table(spark, SCHEMA, rows), max_languages=2)


def test_identifies_language_of_held_out_texts(spark):
    def make_rows(start, n):
        return [
            (i, prose(i, 40, letters), lang)
            for i in range(start, start + n)
            for lang, letters in ALPHABETS.items()
        ]

    # A third of the rows are duplicates of one text, and some have a null text or language.
    noise = [
        *[(0, "gggg gggg", "aa")] * 120,
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, prose(3, 9), None),
    ]
    model = fit_language_model(
        with_conflicting_columns(table(spark, SCHEMA, make_rows(0, 60) + noise))
    )
    assert model.languages == tuple(ALPHABETS)

    held_out = [(text, lang) for _, text, lang in make_rows(1000, 25)]
    held_out += [(prose(5, 30, ALPHABETS["cyrillic"]).upper(), "cyrillic"), held_out[0]]
    # This text starts in one language but is mostly in another.
    held_out += [
        (f"{prose(6, 500, ALPHABETS['aa'])} {prose(7, 20_000, ALPHABETS['bb'])}", "bb")
    ]
    held_out += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀")]
    result = collect_by_id(
        identify_language(
            documents(spark, [(i, text) for i, (text, _) in enumerate(held_out)]), model
        )
    )
    assert [result[i].lang_pred for i in range(len(held_out))] == [
        lang for _, lang in held_out
    ]
    assert all(
        (row.score == 0) if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result.values()
    )


def test_breaks_ties_by_language_frequency_then_name(spark):
    rows = [
        (1, "same", "x"),
        (2, "same", "z"),
        (3, "same", "z"),
        (4, "same", "y"),
        (5, "same", "y"),
    ]
    model = fit_language_model(table(spark, SCHEMA, rows))
    assert (
        identify_language(documents(spark, [(None, "same")]), model).first().lang_pred
        == "y"
    )


def test_empty_inputs(spark):
    empty_model, trained_model = (
        fit_language_model(table(spark, SCHEMA, rows))
        for rows in ([], [(1, "text", "x")])
    )
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), trained_model).collect() == []
