"""Tests for BoundarySet against a plain list, and fill-in-the-middle against a split-and-join reference."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballast.llm import queries, statements
from ballast.llm.boundary_set import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from ballast.llm.infilling import Sentinels, fill_in_middle, restore_text
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_duckdb, documents, prose
from tests.support import assert_rows_equal

PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def reference_infill(doc_id: int | None, text: str, unit: str) -> tuple:
    units = re.findall(PATTERNS[unit], text)
    digest = sha256(f"7:{text if doc_id is None else doc_id}".encode())
    draws = [
        int(digest.hexdigest()[offset : offset + 8], 16) for offset in range(0, 32, 8)
    ]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_select_returns_every_member_for_all_container_types():
    rng = np.random.default_rng(0)
    positions = np.arange(CONTAINER_SPAN)
    chunks = [rng.random(CONTAINER_SPAN) < density for density in (0.01, 0, 0.2)]
    chunks += [
        positions % 5000 < 300,
        positions == CONTAINER_SPAN - 1,
        positions >= 0,
        positions[:70] % 2 == 0,
    ]
    boundaries = BoundarySet(np.concatenate(chunks))
    members = np.flatnonzero(np.concatenate(chunks))
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        ArrayContainer,
        RunContainer,
        ArrayContainer,
    ]
    assert list(
        map(type, boundaries.containers)
    ) == expected_types and boundaries.keys == [0, 2, 3, 4, 5, 6]
    assert [
        boundaries.select(rank) for rank in range(len(boundaries))
    ] == members.tolist()
    for rank in (-1, len(members)):
        with pytest.raises(IndexError):
            boundaries.select(rank)


@pytest.mark.parametrize(
    ("n_members", "kind"), [(4096, ArrayContainer), (4097, BitmapContainer)]
)
def test_uses_bitmap_container_when_array_would_be_larger(n_members, kind):
    boundaries = BoundarySet(np.arange(2 * n_members) % 2 == 1)
    assert (
        isinstance(boundaries.containers[0], kind)
        and boundaries.select(n_members - 1) == 2 * n_members - 1
    )


@pytest.mark.parametrize("unit", PATTERNS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rng = random.Random(0)
    fragments = [
        "a",
        "é😀",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "<",
        "P>",
        "<M",
        "S",
        ">",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS * 3,
        *[prose(0, 40_000).replace("ab", "\n")] * 4,
        "has <S> inside",
        " lead and trail \n",
    ]
    rows = [
        *enumerate(texts, -20),
        (None, "no id at all"),
        (None, None),
        (5, texts[25]),
    ]
    docs = documents(spark, rows).withColumnsRenamed(
        {"size": "n", "words": "form", "row": "output"}
    )
    result = fill_in_middle(docs, percent=90, unit=unit, seed=7)
    assert result.columns == [*docs.columns, "prefix_chars", "middle_chars"]
    restored = restore_text(col("output"), col("form"))
    assert_rows_equal(
        result.select(
            "doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored
        ),
        [
            (doc_id, *reference_infill(doc_id, text or "", unit), text or "")
            for doc_id, text in rows
        ],
    )


def test_custom_sentinels(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    result = fill_in_middle(
        documents(spark, [(n, "a <P> b c") for n in range(20)]),
        percent=100,
        sentinels=sentinels,
    )
    restored = restore_text(col("output"), col("form"), sentinels)
    assert_rows_equal(
        result.select(col("output").contains("<|mid|>"), restored),
        [(True, "a <P> b c")] * 20,
    )


@pytest.mark.parametrize(
    "marks",
    [("", "b", "c"), ("<a>", "<a>", "<c>"), ("##", "<s>", "<m>"), ("ab", "bc", "x")],
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_query_matches_duckdb(spark, medium_dir):
    assert_matches_duckdb(
        queries.infilling_examples(spark, medium_dir),
        medium_dir,
        statements.FILL_IN_MIDDLE,
    )
