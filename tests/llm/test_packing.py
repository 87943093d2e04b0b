"""Tests for bin completion against exhaustive search, and packed sequences against the reference tokenizer."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ballast.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from ballast.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from ballast.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import table


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count over all item orders, using dynamic programming over subsets."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_bin_completion_is_optimal_on_small_inputs():
    rng, n_improved = random.Random(0), 0
    for _ in range(900):
        sizes = [
            rng.randint(*rng.choice([(6, 16), (6, 16), (1, 30)]))
            for _ in range(rng.randint(0, 10))
        ]
        bins = pack_bins(sizes, 30, max_steps=100_000)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= 30 for bin_items in bins)
        assert lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved >= 5


def test_zero_max_steps_falls_back_to_best_fit_decreasing():
    sizes = [5, 4, 4, 3, 2, 2] * 50
    assert pack_bins(sizes, 10, max_steps=0) == best_fit_decreasing(sizes, 10)
    assert (
        len(pack_bins(sizes, 10, max_steps=10_000))
        == 100
        < len(best_fit_decreasing(sizes, 10))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"aAéÉßÿ×İΣJ.,'1 \t\n\x1c\x85\u00a0́̌😀",
        " ",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    ids, offsets = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


@pytest.mark.parametrize("shard_pieces", [8192, 60])
def test_packed_sequences_preserve_every_document(spark, shard_pieces):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 127,
        "a " * 128,
        "a " * 255,
        *(prose(i, i % 40) for i in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7_000, "repeated row")] * 3]
    pieces = tokenize_pieces(
        documents(spark, rows), get_tokenizer_path(), max_length=128
    )
    packed_df = pack_pieces(pieces, max_length=128, shard_pieces=shard_pieces).cache()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, pos // 128, pos, tuple(ids[pos : pos + 128]))
            for pos in range(0, len(ids), 128)
        )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length].tolist()),
        )
        for row in packed_df.collect()
    )
    packed_df.unpersist()
    assert actual == expected
    lengths = [len(key[3]) for key in expected.elements()]
    assert max(map(len, sequences.values())) <= 128 and sum(
        map(len, sequences.values())
    ) == sum(lengths)
    assert len(sequences) <= lower_bound(lengths, 128) + (
        1 + len(lengths) // shard_pieces
    )


def test_preserves_passthrough_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id BIGINT, piece INT, length INT, shard STRING, offset STRING"
    packed_df = pack_pieces(
        table(spark, schema, [(2, 0, 2, "b", "old"), (1, 0, 2, "a", "old")]),
        max_length=4,
    )
    assert sorted(
        (row.doc_id, row.shard, row.offset) for row in packed_df.collect()
    ) == [(1, "a", 0), (2, "b", 2)]
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 4"):
        pack_pieces(
            table(spark, schema, [(1, 0, 5, "", ""), (2, 0, None, "", "")]),
            max_length=4,
        )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_pieces(documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )
