"""Tokenization with a ``tokenizers`` file, caching token ids per word when that gives identical results."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ballast.llm.arrays import to_binary_array, flatten_bytes

# Match words of Latin-1 letters, which normalization never recombines, plus trailing periods and commas.
_STEM = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = f"^(?P<stem>{_STEM})(?P<stops>[.,]*)$"
_PROBE_TEXT = (
    " The CAFÉ's  o'clock,\tgoes on...\r\nÜber 12.5 (x),y \u00a0e\u0301\x0b\x0cEnd. \n"
)
_MAX_CACHED_WORDS = 450_000
_TEXTS_PER_CALL = 256


class Encoder:
    """Encodes texts without special tokens.

    Many tokenizers ignore case and whitespace, so a text's token ids are the concatenation of its
    words' ids. If a probe text confirms this, each distinct word is encoded once and cached.
    Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self._is_wordwise = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by the total token count."""
        data, offsets = (
            self._by_word(texts) if self._is_wordwise else self._whole(texts)
        )
        return data.view(np.uint32), offsets // 4

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(self._one_by_one(texts))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        matches = pc.extract_regex(words.dictionary, _PLAIN_WORD)
        stems = pc.coalesce(
            pc.utf8_lower(pc.struct_field(matches, "stem")), words.dictionary
        )
        punctuation = pc.fill_null(
            pc.struct_field(matches, "stops"), ""
        ).dictionary_encode()
        punctuation_ids = self._one_by_one(punctuation.dictionary).take(
            punctuation.indices
        )
        ids = pc.binary_join_element_wise(
            self._looked_up(stems.cast(pa.string())), punctuation_ids, b""
        )
        data, offsets = flatten_bytes(ids.take(words.indices))
        return data, offsets[word_lists.offsets.to_numpy()]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        self._words, self._ids = (
            self._words[:_MAX_CACHED_WORDS],
            self._ids[:_MAX_CACHED_WORDS],
        )
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        cache_idx = np.full(len(encoded.dictionary), -1)
        hit_idx = pc.index_in(self._words, distinct_words)
        cache_idx[hit_idx.drop_null().to_numpy()] = np.flatnonzero(hit_idx.is_valid())

        miss_idx = np.flatnonzero(cache_idx < 0)
        is_stem = np.asarray(
            pc.match_substring_regex(distinct_words.take(miss_idx), f"^{_STEM}$")
        )
        stems = distinct_words.take(miss_idx[is_stem])
        other_words = distinct_words.take(miss_idx[~is_stem])
        cache_idx[np.append(miss_idx[is_stem], miss_idx[~is_stem])] = len(
            self._words
        ) + np.arange(len(miss_idx))
        stem_ids = (
            self._together(stems[start : start + _TEXTS_PER_CALL])
            for start in range(0, len(stems), _TEXTS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, stems, other_words])
        self._ids = pa.concat_arrays(
            [self._ids, *stem_ids, self._one_by_one(other_words)]
        )
        return self._ids.take(cache_idx[encoded.indices.to_numpy()])

    def _together(self, stems: pa.Array) -> pa.Array:
        """Encode words as a single space-joined text, which halves the cost.

        Falls back to encoding them individually unless there is exactly one end-of-word token per word.
        """
        if len(self._ends_word):
            ids = flatten_bytes(
                self._one_by_one(pa.array([" ".join(stems.to_pylist())]))
            )[0].view(np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(stems) and ends[-1] == len(ids):
                return to_binary_array(ids, np.append(0, ends)).cast(pa.binary())
        return self._one_by_one(stems)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [
                array("I", encoding.ids).tobytes()
                for batch in encoded
                for encoding in batch
            ],
            pa.binary(),
        )
