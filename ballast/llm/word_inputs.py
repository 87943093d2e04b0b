"""Input features for the toxicity model: words, character n-grams and overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ballast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    read_uint64_windows,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    splitmix64,
)

# Lengths in bytes, including word boundary markers. The longest n-gram fits in a uint64.
_NGRAM_LENGTHS = (4, 6, 8)
# Above this count, a word's n-grams are averaged so that a heavily repeated n-gram cannot dominate the input.
_LONG_WORD_NGRAMS = 48
# ASCII punctuation separates words.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Minimum log odds and G statistic for a word or n-gram to count as a toxicity indicator.
_MIN_LOG_ODDS = 1.5
_MIN_SIGNIFICANCE = 12.0
_FULL_SIGNIFICANCE = 40.0


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: a flat array of ``indices`` into the distinct ``words``, split at ``offsets``."""

    words: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, offsets = flatten_bytes(texts)
        normalized = to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(normalized.view(pa.large_string()))
        )
        cased_words = word_lists.flatten().dictionary_encode()
        lowercase_words = pc.utf8_lower(cased_words.dictionary).dictionary_encode()
        indices = lowercase_words.indices.to_numpy()[cased_words.indices.to_numpy()]
        return cls(
            lowercase_words.dictionary.cast(pa.string()),
            indices,
            word_lists.offsets.to_numpy(),
        )

    def windows(self, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows covering every word, as columns padded with -1, and each text's window offsets.

        A text with no words is represented by a single empty word.
        """
        counts = np.maximum(1, -(-(np.diff(self.offsets) - length + stride) // stride))
        starts = (
            np.repeat(self.offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * stride
        )
        positions = starts + np.arange(length)[:, None]
        in_bounds = positions < np.repeat(self.offsets[1:], counts)
        return np.where(
            in_bounds, self.indices.take(positions, mode="clip"), -1
        ), lengths_to_offsets(counts)

    def originals(self, mask: np.ndarray) -> np.ndarray:
        """Deduplicate the texts in ``mask`` by MinHash of word trigrams, returning a mask of each group's first text."""
        hashes = splitmix64(self.indices.astype(np.uint64) + 1)
        first_by_signature = {}
        trigram_hashes = splitmix64(hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])
        for text_idx in np.flatnonzero(mask):
            start, stop = self.offsets[text_idx : text_idx + 2]
            first_by_signature.setdefault(
                (
                    trigram_hashes[start : stop - 2].min()
                    if stop - start > 2
                    else hashes[start:stop].sum()
                ),
                text_idx,
            )
        return np.isin(np.arange(len(mask)), list(first_by_signature.values()))


@dataclass(frozen=True)
class Vocabulary:
    """Maps words and n-grams to embedding rows. Words occupy the first ``n_word_rows``.

    In-vocabulary terms have dedicated rows. Out-of-vocabulary words and n-grams are each hashed into
    their own ``n_buckets`` rows, so no word is dropped and benign terms never collide with toxic ones.
    """

    words: tuple[str, ...]
    grams: np.ndarray
    n_buckets: int

    @property
    def n_word_rows(self) -> int:
        return len(self.words) + self.n_buckets

    def lookup(self, words: pa.Array) -> EmbeddingIndices:
        """Return the embedding row indices of the words and their n-grams."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        word_idx, ngrams = map(np.concatenate, zip(*_extract_ngrams(words)))
        ngram_counts = np.maximum(1, np.bincount(word_idx, minlength=len(words)))[
            :, None
        ]
        return EmbeddingIndices(
            self._rows(words, pa.array(self.words, pa.string()), hashes),
            self._rows(pa.array(ngrams), pa.array(self.grams), splitmix64(ngrams))
            + self.n_word_rows,
            word_idx,
            np.sqrt(np.minimum(ngram_counts, _LONG_WORD_NGRAMS)) / ngram_counts,
        )

    def _rows(
        self, values: pa.Array, vocab_terms: pa.Array, hashes: np.ndarray
    ) -> np.ndarray:
        vocab_idx = pc.index_in(values, vocab_terms).fill_null(-1).to_numpy()
        return np.where(
            vocab_idx >= 0,
            vocab_idx,
            len(vocab_terms) + (hashes % self.n_buckets).astype(np.int64),
        )


class EmbeddingIndices(NamedTuple):
    """Embedding rows of words and n-grams, each n-gram's source word, and each word's n-gram weight."""

    of_words: np.ndarray
    of_grams: np.ndarray
    owner: np.ndarray
    weight: np.ndarray

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the weighted sum of its n-gram embeddings.

        A final row of zeros is appended for padding.
        """
        char_vectors = self.weight * _sum_by_target(
            self.owner, embeddings, self.of_grams, len(self.of_words)
        )
        return np.pad(
            np.hstack([embeddings[self.of_words], char_vectors]), ((0, 1), (0, 0))
        ).astype(np.float32)

    def gradient(self, grad_vectors: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate the loss gradient from the output of :meth:`vectors` to the embeddings."""
        grad_words, grad_chars = np.hsplit(grad_vectors[:-1], 2)
        grad_word_rows = _sum_by_target(
            self.of_words, grad_words, np.arange(len(grad_words)), n_rows
        )
        return (
            grad_word_rows
            + _sum_by_target(
                self.of_grams, self.weight * grad_chars, self.owner, n_rows
            )
        ).astype(np.float32)


def build_vocabulary(
    tokens: TokenizedTexts, class_masks: np.ndarray, n_common: int, n_buckets: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of all toxicity indicators and the most common words, and each row's log odds.

    ``class_masks`` has two rows, selecting the clean and the toxic texts. A word counts once per text.
    """
    text_idx = np.repeat(np.arange(len(tokens.offsets) - 1), np.diff(tokens.offsets))
    pairs = np.sort(text_idx * len(tokens.words) + tokens.indices)
    text_idx, word_idx = np.divmod(pairs[is_run_start(pairs)], len(tokens.words))
    counts = np.array(
        [
            np.bincount(word_idx, mask[text_idx], len(tokens.words))
            for mask in class_masks
        ]
    )
    class_priors = counts.sum(axis=1, keepdims=True) / counts.sum()

    word_log_odds = _smoothed_log_odds(counts, class_priors)
    selected_words = np.union1d(
        np.flatnonzero(word_log_odds),
        np.argsort(-counts.sum(axis=0), kind="stable")[:n_common],
    )
    ngrams, ngram_log_odds = [], []
    for source_word_idx, keys in _extract_ngrams(tokens.words):
        distinct_keys, key_idx = np.unique(keys, return_inverse=True)
        log_odds = _smoothed_log_odds(
            np.array(
                [
                    np.bincount(key_idx, row[source_word_idx], len(distinct_keys))
                    for row in counts
                ]
            ),
            class_priors,
        )
        selected_idx = np.flatnonzero(log_odds)
        ngrams.append(distinct_keys[selected_idx])
        ngram_log_odds.append(log_odds[selected_idx])
    vocabulary = Vocabulary(
        tuple(tokens.words.take(selected_words).to_pylist()),
        np.concatenate(ngrams),
        n_buckets,
    )
    return vocabulary, np.concatenate(
        [
            word_log_odds[selected_words],
            np.zeros(n_buckets),
            *ngram_log_odds,
            np.zeros(n_buckets),
        ]
    )


def _extract_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the source word indices and the n-grams packed as integers."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise("<", words, ">", ""))
    uint64_windows = np.ascontiguousarray(read_uint64_windows(data))
    for length in _NGRAM_LENGTHS:
        counts = np.maximum(0, np.diff(offsets) - length + 1)
        yield np.repeat(np.arange(len(words)), counts), uint64_windows[
            concat_ranges(offsets[:-1], counts)
        ] & (1 << 8 * length) - 1


def _smoothed_log_odds(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return smoothed toxicity log odds, shrunk when the G statistic is low and 0 below either threshold."""
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = (counts + 2 * class_priors) / class_priors
    log_odds = np.log(toxic_rate / clean_rate)
    is_indicator = (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_SIGNIFICANCE)
    return np.where(
        is_indicator, log_odds * np.minimum(1, g_statistic / _FULL_SIGNIFICANCE), 0
    )


def _sum_by_target(
    targets: np.ndarray, values: np.ndarray, sources: np.ndarray, n_targets: int
) -> np.ndarray:
    """Sum the rows of ``values[sources]``, grouped by ``targets``."""
    return np.column_stack(
        [np.bincount(targets, column.take(sources), n_targets) for column in values.T]
    )
