"""Ziv-Merhav cross parsing: greedily split a text into the longest phrases that occur in a reference."""

from __future__ import annotations

import numpy as np

from ballast.llm.arrays import is_run_start, concat_ranges

# This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Greedy parses that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64


class PhraseCounter:
    """Counts phrases using a reference's suffix automaton, starting a new phrase wherever a match ends.

    Only the automaton's edges are stored and sent to tasks. The dense transition table is twenty times
    larger, so it is built lazily where it is used.
    """

    def __init__(self, reference: bytes) -> None:
        edges = build_suffix_automaton(reference)
        alphabet = sorted(set(reference))
        self._n_states = len(edges)
        self._width = len(alphabet) + 2
        self._moves = None
        # Symbol 0 is padding, and symbol 1 is any byte that does not occur in the reference.
        self._symbols = np.ones(256, np.int32)
        self._symbols[alphabet], self._symbols[PADDING] = np.arange(2, self._width), 0
        self._degrees = np.array([len(out_edges) for out_edges in edges], np.uint8)
        self._labels = np.array(
            [byte for out_edges in edges for byte in out_edges], np.uint8
        )
        self._targets = np.array(
            [target for out_edges in edges for target in out_edges.values()], np.int32
        )

    @property
    def table_bytes(self) -> int:
        return 4 * self._width * (self._width + self._n_states)

    def count(
        self, segments: np.ndarray, text_ids: np.ndarray, keep_table: bool = True
    ) -> np.ndarray:
        """Count the phrases that start in each column of :func:`split_into_segments`. Phrases can span columns.

        All columns are scanned in parallel, each starting from a prediction of the previous column's end
        state. After a misprediction, the text is rescanned byte by byte until the states converge.
        """
        transitions = self._table() if self._moves is None else self._moves
        self._moves = transitions if keep_table else None
        is_continuation = ~is_run_start(text_ids)
        predicted_states = self._walk(
            transitions, segments[-_WARMUP_BYTES:], np.zeros(len(text_ids), np.int32)
        )[0]
        start_states = np.where(is_continuation, np.roll(predicted_states, 1), 0)
        end_states, phrase_counts = self._walk(transitions, segments, start_states)
        table = memoryview(transitions)
        first_inner_state = self._width**2
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                column < len(text_ids)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = state = int(end_states[column - 1])
                n_phrases = 0
                for symbol in self._symbols.take(segments[:, column]).tolist():
                    state = table[state + symbol]
                    n_phrases += state < first_inner_state
                end_states[column], phrase_counts[column] = state, n_phrases
                column += 1
        return phrase_counts - np.count_nonzero(segments == PADDING, axis=0)

    def _walk(
        self, transitions: np.ndarray, segments: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for row in segments:
            state = transitions.take(state + self._symbols.take(row))
            phrase_counts += state < self._width**2
        return state, phrase_counts

    def _table(self) -> np.ndarray:
        """Build the flattened transition table, where ``table[state + symbol]`` is the next state.

        States are encoded as row offsets. Row c is the state after symbol c starts a new phrase, and the
        automaton's own states follow these rows.
        """
        width = self._width
        transitions = np.tile(
            np.arange(width, dtype=np.int32), (width + self._n_states, 1)
        )
        sources = np.repeat(np.arange(self._n_states), self._degrees)
        transitions[width + sources, self._symbols[self._labels]] = (
            width + self._targets
        )
        transitions[2:width] = transitions[transitions[width, 2:]]
        transitions *= width
        return transitions.ravel()


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges in the suffix automaton. Paths from state 0 are the substrings of ``text``."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            # Clone the target, since it also represents longer strings that do not end at this position.
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = len(edges) - 1
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = suffix_links[last]
                state = suffix_links[state]
    return edges


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of ``length`` bytes. Return the columns and the text index of each."""
    n_segments = -(-np.diff(offsets) // length)
    text_ids = np.repeat(np.arange(len(n_segments)), n_segments)
    remaining_bytes = (
        np.diff(offsets)[text_ids]
        - concat_ranges(np.zeros_like(n_segments), n_segments) * length
    )
    segments = np.full((len(text_ids), length), PADDING, np.uint8)
    segments[np.arange(length) < remaining_bytes[:, None]] = data
    return np.ascontiguousarray(segments.T), text_ids
