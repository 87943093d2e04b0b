"""Arrow functions that track CSV quote state across the lines of each byte range in a partition.

Counting quotes is not enough: a quote inside an unquoted field, as in ``5'11"``, does not start a quoted value.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_SUMMARY_SCHEMA = "file_id LONG, range_start LONG, opens BOOLEAN, stays_open BOOLEAN, is_crlf BOOLEAN, has_text BOOLEAN"
FRAGMENT_SCHEMA = "text BINARY, continues BOOLEAN, is_cut BOOLEAN, is_header BOOLEAN"

# Match Spark's CSV parser: only a field's first character can open a quote, and anything after the
# closing quote is literal text up to the next comma.
_UNQUOTED_FIELD = r'(?:[^",][^,]*)?'
_QUOTED_FIELD_TAIL = rf'(?:[^"]|"")*"{_UNQUOTED_FIELD}'
_FIELD = rf'(?:"{_QUOTED_FIELD_TAIL}|{_UNQUOTED_FIELD})'
_CLOSED_LINE_PATTERNS = tuple(
    rf"\A{first_field}(?:,{_FIELD})*\z" for first_field in (_FIELD, _QUOTED_FIELD_TAIL)
)
# Nearly every line with a quoted value resets the state, so this many trailing lines usually determine it.
_TAIL_LINES = 64


def has_bare_cr(head: bytes) -> bool:
    """Return whether the first line terminator in a file's leading bytes is a CR without an LF."""
    return re.match(rb"[^\r\n]*\r[^\n]", head) is not None


def compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether a quote is open after each line, starting outside (row 0) or inside (row 1) a quote.

    Each line preserves the state, toggles it, or resets it to a fixed value. The state after a line
    is therefore the value of the last reset, inverted once for each toggle since then.
    """
    opens, stays_open = (
        ~np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _CLOSED_LINE_PATTERNS
    )
    toggle_parity = np.cumsum(opens & ~stays_open) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset >= 0, (opens ^ toggle_parity)[last_reset], [[False], [True]]
        )
        ^ toggle_parity
    )


def compute_final_quote_state(lines: pa.Array) -> np.ndarray:
    """Return the last column of :func:`compute_quote_states`, scanning only the trailing lines if possible."""
    states = compute_quote_states(lines[-_TAIL_LINES:])[:, -1]
    return states if states[0] == states[1] else compute_quote_states(lines)[:, -1]


def summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``RANGE_SUMMARY_SCHEMA`` row per range, with its final quote state for both initial states."""
    for first_row, parts in _group_by_range(batches):
        states, has_text = np.array([0, 1]), False
        for part in parts:
            states = compute_final_quote_state(part["line"])[states].astype(int)
            has_text = (
                has_text
                or pc.any(pc.match_substring_regex(part["line"], r"[^\r]")).as_py()
            )
        range_key = {name: first_row[name] for name in ("file_id", "range_start")}
        quote_flags = {"opens": bool(states[0]), "stays_open": bool(states[1])}
        yield pa.RecordBatch.from_pylist(
            [
                range_key
                | quote_flags
                | {"is_crlf": _ends_with_cr(first_row), "has_text": has_text}
            ]
        )


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each non-empty record into one ``FRAGMENT_SCHEMA`` row per range it spans.

    Input lines carry their range's ``starts_open``, ``is_crlf`` and ``follows_header``, which are null
    if the range is a whole file. A fragment has ``continues`` set if its record starts in an earlier
    range, and ``is_cut`` set if the record is still incomplete at the end of this range.
    """
    for first_row, parts in _group_by_range(batches):
        is_crlf = (
            _ends_with_cr(first_row)
            if first_row["is_crlf"] is None
            else first_row["is_crlf"]
        )
        is_open = continues = bool(first_row["starts_open"])
        expects_header = not first_row["follows_header"]
        buffered = []
        for part in parts:
            lines = _strip_trailing_cr(part["line"]) if is_crlf else part["line"]
            states = compute_quote_states(lines)[int(is_open)]
            n_buffered = sum(map(len, buffered))
            is_open = states[-1]
            end_offsets = n_buffered + 1 + np.flatnonzero(~states)
            buffered.append(lines)
            if len(end_offsets):
                lines = pa.concat_arrays(buffered)
                texts = _join_lines(lines, end_offsets)
                texts = texts.filter(pc.not_equal(texts, b""))
                buffered = [lines[end_offsets[-1] :]]
                yield _build_fragment_batch(
                    part,
                    texts,
                    continues=continues,
                    is_cut=False,
                    is_header=expects_header,
                )
                continues = False
                expects_header = expects_header and not len(texts)
        if is_open:
            remainder = pa.concat_arrays(buffered)
            yield _build_fragment_batch(
                part,
                _join_lines(remainder, [len(remainder)]),
                continues=continues,
                is_cut=True,
                is_header=expects_header,
            )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield each range's first row and the batch slices that contain its lines."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            range_keys = np.column_stack([batch["file_id"], batch["range_start"]])
            boundaries = (
                np.flatnonzero((range_keys[1:] != range_keys[:-1]).any(axis=1)) + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for _, parts in groupby(
        split_batches(), lambda part: (part["file_id"][0], part["range_start"][0])
    ):
        first_part = next(parts)
        if first_part["range_start"][0].as_py() == 0 and has_bare_cr(
            first_part["line"][0].as_py()
        ):
            first_part, parts = _split_on_cr(first_part), map(_split_on_cr, parts)
        yield {
            name: first_part[name][0].as_py() for name in first_part.schema.names
        }, chain([first_part], parts)


def _split_on_cr(part: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(part["line"], "\r")
    return (
        part.drop_columns(["line"])
        .take(lines.value_parent_indices())
        .append_column("line", lines.flatten())
    )


def _ends_with_cr(row: dict) -> bool:
    return row["line"].endswith(b"\r")


def _strip_trailing_cr(lines: pa.Array) -> pa.Array:
    return pc.if_else(pc.ends_with(lines, "\r"), pc.binary_slice(lines, 0, -1), lines)


def _join_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets), lines),
        pa.scalar(b"\n", lines.type),
    )


def _build_fragment_batch(
    part: pa.RecordBatch, texts: pa.Array, **first_row_flags: bool
) -> pa.RecordBatch:
    fragments = (
        part.drop_columns(["line"])
        .take(np.zeros(len(texts), int))
        .append_column("text", texts)
    )
    for name, is_set in first_row_flags.items():
        fragments = fragments.append_column(
            name, pa.array((np.arange(len(texts)) == 0) & is_set)
        )
    return fragments
