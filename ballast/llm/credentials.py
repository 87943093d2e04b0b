"""Secret scanning that links the parts of a credential by proximity.

Three strong patterns are always reported. The others are too weak on their own, since ``user = bob``
or a random-looking token also occurs in harmless text. However, the parts of a credential (identifier,
secret and endpoint) tend to appear close together. A weak match is therefore reported only if an
interval join finds a complementary part nearby in the same scope. A scope ends at a blank line or a
``[section]`` header. Scopes never span rows, so the join needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from ballast.llm.frames import with_computed_columns

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
_SERVICE_SCHEME = r"\b(?:postgres(?:ql)?|mysql|mariadb|sqlserver|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?)"
# User and password exclude slashes, so a failed match ends before the next "://" and the scan stays linear.
_URL_USER = r"[^\s:/@]+"
_URL_PASSWORD = r"[^\s/@]+"
_URL_REST = r"""[^\s"'<>@]+"""
# Matches after a non-letter or at a case boundary: db_pass, secretKey and DBPass, but not Compass.
_NAME_START = r"(?:(?<!(?u:[^\W\d_]))|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"


class _SecretPattern(NamedTuple):
    """A detection rule whose regex captures the candidate in group 1.

    A pattern with non-empty ``needs`` is weak: it requires a nearby match with one of those roles.
    """

    kind: str
    role: str
    regex: str
    min_length: int = 1
    needs: tuple[str, ...] = ()


# Pattern order breaks ties between spans with the same start offset.
_PATTERNS = (
    _SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}{_VALUE}",
        6,
    ),
    _SecretPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    _SecretPattern("hex", SECRET, r"([0-9a-f]{24,})"),
    _SecretPattern(
        "identifier",
        IDENTIFIER,
        rf"{_NAME_START}(?i:user(?:_?name)?|login|(?:client|account|app|key|user)_?s?id){_ASSIGNMENT_OPERATOR}([A-Za-z0-9@_.+-]+)",
        3,
        (SECRET,),
    ),
    _SecretPattern(
        "identifier", IDENTIFIER, rf"://({_URL_USER}):{_URL_PASSWORD}@", 1, (SECRET,)
    ),
    _SecretPattern(
        "secret", SECRET, rf"://{_URL_USER}:({_URL_PASSWORD})@", 1, (IDENTIFIER,)
    ),
    _SecretPattern(
        "secret",
        SECRET,
        rf"""{_NAME_START}(?i:pass(?:word|wd|phrase)?|pwd?|key|auth|credential){_ASSIGNMENT_OPERATOR}([^\s"',;]+)""",
        4,
        (IDENTIFIER, ENDPOINT),
    ),
    # A long token mixing uppercase, lowercase and digits, with no key name required.
    _SecretPattern(
        "secret",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])(?=[\w+/-]*[0-9])([\w+/-]{20,}={0,2})",
        20,
        (IDENTIFIER,),
    ),
    _SecretPattern(
        "endpoint",
        ENDPOINT,
        rf"{_SERVICE_SCHEME}://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?({_URL_REST})",
        1,
        (SECRET,),
    ),
    _SecretPattern(
        "endpoint",
        ENDPOINT,
        rf"{_NAME_START}(?i:host(?:name)?|server|endpoint(?:_?url)?){_ASSIGNMENT_OPERATOR}({_URL_REST})",
        4,
        (SECRET,),
    ),
)
SECRET_KINDS = tuple(dict.fromkeys(pattern.kind for pattern in _PATTERNS))
BASE_SECRET_KINDS = tuple(pattern.kind for pattern in _PATTERNS if not pattern.needs)

# A weak secret is only reported if one of these patterns also matches, so other texts can be skipped.
_PREFILTER_REGEX = "|".join(
    pattern.regex.removeprefix(_NAME_START)
    for pattern in _PATTERNS
    if not (pattern.needs and pattern.role == SECRET)
)
_SCOPE_BREAK = r"\n[ \t\r]*\n|\n[ \t]*\[[^\]\n]+\][ \t\r]*(?=\n)"
_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"


class _SecretMatch(NamedTuple):
    start: int
    end: int
    pattern: _SecretPattern
    match_start: int


def scan_secrets(
    docs_df: DataFrame, *, max_distance: int = 256, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    The kinds ``assign`` (a password, secret, token or API key, from the key name to the end of its value),
    ``access`` (an access key id) and ``hex`` (24 or more hex digits) are always reported. ``identifier``, ``secret``
    and ``endpoint`` require a complementary part within ``max_distance`` code points in the same scope.
    Spans are sorted by start, then by kind in the order above. Each row is scanned independently and in
    full, with no limit on match length. Null or empty texts have no spans, duplicate rows get identical
    spans, and empty input returns no rows. An existing ``spans`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        spans = [[] for _ in range(len(texts))]
        for row_index in _prefilter_texts(texts):
            spans[row_index] = find_secrets(texts[row_index].as_py(), max_distance)
        return [spans]

    return with_computed_columns(docs_df, _SPANS_SCHEMA, scan_batch, col(text_col))


def redact_secrets(
    docs_df: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    max_distance: int = 256,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Return all rows, with each span reported by :func:`scan_secrets` replaced by ``placeholder``.

    For assignments, only the value is replaced. If ``length_col`` is given, redacted rows get their new
    length in code points. Rows without secrets (including null texts) and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted_texts = [None] * len(texts)
        for row_index in _prefilter_texts(texts):
            text = texts[row_index].as_py()
            if spans := find_secrets(text, max_distance, values_only=True):
                redacted_texts[row_index] = _replace_spans(text, spans, placeholder)
        return [redacted_texts]

    old_row = col("row")
    redacted_df = with_computed_columns(
        docs_df.select(struct("*").alias("row")),
        "changed STRING",
        redact_batch,
        old_row[text_col],
    )
    new_row = old_row.withField(text_col, coalesce("changed", old_row[text_col]))
    if length_col:
        length = F.length("changed").cast(docs_df.schema[length_col].dataType)
        new_row = new_row.withField(length_col, coalesce(length, old_row[length_col]))
    return redacted_df.select(new_row.alias("row")).select("row.*")


def find_secrets(
    text: str, max_distance: int, *, values_only: bool = False
) -> list[tuple[str, int, int]]:
    """Return the secret spans in a text. ``assign`` spans include the key name unless ``values_only`` is set."""
    parts = [
        _SecretMatch(*match.span(1), pattern, match.start())
        for pattern in _PATTERNS
        for match in re.finditer(pattern.regex, text, re.ASCII)
        if len(match[1]) >= pattern.min_length
    ]
    strong_parts = [part for part in parts if not part.pattern.needs]
    strong_index = _IntervalIndex(strong_parts)
    weak_parts = [
        part
        for part in parts
        if part.pattern.needs and not strong_index.hold(part.start, part.end)
    ]
    scope_bounds = [
        0,
        *(match.end() for match in re.finditer(_SCOPE_BREAK, text)),
        len(text) + 1,
    ]

    def filter_linked(
        candidates: list[_SecretMatch], context_parts: list[_SecretMatch]
    ) -> list[_SecretMatch]:
        """Keep candidates that have a complementary part within ``max_distance`` in the same scope."""
        roles = (IDENTIFIER, SECRET, ENDPOINT)
        index_by_role = {
            role: _IntervalIndex(
                part for part in context_parts if part.pattern.role == role
            )
            for role in roles
        }
        linked_parts = []
        for part in candidates:
            scope = bisect_right(scope_bounds, part.start)
            low, high = max(
                part.start - max_distance - 1, scope_bounds[scope - 1]
            ), min(part.end + max_distance + 1, scope_bounds[scope])
            if any(index_by_role[role].meet(low, high) for role in part.pattern.needs):
                linked_parts.append(part)
        return linked_parts

    secrets = filter_linked(
        [part for part in weak_parts if part.pattern.role == SECRET], parts
    )
    non_secrets = filter_linked(
        [part for part in weak_parts if part.pattern.role != SECRET],
        strong_parts + secrets,
    )
    if not values_only:
        strong_parts = [part._replace(start=part.match_start) for part in strong_parts]
    spans = {
        (part.start, SECRET_KINDS.index(part.pattern.kind), part.end)
        for part in strong_parts + secrets + non_secrets
    }
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


class _IntervalIndex:
    """The build side of the interval join: sorted start offsets with a running maximum of end offsets."""

    def __init__(self, parts: Iterable[_SecretMatch]) -> None:
        spans = sorted(part[:2] for part in parts)
        self._starts = [start for start, _ in spans]
        self._furthest = np.maximum.accumulate([-1, *(end for _, end in spans)])

    def meet(self, low: int, high: int) -> bool:
        return self._furthest[bisect_left(self._starts, high)] > low

    def hold(self, low: int, high: int) -> bool:
        return self._furthest[bisect_right(self._starts, low)] >= high


def _prefilter_texts(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_REGEX)
    ).to_pylist()


def _replace_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
