"""Shared helpers for parsing input files and scoring requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ballast.functions.sql_text import literal, quoted


@dataclass(frozen=True)
class Field:
    """Maps a field's exact ``name`` in a file or request to a typed output ``column``."""

    name: str
    column: str
    dtype: str
    required: bool = True


def project_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``passthrough_cols`` and named SQL expressions, blocking predicate pushdown into the expressions.

    Spark pushes a filter through a projection by inlining the projected expressions, which would
    re-parse each row for every reference to a parsed value. Filters on a generator's output are not
    pushed down, so the expressions are wrapped in a generator that yields exactly one row.
    """
    fields = ", ".join(f"{literal(name)}, {sql}" for name, sql in exprs.items())
    return df.selectExpr(
        *map(quoted, passthrough_cols), f"inline(array(named_struct({fields})))"
    )
