"""Safely render identifiers and literals as Spark SQL.

Per-feature expressions are built as SQL strings so that they can be saved with a model and sent
to the JVM in a single call.
"""

from __future__ import annotations

Scalar = str | int | float


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a value as an exact SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"DOUBLE('{float(value)!r}')"
    return f"({value})"
