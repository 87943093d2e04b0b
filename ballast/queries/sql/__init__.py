"""DuckDB SQL reference implementations of the queries, over views named after the source tables.

Tests compare each query's result with its reference SQL. ``{{name}}`` expands to the statement in
``name.sql``, in this directory or in ``parts``. Fragments document any table that the including
query must define.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load a query's SQL, recursively expanding ``{{name}}`` placeholders."""
    path = next(_SQL_DIR.rglob(f"{name}.sql"), None)
    if path is None:
        raise LookupError(f"there is no SQL for {name!r}")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", path.read_text()
    )
