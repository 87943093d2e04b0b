"""Helpers for resolving, validating and renaming input columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

LABEL = "label"


def find_matching_names(name: str, names: Iterable[str]) -> list[str]:
    """Return the names that match ``name`` ignoring case and underscores, e.g. ``SibSp`` for ``sibsp``."""
    return [
        candidate
        for candidate in names
        if _normalize_name(candidate) == _normalize_name(name)
    ]


def normalize_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to their canonical form in ``names``, matching regardless of case and underscores."""
    renames = {}
    for name in names:
        matches = find_matching_names(name, df.columns)
        if len(matches) > 1:
            raise ValueError(
                f"column {name!r} is ambiguous: the input has {', '.join(matches)}"
            )
        if matches and matches[0] != name:
            renames[matches[0]] = name
    return df.withColumnsRenamed(renames) if renames else df


def restore_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Undo :func:`normalize_column_names` by renaming columns back to the original input ``names``.

    If all matched names are PascalCase (``SibSp``), new columns are converted too (``FamilySize``).
    """
    names = list(names)
    renames = {
        column: matches[0]
        for column in df.columns
        if (matches := find_matching_names(column, names))
    }
    if renames and all(
        name[0].isupper() and "_" not in name for name in renames.values()
    ):
        renames = {
            column: "".join(map(str.capitalize, column.split("_")))
            for column in df.columns
        } | renames
    return df.toDF(*(renames.get(column, column) for column in df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a single ``ValueError`` listing all missing columns, if there are any."""
    missing = [name for name in dict.fromkeys(names) if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def get_existing_columns(df: DataFrame, names: Iterable[str | None]) -> list[str]:
    """Return the names that are columns of ``df``, in the order given."""
    return [name for name in names if name in df.columns]


def rename_label_column(df: DataFrame, label_col: str) -> DataFrame:
    """Rename ``label_col`` to ``label``, the name that training and the metrics expect."""
    df = normalize_column_names(df, [label_col])
    if label_col not in df.columns:
        raise ValueError(f"the input has no label column {label_col!r}")
    if _normalize_name(label_col) != LABEL and find_matching_names(LABEL, df.columns):
        raise ValueError(
            f"the label is ambiguous: the input has both {label_col!r} and {LABEL!r}"
        )
    return df.withColumnRenamed(label_col, LABEL)


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()
