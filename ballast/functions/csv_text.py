"""SQL expressions that split CSV lines into fields and cast them strictly.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Each delivered
file has its own header, and malformed lines must be detected rather than repaired.
"""

from __future__ import annotations

from ballast.functions.sql_text import literal

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
# Balanced quotes within a field, as in Joe "Red" Smith, are treated as literal text.
_FIELD = rf'(?:{_QUOTED})?+(?:[^",]++|"[^",]*+")*+'
_FIELD_AND_COMMA = literal(rf"\G({_FIELD}),")
_FULLY_QUOTED = literal(rf"\A{_QUOTED}\z")
_CLOSED_LINE = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_INTEGER = literal(r"\A[+-]?[0-9]++\z")
_DECIMAL_NUMBER = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def split_lines_sql(text: str) -> str:
    """Return SQL that splits text into lines on LF or CRLF."""
    return rf"split({text}, '\r?\n')"


def first_line_sql(text: str) -> str:
    """Return SQL that extracts the first line without splitting the rest of the text."""
    return rf"split({text}, '\r?\n', 2)[0]"


def split_raw_fields_sql(line: str) -> str:
    """Return SQL that splits a line into fields, preserving quotes and stopping at the first malformed field."""
    return f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"


def is_well_quoted_sql(line: str, raw_fields: str) -> str:
    """Return SQL that checks whether the raw fields cover the whole line."""
    return f"(concat_ws(',', {raw_fields}) = {line})"


def has_unclosed_quote_sql(line: str) -> str:
    """Return SQL that checks whether a quoted value may continue on the next line."""
    return f"""(contains({line}, '"') AND NOT {line} RLIKE {_CLOSED_LINE})"""


def unquote_sql(raw_field: str) -> str:
    """Return SQL that strips a field's outer quotes and unescapes doubled quotes, without trimming whitespace."""
    inner = f"substring({raw_field}, 2, length({raw_field}) - 2)"
    is_quoted = (
        f"""startswith({raw_field}, '"') AND {raw_field} RLIKE {_FULLY_QUOTED}"""
    )
    return f"""IF({is_quoted}, replace({inner}, '""', '"'), {raw_field})"""


def try_cast_sql(text: str, dtype: str) -> str:
    """Return SQL that casts text to ``int``, ``bigint``, finite ``double`` or ``string``, or null if invalid."""
    if dtype == "string":
        return text
    if dtype == "double":
        number = f"try_cast({text} AS DOUBLE)"
        is_valid = f"{text} RLIKE {_DECIMAL_NUMBER} AND abs({number}) < DOUBLE('inf')"
        return f"IF({is_valid}, {number}, NULL)"
    return f"IF({text} RLIKE {_INTEGER}, try_cast({text} AS {dtype}), NULL)"
