"""SQL expressions that strictly parse a JSON object and coerce its fields to numbers.

Nearly all bodies are flat objects of ordinary numbers, which ``from_json`` parses correctly without
preprocessing. Only the rest need the sentinel-based parse, which is three times as expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from ballast.functions.sql_text import literal, quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)
_NUMBER = literal(r"\A *+-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z")
_NUMERIC_PAIR = r' *+"\w{1,64}+" *+: *+-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,20}+)?+ *+'
_FLAT_NUMERIC_OBJECT = literal(rf"\A\{{{_NUMERIC_PAIR}(?:,{_NUMERIC_PAIR})*+\}}\z")
_SENTINEL_FIELD = "__seal"
# Match the strings "true" and "false", including spellings with Unicode escapes.
_BOOLEAN_PATTERNS = (
    "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in word)
    for word in ("true", "false")
)
_QUOTED_BOOLEAN = literal(f'"(?:{"|".join(_BOOLEAN_PATTERNS)})"')
# The parser rejects numbers over 1,000 characters. Group 1 consumes everything before such a value, skipping strings.
_LONG_NUMBER_THRESHOLD = 900
_LONG_NUMBER = literal(
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[-+.eE0-9]{{1,{_LONG_NUMBER_THRESHOLD}}}+(?![-+.eE0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def is_flat_numeric_sql(body: str) -> str:
    """Return SQL that checks whether the body is a single flat JSON object containing only ordinary numbers."""
    return f"coalesce({body} RLIKE {_FLAT_NUMERIC_OBJECT}, false)"


def parse_flat_numeric_sql(body: str, field_names: Sequence[str]) -> str:
    """Return SQL that parses a flat numeric body into a struct of doubles. Duplicate keys use the last value."""
    return f"from_json({body}, {literal(', '.join(f'{quoted(name)} DOUBLE' for name in field_names))})"


def parse_with_sentinel_sql(body: str, field_names: Sequence[str]) -> str:
    """Return SQL that parses a body for use with :func:`is_object_sql` and :func:`field_text_sql`.

    ``from_json`` stops at the end of the first value and ignores trailing content. To detect that,
    the body is wrapped in an array and followed by a sentinel containing the body's hash. The
    sentinel is parsed as the second element only if exactly one value precedes it.

    Fields are read as strings, which makes ``"true"`` indistinguishable from the boolean, so quoted
    booleans are first replaced with a non-numeric placeholder. Very long numbers are quoted, which
    does not change the extracted field value.
    """
    normalized = f"""IF(length({body}) > {_LONG_NUMBER_THRESHOLD}, regexp_replace({body}, {_LONG_NUMBER}, '$1"$2"'), {body})"""
    masked = f"""regexp_replace({normalized}, {_QUOTED_BOOLEAN}, '"?"')"""
    wrapped = f"""concat('{{"items":[', {masked}, ',{{"{_SENTINEL_FIELD}":"', xxhash64({body}), '"}}]}}')"""
    fields = ", ".join(
        f"{quoted(name)}: STRING" for name in (*field_names, _SENTINEL_FIELD)
    )
    schema = f"items ARRAY<STRUCT<{fields}>>, corrupt STRING"
    return f"from_json({wrapped}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def is_object_sql(body: str, parsed: str) -> str:
    """Return SQL that checks whether the body is exactly one valid JSON object."""
    return (
        f"coalesce({parsed}.corrupt IS NULL AND get({parsed}.items, 0) IS NOT NULL "
        f"AND get({parsed}.items, 1).{_SENTINEL_FIELD} = STRING(xxhash64({body})), false)"
    )


def field_text_sql(parsed: str, field_name: str) -> str:
    """Return SQL that extracts a top-level field as a string. Duplicate keys use the last value."""
    return f"get({parsed}.items, 0).{quoted(field_name)}"


def parse_number_sql(text: str) -> str:
    """Return SQL that converts a number, quoted number or boolean to a double, and anything else to null."""
    return (
        f"CASE WHEN {text} RLIKE {_NUMBER} THEN try_cast({text} AS DOUBLE) "
        f"WHEN {text} = 'true' THEN 1D WHEN {text} = 'false' THEN 0D END"
    )


def narrow_number_sql(number: str, dtype: str) -> str:
    """Return SQL that narrows a double to a finite ``double`` or an exact ``int``, or null if it does not fit."""
    if dtype == "double":
        return f"IF(abs({number}) < DOUBLE('inf'), {number}, NULL)"
    if dtype == "int":
        is_valid_int = (
            f"{number} = rint({number}) AND {number} BETWEEN {-(2**31)} AND {2**31 - 1}"
        )
        return f"IF({is_valid_int}, INT({number}), NULL)"
    raise ValueError(f"a request field is an int or a double, not {dtype!r}")
