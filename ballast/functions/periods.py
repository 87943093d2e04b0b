"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from ballast.functions.sql_text import quoted


def _period_index_sql(col_name: str, period_seconds: int) -> str:
    epoch_seconds = f"unix_seconds({quoted(col_name)})"
    return f"({epoch_seconds} - pmod({epoch_seconds}, {period_seconds})) div {period_seconds}"


def utc_hour(col_name: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return expr(f"timestamp_seconds(3600 * ({_period_index_sql(col_name, 3600)}))")


def utc_day(col_name: str) -> Column:
    """Return the timestamp's UTC date."""
    return expr(f"date_from_unix_date(INT({_period_index_sql(col_name, 86400)}))")


def utc_week(col_name: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(col_name), "week")


def utc_month(col_name: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(col_name), "month")
