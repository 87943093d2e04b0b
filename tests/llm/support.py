"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, table

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "id size words copies score kept spans row part node shard host n_words length offset label".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "é😀   ß\x00 İ",
    "a " * 300,
    "x" * 30_000,
]


def prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def assert_matches_duckdb(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` matches the columns, types and rows of a DuckDB query over the same tables."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, collect_sorted_rows(expected))
