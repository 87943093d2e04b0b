"""Point lookups in large, sorted Parquet files using page skipping.

Parquet stores min/max statistics for each page. In a file sorted by its key, a key can only be
in one page, so a lookup reads one page per key regardless of file size. Parquet's Bloom filters
cannot do this: they only skip whole row groups and must themselves be read in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ballast.functions.sql_text import quoted

ROWS_PER_PAGE = 1024
# Keys are inlined in the query plan, where each costs about as much as scanning BYTES_PER_KEY bytes.
MAX_KEYS = 1000
BYTES_PER_KEY = 1 << 18


def write_sorted(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None
) -> None:
    """Write Parquet files with small pages to a new directory, each sorted by ``keys``, without a shuffle."""
    options = {
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        f"parquet.enable.dictionary#{keys[0]}": False,
    }
    sorted_df = df.sortWithinPartitions(*filter(None, [partition_by, *keys]))
    sorted_df.write.options(**options).parquet(path, partitionBy=partition_by)


def should_use_key_lookup(n_keys: int, n_bytes: int) -> bool:
    """Return whether filtering on individual keys is cheaper than a full scan of ``n_bytes``."""
    return 0 < n_keys <= MAX_KEYS and n_keys * BYTES_PER_KEY < n_bytes


def build_key_filter(column: str, keys: Sequence[int]) -> Column:
    """Build a pushdown filter for one or more integer keys that lets a scan skip all other pages.

    Parquet reduces an IN list to its min/max range, but checks each term of an OR. The IN list is
    for Spark, which uses it to quickly reject the non-matching rows within a page.
    """

    def build_or_predicate(values: Sequence[int]) -> str:
        if len(values) == 1:
            return f"{quoted(column)} = {values[0]}"
        return f"({build_or_predicate(values[: len(values) // 2])} OR {build_or_predicate(values[len(values) // 2 :])})"

    return expr(
        f"{quoted(column)} IN ({', '.join(map(str, keys))}) AND {build_or_predicate(sorted(keys))}"
    )
