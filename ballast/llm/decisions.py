"""Join small per-row decisions back to their documents, avoiding a shuffle of the text where possible.

A small set of decisions is broadcast with its join keys. When the keys are too large to broadcast, rows
are identified by file path and row index instead. Row indexes are contiguous regardless of the ids, so
the decisions for 64 rows pack into one word per decision bit. A shuffle join is the last resort.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    struct,
    xxhash64,
)

from ballast.llm import frames
from ballast.llm.joins import lookup_join
from ballast.sources.workspace import materialize, materialize_with_aggregates

_ROWS_PER_WORD = 64
# An id, a hash and the decision.
_VALUES_PER_DECISION = 3


def join_decisions(
    docs_df: DataFrame, join_key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``key`` and ``decision`` (0 if unmatched).

    ``join_key`` is a struct of an id and a hash, so its fields compare null-safely. ``decisions_df`` must
    have at most one row per ``key``, with a small non-negative ``decision``. Every join strategy returns
    the same result.
    """
    nonzero_df, stats = materialize_with_aggregates(
        decisions_df.filter("decision > 0").select("key", "decision"),
        n=count("*"),
        most=F.max("decision"),
    )
    row_and_key_cols = struct("*").alias("row"), join_key.alias("key")
    n_values = _VALUES_PER_DECISION * stats["n"]
    if stats["n"] and n_values > frames.MAX_BROADCAST_VALUES:
        result_df = _join_by_position(
            docs_df,
            row_and_key_cols,
            nonzero_df,
            stats["n"],
            stats["most"].bit_length(),
        )
        if result_df is not None:
            return result_df
    joined_df = docs_df.select(*row_and_key_cols).join(
        frames.broadcast_if_small(nonzero_df, n_values), "key", "left"
    )
    return joined_df.select(
        "row", "key", coalesce(col("decision").cast("long"), lit(0)).alias("decision")
    )


def _join_by_position(
    docs_df: DataFrame,
    row_and_key_cols: tuple[Column, Column],
    decisions_df: DataFrame,
    n_decisions: int,
    n_bits: int,
) -> DataFrame | None:
    """Broadcast join bit-packed decisions on row position.

    Return None if rows have no unique position or there are too many words to broadcast.
    """
    max_words = frames.MAX_BROADCAST_VALUES // (1 + n_bits)
    if (
        n_decisions > _ROWS_PER_WORD * max_words
        or (positioned_df := _with_row_positions(docs_df, row_and_key_cols)) is None
    ):
        return None
    joined_df = lookup_join(
        materialize(positioned_df.drop("row")), decisions_df, ["key"], "left"
    ).fillna(0, "decision")
    row_bitmask = expr("shiftleft(1L, bit)")
    plane_cols = [f"plane{n}" for n in range(n_bits)]
    words_df, stats = materialize_with_aggregates(
        joined_df.groupBy("word").agg(
            (count("*") > bit_count(bit_or(row_bitmask))).alias("is_shared"),
            *(
                bit_or(row_bitmask * getbit("decision", lit(n))).alias(name)
                for n, name in enumerate(plane_cols)
            ),
        ),
        n=count("*"),
        n_shared=count_if("is_shared"),
    )
    if stats["n_shared"] or stats["n"] > max_words:
        return None
    decision = sum(
        getbit(name, "bit").cast("long") * (1 << n) for n, name in enumerate(plane_cols)
    )
    return positioned_df.join(broadcast(words_df.drop("is_shared")), "word").select(
        "row", "key", decision.alias("decision")
    )


def _with_row_positions(
    docs_df: DataFrame, row_and_key_cols: tuple[Column, Column]
) -> DataFrame | None:
    """Add each row's ``word`` and ``bit``, or return None if Spark cannot trace the rows to one Parquet table."""
    try:
        file_metadata = docs_df.metadataColumn("_metadata")
        bit = file_metadata["row_index"] % _ROWS_PER_WORD
        word = xxhash64(file_metadata["file_path"], file_metadata["row_index"] - bit)
        return docs_df.select(
            *row_and_key_cols, word.alias("word"), bit.cast("int").alias("bit")
        )
    except AnalysisException:
        return None
