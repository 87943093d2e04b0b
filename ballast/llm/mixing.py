"""Mix sources to target weights using pivotal sampling (dependent rounding).

All documents in a source have the same, usually fractional, expected number of copies. Rounding
them independently would add sampling error to the source's total. Instead, pairs of undecided
documents randomly transfer their fractional word mass until one is fully selected or rejected. This
preserves both the total and each document's expected number of copies. Sampling runs as a tree
reduction: each leaf resolves a few thousand documents and passes at most one undecided document to
its parent.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ballast.llm.decisions import join_decisions
from ballast.llm.frames import hash_bucket, words
from ballast.llm.joins import lookup_join
from ballast.sources.workspace import materialize, materialize_with_aggregates

# Fixed-point scale for fractional word counts, so that mass transfers are exact.
_UNITS_PER_WORD = 1 << 16
_SPARE_GROUPS = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
    node_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's number of copies in a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence
    assigned round-robin to the sources in code point order, nulls last. See
    :func:`compute_source_targets` for the targets. Each source ends up within half a document of its
    target. ``node_size`` is the expected number of documents per tree node; for a given value, the
    result depends only on the rows and the seed.

    Returns the id, the source, ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken``
    (``copies * size``) and ``row_hash``, which distinguishes rows with duplicate or null ids. Null is
    treated as its own source. A null or empty text has size 0 and no copies; texts are never split,
    whatever their length. Rows with the same id, source and text are merged into one document and
    their sizes summed. Documents of equal size are paired in id order. Other columns are ignored,
    and empty input returns no rows.
    """
    if node_size < 2 or max_copies < 1:
        raise ValueError("node_size must be at least 2 and max_copies at least 1")
    grouped = docs.groupBy(
        col(id_col).alias("id"),
        col(source_col).alias("source"),
        _row_hash(source_col, text_col),
    )
    doc_sizes = materialize(
        grouped.agg(F.sum(size(words(col(text_col)))).alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    targets, stats = materialize_with_aggregates(
        compute_source_targets(source_totals, weights, budget, max_copies),
        n_docs=F.sum("n_docs"),
        most=F.max("n_docs"),
        n_values=_estimate_table_size(4, "source"),
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    n_nodes = ceil(col("n_docs") / node_size)
    # Wrap the join key in a struct to make the join null-safe.
    doc_sizes, targets = (
        df.withColumn("key", struct("source")) for df in (doc_sizes, targets)
    )
    undecided = lookup_join(
        doc_sizes, targets.drop("source"), ["key"], n_values=stats["n_values"] or 0
    ).select(
        *("id", "row_hash", "source", "size", "source_size", "target", "source_no"),
        when(col("size") > 0, floor(expected_copies)).otherwise(0).alias("copies"),
        F.round(
            (expected_copies - floor(expected_copies)) * col("size") * _UNITS_PER_WORD
        )
        .cast("long")
        .alias("mass"),
        hash_bucket(n_nodes, "id", "row_hash").alias("node"),
        n_nodes.alias("n_nodes"),
    )

    # Use more groups than large nodes, so each group holds about one large node or several small sources.
    n_groups = _SPARE_GROUPS + (stats["n_docs"] or 0) // node_size
    decided, max_source_docs = [], stats["most"] or 0
    while max_source_docs > node_size:
        sampled = materialize(_sample_tree_level(undecided, n_groups, seed))
        decided.append(sampled.filter("mass = 0"))
        undecided = sampled.filter("mass > 0").withColumns(
            {
                "node": floor(col("node") / node_size),
                "n_nodes": ceil(col("n_nodes") / node_size),
            }
        )
        max_source_docs = math.ceil(max_source_docs / node_size)
    decided.append(_sample_tree_level(undecided, n_groups, seed))
    return reduce(DataFrame.union, decided).select(
        col("id").alias(id_col),
        col("source").alias(source_col),
        *("size", "source_size", "target", "copies"),
        (col("copies") * col("size")).alias("taken"),
        "row_hash",
    )


def compute_source_targets(
    source_totals: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_copies: int,
) -> DataFrame:
    """Add ``source_no`` and ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    The budget is allocated by weight. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed until no source exceeds its cap. There may be as many sources as
    documents, so they are only sorted and aggregated, never collected into a single task.
    """
    weight = _source_weight(weights)
    cap = (col("source_size") * max_copies).cast("double")
    numbered = _with_source_number(source_totals)

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        stats = numbered.agg(
            count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("source_size")
                - F.sum(when(is_capped, cap).otherwise(0.0))
            ).alias("words_left"),
            # Sum fractional weights as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)"))
            .cast("double")
            .alias("weight_left"),
        ).first()
        if stats.n_full == n_capped or not stats.weight_left:
            return numbered.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, stats.words_left / stats.weight_left)
        n_capped = stats.n_full


def apply_mix(
    docs: DataFrame,
    mix: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of copies from :func:`mix_sources`."""
    copies = mix.select(
        struct(id_col, "row_hash").alias("key"), col("copies").alias("decision")
    )
    selected = join_decisions(
        docs, struct(id_col, _row_hash(source_col, text_col)), copies
    ).filter("decision > 0")
    return selected.select("row", explode(sequence(lit(1), col("decision")))).select(
        "row.*"
    )


def _row_hash(source_col: str, text_col: str) -> Column:
    return xxhash64(source_col, isnull(text_col), text_col).alias("row_hash")


def _estimate_table_size(n_numeric_cols: int, source_col: str) -> Column:
    """Estimate the size, in 8-byte values, of a table with numeric columns and a source name."""
    return F.sum(
        n_numeric_cols
        + coalesce(octet_length(col(source_col).cast("string")), lit(0)) / 8
    )


def _with_source_number(source_totals: DataFrame) -> DataFrame:
    """Add a 1-based ``source_no`` in code point order, nulls last. The window sees only one row per partition."""
    ordered = source_totals.orderBy(asc_nulls_last("source"))
    indexed = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "at": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("n"), F.max("at").alias("last")
    )
    offsets = partition_stats.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - col("last")).alias("shift")
    )
    joined = indexed.join(broadcast(materialize(offsets)), "part")
    return joined.select(
        *source_totals.columns, (col("at") + col("shift")).alias("source_no")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return lit(values)[(col("source_no") - 1) % len(values)]
    cases = (
        when(col("source").eqNullSafe(name), value)
        for name, value in zip(weights, values)
    )
    return coalesce(*cases, lit(0.0))


def _sample_tree_level(undecided: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Sample one level of the tree. Only documents passed on to a parent node keep a nonzero mass."""

    def sample_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("source_no", "ascending"),
            ("node", "ascending"),
            ("size", "descending"),
            ("id", "ascending"),
        ]
        table = table.drop_columns("group").sort_by(
            [*sort_keys, ("row_hash", "ascending")]
        )
        node_keys = np.column_stack(
            [table[name].to_numpy() for name in ("source_no", "n_nodes", "node")]
        )
        starts = np.unique(node_keys, axis=0, return_index=True)[1].tolist()
        capacity = table["size"].to_numpy() * _UNITS_PER_WORD
        mass = table["mass"].to_numpy().copy()
        for start, stop in zip(starts, [*starts[1:], len(mass)]):
            source_no, n_nodes, node = node_keys[start].tolist()
            rng = random.Random(f"{seed}/{source_no}/{n_nodes}/{node}")
            mass[start:stop] = pivotal_sample(
                mass[start:stop].tolist(), capacity[start:stop].tolist(), rng
            )
        is_root = node_keys[:, 1] == 1
        is_selected = (mass > 0) & np.where(
            is_root, 2 * mass >= capacity, mass == capacity
        )
        updated = {
            "copies": table["copies"].to_numpy() + is_selected,
            "mass": np.where(is_selected | is_root, 0, mass),
        }
        return pa.table(
            {name: updated.get(name, table[name]) for name in table.column_names}
        )

    grouped = undecided.withColumn(
        "group", hash_bucket(n_groups, "source_no", "node")
    ).groupBy("group")
    return grouped.applyInArrow(sample_group, undecided.schema.toNullable())


def pivotal_sample(
    mass: list[int], capacity: list[int], rng: random.Random
) -> list[int]:
    """Randomly transfer mass between items until at most one is strictly between zero and its capacity.

    Preserves the total mass and each item's expected mass. If items are sorted largest first, the
    remaining undecided item tends to be small.
    """
    mass, pivot = list(mass), None
    for item in range(len(mass)):
        if not 0 < mass[item] < capacity[item]:
            continue
        if pivot is not None:
            gain = min(capacity[pivot] - mass[pivot], mass[item])
            loss = min(mass[pivot], capacity[item] - mass[item])
            delta = gain if rng.random() * (gain + loss) < loss else -loss
            mass[pivot] += delta
            mass[item] -= delta
        pivot = next(
            (i for i in (pivot, item) if i is not None and 0 < mass[i] < capacity[i]),
            None,
        )
    return mass
