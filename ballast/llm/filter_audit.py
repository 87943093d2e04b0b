"""Measure what each filter in a pipeline removes, for every possible filter order.

Five filters have 32 subsets, and a document survives a subset if it fails none of its filters. A
32-bit mask therefore encodes which subsets a document survives, and a positional popcount over the
masks gives the survivor count of every subset. The rows kept or removed at any step of any order
follow from these counts and their differences, so the corpus is scanned once and no order is executed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from ballast.functions.sql_text import literal, quoted
from ballast.llm.arrays import lengths_to_offsets
from ballast.llm.joins import lookup_join
from ballast.llm.popcount import positional_popcounts
from ballast.sources.workspace import materialize, materialize_with_aggregates

# Bit s of a filter's mask is set if subset s contains that filter, i.e. if s has the filter's bit set.
_FILTER_SUBSET_MASKS = (0xAAAA_AAAA, 0xCCCC_CCCC, 0xF0F0_F0F0, 0xFF00_FF00, 0xFFFF_0000)
_ALL_SUBSETS, _N_SUBSETS = 0xFFFF_FFFF, 32


@dataclass(frozen=True)
class ExactDuplicateFilter:
    """Filter that fails a row if any row with a smaller id has the same text. Null text is treated as empty."""

    text_col: str = "text"


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | ExactDuplicateFilter],
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
    *,
    separator: str = "",
    part_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Audit up to five named failure conditions, returning one row per ``part``, ``filter_order`` and ``step``.

    ``filter_order`` is the filter names joined by ``separator``, and ``filter`` is the one applied at
    the step. Row counts are per part: ``kept`` (remaining after the step), ``removed`` (dropped by it),
    ``redundant`` (failing its filter but already removed), ``unique_fails`` (failing only this filter)
    and ``shapley`` (the filter's removals summed over all orders, i.e. its Shapley value times the
    number of orders). Each entry in ``losses`` is a named condition on ``labels`` and adds a column
    that counts the removed rows whose id satisfies it.

    Every row is counted, including duplicates, and is evaluated on its full text. A null condition
    passes, and a null part becomes the empty string. Rows with the same id are not duplicates of each
    other. A row with a null id has no label, and is a duplicate if any row with an id has the same
    text. An id with several label rows satisfies a condition if any of them does. Other columns are
    ignored, and empty input returns no rows.
    """
    losses = dict(losses or {})
    counts_df = count_subset_survivors(
        docs, filters, labels, losses, part_col=part_col, id_col=id_col
    )
    n_filters = len(filters)
    full_set = (1 << len(filters)) - 1

    def removed_sql(before: object, after: object, population: int = 0) -> str:
        offset = _N_SUBSETS * population
        return f"(survivors[{offset} + {before}] - survivors[{offset} + {after}])"

    def shapley_sql(filter_bit: int) -> str:
        """Sum the filter's marginal removals, weighting each subset by the number of orders where it directly follows it."""
        n_orders = [
            factorial(size) * factorial(n_filters - 1 - size)
            for size in range(n_filters)
        ]
        subsets = (subset for subset in range(full_set) if not subset & filter_bit)
        return " + ".join(
            f"{n_orders[subset.bit_count()]} * {removed_sql(subset, subset | filter_bit)}"
            for subset in subsets
        )

    shapleys_sql = (
        f"array({', '.join(shapley_sql(1 << i) for i in range(n_filters))}) AS shapleys"
    )
    orders_sql = ", ".join(
        _filter_order_sql(order, list(filters), separator)
        for order in permutations(filters)
    )
    plans_df = counts_df.selectExpr("*", shapleys_sql).selectExpr(
        "*", f"explode(array({orders_sql})) AS plan"
    )
    return plans_df.selectExpr("*", "inline(plan.steps)").selectExpr(
        *("part", "plan.name AS filter_order", "step"),
        "survivors[after] AS kept",
        f"{removed_sql('before', 'after')} AS removed",
        f"{removed_sql(0, 'own')} - {removed_sql('before', 'after')} AS redundant",
        f"{removed_sql(f'{full_set} - own', full_set)} AS unique_fails",
        *(
            f"{removed_sql('before', 'after', population)} AS {quoted(name)}"
            for population, name in enumerate(losses, 1)
        ),
        "shapleys[place] AS shapley",
        f"array({', '.join(map(literal, filters))})[place] AS filter",
    )


def count_subset_survivors(
    docs: DataFrame,
    filters: Mapping[str, Column | ExactDuplicateFilter],
    labels: DataFrame | None,
    losses: Mapping[str, Column],
    *,
    part_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Count each subset's ``survivors`` per ``part``: 32 counts over all rows, then 32 per label condition."""
    if not 1 <= len(filters) <= len(_FILTER_SUBSET_MASKS):
        raise ValueError(
            f"a word has room for the subsets of 1 to {len(_FILTER_SUBSET_MASKS)} filters"
        )
    if losses and labels is None:
        raise ValueError("losses need a table of labels")
    masks_df = _compute_survival_masks(docs, filters, part_col, id_col)
    flag_cols = [f"mark{i}" for i in range(len(losses))]
    if losses:
        flag_aggs = (
            bool_or(condition).alias(flag)
            for flag, condition in zip(flag_cols, losses.values())
        )
        flags_df = labels.groupBy(col(id_col).cast("long").alias("id")).agg(*flag_aggs)
        masks_df = lookup_join(
            masks_df,
            flags_df,
            ["id"],
            "left",
            n_values=labels.count() * (1 + len(flag_cols)),
        )
    # Zero the mask of rows that do not satisfy a label condition, to exclude them from its counts.
    mask_exprs = [
        col("word"),
        *(when(col(flag), col("word")).otherwise(0).alias(flag) for flag in flag_cols),
    ]
    partial_counts_df = masks_df.select("part", *mask_exprs).mapInArrow(
        _count_bits, "part STRING, survivors ARRAY<LONG>"
    )
    grouped = partial_counts_df.select(
        "part", posexplode("survivors").alias("cell", "n")
    ).groupBy("part", "cell")
    sorted_counts = sort_array(collect_list(struct("cell", "n")))
    return (
        grouped.agg(F.sum("n").alias("n"))
        .groupBy("part")
        .agg(sorted_counts["n"].alias("survivors"))
    )


def _compute_survival_masks(
    docs: DataFrame,
    filters: Mapping[str, Column | ExactDuplicateFilter],
    part_col: str,
    id_col: str,
) -> DataFrame:
    """Return ``id``, ``part`` and the survival mask ``word``. Duplicates are matched by hash to avoid shuffling text."""
    rules_by_mask = dict(zip(_FILTER_SUBSET_MASKS, filters.values()))
    dedup_rules = {
        mask: rule
        for mask, rule in rules_by_mask.items()
        if isinstance(rule, ExactDuplicateFilter)
    }
    row_level_masks = (
        _filter_survival_mask(rule, mask)
        for mask, rule in rules_by_mask.items()
        if mask not in dedup_rules
    )
    masks_df = materialize(
        docs.select(
            col(id_col).cast("long").alias("id"),
            coalesce(col(part_col).cast("string"), lit("")).alias("part"),
            reduce(
                lambda acc, x: acc.bitwiseAND(x), row_level_masks, lit(_ALL_SUBSETS)
            ).alias("word"),
            *(
                _hash_text(rule.text_col).alias(f"digest{mask}")
                for mask, rule in dedup_rules.items()
            ),
        )
    )
    result_df = masks_df
    for mask in dedup_rules:
        digest_col = f"digest{mask}"
        groups_df = masks_df.groupBy(digest_col).agg(
            F.min("id").alias("first"), count("*").alias("n")
        )
        duplicates_df, stats = materialize_with_aggregates(
            groups_df.filter("n > 1").drop("n"), n_groups=count("*")
        )
        is_duplicate = col("first").isNotNull() & ~col("id").eqNullSafe(col("first"))
        result_df = lookup_join(
            result_df,
            duplicates_df,
            [digest_col],
            "left",
            n_values=5 * stats["n_groups"],
        )
        result_df = result_df.withColumn(
            "word", col("word").bitwiseAND(_filter_survival_mask(is_duplicate, mask))
        ).drop("first")
    return result_df.select("id", "part", "word")


def _filter_survival_mask(fail_condition: Column, subset_mask: int) -> Column:
    """Return the survival mask for a single filter. Failing clears the bit of every subset that contains it."""
    return when(fail_condition, _ALL_SUBSETS ^ subset_mask).otherwise(_ALL_SUBSETS)


def _hash_text(text_col: str) -> Column:
    return unhex(sha2(coalesce(text_col, lit("")), 256))


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of bit counts per part and batch, so even the largest part is pre-aggregated map-side."""
    for batch in filter(len, batches):
        parts = batch["part"].dictionary_encode()
        order, sizes = np.argsort(parts.indices), np.bincount(parts.indices)
        counts = np.hstack(
            [
                positional_popcounts(masks.to_numpy()[order], sizes)
                for masks in batch.columns[1:]
            ]
        )
        survivors = pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(sizes), counts.shape[1])), counts.ravel()
        )
        yield pa.record_batch({"part": parts.dictionary, "survivors": survivors})


def _filter_order_sql(
    order: tuple[str, ...], filter_names: list[str], separator: str
) -> str:
    """Build a SQL struct of an order's name and each step's filter index, filter bit and subsets before and after."""
    steps, before = [], 0
    for step, index in enumerate(map(filter_names.index, order), 1):
        fields = {
            "step": step,
            "place": index,
            "own": 1 << index,
            "before": before,
            "after": before | 1 << index,
        }
        steps.append(
            f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
        )
        before = fields["after"]
    return f"struct({literal(separator.join(order))} AS name, array({', '.join(steps)}) AS steps)"
