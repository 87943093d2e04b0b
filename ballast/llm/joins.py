"""Many-to-one lookup joins that handle skewed join keys.

AQE only splits a skewed join partition if both sides come directly from a shuffle, which is not the
case for a side that was just aggregated by the join key. This module salts the skewed keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from ballast.llm import frames

MIN_ROWS_PER_SALT = 100_000

# Rows are counted per hash slot, which bounds the data collected to the driver regardless of key cardinality.
_NUM_HASH_SLOTS = 1 << 16
# Bounds the number of skewed slots, and limits the replicated rows to about 1/16 of the lookup table's size.
_MAX_SALTS = 1 << 12


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    n_values: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have at most one row per key.

    The lookup table is broadcast if its size (``n_values``) is known and within the broadcast limit.
    Otherwise an extra pass over ``df`` counts its keys to detect skew. Rows with a skewed key, including
    the null key, are salted across several tasks, and the matching lookup row is replicated to each.
    The result is the same either way. Neither side may have a ``slot``, ``n_salts`` or ``salt`` column.
    """
    keys = list(keys)
    if n_values is not None and n_values <= frames.MAX_BROADCAST_VALUES:
        return df.join(broadcast(lookup_df), keys, how)
    slot = frames.hash_bucket(_NUM_HASH_SLOTS, *keys)
    skewed_slots = _find_skewed_slots(df.groupBy(slot.alias("slot")).count().toArrow())
    if not len(skewed_slots):
        return df.join(lookup_df, keys, how)

    salts_df = broadcast(df.sparkSession.createDataFrame(skewed_slots))
    n_salts = coalesce("n_salts", lit(1))
    df, lookup_df = (
        side.withColumn("slot", slot).join(salts_df, "slot", "left")
        for side in (df, lookup_df)
    )
    # Salt by partition id, which spreads even identical rows and is stable across task retries.
    df = df.withColumn("salt", spark_partition_id() % n_salts).drop("slot", "n_salts")
    lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("slot", "n_salts")
    return df.join(lookup_df, [*keys, "salt"], how).drop("salt")


def _find_skewed_slots(slot_counts: pa.Table) -> pa.Table:
    n_rows = slot_counts["count"].to_numpy()
    rows_per_salt = max(MIN_ROWS_PER_SALT, n_rows.sum() // _MAX_SALTS)
    n_salts = -(-n_rows // rows_per_salt)
    return pa.table({"slot": slot_counts["slot"], "n_salts": n_salts}).filter(
        n_salts > 1
    )
