"""Train/validation split and cross-validation fold assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, rand, when

from ballast.functions.numeric import all_finite
from ballast.functions.sql_text import literal, quoted
from ballast.operators.columns import LABEL

TRAIN = "train"
VALID = "valid"
EXCLUDED = "excluded"
TRAIN_FRACTION = 0.8
SEED = 42

_N_BUCKETS = 10_000


def assign_split_by_key(
    key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to a split by hashing its key. Rows with a null key are ``excluded``.

    The assignment depends only on the key, so it is reproducible on any cluster, stays stable as
    rows are added, and prevents duplicates from leaking from training into validation.
    """
    is_train = _hash_bucket(key, seed) < round(train_fraction * _N_BUCKETS)
    return (
        when(col(quoted(key)).isNull(), EXCLUDED).when(is_train, TRAIN).otherwise(VALID)
    )


def assign_fold_by_key(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign a zero-based fold using the same hash as :func:`assign_split_by_key`, so no key spans folds."""
    return floor(_hash_bucket(key, seed) * n_folds / _N_BUCKETS).cast("int")


def assign_split_randomly(
    train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to a split at random, for data without a key.

    The result depends on each row's position in its partition. Apply it directly to a file scan,
    where a retried task reads the same rows in the same order.
    """
    return when(rand(seed) < train_fraction, TRAIN).otherwise(VALID)


def split_examples(
    df: DataFrame,
    features: Sequence[str],
    key: str | None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add the split assignment as ``side``: by key if one is given, otherwise at random.

    Rows with a label other than 0 or 1, or with a non-finite feature, cannot be used for training
    and are marked ``excluded``.
    """
    split = (
        assign_split_by_key(key, train_fraction, seed)
        if key
        else assign_split_randomly(train_fraction, seed)
    )
    is_usable = col(LABEL).isin(0, 1) & all_finite(df, features)
    return df.withColumn("side", when(is_usable, split).otherwise(EXCLUDED))


def _hash_bucket(key: str, seed: int) -> Column:
    digest = f"md5(concat({literal(f'{seed}:')}, STRING({quoted(key)})))"
    return expr(f"BIGINT(conv(substring({digest}, 1, 8), 16, 10)) % {_N_BUCKETS}")
