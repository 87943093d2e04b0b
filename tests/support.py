"""Result comparison helpers and naive reference implementations of the metrics and logistic regression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballast.operators import as_of, deliveries, grouped_training, models, running
from ballast.queries.sql import load_sql
from ballast.sources.tables import create_local_df

TOLERANCE = 1e-9

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def lowered_size_checks() -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(running, "ROWS_PER_SLICE", 40)
        patch.setattr(as_of, "MAX_BROADCAST_STATES", 0)
        patch.setattr(grouped_training, "MAX_ROWS_PER_TASK", 100)
        patch.setattr(grouped_training, "MAX_BROADCAST_GROUPS", 1)
        patch.setattr(deliveries, "LARGE_FILE_BYTES", 3_000)
        patch.setattr(models, "MAX_SQL_NODES", 0)
        yield


def non_default_session_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply settings that must not affect results: a time zone with a half-hour offset and DST, and ANSI mode off."""
    return settings_of(
        spark,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        },
    )


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop(*_: object) -> None:
    raise Stop


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    return create_local_df(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    )
    float_mask = [pa.types.is_floating(field.type) for field in arrow_table.schema]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)), float_mask)


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = TOLERANCE
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing doubles within the tolerance."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(
        map(tuple, expected), [dtype == "double" for _, dtype in actual_df.dtypes]
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {actual_df.columns} differ, first {mismatches[:2]}"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], pa.Table]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named SQL query."""
    expected_dtypes, expected = run_sql(data_dir, load_sql(query_name))
    assert actual_df.dtypes == expected_dtypes
    assert_rows_equal(actual_df, collect_sorted_rows(expected))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0][None, :]
    if not positive.size or not negative.size:
        return None
    return float(((positive > negative) + 0.5 * (positive == negative)).mean())


def compute_f1(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    actual = np.asarray(labels) == 1
    predicted = np.asarray(probabilities) > 0.5
    return float(
        2 * (actual & predicted).sum() / max(actual.sum() + predicted.sum(), 1)
    )


class ReferenceLogisticRegression:
    """Logistic regression fitted by iteratively reweighted least squares (IRLS), run well past convergence."""

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        features = np.asarray(features, dtype=float)
        self.scale = np.maximum(np.abs(features).max(axis=0), 1)
        design_matrix = self._design(features)
        self.weights = np.zeros(design_matrix.shape[1])
        for _ in range(30):
            p = self.probability(features)
            hessian = (design_matrix.T * (p * (1 - p))) @ design_matrix
            self.weights += np.linalg.pinv(hessian, rcond=1e-13) @ (
                design_matrix.T @ (labels - p)
            )

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._design(features) @ self.weights))

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), np.asarray(features, float) / self.scale]
        )


def _sort_rows(rows: Iterable[tuple], float_mask: Sequence[bool]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error does not misalign compared rows."""
    column_order = sorted(range(len(float_mask)), key=float_mask.__getitem__)

    def sort_key(value: object, is_float: bool) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.11g}") if is_float else value)

    return sorted(
        rows, key=lambda row: [sort_key(row[i], float_mask[i]) for i in column_order]
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
