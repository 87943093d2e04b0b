"""Feature specs: row-level rules that transform raw columns into model inputs.

A spec compiles to a single projection. The same rules apply to batch and streaming data, are
saved with the model, and are used to check already encoded records for consistency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, inline, lit, when

from ballast.functions.sql_text import literal, quoted
from ballast.operators.columns import get_existing_columns, require_columns


@dataclass(frozen=True)
class CategoryEncoder:
    """Encode categories as integers by exact match. Null and unknown categories map to ``default``."""

    name: str
    codes: Mapping[str, int]
    default: int = 0
    source: str | None = None
    dtype = "int"
    source_type = "string"

    def sql(self, source_sql: str) -> str:
        cases = " ".join(
            f"WHEN {literal(category)} THEN {code}"
            for category, code in self.codes.items()
        )
        return f"CASE {source_sql} {cases} ELSE {self.default} END"

    def missing_sql(self, source_sql: str) -> str:
        return f"{source_sql} IS NULL"

    def unknown_sql(self, source_sql: str) -> str:
        return f"{source_sql} NOT IN ({', '.join(map(literal, self.codes))})"


@dataclass(frozen=True)
class Imputer:
    """Replace null and NaN in a numeric column with ``value``."""

    name: str
    value: float
    dtype: str = "double"
    source: str | None = None

    @property
    def source_type(self) -> str:
        return self.dtype

    def sql(self, source_sql: str) -> str:
        cast_sql = f"CAST(IF(isnan({source_sql}), NULL, {source_sql}) AS {self.dtype})"
        return f"coalesce({cast_sql}, CAST({literal(self.value)} AS {self.dtype}))"

    def missing_sql(self, source_sql: str) -> str:
        return f"({source_sql} IS NULL OR isnan({source_sql}))"

    def unknown_sql(self, source_sql: str) -> str:
        return "false"


@dataclass(frozen=True)
class Sum:
    """Sum other features and a constant. Terms are widened first to avoid integer overflow."""

    name: str
    terms: Sequence[str]
    constant: float = 0
    dtype: str = "bigint"

    def sql(self, feature_exprs: Mapping[str, str]) -> str:
        terms = [*(feature_exprs[term] for term in self.terms), literal(self.constant)]
        return "(" + " + ".join(f"CAST({term} AS {self.dtype})" for term in terms) + ")"


@dataclass(frozen=True)
class Indicator:
    """A binary feature that is 1 where another feature equals a constant and 0 otherwise."""

    name: str
    of: str
    equals: float
    dtype = "int"

    def sql(self, feature_exprs: Mapping[str, str]) -> str:
        return f"IF({feature_exprs[self.of]} = {literal(self.equals)}, 1, 0)"


@dataclass(frozen=True)
class Recipe:
    """A model's features, in input order, and the id column to pass through with them.

    ``inputs`` read raw columns. ``derived`` rules can reference the imputed and encoded inputs, and
    any derived feature listed before them.
    """

    inputs: Sequence[CategoryEncoder | Imputer]
    derived: Sequence[Sum | Indicator] = ()
    key: str | None = None
    key_type: str = "bigint"

    @property
    def id_type(self) -> dict[str, str]:
        return {self.key: self.key_type} if self.key else {}

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.feature_types)

    @property
    def feature_types(self) -> dict[str, str]:
        return {rule.name: rule.dtype for rule in (*self.inputs, *self.derived)}

    @property
    def source_types(self) -> dict[str, str]:
        return {_source_column(rule): rule.source_type for rule in self.inputs}

    def with_fills(self, fill_values: Mapping[str, float]) -> Recipe:
        """Return a copy of this spec with new fill values for the given features."""
        inputs = [
            (
                replace(rule, value=fill_values[rule.name])
                if rule.name in fill_values
                else rule
            )
            for rule in self.inputs
        ]
        return replace(self, inputs=tuple(inputs))

    def projection(self) -> list[str]:
        """Return one aliased SQL expression per feature, in terms of the raw columns."""
        input_exprs = {
            rule.name: rule.sql(quoted(_source_column(rule))) for rule in self.inputs
        }
        return [
            f"{sql} AS {quoted(name)}"
            for name, sql in self._derive(input_exprs).items()
        ]

    def as_stage(self) -> SQLTransformer:
        """Return a pipeline stage that replaces the source columns with features and keeps all others."""
        source_cols_sql = ", ".join(map(quoted, self.source_types))
        return SQLTransformer(
            statement=f"SELECT * EXCEPT ({source_cols_sql}), {', '.join(self.projection())} FROM __THIS__"
        )

    def contradicted_by(self, feature: str) -> Column:
        """Return a condition matching encoded rows whose ``feature`` value this spec could not have produced."""
        for rule in self.inputs:
            if rule.name == feature and isinstance(rule, CategoryEncoder):
                return ~col(quoted(feature)).isin(rule.default, *rule.codes.values())
        expected_exprs = self._derive(
            {rule.name: quoted(rule.name) for rule in self.inputs}
        )
        return expr(f"{quoted(feature)} != {expected_exprs[feature]}")

    def _derive(self, input_exprs: Mapping[str, str]) -> dict[str, str]:
        feature_exprs = dict(input_exprs)
        for rule in self.derived:
            feature_exprs[rule.name] = rule.sql(feature_exprs)
        return feature_exprs


def featurize(df: DataFrame, spec: Recipe, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a feature spec and return the id, the features and the ``keep`` columns.

    The id and ``keep`` columns are optional; the spec's source columns are required.
    """
    require_columns(df, spec.source_types)
    return df.selectExpr(
        *map(quoted, get_existing_columns(df, [spec.key])),
        *spec.projection(),
        *map(quoted, get_existing_columns(df, keep)),
    )


def simulate_missing_columns(df: DataFrame, spec: Recipe) -> DataFrame:
    """Return each raw row unchanged, plus one copy per source column with that ``missing_column`` set to null."""
    require_columns(df, spec.source_types)
    variants_df = df.withColumn(
        "missing_column", explode(lit([None, *spec.source_types]))
    )
    return variants_df.withColumns(
        {
            name: when(~col("missing_column").eqNullSafe(name), col(quoted(name)))
            for name in spec.source_types
        }
    )


def count_imputed_values(df: DataFrame, spec: Recipe) -> DataFrame:
    """Count the missing and unknown values that the spec silently replaces in each source column."""
    require_columns(df, spec.source_types)
    column_stats_sql = ", ".join(
        f"named_struct('column_name', {literal(_source_column(rule))}, 'n_rows', count(*), "
        f"'n_missing', count_if({rule.missing_sql(quoted(_source_column(rule)))}), "
        f"'n_unknown', count_if({rule.unknown_sql(quoted(_source_column(rule)))}))"
        for rule in spec.inputs
    )
    counts_df = df.agg(expr(f"array({column_stats_sql})").alias("columns")).select(
        inline("columns")
    )
    return counts_df.withColumn(
        "defaulted_share", expr("try_divide(n_missing + n_unknown, n_rows)")
    )


def _source_column(rule: CategoryEncoder | Imputer) -> str:
    return rule.source or rule.name
