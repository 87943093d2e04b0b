"""A common interface for fitted models, and helpers for scoring with several models at once.

A model is either an MLlib pipeline or a set of published parameters (coefficients or trees).
Scoring never shuffles and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from ballast.functions.numeric import all_finite, sigmoid
from ballast.functions.sql_text import literal
from ballast.functions.trees import (
    Tree,
    ensemble_partial_sums,
    ensemble_sum,
    ensemble_sum_sql,
)
from ballast.operators.columns import find_matching_names
from ballast.operators.features import Recipe
from ballast.operators.metrics import DEFAULT_THRESHOLD
from ballast.operators.scaling import scaled_features_sql
from ballast.sources import files
from ballast.sources.tables import create_local_df
from ballast.sources.versioned_folder import get_current_version_dir, stage_version

LOGISTIC = "LogReg"
FOREST = "RandomForest"
BOOSTING = "GBT"
SCORE_COLUMNS = ("raw_score", "probability", "prediction")
BINNED_SUFFIX = "__bin"
# Ensembles up to this size run as one SQL expression with no Python worker. For larger ones, Arrow is faster.
MAX_SQL_NODES = 128

Stage = TypeVar("Stage")

_PARAMETERS_SCHEMA = (
    "algorithm STRING, features ARRAY<STRING>, feature_std ARRAY<DOUBLE>, intercept DOUBLE, "
    "coefficients ARRAY<DOUBLE>, trees ARRAY<STRUCT<depth: LONG, feature: ARRAY<LONG>, "
    "threshold: ARRAY<DOUBLE>, left: ARRAY<LONG>, value: ARRAY<DOUBLE>>>"
)
_ALGORITHMS = {
    LogisticRegressionModel: LOGISTIC,
    RandomForestClassificationModel: FOREST,
    GBTClassificationModel: BOOSTING,
}


class Model(ABC):
    """Base class for binary classifiers that predict a class-1 probability from the ``features`` columns."""

    algorithm: str
    features: Sequence[str]

    def score(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``raw_score``, ``probability`` and ``prediction`` (1 if the probability exceeds 0.5).

        All three are null for rows that have a non-finite feature or do not match the ``only`` condition.
        """
        scored_df = self._with_probability(df, lit(True) if only is None else only)
        return scored_df.withColumn("prediction", predicted_class(col("probability")))

    def save(self, path: str) -> None:
        """Save the model for :func:`load_model`. Any previous version stays readable until the write completes."""
        stage_version(SparkSession.active(), path, self.write).publish()

    @abstractmethod
    def write(self, folder: str) -> None:
        """Write the model and its scaling parameters to a folder that does not exist yet."""

    @abstractmethod
    def _with_probability(self, df: DataFrame, only: Column) -> DataFrame:
        """Add ``raw_score`` and ``probability``, with the null handling described in :meth:`score`."""


@dataclass(frozen=True)
class LinearModel(Model):
    """A logistic regression model whose coefficients apply to the scaled features."""

    features: Sequence[str]
    feature_std: Sequence[float]
    intercept: float
    coefficients: Sequence[float]
    algorithm = LOGISTIC

    def write(self, folder: str) -> None:
        _write_parameters(
            self, folder, intercept=self.intercept, coefficients=list(self.coefficients)
        )

    def _with_probability(self, df: DataFrame, only: Column) -> DataFrame:
        scaled = scaled_features_sql(self.features, self.feature_std)
        terms = (
            f"{literal(c)} * {x}"
            for c, x in zip(self.coefficients, scaled, strict=True)
        )
        margin = expr(f"nanvl({literal(self.intercept)} + ({' + '.join(terms)}), NULL)")
        scored_df = df.withColumn(
            "raw_score", when(only & all_finite(df, self.features), margin)
        )
        return scored_df.withColumn("probability", sigmoid(col("raw_score")))


@dataclass(frozen=True)
class TreeModel(Model):
    """A random forest (averages class probabilities) or boosted trees (outputs sum to half the log-odds)."""

    algorithm: str
    features: Sequence[str]
    feature_std: Sequence[float]
    trees: Sequence[Tree]

    def write(self, folder: str) -> None:
        trees = [
            {name: np.asarray(value).tolist() for name, value in tree._asdict().items()}
            for tree in self.trees
        ]
        _write_parameters(self, folder, trees=trees)

    def margins_by_round(self, df: DataFrame) -> DataFrame:
        """Repeat each row once per boosting round, with the log-odds ``margin`` after ``n_trees`` trees."""
        if self.algorithm != BOOSTING:
            raise ValueError(
                f"only a {BOOSTING} model has rounds, not a {self.algorithm} model"
            )
        partial_sums = ensemble_partial_sums(
            self.trees, self._vector(df), len(self.features)
        )
        return df.select(
            "*", posexplode(partial_sums).alias("n_trees", "margin")
        ).withColumns({"n_trees": col("n_trees") + 1, "margin": 2 * col("margin")})

    def _with_probability(self, df: DataFrame, only: Column) -> DataFrame:
        if sum(len(tree.left) for tree in self.trees) <= MAX_SQL_NODES:
            sum_sql = ensemble_sum_sql(
                self.trees, scaled_features_sql(self.features, self.feature_std)
            )
            total = when(only & all_finite(df, self.features), expr(sum_sql))
        else:
            total = ensemble_sum(
                self.trees, when(only, self._vector(df)), len(self.features)
            )
        raw_score = col("raw_score")
        probability = (
            raw_score / len(self.trees)
            if self.algorithm == FOREST
            else sigmoid(2 * raw_score)
        )
        return df.withColumn("raw_score", total).withColumn("probability", probability)

    def _vector(self, df: DataFrame) -> Column:
        scaled = scaled_features_sql(self.features, self.feature_std)
        return when(all_finite(df, self.features), expr(f"array({', '.join(scaled)})"))


class FittedPipeline(Model):
    """An MLlib pipeline: optional feature engineering, then scaling or binning, then a classifier."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline
        self.algorithm = _ALGORITHMS[type(pipeline.stages[-1])]
        input_cols = self._stage(VectorAssembler).getInputCols()
        self.features = tuple(name.removesuffix(BINNED_SUFFIX) for name in input_cols)

    @classmethod
    def load(cls, path: str, features: Sequence[str] = ()) -> FittedPipeline:
        """Load a saved pipeline, including one fitted by external code.

        Input columns are mapped to the matching names in ``features``. Rows with a missing input
        get null scores.
        """
        model = cls(
            PipelineModel.load(get_current_version_dir(SparkSession.active(), path))
        )
        assembler = model._stage(VectorAssembler).setHandleInvalid("keep")
        if assembler is model.pipeline.stages[0]:
            input_cols = assembler.getInputCols()
            assembler.setInputCols(
                [
                    next(iter(find_matching_names(name, features)), name)
                    for name in input_cols
                ]
            )
        return cls(model.pipeline)

    def with_recipe(self, recipe: Recipe) -> FittedPipeline:
        """Return a copy with a feature engineering stage prepended, so that it accepts raw rows."""
        return FittedPipeline(PipelineModel([recipe.as_stage(), *self.pipeline.stages]))

    def write(self, folder: str) -> None:
        self.pipeline.save(folder)

    def as_linear(self) -> LinearModel:
        """Extract the scaling parameters and coefficients of a logistic regression pipeline."""
        classifier = self._stage(LogisticRegressionModel)
        return LinearModel(
            self.features,
            self._stage(StandardScalerModel).std.toArray().tolist(),
            classifier.intercept,
            classifier.coefficients.toArray().tolist(),
        )

    def _with_probability(self, df: DataFrame, only: Column) -> DataFrame:
        scored_df = self.pipeline.transform(df)
        is_scorable = only & all_finite(scored_df, self.features)
        output_cols = {"raw_score": "rawPrediction", "probability": "probability"}
        return scored_df.select(
            *(
                name
                for name in scored_df.columns
                if name in (*df.columns, *self.features)
            ),
            *(
                when(is_scorable, vector_to_array(c)[1]).alias(name)
                for name, c in output_cols.items()
            ),
        )

    def _stage(self, kind: type[Stage]) -> Stage:
        for stage in self.pipeline.stages:
            if isinstance(stage, kind):
                return stage
        raise ValueError(f"this {self.algorithm} pipeline has no {kind.__name__}")


def load_model(
    spark: SparkSession, path: str, features: Sequence[str] = ()
) -> Model | None:
    """Load the latest fully saved model at ``path``, or return None if there is none.

    ``features`` is passed to :meth:`FittedPipeline.load`.
    """
    folder = get_current_version_dir(spark, path)
    if files.exists(spark, f"{folder}/metadata"):
        return FittedPipeline.load(folder, features)
    if not files.exists(spark, f"{folder}/parameters"):
        return None
    params = (
        spark.read.schema(_PARAMETERS_SCHEMA).parquet(f"{folder}/parameters").first()
    )
    if params.algorithm == LOGISTIC:
        return LinearModel(
            params.features, params.feature_std, params.intercept, params.coefficients
        )
    trees = [Tree(depth, *map(np.array, arrays)) for depth, *arrays in params.trees]
    return TreeModel(params.algorithm, params.features, params.feature_std, trees)


def _write_parameters(
    model: LinearModel | TreeModel, folder: str, **own: object
) -> None:
    record = {
        "algorithm": model.algorithm,
        "features": list(model.features),
        "feature_std": list(model.feature_std),
    }
    create_local_df(
        SparkSession.active(), [record | own], _PARAMETERS_SCHEMA
    ).write.parquet(f"{folder}/parameters")


def score_models_wide(
    df: DataFrame, models: Mapping[str, Model], only: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add one struct column of scores per model, named by the model's key, in a single pass."""
    for name, model in models.items():
        scored_df = model.score(df, only[name] if only else None)
        df = scored_df.withColumn(name, struct(*SCORE_COLUMNS)).drop(*SCORE_COLUMNS)
    return df


def score_models_long(
    df: DataFrame, models: Mapping[str, Model], name_column: str
) -> DataFrame:
    """Return one scored row per input row and model, with the model's key in ``name_column``."""
    if not models:
        return score_with_named(
            df.limit(0).withColumn(name_column, lit("")), {}, name_column
        )
    aliases = {f"_scores_{i}": name for i, name in enumerate(models)}
    wide_df = score_models_wide(
        df, {alias: models[name] for alias, name in aliases.items()}
    )
    score_structs = (
        struct(lit(name).alias(name_column), f"{alias}.*")
        for alias, name in aliases.items()
    )
    return wide_df.select(*df.columns, inline(array(*score_structs)))


def score_with_named(
    df: DataFrame, models: Mapping[str, Model], name_column: str
) -> DataFrame:
    """Score each row with the model named in its ``name_column``. Scores are null if no model matches."""
    aliases = {f"_scores_{i}": name for i, name in enumerate(models)}
    conditions = {alias: col(name_column) == name for alias, name in aliases.items()}
    wide_df = score_models_wide(
        df, {alias: models[name] for alias, name in aliases.items()}, conditions
    )
    score_cols = (
        coalesce(
            *(col(f"{alias}.{name}") for alias in aliases), lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in zip(SCORE_COLUMNS, ("double", "double", "int"))
    )
    return wide_df.select(*df.columns, *score_cols)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, null if it is null, and 0 otherwise."""
    return (probability > DEFAULT_THRESHOLD).cast("int")


def format_probability_vector(probability: Column) -> Column:
    """Format both class probabilities as the string ``[p0,p1]``, for formats without a vector type."""
    return concat(
        lit("["),
        (1 - probability).cast("string"),
        lit(","),
        probability.cast("string"),
        lit("]"),
    )
