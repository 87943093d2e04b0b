"""Fit candidate classifiers with MLlib and evaluate them on validation data.

Tree learners make hundreds of passes over the data but only use each feature's bin. Rows are
therefore binned and counted once, and the learners train on one weighted row per distinct
combination of bins and label. The size of that table plateaus as the data grows. Validation rows
are aggregated the same way for scoring.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    approx_percentile,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from ballast.functions.numeric import all_finite
from ballast.functions.sql_text import quoted
from ballast.operators.columns import LABEL, require_columns
from ballast.operators.metrics import auc_and_f1
from ballast.operators.models import (
    BINNED_SUFFIX,
    BOOSTING,
    FOREST,
    LOGISTIC,
    SCORE_COLUMNS,
    FittedPipeline,
    Model,
    score_models_long,
)
from ballast.operators.running import to_bucket_splits
from ballast.operators.split import EXCLUDED, SEED, TRAIN, VALID
from ballast.sources.workspace import materialize, materialize_with_aggregates

MAX_BINS = 32

# The relative error of each approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Each partition sends one histogram per tree node and pass, so avoid very small partitions.
_ROWS_PER_TREE_TASK = 20_000
_MAX_TREE_TASKS = 2_000
# At this many rows, random forest scoring time outweighs Spark's task startup overhead.
_ROWS_PER_SCORING_TASK = 2_500
_ROW_COUNT_COLUMN = "_copies"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class DataSplit:
    """A training or validation set with its total and positive row counts."""

    name: str
    rows: DataFrame
    n_rows: int
    n_positive: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    def spread(self) -> DataFrame:
        """Return the rows for expensive scoring, repartitioned if they are few enough to end up in one task."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = self.n_rows // _ROWS_PER_SCORING_TASK
        return (
            self.rows.repartition(min(n_tasks, n_cores))
            if 1 < n_tasks < 10 * n_cores
            else self.rows
        )

    def require_both_classes(self) -> None:
        if not self.has_both_classes:
            raise ValueError(
                f"the {self.name!r} rows lack a class: {self.n_positive} of {self.n_rows} are positive"
            )


@dataclass(frozen=True)
class BinnedCounts:
    """Training row counts per cell (a combination of bins and label), with the binning stages."""

    stages: Sequence[Bucketizer]
    inputs: Sequence[str]
    counts: DataFrame
    n_cells: int


class TrainValidSplit:
    """Labeled rows split by their ``side`` column, materialized once for all later fits and evaluations.

    Set ``are_stored`` to skip materialization when the input is read directly from storage.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        keep: Sequence[str] = (),
        are_stored: bool = False,
    ) -> None:
        require_columns(df, [*features, LABEL, "side"])
        self.features = tuple(features)
        count_exprs = {
            f"{split}_{name}": F.expr(
                f"count_if(side = '{split}' AND {LABEL} IN ({labels}))"
            )
            for split in (TRAIN, VALID)
            for name, labels in (("rows", "0, 1"), ("positive", "1"))
        }
        usable_df = df.filter(col("side") != EXCLUDED).select(
            *keep, *features, LABEL, "side"
        )
        usable_df = usable_df if are_stored else materialize(usable_df)
        counts = usable_df.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        ).first()
        self.train, self.valid = (
            DataSplit(
                split,
                usable_df.filter(col("side") == split).drop("side"),
                counts[f"{split}_rows"],
                counts[f"{split}_positive"],
            )
            for split in (TRAIN, VALID)
        )
        self.train.require_both_classes()
        self._cells: BinnedCounts | None = None
        self._cells_lock = threading.Lock()

    def cells(self) -> BinnedCounts:
        """Return the binned training counts, computed once and shared by the tree learners."""
        with self._cells_lock:
            if self._cells is None:
                self._cells = _compute_binned_counts(self.train.rows, self.features)
            return self._cells


@dataclass(frozen=True)
class LogisticLearner:
    """Unregularized logistic regression with an intercept, on scaled but uncentered features."""

    max_iter: int = 200
    tolerance: float = 1e-6
    algorithm = LOGISTIC

    def fit(self, splits: TrainValidSplit) -> FittedPipeline:
        stages = [
            _build_assembler(splits.features, "unscaled_features"),
            StandardScaler(inputCol="unscaled_features", outputCol="features"),
            LogisticRegression(maxIter=self.max_iter, tol=self.tolerance),
        ]
        return _build_fitted_pipeline(
            Pipeline(stages=stages).fit(splits.train.rows).stages
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest with Gini impurity, bootstrap sampling and sqrt(n_features) features per split.

    With up to ``bootstrap_units`` training rows, each row is resampled independently. Above that,
    rows with the same bins and label are resampled together in equally weighted blocks, about
    ``bootstrap_units`` in total. Every row keeps its full weight.
    """

    n_trees: int = 200
    max_depth: int = 8
    seed: int = SEED
    bootstrap_units: int = 250_000
    algorithm = FOREST

    def fit(self, splits: TrainValidSplit) -> FittedPipeline:
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
        )
        return _fit_trees(
            estimator, splits, math.ceil(splits.train.n_rows / self.bootstrap_units)
        )


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with logistic loss."""

    n_rounds: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    seed: int = SEED
    algorithm = BOOSTING

    def fit(self, splits: TrainValidSplit) -> FittedPipeline:
        estimator = GBTClassifier(
            maxIter=self.n_rounds,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            seed=self.seed,
        )
        return _fit_trees(estimator, splits, block_size=splits.train.n_rows)


Candidate = LogisticLearner | RandomForestLearner | GradientBoostingLearner

# Default candidates, in tie-breaking order.
CANDIDATES: tuple[Candidate, ...] = (
    LogisticLearner(),
    RandomForestLearner(),
    GradientBoostingLearner(),
)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in its own thread, so that one fit can use the cluster while another waits."""
    items = list(items)
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def validate_models(
    df: DataFrame, models: Mapping[str, Model], name_column: str
) -> DataFrame:
    """Compute each model's ``val_auc`` and ``val_f1`` on the same labeled rows.

    Models with the same bucketizer share one pass over the data, which scores each combination of
    bins once. All other models share one pass that scores every row.
    """
    models_by_bucketizer: dict[Bucketizer | None, dict[str, Model]] = (
        {} if models else {None: {}}
    )
    for name, model in models.items():
        models_by_bucketizer.setdefault(_get_bucketizer(model), {})[name] = model

    def score_group(
        bucketizer: Bucketizer | None, group_models: Mapping[str, Model]
    ) -> DataFrame:
        features = list(
            dict.fromkeys(
                name for model in group_models.values() for name in model.features
            )
        )
        weighted_df = (
            _collapse_by_bins(df, bucketizer, features)
            if bucketizer
            else df.withColumn(_ROW_COUNT_COLUMN, lit(1))
        )
        return score_models_long(weighted_df, group_models, name_column).select(
            name_column, LABEL, _ROW_COUNT_COLUMN, *SCORE_COLUMNS
        )

    scored_df = reduce(
        lambda left, right: left.union(right),
        (score_group(*group) for group in models_by_bucketizer.items()),
    )
    metrics_df = auc_and_f1(scored_df, [name_column], copies=_ROW_COUNT_COLUMN)
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(models)).cast("array<string>")).alias(name_column)
    )
    return names_df.join(metrics_df, name_column, "left").select(
        name_column,
        coalesce("n_rows", lit(0)).alias("n_valid"),
        col("auc").alias("val_auc"),
        coalesce("f1", lit(0.0)).alias("val_f1"),
    )


def _get_bucketizer(model: Model) -> Bucketizer | None:
    """Return the model's Bucketizer if its pipeline has the structure built by :func:`_fit_trees`, else None."""
    stages = model.pipeline.stages if isinstance(model, FittedPipeline) else []
    if (
        len(stages) != 3
        or not isinstance(stages[0], Bucketizer)
        or not stages[0].isSet("inputCols")
    ):
        return None
    bucketizer, assembler, _ = stages
    binned_cols = {name + BINNED_SUFFIX for name in bucketizer.getInputCols()}
    uses_only_bins = binned_cols <= set(assembler.getInputCols()) and len(
        set(model.features)
    ) == len(model.features)
    return bucketizer if uses_only_bins else None


def _collapse_by_bins(
    df: DataFrame, bucketizer: Bucketizer, features: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per combination of bins and label, with representative feature values and a row count."""
    input_cols = bucketizer.getInputCols()
    group_keys = [
        *bucketizer.getOutputCols(),
        *(name for name in features if name not in input_cols),
        LABEL,
    ]
    # Infinite values share the outermost bins with finite ones but get no score, so group them separately.
    binned_df = bucketizer.transform(df).withColumn(
        "_is_finite", all_finite(df, input_cols)
    )
    value_exprs = (
        when(col("_is_finite"), F.min(quoted(name))).alias(name) for name in input_cols
    )
    aggregated_df = binned_df.groupBy(*map(quoted, group_keys), "_is_finite").agg(
        *value_exprs, F.count("*").alias(_ROW_COUNT_COLUMN)
    )
    return aggregated_df.select(*map(quoted, features), LABEL, _ROW_COUNT_COLUMN)


def _build_assembler(input_cols: Sequence[str], output_col: str) -> VectorAssembler:
    # Training rows are always finite. Keep invalid rows so that scoring can return null for them.
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid="keep"
    )


def _compute_binned_counts(df: DataFrame, features: Sequence[str]) -> BinnedCounts:
    """Count rows per combination of bins and label. Only high-cardinality features are quantile-binned."""
    percentiles = [i / MAX_BINS for i in range(1, MAX_BINS)]
    distinct_counts = df.agg(
        *(approx_count_distinct(quoted(name)) for name in features)
    ).first()
    high_cardinality_cols = [
        name for name, count in zip(features, distinct_counts) if count > MAX_BINS
    ]
    stages, boundaries_by_feature = [], {}
    if high_cardinality_cols:
        # A quantile sketch costs far more than a scan, so compute it only for the features that need it.
        quantiles_df = df.agg(
            *(
                approx_percentile(quoted(name), percentiles, _QUANTILE_ACCURACY)
                for name in high_cardinality_cols
            )
        )
        boundaries_by_feature = dict(zip(high_cardinality_cols, quantiles_df.first()))
        bucketizer = Bucketizer(
            splitsArray=[
                to_bucket_splits(boundaries)
                for boundaries in boundaries_by_feature.values()
            ],
            inputCols=list(boundaries_by_feature),
            outputCols=[name + BINNED_SUFFIX for name in boundaries_by_feature],
            handleInvalid="keep",
        )
        stages = [bucketizer]
        df = bucketizer.transform(df)
    input_cols = [
        name + BINNED_SUFFIX if name in boundaries_by_feature else name
        for name in features
    ]
    # Strip the column metadata so that MLlib treats bins as ordered numbers rather than unordered categories.
    stripped_df = df.select(
        *(col(name).alias(name, metadata={}) for name in input_cols), LABEL
    )
    counts_df, stats = materialize_with_aggregates(
        stripped_df.groupBy(*input_cols, LABEL).count(), n=F.count("*")
    )
    return BinnedCounts(stages, input_cols, counts_df, stats["n"])


def _fit_trees(
    estimator: Estimator, splits: TrainValidSplit, block_size: int
) -> FittedPipeline:
    """Fit on the binned counts, dividing each into equally weighted blocks of at most ``block_size`` rows."""
    binned = splits.cells()
    n_blocks = ceil(col("count") / block_size)
    blocks_df = binned.counts.withColumns(
        {
            "weight": col("count") / n_blocks,
            "block": explode(sequence(lit(1), n_blocks)),
        }
    )
    n_rows = max(binned.n_cells, splits.train.n_rows // block_size)
    n_tasks = min(math.ceil(n_rows / _ROWS_PER_TREE_TASK), _MAX_TREE_TASKS)
    # Deterministic partitioning and ordering keep seeded sampling reproducible, even after a task retry.
    block_keys = [*binned.inputs, LABEL, "block"]
    partitioned_df = blocks_df.repartition(n_tasks, *block_keys).sortWithinPartitions(
        *block_keys
    )

    assembler = _build_assembler(binned.inputs, "features")
    train_df = materialize(
        assembler.transform(partitioned_df).select("features", LABEL, "weight")
    )
    tree_model = estimator.setParams(weightCol="weight", maxBins=MAX_BINS).fit(train_df)
    return _build_fitted_pipeline([*binned.stages, assembler, tree_model])


def _build_fitted_pipeline(stages: Sequence[Transformer]) -> FittedPipeline:
    """Combine the fitted stages into one model and drop the classifier's training summary.

    The summary references the training data and the session, and would be serialized with every
    scoring task. That fails once the session has used an ``Observation``. PySpark has no setter for
    the summary, so it is cleared on the JVM object.
    """
    classifier = stages[-1]
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return FittedPipeline(PipelineModel(list(stages)))
