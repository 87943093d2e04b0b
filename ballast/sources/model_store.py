"""Load saved models by the ``model_dir`` recorded in their training run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import or_

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, xxhash64

from ballast.functions.trees import Tree, build_tree
from ballast.operators.models import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    LinearModel,
    Model,
    TreeModel,
    load_model,
    score_with_named,
)
from ballast.sources import files
from ballast.sources.tables import read_table
from ballast.sources.workspace import make_unique_path

# Every scoring task keeps its models in memory, so limit how much is loaded at once.
MODELS_AT_ONCE = 50
MAX_MODELS = 1_000
MAX_TREE_NODES = 5_000_000


class ModelNotFoundError(LookupError):
    """Raised when a required model does not exist."""


@dataclass(frozen=True)
class ModelStore:
    """Loads models saved in directories or published as parameters in tables.

    Published models are stored in the ``saved_models`` and ``tree_nodes`` tables of ``published_dir``
    and refer to ``features`` by position.
    """

    spark: SparkSession
    features: Sequence[str] = ()
    published_dir: str | None = None

    def load(self, model_dir: str) -> Model:
        """Load a model, raising :class:`ModelNotFoundError` if it does not exist."""
        models = self.find([model_dir])
        if not models:
            raise ModelNotFoundError(f"there is no saved model {model_dir!r}")
        return models[model_dir]

    def find(self, model_dirs: Iterable[str | None]) -> dict[str, Model]:
        """Load the given models, skipping missing ones and paths with an unsupported file system scheme."""
        requested_dirs = sorted(set(filter(None, model_dirs)))
        models = self.published(requested_dirs) if requested_dirs else {}
        for model_dir in requested_dirs:
            if model_dir in models or not files.has_supported_scheme(
                self.spark, model_dir
            ):
                continue
            if model := load_model(self.spark, model_dir, self.features):
                models[model_dir] = model
        return models

    def score_with_named(self, df: DataFrame) -> DataFrame:
        """Score each row with the model in its ``model_dir``; scores are null if the model is missing.

        Rows are written partitioned by model, so each model processes only its own rows.
        Only referenced models are loaded, in batches of bounded size.
        """
        staging_dir = make_unique_path(self.spark, "by-model")
        keyed_df = df.withColumn("model_key", xxhash64("model_dir")).hint(
            "rebalance", "model_key"
        )
        keyed_df.write.parquet(f"{staging_dir}/rows", partitionBy="model_key")
        refs_df = (
            self.spark.read.schema(keyed_df.schema)
            .parquet(f"{staging_dir}/rows")
            .select("model_key", "model_dir")
        )

        def read_partitions(refs: Sequence[Row]) -> DataFrame:
            paths = {f"{staging_dir}/rows/model_key={ref.model_key}" for ref in refs}
            matches_model = reduce(
                or_, (col("model_dir").eqNullSafe(ref.model_dir) for ref in refs)
            )
            return (
                self.spark.read.schema(df.schema).parquet(*paths).filter(matches_model)
            )

        refs = refs_df.distinct().toLocalIterator()
        while batch := list(islice(refs, MODELS_AT_ONCE)):
            models = self.find(ref.model_dir for ref in batch)
            scored_dfs = [
                models[ref.model_dir].score(read_partitions([ref]))
                for ref in batch
                if ref.model_dir in models
            ]
            if missing_refs := [ref for ref in batch if ref.model_dir not in models]:
                scored_dfs.append(
                    score_with_named(read_partitions(missing_refs), {}, "model_dir")
                )
            reduce(DataFrame.unionByName, scored_dfs).write.parquet(
                f"{staging_dir}/scored", mode="append"
            )
        unscored_df = score_with_named(df, {}, "model_dir")
        if not files.exists(self.spark, f"{staging_dir}/scored"):
            return unscored_df.limit(0)
        return self.spark.read.schema(unscored_df.schema).parquet(
            f"{staging_dir}/scored"
        )

    def published(self, model_dirs: Sequence[str] | None = None) -> dict[str, Model]:
        """Load the published models, optionally filtered to ``model_dirs``."""
        if self.published_dir is None:
            return {}
        models_df = read_table(self.spark, self.published_dir, "saved_models")
        if model_dirs is not None:
            models_df = models_df.filter(col("model_dir").isin(list(model_dirs)))
        model_rows = sorted(_collect_with_limit(models_df))
        trees = self._trees([row for row in model_rows if row.algorithm != LOGISTIC])
        return {
            row.model_dir: self._model(row, trees.get(row.model_dir))
            for row in model_rows
        }

    def _model(self, model_row: Row, trees: Sequence[Tree] | None) -> Model:
        if len(model_row.feature_std) != len(self.features):
            raise ValueError(
                f"model {model_row.model_dir!r} has {len(model_row.feature_std)} features, "
                f"not {len(self.features)}"
            )
        if model_row.algorithm == LOGISTIC:
            return LinearModel(
                self.features,
                model_row.feature_std,
                model_row.intercept,
                model_row.coefficients,
            )
        if model_row.algorithm not in (FOREST, BOOSTING):
            raise ValueError(
                f"model {model_row.model_dir!r} has unknown algorithm {model_row.algorithm!r}"
            )
        if not trees:
            raise ModelNotFoundError(f"model {model_row.model_dir!r} has no trees")
        if max(tree.feature.max() for tree in trees) >= len(self.features):
            raise ValueError(
                f"model {model_row.model_dir!r} splits on a feature that it lacks"
            )
        return TreeModel(
            model_row.algorithm, self.features, model_row.feature_std, trees
        )

    def _trees(self, model_rows: Sequence[Row]) -> dict[str, list[Tree]]:
        if not model_rows:
            return {}
        nodes_df = read_table(self.spark, self.published_dir, "tree_nodes")
        requested_nodes_df = nodes_df.filter(
            col("model_dir").isin([row.model_dir for row in model_rows])
        )
        nodes = requested_nodes_df.limit(MAX_TREE_NODES + 1).toArrow()
        if nodes.num_rows > MAX_TREE_NODES:
            raise ValueError(
                f"the models have more than {MAX_TREE_NODES:,} nodes; load fewer at once"
            )
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])

        trees = {}
        for model_row in model_rows:
            model_nodes = nodes.filter(
                pc.field("model_dir") == model_row.model_dir
            ).drop_columns("model_dir")
            columns = {
                name: model_nodes[name].to_numpy() for name in model_nodes.column_names
            }
            is_boosted = model_row.algorithm == BOOSTING
            columns["weight"] = (
                columns["tree_weight"] if is_boosted else np.ones(model_nodes.num_rows)
            )
            _, starts, sizes = np.unique(
                columns["tree_no"], return_index=True, return_counts=True
            )
            trees[model_row.model_dir] = [
                build_tree(
                    {
                        name: values[start : start + size]
                        for name, values in columns.items()
                    }
                )
                for start, size in zip(starts, sizes)
            ]
        return trees


def _collect_with_limit(models: DataFrame) -> list[Row]:
    rows = models.take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS:,} models are needed; load fewer at once"
        )
    return rows
