"""Tests for loading and scoring with published models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ballast.functions.trees import build_tree
from ballast.operators.models import (
    LinearModel,
    format_probability_vector,
    score_models_long,
    score_with_named,
)
from ballast.passengers import FEATURES
from ballast.sources import model_store
from ballast.sources.model_store import ModelNotFoundError, ModelStore
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal, table

LEAF = (-1, 0.0, -1, -1)


@pytest.fixture
def store(spark, tmp_path):
    """Build a store whose forest and GBT models share two trees: a split on ``x / 2 <= 1`` and a single leaf."""
    models = [("forest", "RandomForest"), ("boosted", "GBT"), ("bare", "GBT")]
    write_table(
        tmp_path, "saved_models", [(*model, [2.0], 0.0, []) for model in models]
    )
    nodes = [
        (0, 0, 0, 1.0, 9, 4, 0.0, 1.0),
        (0, 9, *LEAF, 0.25, 1.0),
        (0, 4, *LEAF, 1.0, 1.0),
        (1, 0, *LEAF, 0.75, 0.1),
    ]
    write_table(
        tmp_path,
        "tree_nodes",
        [(name, *node) for name in ("forest", "boosted") for node in nodes],
    )
    return ModelStore(spark, ["x"], str(tmp_path))


def make_x_df(spark, *values):
    return table(spark, "x DOUBLE", [(value,) for value in values])


def test_forest_averages_trees_and_predicts_zero_at_threshold(spark, store):
    scored_df = store.load("forest").score(make_x_df(spark, 2.0, 2.5, math.inf, None))
    assert_rows_equal(
        scored_df,
        [
            (2.0, 1.0, 0.5, 0),
            (2.5, 1.75, 0.875, 1),
            (math.inf, *[None] * 3),
            (None,) * 4,
        ],
    )


def test_gbt_applies_tree_weights_and_reports_margins_by_round(spark, store):
    model = store.load("boosted")
    assert_rows_equal(
        model.score(make_x_df(spark, 2.0)), [(2.0, 0.325, 1 / (1 + math.exp(-0.65)), 1)]
    )
    assert_rows_equal(
        model.margins_by_round(make_x_df(spark, math.nan, 2.0)),
        [(2.0, 1, 0.5), (2.0, 2, 0.65)],
    )


def test_linear_model_ignores_constant_feature_and_handles_extreme_values(spark):
    model = LinearModel(["x", "c"], [2.0, 0.0], -1.0, [1.0, 5.0])
    df = make_x_df(spark, 2.0, 1e300, -1e300).withColumn("c", lit(7))
    assert_rows_equal(
        model.score(df).select("probability", "prediction"),
        [(0.5, 0), (1.0, 1), (0.0, 0)],
    )


def test_scoring_with_multiple_models(spark, store):
    models = store.find(["forest", "boosted", "absent", None])
    all_scores_df = score_models_long(make_x_df(spark, 2.0), models, "model").select(
        "model", "raw_score"
    )
    assert_rows_equal(all_scores_df, [("forest", 1.0), ("boosted", 0.325)])
    assert score_models_long(make_x_df(spark, 2.0), {}, "model").isEmpty()

    input_df = table(
        spark,
        "x DOUBLE, model STRING",
        [(2.0, name) for name in ("forest", "boosted", "absent", None)],
    )
    routed_scores_df = score_with_named(input_df, models, "model").select(
        "model", "raw_score"
    )
    assert_rows_equal(
        routed_scores_df,
        [("forest", 1.0), ("boosted", 0.325), ("absent", None), (None, None)],
    )


@pytest.mark.parametrize("name", ["absent", "bare"])
def test_load_raises_if_model_is_missing_or_has_no_trees(store, name):
    with pytest.raises(ModelNotFoundError, match=name):
        store.load(name)


def test_load_rejects_feature_count_mismatch(spark, store):
    with pytest.raises(ValueError, match="has 1 features, not 9"):
        ModelStore(spark, FEATURES, store.published_dir).load("forest")


def test_load_enforces_tree_node_limit(store, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_TREE_NODES", 3)
    with pytest.raises(ValueError, match="more than 3 nodes"):
        store.load("forest")


@pytest.mark.parametrize(("left_no", "complaint"), [(5, "lacks"), (0, "twice")])
def test_rejects_malformed_trees(left_no, complaint):
    columns = {
        "tree_no": [0, 0],
        "node_no": [0, 1],
        "feature_no": [0, -1],
        "left_no": [left_no, -1],
        "right_no": [1, -1],
    }
    with pytest.raises(ValueError, match=complaint):
        build_tree({name: np.array(values) for name, values in columns.items()})


def test_formatted_probability_vector_includes_both_classes(spark):
    formatted_df = make_x_df(spark, 0.25, 1e-5, None).select(
        format_probability_vector(col("x"))
    )
    assert_rows_equal(formatted_df, [("[0.75,0.25]",), ("[0.99999,1.0E-5]",), (None,)])
