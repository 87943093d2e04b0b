from __future__ import annotations

import math

import pytest

from ballast.operators.columns import normalize_column_names, rename_label_column
from ballast.operators.distributions import medians
from ballast.operators.features import (
    CategoryEncoder,
    Imputer,
    Indicator,
    Recipe,
    Sum,
    featurize,
)
from ballast.operators.scaling import feature_stddevs, scale
from ballast.passengers import FEATURES, FEATURE_SPEC
from ballast.plans.preprocess import learn_fill_values, load_spec_with_fill_values
from tests.support import assert_rows_equal, table

RAW_SCHEMA = "pclass INT, sex STRING, age DOUBLE, sibsp INT, parch INT, fare DOUBLE, embarked STRING"
CASES = {
    (2, "male", 40.0, 1, 2, 30.5, "C"): (2, 1, 40.0, 1, 2, 30.5, 1, 4, 0),
    (1, "female", 19.0, 0, 0, 80.0, "Q"): (1, 0, 19.0, 0, 0, 80.0, 2, 1, 1),
    (None, None, None, None, None, None, None): (3, 0, 28.0, 0, 0, 14.0, 0, 1, 1),
    (3, "Male", 0.5, 0, 1, 9.0, "c"): (3, 0, 0.5, 0, 1, 9.0, 0, 2, 0),
    (3, "male", math.nan, None, 2, math.nan, "X"): (3, 1, 28.0, 0, 2, 14.0, 0, 3, 0),
    (1, "male", 0.0, -1, 1, 0.0, "S"): (1, 1, 0.0, -1, 1, 0.0, 0, 1, 1),
    (0, "", math.inf, 2**31 - 1, 1, -5.0, " C"): (
        0,
        0,
        math.inf,
        2**31 - 1,
        1,
        -5.0,
        0,
        2**31 + 1,
        0,
    ),
}


def test_featurize_applies_passenger_feature_spec(spark):
    features_df = featurize(table(spark, RAW_SCHEMA, CASES), FEATURE_SPEC)
    assert features_df.columns == list(FEATURES)
    assert_rows_equal(features_df, CASES.values())


def test_feature_spec_as_pipeline_stage_produces_same_features(spark):
    assert_rows_equal(
        FEATURE_SPEC.as_stage().transform(table(spark, RAW_SCHEMA, CASES)),
        CASES.values(),
    )


def test_keeps_optional_id_and_passthrough_columns_and_drops_others(spark):
    df = table(
        spark, f"ticket STRING, survived INT, passenger_id BIGINT, {RAW_SCHEMA}", []
    )
    assert featurize(df, FEATURE_SPEC).columns == ["passenger_id", *FEATURES]
    assert featurize(df, FEATURE_SPEC, ["absent", "survived"]).columns == [
        "passenger_id",
        *FEATURES,
        "survived",
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks these columns: age, embarked$"):
        featurize(table(spark, RAW_SCHEMA, []).drop("age", "embarked"), FEATURE_SPEC)


def test_handles_special_characters_in_column_names_and_categories(spark):
    category = "it's \\ ${x}"
    spec = Recipe(
        inputs=(
            CategoryEncoder("code", {category: 5}, default=9, source="a.b"),
            Imputer("n`", -2, "int", source="x y"),
        ),
        derived=(
            Sum("total", ("code", "n`"), constant=-1),
            Indicator("is_two", of="total", equals=2),
        ),
    )
    df = table(
        spark, "`a.b` STRING, `x y` DOUBLE", [(category, math.nan), ("other", 4.0)]
    )
    assert_rows_equal(featurize(df, spec), [(5, -2, 2, 1), (9, 4, 12, 0)])


def test_detects_inconsistent_encoded_features(spark):
    schema = "sex INT, sibsp INT, parch INT, family_size INT, is_alone INT"
    df = table(spark, schema, [(1, 1, 0, 2, 0), (2, 1, 0, 1, 0), (0, 0, 0, 5, 0)])
    checks = map(FEATURE_SPEC.contradicted_by, ("sex", "family_size", "is_alone"))
    expected = [(False, False, False), (True, True, False), (False, True, True)]
    assert_rows_equal(df.select(*checks), expected)


def test_column_matching_ignores_case_and_underscores(spark):
    df = table(spark, "PassengerId INT, SibSp INT, Other INT", [])
    assert normalize_column_names(df, ["passenger_id", "sibsp", "age"]).columns == [
        "passenger_id",
        "sibsp",
        "Other",
    ]


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("x INT", "no label column"),
        ("survived INT, Label INT", "ambiguous"),
        ("survived INT, Sur_vived INT", "ambiguous"),
    ],
)
def test_rejects_missing_or_ambiguous_label_column(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        rename_label_column(table(spark, schema, []), "survived")


def test_accepts_label_column_named_label(spark):
    assert rename_label_column(
        table(spark, "x INT, Label INT", []), "label"
    ).columns == ["x", "label"]


def test_medians_with_odd_counts_even_counts_and_ties(spark):
    rows = [
        (1.0, 1.0, 1.0, None),
        (2.0, 2.0, 1.0, None),
        (9.0, 4.0, 1.0, None),
        (math.nan, 9.0, 7.0, None),
    ]
    medians_df = medians(
        table(spark, "odd DOUBLE, even DOUBLE, tied DOUBLE, none DOUBLE", rows),
        "odd even tied none".split(),
    )
    assert_rows_equal(medians_df, [("odd", 2.0), ("even", 3.0), ("tied", 1.0)])


def test_saved_fill_values_are_applied_at_scoring_time(spark, tmp_path):
    train_df = table(spark, "age DOUBLE, fare DOUBLE", [(10.0, None), (21.0, math.nan)])
    learn_fill_values(train_df, ["age", "fare"], str(tmp_path / "fills.json"))
    spec = load_spec_with_fill_values(spark, str(tmp_path / "fills.json"))
    assert_rows_equal(
        featurize(table(spark, RAW_SCHEMA, [(None,) * 7]), spec).select("age", "fare"),
        [(15.5, 14.0)],
    )


def test_constant_feature_scales_to_zero_regardless_of_partitioning(spark):
    df = table(
        spark, "constant DOUBLE, x DOUBLE", [(0.1, 2.0 * (i % 2)) for i in range(50)]
    ).repartition(7)
    feature_std = df.agg(feature_stddevs(["constant", "x"])).first()[0]
    assert feature_std == [0.0, pytest.approx(math.sqrt(50 / 49))]
    assert_rows_equal(
        scale(df, ["constant", "x"], feature_std).distinct(),
        [(0.0, 0.0), (0.0, 2 / feature_std[1])],
    )
