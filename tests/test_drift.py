from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from ballast.operators import drift, running
from ballast.plans.drift import detect_drift
from ballast.queries.drift import drift_ks_approx
from ballast.queries.sql import load_sql
from ballast.sources.tables import read_table
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, table


def values(spark, numbers):
    return table(spark, "x DOUBLE", [(float(number),) for number in numbers])


def test_identical_inputs_have_no_drift(spark, awkward_dir):
    passengers_df = read_table(spark, awkward_dir, "passengers_train")
    drift_df = detect_drift(passengers_df, passengers_df).select("psi", "ks", "drifted")
    assert set(collect_sorted_rows(drift_df)) == {(0.0, 0.0, False)}


def test_disjoint_ranges_have_maximum_drift(spark):
    row = drift.compare_features(
        values(spark, range(10)), values(spark, [50, 60]), ["x"], ["x"]
    ).first()
    empty_bin_psi = (1e-6 - 0.1) * math.log(1e-5)
    full_bin_psi = 0.9 * math.log(10)
    assert (row.ks, row.psi, row.drifted) == (
        1.0,
        pytest.approx(9 * empty_bin_psi + full_bin_psi),
        True,
    )


def test_drift_threshold_is_configurable(spark):
    baseline_df = values(spark, [0, 1])
    current_df = values(spark, [0, 0, 1])
    for threshold, drifted in ((0.1, True), (0.2, False)):
        assert (
            drift.compare_features(baseline_df, current_df, ["x"], [], threshold)
            .first()
            .drifted
            is drifted
        )


def test_psi_from_baseline_profile_matches_direct_comparison(spark):
    baseline_df = values(spark, [0] * 40 + list(range(50)) + [99] * 20)
    groups = {
        "same": baseline_df,
        "other": values(spark, [-5, 0, 3, 3.5, 99, 100, 100]),
    }
    same_df, other_df = (
        groups[name].withColumn("g", lit(name)) for name in ("same", "other")
    )
    current_df = same_df.unionByName(other_df)
    for continuous_cols in (["x"], []):
        profile = drift.build_baseline_profile(baseline_df, ["x"], continuous_cols)
        counts_df = drift.bin_counts(
            current_df,
            ["x"],
            drift.get_profile_bin_edges(profile, continuous_cols),
            ["g"],
        )
        psi_by_group = dict(
            drift.psi_against_profile(counts_df, profile, ["g"])
            .select("g", "psi")
            .collect()
        )
        direct_psi = (
            drift.compare_features(baseline_df, groups["other"], ["x"], continuous_cols)
            .first()
            .psi
        )
        assert psi_by_group == {"same": 0.0, "other": pytest.approx(direct_psi)}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_weekly_ks_matches_exact_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx_df = drift_ks_approx(spark, data_dir)
    assert_rows_equal(
        approx_df.drop("drifted"),
        collect_sorted_rows(run_sql(data_dir, load_sql("weekly_ks"))[1]),
        tolerance=0.003,
    )
    assert all(
        drifted == (ks > 0.1) for *_, ks, drifted in collect_sorted_rows(approx_df)
    )


def test_approx_ks_is_null_for_empty_baseline(spark):
    current_df = values(spark, [1]).withColumn("g", lit(1))
    assert_rows_equal(
        drift.approx_ks_by_group(values(spark, []), current_df, ["x"], ["g"]),
        [(1, "x", 1, None, None)],
    )


def brute_force_ks(baseline, current):
    """Compute the two-sample KS statistic by comparing the empirical CDFs at every observed value."""
    cdf_pairs = (
        [
            sum(value <= x for value in sample) / len(sample)
            for sample in (baseline, current)
        ]
        for x in baseline + current
    )
    return max(abs(p - q) for p, q in cdf_pairs)


@pytest.mark.parametrize(
    ("rows_per_slice", "max_groups", "max_values"),
    [(1000, 9, 1000), (20, 9, 10), (20, 0, 0)],
    ids=[
        "all ranks broadcast",
        "sliced groups and one feature shuffled",
        "nothing broadcast",
    ],
)
def test_ks_by_group_is_exact_for_every_execution_strategy(
    spark, monkeypatch, rows_per_slice, max_groups, max_values
):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(running, "MAX_BROADCAST_GROUPS", max_groups)
    monkeypatch.setattr(drift, "MAX_BROADCAST_VALUES", max_values)
    baseline_rows = [*((i / 2, i % 3) for i in range(30)), (None, None), (math.nan, 1)]
    groups = {
        None: [(i / 3, i % 2) for i in range(40)],
        1: [(2.0, 7)] * 15,
        2: [(-0.0, 0), (0.0, 0), (math.inf, None), (-math.inf, 2)],
        3: [(None, 1), (math.nan, 1)],
        4: [(None, None)],
        5: [(3.0, 1), (3.0, 1), (9.25, 0)],
    }
    expected = []
    for group, rows in groups.items():
        for i, feature in enumerate("xy"):
            baseline, current = (
                [r[i] for r in sample if r[i] is not None and r[i] == r[i]]
                for sample in (baseline_rows, rows)
            )
            if current:
                expected.append(
                    (
                        group,
                        feature,
                        len(current),
                        brute_force_ks(baseline, current),
                        brute_force_ks(baseline, current) > 0.1,
                    )
                )
    current_df = table(
        spark,
        "g INT, x DOUBLE, y INT",
        [(group, *row) for group, rows in groups.items() for row in rows],
    )
    assert_rows_equal(
        drift.ks_by_group(
            table(spark, "x DOUBLE, y INT", baseline_rows),
            current_df,
            ["x", "y"],
            ["g"],
        ),
        expected,
    )


def test_ks_by_group_handles_empty_input_or_no_grouping_keys(spark):
    non_empty_df, empty_df = (
        values(spark, numbers).withColumn("g", lit(None).cast("int"))
        for numbers in ([1, 2], [])
    )
    assert_rows_equal(
        drift.ks_by_group(empty_df, non_empty_df, ["x"], ["g"]),
        [(None, "x", 2, None, None)],
    )
    assert_rows_equal(drift.ks_by_group(non_empty_df, empty_df, ["x"], ["g"]), [])
    assert_rows_equal(
        drift.ks_by_group(values(spark, [1]), non_empty_df, ["x"], []),
        [("x", 2, 0.5, True)],
    )


def test_split_by_group_size_isolates_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 100)
    df = spark.range(1000).selectExpr("IF(id < 200, NULL, id % 100) AS g")
    small_groups_df, large_groups_df = running.split_by_group_size(df, ["g"], fan_out=2)
    assert_rows_equal(large_groups_df, [(None,)] * 200)
    assert (small_groups_df.count(), small_groups_df.rdd.getNumPartitions()) == (
        800,
        20,
    )
