"""Every query that has a SQL statement returns exactly what the statement does."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from ballast import queries
from ballast.queries import drift, jobs, metrics, preparation, scoring, streams
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    non_default_session_settings,
    lowered_size_checks,
)

_SQL_QUERY_NAMES = {
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
}
QUERIES = [
    pytest.param(query, id=query.__name__)
    for query in queries.all_queries().values()
    if query.__name__ in _SQL_QUERY_NAMES
]


def compare_all(
    request: pytest.FixtureRequest, data_dir: str
) -> dict[Callable, Future]:
    """Compare the queries of a class's selected tests, several at a time: each mostly waits for Spark."""
    spark = request.getfixturevalue("spark")
    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.cls is request.cls
    ]

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected}


@pytest.fixture(scope="class")
def ordinary(request, small_dir):
    return compare_all(request, small_dir)


@pytest.fixture(scope="class")
def awkward(request, spark, awkward_dir):
    with lowered_size_checks(), non_default_session_settings(spark):
        return compare_all(request, awkward_dir)


@pytest.mark.parametrize("query", QUERIES)
class TestOnOrdinaryTables:
    def test_rows_and_types_match(self, ordinary, query):
        ordinary[query].result()


@pytest.mark.parametrize("query", QUERIES)
class TestOnAwkwardTablesAsIfTheyWereLarge:
    def test_rows_and_types_match(self, awkward, query):
        awkward[query].result()


@pytest.mark.parametrize(
    ("empty_table", "query"),
    [
        ("passengers_train", drift.drift_job),
        ("passengers_train", drift.drift_raw_histograms),
        ("passengers_train", drift.drift_by_caller),
        ("passengers_train", drift.drift_from_stored_statistics),
        ("passengers_train", drift.prediction_drift_daily),
        ("passengers_train", streams.stream_drift_daily),
        ("passengers_train", preparation.fill_from_medians),
        ("passengers_train", preparation.standard_scale),
        ("passengers_train", jobs.evaluate_job_labeled),
        ("passengers_train", scoring.boosting_round_metrics),
        ("passengers_train", scoring.rescore_saved_models),
        ("passengers_test", drift.drift_job),
        ("passengers_test", jobs.preprocess_job),
        ("passengers_test", preparation.default_fill_report),
        ("holdout_scores", metrics.compare_candidates),
        ("model_versions", scoring.rescore_saved_models),
        ("score_requests", streams.stream_serving_stats),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_with_an_empty_table(spark, tmp_path, empty_table, query):
    write_edge_case_tables(tmp_path, empty=[empty_table])
    assert_matches_sql(query(spark, str(tmp_path)), str(tmp_path), query.__name__)
