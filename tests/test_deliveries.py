"""Tests for ingesting delivered files. All file contents are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql.functions import col

from ballast.operators.deliveries import parse_lines
from ballast.passengers import DELIVERY_SCHEMA, LABEL, FEATURE_SPEC
from ballast.operators.features import featurize
from ballast.plans import ingest
from ballast.queries.sql import load_sql
from ballast.sources.model_store import ModelStore
from ballast.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, table, utc

HEADER = "Name,Pclass,Sex,Age,SibSp,Parch,Fare,Embarked"


def make_manifest_files_df(spark, *contents):
    return table(
        spark,
        SCHEMAS["manifest_files"],
        [(i, utc(2025, 1, 1), content) for i, content in enumerate(contents)],
    )


def test_parse_lines_assigns_first_matching_status(spark):
    status_by_line = {
        'A,1,male,"",0,0,7.5,S': "ok",
        '"A,1,male,3,0,0,7.5,S': "bad_shape",
        'A"B,1,male,3,0,0,7.5,S': "bad_shape",
        "A,x,male,3,0,0,7.5": "bad_shape",
        "A,1.0,male,3,0,0,7.5,S": "bad_value",
        "A,1,male,inf,0,0,7.5,S": "bad_value",
        HEADER: "bad_value",
    }
    files_df = make_manifest_files_df(
        spark, "\r\n".join([HEADER, "", *status_by_line]), f"{HEADER.lower()}\nA,1"
    )
    expected = [
        (0, line_no, status)
        for line_no, status in enumerate(status_by_line.values(), start=3)
    ]
    lines_df = parse_lines(files_df, DELIVERY_SCHEMA).select(
        "file_id", "line_no", "status"
    )
    assert_rows_equal(lines_df, [*expected, (1, 2, "bad_header")])


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices('a, "\\é😀\t', k=rng.randrange(7))) for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [HEADER.split(","), *([name, 1, "", "", 0, 0, 1, "S"] for name in names)]
    )
    lines_df = parse_lines(
        make_manifest_files_df(spark, buffer.getvalue()), DELIVERY_SCHEMA
    ).select("line_no", "full_name")
    assert_rows_equal(
        lines_df,
        [(line_no, name or None) for line_no, name in enumerate(names, start=2)],
    )


def test_casts_valid_lines_and_quarantines_invalid_lines_with_raw_text(spark, tmp_path):
    ingest.scan_deliveries(
        make_manifest_files_df(spark, f"{HEADER}\nA,1,male,3,0,0,7.5,S\nbroken"),
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "status=ok")).select("fare", "line"),
        [(7.5, None)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "status=bad_shape")).select("line"),
        [("broken",)],
    )


def test_incremental_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "manifest_files")
    feature_table = ingest.feature_table(spark, str(tmp_path / "table"))
    feature_table.start_with(
        featurize(
            read_table(spark, awkward_dir, "passengers_train"), FEATURE_SPEC, [LABEL]
        )
    )
    is_recent = col("delivered_at") > utc(2025, 3, 8)
    for batch_index, batch_filter in enumerate([is_recent, ~is_recent, ~is_recent]):
        ingest.upsert_deliveries(
            files_df.filter(batch_filter),
            feature_table,
            str(tmp_path / f"lines{batch_index}"),
        )
        if batch_index == 0:
            feature_table.compact()

    expected = collect_sorted_rows(
        run_sql(awkward_dir, load_sql("feature_table_upsert"))[1]
    )
    assert_rows_equal(feature_table.read().drop("delivered_at", "line_no"), expected)
    missing_id_df = spark.read.parquet(*map(str, tmp_path.glob("lines*/status=no_id")))
    assert all(
        line.startswith(",") or line.startswith("Q,")
        for (line,) in collect_sorted_rows(missing_id_df.select("line"))
    )


def test_evaluation_exports_all_predictions_and_per_file_metrics(
    spark, awkward_dir, tmp_path
):
    model = ModelStore(spark, FEATURE_SPEC.features, awkward_dir).load("logreg_b")
    files_df = make_manifest_files_df(
        spark, f"{HEADER}\n" + "A,1,male,3,0,0,7.5,S\n" * 2 + "broken"
    )
    ingest.evaluate_deliveries(
        files_df, model, str(tmp_path / "predictions"), str(tmp_path / "metrics")
    )
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert_rows_equal(
        predictions_df.select("file_id", "line_no", "passenger_id"),
        [(0, 2, None), (0, 3, None)],
    )
    assert_rows_equal(spark.read.json(str(tmp_path / "metrics")), [(0, False, 2)])
