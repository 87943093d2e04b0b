"""Validate the JSON bodies of scoring requests, score them and join them with outcomes.

A request log has ``request_id``, ``received_at``, ``caller_id`` and ``body``. Rows with the same
``request_id`` are duplicates of one request.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    split,
    when,
)

from ballast.functions import json_text
from ballast.functions.sql_text import literal, quoted
from ballast.operators.models import Model, score_models_wide
from ballast.operators.records import Field, project_with_pushdown_barrier

BAD_BODY = "body"


def validate_requests(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``accepted``, ``errors`` and one typed column per field, which is null for rejected requests.

    The body must be a single standard JSON object containing every field. A value may be a number,
    a quoted number or a boolean. It must be finite, and integral for an int field. There are no range
    checks. ``errors`` lists the names of the invalid fields, or is ``body`` if the body is malformed.
    """
    temp_cols = {field.column: f"_value_{i}" for i, field in enumerate(fields)}
    typed_df = _parse_numeric_fields(
        requests, [field.name for field in fields]
    ).withColumns(
        {
            temp_cols[f.column]: expr(
                json_text.narrow_number_sql(f"_numbers.{quoted(f.name)}", f.dtype)
            )
            for f in fields
        }
    )
    field_errors = ", ".join(
        f"IF({temp_cols[f.column]} IS NULL, {literal(f.name)}, NULL)" for f in fields
    )
    errors = f"IF(_numbers IS NULL, '{BAD_BODY}', concat_ws(',', {field_errors}))"
    return project_with_pushdown_barrier(
        typed_df, requests.columns, {"errors": errors, **temp_cols}
    ).selectExpr(
        *map(quoted, requests.columns),
        "errors = '' AS accepted",
        "errors",
        *(
            f"IF(errors = '', {quoted(name)}, NULL) AS {quoted(name)}"
            for name in temp_cols
        ),
    )


def get_accepted_requests(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the deduplicated accepted requests, with typed columns in place of the body."""
    accepted_df = validate_requests(requests, fields).filter("accepted")
    return deduplicate_by_key(
        accepted_df.drop("body", "accepted", "errors"), ["request_id"]
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with equal keys are duplicates.

    Streaming state is kept indefinitely, so duplicates are dropped however late they arrive.
    Spark deduplicates before the shuffle only in batch queries. For streams, each Arrow batch is
    deduplicated first, so that a repeatedly resent record does not skew a single task.
    """
    if not df.isStreaming:
        return df.dropDuplicates(list(keys))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def score_requests(
    validated_df: DataFrame, model: Model, class_names: Sequence[str]
) -> DataFrame:
    """Score requests on their submitted values and add ``prediction_label``. Rejected requests get nulls."""
    class_name = get(lit(list(class_names)), col("prediction"))
    return model.score(validated_df).withColumn("prediction_label", class_name)


def error_report(validated_df: DataFrame) -> DataFrame:
    """Report failure count, failure rate and first and last occurrence per caller and invalid field or body."""
    counts_df = (
        validated_df.select("request_id", "caller_id", "received_at", "errors")
        .distinct()
        .groupBy("caller_id", "errors")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    # Window partitions stay small regardless of request volume: one row per combination of invalid fields.
    totals_df = counts_df.withColumn(
        "n_requests", F.sum("n").over(Window.partitionBy("caller_id"))
    )
    errors_df = totals_df.filter("errors != ''").withColumn(
        "problem", explode(split("errors", ","))
    )
    return errors_df.groupBy("caller_id", "problem").agg(
        F.sum("n").alias("n_failed"),
        F.max("n_requests").alias("n_requests"),
        (F.sum("n") / F.max("n_requests")).alias("failed_share"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def consistency_report(
    accepted_df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Count, per caller, the accepted requests that fail each named check and those that fail any."""
    return accepted_df.groupBy("caller_id").agg(
        count("*").alias("n_accepted"),
        *(count_if(is_violation).alias(name) for name, is_violation in checks.items()),
        count_if(greatest(lit(False), *checks.values())).alias("n_inconsistent"),
    )


def filter_valid_outcomes(outcomes: DataFrame, label: str) -> DataFrame:
    """Keep the outcomes whose label is 0 or 1."""
    return outcomes.filter(col(label).isin(0, 1)).select(
        "request_id", label, "reported_at"
    )


def get_latest_outcomes(outcomes: DataFrame, label: str) -> DataFrame:
    """Return the latest valid outcome for each request, breaking ties in favor of label 1."""
    # Taking the latest timestamp per label, instead of one max over a struct, keeps this a hash
    # aggregation with no sort.
    latest_per_label = (
        F.max(when(col(label) == value, col("reported_at"))).alias(f"last_{value}")
        for value in (0, 1)
    )
    return (
        filter_valid_outcomes(outcomes, label)
        .groupBy("request_id")
        .agg(*latest_per_label)
        .selectExpr(
            "request_id",
            f"IF(last_1 IS NULL OR last_0 > last_1, 0, 1) AS {quoted(label)}",
            "greatest(last_0, last_1) AS reported_at",
        )
    )


def join_outcomes(accepted_df: DataFrame, outcomes: DataFrame, label: str) -> DataFrame:
    """Inner join accepted requests with their latest outcome, adding the label and ``reported_at``.

    Both sides are first deduplicated on the join key, so the join can reuse their partitioning.
    """
    return accepted_df.join(get_latest_outcomes(outcomes, label), "request_id")


def compare_predictions(
    accepted_df: DataFrame, production: Model, staging: Model, by: Sequence[str]
) -> DataFrame:
    """Summarize, per group of requests, how predictions would change if ``staging`` were promoted."""
    scored_df = score_models_wide(
        accepted_df, {"production": production, "staging": staging}
    )
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_requests"),
        expr("count_if(production.prediction = 1) AS n_production_positive"),
        expr("count_if(staging.prediction = 1) AS n_staging_positive"),
        expr("count_if(production.prediction != staging.prediction) AS n_disagree"),
        expr("avg(abs(production.probability - staging.probability)) AS mean_gap"),
    )


def _parse_numeric_fields(requests: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_numbers``, a struct with a nullable double per field. It is null if the body is not a JSON object.

    Values are coerced in the same expression that parses them. As separate columns they would share
    one generated method with validation and scoring, making it too large for the JVM to compile.
    """
    fields_sql = ", ".join(
        f"{literal(name)}, {json_text.parse_number_sql(json_text.field_text_sql('_sealed', name))}"
        for name in names
    )
    struct_sql = f"IF({json_text.is_object_sql('body', '_sealed')}, named_struct({fields_sql}), NULL)"
    # Bind the parsed body to a lambda variable so that it is parsed only once for all fields.
    fallback_sql = f"transform(array({json_text.parse_with_sentinel_sql('body', names)}), _sealed -> {struct_sql})[0]"
    flat_sql = json_text.parse_flat_numeric_sql("body", names)
    return requests.withColumn(
        "_numbers",
        expr(
            f"IF({json_text.is_flat_numeric_sql('body')}, {flat_sql}, {fallback_sql})"
        ),
    )
