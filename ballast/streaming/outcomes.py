"""Evaluate predictions against delayed ground-truth outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from ballast import passengers
from ballast.functions.numeric import f1_score
from ballast.functions.periods import utc_day
from ballast.operators.metrics import confusion_deltas
from ballast.operators.models import Model
from ballast.operators.requests import (
    deduplicate_by_key,
    get_latest_outcomes,
    filter_valid_outcomes,
    validate_requests,
)
from ballast.sources.keyed_table import KeyedTable, hash_partitioner
from ballast.sources.workspace import materialize
from ballast.streaming.sinks import start_foreach_batch

REPORTING_WINDOW = timedelta(days=7)

_LABEL = passengers.LABEL
_PREDICTION_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, prediction INT"
_OUTCOME_SCHEMA = f"request_id BIGINT, reported_at TIMESTAMP, {_LABEL} INT"
_OUTCOME_KEY = ("request_id", "reported_at", _LABEL)
_LABELED_PREDICTION_SCHEMA = f"{_PREDICTION_SCHEMA}, reported_at TIMESTAMP, {_LABEL} INT, replaced INT, counted_in BIGINT"


def join_with_outcomes(
    requests: DataFrame,
    outcomes: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    window: timedelta = REPORTING_WINDOW,
) -> StreamingQuery:
    """Join each accepted request with every distinct outcome reported within ``window`` after it.

    Either side may arrive first. Each side is deduplicated into a table partitioned by request, and a
    micro-batch looks up matches in the other side's table. These are batch joins, so Spark can split a
    skewed request with very many outcomes. All tables are upserted on their natural keys, so duplicate
    rows and replayed batches have no effect.
    """
    spark = requests.sparkSession
    predictions_table = KeyedTable(
        spark,
        f"{output_dir}/requests",
        _PREDICTION_SCHEMA,
        ["request_id"],
        part=hash_partitioner(),
    )
    outcomes_table = KeyedTable(
        spark,
        f"{output_dir}/reports",
        _OUTCOME_SCHEMA,
        _OUTCOME_KEY,
        part=hash_partitioner(),
    )
    delay_micros = unix_micros("reported_at") - unix_micros("received_at")

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        new_requests = predictions_table.upsert(
            deduplicated_df.filter(col("reported_at").isNull())
        )
        new_outcomes = outcomes_table.upsert(
            deduplicated_df.filter(col("reported_at").isNotNull())
        )
        # Exclude this batch's requests from the second join, since the first already matches them.
        earlier_requests = predictions_table.lookup(new_outcomes).join(
            new_requests, "request_id", "left_anti"
        )
        joined_df = new_requests.join(
            outcomes_table.lookup(new_requests), "request_id"
        ).unionByName(earlier_requests.join(new_outcomes, "request_id"))
        in_window_df = joined_df.filter(
            delay_micros.between(0, window // timedelta(microseconds=1))
        )
        _get_joined_outcomes_table(spark, output_dir).upsert(
            in_window_df.withColumn("correct", col("prediction") == col(_LABEL))
        )

    # Union the two streams; only outcome rows have a non-null reported_at.
    valid_outcomes = (
        filter_valid_outcomes(outcomes, _LABEL).select(*_OUTCOME_KEY).dropna()
    )
    combined_df = _score_accepted_requests(requests, model).unionByName(
        valid_outcomes, allowMissingColumns=True
    )
    return start_foreach_batch(combined_df, process_batch, output_dir, every)


def read_joined_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows written by :func:`join_with_outcomes`."""
    return _get_joined_outcomes_table(spark, output_dir).read()


def get_daily_f1_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_f1`."""
    schema = (
        "request_day DATE, n_labeled BIGINT, tp BIGINT, fp BIGINT, fn BIGINT, f1 DOUBLE"
    )
    return KeyedTable(spark, f"{output_dir}/daily_f1", schema, ["request_day"])


def track_f1(
    requests: DataFrame,
    outcomes: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update daily confusion counts and F1 for a static table of requests as outcomes arrive.

    Requests are scored into a table that also stores each one's latest label, and a restart scores only
    new requests. Each micro-batch looks up its requests and applies deltas to their daily counts:
    a correction retracts the previous label, and a late-arriving older outcome is ignored.
    Days are never fully recomputed, so a batch's cost is independent of how many labels its days contain.

    Each request also records its previous label (``replaced``) and the daily table commit that will apply the
    delta. A batch replayed after a failure, between the two writes or after them, is thus counted exactly once.
    """
    spark = outcomes.sparkSession
    predictions_table = KeyedTable(
        spark,
        f"{output_dir}/answers",
        _LABELED_PREDICTION_SCHEMA,
        ["request_id"],
        part=hash_partitioner(),
    )
    daily_table = get_daily_f1_table(spark, output_dir)
    if predictions_table.state().snapshot is not None:
        new_predictions = _score_accepted_requests(
            requests.join(predictions_table.read(), "request_id", "left_anti"), model
        )
        predictions_table.upsert(new_predictions.to(predictions_table.schema))
    elif daily_table.state().number:
        raise ValueError(
            f"{output_dir} holds daily counts, but not the labels that corrections would withdraw"
        )
    else:
        predictions_table.start_with(
            deduplicate_by_key(
                _score_accepted_requests(requests, model), ["request_id"]
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        latest_outcomes = materialize(get_latest_outcomes(batch_df, _LABEL))
        daily_state = daily_table.state()
        relabeled_df = predictions_table.upsert(
            _get_relabeled_predictions(
                predictions_table.lookup(latest_outcomes),
                latest_outcomes,
                daily_state.number + 1,
            )
        )
        with_day_df = relabeled_df.withColumn("request_day", utc_day("received_at"))
        deltas_df = confusion_deltas(with_day_df, ["request_day"], _LABEL, "replaced")
        grouped_by_day = (
            daily_table.read(daily_state)
            .drop("f1")
            .unionByName(deltas_df)
            .groupBy("request_day")
        )
        totals_df = grouped_by_day.agg(
            *(F.sum(name).alias(name) for name in deltas_df.columns[1:])
        )
        daily_table.upsert(
            totals_df.withColumn("f1", f1_score(col("tp"), col("fp"), col("fn")))
        )

    return start_foreach_batch(outcomes, process_batch, output_dir, every)


def _get_relabeled_predictions(
    predictions: DataFrame, outcomes: DataFrame, commit_no: int
) -> DataFrame:
    """Relabel predictions whose latest outcome is in this batch, even if a previous attempt already stored it."""
    outcome_struct = struct("reported_at", _LABEL)
    joined_df = predictions.join(
        outcomes.select("request_id", outcome_struct.alias("report")), "request_id"
    )
    return joined_df.filter(col("report") >= outcome_struct).select(
        *("request_id", "received_at", "prediction", "report.*"),
        when(col("counted_in") == commit_no, col("replaced"))
        .otherwise(col(_LABEL))
        .alias("replaced"),
        lit(commit_no).alias("counted_in"),
    )


def _get_joined_outcomes_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        f"{_OUTCOME_SCHEMA}, received_at TIMESTAMP, prediction INT, correct BOOLEAN"
    )
    return KeyedTable(
        spark, f"{output_dir}/pairs", schema, _OUTCOME_KEY, part=hash_partitioner()
    )


def _score_accepted_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Score the accepted requests, pruning unneeded columns before any shuffle."""
    accepted_df = validate_requests(requests, passengers.REQUEST_FIELDS).filter(
        "accepted"
    )
    return model.score(accepted_df).select("request_id", "received_at", "prediction")
