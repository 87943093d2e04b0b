"""As-of (point-in-time) join of events to the state in effect at each event's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, struct, unix_micros

from ballast.operators.running import build_bucketizer, running_aggregates
from ballast.sources.workspace import materialize, materialize_with_aggregates

MAX_BROADCAST_STATES = 10_000
# The bucketizer's binary search compares microseconds as doubles, which is exact below this value.
_MAX_EXACT_DOUBLE_INT = 2**53


def join_as_of(
    events: DataFrame,
    event_time_col: str,
    history: DataFrame,
    valid_from_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Join each event to the history row with the latest ``valid_from_col`` at or before the event time.

    Ties go to the row with the greatest ``tie_break_col``. Events that precede all history get
    nulls. A small history is bucketized and broadcast to avoid shuffling the events; a large one
    is unioned with the event timestamps and forward-filled.
    """
    value_cols = [
        name for name in history.columns if name not in (valid_from_col, tie_break_col)
    ]
    states, stats = materialize_with_aggregates(
        history.groupBy(unix_micros(valid_from_col).alias("_at")).agg(
            F.max(struct(valid_from_col, tie_break_col, *value_cols)).alias("_state")
        ),
        n_states=count("*"),
        farthest=F.max(F.abs("_at")),
    )
    keyed_events = events.withColumn("_at", unix_micros(event_time_col))

    can_broadcast = stats["n_states"] <= MAX_BROADCAST_STATES
    if can_broadcast and (stats["farthest"] or 0) < _MAX_EXACT_DOUBLE_INT:
        bucketizer = build_bucketizer(
            "_at", "_period", (row[0] for row in states.select("_at").collect())
        )
        lookup = broadcast(bucketizer.transform(states).drop("_at"))
        joined = bucketizer.transform(keyed_events).join(lookup, "_period", "left")
    else:
        keyed_events = materialize(keyed_events)
        timeline = keyed_events.select("_at").unionByName(
            states, allowMissingColumns=True
        )
        timeline = timeline.groupBy("_at").agg(F.max("_state").alias("_state"))
        lookup = running_aggregates(timeline, [], "_at", maxima=["_state"]).select(
            "_at", coalesce("_state", "_state_before").alias("_state")
        )
        joined = keyed_events.join(lookup, "_at", "left")
    return joined.select(*events.columns, "_state.*")
