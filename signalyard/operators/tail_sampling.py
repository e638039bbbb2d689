"""Tail-based sampling: keep or drop whole traces once all their events are known."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.routing import GENUINE_ANOMALY

TRACE_SAMPLE_RATE = 0.1
_HASH_BUCKETS = 1_000_000


def make_sampling_decisions(
    processed_events: DataFrame, sample_rate: float = TRACE_SAMPLE_RATE
) -> DataFrame:
    """Return one row per trace of valid events, marked ``kept`` if it has an anomaly or is sampled by its ID hash."""
    traces = (
        processed_events.filter("NOT is_invalid")
        .groupBy(*aliased_columns(trace_id="lower(trace_id)"))
        .agg(
            *aliased_columns(
                event_count="count(*)", has_anomaly=f"bool_or({GENUINE_ANOMALY})"
            )
        )
    )
    return with_sql_columns(
        traces,
        kept=f"has_anomaly OR pmod(xxhash64(trace_id), {_HASH_BUCKETS}) < {round(sample_rate * _HASH_BUCKETS)}",
    )


def filter_sampled_events(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the valid events of traces kept by ``make_sampling_decisions``. AQE handles join skew from huge traces."""
    sampled_traces = decisions.filter("kept").selectExpr("trace_id AS _trace")
    valid_events = with_sql_columns(
        events.filter("NOT is_invalid"), _trace="lower(trace_id)"
    )
    return valid_events.join(sampled_traces, "_trace", "left_semi").drop("_trace")
