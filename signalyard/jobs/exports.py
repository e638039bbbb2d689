"""Batch jobs that export tables for downstream consumers. Rerunning a job overwrites its previous results."""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.operators import log_sketches, red_metrics, tail_sampling
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.intake import EVENT_KEY
from signalyard.operators.platform_metrics import dashboard_series
from signalyard.operators.routing import with_message_fields
from signalyard.operators.topics import assign_partitions
from signalyard.operators.window_features import FEATURE_NAMES, feature_matrix
from signalyard.storage.daily import DailyTable, daily_table
from signalyard.storage.scratch import materialize
from signalyard.storage.table import Layout, Table

# Partition count per topic.
TOPIC_PARTITIONS = {"hot": 6, "cold": 12, "dlq": 3, "features": 6, "alerts": 3}


def export_feature_matrix(hot_events: DataFrame, path: str) -> DailyTable:
    """Export each window's model features, both as a vector and as individual columns in the same order."""
    features = feature_matrix(hot_events).select(
        *WINDOW_KEY, "features", "anomaly_count", *FEATURE_NAMES
    )
    return _upsert_by_day(
        features, path, "timestamp_millis(window_start_ms)", WINDOW_KEY
    )


def export_dashboard(
    metric_samples: DataFrame, offset_samples: DataFrame, path: str
) -> DailyTable:
    """Export the ingestion overview time series so that dashboards do not have to query raw samples."""
    series = dashboard_series(metric_samples, offset_samples)
    return _upsert_by_day(
        series, path, "window_start", ("panel", "series", "window_start")
    )


def export_partial_summaries(logs: DataFrame, path: str) -> DailyTable:
    """Export ``red_metrics.partial_summaries``, which can be rolled up into any longer window."""
    partials = red_metrics.partial_summaries(logs)
    return _upsert_by_day(
        partials, path, "window_start", (*red_metrics.MINUTE_KEY, "inserted_minute")
    )


def export_trace_sketches(logs: DataFrame, path: str) -> Table:
    """Export a sketch of distinct traces per service and day. ``logs`` must contain complete days."""
    return _replace_days(log_sketches.daily_trace_sketches(logs), path)


def export_trace_index(logs: DataFrame, path: str) -> Table:
    """Export a Bloom filter of trace ids per day. ``logs`` must contain complete days."""
    return _replace_days(log_sketches.build_trace_index(logs), path)


def export_sampled_traces(processed_events: DataFrame, path: str) -> DataFrame:
    """Export all events of the traces selected by tail sampling, and return the sampling decision for every trace."""
    events = materialize(
        with_message_fields(processed_events.filter("NOT is_invalid")).select(
            *schemas.ROUTED_MESSAGE.names
        )
    )
    decisions = materialize(tail_sampling.make_sampling_decisions(events))
    table = daily_table(
        events.sparkSession,
        path,
        events.schema,
        "aggregator_received_at",
        split_by=EVENT_KEY,
    )
    table.upsert(tail_sampling.filter_sampled_events(events, decisions), EVENT_KEY)
    return decisions


def republish_topic(records: DataFrame, path: str, num_partitions: int) -> Table:
    """Write a topic's records, unchanged and compressed, to one directory per target partition."""
    partitioned = assign_partitions(records, num_partitions)
    layout = Layout(
        partitioned.schema,
        partition_by=("target_partition",),
        sort_by=("target_offset",),
        rebalance=False,
    )
    table = Table(records.sparkSession, path, layout)
    table.replace(partitioned)
    return table


def _upsert_by_day(
    df: DataFrame, path: str, timestamp_expr: str, keys: tuple[str, ...]
) -> DailyTable:
    table = daily_table(df.sparkSession, path, df.schema, timestamp_expr, sort_by=keys)
    table.upsert(df, keys)
    return table


def _replace_days(df: DataFrame, path: str) -> Table:
    df = materialize(df)
    table = Table(
        df.sparkSession, path, Layout(df.schema, partition_by=("event_date",))
    )
    table.replace(df, table.partitions_of(df))
    return table
