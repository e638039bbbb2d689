"""Sessionize alerts into episodes per service and alert type, using a five-minute inactivity gap."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import MINUTE_MS, floor_to
from signalyard.schemas import DOUBLE, LONG, STRING, build_struct

RESOLVE_AFTER_MS = 5 * MINUTE_MS
EPISODES = build_struct(
    service_name=STRING,
    alert_type=STRING,
    first_triggered=LONG,
    last_triggered=LONG,
    resolved_at=LONG,
    alert_count=LONG,
    critical_alerts=LONG,
    peak_error_rate=DOUBLE,
)
_EPISODE_KEY = ("service_name", "alert_type")


def as_episodes(alerts: DataFrame) -> DataFrame:
    """Convert each alert to a single-alert episode. The input must already be deduplicated."""
    return alerts.select(
        *_EPISODE_KEY,
        *aliased_columns(
            first_triggered="triggered_at",
            last_triggered="triggered_at",
            resolved_at=f"triggered_at + {RESOLVE_AFTER_MS}",
            alert_count="1L",
            critical_alerts="IF(severity = 'CRITICAL', 1L, 0L)",
            peak_error_rate="error_rate",
        ),
    )


def merge_overlapping_episodes(episodes: DataFrame) -> DataFrame:
    """Merge episodes where one starts at or before the time an earlier one resolves.

    Episodes are pre-aggregated into five-minute buckets by start time, so even an alert storm leaves at most 288 rows
    to sort per key and day.
    """
    buckets = _aggregate_episodes(
        with_sql_columns(episodes, chain=floor_to("first_triggered", RESOLVE_AFTER_MS))
    )
    window_spec = f"PARTITION BY {', '.join(_EPISODE_KEY)} ORDER BY first_triggered"
    prev_max_resolved_at = f"max(resolved_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_sql_columns(
        buckets, is_new=f"first_triggered > {prev_max_resolved_at}"
    )
    return _aggregate_episodes(
        with_sql_columns(flagged, chain=f"count_if(is_new) OVER ({window_spec})")
    )


def _aggregate_episodes(episodes: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        first_triggered="min(first_triggered)",
        **{
            name: f"max({name})"
            for name in ("last_triggered", "resolved_at", "peak_error_rate")
        },
        **{name: f"sum({name})" for name in ("alert_count", "critical_alerts")},
    )
    return (
        episodes.groupBy(*_EPISODE_KEY, "chain")
        .agg(*aggregations)
        .select(*EPISODES.names)
    )
