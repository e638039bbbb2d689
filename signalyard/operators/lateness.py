"""Measure out-of-order records in a topic and the impact of dropping late events after a grace period.

Topic partitions are few and large, so they are processed in blocks of offsets rather than by a single task each.
"""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.functions.times import (
    ALERT_WINDOW_MS,
    FEATURE_WINDOW_MS,
    GRACE_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    truncate_timestamp,
)
from signalyard.operators import alerts
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.ordered import with_prefix_max, with_previous
from signalyard.storage.scratch import materialize

IDLE_AFTER_MS = 2 * MINUTE_MS
_PARTITION_ORDER = (
    ["partition_no"],
    ["record_offset"],
    "shiftright(record_offset, 16)",
)


def with_max_prior_event_time(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add ``front_ms``, the maximum event time at earlier offsets in the same partition."""
    selected_columns = dict.fromkeys(
        ("partition_no", "record_offset", "event_time_ms", *columns)
    )
    return with_prefix_max(
        materialize(events.select(*selected_columns)),
        *_PARTITION_ORDER,
        "event_time_ms",
        "front_ms",
    )


def _is_late_for_window(width_ms: int, grace_ms: int) -> str:
    return f"({floor_to('event_time_ms', width_ms)} + {width_ms} <= front_ms - {grace_ms}) IS TRUE"


def audit_lateness(events: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Count events that arrive out of order or after their window closes, per service and arrival hour."""
    with_delay = with_sql_columns(
        with_max_prior_event_time(events, "service_name", "record_time"),
        delay_ms="greatest(front_ms - event_time_ms, 0)",
    )
    return with_delay.groupBy(
        "service_name",
        *aliased_columns(record_hour=truncate_timestamp("record_time", HOUR_MS)),
    ).agg(
        *aliased_columns(
            event_count="count(*)",
            out_of_order="count_if(delay_ms > 0)",
            beyond_grace=f"count_if(delay_ms > {grace_ms})",
            missed_1m=f"count_if({_is_late_for_window(ALERT_WINDOW_MS, grace_ms)})",
            missed_5m=f"count_if({_is_late_for_window(FEATURE_WINDOW_MS, grace_ms)})",
            max_delay_ms="max(delay_ms)",
        )
    )


def alerts_changed_by_lateness(
    events: DataFrame, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return alerts that are missed, are spurious or change severity when late events are dropped."""
    views = f"IF({_is_late_for_window(ALERT_WINDOW_MS, grace_ms)}, array('all'), array('all', 'on_time'))"
    events_by_view = with_max_prior_event_time(
        events, *alerts.COUNTER_INPUT_COLUMNS
    ).selectExpr("*", f"explode({views}) AS view")
    counts = with_sql_columns(
        alerts.window_counts(events_by_view, "view"),
        late_events=f"sum(IF(view = 'all', event_count, -event_count)) OVER (PARTITION BY {', '.join(WINDOW_KEY)})",
    )
    comparison = (
        alerts.apply_rules(counts.filter("late_events > 0"))
        .groupBy(*WINDOW_KEY, "alert_type", "late_events")
        .agg(
            *aliased_columns(
                **{
                    f"severity_{view}": f"max(IF(view = '{view}', severity, NULL))"
                    for view in ("all", "on_time")
                }
            )
        )
    )
    effect = case_when(
        [("missed", "severity_on_time IS NULL"), ("spurious", "severity_all IS NULL")],
        "regraded",
    )
    return comparison.filter("NOT severity_all <=> severity_on_time").selectExpr(
        *WINDOW_KEY,
        "alert_type",
        "severity_all",
        "severity_on_time",
        f"{effect} AS effect",
        "late_events",
    )


def find_idle_gaps(records: DataFrame, idle_after_ms: int = IDLE_AFTER_MS) -> DataFrame:
    """Find gaps longer than ``idle_after_ms`` between consecutive records in a partition."""
    record_times = records.select("partition_no", "record_offset", "record_time")
    gap_micros = "(unix_micros(record_time) - unix_micros(previous.record_time))"
    return (
        with_previous(record_times, *_PARTITION_ORDER, ["record_time"])
        .filter(f"{gap_micros} > {idle_after_ms * 1000}")
        .selectExpr(
            "partition_no",
            "record_offset",
            "previous.record_time AS idle_from",
            "record_time AS idle_until",
            f"{gap_micros} DIV 1000 AS idle_ms",
        )
    )
