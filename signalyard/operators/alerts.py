"""Aggregate per-service health counters over one-minute windows and raise threshold alerts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_error
from signalyard.functions.times import ALERT_WINDOW_MS
from signalyard.operators.hot_events import WINDOW_KEY, assign_tumbling_windows

ERROR_RATE_LIMIT = 0.10
CRITICAL_ERROR_RATE = 0.5
CONNECTION_FAILURE_LIMIT = 5
GC_EVENT_LIMIT = 10

# Maps each window counter to the SQL predicate for the events it counts.
WINDOW_COUNTERS = {
    "event_count": "true",
    "error_count": is_error("severity"),
    "security_events": "is_security_flag",
    "connection_failures": "connection_failure",
    "gc_events": "has_gc_event",
}
COUNTER_INPUT_COLUMNS = (
    "service_name",
    "event_time_ms",
    "severity",
    "is_security_flag",
    "connection_failure",
    "has_gc_event",
)


class AlertRule(NamedTuple):
    """An alert's trigger condition and message prefix, as SQL expressions over the window counters."""

    alert_type: str
    condition: str
    headline: str


ALERT_RULES = (
    AlertRule(
        "ERROR_RATE_THRESHOLD",
        f"error_rate > {ERROR_RATE_LIMIT}D",
        f"format_string('Error rate %.2f%% exceeds threshold {ERROR_RATE_LIMIT * 100:.2f}%%', error_rate * 100)",
    ),
    AlertRule(
        "SECURITY_EVENT",
        "security_events > 0",
        "concat(security_events, ' security events detected')",
    ),
    AlertRule(
        "CONNECTION_FAILURE_STORM",
        f"connection_failures >= {CONNECTION_FAILURE_LIMIT}",
        "concat(connection_failures, ' connection failures')",
    ),
    AlertRule(
        "GC_PRESSURE",
        f"gc_events >= {GC_EVENT_LIMIT}",
        "concat(gc_events, ' GC events')",
    ),
)


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add each window's ``error_rate``, which is null if the window has no events."""
    return with_sql_columns(counts, error_rate="try_divide(error_count, event_count)")


def window_counts(events: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute ``WINDOW_COUNTERS`` and ``error_rate`` per service and minute.

    Streaming queries pass their window column in ``extra_keys``.
    """
    counters = {
        name: f"count_if({condition})" for name, condition in WINDOW_COUNTERS.items()
    }
    return with_error_rate(
        assign_tumbling_windows(events, ALERT_WINDOW_MS)
        .groupBy(*WINDOW_KEY, *extra_keys)
        .agg(*aliased_columns(**counters))
    )


def apply_rules(
    counts: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one row per window and matching rule, with ``alert_type``, ``headline`` and the window's ``severity``."""
    rule_structs = ", ".join(
        f"named_struct('alert_type', '{rule.alert_type}', 'headline', IF({rule.condition}, {rule.headline}, NULL))"
        for rule in rules
    )
    triggered = counts.selectExpr("*", f"inline(array({rule_structs}))").filter(
        "headline IS NOT NULL"
    )
    return with_sql_columns(
        triggered,
        severity=f"IF(error_rate > {CRITICAL_ERROR_RATE}D, 'CRITICAL', 'WARNING')",
    )


def raise_alerts(
    counts: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Build alerts conforming to ``schemas.ALERTS`` from the output of ``window_counts``.

    Alert ids are derived deterministically from the window and alert type, so receivers can deduplicate redeliveries.
    """
    window_end = f"window_start_ms + {ALERT_WINDOW_MS}"
    return apply_rules(counts, rules).select(
        *aliased_columns(
            alert_id="md5(concat_ws('|', alert_type, window_start_ms, service_name))",
            service_name="service_name",
            alert_type="alert_type",
            severity="severity",
            message=f"""format_string("%s for service '%s' in window [%d, %d]",
                                      headline, service_name, window_start_ms, {window_end})""",
            window_start="window_start_ms",
            window_end=window_end,
            error_rate="error_rate",
            event_count="event_count",
            triggered_at="unix_millis(current_timestamp())",
        )
    )
