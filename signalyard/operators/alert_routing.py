"""Route alerts to receivers and suppress repeat notifications."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.ordered import with_prefix_max, with_prefix_sum
from signalyard.storage.scratch import materialize, materialize_with_metrics


class Route(NamedTuple):
    """A receiver, the SQL predicate that selects its alerts, and its timing settings in seconds."""

    receiver: str
    condition: str
    group_wait_s: int
    repeat_interval_s: int


def _matches_label(column: str, label: str) -> str:
    """Build a SQL predicate comparing ``column`` to ``label``, ignoring case and underscores in the column."""
    return f"lower(replace({column}, '_')) = '{label}'"


# The routing tree. Each alert uses the first matching route.
ROUTES = (
    Route(
        "critical-alerts",
        _matches_label("severity", "critical"),
        group_wait_s=10,
        repeat_interval_s=3600,
    ),
    Route(
        "security-alerts",
        _matches_label("alert_type", "securityevent"),
        group_wait_s=0,
        repeat_interval_s=14400,
    ),
    Route("default", "true", group_wait_s=30, repeat_interval_s=14400),
)

GROUP_KEY = ("service_name", "alert_type", "receiver")
# Maximum number of distinct alert timestamps per group to scan sequentially in a single task.
SEQUENTIAL_SCAN_LIMIT = 20_000


def route_setting(name: str) -> str:
    """Build SQL that looks up ``group_wait_s`` or ``repeat_interval_s`` for a row's ``receiver``."""
    return f"CASE receiver {' '.join(f'WHEN {route.receiver!r} THEN {getattr(route, name)}' for route in ROUTES)} END"


def with_receiver(alerts: DataFrame) -> DataFrame:
    """Add the ``receiver`` of the first matching route."""
    branches = " ".join(
        f"WHEN {route.condition} THEN '{route.receiver}'" for route in ROUTES
    )
    return with_sql_columns(alerts, receiver=f"CASE {branches} END")


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate redelivered alerts and add each alert's receiver and timing settings."""
    routed = with_receiver(alerts).select(
        "alert_id", "service_name", "alert_type", "triggered_at", "receiver"
    )
    return with_sql_columns(
        routed.distinct(),
        **{name: route_setting(name) for name in ("group_wait_s", "repeat_interval_s")},
    )


_REPEAT_INTERVAL_MS = f"({route_setting('repeat_interval_s')} * 1000L)"
_MINUTE_BUCKET = "triggered_at DIV 60000"


def suppress_repeats(
    routed: DataFrame, scan_limit: int = SEQUENTIAL_SCAN_LIMIT
) -> DataFrame:
    """Throttle each group to one alert per repeat interval and return the sent alerts with their suppressed counts.

    Whether an alert is sent depends on the last one sent, so each group must be processed in order. Groups with up to
    ``scan_limit`` distinct timestamps use a sequential scan; larger groups use distributed pointer doubling.
    """
    group_keys = list(GROUP_KEY)
    timestamps = materialize(
        routed.groupBy(*group_keys, "triggered_at").agg(
            *aliased_columns(alert_id="min(alert_id)", alerts="count(*)")
        )
    )
    group_sizes, metrics = materialize_with_metrics(
        timestamps.groupBy(*group_keys).agg(
            *aliased_columns(instant_count="count(*)", group_alerts="sum(alerts)")
        ),
        instant_count="coalesce(max(instant_count), 0)",
    )

    def filter_groups(condition: str) -> DataFrame:
        return timestamps.join(
            group_sizes.filter(condition), group_keys, "left_semi"
        ).select(*group_keys, "triggered_at")

    if metrics["instant_count"] <= scan_limit:
        sent = _find_sent_by_scan(timestamps)
    else:
        sent_by_scan = _find_sent_by_scan(
            filter_groups(f"instant_count <= {scan_limit}")
        )
        sent = sent_by_scan.unionByName(
            _find_sent_by_pointer_doubling(
                filter_groups(f"instant_count > {scan_limit}")
            )
        )

    running_counts = with_prefix_sum(
        timestamps, group_keys, ["triggered_at"], _MINUTE_BUCKET, "alerts", "earlier"
    )
    next_offset = f"coalesce(lead(earlier) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY triggered_at), group_alerts)"
    return (
        running_counts.join(sent, [*group_keys, "triggered_at"], "left_semi")
        .join(group_sizes, group_keys)
        .selectExpr(
            "alert_id",
            *group_keys,
            "triggered_at",
            f"{next_offset} - earlier - 1 AS held_back",
        )
    )


def _find_sent_by_scan(timestamps: DataFrame) -> DataFrame:
    sorted_times = timestamps.groupBy(*GROUP_KEY).agg(
        *aliased_columns(times="sort_array(collect_list(triggered_at))")
    )
    scan_expr = f"""aggregate(times, slice(times, 1, 1),
        (sent, time) -> IF(time - element_at(sent, -1) >= {_REPEAT_INTERVAL_MS}, array_append(sent, time), sent))"""
    return sorted_times.selectExpr(*GROUP_KEY, f"explode({scan_expr}) AS triggered_at")


def _find_sent_by_pointer_doubling(timestamps: DataFrame) -> DataFrame:
    """Link each timestamp to the first one at least a repeat interval later, then traverse by pointer doubling."""
    group_keys = list(GROUP_KEY)
    node_keys = [*GROUP_KEY, "triggered_at"]
    # Negate the timestamps so that a prefix max finds the first one at or after each deadline.
    timeline = timestamps.selectExpr(
        *node_keys,
        f"stack(2, false, -triggered_at, true, -triggered_at - {_REPEAT_INTERVAL_MS}) AS (is_deadline, backwards)",
    )
    successors = with_prefix_max(
        timeline,
        group_keys,
        ["backwards", "is_deadline"],
        "backwards DIV 60000",
        "IF(is_deadline, NULL, backwards)",
        "next",
    )
    group_starts = timestamps.groupBy(*group_keys).agg(
        *aliased_columns(first_at="min(triggered_at)")
    )
    state = successors.filter("is_deadline").join(group_starts, group_keys)
    state = state.selectExpr(
        *node_keys, "-next AS leap", "triggered_at = first_at AS sent"
    )
    while True:
        state, metrics = materialize_with_metrics(
            state, leaps="count_if(sent AND leap IS NOT NULL)"
        )
        if not metrics["leaps"]:
            return state.filter("sent").select(*node_keys)
        reached = state.filter("sent").selectExpr(
            *group_keys, "leap AS triggered_at", "true AS landed"
        )
        next_hops = state.selectExpr(
            *group_keys, "triggered_at AS leap", "leap AS double_leap"
        )
        state = (
            state.join(reached.filter("triggered_at IS NOT NULL"), node_keys, "left")
            .join(next_hops, [*group_keys, "leap"], "left")
            .selectExpr(
                *node_keys, "double_leap AS leap", "sent OR landed IS TRUE AS sent"
            )
        )
