"""Generate "firing" and "resolved" notifications from routed alerts.

An alert opens its group. The group is evaluated after the receiver's group wait and then at every group interval. It
resolves at the first evaluation where its latest alert is at least one interval old; until then it fires once per
repeat interval.

A group cannot resolve between two alerts that are less than an interval apart. Alerts are therefore aggregated into
one bucket per interval, and the buckets are merged into contiguous runs. Only runs that are between one and two
intervals apart need sequential processing, so a condition that fires for months is a single step.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import MINUTE_MS, floor_to
from signalyard.operators.alert_routing import GROUP_KEY, route_setting
from signalyard.operators.ordered import with_prefix_sum
from signalyard.schemas import LONG, STRING, build_struct
from signalyard.storage.scratch import materialize

GROUP_INTERVAL_MS = 5 * MINUTE_MS

_GROUP = build_struct(**dict.fromkeys(GROUP_KEY, STRING))
NOTIFICATIONS = build_struct(
    _GROUP, notified_at=LONG, status=STRING, opened_at=LONG, alert_count=LONG
)
OPEN_GROUPS = build_struct(_GROUP, opened_at=LONG, last_alert=LONG, alert_count=LONG)

_INTERVAL_START = floor_to("time_ms", GROUP_INTERVAL_MS)


class GroupEvaluation(NamedTuple):
    """The notifications due in a time range, and the groups still open at its end."""

    notifications: DataFrame
    open_groups: DataFrame


def evaluate_groups(
    alerts: DataFrame,
    open_groups: DataFrame | None = None,
    after_ms: int | None = None,
    until_ms: int | None = None,
) -> GroupEvaluation:
    """Compute the notifications due in ``(after_ms, until_ms]``; by default all of them, until every group resolves.

    ``alerts`` holds the distinct alerts in that range with their ``receiver``, and ``open_groups`` is the state
    returned by the call for the previous range.
    """
    alert_counts = alerts.groupBy(
        *GROUP_KEY, *aliased_columns(time_ms="triggered_at")
    ).agg(*aliased_columns(alerts="count(*)"))
    alert_counts = with_sql_columns(alert_counts, opens_at="time_ms")
    if open_groups is not None:
        previous_state = open_groups.selectExpr(
            *GROUP_KEY,
            "last_alert AS time_ms",
            "alert_count AS alerts",
            "opened_at AS opens_at",
        )
        alert_counts = alert_counts.unionByName(previous_state)
    alert_counts = materialize(alert_counts)
    sessions = materialize(_sessionize_groups(alert_counts))

    scheduled = _schedule_notifications(sessions)
    if after_ms is not None:
        scheduled = scheduled.filter(f"time_ms > {after_ms}")
    if until_ms is not None:
        scheduled = scheduled.filter(f"time_ms <= {until_ms}")
    # Alerts sort before notifications with the same timestamp, so a running sum counts alerts as of each notification.
    timeline = alert_counts.drop("opens_at").unionByName(
        scheduled, allowMissingColumns=True
    )
    running_counts = with_prefix_sum(
        timeline, GROUP_KEY, ["time_ms", "status"], _INTERVAL_START, "alerts", "seen"
    )
    notifications = running_counts.filter("status IS NOT NULL").selectExpr(
        *GROUP_KEY,
        "time_ms AS notified_at",
        "status",
        "opened_at",
        "seen - seen_before AS alert_count",
    )
    still_open = sessions.filter(
        "false" if until_ms is None else f"resolved_at > {until_ms}"
    )
    return GroupEvaluation(notifications, still_open.select(*OPEN_GROUPS.names))


def _first_evaluation_time(opened_at: str) -> str:
    return f"({opened_at} + {route_setting('group_wait_s')} * 1000L)"


def _ceil_to_interval(duration_ms: str) -> str:
    return floor_to(f"{duration_ms} + {GROUP_INTERVAL_MS - 1}", GROUP_INTERVAL_MS)


def _resolution_time(opened_at: str, last_alert: str) -> str:
    """Build the SQL expression for the time a group resolves if no alert follows ``last_alert``."""
    first_evaluation = _first_evaluation_time(opened_at)
    return f"({first_evaluation} + {_ceil_to_interval(f'{last_alert} + {GROUP_INTERVAL_MS} - {first_evaluation}')})"


def _sessionize_groups(alert_counts: DataFrame) -> DataFrame:
    """Return one row per group session, with its resolution time and the alert counts before and during it."""
    buckets = alert_counts.groupBy(
        *GROUP_KEY, *aliased_columns(cell=_INTERVAL_START)
    ).agg(
        *aliased_columns(
            opened_at="min(opens_at)",
            last_alert="max(time_ms)",
            alert_count="sum(alerts)",
        )
    )
    over_clause = f"OVER (PARTITION BY {', '.join(GROUP_KEY)} ORDER BY cell)"
    # A group cannot resolve without an alert-free interval, so merge buckets that have no such gap between them.
    with_gaps = with_sql_columns(
        buckets,
        follows_pause=f"opened_at - lag(last_alert) {over_clause} > {GROUP_INTERVAL_MS}",
    )
    buckets = (
        with_sql_columns(with_gaps, cell=f"count_if(follows_pause) {over_clause}")
        .groupBy(*GROUP_KEY, "cell")
        .agg(
            *aliased_columns(
                opened_at="min(opened_at)",
                last_alert="max(last_alert)",
                alert_count="sum(alert_count)",
            )
        )
    )
    # After two alert-free intervals a group has always resolved, regardless of when it opened.
    with_chain_starts = with_sql_columns(
        buckets,
        seen_before=f"sum(alert_count) {over_clause} - alert_count",
        starts_chain=f"opened_at - lag(last_alert) {over_clause} >= {2 * GROUP_INTERVAL_MS}",
    )
    chains = (
        with_sql_columns(
            with_chain_starts, chain=f"count_if(starts_chain) {over_clause}"
        )
        .groupBy(*GROUP_KEY, "chain")
        .agg(
            *aliased_columns(
                cells="sort_array(collect_list(struct(opened_at, last_alert, alert_count, seen_before)))"
            )
        )
    )
    extended_session = """struct(found[0].opened_at AS opened_at, cell.last_alert AS last_alert,
                         found[0].alert_count + cell.alert_count AS alert_count, found[0].seen_before AS seen_before)"""
    sessions_newest_first = f"""aggregate(slice(cells, 2, size(cells)), slice(cells, 1, 1), (found, cell) -> IF(
        {_resolution_time("found[0].opened_at", "found[0].last_alert")} < cell.opened_at,
        concat(array(cell), found),
        concat(array({extended_session}), slice(found, 2, size(found)))))"""
    sessions = chains.selectExpr(*GROUP_KEY, f"inline({sessions_newest_first})")
    return with_sql_columns(
        sessions, resolved_at=_resolution_time("opened_at", "last_alert")
    )


def _schedule_notifications(sessions: DataFrame) -> DataFrame:
    repeat_ms = _ceil_to_interval(f"{route_setting('repeat_interval_s')} * 1000L")
    times = f"array_append(sequence({_first_evaluation_time('opened_at')}, resolved_at - 1, {repeat_ms}), resolved_at)"
    return sessions.selectExpr("*", f"explode({times}) AS time_ms").selectExpr(
        *GROUP_KEY,
        "time_ms",
        "IF(time_ms = resolved_at, 'resolved', 'firing') AS status",
        "opened_at",
        "seen_before",
    )
