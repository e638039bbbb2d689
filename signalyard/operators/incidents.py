"""Correlate alerts and windows with incident tickets and stored logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import ALERT_WINDOW_MS, MINUTE_MS, floor_to
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.intervals import join_overlapping_intervals
from signalyard.storage.scratch import broadcast_if_small, materialize

BACKTEST_THRESHOLDS = (5, 10, 20, 30, 50, 75)
BASELINE_MS = 5 * MINUTE_MS

_OUTAGE_KEY = ["service_name", "started_at", "ended_at"]
_ALERT_WINDOW_KEY = ["service_name", "window_start", "window_end"]


def filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets that have a service name and end after they start."""
    return tickets.filter("service_name IS NOT NULL AND ended_at > started_at")


def _deduplicate_outages(tickets: DataFrame, **aggregates: str) -> DataFrame:
    """Group valid tickets by service and time range so that an outage with duplicate tickets joins only once."""
    return (
        filter_valid_tickets(tickets)
        .groupBy(*_OUTAGE_KEY)
        .agg(*aliased_columns(tickets="count(*)", **aggregates))
    )


def _join_overlapping_outages(
    df: DataFrame, start_ms: str, end_ms: str, outages: DataFrame
) -> DataFrame:
    """Join each row to the outages of the same service that start before ``end_ms`` and end after ``start_ms``."""
    outage_bounds = (
        "unix_millis(started_at)",
        "unix_millis(ended_at + INTERVAL 999 MICROSECONDS)",
    )
    joined = join_overlapping_intervals(
        df, (start_ms, end_ms), outages, outage_bounds, "service_name"
    )
    return joined.filter(
        f"{outage_bounds[0]} < {end_ms} AND {outage_bounds[1]} > {start_ms}"
    )


def label_windows(windows: DataFrame, tickets: DataFrame, width_ms: int) -> DataFrame:
    """Add ``is_incident`` and the first non-null ``kind`` among overlapping tickets, ordered by ticket id.

    Scans ``windows`` three times.
    """
    outages = _deduplicate_outages(
        tickets, first_named="min(IF(kind IS NULL, NULL, struct(ticket_id, kind)))"
    )
    labels = (
        _join_overlapping_outages(
            windows.select(*WINDOW_KEY),
            "window_start_ms",
            f"window_start_ms + {width_ms}",
            outages,
        )
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_columns(is_incident="true", kind="min(first_named).kind"))
    )
    return with_sql_columns(
        windows.join(labels, list(WINDOW_KEY), "left"),
        is_incident="is_incident IS TRUE",
    )


def backtest_thresholds(
    counts: DataFrame,
    tickets: DataFrame,
    thresholds: Sequence[int] = BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Compute the precision and recall of the error-rate alert at each threshold, given in percent.

    Windows and outages are reduced to ``reach``, the highest threshold at which they still trigger an alert, so the
    interval join runs once for all thresholds.
    """
    max_threshold = "IF(error_count = 0, -1, (100 * error_count - 1) DIV event_count)"
    windows = materialize(
        counts.selectExpr(*WINDOW_KEY, f"{max_threshold} AS reach").filter(
            f"reach >= {min(thresholds)}"
        )
    )
    outages = _deduplicate_outages(tickets)
    overlaps = materialize(
        _join_overlapping_outages(
            windows, "window_start_ms", f"window_start_ms + {ALERT_WINDOW_MS}", outages
        )
    )
    detected_outages = overlaps.groupBy(*_OUTAGE_KEY, "tickets").agg(
        *aliased_columns(reach="max(reach)")
    )
    metrics = (
        windows.selectExpr("'alert' AS tally", "reach", "1L AS amount")
        .union(
            overlaps.select(*WINDOW_KEY, "reach")
            .distinct()
            .selectExpr("'true alert'", "reach", "1L")
        )
        .union(detected_outages.selectExpr("'caught'", "reach", "tickets"))
        .union(
            outages.selectExpr(
                "'reported'", str(max(thresholds)), "coalesce(sum(tickets), 0)"
            )
        )
    )

    def sum_metric(metric: str) -> str:
        return f"sum(IF(tally = '{metric}' AND reach >= threshold_pct, amount, 0))"

    return (
        metrics.selectExpr(
            "*", f"explode(array({', '.join(map(str, thresholds))})) AS threshold_pct"
        )
        .groupBy("threshold_pct")
        .agg(
            *aliased_columns(
                alert_count=sum_metric("alert"),
                true_alerts=sum_metric("true alert"),
                tickets_caught=sum_metric("caught"),
                alert_precision=f"try_divide({sum_metric('true alert')}, {sum_metric('alert')})",
                ticket_recall=f"try_divide({sum_metric('caught')}, {sum_metric('reported')})",
            )
        )
    )


def incident_coverage(tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the overlapping alert counts and time to detection for each valid ticket."""
    distinct_alerts = alerts.select(
        "alert_id", *_ALERT_WINDOW_KEY, "alert_type", "severity", "triggered_at"
    ).distinct()
    windows = distinct_alerts.groupBy(*_ALERT_WINDOW_KEY).agg(
        *aliased_columns(
            alerts="count(*)",
            critical="count_if(severity = 'CRITICAL')",
            first="min(struct(triggered_at, alert_id, alert_type))",
        )
    )
    alerts_per_outage = (
        _join_overlapping_outages(
            materialize(windows),
            "window_start",
            "window_end",
            _deduplicate_outages(tickets),
        )
        .groupBy(*_OUTAGE_KEY)
        .agg(
            *aliased_columns(
                alerts="sum(alerts)", critical="sum(critical)", first="min(first)"
            )
        )
    )
    return (
        filter_valid_tickets(tickets)
        .join(alerts_per_outage, _OUTAGE_KEY, "left")
        .selectExpr(
            "ticket_id",
            "service_name",
            "kind",
            "coalesce(alerts, 0) AS alert_count",
            "coalesce(critical, 0) AS critical_alerts",
            "first.alert_type AS first_alert_type",
            "(first.triggered_at * 1000 - unix_micros(started_at)) / 1e6 AS detection_s",
        )
    )


def log_evidence(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarise the service's log traffic during each alert window and the preceding five minutes.

    A first scan of only the service and time columns finds the minutes relevant to any alert. Logs in those minutes
    are pre-aggregated into slots, so only one body per slot is shuffled. A slot is a one-minute bucket, split at any
    alert boundary that falls inside it.
    """
    windows = materialize(alerts.select(*_ALERT_WINDOW_KEY).distinct())
    bucketed_logs = with_sql_columns(
        with_sql_columns(logs, time_ms="unix_millis(event_time)"),
        minute=floor_to("time_ms", MINUTE_MS),
    )
    minute_key = ["service_name", "minute"]
    bounds = f"array(window_start - {BASELINE_MS}, window_start, window_end)"
    evidence_bounds = (
        f"window_start - {BASELINE_MS}",
        "greatest(window_start, window_end)",
    )
    minutes = materialize(bucketed_logs.select(*minute_key).distinct())
    minute_bounds = ("minute", f"minute + {MINUTE_MS - 1}")
    window_minutes = materialize(
        join_overlapping_intervals(
            windows, evidence_bounds, minutes, minute_bounds, "service_name"
        )
    )
    exploded_bounds = with_sql_columns(
        window_minutes,
        cut=f"explode_outer(filter({bounds}, bound -> {floor_to('bound', MINUTE_MS)} = minute))",
    )
    split_points = exploded_bounds.groupBy(*minute_key).agg(
        *aliased_columns(cuts="collect_set(cut)")
    )
    matched_logs = bucketed_logs.join(
        broadcast_if_small(materialize(split_points)), minute_key
    )
    slotted_logs = with_sql_columns(
        matched_logs,
        slot="coalesce(array_max(filter(cuts, cut -> cut <= time_ms)), minute)",
    )
    in_baseline = f"slot >= window_start - {BASELINE_MS} AND slot < window_start"
    in_window = "slot >= window_start AND slot < window_end"

    slot_stats = slotted_logs.groupBy(*minute_key, "slot").agg(
        *aliased_columns(
            log_rows="count(*)",
            newest="min(struct(-unix_micros(event_time) AS age, body))",
        )
    )
    window_slots = materialize(window_minutes.join(slot_stats, minute_key))
    log_volumes = window_slots.groupBy(*_ALERT_WINDOW_KEY).agg(
        *aliased_columns(
            logs_during=f"sum(IF({in_window}, log_rows, 0))",
            logs_before=f"sum(IF({in_baseline}, log_rows, 0))",
            last_body=f"min(IF({in_window}, newest, NULL)).body",
        )
    )
    trace_counts = (
        slotted_logs.filter("trace_id != ''")
        .select("service_name", "slot", "trace_id")
        .join(
            window_slots.filter(in_window).select(*_ALERT_WINDOW_KEY, "slot"),
            ["service_name", "slot"],
        )
        .groupBy(*_ALERT_WINDOW_KEY)
        .agg(*aliased_columns(traces_during="count(DISTINCT trace_id)"))
    )
    evidence = log_volumes.join(trace_counts, _ALERT_WINDOW_KEY, "left")
    return (
        alerts.select("alert_id", *_ALERT_WINDOW_KEY)
        .distinct()
        .join(evidence, _ALERT_WINDOW_KEY, "left")
        .selectExpr(
            "alert_id",
            "service_name",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("logs_during", "logs_before", "traces_during")
            ),
            "last_body",
        )
    )
