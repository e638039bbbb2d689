"""Reconstruct traces from hot and stored events, and analyse service dependencies and error propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_error, is_nonzero_trace_id
from signalyard.functions.times import FEATURE_WINDOW_MS, MINUTE_MS
from signalyard.operators import graphs
from signalyard.operators.hot_events import WINDOW_KEY, assign_tumbling_windows
from signalyard.operators.ordered import with_previous
from signalyard.operators.routing import GENUINE_ANOMALY
from signalyard.storage.scratch import materialize


def trace_events(logs: DataFrame, hot_events: DataFrame) -> DataFrame:
    """Union the stored and hot events that have a non-zero trace ID, normalising the ID to lower case."""
    stored_df = with_sql_columns(
        logs,
        time_ms="unix_millis(event_time)",
        severity="upper(severity)",
        is_hot="false",
    )
    hot_df = with_sql_columns(hot_events, time_ms="event_time_ms", is_hot="true")
    columns = ("trace_id", "service_name", "time_ms", "severity", "is_hot")
    traced_df = (
        stored_df.select(*columns)
        .union(hot_df.select(*columns))
        .filter(is_nonzero_trace_id("trace_id"))
    )
    return with_sql_columns(
        traced_df, trace_id="lower(trace_id)", is_error=is_error("severity")
    )


def summarise_traces(events: DataFrame) -> DataFrame:
    """Compute the event, error and service counts and the duration of each trace."""
    service_stats = events.groupBy("trace_id", "service_name").agg(
        *aliased_columns(
            events="count(*)",
            hot="count_if(is_hot)",
            errors="count_if(is_error)",
            first_ms="min(time_ms)",
            last_ms="max(time_ms)",
        )
    )
    return service_stats.groupBy("trace_id").agg(
        *aliased_columns(
            event_count="sum(events)",
            hot_events="sum(hot)",
            error_count="sum(errors)",
            service_count="count(*)",
            start_ms="min(first_ms)",
            duration_ms="max(last_ms) - min(first_ms)",
            first_service="min(struct(first_ms, service_name)).service_name",
        )
    )


def count_service_transitions(events: DataFrame) -> DataFrame:
    """Count direct service-to-service transitions within traces. Scans in one-minute blocks to handle long traces."""
    order = ["time_ms", "service_name"]
    distinct_events = events.select("trace_id", *order).distinct()
    lagged = with_previous(
        distinct_events, ["trace_id"], order, f"time_ms DIV {MINUTE_MS}", order
    )
    return (
        lagged.filter("previous.service_name != service_name")
        .groupBy(
            *aliased_columns(
                from_service="previous.service_name", to_service="service_name"
            )
        )
        .agg(
            *aliased_columns(
                handoff_count="count(*)",
                trace_count="count(DISTINCT trace_id)",
                avg_gap_ms="avg(time_ms - previous.time_ms)",
            )
        )
    )


def error_origins(events: DataFrame) -> DataFrame:
    """Compute the trace count and mean error delay per origin (first failing) service and affected service."""
    first_errors = (
        events.filter("is_error")
        .groupBy("trace_id", "service_name")
        .agg(*aliased_columns(time_ms="min(time_ms)"))
    )
    return (
        with_sql_columns(
            first_errors,
            origin="min(struct(time_ms, service_name)) OVER (PARTITION BY trace_id)",
        )
        .groupBy(
            *aliased_columns(
                origin_service="origin.service_name", affected_service="service_name"
            )
        )
        .agg(
            *aliased_columns(
                trace_count="count(*)", avg_delay_ms="avg(time_ms - origin.time_ms)"
            )
        )
    )


def hop_distances(
    events: DataFrame, start: str | None = None, least_share: float = 0.1
) -> DataFrame:
    """Compute each service's hop count from ``start`` (by default the busiest service), or null if unreachable.

    An edge must account for at least ``least_share`` of the transitions into its target, which filters out
    coincidental orderings.
    """
    events = materialize(events.select("trace_id", "service_name", "time_ms"))
    nodes = events.groupBy(*aliased_columns(node="service_name")).count()
    start_nodes = (
        nodes.orderBy(F.desc("count"), "node").limit(1)
        if start is None
        else nodes.filter(F.col("node") == start)
    )
    transitions = with_sql_columns(
        count_service_transitions(events),
        share="handoff_count / sum(handoff_count) OVER (PARTITION BY to_service)",
    )
    edges = transitions.filter(f"share >= {least_share}D").selectExpr(
        "from_service AS source", "to_service AS target"
    )
    paths = graphs.shortest_paths(materialize(edges), start_nodes)
    return nodes.join(paths, "node", "left").selectExpr(
        "node AS service_name", "hops", "via AS via_service"
    )


def rank_root_causes(
    origins: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Score services with PageRank over edges from affected services to the origins of their errors."""
    origins = materialize(origins)
    nodes = origins.groupBy(*aliased_columns(node="affected_service")).agg(
        *aliased_columns(
            traces_originated="sum(IF(origin_service = affected_service, trace_count, 0))"
        )
    )
    edges = origins.filter("origin_service != affected_service").selectExpr(
        "affected_service AS source",
        "origin_service AS target",
        "trace_count AS weight",
    )
    scores = graphs.pagerank(nodes.select("node"), edges, damping, tolerance)
    return nodes.join(scores, "node").selectExpr(
        "node AS service_name", "score", "traces_originated"
    )


def cluster_anomalous_windows(
    hot_events: DataFrame, least_events: int = 5
) -> DataFrame:
    """Cluster service windows with at least ``least_events`` anomalies that are consecutive or share a trace.

    Consecutive windows of a service are first merged into one run. Each run in a trace is then linked only to that
    trace's minimum run, so the graph grows with the number of traces rather than the number of window pairs.
    """
    normalised_trace_id = (
        f"IF({is_nonzero_trace_id('trace_id')}, lower(trace_id), NULL)"
    )
    anomalies = assign_tumbling_windows(
        hot_events.filter(GENUINE_ANOMALY), FEATURE_WINDOW_MS
    )
    counts_by_trace = materialize(
        anomalies.groupBy(
            *WINDOW_KEY, *aliased_columns(trace_id=normalised_trace_id)
        ).count()
    )
    counts_by_window = counts_by_trace.groupBy(*WINDOW_KEY).agg(
        *aliased_columns(anomaly_events="sum(count)")
    )
    row_number = (
        "row_number() OVER (PARTITION BY service_name ORDER BY window_start_ms)"
    )
    run_id = f"struct(service_name, window_start_ms DIV {FEATURE_WINDOW_MS} - {row_number} AS run_no)"
    windows = materialize(
        with_sql_columns(
            counts_by_window.filter(f"anomaly_events >= {least_events}"), node=run_id
        )
    )

    trace_nodes = (
        counts_by_trace.filter("trace_id IS NOT NULL")
        .join(windows, list(WINDOW_KEY))
        .select("trace_id", "node")
    )
    min_nodes = trace_nodes.groupBy("trace_id").agg(
        *aliased_columns(target="min(node)")
    )
    edges = trace_nodes.join(min_nodes, "trace_id").selectExpr(
        "node AS source", "target"
    )
    components = graphs.connected_components(windows.select("node").distinct(), edges)

    members = materialize(windows.join(components, "node"))
    clusters = members.groupBy("component").agg(
        *aliased_columns(
            first="min(struct(window_start_ms, service_name))", cluster_size="count(*)"
        )
    )
    return members.join(clusters, "component").selectExpr(
        *WINDOW_KEY,
        "anomaly_events",
        "first.window_start_ms AS cluster_start_ms",
        "first.service_name AS cluster_service",
        "cluster_size",
    )
