"""Flag anomalous events and build the messages for the hot, cold and dead-letter routes."""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions.body_patterns import SECURITY
from signalyard.functions.columns import (
    with_sql_columns,
    case_when,
    aliased_columns,
    struct_of,
)
from signalyard.functions.times import MINUTE_MS, truncate_timestamp
from signalyard.operators.event_features import (
    SEVERITY_LEVELS,
    extract_features,
    flatten_resources,
)
from signalyard.operators.validation import validate_context

HIGH_LATENCY_MS = 5000
HIGH_GC_PAUSE_MS = 200
METRIC_SAMPLE_RATE = 0.1
SAMPLED_METRIC = "sampled_metric"

ROUTES = ("hot", "cold", "dlq")
BROKEN = "broken"
# The hot route is compressed for speed, the others for size.
ROUTE_CODECS = {"hot": "snappy", "cold": "zstd", "dlq": "zstd", BROKEN: "zstd"}

# Matches anomalous events, excluding those flagged only by metric sampling.
GENUINE_ANOMALY = f"(is_anomalous AND NOT anomaly_reason <=> '{SAMPLED_METRIC}')"

_JSON_OPTIONS = (
    r"map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX')"
)


def flag_anomalies(
    events: DataFrame, sample_rate: float = METRIC_SAMPLE_RATE
) -> DataFrame:
    """Add ``is_security_flag``, ``anomaly_reason`` and ``is_anomalous`` to events with extracted features.

    Metric events with no other anomaly reason are flagged as samples if received in the first ``sample_rate`` fraction
    of a second. Sampling depends only on stored data, so it is deterministic on replay.
    """
    is_sampled = (
        f"pmod(unix_micros(received_at), 1000000) < {round(sample_rate * 1_000_000)}"
    )
    reason = case_when(
        [
            ("security_event", "is_security_flag"),
            ("exception_detected", "has_exception"),
            ("high_latency", f"latency_ms > {HIGH_LATENCY_MS}"),
            ("server_error", "is_server_error"),
            ("connection_failure", "connection_failure"),
            ("high_gc_pause", f"gc_pause_ms > {HIGH_GC_PAUSE_MS}"),
            ("critical_severity", f"severity_num = {SEVERITY_LEVELS['CRITICAL']}"),
            (SAMPLED_METRIC, f"is_metric AND NOT preflagged AND {is_sampled}"),
        ]
    )
    with_reason = with_sql_columns(
        with_sql_columns(events, is_security_flag=SECURITY.found()),
        anomaly_reason=reason,
    )
    return with_sql_columns(
        with_reason, is_anomalous="anomaly_reason IS NOT NULL OR preflagged"
    )


def assign_routes(events: DataFrame, all_metrics_hot: bool = True) -> DataFrame:
    """Add ``is_hot`` and ``is_cold``. Invalid events go to the DLQ and may also be hot; valid non-hot events are cold.

    If ``all_metrics_hot`` is false, normal metric events take the hot route only when sampled.
    """
    hot_condition = "is_anomalous OR is_security_flag" + (
        " OR is_metric" if all_metrics_hot else ""
    )
    return with_sql_columns(
        with_sql_columns(events, is_hot=hot_condition),
        is_cold="NOT is_hot AND NOT is_invalid",
    )


def process_events(events: DataFrame, all_metrics_hot: bool = True) -> DataFrame:
    """Validate, enrich, flag and route intake events, including invalid ones, in one stage without a shuffle."""
    enriched = flatten_resources(extract_features(validate_context(events)))
    return assign_routes(flag_anomalies(enriched), all_metrics_hot)


def explode_routes(processed_events: DataFrame) -> DataFrame:
    """Return one row per event and ``route``. A malformed payload gets the pseudo-route ``broken``."""
    routes = f"""CASE
        WHEN is_broken THEN array('{BROKEN}')
        WHEN is_hot AND is_invalid THEN array('hot', 'dlq')
        WHEN is_hot THEN array('hot')
        WHEN is_invalid THEN array('dlq')
        ELSE array('cold')
    END"""
    return processed_events.selectExpr("*", f"explode({routes}) AS route")


def with_message_fields(processed_events: DataFrame) -> DataFrame:
    """Add the columns of ``schemas.ROUTED_MESSAGE`` that processed events do not have yet."""
    return with_sql_columns(
        processed_events,
        timestamp="timestamp_text",
        ml_features=struct_of(schemas.EVENT_FEATURES.names),
        resource_flat=struct_of(schemas.RESOURCE_FLAT.names),
    )


def message_json() -> str:
    """Build the SQL expression that serialises a row's ``schemas.ROUTED_MESSAGE`` columns to JSON."""
    return f"to_json({struct_of(schemas.ROUTED_MESSAGE.names)}, {_JSON_OPTIONS})"


def routed_messages(processed_events: DataFrame) -> DataFrame:
    """Return the ``route``, ``record_time``, ``record_key`` and ``record_value`` of every message to publish.

    Hot and cold messages are keyed by trace ID, so that a broker keeps a trace in one partition.
    """
    malformed_json = (
        "to_json(struct(source, request_id, router_node, broken_payload AS payload))"
    )
    return with_message_fields(explode_routes(processed_events)).select(
        "route",
        *aliased_columns(
            record_time="received_at",
            record_key="IF(route IN ('hot', 'cold'), trace_id, NULL)",
            record_value=f"IF(is_broken, {malformed_json}, {message_json()})",
        ),
    )


def route_volume(processed_events: DataFrame) -> DataFrame:
    """Count events per route and arrival minute, with the fraction of hot load that metric sampling would save."""
    counts = processed_events.groupBy(
        *aliased_columns(window_start=truncate_timestamp("received_at", MINUTE_MS))
    ).agg(
        *aliased_columns(
            event_count="count(*)",
            hot_events="count_if(is_hot)",
            cold_events="count_if(is_cold)",
            dead_letters="count_if(is_invalid)",
            hot_per_sec="count_if(is_hot) / 60",
            cold_per_sec="count_if(is_cold) / 60",
            sampled_hot_events="count_if(is_anomalous)",
        )
    )
    return with_sql_columns(
        counts, hot_saving="try_divide(hot_events - sampled_hot_events, hot_events)"
    )
