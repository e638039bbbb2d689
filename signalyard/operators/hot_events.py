"""Decode records from the hot topic."""

from pyspark.sql import Column, DataFrame

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.functions.loose_json import (
    DIGITS,
    as_number,
    string_of,
    string_or_integer_text,
    with_json_object,
)
from signalyard.functions.times import EPOCH_NANOS_THRESHOLD, floor_to, parse_timestamp
from signalyard.schemas import HOT_HEADER, HOT_MESSAGE

WINDOW_KEY = ("service_name", "window_start_ms")


def decode_hot_events(
    records: DataFrame, with_features: bool = True, guess_time_units: bool = False
) -> DataFrame:
    """Parse each record into a typed event, keeping the input columns.

    Records that are not JSON objects are dropped. Feature and resource values of the wrong type default to false, 0
    or an empty string; set ``with_features=False`` to skip those columns and parse faster. Unparseable timestamps fall
    back to the broker timestamp. With ``guess_time_units``, epoch seconds and microseconds are also accepted.
    """
    schema = HOT_MESSAGE if with_features else HOT_HEADER
    messages = with_json_object(records, "record_value", schema, "message").filter(
        "message IS NOT NULL"
    )
    timestamped = with_sql_columns(
        messages, timestamp_text=string_or_integer_text("message.timestamp")
    )
    time_sources = [
        ("record", "sent_time IS NULL"),
        ("iso", f"timestamp_text NOT RLIKE r'{DIGITS}'"),
        ("nanos", f"try_cast(timestamp_text AS BIGINT) > {EPOCH_NANOS_THRESHOLD}"),
    ]
    return with_sql_columns(
        timestamped, sent_time=parse_timestamp("timestamp_text", guess_time_units)
    ).select(
        *records.columns,
        "timestamp_text",
        *aliased_columns(
            event_time_ms="unix_millis(coalesce(sent_time, record_time))",
            time_source=case_when(time_sources, "millis"),
            service_name=f"coalesce({string_of('message.service_name')}, 'unknown')",
            severity=f"coalesce(upper({string_of('message.severity')}), 'INFO')",
            trace_id=string_of("message.trace_id"),
            span_id=string_of("message.span_id"),
            anomaly_reason=string_of("message.anomaly_reason"),
            is_anomalous="message.is_anomalous IS TRUE",
            is_security_flag="message.is_security_flag IS TRUE",
        ),
        *(
            _feature_columns("message.ml_features", "message.resource_flat")
            if with_features
            else ()
        ),
    )


def _feature_columns(features: str, resources: str) -> list[Column]:
    return aliased_columns(
        has_features=f"{features} IS NOT NULL",
        severity_num=_long_or_zero(f"{features}.severity_num"),
        log_body_length_bytes=_long_or_zero(f"{features}.log_body_length_bytes"),
        has_stack_trace=f"{features}.has_stack_trace IS TRUE",
        log_body_category=_string_or_empty(f"{features}.log_body_category"),
        has_gc_event=f"{features}.has_gc_event IS TRUE",
        gc_pause_ms=_double_or_zero(f"{features}.gc_pause_ms"),
        exception_type=_string_or_empty(f"{features}.exception_type"),
        latency_ms=_double_or_zero(f"{features}.latency_ms"),
        connection_failure=f"{features}.connection_failure IS TRUE",
        connection_wait_ms=_double_or_zero(f"{features}.connection_wait_ms"),
        retry_attempt=_long_or_zero(as_number(f"{features}.retry_attempt", "BIGINT")),
        http_status_class=_string_or_empty(f"{features}.http_status_class"),
        span_duration_ms=_double_or_zero(f"{features}.span_duration_ms"),
        host_name=_string_or_empty(f"{resources}.host_name"),
        cpu_utilization=_double_or_zero(f"{resources}.cpu_utilization"),
        memory_heap_used_bytes=_long_or_zero(f"{resources}.memory_heap_used_bytes"),
        memory_heap_max_bytes=_long_or_zero(f"{resources}.memory_heap_max_bytes"),
    )


def _string_or_empty(expr: str) -> str:
    return f"coalesce({string_of(expr)}, '')"


def _double_or_zero(expr: str) -> str:
    return f"coalesce({expr}, 0D)"


def _long_or_zero(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS BIGINT), 0)"


def assign_tumbling_windows(events: DataFrame, width_ms: int) -> DataFrame:
    """Add ``window_start_ms``, the start of each event's tumbling event-time window."""
    return with_sql_columns(events, window_start_ms=floor_to("event_time_ms", width_ms))
