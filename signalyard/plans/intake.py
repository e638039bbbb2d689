"""Intake queries: decoding, validation, per-event features, routing and dead-letter handling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns
from signalyard.jobs.backfill import backfill
from signalyard.jobs.dead_letter_replay import replay_dead_letters
from signalyard.jobs.exports import export_sampled_traces
from signalyard.operators import dead_letters, routing
from signalyard.operators.event_features import extract_features, flatten_resources
from signalyard.operators.intake import (
    EVENT_KEY,
    decode_http,
    flatten_otlp,
    intake_events,
)
from signalyard.operators.validation import validate_context
from signalyard.plans.inputs import read_intakes, new_job_folders, new_output_folder
from signalyard.schemas import EVENT_FEATURES, RESOURCE_FLAT
from signalyard.sources.routes import read_route
from signalyard.sources.tables import read_folder, read_table, table_path
from signalyard.storage.messages import publish_by_column, with_partition_offsets
from signalyard.streaming.intake import TRACE_BURSTS, run_router, run_trace_buffer
from signalyard.streaming.runtime import BACKLOG

_ROUTE_COLUMNS = (
    *EVENT_KEY,
    "route",
    "trace_id",
    "service_name",
    "invalid_reason",
    "anomaly_reason",
    "log_body_category",
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake_events(*read_intakes(spark, data_dir))


def _read_processed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.process_events(_read_events(spark, data_dir))


def _read_event_features(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return extract_features(_read_events(spark, data_dir)).select(*EVENT_KEY, *names)


def _intake_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "http_events"), table_path(data_dir, "otlp_exports")


def http_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each JSON request into typed fields and flag malformed payloads."""
    return decode_http(read_table(spark, data_dir, "http_events")).select(
        "request_id",
        "is_broken",
        "timestamp_text",
        "trace_id",
        "span_id",
        "severity",
        "flat_service_name",
        "nested_service_name",
        "body",
        "preflagged",
    )


def otlp_log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten OTLP exports to one row per log record, with its resource and scope fields."""
    return flatten_otlp(read_table(spark, data_dir, "otlp_exports")).select(
        "request_id",
        "record_no",
        "service_name",
        "host_name",
        "scope_name",
        "time_unix_nano",
        "trace_id",
        "span_id",
        "severity",
        "body",
        "attribute_count",
    )


def intake_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the HTTP and OTLP events under a common schema."""
    fields = (
        "timestamp_text",
        "trace_id",
        "span_id",
        "service_name",
        "severity",
        "body",
    )
    return _read_events(spark, data_dir).select(
        *EVENT_KEY, "received_at", "router_node", *fields
    )


def context_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event's trace ID, span ID and service name, and fill missing fields with defaults."""
    return validate_context(_read_events(spark, data_dir)).select(
        *EVENT_KEY,
        "is_invalid",
        "invalid_reason",
        "validation_warning",
        "timestamp_text",
        "service_name",
        "severity",
        "aggregator_received_at",
        "aggregator_node",
    )


def severity_body_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's severity level, body size and stack trace flag."""
    return _read_event_features(
        spark,
        data_dir,
        "severity_num",
        "high_severity",
        "log_body_length_bytes",
        "has_stack_trace",
    )


def body_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's log body category."""
    return _read_event_features(spark, data_dir, "log_body_category")


def gc_exception_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's GC pause and exception features."""
    return _read_event_features(
        spark,
        data_dir,
        "has_gc_event",
        "gc_pause_ms",
        "has_exception",
        "exception_type",
    )


def connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's latency, connection failure and connection pool wait features."""
    return _read_event_features(
        spark,
        data_dir,
        "latency_ms",
        "connection_failure",
        "has_pool_wait",
        "connection_wait_ms",
    )


def retry_http_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's retry attempt and HTTP status features."""
    columns = (
        "retry_attempt",
        "http_status",
        "http_status_class",
        "is_server_error",
        "is_client_error",
    )
    return _read_event_features(spark, data_dir, *columns)


def span_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's span duration and the source it was derived from."""
    return _read_event_features(spark, data_dir, "span_duration_ms", "duration_source")


def resource_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's host, CPU and heap attributes into top-level columns."""
    flattened = flatten_resources(validate_context(_read_events(spark, data_dir)))
    return flattened.select(*EVENT_KEY, "service_name", *RESOURCE_FLAT.names)


def event_feature_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's full feature set and its ``is_metric`` flag."""
    return _read_event_features(spark, data_dir, *EVENT_FEATURES.names, "is_metric")


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's anomaly flag, security flag and anomaly reason."""
    return _read_processed_events(spark, data_dir).select(
        *EVENT_KEY, "is_anomalous", "is_security_flag", "anomaly_reason"
    )


def event_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the router, returning each event's routes without publishing."""
    return routing.explode_routes(_read_processed_events(spark, data_dir)).select(
        *_ROUTE_COLUMNS
    )


def route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per route and minute, with the potential hot-route savings from sampling metric events."""
    return routing.route_volume(_read_processed_events(spark, data_dir))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dead letters by sender and rejection reason."""
    return dead_letters.summarise_dead_letters(_read_processed_events(spark, data_dir))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dead letters, replay the repairable ones, and return the outcome of each."""
    routes_dir = new_output_folder(spark, "replay")
    dlq_messages = routing.routed_messages(
        _read_processed_events(spark, data_dir).filter("is_invalid")
    ).filter("route = 'dlq'")
    publish_by_column(
        with_partition_offsets(dlq_messages, 0), "route", routes_dir, "backlog"
    )
    return replay_dead_letters(spark, routes_dir).selectExpr(
        *EVENT_KEY,
        "old_reason",
        "invalid_reason AS new_reason",
        "trace_id",
        "span_id",
        "outcome",
    )


def trace_tail_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all anomalous traces and a 10% sample of the rest, and report which were retained."""
    return export_sampled_traces(
        _read_processed_events(spark, data_dir), new_output_folder(spark, "sampling")
    )


def intake_router_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream HTTP and OTLP events through the router and return the messages published to each route."""
    output_dir, checkpoint_dir = new_job_folders(spark, "router")
    run_router(spark, *_intake_paths(data_dir), output_dir, checkpoint_dir, BACKLOG)
    route_dfs = (
        with_sql_columns(read_route(spark, f"{output_dir}/{route}"), route=f"'{route}'")
        for route in routing.ROUTES
    )
    messages = with_sql_columns(
        reduce(DataFrame.union, route_dfs),
        log_body_category="ml_features.log_body_category",
    )
    return messages.select(*_ROUTE_COLUMNS)


def stream_trace_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream HTTP and OTLP events through the trace buffer and return each trace's activity bursts."""
    output_dir, checkpoint_dir = new_job_folders(spark, "trace-buffer")
    run_trace_buffer(
        spark, *_intake_paths(data_dir), output_dir, checkpoint_dir, BACKLOG
    )
    return read_folder(spark, output_dir, TRACE_BURSTS)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables from the raw intake data and return their row counts per service."""
    return backfill(
        *read_intakes(spark, data_dir), new_output_folder(spark, "backfill")
    )
