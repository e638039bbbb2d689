"""Extract per-event features from the log body, fields and attributes."""

from pyspark.sql import DataFrame

from signalyard.functions import body_patterns as patterns
from signalyard.functions.columns import with_sql_columns, case_when
from signalyard.functions.loose_json import (
    DIGITS,
    coerce_to_double,
    coerce_to_long,
    string_of,
)
from signalyard.functions.times import EPOCH_NANOS_THRESHOLD

# Numeric level for each severity name. Unknown names default to INFO.
SEVERITY_LEVELS = {
    "TRACE": 0,
    "DEBUG": 1,
    "INFO": 2,
    "WARN": 3,
    "WARNING": 3,
    "ERROR": 4,
    "CRITICAL": 5,
    "FATAL": 5,
}
# Minimum status code for each HTTP status class.
HTTP_CLASSES = {"5xx": 500, "4xx": 400, "3xx": 300, "2xx": 200}


def extract_features(events: DataFrame) -> DataFrame:
    """Add the ``schemas.EVENT_FEATURES`` columns, plus ``has_pool_wait``, ``duration_source`` and ``is_metric``.

    Features are top-level columns and never null, so a query evaluates only the patterns for the features it selects.
    """
    severity_cases = " ".join(
        f"WHEN '{name}' THEN {level}" for name, level in SEVERITY_LEVELS.items()
    )
    extracted = with_sql_columns(
        patterns.with_searchable_body(
            with_sql_columns(events, severity_upper="upper(severity)")
        ),
        severity_num=f"CASE severity_upper {severity_cases} ELSE {SEVERITY_LEVELS['INFO']} END",
        log_body_length_bytes="octet_length(body_text)",
        log_body_category=patterns.body_category(),
        has_stack_trace=patterns.STACK_TRACE.found(),
        has_gc_event=patterns.GC_EVENT.found(),
        has_exception=patterns.EXCEPTION.found(),
        connection_failure=patterns.CONNECTION_FAILURE.found(),
        pool_wait_text=patterns.POOL_WAIT.captured(),
        retry_text=patterns.RETRY_NUMBER.captured(),
        declared_retries=f"coalesce({coerce_to_long('retry_value')}, 0)",
        http_status=f"coalesce({coerce_to_long('http_status_value')}, 0)",
        start_nanos=f"coalesce(IF(end_value IS NULL, 0, {coerce_to_long('start_value', DIGITS)}), 0)",
        end_nanos=f"coalesce({coerce_to_long('end_value', DIGITS)}, 0)",
    )
    mentions_latency = f"connection_failure OR {patterns.LATENCY_MENTION.found()}"
    derived = with_sql_columns(
        extracted,
        high_severity=f"severity_num >= {SEVERITY_LEVELS['ERROR']}",
        gc_pause_ms=_double_or_zero(
            f"IF(has_gc_event, {patterns.MILLISECONDS.captured()}, NULL)"
        ),
        exception_type=f"coalesce(IF(has_exception, {patterns.EXCEPTION_TYPE.captured()}, NULL), '')",
        latency_ms=_double_or_zero(
            f"IF({mentions_latency}, {patterns.LATENCY_VALUE.captured()}, NULL)"
        ),
        has_pool_wait="pool_wait_text IS NOT NULL",
        connection_wait_ms=_double_or_zero("pool_wait_text"),
        retry_attempt="""IF(retry_text IS NULL, declared_retries,
                            greatest(declared_retries, coalesce(try_cast(retry_text AS BIGINT), 0)))""",
        http_status_class=case_when(
            (
                (name, f"http_status >= {min_status}")
                for name, min_status in HTTP_CLASSES.items()
            ),
            "",
        ),
        duration_source=case_when(
            [
                ("attribute", "span_duration_value IS NOT NULL"),
                ("field", "duration_value IS NOT NULL"),
                (
                    "timestamps",
                    f"end_nanos > greatest(start_nanos, {EPOCH_NANOS_THRESHOLD})",
                ),
            ],
            "none",
        ),
    )
    return with_sql_columns(
        derived,
        is_server_error="http_status_class = '5xx'",
        is_client_error="http_status_class = '4xx'",
        span_duration_ms=f"""coalesce(CASE duration_source
            WHEN 'attribute' THEN {coerce_to_double("span_duration_value")}
            WHEN 'field' THEN {coerce_to_double("duration_value")}
            WHEN 'timestamps' THEN CAST(CAST(end_nanos AS DECIMAL(20, 0)) - start_nanos AS DOUBLE) / 1e6
        END, 0D)""",
        is_metric="""high_severity OR has_gc_event OR has_exception OR connection_failure OR has_pool_wait
                     OR retry_attempt > 0 OR http_status_class = '5xx'""",
    ).drop(
        "severity_upper",
        "pool_wait_text",
        "retry_text",
        "declared_retries",
        "start_nanos",
        "end_nanos",
    )


def _double_or_zero(expr: str) -> str:
    return f"coalesce(CAST({expr} AS DOUBLE), 0D)"


def flatten_resources(events: DataFrame) -> DataFrame:
    """Add the ``schemas.RESOURCE_FLAT`` columns. Missing or invalid numeric values default to 0."""
    return with_sql_columns(
        events,
        host_name=f"IF(host_value IS NULL, NULL, coalesce({string_of('host_value')}, ''))",
        cpu_utilization=f"coalesce({coerce_to_double('cpu_value')}, 0D)",
        memory_heap_used_bytes=f"coalesce({coerce_to_long('heap_used_value')}, 0)",
        memory_heap_max_bytes=f"coalesce({coerce_to_long('heap_max_value')}, 0)",
    )
