"""Synthetic JSON requests for load tests and demos, generated in parallel."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import format_iso_timestamp

SERVICE_COUNT = 8
EVENTS_PER_TRACE = 4

# Weight, severity, HTTP status and body; "%d" is a placeholder for a random number.
_EVENT_TEMPLATES = (
    (50, "INFO", 200, "answered a call, duration=%dms"),
    (20, "DEBUG", 200, "found entry %d in the cache"),
    (10, "INFO", 204, "readiness probe %d passed"),
    (6, "WARN", 200, "full GC took %d ms"),
    (4, "WARN", 401, "invalid token on session %d"),
    (4, "ERROR", 502, "connection refused by node %d"),
    (4, "ERROR", 500, "IllegalStateException at app.Cart.total(Cart.java:%d)"),
    (2, "CRITICAL", 503, "out of memory after %d allocations"),
)


def generate_requests(
    spark: SparkSession,
    count: int,
    start_ms: int,
    requests_per_second: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Deterministically generate ``count`` valid requests matching ``schemas.HTTP_EVENTS``."""

    def random_int_sql(salt: str, upper_bound: int) -> str:
        return f"CAST(pmod(xxhash64(id, '{salt}', {seed}), {upper_bound}) AS INT)"

    weighted_templates = ", ".join(
        f"array_repeat(named_struct('severity', '{severity}', 'status', {status}, 'body', '{body}'), {weight})"
        for weight, severity, status, body in _EVENT_TEMPLATES
    )
    sampled_events = with_sql_columns(
        spark.range(count),
        kind=f"concat({weighted_templates})[{random_int_sql('kind', sum(weight for weight, *_ in _EVENT_TEMPLATES))}]",
        received_at=f"timestamp_micros({start_ms * 1000} + id * 1000000 DIV {requests_per_second})",
    )
    event_sql = f"""struct(
        {format_iso_timestamp("received_at")} AS timestamp,
        md5(concat_ws('/', id DIV {EVENTS_PER_TRACE}, {seed})) AS trace_id,
        left(md5(concat_ws('/', 'span', id, {seed})), 16) AS span_id,
        struct(concat('service-', {random_int_sql("service", SERVICE_COUNT)}) AS name) AS service,
        kind.severity AS severity,
        format_string(kind.body, 1 + {random_int_sql("number", 900)}) AS body,
        kind.status AS http_status)"""
    return sampled_events.select(
        *aliased_columns(
            request_id="id",
            received_at="received_at",
            router_node="'synthetic'",
            payload=f"to_json({event_sql})",
        )
    )
