"""Host, exception and timestamp reports built from hot events."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_error
from signalyard.functions.times import FEATURE_WINDOW_MS, GRACE_MS, infer_epoch_unit
from signalyard.operators.hot_events import assign_tumbling_windows
from signalyard.operators.ordered import top_n_per_key


def host_pressure(events: DataFrame) -> DataFrame:
    """Aggregate CPU, heap, GC and error metrics per host and five-minute window. Zero readings count as missing."""
    has_heap_metrics = "memory_heap_used_bytes > 0 AND memory_heap_max_bytes > 0"
    host_events = assign_tumbling_windows(
        events.filter("host_name != ''"), FEATURE_WINDOW_MS
    )
    return host_events.groupBy("service_name", "host_name", "window_start_ms").agg(
        *aliased_columns(
            event_count="count(*)",
            error_count=f"count_if({is_error('severity')})",
            cpu_avg="avg(IF(cpu_utilization > 0, cpu_utilization, NULL))",
            heap_ratio_max=f"max(IF({has_heap_metrics}, memory_heap_used_bytes / memory_heap_max_bytes, NULL))",
            gc_pause_total_ms="sum(IF(has_gc_event AND gc_pause_ms > 0, gc_pause_ms, 0D))",
        )
    )


def top_exception_types(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each service's most frequent exception types, with trace counts and first and last seen times."""
    aggregates = {
        "event_count": "count(*)",
        "trace_count": "count(DISTINCT trace_id)",
        "with_stack_trace": "count_if(has_stack_trace)",
        "first_seen_ms": "min(event_time_ms)",
        "last_seen_ms": "max(event_time_ms)",
    }
    stats = (
        events.filter("exception_type != ''")
        .groupBy("service_name", "exception_type")
        .agg(*aliased_columns(**aggregates))
    )
    ranked = top_n_per_key(
        stats, ["service_name"], "event_count DESC, exception_type", limit, "rank_no"
    )
    return ranked.select("service_name", "rank_no", "exception_type", *aggregates)


def timestamp_audit(events: DataFrame) -> DataFrame:
    """Count events per service whose timestamp is unparseable, in the wrong unit, or ahead of the broker timestamp."""
    epoch_unit = f"IF(time_source IN ('millis', 'nanos'), {infer_epoch_unit('CAST(timestamp_text AS BIGINT)')}, NULL)"
    return (
        with_sql_columns(events, unit=epoch_unit)
        .groupBy("service_name")
        .agg(
            *aliased_columns(
                event_count="count(*)",
                unreadable="count_if(time_source = 'record')",
                sent_in_seconds="count_if(unit = 'seconds')",
                sent_in_microseconds="count_if(unit = 'micros')",
                ahead_of_broker=f"count_if(event_time_ms > unix_millis(record_time) + {GRACE_MS})",
            )
        )
    )
