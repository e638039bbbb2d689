"""Rate, error and duration (RED) metrics per service."""

from fractions import Fraction

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_error
from signalyard.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    truncate_timestamp,
)
from signalyard.operators.log_reports import with_stored_features
from signalyard.operators.percentiles import histogram, summarise_histogram
from signalyard.storage.scratch import materialize

MINUTE_KEY = ("service_name", "window_start")
# At this size a KLL sketch has a rank error well under 1%.
_SKETCH_SIZE = 800
_BURN_PERIODS_MS = {"5m": 5 * MINUTE_MS, "1h": HOUR_MS, "30d": 30 * DAY_MS}


def _logs_to_requests(logs: DataFrame) -> DataFrame:
    return with_sql_columns(
        with_stored_features(logs, "latency_ms"),
        window_start=truncate_timestamp("event_time", MINUTE_MS),
    )


def _count_latencies(requests: DataFrame, **counters: str) -> DataFrame:
    return histogram(
        requests,
        MINUTE_KEY,
        "latency_ms",
        error_count=f"count_if({is_error('severity')})",
        **counters,
    )


def latency_counts(logs: DataFrame) -> DataFrame:
    """Count log rows and errors per service, minute and latency. These partial aggregates merge exactly by union."""
    return _count_latencies(_logs_to_requests(logs))


def metrics_from_counts(counts: DataFrame, *counters: str) -> DataFrame:
    """Compute RED metrics per service and minute from materialised ``latency_counts``."""
    percentiles = {"p95_latency_ms": 95, "p99_latency_ms": 99}
    return summarise_histogram(
        counts, MINUTE_KEY, percentiles, interpolate=True
    ).selectExpr(
        *MINUTE_KEY,
        "sample_count AS total_requests",
        *counters,
        "error_count",
        "mean AS avg_latency_ms",
        *percentiles,
    )


def minute_metrics(logs: DataFrame) -> DataFrame:
    """Compute RED metrics per service and minute. A missing latency counts as 0."""
    return metrics_from_counts(materialize(latency_counts(logs)))


def all_traffic_metrics(logs: DataFrame, hot_events: DataFrame) -> DataFrame:
    """Compute ``minute_metrics`` over stored and hot events, since routing keeps most errors out of the log table."""
    hot_requests = with_sql_columns(
        hot_events,
        window_start=truncate_timestamp("timestamp_millis(event_time_ms)", MINUTE_MS),
    )
    counts = _count_latencies(_logs_to_requests(logs), hot_requests="0L").unionByName(
        _count_latencies(hot_requests, hot_requests="count(*)")
    )
    metrics = with_sql_columns(
        metrics_from_counts(materialize(counts), "hot_requests"),
        window_start="unix_millis(window_start)",
    )
    return metrics.withColumnRenamed("window_start", "window_start_ms")


def request_counts(logs: DataFrame, hot_events: DataFrame) -> DataFrame:
    """Compute only the ``total_requests`` and ``error_count`` of ``all_traffic_metrics``, without parsing latencies."""
    stored_events = logs.selectExpr(
        "service_name", "severity", "unix_millis(event_time) AS event_time_ms"
    )
    return (
        stored_events.union(hot_events.select(*stored_events.columns))
        .groupBy(
            "service_name",
            *aliased_columns(window_start_ms=floor_to("event_time_ms", MINUTE_MS)),
        )
        .agg(
            *aliased_columns(
                total_requests="count(*)",
                error_count=f"count_if({is_error('severity')})",
            )
        )
    )


def budget_burn(
    minute_counts: DataFrame, error_budget: float = 0.01, paging_threshold: float = 14.4
) -> DataFrame:
    """Compute burn rates for each minute: the error rate of each trailing period as a multiple of ``error_budget``.

    ``is_burning`` is true while both the 5-minute and 1-hour rates exceed ``paging_threshold``, compared using integer
    arithmetic. A period's sum is the difference of two running sums, as Spark would recompute a sliding frame per row.
    """

    def running_sum(column: str, frame_end: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"coalesce(sum({column}) OVER (PARTITION BY service_name ORDER BY window_start_ms {frame}), 0)"

    period_sums = {
        f"{column}_{period}": f"{running_sum(column, 'CURRENT ROW')} - {running_sum(column, f'{period_ms} PRECEDING')}"
        for period, period_ms in _BURN_PERIODS_MS.items()
        for column in ("error_count", "total_requests")
    }
    numerator, denominator = (
        Fraction(str(error_budget)) * Fraction(str(paging_threshold))
    ).as_integer_ratio()
    breach_conditions = (
        f"{denominator} * error_count_{period} > {numerator} * total_requests_{period}"
        for period in ("5m", "1h")
    )
    return with_sql_columns(minute_counts, **period_sums).selectExpr(
        "service_name",
        "window_start_ms",
        *(
            f"error_count_{period} / total_requests_{period} / {error_budget}D AS burn_{period}"
            for period in _BURN_PERIODS_MS
        ),
        f"{' AND '.join(breach_conditions)} AS is_burning",
    )


def service_health_summary(metrics: DataFrame, now_micros: int) -> DataFrame:
    """Summarise each service's last hour of minute metrics. Percentiles cannot be averaged, so the max is reported."""
    since_micros = now_micros - HOUR_MS * 1000
    recent = metrics.filter(
        f"window_start > timestamp_micros({since_micros}) AND window_start <= timestamp_micros({now_micros})"
    )
    return recent.groupBy("service_name").agg(
        *aliased_columns(
            active_minutes="count(*)",
            total_requests="sum(total_requests)",
            error_count="sum(error_count)",
            requests_per_sec="sum(total_requests) / 3600",
            error_rate="sum(error_count) / sum(total_requests)",
            avg_latency_ms="sum(avg_latency_ms * total_requests) / sum(total_requests)",
            worst_p99_ms="max(p99_latency_ms)",
        )
    )


def partial_summaries(logs: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size summary per service, event minute and insertion minute."""
    return (
        _logs_to_requests(logs)
        .groupBy(
            *MINUTE_KEY,
            *aliased_columns(
                inserted_minute=truncate_timestamp("inserted_at", MINUTE_MS)
            ),
        )
        .agg(
            *aliased_columns(
                total_requests="count(*)",
                error_count=f"count_if({is_error('severity')})",
                latency_sum_ms="sum(latency_ms)",
                latency_sketch=f"kll_sketch_agg_double(latency_ms, {_SKETCH_SIZE})",
            )
        )
    )


def roll_up(partials: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Merge ``partial_summaries`` into longer windows. Counts and means are exact, percentiles approximate."""
    merged = partials.groupBy(
        "service_name",
        *aliased_columns(window_start=truncate_timestamp("window_start", window_ms)),
    ).agg(
        *aliased_columns(
            partial_count="count(*)",
            total_requests="sum(total_requests)",
            error_count="sum(error_count)",
            avg_latency_ms="sum(latency_sum_ms) / sum(total_requests)",
            sketch=f"kll_merge_agg_double(latency_sketch, {_SKETCH_SIZE})",
        )
    )
    return with_sql_columns(
        merged,
        p95_latency_ms="kll_sketch_get_quantile_double(sketch, 0.95D)",
        p99_latency_ms="kll_sketch_get_quantile_double(sketch, 0.99D)",
    ).drop("sketch")
