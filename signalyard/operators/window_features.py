"""Per-service features over five-minute windows of hot events.

Counts and means are pre-aggregated before the shuffle, distinct counts shuffle by value, and percentiles come from
``percentiles.summarise_histogram``. No task ever holds all the events of a window.

The full feature set is computed from partial aggregates ("partials"), which merge by union and scale with the number
of distinct values in a window rather than its event count. Each partial counts the events in a window that share one
combination of attributes, one latency, one body size or one trace id, as indicated by the ``part`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from signalyard.functions.body_patterns import DEFAULT_CATEGORY
from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_error, is_warning
from signalyard.functions.times import FEATURE_WINDOW_MS
from signalyard.operators.hot_events import WINDOW_KEY, assign_tumbling_windows
from signalyard.operators.ordered import top_n_per_key
from signalyard.operators.percentiles import histogram, summarise_histogram
from signalyard.storage.scratch import materialize

WINDOW_SECONDS = FEATURE_WINDOW_MS // 1000
TRACE_EXAMPLES = 50
SEQUENCE_STEPS = 12
_ARRIVAL_ORDER = ("record_time", "partition_no", "record_offset")

# Log categories in feature vector order.
CATEGORIES = (
    "gc_event",
    "oom_error",
    "connection_timeout",
    "connection_refused",
    "connection_pool_wait",
    "db_query_error",
    "auth_failure",
    "permission_denied",
    "http_client_error",
    "http_server_error",
    "thread_pool_exhaustion",
    "circuit_breaker_open",
    "retry_exhausted",
    "stack_trace",
    "startup_shutdown",
    "health_check",
    DEFAULT_CATEGORY,
)

VOLUME_FEATURES = ("event_count", "error_count", "warn_count", "trace_count_distinct")
RATE_FEATURES = (
    "error_rate",
    "error_velocity",
    "stack_trace_ratio",
    "server_error_rate",
)
LATENCY_FEATURES = (
    "latency_avg_ms",
    "latency_p50_ms",
    "latency_p95_ms",
    "latency_p99_ms",
    "latency_p99_p50_ratio",
)
GC_FEATURES = ("gc_event_count", "gc_pause_max_ms", "gc_pause_avg_ms")
DEPENDENCY_FEATURES = (
    "connection_failure_count",
    "connection_wait_avg_ms",
    "retry_total",
)
DISTRIBUTION_FEATURES = (
    "severity_entropy",
    "exception_type_cardinality",
    "log_body_size_avg_bytes",
    "log_body_size_p95_bytes",
)
CATEGORY_FEATURES = tuple(f"{category}_share" for category in CATEGORIES)
SECURITY_FEATURES = ("security_event_count",)

FEATURE_NAMES = (
    *VOLUME_FEATURES,
    *RATE_FEATURES,
    *LATENCY_FEATURES,
    *GC_FEATURES,
    *DEPENDENCY_FEATURES,
    *DISTRIBUTION_FEATURES,
    *CATEGORY_FEATURES,
    *SECURITY_FEATURES,
)

_EVENT_ATTRIBUTES = (
    "is_error",
    "is_warning",
    "is_anomalous",
    "is_security_flag",
    "has_stack_trace",
    "is_server_error",
    "has_gc_event",
    "connection_failure",
    "severity_num",
    "category_no",
    "exception_type",
)
# Per-event measures that are summed for each combination of attributes.
_ADDITIVE_MEASURES = {
    "weight": "1L",
    "gc_pauses": "IF(gc_pause_ms IS NULL, 0L, 1L)",
    "gc_pause_sum": "gc_pause_ms",
    "waits": "IF(connection_wait_ms IS NULL, 0L, 1L)",
    "wait_sum": "connection_wait_ms",
    "retries": "CAST(retry_attempt AS DECIMAL(38, 0))",
}
_VALUE_PARTS = ("latency", "body_size", "trace_id")
FEATURE_PARTS = ("traits", *_VALUE_PARTS)


def _weighted_count(condition: str) -> str:
    return f"sum(IF({condition}, weight, 0L))"


def _weighted_share(condition: str) -> str:
    return f"{_weighted_count(condition)} / sum(weight)"


def _severity_entropy(levels: range = range(6)) -> str:
    """Build SQL for Shannon entropy in bits. The inner rounding keeps floating-point noise from deciding a tie."""
    total = _weighted_count(f"severity_num BETWEEN {levels[0]} AND {levels[-1]}")
    shares = (
        f"try_divide({_weighted_count(f'severity_num = {level}')}, {total})"
        for level in levels
    )
    entropy_terms = " + ".join(
        f"coalesce({share} * log2({share}), 0D)" for share in shares
    )
    return f"round(round(abs({entropy_terms}), 12), 3)"


_VOLUME = {
    "event_count": "sum(weight)",
    "error_count": _weighted_count("is_error"),
    "warn_count": _weighted_count("is_warning"),
    "anomaly_count": _weighted_count("is_anomalous"),
    "security_event_count": _weighted_count("is_security_flag"),
    "error_rate": _weighted_share("is_error"),
    "stack_trace_ratio": _weighted_share("has_stack_trace"),
    "server_error_rate": _weighted_share("is_server_error"),
}
_GC_AND_DEPENDENCIES = {
    "gc_event_count": _weighted_count("has_gc_event"),
    "gc_pause_max_ms": "coalesce(max(gc_pause_ms), 0D)",
    "gc_pause_avg_ms": "coalesce(try_divide(sum(gc_pause_sum), sum(gc_pauses)), 0D)",
    "connection_failure_count": _weighted_count("connection_failure"),
    "connection_wait_avg_ms": "coalesce(try_divide(sum(wait_sum), sum(waits)), 0D)",
    # The decimal sum is exact. Clamp it to the BIGINT range to avoid overflow.
    "retry_total": f"bigint(least(greatest(sum(retries), {-(2**63)}L), {2**63 - 1}L))",
}
_ENTROPY = {"severity_entropy": _severity_entropy()}
_CATEGORY_SHARES = {
    name: _weighted_share(f"category_no = {number}")
    for number, name in enumerate(CATEGORY_FEATURES, 1)
}
_TRACES = {"trace_count_distinct": "count(DISTINCT trace_id)"}
_EXCEPTION_TYPES = {
    "exception_type_cardinality": "CAST(count(DISTINCT exception_type) AS INT)"
}


def feature_inputs(events: DataFrame) -> DataFrame:
    """Project hot events to the input columns this module uses. Null measures are not counted as samples."""
    category_expr = f"IF(has_features AND log_body_category = '', '{DEFAULT_CATEGORY}', log_body_category)"
    inputs = assign_tumbling_windows(events, FEATURE_WINDOW_MS).selectExpr(
        *WINDOW_KEY,
        "event_time_ms",
        *_ARRIVAL_ORDER,
        "trace_id",
        "is_anomalous",
        "is_security_flag",
        "has_stack_trace",
        "has_gc_event",
        "connection_failure",
        "retry_attempt",
        "severity_num",
        f"{is_error('severity')} AS is_error",
        f"{is_warning('severity')} AS is_warning",
        "http_status_class = '5xx' AS is_server_error",
        f"array_position(array{CATEGORIES}, {category_expr}) AS category_no",
        "nullif(exception_type, '') AS exception_type",
        "CASE WHEN span_duration_ms > 0 THEN span_duration_ms WHEN latency_ms > 0 THEN latency_ms END AS latency",
        "IF(log_body_length_bytes > 0, CAST(log_body_length_bytes AS DOUBLE), NULL) AS body_size",
        "IF(has_gc_event AND gc_pause_ms > 0, gc_pause_ms, NULL) AS gc_pause_ms",
        "IF(connection_wait_ms > 0, connection_wait_ms, NULL) AS connection_wait_ms",
    )
    return with_sql_columns(inputs, **_ADDITIVE_MEASURES)


def as_partials(
    inputs: DataFrame, parts: Sequence[str] = FEATURE_PARTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each event into partials, retaining the ``keep`` columns. Custom parts also carry event attributes."""
    part_exprs = (
        f"IF({name} IS NULL, NULL, '{name}')" if name in _VALUE_PARTS else f"'{name}'"
        for name in parts
    )
    exploded = inputs.selectExpr(
        "*", f"explode(array({', '.join(part_exprs)})) AS part"
    ).filter("part IS NOT NULL")
    attribute_cols = (
        name
        for name in (*_EVENT_ATTRIBUTES, *_ADDITIVE_MEASURES, "gc_pause_ms")
        if name != "weight"
    )
    return exploded.selectExpr(
        *WINDOW_KEY,
        *keep,
        "part",
        "weight",
        *(
            f"IF(part IN {_VALUE_PARTS}, NULL, {name}) AS {name}"
            for name in attribute_cols
        ),
        "CASE part WHEN 'latency' THEN latency WHEN 'body_size' THEN body_size END AS value",
        "IF(part = 'trace_id', trace_id, NULL) AS trace_id",
        f"IF(part = 'traits' AND trace_id IS NOT NULL, struct({', '.join(_ARRIVAL_ORDER)}, trace_id), NULL) AS arrival",
    )


def combine_partials(partials: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate batch or streaming ``as_partials`` output by key, keeping the earliest ``arrivals`` per group.

    Spark's bounded top-k aggregate has no public API yet. It retains nulls, so they are sorted last and then removed.
    """
    first_arrivals = InternalFunction.collect_top_k(
        F.expr("struct(arrival IS NULL, arrival)"), TRACE_EXAMPLES, True
    )
    combined = partials.groupBy(
        *WINDOW_KEY, "part", *_EVENT_ATTRIBUTES, "value", "trace_id", *extra_keys
    ).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in _ADDITIVE_MEASURES},
            gc_pause_ms="max(gc_pause_ms)",
        ),
        first_arrivals.alias("arrivals"),
    )
    return with_sql_columns(combined, arrivals="array_compact(arrivals.arrival)")


def _aggregate_by_window(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    return df.groupBy(*WINDOW_KEY).agg(*aliased_columns(**aggregates))


def _sample_statistics(inputs: DataFrame, *measures: str) -> DataFrame:
    """Compute latency and body size features per window. Features of measures not requested default to 0."""
    stack_args = ", ".join(f"'{measure}', {measure}" for measure in measures)
    samples = inputs.selectExpr(
        *WINDOW_KEY, f"stack({len(measures)}, {stack_args}) AS (part, sample)"
    )
    return _histogram_statistics(
        materialize(histogram(samples, (*WINDOW_KEY, "part"), "sample"))
    )


def _histogram_statistics(counts: DataFrame) -> DataFrame:
    summaries = summarise_histogram(
        counts, (*WINDOW_KEY, "part"), {"p50": 50, "p95": 95, "p99": 99}
    )

    def pivot_statistic(measure: str, statistic: str) -> str:
        return f"coalesce(max(IF(part = '{measure}', {statistic}, NULL)), 0)"

    return _aggregate_by_window(
        summaries,
        {
            "sample_count": pivot_statistic("latency", "sample_count"),
            "latency_avg_ms": pivot_statistic("latency", "mean"),
            "latency_p50_ms": pivot_statistic("latency", "p50"),
            "latency_p95_ms": pivot_statistic("latency", "p95"),
            "latency_p99_ms": pivot_statistic("latency", "p99"),
            "latency_p99_p50_ratio": pivot_statistic("latency", "p99 / p50"),
            "log_body_size_avg_bytes": pivot_statistic("body_size", "mean"),
            "log_body_size_p95_bytes": pivot_statistic("body_size", "p95"),
        },
    )


def with_error_velocity(
    windows: DataFrame, previous_rates: DataFrame | None = None
) -> DataFrame:
    """Add the change in ``error_rate`` per second since the service's previous window, ignoring gaps between windows.

    For incremental runs, ``previous_rates`` provides each service's last rate before these windows. The per-service
    sort is over windows rather than events, so it handles at most 288 rows per day.
    """
    baseline_exprs = [
        "lag(error_rate) OVER (PARTITION BY service_name ORDER BY window_start_ms)",
        "error_rate",
    ]
    if previous_rates is not None:
        initial_rates = previous_rates.selectExpr(
            "service_name", "error_rate AS earlier_rate"
        )
        windows = windows.join(initial_rates, "service_name", "left")
        baseline_exprs.insert(1, "earlier_rate")
    velocity_expr = (
        f"(error_rate - coalesce({', '.join(baseline_exprs)})) / {WINDOW_SECONDS}"
    )
    return with_sql_columns(windows, error_velocity=velocity_expr).drop("earlier_rate")


def volume_and_rate_features(inputs: DataFrame) -> DataFrame:
    """Compute the volume, rate and security features and ``anomaly_count``."""
    return with_error_velocity(_aggregate_by_window(inputs, _VOLUME | _TRACES))


def latency_features(inputs: DataFrame) -> DataFrame:
    """Compute the latency features and their sample count."""
    return _sample_statistics(inputs, "latency").select(
        *WINDOW_KEY, "sample_count", *LATENCY_FEATURES
    )


def gc_and_dependency_features(inputs: DataFrame) -> DataFrame:
    """Compute the garbage collection, connection and retry features."""
    return _aggregate_by_window(inputs, _GC_AND_DEPENDENCIES)


def distribution_features(inputs: DataFrame) -> DataFrame:
    """Compute severity entropy, exception type cardinality and body size statistics. Reads ``inputs`` twice."""
    categorical_stats = _aggregate_by_window(inputs, _ENTROPY | _EXCEPTION_TYPES)
    joined = categorical_stats.join(
        _sample_statistics(inputs, "body_size"), list(WINDOW_KEY)
    )
    return joined.select(*WINDOW_KEY, *DISTRIBUTION_FEATURES)


def category_shares(inputs: DataFrame) -> DataFrame:
    """Return one row per window and log category with its share of the window's events."""
    stack_args = ", ".join(
        f"'{name}', {number}, {name}_share" for number, name in enumerate(CATEGORIES, 1)
    )
    return _aggregate_by_window(inputs, _CATEGORY_SHARES).selectExpr(
        *WINDOW_KEY,
        f"stack({len(CATEGORIES)}, {stack_args}) AS (category, category_no, category_share)",
    )


def all_features(
    partials: DataFrame, previous_rates: DataFrame | None = None
) -> DataFrame:
    """Compute all ``FEATURE_NAMES``, both as columns and as a ``features`` array, along with ``anomaly_count``.

    ``partials`` is a union of any number of ``combine_partials`` results. Materialize it first, as it is read
    several times.
    """
    attribute_partials = partials.filter("part = 'traits'")
    attribute_stats = _aggregate_by_window(
        attribute_partials, _VOLUME | _GC_AND_DEPENDENCIES | _ENTROPY | _CATEGORY_SHARES
    )
    distinct_counts = _aggregate_by_window(
        partials.filter("value IS NULL"), _TRACES | _EXCEPTION_TYPES
    )
    histogram_stats = _histogram_statistics(
        partials.filter("part != 'trace_id'").select(
            *WINDOW_KEY, "part", "value", "weight"
        )
    )
    joined = attribute_stats.join(distinct_counts, list(WINDOW_KEY)).join(
        histogram_stats, list(WINDOW_KEY)
    )
    windows = with_error_velocity(joined, previous_rates)
    vector_elements = ", ".join(f"CAST({name} AS DOUBLE)" for name in FEATURE_NAMES)
    return windows.selectExpr(
        *WINDOW_KEY,
        *FEATURE_NAMES,
        f"array({vector_elements}) AS features",
        "anomaly_count",
    )


def materialize_partials(events: DataFrame) -> DataFrame:
    """Eagerly compute and store the combined partials of hot events, decoding each event once."""
    return materialize(combine_partials(as_partials(feature_inputs(events))))


def feature_matrix(events: DataFrame) -> DataFrame:
    """Eagerly compute and store ``all_features`` for hot events."""
    partials = combine_partials(as_partials(feature_inputs(events))).drop("arrivals")
    return materialize(all_features(materialize(partials)))


def trace_examples_from_partials(partials: DataFrame) -> DataFrame:
    """The ``representative_trace_ids`` of ``trace_examples``, from stored partials."""
    arrivals = partials.filter("part = 'traits'").selectExpr(
        *WINDOW_KEY, "inline_outer(arrivals)"
    )
    return trace_examples(arrivals).drop("traced_events")


def trace_examples(inputs: DataFrame, limit: int = TRACE_EXAMPLES) -> DataFrame:
    """Collect the trace ids of the first ``limit`` traced events to arrive in each window. Reads ``inputs`` twice."""
    traced_events = inputs.filter("trace_id IS NOT NULL")
    first_arrivals = top_n_per_key(
        traced_events, WINDOW_KEY, ", ".join(_ARRIVAL_ORDER), limit, "place"
    )
    examples = _aggregate_by_window(
        first_arrivals,
        {"examples": "sort_array(collect_list(struct(place, trace_id))).trace_id"},
    )
    windows = _aggregate_by_window(inputs, {"traced_events": "count(trace_id)"}).join(
        examples, list(WINDOW_KEY), "left"
    )
    return windows.selectExpr(
        *WINDOW_KEY,
        "coalesce(examples, array()) AS representative_trace_ids",
        "traced_events",
    )


def approximate_features(inputs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Estimate distinct traces and latency percentiles with sketches whose size is bounded regardless of event volume.

    The distinct count has a standard error below 1%; percentiles have a rank error of at most 0.1%.
    """
    sketches = inputs.groupBy(*WINDOW_KEY, *extra_keys).agg(
        *aliased_columns(
            event_count="count(*)",
            sample_count="count(latency)",
            traces="hll_sketch_agg(IF(trace_id IS NULL, NULL, xxhash64(trace_id)), 14)",
            percentiles="percentile_approx(latency, array(0.5, 0.95, 0.99), 1000)",
        )
    )
    return sketches.selectExpr(
        *WINDOW_KEY,
        "event_count",
        "sample_count",
        "hll_sketch_estimate(traces) AS trace_count_estimate",
        *(
            f"coalesce(percentiles[{i}], 0D) AS latency_p{percentile}_ms"
            for i, percentile in enumerate((50, 95, 99))
        ),
    )


def feature_sequences(matrix: DataFrame, steps: int = SEQUENCE_STEPS) -> DataFrame:
    """For each window, concatenate the vectors of the last ``steps`` time steps, oldest first, zero-filling gaps."""
    lookback_map_expr = f"""map_from_entries(collect_list(struct(window_start_ms, features)) OVER (
        PARTITION BY service_name ORDER BY window_start_ms RANGE {(steps - 1) * FEATURE_WINDOW_MS} PRECEDING))"""
    vectors_expr = f"""transform(sequence({steps - 1}, 0),
                            back -> try_element_at(recent, window_start_ms - back * {FEATURE_WINDOW_MS}L))"""
    return with_sql_columns(
        with_sql_columns(matrix, recent=lookback_map_expr), vectors=vectors_expr
    ).selectExpr(
        *WINDOW_KEY,
        f"flatten(transform(vectors, v -> coalesce(v, array_repeat(0D, {len(FEATURE_NAMES)})))) AS sequence_values",
        "transform(vectors, v -> v IS NOT NULL) AS step_present",
    )
