"""Log context for anomalous windows, and the nested feature payload that model consumers receive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from signalyard.functions.columns import aliased_columns, struct_of
from signalyard.functions.times import FEATURE_WINDOW_MS, floor_to, format_iso_timestamp
from signalyard.operators import window_features as features
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.ordered import top_n_per_key
from signalyard.schemas import DOUBLE, INT, LONG, STRING, build_struct
from signalyard.storage.scratch import BROADCAST_ROWS

SCHEMA_VERSION = "ml-features-v2"
CONTEXT_ROWS = 100
CONTEXT_COLUMNS = ("event_time", "trace_id", "severity", "body", "ml_features")

_SECTIONS = {
    "volume_features": features.VOLUME_FEATURES,
    "rate_features": features.RATE_FEATURES,
    "latency_features": features.LATENCY_FEATURES,
    "gc_features": features.GC_FEATURES,
    "dependency_features": features.DEPENDENCY_FEATURES,
    "distribution_features": features.DISTRIBUTION_FEATURES,
    "security_features": features.SECURITY_FEATURES,
}

# The consumer-side payload schema, with every feature as a double.
PAYLOAD = build_struct(
    schema_version=STRING,
    payload_id=STRING,
    service_name=STRING,
    window_start_epoch_ms=LONG,
    window_end_epoch_ms=LONG,
    window_duration_sec=INT,
    **{
        section: build_struct(**dict.fromkeys(names, DOUBLE))
        for section, names in _SECTIONS.items()
    },
    category_distribution=MapType(STRING, DOUBLE),
    metadata=build_struct(
        anomaly_count=LONG,
        representative_trace_ids=ArrayType(STRING),
        created_at_epoch_ms=LONG,
    ),
    historical_context=ArrayType(
        build_struct(timestamp=STRING, **dict.fromkeys(CONTEXT_COLUMNS[1:], STRING))
    ),
)


def log_context(
    windows: DataFrame,
    logs: DataFrame,
    limit: int = CONTEXT_ROWS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the latest ``limit`` log rows per window, with inclusive bounds, numbered in ``position_no``.

    Each log row is keyed by its window, and also by the previous window if it lies on the boundary, which turns the
    range join into an equi-join. The limit is applied before any shuffle, so a log spike is never shuffled in full.
    If ``windows`` is small enough to broadcast, rows of other windows are also filtered out before the shuffle.
    ``windows`` should already be materialised.
    """
    start = floor_to("unix_millis(event_time)", FEATURE_WINDOW_MS)
    on_boundary = f"pmod(unix_micros(event_time), {FEATURE_WINDOW_MS * 1000}) = 0"
    candidates = logs.selectExpr(
        "service_name",
        f"explode(IF({on_boundary}, array({start} - {FEATURE_WINDOW_MS}, {start}), array({start}))) AS window_start_ms",
        *CONTEXT_COLUMNS,
    )
    order = "event_time DESC, trace_id, severity, body, ml_features"
    if windows.count() <= broadcast_rows:
        matched_logs = candidates.join(
            F.broadcast(windows), list(WINDOW_KEY), "left_semi"
        )
        latest_logs = top_n_per_key(
            matched_logs, WINDOW_KEY, order, limit, "position_no"
        )
    else:
        ranked = top_n_per_key(candidates, WINDOW_KEY, order, limit, "position_no")
        latest_logs = ranked.join(windows, list(WINDOW_KEY), "left_semi")
    return latest_logs.select(*WINDOW_KEY, "position_no", *CONTEXT_COLUMNS)


def context_time_ranges(windows: DataFrame) -> DataFrame:
    """Return the log time ranges that ``log_context`` needs, in the format ``sources.logs.read_logs`` expects."""
    range_end = f"window_start_ms + {FEATURE_WINDOW_MS} AS until_ms"
    return windows.selectExpr("service_name", "window_start_ms AS from_ms", range_end)


def anomalous_windows(windows: DataFrame) -> DataFrame:
    """Return the keys of the windows that contain anomalies and therefore need log context."""
    return windows.filter("anomaly_count > 0").select(*WINDOW_KEY)


def build_payloads(
    windows: DataFrame, partials: DataFrame, context_rows: DataFrame
) -> DataFrame:
    """Build one payload per window with its ``log_context`` rows. ``windows`` is ``all_features`` of ``partials``."""
    entry = f"struct({format_iso_timestamp('event_time')} AS timestamp, {', '.join(CONTEXT_COLUMNS[1:])})"
    context = context_rows.groupBy(*WINDOW_KEY).agg(
        *aliased_columns(
            context=f"sort_array(collect_list(struct(position_no, {entry} AS entry))).entry"
        )
    )
    shares = ", ".join(
        f"'{category}', {category}_share" for category in features.CATEGORIES
    )
    enriched = windows.join(
        features.trace_examples_from_partials(partials), list(WINDOW_KEY)
    ).join(context, list(WINDOW_KEY), "left")
    return enriched.select(
        *aliased_columns(
            schema_version=f"'{SCHEMA_VERSION}'",
            payload_id="md5(concat_ws('|', window_start_ms, service_name))",
            service_name="service_name",
            window_start_epoch_ms="window_start_ms",
            window_end_epoch_ms=f"window_start_ms + {FEATURE_WINDOW_MS}",
            window_duration_sec=str(features.WINDOW_SECONDS),
            **{section: struct_of(names) for section, names in _SECTIONS.items()},
            category_distribution=f"map({shares})",
            metadata="""struct(anomaly_count, representative_trace_ids,
                               unix_millis(current_timestamp()) AS created_at_epoch_ms)""",
            historical_context="coalesce(context, array())",
        )
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten published payloads, reassembling their features into a single vector."""
    feature_paths = {
        name: f"{section}.{name}"
        for section, names in _SECTIONS.items()
        for name in names
    }
    feature_paths |= {
        f"{category}_share": f"category_distribution['{category}']"
        for category in features.CATEGORIES
    }
    return payloads.selectExpr(
        "service_name",
        "window_start_epoch_ms AS window_start_ms",
        "window_end_epoch_ms AS window_end_ms",
        "schema_version",
        "payload_id",
        f"array({', '.join(feature_paths[name] for name in features.FEATURE_NAMES)}) AS features",
        "metadata.anomaly_count",
        "metadata.representative_trace_ids",
        "historical_context.trace_id AS context_trace_ids",
    )
