"""Queries on the hot topic: events, windows, alerts, feature vectors and lateness."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import aliased_columns
from signalyard.functions.times import FEATURE_WINDOW_MS, floor_to
from signalyard.jobs.exports import export_feature_matrix
from signalyard.operators import (
    alerts,
    hot_reports,
    lateness,
    payloads,
    window_features,
)
from signalyard.operators.hot_events import (
    WINDOW_KEY,
    decode_hot_events,
    assign_tumbling_windows,
)
from signalyard.plans.inputs import (
    read_hot_events,
    read_hot_headers,
    new_job_folders,
    new_output_folder,
)
from signalyard.schemas import ALERTS, RECORD_KEY, TOPIC
from signalyard.sources.logs import read_logs
from signalyard.sources.tables import read_folder, read_table, table_path
from signalyard.storage.scratch import materialize
from signalyard.streaming import hot_upkeep, live_windows
from signalyard.streaming.hot_path import (
    APPROXIMATE_FEATURES,
    run_approximate_features,
    run_hot_path,
)
from signalyard.streaming.runtime import BACKLOG, CATCH_UP


def _read_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_features.feature_inputs(read_hot_events(spark, data_dir))


def hot_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed event for every decodable record of the hot topic."""
    return read_hot_events(spark, data_dir).select(
        *RECORD_KEY,
        "event_time_ms",
        "service_name",
        "severity",
        "trace_id",
        "span_id",
        "anomaly_reason",
        "is_anomalous",
        "is_security_flag",
        "has_features",
        "latency_ms",
        "retry_attempt",
        "has_gc_event",
    )


def hot_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hot event's timestamp and its source format."""
    return read_hot_headers(spark, data_dir).select(
        *RECORD_KEY, "event_time_ms", "time_source"
    )


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which services send timestamps that assign their events to the wrong windows."""
    return hot_reports.timestamp_audit(read_hot_headers(spark, data_dir))


def alert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts used to evaluate alerts, per service and minute."""
    return alerts.window_counts(read_hot_events(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold alerts for the recorded hot topic in one batch."""
    return alerts.raise_alerts(alert_window_counts(spark, data_dir)).drop(
        "triggered_at"
    )


def window_volume_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, error rate and error velocity per service and five-minute window."""
    return window_features.volume_and_rate_features(
        _read_feature_inputs(spark, data_dir)
    ).select(
        *WINDOW_KEY,
        *window_features.VOLUME_FEATURES,
        "anomaly_count",
        *window_features.SECURITY_FEATURES,
        *window_features.RATE_FEATURES,
    )


def window_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per service and five-minute window."""
    return window_features.latency_features(_read_feature_inputs(spark, data_dir))


def window_gc_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute garbage collection, connection and retry features per service and five-minute window."""
    return window_features.gc_and_dependency_features(
        _read_feature_inputs(spark, data_dir)
    )


def window_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity, exception and body size distribution features per service and five-minute window."""
    inputs = _read_feature_inputs(spark, data_dir).select(
        *WINDOW_KEY, "weight", "severity_num", "exception_type", "body_size"
    )
    return window_features.distribution_features(materialize(inputs))


def window_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each log category per service and five-minute window."""
    return window_features.category_shares(_read_feature_inputs(spark, data_dir))


def window_trace_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trace ids to arrive per service and five-minute window."""
    inputs = _read_feature_inputs(spark, data_dir).select(
        *WINDOW_KEY, "trace_id", "record_time", *RECORD_KEY
    )
    return window_features.trace_examples(materialize(inputs))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored log rows for each five-minute window that has an anomaly."""
    anomalies = assign_tumbling_windows(
        read_hot_headers(spark, data_dir).filter("is_anomalous"), FEATURE_WINDOW_MS
    )
    windows = materialize(anomalies.select(*WINDOW_KEY).distinct())
    logs = read_logs(
        table_path(data_dir, "stored_logs"), payloads.context_time_ranges(windows)
    )
    return payloads.log_context(windows, logs)


def feature_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature vector of every window and return the table."""
    table = export_feature_matrix(
        read_hot_events(spark, data_dir), new_output_folder(spark, "matrix")
    )
    return table.read().select(*WINDOW_KEY, "features", "anomaly_count")


def feature_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing hour of feature vectors for each window, including the window itself."""
    return window_features.feature_sequences(
        window_features.feature_matrix(read_hot_events(spark, data_dir))
    )


def host_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU, heap, garbage collection and error metrics per host and five-minute window."""
    return hot_reports.host_pressure(read_hot_events(spark, data_dir))


def top_exception_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's five most frequent exception types."""
    return hot_reports.top_exception_types(read_hot_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order events in the hot topic per service and hour."""
    return lateness.audit_lateness(read_hot_headers(spark, data_dir))


def alerts_changed_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts that change when late events are dropped."""
    return lateness.alerts_changed_by_lateness(read_hot_events(spark, data_dir))


def idle_partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes in which a hot topic partition received no records."""
    return lateness.find_idle_gaps(read_table(spark, data_dir, "hot_topic"))


def _run_hot_path(
    spark: SparkSession, data_dir: str, job: str
) -> tuple[DataFrame, DataFrame]:
    """Run a hot-path job over the recorded topic and read back its alerts and payloads."""
    output_dir, checkpoint_dir = new_job_folders(spark, job)
    alerts_dir = f"{output_dir}/alerts"
    features_dir = f"{output_dir}/features"
    source_path = table_path(data_dir, "hot_topic")
    log_table_path = table_path(data_dir, "stored_logs")
    run_hot_path(
        spark,
        source_path,
        checkpoint_dir,
        alerts_dir,
        features_dir,
        log_table_path,
        job,
        BACKLOG,
    )
    feature_payloads = read_folder(spark, features_dir, payloads.PAYLOAD, "json")
    return read_folder(spark, alerts_dir, ALERTS, "json"), payloads.flatten_payloads(
        feature_payloads
    )


def alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic and return the published alerts."""
    return _run_hot_path(spark, data_dir, "alerts")[0]


def feature_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic and return the published feature payloads."""
    return _run_hot_path(spark, data_dir, "features")[1]


def hot_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic to both sinks and join each feature payload to its window's alert counts."""
    raised_alerts, feature_payloads = _run_hot_path(spark, data_dir, "hot-path")
    alerts_by_window = raised_alerts.groupBy(
        "service_name",
        *aliased_columns(window_start_ms=floor_to("window_start", FEATURE_WINDOW_MS)),
    )
    alert_counts = alerts_by_window.agg(
        *aliased_columns(alerts="count(*)", critical="count_if(severity = 'CRITICAL')")
    )
    return feature_payloads.join(alert_counts, list(WINDOW_KEY), "left").selectExpr(
        *WINDOW_KEY,
        f"CAST(features[{window_features.FEATURE_NAMES.index('event_count')}] AS BIGINT) AS event_count",
        "anomaly_count",
        "size(context_trace_ids) AS context_rows",
        "coalesce(alerts, 0) AS alert_count",
        "coalesce(critical, 0) AS critical_alerts",
    )


def hot_path_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over the recorded topic and return the closed windows. The latest windows remain open."""
    output_dir, checkpoint_dir = new_job_folders(spark, "live-windows")
    live_windows.run_live_windows(
        spark, table_path(data_dir, "hot_topic"), output_dir, checkpoint_dir, CATCH_UP
    )
    return read_folder(spark, output_dir, live_windows.CLOSED_WINDOWS)


def approx_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic and return approximate trace counts and latency percentiles per window."""
    output_dir, checkpoint_dir = new_job_folders(spark, "sketches")
    run_approximate_features(
        spark, table_path(data_dir, "hot_topic"), output_dir, checkpoint_dir, BACKLOG
    )
    return read_folder(spark, output_dir, APPROXIMATE_FEATURES)


def stream_hot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic and return its deduplicated messages."""
    output_dir, checkpoint_dir = new_job_folders(spark, "deduplication")
    hot_upkeep.run_deduplication(
        spark, table_path(data_dir, "hot_topic"), output_dir, checkpoint_dir, BACKLOG
    )
    messages = decode_hot_events(
        read_folder(spark, output_dir, TOPIC), with_features=False
    )
    return messages.select(
        *RECORD_KEY, "service_name", "trace_id", "span_id", "severity", "is_anomalous"
    )


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hot topic into a table of per-minute error counts, updating them as late events arrive."""
    table_dir, checkpoint_dir = new_job_folders(spark, "corrections")
    hot_upkeep.run_late_corrections(
        spark, table_path(data_dir, "hot_topic"), table_dir, checkpoint_dir, BACKLOG
    )
    return (
        hot_upkeep.open_minute_counts_table(spark, table_dir)
        .read()
        .select(*hot_upkeep.MINUTE_COUNTS.names)
    )


def stream_anomaly_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and join anomalies to cold messages from the same trace."""
    output_dir, checkpoint_dir = new_job_folders(spark, "anomaly-log-join")
    hot_topic_path = table_path(data_dir, "hot_topic")
    cold_topic_path = table_path(data_dir, "cold_topic")
    hot_upkeep.run_anomaly_log_join(
        spark, hot_topic_path, cold_topic_path, output_dir, checkpoint_dir, BACKLOG
    )
    return read_folder(spark, output_dir, hot_upkeep.ANOMALY_LOG_PAIRS)
