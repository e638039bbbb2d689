"""Queries on the cold topic, the log table and the rate, error and duration (RED) metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import HOUR_MS, MINUTE_MS, floor_to, truncate_timestamp
from signalyard.jobs import exports, retention
from signalyard.jobs.compaction import compact_logs
from signalyard.jobs.log_merge import merge_cold_records
from signalyard.jobs.lookups import lookup_traces_by_span
from signalyard.operators import cold_events, log_reports, log_sketches, red_metrics
from signalyard.plans.inputs import (
    read_hot_events,
    read_hot_headers,
    new_job_folders,
    max_timestamp_micros,
    new_output_folder,
    stored_logs,
)
from signalyard.schemas import RECORD_KEY, STORED_LOGS
from signalyard.sources.tables import read_table, table_path
from signalyard.storage.id_index import IdIndex
from signalyard.storage.log_table import LogTable
from signalyard.storage.metrics_store import MetricsStore
from signalyard.streaming.cold_path import (
    run_cold_ingest,
    run_cold_path,
    run_red_metrics,
)
from signalyard.streaming.runtime import BACKLOG

IDLE_PHRASE = "nothing to do, queue is empty"
RECENT_ANOMALY_LIMIT = 20
INSERT_BATCH_MS = 3 * HOUR_MS
_LOOKUP_COLUMNS = (
    "trace_id",
    "span_id",
    "event_time",
    "service_name",
    "severity",
    "body",
)


def _log_table(spark: SparkSession, data_dir: str) -> LogTable:
    return LogTable(spark, new_output_folder(spark, "logs")).load(
        stored_logs(spark, data_dir)
    )


def _id_index(spark: SparkSession, data_dir: str) -> IdIndex:
    return IdIndex(_log_table(spark, data_dir)).refresh()


def _last_insert_micros(spark: SparkSession, data_dir: str) -> int:
    return max_timestamp_micros(stored_logs(spark, data_dir), "inserted_at")


def cold_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records per block of the cold topic."""
    return cold_events.audit_blocks(
        cold_events.decode_cold_records(read_table(spark, data_dir, "cold_topic"))
    )


def cold_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cold topic into an empty log table and return the table."""
    output_dir, checkpoint_dir = new_job_folders(spark, "cold-ingest")
    logs_dir = f"{output_dir}/logs"
    run_cold_ingest(
        spark,
        table_path(data_dir, "cold_topic"),
        logs_dir,
        f"{output_dir}/rejects",
        checkpoint_dir,
        BACKLOG,
    )
    time_col, *other_cols = STORED_LOGS.names
    return (
        LogTable(spark, logs_dir)
        .read()
        .select(*RECORD_KEY, time_col, "event_date", *other_cols)
    )


def cold_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cold path on top of the stored logs and return the retained metrics with their log row counts."""
    logs_dir, (output_dir, checkpoint_dir) = _log_table(
        spark, data_dir
    ).root.path, new_job_folders(spark, "cold-path")
    metrics_dir = f"{output_dir}/metrics"
    source_path = table_path(data_dir, "cold_topic")
    MetricsStore(spark, metrics_dir).rebuild(stored_logs(spark, data_dir))
    run_cold_path(
        spark,
        source_path,
        logs_dir,
        metrics_dir,
        f"{output_dir}/rejects",
        checkpoint_dir,
        BACKLOG,
        _last_insert_micros(spark, data_dir),
    )
    window_cols = aliased_columns(
        window_start=truncate_timestamp("event_time", MINUTE_MS)
    )
    log_counts = (
        LogTable(spark, logs_dir)
        .read()
        .groupBy("service_name", *window_cols)
        .agg(*aliased_columns(logs_kept="count(*)"))
    )
    joined = (
        MetricsStore(spark, metrics_dir)
        .read()
        .join(log_counts, list(red_metrics.MINUTE_KEY), "left")
    )
    return with_sql_columns(joined, logs_kept="coalesce(logs_kept, 0)")


def log_table_compaction(
    spark: SparkSession, data_dir: str, batch_ms: int = INSERT_BATCH_MS
) -> DataFrame:
    """Load the stored logs in batches by insert time, compact the table, and report file and row counts."""
    table = LogTable(spark, new_output_folder(spark, "logs"))
    batch_id_expr = f"{floor_to('unix_millis(inserted_at)', batch_ms)} DIV {batch_ms}"
    table.append_history(stored_logs(spark, data_dir), "history", batch_id_expr)
    return compact_logs(spark, table.root.path)


def log_table_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored logs as a log table and return its daily statistics."""
    return log_reports.daily_log_stats(_log_table(spark, data_dir).read())


def log_merge_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cold topic into the log table, deduplicating log lines, and return the merge statistics."""
    records = read_table(spark, data_dir, "cold_topic")
    table = _log_table(spark, data_dir)
    return merge_cold_records(
        records, table.root.path, new_output_folder(spark, "rejects")
    )


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the log table as of its last insert and report deletions per day and service."""
    return retention.expire_logs(
        spark,
        _log_table(spark, data_dir).root.path,
        _last_insert_micros(spark, data_dir),
    )


def trace_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored log rows for the traces of the 20 most recent anomalies."""
    anomalies = read_hot_headers(spark, data_dir).filter(
        "is_anomalous AND trace_id RLIKE '[^0]'"
    )
    latest_anomalies = anomalies.orderBy(
        *map(F.desc, ("record_time", *RECORD_KEY))
    ).limit(RECENT_ANOMALY_LIMIT)
    return (
        _id_index(spark, data_dir)
        .lookup_all("trace_id", latest_anomalies)
        .select(*_LOOKUP_COLUMNS)
    )


def span_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored log rows for each service's latest span."""
    latest_spans = log_reports.get_latest_spans(stored_logs(spark, data_dir))
    return (
        _id_index(spark, data_dir)
        .lookup_all("span_id", latest_spans)
        .select(*_LOOKUP_COLUMNS)
    )


def span_to_trace_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up full traces by span id for the anomalies inserted in the last hour."""
    cutoff_expr = (
        f"timestamp_micros({_last_insert_micros(spark, data_dir) - HOUR_MS * 1000})"
    )
    recent_anomalies = stored_logs(spark, data_dir).filter(
        f"is_anomalous AND span_id != '' AND inserted_at > {cutoff_expr}"
    )
    return lookup_traces_by_span(_id_index(spark, data_dir), recent_anomalies)


def log_body_search(
    spark: SparkSession, data_dir: str, phrase: str = IDLE_PHRASE
) -> DataFrame:
    """Search log bodies for ``phrase`` and report matches per day and service."""
    return log_reports.search_bodies(stored_logs(spark, data_dir), phrase)


def stored_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored logs by service and category."""
    return log_reports.feature_profile(stored_logs(spark, data_dir))


def insert_rate_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log table's insert rate and ingestion lag per minute."""
    return log_reports.ingestion_lag(stored_logs(spark, data_dir))


def red_metrics_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RED metrics per service and minute from the stored logs in one batch."""
    return red_metrics.minute_metrics(stored_logs(spark, data_dir))


def red_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored logs as inserts into an empty metrics table and return the table."""
    metrics_dir, checkpoint_dir = new_job_folders(spark, "red-metrics")
    run_red_metrics(
        spark, table_path(data_dir, "stored_logs"), metrics_dir, checkpoint_dir, BACKLOG
    )
    return MetricsStore(spark, metrics_dir).read()


def red_metrics_all_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RED metrics per service and minute across both hot and stored events."""
    return red_metrics.all_traffic_metrics(
        stored_logs(spark, data_dir), read_hot_events(spark, data_dir)
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error budget burn rate per service and minute across both hot and stored events."""
    minute_counts = red_metrics.request_counts(
        stored_logs(spark, data_dir), read_hot_headers(spark, data_dir)
    )
    return red_metrics.budget_burn(minute_counts)


def red_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the metrics table as of the last log insert and report deletions per day."""
    metrics_dir = new_output_folder(spark, "metrics")
    MetricsStore(spark, metrics_dir).rebuild(stored_logs(spark, data_dir))
    return retention.expire_metrics(
        spark, metrics_dir, _last_insert_micros(spark, data_dir)
    )


def red_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each service's health from the metrics table for the hour before the last log insert."""
    store = MetricsStore(spark, new_output_folder(spark, "metrics")).rebuild(
        stored_logs(spark, data_dir)
    )
    now_micros = _last_insert_micros(spark, data_dir)
    now_ms = now_micros // 1000
    return red_metrics.service_health_summary(
        store.minutes.read_days(now_ms - HOUR_MS, now_ms), now_micros
    )


def red_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-minute partial aggregates and roll them up to hourly metrics."""
    partials = exports.export_partial_summaries(
        stored_logs(spark, data_dir), new_output_folder(spark, "partials")
    )
    return red_metrics.roll_up(partials.read())


def approx_trace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate each service's distinct traces per day and trailing week."""
    sketches = exports.export_trace_sketches(
        stored_logs(spark, data_dir), new_output_folder(spark, "trace-sketches")
    )
    return log_sketches.trailing_trace_counts(sketches.read())


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message templates that account for at least 1% of the stored logs."""
    return log_sketches.find_frequent_templates(stored_logs(spark, data_dir))


def trace_membership_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily trace index and find the days that may contain each trace with a security event."""
    index = exports.export_trace_index(
        stored_logs(spark, data_dir), new_output_folder(spark, "trace-index")
    )
    security_events = read_hot_headers(spark, data_dir).filter(
        "is_security_flag AND trace_id != ''"
    )
    return log_sketches.probe_trace_index(index.read(), security_events)
