"""Retention jobs for the log table, the metrics table and stored topics. Each job reports expired rows per day."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.functions.times import DAY_MS, HOUR_MS
from signalyard.schemas import RECORD_KEY, TOPIC
from signalyard.storage.daily import DailyTable, daily_table
from signalyard.storage.files import Location
from signalyard.storage.log_table import LogTable
from signalyard.storage.metrics_store import MetricsStore
from signalyard.storage.scratch import materialize

LOG_RETENTION_DAYS = 7
METRICS_RETENTION_DAYS = 30
# Retention period per topic.
TOPIC_RETENTION_MS = {
    "hot": DAY_MS,
    "cold": 7 * DAY_MS,
    "dlq": 7 * DAY_MS,
    "features": HOUR_MS,
    "alerts": 3 * DAY_MS,
}

_SECOND_MICROS = 1_000_000


def expire_logs(
    spark: SparkSession,
    log_table: str,
    now_micros: int | None = None,
    days: int = LOG_RETENTION_DAYS,
) -> DataFrame:
    """Delete log rows whose event time, truncated to the second, is at least ``days`` days old."""
    cutoff = log_cutoff(now_micros, days)
    report = _expire_and_report(
        LogTable(spark, log_table),
        cutoff,
        ["event_date", "service_name"],
        oldest_kept="min(event_time)",
    )
    outcome = case_when(
        [("dropped", "rows_kept = 0"), ("untouched", "rows_kept = rows_before")],
        "trimmed",
    )
    return with_sql_columns(report, outcome=outcome)


def expire_metrics(
    spark: SparkSession,
    metrics: str,
    now_micros: int | None = None,
    days: int = METRICS_RETENTION_DAYS,
) -> DataFrame:
    """Delete the metrics and partial counts for minutes that started at least ``days`` days ago."""
    store = MetricsStore(spark, metrics)
    cutoff = metrics_cutoff(now_micros, days)
    store.settle()
    store.counts.expire_before(cutoff)
    report = _expire_and_report(
        store.minutes, cutoff, ["metric_date"], requests_kept="sum(total_requests)"
    )
    return with_sql_columns(report, requests_kept="coalesce(requests_kept, 0)")


def log_cutoff(now_micros: int | None, days: int = LOG_RETENTION_DAYS) -> int:
    """Return the earliest event time retained in the log table, in microseconds."""
    return (
        _compute_cutoff_micros(days * DAY_MS, now_micros) // _SECOND_MICROS + 1
    ) * _SECOND_MICROS


def metrics_cutoff(now_micros: int | None, days: int = METRICS_RETENTION_DAYS) -> int:
    """Return the earliest minute start time retained in the metrics table, in microseconds."""
    return _compute_cutoff_micros(days * DAY_MS, now_micros) + 1


def get_topic_table(spark: SparkSession, topics: str, topic: str) -> DailyTable:
    """Return the table that stores a topic's records under the ``topics`` directory."""
    return daily_table(
        spark,
        f"{topics}/{topic}",
        TOPIC,
        "record_time",
        "record_date",
        split_by=RECORD_KEY,
    )


def expire_topic(
    spark: SparkSession,
    topics: str,
    topic: str,
    now_micros: int | None = None,
    retention_ms: int | None = None,
) -> DataFrame:
    """Delete a stored topic's records older than ``retention_ms``, which defaults to its ``TOPIC_RETENTION_MS``."""
    cutoff = _compute_cutoff_micros(
        TOPIC_RETENTION_MS[topic] if retention_ms is None else retention_ms, now_micros
    )
    report = _expire_and_report(
        get_topic_table(spark, topics, topic),
        cutoff,
        ["record_date"],
        oldest_kept="min(record_time)",
    )
    return report.withColumnsRenamed(
        {"rows_before": "records_before", "rows_kept": "records_kept"}
    )


def list_expired_deliveries(
    spark: SparkSession, folder: str, topic: str, now_micros: int | None = None
) -> list[str]:
    """List the deliveries in a topic's message directory that were written before its retention cutoff."""
    cutoff_ms = _compute_cutoff_micros(TOPIC_RETENTION_MS[topic], now_micros) // 1000
    return [f"{folder}/{name}" for name in Location(spark, folder).names(cutoff_ms)]


def _compute_cutoff_micros(duration_ms: int, now_micros: int | None) -> int:
    """Return the timestamp ``duration_ms`` before ``now_micros``, which defaults to the wall clock."""
    return (
        time.time_ns() // 1000 if now_micros is None else now_micros
    ) - duration_ms * 1000


def _expire_and_report(
    table: DailyTable, cutoff_micros: int, keys: Sequence[str], **retained_aggs: str
) -> DataFrame:
    """Expire rows and return before/after counts grouped by ``keys``, plus ``retained_aggs`` over the remaining rows."""
    before_df = materialize(
        table.read().groupBy(*keys).agg(*aliased_columns(rows_before="count(*)"))
    )
    table.expire_before(cutoff_micros)
    after_df = (
        table.read()
        .groupBy(*keys)
        .agg(*aliased_columns(rows_kept="count(*)", **retained_aggs))
    )
    return with_sql_columns(
        before_df.join(after_df, list(keys), "left"), rows_kept="coalesce(rows_kept, 0)"
    )
