"""The cold path: ingest records into the log table and keep the one-minute metrics in sync with it."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.jobs import retention
from signalyard.operators import cold_events
from signalyard.operators.cold_events import BLOCK_RECORDS
from signalyard.schemas import STORED_LOGS
from signalyard.session import run_concurrently
from signalyard.sources.tables import infer_file_format
from signalyard.storage.log_table import LogTable
from signalyard.storage.messages import publish
from signalyard.storage.metrics_store import MetricsStore
from signalyard.storage.table import INSERT_PREFIX, BatchId, Layout, Table
from signalyard.streaming.runtime import LIVE, BatchHandler, RunMode, StreamRun

_EXPIRY_INTERVAL_BATCHES = 60

_log = logging.getLogger(__name__)


def read_block_audit(spark: SparkSession, rejects: str) -> DataFrame:
    """Return the merged ``cold_events.audit_blocks`` results for all records ingested so far."""
    return cold_events.merge_audits(_open_block_audit_table(spark, rejects).read())


def run_cold_ingest(
    spark: SparkSession,
    source: str,
    log_table: str,
    rejects: str,
    progress: str,
    pace: RunMode = LIVE,
) -> None:
    """Append the cold topic to the log table exactly once, starting from the earliest offset.

    Unless ``pace`` sets its own limit, a batch reads at most 100,000 records from Kafka, or about as many from files.
    Malformed records are quarantined in ``rejects/records`` and never block ingestion. ``read_block_audit`` reports
    their count per offset block, and a warning is logged when any block exceeds its error limit.
    """
    _ingest(spark, source, LogTable(spark, log_table), rejects, progress, pace)


def run_cold_path(
    spark: SparkSession,
    source: str,
    log_table: str,
    metrics: str,
    rejects: str,
    progress: str,
    pace: RunMode = LIVE,
    now_micros: int | None = None,
) -> None:
    """Ingest the cold topic, update the metrics with every batch, and apply retention to both tables.

    Retention runs every 60 batches and when the job ends, as of ``now_micros`` (default: wall-clock time). It deletes
    the expired files written by the same run.
    """
    logs = LogTable(spark, log_table)
    metrics_store = MetricsStore(spark, metrics)

    def expire_metrics() -> None:
        cutoff = retention.metrics_cutoff(now_micros)
        metrics_store.settle()
        metrics_store.counts.expire_before(cutoff)
        metrics_store.minutes.expire_before(cutoff)

    def apply_retention() -> None:
        run_concurrently(
            spark,
            lambda: logs.expire_before(retention.log_cutoff(now_micros)),
            expire_metrics,
        )

    def apply_retention_if_due(batch: BatchId) -> None:
        if (batch.number + 1) % _EXPIRY_INTERVAL_BATCHES == 0:
            apply_retention()

    update_metrics = partial(metrics_store.add, settle_later=not pace.keep_running)
    _ingest(
        spark,
        source,
        logs,
        rejects,
        progress,
        pace,
        update_metrics,
        apply_retention_if_due,
    )
    apply_retention()


def _open_block_audit_table(spark: SparkSession, rejects: str) -> Table:
    return Table(spark, f"{rejects}/blocks", Layout(cold_events.BLOCK_AUDIT))


def _ingest(
    spark: SparkSession,
    source: str,
    logs: LogTable,
    rejects: str,
    progress: str,
    pace: RunMode,
    on_batch: BatchHandler = lambda logs_df, batch: None,
    after_batch: Callable[[BatchId], None] = lambda batch: None,
) -> None:
    """Stream the cold topic into the log table, quarantining malformed records.

    A batch is too small to saturate a cluster, so its outputs are written concurrently. Each write is idempotent.
    """
    run = StreamRun(
        spark,
        progress,
        pace if pace.limits_batches else replace(pace, records_per_batch=BLOCK_RECORDS),
    )
    audit_table = _open_block_audit_table(spark, rejects)

    def append_logs(logs_df: DataFrame, batch: BatchId) -> None:
        logs.append(logs_df, batch)
        logs.gather()

    def audit_and_quarantine(decoded_df: DataFrame, batch: BatchId) -> None:
        malformed_df = cold_events.select_malformed_records(decoded_df)
        audit_table.append(cold_events.audit_blocks(decoded_df), batch)
        if not malformed_df.isEmpty():
            publish(malformed_df, f"{rejects}/records", str(batch))
            if (
                over_limit_count := cold_events.merge_audits(audit_table.read())
                .filter("over_limit")
                .count()
            ):
                _log.warning(
                    "%d blocks hold too many broken records; see %s",
                    over_limit_count,
                    audit_table.root.path,
                )
        audit_table.gather()

    def process_batch(decoded_df: DataFrame, batch: BatchId) -> None:
        logs_df = cold_events.select_log_rows(decoded_df)
        run_concurrently(
            spark,
            lambda: on_batch(logs_df, batch),
            lambda: append_logs(logs_df, batch),
            lambda: audit_and_quarantine(decoded_df, batch),
        )
        after_batch(batch)

    run.for_each_stored_batch(
        "logs", cold_events.decode_cold_records(run.read_topic(source)), process_batch
    )
    run.execute()


def run_red_metrics(
    spark: SparkSession, logs: str, metrics: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Update the metrics for every minute that receives a log row, however late it arrives.

    ``logs`` points to plain Parquet files or to a log table, in which case appends are read and rewrites are ignored.
    """
    run = StreamRun(spark, progress, pace)
    input_path = (
        logs
        if infer_file_format(logs) == "parquet"
        else f"{logs}/{INSERT_PREFIX}-*/*/*/*.parquet"
    )
    logs_df = run.read(input_path, STORED_LOGS).select(
        "service_name", "event_time", "severity", "ml_features"
    )
    metrics_store = MetricsStore(spark, metrics)
    run.for_each_batch(
        "metrics",
        logs_df,
        partial(
            metrics_store.add,
            settle_later=pace.limits_batches and not pace.keep_running,
        ),
    )
    run.execute()
    metrics_store.settle()
