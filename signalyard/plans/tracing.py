"""Queries on traces and the service dependency graph derived from them."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import traces
from signalyard.plans.inputs import read_hot_headers, stored_logs


def _read_trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.trace_events(
        stored_logs(spark, data_dir), read_hot_headers(spark, data_dir)
    )


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trace across its hot-topic events and stored logs."""
    return traces.summarise_traces(_read_trace_events(spark, data_dir))


def service_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dependency graph by counting service-to-service transitions within traces."""
    return traces.count_service_transitions(_read_trace_events(spark, data_dir))


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the services where trace errors originate and the services that fail afterwards."""
    return traces.error_origins(_read_trace_events(spark, data_dir))


def service_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the busiest service to every other service."""
    return traces.hop_distances(_read_trace_events(spark, data_dir))


def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services as likely root causes of failures."""
    return traces.rank_root_causes(error_origins(spark, data_dir))


def anomaly_window_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalous service windows into incidents."""
    return traces.cluster_anomalous_windows(read_hot_headers(spark, data_dir))
