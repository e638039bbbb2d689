"""Batch job entry points for schedulers. Each takes a Spark session and paths instead of DataFrames."""

import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard import schemas
from signalyard.functions.times import HOUR_MS
from signalyard.jobs import exports
from signalyard.jobs.backfill import backfill
from signalyard.jobs.log_merge import merge_cold_records
from signalyard.jobs.lookups import lookup_traces_by_span
from signalyard.jobs.retention import list_expired_deliveries, get_topic_table
from signalyard.learning.incident_models import fit_incident_model
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.window_features import feature_matrix
from signalyard.plans import (
    alerting,
    cold_path,
    hot_path,
    intake,
    models,
    operations,
    tracing,
)
from signalyard.sources.tables import infer_file_format, read_folder
from signalyard.storage.files import Location
from signalyard.storage.id_index import IdIndex
from signalyard.storage.log_table import LogTable
from signalyard.storage.table import Layout, Table

QUERIES = {
    name: query
    for module in (intake, hot_path, cold_path, operations, alerting, tracing, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_backfill(spark: SparkSession, http: str, otlp: str, output: str) -> DataFrame:
    """Rebuild all tables from the raw HTTP and OTLP inputs in one batch run."""
    return backfill(
        _read_required_input(spark, http, schemas.HTTP_EVENTS),
        _read_required_input(spark, otlp, schemas.OTLP_EXPORTS),
        output,
    )


def merge_logs(
    spark: SparkSession,
    source: str,
    log_table: str,
    rejects: str,
    whole_table: bool = True,
) -> DataFrame:
    """Merge cold topic records into the log table, deduplicating log lines."""
    return merge_cold_records(
        _read_required_input(spark, source, schemas.TOPIC),
        log_table,
        rejects,
        whole_table,
    )


def index_logs(spark: SparkSession, log_table: str) -> None:
    """Add the log table's new directories to its trace and span id index."""
    IdIndex(LogTable(spark, log_table)).refresh()


def lookup_logs(
    spark: SparkSession, log_table: str, ids: str, column: str = "trace_id"
) -> DataFrame:
    """Look up log rows by a comma-separated list of trace or span ids."""
    return (
        IdIndex(LogTable(spark, log_table))
        .lookup(column, ids.split(","))
        .orderBy("event_time")
    )


def follow_spans(spark: SparkSession, log_table: str, ids: str) -> DataFrame:
    """Look up full traces by a comma-separated list of span ids."""
    spans = spark.sql("SELECT explode(split(:ids, ',')) AS span_id", {"ids": ids})
    return lookup_traces_by_span(IdIndex(LogTable(spark, log_table)), spans).orderBy(
        "trace_id", "position_no"
    )


def print_current_paths(spark: SparkSession, table: str) -> None:
    """Print the directories in a table's current snapshot, which any Parquet reader can open."""
    for folder in Table(spark, table, Layout(schemas.build_struct())).folders():
        print(f"{table.rstrip('/')}/{folder}")


def store_topic(spark: SparkSession, source: str, topics: str, topic: str) -> None:
    """Upsert records into a topic's table, which has its own retention period."""
    get_topic_table(spark, topics, topic).upsert(
        _read_required_input(spark, source, schemas.TOPIC), schemas.RECORD_KEY
    )


def print_retired_paths(spark: SparkSession, table: str, idle_hours: int = 24) -> None:
    """Print a table's files and directories that have been unused for the idle period and can be deleted."""
    for path in Table(spark, table, Layout(schemas.build_struct())).retired_paths(
        idle_hours * HOUR_MS
    ):
        print(path)


def print_expired_deliveries(spark: SparkSession, folder: str, topic: str) -> None:
    """Print the deliveries in a message directory that are past the topic's retention period and can be deleted."""
    for path in list_expired_deliveries(spark, folder, topic):
        print(path)


def refresh_dashboard(
    spark: SparkSession, metric_samples: str, offset_samples: str, output: str
) -> None:
    """Export the time series for the ingestion overview dashboard."""
    samples = _read_required_input(spark, metric_samples, schemas.METRIC_SAMPLES)
    exports.export_dashboard(
        samples,
        _read_required_input(spark, offset_samples, schemas.OFFSET_SAMPLES),
        output,
    )


def export_features(spark: SparkSession, source: str, output: str) -> None:
    """Export a feature vector for each five-minute window of historical hot events."""
    exports.export_feature_matrix(
        decode_hot_events(_read_required_input(spark, source, schemas.TOPIC)), output
    )


def train_incident_model(
    spark: SparkSession, source: str, tickets: str, model: str
) -> None:
    """Train the incident model on historical hot events and tickets, and save it."""
    features = feature_matrix(
        decode_hot_events(_read_required_input(spark, source, schemas.TOPIC))
    )
    fit_incident_model(
        features, _read_required_input(spark, tickets, schemas.INCIDENT_TICKETS), model
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of tables, and either show the result or write it to a new directory."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose one of {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return None


def _read_required_input(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an input, failing on a missing path so that a typo cannot overwrite valid output with an empty result."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    return read_folder(spark, path, schema, infer_file_format(path))
