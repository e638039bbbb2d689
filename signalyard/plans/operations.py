"""Operational queries: counters, consumer lag, the overview dashboard and topic maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from signalyard.jobs import exports, retention
from signalyard.operators import platform_metrics
from signalyard.plans.inputs import max_timestamp_micros, new_output_folder
from signalyard.sources.tables import read_table
from signalyard.storage.messages import with_partition_offsets


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase and rate per minute."""
    return platform_metrics.counter_rates(read_table(spark, data_dir, "metric_samples"))


def trailing_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each router's dead letters over the trailing hour."""
    return platform_metrics.trailing_dead_letters(counter_rates(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per minute."""
    return platform_metrics.consumer_lag(read_table(spark, data_dir, "offset_samples"))


def overview_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the time series for the ingestion overview dashboard and return the stored rows."""
    samples = read_table(spark, data_dir, "metric_samples")
    offsets = read_table(spark, data_dir, "offset_samples")
    return (
        exports.export_dashboard(
            samples, offsets, new_output_folder(spark, "dashboard")
        )
        .read()
        .drop("day")
    )


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hot, cold and alert topics, apply retention as of the latest record, and report deletions per day."""
    alerts = read_table(spark, data_dir, "alert_feed").selectExpr(
        "timestamp_millis(triggered_at) AS record_time",
        "CAST(NULL AS STRING) AS record_key",
        "to_json(struct(*)) AS record_value",
    )
    topics = {
        "hot": read_table(spark, data_dir, "hot_topic"),
        "cold": read_table(spark, data_dir, "cold_topic"),
        "alerts": with_partition_offsets(alerts, 0),
    }
    now_micros = max_timestamp_micros(
        reduce(DataFrame.unionByName, topics.values()), "record_time"
    )
    output_dir = new_output_folder(spark, "topics")
    reports = []
    for topic, records in topics.items():
        retention.get_topic_table(spark, output_dir, topic).replace(records)
        reports.append(
            retention.expire_topic(spark, output_dir, topic, now_micros).selectExpr(
                f"'{topic}' AS topic", "*"
            )
        )
    return reduce(DataFrame.union, reports)


def topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the hot and cold topics by trace key and return each record's target partition and offset."""
    output_dir = new_output_folder(spark, "topics")
    columns = (
        "partition_no",
        "record_offset",
        "record_key",
        "target_partition",
        "target_offset",
    )
    assignments = []
    for topic in ("hot", "cold"):
        records = read_table(spark, data_dir, f"{topic}_topic")
        table = exports.republish_topic(
            records, f"{output_dir}/{topic}", exports.TOPIC_PARTITIONS[topic]
        )
        assignments.append(table.read().selectExpr(f"'{topic}' AS topic", *columns))
    return reduce(DataFrame.union, assignments)
