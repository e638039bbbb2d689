"""Queries on the alert feed: routing, notifications, and how well alerts match reported incidents."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import alerts, incidents
from signalyard.operators.alert_routing import route_alerts, suppress_repeats
from signalyard.operators.notifications import NOTIFICATIONS
from signalyard.plans.inputs import read_hot_events, new_job_folders, stored_logs
from signalyard.sources.tables import read_folder, read_table, table_path
from signalyard.streaming import alert_handling
from signalyard.streaming.runtime import BACKLOG


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receiver and notification timing for each alert."""
    return route_alerts(read_table(spark, data_dir, "alert_feed"))


def alert_repeat_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one per repeat interval and count the repeats that each suppresses."""
    return suppress_repeats(alert_routing(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the precision and recall of the error-rate alert at several thresholds."""
    counts = alerts.window_counts(read_hot_events(spark, data_dir))
    return incidents.backtest_thresholds(
        counts, read_table(spark, data_dir, "incident_tickets")
    )


def alert_incident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each reported incident raised alerts, and its time to detection."""
    tickets = read_table(spark, data_dir, "incident_tickets")
    alert_feed = read_table(spark, data_dir, "alert_feed")
    return incidents.incident_coverage(tickets, alert_feed)


def alert_log_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored log traffic during and just before each alert."""
    return incidents.log_evidence(
        read_table(spark, data_dir, "alert_feed"), stored_logs(spark, data_dir)
    )


def alert_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert feed and return the notifications sent to all receivers."""
    output_dir, checkpoint_dir = new_job_folders(spark, "notifications")
    alert_handling.run_notifications(
        spark, table_path(data_dir, "alert_feed"), output_dir, checkpoint_dir, BACKLOG
    )
    return read_folder(spark, output_dir, NOTIFICATIONS, "json")


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert feed and return its episodes."""
    output_dir, checkpoint_dir = new_job_folders(spark, "episodes")
    alert_handling.run_episodes(
        spark, table_path(data_dir, "alert_feed"), output_dir, checkpoint_dir, BACKLOG
    )
    return read_folder(spark, output_dir, alert_handling.EPISODES)


def stream_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert feed into a status table of firing and resolved alerts."""
    table_dir, checkpoint_dir = new_job_folders(spark, "status")
    alert_handling.run_status(
        spark, table_path(data_dir, "alert_feed"), table_dir, checkpoint_dir, BACKLOG
    )
    return alert_handling.open_status_table(spark, table_dir).read()
