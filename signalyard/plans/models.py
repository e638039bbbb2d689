"""Queries that fit, save and apply a model."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.times import FEATURE_WINDOW_MS
from signalyard.learning import behaviour, drift, forecast, incident_models, templates
from signalyard.learning.training import with_test_split
from signalyard.operators.incidents import label_windows
from signalyard.operators.window_features import feature_matrix
from signalyard.plans.inputs import read_hot_events, new_job_folders, new_output_folder
from signalyard.sources.tables import read_folder, read_table, table_path
from signalyard.storage.scratch import materialize
from signalyard.streaming.runtime import BACKLOG
from signalyard.streaming.scoring import SCORED_WINDOWS, run_incident_scoring


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(read_hot_events(spark, data_dir))


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_tickets")


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each window's incident probability with a model trained on earlier, ticket-labelled windows."""
    model_dir = new_output_folder(spark, "model")
    return incident_models.fit_incident_model(
        _build_feature_matrix(spark, data_dir),
        _read_tickets(spark, data_dir),
        model_dir,
    ).rows


def incident_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident kind for each window of a reported incident."""
    model_dir = new_output_folder(spark, "model")
    return incident_models.fit_kind_model(
        _build_feature_matrix(spark, data_dir),
        _read_tickets(spark, data_dir),
        model_dir,
    ).rows


def stream_incident_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an incident model, then stream the hot topic and score each window with it."""
    model_dir, (output_dir, checkpoint_dir) = new_output_folder(
        spark, "model"
    ), new_job_folders(spark, "scoring")
    if incident_models.fit_incident_model(
        _build_feature_matrix(spark, data_dir),
        _read_tickets(spark, data_dir),
        model_dir,
    ).report:
        run_incident_scoring(
            spark,
            table_path(data_dir, "hot_topic"),
            model_dir,
            output_dir,
            checkpoint_dir,
            BACKLOG,
        )
    return read_folder(spark, output_dir, SCORED_WINDOWS, "json")


def error_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual error rates for the later, held-out windows."""
    return forecast.fit_error_rate_forecast(
        _build_feature_matrix(spark, data_dir), new_output_folder(spark, "model")
    ).rows


def window_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's outlier score and whether an incident ticket covers it."""
    scores = behaviour.score_outliers(
        _build_feature_matrix(spark, data_dir), new_output_folder(spark, "model")
    ).rows
    return label_windows(
        materialize(scores), _read_tickets(spark, data_dir), FEATURE_WINDOW_MS
    ).drop("kind")


def window_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window to one of eight behaviour clusters."""
    return behaviour.cluster_windows(
        _build_feature_matrix(spark, data_dir), new_output_folder(spark, "model")
    ).rows


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the incident model's training and test windows."""
    return drift.compute_feature_drift(
        with_test_split(_build_feature_matrix(spark, data_dir)), "is_test"
    )


def log_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from uncategorised stored log bodies and name the frequent ones."""
    return templates.discover_templates(read_table(spark, data_dir, "stored_logs"))
