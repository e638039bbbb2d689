"""Score feature vectors with a saved incident model as their windows close."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns
from signalyard.learning.incident_models import load_incident_model, with_incident_score
from signalyard.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_struct
from signalyard.storage.messages import publish
from signalyard.storage.table import BatchId
from signalyard.streaming.hot_path import on_closed_windows, read_hot_events
from signalyard.streaming.runtime import LIVE, RunMode, StreamRun

FLAG_THRESHOLD = 0.5
SCORED_WINDOWS = build_struct(
    service_name=STRING,
    window_start_ms=LONG,
    event_count=LONG,
    score=DOUBLE,
    is_flagged=BOOLEAN,
)


def run_incident_scoring(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
) -> None:
    """Publish the incident probability for every five-minute window, using the model saved at ``model``."""
    run = StreamRun(spark, progress, pace)
    incident_model = load_incident_model(spark, model)

    def publish_scores(
        windows_df: DataFrame, _partials_df: DataFrame, batch_id: BatchId
    ) -> None:
        scored_df = with_sql_columns(
            with_incident_score(windows_df, incident_model),
            is_flagged=f"score >= {FLAG_THRESHOLD}",
        )
        publish(scored_df.select(*SCORED_WINDOWS.names), output, str(batch_id))

    on_closed_windows(run, read_hot_events(run, source), publish_scores)
    run.execute()
