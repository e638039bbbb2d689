"""Shared training helpers: time-based train/test split, feature preprocessing and model persistence."""

import json
import logging
from typing import Any, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.operators.percentiles import histogram, summarise_histogram
from signalyard.storage.files import Location

TRAINING_PERCENT = 70
MODEL_INPUT = "model_input"
# Signed log transform of a feature vector, since counts and latencies span many orders of magnitude.
LOG_SCALED_FEATURES = (
    "transform(features, x -> nanvl(signum(x) * log1p(least(abs(x), 1e300)), 0D))"
)

_log = logging.getLogger(__name__)


class FitResult(NamedTuple):
    """A model's predictions for its input rows and the report saved with it."""

    rows: DataFrame
    report: dict[str, Any]


def with_test_split(
    windows: DataFrame, training_percent: int = TRAINING_PERCENT
) -> DataFrame:
    """Flag the latest windows with ``is_test``. Splitting by time avoids leaking an outage across train and test."""
    start_histogram = histogram(
        with_sql_columns(windows, scope="0"), ["scope"], "window_start_ms"
    )
    cutoff_row = summarise_histogram(
        start_histogram, ["scope"], {"cut": training_percent}
    ).first()
    return with_sql_columns(
        windows,
        is_test=(
            "false" if cutoff_row is None else f"window_start_ms > {cutoff_row['cut']}"
        ),
    )


def with_model_input(
    df: DataFrame, features_sql: str = LOG_SCALED_FEATURES
) -> DataFrame:
    """Add the SQL array expression ``features_sql`` as the vector column ``MODEL_INPUT``."""
    return df.withColumn(MODEL_INPUT, array_to_vector(F.expr(features_sql)))


def weights_path(path: str) -> str:
    """Return the path of the MLlib model within a saved model directory."""
    return f"{path}/weights"


def save(
    predictions: DataFrame,
    path: str,
    report: dict[str, Any],
    model: MLWritable | None = None,
) -> FitResult:
    """Write the report as ``model.json``, and any MLlib model, to a new directory. Never overwrites a saved model."""
    if model is not None:
        model.save(weights_path(path))
    (Location(predictions.sparkSession, path) / "model.json").create_text(
        json.dumps(report, indent=1)
    )
    _log.info("saved a model to %s; quality: %s", path, report.get("quality"))
    return FitResult(predictions, report)


def load_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the report of a saved model."""
    return json.loads((Location(spark, path) / "model.json").read_text())
