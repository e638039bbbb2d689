"""Unsupervised outlier detection and clustering of service feature vectors."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.learning.training import (
    LOG_SCALED_FEATURES,
    MODEL_INPUT,
    FitResult,
    save,
    with_model_input,
)
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.ordered import with_prefix_sum
from signalyard.operators.window_features import FEATURE_NAMES
from signalyard.storage.scratch import materialize

OUTLIER_PERCENT = 5
NUM_CLUSTERS = 8
MAX_ITERATIONS = 500

_log = logging.getLogger(__name__)


class Scaling(NamedTuple):
    """The mean and population standard deviation of each feature; a constant feature has standard deviation 0."""

    rows: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, windows: DataFrame) -> "Scaling":
        if windows.isEmpty():
            return cls(0, [0.0] * len(FEATURE_NAMES), [0.0] * len(FEATURE_NAMES))
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        stats = windows.select(
            metrics.summary(array_to_vector(F.col("features")))
        ).first()[0]
        row_count = stats["count"]
        variances = (
            stats["variance"].toArray()
            * (row_count - 1)
            / row_count
            * (stats["min"].toArray() < stats["max"].toArray())
        )
        return cls(
            row_count, stats["mean"].toArray().tolist(), (variances**0.5).tolist()
        )

    def standardised(self) -> str:
        """Return SQL that standardises ``features`` to zero mean and unit variance."""
        centred_sql = f"zip_with(features, {_double_array_sql(self.means)}, (x, mean) -> x - mean)"
        return f"zip_with({centred_sql}, {_double_array_sql(self.deviations)}, (x, deviation) -> IF(deviation = 0, 0D, x / deviation))"


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def score_outliers(
    features_df: DataFrame, path: str, outlier_percent: int = OUTLIER_PERCENT
) -> FitResult:
    """Compute an outlier score for each window and flag the top ``outlier_percent`` percent.

    The score is the mean of ``log(1 + z * z)`` over the standardised log-scaled features. It grows slowly with each
    z-score, so outliers are windows where many features deviate, rather than windows with a single rare event.
    """
    windows = features_df.selectExpr(*WINDOW_KEY, f"{LOG_SCALED_FEATURES} AS features")
    scaling = Scaling.fit(windows)
    score_sum_sql = (
        f"aggregate({scaling.standardised()}, 0D, (total, z) -> total + log1p(z * z))"
    )
    scores = windows.selectExpr(
        *WINDOW_KEY, f"{score_sum_sql} / size(features) AS outlier_score", "0 AS scope"
    )
    # Rank distinct scores first, then break ties, so a score shared by many windows does not skew a single task.
    scores = with_sql_columns(materialize(scores), usualness="-outlier_score")
    score_counts = scores.groupBy("scope", "usualness").count()
    rank_offsets = with_prefix_sum(
        score_counts,
        ["scope"],
        ["usualness"],
        "floor(usualness * 10000)",
        "count",
        "higher",
    )
    tie_ranks = with_prefix_sum(
        scores,
        ["usualness"],
        ["window_start_ms", "service_name"],
        "window_start_ms",
        "1",
        "tied",
    )
    ranked_df = with_sql_columns(
        tie_ranks.join(rank_offsets, ["scope", "usualness"]),
        more_unusual="higher + tied",
    )
    num_outliers = (scaling.rows * outlier_percent + 99) // 100
    result_df = ranked_df.selectExpr(
        *WINDOW_KEY, "outlier_score", f"more_unusual < {num_outliers} AS is_outlier"
    )
    return save(result_df, path, {"features": FEATURE_NAMES, **scaling._asdict()})


def cluster_windows(
    features_df: DataFrame,
    path: str,
    num_clusters: int = NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Cluster the standardised windows with k-means and compute each window's distance to its centroid.

    The saved report records whether k-means converged within ``max_iterations``; a warning is logged if it did not.
    """
    scaling, iterations = Scaling.fit(features_df), 0
    points = materialize(
        features_df.selectExpr(*WINDOW_KEY, f"{scaling.standardised()} AS point")
    )
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        vectors = with_model_input(points, "point")
        kmeans = KMeans(
            featuresCol=MODEL_INPUT,
            predictionCol="cluster_no",
            k=num_clusters,
            seed=1,
            tol=1e-3,
        )
        model = kmeans.setMaxIter(max_iterations).fit(vectors)
        assignments = model.transform(vectors)
        iterations = model.summary.numIter
        # The model's centres predate its final assignment, so recompute the centroids from the assigned points.
        centroid_rows = (
            assignments.groupBy("cluster_no")
            .agg(Summarizer.mean(F.col(MODEL_INPUT)))
            .collect()
        )
        centroids = {
            cluster_id: mean.toArray().tolist() for cluster_id, mean in centroid_rows
        }
    else:
        assignments, centroids = with_sql_columns(points, cluster_no="0"), {
            0: [0.0] * len(FEATURE_NAMES)
        }
    centroid_sql = f"CASE cluster_no {' '.join(f'WHEN {cluster_id} THEN {_double_array_sql(mean)}' for cluster_id, mean in centroids.items())} END"
    distance_sql = f"sqrt(aggregate(zip_with(point, {centroid_sql}, (x, mean) -> x - mean), 0D, (total, d) -> total + d * d))"
    result_df = assignments.selectExpr(
        *WINDOW_KEY, "cluster_no", f"{distance_sql} AS centre_distance"
    )
    metrics = {"iterations": iterations, "converged": iterations < max_iterations}
    if not metrics["converged"]:
        _log.warning("k-means was still moving after %d iterations", iterations)
    report = {
        "features": FEATURE_NAMES,
        **scaling._asdict(),
        "cluster_means": centroids,
        "quality": metrics,
    }
    return save(result_df, path, report)
