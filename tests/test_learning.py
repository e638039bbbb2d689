"""Tests for model quality on held-out windows and for data leakage."""

import math
import re

import numpy as np
import pytest

from signalyard import schemas
from signalyard.functions.columns import with_sql_columns
from signalyard.learning import (
    behaviour,
    forecast,
    incident_models,
    templates,
    training,
)
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.window_features import FEATURE_NAMES, feature_matrix
from signalyard.plans import models
from signalyard.plans.inputs import read_hot_events
from signalyard.sources.tables import read_table
from tests.builders import timestamp_at, make_df, make_log, message, make_topic_records
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_named_query,
    drop_columns,
)

WINDOW_KEY = ("service_name", "window_start_ms")


@pytest.fixture(scope="module")
def matrix(spark, large_tables):
    return feature_matrix(read_hot_events(spark, large_tables))


@pytest.fixture(scope="module")
def tickets(spark, large_tables):
    return read_table(spark, large_tables, "incident_tickets")


@pytest.fixture(scope="module")
def labels(large_tables):
    return run_named_query("window_labels", large_tables)


def test_incident_model_meets_auc_threshold_without_label_leakage(
    spark, tmp_path, matrix, tickets, labels
):
    scored_rows = collect_rows(
        incident_models.fit_incident_model(matrix, tickets, f"{tmp_path}/all").rows
    )
    assert_same_rows(drop_columns(scored_rows, "score"), drop_columns(labels, "kind"))
    test_rows = [row for row in scored_rows if row["is_test"]]
    positive_scores, negative_scores = (
        np.array([r["score"] for r in test_rows if r["is_incident"] is label])
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    report = training.load_report(spark, f"{tmp_path}/all")
    assert auc >= 0.8 and report["quality"]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    assert report["features"] == list(FEATURE_NAMES)

    train_tickets_df = tickets.filter(
        f"unix_millis(started_at) < {min(row['window_start_ms'] for row in test_rows)}"
    )
    refit_df = incident_models.fit_incident_model(
        matrix, train_tickets_df, f"{tmp_path}/blind"
    ).rows
    assert_same_rows(
        refit_df.drop("is_incident"), drop_columns(scored_rows, "is_incident")
    )


def test_streaming_scores_match_batch_scores(spark, tables):
    stream_rows = collect_rows(models.stream_incident_scoring(spark, tables))
    assert all(row["is_flagged"] == (row["score"] >= 0.5) for row in stream_rows)
    batch_df = models.incident_classifier(spark, tables).select(*WINDOW_KEY, "score")
    assert_same_rows(drop_columns(stream_rows, "event_count", "is_flagged"), batch_df)


def test_kind_model_meets_accuracy_threshold_without_label_leakage(
    tmp_path, matrix, tickets, labels
):
    predictions, report = incident_models.fit_kind_model(matrix, tickets, str(tmp_path))
    predictions = collect_rows(predictions)
    assert_same_rows(
        drop_columns(predictions, "predicted_kind"),
        drop_columns([r for r in labels if r["kind"]], "is_incident"),
    )
    accuracy = np.mean(
        [row["predicted_kind"] == row["kind"] for row in predictions if row["is_test"]]
    )
    assert accuracy >= 0.6 and report["quality"]["accuracy"] == pytest.approx(accuracy)

    first_test_ms = min(row["window_start_ms"] for row in labels if row["is_test"])
    perturbed_df = with_sql_columns(
        tickets,
        kind=f"IF(kind IS NULL OR unix_millis(started_at) < {first_test_ms}, kind, 'overload')",
    )
    refit_df = incident_models.fit_kind_model(
        matrix, perturbed_df, f"{tmp_path}/blind"
    ).rows
    assert_same_rows(refit_df.drop("kind"), drop_columns(predictions, "kind"))


def test_forecast_beats_naive_baseline_without_lookahead(tmp_path, matrix):
    forecasts = collect_rows(
        forecast.fit_error_rate_forecast(matrix, f"{tmp_path}/plain").rows
    )
    errors = {
        name: math.dist(
            [row[name] for row in forecasts], [row["error_rate"] for row in forecasts]
        )
        for name in ("forecast", "previous_error_rate")
    }
    assert errors["forecast"] <= 0.9 * errors["previous_error_rate"]

    cutoff_ms = int(np.median([row["window_start_ms"] for row in forecasts]))
    perturbed_df = matrix.selectExpr(
        *WINDOW_KEY,
        *(
            f"IF(window_start_ms < {cutoff_ms}, {name}, 1) AS {name}"
            for name in FEATURE_NAMES
        ),
    )
    refit_df = forecast.fit_error_rate_forecast(
        perturbed_df, f"{tmp_path}/spoiled"
    ).rows.filter(f"window_start_ms <= {cutoff_ms}")
    expected = [row for row in forecasts if row["window_start_ms"] <= cutoff_ms]
    assert_same_rows(refit_df.drop("error_rate"), drop_columns(expected, "error_rate"))


def test_outliers_are_top_five_percent_with_elevated_incident_rate(
    spark, large_tables, labels
):
    scores = collect_rows(models.window_outlier_scores(spark, large_tables))
    assert_same_rows(
        drop_columns(scores, "outlier_score", "is_outlier"),
        drop_columns(labels, "is_test", "kind"),
    )
    ranked = sorted(
        scores,
        key=lambda row: (
            -row["outlier_score"],
            row["window_start_ms"],
            row["service_name"],
        ),
    )
    outlier_count = math.ceil(len(ranked) / 20)
    assert [row["is_outlier"] for row in ranked] == [True] * outlier_count + [False] * (
        len(ranked) - outlier_count
    )
    incident_flags = [row["is_incident"] for row in ranked]
    assert np.mean(incident_flags[:outlier_count]) >= 1.5 * np.mean(incident_flags)


def test_outlier_score_increases_with_deviation(spark, tmp_path):
    first_feature_expr = "IF(id < 2, pow(1000, id + 1), 0D)"
    features_expr = f"array_prepend(array_repeat(0D, {len(FEATURE_NAMES) - 1}), {first_feature_expr}) AS features"
    windows_df = spark.range(500).selectExpr(
        "'shop' AS service_name", "id AS window_start_ms", features_expr
    )
    outlier, extreme_outlier, *baseline_rows = (
        behaviour.score_outliers(windows_df, str(tmp_path))
        .rows.orderBy("window_start_ms")
        .collect()
    )
    assert (
        extreme_outlier.outlier_score
        > outlier.outlier_score
        > baseline_rows[0].outlier_score
    )
    assert [row.is_outlier for row in baseline_rows] == [True] * 23 + [False] * 475


def test_clusters_are_compact_and_distances_are_to_centroids(tmp_path, matrix):
    fitted = behaviour.cluster_windows(matrix, str(tmp_path))
    clustered_rows = collect_rows(fitted.rows)
    assert fitted.report["quality"]["converged"]
    features_by_window = index_by_key(collect_rows(matrix), *WINDOW_KEY)
    points = np.array(
        [
            features_by_window[key]["features"]
            for key in index_by_key(clustered_rows, *WINDOW_KEY)
        ]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) == 0, 1, points.std(axis=0)
    )
    cluster_ids = np.array([row["cluster_no"] for row in clustered_rows])
    distances = np.linalg.norm(
        points[:, None] - [points[cluster_ids == n].mean(axis=0) for n in range(8)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert [row["centre_distance"] for row in clustered_rows] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (assigned_distances**2).sum() <= 0.8 * (points**2).sum() and np.mean(
        assigned_distances == distances.min(axis=1)
    ) >= 0.95


@pytest.mark.parametrize("has_ticket", [False, True])
def test_models_handle_small_single_class_dataset_with_identical_features(
    spark, tmp_path, has_ticket
):
    messages = [message(0, service_name=name) for name in ("shop", "a", "b")] + [
        message(300)
    ]
    features_df = feature_matrix(
        decode_hot_events(make_df(spark, schemas.TOPIC, make_topic_records(*messages)))
    )
    outages = [
        (n, name, timestamp_at(0), timestamp_at(900), "overload")
        for n, name in enumerate(("shop", "a", "b"))
        if has_ticket
    ]
    outages = make_df(spark, schemas.INCIDENT_TICKETS, outages)

    def collect_column(fitted, column):
        return [
            row[column] for row in fitted.rows.orderBy(*reversed(WINDOW_KEY)).collect()
        ]

    assert (
        collect_column(
            incident_models.fit_incident_model(features_df, outages, f"{tmp_path}/1"),
            "score",
        )
        == [has_ticket] * 4
    )
    predicted_kinds = collect_column(
        incident_models.fit_kind_model(features_df, outages, f"{tmp_path}/2"),
        "predicted_kind",
    )
    assert predicted_kinds == ["overload"] * 4 * has_ticket
    assert collect_column(
        forecast.fit_error_rate_forecast(features_df, f"{tmp_path}/3"), "forecast"
    ) == [0.0]
    assert collect_column(
        behaviour.score_outliers(features_df, f"{tmp_path}/4"), "is_outlier"
    ) == [True, False, False, False]
    assert (
        collect_column(
            behaviour.cluster_windows(features_df, f"{tmp_path}/5"), "centre_distance"
        )
        == [0.0] * 4
    )


def test_each_distinct_window_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    messages = [
        message(0),
        message(300),
        message(600),
        message(601),
        message(900, severity="WARN"),
    ]
    features_df = feature_matrix(
        decode_hot_events(make_df(spark, schemas.TOPIC, make_topic_records(*messages)))
    )
    clustered_rows = behaviour.cluster_windows(
        features_df, str(tmp_path)
    ).rows.collect()
    assert len({row.cluster_no for row in clustered_rows}) == 3
    assert [row.centre_distance for row in clustered_rows] == pytest.approx([0] * 4)


def test_templates_mask_variable_tokens_and_skip_categorised_bodies(spark):
    bodies = [
        f"moved {n}.5 kg of {product} to {town}"
        for n, product in enumerate(("tea", "rice", "salt"))
        for town in "ABC"
    ]
    bodies += ["door  open", "door shut", "connection refused", ""]
    templates_df = templates.discover_templates(
        make_df(spark, schemas.STORED_LOGS, [make_log(body=b) for b in bodies]), 3, 0.5
    )
    assert sorted(
        templates_df.select("template", "row_count", "proposed_category").collect()
    ) == [
        ("", 1, None),
        ("door open", 1, None),
        ("door shut", 1, None),
        ("moved # kg of <*> to <*>", 9, "moved_kg_of"),
    ]


def test_each_discovered_pattern_matches_its_example(spark, tables):
    template_rows = collect_rows(models.log_template_discovery(spark, tables))
    assert sum(row["row_share"] for row in template_rows) == pytest.approx(1)
    assert all(
        re.fullmatch(row["pattern"], row["example_body"].strip())
        for row in template_rows
    )
