"""Tests for streaming jobs across micro-batches, restarts and late data. All malformed messages are synthetic."""

import json
import threading
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from signalyard import schemas
from signalyard.jobs.dead_letter_replay import (
    read_pending_dead_letters,
    replay_dead_letters,
)
from signalyard.jobs.log_merge import merge_cold_records
from signalyard.learning.incident_models import fit_incident_model
from signalyard.operators import payloads
from signalyard.operators.notifications import NOTIFICATIONS
from signalyard.operators.window_features import feature_matrix
from signalyard.plans.hot_path import hot_path_live_windows
from signalyard.plans.inputs import read_hot_events
from signalyard.session import default_settings, run_concurrently
from signalyard.sources.routes import read_route
from signalyard.sources.tables import read_folder, read_table, table_path
from signalyard.storage.log_table import LogTable
from signalyard.storage.metrics_store import MetricsStore
from signalyard.storage.table import Table
from signalyard.streaming import (
    alert_handling,
    cold_path,
    hot_path,
    hot_upkeep,
    intake,
    live_windows,
)
from signalyard.streaming.hot_path import run_hot_path
from signalyard.streaming.runtime import BACKLOG, CATCH_UP, LIVE
from signalyard.streaming.scoring import SCORED_WINDOWS, run_incident_scoring
from tests.builders import (
    SPAN,
    TRACE,
    add_stream_file,
    make_alert,
    timestamp_at,
    make_event,
    make_df,
    make_log,
    message,
    to_epoch_micros,
    ms,
    make_topic_records,
    make_requests,
)
from tests.comparing import assert_same_rows, collect_rows, run_named_query

ONE_FILE_PER_BATCH = replace(BACKLOG, files_per_batch=1)
INCOMPLETE_BACKLOG = replace(ONE_FILE_PER_BATCH, backlog_complete=False)


def run_in_batches_with_restart(run_job, folder, tables, table_name):
    """Stream a table in three interleaved batches, each spanning its full time range, restarting after the first."""
    rows = pq.read_table(table_path(tables, table_name)).to_pylist()
    schema = schemas.TABLES[table_name]
    folder = folder / f"{table_name}.parquet"
    run_job(add_stream_file(folder, schema, rows[0::3]), INCOMPLETE_BACKLOG)
    add_stream_file(folder, schema, rows[1::3])
    run_job(add_stream_file(folder, schema, rows[2::3]), ONE_FILE_PER_BATCH)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a callable that fails a job at its first commit to a table with the given path suffix, then reruns it."""

    def crash_and_rerun(table_suffix, job, expected_error=StreamingQueryException):
        original_commit = Table._commit

        def fail_matching_commit(table, *args, **kwargs):
            if table.root.path.endswith(table_suffix):
                raise OSError("stopped before the commit")
            original_commit(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(Table, "_commit", fail_matching_commit)
            job()
        job()

    return crash_and_rerun


def read_published_payloads(spark, folder):
    return read_folder(spark, f"{folder}/features", payloads.PAYLOAD, "json")


def test_hot_path_output_is_independent_of_batch_boundaries(
    spark, tmp_path, small_tables
):
    def run_job(source, pace):
        paths = (
            f"{tmp_path}/alerts",
            f"{tmp_path}/features",
            table_path(small_tables, "stored_logs"),
        )
        run_hot_path(spark, source, f"{tmp_path}/progress", *paths, pace=pace)

    run_in_batches_with_restart(run_job, tmp_path, small_tables, "hot_topic")
    run_job(f"{tmp_path}/hot_topic.parquet", BACKLOG)
    alerts_df = read_folder(spark, f"{tmp_path}/alerts", schemas.ALERTS, "json").drop(
        "triggered_at"
    )
    assert_same_rows(alerts_df, run_named_query("threshold_alerts", small_tables))
    flattened_df = payloads.flatten_payloads(read_published_payloads(spark, tmp_path))
    assert_same_rows(flattened_df, run_named_query("feature_stream_job", small_tables))


def test_backlog_keeps_extreme_timestamps_and_rejects_input_after_close(
    spark, tmp_path
):
    timestamps = ["0001-01-01T00:00:00Z", 0, 10**15]
    extreme_records = make_topic_records(
        *(message(timestamp=ts, severity="ERROR") for ts in timestamps), seconds=0
    )
    args = (
        add_stream_file(tmp_path / "hot.parquet", schemas.TOPIC, extreme_records),
        f"{tmp_path}/progress",
        f"{tmp_path}/alerts",
    )
    run_hot_path(spark, *args, job="alerts", pace=BACKLOG)
    assert read_folder(spark, f"{tmp_path}/alerts", schemas.ALERTS, "json").count() == 3
    add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(0), first_offset=9),
    )
    for _ in range(2):
        with pytest.raises(RuntimeError, match="after the backlog was closed"):
            run_hot_path(spark, *args, job="alerts", pace=BACKLOG)
    assert not list(tmp_path.glob("progress/*/state"))


def test_live_features_handle_crash_late_events_and_clock_skew(
    spark, tmp_path, crash_once
):
    source = tmp_path / "hot.parquet"
    log_table = LogTable(spark, f"{tmp_path}/logs").load(
        make_df(spark, schemas.STORED_LOGS, [make_log(timestamp_at(310), body="clue")])
    )

    def run_job():
        args = (
            str(source),
            f"{tmp_path}/progress",
            None,
            f"{tmp_path}/features",
            log_table.root.path,
        )
        run_hot_path(spark, *args, job="features", pace=CATCH_UP)

    future_records = make_topic_records(
        message(9999, service_name="hasty"), first_offset=5, seconds=350
    )
    add_stream_file(
        source,
        schemas.TOPIC,
        make_topic_records(message(0), message(359)) + future_records,
    )
    run_job()
    assert read_published_payloads(spark, tmp_path).isEmpty()
    add_stream_file(
        source,
        schemas.TOPIC,
        make_topic_records(
            message(299, severity="ERROR"), message(360), first_offset=10, seconds=360
        ),
    )
    crash_once("error-rates", run_job)
    later_messages = (message(1), message(400, is_anomalous=True), message(660))
    add_stream_file(
        source,
        schemas.TOPIC,
        make_topic_records(*later_messages, first_offset=20, seconds=660),
    )
    run_job()

    shop_df = (
        read_published_payloads(spark, tmp_path)
        .filter("service_name = 'shop'")
        .orderBy("window_start_epoch_ms")
    )
    assert shop_df.select(
        "volume_features.event_count", "rate_features.error_velocity"
    ).collect() == [
        (2, 0.0),
        (3, -0.5 / 300),
    ]
    first_window, second_window = collect_rows(
        shop_df.select("historical_context", "window_duration_sec")
    )
    assert first_window == {"historical_context": [], "window_duration_sec": 300}
    expected_entry = {
        "timestamp": "2025-03-10T12:05:10.000000Z",
        "trace_id": TRACE,
        "severity": "INFO",
        "body": "clue",
    }
    assert second_window["historical_context"] == [expected_entry | {"ml_features": ""}]

    add_stream_file(
        source, schemas.TOPIC, make_topic_records(message(11_000), first_offset=30)
    )
    run_job()
    clock_skewed_df = read_published_payloads(spark, tmp_path).filter(
        "service_name = 'hasty'"
    )
    assert clock_skewed_df.select(
        "window_start_epoch_ms", "metadata.representative_trace_ids"
    ).collect() == [(ms(9900), [TRACE])]


@pytest.mark.parametrize(
    "log_table", ["missing.parquet", "corrupt.parquet", "mistyped"]
)
def test_payloads_are_published_without_context_when_logs_are_unreadable(
    spark, tmp_path, log_table, caplog
):
    (tmp_path / "corrupt.parquet").write_text("not Parquet")
    source = add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(0, is_anomalous=True)),
    )
    args = (
        source,
        f"{tmp_path}/progress",
        None,
        f"{tmp_path}/features",
        f"{tmp_path}/{log_table}",
    )
    run_hot_path(spark, *args, job="features", pace=BACKLOG)
    assert read_published_payloads(spark, tmp_path).select(
        "historical_context"
    ).collect() == [([],)]
    assert "cannot be read" in caplog.text


def test_non_read_error_propagates_and_publishes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        hot_path,
        "read_logs",
        lambda *_: spark.sql("SELECT raise_error('disk full')").collect(),
    )
    source = add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(0, is_anomalous=True)),
    )
    with pytest.raises(PySparkException, match="disk full"):
        run_hot_path(
            spark,
            source,
            f"{tmp_path}/progress",
            None,
            f"{tmp_path}/features",
            "logs",
            "features",
            BACKLOG,
        )
    assert read_published_payloads(spark, tmp_path).isEmpty()


def run_until(spark, job, is_done):
    """Run a live job until ``is_done()`` is true, then stop all active queries to simulate a manual shutdown."""
    thread = threading.Thread(target=job)
    thread.start()
    deadline = time.monotonic() + 120
    while thread.is_alive() and time.monotonic() < deadline and not is_done():
        time.sleep(0.5)
    was_running = thread.is_alive()
    for query in spark.streams.active:
        query.stop()
    thread.join(60)
    assert was_running and is_done() and not thread.is_alive()


def test_live_job_publishes_while_running_and_exits_when_stopped(spark, tmp_path):
    source = add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(0, severity="ERROR"), message(120)),
    )
    output = f"{tmp_path}/alerts"
    pace = replace(LIVE, trigger_seconds=1)
    run_until(
        spark,
        lambda: run_hot_path(
            spark, source, f"{tmp_path}/progress", output, job="alerts", pace=pace
        ),
        lambda: read_folder(spark, output, schemas.ALERTS, "json").count() == 1,
    )


def test_single_alert_triggers_notification_without_further_input(spark, tmp_path):
    alert = make_alert(
        "a", 0, alert_type="SECURITY_EVENT", triggered_at=time.time_ns() // 10**6
    )
    source = add_stream_file(tmp_path / "alerts.parquet", schemas.ALERTS, [alert])
    output = f"{tmp_path}/notifications"
    args = (spark, source, output, f"{tmp_path}/progress")
    alert_handling.run_notifications(*args, replace(CATCH_UP, grace_ms=1000))
    run_until(
        spark,
        lambda: alert_handling.run_notifications(
            *args, replace(LIVE, grace_ms=1000, trigger_seconds=1)
        ),
        lambda: read_folder(spark, output, NOTIFICATIONS, "json").count() == 1,
    )


def test_hot_path_rejects_unknown_job(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown job"):
        run_hot_path(
            spark, "source", str(tmp_path), "alerts", "features", job="cold-path"
        )


def test_live_windows_ignore_idle_partition_and_report_late_rows(
    spark, tmp_path, caplog
):
    source = tmp_path / "hot.parquet"
    output = f"{tmp_path}/windows"

    def process_records(*record_groups):
        add_stream_file(
            source,
            schemas.TOPIC,
            [record for group in record_groups for record in group],
        )
        report_df = live_windows.run_live_windows(
            spark, str(source), output, f"{tmp_path}/progress", CATCH_UP, ms(0)
        )
        closed_windows = read_folder(
            spark, output, live_windows.CLOSED_WINDOWS
        ).collect()
        return {
            (r.window_ms // 60_000, r.window_start_ms): r.event_count
            for r in closed_windows
        }, report_df.first()[0]

    assert process_records(
        make_topic_records(message(-900), message(0), message(119.999)),
        make_topic_records(message(10), partition=1),
    ) == ({}, 0)
    assert process_records(make_topic_records(message(120), first_offset=3)) == (
        {(1, ms(0)): 2},
        0,
    )
    counts_by_window, dropped_count = process_records(
        make_topic_records(message(30), message(360), first_offset=4, seconds=360)
    )
    assert counts_by_window == {
        (1, ms(0)): 2,
        (1, ms(60)): 1,
        (1, ms(120)): 1,
        (5, ms(0)): 5,
    }
    assert dropped_count == 1 and "dropped 1 rows" in caplog.text


def test_live_windows_count_all_events_in_closed_minutes(spark, tables):
    minutes_df = (
        hot_path_live_windows(spark, tables)
        .filter("window_ms = 60000")
        .drop("window_ms")
    )
    last_closed_ms = minutes_df.selectExpr("max(window_start_ms)").first()[0]
    expected_counts = run_named_query("alert_window_counts", tables)
    assert_same_rows(
        minutes_df,
        closed_windows := [
            row for row in expected_counts if row["window_start_ms"] <= last_closed_ms
        ],
    )
    assert len(closed_windows) > 0.9 * len(expected_counts)


def test_state_size_scales_with_distinct_values_not_event_count(spark, tmp_path):
    def run_and_count_state_rows(num_copies, first_offset):
        messages = [
            message(n % 2, ml_features={"latency_ms": n % 3 + 1})
            for n in range(6 * num_copies)
        ]
        source = add_stream_file(
            tmp_path / "hot.parquet",
            schemas.TOPIC,
            make_topic_records(*messages, first_offset=first_offset),
        )
        run_hot_path(
            spark,
            source,
            f"{tmp_path}/progress",
            f"{tmp_path}/alerts",
            f"{tmp_path}/features",
            pace=CATCH_UP,
        )
        return (
            spark.read.format("statestore").load(f"{tmp_path}/progress/windows").count()
        )

    assert run_and_count_state_rows(10, 0) == run_and_count_state_rows(100, 1000) == 6
    assert len(list(tmp_path.glob("progress/*/offsets"))) == 1


def test_scoring_resumes_without_missing_or_duplicate_windows(spark, tmp_path, tables):
    features_df = feature_matrix(read_hot_events(spark, tables))
    model = fit_incident_model(
        features_df, read_table(spark, tables, "incident_tickets"), f"{tmp_path}/model"
    )

    def run_job(source, pace):
        run_incident_scoring(
            spark,
            source,
            f"{tmp_path}/model",
            f"{tmp_path}/scores",
            f"{tmp_path}/progress",
            pace,
        )

    run_in_batches_with_restart(run_job, tmp_path, tables, "hot_topic")
    run_job(f"{tmp_path}/hot_topic.parquet", BACKLOG)
    scores_df = read_folder(spark, f"{tmp_path}/scores", SCORED_WINDOWS, "json").drop(
        "event_count", "is_flagged"
    )
    assert_same_rows(scores_df, model.rows.select(*scores_df.columns))


def test_routing_replay_ingest_and_metrics_end_to_end(spark, tmp_path, crash_once):
    http_source = tmp_path / "http.parquet"
    otlp_source = add_stream_file(tmp_path / "otlp.parquet", schemas.OTLP_EXPORTS, [])
    routes_path, logs_path, metrics_path = (
        f"{tmp_path}/{name}" for name in ("routes", "logs", "metrics")
    )
    dashed_trace_id = f" {TRACE[:8]}-{TRACE[8:]}\n"
    batches = (
        make_requests(
            make_event(body="duration=10"),
            make_event(trace_id=dashed_trace_id, span_id="-", body="duration=30"),
            "{cut",
        ),
        make_requests(
            make_event(trace_id=dashed_trace_id, body="panic"),
            make_event(span_id=SPAN[1:]),
            make_event(body="duration=20"),
            first_id=3,
        ),
    )

    def run_cold_path():
        cold_path.run_cold_ingest(
            spark,
            f"{routes_path}/cold",
            logs_path,
            f"{tmp_path}/rejects",
            f"{tmp_path}/p2",
            CATCH_UP,
        )
        cold_path.run_red_metrics(
            spark, logs_path, metrics_path, f"{tmp_path}/p3", CATCH_UP
        )

    for batch, failing_table in zip(batches, ("blocks", "minutes")):
        add_stream_file(http_source, schemas.HTTP_EVENTS, batch)
        intake.run_router(
            spark,
            str(http_source),
            otlp_source,
            routes_path,
            f"{tmp_path}/p1",
            CATCH_UP,
        )
        crash_once(failing_table, run_cold_path)

    outcomes_df = replay_dead_letters(spark, routes_path).select(
        "request_id", "outcome"
    )
    assert sorted(outcomes_df.collect()) == [
        (1, "replayed"),
        (3, "already_hot"),
        (4, "still_invalid"),
    ]
    assert (
        replay_dead_letters(spark, routes_path).filter("outcome = 'replayed'").isEmpty()
    )
    assert sorted(
        row.request_id
        for row in read_pending_dead_letters(spark, routes_path).collect()
    ) == [3, 4]
    assert sorted(
        row.request_id for row in read_route(spark, f"{routes_path}/cold").collect()
    ) == [0, 1, 5]
    assert [
        row.request_id for row in read_route(spark, f"{routes_path}/broken").collect()
    ] == [2]

    LogTable(spark, logs_path).compact()
    run_cold_path()
    assert MetricsStore(spark, metrics_path).read().drop("window_start").collect() == [
        ("shop", 3, 0, 20.0, 29.0, 29.8)
    ]

    redelivered_df = make_df(
        spark, schemas.TOPIC, make_topic_records(message(1), message(2), message(2))
    )
    merge_cold_records(redelivered_df, logs_path, f"{tmp_path}/bad")
    run_cold_path()
    assert (
        MetricsStore(spark, metrics_path).read().first().total_requests
        == LogTable(spark, logs_path).read().count()
        == 5
    )


def test_cold_path_keeps_logs_and_metrics_consistent_after_crash(
    spark, tmp_path, crash_once
):
    records = make_topic_records(
        message(0), message(1), message(-10 * 86_400), message(-40 * 86_400)
    )
    paths = (
        add_stream_file(tmp_path / "cold.parquet", schemas.TOPIC, records),
        f"{tmp_path}/logs",
        f"{tmp_path}/metrics",
    )
    args = (
        *paths,
        f"{tmp_path}/rejects",
        f"{tmp_path}/progress",
        CATCH_UP,
        to_epoch_micros(timestamp_at(60)),
    )
    crash_once("minutes", lambda: cold_path.run_cold_path(spark, *args))
    minutes_df = (
        MetricsStore(spark, f"{tmp_path}/metrics").read().orderBy("window_start")
    )
    assert [row.total_requests for row in minutes_df.collect()] == [1, 2]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("logs/**/*.parquet")
        )
        == 2
    )


@pytest.mark.parametrize(
    "failing_table, error",
    [
        ("/logs", StreamingQueryException),
        ("/revised-minutes", StreamingQueryException),
        ("/minutes", OSError),
    ],
)
def test_backlog_rewrites_metrics_once_and_each_batch_is_visible_to_readers(
    spark, tmp_path, monkeypatch, crash_once, failing_table, error
):
    source = tmp_path / "cold.parquet"
    logs_path = f"{tmp_path}/logs"
    metrics_path = f"{tmp_path}/metrics"
    MetricsStore(spark, metrics_path).rebuild(
        make_df(
            spark,
            schemas.STORED_LOGS,
            [make_log(timestamp_at(60 * n)) for n in range(4)],
        )
    )
    for n in (1, 2):
        add_stream_file(
            source,
            schemas.TOPIC,
            make_topic_records(message(0), message(60 * n), first_offset=2 * n),
        )
    counts_by_batch = {}
    original_add = MetricsStore.add

    def read_requests_per_minute():
        return [
            row.total_requests
            for row in MetricsStore(spark, metrics_path)
            .read()
            .orderBy("window_start")
            .collect()
        ]

    def add_and_capture_counts(store, rows, batch, **kwargs):
        original_add(store, rows, batch, **kwargs)
        counts_by_batch[batch.number] = read_requests_per_minute()

    monkeypatch.setattr(MetricsStore, "add", add_and_capture_counts)
    paths = (
        str(source),
        logs_path,
        metrics_path,
        f"{tmp_path}/rejects",
        f"{tmp_path}/progress",
    )
    crash_once(
        failing_table,
        lambda: cold_path.run_cold_path(
            spark, *paths, ONE_FILE_PER_BATCH, to_epoch_micros(timestamp_at(300))
        ),
        error,
    )
    assert counts_by_batch == {0: [2, 2, 1, 1], 1: [3, 2, 2, 1]}
    final_minutes_df = (
        MetricsStore(spark, metrics_path).minutes.read().orderBy("window_start")
    )
    assert (
        [row.total_requests for row in final_minutes_df.collect()]
        == read_requests_per_minute()
        == counts_by_batch[1]
    )
    assert LogTable(spark, logs_path).read().count() == 4
    assert len(list(tmp_path.glob("metrics/minutes/_commits/*.json"))) == 2
    assert not list(
        tmp_path.glob("metrics/revised-minutes/version=*-0000000001/*/*.parquet")
    )


def test_default_settings_persist_until_last_concurrent_scope_exits(spark):
    key = "spark.signalyard.trial"
    both_entered = threading.Barrier(2)
    first_exited = threading.Event()
    observed_values = []

    def run_short_step():
        with default_settings(spark, {key: "on"}):
            both_entered.wait(60)
        first_exited.set()

    def run_long_step():
        with default_settings(spark, {key: "on"}):
            both_entered.wait(60)
            first_exited.wait(60)
            observed_values.append(spark.conf.get(key, None))

    run_concurrently(spark, run_short_step, run_long_step)
    assert observed_values == ["on"] and spark.conf.get(key, None) is None


def test_malformed_record_counts_accumulate_per_offset_block_across_batches(
    spark, tmp_path, caplog
):
    source = tmp_path / "cold.parquet"
    rejects_path = f"{tmp_path}/rejects"
    add_stream_file(
        source,
        schemas.TOPIC,
        make_topic_records(*["{cut"] * 6, message(0), first_offset=100_003),
    )
    add_stream_file(
        source,
        schemas.TOPIC,
        make_topic_records(*[{"timestamp": "soon"}] * 15, first_offset=199_995),
    )
    cold_path.run_cold_ingest(
        spark,
        str(source),
        f"{tmp_path}/logs",
        rejects_path,
        f"{tmp_path}/progress",
        ONE_FILE_PER_BATCH,
    )
    assert sorted(cold_path.read_block_audit(spark, rejects_path).collect()) == [
        (0, 1, 12, 6, 5, 100_003, True),
        (0, 2, 10, 0, 10, 200_000, False),
    ]
    assert (
        read_folder(spark, f"{rejects_path}/records", schemas.TOPIC, "json").count()
        == 21
    )
    assert "too many broken records" in caplog.text


def test_metrics_are_independent_of_batch_boundaries(spark, tmp_path, small_tables):
    def run_job(source, pace):
        cold_path.run_red_metrics(
            spark, source, f"{tmp_path}/metrics", f"{tmp_path}/progress", pace
        )

    run_in_batches_with_restart(run_job, tmp_path, small_tables, "stored_logs")
    assert_same_rows(
        MetricsStore(spark, f"{tmp_path}/metrics").read(),
        run_named_query("red_metrics_job", small_tables),
    )


def test_late_corrections_are_independent_of_batch_boundaries(
    spark, tmp_path, small_tables
):
    def run_job(source, pace):
        hot_upkeep.run_late_corrections(
            spark, source, f"{tmp_path}/minutes", f"{tmp_path}/progress", pace
        )

    run_in_batches_with_restart(run_job, tmp_path, small_tables, "hot_topic")
    minutes_df = (
        hot_upkeep.open_minute_counts_table(spark, f"{tmp_path}/minutes")
        .read()
        .drop("day")
    )
    assert_same_rows(
        minutes_df, run_named_query("stream_late_corrections", small_tables)
    )


ALERT_JOBS = {
    "alert_notification_job": (
        alert_handling.run_notifications,
        lambda spark, path: read_folder(spark, path, NOTIFICATIONS, "json"),
    ),
    "stream_alert_episodes": (
        alert_handling.run_episodes,
        lambda spark, path: read_folder(spark, path, alert_handling.EPISODES),
    ),
    "stream_alert_status": (
        alert_handling.run_status,
        lambda spark, path: alert_handling.open_status_table(spark, path).read(),
    ),
}


@pytest.mark.parametrize("name", ALERT_JOBS)
def test_alert_job_output_is_independent_of_batch_boundaries(
    spark, tmp_path, tables, name
):
    run_job, read_output = ALERT_JOBS[name]
    output = f"{tmp_path}/output"
    checkpoint_path = f"{tmp_path}/progress"
    run_in_batches_with_restart(
        lambda source, pace: run_job(spark, source, output, checkpoint_path, pace),
        tmp_path,
        tables,
        "alert_feed",
    )
    assert_same_rows(read_output(spark, output), run_named_query(name, tables))


def test_alert_group_stays_open_across_restarts_and_resolves_once(
    spark, tmp_path, crash_once
):
    source = tmp_path / "alerts.parquet"
    output = tmp_path / "notifications"

    def run_job():
        alert_handling.run_notifications(
            spark, str(source), str(output), f"{tmp_path}/progress", CATCH_UP
        )

    def make_critical_alerts(*offsets_seconds):
        return [
            make_alert(f"other {seconds}", seconds, severity="CRITICAL")
            for seconds in offsets_seconds
        ]

    add_stream_file(
        source,
        schemas.ALERTS,
        [
            make_alert("a", 0),
            make_alert("a", 0),
            make_alert("b", 30),
            *make_critical_alerts(100, 170),
        ],
    )
    crash_once("open-groups", run_job)
    add_stream_file(
        source,
        schemas.ALERTS,
        [make_alert("b", 30), make_alert("c", 120), *make_critical_alerts(700, 800)],
    )
    run_job()
    notifications_df = read_folder(
        spark, f"{output}/default", NOTIFICATIONS, "json"
    ).select("notified_at", "status", "alert_count")
    assert sorted(notifications_df.collect()) == [
        (ms(30), "firing", 2),
        (ms(630), "resolved", 3),
    ]
    assert sorted(folder.name for folder in output.iterdir()) == [
        "critical-alerts",
        "default",
    ]


def test_late_critical_alert_is_notified_once_and_assigned_to_one_episode(
    spark, tmp_path
):
    late_alert = make_alert("late", 800, service_name="slow", severity="CRITICAL")
    for batch in (
        [make_alert("a", 1000)],
        [late_alert],
        [late_alert, make_alert("b", 2000)],
    ):
        source = add_stream_file(tmp_path / "alerts.parquet", schemas.ALERTS, batch)
    pace = replace(CATCH_UP, files_per_batch=1)
    alert_handling.run_notifications(
        spark, source, f"{tmp_path}/sent", f"{tmp_path}/p1", pace
    )
    alert_handling.run_episodes(
        spark, source, f"{tmp_path}/episodes", f"{tmp_path}/p2", pace
    )
    notifications_df = read_folder(
        spark, f"{tmp_path}/sent/critical-alerts", NOTIFICATIONS, "json"
    ).orderBy("notified_at")
    assert notifications_df.select("status", "alert_count").collect() == [
        ("firing", 1),
        ("resolved", 1),
    ]
    episodes_df = read_folder(
        spark, f"{tmp_path}/episodes", alert_handling.EPISODES
    ).filter("service_name = 'slow'")
    assert episodes_df.select("first_triggered", "critical_alerts").collect() == [
        (ms(800), 1)
    ]


def test_gap_of_exactly_five_minutes_does_not_end_episode(spark, tmp_path):
    alerts = [
        make_alert("a", 0),
        make_alert("b", 300),
        make_alert("b", 300),
        make_alert("c", 600.001),
        make_alert("d", 2000),
    ]
    source = add_stream_file(tmp_path / "alerts.parquet", schemas.ALERTS, alerts)
    alert_handling.run_episodes(
        spark, source, f"{tmp_path}/episodes", f"{tmp_path}/progress", CATCH_UP
    )
    episodes_df = read_folder(spark, f"{tmp_path}/episodes", alert_handling.EPISODES)
    assert sorted(episodes_df.select("first_triggered", "alert_count").collect()) == [
        (ms(0), 2),
        (ms(600.001), 1),
    ]


def test_event_after_restart_merges_two_open_bursts(spark, tmp_path):
    http_source = tmp_path / "http.parquet"
    otlp_source = add_stream_file(tmp_path / "otlp.parquet", schemas.OTLP_EXPORTS, [])
    paths = (
        str(http_source),
        otlp_source,
        f"{tmp_path}/bursts",
        f"{tmp_path}/progress",
    )
    for batch_index, seconds in enumerate((0, 120, 180.000001)):
        requests = make_requests(
            make_event(),
            make_event(trace_id="0" * 32),
            first_id=2 * batch_index,
            seconds=seconds,
        )
        add_stream_file(http_source, schemas.HTTP_EVENTS, requests)
    intake.run_trace_buffer(spark, *paths, INCOMPLETE_BACKLOG)
    bridging_event = make_event(
        trace_id=TRACE.upper(), service_name="other", is_anomalous=True
    )
    add_stream_file(
        http_source,
        schemas.HTTP_EVENTS,
        make_requests(bridging_event, first_id=9, seconds=60),
    )
    intake.run_trace_buffer(spark, *paths, BACKLOG)
    bursts_df = read_folder(spark, f"{tmp_path}/bursts", intake.TRACE_BURSTS).orderBy(
        "first_received"
    )
    assert bursts_df.select(
        "event_count", "service_count", "has_anomaly"
    ).collect() == [(3, 2, True), (1, 1, False)]


def test_deduplication_spans_restarts_and_preserves_raw_messages(spark, tmp_path):
    raw_message = json.dumps(message(0))
    paths = (
        str(tmp_path / "hot.parquet"),
        f"{tmp_path}/messages",
        f"{tmp_path}/progress",
    )
    batches = (
        make_topic_records(*[raw_message] * 200, "{cut"),
        make_topic_records(raw_message, raw_message + " ", partition=1, seconds=10**7),
    )
    for batch in batches:
        add_stream_file(tmp_path / "hot.parquet", schemas.TOPIC, batch)
        hot_upkeep.run_deduplication(spark, *paths, CATCH_UP)
    deduplicated_df = read_folder(spark, f"{tmp_path}/messages", schemas.TOPIC)
    assert sorted(row.record_value for row in deduplicated_df.collect()) == [
        raw_message,
        raw_message + " ",
    ]


@pytest.mark.parametrize("pace", [BACKLOG, CATCH_UP], ids=["backlog", "watermarked"])
def test_anomaly_log_join_is_independent_of_arrival_order(spark, tmp_path, pace):
    hot_source = tmp_path / "hot.parquet"
    cold_source = tmp_path / "cold.parquet"
    batches = (
        (
            make_topic_records(message(100, is_anomalous=True), message(100)),
            make_topic_records(message(39.999), message(40), message(130)),
        ),
        (
            make_topic_records(message(190, is_anomalous=True), first_offset=5),
            make_topic_records(
                message(160, trace_id=TRACE.upper()), message(160.001), first_offset=5
            ),
        ),
    )
    for is_last, (hot_records, cold_records) in enumerate(batches):
        pace = replace(pace, backlog_complete=bool(is_last))
        sources = (
            add_stream_file(hot_source, schemas.TOPIC, hot_records),
            add_stream_file(cold_source, schemas.TOPIC, cold_records),
        )
        hot_upkeep.run_anomaly_log_join(
            spark, *sources, f"{tmp_path}/pairs", f"{tmp_path}/progress", pace
        )
    pairs_df = read_folder(
        spark, f"{tmp_path}/pairs", hot_upkeep.ANOMALY_LOG_PAIRS
    ).select("hot_offset", "gap_ms")
    assert sorted(pairs_df.collect()) == [
        (0, -60_000),
        (0, 30_000),
        (0, 60_000),
        (5, -60_000),
        (5, -30_000),
        (5, -29_999),
    ]


@pytest.mark.parametrize("pace", [BACKLOG, CATCH_UP], ids=["backlog", "watermarked"])
def test_future_dated_anomaly_joins_on_event_time(spark, tmp_path, pace):
    hot_source = add_stream_file(
        tmp_path / "hot.parquet",
        schemas.TOPIC,
        make_topic_records(message(100, is_anomalous=True), seconds=0),
    )
    cold_source = add_stream_file(
        tmp_path / "cold.parquet",
        schemas.TOPIC,
        make_topic_records(message(110), message(10)),
    )
    for topic, trace_id in (("hot", "a" * 32), ("cold", "b" * 32)):
        watermark_advancing_records = make_topic_records(
            message(9000, is_anomalous=True, trace_id=trace_id), first_offset=9
        )
        add_stream_file(
            tmp_path / f"{topic}.parquet", schemas.TOPIC, watermark_advancing_records
        )
    paths = (f"{tmp_path}/pairs", f"{tmp_path}/progress")
    hot_upkeep.run_anomaly_log_join(
        spark, hot_source, cold_source, *paths, replace(pace, files_per_batch=1)
    )
    pairs_df = read_folder(spark, f"{tmp_path}/pairs", hot_upkeep.ANOMALY_LOG_PAIRS)
    assert pairs_df.select("cold_offset", "gap_ms").collect() == [(0, 10_000)]
    if pace.backlog:
        assert not list(tmp_path.glob("progress/*/state"))
    else:
        assert (
            spark.read.load(
                f"{tmp_path}/progress/pairs", "statestore", joinSide="right"
            ).count()
            == 1
        )
