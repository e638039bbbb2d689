"""Edge-case tests for reports, using small synthetic inputs and hand-calculated expected values."""

import json

import pytest

from signalyard import schemas
from signalyard.learning.drift import compute_feature_drift
from signalyard.operators.red_metrics import budget_burn
from signalyard.plans import cold_path, hot_path, intake, operations
from tests.builders import (
    TRACE,
    add_stream_file,
    timestamp_at,
    make_event,
    make_df,
    make_log,
    message,
    ms,
    make_topic_records,
    make_requests,
)
from tests.comparing import assert_same_rows


def assert_values(result_df, expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes lists of rows as input tables and runs a query on them."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            add_stream_file(tmp_path / f"{name}.parquet", schemas.TABLES[name], rows)
        return query(spark, str(tmp_path))

    return run_query


def make_log_with_latency(seconds, latency_ms, **fields):
    return make_log(
        timestamp_at(seconds),
        ml_features=json.dumps({"latency_ms": latency_ms}),
        **fields,
    )


def test_host_pressure_excludes_unreported_metrics(run):
    def make_host_message(seconds, cpu=0, heap_used=0, heap_max=0, host="h", **fields):
        resources = {
            "cpu_utilization": cpu,
            "memory_heap_used_bytes": heap_used,
            "memory_heap_max_bytes": heap_max,
        }
        return message(seconds, resource_flat={"host_name": host} | resources, **fields)

    records = make_topic_records(
        make_host_message(
            0,
            0.25,
            1,
            4,
            severity="fatal",
            ml_features={"has_gc_event": True, "gc_pause_ms": 7},
        ),
        make_host_message(1, 0.75, 9, 0, ml_features={"gc_pause_ms": 100}),
        make_host_message(
            299.999, 0, 1, 2, ml_features={"has_gc_event": True, "gc_pause_ms": -1}
        ),
        make_host_message(300),
        make_host_message(0, 1, host=""),
    )
    expected = [
        ("shop", "h", ms(0), 3, 1, 0.5, 0.5, 7.0),
        ("shop", "h", ms(300), 1, 0, None, None, 0.0),
    ]
    assert_values(run(hot_path.host_pressure, hot_topic=records), expected)


def test_exception_types_are_ranked_by_count_and_then_by_code_point(run):
    messages = [
        message(0, ml_features={"exception_type": name})
        for name in ("a", "B", "C", "D", "E", "z", "", "", "")
    ]
    messages += [
        message(
            9,
            trace_id=None,
            ml_features={"exception_type": "z", "has_stack_trace": True},
        )
    ]
    expected = [
        ("shop", rank, name, 1, 1, 0, ms(0), ms(0))
        for rank, name in enumerate("BCDE", 2)
    ]
    result_df = run(
        hot_path.top_exception_types, hot_topic=make_topic_records(*messages)
    )
    assert_values(result_df, [("shop", 1, "z", 2, 1, 1, ms(0), ms(9)), *expected])


def test_timestamp_audit_distinguishes_error_types(run):
    timestamps = [
        "soon",
        ms(0) // 1000,
        ms(0) * 1000,
        ms(0) * 10**6,
        ms(60),
        ms(60.001),
    ]
    records = make_topic_records(
        *(message(timestamp=timestamp) for timestamp in timestamps), seconds=0
    )
    assert_values(
        run(hot_path.timestamp_audit, hot_topic=records), [("shop", 6, 1, 1, 1, 1)]
    )


def test_partition_is_idle_only_when_gap_exceeds_two_minutes(run):
    seconds_by_offset = {0: 0, 1: 120, 5_000_000: 240.0019, 5_000_001: 0}
    records = [
        row
        for offset, seconds in seconds_by_offset.items()
        for row in make_topic_records(None, first_offset=offset, seconds=seconds)
    ]
    result_df = run(
        hot_path.idle_partition_gaps,
        hot_topic=records + make_topic_records(None, partition=1, seconds=9000),
    )
    assert_values(
        result_df, [(0, 5_000_000, timestamp_at(120), timestamp_at(240.0019), 120_001)]
    )


def test_triage_reports_earliest_dead_letter_and_ignores_malformed_payloads(run):
    requests = make_requests(
        make_event(trace_id=...), make_event(), "{cut", seconds=9.5
    )
    requests += make_requests(
        make_event(trace_id=..., body="panic"),
        make_event(trace_id=...),
        {"trace_id": TRACE},
        first_id=5,
    )
    assert_values(
        run(intake.dead_letter_triage, http_events=requests, otlp_exports=[]),
        [
            (
                "http",
                "shop",
                "missing_trace_id",
                3,
                1,
                0.75,
                timestamp_at(0.5),
                timestamp_at(9.5),
                5,
            ),
            (
                "http",
                "unknown",
                "missing_service_name",
                1,
                0,
                1.0,
                timestamp_at(0.5),
                timestamp_at(0.5),
                7,
            ),
        ],
    )


def test_route_volume_counts_multi_route_event_in_each_route(run):
    requests = make_requests(
        make_event(),
        make_event(severity="ERROR"),
        make_event(trace_id=..., body="panic"),
        seconds=59.999999,
    )
    result_df = run(
        intake.route_volume,
        http_events=requests + make_requests(make_event(), first_id=9, seconds=60),
        otlp_exports=[],
    )
    assert_values(
        result_df,
        [
            (timestamp_at(0), 3, 2, 1, 1, 2 / 60, 1 / 60, 1, 0.5),
            (timestamp_at(60), 1, 0, 1, 0, 0.0, 1 / 60, 0, None),
        ],
    )


def test_insert_freshness_allows_negative_delays_and_uses_exclusive_one_minute_threshold(
    run,
):
    logs = [make_log(timestamp_at(-delay)) for delay in (-5, -0.5, 60, 60.001)]
    assert_values(
        run(cold_path.insert_rate_freshness, stored_logs=logs),
        [(timestamp_at(0), 4, 4 / 60, -0.5, 60.001, 60.001, 1)],
    )


def test_feature_profile_parses_only_plain_decimal_numbers(run):
    features = [
        {"http_status": 399, "latency_ms": "4.5", "log_body_category": ""},
        {"http_status": "400", "latency_ms": "1e3", "log_body_category": 7},
        {"http_status": 500, "latency_ms": 1.5, "span_duration_ms": 8},
    ]
    logs = [
        make_log(ml_features=text)
        for text in (*map(json.dumps, features), '{"latency_ms": 9')
    ]
    expected = [
        ("shop", "normal_operation", 3, 0.75, 1, 2.0, 8.0),
        ("shop", "unreadable", 1, 0.25, 0, 0.0, 0.0),
    ]
    assert_values(run(cold_path.stored_feature_profile, stored_logs=logs), expected)


def test_red_last_hour_includes_current_minute_and_excludes_lower_bound(run):
    logs = [
        make_log_with_latency(-3600, 900),
        make_log_with_latency(-3540, 100),
        make_log_with_latency(-3539, 200, severity="ERROR"),
        make_log_with_latency(59, 30),
        make_log_with_latency(60, 900),
    ]
    assert_values(
        run(cold_path.red_last_hour, stored_logs=logs),
        [("shop", 2, 3, 1, 3 / 3600, 1 / 3, 110.0, 199.0)],
    )


def test_all_traffic_error_count_is_case_insensitive_only_for_hot_events(run):
    logs = [
        make_log_with_latency(0, 10, severity="error"),
        make_log_with_latency(1, 20, severity="FATAL"),
    ]
    hot_records = make_topic_records(
        message(59.999, severity="error", ml_features={"span_duration_ms": 500})
    )
    result_df = run(
        cold_path.red_metrics_all_traffic, stored_logs=logs, hot_topic=hot_records
    )
    assert_values(result_df, [("shop", ms(0), 3, 1, 2, 10.0, 19.0, 19.8)])


def test_overview_dashboard_computes_all_panels(run):
    series = {
        ("events_processed_total", "a", "route"): (0.0, 60.0),
        ("events_processed_total", "b", "route"): (500.0, 120.0),
        ("events_out_total", "a", "hot"): (10.0, 40.0),
        ("events_out_total", "a", "dlq"): (1.0, 5.0),
        ("inserted_rows_total", "store", ""): (0.0, 6.0),
        ("registered_workers", "stream", ""): (3.0, 2.0),
        ("active_connections", "proxy", ""): (7.0, None),
        ("unknown_total", "a", ""): (0.0, 1.0),
    }
    samples = [
        (timestamp_at(15 * n), *key, reading)
        for key, readings in series.items()
        for n, reading in enumerate(readings)
    ]
    offsets = [
        (timestamp_at(0), "hot", 0, "", 100),
        (timestamp_at(5), "hot", 0, "alerts", 70),
    ]
    result_df = run(
        operations.overview_dashboard_job,
        metric_samples=[
            dict(zip(schemas.METRIC_SAMPLES.names, row)) for row in samples
        ],
        offset_samples=[
            dict(zip(schemas.OFFSET_SAMPLES.names, row)) for row in offsets
        ],
    )
    expected = {
        ("throughput", "route"): 3.0,
        ("route_rate", "hot"): 0.5,
        ("dlq_events", "all"): 4.0,
        ("insert_rate", "store"): 0.1,
        ("workers", "stream"): 2.0,
        ("connections", "proxy"): 7.0,
        ("topic_lag", "alerts - hot"): 30.0,
    }
    assert_values(
        result_df, [(*key, timestamp_at(0), value) for key, value in expected.items()]
    )


def test_budget_burn_uses_exclusive_threshold_and_time_based_windows(spark):
    counts = [
        ("shop", ms(0), 1000, 144),
        ("shop", ms(240), 1000, 146),
        ("shop", ms(300), 2000, 0),
    ]
    minute_counts_df = make_df(
        spark,
        "service_name STRING, window_start_ms LONG, total_requests LONG, error_count LONG",
        counts,
    )
    assert_values(
        budget_burn(minute_counts_df).drop("service_name"),
        [
            (ms(0), 14.4, 14.4, 14.4, False),
            (ms(240), 14.5, 14.5, 14.5, True),
            (ms(300), 146 / 30, 7.25, 7.25, False),
        ],
    )


def test_feature_drift_is_kolmogorov_smirnov_statistic(spark):
    rows = [
        (False, [1.0, 0.3]),
        (False, [2.0, 0.3]),
        (True, [2.0, 0.1 + 0.2]),
        (True, [4.0, 0.1 + 0.2]),
    ]
    windows_df = make_df(spark, "later BOOLEAN, features ARRAY<DOUBLE>", rows)
    assert_values(
        compute_feature_drift(windows_df, "later"),
        [(1, 2, 2, 1.5, 3.0, 0.5), (2, 2, 2, 0.3, 0.3, 0.0)],
    )
    assert_values(
        compute_feature_drift(windows_df, "false"),
        [(1, 4, 0, 2.25, None, None), (2, 4, 0, 0.3, None, None)],
    )
