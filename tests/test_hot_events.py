"""Tests for hot event decoding and window aggregations. The corrupt messages are synthetic test data."""

import pytest

from signalyard import schemas
from signalyard.operators import alerts, lateness, payloads, window_features
from signalyard.operators.hot_events import decode_hot_events
from tests.builders import (
    START_MS,
    timestamp_at,
    make_df,
    make_log,
    message,
    ms,
    make_topic_records,
)
from tests.comparing import index_by_key, collect_rows


def make_hot_events_df(spark, *values, **options):
    return decode_hot_events(
        make_df(spark, schemas.TOPIC, make_topic_records(*values, **options))
    )


def test_parses_timestamp_formats_and_falls_back_to_record_time(spark):
    fallback = (ms(7), "record")
    expected = {
        '"2025-03-10T17:30:00.123999999+05:30"': (START_MS + 123, "iso"),
        '"1969-12-31T23:59:59.9995Z"': (-1, "iso"),
        f"{START_MS}": (START_MS, "millis"),
        f'"{START_MS}999999"': (START_MS, "nanos"),
        f"{START_MS}000": (START_MS // 1000, "nanos"),
        f"{10**15}": (10**15, "millis"),
        f"{2**63}": fallback,
        f"{START_MS}.0": fallback,
        "-5": fallback,
        '"2025-02-30T00:00:00Z"': fallback,
        '"2025-03-10T24:00:00Z"': fallback,
        '"2025-03-10 12:00:00Z"': fallback,
        '"2025-03-10T12:00:00"': fallback,
        '"2025-03-10T12:00:00Z\\n"': fallback,
        "null": fallback,
    }
    decoded_df = make_hot_events_df(
        spark, *(f'{{"timestamp":{literal}}}' for literal in expected), seconds=7
    ).orderBy("record_offset")
    assert decoded_df.select("event_time_ms", "time_source").collect() == list(
        expected.values()
    )


def test_infers_time_units_from_magnitude(spark):
    messages = (
        {"timestamp": START_MS * 10**6 // 1000**exponent} for exponent in range(4)
    )
    decoded_df = decode_hot_events(
        make_df(spark, schemas.TOPIC, make_topic_records(*messages, seconds=7)),
        guess_time_units=True,
    )
    assert [row.event_time_ms for row in decoded_df.collect()] == [START_MS] * 4


def test_mistyped_fields_use_defaults_and_malformed_records_are_dropped(spark):
    mistyped_features = {
        "latency_ms": "12.5",
        "retry_attempt": -2.9,
        "has_gc_event": "true",
    }
    decoded_df = make_hot_events_df(
        spark,
        {
            "service_name": 7,
            "severity": 4,
            "trace_id": 1,
            "is_anomalous": 1,
            "ml_features": mistyped_features,
        },
        {
            "service_name": "",
            "severity": "wArn",
            "trace_id": "",
            "is_anomalous": True,
            "ml_features": "{}",
        },
        '{"ml_features":{"latency_ms":3,"latency_ms":"x","retry_attempt":9007199254740993,"has_gc_event":true}}',
        None,
        "[{}]",
        '{"severity":"ERROR"',
    )
    columns = (
        "service_name",
        "severity",
        "trace_id",
        "is_anomalous",
        "has_features",
        *mistyped_features,
    )
    assert decoded_df.orderBy("record_offset").select(*columns).collect() == [
        ("unknown", "INFO", None, False, True, 0.0, -2, False),
        ("", "WARN", "", True, False, 0.0, 0, False),
        ("unknown", "INFO", None, False, True, 0.0, 9007199254740993, True),
    ]


def test_alert_threshold_boundaries(spark):
    def make_minute_messages(
        minute, total, errors=0, security=0, failures=0, gc_events=0
    ):
        return [
            message(
                60 * minute,
                severity="error" if i < errors else "INFO",
                is_security_flag=i < security,
                ml_features={
                    "connection_failure": i < failures,
                    "has_gc_event": i < gc_events,
                },
            )
            for i in range(total)
        ]

    messages = make_minute_messages(
        0, 10, errors=1, failures=4, gc_events=9
    ) + make_minute_messages(1, 32, errors=5, failures=5, gc_events=10)
    messages += make_minute_messages(2, 2, errors=1) + make_minute_messages(
        3, 3, errors=2, security=1
    )
    alerts_df = alerts.raise_alerts(
        alerts.window_counts(make_hot_events_df(spark, *messages))
    ).orderBy("window_start", "alert_type")
    assert [
        (row.severity, row.message.partition(" for service")[0])
        for row in alerts_df.collect()
    ] == [
        ("WARNING", "5 connection failures"),
        ("WARNING", "Error rate 15.63% exceeds threshold 10.00%"),
        ("WARNING", "10 GC events"),
        ("WARNING", "Error rate 50.00% exceeds threshold 10.00%"),
        ("CRITICAL", "Error rate 66.67% exceeds threshold 10.00%"),
        ("CRITICAL", "1 security events detected"),
    ]
    assert alerts_df.first().message.endswith(
        f" for service 'shop' in window [{ms(60)}, {ms(120)}]"
    )


def test_window_features_match_hand_computed_values(spark):
    gc_features = {"has_gc_event": True, "log_body_category": "gc_event"}
    messages = [
        message(
            0,
            severity="ERROR",
            ml_features={"severity_num": 4, "span_duration_ms": 10, "latency_ms": 99},
        ),
        message(
            1,
            trace_id="",
            ml_features=gc_features
            | {"severity_num": 2, "gc_pause_ms": 30, "latency_ms": 40},
        ),
        message(
            2,
            trace_id=None,
            ml_features=gc_features | {"severity_num": 2, "log_body_length_bytes": 8.9},
        ),
        message(
            3,
            ml_features={
                "severity_num": 9,
                "gc_pause_ms": 500,
                "log_body_category": "new",
            },
        ),
        message(299.999),
        message(3000, severity="FATAL", is_anomalous=True),
    ]
    first, later = collect_rows(
        window_features.feature_matrix(make_hot_events_df(spark, *messages)).orderBy(
            "window_start_ms"
        )
    )
    assert first["features"] == [first[name] for name in window_features.FEATURE_NAMES]
    assert {
        name: first[name] for name in window_features.FEATURE_NAMES if first[name]
    } == {
        "event_count": 5,
        "error_count": 1,
        "trace_count_distinct": 2,
        "error_rate": 0.2,
        "latency_avg_ms": 25,
        "latency_p50_ms": 10,
        "latency_p95_ms": 40,
        "latency_p99_ms": 40,
        "latency_p99_p50_ratio": 4,
        "gc_event_count": 2,
        "gc_pause_max_ms": 30,
        "gc_pause_avg_ms": 30,
        "severity_entropy": 1.5,
        "log_body_size_avg_bytes": 8,
        "log_body_size_p95_bytes": 8,
        "gc_event_share": 0.4,
        "normal_operation_share": 0.2,
    }
    assert len(later["features"]) == 41 and later["error_velocity"] == pytest.approx(
        0.8 / 300
    )


def test_feature_sequences_use_time_range_instead_of_row_count(spark):
    matrix_df = window_features.feature_matrix(
        make_hot_events_df(spark, message(0), message(3300), message(3600))
    )
    sequences = index_by_key(
        collect_rows(window_features.feature_sequences(matrix_df)), "window_start_ms"
    )
    assert sequences[(ms(3300),)]["step_present"] == [True] + [False] * 10 + [True]
    assert sequences[(ms(3600),)]["sequence_values"][::41] == [0.0] * 10 + [1.0, 1.0]


def test_retry_total_is_exact_and_saturates_on_int64_overflow(spark):
    attempts_by_window = {0: [2**62] * 3, 300: [2**62, 2**62, -(2**62), 1]}
    messages = [
        message(start, ml_features={"retry_attempt": n})
        for start, attempts in attempts_by_window.items()
        for n in attempts
    ]
    totals_df = window_features.gc_and_dependency_features(
        window_features.feature_inputs(make_hot_events_df(spark, *messages))
    )
    assert [
        row.retry_total for row in totals_df.orderBy("window_start_ms").collect()
    ] == [2**63 - 1, 2**62 + 1]


def test_trace_examples_keep_first_fifty_in_arrival_order(spark):
    messages = [
        message(200 - i, trace_id=None if i == 3 else f"t{i // 2}") for i in range(60)
    ]
    inputs_df = window_features.feature_inputs(
        make_hot_events_df(spark, *messages, message(300, trace_id=None), seconds=400)
    )
    traced_window, untraced_window = collect_rows(
        window_features.trace_examples(inputs_df).orderBy("window_start_ms")
    )
    assert traced_window["representative_trace_ids"] == [
        f"t{i // 2}" for i in range(51) if i != 3
    ]
    assert (
        traced_window["traced_events"],
        untraced_window["representative_trace_ids"],
    ) == (59, [])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_log_context_uses_inclusive_bounds_and_respects_row_limit(
    spark, broadcast_rows
):
    windows_df = make_df(
        spark,
        "service_name STRING, window_start_ms LONG",
        [("shop", ms(0)), ("shop", ms(300))],
    )
    timestamps = {
        "early": timestamp_at(-1e-6),
        "start": timestamp_at(0),
        "edge": timestamp_at(300),
        "past the edge": timestamp_at(300.000001),
    }
    logs = [
        make_log(timestamp, body=body) for body, timestamp in timestamps.items()
    ] + [make_log(timestamp_at(5), service_name="Shop")]
    logs += [make_log(timestamp_at(400), body="storm")] * 99
    context_df = payloads.log_context(
        windows_df,
        make_df(spark, schemas.STORED_LOGS, logs),
        broadcast_rows=broadcast_rows,
    )
    bodies = [
        row.body
        for row in context_df.orderBy("window_start_ms", "position_no").collect()
    ]
    assert bodies == ["edge", "start"] + ["storm"] * 99 + ["past the edge"]


def test_lateness_is_measured_against_running_max_event_time_per_partition(spark):
    records = make_topic_records(
        message(120), first_offset=65_535
    ) + make_topic_records(message(0), partition=1, seconds=130)
    records += make_topic_records(
        message(60),
        message(59.999, severity="ERROR"),
        first_offset=300_000,
        seconds=130,
    )
    decoded_df = decode_hot_events(make_df(spark, schemas.TOPIC, records))
    assert lateness.audit_lateness(decoded_df).drop("record_hour").collect() == [
        ("shop", 4, 2, 1, 1, 0, 60_001)
    ]
    assert lateness.alerts_changed_by_lateness(decoded_df).collect() == [
        ("shop", ms(0), "ERROR_RATE_THRESHOLD", "WARNING", None, "missed", 1)
    ]


def test_sketches_stay_accurate_in_high_volume_window(spark):
    inputs_df = spark.range(200_000).selectExpr(
        "'shop' AS service_name",
        "0L AS window_start_ms",
        "string(id % 50000) AS trace_id",
        "id + 1D AS latency",
    )
    row = window_features.approximate_features(inputs_df).first()
    assert row.trace_count_estimate == pytest.approx(50_000, rel=0.03)
    assert row.latency_p95_ms == pytest.approx(190_000, rel=0.005)
