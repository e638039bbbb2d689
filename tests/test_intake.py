"""Tests for event decoding, validation, feature extraction and routing. The corrupt payloads are synthetic test data."""

import json
import random
import re
import time

import pytest

from signalyard import schemas
from signalyard.functions import body_patterns
from signalyard.functions.columns import aliased_columns
from signalyard.operators.intake import (
    decode_http,
    flatten_otlp,
    intake_events,
    union_intakes,
)
from signalyard.operators.routing import explode_routes, process_events, routed_messages
from signalyard.sources.synthetic import generate_requests
from tests.builders import (
    SPAN,
    START,
    START_MS,
    TRACE,
    make_event,
    make_df,
    make_requests,
)
from tests.comparing import assert_same_rows, collect_rows


def decode_payloads(spark, *payloads):
    decoded_df = decode_http(
        make_df(spark, schemas.HTTP_EVENTS, make_requests(*payloads))
    )
    return collect_rows(
        decoded_df.drop(
            *(name for name in decoded_df.columns if name.endswith("_value"))
        ).orderBy("request_id")
    )


def make_intake_dfs(spark, http=(), otlp=()):
    return make_df(spark, schemas.HTTP_EVENTS, http), make_df(
        spark, schemas.OTLP_EXPORTS, otlp
    )


def assert_outcomes(spark, columns, cases, seconds=0.5, **options):
    """Process each ``(event, *expected)`` case and assert that ``columns`` match the expected values."""
    requests = make_requests(*(case[0] for case in cases), seconds=seconds)
    processed_df = process_events(
        intake_events(*make_intake_dfs(spark, requests)), **options
    ).orderBy("request_id")
    actual = [
        (case[0], *row.values())
        for case, row in zip(
            cases, collect_rows(processed_df.select(*columns)), strict=True
        )
    ]
    assert actual == cases


def test_payload_must_be_a_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"body":"x"}]',
        '{"body":"cut',
        '{"body":"x"} trailing',
    ]
    malformed += [
        '{"body":"x"}{"body":"y"}',
        '{"body":"x"},{}]',
        "{'body':'x'}",
        '{"duration_ms":NaN}',
        '{"a":01}',
    ]
    malformed += [
        '{"body":"x",}',
        '{"body":"raw\nbreak"}',
        '{"body":"x\n}',
        '{"service":{"name":NaN}}',
        '{"a":"\\x"}',
    ]
    valid = [
        "{}",
        ' \n{"body":"x"}\t',
        '{"unknown":[1,{"a":null}]}',
        '{"body":{"k":1,"k":2}}',
    ]
    rows = decode_payloads(spark, *malformed, *valid)
    assert [row["is_broken"] for row in rows] == [True] * len(malformed) + [
        False
    ] * len(valid)
    assert [row["broken_payload"] for row in rows] == malformed + [None] * len(valid)
    assert all(
        row["preflagged"] is None and row["body"] is None
        for row in rows[: len(malformed)]
    )


def test_preserves_original_text_of_numbers_and_booleans(spark):
    literals = [
        "17",
        "0",
        "-0",
        "1.50",
        "1.0",
        "1e3",
        "-2.5E-7",
        "1" * 45,
        "true",
        "false",
    ]
    rows = decode_payloads(
        spark,
        *(
            f'{{"body":"say \\"1.10\\"","timestamp":{literal},"service":{{"name":{literal}}}}}'
            for literal in literals
        ),
    )
    assert [row["timestamp_text"] for row in rows] == literals
    assert [row["nested_service_name"] for row in rows] == literals


def test_mistyped_fields_do_not_affect_other_fields(spark):
    mistyped_fields = {
        "service": "shop",
        "attributes": [1],
        "is_anomalous": "true",
        "body": 5,
        "span_id": {},
        "timestamp": [1],
    }
    (row,) = decode_payloads(
        spark,
        mistyped_fields | {"severity": " Warn ", "Trace_ID": "x", "service_name": None},
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "request_id": 0,
        "received_at": row["received_at"],
        "router_node": "node",
        "is_broken": False,
        "severity": " Warn ",
        "preflagged": False,
    }


def test_duplicate_json_keys_use_last_value(spark):
    first, second = decode_payloads(
        spark,
        '{"severity":"INFO","severity":"ERROR","body":"x","body":null,"is_anomalous":true,"is_anomalous":"no"}',
        '{"service":{"name":"a","name":"b"},"is_anomalous":1,"is_anomalous":true}',
    )
    assert (first["severity"], first["body"], first["preflagged"]) == (
        "ERROR",
        None,
        False,
    )
    assert (second["nested_service_name"], second["preflagged"]) == ("b", True)


def make_otlp_attribute(key, **value):
    return {"key": key, "value": value or None}


def test_otlp_records_are_numbered_and_duplicate_attributes_use_last_value(spark):
    attributes = [
        make_otlp_attribute("http.status_code", int_value=200),
        make_otlp_attribute("gone", string_value="soon"),
        None,
        make_otlp_attribute(None, int_value=1),
        make_otlp_attribute("http.status_code", string_value="503", int_value=404),
        make_otlp_attribute("gone"),
        make_otlp_attribute("retry.attempt", double_value=2.9),
        make_otlp_attribute("span.duration_ms", bool_value=True),
    ]
    log_record = {
        "time_unix_nano": 0,
        "observed_time_unix_nano": 7,
        "trace_id": "",
        "attributes": attributes,
    }
    resources = [
        None,
        {"resource_attributes": None, "scope_logs": None},
        {
            "resource_attributes": [
                make_otlp_attribute("service.name", string_value=""),
                make_otlp_attribute("host.name", int_value=4),
            ],
            "scope_logs": [
                None,
                {"log_records": None},
                {"scope_name": "s", "log_records": [None, log_record]},
            ],
        },
        {
            "resource_attributes": None,
            "scope_logs": [{"log_records": [{"body": {"int_value": 1}}]}],
        },
    ]
    request = {"received_at": START, "router_node": "node"}
    exports = [
        request | {"request_id": 1, "resource_logs": resources},
        request | {"request_id": 2},
    ]
    http_df, otlp_df = make_intake_dfs(spark, otlp=exports)

    columns = (
        "record_no",
        "service_name",
        "host_name",
        "scope_name",
        "time_unix_nano",
        "trace_id",
        "attribute_count",
    )
    assert sorted(flatten_otlp(otlp_df).select(*columns).collect()) == [
        (0, "", None, "s", 7, None, 3),
        (1, None, None, None, None, None, 0),
    ]
    feature_columns = (
        "http_status",
        "retry_attempt",
        "span_duration_ms",
        "duration_source",
        "host_name",
        "timestamp_text",
    )
    first = (
        process_events(intake_events(http_df, otlp_df))
        .filter("record_no = 0")
        .select(*feature_columns)
        .first()
    )
    assert first == (503, 2, 0.0, "attribute", "", "7")


def test_invalid_reason_is_highest_priority_validation_error(spark):
    cases = [
        (make_event(), None, "shop"),
        (make_event(trace_id=TRACE.upper(), span_id=...), None, "shop"),
        (make_event(service_name=""), None, ""),
        (make_event(trace_id=None), "missing_trace_id", "shop"),
        (make_event(trace_id=TRACE + "\n"), "malformed_trace_id", "shop"),
        (make_event(trace_id="٠" * 32), "malformed_trace_id", "shop"),
        (make_event(trace_id=..., span_id=""), "malformed_span_id", "shop"),
        (make_event(service=..., span_id=SPAN[1:]), "missing_service_name", "unknown"),
    ]
    assert_outcomes(spark, ["invalid_reason", "service_name"], cases)


def test_missing_timestamp_and_severity_use_defaults(spark):
    cases = [
        (
            make_event(timestamp=..., severity=None),
            "2025-03-10T12:00:09.000120Z",
            "timestamp_injected",
            "INFO",
        ),
        (make_event(timestamp="soon", severity="odd"), "soon", None, "odd"),
    ]
    assert_outcomes(
        spark,
        ["timestamp_text", "validation_warning", "severity"],
        cases,
        seconds=9.00012,
    )


def test_log_body_is_assigned_first_matching_category(spark):
    categories = {
        "booked a room during a full gc": "oom_error",
        "Stop-The-World": "gc_event",
        "stop\nthe world": "normal_operation",
        "stop\rthe world": "gc_event",
        "connection timed out": "connection_timeout",
        "CONNECTIONREFUSED": "connection_refused",
        "thread pool exhausted": "connection_pool_wait",
        "waited 5 long ms for connection": "connection_pool_wait",
        "deadlock": "db_query_error",
        "invalid\ttoken": "auth_failure",
        "invalid to\N{KELVIN SIGN}en": "normal_operation",
        "permission": "permission_denied",
        "thread pool rejected": "thread_pool_exhaustion",
        "circuit breaker tripped": "circuit_breaker_open",
        "retries exceeded": "retry_exhausted",
        "502 Bad Gateway": "http_server_error",
        "404 not found": "http_client_error",
        "at a.B$c(B.java:7)": "stack_trace",
        "GOROUTINE 7": "normal_operation",
        "x " * 30_000 + "initializing": "startup_shutdown",
        "shipping": "health_check",
        "": "normal_operation",
    }
    assert_outcomes(
        spark,
        ["log_body_category"],
        [(make_event(body=body), name) for body, name in categories.items()],
    )


def test_pattern_prefilters_have_no_false_negatives(spark):
    patterns = [
        value
        for value in vars(body_patterns).values()
        if isinstance(value, body_patterns.BodyPattern)
    ]
    patterns += body_patterns.CATEGORY_PATTERNS.values()
    rng = random.Random(1)
    bodies = [
        "at a(B.java:1)",
        "Traceback (most recent call",
        "xAFault",
        "waited 2 for connection",
    ]
    for pattern in patterns:
        words = re.findall(
            r"[A-Za-z]{2,}(?: [a-z]+)*", re.sub(r"\\.", " ", pattern.regex)
        ) + ["404", "503", "y"]
        for _ in range(400):
            start = rng.randrange(len(words))
            phrase = (
                rng.choices(words, k=rng.randint(0, 2))
                + words[start : start + rng.randint(1, 3)]
            )
            bodies.append(rng.choice(["", " "]).join(phrase))
    searchable_df = body_patterns.with_searchable_body(
        make_df(spark, "body STRING", [(body,) for body in set(bodies)])
    )
    rows = collect_rows(
        searchable_df.select(
            "body",
            *aliased_columns(**{f"p{i}": p.found() for i, p in enumerate(patterns)}),
        )
    )
    for index, pattern in enumerate(patterns):
        reference_regex = re.compile(
            pattern.regex, re.ASCII | (re.IGNORECASE if pattern.ignore_case else 0)
        )
        expected = {row["body"] for row in rows if reference_regex.search(row["body"])}
        assert (
            expected and {row["body"] for row in rows if row[f"p{index}"]} == expected
        )


def test_long_character_runs_do_not_cause_quadratic_backtracking(spark):
    cases = [
        (make_event(body="gc pause " + "7" * 200_000 + " and 5 ms"), 5.0, ""),
        (make_event(body="error " + "A" * 200_000 + " LateError"), 0.0, "LateError"),
        (make_event(body="retry waited 1" + " " * 200_000), 0.0, ""),
    ]
    start_time = time.monotonic()
    assert_outcomes(spark, ["gc_pause_ms", "exception_type"], cases)
    assert time.monotonic() - start_time < 60


def test_extracts_durations_and_exception_types_from_log_bodies(spark):
    cases = [
        (make_event(body="full GC 3 of 1.2.5 ms then 9 ms"), 2.5, "", 0.0, 0.0, True),
        (make_event(body="took 250 ms"), 0.0, "", 0.0, 0.0, False),
        (
            make_event(body="java.io.myIOExceptionError: x"),
            0.0,
            "IOExceptionError",
            0.0,
            0.0,
            True,
        ),
        (make_event(body="SegFault"), 0.0, "", 0.0, 0.0, False),
        (make_event(body="uptime 7"), 0.0, "", 0.0, 0.0, False),
        (make_event(body="uptime 7, latency=9"), 0.0, "", 7.0, 0.0, False),
        (make_event(body="connection reset, time: 8."), 0.0, "", 8.0, 0.0, True),
        (make_event(body="connection timed out"), 0.0, "", 0.0, 0.0, False),
        (make_event(body="Waited 0 from pool"), 0.0, "", 0.0, 0.0, True),
        (
            make_event(body="waited 12.5milliseconds for connection"),
            0.0,
            "",
            0.0,
            12.5,
            True,
        ),
    ]
    assert_outcomes(
        spark,
        [
            "gc_pause_ms",
            "exception_type",
            "latency_ms",
            "connection_wait_ms",
            "is_metric",
        ],
        cases,
    )


def test_severity_and_body_length_features(spark):
    cases = [
        (make_event(severity="trace", body="größe 📦"), 0, False, 12),
        (make_event(severity="Warning", body=...), 3, False, 0),
        (make_event(severity="ERROR ", body={"a": 1}), 2, False, 0),
        (make_event(severity="fatal", body=""), 5, True, 0),
    ]
    assert_outcomes(
        spark, ["severity_num", "high_severity", "log_body_length_bytes"], cases
    )


def test_invalid_value_defaults_to_zero_without_using_fallback_sources(spark):
    fallback = {"http.status_code": 503, "retry.attempt": 4}
    cases = [
        (
            make_event(
                http_status=None, attributes=fallback | {"retry": {"count": None}}
            ),
            503,
            "5xx",
            4,
        ),
        (
            make_event(
                http_status="n/a", attributes=fallback | {"retry": {"count": True}}
            ),
            0,
            "",
            0,
        ),
        (make_event(http_status=499.9, attributes={"retry.count": 3}), 499, "4xx", 0),
        (
            make_event(http_status="+302", attributes={"retry": {"count": "-2"}}),
            302,
            "3xx",
            -2,
        ),
        (
            make_event(http_status=" 200", attributes={"retry": 5}, body="Attempt #3"),
            0,
            "",
            3,
        ),
        (make_event(http_status=2**63, attributes=fallback, body="retry 2"), 0, "", 4),
        (make_event(http_status="200.0", body="retry " + "9" * 30), 0, "", 0),
        (make_event(http_status=199), 199, "", 0),
    ]
    assert_outcomes(spark, ["http_status", "http_status_class", "retry_attempt"], cases)


def test_span_duration_uses_first_available_source(spark):
    end_ns = 1_741_608_000_001_500_001
    cases = [
        (
            make_event(attributes={"span.duration_ms": "-1.5"}, duration_ms=2),
            -1.5,
            "attribute",
        ),
        (
            make_event(duration_ms="1e3", timestamp=end_ns - 1, end_timestamp=end_ns),
            0.0,
            "field",
        ),
        (
            make_event(timestamp=str(end_ns - 1_500_001), end_timestamp=end_ns),
            1.500001,
            "timestamps",
        ),
        (make_event(end_timestamp=2 * 10**15), 2e9, "timestamps"),
        (
            make_event(timestamp=-(2**63), end_timestamp=2**62),
            1.5 * 2**63 / 1e6,
            "timestamps",
        ),
        (make_event(timestamp=1, end_timestamp=10**15), 0.0, "none"),
        (make_event(timestamp=end_ns, end_timestamp=end_ns), 0.0, "none"),
    ]
    assert_outcomes(spark, ["span_duration_ms", "duration_source"], cases)


def test_resource_attributes_fall_back_independently(spark):
    fallback = {
        schemas.HOST_NAME: "b",
        schemas.CPU_UTILIZATION: "0.5",
        schemas.HEAP_USED: 9.9,
    }
    cases = [
        (make_event(), None, 0.0, 0),
        (
            make_event(
                resources={schemas.HOST_NAME: "a", schemas.HEAP_USED: None},
                resource=fallback,
            ),
            "a",
            0.5,
            9,
        ),
        (
            make_event(
                resources={schemas.HOST_NAME: 7, schemas.CPU_UTILIZATION: "high"},
                resource=fallback,
            ),
            "",
            0.0,
            9,
        ),
    ]
    assert_outcomes(
        spark, ["host_name", "cpu_utilization", "memory_heap_used_bytes"], cases
    )


def test_anomaly_reason_is_highest_priority_matching_rule(spark):
    cases = [
        (make_event(body="XSS error"), True, "security_event"),
        (make_event(body="error, latency 9000"), True, "exception_detected"),
        (make_event(body="latency 5000.1", http_status=500), True, "high_latency"),
        (
            make_event(body="connection reset, latency 5000", http_status=500),
            True,
            "server_error",
        ),
        (
            make_event(body="connection reset after gc pause 300ms"),
            True,
            "connection_failure",
        ),
        (make_event(body="gc pause 200.5ms", severity="FATAL"), True, "high_gc_pause"),
        (
            make_event(body="gc pause 200ms", severity="critical"),
            True,
            "critical_severity",
        ),
        (make_event(body="gc pause 200ms", duration_ms=9000), False, None),
        (make_event(is_anomalous=True), True, None),
    ]
    assert_outcomes(spark, ["is_anomalous", "anomaly_reason"], cases)


@pytest.mark.parametrize(
    ("seconds", "reason"), [(7.099999, "sampled_metric"), (7.1, None)]
)
def test_samples_metrics_received_in_first_100ms_of_each_second(spark, seconds, reason):
    cases = [
        (make_event(severity="ERROR"), reason, reason is not None),
        (make_event(severity="ERROR", is_anomalous=True), None, True),
        (make_event(), None, False),
    ]
    assert_outcomes(
        spark, ["anomaly_reason", "is_hot"], cases, seconds, all_metrics_hot=False
    )


def test_messages_have_expected_routes_and_keys(spark):
    requests = make_requests(
        make_event(),
        make_event(severity="CRITICAL", body="ran out of heap space"),
        make_event(severity="WARN", body="unauthorized caller"),
        make_event(trace_id=...),
        make_event(trace_id="short", severity="ERROR"),
        "{cut",
    )
    messages = collect_rows(
        routed_messages(
            process_events(union_intakes(*make_intake_dfs(spark, requests)))
        )
    )
    messages_by_key = {
        (json.loads(m["record_value"])["request_id"], m["route"], m["record_key"]): m
        for m in messages
    }
    assert set(messages_by_key) == {
        (0, "cold", TRACE),
        (1, "hot", TRACE),
        (2, "hot", TRACE),
        (3, "dlq", None),
        (4, "hot", "short"),
        (4, "dlq", None),
        (5, "broken", None),
    }
    hot_payload = json.loads(messages_by_key[1, "hot", TRACE]["record_value"])
    assert list(hot_payload["ml_features"]) == schemas.EVENT_FEATURES.names
    assert (hot_payload["aggregator_received_at"], hot_payload["aggregator_node"]) == (
        "2025-03-10T12:00:00.500000Z",
        "node",
    )
    assert (
        json.loads(messages_by_key[5, "broken", None]["record_value"])["payload"]
        == "{cut"
    )


def test_synthetic_requests_are_valid_and_deterministic(spark):
    requests_df = generate_requests(spark, 500, START_MS, seed=3)
    assert_same_rows(
        requests_df, generate_requests(spark, 500, START_MS, seed=3).repartition(3)
    )
    routed_df = explode_routes(
        process_events(intake_events(requests_df, make_intake_dfs(spark)[1]))
    )
    route_counts = dict(routed_df.groupBy("route").count().collect())
    assert route_counts.keys() == {"hot", "cold"} and sum(route_counts.values()) == 500
