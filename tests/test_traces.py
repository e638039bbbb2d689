"""Tests for traces, the service graph and the trace index using synthetic events."""

import pytest

from signalyard import schemas
from signalyard.operators import bloom, log_sketches, red_metrics, traces
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.topics import assign_partitions
from tests.builders import (
    START_MS,
    timestamp_at,
    make_df,
    make_log,
    message,
    ms,
    make_topic_records,
)

FIRST, SECOND = "a" * 32, "b" * 32


def make_hot_events_df(spark, *messages):
    return decode_hot_events(
        make_df(spark, schemas.TOPIC, make_topic_records(*messages)),
        with_features=False,
    )


@pytest.fixture(scope="module")
def events(spark):
    logs = [
        make_log(timestamp_at(0.0009), trace_id=FIRST.upper(), service_name="web"),
        make_log(timestamp_at(0.0001), trace_id=FIRST, service_name="Web"),
        make_log(
            timestamp_at(7200), trace_id=FIRST, service_name="web", severity="error"
        ),
        make_log(
            timestamp_at(7200), trace_id=FIRST, service_name="web", severity="error"
        ),
        make_log(trace_id=SECOND, service_name="", severity="ERROR "),
        make_log(trace_id="0" * 32),
        make_log(trace_id=FIRST + " "),
    ]
    anomaly = message(90, trace_id=FIRST, service_name="db", severity="fatal")
    return traces.trace_events(
        make_df(spark, schemas.STORED_LOGS, logs), make_hot_events_df(spark, anomaly)
    )


def test_trace_summary_merges_logs_and_hot_events_ignoring_trace_id_case(events):
    assert sorted(traces.summarise_traces(events).collect()) == [
        (FIRST, 5, 1, 3, 3, START_MS, 7_200_000, "Web"),
        (SECOND, 1, 0, 0, 1, START_MS, 0, ""),
    ]


def test_service_transitions_handle_long_gaps_and_duplicates(events):
    assert sorted(traces.count_service_transitions(events).collect()) == [
        ("Web", "web", 1, 1, 0.0),
        ("db", "web", 1, 1, 7_110_000.0),
        ("web", "db", 1, 1, 90_000.0),
    ]


def test_error_origin_is_service_with_earliest_error(events):
    assert sorted(traces.error_origins(events).collect()) == [
        ("db", "db", 1, 0.0),
        ("db", "web", 1, 7_110_000.0),
    ]


def test_hop_distances_start_from_busiest_or_specified_service(events):
    assert sorted(traces.hop_distances(events).collect()) == [
        ("", None, None),
        ("Web", None, None),
        ("db", 1, "web"),
        ("web", 0, None),
    ]
    assert (
        traces.hop_distances(events, start="Web", least_share=0.6)
        .filter("hops IS NOT NULL")
        .count()
        == 1
    )


def test_windows_cluster_by_adjacency_and_by_shared_traces(spark):
    def make_anomalies(service, window, trace_id, count=2, **fields):
        return [
            message(
                300 * window,
                service_name=service,
                trace_id=trace_id,
                is_anomalous=True,
                **fields,
            )
        ] * count

    messages = (
        make_anomalies("b", 0, None)
        + make_anomalies("b", 1, FIRST)
        + make_anomalies("a", 7, FIRST.upper())
    )
    messages += (
        make_anomalies("b", 2, SECOND, count=1)
        + make_anomalies("b", 3, "0" * 32)
        + make_anomalies("c", 3, "0" * 32)
    )
    messages += make_anomalies("c", 4, FIRST, anomaly_reason="sampled_metric")
    assert sorted(
        traces.cluster_anomalous_windows(
            make_hot_events_df(spark, *messages), least_events=2
        ).collect()
    ) == [
        ("a", ms(2100), 2, ms(0), "b", 3),
        ("b", ms(0), 2, ms(0), "b", 3),
        ("b", ms(300), 2, ms(0), "b", 3),
        ("b", ms(900), 2, ms(900), "b", 1),
        ("c", ms(900), 2, ms(900), "c", 1),
    ]


def generate_logs_df(spark, count, **columns):
    defaults = {
        "service_name": "'shop'",
        "event_time": f"timestamp_millis({START_MS})",
        "trace_id": "md5(string(id))",
    }
    return spark.range(count).selectExpr(
        *(f"{sql} AS {name}" for name, sql in (defaults | columns).items())
    )


def test_trace_index_false_positive_rate_is_at_most_one_percent_at_capacity(spark):
    capacity = 2**14 * 64 // bloom.BITS_PER_ID
    index = log_sketches.build_trace_index(generate_logs_df(spark, capacity))
    assert (
        log_sketches.probe_trace_index(index, generate_logs_df(spark, capacity)).count()
        == capacity
    )
    unindexed_logs = generate_logs_df(spark, 200_000, trace_id="md5(string(-1 - id))")
    assert (
        log_sketches.probe_trace_index(index, unindexed_logs).count() / 200_000 <= 0.01
    )


def test_weekly_count_deduplicates_traces_over_trailing_seven_days(spark):
    day_offset_sql = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 6 ELSE 7 END"
    logs = generate_logs_df(
        spark,
        300_000,
        event_time=f"timestamp_millis({START_MS} + {day_offset_sql} * 86400000L)",
        trace_id="string(IF(id % 3 = 0, -id, id DIV 3))",
    )
    counts = (
        log_sketches.trailing_trace_counts(log_sketches.daily_trace_sketches(logs))
        .orderBy("event_date")
        .collect()
    )
    assert [row.traces_day for row in counts] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row.traces_week for row in counts] == pytest.approx(
        [100_000, 200_000, 100_000], rel=0.03
    )


def test_hourly_rollup_of_uneven_summaries_preserves_percentiles(spark):
    logs = generate_logs_df(
        spark,
        100_000,
        severity="'INFO'",
        ml_features="to_json(struct(id AS latency_ms))",
        inserted_at="timestamp_seconds(60 * floor(sqrt(id)))",
    )
    rollup = red_metrics.roll_up(red_metrics.partial_summaries(logs)).first()
    assert (rollup.partial_count, rollup.total_requests, rollup.avg_latency_ms) == (
        317,
        100_000,
        49_999.5,
    )
    assert (rollup.p95_latency_ms, rollup.p99_latency_ms) == pytest.approx(
        (95_000, 99_000), abs=1000
    )


def test_hot_key_maps_to_one_partition_with_contiguous_offsets_in_arrival_order(spark):
    records = [
        record
        | {
            "record_key": None if i % 3 == 0 else "hot",
            "record_time": timestamp_at(-7 * (i // 2)),
        }
        for i, record in enumerate(make_topic_records(*[None] * 90))
    ]
    rows = (
        assign_partitions(make_df(spark, schemas.TOPIC, records), 4)
        .orderBy("record_time", "record_offset")
        .collect()
    )
    assert len({row.target_partition for row in rows if row.record_key}) == 1
    for partition in range(4):
        offsets = [
            row.target_offset for row in rows if row.target_partition == partition
        ]
        assert offsets and offsets == list(range(len(offsets)))
