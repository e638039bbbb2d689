"""Tests for counter rates and consumer lag using handwritten samples."""

from signalyard import schemas
from signalyard.operators import platform_metrics
from tests.builders import timestamp_at, make_df


def test_counters_handle_resets_gaps_duplicates_and_invalid_readings(spark):
    readings = [
        (0, 100.0),
        (15, 130.0),
        (15, 130.0),
        (30, None),
        (45, float("nan")),
        (50, float("inf")),
    ]
    readings += [(3540, 20.0), (3600, 50.0), (20_000, 51.0)]
    samples = [
        (timestamp_at(seconds), "events_out_total", "router", "dlq", reading)
        for seconds, reading in readings
    ]
    samples.append((timestamp_at(0), "active_connections", "proxy", "", 5.0))
    rates_df = platform_metrics.counter_rates(
        make_df(spark, schemas.METRIC_SAMPLES, samples)
    )
    assert rates_df.orderBy("window_start").select(
        "sample_count", "reset_count", "increase"
    ).collect() == [
        (2, 0, 30.0),
        (1, 1, 20.0),
        (1, 0, 30.0),
        (1, 0, 1.0),
    ]
    trailing_df = platform_metrics.trailing_dead_letters(rates_df).orderBy(
        "window_start"
    )
    assert trailing_df.select("increase_1h", "minutes_covered").collect() == [
        (30.0, 1),
        (50.0, 2),
        (50.0, 2),
        (1.0, 1),
    ]


def test_consumer_lag_uses_latest_end_offset_at_or_before_commit(spark):
    offsets = [
        (timestamp_at(days=-2), "hot", 0, "", 900),
        (timestamp_at(days=-1), "hot", 0, "", 100),
        (timestamp_at(30), "hot", 0, "", None),
        (timestamp_at(41), "hot", 0, "", 500),
        (timestamp_at(10), "hot", 0, "loader", 95),
        (timestamp_at(40), "hot", 0, "loader", 70),
        (timestamp_at(20), "hot", 1, "", 10),
        (timestamp_at(20), "hot", 1, "loader", 12),
        (timestamp_at(20), "hot", 2, "loader", 1),
        (timestamp_at(70), "hot", 2, "loader", 1),
    ]
    lag_df = platform_metrics.consumer_lag(
        make_df(spark, schemas.OFFSET_SAMPLES, offsets * 2)
    ).orderBy("window_start")
    assert lag_df.select(
        "partition_count", "unknown_partitions", "total_lag", "max_lag"
    ).collect() == [
        (3, 1, 30, 30),
        (1, 1, None, None),
    ]
