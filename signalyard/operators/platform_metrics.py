"""Health metrics for the telemetry platform itself, from samples of its counters, gauges and broker offsets."""

from functools import reduce

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, case_when, aliased_columns
from signalyard.functions.times import HOUR_MS, MINUTE_MS, truncate_timestamp
from signalyard.operators.ordered import with_prefix_max, with_previous
from signalyard.storage.scratch import materialize

SERIES_KEY = ("metric", "instance_name", "component")
_MINUTE = {"window_start": truncate_timestamp("sampled_at", MINUTE_MS)}
_HOUR_BLOCK = f"unix_millis(sampled_at) DIV {HOUR_MS}"
_FINITE_READING = "abs(reading) < double('inf')"


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase and rate for each minute. A decrease is treated as a reset to zero."""
    counters = samples.filter(
        f"endswith(metric, '_total') AND {_FINITE_READING}"
    ).distinct()
    lagged = with_previous(
        counters, SERIES_KEY, ["sampled_at"], _HOUR_BLOCK, ["reading"]
    )
    increase = "sum(IF(reading < previous.reading, reading, coalesce(reading - previous.reading, 0D)))"
    return lagged.groupBy(*SERIES_KEY, *aliased_columns(**_MINUTE)).agg(
        *aliased_columns(
            sample_count="count(*)",
            reset_count="count_if(reading < previous.reading)",
            increase=increase,
            rate_per_sec=f"{increase} / 60",
        )
    )


def trailing_dead_letters(rates: DataFrame) -> DataFrame:
    """Sum each router's dead letters over the trailing hour, for each minute of ``counter_rates``."""
    trailing_hour = f"OVER (PARTITION BY instance_name ORDER BY unix_millis(window_start) RANGE {HOUR_MS - MINUTE_MS} PRECEDING)"
    return rates.filter("metric = 'events_out_total' AND component = 'dlq'").selectExpr(
        "instance_name",
        "window_start",
        f"sum(increase) {trailing_hour} AS increase_1h",
        f"CAST(count(*) {trailing_hour} AS INT) AS minutes_covered",
    )


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Compute the lag per consumer group and topic, as of the last commit in each minute.

    Log end offsets and committed offsets are sampled at different times. To avoid a range join, they are merged into
    one timeline per partition, where each commit is matched with the latest preceding end offset.
    """
    partition_key = ["topic", "partition_no"]
    non_null_offsets = offsets.filter("offset_value IS NOT NULL")
    end_offsets = non_null_offsets.filter("consumer_group = ''").distinct()
    commits = (
        non_null_offsets.filter("consumer_group != ''")
        .groupBy("consumer_group", *partition_key, *aliased_columns(**_MINUTE))
        .agg(
            *aliased_columns(
                sampled_at="max(sampled_at)",
                offset_value="max_by(offset_value, sampled_at)",
            )
        )
    )
    timeline = with_prefix_max(
        commits.unionByName(end_offsets, allowMissingColumns=True),
        keys=partition_key,
        order=["sampled_at", "consumer_group"],
        block=_HOUR_BLOCK,
        value="IF(consumer_group = '', struct(sampled_at, offset_value), NULL)",
        name="log_end",
    )
    lags = with_sql_columns(
        timeline.filter("consumer_group != ''"),
        lag="IF(log_end IS NULL, NULL, greatest(log_end.offset_value - offset_value, 0))",
    )
    return lags.groupBy("consumer_group", "topic", "window_start").agg(
        *aliased_columns(
            partition_count="count(*)",
            unknown_partitions="count_if(lag IS NULL)",
            total_lag="sum(lag)",
            max_lag="max(lag)",
        )
    )


def dashboard_series(samples: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return all ingestion overview series as ``panel``, ``series``, ``window_start`` and ``panel_value``."""
    rates = materialize(counter_rates(samples))
    rate_panel = case_when(
        [
            ("throughput", "metric = 'events_processed_total'"),
            (
                "route_rate",
                "metric = 'events_out_total' AND component IN ('hot', 'cold')",
            ),
            ("insert_rate", "metric = 'inserted_rows_total'"),
        ]
    )
    gauge_panel = case_when(
        [
            ("workers", "metric = 'registered_workers'"),
            ("connections", "metric = 'active_connections'"),
        ]
    )
    gauges = with_sql_columns(samples.filter(_FINITE_READING), **_MINUTE)
    lags = consumer_lag(offsets).filter("total_lag IS NOT NULL")
    panels = [
        _aggregate_panel(
            rates,
            rate_panel,
            "IF(panel = 'insert_rate', instance_name, component)",
            "sum(increase) / 60",
        ),
        _aggregate_panel(
            trailing_dead_letters(rates), "'dlq_events'", "'all'", "sum(increase_1h)"
        ),
        _aggregate_panel(
            gauges,
            gauge_panel,
            "instance_name",
            "max(struct(sampled_at, reading)).reading",
        ),
        _aggregate_panel(
            lags,
            "'topic_lag'",
            "concat(consumer_group, ' - ', topic)",
            "CAST(sum(total_lag) AS DOUBLE)",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def _aggregate_panel(df: DataFrame, panel: str, series: str, value: str) -> DataFrame:
    panel_rows = with_sql_columns(df, panel=panel).filter("panel IS NOT NULL")
    return (
        with_sql_columns(panel_rows, series=series)
        .groupBy("panel", "series", "window_start")
        .agg(*aliased_columns(panel_value=value))
    )
