"""Hot topic counts over one-minute and five-minute tumbling windows, closed by Spark's watermark."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import ALERT_WINDOW_MS, FEATURE_WINDOW_MS, floor_to
from signalyard.operators.alerts import (
    COUNTER_INPUT_COLUMNS,
    WINDOW_COUNTERS,
    with_error_rate,
)
from signalyard.schemas import DOUBLE, LONG, STRING, build_struct
from signalyard.streaming.hot_path import WATERMARK_TIME_EXPR, read_hot_events
from signalyard.streaming.runtime import LIVE, RunMode, StreamRun

_WINDOW_KEY = build_struct(service_name=STRING, window_ms=LONG, window_start_ms=LONG)
CLOSED_WINDOWS = build_struct(
    _WINDOW_KEY, **dict.fromkeys(WINDOW_COUNTERS, LONG), error_rate=DOUBLE
)


def run_live_windows(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
    since_ms: int | None = None,
) -> DataFrame:
    """Write each window's counts once the watermark passes its end, and report the number of late rows dropped.

    The watermark tracks the latest event across all partitions, so an idle partition does not stall it. A live job
    starts from the latest Kafka offsets; for a file source, ``since_ms`` skips records with an earlier broker timestamp.
    """
    run = StreamRun(spark, progress, pace)
    events_df = read_hot_events(run, source).select(
        "record_time", *COUNTER_INPUT_COLUMNS
    )
    if since_ms is not None:
        events_df = events_df.filter(f"record_time >= timestamp_millis({since_ms})")
    exploded_df = events_df.selectExpr(
        "*", f"explode(array({ALERT_WINDOW_MS}L, {FEATURE_WINDOW_MS}L)) AS window_ms"
    )
    windowed_df = with_sql_columns(
        exploded_df, window_start_ms=floor_to("event_time_ms", "window_ms")
    )
    watermarked_df = run.clocked(
        windowed_df,
        "timestamp_millis(window_start_ms + window_ms)",
        WATERMARK_TIME_EXPR,
    )
    count_exprs = {
        name: f"count_if({condition})" for name, condition in WINDOW_COUNTERS.items()
    }
    counts_df = with_error_rate(
        watermarked_df.groupBy(*_WINDOW_KEY.names, "clock").agg(
            *aliased_columns(**count_exprs)
        )
    )
    run.to_parquet("windows", counts_df.select(*CLOSED_WINDOWS.names), output)
    return spark.range(1).selectExpr(f"{run.execute()}L AS late_rows_dropped")
