"""Hot path: compute one-minute alerts and five-minute feature payloads from the hot event stream."""

import logging
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.times import ALERT_WINDOW_MS, FEATURE_WINDOW_MS, floor_to
from signalyard.operators import alerts
from signalyard.operators.hot_events import WINDOW_KEY, decode_hot_events
from signalyard.operators.payloads import (
    anomalous_windows,
    build_payloads,
    context_time_ranges,
    log_context,
)
from signalyard.operators.window_features import (
    FEATURE_PARTS,
    all_features,
    approximate_features,
    as_partials,
    combine_partials,
    feature_inputs,
)
from signalyard.schemas import DOUBLE, LONG, STORED_LOGS, STRING, build_struct
from signalyard.sources.logs import read_logs
from signalyard.storage.messages import prepare_destination, publish
from signalyard.storage.scratch import materialize
from signalyard.storage.table import BatchId, Layout, Table, create_empty_df
from signalyard.streaming.runtime import (
    LIVE,
    BatchHandler,
    RunMode,
    StreamRun,
    tumbling_window,
)

JOB_NAMES = ("hot-path", "alerts", "features")
EVENT_TIME_EXPR = "timestamp_millis(event_time_ms)"
# Cap event time at broker arrival time so future-dated events cannot advance the watermark too far.
WATERMARK_TIME_EXPR = f"least({EVENT_TIME_EXPR}, record_time)"

APPROXIMATE_FEATURES = build_struct(
    service_name=STRING,
    window_start_ms=LONG,
    event_count=LONG,
    sample_count=LONG,
    trace_count_estimate=LONG,
    latency_p50_ms=DOUBLE,
    latency_p95_ms=DOUBLE,
    latency_p99_ms=DOUBLE,
)
_LAST_ERROR_RATES_LAYOUT = Layout(
    build_struct(service_name=STRING, window_start_ms=LONG, error_rate=DOUBLE)
)
# Value of the `part` column for partial aggregates that hold per-minute alert counts.
_MINUTE = "minute"
_READ_FAILURE_PATTERN = re.compile(
    r"PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|FAILED_JDBC|SQL\w*Exception:"
)

WindowHandler = Callable[[DataFrame, DataFrame, BatchId], None]

_log = logging.getLogger(__name__)


def run_hot_path(
    spark: SparkSession,
    source: str,
    progress: str,
    alerts_output: str | None = None,
    features_output: str | None = None,
    log_table: str | None = None,
    job: str = "hot-path",
    pace: RunMode = LIVE,
) -> None:
    """Publish alerts and feature payloads from a single hot event stream; ``job`` selects either output or both."""
    if job not in JOB_NAMES:
        raise ValueError(f"unknown job {job!r}; choose one of {', '.join(JOB_NAMES)}")
    alerts_enabled = job != "features"
    features_enabled = job != "alerts"
    if (alerts_enabled and not alerts_output) or (
        features_enabled and not features_output
    ):
        raise ValueError(f"job {job!r} lacks an output location")
    run = StreamRun(spark, progress, pace)

    def publish_alerts(minute_counts_df: DataFrame, batch_id: BatchId) -> None:
        publish(alerts.raise_alerts(minute_counts_df), alerts_output, str(batch_id))

    def publish_payloads(
        windows_df: DataFrame, partials_df: DataFrame, batch_id: BatchId
    ) -> None:
        context_df = _fetch_log_context(anomalous_windows(windows_df), log_table)
        publish(
            build_payloads(windows_df, partials_df, context_df),
            features_output,
            str(batch_id),
        )

    if alerts_enabled:
        prepare_destination(spark, alerts_output)
    handlers = (
        publish_payloads if features_enabled else None,
        publish_alerts if alerts_enabled else None,
    )
    on_closed_windows(run, read_hot_events(run, source), *handlers)
    run.execute()


def run_approximate_features(
    spark: SparkSession, source: str, output: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Write approximate trace counts and latency percentiles per five-minute window, with bounded state per window."""
    run = StreamRun(spark, progress, pace)
    input_columns = (*WINDOW_KEY, "event_time_ms", "record_time", "trace_id", "latency")
    inputs_df = feature_inputs(read_hot_events(run, source)).select(*input_columns)
    features_df = approximate_features(
        run.clocked(inputs_df, EVENT_TIME_EXPR, WATERMARK_TIME_EXPR),
        tumbling_window(FEATURE_WINDOW_MS),
    )
    run.to_parquet("sketches", features_df, output)
    run.execute()


def read_hot_events(run: StreamRun, source: str) -> DataFrame:
    """Read and decode the hot topic. A live job starts from the latest Kafka offsets."""
    return decode_hot_events(
        run.read_topic(source, "latest" if run.pace.keep_running else "earliest")
    )


def on_closed_windows(
    run: StreamRun,
    events: DataFrame,
    on_features: WindowHandler | None,
    on_minute_counts: BatchHandler | None = None,
) -> None:
    """Register handlers for closed windows. A single query decodes the events for both window sizes.

    ``on_features(windows_df, partials_df, batch_id)`` receives the exact features of five-minute windows, and
    ``on_minute_counts`` receives the ``alerts.window_counts``. Open windows are stored as partial aggregates in the
    state store, or in files in backlog mode.

    Each service's last error rate is persisted in a table, so error velocity is continuous across batches and restarts.
    The table is updated only after ``on_features`` returns.
    """
    last_rates_table = Table(
        run.spark, run.state_path("error-rates"), _LAST_ERROR_RATES_LAYOUT
    )

    def process_closed_windows(closed_df: DataFrame, batch_id: BatchId) -> None:
        if on_minute_counts:
            on_minute_counts(
                _aggregate_minute_counts(closed_df.filter(f"part = '{_MINUTE}'")),
                batch_id,
            )
        partials_df = closed_df.filter(f"part != '{_MINUTE}'")
        if (
            not on_features
            or last_rates_table.has_applied(batch_id)
            or partials_df.isEmpty()
        ):
            return
        previous_rates_df = last_rates_table.read()
        windows_df = materialize(all_features(partials_df, previous_rates_df))
        on_features(windows_df, partials_df, batch_id)
        latest_rate_aggs = aliased_columns(
            window_start_ms="max(window_start_ms)",
            error_rate="max_by(error_rate, window_start_ms)",
        )
        rates_df = (
            previous_rates_df.union(windows_df.select(*previous_rates_df.columns))
            .groupBy("service_name")
            .agg(*latest_rate_aggs)
        )
        last_rates_table.replace(rates_df, batch=batch_id)

    parts = (FEATURE_PARTS if on_features else ()) + (
        (_MINUTE,) if on_minute_counts else ()
    )
    window_ms_expr = f"IF(part = '{_MINUTE}', {ALERT_WINDOW_MS}, {FEATURE_WINDOW_MS})"
    event_partials_df = with_sql_columns(
        as_partials(
            feature_inputs(events), parts, keep=("event_time_ms", "record_time")
        ),
        window_end_ms=f"{floor_to('event_time_ms', window_ms_expr)} + {window_ms_expr}",
    )
    if run.pace.backlog:
        read_staged = run.hold_backlog(
            "windows",
            event_partials_df,
            lambda df: combine_partials(df, "window_end_ms"),
        )
        run.at_end_of_backlog(
            lambda batch_id: process_closed_windows(read_staged(), batch_id)
        )
    else:
        watermarked_df = run.clocked(
            event_partials_df, "timestamp_millis(window_end_ms)", WATERMARK_TIME_EXPR
        )
        run.for_each_stored_batch(
            "windows",
            combine_partials(watermarked_df, "window_end_ms", "clock").drop("clock"),
            process_closed_windows,
        )


def _aggregate_minute_counts(partials_df: DataFrame) -> DataFrame:
    conditions = alerts.WINDOW_COUNTERS | {"error_count": "is_error"}
    count_exprs = {
        name: f"sum(IF({condition}, weight, 0L))"
        for name, condition in conditions.items()
    }
    grouped = partials_df.groupBy(
        "service_name",
        *aliased_columns(window_start_ms=f"window_end_ms - {ALERT_WINDOW_MS}"),
    )
    return alerts.with_error_rate(grouped.agg(*aliased_columns(**count_exprs)))


def _fetch_log_context(windows_df: DataFrame, log_table: str | None) -> DataFrame:
    """The windows' ``log_context``, or no rows if the logs cannot be read: features must not wait for the log store.

    Any other failure, such as a full disk, fails the batch, which is then tried again.
    """
    if log_table is not None:
        try:
            return materialize(
                log_context(
                    windows_df, read_logs(log_table, context_time_ranges(windows_df))
                )
            )
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            if not isinstance(
                error, FileNotFoundError
            ) and not _READ_FAILURE_PATTERN.search(str(error)):
                raise
            _log.warning(
                "publishing without context, as the log table cannot be read: %s", error
            )
    return log_context(
        windows_df, create_empty_df(windows_df.sparkSession, STORED_LOGS)
    )
