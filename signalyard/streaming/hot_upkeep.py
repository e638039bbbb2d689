"""Streaming jobs for the hot topic: deduplication, late-data corrections and joining anomalies to cold logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.loose_json import with_json_object
from signalyard.functions.telemetry import is_error, is_nonzero_trace_id
from signalyard.functions.times import ALERT_WINDOW_MS, MINUTE_MS, floor_to
from signalyard.operators.alerts import with_error_rate
from signalyard.operators.cold_events import decode_cold_records
from signalyard.operators.hot_events import (
    WINDOW_KEY,
    decode_hot_events,
    assign_tumbling_windows,
)
from signalyard.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TOPIC, build_struct
from signalyard.storage.daily import DailyTable, daily_table
from signalyard.storage.files import Location, write_once
from signalyard.storage.scratch import materialize
from signalyard.storage.table import BatchId
from signalyard.streaming.hot_path import read_hot_events
from signalyard.streaming.runtime import LIVE, RunMode, StreamRun, with_watermark

_COPY_SALTS = 64

MINUTE_COUNTS = build_struct(
    service_name=STRING,
    window_start_ms=LONG,
    event_count=LONG,
    error_count=LONG,
    error_rate=DOUBLE,
    late_events=LONG,
    last_arrival=TIMESTAMP,
)
ANOMALY_LOG_PAIRS = build_struct(
    hot_partition=LONG,
    hot_offset=LONG,
    cold_partition=LONG,
    cold_offset=LONG,
    trace_id=STRING,
    hot_service=STRING,
    cold_service=STRING,
    body=STRING,
    gap_ms=LONG,
)


def run_deduplication(
    spark: SparkSession, source: str, output: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Deduplicate decodable messages and write them unchanged, no matter how late a duplicate arrives.

    The permanent state is one digest per message. Each batch is first deduplicated on a salted key with short-lived
    state, so a heavily duplicated message does not skew a single task.
    """
    run = StreamRun(spark, progress, pace)
    parsed_df = with_json_object(
        run.read_topic(source), "record_value", build_struct(), "message"
    )
    keyed_df = with_sql_columns(
        parsed_df.filter("message IS NOT NULL").drop("message"),
        digest="unhex(sha2(record_value, 256))",
        salt=f"pmod(xxhash64(partition_no, record_offset), {_COPY_SALTS})",
        batch_time="current_timestamp()",
    )
    pre_deduped_df = keyed_df.withWatermark("batch_time", "10 minutes").dropDuplicates(
        ["digest", "salt", "batch_time"]
    )
    run.to_parquet(
        "messages",
        pre_deduped_df.drop("batch_time")
        .dropDuplicates(["digest"])
        .select(*TOPIC.names),
        output,
    )
    run.execute()


def open_minute_counts_table(spark: SparkSession, path: str) -> DailyTable:
    """Open the table maintained by ``run_late_corrections``."""
    return daily_table(spark, path, MINUTE_COUNTS, "timestamp_millis(window_start_ms)")


def run_late_corrections(
    spark: SparkSession, source: str, table: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Upsert error counts per service and minute, including events that arrive arbitrarily late.

    The target table holds the state, so the state store stays empty. Only files with an affected minute are rewritten.
    """
    run = StreamRun(spark, progress, pace)
    counts_table = open_minute_counts_table(spark, table)
    late_cutoff = (
        f"timestamp_millis(window_start_ms + {ALERT_WINDOW_MS + pace.grace_ms})"
    )
    conditions = {
        "event_count": "true",
        "error_count": is_error("severity"),
        "late_events": f"record_time > {late_cutoff}",
    }

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in conditions}
        return counts_df.groupBy(*WINDOW_KEY).agg(
            *aliased_columns(**sum_exprs, last_arrival="max(last_arrival)")
        )

    def upsert_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = materialize(aggregate_counts(batch_df))
        existing_df = counts_table.read(counts_table.partitions_of(updates_df)).join(
            updates_df, list(WINDOW_KEY), "left_semi"
        )
        counts_table.upsert(
            with_error_rate(
                aggregate_counts(
                    updates_df.union(existing_df.select(*updates_df.columns))
                )
            ),
            WINDOW_KEY,
            batch_id,
        )
        counts_table.gather()

    events_df = assign_tumbling_windows(
        decode_hot_events(run.read_topic(source), with_features=False), ALERT_WINDOW_MS
    ).selectExpr(
        *WINDOW_KEY,
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in conditions.items()
        ),
        "record_time AS last_arrival",
    )
    run.for_each_batch("minutes", events_df, upsert_counts)
    run.execute()


def run_anomaly_log_join(
    spark: SparkSession,
    hot: str,
    cold: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
    within_ms: int = MINUTE_MS,
    salts: int = 4,
) -> None:
    """Join each anomalous hot event to the cold messages of the same trace that are at most ``within_ms`` away.

    The join key is the trace ID plus a time bucket, so a long-running trace is spread over many tasks and only rows
    close in time are compared. An anomaly's join range overlaps exactly two buckets.

    Backlog mode is stateless: both sides are staged to files and joined at the end, where Spark splits skewed
    partitions by their measured size. Streaming state cannot be repartitioned later, so each bucket is salted ``salts``
    ways up front, at the cost of storing that many copies of each anomaly until the watermark passes it.
    """
    run = StreamRun(spark, progress, pace)
    anomalies_df = _prepare_join_side(
        read_hot_events(run, hot).filter("is_anomalous"), "hot", "event_time_ms"
    )
    valid_cold_df = decode_cold_records(run.read_topic(cold)).filter("fault IS NULL")
    logs_df = _prepare_join_side(
        valid_cold_df, "cold", "unix_millis(event_time)", "body"
    )
    if pace.backlog:
        read_anomalies = run.hold_backlog("anomalies", anomalies_df)
        read_logs = run.hold_backlog("lines", logs_df)

        def join_backlog(batch_id: BatchId) -> None:
            pairs_df = _join_anomalies_to_logs(
                read_anomalies(), read_logs(), within_ms, salts=1
            )
            write_once(Location(spark, output) / str(batch_id), pairs_df.write.parquet)

        run.at_end_of_backlog(join_backlog)
    else:
        watermarked_dfs = (
            with_watermark(
                df,
                f"{side}_clock",
                f"{side}_time",
                f"least({side}_time, {side}_arrival)",
                pace.grace_ms,
            )
            for side, df in (("hot", anomalies_df), ("cold", logs_df))
        )
        run.to_parquet(
            "pairs",
            _join_anomalies_to_logs(*watermarked_dfs, within_ms, salts, time="clock"),
            output,
        )
    run.execute()


def _prepare_join_side(
    df: DataFrame, side: str, time_ms_expr: str, *extra_columns: str
) -> DataFrame:
    return df.filter(is_nonzero_trace_id("trace_id")).selectExpr(
        f"partition_no AS {side}_partition",
        f"record_offset AS {side}_offset",
        f"record_time AS {side}_arrival",
        f"lower(trace_id) AS {side}_trace",
        f"service_name AS {side}_service",
        f"timestamp_millis({time_ms_expr}) AS {side}_time",
        *extra_columns,
    )


def _join_anomalies_to_logs(
    anomalies_df: DataFrame,
    logs_df: DataFrame,
    within_ms: int,
    salts: int,
    time: str = "time",
) -> DataFrame:
    bucket_ms = 2 * within_ms
    max_gap = f"INTERVAL {within_ms} MILLISECONDS"
    first_bucket = floor_to(f"unix_millis(hot_time) - {within_ms}", bucket_ms)
    hot_buckets = f"""explode(transform(sequence(0, {2 * salts - 1}),
        n -> struct({first_bucket} + n % 2 * {bucket_ms} AS start_ms, n DIV 2 AS salt))) AS hot_bucket"""
    cold_bucket = f"""struct({floor_to("unix_millis(cold_time)", bucket_ms)} AS start_ms,
                             pmod(xxhash64(cold_offset), {salts}) AS salt) AS cold_bucket"""
    join_condition = f"""hot_trace = cold_trace AND hot_bucket = cold_bucket
               AND cold_{time} >= hot_{time} - {max_gap} AND cold_{time} <= hot_{time} + {max_gap}"""
    joined_df = anomalies_df.selectExpr("*", hot_buckets).join(
        logs_df.selectExpr("*", cold_bucket), F.expr(join_condition)
    )
    pairs_df = with_sql_columns(
        joined_df,
        trace_id="hot_trace",
        gap_ms="unix_millis(cold_time) - unix_millis(hot_time)",
    )
    return pairs_df.select(*ANOMALY_LOG_PAIRS.names)
