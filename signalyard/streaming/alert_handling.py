"""Streaming jobs that derive notifications, episodes and current status from alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.alert_routing import GROUP_KEY, with_receiver
from signalyard.operators.episodes import (
    EPISODES,
    RESOLVE_AFTER_MS,
    as_episodes,
    merge_overlapping_episodes,
)
from signalyard.operators.notifications import OPEN_GROUPS, evaluate_groups
from signalyard.schemas import ALERTS, DOUBLE, LONG, STRING, build_struct
from signalyard.storage.files import Location, write_once
from signalyard.storage.messages import publish_by_column
from signalyard.storage.scratch import materialize, materialize_with_metrics
from signalyard.storage.table import BatchId, Layout, Table
from signalyard.streaming.runtime import LIVE, RunMode, StreamRun

DueHandler = Callable[[DataFrame, int | None, int | None, BatchId], None]

ALERT_STATUS = build_struct(
    service_name=STRING,
    alert_type=STRING,
    alert_id=STRING,
    severity=STRING,
    error_rate=DOUBLE,
    triggered_at=LONG,
    status=STRING,
)


def run_notifications(
    spark: SparkSession, source: str, output: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Route and group alerts, and write each receiver's notifications to its own folder under ``output``.

    Evaluation time lags the stream by the grace period. At the end of a backlog, it advances until all groups resolve.
    A late alert still opens or joins its group, as of the time it is processed. Open groups are kept in a state table.
    """
    run = StreamRun(spark, progress, pace)
    open_groups_table = Table(spark, run.state_path("open-groups"), Layout(OPEN_GROUPS))

    def publish_notifications(
        alerts_df: DataFrame,
        previous_ms: int | None,
        now_ms: int | None,
        batch: BatchId,
    ) -> None:
        if open_groups_table.has_applied(batch):
            return
        if previous_ms is not None:
            alerts_df = with_sql_columns(
                alerts_df, triggered_at=f"greatest(triggered_at, {previous_ms + 1}L)"
            )
        evaluation = evaluate_groups(
            alerts_df, open_groups_table.read(), previous_ms, now_ms
        )
        publish_by_column(
            with_sql_columns(evaluation.notifications, folder="receiver"),
            "folder",
            output,
            str(batch),
        )
        open_groups_table.replace(evaluation.open_groups, batch=batch)

    _on_due_alerts(
        run,
        with_receiver(run.read(source, ALERTS)).select(
            "alert_id", *GROUP_KEY, "triggered_at"
        ),
        publish_notifications,
    )
    run.execute()


def run_episodes(
    spark: SparkSession, source: str, output: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Sessionize alerts by service and type, writing one row per episode after five minutes of inactivity.

    Written episodes are immutable, so a late alert either joins an open episode or starts a new one.
    """
    run = StreamRun(spark, progress, pace)
    open_episodes_table = Table(
        spark, run.state_path("open-episodes"), Layout(EPISODES)
    )

    def update_episodes(
        alerts_df: DataFrame,
        _previous_ms: int | None,
        now_ms: int | None,
        batch: BatchId,
    ) -> None:
        if open_episodes_table.has_applied(batch):
            return
        episodes_df = materialize(
            merge_overlapping_episodes(
                as_episodes(alerts_df).unionByName(open_episodes_table.read())
            )
        )
        resolved_expr = "true" if now_ms is None else f"resolved_at <= {now_ms}"
        write_once(
            Location(spark, output) / str(batch),
            episodes_df.filter(resolved_expr).write.parquet,
        )
        open_episodes_table.replace(
            episodes_df.filter(f"NOT ({resolved_expr})"), batch=batch
        )

    _on_due_alerts(
        run,
        run.read(source, ALERTS).drop(
            "message", "window_start", "window_end", "event_count"
        ),
        update_episodes,
    )
    run.execute()


def _on_due_alerts(run: StreamRun, alerts_df: DataFrame, handler: DueHandler) -> None:
    """Pass each distinct alert, however late, to ``handler(alerts_df, previous_ms, now_ms, batch)`` once, when due.

    Evaluation time is the latest alert time (or wall-clock time while the job is live and caught up) minus the grace
    period. Alerts ahead of it are buffered in a table. No watermark is used, as it would drop late alerts that should
    page someone, so the deduplication state holds one ID per alert.
    """
    if run.pace.backlog:
        read_backlog = run.hold_backlog("alerts", alerts_df)
        run.at_end_of_backlog(
            lambda batch: handler(read_backlog().distinct(), None, None, batch)
        )
        return
    pending_table = Table(
        run.spark, run.state_path("waiting-alerts"), Layout(alerts_df.schema)
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if pending_table.has_applied(batch):
            return
        previous_ms = pending_table.properties.get("now_ms")
        now_ms = batch_df.selectExpr("max(triggered_at)").first()[0] - run.pace.grace_ms
        if previous_ms is not None:
            now_ms = max(now_ms, previous_ms + 1)
        pending_df = pending_table.read().unionByName(
            batch_df.filter("alert_id IS NOT NULL")
        )
        handler(
            pending_df.filter(f"triggered_at <= {now_ms}"), previous_ms, now_ms, batch
        )
        pending_table.replace(
            pending_df.filter(f"triggered_at > {now_ms}"),
            batch=batch,
            properties={"now_ms": now_ms},
        )

    deduplicated_df = alerts_df.filter("triggered_at IS NOT NULL").dropDuplicates(
        ["alert_id"]
    )
    heartbeats_df = run.wall_clock().selectExpr("unix_millis(clock) AS triggered_at")
    run.for_each_stored_batch(
        "alerts",
        deduplicated_df.unionByName(heartbeats_df, allowMissingColumns=True),
        process_batch,
    )


def open_status_table(spark: SparkSession, path: str) -> Table:
    """Open the alert status table maintained by ``run_status``."""
    return Table(spark, path, Layout(ALERT_STATUS))


def run_status(
    spark: SparkSession, source: str, table: str, progress: str, pace: RunMode = LIVE
) -> None:
    """Maintain the latest alert per service and type, marked "firing" until event time is five minutes past it."""
    run = StreamRun(spark, progress, pace)
    status_table = open_status_table(spark, table)

    def upsert_status(alerts_df: DataFrame, batch: BatchId) -> None:
        latest_df = (
            alerts_df.unionByName(status_table.read().drop("status"))
            .groupBy("service_name", "alert_type")
            .agg(
                *aliased_columns(
                    newest="max(struct(triggered_at, alert_id, severity, error_rate))"
                )
            )
            .select("service_name", "alert_type", "newest.*")
        )
        materialized_df, metrics = materialize_with_metrics(
            latest_df, now_ms="coalesce(max(triggered_at), 0)"
        )
        status_expr = f"IF({metrics['now_ms']} - triggered_at >= {RESOLVE_AFTER_MS}, 'resolved', 'firing')"
        status_table.replace(
            with_sql_columns(materialized_df, status=status_expr), batch=batch
        )

    run.for_each_batch(
        "status",
        run.read(source, ALERTS).select(*ALERT_STATUS.names[:-1]),
        upsert_status,
    )
    run.execute()
