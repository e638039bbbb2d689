"""Shared runtime for streaming jobs: sources, watermarks, sinks and query lifecycle."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from signalyard.functions.columns import with_sql_columns
from signalyard.functions.times import DAY_MS, GRACE_MS
from signalyard.schemas import LINES, TOPIC
from signalyard.session import default_settings, is_local
from signalyard.sources.kafka import KafkaTopic
from signalyard.sources.tables import infer_file_format, read_folder, stream_files
from signalyard.storage.files import Location, write_once
from signalyard.storage.scratch import materialize, scratch_scope
from signalyard.storage.table import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle so that a hot key does not send all its rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, the default checkpoint file manager spawns a process for every file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Backlog mode shifts event time forward by whole days, because Spark treats anything before 1970 as late. The watermark
# delay exceeds any possible message timestamp, and the end marker's timestamp is later still.
_BACKLOG_SHIFT_DAYS = 1_000_000
_BACKLOG_GRACE_DAYS = 20_000_000
_BACKLOG_END_MS = 50_000_000 * DAY_MS
_STORED_RECORD_BYTES = 90
_BACKLOG_CLOSED_MESSAGE = (
    "input arrived after the backlog was closed; run it with a new progress folder"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunMode:
    """Trigger, watermark and batch size settings. Backlog and non-backlog runs cannot share a checkpoint directory."""

    keep_running: bool = True
    """Run continuously, checkpointing every ``trigger_seconds``; otherwise stop after the available input."""
    backlog: bool = False
    """Treat no row as late and keep windows open until the backlog ends; otherwise they close after ``grace_ms``."""
    backlog_complete: bool = True
    """The available input completes the backlog, so all windows close once it is processed."""
    grace_ms: int = GRACE_MS
    trigger_seconds: int = 60
    files_per_batch: int | None = None
    records_per_batch: int | None = None
    """Exact for Kafka. File sources never split files, so they use an approximately equivalent byte limit."""

    @property
    def limits_batches(self) -> bool:
        """Whether a batch size limit is set, so that a batch may not consume all available input."""
        return self.files_per_batch is not None or self.records_per_batch is not None

    @property
    def file_options(self) -> dict[str, int]:
        """Spark file source options that limit the batch size."""
        if self.files_per_batch is not None:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return (
            {"maxBytesPerTrigger": self.records_per_batch * _STORED_RECORD_BYTES}
            if self.limits_batches
            else {}
        )


LIVE = RunMode()
CATCH_UP = RunMode(keep_running=False)
BACKLOG = RunMode(keep_running=False, backlog=True)


def tumbling_window(window_ms: int) -> Column:
    """Return a grouping column for epoch-aligned tumbling windows, closed by the ``StreamRun.clocked`` watermark."""
    return F.window("clock", f"{window_ms} milliseconds")


def with_watermark(
    df: DataFrame,
    column_name: str,
    event_time_expr: str,
    watermark_time_expr: str,
    grace_ms: int,
) -> DataFrame:
    """Add ``event_time_expr`` as the event-time column ``column_name``, with a watermark on ``watermark_time_expr``.

    The two SQL expressions are separate so that a producer whose clock runs ahead cannot make other events late: its
    event keeps its timestamp and stays in state until the watermark reaches it. Spark identifies an event-time column
    by its metadata.
    """
    watermarked_df = with_sql_columns(df, _pacing=watermark_time_expr).withWatermark(
        "_pacing", f"{grace_ms} milliseconds"
    )
    return watermarked_df.select(
        *df.columns,
        F.expr(event_time_expr).alias(
            column_name, metadata=watermarked_df.schema["_pacing"].metadata
        ),
    )


class StreamRun:
    """A single run of a streaming job: declare its sources and sinks, then call ``execute``.

    A location is ``kafka://servers/topic``, a Parquet path ending in ``.parquet``, or a directory of JSON Lines files.
    """

    def __init__(self, spark: SparkSession, progress: str, pace: RunMode):
        self.spark = spark
        self.pace = pace
        self._progress = Location(spark, progress)
        self._writers: list[DataStreamWriter] = []
        self._end_marker: Location | None = None
        self._closed_marker = self._progress / "backlog-closed.txt"
        self._at_end_of_backlog: list[Callable[[BatchId], None]] = []

    def state_path(self, name: str) -> str:
        """Return the path, under the checkpoint directory, of a table that persists between batches."""
        return f"{self._progress.path}/tables/{name}"

    def read(self, location: str, schema: StructType) -> DataFrame:
        """Read a stream with the given schema. Each Kafka message is parsed as one JSON row."""
        if KafkaTopic.parse(location):
            messages_df = self.read_topic(location)
            return messages_df.select(
                F.from_json("record_value", schema).alias("row")
            ).select("row.*")
        return stream_files(
            self.spark,
            location,
            schema,
            infer_file_format(location),
            self.pace.file_options,
        )

    def read_lines(self, location: str) -> DataFrame:
        """Stream text file lines or Kafka message values as the column ``value``."""
        if KafkaTopic.parse(location):
            return self.read_topic(location).selectExpr("record_value AS value")
        return stream_files(self.spark, location, LINES, "text", self.pace.file_options)

    def read_topic(
        self, location: str, starting_offsets: str = "earliest"
    ) -> DataFrame:
        """Stream ``schemas.TOPIC`` records. ``starting_offsets`` applies only to the first run on a Kafka topic."""
        if topic := KafkaTopic.parse(location):
            return topic.stream(
                self.spark, starting_offsets, self.pace.records_per_batch
            )
        return self.read(location, TOPIC)

    def wall_clock(self) -> DataFrame:
        """Emit one row per batch with the processing time as ``clock``, only for live jobs without a batch size limit.

        The source is defined even when it emits no rows, since a query's sources must not change between runs.
        """
        rate_reader = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .option("numPartitions", 1)
        )
        is_caught_up = self.pace.keep_running and not self.pace.limits_batches
        return (
            rate_reader.load()
            .filter(F.lit(is_caught_up))
            .selectExpr("current_timestamp() AS clock")
        )

    def clocked(
        self,
        df: DataFrame,
        event_time_expr: str,
        watermark_time_expr: str | None = None,
    ) -> DataFrame:
        """Add the watermarked event-time column ``clock``. In backlog mode it is shifted by days and no row is late."""
        if not self.pace.backlog:
            return with_watermark(
                df,
                "clock",
                event_time_expr,
                watermark_time_expr or event_time_expr,
                self.pace.grace_ms,
            )
        shifted_time_expr = f"timestamp_micros(unix_micros({event_time_expr}) + {_BACKLOG_SHIFT_DAYS * DAY_MS * 1000})"
        # Pack rows into one column for the union, so the state schema is the same whichever side has rows in a batch.
        return (
            self._unless_closed(df)
            .selectExpr(f"{shifted_time_expr} AS clock", "array(struct(*)) AS packed")
            .unionByName(self._end_of_backlog(), allowMissingColumns=True)
            .withWatermark("clock", f"{_BACKLOG_GRACE_DAYS} days")
            .filter(f"clock < timestamp_millis({_BACKLOG_END_MS})")
            .selectExpr("clock", "inline_outer(packed)")
        )

    def to_parquet(self, name: str, df: DataFrame, path: str) -> None:
        """Append ``df`` to a Parquet directory with exactly-once semantics."""
        self._add(name, df.writeStream.format("parquet").option("path", path))

    def for_each_batch(self, name: str, df: DataFrame, handler: BatchHandler) -> None:
        """Pass each micro-batch to ``handler``, which should read it only once and must be idempotent."""

        def handle_in_scope(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                handler(batch_df, BatchId(query_id, batch_number))

        self._add(name, df.writeStream.foreachBatch(handle_in_scope))

    def for_each_stored_batch(
        self, name: str, df: DataFrame, handler: BatchHandler
    ) -> None:
        """Like ``for_each_batch``, for handlers that read a batch more than once. Empty batches are skipped.

        Each batch is materialized and passed on in the job's own session, because a stateful stream's session has
        adaptive query execution disabled.
        """

        def materialize_and_handle(batch_df: DataFrame, batch_id: BatchId) -> None:
            materialized_df = materialize(batch_df, self.spark)
            if not materialized_df.isEmpty():
                handler(materialized_df, batch_id)

        self.for_each_batch(name, df, materialize_and_handle)

    def hold_backlog(
        self,
        name: str,
        df: DataFrame,
        reduce_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Callable[[], DataFrame]:
        """Reduce each backlog batch and stage it in Parquet instead of the state store; return a reader function."""
        staging_dir = Location(self.spark, self.state_path(name))

        def stage_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            write_once(
                staging_dir / str(batch_id), reduce_batch(batch_df).write.parquet
            )

        self.for_each_batch(name, self._unless_closed(df), stage_batch)
        return lambda: read_folder(
            self.spark, staging_dir.path, reduce_batch(df).schema
        )

    def at_end_of_backlog(self, callback: Callable[[BatchId], None]) -> None:
        """Register ``callback`` to run after the whole backlog is read. It must be idempotent for a given batch ID."""
        self._at_end_of_backlog.append(callback)

    def execute(self) -> int:
        """Run all queries until the input ends, or until one of them is stopped or fails.

        Returns the number of late rows dropped; drops are also logged as they occur. Spark partially aggregates rows
        before dropping them, so one row may represent several events.
        """
        should_close_backlog = self.pace.backlog and self.pace.backlog_complete
        if (
            should_close_backlog
            and self._end_marker is not None
            and not self._end_marker.exists()
        ):
            if self.pace.limits_batches:
                # Drain the input first: it may span several batches, and the end marker must be read last.
                self._run_queries()
            self._end_marker.create_text(str(_BACKLOG_END_MS))
        late_row_count = self._run_queries()
        if self.pace.backlog and late_row_count:
            raise RuntimeError(_BACKLOG_CLOSED_MESSAGE)
        if should_close_backlog:
            if not self._closed_marker.exists():
                self._closed_marker.create_text(str(uuid.uuid4()))
            for callback in self._at_end_of_backlog:
                with scratch_scope(self.spark):
                    callback(BatchId(self._closed_marker.read_text(), 0))
        return late_row_count

    def _unless_closed(self, df: DataFrame) -> DataFrame:
        """Fail the batch if a row arrives after the backlog is closed, so that its offset is never committed."""
        return (
            df.filter(f"boolean(raise_error('{_BACKLOG_CLOSED_MESSAGE}'))")
            if self._closed_marker.exists()
            else df
        )

    def _end_of_backlog(self) -> DataFrame:
        self._end_marker = self._progress / "end-of-backlog/marker.txt"
        self._end_marker.parent.make_folder()
        marker_df = self.spark.readStream.text(self._end_marker.parent.path)
        return marker_df.selectExpr("timestamp_millis(CAST(value AS BIGINT)) AS clock")

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        if self.pace.keep_running:
            writer = writer.trigger(
                processingTime=f"{self.pace.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        self._writers.append(
            writer.option("checkpointLocation", f"{self._progress.path}/{name}")
        )

    def _run_queries(self) -> int:
        settings = {
            **_STATE_SETTINGS,
            **(_LOCAL_DISK_SETTINGS if self._progress.is_local() else {}),
        }
        if is_local(self.spark):
            # Local mode only: a cluster may scale after startup, but the checkpoint fixes the state partition count.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        queries: list[StreamingQuery] = []
        late_row_monitor = _LateRowMonitor()
        try:
            with default_settings(self.spark, settings):
                for writer in self._writers:
                    queries.append(writer.start())
            finished = False
            while not finished:
                finished = (any if self.pace.keep_running else all)(
                    [query.awaitTermination(1) for query in queries]
                )
                for query in queries:
                    late_row_monitor.note(query)
        except StreamingQueryException as error:
            if f"[USER_RAISED_EXCEPTION] {_BACKLOG_CLOSED_MESSAGE}" in str(error):
                raise RuntimeError(_BACKLOG_CLOSED_MESSAGE) from error
            raise
        finally:
            for query in queries:
                query.stop()
        return late_row_monitor.total


class _LateRowMonitor:
    """Counts and logs rows dropped by the watermark in running queries."""

    def __init__(self):
        self.total = 0
        self._last_noted: dict[uuid.UUID, str] = {}

    def note(self, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        if (
            last_progress is None
            or self._last_noted.get(last_progress.id) == last_progress.timestamp
        ):
            return
        for batch in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            if (
                dropped_count
                and self._last_noted.get(last_progress.id, "")
                < batch.timestamp
                <= last_progress.timestamp
            ):
                self.total += dropped_count
                _log.warning(
                    "batch %d dropped %d rows that came after their window had closed",
                    batch.batchId,
                    dropped_count,
                )
        self._last_noted[last_progress.id] = last_progress.timestamp
