"""Streaming jobs on the HTTP and OTLP intakes: event routing and trace sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.telemetry import is_nonzero_trace_id
from signalyard.operators.intake import intake_events, union_intakes
from signalyard.operators.landing import exports_from_lines, requests_from_lines
from signalyard.operators.routing import (
    GENUINE_ANOMALY,
    ROUTE_CODECS,
    ROUTES,
    process_events,
    routed_messages,
)
from signalyard.schemas import (
    BOOLEAN,
    HTTP_EVENTS,
    LONG,
    OTLP_EXPORTS,
    STRING,
    TIMESTAMP,
    build_struct,
)
from signalyard.sources.kafka import KafkaTopic
from signalyard.sources.tables import infer_file_format
from signalyard.storage.messages import (
    prepare_destination,
    publish,
    publish_by_column,
    with_partition_offsets,
)
from signalyard.storage.table import BatchId
from signalyard.streaming.runtime import LIVE, RunMode, StreamRun

DEFAULT_NODE = "router"
TRACE_BURSTS = build_struct(
    trace_id=STRING,
    first_received=TIMESTAMP,
    last_received=TIMESTAMP,
    event_count=LONG,
    service_count=LONG,
    has_anomaly=BOOLEAN,
)


def run_router(
    spark: SparkSession,
    http: str,
    otlp: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
    all_metrics_hot: bool = True,
) -> None:
    """Validate, enrich and flag events from both intakes, and publish them to their routes.

    Each intake is either Parquet with recorded requests, or raw lines of JSON events or OTLP/JSON.
    ``output`` receives the topics ``hot``, ``cold`` and ``dlq``, which downstream jobs read directly, plus ``broken``
    for payloads that contain no event.
    """
    run = StreamRun(spark, progress, pace)
    events_df = union_intakes(*_read_intakes(run, http, otlp))
    prepare_destination(spark, output, *ROUTES)

    def publish_batch(messages_df: DataFrame, batch_id: BatchId) -> None:
        publish_by_column(
            with_partition_offsets(messages_df, batch_id.number),
            "route",
            output,
            str(batch_id),
            compression="snappy",
        )

    run.for_each_batch(
        "routes",
        routed_messages(process_events(events_df, all_metrics_hot)),
        publish_batch,
    )
    run.execute()


def run_landing_intake(
    spark: SparkSession,
    http: str,
    otlp: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
    node: str = DEFAULT_NODE,
) -> None:
    """Route lines from the two landing directories, using each route's compression codec.

    Spark cannot write zstd text, so file output stores the JSON messages as Parquet record values: ``hot.parquet``,
    ``cold.parquet``, ``dlq.parquet``, and ``broken.parquet``, which holds the full text of every malformed line.
    """
    run = StreamRun(spark, progress, pace)
    events_df = union_intakes(*_read_intakes(run, http, otlp, node))
    is_kafka = KafkaTopic.parse(output) is not None
    targets = {
        route: f"{output}-{route}" if is_kafka else f"{output}/{route}.parquet"
        for route in ROUTE_CODECS
    }
    for target in targets.values():
        prepare_destination(spark, target)

    def publish_batch(messages_df: DataFrame, batch_id: BatchId) -> None:
        for route, codec in ROUTE_CODECS.items():
            route_df = messages_df.filter(f"route = '{route}'").drop("route")
            publish(
                with_partition_offsets(route_df, batch_id.number),
                targets[route],
                str(batch_id),
                codec,
            )

    run.for_each_stored_batch(
        "routes", routed_messages(process_events(events_df)), publish_batch
    )
    run.execute()


def _read_intakes(
    run: StreamRun, http: str, otlp: str, node: str = DEFAULT_NODE
) -> list[DataFrame]:
    intake_specs = (
        (http, HTTP_EVENTS, requests_from_lines),
        (otlp, OTLP_EXPORTS, exports_from_lines),
    )
    return [
        (
            run.read(source, schema)
            if infer_file_format(source) == "parquet"
            else parse_lines(run.read_lines(source), node)
        )
        for source, schema, parse_lines in intake_specs
    ]


def run_trace_buffer(
    spark: SparkSession,
    http: str,
    otlp: str,
    output: str,
    progress: str,
    pace: RunMode = LIVE,
    gap_seconds: int = 60,
) -> None:
    """Sessionize traces with an inactivity gap of ``gap_seconds`` and write whether each session had an anomaly.

    The state of an open session holds only its counters and service names, never its events.
    """
    run = StreamRun(spark, progress, pace)
    events_df = process_events(intake_events(*_read_intakes(run, http, otlp)))
    traced_df = with_sql_columns(
        events_df.filter(f"NOT is_invalid AND {is_nonzero_trace_id('trace_id')}"),
        trace_id="lower(trace_id)",
    )
    flagged_df = traced_df.selectExpr(
        "trace_id", "service_name", "received_at", f"{GENUINE_ANOMALY} AS is_genuine"
    )
    sessions_df = (
        run.clocked(flagged_df, "received_at")
        .groupBy("trace_id", F.session_window("clock", f"{gap_seconds} seconds"))
        .agg(
            *aliased_columns(
                first_received="min(received_at)",
                last_received="max(received_at)",
                event_count="count(*)",
                service_count="CAST(size(collect_set(service_name)) AS BIGINT)",
                has_anomaly="bool_or(is_genuine)",
            )
        )
    )
    run.to_parquet("bursts", sessions_df.select(*TRACE_BURSTS.names), output)
    run.execute()
