"""End-to-end batch backfill of logs, metrics, alerts and feature payloads from raw input."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from signalyard.functions.columns import aliased_columns
from signalyard.operators import alerts, cold_events, payloads
from signalyard.operators.hot_events import decode_hot_events
from signalyard.operators.intake import union_intakes
from signalyard.operators.routing import ROUTES, process_events, routed_messages
from signalyard.operators.window_features import all_features, materialize_partials
from signalyard.schemas import ALERTS, STRING, TOPIC, build_struct
from signalyard.sources.logs import read_logs
from signalyard.sources.routes import parse_messages
from signalyard.storage.log_table import LogTable
from signalyard.storage.messages import JSON_OPTIONS, with_partition_offsets
from signalyard.storage.metrics_store import MetricsStore
from signalyard.storage.scratch import materialize
from signalyard.storage.table import Layout, Table

_ROUTED_RECORDS = Layout(
    build_struct(TOPIC, route=STRING), partition_by=("route",), rebalance=False
)
_ROUTE_COUNTS = {
    "event_count": "count_if(route = 'dlq' OR NOT is_invalid)",
    "hot_events": "count_if(route = 'hot')",
    "cold_events": "count_if(route = 'cold')",
    "dead_letters": "count_if(route = 'dlq')",
}


def backfill(
    http_requests: DataFrame, otlp_exports: DataFrame, output: str
) -> DataFrame:
    """Write all tables under ``output``, overwriting any previous run, and return row counts per service.

    The tables are ``messages`` (partitioned by route, including malformed payloads), ``broken-cold``, ``logs``,
    ``metrics``, ``alerts`` and ``features``. They are built with the same operators as the streaming jobs, but no
    events are treated as late.
    """
    spark = http_requests.sparkSession
    messages_table = Table(spark, f"{output}/messages", _ROUTED_RECORDS)
    messages_table.replace(
        with_partition_offsets(
            routed_messages(process_events(union_intakes(http_requests, otlp_exports))),
            0,
        )
    )

    cold_df = materialize(
        cold_events.decode_cold_records(messages_table.read(["cold"]))
    )
    _materialize_json(
        cold_events.select_malformed_records(cold_df),
        f"{output}/broken-cold",
        cold_events.MALFORMED_RECORDS,
    )
    logs_df = (
        LogTable(spark, f"{output}/logs")
        .load(cold_events.select_log_rows(cold_df))
        .read()
    )
    metrics_df = MetricsStore(spark, f"{output}/metrics").rebuild(logs_df).read()

    hot_df = materialize(
        decode_hot_events(messages_table.read(["hot"])).drop(
            "record_key", "record_value"
        )
    )
    alerts_df = _materialize_json(
        alerts.raise_alerts(alerts.window_counts(hot_df)), f"{output}/alerts", ALERTS
    )
    partials_df = materialize_partials(hot_df)
    features_df = materialize(all_features(partials_df))
    anomalous_df = payloads.anomalous_windows(features_df)
    context_df = payloads.log_context(
        anomalous_df,
        read_logs(f"{output}/logs", payloads.context_time_ranges(anomalous_df)),
    )
    payloads_df = _materialize_json(
        payloads.build_payloads(features_df, partials_df, context_df),
        f"{output}/features",
        payloads.PAYLOAD,
    )

    return _totals_per_service(
        (parse_messages(messages_table.read(ROUTES), "route"), _ROUTE_COUNTS),
        (logs_df, {"stored_rows": "count(*)"}),
        (metrics_df, {"red_minutes": "count(*)"}),
        (alerts_df, {"alert_count": "count(*)"}),
        (
            payloads_df,
            {
                "feature_windows": "count(*)",
                "context_rows": "sum(size(historical_context))",
            },
        ),
    )


def _materialize_json(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    table = Table(
        df.sparkSession, path, Layout(schema, file_format="json", options=JSON_OPTIONS)
    )
    table.replace(df)
    return table.read()


def _totals_per_service(*agg_specs: tuple[DataFrame, dict[str, str]]) -> DataFrame:
    count_dfs = (
        df.groupBy("service_name").agg(*aliased_columns(**agg_exprs))
        for df, agg_exprs in agg_specs
    )
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for _, agg_exprs in agg_specs
        for name in agg_exprs
    }
    return unioned_df.groupBy("service_name").agg(*aliased_columns(**total_exprs))
