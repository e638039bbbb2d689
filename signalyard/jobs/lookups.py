"""Trace lookups by span id in the log table."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns
from signalyard.operators.ordered import with_prefix_sum
from signalyard.storage.id_index import IdIndex
from signalyard.storage.scratch import materialize

_ROW_ORDER = ("event_time", "span_id", "service_name", "severity", "body")


def lookup_traces_by_span(index: IdIndex, spans: DataFrame) -> DataFrame:
    """Return all log rows of the traces containing any ``span_id`` in ``spans``, with ``position_no`` and ``is_wanted``.

    Empty and all-zero trace ids do not identify a trace and are skipped. Row numbers are computed in one-second
    buckets, so a very long trace does not have to be processed by a single task.
    """
    span_ids = materialize(spans.select("span_id").distinct())
    span_logs = index.lookup_all("span_id", span_ids).filter("trace_id RLIKE '[^0]'")
    trace_logs = materialize(
        index.lookup_all("trace_id", span_logs).select("trace_id", *_ROW_ORDER)
    )
    numbered_logs = with_prefix_sum(
        trace_logs, ["trace_id"], _ROW_ORDER, "unix_seconds(event_time)", "1", "earlier"
    )
    return numbered_logs.join(
        with_sql_columns(span_ids, is_wanted="true"), "span_id", "left"
    ).selectExpr(
        "trace_id",
        "earlier + 1 AS position_no",
        "span_id",
        "event_time",
        *_ROW_ORDER[2:],
        "is_wanted IS NOT NULL AS is_wanted",
    )
