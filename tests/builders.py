"""Builders for small test inputs. All events, IDs and messages here and in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, Any]

START = datetime(2025, 3, 10, 12, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
TRACE = "0123456789abcdef" * 2
SPAN = "0123456789abcdef"


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def ms(seconds: float) -> int:
    return START_MS + round(seconds * 1000)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Row | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_stream_file(source_dir: Path, schema: StructType, rows: Sequence[Row]) -> str:
    """Add a Parquet file to a streaming source directory, with a later modification time than the existing files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    path = source_dir / f"part-{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(source_dir)


def as_text(document: Row | str | None) -> str | None:
    return json.dumps(document) if isinstance(document, dict) else document


def make_event(**overrides: Any) -> Row:
    """Build a valid raw event and apply field overrides; pass ``...`` to omit a field."""
    defaults = {
        "timestamp": "2025-03-10T12:00:00Z",
        "trace_id": TRACE,
        "span_id": SPAN,
        "service": {"name": "shop"},
    }
    merged = defaults | {"severity": "INFO", "body": "all is well"} | overrides
    return {name: value for name, value in merged.items() if value is not ...}


def make_requests(
    *payloads: Row | str | None, first_id: int = 0, seconds: float = 0.5
) -> list[Row]:
    return [
        {
            "request_id": request_id,
            "received_at": timestamp_at(seconds),
            "router_node": "node",
            "payload": as_text(payload),
        }
        for request_id, payload in enumerate(payloads, first_id)
    ]


def message(seconds: float = 0, **overrides: Any) -> Row:
    """Build a routed message with an event time ``seconds`` after ``START``."""
    return {
        "timestamp": ms(seconds),
        "service_name": "shop",
        "severity": "INFO",
        "trace_id": TRACE,
    } | overrides


def make_topic_records(
    *values: Row | str | None,
    first_offset: int = 0,
    partition: int = 0,
    seconds: float | None = None,
) -> list[Row]:
    """Build topic records that arrive ``seconds`` after ``START``, or by default at each message's event time."""

    def get_arrival_time(value: Row | str | None) -> datetime:
        event_time_ms = value.get("timestamp") if isinstance(value, dict) else None
        return timestamp_at(
            (event_time_ms - START_MS) / 1000
            if seconds is None and isinstance(event_time_ms, int)
            else seconds or 0
        )

    return [
        {
            "record_offset": offset,
            "partition_no": partition,
            "record_time": get_arrival_time(v),
            "record_value": as_text(v),
        }
        for offset, v in enumerate(values, first_offset)
    ]


def make_log(event_time: datetime = START, **overrides: Any) -> Row:
    log_fields = {
        "trace_id": TRACE,
        "span_id": SPAN,
        "service_name": "shop",
        "severity": "INFO",
        "body": "all is well",
    }
    enrichment_fields = {
        "ml_features": "",
        "is_anomalous": False,
        "anomaly_reason": "",
        "aggregator_received_at": None,
    }
    return (
        {"event_time": event_time}
        | log_fields
        | enrichment_fields
        | {"inserted_at": START}
        | overrides
    )


def make_alert(alert_id: str, seconds: float, **overrides: Any) -> Row:
    alert_fields = {
        "service_name": "shop",
        "alert_type": "GC_PRESSURE",
        "severity": "WARNING",
        "message": "",
    }
    window_fields = {
        "window_start": ms(0),
        "window_end": ms(60),
        "error_rate": 0.0,
        "event_count": 1,
    }
    return (
        {"alert_id": alert_id}
        | alert_fields
        | window_fields
        | {"triggered_at": ms(seconds)}
        | overrides
    )
